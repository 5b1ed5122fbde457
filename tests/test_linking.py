"""Tests that record linkage is consistent across input sizes and avoids unnecessary shuffles."""

from unittest.mock import Mock

import pytest

from feeledger.operators import joins, sieve
from feeledger.operators.joins import HOT_KEY_ROWS_SETTING
from feeledger.plans import linking, names
from feeledger.plans.cleaning import clean
from feeledger.plans.masters import Masters
from feeledger.queries.summaries import amount_reconciliation
from feeledger.sources import scratch
from tests.support.tables import (
    assert_tables_equal,
    row_multiset,
    run_reference_query,
    make_df,
    get_physical_plan,
    session_settings,
)


def inflate_size_estimate(df):
    """Return the same rows with an estimated input size far above the broadcast threshold."""
    empty_df = df.sparkSession.range(10**12).filter("false").drop("id")
    return df.unionByName(empty_df, allowMissingColumns=True)


def check(payments_df, masters, data_dir):
    """Assert that linking matches the reference SQL and return the executed shuffle join count."""
    resolved_df = linking.resolve(payments_df, masters).select(
        *linking.RESOLVED_COLUMNS
    )
    assert_tables_equal(resolved_df, run_reference_query(data_dir, "resolve_payments"))
    final_plan = get_physical_plan(resolved_df).split("== Initial Plan ==")[0]
    return final_plan.count("SortMergeJoin") + final_plan.count("ShuffledHashJoin")


def test_many_payments_and_small_masters_use_no_shuffle_joins(odd, odd_dir):
    assert check(inflate_size_estimate(odd.payments), odd.masters, odd_dir) == 0


def test_few_payments_and_large_masters_use_no_shuffle_joins(odd, odd_dir):
    masters = Masters(
        *(
            inflate_size_estimate(odd.table(name))
            for name in ("payee_master", "facility_master")
        )
    )
    assert check(odd.payments, masters, odd_dir) == 0


def test_many_payments_and_large_masters_use_one_shuffle_join(spark, odd, odd_dir):
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", HOT_KEY_ROWS_SETTING: "2"}
    with session_settings(spark, settings):
        assert check(odd.payments.repartition(5), odd.masters, odd_dir) == 1


def test_large_table_plan_limits_hot_key_scans_and_scratch_writes(
    odd, as_if_large, monkeypatch
):
    hot_keys_spy = Mock(wraps=joins._hot_keys)
    scratch_dir_spy = Mock(wraps=scratch.new_shared_folder)
    monkeypatch.setattr(joins, "_hot_keys", hot_keys_spy)
    monkeypatch.setattr(scratch, "new_shared_folder", scratch_dir_spy)
    linking.resolve(odd.payments, odd.masters)
    assert hot_keys_spy.call_count <= 5 and scratch_dir_spy.call_count <= 8


@pytest.mark.parametrize("link", [linking.resolve, linking.settle])
def test_irrelevant_name_variants_do_not_create_extra_join_keys(
    spark, example, as_if_large, monkeypatch, link
):
    lines = [("1", " " * n + "山田太郎", "01001", f"spelling {n}") for n in range(40)]
    rows = [(n, "fees.xlsx", n, None, None, *line) for n, line in enumerate(lines)]
    lookup_spy = Mock(wraps=linking.lookup)
    monkeypatch.setattr(linking, "lookup", lookup_spy)
    linked_df = link(clean(make_df(spark, "raw_payments", rows)), example.masters)
    match_columns = (
        "payee_status",
        "pm_code",
        "facility_status",
        "fm_code",
        "payee_candidates",
    )
    assert row_multiset(linked_df, *match_columns) == {
        ("code", "000001", "code", "01001", 1): 40
    }
    payments_df, matches_df = lookup_spy.call_args.args[:2]
    assert (payments_df.count(), matches_df.count()) == (
        (40, 1) if link is linking.resolve else (0, 0)
    )


@pytest.mark.parametrize(
    ("link", "rules", "n_words"),
    [
        (linking.resolve, linking.STANDARD_RULES, 1 << 20),
        (linking.settle, linking.STANDARD_RULES, 1),
        (linking.settle, linking.CONSERVATIVE_RULES, 1 << 20),
    ],
)
def test_results_are_independent_of_bloom_filter_saturation(
    odd, monkeypatch, request, link, rules, n_words
):
    default_plan_df = link(odd.payments, odd.masters, rules)
    expected = row_multiset(default_plan_df)
    request.getfixturevalue("as_if_large")
    monkeypatch.setattr(sieve, "_MOST_WORDS", n_words)
    large_plan_df = link(odd.payments, odd.masters, rules)
    assert (
        large_plan_df.dtypes == default_plan_df.dtypes
        and row_multiset(large_plan_df) == expected
    )


def test_resolve_includes_only_requested_master_fields(odd, request):
    excluded_columns = ("pm_name", "pm_kana", "fm_name", "fm_alt_name", "fm_kana")
    expected = row_multiset(
        linking.resolve(odd.payments, odd.masters, linking.CONSERVATIVE_RULES).drop(
            *excluded_columns
        )
    )
    request.getfixturevalue("as_if_large")
    projected_df = linking.resolve(
        odd.payments, odd.masters, linking.CONSERVATIVE_RULES, fields=["id", "code"]
    )
    assert row_multiset(projected_df) == expected


@pytest.mark.parametrize(
    "threshold", ["10m", "-1"], ids=["small masters", "large masters"]
)
def test_large_input_searches_only_unresolved_names(
    spark, example, monkeypatch, threshold
):
    lines = [
        ("1", "山田太郎", "01001", "settled by code"),
        (None, "nobody", "01001", "kept despite the payee"),
        (None, "山田太郎", "01001", "erased"),
        ("1", "山田太郎", "99999", "unknown code"),
    ]
    rows = [(n, "fees.xlsx", n, None, None, *line) for n, line in enumerate(lines)]
    substring_join_spy = Mock(wraps=names.substring_join)
    monkeypatch.setattr(names, "substring_join", substring_join_spy)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        linking.resolve(
            inflate_size_estimate(clean(make_df(spark, "raw_payments", rows))),
            example.masters,
        )
    assert set(row_multiset(substring_join_spy.call_args.args[0], "facility_name")) == {
        ("erased",),
        ("unknown code",),
    }


@pytest.mark.parametrize(
    "rules", [linking.STANDARD_RULES, linking.LinkRules(keep_code_match=True)]
)
def test_settle_matches_deduplicated_resolve_output(odd, rules):
    resolved_df = odd.workspace.store(
        "resolved", linking.resolve(odd.payments, odd.masters, rules)
    )
    settled_rows = row_multiset(odd.settled(rules), *linking.SETTLED_COLUMNS)
    assert row_multiset(linking.once_per_payment(resolved_df)) == settled_rows
    assert odd.payments.count() == len(settled_rows) < resolved_df.count()


def test_reconciliation_balances_row_counts_and_amounts(spark, odd_dir):
    signed_df = amount_reconciliation(spark, odd_dir).selectExpr(
        "category",
        "if(outcome IN ('input', 'copies'), 1, -1) AS sign",
        "sign * n_rows AS row_balance",
        "sign * total_amount AS balance",
    )
    balances_df = (
        signed_df.groupBy("category").sum("row_balance", "balance").drop("category")
    )
    assert set(row_multiset(balances_df)) == {(0, 0)}
