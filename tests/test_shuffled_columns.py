"""Tests that jobs prune unused columns and pack wide rows before shuffling."""

from unittest.mock import Mock

import pytest
from pyspark.sql.functions import col, expr, least, lit, when

from feeledger.learning.name_model import NameModel
from feeledger.operators import joins
from feeledger.plans import linking, summary
from feeledger.plans.audit_trail import audit_trail
from feeledger.queries.catalog import all_queries
from feeledger.streaming.intake import PaymentLinking
from tests.support.tables import row_multiset


@pytest.fixture
def packed_joins(as_if_large, monkeypatch):
    join_spy = Mock(wraps=joins.packed_join)
    monkeypatch.setattr(joins, "packed_join", join_spy)
    return join_spy


@pytest.mark.parametrize(
    "columns",
    [linking.LINKED_COLUMNS, ("row_id", "pm_code", "pm_name", "fm_code")],
    ids=["all", "one record"],
)
def test_column_pruned_resolve_matches_full_resolve(odd, request, columns):
    expected_df = linking.resolve(odd.payments, odd.masters).select(*columns)
    expected = row_multiset(expected_df)
    join_spy = request.getfixturevalue("packed_joins")
    pruned_df = linking.resolve(odd.payments, odd.masters, columns=columns)
    assert (
        pruned_df.dtypes == expected_df.dtypes and row_multiset(pruned_df) == expected
    )
    shuffled_cols = {
        name for side in join_spy.call_args.args[:2] for name in side.columns
    }
    assert shuffled_cols & {"title", "pm_kana", "fm_name"} <= set(columns)


def test_payment_micro_batch_uses_packed_join(example, packed_joins):
    job = PaymentLinking(example.workspace, example.masters)
    job._store(linking.Linker.of(example.masters), example.payments, 0)
    assert packed_joins.call_count == 1
    assert job.resolved.read().columns == list(linking.LINKED_COLUMNS)


class LinkingIntercepted(Exception):
    """Raised to abort a query at the linking step. ``args`` holds the requested columns."""


@pytest.fixture
def asked_by(spark, example_dir, monkeypatch):
    def intercept_resolve(linker, payments, keep=(), *, columns=(), **options):
        raise LinkingIntercepted(*columns)

    def get_requested_columns(name):
        with pytest.raises(LinkingIntercepted) as exc_info:
            all_queries()[name](spark, example_dir)
        return set(exc_info.value.args)

    monkeypatch.setattr(linking.Linker, "resolve", intercept_resolve)
    monkeypatch.setattr(NameModel, "fit", Mock())
    return get_requested_columns


def test_same_name_payees_resolved_by_code_are_not_shuffled(odd, request):
    columns = linking.SETTLED_COLUMNS
    needs_name_match = col("payee_status") != "code"
    candidate_count = when(needs_name_match, col("payee_candidates"))
    resolved_df = odd.settled().withColumn("payee_candidates", candidate_count)
    expected = row_multiset(
        resolved_df.filter(needs_name_match | (col("facility_status") != "code")),
        *columns,
    )
    code_matched_df = odd.settled().filter(
        ~needs_name_match & expr("facility_status = 'code' AND n_copies = 1")
    )
    same_name_ids = set(
        row_multiset(code_matched_df.filter("payee_candidates != 1"), "row_id")
    )
    join_spy = request.getfixturevalue("packed_joins")
    assert (
        row_multiset(
            linking.find_unresolved_by_code(odd.payments, odd.masters, columns)
        )
        == expected
    )
    assert same_name_ids and not same_name_ids & set(
        row_multiset(join_spy.call_args.args[0], "row_id")
    )


UNUSED_COLUMNS = {
    "match_exceptions": {"amount", "pm_code", "fm_code"},
    "erased_facility_losses": {"payee_candidates", "payee_name"},
    "organisation_totals": {"payee_candidates", "row_id"},
    "payee_totals_by_code": {"payee_candidates", "row_id"},
    "match_candidates": {"amount", "pm_code", "fm_code"},
    "canonical_name": {"payee_candidates", "pm_kana", "fm_name"},
    "distinct_facility_count": {"payee_candidates", "pm_id", "fm_alt_name"},
    "link_unresolved_names": {"payee_candidates", "amount"},
    "unrouted_summary_rows": {"payee_candidates", "pm_id", "fm_alt_name"},
    "merged_namesakes": {"payee_candidates", "pm_kana", "fm_name"},
}


@pytest.mark.parametrize("name", UNUSED_COLUMNS)
def test_query_does_not_request_unused_columns(asked_by, name):
    requested_cols = asked_by(name)
    assert requested_cols and not requested_cols & UNUSED_COLUMNS[name]


def test_summary_uses_packed_joins_for_metrics(odd, request):
    resolved_df = odd.workspace.store("resolved", odd.resolved)
    expected = row_multiset(summary.summarise(resolved_df))
    join_spy = request.getfixturevalue("packed_joins")
    assert (
        row_multiset(summary.summarise(resolved_df)) == expected
        and join_spy.call_count == 2
    )


def test_incremental_summary_uses_packed_joins(odd, request):
    resolved_df = odd.workspace.store("resolved", odd.resolved)
    previous_df = odd.workspace.store(
        "summary", summary.summarise(resolved_df.filter("row_id % 7 != 0"))
    )
    expected = row_multiset(summary.summarise(resolved_df))
    join_spy = request.getfixturevalue("packed_joins")
    assert (
        row_multiset(
            summary.summarise_incrementally(
                previous_df, resolved_df, resolved_df.filter("row_id % 7 = 0")
            )
        )
        == expected
    )
    assert join_spy.call_count == 3


def test_audit_trail_uses_packed_join(example, request):
    lines_df = example.store_run()
    inputs = (example.workspace.table("resolved").read(), lines_df, example.snapshot)
    expected = row_multiset(audit_trail(*inputs))
    join_spy = request.getfixturevalue("packed_joins")
    assert row_multiset(audit_trail(*inputs)) == expected and join_spy.call_count == 1


def test_detects_hot_keys_without_counting_every_rare_key(spark):
    df = spark.range(800_000).select(least("id", lit(400_000)).alias("key"))
    for input_df, weight_col in ((df, None), (df.groupBy("key").count(), "count")):
        sizes = [
            row.size
            for row in joins._estimate_key_sizes(
                input_df, ["key"], weight_col, 250
            ).collect()
        ]
        assert len(sizes) < 4_000 and max(sizes) == pytest.approx(400_000, rel=0.1)
        assert len(joins._hot_keys(input_df, ["key"], weight_col)) == 1
