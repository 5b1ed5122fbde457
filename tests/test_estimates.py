"""Tests that approximate aggregates stay within their documented error bounds."""

from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest

from feeledger.plans import reach
from feeledger.queries import screening
from feeledger.queries.statements import inline_dependencies
from tests.support.tables import row_multiset, run_reference_query, records, run_sql

EXACT_REACH_SQL = inline_dependencies("""
-- uses: clean_payments
SELECT facility_code, strftime(received_at, '%Y%m') AS yearmon, count(*), count(DISTINCT payee_code)
FROM clean_payments WHERE payee_code IS NOT NULL AND facility_code IS NOT NULL
GROUP BY CUBE (facility_code, yearmon)
""")


@pytest.fixture(params=["odd_dir", "medium_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_approx_payee_reach_is_within_tolerance(spark, folder):
    approx_counts = {
        row[:3]: row[3]
        for row in row_multiset(screening.approx_payee_reach(spark, folder))
    }
    exact_counts = {
        row[:3]: row[3] for row in row_multiset(run_sql(folder, EXACT_REACH_SQL))
    }
    assert approx_counts.keys() == exact_counts.keys()
    assert all(
        abs(approx_counts[key] - n) <= max(2, 0.05 * n)
        for key, n in exact_counts.items()
    )


def test_merged_batch_sketches_match_full_dataset_estimates(odd):
    batches = odd.payments.filter("row_id < 500"), odd.payments.filter("row_id >= 500")
    first_df, second_df = map(reach.monthly_sketches, batches)
    full_df = reach.monthly_sketches(odd.payments)
    assert row_multiset(
        reach.estimate_distinct_payees(first_df.union(second_df))
    ) == row_multiset(reach.estimate_distinct_payees(full_df))


def test_approx_amount_quantiles_are_within_rank_tolerance(spark, folder):
    amounts_by_group = defaultdict(list)
    for row in records(run_reference_query(folder, "clean_payments").sort_by("amount")):
        if row["amount"] > 0:
            amounts_by_group["all", None].append(row["amount"])
            amounts_by_group["category", row["category"]].append(row["amount"])
    quantiles = row_multiset(screening.approx_amount_quantiles(spark, folder))
    assert (
        len({row[:3] for row in quantiles})
        == quantiles.total()
        == 5 * len(amounts_by_group)
    )
    for level, category, pct, n, amount in quantiles:
        amounts = amounts_by_group[level, category]
        min_rank = bisect_left(amounts, amount) + 1
        max_rank = bisect_right(amounts, amount)
        tolerance = 0.001 * n + 1
        assert n == len(amounts) and min_rank <= max_rank
        assert min_rank - tolerance <= n * pct / 100 <= max_rank + tolerance
