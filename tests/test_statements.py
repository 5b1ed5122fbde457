"""Tests that every query with a reference SQL statement returns exactly the reference result."""

from concurrent.futures import ThreadPoolExecutor
from itertools import product

import pytest

from feeledger.queries.catalog import all_queries
from feeledger.queries.statements import statement_names
from tests.support import worked_example
from tests.support.tables import (
    LARGE_TABLE_SETTINGS,
    assert_tables_equal,
    run_reference_query,
    get_physical_plan,
    session_settings,
    write_inputs,
)

QUERIES = all_queries()
QUERIES_WITH_SQL = sorted(set(QUERIES) & set(statement_names()))


def check(spark, folder, name):
    actual_df = QUERIES[name](spark, folder)
    plan = get_physical_plan(actual_df)
    for operator in ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython"):
        assert operator not in plan
    expected = run_reference_query(folder, name)
    assert_tables_equal(actual_df, expected)
    return len(expected)


def run_checks_concurrently(request, spark, *folders):
    """Run a fixture's selected checks concurrently, since each is mostly idle on small tables."""
    tests = [
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    cases = product(folders, sorted({test.callspec.params["name"] for test in tests}))
    with ThreadPoolExecutor(6) as pool:
        return {case: pool.submit(check, spark, *case) for case in cases}


@pytest.fixture(scope="module")
def checks(request, spark, odd_dir, small_dir):
    return run_checks_concurrently(request, spark, odd_dir, small_dir)


@pytest.fixture(scope="module")
def large_checks(request, spark, odd_dir):
    with session_settings(
        spark, {**LARGE_TABLE_SETTINGS, "spark.sql.shuffle.partitions": "3"}
    ):
        return run_checks_concurrently(request, spark, odd_dir)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_reference_on_edge_cases(checks, odd_dir, name):
    assert checks[odd_dir, name].result() > 0


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_reference_on_small_dataset(checks, small_dir, name):
    checks[small_dir, name].result()


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_reference_with_salting_and_no_broadcasts(large_checks, odd_dir, name):
    assert large_checks[odd_dir, name].result() > 0


@pytest.mark.parametrize(
    "name", ["clean_payments", "route_by_submission_month", "stream_daily_intake"]
)
def test_matches_reference_in_another_time_zone_with_ansi_disabled(
    spark, odd_dir, name
):
    settings = {
        "spark.sql.session.timeZone": "Asia/Tokyo",
        "spark.sql.ansi.enabled": "false",
    }
    with session_settings(spark, settings):
        check(spark, odd_dir, name)


@pytest.mark.parametrize("name", ["quality_gate", "run_summary", "page_payments"])
def test_matches_reference_with_no_payments(spark, tmp_path, name):
    check(
        spark,
        write_inputs(tmp_path, {**worked_example.tables(), "raw_payments": []}),
        name,
    )
