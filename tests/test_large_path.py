"""Tests that queries with no SQL equivalent return the same rows under large-table plans."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from feeledger.queries.catalog import all_queries
from feeledger.queries.statements import statement_names
from tests.support.tables import LARGE_TABLE_SETTINGS, row_multiset, session_settings

QUERIES_WITHOUT_JOINS = {
    "import_workbooks",
    "learn_name_match",
    "rows_until_blank",
    "stream_import_workbooks",
    "workbook_intake_audit",
    "xlsx_scan",
}
QUERY_NAMES = sorted(
    set(all_queries()) - set(statement_names()) - QUERIES_WITHOUT_JOINS
)


def exact_columns(spark, folder, name):
    result_df = all_queries()[name](spark, folder)
    return row_multiset(
        result_df.select(
            [column for column, dtype in result_df.dtypes if dtype != "double"]
        )
    )


@pytest.fixture(scope="module")
def results(spark, odd_dir):
    """Run each query with default and large-table settings, in threads as they mostly wait on Spark."""
    futures = {name: [] for name in QUERY_NAMES}
    for settings in ({}, LARGE_TABLE_SETTINGS):
        conf_overrides = {**settings, "spark.sql.shuffle.partitions": "3"}
        with session_settings(spark, conf_overrides), ThreadPoolExecutor(8) as pool:
            for name in QUERY_NAMES:
                futures[name].append(pool.submit(exact_columns, spark, odd_dir, name))
    return futures


@pytest.mark.parametrize("name", QUERY_NAMES)
def test_large_table_plan_matches_default_results(results, name):
    default_future, large_table_future = results[name]
    assert default_future.result() == large_table_future.result()
