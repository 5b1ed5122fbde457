"""Tests that skew-aware joins match plain joins and spread hot keys across partitions."""

import pytest
from pyspark.sql.functions import col, count, expr, spark_partition_id, when

from feeledger.operators import substring
from feeledger.operators.joins import (
    HOT_KEY_ROWS_SETTING,
    lookup,
    pair_up,
    with_exists,
    with_group_aggregates,
)
from feeledger.operators.substring import substring_join
from tests.support.tables import (
    row_multiset,
    make_df,
    get_physical_plan,
    session_settings,
)


@pytest.fixture
def rows(spark):
    key = when(col("id") % 3 == 0, 1).when(col("id") % 10 != 1, col("id"))
    return spark.range(3000, numPartitions=8).withColumn("key", key)


@pytest.fixture
def table(spark):
    entries = [(1, "a"), (1, "b"), (2, "c"), (None, "d"), (-1, "e")]
    return make_df(spark, "key bigint, label string", entries)


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
@pytest.mark.parametrize("nulls_alike", [False, True])
def test_salted_join_matches_plain_join(rows, table, how, nulls_alike):
    salted_df = lookup(rows, table, ["key"], how, nulls_alike=nulls_alike)
    join_condition = expr("key <=> other" if nulls_alike else "key = other")
    expected_df = rows.join(table.toDF("other", "label"), join_condition, how).drop(
        "other"
    )
    assert "_salt" in get_physical_plan(salted_df)
    assert row_multiset(salted_df) == row_multiset(expected_df)


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("partitions", [8, 1])
def test_hot_key_is_spread_across_partitions(rows, table, partitions):
    joined_df = lookup(rows.coalesce(partitions), table, ["key"])
    joined_df = joined_df.withColumn("task", spark_partition_id())
    partition_sizes = row_multiset(joined_df.filter("key = 1"), "task")
    assert max(partition_sizes.values()) <= partition_sizes.total() / 2


@pytest.mark.usefixtures("as_if_large")
def test_block_join_matches_plain_join(rows, table):
    duplicated_df = table.union(table)
    joined_df = pair_up(rows, duplicated_df, ["key"])
    assert "_left_block" in get_physical_plan(joined_df)
    assert row_multiset(joined_df) == row_multiset(
        rows.join(duplicated_df, "key").select(joined_df.columns)
    )


@pytest.mark.usefixtures("as_if_large")
def test_key_with_few_rows_but_high_fanout_is_spread_across_partitions(spark, rows):
    right_df = rows.filter("id < 900").withColumnRenamed("id", "other")
    with session_settings(spark, {HOT_KEY_ROWS_SETTING: "10000"}):
        joined_df = pair_up(rows, right_df, ["key"]).withColumn(
            "task", spark_partition_id()
        )
    partition_sizes = dict(
        joined_df.filter("key = 1").groupBy("task").count().collect()
    )
    assert sum(partition_sizes.values()) == 1000 * 300
    assert max(partition_sizes.values()) <= 1000 * 300 / 2


def test_substring_join_spreads_hot_ngram_across_partitions(spark, monkeypatch):
    patterns_df = spark.range(300).selectExpr(
        "'clinic' || repeat('_', int(id)) AS pattern"
    )
    names_df = spark.range(1000).selectExpr("'clinic' || id AS name")
    partition_sizes = []

    def pair_up_spy(*args):
        joined_df = pair_up(*args)
        partition_sizes.extend(
            row[1] for row in joined_df.groupBy(spark_partition_id()).count().collect()
        )
        return joined_df

    monkeypatch.setattr(substring, "pair_up", pair_up_spy)
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        HOT_KEY_ROWS_SETTING: "10000",
    }
    with session_settings(spark, settings):
        actual = row_multiset(substring_join(patterns_df, "pattern", names_df, "name"))
    assert (
        sum(partition_sizes) == 300 * 1000
        and max(partition_sizes) <= sum(partition_sizes) / 3
    )
    assert actual == {
        ("clinic" + "_" * width, f"clinic{number}"): 1
        for number in range(1000)
        for width in range(len(str(number)) + 1)
    }


def test_small_table_is_auto_broadcast_without_salting(rows, table):
    plan = get_physical_plan(lookup(rows, table, ["key"]))
    assert "BroadcastHashJoin" in plan and "_salt" not in plan


@pytest.mark.usefixtures("as_if_large")
def test_salting_preserves_column_pruning(odd):
    payments_df = odd.table("raw_payments")
    with_counts_df = with_group_aggregates(
        payments_df, ["category"], count("*").alias("n")
    )
    plan = get_physical_plan(with_counts_df.select("row_id", "n"))
    assert "_salt" in plan and "payee_name" not in plan


def test_with_exists_does_not_duplicate_rows(rows, table):
    flagged_df = with_exists(rows, table, ["key"], "found")
    assert row_multiset(flagged_df, "found") == {(True,): 1001, (False,): 1999}
