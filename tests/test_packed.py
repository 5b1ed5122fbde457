"""Tests that a packed join returns the same rows as a regular join and shuffles far less data."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, timestamp_micros, when

from feeledger.operators import packed
from feeledger.operators.joins import lookup
from feeledger.sources.scratch import materialize
from tests.support.tables import (
    row_multiset,
    make_df,
    get_physical_plan,
    session_settings,
)

KEYS = ["text", "number"]


@pytest.mark.parametrize("nulls_alike", [False, True])
@pytest.mark.parametrize("n_listed", [0, 14])
def test_handles_null_duplicate_missing_and_hot_keys(
    spark, as_if_large, monkeypatch, nulls_alike, n_listed
):
    texts = [None, "", "𠮷田", "a", "unlisted"]
    numbers = [None, 0, 2**62 + 1]
    input_rows = [(n, texts[n % 5], numbers[n % 3]) for n in range(30)] + [
        (None, "a", 0)
    ] * 20
    lookup_rows = [(texts[n % 4], numbers[n % 3], n) for n in range(n_listed)]
    df = make_df(spark, "id bigint, text string, number bigint", input_rows)
    df = df.withColumn("at", timestamp_micros("id"))
    lookup_df = make_df(spark, "text string, number bigint, value int", lookup_rows)
    lookup_df = lookup_df.withColumn(
        "record", when(col("value") > 3, struct("value", "text"))
    )
    monkeypatch.setattr(packed, "_BLOCK_BYTES", 1)
    expected_df, actual_df = (
        lookup(df, lookup_df, KEYS, nulls_alike=nulls_alike, packed=use_packed)
        for use_packed in (False, True)
    )
    assert "MapInArrow" in get_physical_plan(actual_df)
    assert actual_df.dtypes == expected_df.dtypes and row_multiset(
        actual_df
    ) == row_multiset(expected_df)


def get_shuffle_bytes(plan):
    metric = plan.metrics().get("shuffleBytesWritten")
    children = plan.children()
    child_bytes = sum(
        get_shuffle_bytes(children.apply(n)) for n in range(children.size())
    )
    return child_bytes + (metric.get().value() if metric.isDefined() else 0)


def test_packed_wide_rows_use_under_half_the_shuffle_bytes(spark):
    ids_df = spark.range(40_000, numPartitions=2)
    payload_cols = [
        (F.hash("id", lit(n)) % 50).cast("string").alias(f"cell_{n}") for n in range(10)
    ]
    df = materialize(ids_df.select((col("id") % 997).alias("key"), *payload_cols))
    lookup_df = materialize(spark.range(900).select(col("id").alias("key"), "id"))
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    shuffle_bytes = []
    with session_settings(spark, settings):
        for use_packed in (False, True):
            plan = (
                lookup(df, lookup_df, ["key"], packed=use_packed)
                ._jdf.queryExecution()
                .executedPlan()
            )
            assert plan.execute().count() == 40_000
            shuffle_bytes.append(get_shuffle_bytes(plan))
    assert 0 < shuffle_bytes[1] < shuffle_bytes[0] / 2


def test_bucket_count_scales_with_table_size(spark):
    df = spark.range(10)
    bucket_counts = [
        packed._choose_bucket_count(df, spark.range(size))
        for size in (1 << 30, 10 << 30)
    ]
    assert bucket_counts[1] == 10 * bucket_counts[0]
