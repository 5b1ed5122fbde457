"""Tests that the Bloom filter has no false negatives and limits false positives."""

import pytest
from pyspark.sql.functions import lit, nullif

from feeledger.operators import sieve
from feeledger.operators.sieve import BloomFilter


@pytest.mark.parametrize(
    ("n_words", "most_strangers"), [(1 << 20, 0), (256, 200), (1, 9_000)]
)
def test_saturated_bloom_filter_has_no_false_negatives(
    spark, monkeypatch, n_words, most_strangers
):
    monkeypatch.setattr(sieve, "_MOST_WORDS", n_words)
    df = spark.range(10_000).withColumn("key", nullif("id", lit(0)).cast("string"))
    bloom_filter = BloomFilter.of(df.filter("id < 1000").select("key"))
    matched_ids = {
        row.id
        for row in bloom_filter.flag(df, ["key"], "passes").filter("passes").collect()
    }
    assert bloom_filter.words.count() <= n_words
    assert (
        matched_ids >= set(range(1_000)) and len(matched_ids) <= 1_000 + most_strangers
    )
