"""Shard assignment matches a global sort regardless of sampling and uses no Python UDFs."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import length, lit, xxhash64

from feeledger.llm.sharding import assign_shards, write_shards
from tests.llm.corpus import documents, make_edge_case_rows
from tests.support.tables import row_multiset


def compute_expected(rows: list[tuple], n_shards: int) -> Counter:
    def nulls_first_key(row: tuple) -> tuple:
        return (
            row[1] is not None,
            (row[1] or "").encode(),
            row[0] is not None,
            row[0] or 0,
        )

    def row_size(row: tuple) -> int:
        return max(len(row[1] or ""), 1)

    expected = Counter()
    shard_counts = Counter()
    offset = 0
    total_size = sum(map(row_size, rows))
    for row in sorted(rows, key=nulls_first_key):
        shard = (2 * offset + row_size(row)) * n_shards // (2 * total_size)
        expected[*row, shard, shard_counts[shard]] += 1
        shard_counts[shard] += 1
        offset += row_size(row)
    return expected


def make_skewed_rows() -> list[tuple]:
    rng = random.Random(1)
    random_rows = [
        (n, f"{rng.random()}" * int(rng.paretovariate(1.5))) for n in range(2_000)
    ]
    return random_rows + [(7, "one row, a third of the table")] * 1_000


@pytest.mark.parametrize(
    ("rows", "n_shards", "overfull"),
    [
        (make_skewed_rows(), 5, 2.0),
        (make_skewed_rows(), 5, 1.05),
        (make_edge_case_rows(), 24, 2.0),
    ],
    ids=["skewed", "subdivided", "odd"],
)
def test_shards_match_global_sort(spark, rows, n_shards, overfull):
    docs = documents(spark, rows).withColumn("slot", lit("replaced"))
    sharded = assign_shards(
        docs, ["text", "doc_id"], length("text"), n_shards, overfull
    )
    assert row_multiset(sharded, "doc_id", "text", "shard", "slot") == compute_expected(
        rows, n_shards
    )
    assert row_multiset(sharded.drop("shard", "slot")) == row_multiset(
        docs.drop("slot")
    )


def test_written_shards_read_back_in_slot_order(spark, tmp_path):
    sharded = assign_shards(spark.range(500), [xxhash64("id")], lit(1), 4)
    write_shards(sharded, str(tmp_path / "shards"))
    assert row_multiset(
        spark.read.parquet(str(tmp_path / "shards")), "id", "shard", "slot"
    ) == row_multiset(sharded)
    files = sorted((tmp_path / "shards/shard=2").glob("*.parquet"))
    slots = [
        row.slot for path in files for row in spark.read.parquet(str(path)).collect()
    ]
    assert slots == list(range(125))
