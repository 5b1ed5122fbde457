"""Pruned top-k search matches brute-force scoring of all pairs."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from feeledger.llm.top_k import (
    _search_block,
    _prune_bucket,
    quantize,
    top_inner_products,
)
from tests.support.tables import row_multiset

VECTORS_SCHEMA = "vec_id long, vector array<long>, rank string"


def compute_expected(queries: list[tuple], candidates: list[tuple], k: int) -> Counter:
    def drop_nulls(rows: list[tuple]) -> list[tuple]:
        return [row for row in rows if None not in row and None not in row[1]]

    expected = Counter()
    for query_id, query in drop_nulls(queries):
        others = (row for row in drop_nulls(candidates) if row[0] != query_id)
        scored = sorted(
            (-sum(map(math.prod, zip(query, vector))), n) for n, vector in others
        )
        expected.update(
            (query_id, rank, n, -neg_score)
            for rank, (neg_score, n) in enumerate(scored[:k], 1)
        )
    return expected


def found(
    spark, queries: list[tuple], candidates: list[tuple], k: int, **options
) -> Counter:
    tables = ([(*row, "clashes") for row in rows] for rows in (queries, candidates))
    dfs = (spark.createDataFrame(rows, VECTORS_SCHEMA) for rows in tables)
    return row_multiset(top_inner_products(*dfs, k, **options))


@pytest.mark.parametrize(
    "length_spread", [0.02, 1.0], ids=["like lengths", "unlike lengths"]
)
def test_search_matches_brute_force(spark, length_spread):
    rng = np.random.default_rng(1)
    centroids = rng.normal(size=(12, 8))
    directions = centroids[rng.integers(12, size=500)] + rng.normal(0, 0.15, (500, 8))
    scales = rng.lognormal(4, length_spread, 500) / np.linalg.norm(directions, axis=1)
    vectors = (directions * scales[:, None]).astype(int).tolist()
    rows = list(enumerate(vectors + [vectors[0]] * 200))
    actual = found(spark, rows[::7], rows, 5, block_rows=40, tile_bytes=4_000)
    assert actual == compute_expected(rows[::7], rows, 5)


def test_search_handles_edge_case_vectors(spark):
    rows = [
        (1, None),
        (2, [1, None]),
        (None, [5, 5]),
        (3, []),
        (4, [0, 0]),
        (5, [-3, 1, 4]),
    ]
    rows += [
        (6, [2]),
        (7, [1, 1]),
        (7, [1, 1]),
        (8, [2**30 + 1, 3]),
        (9, [2**30 + 1, -1]),
    ]
    assert found(spark, rows, rows, 20, block_rows=3) == compute_expected(
        rows, rows, 20
    )


def test_selects_cheaper_pruning_strategy_per_query():
    candidates = np.array([[100, 0], *[[0, 90]] * 20, [60, 0], [10, 0]])
    queries = np.array([[5, 0], [0, 5], [5, 0], [5, 0]])
    thresholds = np.array([50.0, 70, 95, 101])
    scan_counts, pairs = _prune_bucket(
        queries, thresholds, candidates, np.linalg.norm(candidates, axis=1)
    )
    assert list(scan_counts) == [0, 21, 1, 0] and pairs.tolist() == [[0, 0], [0, 21]]


def make_record_batch(rows: list[tuple]) -> pa.RecordBatch:
    ids, vectors = map(list, zip(*rows))
    norms = np.linalg.norm(vectors, axis=1)
    nulls = pa.nulls(len(ids), pa.int64())
    columns = {
        "query": ids,
        "vec_id": ids,
        "vector": vectors,
        "norm": norms,
        "least": nulls,
    }
    return pa.record_batch(columns).sort_by([("norm", "descending")])


@pytest.mark.parametrize("width", [1, 2, 3, 6, 12])
@pytest.mark.parametrize("scale", [2, 1_000])
def test_pruning_preserves_hits_and_ties(width, scale):
    directions = np.random.default_rng(width).normal(size=(600, width)) ** 3
    vectors = np.rint(scale * directions / np.linalg.norm(directions, axis=1)[:, None])
    rows = list(enumerate(vectors.astype(int).tolist()))
    hits = _search_block(
        make_record_batch(rows[::9]),
        pa.table(make_record_batch(rows)).to_batches(100),
        3,
    )
    expected = {
        (query, vec_id, score)
        for query, _, vec_id, score in compute_expected(rows[::9], rows, 3)
    }
    assert set(zip(*hits.tolist())) == expected


def test_search_raises_on_potential_score_overflow():
    batch = make_record_batch([(1, [2**32, 0]), (2, [2**32, 1])])
    with pytest.raises(OverflowError):
        _search_block(batch, [batch], 1)


def test_quantize_rounds_down_and_maps_non_finite_values_to_null(spark):
    values = [0.51, -0.001, None, math.nan, -math.inf]
    row = (
        spark.createDataFrame([(values,)], "v array<float>")
        .select(quantize("v", 64))
        .first()
    )
    assert row[0] == [32, -1, None, None, None]
