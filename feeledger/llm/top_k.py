"""Exact top-k maximum inner product search over vectors bucketed by norm.

Candidates are searched in descending norm order, in rounds of increasing size. A query's current
k-th best score, divided by its own norm and by a bucket's maximum norm, is the cosine threshold for
that bucket. This bounds a candidate's norm and restricts each of its coordinates to an interval.
Each query prunes each bucket by norm or by coordinate, whichever is cheaper, and the remaining
candidates are verified with exact inner products (Teflioudi, Gemulla and Mykytiuk, 2015).

Each task receives a tile of as many queries and candidates as fit in memory and builds the buckets
locally. A vector is therefore shuffled once per tile it belongs to, in the narrowest type that fits.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    desc,
    explode,
    floor,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    sqrt,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from feeledger.llm.arrays import concat_ranges
from feeledger.llm.steps import get_shuffle_partitions, stored_result
from feeledger.operators.ordering import number_rows
from feeledger.sources.scratch import materialize

_HITS_SCHEMA = "query long, vec_id long, score long"
_NO_SCORE = np.iinfo(np.int64).min

_INTEGER_BYTES = {"tinyint": 1, "smallint": 2, "int": 4, "bigint": 8}
_ROW_OVERHEAD_BYTES = 40
_MAX_TASKS = 200_000

_WAVE_GROWTH = 8
_FOCUS_COORDINATES = 4
_QUERIES_PER_BATCH = 128
_COMPONENTS_PER_BATCH = 1 << 20

# Scoring one pair individually costs about as much as this many pairs in a matrix multiplication.
_PICKED_PAIR_COST = 4

# Bounds are computed in floating point, so relax them by this fraction to absorb rounding error.
_TOLERANCE = 1e-6


class _SearchInput(NamedTuple):
    """A query or candidate DataFrame, its row count, and the number of rows that fit in a tile."""

    rows: DataFrame
    count: int
    per_tile: int


def quantize(vector: Column | str, scale: int) -> Column:
    """Multiply each component by ``scale`` and round down. Non-finite components become null."""

    def quantize_component(value: Column) -> Column:
        as_double = value.cast("double")
        return when(F.abs(as_double) < float("inf"), floor(as_double * scale))

    return transform(vector, quantize_component)


@stored_result
def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    block_rows: int = 2_048,
    tile_bytes: int = 16 << 20,
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` for each query's top ``k`` candidates.

    Both inputs need a ``vec_id`` and an integer ``vector``. Candidates with the query's own id are
    excluded; if fewer than ``k`` remain, all are returned. Ties go to the smaller id. Rows with a
    null id, vector or vector component are ignored. Shorter vectors are zero-padded. Neither
    queries nor candidates are deduplicated. If either input is empty, so is the result. The job
    fails if the norms are large enough that a score could overflow 64 bits.

    Args:
        block_rows: number of candidates per bucket, and of queries searched against it at once.
        tile_bytes: per-task memory budget for each input.
    """
    if k < 1 or block_rows < 1:
        raise ValueError("Need at least one result for a query and one row in a block")
    query_input, candidate_input = (
        _prepare_search_input(df, tile_bytes) for df in (queries, candidates)
    )
    norm_order = [desc("norm"), "vec_id"]
    ranked = materialize(
        number_rows(candidate_input.rows.drop("query"), [], norm_order, "rank")
    )
    offsets = [0]
    while offsets[-1] < candidate_input.count:
        offsets.append(
            min(max(block_rows, offsets[-1] * _WAVE_GROWTH), candidate_input.count)
        )
    max_norms = dict(
        ranked.filter((col("rank") - 1).isin(offsets)).select("rank", "norm").collect()
    )

    top_hits = queries.sparkSession.createDataFrame(
        [], f"{_HITS_SCHEMA}, rank int"
    ).limit(0)
    score_window = Window.partitionBy("query").orderBy(desc("score"), "vec_id")
    for start, end in pairwise(offsets):
        thresholds = top_hits.filter(col("rank") == k).select(
            "query", col("score").alias("least")
        )
        can_improve = zeroifnull("least") <= col("norm") * max_norms[start + 1] * (
            1 + _TOLERANCE
        )
        active_queries = materialize(
            query_input.rows.join(thresholds, "query", "left").filter(can_improve)
        )
        if not (n_active := active_queries.count()):
            break
        round_candidates = ranked.filter(col("rank").between(start + 1, end))
        hits = _search_tiles(
            _SearchInput(active_queries, n_active, query_input.per_tile),
            _SearchInput(round_candidates, end - start, candidate_input.per_tile),
            k,
            block_rows,
        )
        merged = (
            top_hits.drop("rank")
            .union(hits)
            .withColumn("rank", row_number().over(score_window))
        )
        top_hits = materialize(merged.filter(col("rank") <= k))
    query_ids = query_input.rows.select("query", col("vec_id").alias("query_id"))
    return top_hits.join(query_ids, "query").select(
        "query_id", "rank", "vec_id", "score"
    )


def _prepare_search_input(df: DataFrame, tile_bytes: int) -> _SearchInput:
    """Add a ``norm`` and a unique ``query`` id, drop invalid rows, and downcast the vectors."""
    squared_norm = aggregate(
        "vector", lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    with_norms = df.select(
        monotonically_increasing_id().alias("query"),
        col("vec_id").cast("long"),
        col("vector").cast("array<long>"),
        sqrt(squared_norm).alias("norm"),
        F.size("vector").alias("width"),
    )
    valid = materialize(with_norms).filter("vec_id IS NOT NULL AND norm IS NOT NULL")
    count, max_norm, max_width = valid.agg(
        F.count("*"), F.max("norm"), F.max("width")
    ).first()
    safe_dtypes = (
        dtype
        for dtype, size in _INTEGER_BYTES.items()
        if (max_norm or 0) < 256**size / 2 - 1
    )
    dtype = next(safe_dtypes, "bigint")
    downcast = valid.withColumn("vector", col("vector").cast(f"array<{dtype}>")).drop(
        "width"
    )
    row_bytes = (max_width or 0) * _INTEGER_BYTES[dtype] + _ROW_OVERHEAD_BYTES
    return _SearchInput(downcast, count, ceil(tile_bytes / row_bytes))


def _search_tiles(
    queries: _SearchInput, candidates: _SearchInput, k: int, block_rows: int
) -> DataFrame:
    """Return each query's top ``k`` hits per tile that meet its score threshold, ``least``."""
    n_query_parts, n_candidate_parts = _choose_grid_shape(
        (queries, candidates), get_shuffle_partitions(queries.rows), block_rows
    )

    def replicate_to_tiles(df: DataFrame, first: Column, count: int, step: int):
        tile = explode(
            sequence(first, first + (count - 1) * step, lit(step).cast("long"))
        )
        n_tasks = min(2 * n_query_parts * n_candidate_parts, _MAX_TASKS)
        return df.withColumn("tile", tile).repartition(n_tasks, "tile").groupBy("tile")

    def search_tile(query_table: pa.Table, candidate_table: pa.Table) -> pa.Table:
        sorted_candidates = candidate_table.sort_by(
            [("norm", "descending"), ("vec_id", "ascending")]
        )
        buckets, blocks = (
            list(filter(len, table.combine_chunks().to_batches(block_rows)))
            for table in (sorted_candidates, query_table)
        )
        hits = _concat_hits(_search_block(block, buckets, k) for block in blocks)
        return pa.table(dict(zip(("query", "vec_id", "score"), hits)))

    query_part = pmod(xxhash64("query"), n_query_parts)
    query_tiles = replicate_to_tiles(
        queries.rows, query_part * n_candidate_parts, n_candidate_parts, step=1
    )
    candidate_tiles = replicate_to_tiles(
        candidates.rows,
        col("rank") % n_candidate_parts,
        n_query_parts,
        step=n_candidate_parts,
    )
    return query_tiles.cogroup(candidate_tiles).applyInArrow(search_tile, _HITS_SCHEMA)


def _choose_grid_shape(
    sides: tuple[_SearchInput, _SearchInput], n_tasks: int, block_rows: int
) -> list[int]:
    """Choose the fewest partitions per side that fit in memory and provide work for all tasks."""
    shape = [ceil(side.count / side.per_tile) for side in sides]
    while shape[0] * shape[1] < n_tasks:
        sizes = [side.count / n_parts for side, n_parts in zip(sides, shape)]
        if max(sizes) <= block_rows:
            break
        shape[sizes.index(max(sizes))] += 1
    return shape


def _search_block(
    block: pa.RecordBatch, buckets: Iterable[pa.RecordBatch], k: int
) -> np.ndarray:
    """Return a block's top hits as (queries, ids, scores), raising thresholds after each bucket."""
    query_ids = block["vec_id"].to_numpy()
    top_hits = _concat_hits([])
    thresholds = block["least"].fill_null(_NO_SCORE + 1).to_numpy().copy()
    for bucket in buckets:
        norms = bucket["norm"].to_numpy()
        ids = bucket["vec_id"].to_numpy()
        min_norms = (
            np.maximum(thresholds, 0)
            / np.maximum(block["norm"].to_numpy(), 1)
            * (1 - _TOLERANCE)
        )
        if min_norms.min() > norms[0]:
            break
        queries, candidates = _to_padded_matrices(block["vector"], bucket["vector"])
        scan_counts, pairs = _prune_bucket(queries, min_norms, candidates, norms)
        hits = [top_hits]

        scan_rows = np.flatnonzero(scan_counts)
        for rows in _iter_batches(
            scan_rows[np.argsort(min_norms[scan_rows])], _QUERIES_PER_BATCH
        ):
            count = scan_counts[rows[0]]
            scores = _inner_products(queries[rows], candidates[:count])
            cutoffs = thresholds[rows]
            scores[query_ids[rows, None] == ids[:count]] = _NO_SCORE
            if count > k:
                cutoffs = np.maximum(cutoffs, np.partition(scores, -k, axis=1)[:, -k])
            row, column = np.nonzero(scores >= cutoffs[:, None])
            hits.append(
                _best(np.stack([rows[row], ids[column], scores[row, column]]), k)[0]
            )

        for pair_batch in _iter_batches(
            pairs, ceil(_COMPONENTS_PER_BATCH / queries.shape[1])
        ):
            rows, columns = pair_batch.T
            scores = _inner_products(
                queries[rows, None], candidates[columns, None]
            ).reshape(-1)
            is_hit = (scores >= thresholds[rows]) & (query_ids[rows] != ids[columns])
            hits.append(_best(np.stack([rows, ids[columns], scores])[:, is_hit], k)[0])

        top_hits, (full_rows, _, kth_scores) = _best(_concat_hits(hits), k)
        thresholds[full_rows] = kth_scores
    return np.stack([block["query"].to_numpy()[top_hits[0]], *top_hits[1:]])


def _prune_bucket(
    queries: np.ndarray,
    min_norms: np.ndarray,
    candidates: np.ndarray,
    norms: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Prune a bucket of candidates sorted by descending norm.

    ``min_norms`` is each query's score threshold divided by its norm. Returns the number of
    candidates to scan for each query that prunes by norm, and the remaining (query, candidate)
    pairs for the queries that prune by coordinate.
    """
    scan_counts = np.searchsorted(-norms, -min_norms, "right")

    # Two vectors' angles to any axis differ by at most the angle between them. The angles for all
    # axes share one sorted array, offset by 2 * pi per axis.
    angles = (
        _axis_angles(candidates) + 2 * np.pi * np.arange(candidates.shape[1])
    ).T.reshape(-1)
    order = np.argsort(angles)
    focus_axes = np.argsort(-np.abs(queries), axis=1)[:, :_FOCUS_COORDINATES]
    query_angles = (
        np.take_along_axis(_axis_angles(queries), focus_axes, axis=1)
        + 2 * np.pi * focus_axes
    )
    max_angle = (
        np.arccos(np.minimum(min_norms / max(norms[0], 1), 1))[:, None] + _TOLERANCE
    )
    lows, highs = np.searchsorted(
        angles[order], [query_angles - max_angle, query_angles + max_angle]
    )
    tightest = np.arange(len(queries)), np.argmin(highs - lows, axis=1)
    lows, counts = lows[tightest], (highs - lows)[tightest]

    coord_rows = np.flatnonzero(
        (min_norms > 0) & (_PICKED_PAIR_COST * counts < scan_counts)
    )
    scan_counts[coord_rows] = 0
    rows = np.repeat(coord_rows, counts[coord_rows])
    columns = order[concat_ranges(lows[coord_rows], counts[coord_rows])] % len(
        candidates
    )

    # By Cauchy-Schwarz, the non-focus axes contribute at most the product of the residual norms.
    query_coords = np.cos(query_angles[rows])
    candidate_coords = candidates[columns[:, None], focus_axes[rows]] / np.maximum(
        norms[columns, None], 1
    )
    residuals_sq = [
        np.maximum(1 - np.sum(coords**2, axis=1), 0)
        for coords in (query_coords, candidate_coords)
    ]
    max_cosines = (
        np.sum(query_coords * candidate_coords, axis=1)
        + np.sqrt(residuals_sq[0] * residuals_sq[1])
        + _TOLERANCE
    )
    is_feasible = max_cosines * norms[columns] >= min_norms[rows]
    return scan_counts, np.column_stack([rows, columns])[is_feasible]


def _concat_hits(hits: Iterable[np.ndarray]) -> np.ndarray:
    return np.concatenate([np.empty((3, 0), np.int64), *hits], axis=1)


def _best(hits: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each query's top ``k`` hits and its k-th hit, given hits as (queries, ids, scores)."""
    hits = hits[:, np.lexsort((hits[1], -hits[2], hits[0]))]
    ranks = np.arange(1, hits.shape[1] + 1) - np.searchsorted(hits[0], hits[0])
    return hits[:, ranks <= k], hits[:, ranks == k]


def _iter_batches(rows: np.ndarray, size: int) -> Iterator[np.ndarray]:
    return (rows[start : start + size] for start in range(0, len(rows), size))


def _to_padded_matrices(*arrays: pa.ListArray) -> Iterator[np.ndarray]:
    all_lengths = [vectors.value_lengths().to_numpy() for vectors in arrays]
    width = max(lengths.max(initial=1) for lengths in all_lengths)
    for vectors, lengths in zip(arrays, all_lengths):
        matrix = np.zeros((len(vectors), width), np.int64)
        matrix[np.arange(width) < lengths[:, None]] = vectors.flatten()
        yield matrix


def _norms(vectors: np.ndarray) -> np.ndarray:
    return np.linalg.norm(vectors, axis=-1)


def _axis_angles(matrix: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(matrix / np.maximum(_norms(matrix), 1)[:, None], -1, 1))


def _inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute exact inner products, using floating point when lossless and integers otherwise."""
    bound = _norms(left).max() * _norms(right).max() * (1 + _TOLERANCE)
    if bound >= 2.0**63:
        raise OverflowError("These vectors are too long for 64-bit scores")
    if bound >= 2.0**53:
        return left @ right.mT
    return (left.astype(np.float64) @ right.mT.astype(np.float64)).astype(np.int64)
