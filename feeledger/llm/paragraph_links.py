"""Verify paragraphs that share a bucket by exact Jaccard similarity, and cluster the matches.

Small buckets are compared pairwise. An oversized bucket holds either templated pages, which mostly
fall below the threshold, or near-duplicates, which mostly reach it. Both take linear work. Similar
paragraphs must share one of their rarest shingles (prefix filtering, after Bayardo, Ma and Srikant,
2007), which separates templated pages. Near-duplicates are connected through a single block.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import chain
from math import ceil

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Accumulator
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    bool_or,
    col,
    collect_list,
    collect_set,
    desc,
    explode,
    floor,
    length,
    lit,
    row_number,
    sort_array,
    struct,
    when,
)

from feeledger.llm.arrays import iter_row_batches, append_columns
from feeledger.llm.clusters import (
    EDGE_SCHEMA,
    components,
    group_into_blocks,
    build_spanning_forest,
)
from feeledger.llm.steps import get_shuffle_partitions, stored_result, join_block_pairs
from feeledger.operators.components import replace_with_roots
from feeledger.operators.joins import lookup
from feeledger.sources.scratch import materialize

_MAX_HASHES = 64
_SHINGLE_BATCH_SIZE = 4_096

# Up to this many pairs are cheaper to process directly than with matrices or a spanning forest.
_SMALL_PAIR_COUNT = 36

# A paragraph's weight towards its block size increases by one per this many bytes.
_BYTES_PER_WEIGHT_UNIT = 4_096

# Near-duplicates compress so well that file size is a poor estimate of the work per task.
_TASK_BYTES = 2 << 20
_MAX_TASKS = 200_000

# Tolerance added to overlap ratios to allow for floating-point rounding.
_EPSILON = 1e-9


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate criteria, and the required recall for pairs exactly at the threshold.

    Words are split on ASCII whitespace, and A-Z is lower-cased. A paragraph shorter than a
    shingle counts as one shingle. Exact duplicates are always found.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    recall: float = 0.999

    def banding(self) -> tuple[int, int]:
        """Return the most selective (bands, rows per band) meeting the recall within 64 hashes."""
        for rows_per_band in range(_MAX_HASHES, 0, -1):
            for n_bands in range(1, _MAX_HASHES // rows_per_band + 1):
                if 1 - (1 - self.threshold**rows_per_band) ** n_bands >= self.recall:
                    return n_bands, rows_per_band
        raise ValueError(
            f"No banding finds {self.recall} of the pairs at {self.threshold}"
        )


def deduplicate_buckets(collisions: DataFrame) -> DataFrame:
    """Return ``bucket`` and ``node`` rows, keeping one bucket per distinct set of members."""
    members = materialize(collisions.distinct())
    fingerprints = members.groupBy("bucket").agg(bit_xor("node").alias("all_nodes"))
    unique_buckets = fingerprints.groupBy("all_nodes").agg(
        F.min("bucket").alias("bucket")
    )
    return lookup(members, unique_buckets.select("bucket"), ["bucket"], "left_semi")


def find_verified_components(
    members: DataFrame,
    node_texts: DataFrame,
    config: SimilarityConfig,
    block_size: int,
    compared: Accumulator | None = None,
) -> DataFrame:
    """Return the connected components of all similar node pairs that share a bucket.

    Nodes left in an oversized bucket after prefix filtering are first compared with one core block.
    Only those still outside the bucket's largest component are then compared with all its blocks.
    """
    item = struct("node", "words")

    def build_blocks(df: DataFrame) -> DataFrame:
        texts = materialize(
            df.select("bucket", "is_core", "node").join(node_texts, "node")
        )
        return materialize(
            group_into_blocks(
                texts, ["bucket", "is_core"], item, block_size, _compute_size_weight()
            )
        )

    def find_edges(pairs: DataFrame) -> DataFrame:
        return pairs.mapInArrow(
            lambda batches: _verify_block_pairs(batches, config, compared), EDGE_SCHEMA
        )

    blocks = build_blocks(members.withColumn("is_core", lit(True)))
    n_tasks = _estimate_num_tasks(blocks.select(explode("items.words").alias("words")))

    def find_edges_within_blocks(df: DataFrame) -> DataFrame:
        first_node = col("items")[0]["node"]
        return find_edges(df.repartition(n_tasks, "bucket", first_node).select("items"))

    single_blocks = blocks.filter("n_blocks = 1").select("bucket", "items")
    oversized_members = blocks.filter("n_blocks > 1").select(
        "bucket", explode("items.node").alias("node")
    )
    if oversized_members.isEmpty():
        return components(find_edges_within_blocks(single_blocks))

    member_texts = node_texts.join(oversized_members, "node", "left_semi").repartition(
        n_tasks, "node"
    )
    split_buckets, remaining_nodes = _split_oversized_buckets(
        _build_prefix_buckets(member_texts, config), block_size
    )
    single_blocks = single_blocks.union(
        split_buckets.join(node_texts, "node").groupBy("bucket").agg(collect_list(item))
    )
    if remaining_nodes.isEmpty():
        return components(find_edges_within_blocks(single_blocks))

    oversized_members = oversized_members.join(remaining_nodes, "node")
    remaining_blocks = build_blocks(oversized_members)
    single_blocks = single_blocks.union(
        remaining_blocks.filter("is_core AND block > 0").select(single_blocks.columns)
    )
    first_block_pairs = _build_block_pairs(
        remaining_blocks, remaining_blocks.filter("is_core AND block = 0")
    )
    roots = components(
        find_edges_within_blocks(single_blocks).union(find_edges(first_block_pairs))
    )

    oversized_members = materialize(
        replace_with_roots(
            oversized_members.withColumn("root", col("node")), "root", roots
        )
    )
    component_sizes = oversized_members.groupBy("bucket", "root").count()
    largest_components = component_sizes.groupBy("bucket").agg(
        F.max(struct("count", "root"))["root"].alias("main")
    )
    unmerged_blocks = build_blocks(
        lookup(oversized_members, largest_components, ["bucket"]).filter("root != main")
    )
    return components(
        roots.union(find_edges(_build_block_pairs(unmerged_blocks, remaining_blocks)))
    )


def _compute_size_weight() -> Column:
    return (1 + floor(length("words") / _BYTES_PER_WEIGHT_UNIT)).alias("weight")


def _estimate_num_tasks(paragraphs: DataFrame) -> int:
    n_bytes = paragraphs.agg(F.sum(length("words"))).first()[0] or 0
    return max(
        get_shuffle_partitions(paragraphs), min(ceil(n_bytes / _TASK_BYTES), _MAX_TASKS)
    )


@stored_result
def _build_prefix_buckets(paragraphs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Assign each ``node`` a ``bucket`` per shingle that could be the rarest a similar pair shares.

    Such a pair can overlap only in that shingle and more frequent ones. These must cover at least
    the threshold fraction of both paragraphs, and a higher fraction of the smaller one. ``is_core``
    marks nodes that could be the smaller one. Hash collisions only add candidate buckets.
    """

    def hash_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in iter_row_batches(batches):
            shingle_sets = _build_shingle_sets(texts, config.shingle_words)
            sizes = np.array(list(map(len, shingle_sets)))
            shingle_bytes = map(b" ".join, chain(*shingle_sets))
            hashes = np.fromiter(
                map(xxhash.xxh3_64_intdigest, shingle_bytes), np.uint64
            ).view(np.int64)
            row_indices = np.repeat(np.arange(len(shingle_sets)), sizes)
            yield append_columns(
                batch.take(row_indices), size=sizes[row_indices], bucket=hashes
            )

    texts = paragraphs.select(
        "node", _compute_size_weight(), col("words").alias("text")
    )
    schema = "node long, weight long, size long, bucket long"
    shingles = materialize(texts.mapInArrow(hash_shingles, schema))
    shared_shingles = shingles.groupBy("bucket").count().filter(col("count") > 1)
    frequency_window = Window.partitionBy("node").orderBy(desc("count"), "bucket")
    max_overlap = col("share") + _EPSILON
    threshold = config.threshold
    return (
        lookup(shingles, shared_shingles, ["bucket"], "inner")
        .withColumn("share", row_number().over(frequency_window) / col("size"))
        .filter(max_overlap >= threshold)
        .select(
            "bucket",
            "node",
            "weight",
            (max_overlap >= 2 * threshold / (1 + threshold)).alias("is_core"),
        )
    )


def _split_oversized_buckets(
    prefixes: DataFrame, block_size: int
) -> tuple[DataFrame, DataFrame]:
    """Return the prefix buckets that fit in one block, and the nodes of those that do not."""
    has_candidates = bool_or("is_core") & (F.count("*") > 1)
    is_oversized = when(has_candidates, F.sum("weight") > block_size).alias(
        "is_crowded"
    )
    candidate_buckets = prefixes.groupBy("bucket").agg(is_oversized).dropna()
    members = materialize(lookup(prefixes, candidate_buckets, ["bucket"], "inner"))
    oversized_buckets = members.filter("is_crowded")
    small_buckets = members.filter("NOT is_crowded")
    remaining_nodes = materialize(
        oversized_buckets.groupBy("node").agg(bool_or("is_core").alias("is_core"))
    )
    # Skip buckets of only remaining core nodes, which are compared in the oversized buckets anyway.
    is_needed = bool_or(~col("stays_in_core").eqNullSafe(True)).alias("is_needed")
    node_groups = (
        small_buckets.join(
            remaining_nodes.toDF("node", "stays_in_core"), "node", "left"
        )
        .groupBy("bucket")
        .agg(sort_array(collect_set("node")).alias("nodes"), is_needed)
        .filter("is_needed")
        .select("nodes")
        .distinct()
    )
    return (
        node_groups.selectExpr("xxhash64(nodes) AS bucket", "explode(nodes) AS node"),
        remaining_nodes,
    )


def _build_block_pairs(left_blocks: DataFrame, right_blocks: DataFrame) -> DataFrame:
    """Pair same-bucket blocks as ``items`` and ``others``, where at least one is a core block."""
    columns = ("bucket", "is_core", "block", "items")
    left = left_blocks.select(*columns)
    right = right_blocks.select(*columns).toDF(
        "bucket", "other_is_core", "other", "others"
    )
    pairs = left.drop("items").join(right.drop("others"), "bucket")
    return join_block_pairs(
        pairs.filter("is_core OR other_is_core"), left, right
    ).select("items", "others")


def _verify_block_pairs(
    batches: Iterator[pa.RecordBatch],
    config: SimilarityConfig,
    compared: Accumulator | None,
) -> Iterator[pa.RecordBatch]:
    """Yield ``EDGE_SCHEMA`` batches of matches within each row's one block, or between its two."""
    for batch in batches:
        edges = []
        for row in zip(*batch.columns):
            nodes = [block.values.field("node").to_numpy() for block in row]
            texts = [block.values.field("words").to_pylist() for block in row]
            shingle_sets = [
                _build_shingle_sets(block, config.shingle_words) for block in texts
            ]
            left, right = np.nonzero(
                _compute_jaccard(shingle_sets[0], shingle_sets[-1]) >= config.threshold
            )
            endpoints = nodes[0][left], nodes[-1][right]
            edges.append(
                endpoints
                if len(left) <= _SMALL_PAIR_COUNT
                else build_spanning_forest(*endpoints).columns
            )
            if compared is not None:
                compared.add(len(shingle_sets[0]) * len(shingle_sets[-1]))
        yield build_spanning_forest(*map(np.concatenate, zip(*edges)))


def _build_shingle_sets(paragraphs: Iterable[bytes], shingle_words: int) -> list[set]:
    tokenized = map(bytes.split, paragraphs)
    return [
        set(zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))))
        for words in tokenized
    ]


def _compute_jaccard(left: Sequence[set], right: Sequence[set]) -> np.ndarray:
    """Compute pairwise Jaccard similarities, exact except when a set is compared with itself."""
    if len(left) * len(right) <= _SMALL_PAIR_COUNT:
        intersections = np.array(
            [[len(left_set & right_set) for right_set in right] for left_set in left]
        )
    else:
        intersections = _compute_intersection_sizes(left, right)
    return intersections / (
        np.add.outer(list(map(len, left)), list(map(len, right))) - intersections
    )


def _compute_intersection_sizes(
    left: Sequence[set], right: Sequence[set]
) -> np.ndarray:
    """Count overlaps of different sets by multiplying incidence matrices of shared shingles."""
    if left is right:
        shared_shingles = [
            shingle for shingle, count in Counter(chain(*left)).items() if count > 1
        ]
    else:
        shared_shingles = list(set().union(*left) & set().union(*right))
    intersections = np.zeros((len(left), len(right)))
    for start in range(0, len(shared_shingles), _SHINGLE_BATCH_SIZE):
        batch = shared_shingles[start : start + _SHINGLE_BATCH_SIZE]
        column_index = dict(zip(batch, range(len(batch))))
        matrix = _build_incidence_matrix(left, column_index)
        intersections += (
            matrix
            @ (
                matrix
                if left is right
                else _build_incidence_matrix(right, column_index)
            ).T
        )
    return intersections


def _build_incidence_matrix(
    shingle_sets: Sequence[set], column_index: dict
) -> np.ndarray:
    matrix = np.zeros((len(shingle_sets), len(column_index)), np.float32)
    vocabulary = set(column_index)
    for row, shingles in zip(matrix, shingle_sets):
        row[list(map(column_index.__getitem__, shingles & vocabulary))] = 1
    return matrix
