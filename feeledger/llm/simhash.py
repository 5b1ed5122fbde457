"""Detect near-duplicate documents using SimHash and multi-index hashing.

Fingerprints within a small Hamming distance are closer still in at least one segment. Each
segment is indexed in its own table, which every fingerprint probes for values in a small Hamming
ball around its own segment value. Candidates are then verified on all 64 bits (Norouzi, Punjani
and Fleet, 2012). The search has no false negatives.
"""

from __future__ import annotations

from itertools import combinations, islice, repeat
from math import comb
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    col,
    exists,
    explode,
    lit,
    posexplode,
    shiftrightunsigned,
)

from feeledger.llm.arrays import iter_row_batches, append_columns
from feeledger.llm.clusters import (
    EDGE_SCHEMA,
    components,
    group_into_blocks,
    build_spanning_forest,
)
from feeledger.llm.steps import (
    DOCUMENT_KEY,
    build_corpus_sort_key,
    select_keyed_texts,
    stored_result,
    wrap_rows_with_key,
)
from feeledger.operators.components import replace_with_roots
from feeledger.operators.joins import lookup, with_group_aggregates
from feeledger.sources.scratch import materialize

_FINGERPRINT_BITS = 64
_HASH_SEED = 42
_SHINGLE_BATCH_SIZE = 1 << 15

# Shuffling one probe costs about as much as verifying this many matches.
_PROBE_COST = 30


class _Segment(NamedTuple):
    shift: int
    width: int
    radius: int


@stored_result
def simhash_groups(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    segments: int | None = None,
    block_size: int = 512,
) -> DataFrame:
    """Return ``doc_id``, ``text_hash``, ``fingerprint``, ``component_id`` and ``is_first`` per row.

    Text is tokenized on ASCII whitespace, and A-Z is lowercased. A text shorter than a shingle
    counts as one shingle. Null or blank text gets fingerprint 0 and is matched like any other.
    ``component_id`` is the minimum id in the connected component formed by edges with Hamming
    distance at most ``max_distance``, and is null only if all ids in the component are null.
    ``is_first`` flags the document with that id. Duplicate rows get the same result, and empty
    input returns no rows. Each text is read in full by a single task, with memory linear in its
    length.

    Args:
        segments: number of index tables. Defaults to the cheapest for the corpus size. Does not
            affect the result.
        block_size: index buckets with more fingerprints than this are split into blocks.
    """
    if (
        shingle_words < 1
        or not 0 <= max_distance < _FINGERPRINT_BITS
        or not 2 <= (segments or 2) <= _FINGERPRINT_BITS
    ):
        raise ValueError(
            "Need a positive shingle length, under 64 bits, and 2 to 64 segments"
        )

    def add_fingerprints(batches):
        for batch, texts in iter_row_batches(batches):
            values = b"".join(
                _compute_fingerprint(text, shingle_words) for text in texts
            )
            yield append_columns(batch, fingerprint=np.frombuffer(values, "<i8"))

    fingerprints = materialize(
        select_keyed_texts(docs).mapInArrow(
            add_fingerprints, "doc_id long, text_hash long, fingerprint long"
        )
    )
    distinct = materialize(
        fingerprints.groupBy("fingerprint").agg(
            F.min(build_corpus_sort_key()).alias("own")
        )
    )
    segment_specs = _build_segments(
        segments or _choose_segment_count(distinct.count(), max_distance), max_distance
    )
    roots = components(
        _build_similarity_edges(
            distinct.select("fingerprint"), segment_specs, max_distance, block_size
        )
    )

    with_root = materialize(
        replace_with_roots(
            distinct.withColumn("root", col("fingerprint")), "root", roots
        )
    )
    representatives = with_group_aggregates(
        with_root, ["root"], F.min("own").alias("first")
    )
    return lookup(
        fingerprints, representatives.select("fingerprint", "first"), ["fingerprint"]
    ).select(
        *fingerprints.columns,
        col("first.doc_id").alias("component_id"),
        (build_corpus_sort_key() == col("first")).alias("is_first"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep one row per :func:`simhash_groups` group, preserving all columns.

    The row with the lowest ``doc_id`` is kept. Ties on both id and text are broken arbitrarily.
    """
    representatives = simhash_groups(docs, shingle_words, max_distance).filter(
        "is_first"
    )
    keys_to_keep = representatives.select(DOCUMENT_KEY).distinct()
    deduplicated = lookup(
        wrap_rows_with_key(docs),
        keys_to_keep,
        DOCUMENT_KEY,
        "left_semi",
        nulls_alike=True,
    )
    if representatives.count() > keys_to_keep.count():
        deduplicated = deduplicated.dropDuplicates(DOCUMENT_KEY)
    return deduplicated.select("row.*")


def _compute_fingerprint(text: bytes, shingle_words: int) -> bytes:
    """Return the little-endian SimHash: the bits set in more than half of the shingle hashes."""
    words = text.lower().split()
    shifted = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    hashes = map(
        xxhash.xxh64_intdigest, map(b" ".join, zip(*shifted)), repeat(_HASH_SEED)
    )
    bit_counts = np.zeros(_FINGERPRINT_BITS, np.int64)
    n_shingles = 0
    while len(chunk := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), "<u8")):
        bit_counts += (
            np.unpackbits(chunk.view(np.uint8))
            .reshape(-1, _FINGERPRINT_BITS)
            .sum(axis=0, dtype=np.uint16)
        )
        n_shingles += len(chunk)
    return np.packbits(2 * bit_counts > n_shingles).tobytes()


def _build_segments(count: int, max_distance: int) -> list[_Segment]:
    """Build segments so that any pair within ``max_distance`` is within some segment's radius."""
    bounds = [_FINGERPRINT_BITS * index // count for index in range(count + 1)]
    return [
        _Segment(
            bounds[index],
            bounds[index + 1] - bounds[index],
            (max_distance - index) // count,
        )
        for index in range(min(count, max_distance + 1))
    ]


def _choose_segment_count(n_fingerprints: int, max_distance: int) -> int:
    """Return the segment count with the lowest estimated cost.

    Wide segments need more probes, while narrow ones produce more false-positive candidates.
    """

    def estimate_cost(count: int) -> float:
        return sum(
            comb(width, n_flips) * (_PROBE_COST + n_fingerprints / 2**width)
            for _, width, radius in _build_segments(count, max_distance)
            for n_flips in range(radius + 1)
        )

    return min(range(2, max(max_distance, 1) + 2), key=estimate_cost)


def _build_similarity_edges(
    fingerprints: DataFrame,
    segment_specs: list[_Segment],
    max_distance: int,
    block_size: int,
) -> DataFrame:
    """Build edges that connect all near-duplicate fingerprints without emitting every pair."""
    segment_values = fingerprints.select(
        "fingerprint",
        posexplode(array(*map(_extract_segment_bits, segment_specs))).alias(
            "segment", "value"
        ),
    )
    index_table = group_into_blocks(
        segment_values, ["segment", "value"], col("fingerprint"), block_size
    )

    # Hamming distance is symmetric, so only probe from the larger of two segment values.
    flip_masks = array(*map(_build_hamming_ball_masks, segment_specs))[col("segment")]
    probe_value = col("value").bitwiseXOR(col("flips"))
    probes = (
        segment_values.withColumn("flips", explode(flip_masks))
        .filter(probe_value <= col("value"))
        .select("fingerprint", "segment", probe_value.alias("value"))
    )

    def is_neighbor(other: Column) -> Column:
        return bit_count(other.bitwiseXOR(col("fingerprint"))).between(1, max_distance)

    return (
        lookup(probes, materialize(index_table), ["segment", "value"], "inner")
        .filter(exists("items", is_neighbor))
        .select("fingerprint", F.filter("items", is_neighbor).alias("close"))
        .mapInArrow(_build_spanning_forests, EDGE_SCHEMA)
    )


def _extract_segment_bits(segment: _Segment) -> Column:
    return shiftrightunsigned("fingerprint", segment.shift).bitwiseAND(
        (1 << segment.width) - 1
    )


def _build_hamming_ball_masks(segment: _Segment) -> Column:
    """Return all XOR masks that flip at most ``segment.radius`` bits of the segment."""
    masks = [
        sum(1 << bit for bit in bits)
        for n_flips in range(segment.radius + 1)
        for bits in combinations(range(segment.width), n_flips)
    ]
    return lit(np.array(masks, np.int64))


def _build_spanning_forests(batches):
    for batch in batches:
        neighbors: pa.ListArray = batch["close"]
        sources = np.repeat(
            batch["fingerprint"].to_numpy(), neighbors.value_lengths().to_numpy()
        )
        yield build_spanning_forest(sources, neighbors.flatten().to_numpy())
