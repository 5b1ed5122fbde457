"""Find exact duplicates of sufficiently long earlier word sequences, ignoring line breaks.

Each word window has a single blocking key, its minimizer: the minimum hash of its long shingles.
Adjacent windows usually share that shingle, which keeps the cost low, and identical windows always
do, so there are no false negatives. The fast hash is not collision-resistant, so a match only makes
a window a candidate. Each candidate is then verified with a 128-bit cryptographic digest of all its
words, which also extends a match to the first and last word of the duplicate.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, inline, struct

from feeledger.llm.arrays import (
    folded,
    hash_ngrams,
    mix_bits,
    concat_ranges,
    iter_row_batches,
    mark_run_starts,
    to_binary_array,
    split_on_whitespace,
    span_hashes,
    split_on_spaces,
    sliding_argmin,
)
from feeledger.llm.exchange import (
    PACKET_SCHEMA,
    find_key_collisions,
    from_planes,
    coalesce_chunks,
    build_packets,
    estimate_num_partitions,
    to_planes,
    unpack_packets,
)
from feeledger.llm.steps import DOCUMENT_KEY, stored_result
from feeledger.operators.joins import lookup

# Positions sort in corpus order.
_POSITION_DTYPE = np.dtype(
    [("unnumbered", "?"), ("doc_id", "<i8"), ("text_hash", "<i8"), ("start", "<u4")]
)
_SHINGLE_DTYPE = np.dtype([("key", "<i8"), *_POSITION_DTYPE.descr])
_WINDOW_DTYPE = np.dtype(
    [("key", "<i8"), ("check", "<i8"), *_POSITION_DTYPE.descr, ("is_repeat", "?")]
)
_DIGEST = ("key", "check")
_OWNER = _POSITION_DTYPE.names[:-1]

_WINDOW_BATCH_SIZE = 1 << 16


@stored_result
def repeated_windows(
    texts: DataFrame, n_words: int, window_size: int, shingle_size: int
) -> DataFrame:
    """Return ``DOCUMENT_KEY`` and the ``start`` and ``end`` word of spans of duplicate windows.

    ``texts`` holds keyed documents totalling about ``n_words`` words. A window is a duplicate if
    the same words, ignoring ASCII case, also start earlier in the corpus. Spans may overlap.
    """
    candidates = _find_candidate_texts(texts, n_words, window_size, shingle_size)
    word_count_df = candidates.select(inline("stretches")).agg(
        F.sum(col("end") - col("start"))
    )
    n_parts = estimate_num_partitions(texts, word_count_df.first()[0] or 0)

    def partition_windows(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        """Route only a task's first window per digest to that digest's partition, to avoid skew."""
        for windows in map(
            _mark_duplicate_windows,
            coalesce_chunks(_hash_windows(batches, window_size)),
        ):
            partition_keys = np.where(
                windows["is_repeat"], _compute_partition_hashes(windows), windows["key"]
            )
            yield build_packets(to_planes(windows), partition_keys % n_parts)

    def find_duplicates(partition: pa.Table) -> pa.Table:
        windows = _mark_duplicate_windows(
            from_planes(
                unpack_packets(partition["records"], _WINDOW_DTYPE.itemsize),
                _WINDOW_DTYPE,
            )
        )
        return pa.table(
            _partition_by_position(windows.compress(windows["is_repeat"]), n_parts)
        )

    duplicates = (
        candidates.mapInArrow(partition_windows, PACKET_SCHEMA)
        .groupBy("part")
        .applyInArrow(find_duplicates, PACKET_SCHEMA)
    )
    return _build_spans(duplicates, before=0, after=window_size)


@stored_result
def _find_candidate_texts(
    texts: DataFrame, n_words: int, window_size: int, shingle_size: int
) -> DataFrame:
    """Return texts with windows that share a minimizer, listing those spans in ``stretches``."""
    margin = window_size - shingle_size

    def extract_minimizers(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for rows, batch_texts in iter_row_batches(batches):
            words = split_on_whitespace([text.lower() for text in batch_texts])
            word_hashes = span_hashes(words.symbols, words.starts, words.ends)
            shingle_hashes = hash_ngrams(word_hashes, shingle_size)
            n_windows = np.maximum(np.diff(words.firsts) - window_size + 1, 0)
            positions = sliding_argmin(shingle_hashes, margin + 1)[
                concat_ranges(words.firsts[:-1], n_windows)
            ]
            positions = positions[mark_run_starts(positions)]
            records = _build_position_records(
                _SHINGLE_DTYPE, rows, words.firsts, positions
            )
            records["key"] = shingle_hashes[positions].view(np.int64)
            yield records

    expected_count = 2 * n_words // (margin + 2)
    partitioner = partial(
        _partition_by_position, n_parts=estimate_num_partitions(texts, expected_count)
    )
    collisions = find_key_collisions(
        texts, extract_minimizers, _SHINGLE_DTYPE, expected_count, forward=partitioner
    )
    spans = collect_list(struct("start", "end")).alias("stretches")
    spans_by_doc = (
        _build_spans(collisions, margin, window_size).groupBy(DOCUMENT_KEY).agg(spans)
    )
    return lookup(
        texts.hint("merge"), spans_by_doc, DOCUMENT_KEY, "inner", nulls_alike=True
    )


def _hash_windows(
    batches: Iterator[pa.RecordBatch], window_size: int
) -> Iterator[np.ndarray]:
    """Yield ``_WINDOW_DTYPE`` records for all windows within each text's candidate spans."""
    for rows, texts in iter_row_batches(batches):
        words = split_on_spaces(list(map(folded, texts)))
        row_indices = np.repeat(
            np.arange(len(texts)), rows["stretches"].value_lengths().to_numpy()
        )
        span_bounds = rows["stretches"].flatten().flatten()
        starts, ends = (
            words.firsts[row_indices] + bounds.to_numpy() for bounds in span_bounds
        )
        n_windows = (
            np.minimum(ends, words.firsts[row_indices + 1]) - starts - window_size + 1
        )
        content, positions = words.symbols.tobytes(), concat_ranges(
            starts, np.maximum(n_windows, 0)
        )
        for batch_positions in np.split(
            positions, range(_WINDOW_BATCH_SIZE, len(positions), _WINDOW_BATCH_SIZE)
        ):
            spans = zip(
                words.starts[batch_positions].tolist(),
                words.ends[batch_positions + window_size - 1].tolist(),
            )
            digests = b"".join(
                [blake2b(content[start:end]).digest() for start, end in spans]
            )
            digest_ints = np.frombuffer(digests, "<i8").reshape(
                -1, blake2b.MAX_DIGEST_SIZE // 8
            )
            records = _build_position_records(
                _WINDOW_DTYPE, rows, words.firsts, batch_positions
            )
            records["key"], records["check"] = digest_ints[:, 0], digest_ints[:, 1]
            yield records


def _build_position_records(
    dtype: np.dtype,
    rows: pa.RecordBatch,
    word_offsets: np.ndarray,
    positions: np.ndarray,
) -> np.ndarray:
    """Build records with the ``_POSITION_DTYPE`` fields set from batch-wide word positions."""
    row_indices = np.searchsorted(word_offsets, positions, "right") - 1
    doc_ids = rows["doc_id"].take(row_indices)
    records = np.zeros(len(positions), dtype)
    records["unnumbered"], records["doc_id"] = doc_ids.is_null(), doc_ids.fill_null(0)
    records["text_hash"], records["start"] = (
        rows["text_hash"].take(row_indices),
        positions - word_offsets[row_indices],
    )
    return records


def _mark_duplicate_windows(windows: np.ndarray) -> np.ndarray:
    """Deduplicate by position, flag repeats of an earlier digest and zero their unused digests."""
    windows = _sort_and_deduplicate(windows)
    digests = np.column_stack([windows[field] for field in _DIGEST])
    indices = np.arange(len(windows))
    encoded = to_binary_array(
        digests.reshape(-1), 2 * np.arange(len(windows) + 1)
    ).dictionary_encode()
    digest_ids = encoded.indices.to_numpy()
    first_indices = np.full(len(encoded.dictionary), len(windows))
    np.minimum.at(first_indices, digest_ids, indices)
    is_first = first_indices[digest_ids] == indices
    windows["is_repeat"] |= ~is_first
    for field in _DIGEST:
        windows[field] *= is_first
    return windows


def _compute_partition_hashes(records: np.ndarray) -> np.ndarray:
    """Compute hashes that co-locate nearby positions without skew from duplicate or long texts."""
    block_keys = records["text_hash"] + records["doc_id"] + (records["start"] >> 14)
    return mix_bits(block_keys.view(np.uint64)).view(np.int64)


def _partition_by_position(records: np.ndarray, n_parts: int) -> pa.RecordBatch:
    positions = records[list(_POSITION_DTYPE.names)].astype(_POSITION_DTYPE)
    return build_packets(
        to_planes(positions), _compute_partition_hashes(positions) % n_parts
    )


def _build_spans(packed_positions: DataFrame, before: int, after: int) -> DataFrame:
    """Build spans covering the words ``[start - before, start + after)`` around each position."""

    def merge_spans(partition: pa.Table) -> pa.Table:
        positions = _sort_and_deduplicate(
            from_planes(
                unpack_packets(partition["records"], _POSITION_DTYPE.itemsize),
                _POSITION_DTYPE,
            )
        )
        starts = positions["start"].astype(np.int64)
        is_span_start = _mark_group_starts(positions, _OWNER) | (
            np.diff(starts, prepend=0) > before + after
        )
        return pa.table(
            {
                "doc_id": pa.array(
                    positions["doc_id"][is_span_start],
                    mask=positions["unnumbered"][is_span_start],
                ),
                "text_hash": positions["text_hash"][is_span_start],
                "start": np.maximum(starts[is_span_start] - before, 0),
                "end": starts[np.roll(is_span_start, -1)] + after,
            }
        )

    schema = "doc_id long, text_hash long, start long, end long"
    return packed_positions.groupBy("part").applyInArrow(merge_spans, schema)


def _sort_and_deduplicate(records: np.ndarray) -> np.ndarray:
    """Sort and deduplicate by position. Consecutive records of a document are ranked as a group."""
    is_group_start = _mark_group_starts(records, _OWNER)
    doc_keys = records.compress(is_group_start)
    order = np.lexsort([doc_keys[field].copy() for field in reversed(_OWNER)])
    ranks = np.empty(len(doc_keys), np.int64)
    ranks[order] = np.cumsum(_mark_group_starts(doc_keys.take(order), _OWNER))
    sort_keys = ranks[np.cumsum(is_group_start) - 1] << 32 | records["start"]
    return records.take(np.unique(sort_keys, return_index=True)[1])


def _mark_group_starts(records: np.ndarray, fields: Sequence[str]) -> np.ndarray:
    return np.any([mark_run_starts(records[field]) for field in fields], axis=0)
