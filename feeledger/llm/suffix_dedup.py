"""Deduplicate long exact substrings across a corpus using a suffix array.

Suffix sorting is expensive per input byte, so the corpus is first reduced losslessly:

* Winnowing assigns each window a content-defined anchor. A window with a unique anchor cannot be
  a duplicate and is filtered out.
* The remaining text is split into passages. Only the first copy of each passage is sorted.

A second winnowing pass drops passages whose only matches were exact copies. The remaining suffixes
are sorted by :mod:`~feeledger.llm.difference_cover`, and a window is a duplicate if it equals its
predecessor in the suffix array (Lee et al., 2022).
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    first,
    length,
    lit,
    monotonically_increasing_id,
    shiftleft,
    struct,
)

from feeledger.llm.arrays import (
    split_bits,
    hash_ngrams,
    merge_intervals,
    mix_bits,
    lengths_to_offsets,
    concat_ranges,
    iter_row_batches,
    mark_run_starts,
    sliding_argmin,
    append_columns,
)
from feeledger.llm.difference_cover import (
    FAN_OUT,
    OFFSET_BITS,
    TEXT_BLOCK_SCHEMA,
    repeated_prefixes,
)
from feeledger.llm.exchange import (
    find_key_collisions,
    from_planes,
    build_packets,
    estimate_num_partitions,
    to_planes,
    unpack_packets,
)
from feeledger.llm.steps import (
    DOCUMENT_KEY,
    build_corpus_sort_key,
    select_keyed_texts,
    stored_result,
)
from feeledger.operators.joins import lookup
from feeledger.sources.scratch import materialize

# A passage is a slice of a document; its ``text`` begins at byte offset ``start``.
_LOCATION_SCHEMA = "doc_id long, text_hash long, start long"

# A run is ``windows`` consecutive windows starting at ``offset`` in the passage identified by
# ``handle``. An anchor record adds the anchor hash as ``key``.
_RUN_DTYPE = np.dtype([("handle", "<i8"), ("offset", "<u4"), ("windows", "<u4")])
_ANCHOR_DTYPE = np.dtype([("key", "<i8"), *_RUN_DTYPE.descr])

# Split passages at sentence boundaries so that duplicates are chunked identically. Otherwise, split
# at a window count divisible by most short periods, so periodic text yields identical passages.
_SENTENCE_END = re.compile(rb"[.\n]")
_FEWEST_WINDOWS, _MOST_WINDOWS = 100, 840

# Anchor length as a fraction of the window in each winnowing pass. Longer anchors are more
# numerous but more selective.
_COARSE_ANCHOR, _FINE_ANCHOR = 0.64, 0.86

# A block sends a packet to each of many ranges, so small blocks would shuffle too many packets.
_BLOCK_BYTES = 1 << 20
_TASK_BYTES = 4 * _BLOCK_BYTES


@stored_result
def repeated_spans(
    docs: DataFrame,
    min_bytes: int = 100,
    range_rows: int = 400_000,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Return ``doc_id``, ``text_hash``, ``start`` and ``end`` of spans covering duplicate bytes.

    A byte of UTF-8 text is a duplicate if it lies in a substring of ``min_bytes`` that also starts
    earlier, either in a document with a lower ``doc_id`` (nulls last) or in the same document.
    Substrings never cross documents. Rows with the same id and text count as one document, and
    different texts with the same id are ordered by hash. Spans may overlap.

    Args:
        range_rows: number of suffixes a task sorts at once. Does not affect the result.
        fan_out: number of ranges a task partitions suffixes into. Text that needs more ranges is
            partitioned in multiple levels, each adding a shuffle. Does not affect the result.
    """
    if not 1 <= min_bytes < 1 << (OFFSET_BITS - 1):
        raise ValueError("A repeated string must have from 1 byte to 8 MiB")
    full_texts = select_keyed_texts(docs).withColumn("start", lit(0).cast("long"))
    passages = _deduplicate_candidate_passages(full_texts, min_bytes)
    duplicates = passages.filter("text IS NULL").drop("text")
    originals = passages.filter("text IS NOT NULL").drop("end")
    return duplicates.unionByName(
        _find_spans_by_suffix_array(originals, min_bytes, range_rows, fan_out)
    )


def remove_repeated_spans(
    docs: DataFrame, min_bytes: int = 100, **options
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_bytes``, maximal ``removed`` spans and ``kept`` bytes.

    :func:`repeated_spans` computes the spans on the original input. A span may split a multi-byte
    character. Null text is treated as empty, duplicate rows get the same result, and empty input
    returns no rows. Each text is read in full by a single task, with memory linear in its length.
    """
    spans = repeated_spans(docs, min_bytes, **options)
    spans_by_doc = spans.groupBy(DOCUMENT_KEY).agg(
        collect_list(struct("start", "end")).alias("cuts")
    )
    schema = "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary"
    with_spans = lookup(
        select_keyed_texts(docs),
        _hint_hash_join(spans_by_doc),
        DOCUMENT_KEY,
        nulls_alike=True,
        measure=False,
    )
    return with_spans.mapInArrow(_cut, schema)


@stored_result
def _deduplicate_candidate_passages(texts: DataFrame, min_bytes: int) -> DataFrame:
    """Return candidate passages, with null ``text`` for all but the first occurrence of each."""
    passages = _find_candidate_passages(
        texts, min_bytes, gram=ceil(min_bytes * _COARSE_ANCHOR)
    )
    sort_key = build_corpus_sort_key("start", "end")
    distinct = materialize(
        passages.groupBy("digest").agg(
            F.min(sort_key).alias("first"), first("text").alias("text")
        )
    )
    occurrences = lookup(
        passages.drop("text"), distinct.drop("text"), ["digest"], measure=False
    )
    duplicates = occurrences.filter(sort_key != col("first")).drop("digest", "first")
    originals = distinct.select("first.*", "text").select(
        *DOCUMENT_KEY, "start", "end", "text"
    )
    return originals.unionByName(duplicates, allowMissingColumns=True)


@stored_result
def _find_candidate_passages(texts: DataFrame, min_bytes: int, gram: int) -> DataFrame:
    """Return passages covering every window whose ``gram``-byte anchor occurs more than once."""
    # Handle collisions are harmless: they only add extra candidates.
    handle = coalesce(*DOCUMENT_KEY).bitwiseXOR(shiftleft("start", 40))
    texts = texts.filter(length("text") >= min_bytes).withColumn("handle", handle)
    n_anchors = 2 * _total_bytes(texts) // (min_bytes - gram + 2)
    n_partitions = estimate_num_partitions(texts, n_anchors)

    def partition_by_handle(anchors: np.ndarray) -> pa.RecordBatch:
        runs = _merge_runs(anchors)
        return build_packets(
            to_planes(runs), mix_bits(runs["handle"].astype(np.uint64)) % n_partitions
        )

    runs = find_key_collisions(
        texts.select("handle", "text"),
        lambda batches: (
            _compute_anchors(*chunk, min_bytes, gram)
            for chunk in iter_row_batches(batches)
        ),
        _ANCHOR_DTYPE,
        n_anchors,
        forward=partition_by_handle,
    )
    candidates = runs.groupBy("part").applyInArrow(
        _group_runs_by_handle, "handle long, runs array<long>"
    )
    return lookup(
        texts, _hint_hash_join(candidates), ["handle"], "inner", measure=False
    ).mapInArrow(
        lambda batches: _extract_passages(batches, min_bytes),
        f"{_LOCATION_SCHEMA}, end long, digest binary, text binary",
    )


def _hint_hash_join(build_side: DataFrame) -> DataFrame:
    """Materialize the smaller side and hint a shuffle hash join to avoid sorting the texts."""
    return materialize(build_side).hint("shuffle_hash")


def _total_bytes(df: DataFrame, column: str = "text") -> int:
    return df.agg(F.sum(length(column))).first()[0] or 0


def _compute_anchors(
    batch: pa.RecordBatch, texts: list[bytes], min_bytes: int, gram: int
) -> np.ndarray:
    offsets = lengths_to_offsets([len(text) for text in texts])
    hashes = hash_ngrams(np.frombuffer(b"".join(texts), np.uint8), gram)
    windows = concat_ranges(offsets[:-1], np.diff(offsets) - min_bytes + 1)
    anchor_positions = sliding_argmin(hashes, min_bytes - gram + 1)[windows]
    run_starts = np.flatnonzero(mark_run_starts(anchor_positions))
    row_indices = np.searchsorted(offsets, windows[run_starts], "right") - 1
    anchors = np.empty(len(run_starts), _ANCHOR_DTYPE)
    anchors["key"] = hashes[anchor_positions[run_starts]].view(np.int64)
    anchors["handle"] = batch["handle"].to_numpy()[row_indices]
    anchors["offset"] = windows[run_starts] - offsets[row_indices]
    anchors["windows"] = np.diff(run_starts, append=len(windows))
    return anchors


def _merge_runs(records: np.ndarray) -> np.ndarray:
    """Return the fewest ``_RUN_DTYPE`` records that cover the same windows, sorted by handle."""
    handles, handle_indices = np.unique(records["handle"], return_inverse=True)
    starts = handle_indices << 32 | records["offset"]
    starts, ends = merge_intervals(starts, starts + records["windows"])
    runs = np.empty(len(starts), _RUN_DTYPE)
    handle_indices, runs["offset"] = split_bits(starts, 32)
    runs["handle"], runs["windows"] = handles[handle_indices], ends - starts
    return runs


def _group_runs_by_handle(part: pa.Table) -> pa.Table:
    """Group runs by handle, packing each as ``offset << 32 | windows``."""
    runs = _merge_runs(
        from_planes(unpack_packets(part["records"], _RUN_DTYPE.itemsize), _RUN_DTYPE)
    )
    group_starts = np.flatnonzero(mark_run_starts(runs["handle"]))
    packed_runs = runs["offset"].astype(np.int64) << 32 | runs["windows"]
    run_lists = pa.ListArray.from_arrays(
        np.append(group_starts, len(runs)), packed_runs
    )
    return pa.table({"handle": runs["handle"][group_starts], "runs": run_lists})


def _extract_passages(batches, min_bytes: int) -> Iterator[pa.RecordBatch]:
    for batch, texts in iter_row_batches(batches):
        passages = [
            (row, start, texts[row][start : stop + min_bytes - 1])
            for row, start, stop in _window_ranges(texts, batch["runs"], min_bytes)
        ]
        if passages:
            row_indices, offsets, contents = map(list, zip(*passages))
            starts = batch["start"].to_numpy()[row_indices] + offsets
            yield append_columns(
                batch.select(DOCUMENT_KEY).take(row_indices),
                start=starts,
                end=starts + list(map(len, contents)),
                digest=[hashlib.sha256(content).digest()[:16] for content in contents],
                text=contents,
            )


def _window_ranges(
    texts: list[bytes], runs: pa.ListArray, min_bytes: int
) -> Iterator[tuple[int, int, int]]:
    """Split candidate windows into passages, yielding ``(row, start, stop)`` for each."""
    offsets = lengths_to_offsets([len(text) + 1 for text in texts])
    row_indices = np.repeat(np.arange(len(texts)), runs.value_lengths().to_numpy())
    starts, counts = split_bits(runs.flatten().to_numpy(), 32)
    starts += offsets[row_indices]
    stops = np.minimum(starts + counts, offsets[row_indices + 1] - min_bytes)
    starts, stops = merge_intervals(starts[starts < stops], stops[starts < stops])
    rows = np.searchsorted(offsets, starts, "right") - 1
    for row, start, stop in np.c_[
        rows, starts - offsets[rows], stops - offsets[rows]
    ].tolist():
        while start < stop:
            limit = min(start + _MOST_WINDOWS, stop)
            sentence_end = _SENTENCE_END.search(
                texts[row], start + _FEWEST_WINDOWS, limit
            )
            split_at = sentence_end.start() if sentence_end else limit
            yield row, start, split_at
            start = split_at


def _find_spans_by_suffix_array(
    passages: DataFrame, min_bytes: int, range_rows: int, fan_out: int
) -> DataFrame:
    """Find duplicate spans using a suffix array over the passages."""

    def resolve_spans(batches):
        for batch in batches:
            for offsets, sources, repeated in zip(*batch.columns):
                windows = np.frombuffer(repeated.as_buffer(), "<u4").astype(np.int64)
                source_batch = pa.RecordBatch.from_struct_array(sources.values)
                yield _to_document_spans(
                    source_batch, offsets.values.to_numpy(), windows, min_bytes
                )

    blocks = _build_blocks(passages, min_bytes)
    n_bytes = _total_bytes(blocks, "wanted")
    duplicates = repeated_prefixes(
        blocks.drop("sources"), n_bytes, min_bytes, range_rows, fan_out
    )
    joined = blocks.join(duplicates, "block").select("offsets", "sources", "repeated")
    return joined.mapInArrow(resolve_spans, f"{_LOCATION_SCHEMA}, end long")


@stored_result
def _build_blocks(texts: DataFrame, min_bytes: int) -> DataFrame:
    """Number candidate passages in corpus order and pack them into blocks clustered by MinHash.

    This co-locates most identical suffixes in a block, so they are shuffled only once.
    """
    passages = _find_candidate_passages(
        texts, min_bytes, gram=ceil(min_bytes * _FINE_ANCHOR)
    )
    gram = ceil(min_bytes * _COARSE_ANCHOR)

    def add_minhash(batches):
        for batch, texts in iter_row_batches(batches):
            offsets = lengths_to_offsets([len(text) for text in texts])
            hashes = hash_ngrams(np.frombuffer(b"".join(texts), np.uint8), gram).view(
                np.int64
            )
            counts = np.diff(offsets) - gram + 1
            passage_hashes = hashes[concat_ranges(offsets[:-1], counts)]
            minhash = np.minimum.reduceat(
                passage_hashes, lengths_to_offsets(counts)[:-1]
            )
            yield append_columns(batch, text=texts, minhash=minhash)

    sort_key = build_corpus_sort_key("start")
    parallelism = passages.sparkSession.sparkContext.defaultParallelism
    n_tasks = max(parallelism, ceil(_total_bytes(passages) / _TASK_BYTES))
    numbered = materialize(
        passages.repartitionByRange(n_tasks, sort_key)
        .sortWithinPartitions(sort_key)
        .select(
            *DOCUMENT_KEY, "start", monotonically_increasing_id().alias("turn"), "text"
        )
        .mapInArrow(
            add_minhash, f"{_LOCATION_SCHEMA}, turn long, text binary, minhash long"
        )
    )
    clustered = numbered.repartitionByRange(
        n_tasks, "minhash", "turn"
    ).sortWithinPartitions("minhash")
    schema = f"{TEXT_BLOCK_SCHEMA}, sources array<struct<{_LOCATION_SCHEMA}>>"
    return clustered.mapInArrow(
        lambda batches: _pack_blocks(batches, min_bytes), schema
    )


def _pack_blocks(batches, min_bytes: int) -> Iterator[pa.RecordBatch]:
    partition_id = TaskContext.get().partitionId()
    for block_index, (batch, texts) in enumerate(
        iter_row_batches(batches, _BLOCK_BYTES)
    ):
        corpus_order = np.argsort(batch["turn"].to_numpy())
        batch, texts = batch.take(corpus_order), [texts[row] for row in corpus_order]
        offsets = lengths_to_offsets([len(text) for text in texts])
        is_window_start = np.zeros(offsets[-1], bool)
        is_window_start[
            concat_ranges(offsets[:-1], np.diff(offsets) - min_bytes + 1)
        ] = True
        sources = batch.select([*DOCUMENT_KEY, "start"]).to_struct_array()
        yield pa.record_batch(
            {
                "block": [partition_id << 16 | block_index],
                "symbols": [b"".join(texts)],
                "wanted": [is_window_start.tobytes()],
                "offsets": [offsets[:-1]],
                "turns": [batch["turn"].to_numpy()],
                "sources": pa.ListArray.from_arrays([0, len(sources)], sources),
            }
        )


def _to_document_spans(
    sources: pa.RecordBatch, offsets: np.ndarray, windows: np.ndarray, min_bytes: int
) -> pa.RecordBatch:
    """Convert a block's ascending window offsets to spans in the source documents."""
    source_indices = np.searchsorted(offsets, windows, "right") - 1
    is_span_start = mark_run_starts(
        windows - np.arange(len(windows))
    ) | mark_run_starts(source_indices)
    shifts = (sources["start"].to_numpy() - offsets)[source_indices[is_span_start]]
    return append_columns(
        sources.select(DOCUMENT_KEY).take(source_indices[is_span_start]),
        start=windows[is_span_start] + shifts,
        end=windows[np.roll(is_span_start, -1)] + shifts + min_bytes,
    )


def _cut(batches) -> Iterator[pa.RecordBatch]:
    span_list_type = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    for batch, texts in iter_row_batches(batches):
        removed_spans = [[] for _ in texts]
        deduplicated = list(texts)
        for row, (text, spans) in enumerate(zip(texts, batch["cuts"])):
            if spans.is_valid:
                starts, ends = merge_intervals(
                    *(bounds.to_numpy() for bounds in spans.values.flatten())
                )
                removed_spans[row] = list(zip(starts.tolist(), ends.tolist()))
                deduplicated[row] = b"".join(
                    text[a:b] for a, b in zip([0, *ends], [*starts, len(text)])
                )
        yield append_columns(
            batch.select(["doc_id"]),
            n_bytes=list(map(len, texts)),
            removed=pa.array(removed_spans, span_list_type),
            kept=deduplicated,
        )
