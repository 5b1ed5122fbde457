"""Remove exact and near-duplicate passages using paragraph-level MinHash LSH.

Paragraphs whose MinHash signatures match in a band share a bucket. Candidate pairs in a bucket are
verified by the exact Jaccard similarity of their word shingles, and the connected components of
the verified pairs form the clusters. Only the first paragraph of a cluster counts as original.

Paragraph similarity misses a passage copied into the middle of another paragraph, so every
passage-length sliding window of words is also banded and verified to find exact duplicates.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from hashlib import blake2b
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark import Accumulator
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    isnotnull,
    lit,
    sort_array,
    struct,
    when,
)

from feeledger.llm.arrays import (
    folded,
    mix_bits,
    lengths_to_offsets,
    concat_ranges,
    iter_row_batches,
    split_on_whitespace,
    span_hashes,
    split_on_spaces,
    append_columns,
)
from feeledger.llm.exchange import find_key_collisions
from feeledger.llm.paragraph_links import (
    SimilarityConfig,
    deduplicate_buckets,
    find_verified_components,
)
from feeledger.llm.repeated_windows import repeated_windows
from feeledger.llm.steps import (
    DOCUMENT_KEY,
    build_corpus_sort_key,
    select_keyed_texts,
    stored_result,
    encode_utf8,
    wrap_rows_with_key,
)
from feeledger.operators.components import replace_with_roots
from feeledger.operators.joins import lookup
from feeledger.sources.scratch import materialize

# A paragraph's ``node`` is a cryptographic digest of its ``words``, lower-cased and single-spaced.
_PARAGRAPH_SCHEMA = (
    "doc_id long, text_hash long, start long, end long, node long, words binary"
)

_BAND_DTYPE = np.dtype([("key", "<i8"), ("node", "<i8")])


@stored_result
def paragraph_clusters(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    block_size: int = 512,
    compared: Accumulator | None = None,
) -> DataFrame:
    """Return each paragraph's ``doc_id``, ``text_hash``, ``start``, ``end`` and ``cluster``.

    A paragraph is a line with at least one word, so null and blank texts have none. ``start``
    and ``end`` are zero-based word offsets. A bucket with more than ``block_size`` distinct
    paragraphs is verified in blocks, with the same result. The ``compared`` accumulator is
    incremented by the number of similarity comparisons.
    """
    n_bands, _ = config.banding()
    paragraphs = materialize(
        select_keyed_texts(docs).mapInArrow(_extract_paragraphs, _PARAGRAPH_SCHEMA)
    )
    spans = paragraphs.drop("words")
    node_texts = paragraphs.select("node", "words").dropna()
    collisions = find_key_collisions(
        node_texts.withColumnRenamed("words", "text"),
        lambda batches: (
            _compute_lsh_bands(*batch, config) for batch in iter_row_batches(batches)
        ),
        _BAND_DTYPE,
        spans.count() * n_bands,
        owner="node",
    )
    members = materialize(
        deduplicate_buckets(collisions.withColumnRenamed("key", "bucket"))
    )
    nodes = members.select("node").distinct()
    matched_texts = lookup(
        node_texts.hint("merge"), nodes, ["node"], "left_semi", keys_from=spans
    )
    candidate_texts = materialize(matched_texts.distinct())
    roots = find_verified_components(
        members, candidate_texts, config, block_size, compared
    )
    return replace_with_roots(spans, "node", roots).withColumnRenamed("node", "cluster")


@stored_result
def repeated_passages(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig(), min_words: int = 50
) -> DataFrame:
    """Return ``doc_id``, ``text_hash``, and the ``start`` and ``end`` word of duplicate passages.

    Text is a duplicate if it also occurs earlier: in a document with a smaller ``doc_id`` (nulls
    last) or earlier in the same document. A passage is a contiguous run of duplicate paragraphs and
    exact matches of at least ``min_words`` words, each covered in full regardless of line breaks.
    It must have at least ``min_words * config.threshold`` words (40 by default), so short common
    phrases are preserved.

    Rows with the same id and text count as one document. Different texts with the same id are
    ordered by their hash.
    """
    min_passage_words = ceil(min_words * config.threshold)
    paragraphs = paragraph_clusters(docs, config)
    n_words = paragraphs.agg(F.sum(col("end") - col("start"))).first()[0] or 0
    exact_matches = repeated_windows(
        select_keyed_texts(docs), n_words, min_words, min_passage_words
    )

    sort_key = build_corpus_sort_key("start")
    aggregations = F.min(sort_key).alias("first"), count("*").alias("n")
    clusters = paragraphs.groupBy("cluster").agg(*aggregations)
    doc_window = Window.partitionBy(DOCUMENT_KEY).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        lookup(paragraphs, clusters.filter("n > 1"), ["cluster"], "inner")
        .filter(sort_key != col("first"))
        .select(*DOCUMENT_KEY, "start", "end")
        .unionByName(exact_matches)
        .distinct()
        .withColumn("follows_gap", col("start") > prev_max_end)
        .withColumn("run", count_if("follows_gap").over(doc_window))
        .groupBy(*DOCUMENT_KEY, "run")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .filter(col("end") - col("start") >= min_passage_words)
        .drop("run")
    )


def remove_duplicate_passages(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig(), min_words: int = 50
) -> DataFrame:
    """Return each input ``row`` as a struct, with its deduplicated ``text`` and removed spans.

    ``removed`` lists the :func:`repeated_passages`, and ``removed_words`` counts their words. Each
    passage is removed with the whitespace on one side; all other bytes are preserved. Null text
    stays null, and empty input returns no rows. Each text is loaded in full by a single task, so
    memory use grows linearly with its length.
    """

    @arrow_udf("binary")
    def remove_spans(texts: pa.Array, passages: pa.Array) -> pa.Array:
        pairs = zip(texts.to_pylist(), passages.to_pylist())
        return pa.array(
            [text and _remove_passages(text, spans) for text, spans in pairs],
            pa.binary(),
        )

    passages_by_doc = (
        repeated_passages(docs, config, min_words)
        .groupBy(DOCUMENT_KEY)
        .agg(
            sort_array(collect_list(struct("start", "end"))).alias("removed"),
            F.sum(col("end") - col("start")).alias("removed_words"),
        )
    )
    # Stop a downstream filter on the text from evaluating the UDF twice, in two Python workers.
    remove_spans_once = remove_spans.asNondeterministic()
    deduped_text = remove_spans_once(
        when(isnotnull("removed"), encode_utf8("row.text")), "removed"
    ).cast("string")
    return lookup(
        wrap_rows_with_key(docs), passages_by_doc, DOCUMENT_KEY, nulls_alike=True
    ).select(
        "row",
        coalesce(deduped_text, "row.text").alias("text"),
        coalesce("removed", array()).alias("removed"),
        coalesce("removed_words", lit(0)).alias("removed_words"),
    )


def _remove_passages(text: bytes, passages: Sequence[dict]) -> bytes:
    """Remove passages. For an interior one, keep the adjacent separator with more line breaks."""
    words = split_on_whitespace([text])
    segments = []
    cursor = 0
    gap_starts = np.append(0, words.ends)
    gap_ends = np.append(words.starts, len(text))
    for start, end in map(dict.values, passages):
        segments.append(text[cursor : gap_starts[start]])
        if start > 0 and end < len(words.starts):
            separators = (text[gap_starts[gap] : gap_ends[gap]] for gap in (end, start))
            segments.append(
                max(separators, key=lambda separator: separator.count(b"\n"))
            )
        cursor = gap_ends[end]
    return b"".join([*segments, text[cursor:]])


def _extract_paragraphs(batches) -> Iterator[pa.RecordBatch]:
    """Yield paragraphs. To avoid hot keys, only the first occurrence per batch has ``words``."""
    for batch, texts in iter_row_batches(batches):
        paragraphs, seen = [], set()
        for row_index, text in enumerate(texts):
            end = 0
            for words in filter(None, map(folded, text.split(b"\n"))):
                start, end = end, end + words.count(b" ") + 1
                digest = blake2b(words, digest_size=8).digest()
                paragraphs.append(
                    (row_index, start, end, digest, None if digest in seen else words)
                )
                seen.add(digest)
        if paragraphs:
            row_indices, starts, ends, digests, words = map(list, zip(*paragraphs))
            nodes = np.frombuffer(b"".join(digests), "<i8")
            words = pa.array(words, pa.binary())
            yield append_columns(
                batch.take(row_indices), start=starts, end=ends, node=nodes, words=words
            )


def _compute_lsh_bands(
    paragraphs: pa.RecordBatch, texts: list[bytes], config: SimilarityConfig
) -> np.ndarray:
    """Return one ``_BAND_DTYPE`` record per paragraph and LSH band."""
    n_bands, rows_per_band = config.banding()
    words = split_on_spaces(texts)
    counts = np.maximum(np.diff(words.firsts) - config.shingle_words + 1, 1)
    first_words = concat_ranges(words.firsts[:-1], counts)
    last_words = (
        np.minimum(
            first_words + config.shingle_words, np.repeat(words.firsts[1:], counts)
        )
        - 1
    )
    shingle_hashes = span_hashes(
        words.symbols, words.starts[first_words], words.ends[last_words]
    ).astype(np.uint32)

    starts = lengths_to_offsets(counts)[:-1]
    permutations = (
        np.random.default_rng(0).integers(
            0, 1 << 32, (n_bands, rows_per_band), np.uint32
        )
        | 1
    )
    records = np.empty((n_bands, len(counts)), _BAND_DTYPE)
    records["node"] = paragraphs["node"].to_numpy()
    for band, multipliers in enumerate(permutations):
        key = np.full(len(counts), band << 32, np.uint64)
        for multiplier in multipliers:
            key = mix_bits(
                key + np.minimum.reduceat(shingle_hashes * multiplier, starts)
            )
        records["key"][band] = key.view(np.int64)
    return records.reshape(-1)
