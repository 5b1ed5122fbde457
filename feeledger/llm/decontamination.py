"""Detect benchmark contamination in training documents using winnowing.

Each window of words is fingerprinted by its minimum-hash k-gram (Schleimer, Wilkerson and Aiken,
2003). Identical windows select the same k-gram, so joining documents to the benchmark on
fingerprint finds every shared window. Each match is then extended to the few windows containing
its k-gram, which are verified by joining on their exact words. Benchmark items are joined last, so
a common phrase shared by many documents and items does not explode the candidate joins.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bit_or,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    inline,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    shiftright,
    sort_array,
)

from feeledger.llm.arrays import (
    WordSpans,
    hash_ngrams,
    concat_ranges,
    iter_row_batches,
    mark_run_starts,
    span_hashes,
    split_on_spaces,
    sliding_argmin,
    append_columns,
)
from feeledger.llm.steps import (
    DOCUMENT_KEY,
    select_keyed_texts,
    stored_result,
    encode_utf8,
    exclude_documents,
)
from feeledger.operators.joins import lookup, pair_up
from feeledger.sources.scratch import materialize

# Lowercases A-Z and replaces non-alphanumeric ASCII bytes with spaces.
_NORMALIZATION_TABLE = bytes(
    n if n > 0x7F or chr(n).isalnum() else ord(" ") for n in range(256)
).lower()

# Document fingerprints are prefiltered with a bitmap of benchmark fingerprints. It is capped at
# 32 MiB; a larger benchmark only means that more false positives reach the join.
_MAX_BITMAP_WORDS = 1 << 22

# A seed is a fingerprint plus its context words (``around``), which start at ``position``.
_SEEDS_SCHEMA = (
    "n_words long, seeds array<struct<window_words: long, fingerprint: long, position: long, "
    "around: array<binary>>>"
)
_SEED_TYPE = pa.struct(
    [(name, pa.int64()) for name in ("window_words", "fingerprint", "position")]
    + [("around", pa.list_(pa.binary()))]
)


@stored_result
def benchmark_overlap(
    docs: DataFrame, benchmark: DataFrame, window_words: int = 10
) -> DataFrame:
    """Return ``doc_id``, ``text_hash``, ``n_words``, ``hit_words`` and ``item_ids`` for each row.

    ``benchmark`` has ``item_id`` and ``text`` columns. A window is ``window_words`` consecutive
    words of an item, or the whole item if it is shorter. ``hit_words`` holds the zero-based
    positions of the words covered by any matching window, and ``item_ids`` the matching items; both
    are sorted and deduplicated. Words are runs of letters, digits and non-ASCII characters, with
    A-Z lowercased.

    Null and empty texts have no words. An item with a null id contributes to ``hit_words`` but not
    ``item_ids``. Rows are evaluated independently, even if their ids are null or duplicated. An
    empty benchmark matches nothing, and an empty corpus returns no rows. Each text is processed
    whole by a single task, using memory proportional to its length.
    """
    if window_words < 1:
        raise ValueError("A window must have at least one word")
    ngram_words = window_words // 2 + 1

    def extract_item_seeds(batches):
        for rows, texts in iter_row_batches(batches):
            words = _tokenize(texts)
            sizes = np.minimum(np.diff(words.firsts), window_words)
            masks_by_size = {
                int(size): sizes == size for size in np.unique(sizes[sizes > 0])
            }
            yield _add_seeds(rows, words, masks_by_size, ngram_words, bitmap=None)

    items = benchmark.select(
        col("item_id").cast("long"), encode_utf8("text").alias("text")
    )
    item_seeds = materialize(
        items.mapInArrow(extract_item_seeds, f"item_id long, {_SEEDS_SCHEMA}")
        .select("item_id", inline("seeds"))
        .drop("position")
        .distinct()
    )
    doc_masks = {
        size: True for (size,) in item_seeds.select("window_words").distinct().collect()
    }
    bitmap = _broadcast_seed_bitmap(item_seeds)

    def extract_document_seeds(batches):
        for rows, texts in iter_row_batches(batches):
            yield _add_seeds(
                rows, _tokenize(texts), doc_masks, ngram_words, bitmap.value
            )

    seeded_docs = materialize(
        select_keyed_texts(docs)
        .mapInArrow(
            extract_document_seeds, f"doc_id long, text_hash long, {_SEEDS_SCHEMA}"
        )
        .withColumn("row", monotonically_increasing_id())
    )
    hits = _extend_seed_matches(seeded_docs.select("row", inline("seeds")), item_seeds)
    array_cols = [
        coalesce(name, array()).alias(name) for name in ("hit_words", "item_ids")
    ]
    return seeded_docs.join(hits, "row", "left").select(
        *DOCUMENT_KEY, "n_words", *array_cols
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = 10
) -> DataFrame:
    """Drop rows with any match in :func:`benchmark_overlap`, preserving all columns."""
    overlap = benchmark_overlap(docs, benchmark, window_words)
    return exclude_documents(docs, overlap.filter(F.size("hit_words") > 0))


def _tokenize(texts: Sequence[bytes]) -> WordSpans:
    return split_on_spaces([text.translate(_NORMALIZATION_TABLE) for text in texts])


def _add_seeds(
    rows: pa.RecordBatch,
    words: WordSpans,
    masks: dict,
    ngram_words: int,
    bitmap: np.ndarray | None,
) -> pa.RecordBatch:
    """Append winnowing seeds. ``masks`` maps each window size to a mask of the texts using it."""
    n_words = np.diff(words.firsts)
    word_hashes = span_hashes(words.symbols, words.starts, words.ends)
    seeds = [[] for _ in n_words]
    for size, mask in masks.items():
        ngram_size = min(ngram_words, size)
        hashes = hash_ngrams(word_hashes, ngram_size)
        window_starts = concat_ranges(
            words.firsts[:-1], np.maximum(n_words - size + 1, 0) * mask
        )
        positions = sliding_argmin(hashes, size - ngram_size + 1)[window_starts]
        positions = positions[mark_run_starts(positions)]
        fingerprints = hashes[positions].view(np.int64)
        if bitmap is not None:
            in_bitmap = (
                bitmap[(fingerprints >> 6) % len(bitmap)] >> (fingerprints & 63)
            ) & 1 == 1
            positions = positions[in_bitmap]
            fingerprints = fingerprints[in_bitmap]
        row_indices = np.searchsorted(words.firsts, positions, "right") - 1
        starts = np.maximum(positions - (size - ngram_size), words.firsts[row_indices])
        ends = np.minimum(positions + size, words.firsts[row_indices + 1])
        for row_index, fingerprint, start, end in zip(
            row_indices, fingerprints, starts, ends
        ):
            context = (
                words.symbols[words.starts[start] : words.ends[end - 1]]
                .tobytes()
                .split()
            )
            seeds[row_index].append(
                (size, fingerprint, start - words.firsts[row_index], context)
            )
    return append_columns(
        rows, n_words=n_words, seeds=pa.array(seeds, pa.list_(_SEED_TYPE))
    )


def _broadcast_seed_bitmap(item_seeds: DataFrame) -> Broadcast:
    bitmap = np.zeros(min(16 * item_seeds.count() + 1, _MAX_BITMAP_WORDS), np.int64)
    nonzero_words = (
        item_seeds.groupBy(
            pmod(shiftright("fingerprint", 6), len(bitmap)).alias("word")
        )
        .agg(bit_or(expr("shiftleft(1L, int(fingerprint & 63))")).alias("bits"))
        .toArrow()
    )
    bitmap[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return item_seeds.sparkSession.sparkContext.broadcast(bitmap)


def _extend_seed_matches(seeds: DataFrame, item_seeds: DataFrame) -> DataFrame:
    """Extend seed matches to full windows and collect matched positions and item ids per row."""
    fingerprints = item_seeds.select("window_words", "fingerprint").distinct()
    candidates = _explode_seed_windows(
        lookup(seeds, fingerprints, fingerprints.columns, "left_semi")
    )
    item_windows = materialize(
        _explode_seed_windows(item_seeds).select("window", "item_id").distinct()
    )
    hits = materialize(
        lookup(
            candidates,
            item_windows.select("window").distinct(),
            ["window"],
            "left_semi",
        ).selectExpr("row", "window", "window_words", "position + shift AS start")
    )
    words = hits.selectExpr(
        "row", "explode(sequence(start, start + window_words - 1)) AS word"
    )
    items = pair_up(
        materialize(hits.select("row", "window").distinct()), item_windows, ["window"]
    )
    return (
        words.unionByName(items.drop("window"), allowMissingColumns=True)
        .groupBy("row")
        .agg(
            sort_array(collect_set("word")).alias("hit_words"),
            sort_array(collect_set("item_id")).alias("item_ids"),
        )
    )


def _explode_seed_windows(seeds: DataFrame) -> DataFrame:
    """Explode each seed into one row per ``window`` of its context, with its offset as ``shift``."""
    shifts = sequence(lit(0), (F.size("around") - col("window_words")).cast("int"))
    words = F.slice("around", col("shift") + 1, col("window_words").cast("int"))
    window = array_join(words.cast("array<string>"), " ")
    return (
        seeds.withColumn("shift", explode(shifts))
        .withColumn("window", window)
        .drop("around")
    )
