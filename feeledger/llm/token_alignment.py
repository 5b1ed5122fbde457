"""Align the output of two tokenizers on the same texts, e.g. for model distillation.

A shared boundary is a byte offset where both a token of A and a token of B end. Each interval is
split recursively at a shared boundary near its midpoint, found by binary search. An interval with
no interior shared boundary is a group: the smallest spans of A and B tokens that cover the same
bytes. Within a group, two tokens are linked if their byte ranges overlap. Link counts across the
corpus identify the best-matching token of A for each token of B.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, length, lit, monotonically_increasing_id

from feeledger.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    iter_row_batches,
    mark_run_starts,
    to_binary_array,
    sum_segments,
    from_binary_array,
    append_columns,
)
from feeledger.llm.byte_tokenizers import (
    ByteTokenizer,
    TokenSizes,
    encode_with_tokenizers,
)
from feeledger.llm.steps import select_id_and_text, stored_result
from feeledger.operators.joins import lookup, with_group_aggregates
from feeledger.sources.scratch import materialize

_ALIGNED_SCHEMA = (
    "doc_id long, n_a long, n_b long, n_groups long, "
    "ids_a binary, closes_a binary, ids_b binary, closes_b binary"
)
_TOKEN_COLUMNS = ("ids_a", "closes_a", "ids_b", "closes_b")

_TEXT_BYTES_PER_BATCH = 1 << 20
_TOKENS_PER_BATCH = 1 << 18

# Keep row groups small: Spark decodes thousands of rows at once, each holding a whole document.
_ROW_GROUP_BYTES = 1 << 20

_TokenizerPair = tuple[ByteTokenizer, ByteTokenizer]


class _TokenBatch(NamedTuple):
    """Flattened output of one tokenizer for a batch of texts.

    The tokens of text ``i`` are the slice ``firsts[i]:firsts[i + 1]``. ``ends`` holds each token's
    end byte offset, and ``closes`` flags the last token of each group.
    """

    ids: np.ndarray
    firsts: np.ndarray
    ends: np.ndarray
    closes: np.ndarray


def align_tokens(
    docs: DataFrame, a: ByteTokenizer, b: ByteTokenizer, by_word: bool = False
) -> Alignment:
    """Tokenize each text, prefixed with a space, with both tokenizers and group the aligned tokens.

    A text has no tokens if it is null or empty, or if either tokenizer fails to round-trip it
    exactly. Each row is a separate document, even if its id is null or duplicated. Empty input
    returns no rows. Text is never shuffled. Each text, however long, is aligned by a single task
    using memory proportional to its length.

    Args:
        by_word: tokenize each distinct word once per worker. Several times faster, but only
            correct for tokenizers that encode a word independently of its context.
    """
    return Alignment(_tokenize_and_align(docs, a, b, by_word), (a, b))


@dataclass(frozen=True)
class Alignment:
    """Aligned documents, tokenized once and materialized.

    Attributes:
        table: one row per document, with a unique ``row`` id, its ``doc_id``, and the counts
            ``n_a``, ``n_b`` and ``n_groups``. ``ids_a`` holds A's ids packed as its ``id_type``,
            and ``closes_a`` one byte per token, set to 1 at the end of a group; likewise for B.
        sides: the tokenizers A and B.
    """

    table: DataFrame
    sides: _TokenizerPair

    def groups(self) -> DataFrame:
        """Return one row per document and zero-based ``group``, with its ``ids_a`` and ``ids_b``.

        ``start`` and ``end`` are the group's byte offsets in the space-prefixed text.
        """

        def explode_groups(
            rows: pa.RecordBatch, a: _TokenBatch, b: _TokenBatch
        ) -> pa.RecordBatch:
            counts = sum_segments(a.closes, a.firsts)
            offsets = np.append(0, a.ends[a.closes])
            doc_starts = np.repeat(offsets[lengths_to_offsets(counts)[:-1]], counts)
            return append_columns(
                rows.take(np.repeat(np.arange(len(rows)), counts)),
                group=concat_ranges(np.zeros_like(counts), counts),
                start=offsets[:-1] - doc_starts,
                end=offsets[1:] - doc_starts,
                ids_a=pa.ListArray.from_arrays(
                    _group_boundaries(a), a.ids.astype(np.int32)
                ),
                ids_b=pa.ListArray.from_arrays(
                    _group_boundaries(b), b.ids.astype(np.int32)
                ),
            )

        group_fields = (
            "group long, start long, end long, ids_a array<int>, ids_b array<int>"
        )
        return _map_token_batches(
            self.table,
            self.sides,
            explode_groups,
            f"row long, doc_id long, {group_fields}",
        )

    def notation(self) -> DataFrame:
        """Format each document's ``groups`` as a string of ids, e.g. ``7,8|3;9|4,5``; '' if none."""
        n_ids = max(tokenizer.n_ids for tokenizer in self.sides)
        delimited_ids = pa.array(
            [f"{token_id}{sep}" for sep in ",|;" for token_id in range(n_ids)]
        )

        def format_groups(
            rows: pa.RecordBatch, a: _TokenBatch, b: _TokenBatch
        ) -> pa.RecordBatch:
            sizes = np.column_stack(
                [np.diff(_group_boundaries(tokens)) for tokens in (a, b)]
            )
            is_a = np.repeat(np.tile([True, False], len(sizes)), sizes.reshape(-1))
            indices = np.empty(len(is_a), np.int64)
            indices[is_a], indices[~is_a] = (
                a.ids + n_ids * a.closes,
                b.ids + 2 * n_ids * b.closes,
            )
            chars, offsets = from_binary_array(delimited_ids.take(indices), np.uint8)
            lines = to_binary_array(chars, offsets[a.firsts + b.firsts]).view(
                pa.string()
            )
            return append_columns(rows, groups=pc.ascii_rtrim(lines, ";"))

        return _map_token_batches(
            self.table,
            self.sides,
            format_groups,
            "row long, doc_id long, groups string",
        )

    def link_counts(self) -> DataFrame:
        """Return the corpus-wide link ``count`` for each pair of ``id_a`` and ``id_b``.

        ``is_best`` flags the pair with the highest count for each ``id_b``, including all ties.
        """
        return _count_links(self.table, self.sides)

    def agreement(self, max_broadcast_pairs: int = 1 << 20) -> DataFrame:
        """Measure how well each document's links agree with the corpus-wide link counts.

        Returns the table's counts plus ``n_links``; ``n_best``, the number of links whose pair
        ``is_best``; and ``count_sum``, the sum of all its links' pair counts. Up to
        ``max_broadcast_pairs`` of the most frequent pairs are broadcast, at 16 bytes each. Only
        links of rarer pairs are shuffled, which avoids hot keys.
        """
        return _compute_agreement(self.table, self.sides, max_broadcast_pairs)


def find_group_ends(
    ends_a: np.ndarray, ends_b: np.ndarray, offsets_a: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return masks of the A and B tokens that end a group, given their ascending end byte offsets.

    A's tokens for text ``i`` are the slice ``offsets_a[i]:offsets_a[i + 1]``. Each interval is
    identified by its first and last token of A. All intervals at one depth are split in one pass.
    """
    closes_a = np.zeros(len(ends_a), bool)
    closes_b = np.zeros(len(ends_b), bool)
    has_tokens = np.diff(offsets_a) > 0
    first = offsets_a[:-1][has_tokens]
    last = offsets_a[1:][has_tokens] - 1
    while len(first):
        splits = _common_end_near_middle(ends_a, ends_b, first, last)
        closes_a[last[splits < 0]] = True
        splittable = np.flatnonzero(splits >= 0)
        first = np.repeat(first[splittable], 2)
        last = np.repeat(last[splittable], 2)
        splits = splits[splittable]
        last[::2], first[1::2] = splits, splits + 1
    closes_b[np.searchsorted(ends_b, ends_a[closes_a])] = True
    return closes_a, closes_b


def _common_end_near_middle(
    ends_a: np.ndarray, ends_b: np.ndarray, first: np.ndarray, last: np.ndarray
) -> np.ndarray:
    """Return, per interval, the index of a non-final A token ending at a shared boundary, or -1.

    The search expands outward from the midpoint, doubling the tokens probed on each iteration.
    """
    splits = np.full(len(first), -1)
    pending = np.flatnonzero(first < last)
    n_probed = 0
    while len(pending):
        low, high = first[pending], last[pending] - 1
        probes = np.arange(n_probed, 2 * n_probed + 1)[:, None]
        deltas = np.where(probes % 2, (probes + 1) // 2, -probes // 2)
        indices = np.clip((low + high >> 1) + deltas, low, high)
        targets = ends_a[indices]
        matches = np.where(
            ends_b[np.searchsorted(ends_b, targets)] == targets, indices, -1
        ).max(axis=0)
        splits[pending], n_probed = matches, 2 * n_probed + 1
        pending = pending[(matches < 0) & (high - low >= n_probed)]
    return splits


@partial(stored_result, row_group_bytes=_ROW_GROUP_BYTES)
def _tokenize_and_align(
    docs: DataFrame, a: ByteTokenizer, b: ByteTokenizer, by_word: bool
) -> DataFrame:
    worker_cache = docs.sparkSession.sparkContext.broadcast({})

    def align_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in iter_row_batches(batches, _TEXT_BYTES_PER_BATCH):
            prefixed = pa.array([text and b" " + text for text in texts], pa.binary())
            encoded_a, encoded_b = encode_with_tokenizers(
                prefixed, (a, b), worker_cache.value, by_word
            )
            is_lossless = pc.and_(
                pc.equal(a.decode(encoded_a), prefixed),
                pc.equal(b.decode(encoded_b), prefixed),
            )
            ids_a, offsets_a = from_binary_array(
                pc.if_else(is_lossless, encoded_a, b""), a.id_type
            )
            ids_b, offsets_b = from_binary_array(
                pc.if_else(is_lossless, encoded_b, b""), b.id_type
            )
            closes_a, closes_b = find_group_ends(
                a.token_ends(ids_a), b.token_ends(ids_b), offsets_a
            )
            yield append_columns(
                rows,
                n_a=np.diff(offsets_a),
                n_b=np.diff(offsets_b),
                n_groups=sum_segments(closes_a, offsets_a),
                ids_a=to_binary_array(ids_a, offsets_a),
                closes_a=to_binary_array(closes_a, offsets_a),
                ids_b=to_binary_array(ids_b, offsets_b),
                closes_b=to_binary_array(closes_b, offsets_b),
            )

    aligned = select_id_and_text(docs).mapInArrow(align_batches, _ALIGNED_SCHEMA)
    return aligned.select(monotonically_increasing_id().alias("row"), "*")


@stored_result
def _count_links(aligned: DataFrame, tokenizers: _TokenizerPair) -> DataFrame:
    def count_pairs(
        _: pa.RecordBatch, a: _TokenBatch, b: _TokenBatch
    ) -> pa.RecordBatch:
        pairs, counts = np.unique(_compute_links(a, b)[0], return_counts=True)
        return pa.record_batch({"pair": pairs, "count": counts})

    partial_counts = _map_token_batches(
        aligned, tokenizers, count_pairs, "pair long, count long"
    )
    id_exprs = ("int(shiftright(pair, 32)) AS id_a", "int(pair & 4294967295) AS id_b")
    totals = (
        partial_counts.groupBy("pair")
        .agg(F.sum("count").alias("count"))
        .selectExpr(*id_exprs, "count")
    )
    with_max = with_group_aggregates(
        materialize(totals), ["id_b"], F.max("count").alias("highest")
    )
    return with_max.selectExpr("id_a", "id_b", "count", "count = highest AS is_best")


@stored_result
def _compute_agreement(
    aligned: DataFrame, tokenizers: _TokenizerPair, max_broadcast_pairs: int
) -> DataFrame:
    counts = _count_links(aligned, tokenizers).selectExpr(
        "shiftleft(bigint(id_a), 32) + id_b AS pair",
        "count",
        "bigint(is_best) AS is_best",
    )
    frequent_bc = aligned.sparkSession.sparkContext.broadcast(
        _collect_frequent_pairs(counts, max_broadcast_pairs)
    )

    def score_links(
        rows: pa.RecordBatch, a: _TokenBatch, b: _TokenBatch
    ) -> pa.RecordBatch:
        (pairs, offsets), (frequent_pairs, ratings) = (
            _compute_links(a, b),
            frequent_bc.value,
        )
        dict_encoded = pa.array(pairs).dictionary_encode()
        distinct = dict_encoded.dictionary.to_numpy()
        indices = np.searchsorted(frequent_pairs, distinct, "right") - 1
        link_ratings = (ratings[indices] * (frequent_pairs[indices] == distinct)).take(
            dict_encoded.indices
        )
        rare_indices = np.flatnonzero(link_ratings == 0)
        return append_columns(
            rows.drop_columns("doc_id"),
            n_links=np.diff(offsets),
            n_best=sum_segments(link_ratings & 1, offsets),
            count_sum=sum_segments(link_ratings >> 1, offsets),
            rare=pa.ListArray.from_arrays(
                np.searchsorted(rare_indices, offsets), pairs[rare_indices]
            ),
        )

    schema = "row long, n_links long, n_best long, count_sum long, rare array<long>"
    partial_metrics = materialize(
        _map_token_batches(aligned, tokenizers, score_links, schema)
    )
    rare_links = lookup(
        partial_metrics.select("row", explode("rare").alias("pair")),
        counts,
        ["pair"],
        "inner",
    )
    metrics = (
        partial_metrics.drop("rare")
        .union(rare_links.select("row", lit(0), "is_best", "count"))
        .groupBy("row")
        .agg(*(F.sum(name).alias(name) for name in ("n_links", "n_best", "count_sum")))
    )
    return aligned.drop(*_TOKEN_COLUMNS).hint("merge").join(metrics, "row")


def _collect_frequent_pairs(
    counts: DataFrame, max_pairs: int
) -> tuple[np.ndarray, np.ndarray]:
    """Collect up to ``max_pairs`` of the most frequent pairs, sorted by pair, and their ratings.

    A rating is packed as ``2 * count + is_best``. Pairs are bucketed by the bit length of their
    count and selected in whole buckets, which avoids a sort. The sentinel pair -1 is prepended so
    that a binary search always stays in bounds.
    """
    bit_length = length(F.bin("count"))
    running_total = 0
    min_bits = 0
    for n_bits, n_pairs in sorted(
        counts.groupBy(bit_length).count().collect(), reverse=True
    ):
        if (running_total := running_total + n_pairs) > max_pairs:
            min_bits = n_bits + 1
            break
    frequent = counts.filter(bit_length >= min_bits).selectExpr(
        "pair", "2 * count + is_best AS rating"
    )
    pairs, ratings = frequent.toArrow().sort_by("pair").columns
    return np.append(-1, pairs.to_numpy()), np.append(0, ratings.to_numpy())


def _map_token_batches(
    aligned: DataFrame,
    tokenizers: _TokenizerPair,
    func: Callable[[pa.RecordBatch, _TokenBatch, _TokenBatch], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to the id columns and the A and B tokens of each small batch of documents.

    These tasks do not receive the tokenizers, so a worker first releases any memory left over from
    tokenization.
    """
    token_sizes = [tokenizer.sizes for tokenizer in tokenizers]

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pa.default_memory_pool().release_unused()
        for batch in batches:
            token_offsets = lengths_to_offsets(
                pc.binary_length(batch["closes_a"]).to_numpy()
            )[:-1]
            starts = np.flatnonzero(mark_run_starts(token_offsets // _TOKENS_PER_BATCH))
            for start, count in zip(starts, np.diff(starts, append=len(batch))):
                rows = batch.slice(start, count)
                tokens = (
                    _unpack_tokens(rows, *side) for side in zip("ab", token_sizes)
                )
                yield func(rows.drop_columns(_TOKEN_COLUMNS), *tokens)

    return aligned.select("row", "doc_id", *_TOKEN_COLUMNS).mapInArrow(
        map_batches, schema
    )


def _unpack_tokens(
    rows: pa.RecordBatch, side: str, token_sizes: TokenSizes
) -> _TokenBatch:
    ids, offsets = from_binary_array(rows[f"ids_{side}"], token_sizes.id_type)
    closes, _ = from_binary_array(rows[f"closes_{side}"], bool)
    return _TokenBatch(ids, offsets, token_sizes.token_ends(ids), closes)


def _group_boundaries(tokens: _TokenBatch) -> np.ndarray:
    return np.append(0, np.flatnonzero(tokens.closes) + 1)


def _compute_links(a: _TokenBatch, b: _TokenBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the links, packed as ``id_a << 32 | id_b``, and the offsets of each text's links.

    Each A token starts in the B token where the previous A token ended, unless that previous token
    ended a group.
    """
    last_overlaps = np.searchsorted(b.ends, a.ends)
    first_overlaps = np.append(0, last_overlaps + a.closes)[:-1]
    counts = last_overlaps - first_overlaps + 1
    pairs = (
        np.repeat(a.ids.astype(np.int64) << 32, counts)
        | b.ids[concat_ranges(first_overlaps, counts)]
    )
    return pairs, lengths_to_offsets(counts)[a.firsts]
