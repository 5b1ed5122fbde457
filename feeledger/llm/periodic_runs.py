"""Detect and collapse periodic runs: spans in which a word sequence repeats consecutively.

If a run repeats its period three times, each of its words occurs at least three times. A segment
can therefore be split at any less frequent word, which makes other words rare in the subsegments.
Ordinary prose is pruned in one or two iterations, and only the remaining segments are scanned lag
by lag. Each lag is probed with a stride of roughly its own length, so all lags over n words take
n log n probes in total, and words are compared only around matching probes.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull

from feeledger.llm.arrays import (
    WordSpans,
    merge_intervals,
    concat_ranges,
    iter_row_batches,
    split_on_whitespace,
    span_hashes,
    append_columns,
    factorize_words,
)
from feeledger.llm.steps import select_id_and_text

_COLLAPSED_SCHEMA = (
    "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, "
    "text binary"
)
_RUN_TYPE = pa.struct([(name, pa.int64()) for name in ("start", "length", "period")])

# Adversarial input can limit pruning to one word per iteration. The lag scan finds the same runs
# in a segment that has not converged, so fall back to it after this many iterations.
_MAX_SPLIT_ITERATIONS = 64


@dataclass(frozen=True)
class RunRule:
    """Thresholds for a run: at least ``min_words`` words and ``min_repeats`` full periods."""

    min_words: int = 24
    min_repeats: int = 3

    def __post_init__(self) -> None:
        if self.min_repeats < 3:
            raise ValueError("A run must hold its period at least three times")

    def shortest(self, periods: np.ndarray | int) -> np.ndarray:
        """Return the minimum run length for each period."""
        return np.maximum(self.min_words, self.min_repeats * periods)


def collapse_periodic_runs(docs: DataFrame, rule: RunRule = RunRule()) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``runs`` and ``text`` with each run collapsed to one period.

    Words are split on ASCII whitespace, compared exactly and indexed from 0. A run is a maximal
    periodic span of words that satisfies the rule, described by its ``start``, ``length`` and
    smallest ``period``. Runs may overlap or nest, and are sorted by start and then period. A word
    is removed, along with its leading whitespace, if it falls inside any run after that run's
    first period. All other bytes are preserved.

    A null text has no words and stays null. Rows are processed independently, even with null or
    duplicate ids, and empty input yields no rows. No shuffle is required. Each text is scanned in
    full by a single task, using memory proportional to its length.
    """

    def collapse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in iter_row_batches(batches, size=1 << 20):
            words = split_on_whitespace(texts)
            runs = _find_runs_per_text(words, rule)
            collapsed_texts = [
                (
                    _collapse_runs(text, text_runs)
                    if text_runs
                    else text if has_text else None
                )
                for text, text_runs, has_text in zip(
                    texts, runs, rows["has_text"].to_pylist()
                )
            ]
            yield append_columns(
                rows.drop_columns("has_text"),
                n_words=np.diff(words.firsts),
                runs=pa.array(runs, pa.list_(_RUN_TYPE)),
                text=pa.array(collapsed_texts, pa.binary()),
            )

    texts_df = select_id_and_text(docs).withColumn("has_text", isnotnull("text"))
    return texts_df.mapInArrow(collapse_batches, _COLLAPSED_SCHEMA).withColumn(
        "text", col("text").cast("string")
    )


def find_candidate_segments(
    words: np.ndarray, starts: np.ndarray, ends: np.ndarray, rule: RunRule
) -> tuple[np.ndarray, np.ndarray]:
    """Iteratively split segments of word ids at words that are too rare to be part of a run.

    Each iteration is vectorized across all segments. Returns the sorted starts and ends of the
    segments that could still contain a run.
    """
    stable_segments = []
    for _ in range(_MAX_SPLIT_ITERATIONS):
        positions = concat_ranges(starts, ends - starts)
        segment_ids = np.repeat(np.arange(len(starts)), ends - starts)
        group_ids = (
            pa.array(segment_ids << 32 | words[positions])
            .dictionary_encode()
            .indices.to_numpy()
        )
        is_rare = np.bincount(group_ids)[group_ids] < rule.min_repeats
        needs_split = np.bincount(segment_ids[is_rare], minlength=len(starts)) > 0
        stable_segments.append((starts[~needs_split], ends[~needs_split]))
        starts = np.sort(np.append(starts[needs_split], positions[is_rare] + 1))
        ends = np.sort(np.append(ends[needs_split], positions[is_rare]))
        starts, ends = _filter_by_min_length(starts, ends, rule)
        if not len(starts):
            break
    all_starts, all_ends = (
        np.sort(np.concatenate(bounds))
        for bounds in zip(*stable_segments, (starts, ends))
    )
    return _filter_by_min_length(all_starts, all_ends, rule)


def _filter_by_min_length(
    starts: np.ndarray, ends: np.ndarray, rule: RunRule
) -> tuple[np.ndarray, np.ndarray]:
    is_long_enough = ends - starts >= rule.shortest(1)
    return starts[is_long_enough], ends[is_long_enough]


def _find_runs_per_text(
    words: WordSpans, rule: RunRule
) -> list[list[tuple[int, int, int]]]:
    word_ids = factorize_words(words)
    runs = [[] for _ in words.firsts[1:]]
    for start, end in zip(
        *find_candidate_segments(word_ids, words.firsts[:-1], words.firsts[1:], rule)
    ):
        text_idx = np.searchsorted(words.firsts, start, "right") - 1
        segment_runs, offset = (
            _scan_lags(word_ids[start:end].astype(np.uint64), rule),
            words.firsts[text_idx],
        )
        runs[text_idx] += sorted(
            (start - offset + pos, length, period)
            for pos, length, period in segment_runs
        )
    return runs


def _scan_lags(segment: np.ndarray, rule: RunRule) -> Iterator[tuple[int, int, int]]:
    """Yield the start, length and period of each run, scanning lags in bands of doubling size.

    A run of period p also matches itself at multiples of p, all of which fall in later bands.
    Probes inside a known run are skipped, so each run is reported at its smallest period.
    """
    known_ends = np.zeros(len(segment), np.int64)
    lag, max_lag = 1, len(segment) // rule.min_repeats
    while lag <= max_lag:
        band = np.arange(lag, min(2 * lag, max_lag + 1))
        for period, low, high in _find_lag_candidates(
            segment, band, np.maximum.accumulate(known_ends), rule
        ):
            is_match = segment[low:high] == segment[low + period : high + period]
            boundaries = low + np.flatnonzero(
                np.diff(is_match, prepend=False, append=False)
            )
            for start, end in zip(boundaries[::2], boundaries[1::2] + period):
                if end - start >= rule.shortest(period):
                    known_ends[start] = max(known_ends[start], end)
                    yield start, end - start, period
        lag *= 2


def _find_lag_candidates(
    segment: np.ndarray, lags: np.ndarray, covered_until: np.ndarray, rule: RunRule
) -> Iterator[tuple[int, int, int]]:
    """Yield each lag with the word ranges in which a run of that period could match itself.

    Probe width and stride guarantee that every run contains a full probe. Hashes only narrow the
    search: each range covers a chain of matching probes, up to the adjacent non-matching ones.
    """
    min_match_lengths = rule.shortest(lags) - lags
    strides = min_match_lengths // 2
    widths = min_match_lengths - strides + 1
    probe_counts = (len(segment) - lags - widths) // strides + 1
    lag, stride, width = (
        np.repeat(values, probe_counts) for values in (lags, strides, widths)
    )
    start = concat_ranges(np.zeros_like(probe_counts), probe_counts) * stride
    end = start + width

    candidates = np.flatnonzero(segment[start] == segment[start + lag])
    candidates = candidates[
        covered_until[start[candidates]] < end[candidates] + lag[candidates]
    ]
    if not len(candidates):
        return
    shifts = np.outer([0, 1], lag[candidates])
    probe_hashes, lagged_hashes = span_hashes(
        segment, start[candidates] + shifts, end[candidates] + shifts
    )
    candidates = candidates[probe_hashes == lagged_hashes]
    is_chain_start = (np.diff(candidates, prepend=-2) > 1) | (start[candidates] == 0)
    for first, last in zip(
        candidates[is_chain_start], candidates[np.roll(is_chain_start, -1)]
    ):
        margin = stride[first] - 1
        limit = len(segment) - lag[first]
        yield lag[first], max(start[first] - margin, 0), min(end[last] + margin, limit)


def _collapse_runs(text: bytes, runs: Sequence[tuple[int, int, int]]) -> bytes:
    starts, lengths, periods = np.array(runs).T
    word_ends = split_on_whitespace([text]).ends
    cut_starts, cut_ends = (
        word_ends[bounds - 1]
        for bounds in merge_intervals(starts + periods, starts + lengths)
    )
    return b"".join(
        text[start:end] for start, end in zip([0, *cut_ends], [*cut_starts, len(text)])
    )
