"""Property-based tests that check the NumPy helpers against their definitions."""

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from feeledger.llm.arrays import (
    folded,
    hash_ngrams,
    merge_intervals,
    split_on_whitespace,
    span_hashes,
    sliding_argmin,
)

small_alphabet_arrays = st.lists(st.integers(0, 2), max_size=60).map(
    lambda xs: np.array(xs, np.uint8)
)


@given(small_alphabet_arrays, st.integers(1, 12))
def test_hashes_match_iff_ngrams_match(symbols, length):
    starts = np.arange(max(len(symbols) - length + 1, 0))
    ngrams = [symbols[start : start + length].tobytes() for start in starts]
    for hashes in (
        hash_ngrams(symbols, length),
        span_hashes(symbols, starts, starts + length),
    ):
        assert (
            len(set(zip(ngrams, hashes, strict=True)))
            == len(set(ngrams))
            == len(set(hashes))
        )


@given(small_alphabet_arrays, st.integers(1, 12))
def test_sliding_argmin_returns_leftmost_minimum(symbols, window_size):
    window_starts = range(len(symbols) - window_size + 1)
    expected = [
        start + symbols[start : start + window_size].argmin() for start in window_starts
    ]
    assert (
        sliding_argmin(symbols.astype(np.uint64) << 32, window_size).tolist()
        == expected
    )


@given(st.lists(st.sampled_from(b"aAZ[ \x00\x08\t\n\v\f\r\x0e\x1f\x85\xc9")).map(bytes))
def test_splits_words_on_ascii_whitespace(text):
    words = split_on_whitespace([text])
    assert [
        text[start:end] for start, end in zip(words.starts, words.ends)
    ] == text.split()
    assert folded(text) == b" ".join(text.lower().split())


@given(st.lists(st.tuples(st.integers(0, 40), st.integers(1, 6))))
def test_merged_intervals_preserve_coverage_and_are_not_adjacent(intervals):
    starts, lengths = np.array(intervals, np.int64).reshape(-1, 2).T
    merged_starts, merged_ends = merge_intervals(starts, starts + lengths)
    covered = {i for start, length in intervals for i in range(start, start + length)}
    assert [
        i for span in zip(merged_starts, merged_ends) for i in range(*span)
    ] == sorted(covered)
    assert (merged_starts[1:] > merged_ends[:-1]).all()
