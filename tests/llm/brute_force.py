"""Brute-force reference implementations of several operators."""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterable, Sequence
from itertools import combinations

import numpy as np


def groups(items: Iterable[Hashable], has_edge: Callable) -> dict:
    """Map each item to its connected component by comparing all pairs."""
    components = {item: {item} for item in items}
    for left, right in combinations(components, 2):
        if components[left] is not components[right] and has_edge(left, right):
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return components


def deduplicate_and_sort(rows: Iterable[tuple]) -> list[tuple]:
    """Return the distinct rows sorted by ID, nulls last."""
    return sorted(dict.fromkeys(rows), key=lambda row: (row[0] is None, row[0] or 0))


def find_periodic_runs(
    words: Sequence, min_words: int = 24, min_repeats: int = 3
) -> list[tuple]:
    """Return each periodic run's start, length and period by comparing all words at every lag."""
    word_ids = np.unique(np.array(words, object), return_inverse=True)[1]
    period_by_span = {}
    for period in range(1, len(words) // min_repeats + 1):
        mismatches = word_ids[:-period] != word_ids[period:]
        boundaries = np.flatnonzero(np.concatenate([[True], mismatches, [True]]))
        lengths = np.diff(boundaries) - 1 + period
        for index in np.flatnonzero(lengths >= max(min_words, min_repeats * period)):
            period_by_span.setdefault(
                (int(boundaries[index]), int(lengths[index])), period
            )
    runs = [
        (start, length, period) for (start, length), period in period_by_span.items()
    ]
    return sorted(runs, key=lambda run: (run[0], run[2]))


def remove_repeats(words: Sequence, runs: Iterable[tuple]) -> list:
    """Remove the words that fall within any run after its first period."""
    dropped = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    return [word for i, word in enumerate(words) if i not in dropped]
