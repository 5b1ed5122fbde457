"""Tests that periodic runs match a brute-force scan of every period. All inputs are synthetic."""

import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from feeledger.llm import periodic_runs
from feeledger.llm.arrays import split_on_whitespace
from feeledger.llm.periodic_runs import (
    RunRule,
    collapse_periodic_runs,
    find_candidate_segments,
)
from feeledger.llm.queries import report_periodic_runs
from tests.llm import brute_force
from tests.llm.corpus import documents, make_edge_case_rows, prose

REPEAT_SPECS = st.lists(
    st.tuples(st.text("abc", min_size=1, max_size=7), st.integers(1, 14)), max_size=5
)
NESTED_REPEATS = st.builds(
    lambda specs, n: "".join(unit * count for unit, count in specs) * n,
    REPEAT_SPECS,
    st.integers(1, 4),
)


def make_fibonacci_text(length):
    previous, current = "a", "ab"
    while len(current) < length:
        previous, current = current, current + previous
    return " ".join(current[:length])


def find_runs_by_text(*texts, rule=RunRule()):
    return periodic_runs._find_runs_per_text(
        split_on_whitespace([text.encode() for text in texts]), rule
    )


def run_collapse(spark, rows):
    result = collapse_periodic_runs(documents(spark, rows)).collect()
    return [
        (row.doc_id, row.n_words, tuple(map(tuple, row.runs)), row.text)
        for row in result
    ]


def test_runs_and_remaining_words_match_brute_force(spark):
    rng = random.Random(1)
    texts = [
        "go " * 23,
        "go " * 24,
        "Go go " * 12,
        f"{prose(1, 9)} " * 3,
        f"{prose(1, 9)} " * 2 + prose(1, 8),
        f"{prose(2, 30)} {f'{prose(3, 40)}\n' * 4}{prose(4, 30)}",
        ("x " * 30 + "y\t") * 5,
        make_fibonacci_text(3_000),
        *(" ".join(rng.choices("ab", (9, 1), k=400)) for _ in range(30)),
    ]
    rows = [*enumerate(texts), *make_edge_case_rows()]
    expected = Counter()
    for doc_id, text in rows:
        words = (text or "").encode().split()
        runs = brute_force.find_periodic_runs(words)
        expected[
            doc_id, len(words), tuple(runs), *brute_force.remove_repeats(words, runs)
        ] += 1
    actual = run_collapse(spark, rows)
    assert (
        Counter((*row, *(text or "").encode().split()) for *row, text in actual)
        == expected
    )


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.lists(NESTED_REPEATS, max_size=3), max_size=3),
    st.integers(1, 30),
    st.integers(3, 5),
)
def test_nested_repeats_match_brute_force_for_any_rule(texts, min_words, min_repeats):
    word_lists = [list("".join(parts)) for parts in texts]
    actual = find_runs_by_text(
        *map(" ".join, word_lists), rule=RunRule(min_words, min_repeats)
    )
    assert actual == [
        brute_force.find_periodic_runs(words, min_words, min_repeats)
        for words in word_lists
    ]


def test_hash_collisions_do_not_affect_results(monkeypatch):
    monkeypatch.setattr(
        periodic_runs, "span_hashes", lambda _, starts, ends: np.zeros_like(starts)
    )
    text = make_fibonacci_text(2_000)
    assert find_runs_by_text(text) == [brute_force.find_periodic_runs(text.split())]


def test_splitting_continues_until_no_segment_has_a_rare_word():
    # Word 9 is rare initially; 7 becomes rare after the first split, and 8 after the second.
    words = np.array([7, 7, 9, 8, 8, 7, 8, *[1, 2] * 15])
    starts, ends = find_candidate_segments(
        words, np.array([0]), np.array([len(words)]), RunRule()
    )
    assert (list(starts), list(ends)) == ([7], [37])


def test_finds_runs_when_splitting_converges_slowly():
    staggered = " ".join(f"{n + 2} {n + 1} {n}" for n in range(3_000))
    words = staggered.split()
    words[4_500:4_500] = ["loop"] * 30
    assert find_runs_by_text(" ".join(words)) == [[(4_500, 30, 1)]]


def test_collapse_preserves_bytes_outside_repeats(spark):
    text = " Start\n\n" + "é  ö\n" * 12 + "\tEnd "
    assert sorted(run_collapse(spark, [(1, text), (2, None), (3, " \n")])) == [
        (1, 26, ((1, 24, 2),), " Start\n\né  ö\n\tEnd "),
        (2, 0, (), None),
        (3, 0, (), " \n"),
    ]


def test_very_long_texts(spark):
    increasing_runs = "".join("a " * (20_000 + step) + "b " for step in range(40))
    rows = [
        (1, "a " * 1_000_000),
        (2, f"{prose(5, 150_000)} " * 4),
        (3, increasing_runs),
    ]
    runs = [row[2] for row in sorted(run_collapse(spark, rows))]
    assert runs[:2] == [((0, 1_000_000, 1),), ((0, 600_000, 150_000),)]
    assert [run[1:] for run in runs[2]] == [(20_000 + step, 1) for step in range(40)]


def test_report_selects_first_run_with_most_repeats(spark):
    tied = "a b " * 12 + "c d e " * 13 + "f g " * 13
    nearly_tied = (
        f"{prose(6, 1_001)} " * 3 + f"{prose(6, 1)} " + f"{prose(7, 1_000)} " * 3
    )
    rows = [(1, tied), (2, nearly_tied + prose(7, 1)), (3, None)]
    assert sorted(
        row[:6] for row in report_periodic_runs(documents(spark, rows)).collect()
    ) == [
        (1, 3, 24, 39, 3, 13_000),
        (2, 2, 3_004, 3_001, 1_000, 3_001),
        (3, 0, None, None, None, None),
    ]


def test_empty_table_and_invalid_rule(spark):
    assert report_periodic_runs(documents(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="three times"):
        RunRule(min_repeats=2)
