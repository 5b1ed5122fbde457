"""Tests that winnowing finds the same benchmark overlap as a brute-force n-gram search."""

import random
import re
from collections import Counter, defaultdict

import pytest

from feeledger.llm import decontamination
from feeledger.llm.decontamination import benchmark_overlap, drop_contaminated
from tests.llm.corpus import documents, make_edge_case_rows, prose
from tests.support.tables import row_multiset, make_df

BENCHMARK_SCHEMA = "item_id bigint, text string"


def tokenize_words(text: str | None) -> tuple[str, ...]:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased))


def compute_expected(
    rows: list[tuple], items: list[tuple], window_size: int
) -> Counter:
    ids_by_window = defaultdict(set)
    for item_id, text in items:
        words = tokenize_words(text)
        for start in range(max(len(words) - window_size + 1, 1) if words else 0):
            ids_by_window[words[start : start + window_size]].add(item_id)
    expected = Counter()
    for doc_id, text in rows:
        words = tokenize_words(text)
        hit_positions = set()
        item_ids = set()
        for length in set(map(len, ids_by_window)):
            for start in range(len(words) - length + 1):
                if words[start : start + length] in ids_by_window:
                    hit_positions.update(range(start, start + length))
                    item_ids |= ids_by_window[words[start : start + length]] - {None}
        expected[
            doc_id, len(words), tuple(sorted(hit_positions)), tuple(sorted(item_ids))
        ] += 1
    return expected


def found(spark, rows: list[tuple], items: list[tuple], window_size: int) -> Counter:
    overlap_df = benchmark_overlap(
        documents(spark, rows), make_df(spark, BENCHMARK_SCHEMA, items), window_size
    )
    return Counter(
        (row.doc_id, row.n_words, tuple(row.hit_words), tuple(row.item_ids))
        for row in overlap_df.collect()
    )


def test_overlap_matches_brute_force_on_excerpts_and_edge_cases(spark):
    item_words = prose(1, 30).split()
    items = [
        (1, " ".join(item_words)),
        (1, " ".join(item_words)),
        (2, "ONE!"),
        (3, "école 全角"),
        (4, None),
    ]
    items += [(5, "..."), (None, prose(9008, 12)), (10, prose(9012, 25)), (6, "a b c")]
    rows = [
        (n, f"{prose(n + 50, 7)} {', '.join(item_words[n : 2 * n])} x")
        for n in range(7, 14)
    ]
    rows += [
        (20, " ".join(item_words[:6])),
        (21, " ".join(item_words[6:12])),
        *make_edge_case_rows(),
    ]
    assert found(spark, rows, items, 10) == compute_expected(rows, items, 10)


@pytest.mark.parametrize("size", [1, 10])
def test_overlap_matches_brute_force_with_frequent_hash_ties(spark, as_if_large, size):
    rng = random.Random(size)

    def make_rows(count: int, min_words: int, max_words: int) -> list[tuple]:
        lengths = (rng.randint(min_words, max_words) for _ in range(count))
        return list(enumerate(" ".join(rng.choices(["a", "bb"], k=n)) for n in lengths))

    rows = make_rows(60, 0, 80)
    items = make_rows(12, 5, 16)
    assert found(spark, rows, items, size) == compute_expected(rows, items, size)


def test_common_phrase_does_not_cause_join_explosion(spark, monkeypatch):
    join_row_counts = []

    def track_row_count(join_fn):
        def wrapper(*args):
            joined_df = join_fn(*args)
            join_row_counts.append(joined_df.count())
            return joined_df

        return wrapper

    for name in ("lookup", "pair_up"):
        monkeypatch.setattr(
            decontamination, name, track_row_count(getattr(decontamination, name))
        )
    common_phrase = "which of the following statements is most accurate"
    texts = [
        f"{prose(n, 6)} {common_phrase} {prose(5_000 + n, 6)}" for n in range(2_000)
    ]
    rows = list(enumerate(texts[:1_001]))
    items = list(enumerate(texts[1_000:]))
    assert found(spark, rows, items, 10) == compute_expected(rows, items, 10)
    assert sum(join_row_counts) < 5 * len(rows)


@pytest.mark.parametrize(
    "items", [[], [(1, prose(9010, 10))]], ids=["no benchmark", "one item"]
)
def test_only_contaminated_rows_are_dropped(spark, items):
    filtered_df = drop_contaminated(
        documents(spark, make_edge_case_rows()), make_df(spark, BENCHMARK_SCHEMA, items)
    )
    clean_rows = [
        row
        for row in make_edge_case_rows()
        if not items or row != (9009, prose(9010, 70))
    ]
    assert row_multiset(filtered_df) == row_multiset(documents(spark, clean_rows))
