"""Tests that paragraph clusters match brute force and only long duplicate passages are removed."""

import random
from collections import Counter, defaultdict
from functools import cache
from itertools import groupby

import pytest

from feeledger.llm import queries
from feeledger.llm.paragraph_dedup import (
    SimilarityConfig,
    remove_duplicate_passages,
    paragraph_clusters,
)
from tests.llm.brute_force import groups, deduplicate_and_sort
from tests.llm.corpus import documents, replace_words, make_edge_case_rows, prose
from tests.support.tables import row_multiset


@cache
def shingles(text: str) -> set:
    words = text.lower().split()
    return {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}


def are_similar(one: str, other: str) -> bool:
    intersection_size = len(shingles(one) & shingles(other))
    return 5 * intersection_size >= 4 * (
        len(shingles(one)) + len(shingles(other)) - intersection_size
    )


def reference_duplicate_passages(rows: list[tuple]) -> dict[tuple, list[tuple]]:
    """Return the word spans to remove per row by comparing all paragraphs and 50-word windows."""
    lines_by_row = {
        row: [
            " ".join(line.split())
            for line in row[1].lower().split("\n")
            if line.split()
        ]
        for row in deduplicate_and_sort(rows)
    }
    clusters = groups(
        {line for lines in lines_by_row.values() for line in lines}, are_similar
    )
    seen, passages = set(), {}
    for row, lines in lines_by_row.items():
        words, duplicate_mask = row[1].encode().lower().split(), []
        for line in lines:
            duplicate_mask += [id(clusters[line]) in seen] * len(line.split())
            seen.add(id(clusters[line]))
        for start in range(len(words) - 49):
            if (window := tuple(words[start : start + 50])) in seen:
                duplicate_mask[start : start + 50] = [True] * 50
            seen.add(window)
        runs = [
            list(run)
            for is_duplicate, run in groupby(
                range(len(words)), duplicate_mask.__getitem__
            )
            if is_duplicate
        ]
        passages[row] = [(run[0], run[-1] + 1) for run in runs if len(run) >= 40]
    return passages


def assert_clusters_match_brute_force(spark, **options):
    texts = [prose(1, 90), prose(2, 30), "short one", "SHORT  one", "short two"]
    texts += [replace_words(texts[0], position) for position in range(0, 90, 3)]
    texts += [
        replace_words(texts[1], position, tag=tag)
        for position in (0, 1, 15, 29)
        for tag in range(8)
    ]
    texts += [replace_words(prose(3, 120), *range(5, 5 + 12 * n, 12)) for n in range(9)]
    texts += [
        prose(4, 49),
        replace_words(prose(4, 49), 20),
        prose(5, 48),
        replace_words(prose(5, 48), 20),
    ]
    actual = defaultdict(set)
    for row in paragraph_clusters(
        documents(spark, list(enumerate(texts))), **options
    ).collect():
        actual[row.cluster].add(texts[row.doc_id])
    expected = groups(texts, are_similar)
    assert set(map(frozenset, actual.values())) == set(
        map(frozenset, expected.values())
    )


def test_clusters_match_brute_force(spark):
    assert_clusters_match_brute_force(spark)


def test_clusters_match_brute_force_with_oversized_buckets(spark, as_if_large):
    assert_clusters_match_brute_force(spark, block_size=3)


def test_templated_pages_avoid_all_pairs_comparison(spark):
    template = prose(1, 60)
    comparison_count = spark.sparkContext.accumulator(0)
    texts = [f"{template} {prose(100 + n, 12)}" for n in range(4_000)]
    texts += [replace_words(text, 71) for text in texts[:20]]
    clusters_df = paragraph_clusters(
        documents(spark, list(enumerate(texts))), compared=comparison_count
    )
    clusters = dict(clusters_df.select("doc_id", "cluster").collect())
    assert len(set(clusters.values())) == 4_000
    assert all(clusters[n] == clusters[4_000 + n] for n in range(20))
    assert 0 < comparison_count.value < 10 * len(texts)


def test_removed_passages_match_brute_force_with_hash_collisions(spark):
    # Build synthetic words from the Thue-Morse sequence so their polynomial hashes collide.
    colliding_words = [
        "".join(letters[n.bit_count() % 2] for n in range(1_024))
        for letters in ("ab", "ba")
    ]
    texts = [" ".join(f"{word}{n}" for n in range(60)) for word in colliding_words]
    rng = random.Random(4)
    source = prose(1, 600).split()
    for seed in range(40):
        excerpts = (
            source[start : start + rng.randint(35, 90)]
            for start in rng.sample(range(550), 2)
        )
        words = [
            *next(excerpts),
            *prose(10 + seed, rng.randint(0, 60)).split(),
            *next(excerpts),
        ]
        texts.append("".join(word + rng.choice(" " * 40 + "\t\n") for word in words))
    rows = list(enumerate([*texts, f"{prose(2, 7)} " * 20, "la " * 50, "LA " * 51]))
    deduped_rows = remove_duplicate_passages(documents(spark, rows)).collect()
    actual = {
        (row.row.doc_id, row.row.text): list(map(tuple, row.removed))
        for row in deduped_rows
    }
    assert actual == reference_duplicate_passages(rows) and actual[rows[1]] == []


def test_query_matches_brute_force_on_sample_documents(spark, small_dir):
    rows = (
        queries.read_table(spark, small_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    expected = {}
    for (doc_id, text), passages in reference_duplicate_passages(rows).items():
        removed_positions = {
            position for passage in passages for position in range(*passage)
        }
        remaining_words = [
            word
            for position, word in enumerate(text.split())
            if position not in removed_positions
        ]
        expected[doc_id] = (len(passages), len(removed_positions), remaining_words)
    actual = queries.deduplicated_passages(spark, small_dir).collect()
    assert {
        doc_id: (*counts, text.split()) for doc_id, *counts, text in actual
    } == expected


@pytest.mark.parametrize("threshold", [0.5, 0.8, 0.95, 1.0])
def test_lsh_banding_meets_target_recall_at_threshold(threshold):
    bands, rows_per_band = SimilarityConfig(threshold).banding()
    assert (1 - threshold**rows_per_band) ** bands <= 0.001


def test_removes_only_later_occurrences_of_long_passages(spark):
    long_passage = prose(1, 80)
    boilerplate = prose(2, 12)
    short_lines = "\n".join(prose(10 + line, 11) for line in range(5))
    unique_texts = [prose(20 + n, 60) for n in range(6)]
    cases = [
        (f"{boilerplate}\n{long_passage}\n{unique_texts[0]}\n{short_lines}", None),
        (
            f"{unique_texts[1]}\r\n\n{replace_words(long_passage, 40)}\n  end ",
            f"{unique_texts[1]}\r\n\nend ",
        ),
        (f"{boilerplate}\n{unique_texts[2]}", None),
        (f"{unique_texts[3]}\n{short_lines}", unique_texts[3]),
        (
            f"{unique_texts[4]}\n{unique_texts[5]}\n{unique_texts[4]}",
            f"{unique_texts[4]}\n{unique_texts[5]}",
        ),
        (long_passage, ""),
    ]
    rows = [(doc_id, text) for doc_id, (text, _) in enumerate(cases)]
    deduped_rows = (
        remove_duplicate_passages(documents(spark, rows))
        .orderBy("row.doc_id")
        .collect()
    )
    assert [row.text for row in deduped_rows] == [
        text if expected is None else expected for text, expected in cases
    ]
    assert [row.removed_words for row in deduped_rows] == [0, 80, 0, 55, 60, 80]


def test_detects_passages_of_at_least_fifty_words_within_paragraphs(spark):
    lengths = [39] * 10 + [50] * 20 + [140] * 5
    rows = []
    for seed, length in enumerate(lengths):
        passage = prose(seed, length)
        multiline_passage = passage.replace(". ", ".\n")
        rows.append(
            (
                seed,
                f"{prose(100 + seed, 70)} {multiline_passage} {prose(200 + seed, 9)}",
            )
        )
        rows.append(
            (100 + seed, f"{prose(300 + seed, 90)} {passage} {prose(400 + seed, 60)}")
        )
    deduped_by_id = {
        row.row.doc_id: row
        for row in remove_duplicate_passages(documents(spark, rows)).collect()
    }
    for seed, length in enumerate(lengths):
        source = deduped_by_id[seed]
        duplicate = deduped_by_id[100 + seed]
        assert source.text == source.row.text and len(duplicate.removed) == (
            length >= 50
        )
        for start, end in duplicate.removed:
            assert (start, end) == (90, 90 + length)
            words = duplicate.row.text.split(" ")
            assert duplicate.text == " ".join(words[:start] + words[end:])


def test_edge_case_rows_keep_text_unless_duplicate_of_earlier_id(spark):
    docs_df = documents(spark, make_edge_case_rows())
    duplicates = {(None, prose(9007, 70)), (2**62, prose(9011, 70))}
    deduped_df = remove_duplicate_passages(docs_df)
    expected = Counter(
        (row[0], "") if row in duplicates else row for row in make_edge_case_rows()
    )
    assert row_multiset(deduped_df.select("row.doc_id", "text")) == expected
    assert row_multiset(deduped_df.select("row.*")) == row_multiset(docs_df)
