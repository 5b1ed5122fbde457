"""SimHash groups match a brute-force pairwise comparison."""

import re
from collections import Counter
from functools import cache

import pytest
import xxhash

from feeledger.llm.simhash import drop_near_duplicates, simhash_groups
from tests.llm.brute_force import groups
from tests.llm.corpus import documents, replace_words, make_edge_case_rows, prose
from tests.support.tables import row_multiset


@cache
def fingerprint(text: str | None) -> int:
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingle_starts = range(max(len(words) - 3, 1) if words else 0)
    hashes = [
        xxhash.xxh64_intdigest(" ".join(words[i : i + 4]).encode(), 42)
        for i in shingle_starts
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def compute_expected(rows: list[tuple], max_distance: int) -> Counter:
    fingerprints = [fingerprint(text) for _, text in rows]
    components = groups(fingerprints, lambda a, b: (a ^ b).bit_count() <= max_distance)
    expected = Counter()
    for (doc_id, _), doc_fp in zip(rows, fingerprints):
        member_ids = [
            row[0] for row, fp in zip(rows, fingerprints) if fp in components[doc_fp]
        ]
        component_id = min(
            (member_id for member_id in member_ids if member_id is not None),
            default=None,
        )
        expected[doc_id, doc_fp - (doc_fp >> 63 << 64), component_id] += 1
    return expected


def make_near_duplicates() -> list[tuple]:
    texts = []
    for seed in range(6):
        texts.append(prose(seed, 250))
        for step in range(25):
            texts.append(replace_words(texts[-1 - step % 2], step * 9))
    return list(enumerate(texts))


@pytest.mark.parametrize(
    ("distance", "segments"), [(4, None), (4, 2), (4, 3), (7, 3), (0, None)]
)
def test_groups_match_brute_force(spark, distance, segments):
    rows = make_near_duplicates() + make_edge_case_rows()
    actual = simhash_groups(documents(spark, rows), 4, distance, segments)
    assert row_multiset(
        actual, "doc_id", "fingerprint", "component_id"
    ) == compute_expected(rows, distance)


def test_oversized_buckets_preserve_all_matches(spark, as_if_large):
    rows = make_near_duplicates() + [(500 + i, prose(1, 250)) for i in range(80)]
    actual = simhash_groups(documents(spark, rows), block_size=3)
    expected = compute_expected(rows, 4)
    assert 6 < len({component for *_, component in expected}) < 100
    assert row_multiset(actual, "doc_id", "fingerprint", "component_id") == expected


def test_drop_near_duplicates_keeps_one_original_row_per_group(spark):
    docs = documents(spark, make_edge_case_rows())
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns and row_multiset(
        deduplicated
    ) <= row_multiset(docs)
    expected_ids = [9001, 9004, 9005, None, 9007, 9008, 9009, 9009, -5, 9012]
    assert row_multiset(deduplicated, "doc_id") == Counter(
        (doc_id,) for doc_id in expected_ids
    )
