"""Suffix array deduplication removes the same bytes as a brute-force sliding window scan."""

import random
from collections import Counter

import numpy as np
import pytest

from feeledger.llm import difference_cover
from feeledger.llm.difference_cover import FAN_OUT, TEXT_BLOCK_SCHEMA, repeated_prefixes
from feeledger.llm.suffix_dedup import remove_repeated_spans
from tests.llm.brute_force import deduplicate_and_sort
from tests.llm.corpus import documents, replace_words, make_edge_case_rows, prose


def compute_expected(rows: list[tuple], window_size: int) -> Counter:
    seen, results = set(), {}
    for doc_id, text in deduplicate_and_sort(rows):
        content = (text or "").encode()
        removed_mask = np.zeros(len(content), bool)
        for start in range(len(content) - window_size + 1):
            if content[start : start + window_size] in seen:
                removed_mask[start : start + window_size] = True
            seen.add(content[start : start + window_size])
        bounds = np.flatnonzero(
            np.diff(removed_mask, prepend=False, append=False)
        ).tolist()
        kept_bytes = np.frombuffer(content, np.uint8)[~removed_mask].tobytes()
        results[doc_id, text] = (
            doc_id,
            len(content),
            tuple(zip(bounds[::2], bounds[1::2])),
            kept_bytes,
        )
    return Counter(results[row] for row in rows)


def found(spark, rows: list[tuple], window_size: int, **options) -> Counter:
    result = remove_repeated_spans(
        documents(spark, rows), window_size, **options
    ).collect()
    return Counter(
        (*row[:2], tuple(map(tuple, row.removed)), bytes(row.kept)) for row in result
    )


def make_repetitive_rows() -> list[tuple]:
    passage = prose(1, 120)
    digits = "".join(random.Random(2).choices("0123456789", k=100))
    texts = [
        *(
            f"{prose(10 + n, n)} {replace_words(passage, 9 * n)}\n{prose(30 + n, 5)}"
            for n in range(12)
        ),
        f"a{digits}a",
        f"b{digits}b",
        f"c{digits[:99]}c",
        f"d{digits[:60]}",
        f"{digits[60:]}d",
        "ab " * 2_000,
        "x" * 100,
        "x" * 101,
        f"{prose(3, 40)}|{prose(4, 30)}|{prose(3, 40)}",
        *[passage] * 20,
    ]
    return [(len(texts) - index, text) for index, text in enumerate(texts)]


@pytest.mark.parametrize("size", [100, 7])
def test_removal_matches_brute_force(spark, size):
    rows = make_repetitive_rows() + make_edge_case_rows()
    assert found(spark, rows, size) == compute_expected(rows, size)


@pytest.mark.parametrize("fan_out", [FAN_OUT, 8])
def test_removal_matches_brute_force_with_many_ranges_and_shuffle_joins(
    spark, as_if_large, fan_out
):
    rows = make_repetitive_rows()
    assert found(spark, rows, 100, range_rows=200, fan_out=fan_out) == compute_expected(
        rows, 100
    )


@pytest.mark.parametrize(("fan_out", "n_levels"), [(FAN_OUT, 1), (12, 2), (5, 3)])
def test_range_partitions_are_bounded_and_ordered_at_any_fan_out(
    spark, fan_out, n_levels
):
    rng, depth, range_rows = random.Random(4), 8, 300
    # A third of each text is one repeated letter, so those suffixes share the same sort key.
    texts = [bytes(rng.choices(b"abcdefgh", k=800)) + b"e" * 400 for _ in range(30)]
    eligible_mask = bytes(offset + depth <= 1_200 for offset in range(1_200))
    rows = [
        (block, text, eligible_mask, [0], [block]) for block, text in enumerate(texts)
    ]
    sizing = difference_cover._SortSizing(sum(map(len, texts)), range_rows, fan_out)
    result_df = difference_cover._sample_sort(
        spark.createDataFrame(rows, TEXT_BLOCK_SCHEMA),
        difference_cover._PrefixOrdering(1, depth),
        sizing,
        lambda range_id, ranks, origins: (
            origins["position"],
            np.full(len(ranks), range_id),
        ),
    )
    result_table = result_df.filter("NOT is_twin").toArrow()
    assignments = sorted(
        (texts[block][offset : offset + depth], range_id)
        for row_index, block in enumerate(result_table["block"].to_pylist())
        for offset, range_id in difference_cover._unpack_results(
            result_table.slice(row_index, 1)
        ).tolist()
    )
    prefixes, range_ids = map(list, zip(*assignments))
    prefix_sets = (
        {text[i : i + depth] for i in range(len(text) - depth + 1)} for text in texts
    )
    assert len(sizing.levels) == n_levels
    assert prefixes == sorted(
        prefix for prefix_set in prefix_sets for prefix in prefix_set
    )
    assert range_ids == sorted(range_ids) and len(set(assignments)) == len(
        set(prefixes)
    )
    assert max(Counter(range_ids).values()) <= 3 * range_rows


@pytest.mark.parametrize("length", [0, 10**8, 400_000 * FAN_OUT, 10**11, 10**14])
def test_sort_sizing_allocates_enough_ranges_within_three_levels(length):
    sizing = difference_cover._SortSizing(length, 400_000, FAN_OUT)
    assert length < sizing.most_ranges * 400_000 <= 1.1 * length + 400_000
    assert (
        max(sizing.fans) <= FAN_OUT and len(sizing.fans) <= 3 and sizing.name_width <= 8
    )


@pytest.mark.parametrize("depth", [11, 36, 109])
def test_finds_repeated_prefixes_at_each_recursion_depth(spark, depth):
    rng = random.Random(depth)
    pattern = bytes(rng.choices(b"\x00\x01\xff", k=170))
    texts = [bytearray(pattern * 4)[start:] for start in range(8)]
    for text in texts:
        for position in rng.sample(range(len(text)), 5):
            text[position] = rng.choice(b"\x00\x01\xff")
    rows, expected, seen = [], set(), set()
    for text_index, text in enumerate(map(bytes, texts)):
        block = text_index * 3 % len(texts)
        eligible_mask = [
            offset + depth <= len(text) and rng.random() < 0.8
            for offset in range(len(text))
        ]
        rows.append((block, text, bytes(eligible_mask), [0], [text_index]))
        for offset in np.flatnonzero(eligible_mask):
            if text[offset : offset + depth] in seen:
                expected.add((block, offset))
            seen.add(text[offset : offset + depth])
    blocks = spark.createDataFrame(rows, TEXT_BLOCK_SCHEMA)
    result = repeated_prefixes(
        blocks, sum(map(len, texts)), depth, range_rows=300
    ).collect()
    assert {
        (block, offset)
        for block, packed in result
        for offset in np.frombuffer(packed, "<u4")
    } == expected
