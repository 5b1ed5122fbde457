"""Token alignment matches a reference that tokenizes whole texts and aligns them byte by byte."""

import random
from collections import Counter, defaultdict
from functools import cache
from hashlib import sha256
from itertools import accumulate

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from feeledger.llm import queries
from feeledger.llm.byte_tokenizers import ByteTokenizer
from feeledger.llm.token_alignment import align_tokens, find_group_ends
from tests.llm.corpus import documents, make_edge_case_rows, prose

TOKENIZER_FILES = ("byte_bpe_50k.json", "piece_bpe_32k.model")
FRAGMENTS = [
    *" " * 12,
    *"\n\n\n.,?",
    *"\n\r\t\x00\x0b\x1c\x85\xa0᠎ ​ 　﻿�",
    *"the The ing a s 's 'll ' 12 3 . ); é à Å ß × ² 全角 😀 мир ﬁ".split(),
    *"<s> <0x41> <|endoftext|>".split(),
]


@cache
def plain_tokenizers():
    tokenizer_a = Tokenizer.from_file(
        queries.resolve_tokenizer_path(TOKENIZER_FILES[0])
    )
    tokenizer_a.encode_special_tokens = True
    return tokenizer_a, SentencePieceProcessor(
        model_file=queries.resolve_tokenizer_path(TOKENIZER_FILES[1])
    )


@cache
def plain_alignment(text):
    """Return the groups as (start, end, ids_a, ids_b) and the ID pairs of overlapping tokens."""
    if not text or "▁" in text:
        return [], []
    tokenizer_a, tokenizer_b = plain_tokenizers()
    encoding = tokenizer_a.encode(" " + text, add_special_tokens=False)
    ids_b = tokenizer_b.encode(text)
    pieces = (
        "?" if tokenizer_b.is_byte(n) else tokenizer_b.id_to_piece(n).replace("▁", " ")
        for n in ids_b
    )
    sizes = list(map(len, encoding.tokens)), [len(piece.encode()) for piece in pieces]
    byte_to_token = [
        [token for token, size in enumerate(side) for _ in range(size)]
        for side in sizes
    ]
    boundaries = sorted(set(accumulate(sizes[0])) & set(accumulate(sizes[1])))
    ids = (encoding.ids, ids_b)
    groups = [
        (
            start,
            end,
            *(
                side[lookup[start] : lookup[end - 1] + 1]
                for side, lookup in zip(ids, byte_to_token)
            ),
        )
        for start, end in zip([0, *boundaries], boundaries)
    ]
    return groups, [
        (ids[0][i], ids[1][j]) for i, j in set(zip(*byte_to_token, strict=True))
    ]


def reference_notation(text):
    groups = (token_ids for _, _, *token_ids in plain_alignment(text)[0])
    return ";".join(
        "|".join(",".join(map(str, ids)) for ids in token_ids) for token_ids in groups
    )


def reference_counts(rows):
    counts = Counter(pair for _, text in rows for pair in plain_alignment(text)[1])
    max_counts = defaultdict(int)
    for (_, id_b), count in counts.items():
        max_counts[id_b] = max(max_counts[id_b], count)
    return {
        pair: (count, count == max_counts[pair[1]]) for pair, count in counts.items()
    }


def reference_agreement(rows):
    counts = reference_counts(rows)
    for doc_id, text in rows:
        groups, links = plain_alignment(text)
        token_counts = (sum(len(group[side]) for group in groups) for side in (2, 3))
        totals = (
            sum(counts[pair][metric_index] for pair in links) for metric_index in (1, 0)
        )
        yield doc_id, *token_counts, len(groups), len(links), *totals


@pytest.fixture(scope="module")
def sides(spark):
    return [
        ByteTokenizer.load(spark, queries.resolve_tokenizer_path(name))
        for name in TOKENIZER_FILES
    ]


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    random_texts = (
        "".join(rng.choices(FRAGMENTS, k=rng.randint(1, 30))) for _ in range(3_000)
    )
    return [
        *enumerate([" ", "a ", "a  ", "a▁b", "▁", "=" * 500, *random_texts]),
        *make_edge_case_rows(),
    ]


@pytest.fixture(scope="module")
def alignment(spark, sides, rows):
    return align_tokens(documents(spark, rows), *sides, by_word=True)


@pytest.mark.parametrize("by_word", [False, True])
def test_notation_matches_brute_force(spark, sides, rows, by_word):
    notation_df = align_tokens(documents(spark, rows), *sides, by_word).notation()
    actual = Counter(map(tuple, notation_df.select("doc_id", "groups").collect()))
    assert actual == Counter(
        (doc_id, reference_notation(text)) for doc_id, text in rows
    )


def test_groups_have_expected_offsets_and_token_ids(alignment, rows):
    actual = alignment.groups().drop("row").toArrow().to_pylist()
    assert Counter(repr(tuple(row.values())) for row in actual) == Counter(
        repr((doc_id, group_index, *group))
        for doc_id, text in rows
        for group_index, group in enumerate(plain_alignment(text)[0])
    )


def test_link_counts_mark_all_tied_pairs_as_best(alignment, rows):
    actual = {row[:2]: row[2:] for row in alignment.link_counts().collect()}
    assert actual == reference_counts(rows)
    assert (
        max(
            Counter(
                id_b for (_, id_b), (_, is_best) in actual.items() if is_best
            ).values()
        )
        > 1
    )


@pytest.mark.parametrize("broadcast_pairs", [0, 300, 1 << 20])
def test_agreement_is_independent_of_broadcast_limit(
    alignment, rows, as_if_large, broadcast_pairs
):
    actual = alignment.agreement(broadcast_pairs).drop("row").collect()
    assert Counter(map(tuple, actual)) == Counter(reference_agreement(rows))


@given(
    st.lists(
        st.lists(st.sampled_from(["a", "a", "b", "b", "ab"]), max_size=60), max_size=4
    )
)
def test_group_ends_match_shared_token_boundaries(texts):
    markers = [marker for text in texts for marker in text and [*text, "ab"]]
    ends_a, ends_b = (
        np.flatnonzero([side in marker for marker in markers]) for side in "ab"
    )
    token_counts = [text.count("a") + text.count("ab") + bool(text) for text in texts]
    end_mask_a, end_mask_b = find_group_ends(
        ends_a, ends_b, np.cumsum([0, *token_counts])
    )
    assert (
        list(ends_a[end_mask_a])
        == list(ends_b[end_mask_b])
        == sorted({*ends_a} & {*ends_b})
    )


def test_long_span_without_shared_boundary_is_one_group():
    ends_a, ends_b = (np.append(np.arange(start, 10**6, 2), 10**6) for start in (1, 2))
    end_masks = find_group_ends(ends_a, ends_b, np.array([0, len(ends_a)]))
    assert [mask.sum() for mask in end_masks] == [1, 1]


def test_aligned_documents_are_stored_in_small_row_groups(spark, sides):
    rng = random.Random(7)
    words = [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=5)) for _ in range(20_000)
    ]
    texts = [(doc_id, " ".join(rng.choices(words, k=2_000))) for doc_id in range(400)]
    docs = spark.createDataFrame(texts, "doc_id long, text string").coalesce(1)
    [file] = align_tokens(docs, *sides, by_word=True).table.inputFiles()
    metadata = pq.read_metadata(file)
    sizes = [
        metadata.row_group(n).total_byte_size for n in range(metadata.num_row_groups)
    ]
    assert metadata.num_rows == 400 and sum(sizes) > 10 << 20 and max(sizes) < 3 << 20


def test_aligns_very_long_text(spark, sides):
    text = prose(4, 5_000)
    docs = documents(spark, [(1, " ".join([text] * 100))])
    [actual] = align_tokens(docs, *sides, by_word=True).table.collect()
    [expected] = reference_agreement([(1, text)])
    assert [actual.n_a, actual.n_b, actual.n_groups] == [
        100 * count for count in expected[1:4]
    ]


@pytest.mark.parametrize("rows", [[], [(1, None), (2, ""), (3, "▁")]])
def test_report_handles_input_without_tokens(spark, tmp_path, rows):
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    actual = queries.report_tokenizer_alignment(spark, str(tmp_path)).collect()
    assert sorted(map(tuple, actual)) == [
        (doc_id, 0, 0, 0, 0, 0, 0, "") for doc_id, _ in rows
    ]


def test_report_matches_reference_on_sample_documents(spark, small_dir):
    docs = queries.read_table(spark, small_dir, "documents")
    input_rows = docs.select("doc_id", "text").collect()
    notations = (reference_notation(text) for _, text in input_rows)
    expected = {
        (*metrics, notation and sha256(notation.encode()).hexdigest())
        for metrics, notation in zip(reference_agreement(input_rows), notations)
    }
    result = queries.report_tokenizer_alignment(spark, small_dir)
    count_columns = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]
    assert result.columns == ["doc_id", *count_columns, "groups_sha256"]
    assert set(map(tuple, result.collect())) == expected
