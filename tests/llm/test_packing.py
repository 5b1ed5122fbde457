"""Tests that sequence packing is as efficient as best-fit decreasing and preserves tokens."""

import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from feeledger.llm.packing import pack_best_fit, assemble_sequences
from feeledger.llm.tokens import tokenize_into_pieces
from tests.llm.corpus import CLASHING_NAMES, documents, make_edge_case_rows
from tests.support.tables import row_multiset, make_df

PIECES_SCHEMA = "doc_id bigint, piece int, length bigint"


def best_fit_decreasing(lengths: list[int], capacity: int) -> int:
    free_space = []
    for length in sorted(lengths, reverse=True):
        best_fit = min((space for space in free_space if space >= length), default=None)
        if best_fit is not None:
            free_space.remove(best_fit)
        free_space.append((best_fit or capacity) - length)
    return len(free_space)


def validate_and_count_sequences(packed_rows: list, capacity: int) -> int:
    """Assert that sequences are contiguous from offset 0 and within capacity; return their count."""
    sequence_lengths = defaultdict(int)
    for piece in sorted(packed_rows, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


@pytest.mark.parametrize(("lane_rows", "allowance"), [(10_000, 1), (300, 1.01)])
def test_packing_is_as_efficient_as_best_fit_decreasing(spark, lane_rows, allowance):
    rng = random.Random(1)
    lengths = [min(512, 1 + int(rng.lognormvariate(4.8, 1))) for _ in range(2_000)] + [
        90
    ] * 1_000
    pieces_df = make_df(
        spark,
        PIECES_SCHEMA,
        [(n % 2_500 or None, 0, size) for n, size in enumerate(lengths)],
    )
    pieces_df = pieces_df.withColumns({name: lit(name) for name in CLASHING_NAMES})
    packed_df = pack_best_fit(pieces_df, 512, lane_rows=lane_rows)
    assert row_multiset(packed_df.drop("sequence_id", "offset")) == row_multiset(
        pieces_df
    )
    assert validate_and_count_sequences(
        packed_df.collect(), 512
    ) <= allowance * best_fit_decreasing(lengths, 512)


@pytest.mark.parametrize("length", [None, 0, 9])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="length from 1 to 8"):
        pack_best_fit(make_df(spark, PIECES_SCHEMA, [(1, 0, length)]), 8)


@pytest.mark.parametrize(
    ("name", "by_word"), [("word_bpe_49k", True), ("byte_bpe_50k", False)]
)
def test_sequences_preserve_document_tokens(spark, name, by_word):
    tokenizer_path = os.path.join(os.environ["TOKENIZER_DIR"], f"{name}.json")
    edge_case_text = (
        "It's 2024, ΟΔΟΣ e\u0301 \u0301x <|endoftext|>İ a\u00a0b \u3000 \x1c'll ''s"
    )
    edge_case_text += " Élan!! DOG's dogs' J\u030c. a<|ENDOFTEXT|> b=\u0338 Straße,***"
    rows = [(1, edge_case_text), (2, "a " * 63), (3, "a " * 64), *make_edge_case_rows()]
    pieces_df = tokenize_into_pieces(
        documents(spark, rows), tokenizer_path, 64, end_id=0, by_word=by_word
    )
    packed_df = pack_best_fit(pieces_df, 64)
    validate_and_count_sequences(packed_df.collect(), 64)
    sequences = {
        sequence_id: np.frombuffer(ids, "<u4")
        for sequence_id, ids, _ in assemble_sequences(packed_df).collect()
    }
    actual = Counter(
        (
            row.doc_id,
            row.piece,
            row.start,
            *sequences[row.sequence_id][row.offset :][: row.length],
        )
        for row in packed_df.collect()
    )
    tokenizer = Tokenizer.from_file(tokenizer_path)
    expected = Counter()
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        expected.update(
            (doc_id, start // 64, start, *ids[start : start + 64])
            for start in range(0, len(ids), 64)
        )
    assert actual == expected
