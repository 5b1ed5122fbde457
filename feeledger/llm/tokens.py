"""Tokenize documents and split them into pieces that fit a training sequence."""

from __future__ import annotations

import struct
from collections.abc import Sequence
from itertools import filterfalse

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from feeledger.llm.arrays import iter_row_batches, append_columns
from feeledger.llm.steps import select_keyed_texts

_ID_BYTES = 4
_BATCH_BYTES = 4 << 20

# Look up Latin letters and trailing punctuation separately, which leaves far fewer distinct words.
_PLAIN_WORD = "^(?P<letters>[A-Za-zÀ-ÖØ-öø-ÿ]+)(?P<marks>[[:punct:]]*)$"

# A worker clears its word cache once it exceeds this many entries.
_MAX_CACHED_WORDS = 600_000


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    max_tokens: int,
    end_id: int,
    by_word: bool = False,
) -> DataFrame:
    """Return ``doc_id``, ``piece``, ``start``, ``length`` and ``ids`` for each document piece.

    ``end_id`` is appended to every document, so a null or empty text yields one token. Only
    documents over ``max_tokens`` are split, and every piece except the last is full. ``start`` is
    the piece's token offset in the document, and ``ids`` holds little-endian unsigned 32-bit
    integers. Each row is a separate document, even if its id is null or duplicated.

    Args:
        tokenizer_path: path on the driver to a ``tokenizers`` library file.
        by_word: tokenize each distinct word once per worker. Several times faster, but only
            correct for tokenizers that lowercase, drop whitespace, split letters from trailing
            punctuation, and pass a-z words to their model unchanged.
    """
    if max_tokens < 1:
        raise ValueError("A piece must hold at least one token")
    # Workers reuse broadcast values across tasks, so the word cache persists too.
    encoder_state = (Tokenizer.from_file(tokenizer_path), {} if by_word else None)
    encoder_bc = docs.sparkSession.sparkContext.broadcast(encoder_state)
    end_token = _pack_ids([end_id])
    piece_bytes = max_tokens * _ID_BYTES

    def tokenize_batches(batches):
        for rows, texts in iter_row_batches(batches, _BATCH_BYTES):
            pieces = [
                (row, start // piece_bytes, ids[start : start + piece_bytes])
                for row, ids in enumerate(
                    ids + end_token for ids in _encode_texts(texts, *encoder_bc.value)
                )
                for start in range(0, len(ids), piece_bytes)
            ]
            row_indices, piece_indices, packed_ids = zip(*pieces)
            yield append_columns(
                rows.take(list(row_indices)),
                piece=np.array(piece_indices, np.int32),
                start=np.array(piece_indices, np.int64) * max_tokens,
                length=np.array([len(ids) for ids in packed_ids], np.int64)
                // _ID_BYTES,
                ids=pa.array(packed_ids, pa.binary()),
            )

    schema = "doc_id long, piece int, start long, length long, ids binary"
    return (
        select_keyed_texts(docs).drop("text_hash").mapInArrow(tokenize_batches, schema)
    )


def _pack_ids(ids: Sequence[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def _encode_texts(
    texts: list[bytes], tokenizer: Tokenizer, cache: dict | None
) -> list[bytes]:
    """Return each text's packed token ids, encoding word by word if a ``cache`` is provided."""
    if cache is None:
        strings = [text.decode(errors="replace") for text in texts]
        encodings = tokenizer.encode_batch_fast(strings, add_special_tokens=False)
        return [_pack_ids(encoding.ids) for encoding in encodings]
    if len(cache) > _MAX_CACHED_WORDS:
        cache.clear()
    word_lists = pc.ascii_split_whitespace(
        pa.array(texts, pa.binary()).view(pa.string())
    )
    words = word_lists.flatten().dictionary_encode()
    letters, punctuation = pc.extract_regex(words.dictionary, _PLAIN_WORD).flatten()
    parts = (
        pc.coalesce(pc.ascii_lower(letters), words.dictionary),
        punctuation.fill_null(""),
    )
    ids = pc.binary_join_element_wise(
        *(_lookup_word_ids(part, tokenizer, cache) for part in parts), b""
    )
    ids_by_text = pa.ListArray.from_arrays(word_lists.offsets, ids.take(words.indices))
    return pc.binary_join(ids_by_text, b"").to_pylist()


def _lookup_word_ids(
    words: pa.Array, tokenizer: Tokenizer, cache: dict[bytes, bytes]
) -> pa.Array:
    dict_encoded = words.view(pa.binary()).dictionary_encode()
    distinct = dict_encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
    _cache_word_ids(list(filterfalse(cache.__contains__, distinct)), tokenizer, cache)
    return pa.array(list(map(cache.__getitem__, distinct)), pa.binary()).take(
        dict_encoded.indices
    )


def _cache_word_ids(
    words: list[bytes], tokenizer: Tokenizer, cache: dict[bytes, bytes]
) -> None:
    tokenize = tokenizer.model.tokenize
    fallback_words = []
    for word in words:
        if word.isalpha() and word.islower():
            cache[word] = _pack_ids([token.id for token in tokenize(word.decode())])
        else:
            fallback_words.append(word)
    strings = [word.decode(errors="replace") for word in fallback_words]
    encoding = tokenizer.encode(strings, is_pretokenized=True, add_special_tokens=False)
    ids = _pack_ids(encoding.ids)
    offsets = (
        _ID_BYTES
        * np.searchsorted(encoding.word_ids, np.arange(len(fallback_words) + 1))
    ).tolist()
    cache.update(
        zip(
            fallback_words, (ids[start:end] for start, end in zip(offsets, offsets[1:]))
        )
    )
