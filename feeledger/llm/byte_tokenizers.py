"""Tokenizers with a known byte sequence per token, so their outputs can be aligned by offset."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import chain, count, pairwise, repeat
from pathlib import Path
from string import punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from feeledger.llm.arrays import lengths_to_offsets, to_binary_array, from_binary_array

# Maps a batch of texts to their concatenated token ids and each text's offset into those ids.
_Encoder = Callable[[list[str]], tuple[Sequence[int], np.ndarray]]

# A worker clears its tokenization cache once the estimated size exceeds this limit.
_MAX_CACHE_BYTES = 96 << 20
_BYTES_PER_ENTRY = 120

# A SentencePiece model is a protobuf, so appended fields override earlier ones. These bytes encode
# normalizer_spec { add_dummy_prefix: false, remove_extra_whitespaces: false }.
_PRESERVE_WHITESPACE_SPEC = b"\x1a\x04\x18\x00\x20\x00"


@dataclass(frozen=True)
class TokenSizes:
    """Token byte lengths, used to compute offsets for stored ids without loading the tokenizer."""

    id_type: np.dtype
    lengths: np.ndarray

    def token_ends(self, ids: np.ndarray) -> np.ndarray:
        """Return each token's end byte offset in the concatenated token sequence."""
        return np.cumsum(self.lengths.take(ids), dtype=np.int64)


@dataclass(frozen=True)
class ByteTokenizer:
    """A broadcast tokenizer for use in Spark tasks. Its file only needs to exist on the driver.

    Attributes:
        n_ids: the vocabulary size.
    """

    n_ids: int
    _open: Callable[[bytes], _Encoder]
    # Workers reuse broadcast values across tasks, so anything cached in this one is reused too.
    _shared: Broadcast

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ByteTokenizer:
        """Load a byte-level Hugging Face tokenizers ``.json`` file or a SentencePiece model."""
        definition = Path(path).read_bytes()
        is_json = path.endswith(".json")
        tokens = (_load_byte_level_vocab if is_json else _load_sentencepiece_vocab)(
            definition
        )
        bigrams = np.zeros((256, 256), bool)
        bigrams[tuple(zip(*{pair for token in tokens for pair in pairwise(token)}))] = (
            True
        )
        state = {
            "definition": definition,
            "tokens": pa.array(tokens, pa.binary()),
            "joins": bigrams,
        }
        encoder_factory = (
            _build_byte_level_encoder if is_json else _build_sentencepiece_encoder
        )
        return cls(len(tokens), encoder_factory, spark.sparkContext.broadcast(state))

    @property
    def id_type(self) -> np.dtype:
        """The smallest little-endian unsigned integer dtype that fits every token id."""
        return np.min_scalar_type(self.n_ids - 1).newbyteorder("<")

    @property
    def sizes(self) -> TokenSizes:
        """Token byte lengths. Passing only these to a task lets its worker free the tokenizer."""
        return TokenSizes(
            self.id_type, pc.binary_length(self._shared.value["tokens"]).to_numpy()
        )

    def token_ends(self, ids: np.ndarray) -> np.ndarray:
        """Return each token's end byte offset in the concatenated token sequence."""
        return self.sizes.token_ends(ids)

    def joins(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Return whether each byte bigram ``(first, second)`` occurs within any token."""
        return self._shared.value["joins"][first, second]

    def encode(self, texts: list[str]) -> pa.Array:
        """Encode texts to packed ids, adding no prefix space and treating special tokens as text."""
        state = self._shared.value
        if "encoder" not in state:
            state["encoder"] = self._open(state["definition"])
        ids, offsets = state["encoder"](texts)
        return to_binary_array(np.array(ids, self.id_type), offsets)

    def decode(self, packed_ids: pa.Array) -> pa.Array:
        """Decode each text's packed token ids to bytes."""
        ids, offsets = from_binary_array(packed_ids, self.id_type)
        tokens = self._shared.value["tokens"].take(ids)
        return pc.binary_join(pa.ListArray.from_arrays(offsets, tokens), b"")


def encode_with_tokenizers(
    texts: pa.Array, tokenizers: Sequence[ByteTokenizer], cache: dict, by_word: bool
) -> list[pa.Array]:
    """Encode binary texts, returning one array of packed ids per tokenizer.

    Pass an empty dict as ``cache`` and reuse it across calls. It caches the ids of whole texts or,
    with ``by_word``, of individual words and the punctuation and line breaks between them.
    """
    if not cache or cache["bytes"] > _MAX_CACHE_BYTES:
        cache.update(
            slots={}, ids=[pa.array([], pa.binary())] * len(tokenizers), bytes=0
        )
    data, offsets = from_binary_array(texts, np.uint8)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[offsets] = True
    if by_word:
        is_boundary[_find_word_boundaries(data, tokenizers)] = True
    boundaries = np.flatnonzero(is_boundary)
    segments = to_binary_array(data, boundaries).dictionary_encode()

    distinct = segments.dictionary.to_numpy(zero_copy_only=False)
    slot_map = cache["slots"]
    slots = np.fromiter(
        map(slot_map.get, distinct.tolist(), repeat(-1)), np.int64, len(distinct)
    )
    if misses := distinct[slots < 0].tolist():
        strings = [segment.decode(errors="replace") for segment in misses]
        new_ids = (tokenizer.encode(strings) for tokenizer in tokenizers)
        cache["ids"] = list(map(pa.concat_arrays, zip(cache["ids"], new_ids)))
        cache["bytes"] += _BYTES_PER_ENTRY * len(misses) + 3 * sum(map(len, misses))
        slots[slots < 0] = len(slot_map) + np.arange(len(misses))
        slot_map.update(zip(misses, count(len(slot_map))))
    slots, segment_offsets = slots.take(segments.indices), np.searchsorted(
        boundaries, offsets
    )
    by_text = (
        pa.ListArray.from_arrays(segment_offsets, ids.take(slots))
        for ids in cache["ids"]
    )
    return [pc.binary_join(segment_ids, b"") for segment_ids in by_text]


def _find_word_boundaries(
    data: np.ndarray, tokenizers: Sequence[ByteTokenizer]
) -> np.ndarray:
    """Find offsets where whitespace starts, punctuation follows a letter, or a single newline ends.

    Never splits between two bytes that are adjacent within any token.
    """
    candidates = 2 + np.flatnonzero(_MAY_FOLLOW_WORD.take(data[2:-1]))
    prev = (data[candidates - 2], data[candidates - 1])
    current = data[candidates]
    splits = candidates[
        np.where(current <= ord(" "), ~_ENDS_WHITE_SPACE[prev], _ENDS_LETTER[prev])
    ]
    line_starts = splits[data[splits] == ord("\n")] + 1
    next_bytes = data[line_starts]
    splits = np.append(
        splits, line_starts[(next_bytes > ord(" ")) & (next_bytes <= ord("~"))]
    )
    for tokenizer in tokenizers:
        splits = splits[~tokenizer.joins(data[splits - 1], data[splits])]
    return splits


def _build_char_suffix_table(
    predicate: Callable[[str], bool], up_to: str
) -> np.ndarray:
    """Build a lookup table of the last two bytes of UTF-8 text ending in a matching character."""
    table = np.zeros((256, 256), bool)
    for character in filter(predicate, map(chr, range(ord(up_to) + 1))):
        table[(..., *character.encode()[-2:])] = True
    return table


_MAY_FOLLOW_WORD = np.isin(np.arange(256), list(f" \n{punctuation}".encode()))
_ENDS_WHITE_SPACE = _build_char_suffix_table(str.isspace, up_to="\N{IDEOGRAPHIC SPACE}")
# A two-byte suffix is only unambiguous for characters encoded in at most two bytes.
_ENDS_LETTER = _build_char_suffix_table(str.isalpha, up_to="\u07ff")


def _load_byte_level_vocab(definition: bytes) -> list[bytes]:
    """Load token bytes. Visible Latin-1 maps to itself; other bytes are encoded from U+0100 up."""
    escaped_bytes = [
        byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
    ]
    to_latin1 = {256 + index: byte for index, byte in enumerate(escaped_bytes)}
    tokenizer = Tokenizer.from_buffer(definition)
    added_tokens = tokenizer.get_added_tokens_decoder()
    tokens = map(tokenizer.id_to_token, range(tokenizer.get_vocab_size()))
    return [
        (
            token.encode()
            if token_id in added_tokens
            else token.translate(to_latin1).encode("latin-1")
        )
        for token_id, token in enumerate(tokens)
    ]


def _build_byte_level_encoder(definition: bytes) -> _Encoder:
    tokenizer = Tokenizer.from_buffer(definition)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(texts: list[str]) -> tuple[list[int], np.ndarray]:
        encoding = tokenizer.encode(
            texts, is_pretokenized=True, add_special_tokens=False
        )
        return encoding.ids, np.searchsorted(
            encoding.word_ids, np.arange(len(texts) + 1)
        )

    return encode


def _load_sentencepiece_vocab(definition: bytes) -> list[bytes]:
    model = SentencePieceProcessor(model_proto=definition)
    pieces = (model.id_to_piece(token_id) for token_id in range(len(model)))
    return [
        (
            bytes.fromhex(piece[3:5])
            if model.is_byte(token_id)
            else piece.replace("▁", " ").encode()
        )
        for token_id, piece in enumerate(pieces)
    ]


def _build_sentencepiece_encoder(definition: bytes) -> _Encoder:
    model = SentencePieceProcessor(model_proto=definition + _PRESERVE_WHITESPACE_SPEC)

    def encode(texts: list[str]) -> tuple[list[int], np.ndarray]:
        id_lists = model.encode(texts, num_threads=1)
        return list(chain.from_iterable(id_lists)), lengths_to_offsets(
            list(map(len, id_lists))
        )

    return encode
