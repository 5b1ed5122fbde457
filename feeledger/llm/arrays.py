"""NumPy helpers that tasks apply to batches of text: tokenisation, hashing and winnowing."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from math import isqrt
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Sized so that the arrays for one batch fit in the CPU cache.
_BATCH_BYTES = 1 << 17

_HASH_BASE = 0x9E3779B97F4A7C15

_NORMALIZATION_TABLE = bytes.maketrans(b"\t\n\v\f\r", b" " * 5).lower()


class WordSpans(NamedTuple):
    """Word offsets into the concatenation of several texts.

    Text ``i`` contains the words with indices ``firsts[i]`` to ``firsts[i + 1]`` (exclusive).
    """

    symbols: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    firsts: np.ndarray


def iter_text_batches(
    texts: pa.Array, size: int = _BATCH_BYTES
) -> Iterator[list[bytes]]:
    """Yield whole binary texts in order, in batches of about ``size`` bytes. Nulls become empty."""
    batch, batch_bytes = [], 0
    for text in texts:
        batch.append(text.as_py() or b"")
        batch_bytes += len(batch[-1]) + 1
        if batch_bytes >= size:
            yield batch
            batch, batch_bytes = [], 0
    if batch:
        yield batch


def iter_row_batches(
    batches: Iterable[pa.RecordBatch], size: int = _BATCH_BYTES
) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Yield (other columns, ``text`` values) for batches of about ``size`` bytes of text."""
    for batch in batches:
        other_columns = batch.drop_columns("text")
        offset = 0
        for texts in iter_text_batches(batch["text"], size):
            yield other_columns.slice(offset, len(texts)), texts
            offset += len(texts)


def append_columns(rows: pa.RecordBatch, **columns) -> pa.RecordBatch:
    """Return the record batch with the given columns appended."""
    return pa.record_batch({**dict(zip(rows.schema.names, rows.columns)), **columns})


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the start offset of each item, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)``."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def split_bits(values: np.ndarray, low_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Split each value into its high bits and its lowest ``low_bits`` bits."""
    return values >> low_bits, values & ((1 << low_bits) - 1)


def mark_run_starts(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def merge_intervals(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open intervals and return them in sorted order."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_new_interval = np.ones(len(starts), bool)
    is_new_interval[1:] = starts[1:] > ends[:-1]
    return starts[is_new_interval], ends[np.roll(is_new_interval, -1)]


def folded(text: bytes) -> bytes:
    """Lowercase A-Z, trim the text and collapse ASCII whitespace to single spaces."""
    text = text.translate(_NORMALIZATION_TABLE).strip()
    while b"  " in text:
        text = text.replace(b"  ", b" ")
    return text


def split_on_spaces(texts: Sequence[bytes]) -> WordSpans:
    """Split texts into word spans on spaces only."""
    symbols = np.frombuffer(b" ".join(texts), np.uint8)
    return find_word_spans(
        symbols,
        symbols != ord(" "),
        lengths_to_offsets([len(text) + 1 for text in texts]),
    )


def split_on_whitespace(texts: Sequence[bytes]) -> WordSpans:
    """Split texts into word spans on any ASCII whitespace."""
    symbols = np.frombuffer(b" ".join(texts), np.uint8)
    word_mask = (symbols != ord(" ")) & ((symbols < ord("\t")) | (symbols > ord("\r")))
    return find_word_spans(
        symbols, word_mask, lengths_to_offsets([len(text) + 1 for text in texts])
    )


def find_word_spans(
    symbols: np.ndarray, word_mask: np.ndarray, text_offsets: np.ndarray
) -> WordSpans:
    """Return the spans where ``word_mask`` is true. Spans must not cross text boundaries."""
    boundaries = np.flatnonzero(np.diff(word_mask, prepend=False, append=False))
    starts, ends = boundaries[::2], boundaries[1::2]
    return WordSpans(symbols, starts, ends, np.searchsorted(starts, text_offsets))


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array of the values between consecutive offsets, without copying them."""
    byte_offsets = np.multiply(offsets, values.itemsize, dtype=np.int64)
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(values.view(np.uint8))]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def from_binary_array(
    array: pa.Array, dtype: np.dtype | type
) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets of a binary array; the inverse of :func:`to_binary_array`."""
    _, offsets_buffer, data_buffer = (array := array.cast(pa.large_binary())).buffers()
    byte_offsets = np.frombuffer(
        offsets_buffer, np.int64, len(array) + 1, 8 * array.offset
    )
    values = np.frombuffer(data_buffer or b"", np.uint8)[
        byte_offsets[0] : byte_offsets[-1]
    ].view(dtype)
    return values, (byte_offsets - byte_offsets[0]) // values.itemsize


def factorize_words(words: WordSpans) -> np.ndarray:
    """Dictionary-encode the words, so that two share an ID if and only if they are equal."""
    offsets = np.append(np.column_stack([words.starts, words.ends]), len(words.symbols))
    tokens = to_binary_array(words.symbols, offsets).take(
        np.arange(0, len(offsets) - 1, 2)
    )
    return tokens.dictionary_encode().indices.to_numpy()


def sum_segments(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integer values between each pair of consecutive offsets."""
    return np.diff(lengths_to_offsets(values)[offsets])


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to unsigned 64-bit values."""
    values = (values ^ (values >> 32)) * np.uint64(_HASH_BASE)
    return values ^ (values >> 29)


def span_hashes(
    symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Compute a 64-bit polynomial hash of each span, using one prefix sum over all symbols."""
    powers = _compute_base_powers(len(symbols) + 1)
    prefix_sums = np.zeros(len(powers), np.uint64)
    np.cumsum(symbols * powers[:-1], out=prefix_sums[1:])
    inverse_power = np.uint64(pow(_HASH_BASE, -len(symbols), 1 << 64))
    hashes = (
        (prefix_sums[ends] - prefix_sums[starts])
        * powers[len(symbols) - starts]
        * inverse_power
    )
    return mix_bits(hashes + (ends - starts).astype(np.uint64))


def hash_ngrams(symbols: np.ndarray, length: int) -> np.ndarray:
    """Compute a 64-bit hash of every n-gram of ``length`` symbols by repeated window doubling."""
    hashes = symbols.astype(np.uint64)
    current_length = 1
    for bit in f"{length:b}"[1:]:
        hashes = (
            hashes[:-current_length]
            * np.uint64(pow(_HASH_BASE, current_length, 1 << 64))
            + hashes[current_length:]
        )
        current_length *= 2
        if bit == "1":
            hashes = hashes[:-1] * np.uint64(_HASH_BASE) + symbols[current_length:]
            current_length += 1
    return mix_bits(hashes)


def sliding_argmin(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return the index of the minimum hash in each sliding window, taking the leftmost on ties.

    The selection depends only on a window's content, so equal windows select the same relative
    position.
    """
    packed_minima = (hashes >> 32 << 32) | np.arange(len(hashes), dtype=np.uint64)
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        packed_minima = np.minimum(packed_minima[:-step], packed_minima[step:])
        current_size += step
    return (packed_minima & 0xFFFFFFFF).view(np.int64)


def _compute_base_powers(count: int) -> np.ndarray:
    """Return powers 1 to ``count`` of the hash base. An outer product is faster than a full cumprod."""
    low_powers = np.cumprod(np.full(isqrt(count) + 1, _HASH_BASE, np.uint64))
    return np.outer(
        low_powers[-1] ** np.arange(len(low_powers), dtype=np.uint64), low_powers
    ).reshape(-1)[:count]
