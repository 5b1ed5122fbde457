"""A supervised quality classifier based on subword embeddings.

Words, word bigrams and character n-grams are hashed to rows of a learned embedding table. A text
is represented by its mean embedding, which a softmax layer maps to label probabilities (Joulin et
al., 2017). The model is trained with stochastic gradient descent on a bounded sample, and scores
full texts on the executors without a shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, broadcast, xxhash64

from feeledger.llm.arrays import (
    find_word_spans,
    hash_ngrams,
    lengths_to_offsets,
    mark_run_starts,
    span_hashes,
    iter_text_batches,
)
from feeledger.llm.sampling import SampleLimits, sample_labelled_examples
from feeledger.llm.steps import encode_utf8

_HASH_BITS = 18
_CHAR_NGRAM_SIZES = (2, 3, 4)
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)

# Two reserved rows follow the hash buckets. The first occurs once per text, which encodes the text
# length. The second occurs once per repeated word trigram, because mean pooling cannot otherwise
# distinguish a word repeated a thousand times from a single occurrence.
_END_ROW, _REPEAT_ROW, _N_ROWS = range(1 << _HASH_BITS, (1 << _HASH_BITS) + 3)

# Longer texts are processed in chunks with a two-word overlap, which no feature extends across.
_PIECE_BYTES = 1 << 20
_WORD_BIGRAM_PATTERN = re.compile(rb"(?<=[\0- ])(?:[^\0- ]++[\0- ]++){2}")


@dataclass(frozen=True)
class QualityModel:
    """Feature embeddings and a softmax layer over labels 0 and 1."""

    vectors: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    def score(self, text: Column | str) -> Column:
        """Return the probability of label 1 for the full text. Nulls are scored as empty text.

        Very long texts are chunked at word boundaries, which does not affect the score. Beyond the
        text and one chunk's features, a task then holds only one hash per word in memory.
        """
        # Mean pooling and the output layer are linear, so only per-feature log-odds are needed.
        log_odds = self.vectors @ (self.output[:, 1] - self.output[:, 0])
        broadcast_log_odds = SparkSession.active().sparkContext.broadcast(log_odds)
        prior = float(self.bias[1] - self.bias[0])

        @arrow_udf("double")
        def predict_proba(texts: pa.Array) -> pa.Array:
            means = [
                _compute_mean_log_odds(batch, broadcast_log_odds.value)
                for batch in iter_text_batches(texts)
            ]
            return pa.array(
                0.5 + 0.5 * np.tanh((np.concatenate([[], *means]) + prior) / 2)
            )

        return predict_proba(encode_utf8(text))


def train_quality_classifier(
    docs: DataFrame,
    labels: DataFrame,
    limits: SampleLimits = SampleLimits(),
    embedding_dim: int = 8,
    updates: int = 24_000,
    rate: float = 2.0,
) -> QualityModel:
    """Train a classifier to predict ``labels.quality`` (0 or 1) from the labelled documents' text.

    The training sample is capped by ``limits``. Null ids, null labels and null or empty texts are
    ignored, and a document with both labels counts as an example of each. A model trained on no
    examples scores every text 0.5.
    """
    valid_labels = labels.select("doc_id", "quality").filter(
        "doc_id IS NOT NULL AND quality IN (0, 1)"
    )
    sampled_labels = (
        valid_labels.distinct()
        .orderBy(xxhash64("doc_id"), "quality")
        .limit(limits.examples)
    )
    examples = docs.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")
    return _fit(
        *sample_labelled_examples(examples, "quality", limits),
        embedding_dim,
        updates,
        rate,
    )


def drop_low_quality(
    docs: DataFrame, model: QualityModel, min_score: float = 0.5
) -> DataFrame:
    """Score rows independently and keep those scoring at least ``min_score``, with all columns."""
    return docs.filter(model.score("text") >= min_score)


def _extract_features(
    texts: Sequence[bytes],
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield feature indices with per-text start offsets and counts, for each feature type."""
    code_points, offsets = _to_code_points(texts)
    hashes = code_points * _HASH_MULTIPLIER
    for length in range(2, max(_CHAR_NGRAM_SIZES) + 1):
        hashes = (hashes[:-1] ^ code_points[length - 1 :]) * _HASH_MULTIPLIER
        if length in _CHAR_NGRAM_SIZES:
            yield hashes >> (32 - _HASH_BITS), offsets[:-1], _count_ngrams(
                offsets, length
            )

    word_hashes, word_offsets = _hash_words(code_points, offsets)
    for length in (1, 2):
        indices = (hash_ngrams(word_hashes, length) >> (64 - _HASH_BITS)).astype(
            np.uint32
        )
        yield indices, word_offsets[:-1], _count_ngrams(word_offsets, length)

    trigrams = hash_ngrams(word_hashes, 3)
    repeat_counts = [
        count - len(_deduplicate_hashes(trigrams[start : start + count]))
        for start, count in zip(word_offsets, _count_ngrams(word_offsets, 3))
    ]
    for feature_idx, counts in (
        (_REPEAT_ROW, np.array(repeat_counts)),
        (_END_ROW, np.ones(len(texts), int)),
    ):
        yield np.full(counts.max(), feature_idx, np.uint32), np.zeros(
            len(texts), int
        ), counts


def _to_code_points(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Pad each text with a space on both sides and return all code points and the text offsets."""
    padded = [f" {text.decode(errors='replace')} " for text in texts]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4")
    return code_points, lengths_to_offsets([len(text) for text in padded])


def _hash_words(
    code_points: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of each word and the index of each text's first word."""
    words = find_word_spans(code_points, code_points > ord(" "), offsets)
    return span_hashes(code_points, words.starts, words.ends), words.firsts


def _deduplicate_hashes(hashes: np.ndarray) -> np.ndarray:
    hashes = np.sort(hashes)
    return hashes[mark_run_starts(hashes)]


def _count_ngrams(offsets: np.ndarray, length: int) -> np.ndarray:
    return np.maximum(np.diff(offsets) - length + 1, 0)


def _iter_feature_indices(texts: Sequence[bytes]) -> Iterator[np.ndarray]:
    """Yield the feature indices of each text, including duplicates."""
    features = list(_extract_features(texts))
    for i in range(len(texts)):
        yield np.concatenate(
            [
                indices[starts[i] : starts[i] + counts[i]]
                for indices, starts, counts in features
            ]
        )


def _compute_mean_log_odds(texts: Sequence[bytes], log_odds: np.ndarray) -> np.ndarray:
    needs_chunking = [len(text) > _PIECE_BYTES for text in texts]
    short_features = _iter_feature_indices(
        [b"" if is_long else text for text, is_long in zip(texts, needs_chunking)]
    )
    means = np.array(
        [log_odds.take(indices).mean(dtype=np.float64) for indices in short_features]
    )
    for i in np.flatnonzero(needs_chunking):
        means[i] = np.average(log_odds, weights=_count_features(texts[i]))
    return means


def _count_features(text: bytes) -> np.ndarray:
    """Count each feature in a text by summing over its chunks and subtracting the overlaps."""

    def count_chunk_features(chunk: bytes) -> np.ndarray:
        return np.bincount(next(_iter_feature_indices([chunk])), minlength=_N_ROWS)

    counts, trigrams = np.zeros(_N_ROWS, np.int64), []
    for chunk, overlap in _iter_overlapping_chunks(text):
        counts += count_chunk_features(chunk) - (
            count_chunk_features(overlap) if overlap else 0
        )
        word_hashes, _ = _hash_words(*_to_code_points([chunk]))
        trigrams.append(_deduplicate_hashes(hash_ngrams(word_hashes, 3)))
    trigrams = np.concatenate(trigrams)
    counts[_REPEAT_ROW] += len(trigrams) - len(_deduplicate_hashes(trigrams))
    return counts


def _iter_overlapping_chunks(text: bytes) -> Iterator[tuple[bytes, bytes]]:
    """Yield each chunk of a text and its overlap with the next chunk."""
    start = prev_end = 0
    while overlap := _WORD_BIGRAM_PATTERN.search(text, prev_end + _PIECE_BYTES):
        yield text[start : overlap.end()], overlap[0]
        start, prev_end = overlap.span()
    yield text[start:], b""


def _build_feature_bags(texts: Sequence[bytes]) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return each text's distinct feature indices and their counts in the smallest dtype that fits.

    All arrays are views into two large buffers, which are released to the operating system after
    training. Thousands of small arrays would remain on the process heap.
    """
    index_buffer, count_buffer, layouts = bytearray(), bytearray(), []
    for text in texts:
        indices, counts = np.unique(
            next(_iter_feature_indices([text])), return_counts=True
        )
        dtype = np.min_scalar_type(counts.max())
        layouts.append((len(indices), len(index_buffer), len(count_buffer), dtype))
        index_buffer += indices.tobytes()
        count_buffer += counts.astype(dtype).tobytes()
    return [
        (
            np.frombuffer(index_buffer, np.uint32, n, index_offset),
            np.frombuffer(count_buffer, dtype, n, count_offset),
        )
        for n, index_offset, count_offset, dtype in layouts
    ]


def _fit(
    texts: Sequence[bytes],
    labels: Sequence[int],
    embedding_dim: int,
    updates: int,
    rate: float,
) -> QualityModel:
    rng = np.random.default_rng(0)
    embeddings = np.zeros((_N_ROWS, embedding_dim), np.float32)
    output_weights = rng.normal(size=(embedding_dim, 2)).astype(np.float32)
    bias = np.zeros(2, np.float32)
    bags = _build_feature_bags(texts)
    for step, example_idx in enumerate(
        rng.integers(len(bags), size=updates) if bags else ()
    ):
        indices, counts = bags[example_idx]
        frequencies = (counts / counts.sum()).astype(np.float32)
        active_embeddings = embeddings.take(indices, axis=0)
        mean_embedding = frequencies @ active_embeddings
        logits = mean_embedding @ output_weights + bias
        grad = np.exp(logits - logits.max())
        grad /= grad.sum()
        grad[int(labels[example_idx])] -= 1
        grad *= rate * (1 - step / updates)
        embeddings[indices] = active_embeddings - np.outer(
            frequencies, output_weights @ grad
        )
        output_weights -= np.outer(mean_embedding, grad)
        bias -= grad / 100
    return QualityModel(embeddings, output_weights, bias)
