"""Language identification with a byte-level convolutional network.

Bytes are embedded, filters of several widths slide over a fixed-length window, and the max-pooled
activations feed a softmax layer (after Kim, 2014). Each text is split into windows whose
predictions are averaged, weighted by length. The network is trained in NumPy on a bounded
sample, and inference runs on the executors without a shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, lit, regexp_like, struct, when

from feeledger.llm.arrays import lengths_to_offsets, concat_ranges, iter_text_batches
from feeledger.llm.sampling import SampleLimits, sample_labelled_examples
from feeledger.llm.steps import encode_utf8

UNDETERMINED = "und"

_WINDOW_SIZE = 128
_FILTER_WIDTHS = (2, 3, 4)
_FILTERS_PER_WIDTH = 16
_DIMENSIONS = 8
_BATCH_WINDOWS = 64

# Pads a window that extends past the end of its text.
_PADDING_ID = 256


class NetworkWeights(NamedTuple):
    """Network weights. All filters share one matrix, with the narrower ones zero-padded."""

    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray


@dataclass(frozen=True)
class LanguageModel:
    """A trained language classifier, consisting of its labels and network weights."""

    languages: tuple[str, ...]
    network: NetworkWeights

    def identify(self, text: Column | str) -> Column:
        """Return a struct of the whole text's predicted ``lang`` and its probability, ``score``.

        Returns ``und`` with score 0 if the text is null or has no letters, or if the model has
        no languages. Ties go to the language that sorts first.
        """
        unknown = struct(lit(UNDETERMINED).alias("lang"), lit(0.0).alias("score"))
        languages, network = self.languages, self.network
        if not languages:
            return unknown

        @arrow_udf("lang string, score double")
        def predict_language(texts: pa.Array) -> pa.Array:
            batch_probs = [
                _predict_probabilities(network, batch)
                for batch in iter_text_batches(texts)
            ]
            probs = np.concatenate([np.empty((0, len(languages))), *batch_probs])
            predictions = [
                pa.array(languages).take(probs.argmax(axis=1)),
                probs.max(axis=1),
            ]
            return pa.StructArray.from_arrays(predictions, ["lang", "score"])

        has_letter = regexp_like(text, lit(r"\p{L}"))
        return when(has_letter, predict_language(encode_utf8(text))).otherwise(unknown)


def train_language_classifier(
    docs: DataFrame,
    limits: SampleLimits = SampleLimits(),
    updates: int = 1_200,
    rate: float = 0.02,
) -> LanguageModel:
    """Train a classifier to predict ``lang`` from ``text``, on a sample capped by ``limits``.

    The sample is stratified with an equal quota per language, so rare languages are learned too.
    Rows with a null language or a null or empty text are ignored, and duplicates count once.
    """
    texts, label_names = sample_labelled_examples(docs, "lang", limits, stratified=True)
    languages, labels = np.unique(np.array(label_names, object), return_inverse=True)
    return LanguageModel(
        tuple(languages), _fit(texts, labels, len(languages), updates, rate)
    )


def _pad_and_concat(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Pad each text with a space on both sides and return the concatenated bytes and offsets."""
    padded = [b" " + text + b" " for text in texts]
    byte_ids = np.frombuffer(b"".join(padded), np.uint8)
    return byte_ids, lengths_to_offsets([len(text) for text in padded])


def _extract_windows(
    byte_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return sliding byte patches with shape (positions, windows, maximum filter width)."""
    indices = starts + np.arange(_WINDOW_SIZE + max(_FILTER_WIDTHS) - 1)[:, None]
    padded = np.where(
        indices < ends, byte_ids.take(indices, mode="clip"), np.intp(_PADDING_ID)
    )
    return sliding_window_view(padded, max(_FILTER_WIDTHS), axis=0)


def _convolve(network: NetworkWeights, windows: np.ndarray) -> np.ndarray:
    """Compute feature maps with shape (positions, windows, filters)."""
    patches = network.embedding.take(windows, axis=0).reshape(-1, len(network.filters))
    return (patches @ network.filters).reshape(*windows.shape[:2], -1)


def _pool_and_classify(
    network: NetworkWeights, max_pooled: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each window's pooled ReLU features and softmax probabilities over languages."""
    features = np.maximum(max_pooled + network.filter_bias, 0)
    logits = features @ network.output + network.output_bias
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return features, exp_logits / exp_logits.sum(axis=1, keepdims=True)


def _predict_probabilities(
    network: NetworkWeights, texts: Sequence[bytes]
) -> np.ndarray:
    byte_ids, offsets = _pad_and_concat(texts)
    counts = -(-np.diff(offsets) // _WINDOW_SIZE)
    starts = np.repeat(offsets[:-1], counts) + _WINDOW_SIZE * concat_ranges(
        np.zeros_like(counts), counts
    )
    ends = np.repeat(offsets[1:], counts)
    batch_probs = []
    for batch_start in range(0, len(starts), _BATCH_WINDOWS):
        batch = slice(batch_start, batch_start + _BATCH_WINDOWS)
        feature_maps = _convolve(
            network, _extract_windows(byte_ids, starts[batch], ends[batch])
        )
        batch_probs.append(_pool_and_classify(network, feature_maps.max(axis=0))[1])
    weighted_probs = (
        np.concatenate(batch_probs) * np.minimum(ends - starts, _WINDOW_SIZE)[:, None]
    )
    sums = np.add.reduceat(weighted_probs, lengths_to_offsets(counts)[:-1])
    return sums / sums.sum(axis=1, keepdims=True)


def _build_filter_mask() -> np.ndarray:
    """Return a mask of the filter matrix entries that lie within their filter's width."""
    positions = np.repeat(np.arange(max(_FILTER_WIDTHS)), _DIMENSIONS)
    return positions[:, None] < np.repeat(_FILTER_WIDTHS, _FILTERS_PER_WIDTH)


def _compute_gradients(
    network: NetworkWeights, windows: np.ndarray, labels: np.ndarray
) -> NetworkWeights:
    """Backpropagate the mean cross-entropy. Gradients flow only through each filter's argmax."""
    feature_maps = _convolve(network, windows)
    window_indices = np.arange(len(labels))
    features, logit_grads = _pool_and_classify(network, feature_maps.max(axis=0))
    logit_grads[window_indices, labels] -= 1
    logit_grads /= len(labels)
    pooled_grads = (logit_grads @ network.output.T) * (features > 0)

    argmax_bytes = windows[feature_maps.argmax(axis=0), window_indices[:, None]]
    patches = network.embedding[argmax_bytes].reshape(*pooled_grads.shape, -1)
    byte_grads = (pooled_grads[:, :, None] * network.filters.T).reshape(-1, _DIMENSIONS)
    embedding_grads = [
        np.bincount(argmax_bytes.ravel(), grad, _PADDING_ID + 1)
        for grad in byte_grads.T
    ]
    return NetworkWeights(
        np.stack(embedding_grads, axis=1),
        np.einsum("wfp,wf->pf", patches, pooled_grads) * _build_filter_mask(),
        pooled_grads.sum(axis=0),
        features.T @ logit_grads,
        logit_grads.sum(axis=0),
    )


def _fit(
    texts: Sequence[bytes],
    labels: np.ndarray,
    n_languages: int,
    updates: int,
    rate: float,
) -> NetworkWeights:
    """Train with Adam on randomly sampled windows, truncating some to simulate short texts."""
    rng = np.random.default_rng(0)
    mask = _build_filter_mask()
    initial_weights = (
        rng.normal(0, 0.5, (_PADDING_ID + 1, _DIMENSIONS)),
        rng.normal(0, 0.2, mask.shape) * mask,
        np.zeros(mask.shape[1]),
        rng.normal(0, 0.1, (mask.shape[1], n_languages)),
        np.zeros(n_languages),
    )
    network = NetworkWeights(
        *(weights.astype(np.float32) for weights in initial_weights)
    )
    moments = [np.zeros((2, *weights.shape)) for weights in network]
    byte_ids, offsets = _pad_and_concat(texts)
    for step in range(1, updates + 1) if texts else ():
        indices = rng.integers(len(texts), size=_BATCH_WINDOWS)
        text_starts = offsets[indices]
        ends = offsets[indices + 1]
        starts = rng.integers(
            text_starts, np.maximum(ends - _WINDOW_SIZE, text_starts), endpoint=True
        )
        ends = np.minimum(
            ends, starts + rng.integers(8, 3 * _WINDOW_SIZE, len(indices))
        )
        gradients = _compute_gradients(
            network, _extract_windows(byte_ids, starts, ends), labels[indices]
        )
        step_size = (
            rate
            * (1 - step / (updates + 1))
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        for weights, gradient, (first_moment, second_moment) in zip(
            network, gradients, moments
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            weights -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
    return network
