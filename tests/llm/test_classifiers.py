"""Tests for the quality and language classifiers: training, long texts and edge-case rows."""

import random
import re
import tracemalloc
from functools import reduce

import numpy as np
import pytest
from pyspark.sql.functions import lit

from feeledger.llm import language, quality
from feeledger.llm.arrays import hash_ngrams, span_hashes
from feeledger.llm.language import train_language_classifier
from feeledger.llm.quality import drop_low_quality, train_quality_classifier
from feeledger.llm.sampling import SampleLimits, sample_labelled_examples
from tests.llm.corpus import documents, make_edge_case_rows, prose
from tests.support.tables import row_multiset, make_df

LABELS_SCHEMA = "doc_id bigint, quality int"
FILTER_WIDTHS = [2] * 16 + [3] * 16 + [4] * 16

# Synthetic languages. The first two share an alphabet and differ only in character order.
SYLLABLES = {
    "aa": ["ka", "ti", "mo"],
    "bb": ["ok", "at", "im", "kt"],
    "cc": ["да", "не", "ку"],
}


def junk(seed: int, n_words: int) -> str:
    """Generate low-quality text: uppercase with exclamation marks, or a single repeated word."""
    uppercase_text = "!! ".join(prose(seed, n_words).upper().split())
    return uppercase_text if seed % 2 else " ".join([prose(seed, 1)] * n_words)


def generate_text(lang: str, seed: int, n_words: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=3)) for _ in range(n_words))


def evaluate_column(spark, texts: list, column) -> list:
    rows = documents(spark, list(enumerate(texts))).select("doc_id", column).collect()
    return [value for _, value in sorted(rows)]


@pytest.fixture(scope="module")
def quality_model(spark):
    rows = [
        (n, prose(n, 60) if n % 3 else junk(n, 60)) for n in range(150)
    ] + make_edge_case_rows()[:2]
    labels = [(n, int(n % 3 > 0)) for n in range(150)] * 2 + [
        (None, 1),
        (1, None),
        (9001, 0),
    ]
    return train_quality_classifier(
        documents(spark, rows), make_df(spark, LABELS_SCHEMA, labels), updates=4_000
    )


@pytest.fixture(scope="module")
def language_model(spark):
    rows = [(generate_text(lang, n, 30), lang) for lang in SYLLABLES for n in range(20)]
    rows += [(None, "dd"), ("", "dd"), ("no language", None)]
    return train_language_classifier(
        make_df(spark, "text string, lang string", rows), updates=150
    )


def test_classifies_quality_of_unseen_texts(spark, quality_model):
    texts = [
        make_text(seed, 80)
        for make_text in (prose, junk)
        for seed in range(1_000, 1_020)
    ]
    texts.append(f"{prose(1, 500)} {junk(3, 20_000)}")
    scores = evaluate_column(spark, texts, quality_model.score("text"))
    assert [score >= 0.5 for score in scores] == [True] * 20 + [False] * 21


def test_quality_score_is_independent_of_other_rows(spark, quality_model):
    texts = [text for _, text in make_edge_case_rows()]
    score_col = quality_model.score("text")
    scores = evaluate_column(spark, texts, score_col)
    assert scores == evaluate_column(spark, texts[::-1], score_col)[::-1]
    assert scores[0] == scores[1] and all(0 <= score <= 1 for score in scores)


def test_drop_low_quality_preserves_high_quality_rows(spark, quality_model):
    high_quality_rows = make_edge_case_rows()[6:]
    filtered_df = drop_low_quality(
        documents(spark, [(9008, junk(1, 50)), *high_quality_rows]), quality_model
    )
    assert row_multiset(filtered_df) == row_multiset(
        documents(spark, high_quality_rows)
    )


def test_identifies_language_of_unseen_texts(spark, language_model):
    texts = [
        generate_text(lang, 100 + n, n) for lang in SYLLABLES for n in (3, 40, 900)
    ]
    texts.append(f"{generate_text('aa', 1, 2_000)} {generate_text('bb', 1, 30_000)}")
    predictions = evaluate_column(spark, texts, language_model.identify("text"))
    assert [prediction.lang for prediction in predictions] == [
        *sorted([*SYLLABLES] * 3),
        "bb",
    ]
    assert all(0.5 < prediction.score <= 1 for prediction in predictions)


def test_texts_without_letters_are_undetermined(spark, language_model):
    predictions = evaluate_column(
        spark, [None, "", " \n", "12 + 3 😀", "全"], language_model.identify("text")
    )
    assert predictions[:4] == [("und", 0.0)] * 4 and predictions[4].lang in SYLLABLES


def test_models_without_training_data_return_defaults(spark):
    docs_df = documents(spark, make_edge_case_rows()[:5]).withColumn(
        "lang", lit(None).cast("string")
    )
    score_col = train_quality_classifier(
        docs_df, make_df(spark, LABELS_SCHEMA, [])
    ).score("text")
    prediction_col = train_language_classifier(docs_df).identify("text")
    assert row_multiset(docs_df.select(score_col, prediction_col["lang"])) == {
        (0.5, "und"): 5
    }


def reference_feature_rows(text: str) -> list[int]:
    """Return the feature-table row index of every feature occurrence in the text."""
    padded, rows = f" {text} ", [quality._END_ROW]
    for ngram in (
        padded[start : start + n]
        for n in (2, 3, 4)
        for start in range(len(padded) - n + 1)
    ):
        rows.append(
            reduce(lambda acc, char: (acc ^ ord(char)) * 0x9E3779B1 % 2**32, ngram, 0)
            >> 14
        )
    words = re.findall("[^\x00- ]+", text)
    code_points = [np.array(list(map(ord, word)), np.uint32) for word in words]
    hashes = [
        span_hashes(word, np.array([0]), np.array([len(word)]))[0]
        for word in code_points
    ]
    for ngram in (
        hashes[start : start + n] for n in (1, 2) for start in range(len(words) - n + 1)
    ):
        rows.append(int(hash_ngrams(np.array(ngram), len(ngram))[0]) >> 46)
    trigrams = list(zip(words, words[1:], words[2:]))
    return rows + [quality._REPEAT_ROW] * (len(trigrams) - len(set(trigrams)))


def test_batched_mean_log_odds_match_reference():
    texts = ["", "One", junk(2, 30), "a\x00b 全角 😀", prose(1, 200), " \t"]
    log_odds = np.random.default_rng(0).normal(size=quality._N_ROWS)
    expected = [np.mean(log_odds[reference_feature_rows(text)]) for text in texts]
    assert quality._compute_mean_log_odds(
        [text.encode() for text in texts], log_odds
    ) == pytest.approx(expected)


@pytest.mark.parametrize("piece_bytes", [1, 7, 90])
def test_chunked_feature_counts_match_full_text(monkeypatch, piece_bytes):
    monkeypatch.setattr(quality, "_PIECE_BYTES", piece_bytes)
    mixed_width_text = "".join(random.Random(0).choices("ab全😀  \n\x00", k=200))
    for text in (
        mixed_width_text,
        junk(2, 40),
        f"{prose(1, 20)} " * 3,
        "x" * 200,
        " " * 200,
        "a b c d",
    ):
        expected = np.bincount(reference_feature_rows(text), minlength=quality._N_ROWS)
        assert np.array_equal(quality._count_features(text.encode()), expected)


def test_scoring_very_long_text_has_bounded_peak_memory():
    text = f"{prose(1, 20_000)} ".encode() * 200
    log_odds = np.ones(quality._N_ROWS, np.float32)
    tracemalloc.start()
    try:
        means = quality._compute_mean_log_odds([b"short", text], log_odds)
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert means.tolist() == [1, 1] and len(text) > 25_000_000 and peak < 5 * len(text)


def test_models_do_not_truncate_very_long_texts(spark, quality_model, language_model):
    high_quality_text = prose(1, 200_000)
    aa_text = f"{generate_text('aa', 1, 2_000)} " * 100
    texts = [high_quality_text, high_quality_text + f" {junk(3, 2_000)}" * 600]
    scores = evaluate_column(spark, texts, quality_model.score("text"))
    assert [score >= 0.5 for score in scores] == [True, False]
    texts = [aa_text, aa_text + f"{generate_text('bb', 1, 2_000)} " * 600]
    predictions = evaluate_column(spark, texts, language_model.identify("text"))
    assert [prediction.lang for prediction in predictions] == ["aa", "bb"]


def reference_probabilities(
    network: language.NetworkWeights, text: bytes
) -> np.ndarray:
    """Compute language probabilities with a naive forward pass over each window and filter."""
    symbols, total = list(b" " + text + b" "), 0
    for start in range(0, len(symbols), 128):
        embedded, features = (
            network.embedding[(symbols[start:] + [256] * 131)[:131]],
            [],
        )
        for weights, bias, width in zip(
            network.filters.T, network.filter_bias, FILTER_WIDTHS
        ):
            patches = (
                embedded[offset : offset + width].ravel() for offset in range(128)
            )
            features.append(
                max(0, bias + max(patch @ weights[: len(patch)] for patch in patches))
            )
        exp_logits = np.exp(features @ network.output + network.output_bias)
        total += exp_logits / exp_logits.sum() * min(128, len(symbols) - start)
    return total / len(symbols)


def test_batched_language_probabilities_match_reference():
    texts = [
        b"",
        *(
            generate_text(lang, 1, n).encode()
            for lang, n in zip(SYLLABLES, (3, 18, 25))
        ),
    ]
    network = language._fit(texts[1:], np.arange(3), 3, updates=3, rate=0.01)
    expected = np.array([reference_probabilities(network, text) for text in texts])
    assert language._predict_probabilities(network, texts) == pytest.approx(
        expected, rel=1e-4
    )


def test_language_ties_are_broken_by_sort_order(spark):
    untrained = language._fit([], np.arange(0), 2, updates=0, rate=0)
    model = language.LanguageModel(
        ("aa", "bb"), untrained._replace(output=0 * untrained.output)
    )
    assert evaluate_column(spark, ["word"], model.identify("text")) == [("aa", 0.5)]


def test_network_gradients_match_finite_differences():
    texts = [prose(seed, 30).encode() for seed in range(3)]
    labels = np.arange(3)
    fitted = language._fit(texts, labels, 3, updates=2, rate=0.01)
    network = language.NetworkWeights(
        *(weights.astype(np.float64) for weights in fitted)
    )
    symbols, offsets = language._pad_and_concat(texts)
    windows = language._extract_windows(symbols, offsets[:-1], offsets[1:])

    def compute_loss() -> float:
        _, probabilities = language._pool_and_classify(
            network, language._convolve(network, windows).max(0)
        )
        return -np.log(probabilities[labels, labels]).mean()

    for weights, gradient in zip(
        network, language._compute_gradients(network, windows, labels)
    ):
        max_index = np.abs(gradient).argmax()
        base_loss = compute_loss()
        weights.flat[max_index] += 1e-7
        assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
            gradient.flat[max_index], rel=1e-3
        )


def test_sample_is_bounded_deterministic_and_stratified(spark):
    rows = [(f"text {n:04}", "rare" if n < 30 else "common") for n in range(3_000)]
    examples_df = make_df(spark, "text string, lang string", rows + rows[:1] * 500)
    texts, labels = sample_labelled_examples(
        examples_df, "lang", SampleLimits(40), stratified=True
    )
    assert len(set(texts)) == 40 and 12 <= labels.count("rare") <= 28
    assert (
        sample_labelled_examples(
            examples_df.repartition(7), "lang", SampleLimits(40), True
        )[0]
        == texts
    )
    assert (
        len(
            sample_labelled_examples(
                examples_df, "lang", SampleLimits(40, text_bytes=95)
            )[0]
        )
        == 10
    )
