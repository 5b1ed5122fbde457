"""Classify URLs with rules, falling back to a model of the words in their host and path.

Host names concatenate words, as in ``bestcasinowins``. Each distinct name is segmented with the
Viterbi algorithm and a unigram model of the corpus, and multinomial naive Bayes scores the words.
Word counts and weights are joined as DataFrames, so neither has a size limit. Labels must come
from a source other than the URL, such as a classification of the page text.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from math import log
from typing import Literal, NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count_if,
    explode,
    isnotnull,
    left,
    lit,
    lower,
    map_from_entries,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sequence,
    struct,
    tanh,
    translate,
    trim,
    try_divide,
    when,
    xxhash64,
)

from feeledger.llm.steps import stored_result
from feeledger.operators.joins import lookup
from feeledger.sources.scratch import materialize

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_MARKUP = r"<[^<>]*>|&#?\w+;"
_NON_VISIBLE_HTML = r"(?is)<(script|style)\b.*?(?:</\1\s*>|\z)|<!--.*?(?:-->|\z)"

# Hyphens are the only reliable word boundaries in a URL.
_HYPHENATED = r"(?<!\p{L})\p{L}++(?=-)|(?<=-)\p{L}+"

# Words up to this length are looked up directly, and longer ones by a prefix of this length.
_PREFIX_LETTERS = 12

# An out-of-vocabulary word gets the probability of a word seen once, divided by this per letter.
_UNKNOWN_COST_PER_LETTER = 10


class Rule(NamedTuple):
    """An allow or block rule for a host and its subdomains, matching paths prefixed by ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str


@dataclass(frozen=True)
class UrlModel:
    """URL classifier: ``word`` counts, plus a log-odds ``weight`` per ``token`` and log-odds prior."""

    vocabulary: DataFrame
    weights: DataFrame
    prior: float


@stored_result
def count_words(pages: DataFrame) -> DataFrame:
    """Return the ``count`` of each lowercased ``word`` in ``html`` text and hyphenated URLs."""
    text_words = _extract_letter_runs(regexp_replace("html", _MARKUP, " "))
    url_words = regexp_extract_all(lower("url"), lit(_HYPHENATED), 0)
    words = pages.select(explode(text_words).alias("word")).union(
        pages.select(explode(url_words))
    )
    return words.groupBy("word").count()


def extract_page_text(html: Column | str) -> Column:
    """Extract visible text by stripping scripts, styles, comments and tags. Nulls are preserved."""
    stripped = regexp_replace(
        regexp_replace(html, _NON_VISIBLE_HTML, " "), _MARKUP, " "
    )
    return trim(regexp_replace(stripped, "  +", " "))


def split_url(url: str) -> list[Column]:
    """Parse a URL into ``host`` and ``path`` columns, as defined in :func:`judge_urls`."""
    host, path = (
        coalesce(regexp_extract(url, _HOST_AND_PATH, n), lit("")) for n in (1, 2)
    )
    return [translate(host, _UPPER, _UPPER.lower()).alias("host"), path.alias("path")]


@stored_result
def segment_names(names: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Segment each distinct, non-empty ``name`` into its most likely ``words``, of any length."""
    log_total = log((vocabulary.agg(F.sum("count")).first()[0] or 0) + 1)
    distinct_names = names.select("name").filter("name != ''").distinct()
    hashed_names = materialize(distinct_names.withColumn("name_hash", xxhash64("name")))
    candidates = _generate_candidate_words(hashed_names, vocabulary)
    word_counts = (
        lookup(candidates, vocabulary, ["word"], "inner")
        .groupBy("name_hash")
        .agg(map_from_entries(collect_list(struct("word", "count"))).alias("counts"))
    )

    @arrow_udf("array<string>")
    def segment(batch_names: pa.Array, batch_counts: pa.Array) -> pa.Array:
        pairs = zip(batch_names.to_pylist(), batch_counts.to_pylist())
        segmentations = [
            _viterbi(name, dict(counts or ()), log_total) for name, counts in pairs
        ]
        return pa.array(segmentations, pa.list_(pa.string()))

    with_counts = hashed_names.join(word_counts, "name_hash", "left")
    return with_counts.select("name", segment("name", "counts").alias("words"))


def train_url_model(
    examples: DataFrame, vocabulary: DataFrame, smoothing: float = 1.0
) -> UrlModel:
    """Fit a naive Bayes model on all examples, each with a ``url`` and a ``blocked`` label.

    Rows where either is null are ignored. The same word yields different tokens in the host and in
    the path. Smoothing is split between the classes in proportion to their token counts, so rare
    words are not biased toward the minority class. With no examples, every probability is 0.5.
    """
    labelled = examples.filter("url IS NOT NULL AND blocked IS NOT NULL")
    grouped = labelled.groupBy(*split_url("url"), "blocked")
    url_counts = materialize(grouped.agg(F.count("*").alias("n")))
    class_sums = [
        coalesce(F.sum(when(col("blocked") == label, col("n"))), lit(0)).alias(name)
        for name, label in (("bad", True), ("good", False))
    ]
    token_counts = materialize(
        _tokenize_urls(url_counts, vocabulary).groupBy("token").agg(*class_sums)
    )
    n_blocked_urls, n_allowed_urls = url_counts.agg(*class_sums).first()
    n_blocked_tokens, n_allowed_tokens = (
        total or 1 for total in token_counts.agg(F.sum("bad"), F.sum("good")).first()
    )
    epsilon = smoothing / (n_blocked_tokens + n_allowed_tokens)
    weight = F.log(
        (col("bad") / n_blocked_tokens + epsilon)
        / (col("good") / n_allowed_tokens + epsilon)
    )
    prior = log((n_blocked_urls + 1) / (n_allowed_urls + 1))
    return UrlModel(
        vocabulary, token_counts.select("token", weight.alias("weight")), prior
    )


@stored_result
def judge_urls(pages: DataFrame, rules: Sequence[Rule], model: UrlModel) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``block_chance`` per row.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``, with A-Z lowercased. The
    path runs from there to ``?`` or ``#``. Both are empty if the URL is null or has no ``://``. The
    longest matching rule takes precedence, with ties going to the first listed. If no rule matches,
    the URL is blocked when the model's ``block_chance`` exceeds 0.5; unseen words are ignored. Each
    row is classified independently, even if its id is null or duplicated, and URLs are never
    truncated. Empty input returns no rows.
    """
    urls = materialize(pages.select("page_id", *split_url("url")))
    tokens = _tokenize_urls(urls.drop("page_id").distinct(), model.vocabulary)
    weighted_tokens = lookup(tokens, model.weights, ["token"])
    log_odds = weighted_tokens.groupBy("host", "path").agg(
        F.sum("weight").alias("odds")
    )
    probability = 0.5 + 0.5 * tanh((coalesce("odds", lit(0.0)) + model.prior) / 2)
    matched_rule = _match_rule(rules)
    return lookup(urls, log_odds, ["host", "path"]).select(
        *urls.columns,
        matched_rule["rule"].alias("rule"),
        coalesce(
            matched_rule["verdict"], when(probability > 0.5, "block"), lit("allow")
        ).alias("verdict"),
        F.round(probability, 9).alias("block_chance"),
    )


def measure_url_model(examples: DataFrame, model: UrlModel) -> DataFrame:
    """Evaluate the model without rules. Examples should come from hosts held out from training.

    Returns one row with the counts ``n_pages``, ``n_to_block`` and ``n_blocked``, plus ``precision``
    (null if there are no predicted positives) and ``recall`` (null if there are no positive labels).
    """
    labelled = examples.select(col("blocked").alias("page_id"), "url")
    predictions = judge_urls(labelled, [], model).filter(isnotnull("page_id"))
    actual = col("page_id")
    predicted = col("verdict") == "block"
    return predictions.agg(
        F.count("*").alias("n_pages"),
        count_if(actual).alias("n_to_block"),
        count_if(predicted).alias("n_blocked"),
        try_divide(count_if(actual & predicted), count_if(predicted)).alias(
            "precision"
        ),
        try_divide(count_if(actual & predicted), count_if(actual)).alias("recall"),
    )


def _generate_candidate_words(names: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Return all short substrings per ``name_hash``, plus long ones matching a vocabulary prefix."""
    prefixes = regexp_extract_all("name", lit(f"(?s)(?=(.{{1,{_PREFIX_LETTERS}}}))."))
    positions = names.select("name_hash", posexplode(prefixes).alias("start", "prefix"))
    short_candidates = positions.withColumn(
        "length", explode(sequence(lit(1), F.length("prefix")))
    )
    long_words = vocabulary.filter(F.length("word") > _PREFIX_LETTERS).select(
        left("word", lit(_PREFIX_LETTERS)).alias("prefix"),
        F.length("word").alias("length"),
    )
    long_candidates = lookup(
        positions, long_words.distinct(), ["prefix"], "inner"
    ).join(names, "name_hash")
    return (
        short_candidates.selectExpr("name_hash", "left(prefix, length) AS word")
        .union(
            long_candidates.selectExpr(
                "name_hash", "substring(name, start + 1, length)"
            )
        )
        .distinct()
    )


def _match_rule(rules: Sequence[Rule]) -> Column:
    matches = [
        when(
            concat(lit("."), "host").endswith(f".{host}")
            & col("path").startswith(path),
            struct(lit(host + path).alias("rule"), lit(verdict).alias("verdict")),
        )
        for verdict, host, path in sorted(
            rules, key=lambda rule: -len(rule.host + rule.path)
        )
    ]
    return coalesce(*matches, lit(None).cast("struct<rule: string, verdict: string>"))


def _extract_letter_runs(text: Column | str) -> Column:
    return regexp_extract_all(lower(text), lit(r"\p{L}+"), 0)


def _tokenize_urls(urls: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Explode ``urls`` into one row per ``token`` in the ``host`` and ``path``."""
    parts = urls.selectExpr(
        "*", "stack(2, 'host', host, 'path', path) AS (part, spelling)"
    )
    names = parts.select(
        *urls.columns, "part", explode(_extract_letter_runs("spelling")).alias("name")
    )
    names = materialize(names)
    segmented = lookup(names, segment_names(names, vocabulary), ["name"], "inner")
    words = segmented.withColumn("word", explode("words"))
    return materialize(
        words.select(*urls.columns, concat_ws(":", "part", "word").alias("token"))
    )


def _viterbi(name: str, counts: dict[str, int], log_total: float) -> list[str]:
    """Return the maximum-likelihood segmentation, breaking ties by the longest last word.

    An unknown word has a constant cost per additional letter, so its best start is tracked
    incrementally instead of being recomputed for every end position.
    """
    letter_cost = log(_UNKNOWN_COST_PER_LETTER)
    lengths = set(map(len, counts))
    best, unknown_start = [(0.0, 0)], 0
    for end in range(1, len(name) + 1):
        starts = (unknown_start, end - 1)
        cost, unknown_start = min(
            (best[pos][0] + (end - pos) * letter_cost, pos) for pos in starts
        )
        vocab_candidates = (
            (best[end - length][0] - log(count), end - length)
            for length in lengths
            if length <= end and (count := counts.get(name[end - length : end]))
        )
        cost, start = min([(cost, unknown_start), *vocab_candidates])
        best.append((cost + log_total, start))
    words, end = [], len(name)
    while end:
        words.append(name[best[end][1] : end])
        end = best[end][1]
    return words[::-1]
