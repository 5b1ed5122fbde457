"""Exact substring join that avoids a cross join.

Patterns are split into chunks of up to eight code points, which are equi-joined to the q-grams of
the texts. A text can only match a pattern if it contains all of its chunks, so only texts with the
pattern's least frequent chunk are verified against the full pattern (q-gram filtering, see Gravano
et al., VLDB 2001). To mitigate skew, a chunk shared by many patterns and many texts is split into
blocks on both sides, and a text repeated across many rows is salted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    contains,
    count,
    explode,
    isnotnull,
    least,
    left,
    length,
    lit,
    posexplode_outer,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    replace,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from feeledger.functions.text import hash_text
from feeledger.operators.joins import lookup, pair_up
from feeledger.operators.sizing import materialize_for_reuse, ensure_parallelism

_CHUNK_WIDTH = 8

_GRAM = "_gram"
_FREQUENCY = "_frequency"
_PATTERN_ID = "_pattern_id"
_TEXT_ID = "_text_id"


def substring_join(
    patterns: DataFrame,
    pattern: str,
    texts: DataFrame,
    text: str,
    *,
    wildcards: bool = True,
    texts_repeat: bool = True,
) -> DataFrame:
    """Join each distinct value of ``pattern`` to the rows of ``texts`` that contain it.

    With ``wildcards``, % matches any sequence of characters, _ matches exactly one, and a null
    pattern matches everything. Otherwise both are literals and a null pattern matches nothing.
    A backslash is always a literal, and a null text never matches. If the texts are unique,
    ``texts_repeat=False`` skips materializing and counting them without changing the result.
    """
    texts = texts.filter(isnotnull(text)).withColumn(_TEXT_ID, hash_text(text))
    texts = materialize_for_reuse(texts) if texts_repeat else texts
    chunks = materialize_for_reuse(_split_into_chunks(patterns, pattern, wildcards))
    postings = materialize_for_reuse(_build_postings(texts, text, chunks))
    candidates = pair_up(
        postings, materialize_for_reuse(_rarest(chunks, pattern, postings)), [_GRAM]
    )
    is_match = _like if wildcards else contains
    if texts_repeat:
        pairs = lookup(texts, candidates, [_TEXT_ID], "inner", measure=False)
    else:
        pairs = texts.join(candidates, _TEXT_ID)
    matches = pairs.filter(is_match(col(text), coalesce(pattern, lit(""))))
    return matches.select(pattern, *texts.drop(_TEXT_ID).columns)


def is_only_wildcards(pattern: str) -> Column:
    """Return whether a pattern is null or contains no literal characters."""
    return ~coalesce(pattern, lit("")).rlike("[^%_]")


def _split_into_chunks(patterns: DataFrame, pattern: str, wildcards: bool) -> DataFrame:
    """Split the literal parts of each distinct pattern into chunks.

    A wildcard-only pattern gets the empty chunk, which every text contains. The full pattern is
    kept only on its first chunk's row, so a long pattern is shuffled once.
    """
    if not wildcards:
        patterns = patterns.filter(isnotnull(pattern))
    literal_regex = "[^%_]" if wildcards else "(?s)."
    chunks = regexp_extract_all(pattern, lit(f"{literal_regex}{{1,{_CHUNK_WIDTH}}}"), 0)
    return (
        patterns.select(pattern)
        .distinct()
        .withColumn(_PATTERN_ID, hash_text(pattern))
        .select("*", posexplode_outer(chunks).alias("_chunk_no", _GRAM))
        .select(
            _PATTERN_ID,
            when(zeroifnull("_chunk_no") == 0, col(pattern)).alias(pattern),
            xxhash64(coalesce(_GRAM, lit(""))).alias(_GRAM),
        )
    )


def _build_postings(texts: DataFrame, text: str, chunks: DataFrame) -> DataFrame:
    """Build a chunk-to-text inverted index. Hash collisions only add candidates to verify."""
    windows = regexp_extract_all(text, lit(f"(?s)(?=(.{{0,{_CHUNK_WIDTH}}})).?"))
    widths = sequence(least(length("_start"), lit(1)), length("_start"))
    substrings = (
        ensure_parallelism(texts.select(text, _TEXT_ID), _TEXT_ID)
        .distinct()
        .withColumn("_start", explode(windows))
        .withColumn("_width", explode(widths))
        .select(_TEXT_ID, xxhash64(left("_start", "_width")).alias(_GRAM))
    )
    return substrings.join(
        chunks.select(_GRAM).distinct(), _GRAM, "left_semi"
    ).distinct()


def _rarest(chunks: DataFrame, pattern: str, postings: DataFrame) -> DataFrame:
    """Return each pattern's least frequent chunk, dropping the pattern if no text contains it."""
    frequencies = postings.groupBy(_GRAM).agg(count("*").alias(_FREQUENCY))
    sort_key = struct(zeroifnull(_FREQUENCY).alias(_FREQUENCY), _GRAM)
    return (
        chunks.join(frequencies, _GRAM, "left")
        .groupBy(_PATTERN_ID)
        .agg(F.max(pattern).alias(pattern), F.min(sort_key).alias("_rarest"))
        .filter(col("_rarest")[_FREQUENCY] > 0)
        .select(pattern, col("_rarest")[_GRAM].alias(_GRAM))
    )


def _like(text: Column, pattern: Column) -> Column:
    """Return whether ``text`` contains ``pattern``, treating % and _ as wildcards.

    Each %-delimited segment is matched at its first occurrence in an atomic group. Unlike SQL
    LIKE, this avoids catastrophic backtracking on a cell with many percent signs.
    """
    escaped = regexp_replace(pattern, r"[\p{Punct}&&[^%_]]", r"\\$0")
    segments = regexp_replace(replace(escaped, lit("_"), lit(".")), "%+", ")(?>.*?")
    regex = concat(lit(r"(?s)\A(?>.*?"), segments, lit(")"))
    has_wildcard = pattern.contains("%") | pattern.contains("_")
    return (
        when(~has_wildcard, text.contains(pattern))
        .when(length(text) < length(replace(pattern, lit("%"))), False)
        .otherwise(regexp_like(text, regex))
    )
