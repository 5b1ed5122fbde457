"""Exact text similarity joins that equi-join on signatures instead of comparing all pairs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    element_at,
    explode,
    greatest,
    least,
    length,
    levenshtein,
    lit,
    sequence,
    shiftright,
    sort_array,
    struct,
    substr,
    transform,
    when,
    xxhash64,
)

from feeledger.functions.text import hash_text
from feeledger.operators.joins import pair_up, with_group_aggregates
from feeledger.sources.scratch import materialize

# (max set size, tokens per signature): wider signatures are more selective, but large sets would
# generate too many of them.
_SIGNATURE_WIDTHS = ((24, 4), (48, 3), (128, 2))

# Keeps size bounds conservative despite floating-point error.
_TOLERANCE = 1e-9


def find_one_edit_pairs(
    left: DataFrame, left_col: str, right: DataFrame, right_col: str
) -> DataFrame:
    """Return the distinct pairs of strings with a Levenshtein distance of one code point.

    Such strings share the prefix before the edit and the suffix after it. Each string gets a
    (prefix, suffix) signature for every edit position, so strings only become candidates if they
    are equal or one edit apart.
    """
    left = _filter_by_similar_length(left, left_col, right, right_col)
    right = _filter_by_similar_length(right, right_col, left, left_col)
    # Force a sort-merge join: Spark estimates the size of exploded rows from their source, and
    # would broadcast far more data than it expects.
    right_signatures = _edit_signatures(right, right_col).hint("merge")
    candidates = pair_up(_edit_signatures(left, left_col), right_signatures, ["_site"])
    return (
        candidates.drop("_site")
        .distinct()
        .filter(levenshtein(left_col, right_col) == 1)
    )


def find_jaccard_pairs(
    token_sets: DataFrame, label_col: str, tokens_col: str, threshold: float
) -> DataFrame:
    """Return all pairs of token sets whose Jaccard ``similarity`` is at least ``threshold``.

    ``label_col`` must hold unique strings and ``tokens_col`` arrays of distinct tokens. In each
    result row, ``<label_col>_a`` sorts before ``<label_col>_b``.

    With tokens sorted by ascending frequency, two sets that overlap enough must share several
    prefix tokens. Each set gets a signature for every combination of those, so frequent tokens
    alone produce no candidate pairs (k-wise prefix filtering; see Wang et al., SIGMOD 2016).
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1")
    token_sets = materialize(
        token_sets.filter(F.size(tokens_col) > 0).withColumn(
            "_id", hash_text(label_col)
        )
    )
    signatures = materialize(_set_signatures(token_sets, tokens_col, threshold))

    def add_suffix(df: DataFrame, suffix: str) -> DataFrame:
        names = ("_id", "_size", label_col, tokens_col)
        return df.withColumnsRenamed({name: f"{name}_{suffix}" for name in names})

    size_filter = least("_size_a", "_size_b") >= _min_overlap(
        greatest("_size_a", "_size_b"), threshold
    )
    candidates = (
        pair_up(
            add_suffix(signatures, "a"), add_suffix(signatures, "b"), ["_signature"]
        )
        .filter((col("_id_a") < col("_id_b")) & size_filter)
        .select("_id_a", "_id_b")
        .distinct()
        .join(add_suffix(token_sets, "a"), "_id_a")
        .join(add_suffix(token_sets, "b"), "_id_b")
    )
    overlap = F.size(array_intersect(f"{tokens_col}_a", f"{tokens_col}_b"))
    similarity = overlap / (
        F.size(f"{tokens_col}_a") + F.size(f"{tokens_col}_b") - overlap
    )
    label_cols = (f"{label_col}_a", f"{label_col}_b")
    return candidates.select(
        least(*label_cols).alias(label_cols[0]),
        greatest(*label_cols).alias(label_cols[1]),
        similarity.alias("similarity"),
    ).filter(col("similarity") >= threshold)


def _filter_by_similar_length(
    df: DataFrame, text_col: str, other_df: DataFrame, other_col: str
) -> DataFrame:
    """Keep rows whose string length is within 1 of a string length in ``other_df``.

    Signatures are expensive to generate for long strings, so it pays to filter first.
    """
    lengths = other_df.select(length(other_col)).dropna().distinct().collect()
    return df.filter(
        length(text_col).isin({n + delta for (n,) in lengths for delta in (-1, 0, 1)})
    )


def _edit_signatures(df: DataFrame, text_col: str) -> DataFrame:
    """Hash each distinct string's prefix and suffix around every insertion point and code point."""
    text = col(text_col)
    edit_position = col("_cut")
    prefix = F.left(text, shiftright(edit_position, 1))
    suffix = substr(text, shiftright(edit_position + 1, 1) + 1)
    return (
        df.select(text_col)
        .distinct()
        .withColumn("_cut", explode(sequence(lit(0), 2 * length(text))))
        .select(text_col, xxhash64(prefix, suffix).alias("_site"))
    )


def _set_signatures(
    token_sets: DataFrame, tokens_col: str, threshold: float
) -> DataFrame:
    tokens = token_sets.select("_id", explode(tokens_col).alias("_token"))
    sorted_sets = (
        with_group_aggregates(tokens, ["_token"], count("*").alias("_frequency"))
        .groupBy("_id")
        .agg(sort_array(collect_list(struct("_frequency", "_token"))).alias("_ranked"))
        .withColumn("_size", F.size("_ranked"))
    )
    # A pair joins at the signature width of its larger set, so generate signatures for every set
    # size that could match.
    size = col("_size")
    width = col("_width")
    position = col("_place")
    candidate_sizes = sequence(size, (size / threshold + _TOLERANCE).cast("int"))
    widths = array_distinct(transform(candidate_sizes, lambda n: _width(n, threshold)))
    signatures = sorted_sets.withColumn("_width", explode(widths)).withColumns(
        {"_place": lit(0), "_signature": xxhash64(width)}
    )
    max_skipped = size - greatest(_min_overlap(size, threshold), width)
    for token_number in range(1, _SIGNATURE_WIDTHS[0][1] + 1):
        next_positions = sequence(position + 1, max_skipped + token_number)
        positions = when(token_number <= width, next_positions).otherwise(
            array(position)
        )
        signatures = signatures.withColumn("_place", explode(positions)).withColumn(
            "_signature",
            xxhash64("_signature", element_at("_ranked", position)["_token"]),
        )
    return signatures.select("_id", "_size", "_signature")


def _min_overlap(size: Column, threshold: float) -> Column:
    """Return the minimum number of tokens a set of this size must share to reach ``threshold``."""
    return ceil(size * threshold - _TOLERANCE).cast("int")


def _width(size: Column, threshold: float) -> Column:
    max_width = coalesce(
        *(when(size <= max_size, width) for max_size, width in _SIGNATURE_WIDTHS),
        lit(1),
    )
    return least(max_width, _min_overlap(size, threshold))
