"""Text helpers. Lengths and positions are measured in Unicode code points."""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    col,
    isnull,
    lit,
    md5,
    regexp_extract_all,
    replace,
    translate,
    unhex,
    when,
    xxhash64,
)

IDEOGRAPHIC_SPACE = "\N{IDEOGRAPHIC SPACE}"


def as_column(column: Column | str) -> Column:
    """Convert a column name to a Column, returning an existing Column unchanged."""
    return col(column) if isinstance(column, str) else column


def empty_to_null(text: Column | str) -> Column:
    """Convert empty strings to null. Whitespace-only strings are preserved, not trimmed."""
    text = as_column(text)
    return when(text != "", text)


def remove_spaces(text: Column | str) -> Column:
    """Remove ASCII and ideographic spaces, returning null if the result is empty."""
    return empty_to_null(replace(replace(text, lit(" ")), lit(IDEOGRAPHIC_SPACE)))


def ascii_lower(text: Column | str) -> Column:
    """Lowercase only A to Z, so non-ASCII letters cannot accidentally match a keyword."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def extract_char_ngrams(text: Column | str, n: int) -> Column:
    """Extract the distinct character n-grams of ``n`` code points in a single pass."""
    return array_distinct(regexp_extract_all(text, lit(f"(?s)(?=(.{{{n}}})).")))


def hash_text(text: Column | str) -> Column:
    """Return a 16-byte MD5 digest, used to avoid shuffling the full text."""
    return unhex(md5(text))


def fingerprint(columns: Sequence[str], seed: int = 0) -> Column:
    """Return a 64-bit hash of the columns that, unlike Spark's, is sensitive to null positions."""
    return xxhash64(
        lit(seed), *(part for name in columns for part in (isnull(name), name))
    )
