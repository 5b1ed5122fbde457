"""Date and yyyyMM month helpers that use UTC regardless of the session time zone."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    lit,
    lpad,
    month,
    pmod,
    unix_micros,
    year,
)

from feeledger.functions.text import as_column

_MONTH_PATTERN = "[0-9]{4}(0[1-9]|1[0-2])"

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
_MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def is_valid_month(text: Column | str) -> Column:
    """Check whether the entire string is a valid yyyyMM month."""
    return as_column(text).rlike(rf"\A{_MONTH_PATTERN}\z")


def to_utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    micros = unix_micros(timestamp)
    midnight_micros = micros - pmod(micros, lit(_MICROS_PER_DAY))
    return date_from_unix_date((midnight_micros / _MICROS_PER_DAY).cast("int"))


def to_utc_month(timestamp: Column | str) -> Column:
    """Return the UTC month of a timestamp as yyyyMM."""
    utc_date = to_utc_date(timestamp)
    return lpad((year(utc_date) * 100 + month(utc_date)).cast("string"), 6, "0")


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed microseconds, negative if ``end`` is before ``start``."""
    return unix_micros(end) - unix_micros(start)


def to_month_index(yearmon: str) -> int:
    """Convert a yyyyMM month to the number of months since year 0, for month arithmetic."""
    if not re.fullmatch(_MONTH_PATTERN, yearmon):
        raise ValueError(f"{yearmon!r} is not a month in the form yyyyMM")
    return int(yearmon[:4]) * 12 + int(yearmon[4:]) - 1
