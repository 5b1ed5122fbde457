"""Streaming aggregations over incoming payment lines.

No watermark is set, so the totals stay exact for arbitrarily late data. State grows with the number
of groups rather than lines, and each batch upserts only the groups it changed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull, when
from pyspark.sql.streaming import StreamingQuery

from feeledger.functions.money import cast_to_amount, sum_as_decimal
from feeledger.functions.months import MICROS_PER_HOUR, micros_between, to_utc_date
from feeledger.plans.cleaning import clean
from feeledger.plans.routing import audience
from feeledger.sources.tables import UpsertTable
from feeledger.streaming.base import StreamJob

_PAYEE_KEY = ("category", "payee_code")
_DAILY_KEY = ("submission_day", "category")


class PayeeTotals(StreamJob):
    """Maintains payment count, total amount, facility count and audience per payee and category."""

    name = "payee_totals"

    def start(self, lines_df: DataFrame) -> StreamingQuery:
        """Start the query on a stream of raw payment lines.

        Facilities are deduplicated before counting, so no state row has to hold a set of them.
        """
        valid_df = clean(lines_df).dropna(subset=["payee_code", "facility_code"])
        distinct_facilities_df = valid_df.select(
            *_PAYEE_KEY, "facility_code"
        ).dropDuplicates()
        totals_df = (
            valid_df.select(*_PAYEE_KEY, "amount", "received_at")
            .unionByName(distinct_facilities_df, allowMissingColumns=True)
            .groupBy(*_PAYEE_KEY)
            .agg(
                count("amount").alias("payment_count"),
                sum_as_decimal("amount").alias("total_amount"),
                count("facility_code").alias("facility_count"),
                F.max("received_at").alias("last_received"),
            )
            .withColumn("audience", when(isnotnull("category"), audience()))
        )
        return self._start(totals_df, self._table.upsert, "update")

    def read(self) -> DataFrame:
        """Return the payee totals as of the last batch."""
        return self._table.read().select(
            *_PAYEE_KEY,
            "payment_count",
            cast_to_amount("total_amount").alias("total_amount"),
            "facility_count",
            "audience",
            "last_received",
        )

    @property
    def _table(self) -> UpsertTable:
        return self.workspace.upserts(self.name, _PAYEE_KEY)


@dataclass(frozen=True)
class DailyIntake(StreamJob):
    """Maintains total and late line counts and amounts per UTC submission day and category."""

    name = "daily_intake"

    late_after_hours: int = 72

    def start(self, lines_df: DataFrame) -> StreamingQuery:
        """Start the query on a stream of raw payment lines.

        A late line updates the totals for its submission day.
        """
        delay = micros_between("submitted_at", "received_at")
        is_late = delay > self.late_after_hours * MICROS_PER_HOUR
        daily_totals_df = (
            clean(lines_df)
            .withColumn("submission_day", to_utc_date("submitted_at"))
            .groupBy(*_DAILY_KEY)
            .agg(
                count("*").alias("n_lines"),
                sum_as_decimal("amount").alias("total_amount"),
                count_if(is_late).alias("n_late"),
                sum_as_decimal(when(is_late, col("amount"))).alias("late_amount"),
            )
        )
        return self._start(daily_totals_df, self._table.upsert, "update")

    def read(self) -> DataFrame:
        """Return the daily totals as of the last batch."""
        amount_columns = {
            name: cast_to_amount(name) for name in ("total_amount", "late_amount")
        }
        return self._table.read().withColumns(amount_columns)

    @property
    def _table(self) -> UpsertTable:
        return self.workspace.upserts(self.name, _DAILY_KEY)
