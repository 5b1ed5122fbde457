"""Apply and monitor corrections as they arrive."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    floor,
    greatest,
    isnotnull,
    isnull,
    lit,
    pmod,
    struct,
    unix_micros,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from feeledger.functions.months import MICROS_PER_HOUR, MICROS_PER_SECOND
from feeledger.operators.changes import update_where
from feeledger.operators.joins import lookup
from feeledger.operators.keys import latest_per_key
from feeledger.plans import corrections as feed
from feeledger.plans.cleaning import parse_cell
from feeledger.schemas import CELL_COLUMNS
from feeledger.sources.scratch import materialize
from feeledger.sources.tables import BatchTable, UpsertTable
from feeledger.streaming.base import StreamJob

# Updates and deletes are keyed by the existing line's row_id; inserts by their own insert_id.
_CORRECTION_KEY = ("row_id", "insert_id")


@dataclass(frozen=True)
class CorrectedPayments(StreamJob):
    """Keeps payment lines up to date by applying a stream of corrections.

    The ``original`` lines are never rewritten. They are merged on read with each line's
    highest-precedence correction, if any. Each batch upserts only its own latest correction per
    key. Precedence is independent of arrival order, so late and duplicate corrections need no
    special handling.
    """

    name = "corrected_payments"

    original: DataFrame

    def start(self, corrections_df: DataFrame) -> StreamingQuery:
        """Start the query on a stream of corrections."""
        return self._start(corrections_df, self._store)

    def read(self) -> DataFrame:
        """Return the lines as of the last batch. Inserted lines have a null ``original_row_id``."""
        latest_df = self._winners.read()
        value_columns = ("change_id", *CELL_COLUMNS)
        correction = struct("is_delete", *value_columns).alias("winner")
        joined_df = feed.correctable(self.original).join(
            latest_df.select("row_id", correction), "row_id", "left"
        )
        updated_df = update_where(
            joined_df.filter(~col("winner.is_delete").eqNullSafe(True)),
            isnotnull("winner"),
            {name: col("winner")[name] for name in value_columns},
        )
        columns = [col("row_id").alias("original_row_id"), *value_columns]
        return updated_df.select(columns).union(
            latest_df.filter(isnull("row_id")).select(columns)
        )

    def rejected(self) -> DataFrame:
        """Return the distinct corrections that could not be applied, with the rejection reason."""
        return self._rejections.read().distinct()

    @property
    def _winners(self) -> UpsertTable:
        return self.workspace.upserts(
            "winning_corrections", _CORRECTION_KEY, feed.PRECEDENCE
        )

    @property
    def _rejections(self) -> BatchTable:
        return self.workspace.batches("arrived_rejected_corrections")

    def _store(self, batch_df: DataFrame, batch_id: int) -> bool:
        validated_df = materialize(feed.review(batch_df, self.original))
        self._rejections.append(
            validated_df.filter(isnotnull("reason")).drop("target"), batch_id
        )
        accepted_df = validated_df.filter(isnull("reason")).select(
            col("target").alias("row_id"),
            when(isnull("target"), col("change_id")).alias("insert_id"),
            (feed.kind() == feed.DELETE).alias("is_delete"),
            "changed_at",
            "change_id",
            *CELL_COLUMNS,
        )
        return self._winners.upsert(
            latest_per_key(accepted_df, _CORRECTION_KEY, feed.PRECEDENCE), batch_id
        )


@dataclass(frozen=True)
class CorrectionDelays(StreamJob):
    """Joins lines to the updates and deletes made at most ``within_hours`` after their arrival.

    Either side can arrive first and be arbitrarily late, so a stream-stream join could never evict
    a line from Spark's state store. Instead, both sides are appended to a narrow table clustered by
    time, and each batch reads only the days within its rows' join windows. A matched pair is
    written by the batch in which its second side arrives.
    """

    name = "correction_delays"

    within_hours: int = 720

    @property
    def delays(self) -> BatchTable:
        """The table of line and correction pairs matched so far."""
        return self.workspace.batches(self.name)

    def start(self, lines_df: DataFrame, corrections_df: DataFrame) -> StreamingQuery:
        """Start the query on a stream of raw payment lines and a stream of corrections."""
        amount = parse_cell("amount").alias("amount")
        payments_df = lines_df.select(
            "row_id", unix_micros("received_at").alias("micros"), amount
        )
        changes_df = feed.line_changes(corrections_df).select(
            "row_id",
            unix_micros("changed_at").alias("micros"),
            amount,
            "change_id",
            "is_delete",
        )
        return self._start(
            payments_df.unionByName(changes_df, allowMissingColumns=True), self._store
        )

    def _store(self, batch_df: DataFrame, batch_id: int) -> bool:
        history = self.workspace.batches(
            "lines_and_changes_seen", clustered_by="micros"
        )
        history.append(
            batch_df.withColumn("batch_id", lit(batch_id).cast("bigint")), batch_id
        )
        max_delay = self.within_hours * MICROS_PER_HOUR
        filters = (
            col("micros").between(*r)
            for r in get_join_time_ranges(history.read_last(), max_delay)
        )
        candidates_df = history.read().filter(reduce(or_, filters, lit(False)))

        is_new = col("batch_id") == batch_id
        is_change = isnotnull("change_id")
        changed_ids_df = (
            history.read_last().filter(is_change).select("row_id").distinct()
        )
        old_lines_df = candidates_df.filter(~is_change & ~is_new).join(
            changed_ids_df, "row_id", "left_semi"
        )
        lines_df = old_lines_df.unionByName(
            candidates_df.filter(~is_change & is_new)
        ).select("row_id", struct("micros", "amount", "batch_id").alias("line"))
        changes_df = (
            candidates_df.filter(is_change)
            .groupBy("change_id", "row_id", "micros", "amount", "is_delete")
            .agg(F.min("batch_id").alias("batch_id"))
        )

        delay = col("micros") - col("line.micros")
        is_delete = col("is_delete")
        matched_df = (
            lookup(changes_df, lines_df, ["row_id"], "inner")
            .filter(
                delay.between(0, max_delay)
                & (greatest("batch_id", "line.batch_id") == batch_id)
            )
            .select(
                "change_id",
                "row_id",
                when(is_delete, feed.DELETE)
                .otherwise(feed.UPDATE)
                .alias("change_kind"),
                floor(delay / MICROS_PER_SECOND).alias("delay_seconds"),
                col("line.amount").alias("old_amount"),
                when(~is_delete, col("amount")).alias("new_amount"),
            )
        )
        return self.delays.append(matched_df, batch_id)


def get_join_time_ranges(batch_df: DataFrame, max_delay: int) -> list[tuple[int, int]]:
    """Return the disjoint ``micros`` ranges that can contain join matches for the batch's rows.

    Each row's day is extended by ``max_delay`` microseconds: forward for a line, and backward for a
    change (a row with a ``change_id``). A very late row therefore adds a separate range instead of
    widening the scan to all the time in between.
    """
    micros_per_day = 24 * MICROS_PER_HOUR
    day_start = col("micros") - pmod("micros", micros_per_day)
    start_col = when(isnull("change_id"), day_start).otherwise(day_start - max_delay)
    ranges = []
    for (start,) in sorted(
        batch_df.select(start_col.alias("start")).dropna().distinct().collect()
    ):
        overlaps = ranges and start <= ranges[-1][1]
        ranges.append(
            (ranges.pop()[0] if overlaps else start, start + micros_per_day + max_delay)
        )
    return ranges
