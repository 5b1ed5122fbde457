"""Import and link payments as they arrive."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from feeledger.operators.joins import with_exists
from feeledger.plans import intake, linking
from feeledger.plans.cleaning import clean
from feeledger.plans.masters import Masters
from feeledger.plans.unsettled import match_warnings
from feeledger.schemas import PAYMENT_COLUMNS
from feeledger.sources.folders import filter_readable_files
from feeledger.sources.scratch import materialize
from feeledger.sources.tables import BatchTable
from feeledger.sources.task_files import FORBIDDEN, MISSING
from feeledger.sources.xlsx_source import SheetLayout, decode_files, workbook_files
from feeledger.streaming.base import StreamJob


@dataclass(frozen=True)
class WorkbookImport(StreamJob):
    """Appends typed lines from incoming workbooks to a table, exactly once per workbook."""

    name = "workbook_import"

    layout: SheetLayout = intake.PAYMENT_SHEET

    @property
    def lines(self) -> BatchTable:
        """The table of lines imported so far."""
        return self.workspace.batches("arrived_payments")

    @property
    def rejected(self) -> BatchTable:
        """The table of workbooks that produced no lines, with the rejection reason."""
        return self.workspace.batches("arrived_rejected_workbooks")

    def start(self, workbooks_df: DataFrame) -> StreamingQuery:
        """Start the query on a stream with ``source_file``, ``received_at`` and ``content``."""

        def write_batch(batch_df: DataFrame, batch_id: int) -> bool:
            return self._store(intake.decode(batch_df, self.layout), batch_id)

        return self._start(workbooks_df, write_batch)

    def watch(self, folder: str) -> StreamingQuery:
        """Start a query that polls a folder into which fully written XLSX files are moved.

        Spark's file source skips some file names, so a rate source is used only to trigger batches.
        Each batch lists the folder on the executors and records the new files in a table before
        reading them, so a batch replayed after a restart reads the same files.

        A missing or inaccessible file is rejected once and does not block other files. If it
        becomes readable in a later batch, it is imported then.
        """

        def write_batch(_: DataFrame, batch_id: int) -> bool:
            if batch_id >= self._claimed.next_number():
                pending_df = workbook_files(self.workspace.spark, folder)
                if self._claimed.exists():
                    pending_df = self._unread(pending_df, folder)
                    if pending_df.isEmpty():
                        return False
                self._claimed.append(pending_df, batch_id)
            decoded_df = decode_files(self._claimed.read_last(), folder, self.layout)
            return self._store(decoded_df, batch_id)

        trigger_df = self.workspace.spark.readStream.load(
            format="rate-micro-batch", rowsPerBatch=1
        )
        return self._start(trigger_df, write_batch)

    @property
    def _claimed(self) -> BatchTable:
        return self.workspace.batches("arrived_workbooks")

    def _unread(self, files_df: DataFrame, folder: str) -> DataFrame:
        """Return new files, plus files that failed every earlier fetch but are now readable."""
        fetch_errors_df = self.rejected.read().filter(
            col("reason").isin(MISSING, FORBIDDEN)
        )
        failed_df = fetch_errors_df.select(col("source_file").alias("file_name"))
        fetched_df = self._claimed.read().select("file_name").exceptAll(failed_df)
        pending_df = files_df.join(fetched_df, "file_name", "left_anti")
        pending_df = materialize(
            with_exists(pending_df, failed_df, ["file_name"], "has_failed")
        )
        new_df, retry_df = (
            pending_df.filter(col("has_failed") == flag).drop("has_failed")
            for flag in (False, True)
        )
        return (
            new_df
            if retry_df.isEmpty()
            else new_df.union(materialize(filter_readable_files(retry_df, folder)))
        )

    def _store(self, decoded_df: DataFrame, batch_id: int) -> bool:
        """Write lines or one rejection per workbook, even if files change while the job is down."""
        decoded_df = materialize(decoded_df)
        if self.lines.append(intake.payment_lines(decoded_df, self.layout), batch_id):
            rejected_df = intake.rejected_workbooks(decoded_df, self.layout)
        else:
            rejected_df = intake.find_unloaded_workbooks(
                decoded_df, self.lines.read_last(), self.layout
            )
        return self.rejected.append(rejected_df, batch_id)


@dataclass(frozen=True)
class PaymentLinking(StreamJob):
    """Links incoming raw lines to master data and queues unresolved ones for manual review.

    Each line is linked independently, so the job is stateless and accepts arbitrarily late data.
    Master data is read once, when the job is first started.
    """

    name = "payment_linking"

    masters: Masters
    rules: linking.LinkRules = linking.STANDARD_RULES

    @property
    def resolved(self) -> BatchTable:
        """The table of rows resolved so far."""
        return self.workspace.batches("arrived_resolved")

    @property
    def warnings(self) -> BatchTable:
        """The table of match warnings queued for manual review."""
        return self.workspace.batches("arrived_match_warnings")

    def start(self, lines: DataFrame) -> StreamingQuery:
        """Start the query on a stream of raw payment lines."""
        payments_df = clean(lines).select(*PAYMENT_COLUMNS)
        return self._start(payments_df, partial(self._store, self._linker))

    @cached_property
    def _linker(self) -> linking.Linker:
        return linking.Linker.of(self.masters, self.rules).prepared()

    def _store(
        self, linker: linking.Linker, payments_df: DataFrame, batch_id: int
    ) -> bool:
        payments_df = materialize(payments_df, compact=True)
        self.resolved.append(
            linker.resolve(payments_df, columns=linking.LINKED_COLUMNS), batch_id
        )
        deduplicated_df = linking.once_per_payment(self.resolved.read_last())
        return self.warnings.append(match_warnings(deduplicated_df), batch_id)
