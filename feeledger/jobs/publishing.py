"""Write reports to an output folder, resuming safely after an interruption at any point."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from feeledger.errors import PublishError
from feeledger.functions.money import total
from feeledger.operators.ordering import nulls_last
from feeledger.plans import reports
from feeledger.plans.routing import AUDIENCES, Snapshot
from feeledger.sources import folders, xlsx_sink
from feeledger.sources.tables import BatchTable, VersionedTable
from feeledger.sources.xlsx_parts import Template
from feeledger.sources.xlsx_source import SheetLayout, decode_workbooks, get_sheet_rows

log = logging.getLogger(__name__)


def format_run_folder_name(run_time: datetime) -> str:
    """Return the output folder name for a run: its timestamp as yyyyMMddHHmmss."""
    return run_time.strftime("%Y%m%d%H%M%S")


@dataclass(frozen=True)
class Publication:
    """The workbooks of one run, in a timestamped folder under ``output_folder``.

    Each attempt first records which files are missing, then writes only those. The manifest is
    written last, once all files exist, and serves as the completion marker.
    """

    spark: SparkSession
    output_folder: str
    run_time: datetime
    template: Template

    @property
    def folder(self) -> str:
        """Path of the folder that contains the workbooks."""
        return f"{self.output_folder}/{format_run_folder_name(self.run_time)}"

    def write(
        self,
        summary: DataFrame,
        snapshot: Snapshot,
        *,
        recipients: DataFrame | None = None,
        audiences: Sequence[str] = AUDIENCES,
    ) -> int:
        """Write the missing workbooks and return the number written.

        Args:
            summary: the stored summary to build the reports from.
            snapshot: the field organisation snapshot used to route the summary.
            recipients: limits the publication to the values in its ``recipient`` column.
            audiences: the audiences to write now; the others are deferred to a later attempt.

        Raises:
            PublishError: if a report exceeds the sheet row limit, or an earlier attempt planned
                different reports for this folder.
        """
        planned_files = reports.manifest(summary, snapshot)
        if recipients is not None:
            planned_files = planned_files.join(recipients, "recipient", "left_semi")
        if oversized := planned_files.filter(
            col("n_lines") > xlsx_sink.MOST_LINES
        ).first():
            raise PublishError(
                f"{oversized.n_lines:,} lines do not fit into {oversized.file_name}"
            )

        missing_files = self._record_start(planned_files).filter(~col("is_present"))
        is_requested = col("recipient.audience").isin(*audiences)
        files_to_write = missing_files.filter(is_requested).select(
            "recipient", "file_name"
        )
        n_written = xlsx_sink.write_workbooks(
            reports.get_recipient_lines(summary, snapshot, files_to_write),
            reports.REPORT_COLUMNS,
            nulls_last(*reports.LINE_ORDER),
            self.template,
            self.folder,
        )
        log.info("Wrote %d workbooks into %s", n_written, self.folder)
        if missing_files.filter(~is_requested).isEmpty():
            self._store_manifest()
        return n_written

    def is_complete(self) -> bool:
        """Return whether every workbook has been written."""
        return self._manifest.exists()

    def manifest(self) -> DataFrame:
        """Return the files of a complete publication, each with the ``attempt`` that wrote it."""
        return self._manifest.read()

    def read_lines(self) -> DataFrame:
        """Read the written workbooks and return their sheet rows with the manifest columns."""
        files = self.manifest().drop("n_lines", "digest")
        layout = SheetLayout(
            self.template.sheet, xlsx_sink.FIRST_ROW, reports.REPORT_COLUMNS
        )
        workbooks = folders.with_content(files, self.folder)
        rows = get_sheet_rows(decode_workbooks(workbooks, layout, exact_numbers=True))
        return rows.withColumns(
            {n: col(n).cast("bigint") for n in reports.REPORT_NUMERIC_COLUMNS}
        )

    def read_totals(self) -> DataFrame:
        """Read the written workbooks and return control totals per file."""
        return (
            self.read_lines()
            .groupBy("recipient", "base_name", "file_name", "attempt")
            .agg(
                count("*").alias("n_lines"),
                total("payment_count").alias("count_sum"),
                total("total_amount").alias("amount_sum"),
            )
        )

    @property
    def _starts(self) -> BatchTable:
        return BatchTable(self.spark, f"{self.folder}/_starts")

    @property
    def _manifest(self) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.folder}/_manifest")

    def _record_start(self, planned_files: DataFrame) -> DataFrame:
        attempt = self._starts.next_number() + 1
        if attempt == 1:
            file_status = planned_files.withColumn("is_present", lit(False))
        else:
            previous_files = self._starts.read_last().select(*planned_files.columns)
            file_counts = (
                previous_files.unionByName(planned_files)
                .groupBy("file_name", "digest")
                .count()
            )
            if not file_counts.filter(col("count") != 2).isEmpty():
                raise PublishError(
                    f"{self.folder} holds other reports; choose a new run time"
                )
            file_status = folders.with_presence_flag(planned_files, self.folder)
        self._starts.append(file_status.withColumn("attempt", lit(attempt)))
        return self._starts.read_last()

    def _store_manifest(self) -> None:
        """Write the manifest, attributing each file to the last attempt that found it missing."""
        missing_files = (
            self._starts.read().filter(~col("is_present")).drop("is_present")
        )
        file_columns = missing_files.drop("attempt").columns
        self._manifest.replace(
            missing_files.groupBy(*file_columns).agg(F.max("attempt").alias("attempt"))
        )
