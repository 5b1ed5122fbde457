"""Maintain the staging table of typed payment lines."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull

from feeledger.operators.joins import lookup
from feeledger.plans import intake
from feeledger.plans.cleaning import clean
from feeledger.schemas import PAYMENT_COLUMNS
from feeledger.sources.scratch import materialize, scratch_scope
from feeledger.sources.tables import BatchTable, Workspace
from feeledger.sources.xlsx_source import SheetLayout, decode_files, workbook_files

PAYMENTS_TABLE = "payments"
REJECTED_WORKBOOKS_TABLE = "rejected_workbooks"

DELIVERY_KEY = ("source_file", "received_at")


def import_workbooks(
    workspace: Workspace,
    workbooks: DataFrame | str,
    layout: SheetLayout = intake.PAYMENT_SHEET,
) -> int:
    """Overwrite the payments table with the workbooks' lines and return the row count.

    ``workbooks`` is a folder of XLSX files, or a DataFrame with ``source_file`` and ``content``.
    Workbooks that yield no lines or cannot be read are recorded in the rejected workbooks table.
    Each workbook is decoded only once.
    """
    with scratch_scope(workspace.spark):
        if isinstance(workbooks, str):
            files_df = workbook_files(workspace.spark, workbooks)
            decoded_df = materialize(decode_files(files_df, workbooks, layout))
        else:
            decoded_df = materialize(
                intake.decode(workbooks.select("source_file", "content"), layout)
            )
        workspace.table(REJECTED_WORKBOOKS_TABLE).replace(
            intake.rejected_workbooks(decoded_df, layout)
        )
        lines = intake.payment_lines(decoded_df, layout).select(*PAYMENT_COLUMNS)
        return workspace.table(PAYMENTS_TABLE).replace(lines)


@dataclass(frozen=True)
class DeliveryTable:
    """A staging table in which a resubmitted file supersedes its previous delivery.

    Each load appends only the incoming deliveries, in one atomic batch, and never modifies lines
    from other files. Reads return the latest delivery of each file.
    """

    batches: BatchTable

    def load(self, lines: DataFrame) -> None:
        """Parse and append each file's latest delivery if it is newer than any already stored."""
        latest_df = _get_latest_deliveries(lines)
        if self.batches.exists():
            stored_df = _get_latest_deliveries(self.batches.read()).toDF(
                "source_file", "stored_at"
            )
            is_newer = isnull("stored_at") | (col("received_at") > col("stored_at"))
            latest_df = latest_df.join(stored_df, "source_file", "left").filter(
                is_newer
            )
        self.batches.append(clean(lookup(lines, latest_df, DELIVERY_KEY, "left_semi")))

    def read(self) -> DataFrame:
        """Return the lines from each file's latest delivery."""
        lines = self.batches.read()
        return lookup(lines, _get_latest_deliveries(lines), DELIVERY_KEY, "left_semi")


def _get_latest_deliveries(lines: DataFrame) -> DataFrame:
    return lines.groupBy("source_file").agg(F.max("received_at").alias("received_at"))
