"""The disclosure job: import, link, validate, summarise, route and publish."""

from __future__ import annotations

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import UTC, datetime
from functools import cached_property

from pyspark.sql import DataFrame

from feeledger.errors import EmptyImportError
from feeledger.jobs.editions import SUMMARY_TABLE, get_latest_edition, record_edition
from feeledger.jobs.gate import (
    QUARANTINE_TABLE,
    RESOLVED_TABLE,
    WARNINGS_TABLE,
    WarningAction,
    RunPolicy,
    hold_back,
)
from feeledger.jobs.importing import PAYMENTS_TABLE, import_workbooks
from feeledger.jobs.publishing import Publication, format_run_folder_name
from feeledger.jobs.rehearsals import preview_reports, create_dry_run_workspace
from feeledger.jobs.run_record import RunRecord
from feeledger.jobs.work_lists import ReviewQueues
from feeledger.plans import accounting, linking, reports, routing
from feeledger.plans.intake import PAYMENT_SHEET
from feeledger.plans.master_quality import reject_duplicate_codes
from feeledger.plans.masters import Masters
from feeledger.plans.summary import summarise
from feeledger.schemas import PAYMENT_COLUMNS
from feeledger.sources.scratch import scratch_scope
from feeledger.sources.tables import Workspace
from feeledger.sources.xlsx_parts import Template
from feeledger.sources.xlsx_source import SheetLayout

log = logging.getLogger(__name__)

RUNS_TABLE = "runs"


@dataclass(frozen=True)
class RunSettings:
    """Settings for a disclosure run.

    Attributes:
        layout: location of the payment data in the submitted workbooks.
        on_warning: stop the run, quarantine the affected workbooks, or publish anyway.
        rules: rules for linking payments to master data.
        unique_codes: reject master tables with duplicate codes among their active rows.
        run_time: determines the output folder name. Reuse it to resume a stopped run.
        as_of: latest eligible snapshot month, as yyyyMM. Defaults to the month of ``run_time``.
    """

    layout: SheetLayout = PAYMENT_SHEET
    on_warning: WarningAction = WarningAction.STOP
    rules: linking.LinkRules = linking.STANDARD_RULES
    unique_codes: bool = False
    run_time: datetime = field(default_factory=lambda: datetime.now(UTC))
    as_of: str | None = None

    @property
    def month(self) -> str:
        """The latest eligible snapshot month."""
        return self.as_of or self.run_time.strftime("%Y%m")


def store_resolved(
    workspace: Workspace,
    payments: DataFrame,
    masters: Masters,
    policy: RunPolicy = RunPolicy(),
) -> dict[str, int]:
    """Link payments, overwrite the resolved table and its policy, and return match metrics."""
    policy.store(workspace, workspace.table(RESOLVED_TABLE).next_number())
    with scratch_scope(workspace.spark):
        linked_df = linking.resolve(
            payments, masters, policy.rules, columns=linking.LINKED_COLUMNS
        )
        resolved_df = workspace.store(RESOLVED_TABLE, linked_df)
    metrics = accounting.compute_link_metrics(resolved_df).first().asDict()
    log.info("Linked payments: %s", metrics)
    return metrics


@dataclass(frozen=True)
class DisclosureJob:
    """A disclosure run, which can start from workbooks, typed payments or the resolved table.

    Tables are stored in the workspace, and every run, including failed ones, appends a row to the
    runs table. Without a ``template`` the job is a dry run: it writes no workbooks, and that row
    is its only change to the live tables. The dry run's own :attr:`tables` also show which
    published reports would change.

    A publishing run with no payments raises ``EmptyImportError`` before overwriting the resolved
    table or the summary.
    """

    workspace: Workspace
    territory: DataFrame
    staff: DataFrame
    template: Template | None
    output_folder: str
    settings: RunSettings = field(default_factory=RunSettings)

    @property
    def is_rehearsal(self) -> bool:
        """Whether this is a dry run."""
        return self.template is None

    @cached_property
    def tables(self) -> Workspace:
        """The output workspace: the live one, or a new nested workspace for a dry run."""
        if self.is_rehearsal:
            return create_dry_run_workspace(self.workspace, self.settings.run_time)
        return self.workspace

    @property
    def publication(self) -> Publication:
        """The workbooks that this run writes."""
        spark = self.workspace.spark
        return Publication(
            spark, self.output_folder, self.settings.run_time, self.template
        )

    def run(self, workbooks: DataFrame | str, masters: Masters) -> RunRecord:
        """Run the full job on a DataFrame or folder of workbooks."""
        with self._recorded() as record:
            n_payments = import_workbooks(self.tables, workbooks, self.settings.layout)
            self._link_and_report(record, n_payments, masters)
        return record

    def run_from_payments(self, payments: DataFrame, masters: Masters) -> RunRecord:
        """Run the job on payment lines already parsed into typed columns."""
        with self._recorded() as record:
            n_payments = self.tables.table(PAYMENTS_TABLE).replace(
                payments.select(*PAYMENT_COLUMNS)
            )
            self._link_and_report(record, n_payments, masters)
        return record

    def run_from_resolved(self) -> RunRecord:
        """Skip the import and publish from the stored resolved table.

        This overrides a quality gate stop, including for later corrections. Quarantined workbooks
        remain quarantined unless the settings ignore warnings.
        """
        with self._recorded() as record:
            table, policy = self.workspace.table(RESOLVED_TABLE), RunPolicy.stored_in(
                self.workspace
            )
            record.update(
                accounting.compute_link_metrics(table.read()).first().asDict()
            )
            actions = (
                self.settings.on_warning,
                policy.on_warning,
                WarningAction.IGNORE,
            )
            policy = RunPolicy(
                next(action for action in actions if action is not WarningAction.STOP),
                policy.rules,
            )
            self._require_payments(record.rows_loaded)
            if not self.is_rehearsal:
                policy.store(self.workspace, table.last_load())
            self._report(record, policy, self.workspace)
        return record

    @contextmanager
    def _recorded(self) -> Iterator[RunRecord]:
        record = RunRecord(started_at=datetime.now(UTC))
        try:
            with scratch_scope(self.workspace.spark):
                yield record
        except BaseException as error:
            record.status, record.message = "failed", repr(error)
            raise
        finally:
            record.ended_at = datetime.now(UTC)
            log.info("The run has %s", record.status)
            self.workspace.batches(RUNS_TABLE).append(
                record.as_table(self.workspace.spark)
            )

    def _require_payments(self, n_payments: int) -> None:
        if not n_payments and not self.is_rehearsal:
            raise EmptyImportError("There is no payment to publish")

    def _link_and_report(
        self, record: RunRecord, n_payments: int, masters: Masters
    ) -> None:
        workspace, settings = self.tables, self.settings
        if settings.on_warning is not WarningAction.STOP:
            self._require_payments(n_payments)
        if settings.unique_codes:
            reject_duplicate_codes(masters)
        policy = RunPolicy(settings.on_warning, settings.rules)
        record.update(
            store_resolved(
                workspace, workspace.table(PAYMENTS_TABLE).read(), masters, policy
            )
        )
        ReviewQueues(workspace, masters, settings.rules).store()
        if settings.on_warning is WarningAction.STOP and not record.gate_passed:
            record.status = "stopped"
            record.message = (
                f"{record.facility_warnings} of {record.rows_loaded} payments have no settled "
                f"facility; see {workspace.path(WARNINGS_TABLE)}"
            )
        else:
            self._report(record, policy, workspace)

    def _report(
        self, record: RunRecord, policy: RunPolicy, source_workspace: Workspace
    ) -> None:
        resolved_df = source_workspace.table(RESOLVED_TABLE).read()
        if policy.on_warning is WarningAction.HOLD_BACK:
            resolved_df = hold_back(self.tables, resolved_df)
            if resolved_df.isEmpty():
                record.status = "stopped"
                record.message = (
                    f"No workbook passed; see {self.tables.path(QUARANTINE_TABLE)}"
                )
                return

        snapshot = routing.Snapshot.latest(
            self.territory, self.staff, self.settings.month
        )
        record.yearmon, record.folder = snapshot.yearmon, format_run_folder_name(
            self.settings.run_time
        )
        table = self.tables.table(SUMMARY_TABLE)
        label = policy.summary_label(source_workspace)
        record.summary_rows = table.replace(summarise(resolved_df), label)
        summary = table.read()
        record.unrouted_rows = routing.find_unrouted_lines(summary, snapshot).count()

        if self.is_rehearsal:
            if get_latest_edition(self.workspace):
                preview_reports(self.workspace, self.tables, snapshot)
            record.message = f"The rehearsed tables are in {self.tables.folder}"
            status = "rehearsed"
            manifest = reports.manifest(summary, snapshot)
        else:
            self.publication.write(summary, snapshot)
            record_edition(self.workspace, snapshot, self.publication.folder)
            status = "published"
            manifest = self.publication.manifest()
        record.update(accounting.compute_report_metrics(manifest).first().asDict())
        record.status = status
