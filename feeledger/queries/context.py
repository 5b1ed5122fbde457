"""Shared inputs and fixed settings for the predefined queries."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from feeledger.jobs.disclosure import DisclosureJob, RunSettings, store_resolved
from feeledger.jobs.editions import SUMMARY_TABLE
from feeledger.jobs.gate import RESOLVED_TABLE, WarningAction, RunPolicy, hold_back
from feeledger.jobs.publishing import Publication
from feeledger.operators.sizing import materialize_for_reuse
from feeledger.plans import linking
from feeledger.plans.cleaning import clean
from feeledger.plans.masters import (
    Masters,
    facility_records,
    filter_active,
    payee_records,
)
from feeledger.plans.routing import Snapshot, route
from feeledger.plans.summary import get_source_columns, summarise
from feeledger.plans.unsettled import WARNING_INPUT_COLUMNS, match_warnings
from feeledger.sources.inputs import read_input
from feeledger.sources.tables import Workspace
from feeledger.sources.xlsx_parts import Template
from feeledger.sources.xlsx_sink import load_template

# Queries simulate the July 2013 month-end run.
AS_OF = "201307"
RUN_TIME = datetime(2013, 7, 31, 18, tzinfo=UTC)


@dataclass(frozen=True)
class QueryContext:
    """Per-query access to the input tables and the standard pipeline stages built on them."""

    spark: SparkSession
    folder: str

    def table(self, name: str) -> DataFrame:
        """Read an input table by name."""
        return read_input(self.spark, self.folder, name)

    @cached_property
    def workspace(self) -> Workspace:
        """The workspace for this query's output tables and workbooks."""
        return Workspace.fresh(self.spark)

    @cached_property
    def payments(self) -> DataFrame:
        """The cleaned payment lines, with typed columns."""
        return clean(self.table("raw_payments"))

    @cached_property
    def masters(self) -> Masters:
        """The payee and facility master tables."""
        return Masters(self.table("payee_master"), self.table("facility_master"))

    @cached_property
    def payees(self) -> DataFrame:
        """The active payee records."""
        return filter_active(payee_records(self.table("payee_master")))

    @cached_property
    def facilities(self) -> DataFrame:
        """The active facility records."""
        return filter_active(facility_records(self.table("facility_master")))

    @cached_property
    def resolved(self) -> DataFrame:
        """The payments linked under the standard rules."""
        return linking.resolve(self.payments, self.masters)

    def linked(self, columns: Sequence[str]) -> DataFrame:
        """Return :attr:`resolved` pruned to ``columns``, for callers that need all of those columns."""
        return linking.resolve(self.payments, self.masters, columns=columns)

    def store_resolved(
        self, on_warning: WarningAction = WarningAction.IGNORE
    ) -> RunPolicy:
        """Write the resolved table as a disclosure run would, and return the run policy."""
        policy = RunPolicy(on_warning)
        store_resolved(self.workspace, self.payments, self.masters, policy)
        return policy

    def store_run(self, on_warning: WarningAction = WarningAction.IGNORE) -> DataFrame:
        """Write the resolved and summary tables as a disclosure run would, and return the summary."""
        label = self.store_resolved(on_warning).summary_label(self.workspace)
        summary_table = self.workspace.table(SUMMARY_TABLE)
        resolved = self.workspace.table(RESOLVED_TABLE).read()
        if on_warning is WarningAction.HOLD_BACK:
            resolved = hold_back(self.workspace, resolved)
        summary_table.replace(summarise(resolved), label)
        return summary_table.read()

    def settled(
        self,
        rules: linking.LinkRules = linking.STANDARD_RULES,
        columns: Sequence[str] = (),
    ) -> DataFrame:
        """Return one row per payment, with the match statuses and codes assigned by ``rules``."""
        return linking.settle(self.payments, self.masters, rules, columns=columns)

    @cached_property
    def warnings(self) -> DataFrame:
        """Warnings for payees and facilities that the standard rules cannot resolve."""
        unresolved = linking.find_unresolved_by_code(
            self.payments, self.masters, WARNING_INPUT_COLUMNS
        )
        return match_warnings(unresolved)

    @cached_property
    def summary(self) -> DataFrame:
        """The summary of the resolved payments."""
        return materialize_for_reuse(summarise(self.linked(get_source_columns())))

    @cached_property
    def stored_summary(self) -> DataFrame:
        """The summary, stored in the workspace."""
        return self.workspace.store(
            SUMMARY_TABLE, summarise(self.linked(get_source_columns()))
        )

    @cached_property
    def snapshot(self) -> Snapshot:
        """The field organisation snapshot for the latest usable month."""
        return Snapshot.latest(self.table("territory"), self.table("staff"), AS_OF)

    @cached_property
    def routed(self) -> DataFrame:
        """All report lines, routed to their recipients."""
        return route(self.summary, self.snapshot)

    def template(self, name: str = "standard", sheet: str = "Sheet1") -> Template:
        """Load a stored report template by name."""
        templates = self.table("report_templates")
        return load_template(templates.filter(col("template_name") == name), sheet)

    def publication(self, run_time: datetime = RUN_TIME) -> Publication:
        """Create a publication in the workspace using the standard template."""
        return Publication(
            self.spark, self.workspace.path("reports"), run_time, self.template()
        )

    def job(
        self, template: Template | None, on_warning: WarningAction, as_of: str = AS_OF
    ) -> DisclosureJob:
        """Create a disclosure job that publishes to the workspace."""
        return DisclosureJob(
            self.workspace,
            self.table("territory"),
            self.table("staff"),
            template,
            self.workspace.path("reports"),
            RunSettings(on_warning=on_warning, run_time=RUN_TIME, as_of=as_of),
        )
