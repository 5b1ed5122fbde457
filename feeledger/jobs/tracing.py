"""Store the audit trail used to trace a disputed figure back to its senders."""

from __future__ import annotations

from pyspark.sql import DataFrame

from feeledger.errors import JobError
from feeledger.jobs.editions import SUMMARY_TABLE, get_latest_edition
from feeledger.jobs.gate import (
    RESOLVED_TABLE,
    WarningAction,
    RunPolicy,
    split_passed_and_quarantined,
)
from feeledger.plans.audit_trail import audit_trail
from feeledger.plans.routing import Snapshot
from feeledger.sources.scratch import scratch_scope
from feeledger.sources.tables import Workspace

AUDIT_TRAIL_TABLE = "audit_trail"


def store_audit_trail(
    workspace: Workspace, snapshot: Snapshot | None = None
) -> DataFrame:
    """Store and return the audit trail that maps the run's payments to its reports.

    Uses the latest published reports or, if ``snapshot`` is given, the reports it would produce.

    Raises:
        JobError: if the payments have changed since they were summarised or, without a snapshot,
            since they were published. The audit trail would then reference the wrong rows.
    """
    policy = RunPolicy.stored_in(workspace)
    summary_table = workspace.table(SUMMARY_TABLE)
    if summary_table.label() != policy.summary_label(workspace):
        raise JobError(
            "The stored payments have not been summarised; finish the run or correction"
        )
    if snapshot is None:
        edition = get_latest_edition(workspace)
        if edition is None or edition.summary_version != summary_table.version():
            raise JobError("The stored summary has not been published")
        snapshot = edition.snapshot
    with scratch_scope(workspace.spark):
        passed, quarantined = workspace.table(RESOLVED_TABLE).read(), None
        if policy.on_warning is WarningAction.HOLD_BACK:
            passed, quarantined = split_passed_and_quarantined(workspace, passed)
        trail = audit_trail(passed, summary_table.read(), snapshot, quarantined)
        return workspace.store(AUDIT_TRAIL_TABLE, trail)
