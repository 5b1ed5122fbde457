"""Dry-run a disclosure run or a corrections feed without modifying live state.

A dry run does the full processing in an isolated workspace. The live policy, tables, journal and
editions are only read, so a dry run cannot affect a later publication.
"""

from __future__ import annotations

import uuid
from datetime import datetime

from pyspark.sql import DataFrame

from feeledger.jobs.editions import (
    REPORT_CHANGES_TABLE,
    SUMMARY_TABLE,
    diff_against_latest_edition,
)
from feeledger.jobs.gate import RESOLVED_TABLE, RunPolicy
from feeledger.jobs.publishing import format_run_folder_name
from feeledger.jobs.refreshing import apply_corrections, run_journal
from feeledger.plans.masters import Masters
from feeledger.plans.routing import Snapshot
from feeledger.sources.scratch import scratch_scope
from feeledger.sources.tables import Workspace

DRY_RUNS_DIR = "rehearsals"


def create_dry_run_workspace(live: Workspace, run_time: datetime) -> Workspace:
    """Return an empty, uniquely named dry-run workspace under the live workspace."""
    folder_name = f"{format_run_folder_name(run_time)}-{uuid.uuid4().hex[:12]}"
    return Workspace(live.spark, live.path(f"{DRY_RUNS_DIR}/{folder_name}"))


def preview_reports(
    live: Workspace, sandbox: Workspace, snapshot: Snapshot
) -> DataFrame:
    """Store and return the diff between the dry-run reports and the latest published reports."""
    with scratch_scope(live.spark):
        summary = sandbox.table(SUMMARY_TABLE).read()
        return sandbox.store(
            REPORT_CHANGES_TABLE, diff_against_latest_edition(live, summary, snapshot)
        )


def dry_run_corrections(
    live: Workspace, sandbox: Workspace, corrections: DataFrame, masters: Masters
) -> DataFrame:
    """Apply corrections to a copy of the live run and return the summary.

    The copy uses the live run's quality gate, rules and journal, so previously applied corrections
    are skipped here too.

    Raises:
        GateError: if applying the corrections to the live run would raise it.
    """
    policy = RunPolicy.stored_in(live)
    resolved_table = sandbox.table(RESOLVED_TABLE)
    policy.store(sandbox, resolved_table.next_number())
    run_journal(live).copy_to(resolved_table)
    return apply_corrections(sandbox, corrections, masters)
