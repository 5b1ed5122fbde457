"""Track completed publications so that later runs can publish incrementally."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull, struct

from feeledger.plans.reports import report_changes
from feeledger.plans.routing import Snapshot
from feeledger.sources.tables import Workspace

SUMMARY_TABLE = "summary"
REPORT_CHANGES_TABLE = "report_changes"

_EDITIONS_TABLE = "editions"
_SNAPSHOTS_TABLE = "published_snapshots"


class Edition(NamedTuple):
    """A published summary and the snapshot used to route it to recipients."""

    summary: DataFrame
    snapshot: Snapshot
    summary_version: int


def record_edition(
    workspace: Workspace, snapshot: Snapshot, folder: str | None
) -> None:
    """Record the stored summary as published to all recipients, with new files in ``folder``."""
    territory = snapshot.territory.select(struct("*").alias("territory"))
    staff = snapshot.staff.select(struct("*").alias("staff"))
    snapshots_table = workspace.table(_SNAPSHOTS_TABLE)
    snapshots_table.replace(territory.unionByName(staff, allowMissingColumns=True))
    workspace.notes(_EDITIONS_TABLE).add(
        {
            "folder": folder,
            "summary_version": workspace.table(SUMMARY_TABLE).version(),
            "snapshot_version": snapshots_table.version(),
            "yearmon": snapshot.yearmon,
        }
    )


def get_latest_edition(workspace: Workspace) -> Edition | None:
    """Return the latest fully published edition, or None if there is none."""
    metadata = workspace.notes(_EDITIONS_TABLE).latest()
    if metadata is None:
        return None
    snapshot_df = workspace.table(_SNAPSHOTS_TABLE).read(metadata["snapshot_version"])
    tables = (
        snapshot_df.filter(isnotnull(name)).select(f"{name}.*")
        for name in ("territory", "staff")
    )
    summary = workspace.table(SUMMARY_TABLE).read(metadata["summary_version"])
    return Edition(
        summary, Snapshot(metadata["yearmon"], *tables), metadata["summary_version"]
    )


def diff_against_latest_edition(
    workspace: Workspace, summary: DataFrame, snapshot: Snapshot
) -> DataFrame:
    """Diff each report in ``summary`` against the latest edition. Without one, all are new."""
    latest_edition = get_latest_edition(workspace)
    if latest_edition is None:
        return report_changes(summary.limit(0), summary, snapshot)
    return report_changes(
        latest_edition.summary, summary, snapshot, latest_edition.snapshot
    )
