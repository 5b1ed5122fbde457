"""Quality gate and linking policy, set by a disclosure's first run and reused for corrections."""

from __future__ import annotations

from dataclasses import asdict, dataclass
from enum import Enum

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, when

from feeledger.errors import JobError
from feeledger.operators.joins import with_exists
from feeledger.plans import linking, unsettled
from feeledger.plans.masters import FACILITY
from feeledger.plans.names import is_unsettled
from feeledger.sources.tables import Workspace

RESOLVED_TABLE = "resolved"
WARNINGS_TABLE = "match_warnings"
CANDIDATES_TABLE = "match_candidates"
QUARANTINE_TABLE = "held_back_workbooks"

_POLICIES_TABLE = "policies"


class WarningAction(Enum):
    """How a run handles payments with an unresolved facility."""

    STOP = "stop"
    HOLD_BACK = "hold-back"
    IGNORE = "ignore"


@dataclass(frozen=True)
class RunPolicy:
    """The rules used to link the stored payments and decide which may be published."""

    on_warning: WarningAction = WarningAction.STOP
    rules: linking.LinkRules = linking.STANDARD_RULES

    @classmethod
    def stored_in(cls, workspace: Workspace) -> RunPolicy:
        """Return the policy used for the last load of the resolved table.

        Raises:
            MissingTableError: if there is no resolved table.
        """
        resolved_table = workspace.table(RESOLVED_TABLE)
        resolved_table.require()
        metadata = workspace.notes(
            f"{_POLICIES_TABLE}/{resolved_table.last_load()}"
        ).latest()
        if metadata is None:
            raise JobError(
                f"No run has loaded {resolved_table.folder}, so its gate is unknown"
            )
        return cls(
            WarningAction(metadata["on_warning"]),
            linking.LinkRules(**metadata["rules"]),
        )

    def store(self, workspace: Workspace, load_version: int) -> None:
        """Save this policy for the given version of the resolved table and its corrections."""
        metadata = {"on_warning": self.on_warning.value, "rules": asdict(self.rules)}
        workspace.notes(f"{_POLICIES_TABLE}/{load_version}").add(metadata)

    def summary_label(self, workspace: Workspace) -> str:
        """Build the summary label from the current resolved table version and warning action."""
        return f"resolved-{workspace.table(RESOLVED_TABLE).version()}-{self.on_warning.value}"


def hold_back(workspace: Workspace, resolved_df: DataFrame) -> DataFrame:
    """Quarantine files with a facility warning and return the resolved rows of all other files.

    A line inserted by a correction has no source file, so it is validated individually and
    quarantined under its ``row_id``.
    """
    inserted_row_id = when(isnull("source_file"), col("row_id"))
    payments = linking.once_per_payment(resolved_df).withColumn(
        "row_id", inserted_row_id
    )
    validation_df = unsettled.validate_files(payments, "row_id")
    workspace.table(QUARANTINE_TABLE).replace(validation_df.filter(~col("passed")))
    return split_passed_and_quarantined(workspace, resolved_df)[0]


def split_passed_and_quarantined(
    workspace: Workspace, resolved_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split resolved rows into (passed, quarantined) using the last :func:`hold_back` result."""
    flagged_df = with_exists(
        resolved_df,
        workspace.table(QUARANTINE_TABLE).read(),
        ["source_file"],
        "_is_listed",
    )
    is_quarantined = col("_is_listed") | (
        isnull("source_file") & is_unsettled(FACILITY)
    )
    return flagged_df.filter(~is_quarantined).drop("_is_listed"), flagged_df.filter(
        is_quarantined
    ).drop("_is_listed")
