"""Keep the typed payments and the manual review queues in sync with the resolved table.

A metadata entry records the versions at which the four tables were last in sync. While those
versions are current, corrections are applied incrementally. After an interrupted update or any
other change, the derived tables are fully rebuilt.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from feeledger.jobs.gate import CANDIDATES_TABLE, RESOLVED_TABLE, WARNINGS_TABLE
from feeledger.jobs.importing import PAYMENTS_TABLE
from feeledger.jobs.maintenance import replace_rows_by_key
from feeledger.operators.joins import lookup
from feeledger.plans import linking, unsettled
from feeledger.plans.masters import Masters
from feeledger.plans.names import AMBIGUOUS
from feeledger.schemas import LINEAGE_COLUMNS, PAYMENT_COLUMNS
from feeledger.sources.scratch import materialize
from feeledger.sources.tables import Workspace

_SYNCED_VERSIONS_TABLE = "work_list_versions"
_CORRECTION_LABEL = "correction"
_NAME_KEY = ("entity", "input_name")


@dataclass(frozen=True)
class ReviewQueues:
    """A run's match warnings and the candidate master records for manual review."""

    workspace: Workspace
    masters: Masters
    rules: linking.LinkRules = linking.STANDARD_RULES

    def are_current(self) -> bool:
        """Return whether the payments and both queues are in sync with the resolved table."""
        return self.workspace.notes(_SYNCED_VERSIONS_TABLE).latest() == self._versions()

    def store(self) -> None:
        """Build both queues from a resolved table that was just linked from the payments."""
        resolved = linking.once_per_payment(self.workspace.table(RESOLVED_TABLE).read())
        warnings = self.workspace.store(
            WARNINGS_TABLE, unsettled.match_warnings(resolved)
        )
        self.workspace.table(CANDIDATES_TABLE).replace(self._candidates(warnings))
        self.workspace.notes(_SYNCED_VERSIONS_TABLE).add(self._versions())

    def rebuild(self) -> None:
        """Fully rebuild the payments and both queues from the resolved table."""
        resolved = linking.once_per_payment(self.workspace.table(RESOLVED_TABLE).read())
        self.workspace.table(PAYMENTS_TABLE).replace(resolved.select(*PAYMENT_COLUMNS))
        self.store()

    def revise(self, removed_rows: DataFrame, added_rows: DataFrame) -> None:
        """Incrementally apply the rows removed from and added to the resolved table.

        The queues must have been in sync before the change. The master data is searched only for
        names that are ambiguous in those rows. Tables with no deletions are only appended to.
        """
        old, new = map(linking.once_per_payment, (removed_rows, added_rows))
        old_warnings, new_warnings = map(unsettled.match_warnings, (old, new))
        payments, warnings, candidates = map(
            self.workspace.table, (PAYMENTS_TABLE, WARNINGS_TABLE, CANDIDATES_TABLE)
        )
        replace_rows_by_key(
            payments,
            LINEAGE_COLUMNS,
            old,
            new.select(*PAYMENT_COLUMNS),
            _CORRECTION_LABEL,
        )
        replace_rows_by_key(
            warnings, LINEAGE_COLUMNS, old_warnings, new_warnings, _CORRECTION_LABEL
        )

        ambiguous_warnings = old_warnings.union(new_warnings).filter(
            col("status") == AMBIGUOUS
        )
        affected_names = materialize(ambiguous_warnings.select(*_NAME_KEY).distinct())
        if not affected_names.isEmpty():
            stale_candidates, open_warnings = (
                lookup(
                    table.read(),
                    affected_names,
                    _NAME_KEY,
                    "left_semi",
                    nulls_alike=True,
                )
                for table in (candidates, warnings)
            )
            replace_rows_by_key(
                candidates,
                _NAME_KEY,
                stale_candidates,
                self._candidates(open_warnings),
                _CORRECTION_LABEL,
            )
        self.workspace.notes(_SYNCED_VERSIONS_TABLE).add(self._versions())

    def _candidates(self, warnings: DataFrame) -> DataFrame:
        literal = self.rules.literal_names
        return unsettled.list_warning_candidates(
            warnings, self.masters, literal=literal
        )

    def _versions(self) -> dict[str, int]:
        table_names = (RESOLVED_TABLE, PAYMENTS_TABLE, WARNINGS_TABLE, CANDIDATES_TABLE)
        return {name: self.workspace.table(name).version() for name in table_names}
