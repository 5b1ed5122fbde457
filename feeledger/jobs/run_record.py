"""Final status and metrics of a disclosure run, for reporting to operators."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, fields
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit


@dataclass(slots=True)
class RunRecord:
    """Status and metrics of a run. Counts remain 0 for steps that did not execute.

    Attributes:
        status: 'published', 'rehearsed' (dry run), 'stopped' (by the quality gate), or 'failed'.
        message: the reason the run stopped or failed, or the location of a dry run's tables.
        yearmon: the month of the snapshots used for routing.
        folder: the name of the timestamped output folder.
    """

    started_at: datetime
    ended_at: datetime | None = None
    status: str | None = None
    message: str | None = None
    yearmon: str | None = None
    folder: str | None = None
    rows_loaded: int = 0
    rows_resolved: int = 0
    payees_by_name: int = 0
    facilities_by_name: int = 0
    payee_warnings: int = 0
    facility_warnings: int = 0
    rows_without_facility: int = 0
    summary_rows: int = 0
    unrouted_rows: int = 0
    district_lines: int = 0
    representative_lines: int = 0
    district_files: int = 0
    representative_files: int = 0

    @property
    def gate_passed(self) -> bool:
        """Whether payments were loaded and none has a facility warning."""
        return self.rows_loaded > 0 and self.facility_warnings == 0

    def update(self, counts: Mapping[str, int]) -> None:
        """Set the counts reported by a step."""
        for name, count in counts.items():
            setattr(self, name, count)

    def as_text(self) -> str:
        """Format the non-null fields one per line, for console output or notifications."""
        values = {name: getattr(self, name) for name in _COLUMN_TYPES}
        return "\n".join(
            f"{name}: {value}" for name, value in values.items() if value is not None
        )

    def as_table(self, spark: SparkSession) -> DataFrame:
        """Return the record as a single-row DataFrame."""
        columns = [
            lit(getattr(self, n)).cast(dtype).alias(n)
            for n, dtype in _COLUMN_TYPES.items()
        ]
        return spark.range(1, numPartitions=1).select(*columns)


COUNT_FIELDS = tuple(field.name for field in fields(RunRecord) if field.default == 0)

_COLUMN_TYPES = {
    "started_at": "timestamp",
    "ended_at": "timestamp",
    "status": "string",
    "message": "string",
    "yearmon": "string",
    "folder": "string",
    "gate_passed": "boolean",
    **dict.fromkeys(COUNT_FIELDS, "bigint"),
}
