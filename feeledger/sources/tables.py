"""Parquet tables with atomic commits.

Data is never overwritten. Each write goes to a new numbered folder and is committed only once Spark
writes its ``_SUCCESS`` marker. An interrupted job therefore leaves the table unchanged, and a job
can safely read the table it is replacing. Concurrent writers are not supported.
"""

from __future__ import annotations

import logging
import re
import uuid
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import dropwhile, groupby, islice
from math import inf
from operator import itemgetter
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count_if, lit, max_by, struct

from feeledger.errors import MissingTableError
from feeledger.sources import files
from feeledger.sources.notes import Notes
from feeledger.sources.scratch import new_shared_folder

log = logging.getLogger(__name__)

# <number>-<unique suffix>[.added][-<label>]
_COMMIT_FOLDER_PATTERN = re.compile(r"(\d+)-[0-9a-f]+(\.added)?(?:-(.+))?")

# Marks a batch as a full snapshot of the table, so readers can skip earlier batches.
_SNAPSHOT_LABEL = "whole"
_BATCHES_PER_COMPACTION = 32


def observe_counts(
    rows: DataFrame, **conditions: Column
) -> tuple[DataFrame, Observation]:
    """Attach an observation that counts the rows matching each condition during the next write."""
    observation = Observation()
    count_exprs = [
        count_if(condition).alias(name) for name, condition in conditions.items()
    ]
    return rows.observe(observation, *count_exprs), observation


class _Commit(NamedTuple):
    number: int
    label: str | None
    path: str
    is_addition: bool


@dataclass(frozen=True)
class _CommitStore:
    spark: SparkSession
    folder: str

    def exists(self) -> bool:
        """Return whether the table has at least one completed commit."""
        return any(self._newest_first())

    def next_number(self) -> int:
        """Return the latest completed commit's number plus one, or 0 if there is none."""
        return next((commit.number + 1 for commit in self._newest_first()), 0)

    def require(self) -> None:
        """Raise ``MissingTableError`` if the table has no completed commits."""
        if not self.exists():
            raise MissingTableError(f"No table is stored in {self.folder}")

    def _newest_first(self) -> Iterator[_Commit]:
        return filter(self._is_complete, self._listed())

    def _listed(self) -> Iterator[_Commit]:
        for name in reversed(files.list_child_names(self.spark, self.folder)):
            if match := _COMMIT_FOLDER_PATTERN.fullmatch(name):
                yield _Commit(
                    int(match[1]), match[3], f"{self.folder}/{name}", bool(match[2])
                )

    def _is_complete(self, commit: _Commit) -> bool:
        return files.exists(self.spark, f"{commit.path}/_SUCCESS")

    def _scan(self, commits: Iterable[_Commit]) -> DataFrame:
        paths = [commit.path for commit in commits]
        if not paths:
            raise MissingTableError(f"No table is stored in {self.folder}")
        return self.spark.read.parquet(*paths)

    def _write(
        self,
        rows: DataFrame,
        number: int,
        label: str | None = None,
        is_addition: bool = False,
    ) -> None:
        suffix = uuid.uuid4().hex[:12] + (".added" if is_addition else "")
        name = "-".join(filter(None, [f"{number:010d}", suffix, label]))
        writer = rows.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.parquet(f"{self.folder}/{name}")


class VersionedTable(_CommitStore):
    """A table whose current state is its latest committed version."""

    def read(self, version: int | None = None) -> DataFrame:
        """Read the current or a given version, which stays readable after the table is replaced."""
        return self._scan(self._parts(version))

    def version(self) -> int:
        """Return the current version number."""
        return self.next_number() - 1

    def label(self) -> str | None:
        """Return the current version's label, if any."""
        return next((commit.label for commit in self._newest_first()), None)

    def replace(self, rows: DataFrame, label: str | None = None) -> int:
        """Write ``rows`` as the new version and return the row count.

        A ``label`` marks the write as a change to the previous version and lets a rerun detect
        that it was already applied. An unlabelled write is a full load.
        """
        return self._store(rows, label, is_addition=False)

    def append(self, rows: DataFrame, label: str) -> int:
        """Append ``rows`` as a new incremental version and return the number of rows written.

        The rows are cast to the table schema, with nulls for missing columns. Readers scan the
        latest full version and all later appends until the next :meth:`replace` consolidates them.

        Raises:
            ValueError: if ``rows`` has a column that is not in the table schema.
        """
        schema = self.read().schema
        if unknown_cols := set(rows.columns) - set(schema.names):
            raise ValueError(f"{self.folder} has no column {min(unknown_cols)}")
        filled_df = rows.withColumns(
            dict.fromkeys(set(schema.names) - set(rows.columns), lit(None))
        )
        aligned_df = filled_df.select(
            [col(field.name).cast(field.dataType) for field in schema]
        )
        return self._store(aligned_df, label, is_addition=True)

    def last_load(self) -> int:
        """Return the version number of the latest full load."""
        return next(
            (commit.number for commit in self._newest_first() if not commit.label), 0
        )

    def has_applied(self, label: str) -> bool:
        """Return whether a version with this label has been committed."""
        return any(commit.label == label for commit in self._newest_first())

    def _store(self, rows: DataFrame, label: str | None, is_addition: bool) -> int:
        rows, observation = observe_counts(rows, stored=lit(True))
        self._write(rows, self.next_number(), label, is_addition)
        log.info("Stored %d rows in %s", observation.get["stored"], self.folder)
        return observation.get["stored"]

    def _parts(self, version: int | None) -> Iterator[_Commit]:
        commits = dropwhile(
            lambda c: version not in (None, c.number), self._newest_first()
        )
        for commit in commits:
            yield commit
            if not commit.is_addition:
                return


@dataclass(frozen=True)
class BatchTable(_CommitStore):
    """An append-only table of batches with increasing IDs; append cost depends only on the batch.

    Tiered compaction periodically copies batches into one pack, packs into a larger pack, and so
    on, so readers scan few folders regardless of the length of the history.

    Attributes:
        clustered_by: a column to sort by within partitions, so filters on it can skip most data.
    """

    clustered_by: str | None = None
    compact_every: int = _BATCHES_PER_COMPACTION

    def append(self, rows: DataFrame, batch_id: int | None = None) -> bool:
        """Append a batch, using the next ID by default. Return False if already committed."""
        next_batch_id = self.next_number()
        if batch_id is not None and batch_id < next_batch_id:
            return False
        self._compact()
        self._write(
            self._clustered(rows), next_batch_id if batch_id is None else batch_id
        )
        return True

    def read(self) -> DataFrame:
        """Read all batches."""
        return self._scan(commit for commit, _, _ in self._parts())

    def read_last(self) -> DataFrame:
        """Read the latest batch."""
        return self._scan(islice((c for c in self._newest_first() if not c.label), 1))

    def _parts(self) -> Iterator[tuple[_Commit, int, int]]:
        """Yield (commit, level, first batch ID), newest first, covering each batch exactly once."""
        candidates = [(commit, *_parse_pack_label(commit)) for commit in self._listed()]
        min_covered_id = inf
        for commit, level, first_id in sorted(
            candidates, key=lambda part: (-part[0].number, -part[1])
        ):
            if commit.number < min_covered_id and self._is_complete(commit):
                min_covered_id = first_id
                yield commit, level, first_id

    def _compact(self) -> None:
        for level, parts in groupby(self._parts(), itemgetter(1)):
            commits, _, first_ids = zip(*parts)
            if len(commits) >= self.compact_every:
                label = f"pack-{level + 1}-{first_ids[-1]}"
                self._write(
                    self._clustered(self._scan(commits)), commits[0].number, label
                )

    def _clustered(self, rows: DataFrame) -> DataFrame:
        return (
            rows.sortWithinPartitions(self.clustered_by) if self.clustered_by else rows
        )


def _parse_pack_label(commit: _Commit) -> tuple[int, int]:
    """Parse the compaction level and first batch ID from a ``pack-<level>-<first_id>`` label.

    An uncompacted batch has level 0.
    """
    _, level, first_id = (commit.label or f"batch-0-{commit.number}").split("-")
    return int(level), int(first_id)


@dataclass(frozen=True)
class UpsertTable(_CommitStore):
    """A keyed, merge-on-read table that accepts batches of upserts without a rewrite for each.

    Reads return the row with the highest ``precedence`` per key, breaking ties by latest batch.
    Periodic compaction keeps the read cost from growing with the table's history.
    """

    keys: Sequence[str]
    precedence: Sequence[str] = ()
    compact_every: int = _BATCHES_PER_COMPACTION

    def upsert(self, rows: DataFrame, batch_id: int) -> bool:
        """Upsert a batch with one row per key. Return False if it was already applied."""
        if batch_id < self.next_number():
            return False
        rows = rows.withColumn("_batch_id", lit(batch_id).cast("bigint"))
        active_commits = list(self._since_compaction())
        if len(active_commits) < self.compact_every:
            self._write(rows, batch_id)
        else:
            self._write(
                self._latest(rows.unionByName(self._scan(active_commits))),
                batch_id,
                _SNAPSHOT_LABEL,
            )
        return True

    def read(self) -> DataFrame:
        """Return the current row for each key."""
        return self._latest(self._scan(self._since_compaction())).drop("_batch_id")

    def _since_compaction(self) -> Iterator[_Commit]:
        for commit in self._newest_first():
            yield commit
            if commit.label == _SNAPSHOT_LABEL:
                return

    def _latest(self, rows: DataFrame) -> DataFrame:
        value_struct = struct(*rows.drop(*self.keys).columns)
        latest_expr = max_by(value_struct, struct(*self.precedence, "_batch_id")).alias(
            "_latest"
        )
        return rows.groupBy(*self.keys).agg(latest_expr).select(*self.keys, "_latest.*")


@dataclass(frozen=True)
class Workspace:
    """A shared folder where jobs store their tables, models and streaming checkpoints."""

    spark: SparkSession
    folder: str

    @classmethod
    def fresh(cls, spark: SparkSession) -> Workspace:
        """Create an empty workspace in the shared checkpoint folder for a one-off run."""
        return cls(spark, new_shared_folder(spark, "workspace"))

    def path(self, name: str) -> str:
        """Return the path of ``name`` within the workspace."""
        return f"{self.folder}/{name}"

    def table(self, name: str) -> VersionedTable:
        """Return the versioned table with the given name."""
        return VersionedTable(self.spark, self.path(name))

    def batches(self, name: str, clustered_by: str | None = None) -> BatchTable:
        """Return the append-only batch table with the given name."""
        return BatchTable(self.spark, self.path(name), clustered_by)

    def notes(self, name: str) -> Notes:
        """Return the metadata log with the given name."""
        return Notes(self.spark, self.path(name))

    def upserts(
        self, name: str, keys: Sequence[str], precedence: Sequence[str] = ()
    ) -> UpsertTable:
        """Return the upsert table with the given name."""
        return UpsertTable(self.spark, self.path(name), keys, precedence)

    def store(self, name: str, rows: DataFrame) -> DataFrame:
        """Replace a table with ``rows`` and read back the new version."""
        table = self.table(name)
        table.replace(rows)
        return table.read()
