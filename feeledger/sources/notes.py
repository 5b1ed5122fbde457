"""Job metadata persisted between runs, in records too small to justify a Spark job."""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass

from pyspark.sql import SparkSession

from feeledger.sources import files


@dataclass(frozen=True)
class Notes:
    """An append-only metadata log of numbered JSON files, each written atomically."""

    spark: SparkSession
    folder: str

    def add(self, record: dict) -> None:
        """Append a record to the log."""
        fs, temp_path = files.resolve_hadoop_path(
            self.spark, f"{self.folder}/{uuid.uuid4().hex}"
        )
        _, target_path = files.resolve_hadoop_path(
            self.spark, f"{self.folder}/{len(self._names()):010d}.json"
        )
        stream = fs.create(temp_path, False)
        try:
            stream.write(json.dumps(record).encode())
        finally:
            stream.close()
        if not fs.rename(temp_path, target_path):
            raise OSError(f"Cannot store a note in {self.folder}")

    def latest(self) -> dict | None:
        """Return the latest record, or None if the log is empty."""
        if not (names := self._names()):
            return None
        fs, hadoop_path = files.resolve_hadoop_path(
            self.spark, f"{self.folder}/{names[-1]}"
        )
        stream = fs.open(hadoop_path)
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def _names(self) -> list[str]:
        names = files.list_child_names(self.spark, self.folder)
        return [name for name in names if name.endswith(".json")]
