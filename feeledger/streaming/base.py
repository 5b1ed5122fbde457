"""Shared checkpointing, trigger and exactly-once write logic for streaming jobs."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from feeledger.sources.scratch import scratch_scope
from feeledger.sources.tables import Workspace


@dataclass(frozen=True)
class StreamJob:
    """A streaming job that stores its checkpoint and tables in a workspace.

    On restart, Spark replays the unfinished micro-batch with the same batch ID. Table writes are
    idempotent per batch ID, so a restart neither loses nor duplicates data.

    Attributes:
        interval: the trigger interval, such as '5 minutes'. If unset, the job processes all
            available input and stops.
    """

    name: ClassVar[str]

    workspace: Workspace
    interval: str | None = field(default=None, kw_only=True)

    def _start(
        self,
        df: DataFrame,
        write_batch: Callable[[DataFrame, int], bool],
        mode: str = "append",
    ) -> StreamingQuery:
        """Start a query that passes each micro-batch to ``write_batch``.

        ``write_batch`` returns False if it did not need to evaluate the batch.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope(self.workspace.spark):
                if not write_batch(batch_df, batch_id):
                    # Spark only updates its state store when the batch is evaluated.
                    batch_df.write.save(format="noop", mode="append")

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return (
            df.writeStream.outputMode(mode)
            .option(
                "checkpointLocation", self.workspace.path(f"checkpoints/{self.name}")
            )
            .trigger(**trigger)
            .foreachBatch(process_batch)
            .start()
        )
