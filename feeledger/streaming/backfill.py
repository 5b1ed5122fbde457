"""Backfill a streaming job by replaying historical data one period at a time."""

from __future__ import annotations

from collections.abc import Callable
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_micros, unix_micros
from pyspark.sql.streaming import StreamingQuery


class BackfillSource(NamedTuple):
    """A feed's historical rows, non-null arrival time column and Parquet input folder.

    If ``time`` is None, ``rows`` must be a Parquet scan, and the row index within each file
    determines the arrival order.
    """

    rows: DataFrame
    time: str | None
    inbox: str

    def in_periods(self, num_periods: int) -> list[DataFrame]:
        """Split the rows into ``num_periods`` equal-width arrival ranges, earliest first."""
        arrival = col(self.time or "_metadata.row_index")
        arrivals_df = self.rows.select(
            (unix_micros(arrival) if self.time else arrival).alias("at")
        )
        min_arrival, max_arrival = (
            arrivals_df.agg(F.min("at"), F.max("at")).fillna(0).first()
        )
        step = (max_arrival - min_arrival) // num_periods + 1
        bounds = [lit(min_arrival + period * step) for period in range(num_periods + 1)]
        ranges = pairwise(map(timestamp_micros, bounds) if self.time else bounds)
        return [
            self.rows.filter((low <= arrival) & (arrival < high))
            for low, high in ranges
        ]


def backfill(
    start_query: Callable[..., StreamingQuery],
    *sources: BackfillSource,
    periods: int = 3,
) -> None:
    """Append each source's rows to its input folder and process them, one period at a time.

    ``start_query`` takes one stream per source. The job stops after each period and restarts from
    its checkpoint for the next. It can then continue with live data in the same input folders.
    """
    spark = sources[0].rows.sparkSession
    for period_dfs in zip(*(source.in_periods(periods) for source in sources)):
        for df, source in zip(period_dfs, sources):
            df.write.parquet(source.inbox, mode="append")
        streams = [
            spark.readStream.schema(s.rows.schema).parquet(s.inbox) for s in sources
        ]
        start_query(*streams).awaitTermination()
