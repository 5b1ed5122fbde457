"""Helpers for applying corrections to the worked example run and reissuing its reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from feeledger.plans.routing import Snapshot
from feeledger.queries.context import RUN_TIME, QueryContext
from tests.support.tables import make_df
from tests.support.worked_example import LINES

SOUND = LINES[0]
DOUBTFUL = LINES[12]
ERASED = LINES[4]


def make_corrections_feed(context: QueryContext, *corrections: tuple) -> DataFrame:
    """Build a corrections feed from (kind, row_id, *cells) tuples, using each index as its ID."""
    rows = [
        (change_id, RUN_TIME, kind, row_id, None, *cells)
        for change_id, (kind, row_id, *cells) in enumerate(corrections)
    ]
    return make_df(context.spark, "payment_corrections", rows)
