"""Detect changes between deliveries of the same file."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from feeledger.operators.joins import lookup
from feeledger.schemas import CELL_COLUMNS


def diff_resent_files(payments: DataFrame) -> DataFrame:
    """Return lines whose occurrence count differs between a file's first and latest deliveries.

    Lines are compared only on their parsed cell values, so reordering them is not a change.
    """
    resent_files = (
        payments.groupBy("source_file")
        .agg(
            F.min("received_at").alias("first_at"),
            F.max("received_at").alias("latest_at"),
        )
        .filter("first_at < latest_at")
    )
    received_at = col("received_at")
    return (
        lookup(payments, resent_files, ["source_file"], "inner")
        .groupBy("source_file", *CELL_COLUMNS)
        .agg(
            count_if(received_at == col("first_at")).alias("n_first"),
            count_if(received_at == col("latest_at")).alias("n_latest"),
        )
        .filter("n_first != n_latest")
    )
