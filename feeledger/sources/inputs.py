"""Reader for the input tables, which are stored in one folder as ``<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feeledger.schemas import INPUT_SCHEMAS


def read_input(
    spark: SparkSession, data_dir: str, name: str, *optional_cols: str
) -> DataFrame:
    """Read an input table from a single file or a partitioned folder.

    The explicit schema keeps partition columns such as ``yearmon`` as strings. ``optional_cols``
    are DDL definitions of additional columns, which are null if absent from the table.
    """
    schema = ", ".join([INPUT_SCHEMAS[name], *optional_cols])
    return spark.read.schema(schema).parquet(f"{data_dir}/{name}.parquet")
