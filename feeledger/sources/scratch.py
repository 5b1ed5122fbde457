"""Intermediate tables in the cluster's shared checkpoint folder.

Materializing a result there truncates its lineage, protects it from executor loss, lets each
reader apply its own pruning, and gives Spark accurate size statistics.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from feeledger.errors import JobError
from feeledger.sources.files import resolve_hadoop_path

_CHECKPOINT_SETTING = "spark.checkpoint.dir"

_scoped_paths: ContextVar[list[str] | None] = ContextVar(
    "written_in_scope", default=None
)


def new_shared_folder(spark: SparkSession, prefix: str) -> str:
    """Return a new, unique path in the shared checkpoint folder."""
    return f"{_get_checkpoint_root(spark).rstrip('/')}/feeledger/{prefix}-{uuid.uuid4().hex}"


def materialize(
    rows: DataFrame, row_group_bytes: int | None = None, *, compact: bool = False
) -> DataFrame:
    """Eagerly write ``rows`` to Parquet and return a DataFrame that reads the result.

    The files are deleted when the enclosing :func:`scratch_scope` exits, or at application exit if
    there is none. Readers decode up to one row group at a time, so ``row_group_bytes`` limits their
    memory use for large rows. ``compact`` enables zstd compression, which is slightly slower but
    worthwhile for repetitive text.
    """
    spark = rows.sparkSession
    options = {"parquet.block.size": row_group_bytes} if row_group_bytes else {}
    folder = new_shared_folder(spark, "step")
    try:
        rows.write.options(**options).parquet(
            folder, compression="zstd" if compact else None
        )
    finally:
        cleanup_paths = _scoped_paths.get()
        if cleanup_paths is None:
            fs, hadoop_path = resolve_hadoop_path(spark, folder)
            fs.deleteOnExit(hadoop_path)
        else:
            cleanup_paths.append(folder)
    return spark.read.schema(rows.schema).parquet(folder)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Track the intermediate tables materialized inside the block and delete them on exit."""
    cleanup_paths: list[str] = []
    token = _scoped_paths.set(cleanup_paths)
    try:
        yield
    finally:
        _scoped_paths.reset(token)
        for folder in cleanup_paths:
            fs, hadoop_path = resolve_hadoop_path(spark, folder)
            fs.delete(hadoop_path, True)


def _get_checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(_CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise JobError(
            f"Set {_CHECKPOINT_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="feeledger-"))
    return sc.getCheckpointDir()
