"""Shared Spark helpers for corpus operators: result materialization and document keys."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import copy_context
from functools import wraps
from threading import Lock

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, struct, xxhash64

from feeledger.operators.joins import lookup
from feeledger.sources.scratch import materialize, scratch_scope

# Ids may be null or duplicated, so documents use a composite key of id and text hash.
DOCUMENT_KEY = ["doc_id", "text_hash"]

# Session config overrides applied while a step runs.
_STEP_SPARK_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Batches and pages are held off-heap, and rows here can be large.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
    "parquet.page.size.row.check.min": "1",
    "parquet.block.size": str(16 << 20),
}

# Per session: the number of running steps across all threads, and the config to restore.
_active_sessions: dict[SparkSession, tuple[int, dict]] = {}
_active_sessions_lock = Lock()


def stored_result(
    step: Callable[..., DataFrame], row_group_bytes: int | None = None
) -> Callable[..., DataFrame]:
    """Decorate a DataFrame transform to run eagerly and keep only its result on disk.

    The result is materialized in the shared checkpoint directory. Intermediate tables are deleted,
    and each table's shuffle files are cleaned up as soon as it is written. While any step runs,
    the entire session uses small Arrow batches and Parquet row groups. ``row_group_bytes``
    overrides the row group size of the result.
    """

    @wraps(step)
    def wrapper(df: DataFrame, *args, **kwargs) -> DataFrame:
        spark = df.sparkSession
        caller_context = copy_context()
        with _step_settings(spark), scratch_scope(spark):
            result = step(df, *args, **kwargs)
            return caller_context.run(materialize, result, row_group_bytes)

    return wrapper


def encode_utf8(text: Column | str) -> Column:
    """Cast a text column to UTF-8 bytes."""
    return (col(text) if isinstance(text, str) else text).cast("string").cast("binary")


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select the ``DOCUMENT_KEY`` columns and ``text`` cast to binary."""
    return docs.select(*_identity_columns(), encode_utf8("text").alias("text"))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and the binary ``text`` of each row."""
    return select_keyed_texts(docs).drop("text_hash")


def build_corpus_sort_key(*extra_cols: str) -> Column:
    """Build a struct that sorts by ``doc_id`` (nulls last), text hash, then ``extra_cols``."""
    return struct(isnull("doc_id").alias("unnumbered"), *DOCUMENT_KEY, *extra_cols)


def wrap_rows_with_key(docs: DataFrame) -> DataFrame:
    """Select ``DOCUMENT_KEY`` and nest all columns in a ``row`` struct to avoid name collisions.

    Per-document results grow with the corpus, so hint a sort-merge join to avoid broadcasting them.
    """
    return docs.select(*_identity_columns(), struct("*").alias("row")).hint("merge")


def exclude_documents(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Anti-join ``docs`` with ``excluded`` on the document key, preserving all columns."""
    remaining = lookup(
        wrap_rows_with_key(docs),
        excluded.select(DOCUMENT_KEY),
        DOCUMENT_KEY,
        "left_anti",
        nulls_alike=True,
    )
    return remaining.select("row.*")


def join_block_pairs(pairs: DataFrame, left: DataFrame, right: DataFrame) -> DataFrame:
    """Join each pair of block keys to its two blocks and repartition evenly across tasks."""
    joined = pairs
    for blocks in (left, right):
        joined = joined.join(
            blocks, [key for key in pairs.columns if key in blocks.columns]
        )
    return joined.repartition(get_shuffle_partitions(pairs), *pairs.columns)


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def _step_settings(spark: SparkSession) -> Iterator[None]:
    """Override the session config when the first step starts; restore it when the last ends."""
    with _active_sessions_lock:
        n_steps, previous_conf = _active_sessions.get(spark) or (
            0,
            _apply_settings(spark, _STEP_SPARK_CONF),
        )
        _active_sessions[spark] = (n_steps + 1, previous_conf)
    try:
        yield
    finally:
        with _active_sessions_lock:
            n_steps, previous_conf = _active_sessions.pop(spark)
            if n_steps > 1:
                _active_sessions[spark] = (n_steps - 1, previous_conf)
            else:
                _apply_settings(spark, previous_conf)


def _apply_settings(spark: SparkSession, settings: dict) -> dict:
    """Apply session settings and return their previous values. None means unset."""
    previous_conf = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)
    return previous_conf


def _identity_columns() -> list[Column]:
    return [
        col("doc_id").cast("long").alias("doc_id"),
        xxhash64("text").alias("text_hash"),
    ]
