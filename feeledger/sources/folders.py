"""List and read the files in a shared folder on the executors.

Spark's built-in file scan silently skips empty files and names that start with an underscore or a
dot. These functions include them.
"""

from __future__ import annotations

from collections.abc import Iterator
from fnmatch import fnmatchcase
from functools import reduce
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from feeledger.errors import JobError
from feeledger.sources import files
from feeledger.sources.scratch import materialize
from feeledger.sources.task_files import TaskFolder

_LISTING_SCHEMA = pa.schema(
    {
        "file_name": pa.string(),
        "modified_at": pa.timestamp("us", "UTC"),
        "is_folder": pa.bool_(),
    }
)
_FETCH_RESULT_SCHEMA = pa.schema(
    {"content": pa.binary(), "fetch_fault": pa.string(), "fetch_detail": pa.string()}
)

_ENTRIES_PER_BATCH = 10_000


def list_files_recursive(spark: SparkSession, folder: str, pattern: str) -> DataFrame:
    """Recursively list the relative ``file_name`` and ``modified_at`` of files matching a glob.

    The traversal is breadth-first, with each level's folders distributed across tasks. A subfolder
    that cannot be listed due to permissions is returned as a file with a trailing slash.
    """
    if not files.exists(spark, folder):
        raise JobError(f"The folder {folder} is missing")
    folder = files.qualify_path(spark, folder)

    def list_children(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        root = TaskFolder(folder)
        matching_entries = (
            entry._asdict()
            for batch in batches
            for subfolder in batch["file_name"].to_pylist()
            for entry in root.entries(subfolder)
            if entry.is_folder
            or any(fnmatchcase(entry.file_name, glob) for glob in (pattern, "*/"))
        )
        while entries := list(islice(matching_entries, _ENTRIES_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(entries, _LISTING_SCHEMA)

    level_dfs = []
    subfolders_df = spark.range(1, numPartitions=1).select(lit("").alias("file_name"))
    while not level_dfs or not subfolders_df.isEmpty():
        level_dfs.append(
            materialize(
                subfolders_df.mapInArrow(
                    list_children, from_arrow_schema(_LISTING_SCHEMA)
                )
            )
        )
        subfolders_df = _repartition_listing(level_dfs[-1].where("is_folder"))
    return reduce(DataFrame.union, level_dfs).where(~col("is_folder")).drop("is_folder")


def with_presence_flag(listing_df: DataFrame, folder: str) -> DataFrame:
    """Add an ``is_present`` column indicating whether ``file_name`` exists in the folder."""
    folder = files.qualify_path(listing_df.sparkSession, folder)

    def check_files_exist(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        source = TaskFolder(folder)
        for batch in batches:
            present = source.has(batch["file_name"].to_pylist())
            yield batch.append_column("is_present", pa.array(present, pa.bool_()))

    return listing_df.mapInArrow(
        check_files_exist,
        StructType(list(listing_df.schema)).add("is_present", "boolean"),
    )


def with_content(listing_df: DataFrame, folder: str) -> DataFrame:
    """Read each ``file_name`` into a ``content`` column, distributing reads across the cluster."""
    folder = files.qualify_path(listing_df.sparkSession, folder)

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        source = TaskFolder(folder)
        for batch in batches:
            for index, name in enumerate(batch["file_name"].to_pylist()):
                yield batch.slice(index, 1).append_column(
                    "content", pa.array([source.read(name)])
                )

    schema = StructType(list(listing_df.schema)).add("content", "binary")
    return _repartition_listing(listing_df).mapInArrow(read_files, schema)


def with_content_or_error(
    listing_df: DataFrame, folder: str, most_bytes: int | None = None
) -> DataFrame:
    """Read files like :func:`with_content`, tolerating concurrent changes to the folder.

    A 'missing' or 'forbidden' file gets that code in ``fetch_fault``, the error in ``fetch_detail``
    and null content. Any other error fails the task, which Spark then retries.
    """
    folder = files.qualify_path(listing_df.sparkSession, folder)

    def fetch_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        source = TaskFolder(folder)
        for batch in batches:
            for index, name in enumerate(batch["file_name"].to_pylist()):
                row = batch.slice(index, 1)
                for field, value in zip(
                    _FETCH_RESULT_SCHEMA, source.fetch(name, most_bytes)
                ):
                    row = row.append_column(field, pa.array([value], field.type))
                yield row

    schema = StructType([*listing_df.schema, *from_arrow_schema(_FETCH_RESULT_SCHEMA)])
    return _repartition_listing(listing_df).mapInArrow(fetch_files, schema)


def filter_readable_files(listing_df: DataFrame, folder: str) -> DataFrame:
    """Return the rows whose ``file_name`` is currently readable."""
    fetched_df = with_content_or_error(listing_df, folder, most_bytes=1)
    return fetched_df.where(isnull("fetch_fault")).select(*listing_df.columns)


def _repartition_listing(listing_df: DataFrame) -> DataFrame:
    """Repartition by file name; listings are so small that Spark would otherwise use one task."""
    num_partitions = int(
        listing_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return listing_df.repartition(num_partitions, "file_name")
