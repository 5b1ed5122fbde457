"""A left join that shuffles wide rows as compressed columnar blocks.

Spark compresses shuffle data in row format, so a table with many short, repetitive strings takes
several times its on-disk size in a shuffle. This join shuffles Parquet blocks instead. A task holds
only its bucket of the lookup table and one block of rows in memory, regardless of how many rows it
receives.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import groupby
from math import ceil
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow import acero
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from feeledger.operators.sizing import estimate_largest_input_bytes

# Target on-disk bytes per bucket for each join side, and target decoded bytes per block.
_TABLE_BYTES, _ROWS_BYTES = 4 << 20, 32 << 20
_BLOCK_BYTES = 96 << 20

_BUCKET = "_bucket"
_PACKET_SCHEMA = "bucket int, is_rows boolean, content binary"


def packed_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], nulls_alike: bool
) -> DataFrame:
    """Left-join on string or integer ``keys`` that have the same names and types on both sides.

    Spark cannot prune columns across this join, so pass only those that will be read. ``table``
    must be read from files, since their size determines the number of buckets.
    """
    num_buckets = _choose_bucket_count(rows, table)
    keys = list(keys)
    bucket_id = pmod(xxhash64(*keys), lit(num_buckets)).cast("int")
    table_packets, row_packets = (
        df.withColumn(_BUCKET, bucket_id).mapInArrow(
            partial(_pack, is_rows, _BLOCK_BYTES), _PACKET_SCHEMA
        )
        for df, is_rows in ((table, False), (rows, True))
    )
    join_fn = partial(
        _join_buckets, to_arrow_schema(table.schema), keys, nulls_alike, _BLOCK_BYTES
    )
    return (
        table_packets.union(row_packets)
        .repartitionById(num_buckets, "bucket")
        .sortWithinPartitions("bucket", "is_rows")
        .mapInArrow(
            join_fn, StructType([*rows.schema, *table.drop(*keys).schema]).toNullable()
        )
    )


def _choose_bucket_count(rows: DataFrame, table: DataFrame) -> int:
    spark = rows.sparkSession
    buckets_for_parallelism = max(
        spark.sparkContext.defaultParallelism,
        ceil(estimate_largest_input_bytes(rows) / _ROWS_BYTES),
    )
    buckets_for_memory = ceil(estimate_largest_input_bytes(table) / _TABLE_BYTES)
    return max(
        min(
            buckets_for_parallelism, int(spark.conf.get("spark.sql.shuffle.partitions"))
        ),
        buckets_for_memory,
    )


def _iter_blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.Table]:
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= block_bytes:
            yield pa.Table.from_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def _pack(
    is_rows: bool, block_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in _iter_blocks(batches, block_bytes):
        block, offset = block.sort_by(_BUCKET), 0
        for bucket_stats in pc.value_counts(block[_BUCKET]).to_pylist():
            bucket_rows = block.slice(offset, bucket_stats["counts"])
            sink = pa.BufferOutputStream()
            offset += len(bucket_rows)
            pq.write_table(
                bucket_rows.drop_columns(_BUCKET),
                sink,
                compression="zstd",
                write_statistics=False,
            )
            bucket_id = pa.array([bucket_stats["values"]], pa.int32())
            content = sink.getvalue().to_pybytes()
            yield pa.record_batch(
                {"bucket": bucket_id, "is_rows": [is_rows], "content": [content]}
            )


def _unpack(packets: Iterable[dict]) -> Iterator[pa.RecordBatch]:
    for packet in packets:
        block = pq.ParquetFile(pa.BufferReader(packet["content"])).read(
            use_threads=False
        )
        yield from block.to_batches()


def _join_buckets(
    table_schema: pa.Schema,
    keys: list[str],
    nulls_alike: bool,
    block_bytes: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Join each bucket. Packets must be grouped by bucket, with lookup table packets first."""
    packets = (packet for batch in batches for packet in batch.to_pylist())
    for _, bucket_packets in groupby(packets, itemgetter("bucket")):
        table = table_schema.empty_table()
        for is_rows, side_packets in groupby(bucket_packets, itemgetter("is_rows")):
            if is_rows:
                for rows in _iter_blocks(_unpack(side_packets), block_bytes):
                    yield from _arrow_join(rows, table, keys, nulls_alike)
            else:
                table = pa.Table.from_batches(_unpack(side_packets)).combine_chunks()


def _arrow_join(
    rows: pa.Table, table: pa.Table, keys: list[str], nulls_alike: bool
) -> Iterator[pa.RecordBatch]:
    """Left-join two Arrow tables using dictionary-encoded keys and row indices.

    These are needed because Arrow's join supports neither null-safe equality nor struct columns.
    The output is ordered by key, so that the columns from ``table`` compress well when stored.
    """
    rows = rows.combine_chunks().sort_by([(key, "ascending") for key in keys])
    dictionaries = {key: pc.unique(table[key]) for key in keys}
    join_inputs = []
    for side, index_col in ((rows, "_row"), (table, "_partner")):
        encoded_keys = {
            k: pc.index_in(side[k], dictionaries[k], skip_nulls=not nulls_alike)
            for k in keys
        }
        source = acero.TableSourceNodeOptions(
            pa.table({**encoded_keys, index_col: np.arange(len(side))})
        )
        join_inputs.append(acero.Declaration("table_source", source))
    join_options = acero.HashJoinNodeOptions(
        "left outer", keys, keys, ["_row"], ["_partner"]
    )
    for indices in acero.Declaration("hashjoin", join_options, join_inputs).to_reader(
        use_threads=False
    ):
        left = rows.take(indices["_row"])
        right = table.drop_columns(keys).take(indices["_partner"])
        column_names = left.column_names + right.column_names
        yield from pa.table(left.columns + right.columns, column_names).to_batches()
