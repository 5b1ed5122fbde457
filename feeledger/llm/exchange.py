"""Shuffle small fixed-width records in binary packets, far cheaper than one row per record."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from feeledger.llm.arrays import lengths_to_offsets, mark_run_starts
from feeledger.sources.scratch import materialize

PACKET_SCHEMA = "part long, records binary"

# Number of records a task sorts at once, on either side of the shuffle.
_MAX_BUFFERED_RECORDS = 1 << 19

_TILE_RECORDS = 1 << 13


def to_planes(records: np.ndarray) -> np.ndarray:
    """Transpose records into byte planes, where row ``i`` holds byte ``i`` of every record."""
    planes = np.empty((records.itemsize, len(records)), np.uint8)
    _copy_in_tiles(records.view(np.uint8).reshape(planes.T.shape), planes.T)
    return planes


def from_planes(planes: np.ndarray, dtype: np.dtype | str) -> np.ndarray:
    """Rebuild records from byte planes. This is the inverse of :func:`to_planes`."""
    records = np.empty(planes.T.shape, np.uint8)
    _copy_in_tiles(planes.T, records)
    return records.reshape(-1).view(dtype)


def take_records(planes: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Select records by index. Indices are clipped, which is faster than bounds checking."""
    return planes.take(indices, axis=-1, mode="clip")


def is_varying(planes: np.ndarray) -> np.ndarray:
    """Return a mask of the planes that are not constant."""
    return planes.min(axis=1, initial=255) < planes.max(axis=1, initial=0)


def argsort_partitions(partition_ids: np.ndarray) -> np.ndarray:
    """Return a stable argsort of partition ids, downcasting them so NumPy can use radix sort."""
    return np.argsort(
        partition_ids.astype(np.min_scalar_type(partition_ids.max(initial=0))),
        kind="stable",
    )


def build_packets(planes: np.ndarray, partition_ids: np.ndarray) -> pa.RecordBatch:
    """Serialize records into one ``PACKET_SCHEMA`` row per non-empty partition.

    Records are stored as byte planes, so near-constant bytes form runs that compress well. A
    packet holds a bitmap of the planes stored in full, one byte per remaining constant plane, and
    the full planes. The first plane is always stored in full so the record count can be recovered.
    """
    is_full = is_varying(planes)
    is_full[0] = True
    header = np.packbits(is_full).tobytes() + planes[~is_full, :1].tobytes()
    planes = planes[is_full]
    if (partition_ids[1:] < partition_ids[:-1]).any():
        order = argsort_partitions(partition_ids)
        planes, partition_ids = take_records(planes, order), partition_ids[order]
    starts = np.flatnonzero(mark_run_starts(partition_ids))
    # ``copy`` reads a slice row by row, whereas ``tobytes`` alone would read it byte by byte.
    payloads = [
        header + partition.copy().tobytes()
        for partition in np.hsplit(planes, starts)[1:]
    ]
    return pa.record_batch(
        {
            "part": partition_ids[starts].astype(np.int64),
            "records": pa.array(payloads, pa.binary()),
        }
    )


def unpack_packets(packets: Iterable[pa.BinaryScalar], record_size: int) -> np.ndarray:
    """Deserialize packets of ``record_size``-byte records into one matrix of byte planes."""
    decoded, bitmap_size = [], ceil(record_size / 8)
    for packet in packets:
        payload = np.frombuffer(packet.as_buffer(), np.uint8)
        is_full = np.unpackbits(payload[:bitmap_size], count=record_size).view(bool)
        n_full = np.count_nonzero(is_full)
        header_size = bitmap_size + record_size - n_full
        constants, full_planes = payload[bitmap_size:header_size, None], payload[
            header_size:
        ].reshape(n_full, -1)
        decoded.append((is_full, constants, full_planes))
    offsets = lengths_to_offsets(
        [full_planes.shape[1] for _, _, full_planes in decoded]
    )
    planes = np.empty((record_size, offsets[-1]), np.uint8)
    for (is_full, constants, full_planes), start, end in zip(
        decoded, offsets, offsets[1:]
    ):
        planes[is_full, start:end], planes[~is_full, start:end] = full_planes, constants
    return planes


def estimate_num_partitions(df: DataFrame, expected_records: int) -> int:
    """Choose a partition count so that each partition fits in a task and no core is idle."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return max(parallelism, ceil(expected_records / _MAX_BUFFERED_RECORDS))


def find_key_collisions(
    df: DataFrame,
    extract_records: Callable[[Iterator[pa.RecordBatch]], Iterator[np.ndarray]],
    dtype: np.dtype,
    expected_records: int,
    owner: str | None = None,
    forward: Callable[[np.ndarray], pa.RecordBatch] | None = None,
) -> DataFrame:
    """Return the records extracted from ``df`` that share their hash ``key`` with another record.

    If ``owner`` names a field, only records with different owners collide, and duplicates within
    one owner may or may not be dropped. All fields are returned as long columns, unless ``forward``
    converts each partition's colliding records into ``PACKET_SCHEMA`` rows for another shuffle.

    Collisions within a task are resolved map-side. One flagged record goes to the key's partition
    and the rest are spread across partitions, so a hot key cannot cause skew.
    """
    n_partitions = estimate_num_partitions(df, expected_records)
    shuffle_dtype = np.dtype([*dtype.descr, ("collides", "?")])

    def map_partition(batches):
        for records in coalesce_chunks(extract_records(batches)):
            is_first, collides = _mark_collisions(records, owner)
            partition_ids = (
                np.where(is_first, records["key"], np.arange(len(records)))
                % n_partitions
            )
            indices = np.flatnonzero(is_first | collides)
            indices = indices[argsort_partitions(partition_ids[indices])]
            planes = np.vstack([to_planes(records.take(indices)), collides[indices]])
            yield build_packets(planes, partition_ids[indices])

    def reduce_partition(partition: pa.Table) -> pa.Table:
        records = from_planes(
            unpack_packets(partition["records"], shuffle_dtype.itemsize), shuffle_dtype
        )
        _, collides = _mark_collisions(records, owner, known=records["collides"])
        collisions = records.compress(collides)
        if forward:
            return pa.table(forward(collisions))
        return pa.table(
            {name: collisions[name].astype(np.int64) for name in dtype.names}
        )

    schema = (
        PACKET_SCHEMA if forward else ", ".join(f"{name} long" for name in dtype.names)
    )
    packets = _ensure_deterministic_order(df).mapInArrow(map_partition, PACKET_SCHEMA)
    return packets.groupBy("part").applyInArrow(reduce_partition, schema)


def coalesce_chunks(chunks: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    """Concatenate small chunks, flushing whenever the buffer reaches ``_MAX_BUFFERED_RECORDS``."""
    buffer, n_buffered = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        n_buffered += len(chunk)
        if n_buffered >= _MAX_BUFFERED_RECORDS:
            yield np.concatenate(buffer)
            buffer, n_buffered = [], 0
    if n_buffered:
        yield np.concatenate(buffer)


def _copy_in_tiles(source: np.ndarray, target: np.ndarray) -> None:
    """Copy a tall byte matrix column by column, in row tiles small enough to stay in CPU cache."""
    for start in range(0, len(source), _TILE_RECORDS):
        tile = slice(start, start + _TILE_RECORDS)
        for column in range(source.shape[1]):
            target[tile, column] = source[tile, column]


def _ensure_deterministic_order(df: DataFrame) -> DataFrame:
    """Materialize ``df`` unless it is a plain scan, so task retries partition it identically."""
    plan = df._jdf.queryExecution().analyzed()
    while plan.nodeName() in ("Project", "Filter", "SubqueryAlias"):
        plan = plan.child()
    return df if plan.nodeName() == "LogicalRelation" else materialize(df)


def _mark_collisions(
    records: np.ndarray, owner: str | None, known: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks: one representative record per key, and all records whose key collides."""
    order = np.argsort(records["key"])
    is_key_start = mark_run_starts(records["key"][order])
    is_collision = (
        ~is_key_start & mark_run_starts(records[owner][order])
        if owner
        else ~is_key_start
    )
    if known is not None:
        is_collision |= known[order]
    key_collides = np.logical_or.reduceat(is_collision, np.flatnonzero(is_key_start))
    is_first, collides = np.empty((2, len(records)), bool)
    is_first[order], collides[order] = (
        is_key_start,
        key_collides[np.cumsum(is_key_start) - 1],
    )
    return is_first, collides
