"""Pack document pieces into training sequences with bulk-synchronous best-fit bin packing.

Pieces are placed longest first, one length range per superstep:

1. The pieces in the range and all gaps (free space in open sequences) are ranked by size with a
   range-partitioned sort.
2. Pieces of similar size compete for the same gaps, so both are assigned to lanes (partitions) in
   rank order. Every lane gets the same size distribution, and no gap is in two lanes.
3. Each lane processes its pieces in rank order. A piece takes the smallest gap that fits it, or
   opens a new sequence if there is none.
4. The updated gaps are materialized for the next superstep.

With one lane this is exactly best-fit decreasing (Ding et al., 2024).
"""

from __future__ import annotations

from bisect import bisect_left, insort
from functools import reduce
from math import ceil

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    desc,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
)

from feeledger.llm.steps import stored_result
from feeledger.operators.ordering import number_rows
from feeledger.sources.scratch import materialize

# A gap has a null ``row``; a piece has a null ``sequence_id`` and ``offset`` until it is placed.
_STATE_SCHEMA = "row long, size long, sequence_id long, offset long"
_STATE_ARROW_SCHEMA = pa.schema(
    [(name, pa.int64()) for name in ("row", "size", "sequence_id", "offset")]
)


def pack_best_fit(
    pieces: DataFrame, capacity: int, supersteps: int = 3, lane_rows: int = 16_384
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` within that sequence.

    ``pieces`` must have ``doc_id``, ``piece`` and a ``length`` from 1 to ``capacity``, as returned
    by :func:`~feeledger.llm.tokens.tokenize_into_pieces`. Other columns are preserved, but any
    existing ``sequence_id`` or ``offset`` is overwritten. Sequences are filled contiguously from
    offset 0, and their ids are not consecutive. Ties in length are broken by ``doc_id`` and
    ``piece``; duplicate rows are placed separately. Empty input returns no rows.

    Args:
        supersteps: the number of length ranges. Each lower bound is half the previous one,
            and the last range covers all remaining lengths.
        lane_rows: the target number of pieces and gaps per lane.
    """
    if supersteps < 1 or lane_rows < 1:
        raise ValueError("Need at least one superstep and one row in a lane")
    pieces_with_ids = _add_row_ids(pieces.drop("sequence_id", "offset"))
    pending = pieces_with_ids.select(
        "row",
        col("content.length").cast("long").alias("size"),
        "content.doc_id",
        "content.piece",
    )
    if not pending.filter(
        f"size IS NULL OR size NOT BETWEEN 1 AND {capacity}"
    ).isEmpty():
        raise ValueError(f"Every piece must have a length from 1 to {capacity}")
    placements = _compute_placements(pending, capacity, supersteps, lane_rows)
    return pieces_with_ids.join(placements, "row").select(
        "content.*", "sequence_id", "offset"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate piece ``ids`` per ``sequence_id`` in offset order, and list their ``lengths``."""
    sorted_pieces = sort_array(collect_list(struct("offset", "length", "ids")))
    token_ids = aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids))
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces.alias("parts"))
        .select(
            "sequence_id", token_ids.alias("ids"), col("parts.length").alias("lengths")
        )
    )


@stored_result
def _add_row_ids(pieces: DataFrame) -> DataFrame:
    wrapped = pieces.select(struct("*").alias("content"))
    return wrapped.withColumn("row", monotonically_increasing_id())


@stored_result
def _compute_placements(
    pending: DataFrame, capacity: int, supersteps: int, lane_rows: int
) -> DataFrame:
    bounds = [capacity >> step for step in range(supersteps)] + [0]
    gaps = pending.sparkSession.createDataFrame(_STATE_ARROW_SCHEMA.empty_table())
    placements = []
    id_offset = 0
    for upper, lower in zip(bounds, bounds[1:]):
        pieces_in_range = pending.filter(col("size").between(lower + 1, upper))
        entries = pieces_in_range.unionByName(gaps, allowMissingColumns=True)
        n_entries = entries.count()
        state = _run_superstep(
            entries, capacity, max(1, ceil(n_entries / lane_rows)), id_offset
        )
        gaps = state.filter("row IS NULL")
        id_offset = id_offset + n_entries
        placements.append(state.filter("row IS NOT NULL"))
    return reduce(DataFrame.unionByName, placements)


def _run_superstep(
    entries: DataFrame, capacity: int, n_lanes: int, id_offset: int
) -> DataFrame:
    sort_keys = [desc("size"), "doc_id", "piece", "sequence_id"]
    ranked = number_rows(
        entries.withColumn("is_gap", isnull("row")), ["is_gap"], sort_keys, "rank"
    )

    # Assign lanes in snake order so the first lane does not always get the largest entry.
    cycle_position = (col("rank") - 1) % (2 * n_lanes)
    lane = least(cycle_position, 2 * n_lanes - 1 - cycle_position).alias("lane")
    lanes = ranked.select(lane, "rank", "row", "size", "sequence_id").groupBy("lane")
    return materialize(
        lanes.applyInArrow(
            lambda table: _pack_partition(table, capacity, id_offset), _STATE_SCHEMA
        )
    )


def _pack_partition(lane: pa.Table, capacity: int, id_offset: int) -> pa.Table:
    """Pack one lane by best fit. A new sequence's id is derived from its first piece's rank."""
    columns = (
        lane.sort_by("rank").select(["rank", "row", "size", "sequence_id"]).to_pydict()
    )
    entries = list(zip(*columns.values()))
    gaps = sorted(
        (size, sequence_id)
        for _, row_id, size, sequence_id in entries
        if row_id is None
    )
    state = []
    for rank, row_id, size, _ in entries:
        if row_id is not None:
            gap_index = bisect_left(gaps, (size,))
            new_sequence = (capacity, id_offset + rank)
            remaining, sequence_id = (
                gaps.pop(gap_index) if gap_index < len(gaps) else new_sequence
            )
            state.append((row_id, size, sequence_id, capacity - remaining))
            if remaining > size:
                insort(gaps, (remaining - size, sequence_id))
    state += [
        (None, remaining, sequence_id, capacity - remaining)
        for remaining, sequence_id in gaps
    ]
    return pa.table(
        [list(column) for column in zip(*state)], schema=_STATE_ARROW_SCHEMA
    )
