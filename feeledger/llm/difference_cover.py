"""Sort suffixes with the distributed difference-cover algorithm (DC3) to find repeated prefixes.

Follows Karkkainen, Sanders and Burkhardt (2006), with each sort implemented as a sample sort over
Spark's shuffle, as in Kulla and Sanders (2007):

1. Sample the positions not divisible by 3. Sort the triples starting there and assign each a
   lexicographic name (an order-preserving rank). Byte triples need no sort, since they serve as
   their own names.
2. The names form a reduced text of two thirds the length. Rank its suffixes recursively.
3. Merge all suffixes. For any two positions, a shift of 0, 1 or 2 reaches two sample positions, so
   two symbols and a name determine their order.

Suffixes are ordered by their first ``depth`` symbols only, so the recursion ends after a few levels
regardless of text length, and suffixes with equal prefixes get equal ranks.

A task partitions its suffixes into at most ``fan_out`` ranges. Ranges that are still too large for
one task are recursively subdivided, each with its own splitters (multi-level sample sort, after
Axtmann et al., 2015). Ranges, samples and splitter lists therefore stay bounded in size, and the
number of packets grows only linearly with the text.

The text is stored in blocks: rows with a ``block`` id, its ``symbols``, and a ``wanted`` mask with
one byte per position, set to 1 for suffixes to sort. The prefix of each selected suffix must lie
within its block. Symbols, names and keys are stored as byte planes, most significant first.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace
from itertools import compress
from math import ceil, prod

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, pmod, sequence

from feeledger.llm.arrays import (
    split_bits,
    lengths_to_offsets,
    mark_run_starts,
    append_columns,
)
from feeledger.llm.exchange import (
    PACKET_SCHEMA,
    argsort_partitions,
    from_planes,
    is_varying,
    build_packets,
    take_records,
    to_planes,
    unpack_packets,
)
from feeledger.llm.steps import get_shuffle_partitions, stored_result
from feeledger.sources.scratch import materialize

_BLOCK_SCHEMA = "block long, symbols binary, wanted binary"
TEXT_BLOCK_SCHEMA = f"{_BLOCK_SCHEMA}, offsets array<long>, turns array<long>"

# A global position packs the block id into the high bits and the offset into this many low bits.
OFFSET_BITS = 24

# Up to this depth a prefix is barely wider than a merge key, so it is sorted directly.
_DIRECT_DEPTH = 10

# Skew in a range propagates to its subranges, so ranges that will be subdivided get more samples.
_SAMPLES_PER_RANGE = 16
_SAMPLES_PER_WIDE_RANGE = 128

# Radix digits per chunk, sized to stay in the CPU cache while their bytes are written.
_CACHED_DIGITS = 1 << 14

# At this fan-out, a task still writes a few hundred suffixes to each packet.
FAN_OUT = 1 << 10

# Record layouts for a suffix's source location and for the sort result returned to its block.
_ORIGIN_DTYPE = np.dtype([("position", "<i8"), ("turn", "<i8")])
_RESULT_DTYPE = np.dtype([("offset", "<u4"), ("value", "<i8")])


@dataclass(frozen=True)
class _PrefixOrdering:
    """Orders the selected suffixes by their first ``depth`` symbols of ``width`` bytes each."""

    width: int
    depth: int

    @property
    def key_width(self) -> int:
        return self.width * self.depth

    def places(self, block: dict) -> np.ndarray:
        return np.flatnonzero(np.frombuffer(block["wanted"], bool))

    def keys(self, block: dict, offsets: np.ndarray) -> np.ndarray:
        return self.symbols_at(block, offsets, range(self.depth))

    def ranks(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's rank, defined as the number of strictly smaller keys."""
        return _restore_original_order(*_radix_sort(keys))

    def symbols_at(
        self, block: dict, offsets: np.ndarray, shifts: Iterable[int]
    ) -> np.ndarray:
        symbols = _bytes_to_planes(block["symbols"], self.width)
        return np.vstack([take_records(symbols, offsets + shift) for shift in shifts])


@dataclass(frozen=True)
class _TripleOrdering(_PrefixOrdering):
    """Orders the triples at all sample positions."""

    depth: int = 3

    def places(self, block: dict) -> np.ndarray:
        return _get_sample_positions(len(block["wanted"]))


@dataclass(frozen=True)
class _MergeOrdering(_PrefixOrdering):
    """Equivalent to ``_PrefixOrdering``, with short keys built from the block's sample ``names``.

    A key holds the position modulo 3, two symbols, the names of the two sample suffixes among the
    next three positions, and the trailing prefix symbols that those names do not cover.
    """

    name_width: int

    @property
    def tail(self) -> range:
        return range(3 * _get_sample_depth(self.depth), self.depth)

    @property
    def key_width(self) -> int:
        return 1 + 2 * self.name_width + (2 + len(self.tail)) * self.width

    def keys(self, block: dict, offsets: np.ndarray) -> np.ndarray:
        names = _bytes_to_planes(block["names"], self.name_width)
        mod1_indices = offsets // 3
        mod2_indices = mod1_indices + (len(block["wanted"]) + 1) // 3
        residues = (offsets - 3 * mod1_indices).astype(np.uint8)
        return np.vstack(
            [
                residues,
                self.symbols_at(block, offsets, range(2)),
                take_records(
                    names, np.where(residues == 2, mod2_indices, mod1_indices)
                ),
                take_records(
                    names, np.where(residues == 2, mod1_indices + 1, mod2_indices)
                ),
                self.symbols_at(block, offsets, self.tail),
            ]
        )

    def ranks(self, keys: np.ndarray) -> np.ndarray:
        field_offsets = np.cumsum([1, 2 * self.width, self.name_width, self.name_width])
        (residues,), head, name1, name2, tail = np.vsplit(keys, field_offsets)
        mod0, mod1, mod2 = (np.flatnonzero(residues == residue) for residue in range(3))

        # Each shift compares two residue classes. A key is ranked against its own class twice and
        # against each other class once.
        doubled_ranks = np.zeros(len(residues), np.int64)
        class_pairs = (
            (mod1, name1, mod2, name1),
            (mod0, name1, mod1, name2),
            (mod0, name2, mod2, name2),
        )
        for shift, (left, left_names, right, right_names) in enumerate(class_pairs):
            indices = np.concatenate([left, right])
            shift_bytes = shift * self.width
            names = np.hstack(
                [take_records(left_names, left), take_records(right_names, right)]
            )
            fields = [
                take_records(head[:shift_bytes], indices),
                names,
                take_records(tail[shift_bytes:], indices),
            ]
            order, n_smaller = _radix_sort(np.vstack(fields))
            is_left = order < len(left)
            n_smaller_left = lengths_to_offsets(is_left)[n_smaller]
            n_smaller += n_smaller_left + is_left * (n_smaller - 2 * n_smaller_left)
            doubled_ranks[indices] += _restore_original_order(order, n_smaller)
        return doubled_ranks // 2


@dataclass(frozen=True)
class _PartitionLevel:
    """Splits a range into at most ``fan`` partitions, each covering ``span`` final ranges."""

    fan: int
    span: int
    range_rows: int

    @property
    def samples_per_part(self) -> int:
        return _SAMPLES_PER_RANGE if self.span == 1 else _SAMPLES_PER_WIDE_RANGE

    def drawn(self, offsets: np.ndarray, seed: int) -> np.ndarray:
        """Randomly sample the offsets whose keys are used to choose splitters."""
        fraction = min(1, self.samples_per_part / (self.span * self.range_rows))
        rng = np.random.default_rng(seed)
        return rng.choice(offsets, rng.binomial(len(offsets), fraction))

    def splitters(self, sample: pa.Table, ordering: _PrefixOrdering) -> np.ndarray:
        """Select evenly spaced splitter keys from a range's sample packets."""
        keys = unpack_packets(sample["records"], ordering.key_width)
        step = max(self.samples_per_part, ceil(keys.shape[1] / self.fan))
        return keys[:, np.argsort(ordering.ranks(keys))[step::step]]


@dataclass(frozen=True)
class _SortSizing:
    """Sizes a sort from the text length in symbols, suffixes per task and maximum fan-out."""

    length: int
    range_rows: int
    fan_out: int

    @property
    def fans(self) -> list[int]:
        """The fan-out of each level, balanced across as few levels as possible."""
        n_ranges = self.length // self.range_rows + 1
        n_levels = 1
        fan_outs = []
        while self.fan_out**n_levels < n_ranges:
            n_levels += 1
        for remaining_levels in range(n_levels, 0, -1):
            fan_outs.append(min(ceil(n_ranges ** (1 / remaining_levels)), self.fan_out))
            n_ranges = ceil(n_ranges / fan_outs[-1])
        return fan_outs

    @property
    def most_ranges(self) -> int:
        return prod(self.fans)

    @property
    def levels(self) -> list[_PartitionLevel]:
        fan_outs = self.fans
        return [
            _PartitionLevel(n, prod(fan_outs[i + 1 :]), self.range_rows)
            for i, n in enumerate(fan_outs)
        ]

    @property
    def name_width(self) -> int:
        """Bytes per name: the suffix's range id followed by its four-byte rank in that range."""
        return (self.most_ranges.bit_length() + 7) // 8 + 4


@stored_result
def repeated_prefixes(
    blocks: DataFrame, length: int, depth: int, range_rows: int, fan_out: int = FAN_OUT
) -> DataFrame:
    """Return, per ``block``, the offsets of selected suffixes whose prefix also occurs earlier.

    ``blocks`` is a materialized table holding ``length`` bytes of text. Text segments may be stored
    in any order: ``offsets`` lists where a block's segments start, and ``turns`` gives their
    ascending sequence numbers in the text. The ``repeated`` output column holds ascending
    little-endian 32-bit offsets.
    """
    if fan_out < 2:
        raise ValueError("A range must be cut into at least two parts at a time")
    sizing = _SortSizing(length, range_rows, fan_out)

    def find_duplicates(_, ranks: np.ndarray, origins: np.ndarray):
        text_order = np.argsort(origins["turn"])
        ranks, indices = split_bits(
            np.sort(ranks[text_order] << 32 | np.arange(len(ranks))), 32
        )
        suffix_array = origins["position"][text_order[indices]]
        repeated = suffix_array[~mark_run_starts(ranks)]
        return repeated, np.zeros_like(repeated)

    def collect_offsets(results: pa.Table) -> pa.Table:
        offsets = np.sort(_unpack_results(results)["offset"])
        return pa.table(
            {"block": results["block"][:1], "repeated": [offsets.tobytes()]}
        )

    results = _sample_sort(
        *_prepare_blocks(blocks, sizing, 1, depth), sizing, find_duplicates
    )
    return results.groupBy("block").applyInArrow(
        collect_offsets, "block long, repeated binary"
    )


def _get_sample_depth(depth: int) -> int:
    """Return the number of triples that fit in the prefix after a shift of up to two symbols."""
    return (depth - 2) // 3


def _get_sample_positions(length: int) -> np.ndarray:
    """Return the sample positions in the order their names appear in the reduced text."""
    return np.concatenate([np.arange(1, length, 3), np.arange(2, length, 3)])


def _prepare_blocks(
    blocks: DataFrame, sizing: _SortSizing, width: int, depth: int
) -> tuple[DataFrame, _PrefixOrdering]:
    """Return the blocks, with sample ranks added if needed to keep keys short, and their ordering."""
    if depth <= _DIRECT_DEPTH:
        return blocks, _PrefixOrdering(width, depth)
    reduced_sizing = replace(sizing, length=sizing.length * 2 // 3)
    ranked_blocks = _add_sample_ranks(blocks, sizing, reduced_sizing, width, depth)
    return ranked_blocks, _MergeOrdering(width, depth, reduced_sizing.name_width)


@stored_result
def _add_sample_ranks(
    blocks: DataFrame,
    sizing: _SortSizing,
    reduced_sizing: _SortSizing,
    width: int,
    depth: int,
) -> DataFrame:
    """Add ``names`` by ranking the triples, then the suffixes of the resulting reduced text."""

    def build_names_row(block: dict, names: np.ndarray) -> pa.Table:
        return pa.table({"block": [block["block"]], "names": [names.tobytes()]})

    if width == 1:
        triples = blocks.mapInArrow(_reduce_byte_blocks, _BLOCK_SCHEMA)
        triple_width = 3
    else:
        triples = _map_with_suffix_ranks(
            blocks, _TripleOrdering(width), sizing, _build_reduced_block, _BLOCK_SCHEMA
        )
        triple_width = sizing.name_width
    reduced, ordering = _prepare_blocks(
        materialize(triples), reduced_sizing, triple_width, _get_sample_depth(depth)
    )
    ranks = materialize(
        _map_with_suffix_ranks(
            reduced,
            ordering,
            reduced_sizing,
            build_names_row,
            "block long, names binary",
        )
    )
    return blocks.join(ranks, "block")


def _build_reduced_block(block: dict, triple_names: np.ndarray) -> pa.Table:
    """Build a block of the reduced text, selecting the suffixes required by the merge step."""
    selected = np.frombuffer(block["wanted"], bool)
    sample = _get_sample_positions(len(selected))
    required = selected.copy()
    for shift in (1, 2):
        required[shift:] |= selected[:-shift]
    row = (
        block["block"],
        take_records(triple_names, sample).tobytes(),
        required[sample].tobytes(),
    )
    return pa.table([[value] for value in row], ["block", "symbols", "wanted"])


def _reduce_byte_blocks(batches) -> Iterator[pa.RecordBatch]:
    for block in _iter_rows(batches):
        triples = _TripleOrdering(width=1).keys(block, np.arange(len(block["wanted"])))
        yield from _build_reduced_block(block, triples).to_batches()


def _map_with_suffix_ranks(
    blocks: DataFrame,
    ordering: _PrefixOrdering,
    sizing: _SortSizing,
    map_fn: Callable,
    schema: str,
) -> DataFrame:
    """Apply ``map_fn`` to each block and the lexicographic names of its suffixes."""
    results = _sample_sort(
        blocks,
        ordering,
        sizing,
        lambda range_id, ranks, origins: (origins["position"], range_id << 32 | ranks),
    )

    def map_block(rows: pa.Table, packets: pa.Table) -> pa.Table:
        [block], is_dup = rows.to_pylist(), packets["is_twin"].to_numpy()
        ranked = _unpack_results(packets.filter(~is_dup))
        duplicates = _unpack_results(packets.filter(is_dup))
        names = np.zeros(len(block["wanted"]), np.int64)
        names[ranked["offset"]] = ranked["value"]
        names[duplicates["offset"]] = names[duplicates["value"]]
        return map_fn(block, to_planes(names.astype(">i8"))[-sizing.name_width :])

    grouped_blocks = blocks.select("block", "wanted").groupBy("block")
    return grouped_blocks.cogroup(results.groupBy("block")).applyInArrow(
        map_block, schema
    )


def _sample_sort(
    blocks: DataFrame,
    ordering: _PrefixOrdering,
    sizing: _SortSizing,
    result_fn: Callable,
) -> DataFrame:
    """Range-partition and sort the suffixes, returning result packets keyed by ``block``.

    ``result_fn`` maps a range's id, ranks and origins to positions and their values. To limit skew,
    tied suffixes are deduplicated within each block before the shuffle, so even the most frequent
    string adds only one suffix per block to its range. Duplicates are returned in ``is_twin``
    packets, with the offset of the first occurrence as their value.
    """
    (top_level, *lower_levels), n_ranges = sizing.levels, sizing.most_ranges
    splitters = blocks.sparkSession.sparkContext.broadcast(
        _choose_splitters(blocks, ordering, top_level)
    )

    def partition_suffixes(batches):
        for block in _iter_rows(batches):
            offsets = ordering.places(block)
            keys = ordering.keys(block, offsets)
            ranks, range_ids = _rank_and_partition_keys(keys, splitters.value, ordering)
            first_offsets = np.full(len(ranks) + top_level.fan, 1 << OFFSET_BITS)
            np.minimum.at(first_offsets, ranks, offsets)
            first_offsets = first_offsets[ranks]
            unique = np.flatnonzero(offsets == first_offsets)
            duplicates = np.flatnonzero(offsets != first_offsets)
            unique = unique[argsort_partitions(range_ids[unique])]
            origins = to_planes(_build_origins(block, offsets[unique]))
            yield build_packets(
                np.vstack([take_records(keys, unique), origins]), range_ids[unique]
            )
            yield _pack_results(
                n_ranges + block["block"],
                offsets[duplicates],
                first_offsets[duplicates],
            )

    def sort_range(packets: pa.Table) -> pa.Table:
        range_id = packets["part"][0].as_py()
        if range_id >= n_ranges:
            duplicates = {
                "block": [range_id - n_ranges],
                "records": packets["records"],
                "is_twin": [True],
            }
            return pa.table(duplicates)
        planes = unpack_packets(
            packets["records"], ordering.key_width + _ORIGIN_DTYPE.itemsize
        )
        keys, origins = np.vsplit(planes, [ordering.key_width])
        positions, values = result_fn(
            range_id, ordering.ranks(keys), from_planes(origins, _ORIGIN_DTYPE)
        )
        results = _pack_results(*split_bits(positions, OFFSET_BITS), values)
        results = append_columns(results, is_twin=np.zeros(len(results), bool))
        return pa.table(results.rename_columns({"part": "block"}))

    def sort_all_ranges(partitioned: DataFrame) -> DataFrame:
        schema = "block long, records binary, is_twin boolean"
        return partitioned.groupBy("part").applyInArrow(sort_range, schema)

    partitioned = blocks.mapInArrow(partition_suffixes, PACKET_SCHEMA)
    if not lower_levels:
        return sort_all_ranges(partitioned)
    partitioned, block = materialize(partitioned), col("part") - n_ranges
    duplicates = partitioned.filter(block >= 0).select(block, "records", lit(True))
    return sort_all_ranges(
        _subdivide_ranges(partitioned.filter(block < 0), ordering, *lower_levels)
    ).union(duplicates)


def _choose_splitters(
    blocks: DataFrame, ordering: _PrefixOrdering, level: _PartitionLevel
) -> np.ndarray:
    """Choose the splitter keys that partition all suffixes into top-level ranges."""

    def sample_keys(batches):
        for block in _iter_rows(batches):
            sampled = level.drawn(ordering.places(block), block["block"])
            yield build_packets(
                ordering.keys(block, sampled), np.zeros(len(sampled), np.int64)
            )

    return level.splitters(
        blocks.mapInArrow(sample_keys, PACKET_SCHEMA).toArrow(), ordering
    )


def _subdivide_ranges(
    partitioned: DataFrame,
    ordering: _PrefixOrdering,
    level: _PartitionLevel,
    *lower_levels: _PartitionLevel,
) -> DataFrame:
    """Recursively repartition each range's materialized packets into subranges.

    A range is too large for one task, so its packets are hashed into buckets (``lane``) of about
    ``range_rows`` suffixes. Each bucket receives a copy of only its own range's splitters.
    """
    record_width = ordering.key_width + _ORIGIN_DTYPE.itemsize

    def sample_keys(batches):
        for batch in batches:
            for range_id, packet in zip(batch["part"].to_numpy(), batch["records"]):
                keys = unpack_packets([packet], record_width)[: ordering.key_width]
                sampled = level.drawn(
                    np.arange(keys.shape[1]), zlib.crc32(packet.as_buffer())
                )
                if len(sampled):
                    yield build_packets(
                        take_records(keys, sampled), np.full(len(sampled), range_id)
                    )

    def choose_range_splitters(sample: pa.Table) -> pa.Table:
        splitter_bytes = level.splitters(sample, ordering).tobytes()
        return pa.table({"part": sample["part"][:1], "splitters": [splitter_bytes]})

    def partition_bucket(
        key: tuple, packets: pa.Table, splitter_rows: pa.Table
    ) -> pa.Table:
        planes = unpack_packets(packets["records"], record_width)
        splitters = _bytes_to_planes(
            b"".join(splitter_rows["splitters"].to_pylist()), ordering.key_width
        )
        _, subrange_ids = _rank_and_partition_keys(
            planes[: ordering.key_width], splitters, ordering
        )
        return pa.table(
            build_packets(planes, key[0].as_py() * level.fan + subrange_ids)
        )

    n_buckets = level.fan * level.span
    samples = partitioned.mapInArrow(sample_keys, PACKET_SCHEMA).groupBy("part")
    bucket_splitters = (
        materialize(
            samples.applyInArrow(choose_range_splitters, "part long, splitters binary")
        )
        .repartition(get_shuffle_partitions(partitioned), "part")
        .withColumn("lane", explode(sequence(lit(0), lit(n_buckets - 1))))
    )
    buckets = partitioned.withColumn(
        "lane", pmod(F.hash("records"), n_buckets)
    ).groupBy("part", "lane")
    subranges = buckets.cogroup(bucket_splitters.groupBy("part", "lane")).applyInArrow(
        partition_bucket, PACKET_SCHEMA
    )
    return (
        _subdivide_ranges(materialize(subranges), ordering, *lower_levels)
        if lower_levels
        else subranges
    )


def _rank_and_partition_keys(
    keys: np.ndarray, splitters: np.ndarray, ordering: _PrefixOrdering
) -> tuple[np.ndarray, np.ndarray]:
    """Return each key's rank among keys and splitters, and its range (count of splitters <= key)."""
    ranks, bounds = np.split(
        ordering.ranks(np.hstack([keys, splitters])), [keys.shape[1]]
    )
    return (
        ranks,
        np.cumsum(np.bincount(bounds, minlength=len(ranks) + len(bounds)))[ranks],
    )


def _build_origins(block: dict, offsets: np.ndarray) -> np.ndarray:
    """Build an origin record per suffix. Only blocks of the original text have ``turns``."""
    origins = np.zeros(len(offsets), _ORIGIN_DTYPE)
    origins["position"] = block["block"] << OFFSET_BITS | offsets
    if "turns" in block:
        segment_indices = np.searchsorted(block["offsets"], offsets, "right") - 1
        origins["turn"] = np.take(block["turns"], segment_indices)
    return origins


def _pack_results(block_ids: np.ndarray | int, offsets: np.ndarray, values: np.ndarray):
    results = np.empty(len(offsets), _RESULT_DTYPE)
    results["offset"], results["value"] = offsets, values
    return build_packets(to_planes(results), np.broadcast_to(block_ids, len(offsets)))


def _unpack_results(packets: pa.Table) -> np.ndarray:
    return from_planes(
        unpack_packets(packets["records"], _RESULT_DTYPE.itemsize), _RESULT_DTYPE
    )


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    def convert_scalar(value: pa.Scalar):
        return (
            value.values.to_numpy()
            if isinstance(value, pa.ListScalar)
            else value.as_py()
        )

    for batch in batches:
        for row in zip(*batch.columns):
            yield dict(zip(batch.schema.names, map(convert_scalar, row)))


def _bytes_to_planes(data: bytes, width: int) -> np.ndarray:
    return np.frombuffer(data, np.uint8).reshape(width, len(data) // width)


def _radix_sort(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the stable sort order and, in that order, each key's count of smaller keys.

    Each digit reserves its low bits for the record index, so a plain sort can replace the much
    slower argsort.
    """
    n_keys = keys.shape[1]
    varying = list(compress(keys, is_varying(keys)))
    step = (64 - n_keys.bit_length()) // 8
    index_mask = (1 << n_keys.bit_length()) - 1
    all_digits = [
        _to_radix_digits(varying[start : start + step])
        for start in range(0, len(varying), step)
    ]
    order = index = np.arange(n_keys)
    if not all_digits:
        return order, np.zeros(n_keys, np.int64)
    for digits in reversed(all_digits):
        packed = (
            digits if order is index else take_records(digits, order)
        ) | index.view(np.uint64)
        packed.sort()
        permutation = packed.view(np.int64) & index_mask
        order = permutation if order is index else take_records(order, permutation)

    is_run_start = mark_run_starts(packed | index_mask)
    for digits in all_digits[1:]:
        is_run_start |= mark_run_starts(take_records(digits, order))
    return order, np.maximum.accumulate(index * is_run_start)


def _to_radix_digits(planes: list[np.ndarray]) -> np.ndarray:
    """Pack byte planes into the most significant bytes of unsigned 64-bit integers."""
    digits = np.zeros((len(planes[0]), 8), np.uint8)
    for start in range(0, len(digits), _CACHED_DIGITS):
        chunk = slice(start, start + _CACHED_DIGITS)
        for byte, plane in enumerate(planes):
            digits[chunk, 7 - byte] = plane[chunk]
    return digits.reshape(-1).view("<u8")


def _restore_original_order(order: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Scatter values from sorted order back to the original positions of their keys."""
    result = np.empty_like(values)
    result[order] = values
    return result
