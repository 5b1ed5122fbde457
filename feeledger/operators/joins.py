"""Equi-joins that handle skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from math import ceil, sqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    greatest,
    lit,
    map_from_arrays,
    pmod,
    rand,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from feeledger.operators.packed import packed_join
from feeledger.operators.sieve import BloomFilter
from feeledger.operators.sizing import is_scan, reads_little
from feeledger.sources.scratch import materialize

# A key whose row count exceeds this session setting is spread over several partitions.
HOT_KEY_ROWS_SETTING = "spark.feeledger.hotKeyRows"
_DEFAULT_HOT_KEY_ROWS = 250_000

# Keys beyond this limit each hold under 0.1% of the rows; Spark's adaptive skew join splits those.
_MAX_SALTED_KEYS = 1_000

# Salts are hash-partitioned, so an even distribution needs several salts per partition.
_SALTS_PER_PARTITION = 4

# Expected number of sampled rows per block, which is enough to detect hot keys.
_SAMPLES_PER_BLOCK = 16

# Hot keys are counted in a sample, in which the smallest hot key has about this many rows.
_SAMPLES_PER_HOT_KEY = 1_000

_SALT, _MAY_MATCH = "_salt", "_may_match"
_BLOCKS = ("_left_block", "_right_block")


def lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    nulls_alike: bool = False,
    keys_from: DataFrame | None = None,
    weight: str | None = None,
    measure: bool = True,
    packed: bool = False,
) -> DataFrame:
    """Join ``table`` to ``rows`` on ``keys``, handling key skew in ``rows``.

    The join keys must have the same names and types on both sides. No broadcast is forced. Unless
    ``rows`` is too small for skew to matter, the table is materialized first, so that Spark sees
    its real size and broadcasts it if it is within the session's threshold. Larger tables use a
    shuffle join, with the hot keys of ``rows`` salted.

    Args:
        how: 'left', 'inner', 'left_semi' or 'left_anti'.
        nulls_alike: use null-safe equality for the join keys.
        keys_from: a cheaper DataFrame with the same keys as ``rows``, used to detect hot keys.
        weight: a column of ``keys_from`` with the number of rows that each record represents.
        measure: set to False to skip materializing a table that is about as large as its inputs.
        packed: shuffle a left join with :func:`packed_join`, for wide rows that are read in full.
    """
    join_fn = partial(_join, how=how, nulls_alike=nulls_alike)
    if reads_little(rows) or reads_little(
        table := _materialize_unless_scan(table) if measure else table
    ):
        return join_fn(rows, table, keys)
    if packed and how == "left":
        join_fn = partial(packed_join, nulls_alike=nulls_alike)
    if salt_counts := _hot_keys(keys_from or rows, keys, weight):
        return join_fn(
            *_salt_hot_keys(rows, table, keys, salt_counts), [*keys, _SALT]
        ).drop(_SALT)
    return join_fn(rows, table, keys)


def bloom_filtered_lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str,
    *,
    nulls_alike: bool = False,
) -> DataFrame:
    """Run a 'left_semi' or 'left_anti' :func:`lookup`, optimized for a low match rate.

    If there are too many keys to broadcast, a Bloom filter keeps nearly all non-matching rows out
    of the shuffle. ``rows`` is read more than once, so pass a DataFrame that is cheap to compute.
    """
    table = table.select(*keys).distinct()
    if reads_little(rows) or reads_little(table := materialize(table)):
        return _join(rows, table, keys, how, nulls_alike)
    cast_keys = table.select(
        [col(key).try_cast(dict(rows.dtypes)[key]).alias(key) for key in keys]
    )
    flagged = BloomFilter.of(cast_keys).flag(rows, keys, _MAY_MATCH)
    candidates, unmatched = (
        flagged.filter(col(_MAY_MATCH) == flag).drop(_MAY_MATCH)
        for flag in (True, False)
    )
    joined = lookup(candidates, table, keys, how, nulls_alike=nulls_alike)
    return joined.union(unmatched) if how == "left_anti" else joined


def pair_up(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Run a many-to-many inner join on ``keys``, whose output may be far larger than its input.

    Spark's adaptive skew join only considers input size. Here, a key whose output exceeds the
    hot-key threshold is split into blocks on both sides, and each pair of blocks becomes a separate
    join key. The partition count is fixed so that Spark cannot coalesce partitions with small
    inputs. Hot keys are detected by sampling, which affects the plan but never the result. Large
    inputs are read twice, so pass DataFrames that are cheap to compute.
    """
    grids = (
        {}
        if reads_little(left) and reads_little(right)
        else _plan_hot_key_grids(left, right, keys)
    )
    if not grids:
        return _join(left, right, keys, "inner", nulls_alike=False)
    block_counts = [
        _lookup_by_key_hash(keys, dict(zip(grids, counts)))
        for counts in zip(*grids.values())
    ]
    left, right = (
        df.withColumn(_BLOCKS[side], pmod(F.hash(*df.columns), block_counts[side]))
        .withColumn(
            _BLOCKS[other_side], explode(sequence(lit(0), block_counts[other_side] - 1))
        )
        .repartition(_get_shuffle_partitions(df), *keys, *_BLOCKS)
        for df, side, other_side in ((left, 0, 1), (right, 1, 0))
    )
    return _join(left, right, [*keys, *_BLOCKS], "inner", nulls_alike=False).drop(
        *_BLOCKS
    )


def prefilter_by_keys(table: DataFrame, keys: DataFrame) -> DataFrame:
    """Filter a large table to a small set of ``keys`` during the scan, to avoid shuffling it.

    The table is returned unchanged if it is small or the key set is large.
    """
    if reads_little(table) or not reads_little(keys):
        return table
    return materialize(_join(table, keys, keys.columns, "left_semi", nulls_alike=False))


def with_group_aggregates(
    rows: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Add each group's aggregates to all of its rows, using a null-safe join.

    Equivalent to an unbounded window aggregate, but never moves a whole group into one task.
    ``rows`` is read more than once, so pass a scan or a materialized DataFrame.
    """
    return lookup(rows, rows.groupBy(*keys).agg(*aggregates), keys, nulls_alike=True)


def with_exists(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], name: str, **options: bool
) -> DataFrame:
    """Add a flag for whether each row's key exists in ``table``, without duplicating rows.

    ``options`` are passed to :func:`lookup`.
    """
    existing_keys = table.select(*keys).distinct().withColumn(name, lit(True))
    return lookup(rows, existing_keys, keys, **options).withColumn(
        name, col(name).isNotNull()
    )


def _materialize_unless_scan(table: DataFrame) -> DataFrame:
    return table if is_scan(table) else materialize(table)


def _get_hot_key_threshold(rows: DataFrame) -> int:
    return int(
        rows.sparkSession.conf.get(HOT_KEY_ROWS_SETTING, str(_DEFAULT_HOT_KEY_ROWS))
    )


def _get_shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _lookup_by_key_hash(keys: Sequence[str], counts_by_hash: dict[int, int]) -> Column:
    """Look up the count for the hash of a row's keys, defaulting to 1."""
    key_hash = xxhash64(*keys)
    count_map = map_from_arrays(
        lit(list(counts_by_hash)), lit(list(counts_by_hash.values()))
    )
    return when(key_hash.isin(*counts_by_hash), count_map[key_hash]).otherwise(1)


def _plan_hot_key_grids(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> dict[int, list[int]]:
    """Map the hash of each key with too many output rows to its left and right block counts."""
    rows_per_block = sqrt(max(_get_hot_key_threshold(left), 1))
    samples_per_block = min(rows_per_block, _SAMPLES_PER_BLOCK)
    left_sizes, right_sizes = (
        df.select(*keys)
        .dropna()
        .sample(samples_per_block / rows_per_block, seed)
        .groupBy(xxhash64(*keys).alias("key"))
        .agg((count("*") / samples_per_block).alias(block_col))
        for seed, (df, block_col) in enumerate(zip((left, right), _BLOCKS))
    )
    num_cells = col(_BLOCKS[0]) * col(_BLOCKS[1])
    sizes = left_sizes.join(right_sizes, "key", "full").fillna(
        1 / samples_per_block, list(_BLOCKS)
    )
    hot_keys = (
        sizes.filter(num_cells > 1).orderBy(num_cells.desc()).take(_MAX_SALTED_KEYS)
    )
    max_cells = _SALTS_PER_PARTITION * _get_shuffle_partitions(left)
    return {
        key_hash: _choose_grid_shape(*blocks, max_cells)
        for key_hash, *blocks in hot_keys
    }


def _choose_grid_shape(
    left_blocks: float, right_blocks: float, max_cells: int
) -> list[int]:
    """Scale down block counts once the grid has enough cells for all tasks, to limit replication."""
    scale = min(1, sqrt(max_cells / (left_blocks * right_blocks)))
    return [
        min(ceil(blocks * scale), max_cells) for blocks in (left_blocks, right_blocks)
    ]


def _hot_keys(
    rows: DataFrame, keys: Sequence[str], weight: str | None
) -> dict[int, int]:
    """Map the hash of each key with too many rows for one task to its number of salts.

    Hot keys share the shuffle partitions in proportion to their size, which limits replication of
    the lookup table. They are detected by sampling, which affects the plan but never the result.
    """
    threshold = _get_hot_key_threshold(rows)
    sizes = _estimate_key_sizes(
        rows, keys, weight, max(threshold // _SAMPLES_PER_HOT_KEY, 1)
    )
    hot_key_sizes = dict(
        sizes.filter(f"size > {threshold}").orderBy(desc("size")).take(_MAX_SALTED_KEYS)
    )
    total_salts = _SALTS_PER_PARTITION * _get_shuffle_partitions(rows)
    total_rows = sum(hot_key_sizes.values())
    return {
        key_hash: ceil(total_salts * size / total_rows)
        for key_hash, size in hot_key_sizes.items()
    }


def _estimate_key_sizes(
    rows: DataFrame, keys: Sequence[str], weight: str | None, step: int
) -> DataFrame:
    """Estimate each key's ``size`` from a 1-in-``step`` sample, so few rare keys are shuffled."""
    row_weight = col(weight) if weight else lit(1)
    hashed = rows.select(xxhash64(*keys).alias("key"), row_weight.alias("size"))
    sampled = hashed.filter(rand(0) * step < col("size"))
    return sampled.groupBy("key").agg(F.sum(greatest("size", lit(step))).alias("size"))


def _salt_hot_keys(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], salt_counts: dict[int, int]
) -> tuple[DataFrame, DataFrame]:
    """Assign each row one of its key's salts, and replicate ``table`` rows across all of them.

    The salt is derived from the row's input partition and its first non-key bigint column, usually
    its ID. Unlike a random salt, this is stable across task retries, and unlike a hash of the whole
    row, it lets Spark prune the other columns.
    """
    num_salts = _lookup_by_key_hash(keys, salt_counts)
    bigint_cols = [
        name for name, dtype in rows.dtypes if dtype == "bigint" and name not in keys
    ]
    row_salt = (
        spark_partition_id() + pmod(F.hash(lit(0), *bigint_cols[:1]), num_salts)
    ) % num_salts
    all_salts = sequence(lit(0), num_salts - 1)
    return rows.withColumn(_SALT, row_salt), table.withColumn(_SALT, explode(all_salts))


def _join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str, nulls_alike: bool
) -> DataFrame:
    right_keys = {key: f"_partner_{key}" for key in keys}
    conditions = [
        (
            col(key).eqNullSafe(col(right_key))
            if nulls_alike
            else col(key) == col(right_key)
        )
        for key, right_key in right_keys.items()
    ]
    return rows.join(table.withColumnsRenamed(right_keys), conditions, how).drop(
        *right_keys.values()
    )
