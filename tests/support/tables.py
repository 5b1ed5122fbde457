"""Build small test tables and compare results as multisets of rows."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from feeledger.operators.joins import HOT_KEY_ROWS_SETTING
from feeledger.queries.statements import load_statement
from feeledger.schemas import INPUT_SCHEMAS

# Disable broadcast joins and force salting and many range partitions, even on small tables.
LARGE_TABLE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    HOT_KEY_ROWS_SETTING: "5",
}

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def make_arrow_table(schema: str, rows: Sequence[tuple | dict]) -> pa.Table:
    """Build an Arrow table from tuples in schema order or dicts (missing columns become null)."""
    fields = {
        name: _ARROW_TYPES[type_name]
        for name, type_name in map(str.split, schema.split(","))
    }
    row_dicts = [
        row if isinstance(row, dict) else dict(zip(fields, row)) for row in rows
    ]
    return pa.Table.from_pylist(row_dicts, pa.schema(fields))


def make_df(
    spark: SparkSession, schema: str, rows: Sequence[tuple | dict]
) -> DataFrame:
    """Build a DataFrame. ``schema`` is either a DDL string or the name of an input table."""
    return spark.createDataFrame(
        make_arrow_table(INPUT_SCHEMAS.get(schema, schema), rows)
    )


def write_inputs(folder: Path, tables: Mapping[str, Sequence[tuple | dict]]) -> str:
    """Write all input tables to ``folder`` as Parquet. Omitted tables are written empty."""
    for name, schema in INPUT_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def run_sql(folder: str, sql: str, **overrides: pa.Table) -> pa.Table:
    """Run SQL in DuckDB against the input tables in ``folder``, with optional table overrides."""
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for name, schema in INPUT_SCHEMAS.items():
            if name in overrides:
                conn.register(
                    name, make_arrow_table(schema, overrides[name].to_pylist())
                )
            else:
                conn.read_parquet(f"{folder}/{name}.parquet").create_view(name)
        return conn.sql(sql).to_arrow_table()


def run_reference_query(folder: str, name: str, **overrides: pa.Table) -> pa.Table:
    """Run the named SQL statement from the library in DuckDB."""
    return run_sql(folder, load_statement(name), **overrides)


def records(rows: DataFrame | pa.Table | list[dict]) -> list[dict]:
    """Convert a DataFrame or Arrow table to a list of dicts. Lists are returned unchanged."""
    rows = rows.toArrow() if isinstance(rows, DataFrame) else rows
    return rows if isinstance(rows, list) else rows.to_pylist()


def row_multiset(rows: DataFrame | pa.Table | list[dict], *columns: str) -> Counter:
    """Count the occurrences of each row, projected to ``columns`` if given."""

    def to_hashable(value):
        return json.dumps(value) if isinstance(value, list | dict) else value

    return Counter(
        tuple(to_hashable(row[name]) for name in columns or row)
        for row in records(rows)
    )


def assert_tables_equal(actual_df: DataFrame, expected: pa.Table) -> None:
    """Assert that column names, non-nested types and rows match, ignoring row order."""
    actual = actual_df.toArrow()
    assert actual.column_names == expected.column_names
    for field, expected_field in zip(actual.schema, expected.schema):
        assert pa.types.is_nested(field.type) or field.type == expected_field.type, (
            field,
            expected_field,
        )
    extra = row_multiset(actual) - row_multiset(expected)
    missing = row_multiset(expected) - row_multiset(actual)
    assert (
        not extra and not missing
    ), f"extra {list(extra)[:3]}, missing {list(missing)[:3]}"


def count_rows_per_write(folder: str) -> list[int]:
    """Return the row count of each committed write in a stored table's folder, oldest first."""
    markers = sorted(Path(folder.removeprefix("file:")).glob("*/_SUCCESS"))
    return [pq.read_table(marker.parent).num_rows for marker in markers]


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
