"""Conform DataFrames to a schema, convert columns and build nested types."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    isnull,
    lit,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import BooleanType, NumericType, StructType


def conform_to_schema(
    df: DataFrame,
    target_schema: StructType,
    column_mapping: Mapping[str, str] | None = None,
) -> DataFrame:
    """Select and cast columns to match ``target_schema``, with lower-case column names.

    Each target field uses the source column of the same name, ignoring case, unless
    ``column_mapping`` maps it to another. Other source columns are dropped. Null and missing values
    default to 0 for numeric fields and false for boolean fields.
    """
    source_names = {
        field.lower(): source.lower()
        for field, source in (column_mapping or {}).items()
    }
    source_cols = {name.lower(): df[index] for index, name in enumerate(df.columns)}
    columns = []
    for field in target_schema:
        name = field.name.lower()
        value = source_cols.get(source_names.get(name, name), lit(None)).cast(
            field.dataType
        )
        if isinstance(field.dataType, NumericType | BooleanType):
            value = coalesce(value, lit(0).cast(field.dataType))
        columns.append(value.alias(name))
    return df.select(*columns)


@dataclass(frozen=True)
class Converter:
    """Computes column ``target`` from column ``source``; the two may be the same."""

    source: str
    target: str
    convert: Callable[[Column], Column]


@dataclass(frozen=True)
class RowMapping:
    """Converts a table between its storage and application representations.

    Attributes:
        on_read: converters applied to stored rows.
        after_read: a hook that takes the converted DataFrame and returns columns to add or replace.
        on_write: converters applied before rows are stored.
    """

    on_read: Sequence[Converter] = ()
    after_read: Callable[[DataFrame], Mapping[str, Column]] | None = None
    on_write: Sequence[Converter] = ()

    def read(self, stored_df: DataFrame) -> DataFrame:
        """Apply the ``on_read`` converters, then the ``after_read`` hook if there is one."""
        df = _apply_converters(stored_df, self.on_read)
        return df.withColumns(dict(self.after_read(df))) if self.after_read else df

    def write(self, df: DataFrame) -> DataFrame:
        """Apply the ``on_write`` converters to prepare rows for storage."""
        return _apply_converters(df, self.on_write)


def nullable_struct(is_present: Column, **fields: str) -> Column:
    """Build a struct of aliased columns that is null unless ``is_present`` is true.

    Useful for nesting the optional side of an outer join.
    """
    columns = [col(source).alias(name) for name, source in fields.items()]
    return when(is_present, struct(*columns))


def collect_sorted_list(child: Column, *order_by: str) -> Column:
    """Collect each group's ``child`` values into an array sorted by ``order_by``, nulls last.

    The whole array is held in one row, so aggregate the children to their own grain first.
    """
    sort_key = struct(
        *(expr for name in order_by for expr in (isnull(name), col(name)))
    )
    entries = collect_list(struct(sort_key.alias("sort_key"), child.alias("child")))
    return sort_array(entries)["child"]


def _apply_converters(df: DataFrame, converters: Sequence[Converter]) -> DataFrame:
    return df.withColumns({c.target: c.convert(col(c.source)) for c in converters})
