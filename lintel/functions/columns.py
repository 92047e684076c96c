"""Helpers for building columns and reshaping rows."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, lit, struct


def alias_columns(columns: Mapping[str, object]) -> list[Column]:
    """Alias each column or literal with its key."""
    return [lit(value).alias(name) for name, value in columns.items()]


def named_struct(**fields: object) -> Column:
    return struct(*alias_columns(fields))


def explode_structs(structs: Iterable[Column]) -> Column:
    """Return a generator expression that expands each input row into one row per struct."""
    return inline(array(*structs))


def compute_once(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add or replace expensive columns, such as parsed text, so that each is evaluated once per row.

    Catalyst's predicate pushdown inlines projected expressions into the filter, once per reference.
    It doesn't inline the output of a generator.
    """
    passthrough_columns = [name for name in df.columns if name not in columns]
    return df.select(*passthrough_columns, explode_structs([named_struct(**columns)]))
