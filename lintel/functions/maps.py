"""Expressions over the parameter, metric and tag maps. Null maps are treated as empty."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    create_map,
    lit,
    map_concat,
    map_entries,
    map_filter,
    sort_array,
    transform,
    transform_keys,
)


def build_map(entries: Mapping[str, object]) -> Column:
    """Build a map column from literal keys and literal or column values."""
    return create_map(*(lit(item) for entry in entries.items() for item in entry))


def map_or_empty(map_col: Column | str) -> Column:
    return coalesce(map_col, create_map())


def drop_null_values(map_col: Column | str) -> Column:
    return map_filter(map_or_empty(map_col), lambda _, value: value.isNotNull())


def prefix_keys(map_col: Column, prefix: str) -> Column:
    return transform_keys(map_col, lambda key, _: concat(lit(prefix), key))


def filter_keys_by_prefix(map_col: Column | str, prefix: str) -> Column:
    return map_filter(map_or_empty(map_col), lambda key, _: key.startswith(prefix))


def updated(map_col: Column | str, updates: Mapping[str, object]) -> Column:
    """Merge ``updates`` into the map, overwriting existing keys."""
    unchanged_entries = map_filter(
        map_or_empty(map_col), lambda key, _: ~key.isin(*updates)
    )
    return map_concat(unchanged_entries, build_map(updates))


def to_key_value_strings(map_col: Column | str) -> Column:
    """Format the non-null entries as ``key=value`` strings, sorted by key."""
    sorted_entries = sort_array(map_entries(drop_null_values(map_col)))
    return transform(
        sorted_entries, lambda entry: concat_ws("=", entry["key"], entry["value"])
    )
