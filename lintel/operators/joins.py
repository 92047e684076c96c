"""Join and union helpers for DataFrames with skewed keys."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import struct


def left_join_lookup(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Left-join ``lookup_df``, which must have at most one row per key, to ``df``. The join is null-safe.

    The lookup is broadcast only if Spark considers it small enough. Otherwise adaptive query execution (AQE)
    splits skewed partitions, but only if no adjacent aggregation shares the join's partitioning. Packing the
    join keys into a struct gives the join its own shuffles, so skew handling always applies.
    """
    value_columns = [name for name in lookup_df.columns if name not in on]
    join_key = struct(*on).alias("_key")
    return (
        df.select("*", join_key)
        .join(lookup_df.select(join_key, *value_columns), "_key", "left")
        .drop("_key")
    )


def repartition_by_key(df: DataFrame, *by: str) -> DataFrame:
    """Hash-partition ``df`` across all shuffle partitions before a step with high fan-out or per-row cost.

    AQE sizes partitions by their input and would coalesce these; an explicit partition count prevents that.
    """
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *by
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
