"""Sharding with jump consistent hashing (Lamping and Veach, 2014).

The shard depends only on the key and the shard count, so no hash ring or lookup table is needed. Growing from
``n`` to ``n + 1`` shards moves ``1 / (n + 1)`` of the keys, all of them to the new shard.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, struct, when, xxhash64
from pyspark.sql.types import IntegralType

from lintel.llm.frames import unwrap_rows, with_slot, wrap_rows

# The multiplier of the published algorithm's linear congruential generator.
_MULTIPLIER = np.uint64(2862933555777941757)


def jump_hash(keys: np.ndarray, n_shards: int) -> np.ndarray:
    """Compute a vectorized jump hash. Each key stays active until its next jump would exceed the last shard."""
    shard_ids = np.zeros(len(keys), np.int32)
    active_idx = np.arange(len(keys))
    state = keys.astype(np.uint64)
    while len(active_idx):
        state = state * _MULTIPLIER + 1
        next_shard = (shard_ids[active_idx] + 1.0) * (2.0**31 / ((state >> 33) + 1))
        in_range = next_shard < n_shards
        active_idx = active_idx[in_range]
        state = state[in_range]
        shard_ids[active_idx] = next_shard[in_range]
    return shard_ids


def compute_shard_id(df: DataFrame, key: str, n_shards: int) -> Column:
    """Return the zero-based shard id for ``key``. Integer keys are used as is, others are hashed, and null is key 0."""
    if n_shards < 1:
        raise ValueError("There must be at least one shard.")
    is_integer = isinstance(df.schema[key].dataType, IntegralType)
    numeric_key = (
        when(col(key).isNull(), 0)
        .otherwise(col(key) if is_integer else xxhash64(key))
        .cast("long")
    )
    return arrow_udf(
        lambda keys: pa.array(jump_hash(keys.to_numpy(), n_shards)), "int"
    )(numeric_key)


def assign_shards(
    df: DataFrame,
    n_shards: int,
    key: str = "doc_id",
    id_cols: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Add or replace ``shard`` and ``slot``, the row's contiguous, zero-based index within its shard.

    Rows with equal keys share a shard. Slots are ordered by a hash of ``id_cols``, so row order is pseudorandom and
    relative order is stable when shards are added. Duplicate rows get consecutive slots. Other columns are
    preserved regardless of name or size, and empty input produces empty output.
    """
    keyed_df = wrap_rows(
        df,
        compute_shard_id(df, key, n_shards).alias("shard"),
        struct(*id_cols).alias("identity"),
    )
    indexed_df = with_slot(keyed_df, "shard", ["identity"], df.count())
    return unwrap_rows(indexed_df, shard=col("shard"), slot=col("slot"))


def find_rows_to_reshard(
    df: DataFrame, n_shards: int, new_n_shards: int, key: str = "doc_id"
) -> DataFrame:
    """Return the rows that move when the shard count changes. Adds or replaces ``shard`` and ``new_shard``."""
    old_shard = compute_shard_id(df, key, n_shards)
    new_shard = compute_shard_id(df, key, new_n_shards)
    return df.withColumns({"shard": old_shard, "new_shard": new_shard}).filter(
        "shard != new_shard"
    )


def write_shards(df: DataFrame, path: str, n_shards: int, key: str = "doc_id") -> None:
    """Write Parquet to a new directory, partitioned by shard. Large shards are written by multiple tasks.

    The partition column replaces any existing ``shard`` column. Empty input produces a directory with no partitions.
    """
    sharded_df = df.withColumn("shard", compute_shard_id(df, key, n_shards))
    sharded_df.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)
