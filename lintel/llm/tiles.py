"""Grid partitioning for pairwise comparisons within a key, so that no task processes all rows of a skewed key.

Each row has an ``id`` and an ``asks`` flag, which is true for query rows and false for candidate rows. A skewed key is
split into a grid of tiles by id hash. Query rows are hashed to one grid column and replicated down it; candidate rows
are hashed to one grid row and replicated across it.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from lintel.llm.frames import skew_join


def compute_tile_grids(df: DataFrame, key: str, weight: Column) -> DataFrame:
    """Compute the grid dimensions, ``across`` and ``down``, for keys that need more than one tile.

    ``weight`` is the fraction of a tile's per-side capacity that a row uses.
    """
    is_query = col("asks")
    grids = df.groupBy(key).agg(
        greatest(ceil(F.sum(when(is_query, weight))), lit(1)).alias("across"),
        greatest(ceil(F.sum(when(~is_query, weight))), lit(1)).alias("down"),
    )
    return grids.filter("across > 1 OR down > 1")


def tiled(
    df: DataFrame, key: str, grids: DataFrame, max_depth: int | None = None
) -> DataFrame:
    """Replicate rows and add ``tile`` so that each query-candidate pair with the same ``key`` shares exactly one tile.

    If ``max_depth`` is set, queries are paired only with candidates in the first ``max_depth`` grid rows.
    """
    is_query = col("asks")
    grid_width, grid_height = (
        coalesce(dimension, lit(1)) for dimension in ("across", "down")
    )
    last_grid_row = least(grid_height, lit(max_depth)) - 1

    def hash_to_bucket(n_buckets: Column) -> Column:
        return array(pmod(xxhash64("id"), n_buckets))

    return (
        skew_join(df, grids, key, "left")
        .withColumn(
            "_column",
            explode(
                when(is_query, hash_to_bucket(grid_width)).otherwise(
                    sequence(lit(0), grid_width - 1)
                )
            ),
        )
        .withColumn(
            "_line",
            explode(
                when(is_query, sequence(lit(0), last_grid_row)).otherwise(
                    hash_to_bucket(grid_height)
                )
            ),
        )
        .filter(col("_line") <= last_grid_row)
        .select(*df.columns, struct(key, "_column", "_line").alias("tile"))
    )
