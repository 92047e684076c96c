"""Row numbers and running aggregates that scale to arbitrarily large groups.

A plain window function sorts a whole group in one task. Here each group is split into consecutive blocks.
Blocks are scanned in parallel, and only their totals, one row per block, are accumulated per group.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    lit,
    row_number,
    shiftright,
    spark_partition_id,
    struct,
    zeroifnull,
)

from lintel.session import checkpoint

_BLOCK_BITS = 14


def counter_block(counter: Column | str) -> Column:
    """Bucket an integer sort key, unique within its group, into blocks of at most 16,384 rows."""
    return shiftright(counter, _BLOCK_BITS)


def with_running_aggregates(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[Column | str],
    sums: Mapping[str, Column],
    maxima: Mapping[str, Column] | None = None,
    block: Column | None = None,
) -> DataFrame:
    """Add running ``sums`` (initially 0) and ``maxima`` (initially null) per group, excluding the current row.

    ``block`` is an expression that is non-decreasing in ``order``, such as the date of a timestamp. If omitted,
    Spark's range partitioner creates evenly sized blocks; ``order`` must then be unique within each group.
    """
    if block is None:
        # Range bounds are sampled. Checkpoint so that the totals and the scan use the same blocks.
        df = checkpoint(
            df.repartitionByRange(*by, *order).withColumn(
                "_slice", spark_partition_id()
            )
        )
        block = col("_slice")
    aggregates = {name: (F.sum, value) for name, value in sums.items()}
    aggregates |= {name: (F.max, value) for name, value in (maxima or {}).items()}

    df = df.withColumn("_block", struct(*by, block.alias("_no")))
    frame = (Window.unboundedPreceding, -1)
    block_window = Window.partitionBy(*(f"_block.{name}" for name in by)).orderBy(
        "_block._no"
    )
    carryover_df = (
        df.groupBy("_block")
        .agg(
            *(agg_fn(value).alias(name) for name, (agg_fn, value) in aggregates.items())
        )
        .select(
            "_block",
            *(
                agg_fn(name)
                .over(block_window.rowsBetween(*frame))
                .alias(f"_carried_{name}")
                for name, (agg_fn, _) in aggregates.items()
            ),
        )
    )

    row_window = Window.partitionBy("_block").orderBy(*order).rowsBetween(*frame)
    columns = {}
    for name, (agg_fn, value) in aggregates.items():
        within_block = agg_fn(value).over(row_window)
        carryover = col(f"_carried_{name}")
        columns[name] = (
            zeroifnull(within_block) + zeroifnull(carryover)
            if name in sums
            else greatest(within_block, carryover)
        )
    return (
        df.join(carryover_df, "_block", "left")
        .withColumns(columns)
        .drop("_slice", *carryover_df.columns)
    )


def with_row_number(
    df: DataFrame,
    name: str,
    by: Sequence[str],
    order: Sequence[Column | str],
    block: Column | None = None,
) -> DataFrame:
    """Add a 1-based row number within each group. See ``with_running_aggregates`` for ``block``."""
    return with_running_aggregates(
        df, by, order, {name: lit(1)}, block=block
    ).withColumn(name, col(name) + 1)


def top_n_per_group(
    df: DataFrame, n: int, name: str, by: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the first ``n`` rows of each group, with their row numbers.

    For small ``n``, Spark applies the limit within each task before the shuffle.
    """
    if n < int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        ranked_df = df.withColumn(
            name, row_number().over(Window.partitionBy(*by).orderBy(*order))
        )
    else:
        ranked_df = with_row_number(df, name, by, order)
    return ranked_df.filter(col(name) <= n).withColumn(name, col(name).cast("int"))
