"""Candidate split thresholds for large tree nodes, based on exact quantiles of the full training set.

Each threshold is the midpoint between a quantile and the next observed value. A feature with at most ``BINS``
distinct values gets one bin per value.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    col,
    count,
    expr,
    lit,
    percentile_approx,
    when,
)

from lintel.functions.arrays import find_run_offsets
from lintel.models.splitting import BINS
from lintel.operators.ordering import with_running_aggregates

# Given at least ``_ACCURACY`` rows, the sketch's relative rank error is at most a quarter of ``_MARGIN``.
_ACCURACY, _MARGIN = 20_000, 0.0002
_VALUE_COUNTS_SCHEMA = "feature int, value double, count long"


def _find_quantiles_single_task(train: DataFrame) -> DataFrame:
    def find_quantiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for feature, column in enumerate(pa.Table.from_batches(batches).columns):
            values, counts = np.unique(column.to_numpy(), return_counts=True)
            quantile_idx = np.cumsum(counts).searchsorted(
                np.arange(1, BINS) * len(column) // BINS, "right"
            )
            bin_ends = np.setdiff1d(
                quantile_idx if len(values) > BINS else np.arange(len(values)),
                len(values) - 1,
            )
            columns = {
                "feature": np.full(len(bin_ends), feature),
                "end": values[bin_ends],
                "value": values[bin_ends + 1],
            }
            yield pa.record_batch(columns)

    return train.repartition(1).mapInArrow(
        find_quantiles, "feature long, end double, value double"
    )


def _sketch_quantile_brackets(train: DataFrame) -> list[list[float] | None]:
    """Return lower and upper bounds on each quantile per feature, or None for small or low-cardinality columns."""
    percentiles = [
        i / BINS + sign * _MARGIN for i in range(1, BINS) for sign in (-1, 1)
    ]
    needs_sketch = (
        (count("*") > _ACCURACY) & (approx_count_distinct(name) > 4 * BINS)
        for name in train.columns
    )
    sketches = (
        percentile_approx(name, percentiles, _ACCURACY) for name in train.columns
    )
    return list(train.agg(*map(when, needs_sketch, sketches)).first())


def _count_bracketed_values(
    train: DataFrame, sketches: Sequence[list[float] | None]
) -> DataFrame:
    """Count values per feature, grouping each batch's values between two quantile brackets under their minimum.

    This preserves the rank and successor of each value inside a bracket, and leaves about 3% of the values to sort.
    """
    brackets = [np.reshape(edges or [-np.inf, np.inf], (-1, 2)).T for edges in sketches]

    def count_values(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for feature, (column, (lows, highs)) in enumerate(
                zip(batch.columns, brackets)
            ):
                values = np.sort(column.to_numpy())
                n_opened = lows.searchsorted(values, "right")
                n_closed = highs.searchsorted(values)
                offsets = find_run_offsets(
                    n_opened, n_closed, np.where(n_opened > n_closed, values, 0)
                )
                columns = [
                    np.full(len(offsets) - 1, feature, np.int32),
                    values[offsets[:-1]],
                    np.diff(offsets),
                ]
                yield pa.record_batch(columns, _VALUE_COUNTS_SCHEMA.split()[::2])

    return (
        train.mapInArrow(count_values, _VALUE_COUNTS_SCHEMA)
        .groupBy("feature", "value")
        .agg(F.sum("count").alias("count"))
    )


def _find_quantiles_distributed(train: DataFrame, n_rows: int) -> DataFrame:
    counts = _count_bracketed_values(
        train, sketches := _sketch_quantile_brackets(train)
    )
    ranked = with_running_aggregates(
        counts, ["feature"], ["value"], {"below": col("count"), "place": lit(1)}
    )
    has_all_values = col("feature").isin(
        [i for i, edges in enumerate(sketches) if not edges]
    )
    cardinalities = ranked.groupBy("feature").agg(count("*").alias("n_values"))
    next_quantile = expr(
        f"greatest((below * {BINS} + {n_rows} - 1) div {n_rows}, 1) * {n_rows} div {BINS}"
    )
    is_bin_end = has_all_values & (col("n_values") <= BINS) | (
        next_quantile < col("below") + col("count")
    )
    bin_ends = ranked.join(broadcast(cardinalities), "feature").filter(is_bin_end)
    bin_ends = bin_ends.select(
        "feature", (col("place") + 1).alias("place"), col("value").alias("end")
    )
    return ranked.join(broadcast(bin_ends), ["feature", "place"]).select(
        "feature", "end", "value"
    )


def quantile_thresholds(
    train: DataFrame, features: Sequence[str], n_rows: int, rows_per_task: int
) -> list[list]:
    """Return up to ``BINS - 1`` ascending thresholds per feature.

    ``train`` must hold ``n_rows`` rows of finite values. The result does not depend on ``rows_per_task``.
    """
    train = train.select(
        *(
            col(name).cast("double").alias(f"feature_{i}")
            for i, name in enumerate(features)
        )
    )
    boundaries = (
        _find_quantiles_single_task(train)
        if n_rows <= rows_per_task
        else _find_quantiles_distributed(train, n_rows)
    ).collect()
    return [
        sorted(low / 2 + high / 2 for feature, low, high in boundaries if feature == i)
        for i in range(len(features))
    ]
