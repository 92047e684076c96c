"""Drift detection for served prices: population stability index (PSI) over fixed or baseline-quantile bins."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    floor,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    log,
)

from lintel.functions.numbers import add_up, clamp, is_finite
from lintel.functions.times import utc_date
from lintel.operators.metrics import PRICE_BOUNDS

BINS = 10
DRIFT_THRESHOLD = 0.3

# Added to every bin count to avoid log(0) for empty bins.
_SMOOTHING = 0.5
# A KLL sketch of this size takes about 200 kB and has a normalized rank error of about 0.04%.
_SKETCH_SIZE = 8192


def _bin_counts() -> list[Column]:
    return [count_if(col("bin") == index) for index in range(BINS)]


def _bin_shares() -> Column:
    return array(
        *((n + _SMOOTHING) / (count("*") + BINS * _SMOOTHING) for n in _bin_counts())
    ).alias("shares")


def get_dated_prices(prices: DataFrame) -> DataFrame:
    """Return each finite ``housing_price``, with the UTC date of ``at`` as ``log_date``."""
    return prices.filter(is_finite("housing_price")).select(
        utc_date("at").alias("log_date"), "housing_price"
    )


def compute_daily_shares(prices: DataFrame) -> DataFrame:
    """Compute the count, mean and smoothed bin ``shares`` of finite ``housing_price`` values per UTC date of ``at``."""
    price, (low, high) = col("housing_price"), PRICE_BOUNDS
    return (
        get_dated_prices(prices)
        .withColumn(
            "bin", floor(clamp((price - low) / ((high - low) / BINS), 0, BINS - 1))
        )
        .groupBy("log_date")
        .agg(count("*").alias("n"), avg(price).alias("mean_price"), _bin_shares())
    )


def build_daily_sketches(prices: DataFrame) -> DataFrame:
    """Build a daily quantile ``sketch`` from ``get_dated_prices``. Sketches stay mergeable after the logs expire."""
    return prices.groupBy("log_date").agg(
        kll_sketch_agg_double("housing_price", _SKETCH_SIZE).alias("sketch")
    )


def compute_quantile_edges(sketches: DataFrame) -> list[float]:
    """Merge the daily sketches and return the interior edges of equal-frequency price bins."""
    ranks = lit([index / BINS for index in range(1, BINS)])
    merged_sketch = kll_merge_agg_double("sketch", _SKETCH_SIZE)
    return sketches.agg(kll_sketch_get_quantile_double(merged_sketch, ranks)).first()[0]


def compute_daily_counts(prices: DataFrame, edges: Sequence[float]) -> DataFrame:
    """Compute exact ``counts`` and smoothed ``shares`` per day. A price's bin is the number of edges below it."""
    binned_df = prices.withColumn(
        "bin", add_up((col("housing_price") > edge).cast("int") for edge in edges)
    )
    return binned_df.groupBy("log_date").agg(
        count("*").alias("n"), array(*_bin_counts()).alias("counts"), _bin_shares()
    )


def with_drift(
    daily_shares: DataFrame,
    baseline: Sequence[float],
    threshold: float = DRIFT_THRESHOLD,
) -> DataFrame:
    """Replace each day's ``shares`` with their PSI against the baseline, and flag days above ``threshold``."""
    share_pairs = [
        (col("shares")[index], expected) for index, expected in enumerate(baseline)
    ]
    psi = add_up(
        (observed - expected) * log(observed / expected)
        for observed, expected in share_pairs
    )
    return (
        daily_shares.withColumn("psi", psi)
        .withColumn("drifted", col("psi") > threshold)
        .drop("shares")
    )
