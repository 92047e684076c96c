"""Per-group statistics for residual plots. Inputs must have finite ``actual`` and ``predicted`` values."""

from collections.abc import Sequence
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    explode,
    expm1,
    floor,
    get,
    least,
    lit,
    log,
    map_from_entries,
    percentile_approx,
    posexplode,
    regr_intercept,
    regr_slope,
    sequence,
    signum,
    sqrt,
    struct,
    try_divide,
    try_element_at,
    when,
    zeroifnull,
)

from lintel.functions.numbers import clamp, normal_quantile
from lintel.operators.joins import left_join_lookup, repartition_by_key
from lintel.operators.metrics import measure, residual
from lintel.operators.ordering import top_n_per_group, with_running_aggregates
from lintel.session import materialize

RANGE_COLUMNS = ("residual_min", "residual_max", "pred_min", "pred_max")

# Tied residuals are exploded into individual points in chunks of at most this size.
_POINTS_PER_CHUNK = 4096


def _bin_edges(n_bins: int) -> list[Column]:
    low = col("low")
    width = (col("high") - col("low")) / n_bins
    return [
        (low + (col("bin") - 1) * width).alias("bin_low"),
        (low + col("bin") * width).alias("bin_high"),
    ]


def _residual_range() -> dict[str, Column]:
    low = col("residual_min")
    high = col("residual_max")
    padding = when(low == high, 0.5).otherwise(0.0)
    return {"low": low - padding, "high": high + padding}


def _scale_to_bins(value: Column, n_bins: int, low: Column, high: Column) -> Column:
    return try_divide(n_bins * (value - low), high - low)


def with_value_ranges(predictions: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add each group's ``RANGE_COLUMNS``, which ``compute_bin_totals`` uses as its binning ranges."""
    return left_join_lookup(
        predictions,
        materialize(measure(predictions, by).select(*by, *RANGE_COLUMNS)),
        by,
    )


def compute_bin_totals(
    predictions: DataFrame, by: Sequence[str], residual_bins: int, prediction_bins: int
) -> DataFrame:
    """Aggregate counts and errors per (residual bin, prediction bin), so both binned summaries share one pass."""
    error, predicted = residual(), col("predicted")
    residual_index = floor(_scale_to_bins(error, residual_bins, **_residual_range()))
    prediction_index = ceil(
        zeroifnull(
            _scale_to_bins(predicted, prediction_bins, col("pred_min"), col("pred_max"))
        )
    )
    return predictions.groupBy(
        *by,
        *RANGE_COLUMNS,
        (clamp(residual_index, 0, residual_bins - 1).cast("int") + 1).alias(
            "residual_bin"
        ),
        clamp(prediction_index, 1, prediction_bins).cast("int").alias("prediction_bin"),
    ).agg(
        count("*").alias("n"),
        F.sum(F.abs(error)).alias("absolute"),
        F.sum(error * error).alias("squared"),
    )


def residual_histogram(
    bin_totals: DataFrame, by: Sequence[str], n_bins: int
) -> DataFrame:
    """Return residual counts and densities in equal-width, left-closed bins, including empty bins."""
    counts = (
        bin_totals.withColumns(_residual_range())
        .groupBy(*by, "low", "high", col("residual_bin").alias("bin"))
        .agg(F.sum("n").alias("count"))
        .groupBy(*by, "low", "high")
        .agg(
            map_from_entries(collect_list(struct("bin", "count"))).alias(
                "counts"
            ),  # One entry per bin.
            F.sum("count").alias("total"),
        )
    )
    n = zeroifnull(try_element_at("counts", "bin"))
    density = try_divide(n, col("total") * ((col("high") - col("low")) / n_bins))
    all_bins = counts.withColumn("bin", explode(sequence(lit(1), lit(n_bins))))
    return all_bins.select(
        *by, "bin", *_bin_edges(n_bins), n.alias("n"), density.alias("density")
    )


def error_by_prediction_bin(
    bin_totals: DataFrame, by: Sequence[str], n_bins: int
) -> DataFrame:
    """Return MAE and RMSE in equal-width, right-closed prediction bins, omitting empty bins."""
    n = F.sum("n")
    return (
        bin_totals.withColumnsRenamed(
            {"pred_min": "low", "pred_max": "high", "prediction_bin": "bin"}
        )
        .groupBy(*by, "low", "high", "bin")
        .agg(
            n.alias("n"),
            (F.sum("absolute") / n).alias("mae"),
            sqrt(F.sum("squared") / n).alias("rmse"),
        )
        .select(*by, "bin", *_bin_edges(n_bins), "n", "mae", "rmse")
    )


def _rank_residuals(predictions: DataFrame, by: Sequence[str]) -> DataFrame:
    """Assign each residual its sorted position, ``point_no``. Ties are collapsed into one row while ranking."""
    residual_counts = predictions.groupBy(*by, residual().alias("residual")).agg(
        count("*").alias("copies")
    )
    ranked_df = with_running_aggregates(
        residual_counts, by, ["residual"], {"below": col("copies")}
    )
    last_rank = col("below") + col("copies")
    chunk_starts = sequence(col("below") + 1, last_rank, lit(_POINTS_PER_CHUNK))
    chunks = ranked_df.select(
        *by, "residual", last_rank.alias("last"), explode(chunk_starts).alias("first")
    )
    ranks = sequence("first", least("last", col("first") + (_POINTS_PER_CHUNK - 1)))
    return repartition_by_key(chunks, *by, "first").select(
        *by, explode(ranks).alias("point_no"), "residual"
    )


def residual_qq(predictions: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return the residuals' normal Q-Q points and fitted line, using Filliben's (1975) plotting positions."""
    points = left_join_lookup(
        _rank_residuals(predictions, by),
        predictions.groupBy(*by).agg(count("*").alias("n")),
        by,
    )

    # Compute from the nearer tail to keep the quantiles exactly symmetric.
    n, point_no = col("n"), col("point_no")
    tail_rank = least(point_no, n + 1 - point_no)
    tail_prob = when(tail_rank == 1, -expm1(log(lit(0.5)) / n)).otherwise(
        (tail_rank - 0.3175) / (n + 0.365)
    )
    quantile = signum(2 * point_no - n - 1) * F.abs(normal_quantile(col("tail")))
    points = materialize(
        points.withColumn("tail", tail_prob).select(
            *by, "point_no", "residual", quantile.alias("normal_quantile")
        )
    )
    fitted_lines = points.groupBy(*by).agg(
        regr_slope("residual", "normal_quantile").alias("slope"),
        regr_intercept("residual", "normal_quantile").alias("intercept"),
    )
    return left_join_lookup(points, materialize(fitted_lines), by)


def residual_percentiles(
    predictions: DataFrame, by: Sequence[str], accuracy: int = 10_000
) -> DataFrame:
    """Return residual percentiles 1 to 99 with their normal quantiles. The relative rank error is ``1 / accuracy``."""
    probabilities = [pct / 100 for pct in range(1, 100)]
    normal_quantiles = lit(
        [NormalDist().inv_cdf(probability) for probability in probabilities]
    )
    return (
        predictions.groupBy(*by)
        .agg(
            count("*").alias("n"),
            percentile_approx(residual(), probabilities, accuracy).alias("percentiles"),
        )
        .select(*by, "n", posexplode("percentiles").alias("index", "residual"))
        .select(
            *by,
            (col("index") + 1).alias("pct"),
            "n",
            get(normal_quantiles, "index").alias("normal_quantile"),
            "residual",
        )
    )


def first_predictions(
    predictions: DataFrame, by: Sequence[str], key: str, limit: int = 100
) -> DataFrame:
    """Return each group's first ``limit`` predictions, ordered by ``key``, with their residuals."""
    sample_df = top_n_per_group(
        predictions, limit, "sample_no", by, [key, "predicted", "actual"]
    )
    return sample_df.select(
        *by, "sample_no", key, "actual", "predicted", residual().alias("residual")
    )
