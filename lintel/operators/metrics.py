"""Regression metrics for DataFrames with ``actual`` and ``predicted`` columns."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    sqrt,
    try_divide,
    var_pop,
    when,
)

from lintel.functions.columns import alias_columns
from lintel.functions.numbers import all_finite, is_constant, mean, population_std

# The range of plausible house prices.
PRICE_BOUNDS = (50_000.0, 2_000_000.0)

ERROR_MEASURES = ("mse", "rmse", "mae", "r2", "mape", "max_error", "mean_error")
PREDICTION_STATS = (
    "pred_mean",
    "pred_std",
    "pred_min",
    "pred_max",
    "residual_mean",
    "residual_std",
)


def filter_finite_predictions(predictions: DataFrame) -> DataFrame:
    return predictions.filter(all_finite(["actual", "predicted"]))


def residual() -> Column:
    return col("actual") - col("predicted")


def measure(
    predictions: DataFrame,
    by: Sequence[str],
    bounds: tuple[float, float] = PRICE_BOUNDS,
    extra: Mapping[str, Callable[[Column, Column], Column]] | None = None,
) -> DataFrame:
    """Compute all metrics per group in one aggregation; Catalyst prunes those the caller doesn't select.

    ``mape`` is null if any actual value is 0, and ``coverage`` is the percentage of predictions within
    ``bounds``. ``extra`` adds custom aggregates, each a function of the actual and predicted columns.
    """
    actual = col("actual")
    predicted = col("predicted")
    error = residual()
    n, n_zero = count("*"), count_if(actual == 0)
    mse = avg(error * error)
    max_error = F.max(F.abs(error))

    def explained_fraction(unexplained: Column, is_perfect_fit: Column) -> Column:
        fraction = 1 - try_divide(unexplained, var_pop(actual))
        return when(is_constant(actual), is_perfect_fit.cast("double")).otherwise(
            fraction
        )

    metrics = {
        "n": n,
        "n_zero": n_zero,
        "mse": mse,
        "rmse": sqrt(mse),
        "mae": avg(F.abs(error)),
        "r2": explained_fraction(mse, max_error == 0),
        "mape": when(n_zero == 0, 100 * avg(F.abs(try_divide(error, actual)))),
        "max_error": max_error,
        "mean_error": avg(error),
        "explained_variance": explained_fraction(var_pop(error), is_constant(error)),
        "coverage": try_divide(100.0 * count_if(predicted.between(*bounds)), n),
        "pred_mean": mean(predicted),
        "pred_std": population_std(predicted),
        "pred_min": F.min(predicted),
        "pred_max": F.max(predicted),
        "residual_mean": mean(error),
        "residual_std": population_std(error),
        "residual_min": F.min(error),
        "residual_max": F.max(error),
    }
    metrics |= {
        name: agg_fn(actual, predicted) for name, agg_fn in (extra or {}).items()
    }
    return predictions.groupBy(*by).agg(*alias_columns(metrics))
