"""Analysis of hyperparameter searches, over tables of ``(study, trial_no, params, objective)``."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    count_if,
    explode,
    greatest,
    isnan,
    isnotnull,
    isnull,
    least,
    lit,
    min_by,
    struct,
    try_divide,
    var_pop,
    when,
    zeroifnull,
)

from lintel.functions import maps
from lintel.functions.numbers import is_constant, is_finite, parse_decimal
from lintel.functions.text import or_default
from lintel.operators.joins import left_join_lookup
from lintel.operators.ordering import counter_block, with_running_aggregates

# Variance ratios below this are floating-point rounding error, which occurs when all group means are equal.
_NEGLIGIBLE_EFFECT = 1e-20


def compute_running_best(trials: DataFrame) -> DataFrame:
    """Compute the running best objective per study. Excludes unfinished trials but includes failed ones."""
    objective = col("objective")
    history = with_running_aggregates(
        trials.filter(objective.isNotNull() & ~isnan(objective)),
        by=["study"],
        order=["trial_no"],
        sums={"n_earlier": lit(1)},
        maxima={"earlier_best": objective},
        block=counter_block("trial_no"),
    )
    return history.select(
        "study",
        "trial_no",
        (col("n_earlier") + 1).alias("step"),
        objective,
        greatest(objective, "earlier_best").alias("best_value"),
        (objective > or_default("earlier_best", -math.inf)).alias("improved"),
    )


def get_best_trials(trials: DataFrame) -> DataFrame:
    """Return each study's trial counts and best trial. Ties go to the earliest trial."""
    objective = col("objective")
    sort_key = when(is_finite(objective), struct(-objective, "trial_no"))
    studies = trials.groupBy("study").agg(
        count("*").alias("n_trials"),
        count_if(objective.isNull() | isnan(objective)).alias("n_unfinished"),
        count_if(F.abs(objective) == math.inf).alias("n_failed"),
        count_if(is_finite(objective)).alias("n_scored"),
        min_by(struct("trial_no", objective, "params"), sort_key).alias("best"),
    )
    return studies.withColumns(
        {
            "best_trial_no": col("best.trial_no"),
            "best_score": col("best.objective"),
            "best_params": when(
                isnotnull("best"), maps.to_key_value_strings("best.params")
            ),
        }
    ).drop("best")


def parameter_importance(trials: DataFrame, num_bins: int = 10) -> DataFrame:
    """Compute each parameter's main effect: the objective's between-group variance divided by its total variance.

    A numeric parameter with more than ``num_bins`` distinct string values is grouped into that many quantile
    bins. Otherwise each value is its own group. ``importance`` normalizes a study's effects to sum to 1.
    """
    by = ["study", "param_name"]
    trial_params = (
        trials.filter(is_finite("objective"))
        .select("study", "objective", explode("params").alias("param_name", "text"))
        .filter(isnotnull("text"))
    )
    raw_value_stats = (
        trial_params.groupBy(*by, "text")
        .agg(count("*").alias("trials"), F.sum("objective").alias("total"))
        .withColumn("number", parse_decimal(col("text")))
    )
    param_stats = raw_value_stats.groupBy(*by).agg(
        F.sum("trials").alias("n"),
        (F.sum("total") / F.sum("trials")).alias("mean"),
        ((count("*") > num_bins) & (count("number") == count("*"))).alias("numeric"),
    )
    needs_binning = col("numeric")
    totals = [F.sum("trials").alias("trials"), F.sum("total").alias("total")]
    value_stats = (
        left_join_lookup(raw_value_stats, param_stats, by)
        .withColumns(
            {
                "number": when(needs_binning, col("number")),
                "text": when(~needs_binning, col("text")),
            }
        )
        .groupBy(*by, "n", "mean", "number", "text")
        .agg(*totals)
    )
    quantile_bin = when(
        isnull("text"), call_function("div", num_bins * col("smaller"), col("n"))
    )
    deviation = col("total") / col("trials") - col("mean")
    between_group_stats = (
        with_running_aggregates(
            value_stats, by, ["number", "text"], {"smaller": col("trials")}
        )
        .groupBy(*by, "n", "mean", "text", quantile_bin)
        .agg(*totals)
        .groupBy(*by, "n")
        .agg(
            count("*").cast("int").alias("n_groups"),
            F.sum(col("trials") * deviation**2).alias("between"),
        )
    )
    variances = trial_params.groupBy(*by).agg(
        when(~is_constant("objective"), var_pop("objective")).alias("variance")
    )
    variance_ratio = try_divide("between", col("n") * col("variance"))
    effect = when(
        (col("n_groups") > 1) & (variance_ratio > _NEGLIGIBLE_EFFECT),
        least(variance_ratio, lit(1.0)),
    )
    total_effect = F.sum("effect").over(
        Window.partitionBy("study")
    )  # Each partition has one row per parameter.
    return (
        between_group_stats.join(variances, by)
        .select(*by, "n", "n_groups", effect.otherwise(0.0).alias("effect"))
        .withColumn("importance", zeroifnull(try_divide("effect", total_effect)))
    )
