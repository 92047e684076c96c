"""Error metrics for the new and old model versions at each stage of a rollout.

A hash of the district id determines the stage at which a district switches to the new version, so predictions are
pre-aggregated by version and switch stage. These partial aggregates are mergeable: metrics for every stage and arm,
across any number of streaming batches, can be computed without rescanning the predictions.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    sqrt,
    try_divide,
    var_pop,
    when,
)

from lintel.functions.columns import alias_columns, named_struct, explode_structs
from lintel.functions.hashing import key_hash32
from lintel.functions.numbers import finite_or_null, case_when, is_finite
from lintel.housing import PRICE_UNIT, TARGET
from lintel.operators.metrics import residual
from lintel.operators.ordering import counter_block, with_running_aggregates
from lintel.operators.versions import VERSION_KEY

SUMS_KEY = [*VERSION_KEY, "switch_at"]

_ADDITIVE_COLUMNS = (
    "n_answers",
    "n",
    "n_zero",
    "squared",
    "absolute",
    "relative",
    "signed",
)
_PREDICTION_COLUMNS = [*VERSION_KEY, "row_id", "predicted"]


@dataclass(frozen=True)
class MatchWindow:
    """Event-time bounds for joining a prediction to an outcome observed 0 to ``wait_minutes`` minutes later.

    ``lateness_minutes`` is the watermark delay, measured from the latest event time of the slower stream. Rows that
    can no longer match are evicted, which keeps the join state bounded.
    """

    wait_minutes: int = 24 * 60
    lateness_minutes: int = 60


def select_holdout_predictions(predictions: DataFrame) -> DataFrame:
    """Return the finite predictions for districts in the test split."""
    holdout = predictions.filter((col("split") == "test") & is_finite("predicted"))
    return holdout.select(*_PREDICTION_COLUMNS)


def select_outcomes(districts: DataFrame) -> DataFrame:
    """Return each district's ``actual`` price, dropping null and non-finite values."""
    return districts.select(
        "row_id", finite_or_null(col(TARGET) * PRICE_UNIT).alias("actual")
    ).dropna()


def _join_within_window(
    predictions: DataFrame,
    outcomes: DataFrame,
    join_keys: list[str],
    match_window: MatchWindow,
) -> DataFrame:
    watermark_delay = f"{match_window.lateness_minutes} minutes"
    deadline = col("answered_at") + expr(
        f"INTERVAL {match_window.wait_minutes:d} MINUTES"
    )
    joined = predictions.withWatermark("answered_at", watermark_delay).join(
        outcomes.withWatermark("observed_at", watermark_delay), join_keys
    )
    return joined.filter(col("observed_at").between(col("answered_at"), deadline))


def match_predictions_to_outcomes(
    predictions: DataFrame,
    outcomes: DataFrame,
    salt_buckets: int = 1,
    match_window: MatchWindow | None = None,
) -> DataFrame:
    """Return every prediction with a null ``actual``, plus a second row with ``actual`` set if an outcome matches.

    Supports batch and streaming inputs, and assumes at most one outcome per district. With a ``match_window``,
    predictions need ``answered_at`` and outcomes need ``observed_at``; null timestamps never match. The rows with a
    null ``actual`` bypass the join, so the watermark never drops them.

    Adaptive query execution can't split a skewed key in a streaming join, so predictions are salted across
    ``salt_buckets`` and each outcome is replicated to every bucket.
    """
    salted = predictions.withColumn(
        "lane", pmod(F.hash(*predictions.columns), lit(salt_buckets))
    )
    join_keys = ["row_id", "lane"]
    replicated = outcomes.withColumn(
        "lane", explode(sequence(lit(0), lit(salt_buckets - 1)))
    )
    matches = (
        _join_within_window(salted, replicated, join_keys, match_window)
        if match_window
        else salted.join(replicated, join_keys)
    )
    return predictions.select(*_PREDICTION_COLUMNS).unionByName(
        matches.select(*_PREDICTION_COLUMNS, "actual"), allowMissingColumns=True
    )


def compute_error_sums(events: DataFrame, stages: Sequence[int]) -> DataFrame:
    """Aggregate ``match_predictions_to_outcomes`` output by version and switch stage (null if never switched)."""
    routing_bucket = key_hash32("route", "row_id") % 100
    actual = col("actual")
    error = residual()
    aggregates = {
        "n_answers": count_if(actual.isNull()),
        "n": count(actual),
        "n_zero": count_if(actual == 0),
        "squared": F.sum(error * error),
        "absolute": F.sum(F.abs(error)),
        "relative": F.sum(F.abs(try_divide(error, actual))),
        "signed": F.sum(error),
        "max_error": F.max(F.abs(error)),
        "low": F.min(actual),
        "high": F.max(actual),
        "mean": avg(actual),
        "variation": var_pop(actual) * count(actual),
    }
    switch_at = case_when((routing_bucket < stage, stage) for stage in sorted(stages))
    return (
        events.withColumn("switch_at", switch_at)
        .groupBy(*SUMS_KEY)
        .agg(*alias_columns(aggregates))
    )


def merge_error_sums(
    error_sums: DataFrame, by: Sequence[str] = tuple(SUMS_KEY)
) -> DataFrame:
    """Merge partial aggregates from ``compute_error_sums``. Expects only a few rows per group.

    Sums of squared deviations are pooled around the combined mean for numerical stability.
    """
    group_window = Window.partitionBy(*by)
    weighted_sum = F.sum(col("n") * col("mean"))
    centred = error_sums.withColumn(
        "gap",
        col("mean")
        - try_divide(weighted_sum.over(group_window), F.sum("n").over(group_window)),
    )
    aggregates = {name: F.sum(name) for name in _ADDITIVE_COLUMNS} | {
        "max_error": F.max("max_error"),
        "low": F.min("low"),
        "high": F.max("high"),
        "mean": try_divide(weighted_sum, F.sum("n")),
        "variation": F.sum(col("variation") + col("n") * col("gap") * col("gap")),
    }
    return centred.groupBy(*by).agg(*alias_columns(aggregates))


def _error_metrics() -> list[Column]:
    n = col("n")
    constant_target_r2 = (col("max_error") == 0).cast("double")
    return alias_columns(
        {
            "n": n,
            "n_unmatched": col("n_answers") - n,
            "mse": try_divide("squared", n),
            "rmse": sqrt(try_divide("squared", n)),
            "mae": try_divide("absolute", n),
            "r2": when(col("low") == col("high"), constant_target_r2).otherwise(
                1 - try_divide("squared", "variation")
            ),
            "mape": when(col("n_zero") == 0, 100 * try_divide("relative", n)),
            "max_error": col("max_error"),
            "mean_error": try_divide("signed", n),
        }
    )


def compute_errors_by_arm(error_sums: DataFrame, stages: Sequence[int]) -> DataFrame:
    """Compute error metrics for each version, stage and arm that has predictions.

    Each version is compared with the next lower version of the same model.
    """
    version = col("model_version")
    old_version = col("old_version")
    versions = error_sums.select(*VERSION_KEY).distinct()
    rollouts = with_running_aggregates(
        versions,
        ["model_name"],
        [version],
        {},
        {"old_version": version},
        counter_block(version),
    )
    arm_columns = explode_structs(
        [
            named_struct(arm="new", answering=version),
            named_struct(arm="old", answering=old_version),
        ]
    )
    arms = rollouts.filter(old_version.isNotNull()).select("*", arm_columns)
    arm_sums = arms.join(
        error_sums.withColumnRenamed("model_version", "answering"),
        ["model_name", "answering"],
    )
    arm_sums = arm_sums.withColumn("stage_pct", explode(lit(sorted(set(stages)))))
    assigned_arm = when(col("switch_at") <= col("stage_pct"), "new").otherwise("old")
    group_keys = [*VERSION_KEY, "old_version", "stage_pct", "arm"]
    return merge_error_sums(
        arm_sums.filter(col("arm") == assigned_arm), group_keys
    ).select(*group_keys, *_error_metrics())
