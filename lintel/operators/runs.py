"""Compare tracked training runs. Deleted runs are excluded, and non-finite metrics are treated as null."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    asc_nulls_last,
    bool_or,
    col,
    covar_pop,
    desc,
    desc_nulls_last,
    format_string,
    inline,
    isnotnull,
    lit,
    min_by,
    nullifzero,
    row_number,
    size,
    stddev_pop,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from lintel.functions import maps
from lintel.functions.columns import compute_once, named_struct, explode_structs
from lintel.functions.numbers import clamp, finite_or_null, case_when, is_constant
from lintel.functions.text import or_default
from lintel.operators.joins import left_join_lookup
from lintel.operators.ordering import with_row_number
from lintel.session import checkpoint

PRIMARY_METRIC = "test_r2_score"
COMPARED_METRICS = (PRIMARY_METRIC, "test_rmse", "test_mae", "cv_r2_mean")
COMPARED_PARAMS = ("model_type", "hyperparameter_optimization", "search_type")
TUNED_PREFIX = "final_"


@dataclass(frozen=True)
class SelectionCriteria:
    """Threshold and weights for model selection. ``primary_metric`` must be a higher-is-better metric."""

    primary_metric: str = PRIMARY_METRIC
    threshold: float = 0.6
    performance_weight: float = 0.7
    simplicity_weight: float = 0.2
    stability_weight: float = 0.1


def metric(name: str) -> Column:
    return finite_or_null(col("metrics")[name])


def _fill_unknown(name: str) -> Column:
    return or_default(name, "Unknown").alias(name)


def _tuned_param_count() -> Column:
    return nullifzero(size(maps.filter_keys_by_prefix("params", TUNED_PREFIX)))


def _best_first(name: str, ascending: bool) -> Column:
    return asc_nulls_last(name) if ascending else desc_nulls_last(name)


def build_leaderboard(
    runs: DataFrame, primary_metric: str = PRIMARY_METRIC, ascending: bool = False
) -> DataFrame:
    """Rank runs within each experiment. Runs missing the metric rank last."""
    flattened = runs.filter("active").select(
        "run_id",
        "experiment_name",
        _fill_unknown("model_type"),
        _tuned_param_count().isNotNull().alias("tuned"),
        _tuned_param_count().alias("n_params"),
        metric(PRIMARY_METRIC).alias("test_r2"),
        *(
            metric(name).alias(name)
            for name in ("test_rmse", "test_mae", "cv_r2_mean", "cv_r2_std")
        ),
        metric(primary_metric).alias("primary"),
    )
    order = [_best_first("primary", ascending), "run_id"]
    return with_row_number(flattened, "run_rank", ["experiment_name"], order).drop(
        "primary"
    )


def side_by_side(
    runs: DataFrame,
    metrics: Sequence[str] = COMPARED_METRICS,
    params: Sequence[str] = COMPARED_PARAMS,
    ascending: bool = False,
) -> DataFrame:
    """Return all runs with the selected metrics and parameters as columns, ranked by the first metric."""
    wide = runs.filter("active").select(
        "run_id",
        "experiment_name",
        _fill_unknown("run_name"),
        _fill_unknown("model_type"),
        *(metric(name).alias(name) for name in metrics),
        *(col("params")[name].alias(f"param_{name}") for name in params),
        metric(metrics[0]).alias("primary"),
    )
    return with_row_number(
        wide, "place", [], [_best_first("primary", ascending), "run_id"]
    ).drop("primary")


def get_best_runs(
    runs: DataFrame,
    metric_name: str,
    ascending: bool = False,
    count: int = 10,
    experiments: Sequence[str] = (),
) -> DataFrame:
    """Return the top ``count`` runs by a metric across ``experiments`` (all if empty). Ties go to the latest run."""
    if experiments:
        runs = runs.filter(col("experiment_name").isin(*experiments))
    order = [_best_first("metric_value", ascending), desc("start_time"), "run_id"]
    top_runs = (
        runs.filter("active")
        .withColumn("metric_value", metric(metric_name))
        .filter(isnotnull("metric_value"))
        .orderBy(*order)
        .limit(count)
    )
    return top_runs.select(
        lit(metric_name).alias("metric"),
        row_number()
        .over(Window.orderBy(*order))
        .alias("place"),  # Unpartitioned, but at most ``count`` rows.
        "run_id",
        "experiment_name",
        _fill_unknown("run_name"),
        _fill_unknown("model_type"),
        format_string("runs:/%s/model", "run_id").alias("model_uri"),
        "metric_value",
    )


def with_selection_score(
    candidates: DataFrame,
    by: Sequence[str],
    criteria: SelectionCriteria = SelectionCriteria(),
) -> DataFrame:
    """Add ``survives``, ``n_survivors`` and ``score`` to candidates that have a ``performance`` value.

    A candidate is eligible (``survives``) if it meets the threshold, or if none in its group does. Its score is a
    weighted sum that rewards high performance, low ``n_params`` and low ``cv_r2_std``, each normalized by the
    maximum among eligible candidates. Normalized performance is only meaningful when the best value is positive;
    otherwise the score is null. A sole eligible candidate always scores 1.
    """
    performance = col("performance")
    best = col("best")
    meets_threshold = performance >= criteria.threshold

    def aggregate_eligible(agg_func, name: str) -> Column:
        return when(
            bool_or(meets_threshold), agg_func(when(meets_threshold, col(name)))
        ).otherwise(agg_func(name))

    def score_lower_is_better(name: str, weight: float) -> Column:
        normalized = zeroifnull(try_divide(name, f"max_{name}"))
        return when(isnotnull(name), weight * (1 - normalized)).otherwise(0.0)

    group_stats = candidates.groupBy(*by).agg(
        F.max(performance).alias("best"),
        aggregate_eligible(F.count, "performance").alias("n_survivors"),
        aggregate_eligible(F.max, "n_params").alias("max_n_params"),
        aggregate_eligible(F.max, "cv_r2_std").alias("max_cv_r2_std"),
    )
    is_eligible = meets_threshold | (best < criteria.threshold)
    weighted_score = (
        criteria.performance_weight * try_divide(performance, best)
        + score_lower_is_better("n_params", criteria.simplicity_weight)
        + score_lower_is_better("cv_r2_std", criteria.stability_weight)
    )
    score = when(
        is_eligible,
        case_when([(col("n_survivors") == 1, 1.0), (best > 0, weighted_score)]),
    )
    return left_join_lookup(candidates, group_stats, by).select(
        *candidates.columns,
        is_eligible.alias("survives"),
        "n_survivors",
        score.alias("score"),
    )


def select_best(
    runs: DataFrame, criteria: SelectionCriteria = SelectionCriteria()
) -> DataFrame:
    """Return the run with the highest selection score in each experiment. Ties go to the better ``run_rank``.

    Uses aggregation to avoid sorting: the selected run's rank is computed by counting the runs at or above it.
    """
    by = ["experiment_name"]
    candidates = checkpoint(
        runs.filter("active")
        .select(
            *by,
            "run_id",
            _fill_unknown("model_type"),
            metric(PRIMARY_METRIC).alias("test_r2"),
            metric(criteria.primary_metric).alias("performance"),
            _tuned_param_count().alias("n_params"),
            metric("cv_r2_std").alias("cv_r2_std"),
        )
        .filter(isnotnull("performance"))
        .withColumn(
            "standing",
            named_struct(shortfall=-col("performance"), run_id=col("run_id")),
        )
    )
    details = struct(
        "run_id", "model_type", "test_r2", "score", "n_survivors", "standing"
    )
    best_runs = (
        with_selection_score(candidates, by, criteria)
        .filter("survives")
        .groupBy(*by)
        .agg(min_by(details, struct(-col("score"), "standing")).alias("winner"))
    )
    ranked = (
        left_join_lookup(candidates, best_runs, by)
        .filter(col("standing") <= col("winner.standing"))
        .select(*by, "winner.*")
        .groupBy(*by, "run_id", "model_type", "test_r2", "score", "n_survivors")
        .agg(F.count("*").alias("run_rank"))
    )
    return ranked.select(
        *by, "run_id", "model_type", "test_r2", "run_rank", "score", "n_survivors"
    )


def metric_correlation(
    runs: DataFrame, metrics: Sequence[str] = COMPARED_METRICS
) -> DataFrame:
    """Compute the Pearson correlation per experiment and ordered metric pair, using runs that have both metrics."""
    metric_pairs = combinations_with_replacement(metrics, 2)
    scores = compute_once(
        runs.filter("active"),
        {"scores": maps.build_map({name: metric(name) for name in metrics})},
    )
    first, second = col("first"), col("second")
    x = col("scores")[first]
    y = col("scores")[second]
    pearson = try_divide(covar_pop("x", "y"), stddev_pop("x") * stddev_pop("y"))
    is_defined = (
        ~is_constant("x") & ~is_constant("y") & finite_or_null(pearson).isNotNull()
    )
    correlation = when(
        is_defined, when(first == second, 1.0).otherwise(clamp(pearson, -1.0, 1.0))
    )
    symmetric_pairs = array(
        named_struct(metric_a=first, metric_b=second),
        named_struct(metric_a=second, metric_b=first),
    )
    return (
        scores.select(
            "experiment_name",
            "scores",
            explode_structs(named_struct(first=a, second=b) for a, b in metric_pairs),
        )
        .withColumns({"x": when(y.isNotNull(), x), "y": when(x.isNotNull(), y)})
        .groupBy("experiment_name", first, second)
        .agg(F.count("x").alias("n"), correlation.alias("correlation"))
        .select(
            "experiment_name",
            inline(array_distinct(symmetric_pairs)),
            "n",
            "correlation",
        )
    )
