"""Experiment jobs: record training results, compare tracked runs and analyse hyperparameter searches."""

from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode

from lintel.functions.columns import named_struct
from lintel.functions.strict_json import allow_duplicate_keys
from lintel.operators import results, runs, trials
from lintel.operators.joins import union_all
from lintel.operators.runs import SelectionCriteria
from lintel.session import checkpoint, resolve_output_dir
from lintel.sources import sinks
from lintel.sources.lines import read_lines
from lintel.sources.tables import read_table, table_path


def combine_training_results(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Combine the linear and tree result files into one table, and export it as JSON and CSV."""
    allow_duplicate_keys(spark)
    parsed, rejected = results.parse_results(
        read_lines(spark, data_dir, results.RESULTS_FOLDER)
    )
    outputs = {"results_json": results.flatten_results(parsed), "quarantine": rejected}
    with sinks.new_release(spark, output_dir) as release_dir:
        combined = sinks.write_tables(outputs, release_dir, "json")["results_json"]
        sinks.write(combined, f"{release_dir}/results_csv", "csv")
        return combined


def record_runs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Idempotently append training results to the run table, and return one row per run and metric."""
    allow_duplicate_keys(spark)
    parsed, _ = results.parse_results(
        read_lines(spark, data_dir, results.RESULTS_FOLDER)
    )
    training_runs = checkpoint(results.results_to_runs(parsed))
    runs_path = table_path(resolve_output_dir(spark, output_dir), "training_runs")
    sinks.append_new_rows(
        training_runs.drop("file_path", "line_no"), runs_path, ["run_id"]
    )
    return training_runs.select(
        "file_path",
        "line_no",
        col("experiment_name").alias("experiment"),
        "run_name",
        explode("metrics").alias("metric", "metric_value"),
    )


def leaderboard(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    primary_metric: str = runs.PRIMARY_METRIC,
    ascending: bool = False,
) -> DataFrame:
    """Rank the runs of every experiment by one metric, and write the ranking as CSV."""
    ranking = runs.build_leaderboard(
        read_table(spark, data_dir, "training_runs"), primary_metric, ascending
    )
    with sinks.new_release(spark, output_dir) as release_dir:
        return sinks.export_csv(ranking, f"{release_dir}/leaderboard")


def select_best_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    criteria: SelectionCriteria = SelectionCriteria(),
) -> DataFrame:
    """Select one run per experiment, trading performance against simplicity and stability."""
    best_runs = runs.select_best(read_table(spark, data_dir, "training_runs"), criteria)
    with sinks.new_release(spark, output_dir) as release_dir:
        with_criteria = best_runs.withColumn(
            "criteria", named_struct(**asdict(criteria))
        )
        return sinks.write(with_criteria, f"{release_dir}/best_models", "json").drop(
            "criteria"
        )


def metric_correlation(
    spark: SparkSession, data_dir: str, metrics: Sequence[str] = runs.COMPARED_METRICS
) -> DataFrame:
    """Compute pairwise metric correlations across each experiment's runs, to identify redundant metrics."""
    return runs.metric_correlation(
        read_table(spark, data_dir, "training_runs"), metrics
    )


def top_runs(
    spark: SparkSession,
    data_dir: str,
    highest: Sequence[str] = (runs.PRIMARY_METRIC,),
    lowest: Sequence[str] = ("test_rmse",),
    count: int = 10,
    experiments: Sequence[str] = (),
) -> DataFrame:
    """List the best runs across experiments, with one ranking per metric in ``highest`` and ``lowest``."""
    training_runs = read_table(spark, data_dir, "training_runs")
    sort_specs = [(name, False) for name in highest] + [(name, True) for name in lowest]
    return union_all(
        runs.get_best_runs(training_runs, name, ascending, count, experiments)
        for name, ascending in sort_specs
    )


def compare_runs(
    spark: SparkSession,
    data_dir: str,
    metrics: Sequence[str] = runs.COMPARED_METRICS,
    params: Sequence[str] = runs.COMPARED_PARAMS,
    ascending: bool = False,
) -> DataFrame:
    """Build a comparison table of all active runs, ranked globally by the first metric."""
    return runs.side_by_side(
        read_table(spark, data_dir, "training_runs"), metrics, params, ascending
    )


def best_so_far(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each study's running best objective, to show when the search stopped improving."""
    return trials.compute_running_best(read_table(spark, data_dir, "tuning_trials"))


def best_trials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each study's trial counts, best score and best parameters."""
    return trials.get_best_trials(read_table(spark, data_dir, "tuning_trials"))


def parameter_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how much of the objective's variance each hyperparameter explains, per study."""
    return trials.parameter_importance(read_table(spark, data_dir, "tuning_trials"))
