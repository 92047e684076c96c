"""Test fold-level metrics against NumPy, and search timeouts that leave other Spark jobs running."""

import time
from functools import partial

import numpy as np
import pytest
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.regression import LinearRegression
from pyspark.sql.functions import col, regr_r2, sin, when

from lintel.models import tracking
from lintel.models.estimators import EstimatorTrainer, ModelVariant
from lintel.models.linear import LinearTrainer
from lintel.models.scoring import FoldScore
from lintel.models.settings import ModelConfig
from lintel.models.trees import TreeTrainer
from lintel.operators.profiling import exact_quantile
from lintel.plans import selection, training
from lintel.session import cancelled_at, run_concurrently
from lintel.sources import sinks
from tests.support import assert_rows, group_rows, load, collect_rows
from tests.test_linear_models import to_arrays, load_usable_rows

REFERENCE_SCORES = {
    "median_ae": lambda actual, predicted: np.median(np.abs(actual - predicted)),
    "rmse": lambda actual, predicted: np.sqrt(np.mean((actual - predicted) ** 2)),
    "mae": lambda actual, predicted: np.mean(np.abs(actual - predicted)),
}


@pytest.fixture(scope="module")
def ridge_score(data_dir):
    """Return a function that computes a ridge model's test score or mean cross-validation score."""
    rows = load_usable_rows(data_dir)

    def compute_score(metric: str, alpha: float, folds=range(5)) -> float:
        scores = []
        for fold in folds:
            (x_train, y_train), (x_test, y_test) = to_arrays(
                rows, set(range(5)) - {fold}
            ), to_arrays(rows, {fold})
            x_train, x_test = (
                (features - x_train.mean(axis=0)) / x_train.std(axis=0)
                for features in (x_train, x_test)
            )
            weights = np.linalg.solve(
                x_train.T @ x_train + alpha * np.eye(8), x_train.T @ y_train
            )
            scores.append(
                REFERENCE_SCORES[metric](y_test, y_train.mean() + x_test @ weights)
            )
        return np.mean(scores)

    return compute_score


def test_selects_best_model_per_metric_and_rescores_without_refitting(
    spark, data_dir, out, ridge_score, monkeypatch
):
    trials = collect_rows(selection.select_by_custom_scores(spark, data_dir, out))
    studies = group_rows(trials, lambda row: (row["score_name"], row["model_type"]))

    assert sum(map(len, studies.values())) == 74
    for (metric, model_type), rows in studies.items():
        (best_row,) = [row for row in rows if row["is_best"] or row["test_score"]]
        assert best_row == min(rows, key=lambda row: row["cv_score"])
        metric_dir = f"{sinks.ReleaseStore(spark, out).require('scores')}/{metric}"
        assert (
            tracking.load_model(spark, f"{metric_dir}/models/{model_type}").setting[
                "alpha"
            ]
            == best_row["alpha"]
        )
        if model_type == "ridge":
            assert [row["cv_score"] for row in rows] == pytest.approx(
                [ridge_score(metric, row["alpha"]) for row in rows]
            )
            assert best_row["test_score"] == pytest.approx(
                ridge_score(metric, best_row["alpha"], [None])
            )
            assert len(load(metric_dir, "tuning_trials")) == 37

    monkeypatch.delattr(LinearTrainer, "_solve")
    extra_metrics = {
        "mae": RegressionEvaluator(metricName="mae"),
        "correlation": FoldScore.of_aggregate(regr_r2, True),
    }
    ridge_rows = collect_rows(
        selection.rescore(spark, out, extra_metrics).filter("model_type = 'ridge'")
    )
    rescored = group_rows(ridge_rows, lambda row: row["score_name"])
    assert all(
        row["cv_score"] == pytest.approx(ridge_score("mae", row["alpha"]))
        for row in rescored["mae"]
    )
    for metric, choose in (("mae", min), ("correlation", max)):
        assert [row for row in rescored[metric] if row["is_best"]] == [
            choose(rescored[metric], key=lambda row: row["cv_score"])
        ]


def test_tree_and_custom_trainers_support_fold_level_metrics(
    spark, data_dir, ridge_score
):
    data = training.load_district_data(spark, data_dir)
    train_rows = [r for r in load_usable_rows(data_dir) if r["fold"] is not None]
    target, fold_ids = np.array([(row["target"], row["fold"]) for row in train_rows]).T
    (tree_result,) = TreeTrainer(data, "median_ae").cross_validate(
        [ModelConfig("decision_tree", {"min_split": 10**6})]
    )
    trainer = EstimatorTrainer(
        data, ModelVariant("own", LinearRegression()), "median_ae"
    )
    (custom_result,) = trainer.cross_validate([ModelConfig("own", custom=True)])

    mean_baseline_scores = {
        i: -np.median(abs(target[fold_ids == i] - target[fold_ids != i].mean()))
        for i in range(5)
    }
    assert tree_result.fold_scores == pytest.approx(mean_baseline_scores)
    assert custom_result.mean == pytest.approx(-ridge_score("median_ae", 0))


def test_quantiles_are_exact_for_large_tied_and_tiny_groups(spark):
    size_col = (
        when(col("id") < 2, "tiny")
        .when(col("id") % 2 == 0, "tied")
        .otherwise("large")
        .alias("size")
    )
    df = spark.range(30_002).select(
        size_col,
        when(size_col == "tied", col("id") % 4).otherwise(sin("id")).alias("x"),
    )
    groups = group_rows(collect_rows(df), lambda row: row["size"])
    for q in (0.5, 0.9):
        expected = [
            {"size": name, "found": np.quantile([r["x"] for r in group], q)}
            for name, group in groups.items()
        ]
        assert_rows(
            exact_quantile(df, ["size"], col("x"), q, "found"),
            expected,
            tolerance=1e-14,
        )


def sleep_in_spark(spark, seconds: float) -> None:
    sleep_expr = f"reflect('java.lang.Thread', 'sleep', id + {round(1000 * seconds)})"
    spark.range(1, numPartitions=1).selectExpr(sleep_expr).collect()


def test_deadline_cancels_only_its_own_jobs(spark):
    def run_with_deadline() -> None:
        with pytest.raises(TimeoutError), cancelled_at(spark, time.monotonic() + 0.5):
            run_concurrently(spark, [partial(sleep_in_spark, spark, 60)])

    start_time = time.monotonic()
    run_concurrently(spark, [run_with_deadline, partial(sleep_in_spark, spark, 2)])
    assert time.monotonic() - start_time < 20
