"""Test that trees trained in a batch share shuffled rows and score the same as trees trained individually."""

import pytest
from pyspark import RDD, cloudpickle

from lintel.models import spaces
from lintel.models.growing import MemoryLimits
from lintel.models.settings import ModelConfig
from lintel.models.trees import TreeTrainer
from tests.test_deep_trees import make_rental_data


def measure_shuffle_bytes_per_row_and_tree(
    spark, monkeypatch, configs: list[ModelConfig], scoring: str = "r2"
) -> float:
    """Return cross-validation shuffle bytes per row and tree, asserting that scores match one-task-per-tree training."""
    data = make_rental_data(spark, 20_000, alike_every=100)
    partition_by = RDD.partitionBy
    shuffle_bytes = spark.sparkContext.accumulator(0)
    expected = TreeTrainer(data, scoring).cross_validate(configs)

    def record_size(pair: tuple) -> tuple:
        shuffle_bytes.add(len(cloudpickle.dumps(pair)))
        return pair

    monkeypatch.setattr(
        RDD,
        "partitionBy",
        lambda self, *args: partition_by(self.map(record_size), *args),
    )
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 2)
    trainer = TreeTrainer(data, scoring, MemoryLimits(rows_per_task=9000))
    for trial, baseline in zip(trainer.cross_validate(configs), expected, strict=True):
        assert baseline.fold_scores and trial.fold_scores == pytest.approx(
            baseline.fold_scores, abs=1e-12
        )
    n_trees = len(trainer.folds) * sum(
        config.values.get("n_trees", 1) for config in configs
    )
    return (
        shuffle_bytes.value / n_trees / sum(fold.n for fold in trainer.folds.values())
    )


def test_grid_search_trees_share_shuffled_rows(spark, monkeypatch):
    configs = spaces.expand_grid(
        "decision_tree", {"max_depth": [5, 7, 10, 15, 30], "min_leaf": [1, 2, 5, 10]}
    )
    assert measure_shuffle_bytes_per_row_and_tree(spark, monkeypatch, configs) < 15


def test_grid_search_trees_share_shuffled_rows_with_mae_scoring(spark, monkeypatch):
    configs = spaces.expand_grid(
        "decision_tree",
        {"max_depth": range(5, 15), "min_leaf": [1, 5], "max_features": [1]},
    )
    assert (
        measure_shuffle_bytes_per_row_and_tree(spark, monkeypatch, configs, "neg_mae")
        < 15
    )


def test_forest_trees_share_shuffled_rows_and_preaggregate_predictions(
    spark, monkeypatch
):
    assert (
        measure_shuffle_bytes_per_row_and_tree(
            spark, monkeypatch, [ModelConfig("random_forest", {"n_trees": 25})]
        )
        < 8
    )
