"""Tests for parallelism and memory usage in multi-pass tree training on data too large for a single task."""

import pytest

from lintel.models import growing, spaces
from lintel.models.growing import MemoryLimits
from lintel.models.scoring import score_trials
from lintel.models.settings import ModelConfig
from lintel.models.trees import TreeTrainer
from lintel.session import ScratchDir
from lintel.sources import sinks
from tests.support import assert_rows
from tests.test_deep_trees import make_rental_data


def test_multi_pass_training_creates_enough_blocks_to_use_available_cores():
    assert [
        MemoryLimits().n_blocks(n_rows, 12)
        for n_rows in (100_000, 100_001, 200_000, 2_000_000)
    ] == [1, 10, 12, 20]


def test_sums_use_one_byte_each_until_first_trees_are_added(spark, monkeypatch):
    data = make_rental_data(spark, 600)
    item_sizes = []
    original_advance = growing._TrainingState.advance
    configs = [ModelConfig("gradient_boosting", {"n_trees": 2, "max_depth": 5})]
    (expected,) = TreeTrainer(data).cross_validate(configs)

    def spy_advance(state, blocks) -> None:
        original_advance(state, blocks)
        item_sizes.append(blocks.values().map(lambda block: block.sums.itemsize).max())

    monkeypatch.setattr(growing._TrainingState, "advance", spy_advance)
    (trial,) = TreeTrainer(data, limits=MemoryLimits(rows_per_task=200)).cross_validate(
        configs
    )
    assert item_sizes == [1, 8, 8] and trial.fold_scores == pytest.approx(
        expected.fold_scores, abs=1e-12
    )


def test_histograms_are_aggregated_only_for_smaller_sibling(spark, monkeypatch):
    data = make_rental_data(spark, 3000, alike_every=100)
    row_counts = []
    original_ask = growing._ask
    config = ModelConfig("decision_tree", {"max_depth": 3})
    baseline_model = TreeTrainer(data).fit(config)

    def spy_ask(*args):
        histograms = original_ask(*args)
        row_counts.append(histograms[0, :, 0].sum())
        return histograms

    monkeypatch.setattr(growing, "_ask", spy_ask)
    multi_pass_model = TreeTrainer(data, limits=MemoryLimits(rows_per_task=500)).fit(
        config
    )
    assert_rows(
        multi_pass_model.nodes.rows, baseline_model.nodes.rows, "node", tolerance=0
    )
    assert len(row_counts) == 3 and max(row_counts[1:]) <= row_counts[0] / 2


def test_boosting_search_on_few_blocks_avoids_one_job_per_iteration(spark, monkeypatch):
    data = make_rental_data(spark, 600)
    get_job_ids = spark.sparkContext.statusTracker().getJobIdsForGroup
    param_grid = {"n_trees": [30], "subsample": [0.8], "learning_rate": [0.1, 0.2, 0.3]}
    configs = [
        *spaces.expand_grid("gradient_boosting", param_grid),
        ModelConfig("decision_tree", {"max_depth": 1}),
    ]
    expected = TreeTrainer(data).cross_validate(configs)

    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 2)
    trainer = TreeTrainer(data, limits=MemoryLimits(rows_per_task=200))
    previous_job_id = max(get_job_ids())
    for trial, baseline in zip(trainer.cross_validate(configs), expected, strict=True):
        assert baseline.fold_scores and trial.fold_scores == pytest.approx(
            baseline.fold_scores, abs=1e-12
        )
    assert max(get_job_ids()) - previous_job_id < 15


def test_mae_is_computed_without_materializing_predictions(spark, monkeypatch):
    trainer = TreeTrainer(
        make_rental_data(spark, 600), "neg_mae", MemoryLimits(rows_per_task=300)
    )
    configs = spaces.expand_grid("decision_tree", {"max_depth": [2, 6]})
    row_counts = []
    original_read = sinks.read_or_empty
    with ScratchDir(spark) as scratch:
        expected = score_trials(
            configs, trainer.held_out(configs, scratch), trainer.scoring, trainer.folds
        )

    def spy_read(*args):
        row_counts.append((df := original_read(*args)).count())
        return df

    monkeypatch.setattr(sinks, "read_or_empty", spy_read)
    for trial, baseline in zip(trainer.cross_validate(configs), expected, strict=True):
        assert baseline.fold_scores and trial.fold_scores == pytest.approx(
            baseline.fold_scores, abs=1e-12
        )
    assert row_counts == [len(configs) * len(trainer.folds) * 2]


def test_forest_training_limits_rounds_and_histogram_partitions(spark, monkeypatch):
    data = make_rental_data(spark, 1000)
    partition_counts = []
    original_grow_top = growing.TreeGrower._grow_top
    configs = [ModelConfig("random_forest", {"n_trees": 60, "max_depth": 8})]
    (expected,) = TreeTrainer(data).cross_validate(configs)

    def spy_grow_top(grower, model_group, samples, *args):
        partition_counts.append(samples.getNumPartitions())
        return original_grow_top(grower, model_group, samples, *args)

    monkeypatch.setattr(growing.TreeGrower, "_grow_top", spy_grow_top)
    monkeypatch.setattr(growing, "_NODES_PER_PASS", 100)
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 1)
    (trial,) = TreeTrainer(data, limits=MemoryLimits(rows_per_task=170)).cross_validate(
        configs
    )
    assert partition_counts == [2] and trial.fold_scores == pytest.approx(
        expected.fold_scores, abs=1e-12
    )


def test_decision_trees_store_sums_only_for_held_out_rows(spark, monkeypatch):
    data = make_rental_data(spark, 600)
    n_sums = []
    original_advance = growing._TrainingState.advance
    configs = spaces.expand_grid(
        "decision_tree", {"max_depth": [4], "min_leaf": [1, 9]}
    )
    expected = TreeTrainer(data).cross_validate(configs)

    def spy_advance(state, blocks) -> None:
        original_advance(state, blocks)
        n_sums.append(blocks.values().map(lambda block: block.sums.shape[1]).sum())

    monkeypatch.setattr(growing._TrainingState, "advance", spy_advance)
    trainer = TreeTrainer(data, limits=MemoryLimits(rows_per_task=200))
    for trial, baseline in zip(trainer.cross_validate(configs), expected, strict=True):
        assert baseline.fold_scores and trial.fold_scores == pytest.approx(
            baseline.fold_scores, abs=1e-12
        )
    assert max(n_sums) < 0.6 * sum(fold.n for fold in trainer.folds.values())
