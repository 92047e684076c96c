"""Invariant and held-out accuracy tests for tree models, hyperparameter search and the training suite."""

import inspect
import json
import random
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql.functions import col, greatest, least, lit, xxhash64

from lintel.housing import FEATURES
from lintel.models import growing, spaces, tracking
from lintel.models.growing import MemoryLimits
from lintel.models.linear import LinearTrainer
from lintel.models.settings import TREE_TYPES, ModelConfig
from lintel.models.thresholds import quantile_thresholds
from lintel.models.trees import TreeTrainer
from lintel.plans import training
from lintel.sources.registry import Registry
from lintel.sources.tables import read_table
from tests.support import assert_rows, group_rows, load, make_tables, collect_rows
from tests.test_linear_models import load_usable_rows


def held_out_r2(predictions: list[dict]) -> float:
    target, predicted = np.array(
        [(r["target"], r["prediction"]) for r in predictions if r["split"] == "test"]
    ).T
    return 1 - np.mean((target - predicted) ** 2) / target.var()


@pytest.fixture(scope="module")
def planted(spark, tmp_path_factory) -> str:
    """Write a synthetic districts table and return its data directory.

    The target is piecewise linear in ``med_inc`` and a step function of ``latitude``; ``house_age`` is constant.
    """
    rng, rows = random.Random(9), []
    for row_id in range(800):
        row = {name: rng.uniform(-1, 1) for name in FEATURES} | {
            "row_id": row_id,
            "house_age": 7.0,
        }
        rows.append(
            row
            | {
                "target": 4 * abs(row["med_inc"])
                + (row["latitude"] > 0)
                + rng.gauss(0, 0.1)
            }
        )
    rows += [rows[0] | {"row_id": -1, "latitude": None}, rows[0] | {"row_id": -2}]
    return make_tables(tmp_path_factory.mktemp("planted"), districts=rows)


def test_decision_tree_predicts_leaf_means(spark, data_dir, out):
    predictions = collect_rows(training.fit_decision_tree(spark, data_dir, out))
    leaves = group_rows(
        (row for row in predictions if row["split"] == "train"),
        lambda row: row["prediction"],
    )

    assert len(predictions) == len(load_usable_rows(data_dir))
    assert {row["prediction"] for row in predictions} == set(leaves) and len(
        leaves
    ) <= 1024
    for prediction, rows in leaves.items():
        assert len(rows) >= 5 and prediction == pytest.approx(
            np.mean([row["target"] for row in rows])
        )
    (run,) = load(out, "training_runs")
    assert run["metrics"]["test_r2_score"] == pytest.approx(held_out_r2(predictions))
    assert held_out_r2(predictions) > 0.5


@pytest.mark.parametrize(
    ("job", "options"),
    [
        (training.fit_random_forest, {"n_trees": 10, "max_depth": 6}),
        (
            training.fit_gradient_boosting,
            {"n_trees": 12, "learning_rate": 0.4, "subsample": 0.8},
        ),
    ],
)
def test_ensembles_are_accurate_and_deterministic_without_test_leakage(
    spark, planted, tmp_path, out, job, options
):
    predictions = collect_rows(job(spark, planted, out, **options))
    expected = [
        {"row_id": row["row_id"], "prediction": row["prediction"]}
        for row in predictions
    ]
    assert held_out_r2(predictions) > 0.9

    masked_rows = [
        row | {"target": 0.0} if row["fold"] is None else row
        for row in reversed(load_usable_rows(planted))
    ]
    assert_rows(
        job(spark, make_tables(tmp_path / "changed", districts=masked_rows), **options),
        expected,
    )

    (run,) = load(out, "training_runs")
    loaded_model = tracking.load_model(spark, run["tags"]["model_path"])
    scored_df = loaded_model.predict(read_table(spark, planted, "districts"))
    assert_rows(scored_df, [*expected, {"row_id": -1, "prediction": None}])
    ranked_features = sorted(
        FEATURES, key=lambda name: -run["metrics"][f"feature_importance_{name}"]
    )
    assert ranked_features[:2] == ["med_inc", "latitude"]


@pytest.mark.parametrize(
    ("job", "floor"),
    [(training.fit_random_forest, 0.65), (training.fit_gradient_boosting, 0.68)],
)
def test_ensembles_meet_min_r2_and_beat_linear_baseline_on_larger_dataset(
    spark, sample_dir, job, floor
):
    small_dir, large_dir = (
        str(Path(sample_dir).with_name(name)) for name in ("sf0.01", "sf0.1")
    )
    linear_scores = LinearTrainer(
        training.load_district_data(spark, large_dir)
    ).test_scores(ModelConfig("linear"))
    assert held_out_r2(collect_rows(job(spark, small_dir))) >= floor
    assert held_out_r2(collect_rows(job(spark, large_dir))) > linear_scores["test_r2"]


def test_feature_importances_rank_informative_features_first(spark, planted):
    by_type = group_rows(
        collect_rows(training.tree_feature_importance(spark, planted)),
        lambda row: row["model_type"],
    )

    assert set(by_type) == set(TREE_TYPES)
    for rows in by_type.values():
        importances = {
            row["feature"]: row["importance"]
            for row in sorted(rows, key=lambda row: row["importance_rank"])
        }
        assert (
            list(importances)[:2] == ["med_inc", "latitude"]
            and list(importances.values()) == sorted(importances.values())[::-1]
        )
        assert importances["house_age"] == 0 and sum(
            importances.values()
        ) == pytest.approx(1)


def test_shared_passes_match_separate_fits_regardless_of_partitioning(spark, planted):
    data = training.load_district_data(spark, planted)
    configs = [
        ModelConfig("decision_tree", {"max_depth": 4}),
        ModelConfig(
            "gradient_boosting", {"n_trees": 3, "max_depth": 2, "subsample": 0.7}
        ),
        ModelConfig("random_forest", {"n_trees": 4, "max_depth": 3}),
    ]
    trainer = TreeTrainer(data)
    trials = trainer.cross_validate(configs)

    assert trials == [
        trial for config in configs for trial in trainer.cross_validate([config])
    ]
    for baseline, partitioned in zip(
        trials,
        TreeTrainer(data, limits=MemoryLimits(rows_per_task=19)).cross_validate(
            configs
        ),
    ):
        assert partitioned.fold_scores == pytest.approx(baseline.fold_scores, abs=1e-12)


def test_configs_are_trained_in_batches_to_stay_within_node_limit(
    spark, planted, monkeypatch
):
    data = training.load_district_data(spark, planted)
    top_node_batches = []
    original_grow_top = growing.TreeGrower._grow_top
    configs = [
        ModelConfig("decision_tree", {"max_depth": depth}) for depth in (2, 1, 1)
    ]
    expected = TreeTrainer(data).cross_validate(configs)

    def spy_grow_top(*args) -> np.ndarray:
        top_node_batches.append(original_grow_top(*args))
        return top_node_batches[-1]

    monkeypatch.setattr(growing.TreeGrower, "_grow_top", spy_grow_top)
    trials = TreeTrainer(
        data, limits=MemoryLimits(rows_per_task=150, max_top_nodes=64)
    ).cross_validate(configs)
    assert [trial.fold_scores for trial in trials] == [
        pytest.approx(t.fold_scores, abs=1e-12) for t in expected
    ]
    assert len(top_node_batches) == 2 and max(map(len, top_node_batches)) <= 64


@pytest.mark.parametrize("rows_per_task", [1000, 200_000])
def test_quantile_thresholds_use_all_rows(spark, rows_per_task):
    id_col = col("id").cast("double")
    columns = {
        "even": id_col,
        "rare": least(id_col, lit(40)),
        "tied": greatest(id_col, lit(125_000)),
    }
    df = spark.range(128_000).withColumns(
        columns | {"flat": lit(1.0), "_key": xxhash64("id")}
    )
    feature_names = [*columns, "flat"]
    assert dict(
        zip(
            feature_names,
            quantile_thresholds(
                df.repartition(3), feature_names, 128_000, rows_per_task
            ),
        )
    ) == {
        "even": [2000 * step + 0.5 for step in range(1, 64)],
        "rare": [value + 0.5 for value in range(40)],
        "tied": [125_000.5, 126_000.5],
        "flat": [],
    }


@pytest.mark.parametrize("model_type", TREE_TYPES)
def test_sampled_configs_are_distinct_and_within_grid(model_type):
    configs = spaces.draws(model_type, 50)

    assert len(
        {config.to_json() for config in configs}
    ) == 50 and configs == spaces.draws(model_type, 50)
    assert all(
        config[name] in values
        for config in configs
        for name, values in spaces.FINE_GRIDS[model_type].items()
    )


def test_rejects_unsupported_parameters():
    with pytest.raises(ValueError, match="ccp_alpha"):
        ModelConfig("random_forest", {"ccp_alpha": 0.1})
    with pytest.raises(ValueError, match="at least 2"):
        spaces.draws("decision_tree", 1)


def test_quick_suite_registers_accurate_decision_tree(spark, planted, out):
    comparison = collect_rows(training.train_quick_suite(spark, planted, out))
    (best_model,) = [row for row in comparison if row["selected"]]
    (run,) = [
        run
        for run in load(out, "training_runs")
        if run["model_type"] == "decision_tree"
    ]

    assert sorted(row["n_candidates"] for row in comparison) == [6, 6, 20]
    assert best_model["model_type"] == "decision_tree" and best_model["test_r2"] > 0.9
    expected_version = {"model_version": 1, "stage": "None", "run_id": run["run_id"]}
    assert_rows(Registry(spark, f"{out}/registry").versions(), [expected_version])


def test_quick_suite_raises_when_prepared_splits_are_missing(spark, planted, tmp_path):
    with pytest.raises(FileNotFoundError, match="feature_info"):
        training.train_quick_suite(spark, planted, prepared_dir=str(tmp_path))
