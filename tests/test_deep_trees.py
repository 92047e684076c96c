"""Test fully grown trees and pruning against brute-force search and under tight memory limits."""

import itertools
import pickle
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import RDD, SparkContext

from lintel.housing import FEATURES
from lintel.models import splitting, tracking
from lintel.models.data import TrainingData
from lintel.models.growing import MemoryLimits
from lintel.models.settings import ModelConfig
from lintel.models.splitting import (
    BINS,
    LEAF,
    NODE_DTYPE,
    Branches,
    Candidates,
    Draws,
    Features,
)
from lintel.models.trees import TreeTrainer
from lintel.plans import training
from lintel.sources.tables import create_local_df, read_table
from tests.support import assert_rows, group_rows, load, collect_rows
from tests.test_linear_models import load_usable_rows
from tests.test_tree_models import held_out_r2

FULLY_GROWN_PARAMS = {"max_depth": None, "min_leaf": 1}
TIGHT_LIMITS = MemoryLimits(rows_per_task=100, max_top_nodes=7, max_broadcast_nodes=20)


def squared_error(values: np.ndarray, weights: np.ndarray) -> float:
    return float(weights @ (values - np.average(values, weights=weights)) ** 2)


@settings(deadline=None, max_examples=60, derandomize=True, database=None)
@given(
    st.integers(0, 10**6),
    st.integers(1, 200),
    st.sampled_from([2, 5, 1000]),
    st.integers(1, 3),
    st.integers(1, 3),
)
def test_splits_maximize_gain_and_leaves_are_pure_or_unsplittable(
    seed, n_rows, n_values, min_leaf, max_weight
):
    rng = np.random.default_rng(seed)
    values = rng.integers(0, n_values, (3, n_rows)) / n_values
    target = rng.integers(-n_values, n_values, n_rows)
    weight = rng.integers(1, max_weight + 1, n_rows)
    thresholds = np.tile(np.linspace(0, 1, BINS), (3, 1))
    root = np.zeros(1, NODE_DTYPE)
    root[["n_rows", "total", "max_depth", "min_leaf"]] = (
        weight.sum(),
        weight @ target,
        10**6,
        min_leaf,
    )
    samples = Draws(np.arange(n_rows), np.zeros(n_rows, int), weight, target)
    features = Features(values, thresholds)
    candidates = Candidates.of(thresholds, 3)
    nodes = splitting.grow_subtrees(
        splitting.opened(root), features, samples, candidates
    )

    def check_subtree(node_index: int, rows: np.ndarray) -> None:
        def split_rows(feature: int, threshold: float) -> list[np.ndarray]:
            return [
                rows[(values[feature, rows] > threshold) == is_right]
                for is_right in (False, True)
            ]

        def compute_gain(parts: list[np.ndarray]) -> float:
            return squared_error(target[rows], weight[rows]) - sum(
                squared_error(target[p], weight[p]) for p in parts
            )

        node = nodes[node_index]
        split_points = values[:, rows] if weight[rows].sum() <= BINS else thresholds
        splits = (
            split_rows(feature, threshold)
            for feature in range(3)
            for threshold in set(split_points[feature])
        )
        gains = [
            compute_gain(parts)
            for parts in splits
            if min(weight[part].sum() for part in parts) >= min_leaf
        ]
        assert (node["n_rows"], node["total"]) == (
            weight[rows].sum(),
            weight[rows] @ target[rows],
        )
        assert (node["feature"] == LEAF) == (not gains or np.ptp(target[rows]) == 0)
        if node["feature"] != LEAF:
            parts = split_rows(node["feature"], node["threshold"])
            assert (
                node["gain"] == pytest.approx(compute_gain(parts), abs=1e-6)
                and node["gain"] >= max(gains) - 1e-6
            )
            for child, part in zip(
                Branches.of_levels(nodes).children[node_index], parts
            ):
                check_subtree(child, part)

    check_subtree(0, np.arange(n_rows))


def make_rental_data(spark, n_rows: int, alike_every: int = 3) -> TrainingData:
    """Generate synthetic rental data in two folds. Some rows have identical features but different rents."""
    rng, rows = random.Random(3), []
    for flat_id in range(n_rows):
        area, floor = (
            (50.0, 1)
            if flat_id % alike_every == 0
            else (rng.uniform(20, 120), rng.randrange(6))
        )
        rows.append(
            {
                "flat": flat_id,
                "area": area,
                "floor": floor,
                "rent": area * (1 + floor / 9) + rng.gauss(0, 9),
            }
        )
    df = create_local_df(spark, rows, "flat long, area double, floor int, rent double")
    return TrainingData.from_table(df, ["area", "floor"], "rent", "flat", folds=2)


@pytest.fixture(scope="module")
def trainers(spark) -> tuple[TreeTrainer, TreeTrainer]:
    data = make_rental_data(spark, 600)
    return TreeTrainer(data), TreeTrainer(data, limits=TIGHT_LIMITS)


@pytest.mark.parametrize(
    "setting",
    [
        ModelConfig(
            "decision_tree", FULLY_GROWN_PARAMS | {"ccp_alpha": 0.4, "min_split": 3}
        ),
        ModelConfig(
            "random_forest", FULLY_GROWN_PARAMS | {"n_trees": 2, "max_features": 1}
        ),
        ModelConfig(
            "gradient_boosting", {"n_trees": 2, "max_depth": 4, "subsample": 0.9}
        ),
    ],
    ids=lambda setting: setting.model_type,
)
def test_memory_limits_do_not_change_trees_or_predictions(trainers, setting):
    baseline, tiered = (trainer.fit(setting) for trainer in trainers)
    df = trainers[0].data.rows

    assert len(baseline.nodes.tier_sizes) == 1 and len(tiered.nodes.tier_sizes) > 2
    assert_rows(
        tiered.nodes.rows,
        baseline.nodes.rows.drop("tier", "piece"),
        "node",
        tolerance=0,
    )
    assert_rows(tiered.predict(df), baseline.predict(df), "flat", tolerance=0)
    assert tiered.gains == pytest.approx(baseline.gains)


def test_splits_values_within_one_bin_regardless_of_memory_limits(spark):
    # Duplicates dominate the quantiles, so the rare values share one bin. No single split reduces error on the XOR rows.
    rows = [{"id": i, "x": 0.0, "z": 0.0, "y": 0.5} for i in range(20_000)]
    rows += [{"id": -i, "x": 1 + i / 1000, "z": 0.0, "y": i % 7} for i in range(1, 151)]
    rows += [
        {"id": 10**6 + i, "x": -1.0 - i % 2, "z": i // 2 % 2, "y": (i + i // 2) % 2}
        for i in range(400)
    ]
    df = create_local_df(
        spark, rows, "id long, x double, z double, y double"
    ).selectExpr("*", "'train' AS split")
    data = TrainingData.from_table(df, ["x", "z"], "y", "id")
    for limits in (MemoryLimits(), MemoryLimits(rows_per_task=15_000)):
        model = TreeTrainer(data, limits=limits).fit(
            ModelConfig("decision_tree", FULLY_GROWN_PARAMS)
        )
        assert model.predict(df).filter("abs(prediction - y) > 1e-9").isEmpty()


def test_max_collect_and_broadcast_size_is_constant_with_10x_rows(spark, monkeypatch):
    sizes = []
    collect = RDD.collect
    broadcast = SparkContext.broadcast

    def record_size(value):
        sizes.append(len(pickle.dumps(value)))
        return value

    def measure_payload_and_tree_size(n_rows: int) -> tuple[int, int]:
        data = make_rental_data(spark, n_rows, alike_every=100)
        sizes.clear()
        model = TreeTrainer(data, limits=MemoryLimits(1000, 3, 20)).fit(
            ModelConfig("decision_tree", FULLY_GROWN_PARAMS)
        )
        assert (
            model.predict(data.rows).filter("prediction IS NOT NULL").count() == n_rows
        )
        return max(sizes), sum(model.nodes.tier_sizes)

    monkeypatch.setattr(RDD, "collect", lambda self: record_size(collect(self)))
    monkeypatch.setattr(
        SparkContext,
        "broadcast",
        lambda self, value: broadcast(self, record_size(value)),
    )
    (small_bytes, small_nodes), (large_bytes, large_nodes) = map(
        measure_payload_and_tree_size, (1300, 13_000)
    )
    assert large_nodes > 9 * small_nodes and large_bytes == small_bytes < 3000


def test_boosting_avoids_a_job_per_iteration_when_rows_fit_in_one_task(spark, trainers):
    def count_jobs(n_trees: int) -> int:
        previous_job_id = max(spark.sparkContext.statusTracker().getJobIdsForGroup())
        trainers[0].fit(ModelConfig("gradient_boosting", {"n_trees": n_trees}))
        return (
            max(spark.sparkContext.statusTracker().getJobIdsForGroup())
            - previous_job_id
        )

    assert count_jobs(200) < 10


def test_pruning_selects_smallest_minimum_cost_subtree(spark):
    data = make_rental_data(spark, 40)
    trainer = TreeTrainer(data)
    train = collect_rows(data.rows.filter("split = 'train'"))
    nodes = {
        row["node"]: row
        for row in collect_rows(
            trainer.fit(ModelConfig("decision_tree", FULLY_GROWN_PARAMS)).nodes.rows
        )
    }
    (root,) = [node for node in nodes.values() if node["depth"] == 0]

    def enumerate_subtrees(
        node: dict, rows: list[dict], min_split: int
    ) -> list[tuple[int, float]]:
        subtrees = [(1, np.var([row["rent"] for row in rows]) * len(rows) / len(train))]
        if node["feature"] != LEAF and len(rows) >= min_split:
            rows_by_side = group_rows(
                rows,
                lambda row: row[data.features[node["feature"]]] > node["threshold"],
            )
            child_subtrees = (
                enumerate_subtrees(
                    nodes[node[side]], rows_by_side[side == "right"], min_split
                )
                for side in ("left", "right")
            )
            subtrees += [
                (a + b, x + y) for (a, x), (b, y) in itertools.product(*child_subtrees)
            ]
        return subtrees

    pruning_params = list(itertools.product([2, 5], [0, 0.3, 3, 30, 3000]))
    configs = [
        ModelConfig(
            "decision_tree",
            FULLY_GROWN_PARAMS | {"min_split": size, "ccp_alpha": alpha},
        )
        for size, alpha in pruning_params
    ]
    path = trainer.pruning_path(configs)
    for (min_split, alpha), actual in zip(pruning_params, path):
        expected = min(
            enumerate_subtrees(root, train, min_split),
            key=lambda tree: (tree[1] + alpha * tree[0], tree[0]),
        )
        assert actual == pytest.approx(expected)
    assert len({n_leaves for n_leaves, _ in path}) > 5


def test_trees_pruned_from_shared_tree_match_standalone_scores(trainers):
    stopping_params = [
        {"max_depth": None, "min_split": 20},
        {"max_depth": 3, "min_split": 2},
    ]
    ccp_config = ModelConfig("decision_tree", {"max_depth": None, "ccp_alpha": 5.0})
    configs = [
        *(
            ModelConfig("decision_tree", params | {"ccp_alpha": 0.0})
            for params in stopping_params
        ),
        ccp_config,
    ]
    baseline_trials, tiered_trials = (
        trainer.cross_validate(configs) for trainer in trainers
    )

    standalone_trials = trainers[0].cross_validate(
        [ModelConfig("decision_tree", params) for params in stopping_params]
    )
    for standalone, shared in zip(standalone_trials, baseline_trials):
        assert shared.fold_scores == pytest.approx(standalone.fold_scores, abs=1e-12)
    for baseline, tiered in zip(baseline_trials, tiered_trials):
        assert tiered.fold_scores == pytest.approx(baseline.fold_scores, abs=1e-12)
    train_df = trainers[0].data.rows.filter("split = 'train'")
    first_fold_df = train_df.selectExpr(
        "flat", "area", "floor", "rent", "if(fold = 0, 'test', 'train') AS split"
    )
    fold_trainer = TreeTrainer(
        TrainingData.from_table(first_fold_df, ["area", "floor"], "rent", "flat")
    )
    fold_trainer._thresholds = trainers[
        0
    ]._thresholds  # All folds share the quantiles of the full training set.
    assert baseline_trials[-1].fold_scores[0] == pytest.approx(
        fold_trainer.test_r2(fold_trainer.fit(ccp_config))
    )


def test_fully_grown_trees_memorize_training_data_and_load_in_new_session(
    spark, data_dir, out
):
    districts = {row["row_id"]: row for row in load_usable_rows(data_dir)}
    rows_by_type = group_rows(
        collect_rows(training.fit_fully_grown_trees(spark, data_dir, out)),
        lambda row: row["model_type"],
    )
    tree_rows = rows_by_type["decision_tree"]
    forest_rows = rows_by_type["random_forest"]
    train = [row for row in tree_rows if row["split"] == "train"]

    assert len(tree_rows) == len(forest_rows) == len(districts)
    for group in group_rows(
        train, lambda row: tuple(districts[row["row_id"]][name] for name in FEATURES)
    ).values():
        mean = np.mean([row["target"] for row in group])
        assert [row["prediction"] for row in group] == pytest.approx(
            [mean] * len(group), abs=1e-9
        )
    assert held_out_r2(tree_rows) > 0.3 and held_out_r2(forest_rows) > 0.65
    (run,) = [
        run
        for run in load(out, "training_runs")
        if run["model_type"] == "random_forest"
    ]
    assert (
        run["metrics"]["train_r2_score"] > 0.95
        and run["metrics"]["feature_importance_med_inc"] > 0.3
    )
    session = spark.newSession()
    loaded_model = tracking.load_model(session, run["tags"]["model_path"])
    scored_df = loaded_model.predict(
        training.load_district_data(session, data_dir).rows
    )
    assert_rows(
        scored_df,
        [
            {"row_id": row["row_id"], "prediction": row["prediction"]}
            for row in forest_rows
        ],
        tolerance=0,
    )
