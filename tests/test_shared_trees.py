"""Tests that configs differing only in depth and tree count reuse the same trees for scoring."""

import pytest

from lintel.models import growing
from lintel.models.growing import MemoryLimits
from lintel.models.settings import ModelConfig
from lintel.models.trees import TreeTrainer
from tests.test_deep_trees import make_rental_data

SETTINGS = [
    *(ModelConfig("decision_tree", {"max_depth": depth}) for depth in (1, None, 2, 5)),
    *(
        ModelConfig("random_forest", {"n_trees": n, "max_depth": depth})
        for n, depth in ((1, 7), (2, 3), (1, 2), (2, 1))
    ),
]


@pytest.fixture(scope="module")
def scored_alone(spark) -> list[dict]:
    trainer = TreeTrainer(make_rental_data(spark, 600))
    return [trainer.cross_validate([config])[0].fold_scores for config in SETTINGS]


@pytest.mark.parametrize(
    ("limits", "n_tops"),
    [(MemoryLimits(), 0), (MemoryLimits(120), 6), (MemoryLimits(120, 3), 6)],
)
def test_trees_are_reused_across_depths_and_forest_sizes(
    spark, monkeypatch, scored_alone, limits, n_tops
):
    root_counts = []
    original_grow_top = growing.TreeGrower._grow_top

    def spy_grow_top(grower, model_group, samples, roots, tier):
        root_counts.append(len(roots) if tier == 0 else 0)
        return original_grow_top(grower, model_group, samples, roots, tier)

    monkeypatch.setattr(growing.TreeGrower, "_grow_top", spy_grow_top)
    trials = TreeTrainer(make_rental_data(spark, 600), limits=limits).cross_validate(
        SETTINGS
    )
    assert [trial.fold_scores for trial in trials] == [
        pytest.approx(scores, abs=1e-12) for scores in scored_alone
    ]
    assert all(scored_alone) and sum(root_counts) == n_tops
