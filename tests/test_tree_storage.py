"""Tests that models whose size scales with the data are stored once, compactly, and score without per-tree row copies."""

from pathlib import Path

import numpy as np
import pytest

from lintel.functions.arrays import compress, decompress
from lintel.models import tracking
from lintel.models.growing import MemoryLimits
from lintel.models.nodes import NodeTable
from lintel.models.settings import ModelConfig
from lintel.models.trees import TreeTrainer
from tests.support import assert_rows
from tests.test_deep_trees import FULLY_GROWN_PARAMS, make_rental_data


@pytest.mark.parametrize(
    "values", [[], [-0.0, np.inf, 0.1, np.nan], [-(2**63), 0, 2**63 - 1]]
)
def test_compression_is_lossless(values):
    values = np.array(values)
    assert decompress(compress(values), values.dtype).tobytes() == values.tobytes()


@pytest.mark.parametrize("rows_per_task", [1000, 100_000])
def test_large_forest_is_stored_once_and_matches_broadcast_predictions(
    spark, out, monkeypatch, rows_per_task
):
    data = make_rental_data(spark, 5000)
    config = ModelConfig("random_forest", FULLY_GROWN_PARAMS | {"n_trees": 20})
    baseline = TreeTrainer(data).fit(config)
    fitted = TreeTrainer(
        data, limits=MemoryLimits(rows_per_task, max_broadcast_nodes=2000)
    ).fit(config, out)
    fitted.save(spark, out)
    loaded = tracking.load_model(spark, out)

    assert fitted.nodes.bundles.inputFiles() and all(
        out in path for path in fitted.nodes.bundles.inputFiles()
    )
    assert sum(file.stat().st_size for file in Path(out).rglob("*.parquet")) < 25 * sum(
        loaded.nodes.tier_sizes
    )
    assert (
        loaded.nodes.rows.count()
        == sum(loaded.nodes.tier_sizes)
        == sum(baseline.nodes.tier_sizes)
        > 50_000
    )
    monkeypatch.setattr(
        NodeTable, "leaves", lambda *_: pytest.fail("Rows were copied for every tree.")
    )
    assert_rows(
        loaded.predict(data.rows), baseline.predict(data.rows), "flat", tolerance=0
    )
    scaled_df = baseline.scaler.transform(data.rows)
    assert_rows(
        *(
            model.for_standardized_features().predict(scaled_df)
            for model in (loaded, baseline)
        ),
        "flat",
        tolerance=0,
    )
