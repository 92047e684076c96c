"""Tests for per-task memory usage during tree training. All data is synthetic."""

import tracemalloc
from collections.abc import Callable

import numpy as np
import pyarrow as pa

from lintel.models import growing, splitting
from lintel.models.planting import (
    DRAWS_PER_BATCH,
    MODEL_SPEC_DTYPE,
    Block,
    ModelGroup,
    Trees,
)
from lintel.models.splitting import BINS, NODE_DTYPE, Candidates, Draws, Features

THRESHOLDS = np.tile(np.linspace(0, 1, BINS), (8, 1))


def measure_peak_memory(func: Callable) -> tuple:
    tracemalloc.start()
    try:
        return func(), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_batched_split_evaluation_builds_same_tree_with_less_memory(monkeypatch):
    rng, n_rows = np.random.default_rng(1), 100_000
    features = Features(rng.random((8, n_rows)), THRESHOLDS)
    weight = rng.integers(1, 3, n_rows)
    target = (features.values.sum(axis=0) * 10**6).astype(np.int64)
    root = np.zeros(1, NODE_DTYPE)
    root[["n_rows", "total", "max_depth", "min_leaf"]] = (
        weight.sum(),
        weight @ target,
        30,
        10,
    )
    draws = Draws(np.arange(n_rows), np.zeros(n_rows, int), weight, target)

    def grow_tree() -> np.ndarray:
        nodes = splitting.grow_subtrees(
            splitting.opened(root), features, draws, Candidates.of(THRESHOLDS, 8)
        )
        return nodes[nodes["feature"] >= 0]

    batched_nodes, batched_peak_bytes = measure_peak_memory(grow_tree)
    monkeypatch.setattr(splitting, "_SPLITS_AT_ONCE", 10**9)
    unbatched_nodes, unbatched_peak_bytes = measure_peak_memory(grow_tree)
    assert (
        batched_nodes.tolist() == unbatched_nodes.tolist()
        and batched_peak_bytes < 0.9 * unbatched_peak_bytes
    )


def make_packed_rows(n_rows: int) -> bytes:
    rng = np.random.default_rng(2)
    keys = np.arange(n_rows)
    columns = {
        "key": keys,
        "fold": (keys % 5).astype(np.int32),
        "actual": keys / 2,
        "hash": keys,
        "target": keys,
    }
    table = pa.table(columns | {f"feature_{i}": rng.random(n_rows) for i in range(8)})
    return bytes(growing._serialize_batches(table.to_batches(10_000)))


def test_batched_sampling_matches_full_block_sampling():
    model_specs = np.zeros(1, MODEL_SPEC_DTYPE)
    model_specs[["n_trees", "rate", "subsample", "boosted"]] = 1, 0.1, 0.7, True
    group = ModelGroup(model_specs, np.zeros(1, int), THRESHOLDS)
    trees = Trees(*np.zeros((2, 1), int))
    block = Block.of(0, [make_packed_rows(100_000)], THRESHOLDS).for_team(group)
    block.sums[0] = np.arange(100_000)[::-1]

    batches = [np.vstack([*s.draws, s.seat]) for s in block.samples(group, trees)]
    unbatched = block.sample(group, trees)
    assert max(batch.shape[1] for batch in batches) <= DRAWS_PER_BATCH
    assert np.array_equal(
        np.hstack(batches), np.vstack([*unbatched.draws, unbatched.seat])
    )


def test_block_is_deserialized_without_extra_copy():
    serialized = make_packed_rows(100_000)
    block, peak_bytes = measure_peak_memory(
        lambda: Block.of(0, [serialized], THRESHOLDS)
    )
    table = pa.ipc.open_stream(serialized).read_all()

    assert np.array_equal(block.features.values, table.columns[5:]) and np.array_equal(
        block.target, table["target"]
    )
    assert pa.table(block.labels) == table.select([0, 1, 2]) and peak_bytes < 1.1 * len(
        serialized
    )
