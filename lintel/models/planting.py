"""Blocks of training rows, and per-tree row sampling from those blocks."""

import math
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from lintel.functions.arrays import mix64, find_run_offsets
from lintel.models.splitting import (
    NODE_DTYPE,
    OPEN,
    Branches,
    Candidates,
    Draws,
    Features,
    leaf_values,
    opened,
)

# Training spec for one model. The model trains on all folds except ``held_out``, and predicts ``start`` plus
# ``rate`` times the sum of one leaf value per tree.
MODEL_SPEC_DTYPE = np.dtype(
    [
        (name, np.int64)
        for name in ("model", "held_out", "start", "n_trees", "max_features")
    ]
    + [(name, np.int32) for name in ("max_depth", "min_leaf", "min_split")]
    + [(name, np.float64) for name in ("rate", "subsample", "leaf_price")]
    + [(name, np.bool_) for name in ("boosted", "bootstrap")]
)

# Arrays of about this many draws fit in the CPU cache.
DRAWS_PER_BATCH = 24_000
# The number of times a row appears in a bootstrap sample follows a Poisson distribution with mean 1.
_POISSON_CDF = np.cumsum([1 / (math.e * math.factorial(k)) for k in range(12)])
# Bit offsets within a draw ID, which packs from low to high: row index, owner (a tree or a model), block number.
OWNER_SHIFT, BLOCK_SHIFT = 26, 42


def decode_draw_ids(draw_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return (draw_ids & (1 << BLOCK_SHIFT) - 1) >> OWNER_SHIFT, draw_ids & (
        1 << OWNER_SHIFT
    ) - 1


def _bootstrap_counts(uniforms: np.ndarray) -> np.ndarray:
    """Return each row's bootstrap count. Four comparisons resolve most rows faster than a binary search."""
    counts = sum((uniforms > bound).view(np.uint8) for bound in _POISSON_CDF[:4])
    tail_idx = np.flatnonzero(counts == 4)
    counts.put(tail_idx, np.searchsorted(_POISSON_CDF, uniforms.take(tail_idx)))
    return counts


class Trees(NamedTuple):
    """Trees trained together. ``member`` is the model's index in its group, ``number`` the tree's in its model."""

    member: np.ndarray
    number: np.ndarray

    def portions(self, n_rows: int) -> Iterator[tuple[int, "Trees"]]:
        """Split the trees into batches, each paired with the index of its first tree."""
        step = max(1, DRAWS_PER_BATCH // n_rows)
        return (
            (i, self._make(field[i : i + step] for field in self))
            for i in range(0, len(self.member), step)
        )


class TreeConsumers(NamedTuple):
    """For each tree in a ``Trees`` batch, a ``member`` of the model group that uses it to ``depth``, or -1 if none."""

    member: np.ndarray
    depth: np.ndarray


class ModelGroup(NamedTuple):
    """Models trained together. They have the same ``max_features``, and either all or none are boosted.

    Models with the same ID in ``families`` differ only in tree depth and tree count, and are stored contiguously,
    deepest first. Each shared tree is trained once, for the first model that needs it; the others reuse it,
    truncated to their own depth.
    """

    recipes: np.ndarray
    families: np.ndarray
    thresholds: np.ndarray

    @property
    def boosted(self) -> bool:
        return bool(self.recipes["boosted"][0])

    @property
    def is_random(self) -> bool:
        """Whether any model uses hash-based row sampling (bootstrapping or subsampling)."""
        return bool(
            self.recipes["bootstrap"].any() or self.recipes["subsample"].min() < 1
        )

    def candidates(self) -> Candidates:
        return Candidates.of(self.thresholds, self.recipes["max_features"][0])

    def rounds(
        self, batch_size: int, tree_slice: slice = slice(None)
    ) -> Iterator[Trees]:
        """Split the trees in ``tree_slice`` into training rounds of about ``batch_size`` trees.

        A boosted tree depends on the previous one, so boosted models get one round per boosting iteration.
        """
        tree_numbers = np.arange(self.recipes["n_trees"].max())[tree_slice]
        tree_idx, model_idx = np.nonzero(
            tree_numbers[:, None] < self.recipes["n_trees"]
        )
        unique_idx = find_run_offsets(tree_idx, self.families[model_idx])[:-1]
        sections = (
            find_run_offsets(tree_idx[unique_idx])[1:-1]
            if self.boosted
            else math.ceil(len(unique_idx) / max(batch_size, 1))
        )
        return (
            Trees(model_idx[batch], tree_numbers[tree_idx[batch]])
            for batch in np.array_split(unique_idx, sections)
        )

    def readers(self, trees: Trees) -> list[TreeConsumers]:
        """Return all models that use the given trees, deepest first."""
        consumers = []
        family_ends = self.families.searchsorted(self.families[trees.member], "right")
        for offset in range((family_ends - trees.member).max()):
            model_idx = np.minimum(trees.member + offset, family_ends - 1)
            uses_tree = (trees.member + offset < family_ends) & (
                trees.number < self.recipes["n_trees"][model_idx]
            )
            if uses_tree.any():
                consumers.append(
                    TreeConsumers(
                        np.where(uses_tree, model_idx, -1),
                        self.recipes["max_depth"][model_idx],
                    )
                )
        return consumers

    def roots(
        self, trees: Trees, n_rows: np.ndarray | int = 0, totals: np.ndarray | int = 0
    ) -> np.ndarray:
        roots = np.zeros(len(trees.member), NODE_DTYPE)
        roots["node"] = roots["piece"] = mix64(trees.number)
        roots["n_rows"], roots["total"] = n_rows, totals
        for name in ("model", "max_depth", "min_leaf", "min_split"):
            roots[name] = self.recipes[name][trees.member]
        return opened(roots)


class Sample(NamedTuple):
    """Draws from the rows of ``features``. Draws with weight 0 are used only for prediction.

    ``seat`` holds each draw's ID, which encodes its block, tree index and row, or -1 if its leaf value isn't needed.
    """

    features: Features
    draws: Draws
    seat: np.ndarray

    def leaves(
        self, nodes: np.ndarray, consumers: Iterable[TreeConsumers]
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each consumer, yield the IDs and leaf values of the draws that reach one of its leaves in ``nodes``.

        The owner encoded in the yielded draw IDs is the consuming model rather than the tree.
        """
        pending = np.flatnonzero(self.seat >= 0)
        values = leaf_values(nodes)
        end_idx = Branches.of_levels(nodes).walk(
            self.features.values, self.draws.row[pending], self.draws.node[pending]
        )
        tree_idx, _ = decode_draw_ids(draw_ids := self.seat.take(pending))
        splits = np.flatnonzero(nodes["feature"] >= 0)
        depths = nodes["depth"]
        is_resolved = nodes["feature"] != OPEN
        n_roots = len(nodes) - 2 * len(splits)
        for consumer in consumers:
            model_idx = consumer.member.take(tree_idx)
            max_depth = consumer.depth.take(tree_idx)
            too_deep = np.flatnonzero(depths[end_idx] > max_depth)
            while len(too_deep := too_deep[end_idx[too_deep] >= n_roots]):
                end_idx[too_deep] = parents = splits.take(
                    (end_idx[too_deep] - n_roots) >> 1
                )
                too_deep = too_deep[depths[parents] > max_depth[too_deep]]
            at_leaf = (
                (model_idx >= 0)
                & is_resolved.take(end_idx)
                & (depths[end_idx] <= max_depth)
            )
            yield (draw_ids + (model_idx - tree_idx << OWNER_SHIFT))[
                at_leaf
            ], values.take(end_idx)[at_leaf]


class Block(NamedTuple):
    """A block of training rows, with the running ``sums`` of their leaf values for each model in a group.

    ``labels`` holds each row's ``key``, ``fold`` and ``actual`` target. All sampling is based on the key ``hashes``.
    Non-boosted models need sums only for their held-out fold; ``places`` holds each row's index within that fold.
    """

    number: int
    labels: pa.RecordBatch
    hashes: np.ndarray
    target: np.ndarray
    features: Features
    sums: np.ndarray | None = None
    places: np.ndarray | None = None

    @classmethod
    def of(
        cls, block_id: int, streams: Iterable[bytes | pa.Buffer], thresholds: np.ndarray
    ) -> "Block":
        """Build a block from Arrow IPC streams with columns in the order: labels, hash, scaled target, features."""
        batches = [batch for stream in streams for batch in pa.ipc.open_stream(stream)]
        labels = pa.concat_batches([batch.select([0, 1, 2]) for batch in batches])
        hashes, target, *features = zip(
            *([column.to_numpy() for column in batch.columns[3:]] for batch in batches)
        )
        values = np.empty((len(features), len(labels)))
        for chunks, feature_values in zip(features, values):
            np.concatenate(chunks, out=feature_values)
        hashes = np.concatenate(hashes).view(np.uint64)
        target = np.concatenate(target)
        return cls(block_id, labels, hashes, target, Features(values, thresholds))

    def for_team(self, team: ModelGroup, dtype: type = np.int64) -> "Block":
        if team.boosted:
            return self._replace(
                sums=np.zeros((len(team.recipes), len(self.target)), dtype)
            )
        folds = self.labels["fold"].to_numpy()
        fold_positions = np.zeros(len(self.target), np.int32)
        for fold in np.unique(team.recipes["held_out"]):
            rows = np.flatnonzero(folds == fold)
            fold_positions[rows] = np.arange(len(rows))
        return self._replace(
            sums=np.zeros((len(team.recipes), fold_positions.max() + 1), dtype),
            places=fold_positions,
        )

    def sample(
        self,
        team: ModelGroup,
        trees: Trees,
        first_root: int = 0,
        row_slice: slice = slice(None),
    ) -> Sample:
        specs = team.recipes[trees.member][:, None]
        rows = np.arange(*row_slice.indices(len(self.target)))
        is_held_out = self.labels["fold"].to_numpy()[row_slice] == specs["held_out"]
        weight = (~is_held_out).astype(np.int64)
        if specs["bootstrap"].any() or specs["subsample"].min() < 1:
            uniforms = (
                mix64(self.hashes[row_slice] + mix64(trees.number)[:, None]) >> 11
            ) * 2.0**-53
            weight *= uniforms < specs["subsample"]
            if specs["bootstrap"].any():
                weight *= np.where(specs["bootstrap"], _bootstrap_counts(uniforms), 1)
        residual = self.target[row_slice] - specs["start"]
        if team.boosted:
            residual -= np.rint(
                specs["rate"] * self.sums[trees.member, row_slice]
            ).astype(np.int64)
        roots = np.arange(first_root, first_root + len(specs))
        needs_leaf = is_held_out | team.boosted
        draw_ids = np.where(
            needs_leaf,
            (self.number << BLOCK_SHIFT) + (roots[:, None] << OWNER_SHIFT) + rows,
            -1,
        )
        used_idx = np.flatnonzero(needs_leaf | (weight > 0))
        draws = Draws(
            np.tile(rows, len(specs)), roots.repeat(len(rows)), weight, residual
        )
        return Sample(self.features, draws.take(used_idx), draw_ids.take(used_idx))

    def samples(self, team: ModelGroup, trees: Trees) -> Iterator[Sample]:
        """Yield all draws for the trees in batches of at most ``DRAWS_PER_BATCH``, regardless of block size."""
        for first_root, tree_batch in trees.portions(len(self.target)):
            for start in range(0, len(self.target), DRAWS_PER_BATCH):
                yield self.sample(
                    team, tree_batch, first_root, slice(start, start + DRAWS_PER_BATCH)
                )

    def add(self, draw_ids: np.ndarray, values: np.ndarray) -> None:
        model_idx, row_idx = decode_draw_ids(draw_ids)
        sum_idx = row_idx if self.places is None else self.places.take(row_idx)
        np.add.at(
            self.sums.reshape(-1), model_idx * self.sums.shape[1] + sum_idx, values
        )

    def held_out(self, team: ModelGroup) -> Iterator[pa.RecordBatch]:
        """Yield the labels of each model's held-out rows, with ``model`` and ``leaf_sum`` columns appended."""
        for spec, sums in zip(team.recipes, self.sums):
            if len(
                rows := np.flatnonzero(
                    self.labels["fold"].to_numpy() == spec["held_out"]
                )
            ):
                labels = self.labels.take(rows).append_column(
                    "model", pa.array(np.full(len(rows), spec["model"]))
                )
                yield labels.append_column(
                    "leaf_sum",
                    pa.array(sums[rows] if team.boosted else sums[: len(rows)]),
                )
