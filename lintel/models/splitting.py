"""Task-local split finding for many regression trees at once, one level at a time.

A node's split depends only on its rows and its path, never on how the rows are partitioned:

* A node with at most ``BINS`` rows evaluates every split between consecutive distinct values.
* A larger node evaluates the features' quantile thresholds, using histograms that can be summed across tasks.
* If none of those reduces the error, it falls back to the midpoint of each feature's range within the node.

Targets are scaled to large integers, so all sums are exact regardless of aggregation order.
"""

from collections.abc import Callable, Iterator
from functools import cached_property, partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from lintel.functions.arrays import sizes_to_offsets, mix64, find_run_offsets

BINS = 64
# Sentinel values of ``feature`` for a leaf and for a node that has not been split yet.
LEAF, OPEN = -1, -2

# ``node`` is a hash of the path from the root, and ``total`` the sum of the residuals. Children inherit the limits.
NODE_DTYPE = np.dtype(
    [(name, np.uint64) for name in ("node", "piece")]
    + [
        (name, np.int64)
        for name in ("n_rows", "total", "n_left", "left_total", "feature")
    ]
    + [(name, np.float64) for name in ("threshold", "gain")]
    + [
        (name, np.int32)
        for name in ("model", "depth", "max_depth", "min_leaf", "min_split")
    ],
    align=True,
)

# Bits per field of a packed sort key: node index, value rank and sample index.
KEY_BITS = 21
_SIBLING_BATCH_SIZE = 64
_SUBSETS = 4096
# Approximate number of candidate splits evaluated per batch, regardless of how many rows a task holds.
_SPLITS_AT_ONCE = 131_072


class Features:
    """Feature ``values``, one array per feature, and their ``bins`` as defined by ``thresholds``."""

    def __init__(
        self, values: np.ndarray, thresholds: np.ndarray, bins: np.ndarray | None = None
    ):
        if bins is None:
            bins = np.array(
                [
                    np.searchsorted(*pair).astype(np.uint8)
                    for pair in zip(thresholds, values)
                ]
            )
        self.values = values
        self.thresholds = thresholds
        self.bins = bins

    def take(self, rows: np.ndarray) -> "Features":
        return Features(
            self.values.take(rows, axis=1),
            self.thresholds,
            self.bins.take(rows, axis=1),
        )

    @cached_property
    def ranks(self) -> np.ndarray:
        ranks = np.empty(self.values.shape, np.int64)
        for feature, values in enumerate(self.values):
            ranks[feature] = np.unique(values, return_inverse=True)[1] << KEY_BITS
        return ranks


class Draws(NamedTuple):
    """Training samples as parallel arrays of row index, node index, sample weight and residual."""

    row: np.ndarray
    node: np.ndarray
    weight: np.ndarray
    residual: np.ndarray

    def take(self, places: np.ndarray) -> "Draws":
        return self._make(values.take(places) for values in self)

    def within(self, selected: np.ndarray, n_nodes: int) -> "Draws":
        """Filter to the samples in the ``selected`` nodes out of ``n_nodes``, and reindex those nodes from zero."""
        if len(selected) == n_nodes:
            return self
        index_map = np.full(n_nodes, -1)
        index_map[selected] = np.arange(len(selected))
        node = index_map.take(self.node)
        return self._replace(node=node).take(np.flatnonzero(node >= 0))


class Candidates(NamedTuple):
    """Split candidates: quantile ``thresholds`` per feature, and feature ``subsets``, of which each node uses one."""

    thresholds: np.ndarray
    subsets: np.ndarray

    @classmethod
    def of(cls, thresholds: np.ndarray, max_features: int) -> "Candidates":
        n_subsets = _SUBSETS if max_features < len(thresholds) else 1
        permutations = np.argsort(
            mix64(np.arange(n_subsets * len(thresholds))).reshape(n_subsets, -1)
        )
        return cls(thresholds, np.sort(permutations[:, :max_features]))

    def offered(self, nodes: np.ndarray) -> np.ndarray:
        return self.subsets.take(
            (nodes["node"] % len(self.subsets)).astype(np.int64), axis=0
        )


# Applies a statistics function to the selected nodes' samples, local or distributed, and to arrays with a row per node.
# Results are indexed by node along the second axis; partial results from tasks are merged with the given ufunc.
AggregateFn = Callable[..., np.ndarray]


def _gather_candidate_values(
    matrix: np.ndarray, draws: Draws, offered: np.ndarray
) -> np.ndarray:
    """Return one array per candidate feature, holding each sample's entry in ``matrix``."""
    if offered.shape[1] == len(matrix):
        return matrix.take(draws.row, axis=1)
    return matrix.take(
        (offered.T * matrix.shape[1]).take(draws.node, axis=1) + draws.row
    )


def _build_histograms(
    bins: np.ndarray, draws: Draws, n_nodes: int, width: int
) -> np.ndarray:
    counts, sums = histograms = np.zeros((2, n_nodes * len(bins) * width), np.int64)
    node_offsets = draws.node * (len(bins) * width)
    weighted_residuals = draws.weight * draws.residual
    for feature_pos, feature_bins in enumerate(bins):
        indices = node_offsets + feature_bins
        np.add.at(counts[feature_pos * width :], indices, draws.weight)
        np.add.at(sums[feature_pos * width :], indices, weighted_residuals)
    return histograms.reshape(2, n_nodes, len(bins), width)


def count_bins(features: Features, draws: Draws, offered: np.ndarray) -> np.ndarray:
    """Return weighted row counts and residual sums by node, candidate feature and bin."""
    return _build_histograms(
        _gather_candidate_values(features.bins, draws, offered),
        draws,
        len(offered),
        BINS,
    )


def _count_halves(
    features: Features, draws: Draws, offered: np.ndarray, middles: np.ndarray
) -> np.ndarray:
    goes_right = _gather_candidate_values(
        features.values, draws, offered
    ) > middles.T.take(draws.node, axis=1)
    return _build_histograms(goes_right, draws, len(offered), 2)


def _compute_node_ranges(
    features: Features, draws: Draws, offered: np.ndarray
) -> np.ndarray:
    """Return each node's negated minimum and maximum of every candidate feature, followed by the residual's."""
    values = np.vstack(
        [_gather_candidate_values(features.values, draws, offered), draws.residual]
    )
    bounds = np.full((2, len(values), len(offered)), -np.inf)
    for bound, signed_values in zip(bounds, (-values, values)):
        for maxima, column in zip(bound, signed_values):
            np.maximum.at(maxima, draws.node, column)
    return bounds.swapaxes(1, 2)


def _split_threshold(low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Return a threshold that separates ``low`` from ``high``, even if they are adjacent doubles."""
    midpoint = low / 2 + high / 2
    return np.where((low <= midpoint) & (midpoint < high), midpoint, low)


def _compute_split_gains(
    n_left: np.ndarray,
    centred_sum: np.ndarray,
    n_rows: np.ndarray,
    mean_frac: np.ndarray,
    min_leaf: np.ndarray,
):
    """Return each split's reduction in squared error, or a negative value if either child is too small.

    ``centred_sum`` is the sum of the left residuals after subtracting the floor of the node's mean from each.
    ``mean_frac`` is the fractional part of that mean.
    """
    n_right = n_rows - n_left
    too_small = np.minimum(n_left, n_right) < min_leaf
    gains = centred_sum - mean_frac * n_left
    gains *= gains
    gains *= np.where(
        too_small, 0, n_rows / np.maximum(n_left * n_right.astype(np.float64), 1)
    )
    gains -= too_small
    return gains


def _find_best_splits(
    nodes: np.ndarray, histograms: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Store each node's best split in place. Return its position in the feature subset and its last left bin."""
    n_left, left_sum = np.cumsum(histograms, axis=3).reshape(2, len(nodes), -1)
    n_rows = nodes["n_rows"][:, None]
    node_idx = np.arange(len(nodes))
    mean_floor, remainder = np.divmod(nodes["total"][:, None], n_rows)
    gains = _compute_split_gains(
        n_left,
        left_sum - mean_floor * n_left,
        n_rows,
        remainder / n_rows,
        nodes["min_leaf"][:, None],
    )
    best = gains.argmax(axis=1)
    nodes["gain"], nodes["n_left"], nodes["left_total"] = (
        values[node_idx, best] for values in (gains, n_left, left_sum)
    )
    feature_pos, bin_idx = np.divmod(best, histograms.shape[3])
    next_nonempty = (
        n_left.reshape(histograms.shape[1:])[node_idx, feature_pos]
        <= nodes["n_left"][:, None]
    ).sum(axis=1)
    return feature_pos, (bin_idx + next_nonempty - 1) // 2


def split_by_bins(
    level: np.ndarray,
    selected: np.ndarray,
    histograms: np.ndarray,
    candidates: Candidates,
    aggregate: AggregateFn,
):
    """Split the ``selected`` nodes of ``level`` using their ``count_bins`` histograms, or mark them as leaves."""
    nodes = level.take(selected)
    offered = candidates.offered(nodes)
    batch_size = max(1, _SPLITS_AT_ONCE // (offered.shape[1] * BINS))
    batches = (
        slice(start, start + batch_size) for start in range(0, len(nodes), batch_size)
    )
    feature_pos, last_left_bin = np.hstack(
        [_find_best_splits(nodes[batch], histograms[:, batch]) for batch in batches]
    )
    nodes["feature"] = offered[np.arange(len(nodes)), feature_pos]
    nodes["threshold"] = candidates.thresholds[nodes["feature"], last_left_bin]
    if (no_gain := nodes["gain"] <= 0).any():
        nodes[no_gain] = _split_at_midpoint(
            nodes[no_gain], selected[no_gain], offered[no_gain], aggregate
        )
    level.put(selected, nodes)


def _split_at_midpoint(
    nodes: np.ndarray, selected: np.ndarray, offered: np.ndarray, aggregate: AggregateFn
) -> np.ndarray:
    """Split impure nodes at a feature's midpoint, even for zero gain, as their children may then reduce the error."""
    negated_low, high = aggregate(_compute_node_ranges, np.maximum, selected, offered)
    midpoints = _split_threshold(-negated_low, high)[:, :-1]
    is_impure = -negated_low[:, -1] < high[:, -1]
    nodes["feature"] = LEAF
    if is_impure.any():
        feature_pos, _ = _find_best_splits(
            nodes, aggregate(_count_halves, np.add, selected, offered, midpoints)
        )
        nodes["feature"] = np.where(
            is_impure & (nodes["gain"] >= 0),
            offered[np.arange(len(nodes)), feature_pos],
            LEAF,
        )
        nodes["threshold"] = midpoints[np.arange(len(nodes)), feature_pos]
    return nodes


def _iter_node_batches(
    level: np.ndarray, selected: np.ndarray, draws: Draws, size: int
) -> Iterator[tuple[np.ndarray, Draws]]:
    """Yield the ``selected`` nodes and their samples in batches of about ``size`` samples."""
    draws = draws.within(selected, len(level))
    if len(draws.row) <= size:
        yield selected, draws
        return
    offsets = sizes_to_offsets(np.bincount(draws.node))
    batch_ids = (offsets[:-1] // size).astype(
        np.min_scalar_type(len(draws.row) // size)
    )
    order = np.argsort(batch_ids.take(draws.node), kind="stable")
    for start, end in pairwise(find_run_offsets(batch_ids)):
        batch_draws = draws.take(order[offsets[start] : offsets[end]])
        yield selected[start:end], batch_draws._replace(node=batch_draws.node - start)


def _split_by_values(
    level: np.ndarray,
    selected: np.ndarray,
    features: Features,
    draws: Draws,
    candidates: Candidates,
):
    """Split the ``selected`` nodes by exact search. One sort per candidate feature orders every node's samples."""
    nodes = level.take(selected)
    offered = candidates.offered(nodes)
    n_rows = nodes["n_rows"]
    keys = _gather_candidate_values(features.ranks, draws, offered)
    keys |= draws.node << 2 * KEY_BITS | np.arange(len(draws.row))
    keys.sort(axis=1)
    order = keys & (1 << KEY_BITS) - 1
    sizes = np.bincount(draws.node)
    starts = sizes_to_offsets(sizes)[:-1]
    repeat = partial(np.repeat, repeats=sizes)

    def cumsum_by_node(values: np.ndarray, totals: np.ndarray) -> np.ndarray:
        values[..., starts[1:]] -= totals[:-1]
        return np.cumsum(values, axis=-1, out=values)

    mean_floor, remainder = np.divmod(nodes["total"], n_rows)
    centred = (draws.weight * (draws.residual - mean_floor.take(draws.node))).take(
        order
    )
    is_impure = np.logical_or.reduceat(centred[0] != 0, starts)
    centred_sum = cumsum_by_node(centred, remainder)
    n_left = cumsum_by_node(
        (
            draws.weight.take(order)
            if n_rows.sum() > len(draws.row)
            else draws.weight.copy()
        ),
        n_rows,
    )
    gains = _compute_split_gains(
        n_left,
        centred_sum,
        repeat(n_rows),
        repeat(remainder / n_rows),
        repeat(nodes["min_leaf"]),
    )
    keys >>= KEY_BITS
    np.copyto(gains[:, :-1], -1, where=keys[:, :-1] == keys[:, 1:])

    max_gains = gains.max(axis=0)
    nodes["gain"] = np.maximum.reduceat(max_gains, starts)
    tied = np.flatnonzero(max_gains == repeat(nodes["gain"]))
    split_pos = tied.take(np.searchsorted(tied, starts))
    feature_pos = gains.take(split_pos, axis=1).argmax(axis=0)
    feature = offered[np.arange(len(nodes)), feature_pos]
    best = feature_pos * len(draws.row) + split_pos
    adjacent_values = (
        features.values[feature, draws.row.take(order.take(best + step, mode="clip"))]
        for step in (0, 1)
    )
    nodes["threshold"] = _split_threshold(*adjacent_values)
    nodes["n_left"] = n_left.take(best if n_left.ndim > 1 else split_pos)
    nodes["left_total"] = centred_sum.take(best) + mean_floor * nodes["n_left"]
    nodes["feature"] = np.where(is_impure & (nodes["gain"] >= 0), feature, LEAF)
    level.put(selected, nodes)


def opened(nodes: np.ndarray) -> np.ndarray:
    """Mark new nodes as open, or as leaves if they meet a stopping criterion."""
    can_split = (nodes["depth"] < nodes["max_depth"]) & (
        nodes["n_rows"] >= nodes["min_split"]
    )
    nodes["feature"] = np.where(
        can_split & (nodes["n_rows"] >= 2 * nodes["min_leaf"]), OPEN, LEAF
    )
    return nodes


def child_ids(ids: np.ndarray) -> np.ndarray:
    return mix64(ids[:, None] + np.array([1, 2], np.uint64))


def children(parents: np.ndarray) -> np.ndarray:
    """Return the left and right children of the split nodes, interleaved."""
    child_nodes = parents.repeat(2)
    child_nodes["node"] = child_ids(parents["node"]).ravel()
    child_nodes["depth"] += 1
    for field, left_field in (("n_rows", "n_left"), ("total", "left_total")):
        child_nodes[field][::2] = parents[left_field]
        child_nodes[field][1::2] -= parents[left_field]
    return opened(child_nodes)


def build_level_histograms(
    level: np.ndarray,
    selected: np.ndarray,
    parent_cache: tuple | None,
    candidates: Candidates,
    aggregate: AggregateFn,
):
    """Compute ``count_bins`` histograms for the ``selected`` nodes of ``level``.

    ``parent_cache``, if given, holds the previous level's histograms and the index of each sibling pair's parent in
    them. When all features are candidates, this enables histogram subtraction: only the smaller sibling is
    aggregated, and the larger one is derived from the parent.
    """
    if parent_cache is None or candidates.subsets.shape[1] < len(candidates.thresholds):
        return aggregate(
            count_bins, np.add, selected, candidates.offered(level.take(selected))
        )
    (parent_histograms, parent_idx), (pairs, pair_idx) = parent_cache, np.unique(
        selected // 2, return_inverse=True
    )
    smaller = 2 * pairs + level["n_rows"].reshape(-1, 2)[pairs].argmin(axis=1)
    histograms = build_level_histograms(
        level, smaller, None, candidates, aggregate
    ).take(pair_idx, axis=1)
    larger = np.flatnonzero(selected != smaller[pair_idx])
    for start in range(0, len(larger), _SIBLING_BATCH_SIZE):
        batch = larger[start : start + _SIBLING_BATCH_SIZE]
        histograms[:, batch] = parent_histograms.take(
            parent_idx[selected[batch] // 2], axis=1
        ) - histograms.take(batch, axis=1)
    return histograms


def grow_subtrees(
    roots: np.ndarray, features: Features, draws: Draws, candidates: Candidates
) -> np.ndarray:
    """Grow subtrees from ``roots`` and return their nodes in level order. ``draws`` must hold all their samples."""
    levels, draws, parent_cache = (
        [roots.copy()],
        draws.take(np.flatnonzero(draws.weight)),
        None,
    )
    draws_per_sort = max(BINS, _SPLITS_AT_ONCE // candidates.subsets.shape[1])

    def aggregate(
        stats_fn: Callable,
        _: np.ufunc,
        selected: np.ndarray,
        *per_node_args: np.ndarray,
    ) -> np.ndarray:
        return stats_fn(features, draws.within(selected, len(level)), *per_node_args)

    while (is_open := (level := levels[-1])["feature"] == OPEN).any():
        is_small = level["n_rows"] <= BINS
        if len(small_idx := np.flatnonzero(is_open & is_small)):
            for batch, batch_draws in _iter_node_batches(
                level, small_idx, draws, draws_per_sort
            ):
                _split_by_values(level, batch, features, batch_draws, candidates)
        if len(large_idx := np.flatnonzero(is_open & ~is_small)):
            histograms = build_level_histograms(
                level, large_idx, parent_cache, candidates, aggregate
            )
            split_by_bins(level, large_idx, histograms, candidates, aggregate)
        split_idx = np.flatnonzero(level["feature"] >= 0)
        levels.append(children(parents := level.take(split_idx)))
        if not (levels[-1]["feature"] == OPEN).any():
            break
        # A large node's parent is also large, so its histogram is always available.
        parent_cache = (
            (histograms, large_idx.searchsorted(split_idx)) if len(large_idx) else None
        )
        draws = draws.within(split_idx, len(level))
        values = features.values.take(
            (parents["feature"] * features.values.shape[1]).take(draws.node) + draws.row
        )
        draws = draws._replace(
            node=2 * draws.node + (values > parents["threshold"].take(draws.node))
        )
    return np.concatenate(levels, dtype=NODE_DTYPE)


def leaf_values(nodes: np.ndarray) -> np.ndarray:
    """Return each node's mean residual rounded to the nearest integer, or 0 for an empty node."""
    return (nodes["total"] + nodes["n_rows"] // 2) // np.maximum(nodes["n_rows"], 1)


class Branches(NamedTuple):
    """Tree nodes as arrays for traversal. A row goes to the right child if its value exceeds the threshold."""

    feature: np.ndarray
    threshold: np.ndarray
    children: np.ndarray

    @classmethod
    def of_levels(cls, nodes: np.ndarray) -> "Branches":
        """Build from nodes in level order, where the children of the n-th split are the n-th sibling pair."""
        n_splits = np.cumsum(nodes["feature"] >= 0)
        left_child = len(nodes) - 2 * (n_splits[-1] - n_splits + 1)
        return cls(
            nodes["feature"].copy(),
            nodes["threshold"].copy(),
            left_child[:, None] + [0, 1],
        )

    def walk(self, values: np.ndarray, row: np.ndarray, node: np.ndarray) -> np.ndarray:
        """Route each ``row`` of ``values`` from its ``node`` and return the first node not split in these arrays."""
        terminal_nodes, active = node.copy(), np.arange(len(node))
        offsets = self.feature * values.shape[1]
        while len(active):
            offset = offsets.take(node)
            if len(remaining := np.flatnonzero(offset >= 0)) < len(active):
                terminal_nodes[active] = node
                active, row, node, offset = (
                    array.take(remaining) for array in (active, row, node, offset)
                )
            node = self.children.take(
                2 * node + (values.take(offset + row) > self.threshold.take(node))
            )
        return terminal_nodes
