"""Histogram-based gradient boosting for binary classification, on a sample that fits in memory."""

from dataclasses import dataclass

import numpy as np

_MAX_BINS = 256


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


@dataclass(frozen=True)
class BoostingConfig:
    trees: int = 80
    depth: int = 4
    learning_rate: float = 0.2
    l2: float = 1.0
    feature_share: float = 0.5
    seed: int = 42


@dataclass(frozen=True)
class FlatTrees:
    """Complete binary trees as arrays with one row per tree. The children of node ``i`` are ``2i`` and ``2i + 1``.

    Node 1 is the root. A node that doesn't split has an infinite threshold, which sends every row left.
    """

    base: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def probability(self, feature_matrix: np.ndarray) -> np.ndarray:
        """Predict the positive-class probability of each row, traversing all trees at once, level by level."""
        n_trees, n_leaves = self.leaves.shape
        tree = np.arange(n_trees)
        node = np.ones((len(feature_matrix), n_trees), np.int64)
        for _ in range(n_leaves.bit_length() - 1):
            feature_values = np.take_along_axis(
                feature_matrix, self.features[tree, node], axis=1
            )
            node = 2 * node + (feature_values > self.thresholds[tree, node])
        return sigmoid(self.base + self.leaves[tree, node - n_leaves].sum(axis=1))


def _compute_bin_edges(column: np.ndarray) -> np.ndarray:
    """Compute upper bin edges, each midway between two observed values: half at quantiles, half at the widest gaps."""
    distinct = np.unique(column)
    quantile_idx = np.searchsorted(
        distinct, np.quantile(column, np.linspace(0, 1, _MAX_BINS // 2), method="lower")
    )
    lower_idx = np.union1d(
        quantile_idx, np.argsort(-np.diff(distinct))[: _MAX_BINS // 2 - 1]
    )
    lower_idx = lower_idx[lower_idx < len(distinct) - 1]
    return np.pad(
        (distinct[lower_idx] + distinct[lower_idx + 1]) / 2,
        (0, _MAX_BINS - len(lower_idx)),
        constant_values=np.inf,
    )


def _find_best_splits(
    bins: np.ndarray,
    node: np.ndarray,
    n_nodes: int,
    gradient: np.ndarray,
    hessian: np.ndarray,
    l2: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's best split feature (a row index into ``bins``) and the last bin of its left child."""
    histogram_idx = node * _MAX_BINS + bins
    left_gradient, left_hessian = (
        np.stack(
            [
                np.bincount(row, weights, n_nodes * _MAX_BINS).reshape(
                    n_nodes, _MAX_BINS
                )
                for row in histogram_idx
            ],
            1,
        ).cumsum(2)
        for weights in (gradient, hessian)
    )
    right_gradient = left_gradient[..., -1:] - left_gradient
    right_hessian = left_hessian[..., -1:] - left_hessian
    score = left_gradient**2 / (left_hessian + l2) + right_gradient**2 / (
        right_hessian + l2
    )
    gain = (score - score[..., -1:]).reshape(n_nodes, -1)
    feature, split_bin = np.divmod(gain.argmax(axis=1), _MAX_BINS)
    return feature, np.where(gain.max(axis=1) > 1e-9, split_bin, _MAX_BINS - 1)


def fit_trees(
    feature_matrix: np.ndarray,
    labels: np.ndarray,
    config: BoostingConfig = BoostingConfig(),
) -> FlatTrees:
    """Fit boosted trees, minimizing logistic loss with Newton steps. With no training rows, the model predicts 0.5."""
    shape = (config.trees if len(labels) else 0, 2**config.depth)
    base_margin = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    model = FlatTrees(
        base_margin, np.zeros(shape, np.int64), np.full(shape, np.inf), np.zeros(shape)
    )
    bin_edges = np.array([_compute_bin_edges(column) for column in feature_matrix.T])
    bins = np.array(
        [np.searchsorted(*pair) for pair in zip(bin_edges, feature_matrix.T)], np.uint8
    )
    margins = np.full(len(labels), base_margin)
    row_idx = np.arange(len(labels))
    rng = np.random.default_rng(config.seed)
    for features, thresholds, leaves in zip(
        model.features, model.thresholds, model.leaves
    ):
        probability = sigmoid(margins)
        gradient = probability - labels
        hessian = probability * (1 - probability)
        sampled_features = rng.permutation(len(bins))[
            : max(1, round(config.feature_share * len(bins)))
        ]
        node = np.zeros(len(labels), np.int64)
        for n_nodes in 2 ** np.arange(config.depth):
            best_idx, split_bin = _find_best_splits(
                bins[sampled_features], node, n_nodes, gradient, hessian, config.l2
            )
            feature = sampled_features[best_idx]
            features[n_nodes : 2 * n_nodes], thresholds[n_nodes : 2 * n_nodes] = (
                feature,
                bin_edges[feature, split_bin],
            )
            node = 2 * node + (bins[feature[node], row_idx] > split_bin[node])
        newton_step = np.bincount(node, gradient, len(leaves)) / (
            np.bincount(node, hessian, len(leaves)) + config.l2
        )
        leaves[:] = -config.learning_rate * newton_step
        margins += leaves[node]
    return model
