"""Hyperparameter search spaces."""

import itertools
import math
import random
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np

from lintel.functions.hashing import SEED
from lintel.models.settings import DEFAULTS, MAX_DEPTH, ModelConfig


@dataclass(frozen=True)
class Range:
    """An inclusive range from ``low`` to ``high``. Values are integers if the bounds are integers."""

    low: float
    high: float
    log: bool = False

    def at(self, position: float) -> float:
        if self.log:
            value = self.low * (self.high / self.low) ** position
        else:
            value = self.low + (self.high - self.low) * position
        return (
            round(value)
            if isinstance(self.low, int)
            else min(max(value, self.low), self.high)
        )

    def points(self, count: int) -> list:
        """Return up to ``count`` evenly spaced values, for searches that need a discrete list."""
        return sorted({self.at(step / (count - 1)) for step in range(count)})


@dataclass(frozen=True)
class Choice:
    options: tuple

    def at(self, position: float):
        return self.options[
            min(int(position * len(self.options)), len(self.options) - 1)
        ]

    def points(self, _: int) -> list:
        return list(self.options)


# Parameter grids for grid search. With eight features, ``max_features`` of 2 and 3 correspond to sqrt and log2.
GRIDS = {
    "ridge": {"alpha": [0.01, 0.1, 1.0, 10.0, 100.0, 1000.0]},
    "lasso": {"alpha": [0.001, 0.01, 0.1, 1.0, 10.0, 100.0]},
    "elastic": {
        "alpha": [0.001, 0.01, 0.1, 1.0, 10.0],
        "l1_ratio": [0.1, 0.3, 0.5, 0.7, 0.9],
    },
    "decision_tree": {
        "max_depth": [3, 5, 7, 10, 15, MAX_DEPTH],
        "min_leaf": [1, 2, 5, 10],
        "max_features": [2, 3, 8],
    },
    "random_forest": {
        "n_trees": [50, 100, 200],
        "max_depth": [5, 10, 15, MAX_DEPTH],
        "min_leaf": [1, 2, 4],
        "max_features": [2, 3],
    },
    "gradient_boosting": {
        "n_trees": [50, 100, 200],
        "learning_rate": [0.01, 0.1, 0.2],
        "max_depth": [3, 5, 7],
        "min_leaf": [1, 2, 4],
    },
}

# Finer parameter grids for random search.
FINE_GRIDS = {
    "ridge": {"alpha": np.geomspace(0.001, 1000, 100).tolist()},
    "lasso": {"alpha": np.geomspace(0.0001, 100, 100).tolist()},
    "elastic": {
        "alpha": np.geomspace(0.0001, 10, 50).tolist(),
        "l1_ratio": np.linspace(0.1, 0.9, 20).tolist(),
    },
    "decision_tree": {
        "max_depth": [*range(3, 21), MAX_DEPTH],
        "min_leaf": range(1, 11),
        "max_features": [2, 3, 8],
    },
    "random_forest": {
        "n_trees": range(50, 301, 50),
        "max_depth": [*range(5, 21), MAX_DEPTH],
        "min_leaf": range(1, 11),
        "max_features": [2, 3],
        "bootstrap": [True, False],
    },
    "gradient_boosting": {
        "n_trees": range(50, 301, 25),
        "learning_rate": np.geomspace(0.001, 1, 20).tolist(),
        "max_depth": range(3, 11),
        "min_leaf": range(1, 11),
        "subsample": np.linspace(0.6, 1, 10).tolist(),
    },
}

# Parameter ranges for budgeted searches.
RANGES = {
    "ridge": {"alpha": Range(0.00001, 1000.0, log=True)},
    "lasso": {"alpha": Range(0.00001, 100.0, log=True)},
    "elastic": {
        "alpha": Range(0.00001, 100.0, log=True),
        "l1_ratio": Range(0.01, 0.99),
    },
    "decision_tree": {
        "max_depth": Range(3, 20),
        "min_leaf": Range(1, 10),
        "max_features": Choice((2, 3, 8)),
    },
    "random_forest": {
        "n_trees": Range(50, 300),
        "max_depth": Range(5, 20),
        "min_leaf": Range(1, 10),
        "max_features": Choice((2, 3)),
        "bootstrap": Choice((True, False)),
    },
    "gradient_boosting": {
        "n_trees": Range(50, 300),
        "learning_rate": Range(0.01, 0.3, log=True),
        "max_depth": Range(3, 10),
        "min_leaf": Range(1, 10),
        "subsample": Range(0.6, 1.0),
    },
}

# Parameters added to the grids, fine grids and ranges when ``pruning`` is enabled. Ensembles are not pruned.
PRUNING_GRID = {
    "min_split": [2, 5, 10, 20],
    "ccp_alpha": [step / 190 for step in range(20)],
}
PRUNING_FINE_GRID = PRUNING_GRID | {"min_split": range(2, 21)}
PRUNING_RANGES = {"min_split": Range(2, 20), "ccp_alpha": Range(0.0, 0.1)}


def with_pruning(
    model_type: str, spaces: Mapping[str, Mapping], pruning: Mapping
) -> dict:
    """Return a tree model's search space extended with the ``pruning`` parameters it supports.

    If ``max_depth`` is a sequence, ``MAX_DEPTH`` is replaced with None (unlimited).
    """
    space = spaces[model_type] | {
        name: values for name, values in pruning.items() if name in DEFAULTS[model_type]
    }
    if isinstance(space["max_depth"], Sequence):
        space["max_depth"] = [
            None if depth == MAX_DEPTH else depth for depth in space["max_depth"]
        ]
    return space


def setting(model_type: str, params: dict) -> ModelConfig:
    """Build a model config. An unknown model type with ``params`` is custom, as only the caller could supply them."""
    return ModelConfig(
        model_type, params, custom=bool(params) and model_type not in DEFAULTS
    )


def expand_grid(
    model_type: str, grid: Mapping[str, Sequence] | None = None
) -> list[ModelConfig]:
    """Return a config for every combination in the grid, with the last parameter varying fastest."""
    grid = GRIDS.get(model_type, {}) if grid is None else grid
    return [
        setting(model_type, dict(zip(grid, combination)))
        for combination in itertools.product(*grid.values())
    ]


def draws(
    model_type: str,
    count: int,
    seed: int = SEED,
    grid: Mapping[str, Sequence] | None = None,
) -> list[ModelConfig]:
    """Sample up to ``count`` configs from the grid without replacement."""
    if count < 2:
        raise ValueError("A random search needs at least 2 draws.")
    grid = FINE_GRIDS.get(model_type, {}) if grid is None else grid
    shape = [len(options) for options in grid.values()]
    flat_indices = random.Random(seed).sample(
        range(math.prod(shape)), min(count, math.prod(shape))
    )
    return [
        setting(
            model_type,
            {
                name: grid[name][i]
                for name, i in zip(grid, np.unravel_index(flat_idx, shape))
            },
        )
        for flat_idx in flat_indices
    ]
