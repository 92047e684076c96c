"""The seven regressor types, their hyperparameters, and trial results."""

import json
import logging
import math
import statistics
from collections.abc import Iterable
from dataclasses import dataclass, field

log = logging.getLogger(__name__)

# Maximum tree depth in the default search spaces.
MAX_DEPTH = 30

# Supported hyperparameters and their defaults. ``max_features`` is the number sampled per split; None means all.
# A ``max_depth`` of None is unlimited. Nodes with fewer than ``min_split`` rows are not split, and pruning requires
# each leaf to reduce the mean squared error by more than ``ccp_alpha``.
DEFAULTS = {
    "linear": {},
    "ridge": {"alpha": 1.0},
    "lasso": {"alpha": 1.0},
    "elastic": {"alpha": 1.0, "l1_ratio": 0.5},
    "decision_tree": {
        "max_depth": 10,
        "min_leaf": 5,
        "min_split": 2,
        "max_features": None,
        "ccp_alpha": 0.0,
    },
    "random_forest": {
        "n_trees": 100,
        "max_depth": 10,
        "min_leaf": 1,
        "min_split": 2,
        "max_features": None,
        "bootstrap": True,
    },
    "gradient_boosting": {
        "n_trees": 100,
        "learning_rate": 0.1,
        "max_depth": 3,
        "min_leaf": 1,
        "min_split": 2,
        "subsample": 1.0,
    },
}
LINEAR_TYPES = ("linear", "ridge", "lasso", "elastic")
PENALIZED_TYPES = ("ridge", "lasso", "elastic")
TREE_TYPES = ("decision_tree", "random_forest", "gradient_boosting")


@dataclass(frozen=True)
class ModelConfig:
    """A model type and its hyperparameters (``params``). Indexing falls back to the defaults.

    A ``custom`` model type is user-defined, and its parameters are not validated.
    """

    model_type: str
    params: dict = field(default_factory=dict)
    custom: bool = False

    def __post_init__(self):
        if self.custom:
            return
        if self.model_type not in DEFAULTS:
            raise ValueError(
                f"Unknown model type '{self.model_type}'; choose from {', '.join(DEFAULTS)}."
            )
        supported = DEFAULTS[self.model_type]
        if unsupported := sorted(self.params.keys() - supported.keys()):
            raise ValueError(
                f"{self.model_type} doesn't support {unsupported}; it takes {sorted(supported)}."
            )

    @property
    def values(self) -> dict:
        return self.params if self.custom else DEFAULTS[self.model_type] | self.params

    def __getitem__(self, name: str):
        return self.values[name]

    def to_json(self) -> str:
        return json.dumps(self.params)


@dataclass(frozen=True)
class Trial:
    """A model config's held-out score per fold. A failed trial has an ``error`` and no scores."""

    setting: ModelConfig
    fold_scores: dict[int, float] = field(default_factory=dict)
    error: str | None = None

    @classmethod
    def of(
        cls, config: ModelConfig, fold_results: dict[int, float | Exception]
    ) -> "Trial":
        """Build a trial from per-fold results. It fails if any fold has an error or a non-finite score."""
        for fold, result in fold_results.items():
            if isinstance(result, Exception):
                return cls.failed(config, result)
            if not math.isfinite(result):
                return cls.failed(config, ValueError(f"Fold {fold} scored {result}."))
        return cls(config, fold_results)

    @classmethod
    def failed(cls, config: ModelConfig, error: Exception) -> "Trial":
        log.warning("Trial %s failed: %s", config, error)
        return cls(config, error=str(error))

    @property
    def mean(self) -> float | None:
        return statistics.fmean(self.fold_scores.values()) if self.fold_scores else None

    @property
    def std(self) -> float | None:
        return (
            statistics.pstdev(self.fold_scores.values()) if self.fold_scores else None
        )


def best_of(trials: Iterable[Trial]) -> Trial | None:
    """Return the trial with the highest mean score, or None if none succeeded. Ties go to the earliest trial."""
    return max(
        (trial for trial in trials if trial.fold_scores),
        key=lambda trial: trial.mean,
        default=None,
    )
