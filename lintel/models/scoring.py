"""Metrics that a hyperparameter search can maximize, based on a mean per-row loss or computed over a whole fold."""

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.evaluation import Evaluator
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, sqrt
from pyspark.sql.types import DoubleType, StructField, StructType

from lintel.functions.numbers import all_of
from lintel.models.least_squares import Moments
from lintel.models.settings import ModelConfig, Trial
from lintel.operators.metrics import residual
from lintel.operators.profiling import exact_quantile
from lintel.session import ScratchDir, run_concurrently
from lintel.sources import sinks
from lintel.sources.tables import create_local_df

FOLD_KEY = ["candidate", "fold"]
LOSS_SUMS_SCHEMA = "candidate int, fold int, loss_sum double, loss_count long"


class HeldOutPredictions(NamedTuple):
    """Out-of-fold predictions for candidates numbered from 0, and the errors of any that failed.

    ``predictions`` has the columns ``candidate``, ``fold``, the row's ``key``, ``actual`` and ``predicted``.
    """

    predictions: DataFrame
    errors: dict[int, Exception]


@dataclass(frozen=True)
class Scoring:
    """A per-row ``loss``, and a ``score`` computed from the mean loss and the held-out rows' moments."""

    loss: Callable[[np.ndarray, np.ndarray], np.ndarray]
    score: Callable[[float, Moments], float] = lambda loss, _: -loss

    @classmethod
    def mean_of(
        cls,
        metric_fn: Callable[[np.ndarray, np.ndarray], np.ndarray],
        higher_is_better: bool,
    ) -> "Scoring":
        """Create a scoring from the mean of a custom per-row metric of actual and predicted values."""
        return cls(metric_fn, lambda mean, _: mean if higher_is_better else -mean)


@dataclass(frozen=True)
class FoldScore:
    """A score that needs all ``actual`` and ``predicted`` values of a fold, such as a median or a rank correlation.

    ``measure`` takes a DataFrame of those values and the grouping columns that identify a fold. It returns the
    grouping columns and a ``score``, so the computation can stay distributed regardless of fold size.
    """

    measure: Callable[[DataFrame, Sequence[str]], DataFrame]
    higher_is_better: bool

    @classmethod
    def of_aggregate(
        cls, agg_fn: Callable[[Column, Column], Column], higher_is_better: bool
    ) -> "FoldScore":
        """Create a score from an aggregate function of the actual and predicted columns, such as ``F.corr``."""

        def compute_scores(
            predictions: DataFrame, group_cols: Sequence[str]
        ) -> DataFrame:
            score = agg_fn(col("actual"), col("predicted")).cast("double")
            return predictions.groupBy(*group_cols).agg(score.alias("score"))

        return cls(compute_scores, higher_is_better)

    @classmethod
    def of_error_quantile(cls, q: float) -> "FoldScore":
        """Create a score from an exact quantile of the absolute errors, interpolating between the nearest two."""
        return cls(
            lambda df, group_cols: exact_quantile(
                df, group_cols, F.abs(residual()), q, "score"
            ),
            False,
        )

    @classmethod
    def of_evaluator(cls, evaluator: Evaluator) -> "FoldScore":
        """Wrap an MLlib evaluator. It scores one DataFrame at a time, so predictions are written partitioned by fold."""
        label_col, prediction_col = (
            (
                evaluator.getOrDefault(f"{name}Col")
                if evaluator.hasParam(f"{name}Col")
                else name
            )
            for name in ("label", "prediction")
        )

        def evaluate_fold(predictions: DataFrame, fold: dict) -> dict:
            fold_df = predictions.filter(
                all_of(col(name).eqNullSafe(value) for name, value in fold.items())
            )
            return fold | {
                "score": evaluator.evaluate(
                    fold_df.select("actual", "predicted").toDF(
                        label_col, prediction_col
                    )
                )
            }

        def compute_scores(
            predictions: DataFrame, group_cols: Sequence[str]
        ) -> DataFrame:
            spark = predictions.sparkSession
            schema = predictions.select(*group_cols).schema.toNullable()
            with ScratchDir(spark) as scratch:
                pairs_df = predictions.select(*group_cols, "actual", "predicted")
                stored_df = sinks.write(
                    pairs_df, scratch.new_path(), partition_by=group_cols
                )
                folds = stored_df.select(*group_cols).distinct().collect()
                scores = run_concurrently(
                    spark,
                    (
                        partial(evaluate_fold, stored_df, fold.asDict())
                        for fold in folds
                    ),
                )
            return create_local_df(
                spark, scores, StructType([*schema, StructField("score", DoubleType())])
            )

        return cls(compute_scores, evaluator.isLargerBetter())

    def objective(self, score: float | None) -> float:
        """Return the score signed so that higher is better, or NaN if it is missing."""
        return math.nan if score is None else score if self.higher_is_better else -score


AnyScore = str | Scoring | FoldScore | Evaluator


def squared_error(actual: np.ndarray, predicted: np.ndarray) -> np.ndarray:
    return np.square(actual - predicted)


def absolute_error(actual: np.ndarray, predicted: np.ndarray) -> np.ndarray:
    return np.abs(actual - predicted)


def relative_error(actual: np.ndarray, predicted: np.ndarray) -> np.ndarray:
    return np.abs(actual - predicted) / np.maximum(np.abs(actual), np.finfo(float).eps)


FOLD_SCORES = {
    "median_ae": FoldScore.of_error_quantile(0.5),
    "p90_ae": FoldScore.of_error_quantile(0.9),
    "rmse": FoldScore.of_aggregate(
        lambda actual, predicted: sqrt(avg((actual - predicted) ** 2)), False
    ),
    "max_error": FoldScore.of_aggregate(
        lambda actual, predicted: F.max(F.abs(actual - predicted)), False
    ),
}

# Searches maximize their objective, so error metrics are negated.
SCORINGS = {
    "r2": Scoring(squared_error, lambda mse, moments: moments.r2(mse)),
    "neg_mse": Scoring(squared_error),
    "neg_rmse": Scoring(squared_error, lambda mse, _: -math.sqrt(mse)),
    "neg_mae": Scoring(absolute_error),
    "neg_mape": Scoring(relative_error, lambda fraction, _: -100 * fraction),
    **FOLD_SCORES,
}


def resolve_scoring(scoring: AnyScore) -> Scoring | FoldScore:
    if isinstance(scoring, Evaluator):
        return FoldScore.of_evaluator(scoring)
    if isinstance(scoring, str) and scoring not in SCORINGS:
        raise ValueError(
            f"Unknown scoring '{scoring}'; choose from {', '.join(SCORINGS)}."
        )
    return SCORINGS.get(scoring, scoring)


def is_squared_error(scoring: Scoring | FoldScore) -> bool:
    return isinstance(scoring, Scoring) and scoring.loss is squared_error


def _compute_mean_losses(
    predictions: DataFrame, loss_fn: Callable[[np.ndarray, np.ndarray], np.ndarray]
) -> DataFrame:
    if loss_fn is squared_error:
        return predictions.groupBy(*FOLD_KEY).agg(avg(residual() * residual()))

    def sum_batch_losses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            losses = loss_fn(
                batch["actual"].to_numpy(),
                batch["predicted"].to_numpy(zero_copy_only=False),
            )
            table = pa.table(
                batch.select(FOLD_KEY).append_column(
                    "loss", pa.array(losses.astype(float))
                )
            )
            yield from table.group_by(FOLD_KEY, False).aggregate(
                [("loss", "sum"), ("loss", "count")]
            ).to_batches()

    pairs_df = predictions.select(*FOLD_KEY, "actual", "predicted")
    return average_loss_sums(pairs_df.mapInArrow(sum_batch_losses, LOSS_SUMS_SCHEMA))


def average_loss_sums(loss_sums: DataFrame) -> DataFrame:
    """Compute the mean loss per candidate and fold from partial sums with schema ``LOSS_SUMS_SCHEMA``."""
    return loss_sums.groupBy(*FOLD_KEY).agg(F.sum("loss_sum") / F.sum("loss_count"))


def score_mean_losses(
    means: DataFrame, scoring: Scoring, folds: Mapping[int, Moments]
) -> dict[tuple[int, int], float]:
    """Convert mean losses to scores, keyed by candidate and fold."""
    return {
        (candidate, fold): scoring.score(mean, folds[fold])
        for candidate, fold, mean in means.collect()
        if mean is not None
    }


def score_folds(
    predictions: DataFrame, scoring: Scoring | FoldScore, folds: Mapping[int, Moments]
) -> dict[tuple[int, int], float]:
    """Score ``HeldOutPredictions.predictions`` per candidate and fold. Higher scores are better."""
    if isinstance(scoring, Scoring):
        return score_mean_losses(
            _compute_mean_losses(predictions, scoring.loss), scoring, folds
        )
    with ScratchDir(predictions.sparkSession) as scratch:
        scores = (
            scoring.measure(scratch.store(predictions.drop("key")), FOLD_KEY)
            .select(*FOLD_KEY, "score")
            .collect()
        )
    return {
        (candidate, fold): scoring.objective(score) for candidate, fold, score in scores
    }


def score_trials(
    configs: Sequence[ModelConfig],
    held_out: HeldOutPredictions,
    scoring: Scoring | FoldScore,
    folds: Mapping[int, Moments],
) -> list[Trial]:
    """Score the ``held_out`` predictions and return one trial per candidate."""
    return build_trials(
        configs,
        score_folds(held_out.predictions, scoring, folds),
        held_out.errors,
        folds,
    )


def build_trials(
    configs: Sequence[ModelConfig],
    scores: Mapping[tuple[int, int], float],
    errors: Mapping[int, Exception],
    folds: Mapping[int, Moments],
) -> list[Trial]:
    """Build one trial per candidate. A trial fails if it has an error or any fold lacks a finite score."""
    return [
        Trial.of(
            config,
            {
                fold: errors.get(candidate) or scores.get((candidate, fold), math.nan)
                for fold in folds
            },
        )
        for candidate, config in enumerate(configs)
    ]
