"""Linear models: least squares, ridge, lasso and elastic net."""

import logging
import math
import operator
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import asdict, dataclass, replace
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    collect_list,
    count,
    covar_pop,
    first,
    get,
    isnotnull,
    isnull,
    lit,
    posexplode,
    sort_array,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lintel.functions.columns import named_struct, explode_structs
from lintel.functions.numbers import add_up
from lintel.models.data import TrainingData, require_features
from lintel.models.least_squares import MAX_ITERATIONS, Fit, Moments
from lintel.models.scoring import (
    AnyScore,
    HeldOutPredictions,
    is_squared_error,
    score_trials,
    resolve_scoring,
)
from lintel.models.settings import ModelConfig, Trial
from lintel.operators.preparation import Scaler
from lintel.session import ScratchDir
from lintel.sources.files import write_json
from lintel.sources.tables import create_local_df

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LinearModel:
    """A linear model with weights on the standardized scale and the scaler that standardizes its features."""

    setting: ModelConfig
    intercept: float
    weights: dict[str, float]
    scaler: Scaler
    converged: bool = True

    @classmethod
    def unscaled(cls, intercept: float, weights: dict[str, float]) -> "LinearModel":
        """Create a model for features that are already standardized."""
        return cls(ModelConfig("linear"), intercept, weights, Scaler.identity(weights))

    @classmethod
    def from_document(cls, document: dict) -> "LinearModel":
        return cls(
            **document
            | {
                "setting": ModelConfig(**document["setting"]),
                "scaler": Scaler(**document["scaler"]),
            }
        )

    @property
    def features(self) -> tuple[str, ...]:
        return tuple(self.weights)

    def for_standardized_features(self) -> "LinearModel":
        return replace(self, scaler=Scaler.identity(self.features))

    def predict(self, df: DataFrame, output_col: str = "prediction") -> DataFrame:
        """Add a prediction column, which is null unless all features are finite."""
        require_features(df, self.features)
        terms = (
            weight * self.scaler.standardized(name)
            for name, weight in self.weights.items()
        )
        return df.withColumn(output_col, add_up([lit(self.intercept), *terms]))

    def save(self, spark: SparkSession, folder: str) -> None:
        write_json(spark, f"{folder}/model.json", asdict(self))


def compute_moments(
    df: DataFrame, group_cols: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Compute a ``moments`` column per group, in the format ``Moments.from_columns`` expects.

    Each column is exploded into its own row and aggregated with the next half of the columns, wrapping around. A
    single aggregation over all pairs is too wide for code generation and several times slower.
    """
    paired_cols = [f"_value_{offset}" for offset in range(len(columns) // 2 + 1)]
    values = [col(name).cast("double") for name in columns]
    rotations = (
        named_struct(_column=i, **dict(zip(paired_cols, values[i:] + values)))
        for i in range(len(columns))
    )
    base_col = paired_cols[0]
    summary = named_struct(
        column=col("_column"),
        n=count("*"),
        mean=avg(base_col),
        low=F.min(base_col),
        high=F.max(base_col),
        covariances=array(
            *(covar_pop(base_col, paired_col) for paired_col in paired_cols)
        ),
    )
    summary_df = (
        df.select(*group_cols, explode_structs(rotations))
        .groupBy(*group_cols, "_column")
        .agg(summary.alias("summary"))
    )
    return summary_df.groupBy(*group_cols).agg(
        sort_array(collect_list("summary")).alias("moments")
    )


def compute_fold_moments(
    data: TrainingData, columns: Sequence[str]
) -> tuple[dict[int, Moments], Moments | None]:
    """Return the moments of each non-empty fold and of the test set."""
    fold_rows = compute_moments(data.rows, ["fold"], columns).collect()
    by_fold = {fold: Moments.from_columns(summaries) for fold, summaries in fold_rows}
    test_moments = by_fold.pop(None, None)
    return dict(sorted(by_fold.items())), test_moments


def merge_moments(moments: Iterable[Moments]) -> Moments | None:
    moments = list(moments)
    return reduce(operator.add, moments) if moments else None


def compute_test_r2(
    model, data: TrainingData, test_moments: Moments | None
) -> float | None:
    """Return the test set R-squared for any model type, or None if there are no test rows."""
    if test_moments is None:
        return None
    predictions_df = model.predict(data.rows.where(isnull("fold")))
    return test_moments.r2(
        predictions_df.agg(avg((col("prediction") - col(data.target)) ** 2)).first()[0]
    )


class LinearTrainer:
    """Fits, cross-validates and evaluates any number of linear model configs from a single pass over the data.

    A ``scoring`` metric that isn't based on squared error requires row-level ``held_out`` predictions. If
    ``use_scaling`` is False, penalties apply to the weights of the unscaled features.
    """

    def __init__(
        self, data: TrainingData, scoring: AnyScore = "r2", use_scaling: bool = True
    ):
        self.data = data
        self.scoring = resolve_scoring(scoring)
        self.use_scaling = use_scaling
        self.features = data.features
        self.folds, self.test = compute_fold_moments(
            data, [*data.features, data.target]
        )
        self.train = merge_moments(self.folds.values())

    def fit(self, config: ModelConfig) -> LinearModel:
        """Fit a model on the full training set."""
        fit = self._solve(self.train, config)
        means, scales, weights = (
            dict(zip(self.features, v.tolist()))
            for v in (fit.means, fit.scales, fit.weights)
        )
        return LinearModel(
            config, fit.intercept, weights, Scaler(means, scales), fit.converged
        )

    def test_scores(self, config: ModelConfig) -> dict[str, float]:
        """Return ``test_r2`` and ``test_rmse`` for a fit on the full training set; empty if there are no test rows."""
        if self.test is None:
            return {}
        mse = self.test.mse(self._solve(self.train, config))
        return {"test_r2": self.test.r2(mse), "test_rmse": math.sqrt(mse)}

    def test_r2(self, model: LinearModel) -> float | None:
        return self.test_scores(model.setting).get("test_r2")

    def _fold_fits(
        self, configs: Sequence[ModelConfig]
    ) -> tuple[dict[int, dict[int, Fit]], dict[int, Exception]]:
        """Return per-fold fits and errors, keyed by candidate. Scaling and fitting use only the other folds."""
        train_by_fold = {
            fold: merge_moments(m for other, m in self.folds.items() if other != fold)
            for fold in self.folds
        }
        fits, errors = {}, {}
        for candidate_id, config in enumerate(configs):
            try:
                fits[candidate_id] = {
                    fold: self._solve(moments, config)
                    for fold, moments in train_by_fold.items()
                }
            except ValueError as error:
                errors[candidate_id] = error
        return fits, errors

    def held_out(
        self, configs: Sequence[ModelConfig], _: ScratchDir | None = None
    ) -> HeldOutPredictions:
        """Return out-of-fold predictions for each config."""
        fits, errors = self._fold_fits(configs)
        coef_rows = (
            {"_candidate": candidate_id, "fold": fold, "_intercept": fit.intercept}
            | {
                "_means": fit.means.tolist(),
                "_slopes": (fit.weights / fit.scales).tolist(),
            }
            for candidate_id, by_fold in fits.items()
            for fold, fit in by_fold.items()
        )
        schema = "_candidate int, fold int, _intercept double, _means array<double>, _slopes array<double>"
        joined_df = self.data.rows.join(
            broadcast(create_local_df(self.data.rows.sparkSession, coef_rows, schema)),
            "fold",
        )
        terms = (
            get("_slopes", i) * (col(name) - get("_means", i))
            for i, name in enumerate(self.features)
        )
        actual = col(self.data.target).cast("double")
        predicted = add_up([col("_intercept"), *terms])
        predictions_df = joined_df.select(
            "_candidate", "fold", self.data.key, actual, predicted
        )
        return HeldOutPredictions(
            predictions_df.toDF("candidate", "fold", "key", "actual", "predicted"),
            errors,
        )

    def cross_validate(self, configs: Sequence[ModelConfig]) -> list[Trial]:
        """Score each fold with a model that was scaled and fitted on the other folds only."""
        if not is_squared_error(self.scoring):
            return score_trials(
                configs, self.held_out(configs), self.scoring, self.folds
            )
        (fits, errors), score = self._fold_fits(configs), self.scoring.score
        return [
            (
                Trial(
                    config,
                    {
                        fold: score(moments.mse(fits[candidate_id][fold]), moments)
                        for fold, moments in self.folds.items()
                    },
                )
                if candidate_id in fits
                else Trial.failed(config, errors[candidate_id])
            )
            for candidate_id, config in enumerate(configs)
        ]

    def _solve(self, moments: Moments | None, config: ModelConfig) -> Fit:
        if moments is None:
            raise ValueError("There are no usable train rows to fit on.")
        alpha = config.values.get("alpha", 0.0)
        l1_ratio = config.values.get("l1_ratio", 1.0)
        if not (alpha >= 0 and 0 <= l1_ratio <= 1):
            raise ValueError(
                "alpha must not be negative, and l1_ratio must lie from 0 to 1."
            )
        # Ridge defines its penalty relative to the sum of squared errors rather than the mean.
        l1, l2 = (
            (0.0, alpha / moments.n)
            if config.model_type == "ridge"
            else (alpha * l1_ratio, alpha * (1 - l1_ratio))
        )
        fit = moments.fit(l1, l2, scaled=self.use_scaling)
        if not fit.converged:
            log.warning(
                "%s hasn't converged after %d iterations.", config, MAX_ITERATIONS
            )
        return fit


def fit_ridge_per_segment(
    data: TrainingData, segment_col: str, alpha: float = 1.0
) -> DataFrame:
    """Fit a ridge model for each segment that has training rows.

    Return one row per segment and term, with its weight, mean and standard deviation. Rows are pre-aggregated into
    moments before the shuffle, so large segments don't cause skew. A segment whose values overflow during fitting
    gets null weights without failing the other segments.
    """
    terms = [*data.features, "intercept"]
    result_fields = StructType.fromDDL(
        "n_train long, n_test long, test_rmse double, terms array<array<double>>"
    )
    result_schema = StructType([data.rows.schema[segment_col], *result_fields])
    arrow_schema = to_arrow_schema(result_schema)

    def fit_segment(row: dict) -> dict:
        train = Moments.from_columns(row["train"])
        test = row["test"] and Moments.from_columns(row["test"])
        segment_counts = {
            segment_col: row[segment_col],
            "n_train": train.n,
            "n_test": test.n if test else 0,
        }
        try:
            fit = train.fit(l2=alpha / train.n)
        except ValueError:
            return segment_counts | {"terms": [None] * len(terms)}
        values = [*zip(fit.weights, fit.means, fit.scales), (fit.intercept, None, None)]
        return segment_counts | {
            "terms": values,
            "test_rmse": math.sqrt(test.mse(fit)) if test else None,
        }

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pylist(
                list(map(fit_segment, batch.to_pylist())), arrow_schema
            )

    def get_split_moments(split: str) -> Column:
        return first(
            when(col("split") == split, col("moments")), ignorenulls=True
        ).alias(split)

    return (
        compute_moments(
            data.rows, [segment_col, "split"], [*data.features, data.target]
        )
        .groupBy(segment_col)
        .agg(get_split_moments("train"), get_split_moments("test"))
        .where(isnotnull("train"))
        .mapInArrow(fit_partition, result_schema)
        .select("*", posexplode("terms").alias("index", "values"))
        .select(
            segment_col,
            get(lit(terms), "index").alias("term"),
            *(
                get("values", index).alias(name)
                for index, name in enumerate(("weight", "mean", "deviation"))
            ),
            "n_train",
            "n_test",
            "test_rmse",
        )
    )
