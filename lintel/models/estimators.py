"""Wrap custom MLlib estimators and their preprocessing stages as models that can be tuned and saved."""

import math
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import partial
from itertools import product

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.ml import Estimator, Pipeline, PipelineModel, Transformer
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    isnotnull,
    lit,
    posexplode,
    struct,
    when,
)

from lintel.functions.numbers import all_finite, finite_or_null
from lintel.models.data import TrainingData, require_features
from lintel.models.linear import compute_fold_moments, compute_test_r2
from lintel.models.scoring import AnyScore, score_folds, resolve_scoring
from lintel.models.settings import ModelConfig, Trial
from lintel.models.spaces import Choice, Range
from lintel.operators.preparation import Scaler
from lintel.session import checkpoint, run_concurrently, was_cancelled
from lintel.sources.files import write_json

_FIT_ERRORS = (ValueError, PySparkException, Py4JJavaError)


def assembled(features: Sequence[str]) -> list[Transformer]:
    return [VectorAssembler(inputCols=list(features), outputCol="features")]


@dataclass(frozen=True)
class ModelVariant:
    """A user-defined model type and its hyperparameter search ``ranges``.

    ``estimator`` is trained on the ``label`` column and receives the parameters it declares. ``preprocessing``
    receives the feature column names and the remaining parameters, and returns the stages that build the estimator's
    input. All stages are refitted for each fold.
    """

    name: str
    estimator: Estimator
    ranges: Mapping[str, Range | Choice] = field(default_factory=dict)
    preprocessing: Callable[..., Sequence[Estimator | Transformer]] = assembled

    def estimator_params(self, config: ModelConfig) -> dict:
        return {
            self.estimator.getParam(n): value
            for n, value in config.params.items()
            if self.estimator.hasParam(n)
        }

    def preprocessing_params(self, config: ModelConfig) -> dict:
        return {
            name: value
            for name, value in config.params.items()
            if not self.estimator.hasParam(name)
        }


@dataclass(frozen=True)
class EstimatorModel:
    setting: ModelConfig
    scaler: Scaler
    pipeline: PipelineModel
    takes_standardized: bool = False

    @classmethod
    def from_document(cls, document: dict, folder: str) -> "EstimatorModel":
        pipeline = PipelineModel.load(f"{folder}/pipeline")
        return cls(
            ModelConfig(**document["setting"]), Scaler(**document["scaler"]), pipeline
        )

    @property
    def features(self) -> tuple[str, ...]:
        return tuple(self.scaler.means)

    def for_standardized_features(self) -> "EstimatorModel":
        return replace(self, takes_standardized=True)

    def predict(self, df: DataFrame, output: str = "prediction") -> DataFrame:
        """Add a prediction column, which is null unless all features are finite."""
        require_features(df, self.features)
        input_cols = []
        for name, mean in self.scaler.means.items():
            value = (
                finite_or_null(name) * self.scaler.deviations[name] + mean
                if self.takes_standardized
                else finite_or_null(name)
            )
            input_cols.append(coalesce(value, lit(mean)).alias(name))
        scored_df = self.pipeline.transform(
            df.select(
                struct("*").alias("_row"),
                all_finite(self.features).alias("_complete"),
                *input_cols,
            )
        )
        row = col("_row").withField(output, when(col("_complete"), col("prediction")))
        return scored_df.select(row.alias("_row")).select("_row.*")

    def save(self, spark: SparkSession, folder: str) -> None:
        self.pipeline.save(f"{folder}/pipeline")
        write_json(
            spark,
            f"{folder}/model.json",
            {"setting": asdict(self.setting), "scaler": asdict(self.scaler)},
        )


class EstimatorTrainer:
    """Fits and cross-validates a ``ModelVariant``.

    Within a fold, configs with the same preprocessing reuse the fitted stages. They are passed to ``fitMultiple``
    together so that the estimator can share passes over the data, and are then scored in a single pass.
    """

    def __init__(
        self, data: TrainingData, variant: ModelVariant, scoring: AnyScore = "r2"
    ):
        self.data = data
        self.variant = variant
        self.scoring = resolve_scoring(scoring)
        self.folds, self._test = compute_fold_moments(data, [data.target])
        train_df = data.rows.filter(isnotnull("fold"))
        self._train = checkpoint(
            train_df.select("fold", *data.features, col(data.target).alias("label"))
        )

    def _preprocessing(self, config: ModelConfig, df: DataFrame) -> PipelineModel:
        stages = self.variant.preprocessing(
            self.data.features, **self.variant.preprocessing_params(config)
        )
        return Pipeline(stages=list(stages)).fit(df)

    def fit(self, config: ModelConfig) -> EstimatorModel:
        """Fit on the full training set."""
        preprocessor = self._preprocessing(config, self._train)
        model = self.variant.estimator.fit(
            preprocessor.transform(self._train), self.variant.estimator_params(config)
        )
        scaler = Scaler.fit(self._train, self.data.features)
        return EstimatorModel(
            config, scaler, PipelineModel([*preprocessor.stages, model])
        )

    def test_r2(self, model: EstimatorModel) -> float | None:
        return compute_test_r2(model, self.data, self._test)

    def _score_fold(
        self, configs: Sequence[ModelConfig], fold: int
    ) -> list[float | Exception]:
        """Return each config's score on ``fold``, or the error it raised. All configs must share their preprocessing."""
        train_df, validation_df = (
            self._train.filter((col("fold") == fold) == held_out)
            for held_out in (False, True)
        )
        try:
            preprocessor = self._preprocessing(configs[0], train_df)
            params = [self.variant.estimator_params(config) for config in configs]
            models = dict(
                self.variant.estimator.fitMultiple(
                    preprocessor.transform(train_df), params
                )
            )
            scored_df, output_cols = preprocessor.transform(validation_df), [
                f"_prediction_{i}" for i in range(len(configs))
            ]
            for i, output_col in enumerate(output_cols):
                scored_df = (
                    models[i]
                    .transform(scored_df)
                    .withColumnRenamed("prediction", output_col)
                )
            candidates = posexplode(array(*output_cols)).alias("candidate", "predicted")
            predictions = scored_df.select(
                "fold", col("label").alias("actual"), candidates
            )
            scores = score_folds(predictions, self.scoring, self.folds)
        except _FIT_ERRORS as error:
            if was_cancelled(error):
                raise
            if len(configs) == 1:
                return [error]
            mid = len(configs) // 2
            return self._score_fold(configs[:mid], fold) + self._score_fold(
                configs[mid:], fold
            )
        return [scores.get((i, fold), math.nan) for i in range(len(configs))]

    def cross_validate(self, configs: Sequence[ModelConfig]) -> list[Trial]:
        """Score each fold with a pipeline fitted on the other folds. A failing config does not affect the rest."""
        if len(self.folds) < 2:
            return [
                Trial.failed(config, ValueError("There are too few usable train rows."))
                for config in configs
            ]
        groups = defaultdict(list)
        scores = defaultdict(dict)
        for config in configs:
            groups[repr(self.variant.preprocessing_params(config))].append(config)
        tasks = list(product(groups.values(), self.folds))
        results = run_concurrently(
            self._train.sparkSession,
            (partial(self._score_fold, *task) for task in tasks),
        )
        for (group, fold), result in zip(tasks, results):
            for config, score in zip(group, result):
                scores[config.to_json()][fold] = score
        return [Trial.of(config, scores[config.to_json()]) for config in configs]
