"""Model selection using arbitrary fold-level metrics computed from stored out-of-fold predictions.

Fitting and scoring are separate steps. Predictions are written once, keyed by model type, candidate, fold and row.
Each metric, including any added later, is a single distributed computation over that table.
"""

from collections.abc import Mapping, Sequence
from dataclasses import asdict
from functools import partial

from pyspark.ml.evaluation import Evaluator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit

from lintel.functions.columns import alias_columns
from lintel.models import spaces, tracking
from lintel.models.data import TrainingData
from lintel.models.linear import LinearTrainer
from lintel.models.scoring import FOLD_SCORES, FoldScore, resolve_scoring
from lintel.models.settings import (
    LINEAR_TYPES,
    PENALIZED_TYPES,
    ModelConfig,
    Trial,
    best_of,
)
from lintel.models.studies import Trainer
from lintel.models.trees import TreeTrainer
from lintel.operators.joins import union_all
from lintel.plans.training import load_district_data
from lintel.session import ScratchDir, run_concurrently
from lintel.sources import sinks
from lintel.sources.files import read_json, write_json
from lintel.sources.tables import create_local_df

Scores = Mapping[str, str | FoldScore | Evaluator]
Candidates = Mapping[str, Sequence[ModelConfig]]

_FOLD_KEY_COLUMNS = ["model_type", "candidate_no", "fold"]
_REPORT_SCHEMA = """
    score_name string, model_type string, candidate_no int, params string, alpha double, l1_ratio double,
    cv_score double, is_best boolean, test_score double"""


def _resolve_fold_scores(scores: Scores) -> dict[str, FoldScore]:
    resolved = {name: resolve_scoring(score) for name, score in scores.items()}
    if invalid_names := [
        name for name, score in resolved.items() if not isinstance(score, FoldScore)
    ]:
        raise ValueError(
            f"{invalid_names} must be a FoldScore, an Evaluator or one of {', '.join(FOLD_SCORES)}."
        )
    return resolved


def _store_predictions(
    trainers: Mapping[str, Trainer], candidates: Candidates, folder: str
) -> DataFrame:
    spark = next(iter(trainers.values())).data.rows.sparkSession
    with ScratchDir(spark) as scratch:
        predictions = union_all(
            trainers[model_type]
            .held_out(configs, scratch)
            .predictions.withColumn("model_type", lit(model_type))
            for model_type, configs in candidates.items()
        )
        numbered = predictions.withColumn("candidate_no", col("candidate") + 1)
        columns = [*_FOLD_KEY_COLUMNS, "key", "actual", "predicted"]
        stored_predictions = sinks.write(
            numbered.select(*columns), f"{folder}/held_out_predictions"
        )
    serialized_candidates = {
        model_type: list(map(asdict, configs))
        for model_type, configs in candidates.items()
    }
    write_json(spark, f"{folder}/candidates.json", serialized_candidates)
    return stored_predictions


def _score_candidates(
    predictions: DataFrame, candidates: Candidates, score: FoldScore
) -> dict[str, list[Trial]]:
    """Return each model type's trials for one metric. Candidates that failed to fit have no predictions."""
    fold_scores = {
        (model_type, index + 1): {}
        for model_type, configs in candidates.items()
        for index in range(len(configs))
    }
    for model_type, candidate_no, fold, value in (
        score.measure(predictions, _FOLD_KEY_COLUMNS)
        .select(*_FOLD_KEY_COLUMNS, "score")
        .collect()
    ):
        fold_scores[model_type, candidate_no][fold] = score.objective(value)
    return {
        model_type: [
            Trial.of(config, fold_scores[model_type, candidate_no])
            for candidate_no, config in enumerate(configs, start=1)
        ]
        for model_type, configs in candidates.items()
    }


def _build_report_rows(
    name: str,
    score: FoldScore,
    studies: Mapping[str, list[Trial]],
    test_scores: Mapping[str, float],
):
    for model_type, trials in studies.items():
        best_trial = best_of(trials)
        for candidate_no, trial in enumerate(trials, start=1):
            yield trial.setting.params | {
                "score_name": name,
                "model_type": model_type,
                "candidate_no": candidate_no,
                "params": trial.setting.to_json(),
                "cv_score": trial.mean and score.objective(trial.mean),
                "is_best": trial is best_trial,
                "test_score": (
                    test_scores.get(model_type) if trial is best_trial else None
                ),
            }


def select_by_scores(
    data: TrainingData,
    candidates: Candidates,
    scores: Scores,
    output_dir: str | None = None,
) -> DataFrame:
    """Select each model type's best candidate for each metric in ``scores``, then refit, test and save it.

    Each metric defines whether higher or lower is better. Ties go to the earlier candidate, and test rows are not
    used for selection. The release contains ``held_out_predictions`` and one directory per metric with its trials
    and best models.
    """
    spark, scores = data.rows.sparkSession, _resolve_fold_scores(scores)
    trainer_classes = {
        name: LinearTrainer if name in LINEAR_TYPES else TreeTrainer
        for name in candidates
    }
    trainers_by_class = {
        trainer_cls: trainer_cls(data) for trainer_cls in set(trainer_classes.values())
    }
    trainers = {
        name: trainers_by_class[trainer_cls]
        for name, trainer_cls in trainer_classes.items()
    }

    def refit_and_predict(best_config: ModelConfig, folder: str) -> DataFrame:
        model = trainers[best_config.model_type].fit(best_config)
        model.save(spark, f"{folder}/models/{best_config.model_type}")
        scored = model.predict(data.rows.filter(isnull("fold")))
        columns = {
            "model_type": best_config.model_type,
            "actual": col(data.target),
            "predicted": col("prediction"),
        }
        return scored.select(*alias_columns(columns))

    def select_best_models(
        name: str, predictions: DataFrame, folder: str
    ) -> list[dict]:
        score = scores[name]
        studies = _score_candidates(predictions, candidates, scores[name])
        tracking.record_trials(
            spark,
            (t for trials in studies.values() for t in enumerate(trials, start=1)),
            folder,
        )
        test_predictions = [
            refit_and_predict(best_trial.setting, folder)
            for best_trial in filter(None, map(best_of, studies.values()))
        ]
        test_scores = (
            test_predictions
            and score.measure(union_all(test_predictions), ["model_type"])
            .select("model_type", "score")
            .collect()
        )
        return list(_build_report_rows(name, score, studies, dict(test_scores)))

    with sinks.new_release(spark, output_dir) as release_dir:
        predictions = _store_predictions(trainers, candidates, release_dir)
        selection_jobs = (
            partial(
                select_best_models, name, predictions, f"{release_dir}/scores/{name}"
            )
            for name in scores
        )
        reports = run_concurrently(spark, selection_jobs)
    return create_local_df(
        spark, (row for report in reports for row in report), _REPORT_SCHEMA
    )


def rescore(spark: SparkSession, output_dir: str, scores: Scores) -> DataFrame:
    """Rank the candidates from the latest selection in ``output_dir`` by additional ``scores``, without refitting."""
    releases = sinks.ReleaseStore(spark, output_dir)
    predictions = spark.read.parquet(releases.require("held_out_predictions"))
    serialized_candidates = read_json(spark, releases.require("candidates.json"))
    candidates = {
        model_type: [ModelConfig(**config) for config in configs]
        for model_type, configs in serialized_candidates.items()
    }
    reports = (
        _build_report_rows(
            name, score, _score_candidates(predictions, candidates, score), {}
        )
        for name, score in _resolve_fold_scores(scores).items()
    )
    return create_local_df(
        spark, (row for report in reports for row in report), _REPORT_SCHEMA
    ).drop("test_score")


def select_by_custom_scores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    scores: Sequence[str] = ("median_ae", "rmse"),
    model_types: Sequence[str] = PENALIZED_TYPES,
) -> DataFrame:
    """Store out-of-fold predictions for each grid candidate and select the best models by fold-level metrics.

    Median absolute error reflects a typical district, while squared error is dominated by the most expensive ones.
    """
    candidates = {
        model_type: spaces.expand_grid(model_type) for model_type in model_types
    }
    scores_by_name = {name: name for name in scores}
    return select_by_scores(
        load_district_data(spark, data_dir), candidates, scores_by_name, output_dir
    ).drop("params")
