"""Evaluate fitted models and persist their runs, trials, artifacts and registered versions."""

import hashlib
import math
from collections.abc import Iterable, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, desc, when

from lintel.functions.text import sanitize_model_name
from lintel.housing import FEATURE_HEADERS
from lintel.models.data import TrainingData
from lintel.models.estimators import EstimatorModel
from lintel.models.linear import LinearModel
from lintel.models.settings import LINEAR_TYPES, ModelConfig, Trial
from lintel.models.trees import TreeModel
from lintel.operators import versions
from lintel.operators.metrics import ERROR_MEASURES, measure
from lintel.operators.runs import TUNED_PREFIX
from lintel.sources import sinks
from lintel.sources.files import read_json
from lintel.sources.registry import RUN_LEDGER, Registry
from lintel.sources.tables import SCHEMAS, create_local_df, table_path

Model = LinearModel | TreeModel | EstimatorModel

EXPERIMENT = "house_prices"

_TRIALS_SCHEMA = f"{SCHEMAS['tuning_trials']}, fold_scores map<int,double>"


def compute_split_metrics(
    predictions: DataFrame, data: TrainingData
) -> dict[str, float]:
    """Compute error metrics for ``prediction`` per split, keyed by run metric name, such as ``test_r2_score``."""
    pairs = predictions.select(
        "split", col(data.target).alias("actual"), col("prediction").alias("predicted")
    )
    split_metrics = (
        measure(pairs, ["split"])
        .select("split", *ERROR_MEASURES)
        .withColumnRenamed("r2", "r2_score")
    )
    return {
        f"{row.split}_{name}": row[name]
        for row in split_metrics.collect()
        for name in split_metrics.columns[1:]
        if row[name] is not None
    }


def build_run_record(
    model: Model,
    model_path: str,
    metrics: dict[str, float],
    trial: Trial | None = None,
    search_type: str | None = None,
    experiment: str = EXPERIMENT,
) -> dict:
    """Build the ``training_runs`` record for a saved model. ``search_type`` is the tuning method, if any."""
    config, now = model.setting, datetime.now(UTC)
    params = {
        "model_type": config.model_type,
        "n_features": len(model.features),
        **config.values,
    }
    params["hyperparameter_optimization"] = search_type is not None
    if search_type:
        params |= {
            "search_type": search_type,
            **{TUNED_PREFIX + k: v for k, v in config.params.items()},
        }
    if trial and trial.fold_scores:
        metrics = metrics | {"cv_r2_mean": trial.mean, "cv_r2_std": trial.std}
    return {
        "run_id": hashlib.sha256(model_path.encode()).hexdigest()[:32],
        "experiment_name": experiment,
        "run_name": f"{config.model_type}_{now:%Y%m%d_%H%M%S}",
        "model_type": config.model_type,
        "start_time": now,
        "active": True,
        "params": _stringify_values(params),
        "metrics": metrics | importance_metrics(model),
        "tags": {"model_path": model_path},
    }


def importance_metrics(model: Model) -> dict[str, float]:
    importances = model.importances() if isinstance(model, TreeModel) else {}
    return {
        f"feature_importance_{name}": importance
        for name, importance in importances.items()
    }


def save_run(model: Model, data: TrainingData, path: str, **run_kwargs) -> dict:
    """Save a model, evaluate it on both splits, and return its run record.

    ``run_kwargs`` are passed to ``build_run_record``.
    """
    model.save(data.rows.sparkSession, path)
    return build_run_record(
        model, path, compute_split_metrics(model.predict(data.rows), data), **run_kwargs
    )


def record_runs(spark: SparkSession, runs: Iterable[dict], output_dir: str) -> None:
    runs_df = create_local_df(spark, runs, SCHEMAS["training_runs"])
    sinks.append_new_rows(runs_df, table_path(output_dir, "training_runs"), ["run_id"])


def record_trials(
    spark: SparkSession, trials: Iterable[tuple[int, Trial]], folder: str
) -> None:
    """Append numbered trials to the folder's ``tuning_trials`` table, using the model type as the study name."""
    rows = (
        {
            "study": trial.setting.model_type,
            "trial_no": trial_no,
            "params": _stringify_values(trial.setting.params),
            "objective": -math.inf if trial.error else trial.mean,
            "fold_scores": trial.fold_scores,
        }
        for trial_no, trial in trials
    )
    trials_df = create_local_df(spark, rows, _TRIALS_SCHEMA)
    sinks.append(trials_df.coalesce(1), table_path(folder, "tuning_trials"))


def load_trials(spark: SparkSession, folder: str, study: str) -> dict[int, Row]:
    """Load the trials that ``record_trials`` wrote for one study, keyed by trial number."""
    trials_df = sinks.read_or_empty(
        spark, table_path(folder, "tuning_trials"), _TRIALS_SCHEMA
    )
    return {
        row.trial_no: row for row in trials_df.filter(col("study") == study).collect()
    }


def restore_trial(config: ModelConfig, row: Row) -> Trial:
    """Restore a recorded trial of ``config``. If fold scores are missing, use the mean score as a single fold."""
    if row.params != _stringify_values(config.params):
        raise ValueError(
            f"Trial {row.trial_no} of '{row.study}' belongs to another search; use a new output folder."
        )
    if row.objective is None or not math.isfinite(row.objective):
        return Trial(config, error="It failed in an earlier run.")
    return Trial(config, row.fold_scores or {0: row.objective})


def load_model(spark: SparkSession, folder: str) -> Model:
    document = read_json(spark, f"{folder}/model.json")
    if document["setting"].get("custom"):
        return EstimatorModel.from_document(document, folder)
    if document["setting"]["model_type"] in LINEAR_TYPES:
        return LinearModel.from_document(document)
    return TreeModel.from_document(spark, document, folder)


def _build_version_entry(model: Model, run: dict, tags: Sequence[str]) -> dict:
    metric_tags = _stringify_values(
        {
            versions.METRIC_TAG_PREFIX + metric: value
            for metric, value in run["metrics"].items()
        }
    )
    entry = {
        "run_id": run["run_id"],
        "tags": dict(tag.partition("=")[::2] for tag in tags)
        | run["tags"]
        | metric_tags,
    }
    if isinstance(model, LinearModel):
        weights = {
            FEATURE_HEADERS.get(feature, feature): weight
            for feature, weight in model.weights.items()
        }
        entry |= {"intercept": model.intercept, "weights": weights}
    return entry


def register_models(
    registry: Registry,
    name: str,
    model_runs: Sequence[tuple[Model, dict]],
    promote: bool = False,
    description: str | None = None,
    tags: Sequence[str] = (),
) -> list[Row]:
    """Idempotently register models and their runs as the next versions of ``name``, with tags like ``team=north``.

    The registry also stores the runs for lineage tracking. ``description`` applies only to a new model name.
    With ``promote``, a single model is promoted to Production, and the highest existing Production version is
    archived. Returns each model's ``model_name``, ``model_version`` and ``archived_version``.
    """
    if promote and len(model_runs) != 1:
        raise ValueError("Only one model can be promoted at a time.")
    common_fields = {
        "model_name": name,
        "created_at": datetime.now(UTC),
        "description": description,
        "status": "READY",
    }
    common_fields["stage"] = versions.PRODUCTION if promote else versions.UNSTAGED
    rows = (
        common_fields | _build_version_entry(*pair, tags) | {"listed": i}
        for i, pair in enumerate(model_runs)
    )
    entries = create_local_df(
        registry.spark,
        rows,
        f"{SCHEMAS['model_versions']}, description string, listed int",
    )
    entries = entries.withColumn("model_name", sanitize_model_name("model_name")).drop(
        "model_version"
    )

    existing_versions = registry.versions()
    models = registry.models()
    runs = {run["run_id"]: run for _, run in model_runs}
    pending = registry.unhandled(entries, "fitted_models", "run_id")
    if new_runs := [runs[run_id] for (run_id,) in pending.select("run_id").collect()]:
        with registry.change() as folder:
            new_versions = versions.assign_version_numbers(
                pending, existing_versions, models, ["listed"]
            )
            tables = versions.add_registry_entries(
                existing_versions,
                models,
                sinks.write(new_versions, f"{folder}/fitted_models"),
                promote,
            )
            tables[RUN_LEDGER] = create_local_df(
                registry.spark, new_runs, SCHEMAS["training_runs"]
            )
            sinks.write_tables(tables, folder)
    archived_version = when(
        col("stage") == versions.PRODUCTION, col("predecessor")
    ).alias("archived_version")
    registered = registry.ledger("fitted_models").filter(col("run_id").isin(*runs))
    return sorted(registered.select(*versions.VERSION_KEY, archived_version).collect())


def find_version(
    registry: Registry, name: str, stage: str, version: int | None = None
) -> Row | None:
    """Return the registry row for ``version`` if given, otherwise for the model's highest version in ``stage``."""
    condition = (
        col("stage") == stage if version is None else col("model_version") == version
    )
    matching = registry.versions().filter((col("model_name") == name) & condition)
    return matching.orderBy(desc("model_version")).first()


def load_registered(
    registry: Registry,
    name: str,
    stage: str = versions.PRODUCTION,
    version: int | None = None,
) -> Model:
    """Load a registered model, including its scaler, by name and stage or version."""
    return load_model(
        registry.spark,
        require_saved_version(registry, name, stage, version).tags["model_path"],
    )


def require_saved_version(
    registry: Registry,
    name: str,
    stage: str = versions.PRODUCTION,
    version: int | None = None,
) -> Row:
    """Like ``find_version``, but raise ``LookupError`` if the version does not exist or has no saved model."""
    row = find_version(registry, name, stage, version)
    if row is None:
        requested = (
            f"version in stage {stage}" if version is None else f"version {version}"
        )
        raise LookupError(
            f"The registry has no {requested} of a model called '{name}'."
        )
    if not (row.tags or {}).get("model_path"):
        raise LookupError(
            f"Version {row.model_version} of '{name}' has no saved model."
        )
    return row


def load_serving_model(spark: SparkSession, row: Row | None) -> Model | None:
    """Load a version's model for scoring standardized features, or return None if it has no usable model.

    Prefer the weights stored in the registry, and fall back to the saved model, which includes its fitted scaler.
    """
    if row is None:
        return None
    weights = {
        feature: (row.weights or {}).get(header)
        for feature, header in FEATURE_HEADERS.items()
    }
    if all(
        value is not None and math.isfinite(value)
        for value in (row.intercept, *weights.values())
    ):
        return LinearModel.unscaled(row.intercept, weights)
    tags = row.tags or {}
    if not tags.get("model_path"):
        return None
    model = load_model(spark, tags["model_path"])
    return model if "splits_path" in tags else model.for_standardized_features()


def _stringify_values(values: dict) -> dict[str, str]:
    return {name: str(value) for name, value in values.items()}
