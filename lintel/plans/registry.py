"""Registry jobs: look up model versions and process queued user actions.

The registry is stored in ``registry_dir`` and seeded from the read-only tables in ``data_dir``. Jobs that
process actions are idempotent: they return their full ledger, so a rerun returns the same rows and changes nothing.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit, map_keys, sort_array

from lintel.functions import maps
from lintel.operators import runs, versions
from lintel.operators.runs import SelectionCriteria
from lintel.operators.versions import VERSION_KEY
from lintel.session import checkpoint, resolve_output_dir, run_concurrently
from lintel.sources import sinks
from lintel.sources.registry import Registry
from lintel.sources.tables import create_local_df, read_table


def _read_queued_actions(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    return versions.get_queued_actions(
        read_table(spark, data_dir, "registry_actions"), kind
    )


def latest_versions(
    spark: SparkSession, data_dir: str, registry_dir: str | None = None
) -> DataFrame:
    """Return the latest active version and the version to deploy for each registered model."""
    registry = Registry(spark, registry_dir, data_dir)
    return versions.get_latest_versions(registry.models(), registry.versions())


def version_lineage(
    spark: SparkSession, data_dir: str, registry_dir: str | None = None
) -> DataFrame:
    """Join each version to its model description and the run that produced it."""
    registry = Registry(spark, registry_dir, data_dir)
    return versions.build_lineage(
        registry.versions(), registry.models(), registry.runs()
    )


def version_metric_summary(
    spark: SparkSession, data_dir: str, registry_dir: str | None = None
) -> DataFrame:
    """Build each model's performance history from the metric tags on its versions."""
    return versions.build_metric_history(
        Registry(spark, registry_dir, data_dir).versions()
    )


def register_versions(
    spark: SparkSession, data_dir: str, registry_dir: str | None = None
) -> DataFrame:
    """Register the queued runs as new model versions, tagged with their metrics."""
    registry = Registry(spark, registry_dir, data_dir)
    existing_versions = registry.versions()
    models = registry.models()
    pending = registry.unhandled(
        _read_queued_actions(spark, data_dir, "register"), "registrations", "action_id"
    )
    if not registry.is_idle(pending, "registrations"):
        with registry.change() as release_dir:
            registrations = versions.plan_registrations(
                pending, registry.runs(), existing_versions, models
            )
            registrations = sinks.write(registrations, f"{release_dir}/registrations")
            rejected = registrations.filter("NOT registered").select(
                "action_id", "model_name", "run_id", lit("unknown_run").alias("reason")
            )
            tables = versions.add_registry_entries(
                existing_versions, models, registrations.filter("registered")
            )
            sinks.write_tables(
                tables | {"refused_registrations": rejected}, release_dir
            )
    tag_keys = sort_array(map_keys("tags"))
    return (
        registry.ledger("registrations")
        .withColumn("tag_keys", tag_keys)
        .drop("tags", "created_at")
    )


def register_best_models(
    spark: SparkSession,
    data_dir: str,
    registry_dir: str | None = None,
    criteria: SelectionCriteria = SelectionCriteria(),
) -> DataFrame:
    """Register and promote each experiment's best run, archiving the version it replaces.

    Returns the current best runs, including those registered earlier, with the current stage of their versions.
    """
    registry = Registry(spark, registry_dir, data_dir)
    existing_versions = registry.versions()
    models = registry.models()
    training_runs = read_table(spark, data_dir, "training_runs")
    best_runs = checkpoint(runs.select_best(training_runs, criteria))
    pending = registry.unhandled(best_runs, "best_models", "run_id")
    if not registry.is_idle(pending, "best_models"):
        with registry.change() as release_dir:
            entries = versions.plan_best_run_registrations(
                pending, training_runs, existing_versions, models
            )
            entries = sinks.write(entries, f"{release_dir}/best_models")
            sinks.write_tables(
                versions.add_registry_entries(
                    existing_versions, models, entries, archive=True
                ),
                release_dir,
            )
    stages = registry.versions().select(*VERSION_KEY, col("stage").alias("final_stage"))
    current_best = (
        registry.ledger("best_models")
        .join(best_runs, "run_id", "left_semi")
        .join(stages, VERSION_KEY, "left")
    )
    archived_version = col("predecessor").alias("archived_version")
    return current_best.select(
        "experiment_name",
        "run_id",
        "test_r2",
        *VERSION_KEY,
        archived_version,
        "final_stage",
    )


def clean_up_versions(
    spark: SparkSession,
    data_dir: str,
    registry_dir: str | None = None,
    keep: int = 5,
    protected_stages: Sequence[str] = versions.APPROVED_STAGES,
) -> DataFrame:
    """Delete old versions, retaining those in protected stages and each model's latest ``keep`` unprotected ones."""
    registry = Registry(spark, registry_dir, data_dir)
    existing_versions = registry.versions()
    with registry.change() as release_dir:
        retention = sinks.write(
            versions.evaluate_retention(existing_versions, keep, protected_stages),
            f"{release_dir}/retention",
        )
        is_deleted = col("fate") == "deleted"
        tables = {
            "model_versions": existing_versions.join(
                retention.filter(is_deleted), VERSION_KEY, "left_anti"
            ),
            "deletions": retention.groupBy("model_name").agg(
                count_if(is_deleted).alias("n_deleted")
            ),
        }
        sinks.write_tables(tables, release_dir)
    return retention
