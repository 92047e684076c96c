"""Query and register model versions in the model registry."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count_if,
    current_timestamp,
    desc,
    explode_outer,
    greatest,
    isnotnull,
    isnull,
    lit,
    substr,
    when,
    zeroifnull,
)

from lintel.functions import maps
from lintel.functions.numbers import case_when, parse_decimal
from lintel.functions.text import sanitize_model_name, or_default
from lintel.operators.joins import left_join_lookup
from lintel.operators.ordering import counter_block, with_row_number
from lintel.operators.runs import PRIMARY_METRIC, metric

VERSION_KEY = ["model_name", "model_version"]
ACTION_ORDER = ["acted_at", "action_id"]

# Model stages. New versions start in "None", which is a string literal, not a null.
UNSTAGED = "None"
STAGING = "Staging"
PRODUCTION = "Production"
ARCHIVED = "Archived"
LIVE_STAGES = (UNSTAGED, STAGING, PRODUCTION)
APPROVED_STAGES = (PRODUCTION, STAGING)

METRIC_TAG_PREFIX = "metric_"


def get_queued_actions(actions: DataFrame, kind: str) -> DataFrame:
    """Return actions of the given kind, deduplicated by ``action_id``."""
    return actions.filter(col("kind") == kind).dropDuplicates(["action_id"])


def get_head_versions(versions: DataFrame) -> DataFrame:
    """Return each model's highest version in any stage, latest live version and version to deploy."""
    stage = col("stage")
    latest_version = col("latest_version")
    production_version = col(PRODUCTION)
    max_versions = versions.groupBy("model_name").agg(
        F.max("model_version").alias("highest_version"),
        *(
            F.max(when(stage == name, col("model_version"))).alias(name)
            for name in LIVE_STAGES
        ),
        count_if(stage == PRODUCTION).alias("n_production"),
    )
    latest_stage = case_when(
        (latest_version == col(name), name) for name in LIVE_STAGES
    )
    return max_versions.withColumn("latest_version", greatest(*LIVE_STAGES)).select(
        "model_name",
        latest_version,
        latest_stage.alias("latest_stage"),
        coalesce(production_version, latest_version).alias("deploy_version"),
        when(production_version.isNotNull(), PRODUCTION)
        .otherwise(latest_stage)
        .alias("deploy_stage"),
        "n_production",
        "highest_version",
        production_version.alias("production_version"),
    )


def resolve_versions(
    requests: DataFrame, versions: DataFrame, default_column: str = "latest_version"
) -> DataFrame:
    """Fill a null ``model_version`` from the model's ``default_column`` in ``get_head_versions``."""
    joined = left_join_lookup(
        requests,
        get_head_versions(versions).select("model_name", default_column),
        ["model_name"],
    )
    return joined.withColumn(
        "model_version", coalesce("model_version", default_column)
    ).drop(default_column)


def get_latest_versions(models: DataFrame, versions: DataFrame) -> DataFrame:
    resolved = models.select("model_name").join(
        get_head_versions(versions), "model_name", "left"
    )
    return resolved.drop("highest_version", "production_version").fillna(
        0, ["n_production"]
    )


def build_lineage(versions: DataFrame, models: DataFrame, runs: DataFrame) -> DataFrame:
    """Enrich each version with its model description and source run details."""
    run_details = runs.select(
        "run_id",
        "experiment_name",
        "run_name",
        metric(PRIMARY_METRIC).alias("test_r2"),
        metric("test_rmse").alias("test_rmse"),
        maps.to_key_value_strings("params").alias("run_params"),
    )
    enriched = left_join_lookup(
        versions, models.select("model_name", "description"), ["model_name"]
    )
    return left_join_lookup(enriched, run_details, ["run_id"]).select(
        *VERSION_KEY,
        "stage",
        "description",
        concat_ws("/", lit("models:"), *VERSION_KEY).alias("model_uri"),
        "run_id",
        isnotnull("run_params").alias("run_found"),
        "experiment_name",
        or_default("run_name", "Unknown").alias("run_name"),
        "test_r2",
        "test_rmse",
        "run_params",
    )


def build_metric_history(versions: DataFrame) -> DataFrame:
    """Return one row per version and metric tag, parsed as a number where possible. ``recency`` 1 is the newest."""
    newest_first = [desc("model_version")]
    ranked = with_row_number(
        versions,
        "recency",
        ["model_name"],
        newest_first,
        -counter_block("model_version"),
    )
    metric_tags = ranked.select(
        "*",
        explode_outer(maps.filter_keys_by_prefix("tags", METRIC_TAG_PREFIX)).alias(
            "tag", "text"
        ),
    )
    return metric_tags.withColumn("metric_value", parse_decimal(col("text"))).select(
        *VERSION_KEY,
        or_default(substr("tag", lit(len(METRIC_TAG_PREFIX) + 1)), "").alias("metric"),
        "metric_value",
        when(isnull("metric_value"), col("text")).alias("value_text"),
        "recency",
        "stage",
        "status",
        "created_at",
        "run_id",
    )


def evaluate_retention(
    versions: DataFrame,
    keep_latest: int = 5,
    protected_stages: Sequence[str] = APPROVED_STAGES,
) -> DataFrame:
    """Label versions as protected (by stage), kept (a model's ``keep_latest`` newest unprotected ones) or deleted."""
    versions = versions.select(*VERSION_KEY, "stage", "created_at")
    is_protected = col("stage").isin(*protected_stages)
    newest_first = [desc("created_at"), desc("model_version")]
    ranked = with_row_number(
        versions.filter(~is_protected), "age_rank", ["model_name"], newest_first
    )
    retention_status = case_when(
        [(is_protected, "protected"), (col("age_rank") <= keep_latest, "kept")],
        "deleted",
    )
    all_versions = ranked.unionByName(
        versions.filter(is_protected), allowMissingColumns=True
    )
    return all_versions.select(
        *VERSION_KEY, "stage", "age_rank", retention_status.alias("fate")
    )


def assign_version_numbers(
    entries: DataFrame, versions: DataFrame, models: DataFrame, order: Sequence[str]
) -> DataFrame:
    """Assign each model's next version numbers to entries in ``order``, and flag entries that create a new model.

    ``predecessor`` is the version that an entry replaces, assuming every entry is promoted on registration.
    """
    existing_models = models.select("model_name", lit(True).alias("known"))
    head_versions = get_head_versions(versions).select(
        "model_name", "highest_version", "production_version"
    )
    numbered = with_row_number(entries, "entry_no", ["model_name"], order)
    numbered = left_join_lookup(
        numbered,
        head_versions.join(existing_models, "model_name", "full"),
        ["model_name"],
    )
    version = zeroifnull("highest_version") + col("entry_no")
    is_first = col("entry_no") == 1
    return numbered.select(
        *entries.columns,
        version.alias("model_version"),
        (is_first & isnull("known")).alias("creates_model"),
        when(is_first, col("production_version"))
        .otherwise(version - 1)
        .alias("predecessor"),
    )


def _metric_tags(runs: DataFrame) -> DataFrame:
    tags = maps.prefix_keys(maps.drop_null_values("metrics"), METRIC_TAG_PREFIX).cast(
        "map<string,string>"
    )
    return runs.select("run_id", "start_time", tags.alias("tags"))


def plan_registrations(
    actions: DataFrame, runs: DataFrame, versions: DataFrame, models: DataFrame
) -> DataFrame:
    """Return the outcome of each register action. Unknown runs are rejected and don't consume a version number."""
    requests = actions.select(
        *ACTION_ORDER, sanitize_model_name("model_name").alias("model_name"), "run_id"
    )
    requests = left_join_lookup(requests, _metric_tags(runs), ["run_id"]).withColumn(
        "registered", isnotnull("tags")
    )
    accepted = assign_version_numbers(
        requests.filter("registered"), versions, models, ACTION_ORDER
    )
    rejected = requests.filter("NOT registered").withColumn("creates_model", lit(False))
    return accepted.unionByName(rejected, allowMissingColumns=True).select(
        "action_id",
        "model_name",
        "run_id",
        "registered",
        "model_version",
        "creates_model",
        "tags",
        col("acted_at").alias("created_at"),
    )


def plan_best_run_registrations(
    best_runs: DataFrame, runs: DataFrame, versions: DataFrame, models: DataFrame
) -> DataFrame:
    """Plan the registration and immediate promotion of each experiment's best run, under the experiment's name.

    A new version is always its model's highest, so each archives its predecessor and only the last stays in Production.
    """
    entries = best_runs.select("experiment_name", "run_id", "test_r2").join(
        _metric_tags(runs), "run_id"
    )
    entries = entries.withColumn("model_name", sanitize_model_name("experiment_name"))
    numbered = assign_version_numbers(
        entries, versions, models, ["start_time", "run_id"]
    )
    last_versions = numbered.groupBy("model_name").agg(
        F.max("model_version").alias("last_version")
    )
    stage = when(col("model_version") == col("last_version"), PRODUCTION).otherwise(
        ARCHIVED
    )
    return left_join_lookup(numbered, last_versions, ["model_name"]).select(
        "experiment_name",
        "run_id",
        "test_r2",
        *VERSION_KEY,
        "predecessor",
        stage.alias("stage"),
        "creates_model",
        "tags",
        current_timestamp().alias("created_at"),
    )


def add_registry_entries(
    versions: DataFrame, models: DataFrame, entries: DataFrame, archive: bool = False
) -> dict[str, DataFrame]:
    """Return both registry tables with the versioned ``entries`` appended, optionally archiving their predecessors."""
    if archive:
        archive_columns = {
            "model_version": col("predecessor"),
            "new_stage": lit(ARCHIVED),
        }
        versions = update_stages(versions, entries.withColumns(archive_columns))
    defaults = {"stage": UNSTAGED, "status": "READY"}
    entries = entries.withColumns(
        {
            name: lit(value)
            for name, value in defaults.items()
            if name not in entries.columns
        }
    )

    def append_rows(table: DataFrame, new_rows: DataFrame) -> DataFrame:
        common_columns = [name for name in table.columns if name in new_rows.columns]
        return table.unionByName(
            new_rows.select(*common_columns), allowMissingColumns=True
        )

    return {
        "model_versions": append_rows(versions, entries),
        "registered_models": append_rows(models, entries.filter("creates_model")),
    }


def update_stages(versions: DataFrame, stage_updates: DataFrame) -> DataFrame:
    """Return the version table with ``stage`` set to ``new_stage`` for the versions in ``stage_updates``."""
    joined = versions.join(
        stage_updates.select(*VERSION_KEY, "new_stage"), VERSION_KEY, "left"
    )
    return joined.withColumn("stage", coalesce("new_stage", "stage")).drop("new_stage")
