"""Batch scoring of stored linear models on shared evaluation files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    explode,
    floor,
    forall,
    isnull,
    lit,
    map_keys,
    map_values,
    pmod,
    sequence,
    sort_array,
    xxhash64,
)

from lintel.functions.numbers import add_up, case_when, holds, is_finite
from lintel.housing import HOLDOUT_FEATURES, HOLDOUT_TARGET
from lintel.operators.joins import left_join_lookup, repartition_by_key
from lintel.operators.versions import VERSION_KEY, resolve_versions

# Approximate limit on both the number of models and the number of records that a task scores at a time.
BLOCK_SIZE = 1024


def build_evaluation_plan(
    requests: DataFrame, versions: DataFrame, records: DataFrame
) -> DataFrame:
    """Look up the weights for each ``(model_name, model_version, eval_path)`` and check if it can be evaluated."""
    stored_models = versions.select(*VERSION_KEY, "stage", "intercept", "weights")
    eval_files = records.groupBy(col("file_path").alias("eval_path")).agg(
        F.max("record_no").alias("last_record")
    )
    has_finite_coefficients = is_finite("intercept") & forall(
        map_values("weights"), is_finite
    )
    outcome = case_when(
        [
            (isnull("stage"), "no_version"),
            (~holds(has_finite_coefficients), "no_artifact"),
            (
                sort_array(map_keys("weights")) != lit(sorted(HOLDOUT_FEATURES)),
                "wrong_features",
            ),
            (isnull("last_record"), "no_data"),
        ],
        "evaluated",
    )
    weights = array(*(col("weights")[name] for name in HOLDOUT_FEATURES))
    return left_join_lookup(
        resolve_versions(requests, versions).join(stored_models, VERSION_KEY, "left"),
        eval_files,
        ["eval_path"],
    ).select(
        *VERSION_KEY,
        outcome.alias("outcome"),
        "eval_path",
        "last_record",
        "intercept",
        weights.alias("weights")
    )


def predictions(
    plan: DataFrame,
    records: DataFrame,
    extra_cols: Sequence[str] = (),
    tile_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Score each evaluable model on every record of its file, passing through the plan's ``extra_cols``.

    Absolute errors and coverage need row-level predictions, and many models may share one large file, so the join
    is partitioned into tiles of records by models. Callers aggregate the predictions map-side, so they are never
    materialized or shuffled.
    """
    record_tile = floor(col("record_no") / tile_size)
    n_model_tiles = ceil(col("n_models") / tile_size)
    models = plan.filter(col("outcome") == "evaluated").withColumnRenamed(
        "eval_path", "file_path"
    )
    model_counts = models.groupBy("file_path").agg(count("*").alias("n_models"))
    models = (
        left_join_lookup(models, model_counts, ["file_path"])
        .withColumn("model_tile", pmod(xxhash64("model_name"), n_model_tiles))
        .withColumn(
            "record_tile",
            explode(sequence(lit(0), floor(col("last_record") / tile_size))),
        )
    )
    records = (
        left_join_lookup(records, model_counts, ["file_path"])
        .withColumn("record_tile", record_tile)
        .withColumn("model_tile", explode(sequence(lit(0), n_model_tiles - 1)))
    )
    join_keys = ["file_path", "record_tile", "model_tile"]
    terms = (
        col("weights")[index] * col(name) for index, name in enumerate(HOLDOUT_FEATURES)
    )
    predicted = add_up([col("intercept"), *terms]).alias("predicted")
    joined_df = repartition_by_key(models, *join_keys).join(
        repartition_by_key(records, *join_keys).hint("merge"), join_keys
    )
    return joined_df.select(
        *VERSION_KEY,
        *extra_cols,
        "record_no",
        col(HOLDOUT_TARGET).alias("actual"),
        predicted
    )
