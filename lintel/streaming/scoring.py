"""Streaming jobs that score price and inference requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from lintel.functions.strict_json import allow_duplicate_keys
from lintel.housing import FEATURES, SERVED_MODEL
from lintel.operators import calls, promotions
from lintel.operators.versions import get_head_versions, get_queued_actions
from lintel.plans.serving import (
    append_by_date,
    read_prices,
    store_prices,
    with_versioned_inference,
)
from lintel.session import checkpoint, resolve_output_dir
from lintel.sources import sinks
from lintel.sources.registry import Registry
from lintel.sources.tables import read_table
from lintel.streaming.running import TriggerConfig, run, read_source_stream

_RESPONSES_SCHEMA = """
    message_id bigint, ts timestamp, request_date date, status_code int, model_version bigint, prediction double"""


def score_request_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Validate, score and log incoming price requests, responding to each message exactly once.

    A message can be redelivered at any time. Deduplicating in streaming state would mean retaining every ID
    indefinitely, so messages are deduplicated against the date-partitioned output table instead.
    """
    allow_duplicate_keys(spark)
    output_dir = resolve_output_dir(spark, output_dir)
    requests = read_source_stream(spark, data_dir, "scoring_requests", pace)
    writer = requests.writeStream.foreachBatch(
        lambda batch_df, _: store_prices(batch_df, output_dir)
    )
    run({"scoring": writer}, output_dir, pace)
    return read_prices(spark, output_dir)


def serve_across_promotions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    registry_dir: str | None = None,
    model_name: str = SERVED_MODEL,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Score each incoming inference request with the model version that was in Production at request time.

    Queued promotions take effect at their own timestamps, so arrival order and restarts do not affect results. The
    version timeline is recomputed whenever a file is added to the registry or its queue. Every message
    is appended to ``inference_log`` once, with its inputs.
    """
    allow_duplicate_keys(spark)
    output_dir = resolve_output_dir(spark, output_dir)
    registry = Registry(spark, registry_dir, data_dir)
    is_served_model = col("model_name") == model_name
    log_path = f"{output_dir}/inference_log"
    timeline_cache = {}
    model_cache = {}

    def get_serving_timeline(versions: DataFrame) -> tuple[DataFrame, int | None]:
        actions = get_queued_actions(
            read_table(spark, data_dir, "registry_actions").filter(is_served_model),
            "promote",
        )
        outcomes = promotions.check(
            registry.unhandled(actions, "promotions", "action_id"), versions
        )
        if (input_files := frozenset(outcomes.inputFiles())) not in timeline_cache:
            timeline_cache.clear()
            initial_version = (
                get_head_versions(versions).agg(F.max("production_version")).first()[0]
            )
            timeline_cache[input_files] = (
                checkpoint(promotions.serving_versions(outcomes, versions)),
                initial_version,
            )
        return timeline_cache[input_files]

    def score_batch(batch_df: DataFrame, _: int) -> None:
        versions = registry.versions().filter(is_served_model)
        messages = checkpoint(
            calls.with_request_id(calls.validate(batch_df, ["infer"]))
        )
        routed_df = checkpoint(
            promotions.with_serving_version(messages, *get_serving_timeline(versions))
        )
        log_columns = [
            "message_id",
            "request_id",
            "ts",
            *FEATURES,
            "status_code",
            "model_version",
            "prediction",
        ]
        outputs = [
            (
                with_versioned_inference(routed_df, versions, model_cache).select(
                    *log_columns
                ),
                log_path,
                "message_id",
                "ts",
            ),
            (calls.rejected(messages), f"{output_dir}/quarantine", "message_id", "ts"),
        ]
        append_by_date(messages, output_dir, outputs)

    requests = read_source_stream(spark, data_dir, "scoring_requests", pace)
    run({"inference": requests.writeStream.foreachBatch(score_batch)}, output_dir, pace)
    return sinks.read_or_empty(spark, log_path, _RESPONSES_SCHEMA).select(
        *StructType.fromDDL(_RESPONSES_SCHEMA).names
    )
