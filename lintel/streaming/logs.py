"""Streaming ingestion and request correlation for service logs."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull

from lintel.functions.strict_json import allow_duplicate_keys
from lintel.functions.text import or_default
from lintel.functions.times import utc_date
from lintel.operators import logs
from lintel.operators.request_logs import LOG_PARTITIONS
from lintel.session import checkpoint, resolve_output_dir
from lintel.sources import sinks
from lintel.streaming.running import (
    TriggerConfig,
    run,
    read_source_stream,
    state_off_heap,
    with_batch_id,
)
from lintel.streaming.stores import DatePartitionedTable, get_daily_spans

_MATCHES_SCHEMA = """
    request_id string, received_at timestamp, processed_at timestamp, matched boolean, wait_micros bigint,
    batch_id bigint"""


def ingest_log_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    lowest_level: str = "INFO",
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Ingest both services' logs into one table partitioned by date and service, keeping the raw messages."""
    allow_duplicate_keys(spark)
    output_dir = resolve_output_dir(spark, output_dir)
    raw_logs = read_source_stream(spark, data_dir, "service_logs", pace).filter(
        logs.level_at_least(lowest_level)
    )
    parsed_logs = (
        logs.extract_json_fields(raw_logs, *logs.TEXT_FIELDS)
        .drop("is_json")
        .withColumn("service", or_default("service", "unknown"))
        .withColumns(
            {
                "log_date": utc_date("created_at"),
                "service_folder": logs.service_folder(),
            }
        )
    )
    path = f"{output_dir}/logs"
    writer = (
        parsed_logs.writeStream.format("parquet")
        .partitionBy(*LOG_PARTITIONS)
        .option("path", path)
    )
    run({"logs": writer}, output_dir, pace)
    return sinks.read_or_empty(spark, path, parsed_logs.schema).select(
        "log_db",
        "log_id",
        "log_date",
        "log_level",
        "logger_name",
        "service",
        "request_id",
        "event",
    )


def request_trace_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tolerance_seconds: float = 30.0,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Match each request received by the frontend service to its scorer event, as logs arrive.

    Either side may arrive first or days late, and a watermarked join would drop late rows. Instead, the state store
    keeps three timestamps per request ID, off-heap and without a timeout. These determine the match unless the scorer
    logged the ID both too early and again later; only then are its stored events for that minute looked up.
    """
    allow_duplicate_keys(spark)
    output_dir = resolve_output_dir(spark, output_dir)
    scorer_events_table = DatePartitionedTable(
        spark,
        f"{output_dir}/sightings",
        "request_id string, seen_at timestamp",
        "seen_at",
    )
    matches_path = f"{output_dir}/matches"

    def read_candidate_events(requests: DataFrame) -> DataFrame:
        return scorer_events_table.read(
            get_daily_spans(requests, "received_at", math.ceil(tolerance_seconds / 60))
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        updated_handoffs = checkpoint(batch_df)
        # A replayed batch appends duplicate rows, which affect neither the minimum timestamp nor the latest match.
        scorer_events_table.append(updated_handoffs.filter(isnotnull("seen_at")))
        matches = logs.match_handoffs(
            updated_handoffs, read_candidate_events, tolerance_seconds
        )
        sinks.append(with_batch_id(matches, batch_id), matches_path)

    handoffs = logs.get_handoff_times(
        read_source_stream(spark, data_dir, "service_logs", pace)
    )
    with state_off_heap(spark):
        run(
            {
                "handoffs": handoffs.writeStream.outputMode("update").foreachBatch(
                    process_batch
                )
            },
            output_dir,
            pace,
        )
    changelog = sinks.read_or_empty(spark, matches_path, _MATCHES_SCHEMA)
    return sinks.get_latest_records(changelog, ["request_id"], "batch_id").drop(
        "batch_id"
    )
