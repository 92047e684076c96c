"""Streaming validation failure rates for scoring requests."""

from pyspark.sql import DataFrame, SparkSession

from lintel.functions.strict_json import allow_duplicate_keys
from lintel.operators import calls
from lintel.session import resolve_output_dir
from lintel.sources import sinks
from lintel.streaming.running import (
    TriggerConfig,
    run,
    read_source_stream,
    state_off_heap,
)
from lintel.streaming.stores import DatePartitionedTable

QUALITY_KEY = ["hour_start", "request_kind", "field_name"]

_QUALITY_SCHEMA = """
    hour_start timestamp, request_kind string, field_name string,
    n_calls bigint, n_missing bigint, n_invalid bigint, failed_pct double"""


def _table(spark: SparkSession, output_dir: str) -> DatePartitionedTable:
    return DatePartitionedTable(
        spark, f"{output_dir}/quality", _QUALITY_SCHEMA, "hour_start"
    )


def read_quality(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return the latest row per hour, request kind and field. Counts only increase, so the highest is the latest."""
    return sinks.get_latest_records(
        _table(spark, output_dir).read(), QUALITY_KEY, "n_calls"
    )


def data_quality_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Update the hourly validation failure rate per field, deduplicating redelivered messages.

    The query chains two stateful operators: deduplication, which stores every message ID off-heap, and an hourly
    aggregation. Neither has a watermark, so late requests are always counted and duplicates are always detected.
    """
    allow_duplicate_keys(spark)
    output_dir = resolve_output_dir(spark, output_dir)
    requests = read_source_stream(spark, data_dir, "scoring_requests", pace).select(
        "message_id", "ts", "endpoint", "body"
    )
    quality_table = _table(spark, output_dir)
    hourly_failures = calls.failures_by_hour(calls.validate(requests))
    writer = hourly_failures.writeStream.outputMode("update").foreachBatch(
        lambda batch_df, _: quality_table.append(batch_df)
    )
    with state_off_heap(spark):
        run({"quality": writer}, output_dir, pace)
    return read_quality(spark, output_dir)
