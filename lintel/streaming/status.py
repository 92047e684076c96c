"""Streaming job that tracks the latest status of every service instance."""

from pyspark.sql import DataFrame, SparkSession

from lintel.operators.health import last_status
from lintel.session import resolve_output_dir
from lintel.sources import sinks
from lintel.streaming.running import (
    TriggerConfig,
    run,
    read_source_stream,
    with_batch_id,
)

INSTANCE_KEY = ["service", "instance_name"]


def service_status_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Track each instance's up/down status. A late or inconclusive probe never overwrites a newer status."""
    output_dir = resolve_output_dir(spark, output_dir)
    path = f"{output_dir}/status"
    statuses = last_status(
        read_source_stream(spark, data_dir, "health_probes", pace), INSTANCE_KEY
    )

    def upsert(batch_df: DataFrame, batch_id: int) -> None:
        sinks.append(with_batch_id(batch_df, batch_id), path)

    run(
        {"status": statuses.writeStream.outputMode("update").foreachBatch(upsert)},
        output_dir,
        pace,
    )
    changes = sinks.read_or_empty(spark, path, with_batch_id(statuses, 0).schema)
    return sinks.get_latest_records(changes, INSTANCE_KEY, "batch_id").drop("batch_id")
