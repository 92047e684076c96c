"""Dashboard metrics from the request stream.

Each micro-batch is aggregated into counters per minute and service, stored with its batch ID. The counters are
additive, so the windows affected by a batch are recomputed from the surrounding minutes' counters, regardless of
arrival order. A window's count only increases, so the row with the highest count is the latest.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from lintel.operators import traffic
from lintel.operators.traffic import COUNTER_SCHEMA, COUNTERS, WINDOW_MINUTES
from lintel.session import checkpoint, resolve_output_dir
from lintel.sources import sinks
from lintel.sources.files import read_json, write_json
from lintel.streaming.running import (
    TriggerConfig,
    is_late,
    run,
    read_source_stream,
    with_batch_id,
)
from lintel.streaming.stores import (
    DatePartitionedTable,
    get_batch_release_store,
    list_batch_paths,
    get_daily_spans,
)

WINDOW_KEY = ["window_start", "service"]
MEASURES = ("requests_per_second", "error_pct", "violations_per_second", "p50", "p95")

_MINUTE_COUNTS_SCHEMA = f"window_start timestamp, service string, batch_id bigint, late boolean, {COUNTER_SCHEMA}"
_METRICS_SCHEMA = """
    window_start timestamp, service string, n_late bigint, n_requests bigint,
    requests_per_second double, error_pct double, violations_per_second double, p50 double, p95 double"""
_REQUEST_COLUMNS = [
    "request_id",
    "ts",
    "arrived_at",
    "service",
    "status_code",
    "duration",
]


def _upsert_metrics(requests: DataFrame, output_dir: str) -> None:
    """Aggregate requests by ``batch_id`` and idempotently upsert the metrics of the affected windows."""
    spark = requests.sparkSession
    batch_counts = checkpoint(
        traffic.aggregate_by_period(
            requests.withColumn("late", is_late()), ["service", "batch_id", "late"]
        )
    )
    if not (
        affected_spans := get_daily_spans(batch_counts, "window_start", WINDOW_MINUTES)
    ):
        return
    counters_table = DatePartitionedTable(
        spark, f"{output_dir}/minute_counters", _MINUTE_COUNTS_SCHEMA
    )
    counters_table.append(batch_counts)
    minute_counts = (
        counters_table.read(affected_spans)
        .distinct()
        .withColumn("n_late", when(col("late"), col("n")).otherwise(0))
    )
    windows = traffic.sum_counters(
        traffic.explode_sliding_windows(minute_counts),
        ["service"],
        [*COUNTERS, "n_late"],
    )
    affected_windows = windows.join(
        traffic.explode_sliding_windows(batch_counts.select(*WINDOW_KEY)),
        WINDOW_KEY,
        "left_semi",
    )
    metrics = traffic.with_dashboard_metrics(affected_windows).withColumnRenamed(
        "n", "n_requests"
    )
    DatePartitionedTable(spark, f"{output_dir}/metrics", _METRICS_SCHEMA).append(
        metrics
    )


def read_metrics(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return the latest metrics for each window and service."""
    return sinks.get_latest_records(
        DatePartitionedTable(spark, f"{output_dir}/metrics", _METRICS_SCHEMA).read(),
        WINDOW_KEY,
        "n_requests",
    )


def dashboard_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Update each service's request rate, error rate, violations and latency, and save late requests for backfill."""
    output_dir = resolve_output_dir(spark, output_dir)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_requests = checkpoint(with_batch_id(batch_df, batch_id))
        _upsert_metrics(batch_requests.filter(~is_late()), output_dir)
        late_store = get_batch_release_store(
            spark, f"{output_dir}/late_requests", batch_id
        )
        if not late_store.latest("rows"):
            with late_store.publish() as release_dir:
                sinks.write(batch_requests.filter(is_late()), f"{release_dir}/rows")

    requests = traffic.filter_completed_requests(
        read_source_stream(spark, data_dir, "http_requests", pace)
    ).select(*_REQUEST_COLUMNS)
    run({"metrics": requests.writeStream.foreachBatch(process_batch)}, output_dir, pace)
    return read_metrics(spark, output_dir).drop("n_late")


def late_request_backfill(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Run the dashboard stream until caught up, backfill new late requests, and return all backfilled windows."""
    output_dir = resolve_output_dir(spark, output_dir)
    dashboard_stream(spark, data_dir, output_dir, TriggerConfig(files_per_batch))
    backfill_store = sinks.ReleaseStore(spark, f"{output_dir}/repairs")
    last_batch_path = backfill_store.latest("last_batch.json")
    if pending_batches := list_batch_paths(
        spark,
        f"{output_dir}/late_requests",
        "rows",
        read_json(spark, last_batch_path) if last_batch_path else -1,
    ):
        with backfill_store.publish() as release_dir:
            _upsert_metrics(spark.read.parquet(*pending_batches.values()), output_dir)
            write_json(spark, f"{release_dir}/last_batch.json", max(pending_batches))

    change_type = (
        when(col("n_requests") > col("n_late"), "updated")
        .otherwise("inserted")
        .alias("repair")
    )
    backfilled_metrics = read_metrics(spark, output_dir).filter(col("n_late") > 0)
    return backfilled_metrics.select(
        *WINDOW_KEY, change_type, "n_late", "n_requests", *MEASURES
    )
