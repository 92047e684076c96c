"""Latency and error alerts from the request stream.

Each micro-batch is aggregated into counters per period and service, stored with its batch ID. The counters are
additive, so an on-time request is counted whichever file it arrives in. A batch evaluates rules only for the periods
it closes and the closed periods it updates. Results for the latter revise or retract earlier ones: counts only
increase, so the result with the highest count is the latest.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit

from lintel.functions.times import MINUTE, period_index
from lintel.operators import alerts, traffic
from lintel.operators.alerts import ALERT_KEY, Thresholds
from lintel.operators.traffic import COUNTER_SCHEMA, WINDOW_MINUTES
from lintel.session import checkpoint, resolve_output_dir
from lintel.sources import sinks
from lintel.sources.files import read_json, write_json
from lintel.streaming.running import (
    LATENESS_MINUTES,
    TriggerConfig,
    is_late,
    run,
    read_source_stream,
    with_batch_id,
)
from lintel.streaming.stores import (
    ALL_TIME,
    Span,
    DatePartitionedTable,
    get_batch_release_store,
    list_batch_paths,
    get_daily_spans,
)

_PERIOD_COUNTS_SCHEMA = (
    f"window_start timestamp, service string, batch_id bigint, {COUNTER_SCHEMA}"
)
_RULE_RESULTS_SCHEMA = """
    window_start timestamp, service string, rule string, n bigint, observed double, threshold double, fires boolean"""
# Stores the watermark: periods that start in or before this minute are closed.
_WATERMARK_FILE = "closed_through.json"


def read_alerts(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return the alerts for closed periods, excluding retracted ones."""
    rule_results = DatePartitionedTable(
        spark, f"{output_dir}/alerts", _RULE_RESULTS_SCHEMA
    ).read()
    return (
        sinks.get_latest_records(rule_results, ALERT_KEY, "n")
        .filter("fires")
        .drop("fires")
    )


def threshold_alerts_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    thresholds: Thresholds = Thresholds(min_requests_per_minute=0.0),
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Raise latency and error alerts from the request stream, once per service, period and rule.

    A period closes, and its alerts are appended to ``alerts``, once the latest arrival is past its allowed lateness.
    Periods still open at the end of a run are also evaluated and written to ``open_alerts``, which the next run replaces.
    """
    output_dir = resolve_output_dir(spark, output_dir)
    counters_table = DatePartitionedTable(
        spark, f"{output_dir}/period_counters", _PERIOD_COUNTS_SCHEMA
    )
    results_table = DatePartitionedTable(
        spark, f"{output_dir}/alerts", _RULE_RESULTS_SCHEMA
    )
    progress_dir = f"{output_dir}/progress"

    def read_watermark(path: str | None) -> int:
        return read_json(spark, path) if path else ALL_TIME[0]

    def read_period_totals(spans: list[Span]) -> DataFrame:
        return traffic.sum_counters(counters_table.read(spans).distinct(), ["service"])

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        max_arrival = F.max(period_index("arrived_at", MINUTE)).alias("newest")
        batch_counts = checkpoint(
            with_batch_id(
                traffic.aggregate_by_period(
                    batch_df, ["service"], WINDOW_MINUTES, max_arrival
                ),
                batch_id,
            )
        )
        counters_table.append(batch_counts)
        prev_watermark = read_watermark(
            get_batch_release_store(spark, progress_dir, batch_id - 1).latest(
                _WATERMARK_FILE
            )
        )
        (watermark,) = batch_counts.agg(
            greatest(
                F.max("newest") - WINDOW_MINUTES - LATENESS_MINUTES, lit(prev_watermark)
            )
        ).first()

        affected_spans = [
            (prev_watermark + 1, watermark),
            *(
                (start, min(end, prev_watermark))
                for start, end in get_daily_spans(batch_counts, "window_start")
            ),
        ]
        is_revision = period_index("window_start", MINUTE) <= prev_watermark
        rule_results = alerts.evaluate_alert_rules(
            read_period_totals(affected_spans), thresholds
        ).filter(col("fires") | is_revision)
        results_table.append(
            rule_results.join(
                results_table.read(affected_spans), [*ALERT_KEY, "n"], "left_anti"
            )
        )
        with get_batch_release_store(
            spark, progress_dir, batch_id
        ).publish() as release_dir:
            write_json(spark, f"{release_dir}/{_WATERMARK_FILE}", watermark)

    on_time_requests = read_source_stream(
        spark, data_dir, "http_requests", pace
    ).filter(~is_late())
    requests = on_time_requests.select(
        "ts", "arrived_at", "service", "status_code", "duration"
    )
    run({"alerts": requests.writeStream.foreachBatch(process_batch)}, output_dir, pace)
    final_watermark = read_watermark(
        next(
            reversed(list_batch_paths(spark, progress_dir, _WATERMARK_FILE).values()),
            None,
        )
    )
    with sinks.new_release(spark, f"{output_dir}/open_alerts") as release_dir:
        provisional_alerts = sinks.write(
            alerts.get_fired_alerts(
                read_period_totals([(final_watermark + 1, ALL_TIME[1])]), thresholds
            ),
            f"{release_dir}/alerts",
        )
    return read_alerts(spark, output_dir).unionByName(provisional_alerts)
