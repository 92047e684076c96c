"""Live dashboard panels for the busiest endpoints and the status code distribution.

Ranks and shares are only correct once a window's counts are complete, so a window is published when it closes: once
the latest arrival is past the allowed lateness of its last minute. Each micro-batch is pre-aggregated per minute, and
the windows it closes are rolled up from the stored counts, which avoids exploding each request into its 65 windows.

Spark's built-in watermark would silently drop an on-time request whose file was delayed. Here it is still counted,
and the closed windows that contain it are republished under a later ``batch_id``.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from lintel.functions.times import DAY, MINUTE, period_index
from lintel.operators import traffic
from lintel.operators.joins import union_all
from lintel.operators.traffic import (
    HOUR_MINUTES,
    ROUTE_LABELS,
    ROUTE_STATUS,
    WINDOW_MINUTES,
)
from lintel.session import checkpoint, resolve_output_dir, run_concurrently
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
    read_batches,
)

PANEL_KEY = ["panel", "window_start", *ROUTE_STATUS]

_LABELS_SCHEMA = "window_start timestamp, service string, http_method string, endpoint string, status_code int"
_MINUTE_COUNTS_SCHEMA = f"{_LABELS_SCHEMA}, n bigint, batch_id bigint"
_PANELS_SCHEMA = f"panel string, {_LABELS_SCHEMA}, n bigint, requests_per_second double, busy_rank int, share double"
# Stores the watermark: all minutes up to and including this one are complete.
_WATERMARK_FILE = "closed_through.json"


def _build_panels(
    minute_counts: DataFrame, window_filter: Callable[[DataFrame, int], DataFrame]
) -> DataFrame:
    """Build both panels, using ``window_filter`` to select the windows of each length."""

    def aggregate_windows(
        counts: DataFrame, group_cols: Sequence[str], length: int
    ) -> DataFrame:
        return traffic.sum_counters(
            window_filter(traffic.explode_sliding_windows(counts, length), length),
            group_cols,
            ["n"],
        )

    status_counts = traffic.sum_counters(minute_counts, ["status_code"], ["n"])
    endpoints = traffic.with_rate_rank(
        aggregate_windows(minute_counts, ROUTE_STATUS, WINDOW_MINUTES)
    )
    statuses = traffic.with_share(
        aggregate_windows(status_counts, ["status_code"], HOUR_MINUTES)
    )
    statuses = statuses.withColumns(
        {"panel": lit("statuses"), **dict.fromkeys(ROUTE_LABELS, lit("all"))}
    )
    panels = union_all([endpoints.withColumn("panel", lit("endpoints")), statuses])
    return panels.select(*StructType.fromDDL(_PANELS_SCHEMA).names)


def _window_last_minute(length: int) -> Column:
    return period_index("window_start", MINUTE) + length - 1


def _build_panels_ending_in(store: DatePartitionedTable, span: Span) -> DataFrame:
    minute_counts = store.read([(span[0] - HOUR_MINUTES + 1, span[1])]).distinct()
    return _build_panels(
        minute_counts,
        lambda windows, length: windows.filter(
            _window_last_minute(length).between(*span)
        ),
    )


def _recompute_closed_windows(
    store: DatePartitionedTable,
    batch_counts: DataFrame,
    spans: Sequence[Span],
    closed: int,
) -> DataFrame:
    """Recompute the windows that end at or before the ``closed`` watermark and contain a minute in ``batch_counts``."""

    def filter_affected_windows(windows: DataFrame, length: int) -> DataFrame:
        window_starts = traffic.explode_sliding_windows(
            batch_counts.select("window_start").distinct(), length
        )
        return windows.filter(_window_last_minute(length) <= closed).join(
            window_starts, "window_start", "left_semi"
        )

    return _build_panels(
        store.read(
            [(start - HOUR_MINUTES, end + HOUR_MINUTES) for start, end in spans]
        ).distinct(),
        filter_affected_windows,
    )


def read_panels(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return the latest panel rows for all closed windows."""
    published_panels = read_batches(
        spark, f"{output_dir}/batches", "panels", f"{_PANELS_SCHEMA}, batch_id bigint"
    )
    return sinks.get_latest_records(published_panels, PANEL_KEY, "batch_id").drop(
        "batch_id"
    )


def traffic_panels_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Publish endpoint rankings for five-minute windows and status code shares for one-hour windows as they close.

    Each batch publishes its ``panels`` and writes its ``late_requests`` separately. Windows still open at the end of
    a run are written to ``open_panels``, which the next run replaces, and are included in the result.
    """
    output_dir = resolve_output_dir(spark, output_dir)
    store = DatePartitionedTable(
        spark, f"{output_dir}/minute_counts", _MINUTE_COUNTS_SCHEMA
    )
    root = f"{output_dir}/batches"

    def read_watermark(path: str | None) -> int:
        return read_json(spark, path) if path else ALL_TIME[0]

    def close_windows(
        on_time_requests: DataFrame, batch_id: int, release_dir: str
    ) -> None:
        max_arrival = F.max(period_index("arrived_at", MINUTE)).alias("newest")
        minute_index = period_index("window_start", MINUTE)
        batch_counts = with_batch_id(
            traffic.aggregate_by_period(on_time_requests, ROUTE_STATUS, 1, max_arrival),
            batch_id,
        )
        batch_counts = checkpoint(batch_counts.select(*store.schema.names, "newest"))
        store.append(batch_counts)
        by_day = batch_counts.groupBy(period_index("window_start", DAY))
        daily_bounds = by_day.agg(
            F.min(minute_index), F.max(minute_index), F.max("newest")
        ).collect()
        prev_watermark = read_watermark(
            get_batch_release_store(spark, root, batch_id - 1).latest(_WATERMARK_FILE)
        )
        watermark = max(
            [
                prev_watermark,
                *(arrival - LATENESS_MINUTES - 1 for *_, arrival in daily_bounds),
            ]
        )

        panels = _build_panels_ending_in(store, (prev_watermark + 1, watermark))
        if delayed_spans := [
            (start, min(end, prev_watermark))
            for _, start, end, _ in daily_bounds
            if start <= prev_watermark
        ]:
            panels = panels.union(
                _recompute_closed_windows(
                    store, batch_counts, delayed_spans, prev_watermark
                )
            )
        sinks.write(with_batch_id(panels, batch_id), f"{release_dir}/panels")
        write_json(spark, f"{release_dir}/{_WATERMARK_FILE}", watermark)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not (batch_store := get_batch_release_store(spark, root, batch_id)).latest(
            _WATERMARK_FILE
        ):
            with batch_store.publish() as release_dir:
                write_tasks = [
                    lambda: close_windows(
                        batch_df.filter(~is_late()), batch_id, release_dir
                    ),
                    lambda: sinks.write(
                        batch_df.filter(is_late()), f"{release_dir}/late_requests"
                    ),
                ]
                run_concurrently(spark, write_tasks)

    requests = traffic.filter_completed_requests(
        read_source_stream(spark, data_dir, "http_requests", pace)
    )
    requests = requests.select(
        "request_id", "ts", "arrived_at", "duration", *ROUTE_STATUS
    )
    run({"panels": requests.writeStream.foreachBatch(process_batch)}, output_dir, pace)
    final_watermark = read_watermark(
        next(reversed(list_batch_paths(spark, root, _WATERMARK_FILE).values()), None)
    )
    with sinks.new_release(spark, f"{output_dir}/open_panels") as release_dir:
        provisional_panels = sinks.write(
            _build_panels_ending_in(store, (final_watermark + 1, ALL_TIME[1])),
            f"{release_dir}/panels",
        )
    return read_panels(spark, output_dir).unionByName(provisional_panels)
