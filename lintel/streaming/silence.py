"""Alerts for services that have stopped receiving requests.

A service that is down emits no events to trigger a check, so each service's state has an event-time timeout. It fires
when events from other services advance the watermark past the end of the service's next period. The state holds the
service's *active intervals* of continuous traffic, each followed by a silence. Tasks pre-aggregate requests to one
row per service and period, so a busy service does not become a hot key.

Every change to a silence is appended with a higher ``revision`` and one of these statuses:

* ``pending``: its first period may still receive requests, so no alert is raised yet.
* ``silent``: the alert is open.
* ``recovered``: the alert is closed because traffic has resumed.
* ``withdrawn``: the silence is retracted because a request arrived for its first period.
"""

from collections.abc import Iterable, Iterator
from itertools import zip_longest
from typing import NamedTuple

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    isnotnull,
    lit,
    timestamp_micros,
    unix_micros,
)
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from lintel.functions.times import MINUTE, micros_between, period_index
from lintel.operators.traffic import WINDOW_MINUTES, filter_completed_requests
from lintel.session import resolve_output_dir
from lintel.sources import sinks
from lintel.streaming.running import (
    LATENESS_MINUTES,
    TriggerConfig,
    is_late,
    run,
    read_source_stream,
)

SILENCE_KEY = ["service", "silent_from"]

_PERIOD_MICROS = WINDOW_MINUTES * MINUTE
_PERIOD_MILLIS = _PERIOD_MICROS // 1000
_STATE_SCHEMA = "spells array<array<long>>, watermark long, revision long"
_CHANGES_SCHEMA = "service string, silent_from long, silent_until long, last_seen long, status string, revision long"
_CHANGE_COLUMNS = _CHANGES_SCHEMA.split()[::2]
_STORED_CHANGES_SCHEMA = """
    service string, silent_from timestamp, silent_until timestamp, last_seen timestamp, status string, revision long"""


class ActiveInterval(NamedTuple):
    """A range of consecutive periods with requests, and the timestamp of the latest request."""

    first: int
    last: int
    last_seen: int


def _merge_intervals(intervals: Iterable[ActiveInterval]) -> list[ActiveInterval]:
    merged = []
    for interval in sorted(intervals):
        if merged and interval.first <= merged[-1].last + 1:
            merged[-1] = ActiveInterval(
                merged[-1].first, *max(merged[-1][1:], interval[1:])
            )
        else:
            merged.append(interval)
    return merged


def _period_end_millis(period: int) -> int:
    return (period + 1) * _PERIOD_MILLIS


def _find_silences(
    intervals: list[ActiveInterval], watermark: int
) -> dict[int, tuple[int | None, int, str]]:
    """Map each silence's first period to its recovery period (if any), preceding request time and status."""
    silences = {}
    for interval, next_interval in zip_longest(intervals, intervals[1:]):
        status = (
            "pending"
            if watermark < _period_end_millis(interval.last + 1)
            else "recovered" if next_interval else "silent"
        )
        silences[interval.last + 1] = (
            next_interval and next_interval.first,
            interval.last_seen,
            status,
        )
    return silences


def _update_silence_state(
    key: tuple, activity: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Update a service's state on new activity or a timeout, and emit the silences that changed."""
    stored_intervals, previous_watermark, revision = (
        state.get if state.exists else ([], 0, 0)
    )
    previous_intervals = [ActiveInterval(*interval) for interval in stored_intervals]
    watermark = state.getCurrentWatermarkMs()
    periods = (
        ()
        if state.hasTimedOut
        else (row for pdf in activity for row in pdf.itertuples())
    )
    intervals = _merge_intervals(
        [
            *previous_intervals,
            *{ActiveInterval(row.period, row.period, row.seen_max) for row in periods},
        ]
    )
    previous_silences = _find_silences(previous_intervals, previous_watermark)
    silences = _find_silences(intervals, watermark)

    state.update((list(map(list, intervals)), watermark, revision + 1))
    if pending_starts := [
        start for start, (*_, status) in silences.items() if status == "pending"
    ]:
        state.setTimeoutTimestamp(_period_end_millis(min(pending_starts)) - 1)
    changes = {
        start: (*old[:2], "withdrawn")
        for start, old in previous_silences.items()
        if start not in silences
    }
    changes |= {
        start: new
        for start, new in silences.items()
        if new != previous_silences.get(start)
    }
    if changes:
        rows = [(*key, start, *change, revision) for start, change in changes.items()]
        yield pd.DataFrame(rows, columns=_CHANGE_COLUMNS, dtype=object)


def _aggregate_by_period(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        grouped = pa.table(batch).group_by(["service", "period"], use_threads=False)
        yield from grouped.aggregate([("seen", "max"), ("arrival", "max")]).to_batches()


def detect_silence_changes(requests: DataFrame) -> DataFrame:
    """Return a changelog of silences per ``service``, given a stream of requests that count as activity."""
    time_columns = {
        "period": period_index("ts", _PERIOD_MICROS),
        "seen": unix_micros("ts"),
        "arrival": unix_micros("arrived_at"),
    }
    activity = requests.withColumns(time_columns).select("service", *time_columns)
    activity = activity.mapInArrow(
        _aggregate_by_period,
        "service string, period long, seen_max long, arrival_max long",
    )
    # Spark drops rows behind the watermark. Duplicate each row with a null event time so delayed files still count.
    timestamped_df = activity.withColumn(
        "clock", explode(array(timestamp_micros("arrival_max"), lit(None)))
    )
    by_service = timestamped_df.withWatermark(
        "clock", f"{LATENESS_MINUTES} minutes"
    ).groupBy("service")
    changes = by_service.applyInPandasWithState(
        _update_silence_state,
        _CHANGES_SCHEMA,
        _STATE_SCHEMA,
        "append",
        GroupStateTimeout.EventTimeTimeout,
    )
    period_starts = {
        name: timestamp_micros(col(name) * _PERIOD_MICROS)
        for name in ("silent_from", "silent_until")
    }
    return changes.withColumns(
        period_starts | {"last_seen": timestamp_micros("last_seen")}
    )


def _read_current_silences(
    spark: SparkSession, output_dir: str, condition: Column
) -> DataFrame:
    changes = sinks.read_or_empty(
        spark, f"{output_dir}/silences", _STORED_CHANGES_SCHEMA
    )
    return (
        sinks.get_latest_records(changes, SILENCE_KEY, "revision")
        .where(condition)
        .drop("revision")
    )


def read_silence_alerts(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return the alerts raised so far, one per silence. Open alerts have a null ``silent_until``."""
    return _read_current_silences(
        spark, output_dir, col("status").isin("silent", "recovered")
    )


def silence_alerts_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Raise one alert during each continuous silence of a service, and close it when traffic resumes.

    A service is monitored from its first five-minute period with a completed, on-time request. The result treats the
    input as bounded: it lists all silences up to the last period in which any service had such a request.
    """
    output_dir = resolve_output_dir(spark, output_dir)
    changes = detect_silence_changes(
        filter_completed_requests(
            read_source_stream(spark, data_dir, "http_requests", pace)
        ).where(~is_late())
    )
    run(
        {
            "silences": changes.writeStream.format("parquet").option(
                "path", f"{output_dir}/silences"
            )
        },
        output_dir,
        pace,
    )

    silences = _read_current_silences(spark, output_dir, col("status") != "withdrawn")
    end_time = coalesce("silent_until", silences.agg(F.max("silent_from")).scalar())
    bounded_silences = silences.withColumns(
        {"recovered": isnotnull("silent_until"), "silent_until": end_time}
    )
    n_windows = (
        (micros_between("silent_from", "silent_until") / _PERIOD_MICROS)
        .cast("long")
        .alias("n_windows")
    )
    return bounded_silences.select(
        *SILENCE_KEY, "silent_until", n_windows, "last_seen", "recovered"
    ).where("n_windows > 0")
