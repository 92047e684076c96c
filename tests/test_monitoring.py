"""Tests for monitoring results with no SQL reference, and for request and probe streams across batches and restarts."""

import random
from pathlib import Path

import numpy as np
import pytest

from lintel.operators import limiter
from lintel.operators.alerts import Thresholds
from lintel.operators.limiter import Quota
from lintel.plans import monitoring
from lintel.sources.tables import create_local_df
from lintel.streaming.alerts import threshold_alerts_stream
from lintel.streaming.limiter import rate_limit_stream
from lintel.streaming.running import TriggerConfig
from lintel.streaming.status import service_status_stream
from tests.duck import run_sql
from tests.odd_rows import make_request
from tests.support import (
    add_file,
    assert_rows,
    at,
    distinct,
    group_rows,
    is_finite,
    load,
    make_tables,
    collect_rows,
    is_within_rank_error,
)
from tests.test_logs import MICROSECOND, round_half_up


def test_active_connections_match_point_in_time_counts(spark, data_dir):
    requests = [
        row
        for row in distinct(load(data_dir, "http_requests"), "request_id")
        if is_finite(row["duration"])
    ]
    micros_per_minute, expected = 60_000_000, []
    for service, rows in group_rows(requests, lambda row: row["service"]).items():
        spans = np.array(
            [
                (
                    (row["ts"] - at()) // MICROSECOND,
                    round_half_up(row["duration"] * 1e6),
                )
                for row in rows
            ]
        )
        spans = spans[spans[:, 1] > 0]
        open_times = np.sort(spans[:, 0])
        close_times = np.sort(spans.sum(axis=1))
        for minute, event_times in group_rows(
            [*open_times, *close_times], lambda ts: ts // micros_per_minute
        ).items():
            sample_times = [
                minute * micros_per_minute,
                *event_times,
                (minute + 1) * micros_per_minute - 1,
            ]
            active_counts = np.searchsorted(
                open_times, sample_times, "right"
            ) - np.searchsorted(close_times, sample_times, "right")
            expected.append(
                {
                    "service": service,
                    "minute_start": at(60 * int(minute)),
                    "n_opened": int(np.sum(open_times // micros_per_minute == minute)),
                    "n_closed": int(np.sum(close_times // micros_per_minute == minute)),
                    "active_at_end": int(active_counts[-1]),
                    "peak_active": int(active_counts.max()),
                }
            )
    assert_rows(monitoring.active_connections(spark, data_dir), expected)


def test_active_connections_handle_ties_duplicates_and_nulls(spark, tmp_path):
    rows = [
        *(make_request(i, 59.5, duration=0.5) for i in (1, 1, 2, 3)),
        make_request(4, 60, duration=0.25),
        make_request(5, 60.25, duration=120),
        make_request(6, 61, duration=0.0),
        make_request(7, 61, duration=None),
        *(make_request(8, 1, service=None, request_id=None) for _ in range(2)),
        make_request(9, 0, ts=None),
    ]
    columns = (
        "service",
        "minute_start",
        "n_opened",
        "n_closed",
        "active_at_end",
        "peak_active",
    )
    expected = [
        ("api", at(0), 3, 0, 3, 3),
        ("api", at(60), 2, 4, 1, 1),
        ("api", at(180), 0, 1, 0, 1),
        ("api", None, 1, 1, None, 0),
        (None, at(0), 1, 1, 0, 1),
    ]
    result_df = monitoring.active_connections(
        spark, make_tables(tmp_path, http_requests=rows)
    )
    assert_rows(result_df, [dict(zip(columns, row)) for row in expected])


def test_approximate_latency_percentiles_are_within_rank_error(spark, data_dir):
    requests = [
        r
        for r in load(data_dir, "http_requests")
        if r["status_code"] is not None and is_finite(r["duration"])
    ]
    start_of_hour = {"minute": 0, "second": 0, "microsecond": 0}
    groups = group_rows(
        requests,
        lambda r: (r["ts"].replace(**start_of_hour), r["service"], r["endpoint"]),
    )
    rows = collect_rows(monitoring.latency_percentiles_approx(spark, data_dir))

    assert len(rows) == len(groups)
    for row in rows:
        durations = [
            r["duration"]
            for r in groups[row["hour_start"], row["service"], row["endpoint"]]
        ]
        assert (row["n"], row["max_duration"]) == (len(durations), max(durations))
        assert is_within_rank_error(
            row["p50"], durations, 0.5, 0.005
        ) and is_within_rank_error(row["p95"], durations, 0.95, 0.005)


def test_alert_thresholds_are_configurable(spark, tmp_path):
    input_dir = make_tables(
        tmp_path,
        http_requests=[make_request(1, 0, status_code=500), make_request(2, 1)],
    )
    thresholds = Thresholds(
        max_latency_ms=20, max_error_pct=50, min_requests_per_minute=0
    )
    expected = {
        "window_start": at(),
        "rule": "latency",
        "observed": 48.0,
        "threshold": 20.0,
    }
    assert_rows(
        monitoring.threshold_alerts(spark, input_dir, thresholds=thresholds), [expected]
    )


@pytest.mark.parametrize("windows_per_block", [1, 2, 32])
def test_rate_limit_windows_continue_across_blocks_and_arrow_batches(
    spark, configure, windows_per_block
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "37"})
    rng, requests, expected = random.Random(7), [], []
    for client in range(60):
        gaps = rng.choice(
            [[0, 1], [1, 2, 3], [9, 10, 11], [0, 5, 10, 25], [1, 1, 1, 400]]
        )
        n_requests = rng.choice([1, 5, 400])
        if (
            client == 1
        ):  # Use dense, evenly spaced requests so that windows with different start times never align.
            gaps, n_requests = [0.25], 25_000
        now, window_start, count = -500, None, 0
        for _ in range(n_requests):
            now += rng.choice(gaps)
            window_start, count = (
                (now, 1)
                if window_start is None or now >= window_start + 10
                else (window_start, count + 1)
            )
            requests.append(
                make_request(len(requests), now, client=str(client) if client else None)
            )
            window_fields = {
                "window_start": at(window_start),
                "hit_no": count,
                "limited": count > 3,
            }
            expected.append({"request_id": requests[-1]["request_id"]} | window_fields)
    requests_df = create_local_df(
        spark,
        requests,
        "request_id string, client string, endpoint string, ts timestamp",
    )
    assert_rows(
        limiter.with_windows(
            requests_df, Quota(limit=3, window_seconds=10), windows_per_block
        ),
        expected,
    )


@pytest.fixture(scope="module")
def arrivals() -> list[list[dict]]:
    """Generate 40 minutes of heavy traffic with many late requests, split into three batches by arrival time."""
    rng = random.Random(8)
    requests = [
        make_request(
            i,
            rng.randrange(2400),
            rng.choice([1, 1, 1, 200, 600, 601, 900]),
            client=rng.choice([*["busy"] * 9, None]),
            status_code=rng.choice([*[200] * 37, 429, 500, None]),
            duration=rng.expovariate(3),
        )
        for i in range(9000)
    ]
    requests += [make_request(9000, 90_000, -89_990), *requests[:200]]
    requests.sort(key=lambda row: row["arrived_at"])
    return [requests[:5000], requests[5000:7000], requests[7000:]]


def run_with_restart(
    job, spark, batches: list[list[dict]], tmp_path, table: str = "http_requests"
):
    """Stream the first batch, delete the last checkpoint commit to simulate a crash, then resume with the rest."""
    input_dir = tmp_path / "inbox"
    output_dir = tmp_path / "out"
    job(spark, make_tables(input_dir, **{table: batches[0]}), str(output_dir))
    for commits_dir in Path(output_dir, "checkpoints").glob("*/commits"):
        last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
        for name in (str(last_batch_id), f".{last_batch_id}.crc"):
            (commits_dir / name).unlink(missing_ok=True)
    for rows in batches[1:]:
        add_file(input_dir, table, rows)
    return job(
        spark, str(input_dir), str(output_dir), pace=TriggerConfig(files_per_batch=1)
    ), str(input_dir)


def test_out_of_order_files_cause_no_data_loss(spark, tmp_path):
    failed_request = make_request(0, 10, status_code=500)
    first_batch = [failed_request, *(make_request(i, 10) for i in range(1, 40))]
    batches = [
        first_batch,
        [make_request(100, 7200)],
        [make_request(101, 14_400)],
        [failed_request, make_request(102, 20, status_code=500)],
    ]
    for rows in batches:
        add_file(tmp_path, "http_requests", rows)

    for trigger, expected_outcome in (
        (TriggerConfig(), "allowed"),
        (TriggerConfig(files_per_batch=1), "out_of_order"),
    ):
        expected_alert = {
            "window_start": at(),
            "rule": "errors",
            "n": 42,
            "observed": 300 / 42,
        }
        assert_rows(
            threshold_alerts_stream(spark, str(tmp_path), pace=trigger),
            [expected_alert],
        )
        outcomes = dict(
            rate_limit_stream(spark, str(tmp_path), pace=trigger)
            .select("request_id", "outcome")
            .collect()
        )
        assert (
            outcomes.pop("odd-00102") == expected_outcome
            and list(outcomes.values()) == ["allowed"] * 42
        )


def test_status_does_not_depend_on_arrival_order(spark, data_dir, tmp_path):
    batches = [load(data_dir, "health_probes")[i::3] for i in range(3)]
    status_df, input_dir = run_with_restart(
        service_status_stream, spark, batches, tmp_path, "health_probes"
    )
    assert_rows(status_df, run_sql("service_status_stream", input_dir))
