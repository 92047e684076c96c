"""Tests for the batch and streaming log jobs against plain Python reference implementations."""

import json
import math
from datetime import UTC, datetime, timedelta

import numpy as np
import pytest

from lintel.operators.logs import SearchFilters
from lintel.operators.request_logs import LogSettings
from lintel.plans import logs
from lintel.streaming.logs import ingest_log_stream, request_trace_stream
from lintel.streaming.running import TriggerConfig
from tests.odd_rows import make_request
from tests.support import (
    add_file,
    assert_rows,
    distinct,
    group_rows,
    is_finite,
    is_number,
    parse_json_object,
    load,
    make_tables,
    collect_rows,
)
from tests.test_serving import body_class

MICROSECOND = timedelta(microseconds=1)


def parse_log_row(row: dict) -> dict:
    fields = (
        parse_json_object(row["message"])
        if (row["message"] or "").startswith("{")
        else None
    )
    parsed = row | {"is_json": fields is not None, "event": row["message"]}
    fields = fields or {}
    extras = parse_json_object(row["extra_data"]) or {}
    parsed |= {
        name: fields[name]
        for name in ("event", "service", "request_id")
        if isinstance(fields.get(name), str)
    }
    for name in ("duration", "housing_price"):
        parsed[name] = next(
            (
                float(source[name])
                for source in (fields, extras)
                if is_number(source.get(name))
            ),
            None,
        )
    status_codes = [source.get("status_code") for source in (fields, extras)]
    parsed["status_code"] = next(
        (
            int(c)
            for c in status_codes
            if is_number(c) and c % 1 == 0 and abs(c) < 2**31
        ),
        None,
    )
    try:
        return parsed | {
            "at": datetime.fromisoformat(row["logged_at"]).replace(tzinfo=UTC)
        }
    except ValueError:
        return parsed | {"at": None}


def select_fields(row: dict, names: str) -> dict:
    return {name: row[name] for name in names.split()}


@pytest.fixture(scope="module")
def parsed(data_dir) -> list[dict]:
    return [parse_log_row(row) for row in load(data_dir, "service_logs")]


def run_in_three_batches(job, spark, data_dir: str, tmp_path):
    """Stream the log rows out of order in three micro-batches, restarting after the first."""
    rows = load(data_dir, "service_logs")
    input_dir = tmp_path / "inbox"
    output_dir = str(tmp_path / "out")
    job(spark, make_tables(input_dir, service_logs=rows[::3]), output_dir)
    for batch_index in (1, 2):
        add_file(input_dir, "service_logs", rows[batch_index::3])
    return job(spark, str(input_dir), output_dir, pace=TriggerConfig(files_per_batch=1))


def test_extracts_fields_only_from_valid_json_objects(spark, data_dir, parsed):
    columns = "log_db log_id is_json event service request_id status_code duration housing_price"
    assert_rows(
        logs.parse_log_messages(spark, data_dir),
        [select_fields(row, columns) for row in parsed],
    )


def expected_search_results(
    search_name: str, rows: list[dict], limit: int | None
) -> list[dict]:
    def recency_key(row: dict) -> tuple:
        return row["created_at"].timestamp() if row["created_at"] else -math.inf, row[
            "log_id"
        ]

    return [
        {"search_name": search_name, "result_no": rank}
        | select_fields(row, "log_db log_id created_at service request_id message")
        for db_rows in group_rows(rows, lambda row: row["log_db"]).values()
        for rank, row in enumerate(
            sorted(db_rows, key=recency_key, reverse=True)[:limit], start=1
        )
    ]


def test_default_searches_match_reference(spark, data_dir, parsed):
    errors = [row for row in parsed if row["log_level"] == "ERROR"]
    warnings = [
        row
        for row in parsed
        if (row["log_level"], row["service"]) == ("WARNING", "api")
    ]
    expected = (
        expected_search_results("recent", parsed, 10)
        + expected_search_results("errors", errors, 10)
        + expected_search_results("api_warnings", warnings, 10)
    )
    assert_rows(logs.search_logs(spark, data_dir), expected)


def test_search_without_limit_returns_all_matches(spark, data_dir, parsed):
    matches = [
        row for row in parsed if (row["log_db"], row["request_id"]) == ("api", "own")
    ]
    result_df = logs.search_logs(
        spark, data_dir, SearchFilters(store="api", request_id="own"), limit=0
    )

    assert len(matches) > 10
    assert_rows(result_df, expected_search_results("custom", matches, None))


def test_log_summary_matches_reference(spark, data_dir, parsed):
    expected = []
    dimension_columns = {
        "total": None,
        "level": "log_level",
        "service": "service",
        "logger": "logger_name",
    }
    for log_db, rows in group_rows(parsed, lambda row: row["log_db"]).items():
        for dimension, column in dimension_columns.items():
            rows_by_label = group_rows(
                rows,
                lambda row, column=column: (
                    (row[column] or "unknown") if column else "all"
                ),
            )
            for rank, (label, group) in enumerate(
                sorted(rows_by_label.items(), key=lambda e: (-len(e[1]), e[0])), start=1
            ):
                timestamps = [row["created_at"] for row in group if row["created_at"]]
                expected.append(
                    {
                        "log_db": log_db,
                        "dimension": dimension,
                        "label": label,
                        "n": len(group),
                        "label_rank": rank,
                    }
                    | {
                        "earliest": min(timestamps, default=None),
                        "latest": max(timestamps, default=None),
                    }
                )
    assert_rows(logs.log_summary(spark, data_dir), expected)


def test_request_traces_match_reference(spark, data_dir, parsed):
    def get_timestamps(rows: list[dict]) -> list[datetime]:
        return [row["at"] for row in rows if row["at"]]

    expected = []
    traced_rows = [
        row
        for row in parsed
        if row["request_id"] and row["log_db"] in ("api", "predict")
    ]
    for request_id, rows in group_rows(
        traced_rows, lambda row: row["request_id"]
    ).items():
        api_rows, predict_rows = (
            [row for row in rows if row["log_db"] == log_db]
            for log_db in ("api", "predict")
        )
        responses = [
            (row["log_id"], row["status_code"])
            for row in api_rows
            if row["status_code"] is not None
        ]
        handoff_latency = (
            min(get_timestamps(predict_rows)) - min(get_timestamps(api_rows))
            if get_timestamps(api_rows) and get_timestamps(predict_rows)
            else None
        )
        expected.append(
            {
                "request_id": request_id,
                "seen_in": (
                    "both"
                    if api_rows and predict_rows
                    else "api_only" if api_rows else "predict_only"
                ),
                "n_api": len(api_rows),
                "n_predict": len(predict_rows),
                "n_errors": sum(
                    row["log_level"] in ("ERROR", "CRITICAL") for row in rows
                ),
                "first_at": min(get_timestamps(rows), default=None),
                "last_at": max(get_timestamps(rows), default=None),
                "handoff_micros": (
                    None if handoff_latency is None else handoff_latency // MICROSECOND
                ),
                "status_code": max(responses)[1] if responses else None,
            }
        )
    assert_rows(logs.request_trace(spark, data_dir), expected)


def test_drift_uses_persisted_first_day_baseline(
    spark, data_dir, parsed, tmp_path, out
):
    predictions = [
        row
        for row in parsed
        if (row["log_db"], row["event"])
        == ("predict", "Prediction completed successfully")
        and is_finite(row["housing_price"])
        and row["at"]
    ]
    rows_by_day = group_rows(predictions, lambda row: row["at"].date())
    prices_by_day = {
        day: np.array([row["housing_price"] for row in rows])
        for day, rows in rows_by_day.items()
    }

    def get_bin_proportions(prices: np.ndarray) -> np.ndarray:
        bins = np.clip((prices - 50000) // 195000, 0, 9).astype(int)
        return (np.bincount(bins, minlength=10) + 0.5) / (len(prices) + 5)

    baseline = get_bin_proportions(prices_by_day[min(prices_by_day)])
    expected = [
        {
            "log_date": day,
            "n": len(prices),
            "mean_price": prices.mean(),
            "psi": psi,
            "drifted": bool(psi > 0.3),
        }
        for day, prices in sorted(prices_by_day.items())
        for psi in [
            np.sum(
                (get_bin_proportions(prices) - baseline)
                * np.log(get_bin_proportions(prices) / baseline)
            )
        ]
    ]
    assert_rows(logs.prediction_drift(spark, data_dir, out), expected)

    later_days_dir = make_tables(
        tmp_path / "later",
        service_logs=[
            row for row in predictions if row["at"].date() > min(prices_by_day)
        ],
    )
    assert_rows(logs.prediction_drift(spark, later_days_dir, out), expected[1:])


def test_request_logging_is_idempotent_and_omits_credentials(spark, data_dir, out):
    routes = (
        "/api/v1/predict",
        "/v1/predict",
        "/predict/v1/predict",
        "/api/v1/infer",
        "/v1/infer",
    )
    null_fields = dict.fromkeys(
        "http_method endpoint header_names body_class status_code duration error_type".split()
    )
    expected = []
    for row in distinct(load(data_dir, "http_requests"), "request_id"):
        if row["endpoint"] not in routes:
            continue
        common_fields = (
            null_fields
            | select_fields(row, "request_id service")
            | {"logger_name": f"{row['service']}-middleware"}
        )
        header_names = {name.lower() for name in row["headers"] or {}} - {
            "authorization",
            "cookie",
            "x-api-key",
        }
        request_log = select_fields(row, "http_method endpoint") | {
            "header_names": sorted(header_names),
            "logged_at": row["ts"],
        }
        request_log["body_class"] = (
            body_class(row) if row["http_method"] in ("POST", "PUT", "PATCH") else None
        )
        response_log = {"logged_at": None, "duration": row["duration"]}
        if is_finite(duration := row["duration"]):
            response_log = {
                "logged_at": row["ts"] + round_half_up(duration * 1e6) * MICROSECOND,
                "duration": round_half_up(duration * 1e4) / 1e4,
            }
        if row["error_type"] is None:
            response_log |= {
                "event": "Outgoing response",
                "log_level": "INFO",
            } | select_fields(row, "status_code")
        else:
            response_log |= {
                "event": "Request processing error",
                "log_level": "ERROR",
            } | select_fields(row, "error_type")
        expected.append(
            common_fields
            | request_log
            | {"seq": 1, "event": "Incoming request", "log_level": "INFO"}
        )
        expected.append(common_fields | response_log | {"seq": 2})

    logs.write_request_logs(spark, data_dir, out)
    assert_rows(
        logs.write_request_logs(spark, data_dir, out), expected, key="request_id seq"
    )
    for row in collect_rows(spark.read.parquet(f"{out}/request_logs")):
        assert "made-up-secret" not in str(row) and "Bearer" not in str(row)
        assert json.loads(row["message"])["event"] == row["event"]
        assert json.loads(row["extra_data"])["request_id"] == row["request_id"]


def round_half_up(value: float) -> int:
    return int(math.copysign(math.floor(abs(value) + 0.5), value))


def test_log_settings_control_routes_and_minimum_level(spark, tmp_path):
    requests = [
        make_request(1, 0, endpoint="/health", error_type="Timeout"),
        make_request(2, 0),
    ]
    settings = LogSettings(all_routes=True, lowest_level="warning")
    result_df = logs.write_request_logs(
        spark, make_tables(tmp_path, http_requests=requests), settings=settings
    )
    assert_rows(
        result_df, [{"request_id": "odd-00001", "seq": 2, "log_level": "ERROR"}]
    )


@pytest.mark.parametrize("logged", [True, False])
def test_request_body_logging_is_configurable(spark, tmp_path, logged):
    input_dir = make_tables(
        tmp_path,
        http_requests=[make_request(1, 0, content_type="application/json", body=b"{}")],
    )
    result_df = logs.write_request_logs(
        spark, input_dir, settings=LogSettings(log_request_body=logged)
    )
    assert_rows(
        result_df.filter("seq = 1"), [{"body_class": "parsed" if logged else None}]
    )


def test_log_ingestion_resumes_after_restart(spark, data_dir, parsed, tmp_path):
    expected = [
        select_fields(row, "log_db log_id log_level logger_name request_id event")
        | {"service": "unknown" if row["service"] is None else row["service"]}
        | {"log_date": row["created_at"] and row["created_at"].date()}
        for row in parsed
        if row["log_level"] in ("INFO", "WARNING", "ERROR", "CRITICAL")
    ]
    assert_rows(
        run_in_three_batches(ingest_log_stream, spark, data_dir, tmp_path), expected
    )


def test_trace_stream_matches_requests_regardless_of_arrival_order(
    spark, data_dir, parsed, tmp_path
):
    expected = []
    timestamped_rows = [row for row in parsed if row["request_id"] and row["at"]]
    for request_id, rows in group_rows(
        timestamped_rows, lambda row: row["request_id"]
    ).items():
        received_times = [
            r["at"]
            for r in rows
            if (r["log_db"], r["event"]) == ("api", "Received prediction request")
        ]
        processed_times = [
            r["at"]
            for r in rows
            if (r["log_db"], r["event"]) == ("predict", "Processing prediction request")
        ]
        if received_times:
            start = min(received_times)
            end = min(
                (
                    ts
                    for ts in processed_times
                    if abs(ts - start) <= timedelta(seconds=30)
                ),
                default=None,
            )
            expected.append(
                {
                    "request_id": request_id,
                    "received_at": start,
                    "processed_at": end,
                    "matched": end is not None,
                }
                | {"wait_micros": end and (end - start) // MICROSECOND}
            )
    assert_rows(
        run_in_three_batches(request_trace_stream, spark, data_dir, tmp_path), expected
    )
