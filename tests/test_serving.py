"""Tests for request validation and scoring, using Python's JSON parser as the reference."""

import json
import math
import re

import numpy as np
import pytest
from lintel.streaming.running import TriggerConfig
from lintel.streaming.scoring import score_request_stream, serve_across_promotions
from tests.odd_rows import INFERENCE_PAYLOAD, PRICE_PAYLOAD
from tests.support import (
    add_file,
    assert_rows,
    at,
    parse_decimal,
    distinct,
    is_finite,
    parse_json_object,
    load,
    make_tables,
    parse_strict_json,
)
from tests.test_registry import apply_promotions, get_stages

OFFSETS = {
    "<1H OCEAN": 50000,
    "INLAND": -20000,
    "ISLAND": 100000,
    "NEAR BAY": 30000,
    "NEAR OCEAN": 40000,
}
WEIGHTS = [-2000, 1500, -300, 50, -100, 5, 100, 40000, 0.8]
SNAKE_CASE = [re.sub("([A-Z])", r"_\1", key).lower() for key in PRICE_PAYLOAD]
KEYS = {
    "predict": list(PRICE_PAYLOAD),
    "internal": SNAKE_CASE,
    "infer": list(INFERENCE_PAYLOAD),
}
KINDS = {
    f"{api}/v1/{kind}": kind for api in ("", "/api") for kind in ("predict", "infer")
} | {"/predict": "internal"}


def parse_field_value(key: str, value):
    if key.startswith("ocean"):
        return (
            value
            if isinstance(value, str) and (key == "ocean_proximity" or value in OFFSETS)
            else None
        )
    if isinstance(value, str):
        return parse_decimal(value)
    return float(value) if isinstance(value, int | float) and is_finite(value) else None


def validate_message(message: dict) -> dict:
    kind = KINDS[message["endpoint"]]
    body = parse_json_object(message["body"])
    values = {key: parse_field_value(key, (body or {}).get(key)) for key in KEYS[kind]}
    errors = ["body:invalid"]
    if body is not None:
        errors = sorted(
            f"{k}:{'invalid' if k in body else 'missing'}"
            for k, value in values.items()
            if value is None
        )
    return message | {
        "request_kind": kind,
        "values": values,
        "errors": errors,
        "valid": not errors,
    }


def raw_price(request: dict) -> float:
    *numeric_features, ocean_proximity = request["values"].values()
    return (
        200000
        + sum(weight * x for weight, x in zip(WEIGHTS, numeric_features))
        + OFFSETS.get(ocean_proximity, 0)
    )


def expected_price_response(request: dict) -> dict:
    response = (
        (200, float(max(raw_price(request), 50000)), 0.85)
        if request["valid"]
        else (422, None, None)
    )
    return {
        "message_id": request["message_id"],
        **dict(zip(("status_code", "housing_price", "accuracy"), response)),
    }


def body_class(row: dict) -> str | None:
    if not row["body"]:
        return None
    if "application/json" not in (row["content_type"] or "").lower():
        return "_non_json"
    if len(row["body"]) > 10_000:
        return "_truncated"
    try:
        parse_strict_json(row["body"])
    except ValueError:
        return "_parse_error"
    return "parsed"


@pytest.fixture(scope="module")
def calls(data_dir) -> list[dict]:
    messages = distinct(load(data_dir, "scoring_requests"), "message_id")
    return [
        validate_message(message)
        for message in messages
        if message["endpoint"] in KINDS
    ]


@pytest.fixture(scope="module")
def served(data_dir) -> dict[str, dict]:
    versions = sorted(
        load(data_dir, "model_versions"), key=lambda version: version["model_version"]
    )
    return {
        version["stage"]: version
        for version in versions
        if version["model_name"] == "home_value_main"
    }


def expected_prediction(request: dict, version: dict) -> float:
    return version["intercept"] + sum(
        version["weights"][key] * value for key, value in request["values"].items()
    )


def test_stream_scores_each_message_exactly_once_across_restarts(
    spark, data_dir, calls, tmp_path, out
):
    messages = load(data_dir, "scoring_requests")
    input_dir = tmp_path / "inbox"
    score_request_stream(
        spark, make_tables(input_dir, scoring_requests=messages[::3]), out
    )
    add_file(input_dir, "scoring_requests", messages[1::3] + messages[:60])
    add_file(input_dir, "scoring_requests", messages[2::3])
    result_df = score_request_stream(
        spark, str(input_dir), out, TriggerConfig(files_per_batch=1)
    )

    predict_requests = [r for r in calls if r["request_kind"] == "predict"]
    assert_rows(
        result_df,
        [
            expected_price_response(r) | {"ts": r["ts"], "request_date": r["ts"].date()}
            for r in predict_requests
        ],
    )
    assert spark.read.parquet(f"{out}/service_logs.parquet").count() == sum(
        r["valid"] for r in predict_requests
    )


def test_scoring_uses_model_version_active_at_request_time(
    spark, data_dir, calls, served, tmp_path, out
):
    versions = [
        row
        for row in load(data_dir, "model_versions")
        if row["model_name"] == "home_value_main"
    ]
    versions_by_number = {row["model_version"]: row for row in versions}
    infer_requests = [r for r in calls if r["request_kind"] == "infer"]
    same_ts_promotion = {
        "action_id": -7,
        "kind": "promote",
        "acted_at": next(r["ts"] for r in infer_requests if r["valid"]),
    }
    actions = [
        *load(data_dir, "registry_actions"),
        versions_by_number[max(versions_by_number)] | same_ts_promotion,
    ]
    changes = apply_promotions(get_stages(versions), actions)
    expected = []
    for request in infer_requests:
        history = [
            versions_by_number[change["serving"]]
            for change in changes
            if change["acted_at"] <= request["ts"]
        ]
        version = [served["Production"], *history][-1]
        is_servable = all(
            map(
                is_finite,
                [
                    version["intercept"],
                    *map((version["weights"] or {}).get, INFERENCE_PAYLOAD),
                ],
            )
        )
        response = (503 if request["valid"] else 422, None, None)
        if request["valid"] and is_servable:
            response = (
                200,
                version["model_version"],
                expected_prediction(request, version),
            )
        expected.append(
            {
                "message_id": request["message_id"],
                "ts": request["ts"],
                "request_date": request["ts"].date(),
            }
            | dict(zip(("status_code", "model_version", "prediction"), response))
        )

    messages = load(data_dir, "scoring_requests")
    input_dir = make_tables(
        tmp_path / "inbox", model_versions=versions, registry_actions=actions
    )
    add_file(input_dir, "scoring_requests", messages[::2])
    serve_across_promotions(spark, input_dir, out)
    add_file(input_dir, "scoring_requests", messages[1::4] + messages[:200])
    add_file(input_dir, "scoring_requests", messages[3::4])

    assert_rows(
        serve_across_promotions(
            spark, input_dir, out, pace=TriggerConfig(files_per_batch=1)
        ),
        expected,
    )
    assert len({row["model_version"] for row in expected}) > 2
    assert spark.read.parquet(f"{out}/quarantine").count() == sum(
        not r["valid"] for r in infer_requests
    )
