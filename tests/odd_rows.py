"""Edge-case rows for every table. All data is synthetic, including the credentials and malformed text."""

import itertools
import json
import random

from lintel.housing import FEATURE_HEADERS, FEATURES, HOLDOUT_FEATURES
from tests.support import INF, NAN, at, make_line_rows

FIRST_ID = 10**12
INVALID_NUMBERS = [None, NAN, INF, -INF]

PRICE_PAYLOAD = {
    "longitude": -122.23,
    "latitude": 37.88,
    "housingMedianAge": 41,
    "totalRooms": 880,
    "totalBedrooms": 129,
    "population": 322,
    "households": 126,
    "medianIncome": 8.3252,
    "medianHouseValue": 452600,
    "oceanProximity": "NEAR BAY",
}
INFERENCE_PAYLOAD = {
    name: index / 10 for index, name in enumerate(FEATURE_HEADERS.values())
}
HEADER = ",".join(FEATURE_HEADERS.values())


def _numbered(name: str, rows) -> list[dict]:
    return [{name: FIRST_ID + index} | row for index, row in enumerate(rows)]


def districts() -> list[dict]:
    base = dict(zip(FEATURES, (3.0, 20.0, 5.0, 1.0, 900.0, 3.0, 36.0, -119.0))) | {
        "target": 2.0
    }
    rows = [
        base | {"market": "alone"},
        *[base | {"market": "all alike", "target": 0.1}] * 12,
    ]
    rows += [
        base | {"market": market, "med_inc": 4.0}
        for market in (None, "unknown", "", "Unknown ")
    ]
    rows += [
        base | {"market": "broken", name: value}
        for name in ("latitude", "target")
        for value in INVALID_NUMBERS
    ]
    return [*_numbered("row_id", [*rows, {"market": "nothing"}]), base | {"row_id": -7}]


def file_lines() -> list[dict]:
    valid = "3,20,5,1,900,3,36,-119"
    numbers = [
        " 2 ",
        "+2.",
        ".2e1",
        '"2"',
        '" 2 "',
        "2d",
        "0x2",
        "1e999",
        "nan",
        "",
        "2 2",
        "\t2",
        "２",
        '"2,0"',
        '"2',
    ]
    json_prefix = '{"model_type": "ridge", "test_metrics": {"r2_score": 0.5, "rmse": 1}'
    files = {
        "data/raw/odd numbers/full.csv": [
            " ",
            f"{HEADER},MedInc",
            *(f"{valid},{n}" for n in numbers),
            valid,
            ",",
        ],
        "data/raw/marks/full.csv": [
            "\ufeff\r",
            f"\ufeff{HEADER},y\r",
            f"\ufeff{valid},2\r",
            f"{valid},2\r\r",
            "\t",
        ],
        "data/raw/extra/full.csv": [
            f'"a,b",{HEADER},y',
            f'"x,""y""",{valid},2',
            f"x,{valid},2,",
        ],
        "data/raw/twice/full.csv": [f"{HEADER},MedInc,y", f"{valid},3,2"],
        "data/raw/target last/full.csv": [f"y,{HEADER}", f"2,{valid}"],
        "data/raw/too/deep/full.csv": [f"{HEADER},y", f"{valid},2"],
        "data/raw/upper/FULL.CSV": [f"{HEADER},y", f"{valid},2"],
        "data/raw/pairs/features.csv": [HEADER, valid, "", "1", valid, valid, valid],
        "data/raw/pairs/target.csv": [
            "",
            "y,note",
            "1,a",
            "2,b",
            "3",
            "x,c",
            " ",
            "1.5,d",
        ],
        "data/raw/blank target/features.csv": [HEADER, valid],
        "data/raw/blank target/target.csv": [""],
        "data/raw/blank full/full.csv": ["  "],
        "data/raw/blank full/features.csv": [HEADER, valid],
        "data/raw/blank full/target.csv": ["y", "1"],
        "data/raw/misnamed/features.csv": [HEADER.lower(), valid],
        "data/raw/misnamed/target.csv": ["y", "1"],
        "data/raw/reordered/a.csv": ["x", "1", "2"],
        "backup/raw/reordered/a.csv": ["x", "2", "1"],
        "data/raw/doubled/a.csv": ["x", "1", "1"],
        "backup/raw/doubled/a.csv": ["x", "2", "2"],
        "backup/raw/gaps/full.csv": [f"{HEADER},y", f"{valid},1", f"{valid},2"],
        "data/eval/one": [f"{valid},100000"],
        "data/eval/zero": [f"{valid},0", f"{valid},5", "x"],
        "data/eval/deep/bad": ["", valid, f"{valid},x", f"{valid},1,2"],
        "results/odd/all.jsonl": [
            json_prefix + "}",
            " "
            + json_prefix
            + ', "best_params": {"a": 1, "a": 2}, "feature_importance": {}}\r',
            json_prefix + "} trailing",
            json_prefix,
            "[" + json_prefix + "}]",
            json_prefix + ', "model_type": 3}',
            json_prefix
            + ', "test_metrics": {"r2_score": "0.7", "rmse": 2, "rmse": 3e0, "ok": true, "x": null}}',
            json_prefix + ', "training_time": NaN}',
            json_prefix
            + ', "best_params": "{\\"a\\": 1}", "search_type": 4, "training_time": "5", "cv_metrics": []}',
            json_prefix
            + ', "cv_metrics": {"cv_r2_mean": -0.0, "folds": 5, "cv_all": [1]}, "finished_at": "soon"}',
            json_prefix
            + ', "finished_at": "2025-02-30T01:02:03", "train_metrics": {"": 1, "\'q": 2}}',
            '{"model_type": "", "search_type": "a,\\"b\\"\\n c ", "train_metrics": {"mse": 1}}',
            '{"Model_Type": "ridge"}',
            "",
        ],
        "results/odd/deeper/all.jsonl": [json_prefix + "}"],
    }
    sparse_lines = zip((-5, 40_000, 10**15), files["backup/raw/gaps/full.csv"])
    return make_line_rows(files) + [
        {"file_path": "data/raw/gaps/full.csv", "line_no": n, "line_text": t}
        for n, t in sparse_lines
    ]


def past_predictions() -> list[dict]:
    pairs_by_version = {
        1: [(100_000.1, 100_000.1)],
        2: [(0.1, 0.3)] * 7,
        3: [(200_000.0, 50_000.0), (200_000.0, 2_000_000.0), (200_000.0, 2_000_000.1)],
        4: [(0.0, 1.0), (-0.0, 0.0), (5.0, 4.0)],
        5: [(value, 1.0) for value in INVALID_NUMBERS]
        + [(1.0, value) for value in INVALID_NUMBERS],
        6: [(2.0 * value, float(value)) for value in range(101)],
        7: [(60_000.0 * n, 60_000.0 * n) for n in range(1, 20)] + [(1.0, 1.0)],
        8: [(300_000.0, 250_000.0)] * 9000 + [(1.0, 2.0), (900_000.0, 2.0)],
    }
    return [
        {
            "model_name": "odd",
            "model_version": version,
            "split": "test",
            "row_id": FIRST_ID + n % 40,
        }
        | {"actual": actual, "predicted": predicted}
        for version, pairs in pairs_by_version.items()
        for n, (actual, predicted) in enumerate(pairs)
    ]


def training_runs() -> list[dict]:
    tuned_params = {"final_a": "1", "final_a b": None, "Final_c": "2", "final_a-": "x"}
    runs = {
        "odd/ties": [
            ({"test_r2_score": 0.7, "cv_r2_std": 0.0, "test_rmse": 0.1}, tuned_params)
        ]
        * 3,
        "odd.ties": [
            ({"test_r2_score": 0.6, "cv_r2_std": NAN}, None),
            ({"test_r2_score": 0.59}, tuned_params),
        ],
        "_odd::ties_": [
            ({"test_r2_score": value, "test_mae": None}, {})
            for value in (-1.0, 0.0, -0.0)
        ],
        "/.:": [
            ({"test_r2_score": value, "cv_r2_std": 0.1}, tuned_params)
            for value in (0.2, -0.5)
        ],
        "odd": [({"test_r2_score": -3.0}, None)],
        "no scores": [
            (None, None),
            ({}, {}),
            *(({"test_r2_score": value}, None) for value in INVALID_NUMBERS),
        ],
        'line\nbreak, "quoted" ': [({"test_r2_score": 0.9}, None)],
    }
    return [
        {
            "run_id": f"odd-{name}-{n}",
            "experiment_name": name,
            "start_time": at(),
            "active": True,
        }
        | {"metrics": metrics, "params": params}
        for name, entries in runs.items()
        for n, (metrics, params) in enumerate(entries)
    ]


def tuning_trials() -> list[dict]:
    rng = random.Random(2)
    studies = {
        "all failed": [({"a": "1"}, value) for value in (-INF, NAN, None, -INF)],
        "endless": [
            (None, 0.5),
            ({"a": None}, INF),
            ({"a": "1", "a b": "2"}, 0.7),
            ({"a": "2"}, 0.7),
        ],
        "all alike": [({"a": str(n)}, 0.1) for n in range(15)],
        "spellings": [
            (
                {
                    "x": rng.choice(["{}", "{}.0", "{}e0"]).format(n // 3),
                    "y": str(n or "none"),
                },
                rng.random(),
            )
            for n in range(45)
        ],
    }
    return [
        {
            "study": study,
            "trial_no": (n - 2) * 9_000,
            "params": params,
            "objective": objective,
        }
        for study, trials in studies.items()
        for n, (params, objective) in enumerate(trials)
    ]


_WEIGHTS = dict.fromkeys(HOLDOUT_FEATURES, 1.0)
_ARTIFACTS = {
    "one record": (100_000.0, _WEIGHTS, "data/eval/one"),
    "zero label": (1.0, _WEIGHTS, "data/eval/zero"),
    "bad file": (1.0, _WEIGHTS, "data/eval/deep/bad"),
    "no file": (1.0, _WEIGHTS, None),
    "no weights": (1.0, {}, "data/eval/one"),
    "null weight": (1.0, _WEIGHTS | {"latitude": None}, "data/eval/one"),
    "extra weight": (1.0, _WEIGHTS | {"x": 1.0}, "data/eval/one"),
    "odd intercept": (NAN, {"x": 1.0}, "data/eval/one"),
}


def registered_models() -> list[dict]:
    paths = {name: path for name, (_, _, path) in _ARTIFACTS.items()} | {
        "odd": None,
        "no versions": "data/eval/one",
    }
    return [
        {"model_name": name, "created_at": at(), "eval_path": path}
        for name, path in paths.items()
    ]


def model_versions() -> list[dict]:
    stages = itertools.cycle(
        [
            "Production",
            "None",
            "Staging",
            "Production",
            "Archived",
            "production",
            "None",
        ]
    )
    tags = itertools.cycle(
        [
            None,
            {},
            {
                "metric_": "1",
                "metric_a": " -1.5e3 ",
                "metric_b": "",
                "metric_c": None,
                "metric_metric_d": "1e999",
            },
            {"Metric_a": "1", "approval_status": "pending", "rejection_reason": None},
        ]
    )
    base = {"status": "READY", "created_at": at()}
    rows = [
        base
        | {
            "model_name": name,
            "model_version": version,
            "stage": next(stages),
            "tags": next(tags),
        }
        for name in ("odd", "unregistered")
        for version in (-1, *range(1, 21), 70_000)
    ]
    return rows + [
        base
        | {
            "model_name": name,
            "model_version": 1,
            "stage": "None",
            "run_id": "odd-odd/ties-0",
        }
        | {"intercept": intercept, "weights": weights}
        for name, (intercept, weights, _) in _ARTIFACTS.items()
    ]


def registry_actions() -> list[dict]:
    rng = random.Random(3)

    def sample_evaluation() -> dict | None:
        scores = {
            "r2": [0.5, 0.7, 0.8],
            "mape": [15.0, 25.0, 26.0],
            "coverage": [94.9, 95.0],
        }
        sampled_scores = {
            name: rng.choice(2 * values + INVALID_NUMBERS)
            for name, values in scores.items()
        }
        return rng.choice([*[sampled_scores] * 8, dict.fromkeys(scores), None])

    rows = _numbered(
        "action_id",
        (
            {
                "kind": (
                    rng.choice(["approval"] * 6 + ["register", "deploy", "Approval"])
                    if n > 5
                    else "promote"
                ),
                "model_name": rng.choice(
                    ["odd"] * 6
                    + ["unregistered", "no versions", "_odd/", "new.name", ""]
                ),
                "model_version": rng.choice([None, 99, 2, 2, 2, *range(1, 12)]),
                "decision": rng.choice(
                    ["approve"] * 4 + ["reject", "review", "Approve", None]
                ),
                "actor": rng.choice(["someone"] * 8 + [" ", "", None]),
                "acted_at": at(rng.randrange(20)),
                "comments": rng.choice([None, "", " ", "two\nlines"]),
                "run_id": rng.choice(
                    [
                        None,
                        "lost",
                        "odd-no scores-0",
                        "odd-no scores-3",
                        "odd-_odd::ties_-0",
                    ]
                ),
                "evaluation": sample_evaluation(),
            }
            for n in range(300)
        ),
    )
    unversioned = {
        "model_name": "no versions",
        "decision": "approve",
        "actor": "someone",
        "acted_at": at(),
    }
    rows += [
        unversioned | {"action_id": -1, "kind": "approval"},
        unversioned | {"action_id": -2, "kind": "deploy"},
    ]
    return rows + rows[:40]


def make_edge_case_bodies(payload: dict) -> list[bytes | None]:
    """Return a valid request body for the payload, followed by malformed and edge-case variants."""
    text = json.dumps(payload)
    first_key = next(iter(payload))
    last_key = list(payload)[-1]
    values = [
        '"1.5"',
        '" -2e1 "',
        '"1f"',
        '"NaN"',
        '"true"',
        '""',
        '"1\\n"',
        "true",
        "false",
        "null",
        "[1]",
        "{}",
    ]
    values += [
        "1e999",
        "NaN",
        "01",
        "1.",
        "+1",
        "-0",
        "1E2",
        "9" * 30,
        '"INLAND"',
        '"\\u0049SLAND"',
        '"inland"',
    ]
    bodies = [
        text,
        f" \n{text}\t",
        text + "x",
        text + text,
        text + "]",
        f"{text},{text}",
        f"[{text}]",
        "\ufeff" + text,
    ]
    bodies += [
        text.replace('"', "'"),
        text[:-1],
        text[:-1] + ",}",
        text.lower(),
        text + ',{"digest":"0"}]',
        "{}",
    ]
    bodies += [
        "",
        " ",
        "null",
        "1",
        "1 2",
        '"a"',
        '1,"a"',
        "/* */{}",
        "{null: 1}",
        text + "\0",
    ]
    bodies += [
        f'{text[:-1]}, "{key}": {value}}}'
        for key in (first_key, last_key)
        for value in values
    ]
    bodies += [
        f'{{"{first_key}": null, "x": {{"a": 1, "a": "\\"", "{last_key}": 0}}, {text[1:]}',
        '{"x": "\t", ' + text[1:],
    ]
    bodies += [
        f'{text[:-1]}, "pad": "{"é" * 4000}"}}'.ljust(size - 4000)
        for size in (10_000, 10_001)
    ]
    invalid_utf8 = [
        text[:-1].encode() + b', "x": "' + seq + b'"}'
        for seq in (b"\xff", b"\xed\xa0\x80", b"\xc0\xaf")
    ]
    return [*map(str.encode, bodies), *invalid_utf8, None]


def scoring_requests() -> list[dict]:
    internal_payload = dict(
        zip(
            [*HOLDOUT_FEATURES, "median_house_value", "ocean_proximity"],
            PRICE_PAYLOAD.values(),
        )
    )
    payloads = {
        "/v1/predict": PRICE_PAYLOAD,
        "/predict": internal_payload,
        "/api/v1/infer": INFERENCE_PAYLOAD,
    }
    request_ids = itertools.cycle([None, "", "reused"])
    content_types = itertools.cycle(
        [*["application/json"] * 4, "x; APPLICATION/Json; y", "text/plain", None]
    )
    rows = _numbered(
        "message_id",
        (
            {
                "request_id": next(request_ids),
                "ts": at(-0.000001 * (n % 2)),
                "endpoint": endpoint,
            }
            | {"content_type": next(content_types), "body": body}
            for endpoint, payload in payloads.items()
            for n, body in enumerate(make_edge_case_bodies(payload))
        ),
    )
    return rows + rows[::9]


def make_request(number: int, seconds: float, delay: float = 1, **fields) -> dict:
    """Build a successful price request that starts at ``at(seconds)`` and is ingested ``delay`` seconds later."""
    return {
        "request_id": f"odd-{number:05d}",
        "ts": at(seconds),
        "arrived_at": at(seconds + delay),
        "client": "192.0.2.1",
        "service": "api",
        "http_method": "POST",
        "endpoint": "/v1/predict",
        "status_code": 200,
        "duration": 0.02,
    } | fields


def http_requests() -> list[dict]:
    rng, counter = random.Random(4), itertools.count()
    headers = {
        "AUTHORIZATION": "made-up-secret",
        "Cookie": "made-up-secret",
        "Accept": "a",
        "accept": None,
    }
    durations = [
        NAN,
        INF,
        -INF,
        -1.0,
        0.0,
        4e-7,
        6e-7,
        0.01,
        10.0,
        11.0,
        60.0,
        120.0,
        86_400.0,
    ]
    rows = [
        make_request(next(counter), -60, duration=duration, service="odd/é")
        for duration in durations
    ]
    rows += [
        make_request(next(counter), start, duration=30.0, service="")
        for start in (-30, 0, 30, 30)
    ]
    rows += [
        make_request(next(counter), 0, delay, status_code=503)
        for delay in (600, 600.000001, -4000)
    ]
    rows += [
        make_request(next(counter), 9000, 7200, status_code=code)
        for code in (399, 400, 599, 600, 422, None)
    ]
    rows += [
        make_request(next(counter), -56 * 365 * 86_400 - 0.5, client=client)
        for client in (None, None, "")
    ]
    rows += [
        make_request(next(counter), 3000 + 60 * n, client="on the dot")
        for n in range(70)
    ]
    rows += [
        make_request(next(counter), 8000 + rng.randrange(150), status_code=429)
        for _ in range(700)
    ]
    rows += [
        make_request(
            next(counter),
            5,
            headers=headers,
            content_type="application/json",
            body=body,
            **fields,
        )
        for body in (b"[1]", b"{", b"\xff", b"")
        for fields in ({}, {"http_method": "GET"}, {"error_type": "Timeout"})
    ]
    return rows + rows[::7]


def service_logs() -> list[dict]:
    def make_event(name: str, request_id: str, **fields) -> str:
        return json.dumps({"event": name, "request_id": request_id} | fields)

    messages = [
        None,
        "",
        "{",
        "{}",
        ' {"event": "x"}',
        '{"event": "x"} y',
        '{"event": 1, "service": null}',
    ]
    messages += [
        '{"service": "", "request_id": ""}',
        '{"service": "a/b", "x": {"event": "y", "event": "z"}}',
    ]
    messages += [
        '{"status_code": 200.5, "duration": "1", "housing_price": true, "request_id": 7}'
    ]
    messages += [
        '{"status_code": 500, "status_code": 201, "duration": 1e-3}',
        '{"status_code": 99999999999}',
    ]
    extras = [
        None,
        '{"status_code": 404, "duration": 2, "housing_price": 3.5}',
        '{"status_code": 404',
    ]
    rows = [
        {
            "message": message,
            "extra_data": extra,
            "request_id": "own",
            "service": service,
        }
        for message, (extra, service) in itertools.product(
            messages, zip(extras, (None, "", "api"))
        )
    ]
    received = "Received prediction request"
    processing = "Processing prediction request"
    events = [
        ("api", received, "edge", "00:01:00"),
        ("api", received, "edge", "00:02:00"),
        ("predict", processing, "edge", "00:00:29.999999"),
        ("predict", processing, "edge", "00:00:30"),
        ("api", received, "missed", "00:01:00"),
        ("predict", processing, "missed", "00:01:30.000001"),
        ("api", processing, "missed", "00:01:01"),
        ("api", received, "no time", "25:00:00"),
        ("other", received, "edge", "00:00:00"),
    ]
    rows += [
        {"log_db": db, "message": make_event(e, id_), "logged_at": f"2025-04-01T{t}"}
        for db, e, id_, t in events
    ]
    rows += [
        {"message": received, "request_id": "plain"},
        {"message": make_event(received, "x").replace("R", "\\u0052")},
    ]
    rows += [
        {
            "log_db": "predict",
            "message": make_event(
                "Prediction completed successfully", "priced", housing_price=price
            ),
        }
        for price in (-1e30, 245_000, 244_999.99, 5e6)
    ]
    levels = itertools.cycle(["WARNING", "ERROR", "error", "DEBUG", "CRITICAL"])
    timestamps = itertools.cycle([at(), at(-1), None, at()])
    base = {"log_db": "api", "logged_at": "2025-03-31T23:59:59.5"}
    return _numbered(
        "log_id",
        (
            base | {"log_level": next(levels), "created_at": next(timestamps)} | row
            for row in rows
        ),
    )


def health_probes() -> list[dict]:
    predictions = [*INVALID_NUMBERS, 49_999.9, 50_000.0, 2_000_000.0]
    latencies = itertools.cycle([*INVALID_NUMBERS, 999.9, 1000.0])
    states = itertools.cycle([True, False, None])
    rows = [
        {
            "ts": at(-0.000001 * (n % 2)),
            "instance_name": "odd",
            "action_id": FIRST_ID + n,
            "is_up": next(states),
        }
        | {"prediction": predictions[n % 7], "latency_ms": next(latencies)}
        for n in range(300)
    ]
    rows.append({"ts": at(), "instance_name": "never known"})
    return _numbered("probe_id", (row | {"service": "api"} for row in rows))
