"""Test the dataset jobs against pure Python reference implementations."""

import json
import math
import random
import re
from pathlib import Path

import numpy as np
import pytest

from lintel.housing import FEATURE_HEADERS, FEATURES, HOLDOUT_COLUMNS
from lintel.operators import profiling
from tests.support import assert_rows, parse_decimal, group_rows, load, md5

COLUMNS = [*FEATURES, "target"]


def read_lines_by_file(data_dir: str) -> dict[str, list[str]]:
    lines = sorted(load(data_dir, "file_lines"), key=lambda line: line["line_no"])
    return {
        path: [r["line_text"] for r in rows]
        for path, rows in group_rows(lines, lambda r: r["file_path"]).items()
    }


def split_lines(lines: list[str]) -> list[list[str]]:
    records = []
    for raw_line in lines:
        line = raw_line.removeprefix("\ufeff").removesuffix("\r")
        fields = [""]
        in_quotes = False
        for character in line:
            if character == '"':
                in_quotes = not in_quotes
            elif character == "," and not in_quotes:
                fields.append("")
            else:
                fields[-1] += character
        if line.strip(" "):
            records.append(fields)
    return records


def parse_record(error: str | None, fields: list[str], columns=COLUMNS) -> dict:
    values = [] if error else [parse_decimal(field) for field in fields]
    error = error or (None in values and "bad_number")
    return (
        {"status": error, **dict.fromkeys(columns)}
        if error
        else {"status": "ok", **dict(zip(columns, values))}
    )


def select_feature_fields(
    header: list[str], columns: list[str], fields: list[str]
) -> tuple[str | None, list[str]]:
    if any(columns.count(name) != 1 for name in FEATURE_HEADERS.values()):
        return "bad_header", []
    if len(fields) != len(header):
        return "bad_width", []
    return None, [fields[columns.index(name)] for name in FEATURE_HEADERS.values()]


def parse_combined_records(files: dict) -> list[dict]:
    rows = []
    for path, lines in files.items():
        if (match := re.fullmatch(r"data/raw/([^/]+)/full\.csv", path)) and split_lines(
            lines
        ):
            header, *records = split_lines(lines)
            for record_no, fields in enumerate(records, start=1):
                error, features = select_feature_fields(header, header[:-1], fields)
                rows.append(
                    {"batch": match[1], "record_no": record_no}
                    | parse_record(error, [*features, fields[-1]])
                )
    return rows


def parse_paired_records(files: dict) -> list[dict]:
    rows = []
    for path, lines in files.items():
        match = re.fullmatch(r"(data/raw/([^/]+))/features\.csv", path)
        if not match or f"{match[1]}/full.csv" in files:
            continue
        feature_rows = split_lines(lines)
        target_rows = split_lines(files.get(f"{match[1]}/target.csv", []))
        for record_no in range(1, len(feature_rows)):
            error, values = select_feature_fields(
                feature_rows[0], feature_rows[0], feature_rows[record_no]
            )
            if f"{match[1]}/target.csv" not in files:
                error = "no_target"
            elif len(feature_rows) != len(target_rows):
                error = "uneven"
            else:
                error = error or (
                    len(target_rows[record_no]) != len(target_rows[0]) and "bad_width"
                )
                values.append(target_rows[record_no][0])
            rows.append(
                {"batch": match[2], "record_no": record_no}
                | parse_record(error, values)
            )
    return rows


def parse_holdout_records(files: dict) -> list[dict]:
    return [
        {"file_path": path, "record_no": record_no}
        | parse_record(len(fields) != 9 and "bad_width", fields, HOLDOUT_COLUMNS)
        for path, lines in files.items()
        if path.startswith("data/eval/")
        for record_no, fields in enumerate(split_lines(lines), start=1)
    ]


def write_files(root: Path, files: dict[str, list[str]]) -> str:
    for path, lines in files.items():
        (root / path).parent.mkdir(parents=True, exist_ok=True)
        (root / path).write_bytes("".join(f"{line}\n" for line in lines).encode())
    return str(root)


@pytest.fixture(scope="module")
def files(data_dir) -> dict[str, list[str]]:
    return read_lines_by_file(data_dir)


def test_describe_computes_exact_quartiles(spark):
    rng = random.Random(5)
    rows = [
        (
            rng.lognormvariate(0, 3),
            rng.choice([1.0, 1.0, rng.random()]),
            float(n % 4),
            None,
        )
        for n in range(40_002)
    ]
    df = spark.createDataFrame(
        rows, "smooth double, heavy double, steps double, empty double"
    )
    expected = [
        {"column_name": name}
        | {key: float(np.quantile(values, q)) for key, q in profiling.QUARTILES.items()}
        for name, values in zip(df.columns[:3], zip(*rows))
    ]
    expected.append({"column_name": "empty", **dict.fromkeys(profiling.QUARTILES)})
    assert_rows(profiling.describe(df, df.columns), expected, tolerance=1e-13)
