"""Helpers for building small test tables and comparing results."""

import hashlib
import json
import math
import os
import re
import time
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lintel.sources.tables import SCHEMAS

NAN, INF = math.nan, math.inf


def at(seconds: float = 0) -> datetime:
    """Return the timestamp ``seconds`` after midnight UTC on 2025-04-01, a date with no rows in the sample tables."""
    return datetime(2025, 4, 1, tzinfo=UTC) + timedelta(seconds=seconds)


def load(folder, table: str) -> list[dict]:
    return pq.read_table(f"{folder}/{table}.parquet").to_pylist(
        maps_as_pydicts="strict"
    )


def add_file(folder, table: str, rows: list[dict]) -> None:
    """Append the rows to a table as a new Parquet part file."""
    path = Path(folder, f"{table}.parquet")
    path.mkdir(parents=True, exist_ok=True)
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table]))
    part_no = len(list(path.iterdir()))
    pq.write_table(
        pa.Table.from_pylist(rows, schema), file := path / f"part-{part_no:04d}.parquet"
    )
    os.utime(
        file, (time.time() + part_no,) * 2
    )  # Streaming sources order files by mtime, at only millisecond precision.


def make_tables(folder, **tables: list[dict]) -> str:
    for table, rows in tables.items():
        add_file(folder, table, rows)
    return str(folder)


def make_line_rows(files: dict[str, list[str]]) -> list[dict]:
    return [
        {"file_path": path, "line_no": line_no, "line_text": text}
        for path, lines in files.items()
        for line_no, text in enumerate(lines, start=1)
    ]


def collect_rows(result: DataFrame | pa.Table | list[dict]) -> list[dict]:
    """Collect rows as dictionaries, normalizing timestamp columns to UTC."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = result.to_pylist(maps_as_pydicts="strict")
    return [{name: _to_utc(value) for name, value in row.items()} for row in result]


def _to_utc(value):
    if isinstance(value, datetime):
        return value.astimezone(UTC) if value.tzinfo else value.replace(tzinfo=UTC)
    return value


def _is_close(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, int | float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance
        )
    return actual == expected


def assert_rows(
    actual, expected, key: str | None = None, tolerance: float = 1e-9
) -> None:
    """Assert rows match on the columns of ``expected``, in any order. The sort key defaults to all non-float columns."""
    actual, expected = collect_rows(actual), collect_rows(expected)
    assert len(actual) == len(expected)
    if not expected:
        return
    float_cols = {
        name
        for row in actual + expected
        for name, value in row.items()
        if isinstance(value, float)
    }
    key_cols = (
        key.split() if key else [name for name in expected[0] if name not in float_cols]
    )
    for actual_row, expected_row in zip(
        *(
            sorted(rows, key=lambda r: repr([r[n] for n in key_cols]))
            for rows in (actual, expected)
        )
    ):
        mismatches = {
            name: (actual_row[name], value)
            for name, value in expected_row.items()
            if not _is_close(actual_row[name], value, tolerance)
        }
        assert (
            not mismatches
        ), f"(actual, expected) differ in {mismatches} for {expected_row}"


def is_finite(value) -> bool:
    return value is not None and math.isfinite(value)


def parse_decimal(text: str) -> float | None:
    if re.fullmatch(
        r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *", text
    ) and is_finite(float(text)):
        return float(text)
    return None


def is_number(value) -> bool:
    return isinstance(value, int | float) and not isinstance(value, bool)


def parse_strict_json(text: str | bytes):
    """Parse JSON, raising ``ValueError`` on invalid input, including Python's NaN and Infinity extensions."""

    def reject_constant(constant: str):
        raise ValueError(constant)

    return json.loads(
        text.decode() if isinstance(text, bytes) else text,
        parse_constant=reject_constant,
    )


def parse_json_object(text: str | bytes | None) -> dict | None:
    try:
        value = parse_strict_json(text or "")
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def md5(text: str) -> str:
    return hashlib.md5(text.encode()).hexdigest()


def distinct(rows: list[dict], key: str) -> list[dict]:
    return list({row[key]: row for row in rows}.values())


def group_rows(rows, key) -> dict:
    groups = {}
    for row in rows:
        groups.setdefault(key(row), []).append(row)
    return groups


def is_within_rank_error(
    value: float, values: list[float], q: float, relative_error: float
) -> bool:
    """Return whether ``value`` is the q-quantile of ``values``, within the given relative rank error."""
    sorted_values, n = sorted(values), len(values)
    min_rank = math.floor((q - relative_error) * n)
    max_rank = math.ceil((q + relative_error) * n + 1)
    return (
        sorted_values[min(max(min_rank, 1), n) - 1]
        <= value
        <= sorted_values[min(max_rank, n) - 1]
    )
