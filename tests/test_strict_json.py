"""Fuzz tests comparing the JSON expressions with Python's parser on randomly corrupted input."""

import random

from pyspark.sql.functions import col

from lintel.functions import strict_json as js
from lintel.sources.tables import create_local_df
from tests.support import assert_rows, is_number, parse_json_object, parse_strict_json

VALUES = [
    "1",
    "-0.5e3",
    '"x"',
    '"1"',
    '"\\"\\u00e9"',
    "true",
    "null",
    "[1, [2]]",
    '{"a": 1, "a": {"A": 2}}',
    "[]",
]
CORRUPTION_TOKENS = [*"{}[]\",:\\' \t0.e-", "NaN", "null", "", '"a":', ',"0"]']


def generate_corrupted_json(rng: random.Random) -> str:
    text = (
        "{"
        + ", ".join(
            f'"{rng.choice("aaAb")}": {rng.choice(VALUES)}'
            for _ in range(rng.randrange(5))
        )
        + "}"
    )
    for _ in range(rng.randrange(3)):
        position = rng.randrange(len(text) + 1)
        text = (
            text[:position]
            + rng.choice(CORRUPTION_TOKENS)
            + text[position + rng.randrange(2) :]
        )
    return text


def reference_parse(text: str) -> dict:
    try:
        parse_strict_json(text)
    except ValueError:
        is_valid_json = False
    else:
        is_valid_json = True
    members = parse_json_object(text)
    lower, upper = ((members or {}).get(key) for key in "aA")
    fields = {
        "lower": lower if isinstance(lower, str) else None,
        "upper": float(upper) if is_number(upper) else None,
    }
    return {
        "text": text,
        "is_value": is_valid_json,
        "is_object": members is not None,
    } | fields


def test_corrupted_json_parsing_matches_python(spark):
    js.allow_duplicate_keys(spark)
    rng = random.Random(12)
    expected = [
        reference_parse(text)
        for text in {generate_corrupted_json(rng) for _ in range(30_000)}
    ]
    parsed_df = js.with_json_validity(
        create_local_df(spark, expected, "text string"), "is_value", col("text")
    )
    parsed_df = js.with_json_object(parsed_df, "members", col("text"))
    members = col("members")
    columns = {
        "is_object": members.isNotNull(),
        "lower": js.as_string(members["a"]),
        "upper": js.as_number(members["A"]),
    }
    assert_rows(parsed_df.withColumns(columns).drop("members"), expected, key="text")
