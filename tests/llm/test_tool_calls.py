"""Tests for linking, ordering and validating tool calls. All conversations are synthetic."""

import json
import random
from decimal import Decimal

import pytest
from pyspark.sql.functions import lit, parse_json

from lintel.llm import tool_calls
from lintel.llm.canonical_json import canonicalize_json
from lintel.llm.json_schema import find_schema_violations
from lintel.llm.tool_calls import MESSAGE_SCHEMA, TOOL_SCHEMA, link_tool_calls
from lintel.sources.tables import create_local_df
from tests.llm.support import with_clashing_columns
from tests.support import group_rows, collect_rows

STOP_SCHEMA = {
    "type": "object",
    "properties": {"days": {"type": "integer", "minimum": 1, "maximum": 7}},
    "required": ["days"],
}
SCHEMA = {
    "type": "object",
    "properties": {
        "city": {"type": ["string", "null"]},
        "unit": {"enum": ["C", 1]},
        "stops": {"type": "array", "items": STOP_SCHEMA},
    },
    "required": ["city"],
    "additionalProperties": False,
}


def make_tool_call(
    call_id: str | None,
    *depends_on: str,
    name: str = "plan",
    arguments: str | None = '{"city": "A"}',
) -> dict:
    return {
        "id": call_id,
        "name": name,
        "arguments": arguments,
        "depends_on": list(depends_on) or None,
    }


def make_assistant_turn(
    turn: int | None, *calls: dict | None, text: str | None = None
) -> dict:
    return {"turn": turn, "role": "assistant", "text": text, "tool_calls": list(calls)}


def result(turn: int | None, call_id: str | None, text: str = "done") -> dict:
    return {"turn": turn, "role": "tool", "text": text, "tool_call_id": call_id}


def build_linked_transcripts(spark, conversations: dict) -> dict[int, list[dict]]:
    messages = [
        message | {"conv_id": conv_id}
        for conv_id, turns in conversations.items()
        for message in turns
    ]
    random.Random(13).shuffle(messages)
    tools = create_local_df(
        spark,
        [{"name": "plan", "parameters": json.dumps(SCHEMA)}] * 2 + [{"name": None}],
        TOOL_SCHEMA,
    )
    entries = link_tool_calls(
        with_clashing_columns(create_local_df(spark, messages, MESSAGE_SCHEMA)), tools
    )
    transcripts = group_rows(
        sorted(collect_rows(entries), key=lambda row: row["position"]),
        lambda row: row["conv_id"],
    )
    assert all(
        [row["position"] for row in rows] == list(range(len(rows)))
        for rows in transcripts.values()
    )
    return transcripts


def test_reports_schema_violations_at_any_depth(spark):
    cases = {
        '{"city": null, "unit": 1.0, "stops": [{"days": 7.0, "note": 1}]}': [],
        "{}": ["$.city: missing"],
        "[]": ["$: wrong type"],
        '{"city": 1, "unit": "1", "x.y": 0}': [
            "$.city: wrong type",
            "$.unit: not a listed value",
            "$.x.y: not allowed",
        ],
        '{"city": "", "stops": [{"days": 8}, {}, {"days": 1.5}, null, {"days": "3"}]}': [
            "$.stops[1].days: missing",
            "$.stops[3]: wrong type",
            "$.stops[0].days: out of range",
            "$.stops[2].days: wrong type",
            "$.stops[4].days: wrong type",
        ],
        None: None,
    }
    cases_df = create_local_df(spark, ({"text": text} for text in cases), "text string")
    actual_df = cases_df.select(
        "text",
        find_schema_violations(parse_json("text"), parse_json(lit(json.dumps(SCHEMA)))),
    )
    assert dict(actual_df.collect()) == cases


def test_other_schema_keywords_are_validated_or_reported_as_unsupported(spark):
    cases = [
        ({"const": None}, [None], [0], "not the constant"),
        (
            {"const": {"a": 1, "b": 2}},
            [{"b": 2.0, "a": 1}],
            [{"a": 1}, None],
            "not the constant",
        ),
        (
            {"pattern": "b+$", "title": "Ends in b"},
            ["abb", 1],
            ["ba"],
            "doesn't match the pattern",
        ),
        (
            {"exclusiveMinimum": 1, "exclusiveMaximum": 3},
            [2, "0"],
            [1, 3],
            "out of range",
        ),
        ({"multipleOf": 0.1}, [0.3, 7, "0.35"], [0.35], "not a multiple"),
        (
            {"uniqueItems": True},
            [[1, "1"], "aa"],
            [[1, 1.0], [None, None]],
            "repeated items",
        ),
        ({"minLength": 2}, ["ab", 1], ["é"], "too few characters"),
        ({"maxLength": 1}, ["🙂", 10], ["ab"], "too many characters"),
        ({"minItems": 1}, [[0], {}], [[]], "too few items"),
        ({"maxItems": 1}, [[0]], [[0, 1]], "too many items"),
        ({"minProperties": 1}, [{"a": 1}, []], [{}], "too few properties"),
        ({"maxProperties": 0}, [{}], [{"a": 1}], "too many properties"),
        ({"anyOf": [{"type": "string"}]}, [], [1], "unsupported keyword anyOf"),
        (
            {"$ref": "#/$defs/a", "$defs": {"a": False}},
            [],
            [1],
            "unsupported keyword $ref",
        ),
        ({"pattern": "("}, [], ["a"], "unsupported keyword pattern"),
        ({"exclusiveMinimum": True}, [], [5], "unsupported keyword exclusiveMinimum"),
        ({"items": [{"type": "string"}]}, [], [[1]], "unsupported keyword items"),
    ]
    expected = {
        (json.dumps(schema), json.dumps(value)): messages
        for schema, valid, invalid, message in cases
        for values, messages in ((valid, []), (invalid, [f"$: {message}"]))
        for value in values
    }
    cases_df = spark.createDataFrame(list(expected), "schema string, value string")
    actual = cases_df.withColumn(
        "found", find_schema_violations(parse_json("value"), parse_json("schema"))
    ).collect()
    assert {(schema, value): messages for schema, value, messages in actual} == expected


def plain_canonical(value) -> str:
    if isinstance(value, dict):
        keys = sorted(value, key=lambda key: key.encode("utf-16-be"))
        return (
            "{"
            + ",".join(
                f"{plain_canonical(key)}:{plain_canonical(value[key])}" for key in keys
            )
            + "}"
        )
    if isinstance(value, list):
        return f"[{','.join(map(plain_canonical, value))}]"
    if not isinstance(value, Decimal):
        return json.dumps(value, ensure_ascii=False)
    digits, separator, exponent = format(
        value, "f" if -7 < value.adjusted() < 21 else "e"
    ).partition("e")
    return (
        (digits.rstrip("0").rstrip(".") if "." in digits else digits)
        + separator
        + exponent
        if value
        else "0"
    )


def parse_exact_json(text: str):
    return json.loads(text, parse_int=Decimal, parse_float=Decimal)


def generate_json(rng: random.Random, leaves: list[str], depth: int = 2) -> str:
    kind = rng.randrange(4) if depth else 0
    members = [
        generate_json(rng, leaves, depth - 1)
        for _ in range(rng.randrange(3) * (kind > 1))
    ]
    pairs = (
        f"{json.dumps(key)} : {member}"
        for key, member in zip(rng.sample(["n1", "s", 'é":', "A"], 3), members)
    )
    return (
        rng.choice(leaves)
        if kind < 2
        else f"[ {', '.join(members)}]" if kind == 2 else f"{{{','.join(pairs)} }}"
    )


def test_canonical_json_matches_reference_serialiser(spark):
    rng = random.Random(1)
    number_parts = (
        ["", "-"],
        ["0", "7", "100", "9" * 43],
        ["", ".0", ".50", ".00001"],
        ["", "", "e2", "E-5", "e+20", "e400"],
    )
    numbers = ["".join(map(rng.choice, number_parts)) for _ in range(300)]
    other_scalars = [
        "true",
        "null",
        *map(json.dumps, ["1e2", "n5", '"n5"', "\\", "é\n", ""]),
    ]
    texts = [
        *numbers,
        *(generate_json(rng, numbers[:10] + other_scalars) for _ in range(300)),
    ]
    actual_df = create_local_df(
        spark, ({"text": text} for text in texts), "text string"
    ).withColumn("own", canonicalize_json("text"))
    assert dict(actual_df.collect()) == {
        text: plain_canonical(parse_exact_json(text)) for text in texts
    }


def test_enum_const_and_unique_items_compare_by_value(spark):
    rng = random.Random(2)
    leaves = ["100", "1e2", "100.0", '"100"', "0.00001", "1e-05", "0", "-0.0", "false"]
    triples = ([generate_json(rng, leaves, 1) for _ in range(3)] for _ in range(300))
    expected = {}
    for triple in triples:
        (raw_a, raw_b, raw_c), (a, b, c) = triple, (
            plain_canonical(parse_exact_json(text)) for text in triple
        )
        expected[f'{{"enum": [{raw_a}, {raw_b}]}}', raw_c] = c in (a, b)
        expected[f'{{"const": {raw_a}}}', raw_b] = a == b
        expected['{"uniqueItems": true}', f"[{raw_a}, {raw_b}, {raw_c}]"] = (
            len({a, b, c}) == 3
        )
    cases_df = spark.createDataFrame(list(expected), "schema string, value string")
    actual = cases_df.withColumn(
        "found", find_schema_violations(parse_json("value"), parse_json("schema"))
    ).collect()
    assert {
        (schema, value): not messages for schema, value, messages in actual
    } == expected


@pytest.mark.parametrize("allowed", ["true", "false"])
def test_reports_duplicate_keys_and_oversized_numbers_regardless_of_session_config(
    spark, configure, allowed
):
    configure({"spark.sql.variant.allowDuplicateKeys": allowed})
    texts = (
        '{"city": "A", "stops": [{"days": 1, "days": 1}]}',
        '{"city": "a:b", "unit": 1e400}',
        '{"city": ":"}',
    )
    (rows,) = build_linked_transcripts(
        spark,
        {
            1: [
                make_assistant_turn(
                    0, *(make_tool_call(None, arguments=text) for text in texts)
                )
            ]
        },
    ).values()
    assert [row["problems"][1:] for row in rows] == [
        ["arguments aren't JSON"],
        ["number too large to check"],
        [],
    ]
    assert rows[1]["json"].startswith(
        '{"arguments":{"city":"a:b","unit":1e+400},"name"'
    )


def test_thousand_call_chain_resolves_within_twelve_iterations(spark, monkeypatch):
    iterations, original_jump = [], tool_calls._jump
    monkeypatch.setattr(
        tool_calls, "_jump", lambda *args: iterations.append(1) or original_jump(*args)
    )
    chain = [
        make_assistant_turn(-i, make_tool_call(f"c{i}", *[f"c{i - 1}"][:i]))
        for i in range(1000)
    ]
    two_parent_chain = [
        make_assistant_turn(
            -i, make_tool_call(f"c{i}", *[f"c{i - 1}", f"c{i - 2}"][:i])
        )
        for i in range(40)
    ]
    for rows in build_linked_transcripts(
        spark, {1: chain, 2: two_parent_chain}
    ).values():
        assert [(row["call_id"], row["depth"]) for row in rows] == [
            (f"c{i}", i) for i in range(len(rows))
        ]
    assert len(iterations) <= 12


@pytest.fixture(scope="module")
def transcripts(spark) -> dict[int, list[dict]]:
    non_canonical_json = '{ "stops": [ {"z": 1.50, "days": 2} ], "city": "\\u00c5re" }'
    invalid_calls = (
        make_tool_call(None, name="other"),
        make_tool_call(None, arguments='{"city": "A"} x'),
        make_tool_call(None, arguments="{}"),
    )
    conversations = {
        1: [
            {"turn": 0, "role": "user", "text": 'Plan "it"\n'},
            result(1, "b"),
            make_assistant_turn(
                2,
                make_tool_call("b", "a"),
                make_tool_call("a", arguments=non_canonical_json),
                text="Sure",
            ),
            {"turn": 3, "role": "assistant", "text": ""},
            result(4, "a"),
        ],
        2: [
            make_assistant_turn(
                0,
                make_tool_call("a", "b"),
                make_tool_call("b", "a"),
                make_tool_call("c", "a"),
                make_tool_call("d", "lost"),
                make_tool_call("e", "e"),
            )
        ],
        3: [
            make_assistant_turn(0, make_tool_call("a")),
            make_assistant_turn(1, make_tool_call("a")),
            *[result(2, "a")] * 2,
            result(3, "b"),
            result(4, None),
        ],
        4: [make_assistant_turn(0, *invalid_calls, None)],
        None: [
            {"turn": None, "text": "x" * 1_000_000},
            *[{"turn": 5}] * 2,
            make_assistant_turn(0, make_tool_call("a")),
            result(None, "a"),
        ],
    }
    return build_linked_transcripts(spark, conversations)


def test_results_follow_their_calls_as_canonical_json(transcripts):
    assert [row["json"] for row in transcripts[1]] == [
        '{"content":"Plan \\"it\\"\\n","role":"user","type":"message"}',
        '{"content":"Sure","role":"assistant","type":"message"}',
        '{"arguments":{"city":"Åre","stops":[{"days":2,"z":1.5}]},'
        '"id":"a","name":"plan","role":"assistant","type":"call"}',
        '{"content":"done","role":"tool","tool_call_id":"a","type":"result"}',
        '{"arguments":{"city":"A"},"depends_on":["a"],"id":"b","name":"plan","role":"assistant","type":"call"}',
        '{"content":"done","role":"tool","tool_call_id":"b","type":"result"}',
        '{"content":"","role":"assistant","type":"message"}',
    ]
    assert not any(row["problems"] for row in transcripts[1])


def test_reports_validation_errors_without_dropping_rows(transcripts):
    problems = {
        conv_id: [", ".join(row["problems"]) for row in rows]
        for conv_id, rows in transcripts.items()
    }
    cycle_error = "no result, circular dependency"
    assert problems[2] == [
        cycle_error,
        cycle_error,
        cycle_error,
        "no result, unknown dependency",
        cycle_error,
    ]
    assert problems[3] == [
        "",
        "",
        "repeated id",
        "repeated id",
        "no such call",
        "no id",
    ]
    parse_error = "no id, arguments aren't JSON"
    assert problems[4] == [
        "no id, unknown tool",
        parse_error,
        "no id, $.city: missing",
        parse_error,
    ]
    assert [row["turn"] for row in transcripts[None]] == [
        0,
        None,
        5,
        5,
        None,
    ] and not any(problems[None])


def test_long_conversation_is_sorted_topologically(spark):
    rng = random.Random(14)
    dependencies = {}
    turns = {}
    for i in range(600):
        candidates = range(i // 100 * 100)
        dependencies[f"c{i}"] = [
            f"c{parent}"
            for parent in rng.sample(candidates, min(len(candidates), rng.randrange(3)))
        ]
        turns[f"c{i}"] = rng.randrange(2000)
    messages = [
        make_assistant_turn(turns[call_id], make_tool_call(call_id, *parents))
        for call_id, parents in dependencies.items()
    ]
    (rows,) = build_linked_transcripts(
        spark,
        {
            1: messages
            + [result(rng.randrange(2000), call_id) for call_id in dependencies]
        },
    ).values()

    sort_keys = {}
    for call_id, parents in dependencies.items():
        effective_turn = max(
            [turns[call_id], *(sort_keys[parent][0] for parent in parents)]
        )
        sort_keys[call_id] = (
            effective_turn,
            max((sort_keys[parent][1] + 1 for parent in parents), default=0),
            turns[call_id],
        )
    order = [row["call_id"] for row in rows[::2]]
    assert [sort_keys[call_id] for call_id in order] == sorted(sort_keys.values())
    assert [(row["kind"], row["call_id"]) for row in rows] == [
        (kind, call_id) for call_id in order for kind in ("call", "result")
    ]
    assert all(
        order.index(parent) < order.index(call_id)
        for call_id, parents in dependencies.items()
        for parent in parents
    )


def test_empty_input(spark):
    assert build_linked_transcripts(spark, {}) == {}
