"""Test the prefix trie against a pure-Python reference built from the full texts. All turns are synthetic."""

import hashlib
import random

import pytest
from pyspark.sql.functions import length, lit

from lintel.llm import jobs
from lintel.llm import prefix_trie as module
from lintel.llm.fingerprints import Fingerprints
from lintel.llm.prefix_trie import GRAFT_SCHEMA, build_prefix_trie
from lintel.llm.tables import SCHEMAS
from lintel.sources.tables import create_local_df
from tests.llm.support import EDGE_CASE_TEXTS, with_clashing_columns, split_words
from tests.support import assert_rows, group_rows, load


def reference_trie(turns: list[dict], grafts: list[dict] = ()) -> list[dict]:
    def get_content(turn: dict) -> tuple[str, str]:
        return turn["role"] or "", turn["text"] or ""

    valid_turns = (turn for turn in turns if turn["conv_id"] is not None)
    sorted_turns = sorted(
        valid_turns,
        key=lambda turn: (
            turn["turn"] is not None,
            turn["turn"] or 0,
            get_content(turn),
        ),
    )
    stored = {
        conv_id: tuple(map(get_content, conv_turns))
        for conv_id, conv_turns in group_rows(
            sorted_turns, lambda turn: turn["conv_id"]
        ).items()
    }
    rebuilt = stored | {
        graft["conv_id"]: stored.get(graft["base_id"], ())[:prefix_length]
        + stored[graft["conv_id"]][prefix_length:]
        for graft in grafts
        for prefix_length in [graft["head_turns"]]
    }

    def build_subtree(
        conv_ids: list[int], depth: int, parent_id: int | None
    ) -> list[dict]:
        terminal_ids = [
            conv_id for conv_id in sorted(conv_ids) if len(rebuilt[conv_id]) == depth
        ]
        branches = group_rows(
            set(conv_ids) - set(terminal_ids), lambda conv_id: rebuilt[conv_id][depth]
        ).values()
        subtrees = [
            build_subtree(branch, depth + 1, min(conv_ids)) for branch in branches
        ]
        saved_tokens = (
            (len(conv_ids) - 1) * len(split_words(rebuilt[conv_ids[0]][depth - 1][1]))
            if depth
            else 0
        )
        node = {
            "conv_id": min(conv_ids),
            "depth": depth,
            "parent_conv_id": parent_id,
            "n_convs": len(conv_ids),
        }
        node |= {
            "n_children": len(subtrees),
            "n_leaves": sum(nodes[0]["n_leaves"] for nodes in subtrees) or 1,
        }
        node["saved_tokens"] = saved_tokens + sum(
            nodes[0]["saved_tokens"] for nodes in subtrees
        )
        node["ends_sha256"] = hashlib.sha256(
            ",".join(map(str, terminal_ids)).encode()
        ).hexdigest()
        return [node, *(descendant for nodes in subtrees for descendant in nodes)]

    return build_subtree(list(rebuilt), 0, None)


@pytest.fixture(scope="module")
def turns() -> list[dict]:
    """Return low-cardinality turns so that prefixes are shared; a third of the conversations are identical."""
    rng, rows = random.Random(7), []
    for conv_index in range(-20, 160):
        texts = (
            ["hello there", "hi"]
            if conv_index % 3 == 0
            else rng.choices(["a b", "c", "", None], k=rng.randint(1, 6))
        )
        rows += [
            (conv_index * 10**10, 2 * i, rng.choice(["", None]), text)
            for i, text in enumerate(texts)
        ]
    rows += [(1, i, "user", f"turn {i % 5}") for i in range(70)]
    rows += [
        (conv_id, rng.choice([None, -1, 4]), role, text)
        for conv_id in (2, 3)
        for role in "ab"
        for text in EDGE_CASE_TEXTS
    ]
    rows += [
        (4, 0, "ab", ""),
        (5, 0, "a", "b"),
        (5, 0, "a", "b"),
        (None, 0, "user", "nobody's"),
    ]
    return [
        dict(zip(("conv_id", "turn", "role", "text"), row))
        for row in rng.sample(rows, len(rows))
    ]


def test_trie_with_grafts_matches_trie_of_rebuilt_conversations(
    spark, turns, configure
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    rng = random.Random(8)
    conv_ids = sorted({turn["conv_id"] for turn in turns} - {None})
    grafts = [
        {
            "conv_id": conv_id,
            "base_id": rng.choice([*conv_ids[:4], 1, conv_id, 999, None]),
        }
        | {"head_turns": rng.choice([0, 1, 2, 3, 50])}
        for conv_id in conv_ids[::2]
    ]
    turns_df = with_clashing_columns(
        create_local_df(spark, turns, SCHEMAS["conversations"])
    ).withColumn("depth", lit(9))
    assert_rows(
        build_prefix_trie(
            turns_df.repartition(3), create_local_df(spark, grafts * 2, GRAFT_SCHEMA)
        ),
        reference_trie(turns, grafts),
    )


def test_hash_and_fingerprint_collisions_do_not_affect_trie(spark, turns, monkeypatch):
    lane_counts = []
    original_grouped = module._grouped
    monkeypatch.setattr(
        module, "_content_hash", lambda: length("content.text").cast("long") % 2
    )
    monkeypatch.setattr(
        module,
        "_grouped",
        lambda df, fingerprints: lane_counts.append(fingerprints.lanes)
        or original_grouped(df, fingerprints),
    )
    trie_df = build_prefix_trie(
        create_local_df(spark, turns, SCHEMAS["conversations"]),
        prints=Fingerprints(lanes=1, modulus=251),
    )
    assert_rows(trie_df, reference_trie(turns))
    assert len(lane_counts) > 1


def test_builds_trie_for_sample_conversations_and_empty_input(spark, sample_dir):
    assert_rows(
        jobs.conversation_trie(spark, sample_dir),
        reference_trie(load(sample_dir, "conversations")),
    )
    assert build_prefix_trie(
        create_local_df(spark, [], SCHEMAS["conversations"])
    ).isEmpty()
