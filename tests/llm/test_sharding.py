"""Tests for jump consistent hashing: parity with the published algorithm, invariants and slot assignment."""

import zlib

import numpy as np
import pytest
from pyspark.sql.functions import lit

from lintel.llm import jobs
from lintel.llm.sharding import (
    assign_shards,
    jump_hash,
    find_rows_to_reshard,
    write_shards,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    preserves_clashing_columns,
    with_clashing_columns,
)
from tests.support import assert_rows, group_rows, collect_rows


def reference_jump_hash(key: int, n_shards: int) -> int:
    shard, next_shard = -1, 0
    while next_shard < n_shards:
        shard = next_shard
        key = (key * 2862933555777941757 + 1) % 2**64
        next_shard = int((shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


def has_contiguous_slots(rows: list[dict]) -> bool:
    shards = group_rows(rows, lambda row: row["shard"]).values()
    return all(
        sorted(row["slot"] for row in shard) == list(range(len(shard)))
        for shard in shards
    )


@pytest.mark.parametrize("shards", [1, 8, 1000])
def test_jump_hash_matches_scalar_reference(shards):
    keys = [*range(-50, 300), 2**63 - 1, -(2**63)]
    assert jump_hash(np.array(keys), shards).tolist() == [
        reference_jump_hash(key, shards) for key in keys
    ]


def test_shards_are_balanced_and_keys_move_only_to_new_shard():
    before, after = (jump_hash(np.arange(90_000), n_shards) for n_shards in (8, 9))
    assert np.bincount(after) == pytest.approx([10_000] * 9, rel=0.04)
    assert set(after[before != after]) == {8}


def test_manifest_handles_edge_case_documents(spark, tmp_path):
    texts = [*EDGE_CASE_TEXTS, *["same"] * 300]
    make_documents_df(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    rows = collect_rows(jobs.shard_manifest(spark, str(tmp_path)))
    expected = [
        {
            "doc_id": doc_id,
            "size": len(data) + 1,
            "text_crc32": zlib.crc32(data),
            "law": "key",
        }
        | {
            "shard": reference_jump_hash(doc_id, 8),
            "grown_shard": reference_jump_hash(doc_id, 9),
        }
        for doc_id, data in enumerate((text or "").encode() for text in texts)
    ]
    assert_rows(rows, expected)
    assert has_contiguous_slots(rows)


def test_equal_keys_share_a_shard_and_duplicates_get_distinct_slots(spark):
    docs = make_documents_df(
        spark,
        [
            *EDGE_CASE_TEXTS * 20,
            *[{"doc_id": None, "text": "one"}] * 3,
            {"doc_id": 0, "text": None},
        ],
    )
    rows = collect_rows(assign_shards(with_clashing_columns(docs), 4, key="text"))

    assert len(rows) == docs.count() and has_contiguous_slots(rows)
    assert len({(row["text"], row["shard"]) for row in rows}) == len(EDGE_CASE_TEXTS)
    assert preserves_clashing_columns([row | {"slot": "mine"} for row in rows])
    assert_rows(rows, assign_shards(docs.repartition(3), 4, key="text"))
    assert not collect_rows(assign_shards(make_documents_df(spark, []), 4))


def test_written_shards_round_trip_and_match_resharded_rows(spark, out):
    docs = make_documents_df(spark, EDGE_CASE_TEXTS * 10)
    write_shards(docs, out, 5)
    written_df = spark.read.parquet(out)
    assert_rows(written_df, docs)
    assert_rows(
        find_rows_to_reshard(docs, 4, 5),
        written_df.filter("shard = 4").select("doc_id", lit(4).alias("new_shard")),
    )


def test_replaces_stale_shard_column_and_handles_empty_input(spark, tmp_path):
    stale_df = spark.range(50).toDF("doc_id").withColumn("shard", lit("stale"))
    expected = [
        {"doc_id": key, "shard": reference_jump_hash(key, 2)}
        for key in range(50)
        if reference_jump_hash(key, 3) == 2
    ]
    assert_rows(find_rows_to_reshard(stale_df, 2, 3), expected)
    assert find_rows_to_reshard(stale_df.limit(0), 2, 3).isEmpty()
    for name, df, n_partitions in (
        ("full", stale_df, 2),
        ("empty", stale_df.limit(0), 0),
    ):
        write_shards(df, str(tmp_path / name), 2)
        assert len(list((tmp_path / name).glob("shard=[01]"))) == n_partitions
