"""Tests for ordering, joins, sinks, session setup and the CLI."""

import random
from pathlib import Path
from statistics import NormalDist
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, when, zeroifnull

from lintel import cli
from lintel.functions.numbers import normal_quantile
from lintel.operators.joins import left_join_lookup
from lintel.operators.ordering import (
    counter_block,
    top_n_per_group,
    with_running_aggregates,
)
from lintel.session import get_shared_dir
from lintel.sources import sinks
from tests.odd_rows import make_request
from tests.support import assert_rows, make_tables


def get_executed_plan(df: DataFrame) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def lopsided(spark) -> DataFrame:
    """Return a skewed DataFrame in which half the rows have a null key."""
    key = when(col("id") % 2 == 1, col("id") % 50)
    return spark.range(-20_000, 40_000).select(
        "id", key.alias("key"), (F.hash("id") % 1000).alias("value")
    )


@pytest.mark.parametrize("by_counter", [True, False])
def test_running_aggregates_match_native_window_functions(
    lopsided, configure, by_counter
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    order_by, block = (
        (["id"], counter_block("id")) if by_counter else ([desc("value"), "id"], None)
    )
    preceding_window = (
        Window.partitionBy("key")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    expected_df = lopsided.withColumn(
        "sum", zeroifnull(F.sum("value").over(preceding_window))
    )
    expected_df = expected_df.withColumn("max", F.max("id").over(preceding_window))
    assert_rows(
        with_running_aggregates(
            lopsided,
            ["key"],
            order_by,
            {"sum": col("value")},
            {"max": col("id")},
            block,
        ),
        expected_df,
    )


def test_skew_join_optimization_applies_between_aggregations(lopsided, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1kb",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1kb",
        }
    )
    max_per_key_df = lopsided.groupBy("key").agg(F.max("value").alias("highest"))
    gaps_df = (
        left_join_lookup(lopsided, max_per_key_df, ["key"])
        .groupBy("key")
        .agg(F.min(col("highest") - col("value")).alias("gap"))
    )

    assert "skew=true" in get_executed_plan(gaps_df)
    assert {row.gap for row in gaps_df.collect()} == {0}


def test_top_n_per_group_applies_partial_limit_before_shuffle(lopsided):
    assert "row_number(), 3, Partial" in get_executed_plan(
        top_n_per_group(lopsided, 3, "place", ["key"], ["value", "id"])
    )


def test_normal_quantile_is_accurate_in_extreme_tails(spark):
    rng = random.Random(11)
    probabilities = (
        [rng.random() for _ in range(200)]
        + [10.0**-power for power in range(1, 30)]
        + [0.5, 1 - 1e-15]
    )
    df = spark.createDataFrame([(p,) for p in probabilities], "p double")
    df = df.withColumn("z", normal_quantile(col("p")))
    assert_rows(
        df,
        [{"p": p, "z": NormalDist().inv_cdf(p)} for p in probabilities],
        "p",
        tolerance=1e-14,
    )


def test_releases_are_published_atomically(spark, out):
    release_store = sinks.ReleaseStore(spark, out)
    with release_store.publish() as release_dir:
        sinks.write(spark.range(1), f"{release_dir}/part")
    with pytest.raises(InterruptedError), release_store.publish() as release_dir:
        sinks.write(spark.range(2), f"{release_dir}/part")
        raise InterruptedError
    assert spark.read.parquet(release_store.require("part")).count() == 1

    with release_store.publish() as release_dir:
        sinks.write(spark.range(3), f"{release_dir}/part")
    assert [
        spark.read.parquet(path).count() for path in release_store.paths("part")
    ] == [1, 3]


def test_append_ignores_uncommitted_files_from_killed_job(spark, out):
    uncommitted_dir = Path(out, "_temporary/0/task_202501010000_0001_m_000000")
    uncommitted_dir.mkdir(parents=True)
    pq.write_table(
        pa.table({"id": [0, 1]}), uncommitted_dir / "part-00000-killed.parquet"
    )
    assert_rows(
        sinks.append_new_rows(spark.range(3), out, ["id"]),
        [{"id": i} for i in range(3)],
    )


def test_get_shared_dir_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_cli_passes_grouped_options_to_job(spark, tmp_path, out, monkeypatch, capsys):
    monkeypatch.setattr(cli, "build_session", lambda _: spark)
    input_dir = make_tables(
        tmp_path / "data", http_requests=[make_request(i, i) for i in range(3)]
    )
    cli.main(
        [
            "rate_limit_replay",
            input_dir,
            "--limit",
            "1",
            "--window-seconds",
            "2",
            "--save",
            out,
        ]
    )

    assert [
        row.retry_after
        for row in spark.read.parquet(out).orderBy("request_id").collect()
    ] == [None, 2, None]
    assert "odd-00001" in capsys.readouterr().out
