"""Helpers for running streaming queries and identifying late requests."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamWriter

from lintel.functions.times import MINUTE, micros_between
from lintel.session import session_option
from lintel.sources.tables import stream_table

# A request is late if the collector received it more than this long after it started.
LATENESS_MINUTES = 10


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger settings. By default, process all available files and exit. With ``every_seconds``, run until stopped."""

    files_per_batch: int | None = None
    every_seconds: int | None = None


def is_late() -> Column:
    """Flag late requests using the row's own timestamps, so the result is independent of batch boundaries."""
    return micros_between("ts", "arrived_at") > LATENESS_MINUTES * MINUTE


def read_source_stream(
    spark: SparkSession, data_dir: str, table: str, trigger_config: TriggerConfig
) -> DataFrame:
    return stream_table(spark, data_dir, table, trigger_config.files_per_batch)


def with_batch_id(df: DataFrame, batch_id: int | None) -> DataFrame:
    return df.withColumn("batch_id", lit(batch_id).cast("long"))


@contextmanager
def state_off_heap(spark: SparkSession) -> Iterator[None]:
    """Use the RocksDB state store with changelog checkpointing for queries first started in this block."""
    provider = (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    )
    with (
        session_option(spark, "spark.sql.streaming.stateStore.providerClass", provider),
        session_option(
            spark,
            "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled",
            "true",
        ),
    ):
        yield


@contextmanager
def lean_join_state(spark: SparkSession) -> Iterator[None]:
    """Use one RocksDB instance per partition instead of four for joins first started in this block.

    Use inside ``state_off_heap``. Also skips the key lookup before each write, which is only needed for the
    ``numRowsTotal`` progress metric.
    """
    with (
        session_option(spark, "spark.sql.streaming.join.stateFormatVersion", "3"),
        session_option(
            spark,
            "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows",
            "false",
        ),
    ):
        yield


def run(
    writers: Mapping[str, DataStreamWriter],
    output_dir: str,
    trigger_config: TriggerConfig,
) -> None:
    """Run the named queries concurrently, each from its checkpoint in ``output_dir``. Stop all if one fails."""
    trigger = (
        {"processingTime": f"{trigger_config.every_seconds} seconds"}
        if trigger_config.every_seconds
        else {"availableNow": True}
    )
    active_queries = []
    try:
        for name, writer in writers.items():
            active_queries.append(
                writer.trigger(**trigger).start(
                    checkpointLocation=f"{output_dir}/checkpoints/{name}"
                )
            )
        while active_queries:
            active_queries = [
                query for query in active_queries if not query.awaitTermination(1)
            ]
    finally:
        for query in active_queries:
            query.stop()
