"""Storage layer for the model registry."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from lintel.session import resolve_output_dir
from lintel.sources import sinks
from lintel.sources.tables import SCHEMAS, create_local_df, table_path

RUN_LEDGER = "registered_runs"


class Registry:
    """The ``registered_models`` and ``model_versions`` tables, with ledgers of processed actions.

    Each change is published atomically as one release containing the updated tables and the corresponding
    ledger entries, so a restarted job never applies an action twice. Until its first update, a table is read
    from ``seed_dir``, or is empty if there is no seed directory.
    """

    def __init__(
        self, spark: SparkSession, registry_dir: str | None, seed_dir: str | None = None
    ):
        self.spark = spark
        self.root = resolve_output_dir(spark, registry_dir)
        self._seed_dir = seed_dir
        self._changes = sinks.ReleaseStore(spark, f"{self.root}/changes")

    def models(self) -> DataFrame:
        return self._table("registered_models")

    def versions(self) -> DataFrame:
        return self._table("model_versions")

    def runs(self) -> DataFrame:
        """Return tracked runs merged on ``run_id`` with runs registered by training jobs, which take precedence."""
        tracked_runs = self._table("training_runs")
        registered_runs = self.ledger(RUN_LEDGER)
        return (
            tracked_runs
            if registered_runs is None
            else tracked_runs.join(registered_runs, "run_id", "left_anti").unionByName(
                registered_runs
            )
        )

    def ledger(self, name: str) -> DataFrame | None:
        paths = self._changes.paths(name)
        return self.spark.read.parquet(*paths) if paths else None

    def unhandled(self, rows: DataFrame, ledger_name: str, join_key: str) -> DataFrame:
        """Return the rows whose ``join_key`` is not yet in the ledger."""
        processed = self.ledger(ledger_name)
        return (
            rows if processed is None else rows.join(processed, join_key, "left_anti")
        )

    def is_idle(self, pending: DataFrame, ledger_name: str) -> bool:
        """Return whether the ledger exists and ``pending`` is empty, meaning no table needs to be rewritten."""
        return bool(self._changes.paths(ledger_name)) and pending.isEmpty()

    @contextmanager
    def change(self) -> Iterator[str]:
        """Yield the release directory for a change. Write each table or ledger to a subdirectory named after it."""
        with self._changes.publish() as release_dir:
            yield release_dir

    def _table(self, name: str) -> DataFrame:
        if path := self._changes.latest(name):
            return sinks.read(self.spark, path, SCHEMAS[name])
        if self._seed_dir:
            return sinks.read(
                self.spark, table_path(self._seed_dir, name), SCHEMAS[name]
            )
        return create_local_df(self.spark, [], SCHEMAS[name])
