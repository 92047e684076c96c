"""Idempotent output helpers. Nothing here overwrites or deletes a file.

* Use ``ReleaseStore`` for outputs that a rerun *replaces*.
* Use ``append_new_rows`` for outputs that a rerun must not *duplicate*.
* For tables whose rows are *updated*, append the changes and read them with ``get_latest_records``.
"""

import secrets
from collections.abc import Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, contextmanager
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc
from pyspark.sql.types import StructType

from lintel.functions.times import utc_date
from lintel.session import checkpoint, resolve_output_dir, run_concurrently
from lintel.sources import files
from lintel.sources.tables import create_local_df

_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_WRITE_OPTIONS = {
    "parquet": {},
    "json": _TIMESTAMP_OPTIONS,
    "csv": _CSV_OPTIONS | _TIMESTAMP_OPTIONS,
}
# With the default nullValue, a quoted empty string would also be read as null.
_READ_OPTIONS = _WRITE_OPTIONS | {"csv": _WRITE_OPTIONS["csv"] | {"nullValue": "\0"}}

_COMPLETE = "_COMPLETE"


def read(
    spark: SparkSession,
    path: str,
    schema: str | StructType,
    form: str = "parquet",
    **options,
) -> DataFrame:
    """Read a dataset written by ``write``."""
    return spark.read.load(path, form, schema, **_READ_OPTIONS[form], **options)


def write(
    rows: DataFrame, path: str, form: str = "parquet", partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``rows`` to a new directory and read them back, so that downstream steps don't recompute them."""
    rows.write.save(path, form, partitionBy=list(partition_by), **_WRITE_OPTIONS[form])
    return read(rows.sparkSession, path, rows.schema, form).select(*rows.columns)


def export_csv(rows: DataFrame, path: str) -> DataFrame:
    """Checkpoint ``rows``, write them as CSV and return the checkpoint, since multiline CSV isn't splittable on read."""
    rows = checkpoint(rows)
    write(rows, path, "csv")
    return rows


def write_tables(
    tables: Mapping[str, DataFrame], folder: str, form: str = "parquet"
) -> dict[str, DataFrame]:
    """Write independent tables concurrently, each to ``folder/<name>``, and read them back."""
    spark = next(iter(tables.values())).sparkSession
    write_tasks = (
        partial(write, df, f"{folder}/{name}", form) for name, df in tables.items()
    )
    return dict(zip(tables, run_concurrently(spark, write_tasks)))


def read_or_empty(
    spark: SparkSession, path: str, schema: str | StructType, form: str = "parquet"
) -> DataFrame:
    """Read a table, or return an empty DataFrame if it doesn't exist yet."""
    return (
        read(spark, path, schema, form)
        if files.exists(spark, path)
        else create_local_df(spark, [], schema)
    )


def append(
    rows: DataFrame, path: str, form: str = "parquet", partition_by: Sequence[str] = ()
) -> None:
    # Hadoop commits all task output that it finds under the job's attempt ID, which is 0 for every Spark
    # job. A random ID keeps this write from committing files left behind by a killed job.
    attempt_options = {"mapreduce.job.application.attempt.id": secrets.randbits(31)}
    if (
        partition_by
    ):  # Rebalance, or every task writes to every partition. Spark splits large partitions.
        rows = rows.hint("rebalance", *partition_by)
    rows.write.save(
        path,
        form,
        "append",
        list(partition_by),
        **_WRITE_OPTIONS[form],
        **attempt_options,
    )


def append_new_rows(
    rows: DataFrame,
    path: str,
    key: Sequence[str],
    form: str = "parquet",
    partition_by: Sequence[str] = (),
    within: Column | None = None,
) -> DataFrame:
    """Append the rows whose ``key`` isn't in the table yet, and return the whole table.

    ``within`` is a filter that limits the scan for existing keys, for example to a few date partitions.
    """
    spark, new_rows = rows.sparkSession, rows
    if files.exists(spark, path):
        existing = read(spark, path, rows.schema, form)
        if within is not None:
            existing = existing.filter(within)
        new_rows = rows.join(
            existing,
            [rows[name].eqNullSafe(existing[name]) for name in key],
            "left_anti",
        )
    append(new_rows, path, form, partition_by)
    return read(spark, path, rows.schema, form).select(*rows.columns)


def build_date_partition_filter(
    rows: DataFrame, timestamp_col: str, partition_col: str
) -> Column:
    """Build a filter matching the date partitions of ``rows``, for use as ``within``."""
    dates = (
        rows.select(utc_date(timestamp_col)).distinct().collect()
    )  # One row per calendar day.
    return col(partition_col).isin([date for (date,) in dates])


def get_latest_records(
    changelog: DataFrame, key: Sequence[str], version_col: str
) -> DataFrame:
    """Deduplicate an append-only changelog, keeping the row with the highest ``version_col`` for each key."""
    row_number = F.row_number().over(
        Window.partitionBy(*key).orderBy(desc(version_col))
    )
    return (
        changelog.withColumn("_place", row_number)
        .filter(col("_place") == 1)
        .drop("_place")
    )


class ReleaseStore:
    """Versioned, write-once output directories under one root. Readers see only complete releases.

    A job writes all its outputs to one release, so an interrupted run never leaves a mix of old and new outputs.
    Only one job may write to a root at a time.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    @contextmanager
    def publish(self) -> Iterator[str]:
        """Yield the next release directory, and mark it complete if the block succeeds."""
        versions = [
            int(name)
            for name in files.children(self.spark, self.root)
            if name.isdecimal()
        ]
        release_dir = f"{self.root}/{max(versions, default=0) + 1:08d}"
        yield release_dir
        files.write_json(self.spark, f"{release_dir}/{_COMPLETE}", {})

    def complete(self) -> list[str]:
        return files.children(self.spark, self.root, holding=_COMPLETE)

    def paths(self, part: str) -> list[str]:
        """Return the path of output ``part`` in every complete release that contains it, oldest first."""
        complete_releases = set(self.complete())
        releases_with_part = files.children(self.spark, self.root, holding=part)
        return [
            f"{self.root}/{name}/{part}"
            for name in releases_with_part
            if name in complete_releases
        ]

    def latest(self, part: str) -> str | None:
        return next(reversed(self.paths(part)), None)

    def require(self, part: str) -> str:
        path = self.latest(part)
        if path is None:
            raise FileNotFoundError(
                f"No complete release under {self.root} holds '{part}'."
            )
        return path


def new_release(
    spark: SparkSession, output_dir: str | None
) -> AbstractContextManager[str]:
    """Open a release directory for one job run: ``with new_release(spark, output_dir) as release_dir: ...``."""
    return ReleaseStore(spark, resolve_output_dir(spark, output_dir)).publish()
