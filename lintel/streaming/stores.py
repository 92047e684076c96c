"""Storage for data persisted between micro-batches, partitioned so each batch reads only the range it needs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from lintel.functions.times import DAY, MINUTE, period_index
from lintel.sources import files, sinks
from lintel.sources.tables import create_local_df

# An inclusive (start, end) range in minutes since the epoch.
Span = tuple[int, int]

_MINUTES_PER_DAY = DAY // MINUTE
ALL_TIME = (-(2**63) // MINUTE, 2**63 // MINUTE)


def get_batch_release_store(
    spark: SparkSession, root: str, batch_id: int
) -> sinks.ReleaseStore:
    """Return the store for a batch's outputs. If the outputs already exist, the batch is being replayed."""
    return sinks.ReleaseStore(spark, f"{root}/{batch_id:08d}")


def list_batch_paths(
    spark: SparkSession, root: str, output_name: str, after_batch_id: int = -1
) -> dict[int, str]:
    """Map each completed batch after ``after_batch_id`` to its ``output_name`` path, oldest first."""
    batch_ids = (
        int(name)
        for name in files.children(spark, root)
        if name.isdecimal() and int(name) > after_batch_id
    )
    return {
        batch_id: path
        for batch_id in batch_ids
        if (path := get_batch_release_store(spark, root, batch_id).latest(output_name))
    }


def read_batches(
    spark: SparkSession, root: str, output_name: str, schema: str
) -> DataFrame:
    """Read the named output from all completed batches."""
    paths = list_batch_paths(spark, root, output_name).values()
    return (
        spark.read.schema(schema).parquet(*paths)
        if paths
        else create_local_df(spark, [], schema)
    )


def get_daily_spans(
    df: DataFrame, time_col: str, margin_minutes: int = 0
) -> list[Span]:
    """Return one span per calendar day in ``df``, padded by ``margin_minutes`` on both sides."""
    minute = period_index(time_col, MINUTE)
    daily_bounds = df.groupBy(period_index(time_col, DAY)).agg(
        F.min(minute), F.max(minute)
    )
    return [
        (start - margin_minutes, end + margin_minutes)
        for _, start, end in daily_bounds.collect()
    ]


class DatePartitionedTable:
    """An append-only table partitioned by day. Within a partition, reads use Parquet statistics to skip files by minute."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | StructType,
        time_col: str = "window_start",
    ):
        self.spark = spark
        self.path = path
        self.time = time_col
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema

    def append(self, df: DataFrame) -> None:
        period_columns = {
            "minute": period_index(self.time, MINUTE),
            "day": period_index(self.time, DAY),
        }
        sinks.append(
            df.select(*self.schema.names).withColumns(period_columns),
            self.path,
            partition_by=["day"],
        )

    def read(self, spans: Sequence[Span] = (ALL_TIME,)) -> DataFrame:
        stored_days = (
            int(name[4:])
            for name in files.children(self.spark, self.path)
            if name.startswith("day=")
        )
        partition_paths = [
            f"{self.path}/day={day}"
            for day in stored_days
            if any(
                start // _MINUTES_PER_DAY <= day <= end // _MINUTES_PER_DAY
                for start, end in spans
            )
        ]
        if not partition_paths:
            return create_local_df(self.spark, [], self.schema)
        df = self.spark.read.schema(
            StructType([*self.schema, StructField("minute", LongType())])
        ).parquet(*partition_paths)
        return df.filter(
            " OR ".join(f"minute BETWEEN {start} AND {end}" for start, end in spans)
        ).drop("minute")
