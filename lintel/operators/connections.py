"""Concurrency metrics for in-flight requests."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    explode,
    greatest,
    max_by,
    timestamp_micros,
    when,
    zeroifnull,
)

from lintel.functions.columns import named_struct, explode_structs
from lintel.functions.times import (
    MINUTE,
    SECOND,
    period_index,
    period_start,
    add_micros,
    to_micros,
)
from lintel.operators.ordering import counter_block, with_running_aggregates
from lintel.session import materialize


def _aggregate_by_second(requests: DataFrame) -> DataFrame:
    """Compute opens, closes and the peak net increase (``rise``) per service, within each second that has events.

    A request is shuffled as one row per second in which it opens or closes, and only then exploded into events.
    """
    end_ts = add_micros("ts", col("span"))
    event_seconds = array_distinct(
        array(period_index("ts", SECOND), period_index(end_ts, SECOND))
    )
    events = [
        named_struct(at=col("ts"), opened=1, closed=0),
        named_struct(at=end_ts, opened=0, closed=1),
    ]
    # A range frame includes all tied timestamps, so a request that closes as another opens doesn't overlap it.
    running_window = (
        Window.partitionBy("service", "second")
        .orderBy("at")
        .rangeBetween(Window.unboundedPreceding, 0)
    )
    return (
        requests.select(
            "request_id", "service", "ts", to_micros(col("duration")).alias("span")
        )
        .filter(col("span") > 0)
        .distinct()
        .select("service", "ts", "span", explode(event_seconds).alias("second"))
        .repartition("service", "second")
        .select("service", "second", explode_structs(events))
        .filter(period_index("at", SECOND).eqNullSafe(col("second")))
        .withColumn("rise", F.sum(col("opened") - col("closed")).over(running_window))
        .groupBy("service", "second")
        .agg(
            F.sum("opened").alias("opened"),
            F.sum("closed").alias("closed"),
            F.max("rise").alias("rise"),
            F.min("at").alias("first_at"),
        )
    )


def _aggregate_by_minute(per_second_df: DataFrame) -> DataFrame:
    """Roll up per-second counts to minutes. The ending and peak counts are relative to the start of the minute."""
    net_change = col("opened") - col("closed")
    prior_count = col("before")
    prior_window = (
        Window.partitionBy("service", "minute")
        .orderBy("second")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # Requests that close exactly at the start of a minute don't count as active in that minute.
    peak = greatest(
        prior_count + col("rise"),
        when(col("first_at") > period_start("first_at", MINUTE), prior_count),
    )
    return (
        per_second_df.withColumn("minute", period_index("first_at", MINUTE))
        .withColumn("before", zeroifnull(F.sum(net_change).over(prior_window)))
        .groupBy("service", "minute")
        .agg(
            F.sum("opened").alias("n_opened"),
            F.sum("closed").alias("n_closed"),
            max_by(prior_count + net_change, "second").alias("at_end"),
            F.max(peak).alias("peak"),
        )
    )


def count_active_connections(requests: DataFrame) -> DataFrame:
    """Count opened, closed, still active and peak concurrent requests per service, for each minute that has events.

    The running count is computed hierarchically: within each second, across the seconds of each minute, and across
    the per-minute net changes. The last step reads its input twice, so the per-minute rows are materialized first.
    """
    per_minute_df = materialize(_aggregate_by_minute(_aggregate_by_second(requests)))
    net_change = col("n_opened") - col("n_closed")
    running_df = with_running_aggregates(
        per_minute_df,
        ["service"],
        ["minute"],
        {"carried": net_change},
        block=counter_block("minute"),
    )
    return running_df.select(
        "service",
        timestamp_micros(col("minute") * MINUTE).alias("minute_start"),
        "n_opened",
        "n_closed",
        (col("carried") + col("at_end")).alias("active_at_end"),
        (col("carried") + col("peak")).alias("peak_active"),
    )
