"""Request counts, rates and latencies.

Requests are pre-aggregated into exact counts per label and minute (or longer period). The counters are additive,
so sliding windows are built from these aggregates without replicating raw requests. Windows are [start, end).
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    desc,
    explode,
    isnotnull,
    lit,
    percentile_approx,
    row_number,
    sequence,
    try_divide,
    when,
    zeroifnull,
)

from lintel.functions.columns import alias_columns, named_struct, explode_structs
from lintel.functions.numbers import finite_or_null, case_when, is_finite
from lintel.functions.times import HOUR, MINUTE, period_start, add_micros
from lintel.housing import INFERENCE_ROUTES, INTERNAL_ROUTES, PRICE_ROUTES

WINDOW_MINUTES = 5
WINDOW_SECONDS = 60 * WINDOW_MINUTES
HOUR_MINUTES = 60
TOO_MANY_REQUESTS = 429
ROUTE_LABELS = ("service", "http_method", "endpoint")
ROUTE_STATUS = (*ROUTE_LABELS, "status_code")

# Inclusive upper bounds of the latency buckets, in seconds. Larger values fall into the +Inf bucket.
LATENCY_BOUNDS = (0.01, 0.05, 0.1, 0.25, 0.5, 1.0, 2.5, 5.0, 10.0)
PREDICTION_BOUNDS = LATENCY_BOUNDS[:-1]

# Inclusive lower threshold for each dashboard colour.
ERROR_LEVELS = {"red": 5, "yellow": 1}
VIOLATION_LEVELS = {"red": 1, "yellow": 0.1}

_LATENCY_BUCKETS = {
    f"within_{round(1000 * bound)}_ms": bound for bound in LATENCY_BOUNDS
}
COUNTERS = ("n", "n_errors", "n_violations", *_LATENCY_BUCKETS)
COUNTER_SCHEMA = ", ".join(f"{name} bigint" for name in COUNTERS)


def filter_completed_requests(requests: DataFrame) -> DataFrame:
    """Keep only requests whose handler returned a status code."""
    return requests.filter(isnotnull("status_code"))


def counter_aggregates() -> list[Column]:
    """Return the aggregate expressions for ``COUNTERS``. Catalyst prunes any that are unused."""
    status = col("status_code")
    totals = {
        "n": count("*"),
        "n_errors": count_if(status.between(400, 599)),
        "n_violations": count_if(status == TOO_MANY_REQUESTS),
    }
    return alias_columns(
        totals
        | {
            name: count_if(col("duration") <= bound)
            for name, bound in _LATENCY_BUCKETS.items()
        }
    )


def aggregate_by_period(
    requests: DataFrame, by: Sequence[str], minutes: int = 1, *extra_aggregates: Column
) -> DataFrame:
    """Compute the counters and any ``extra_aggregates`` per label and tumbling window."""
    window_start = period_start("ts", minutes * MINUTE).alias("window_start")
    return (
        filter_completed_requests(requests)
        .groupBy(window_start, *by)
        .agg(*counter_aggregates(), *extra_aggregates)
    )


def sum_counters(
    counts: DataFrame, by: Sequence[str], counter_names: Sequence[str] = COUNTERS
) -> DataFrame:
    return counts.groupBy("window_start", *by).agg(
        *(F.sum(name).alias(name) for name in counter_names)
    )


def explode_sliding_windows(
    per_minute: DataFrame, minutes: int = WINDOW_MINUTES
) -> DataFrame:
    """Replicate each per-minute row for every sliding window that contains it."""
    exploded = per_minute.withColumn(
        "lead", explode(sequence(lit(0).cast("long"), lit(minutes - 1)))
    )
    return exploded.withColumn(
        "window_start", add_micros("window_start", -col("lead") * MINUTE)
    ).drop("lead")


def aggregate_sliding_windows(
    requests: DataFrame, by: Sequence[str], minutes: int = WINDOW_MINUTES
) -> DataFrame:
    """Compute the counters per label and sliding window, with a one-minute slide."""
    return sum_counters(
        explode_sliding_windows(aggregate_by_period(requests, by), minutes), by
    )


def per_second(counter_name: str) -> Column:
    return col(counter_name) / WINDOW_SECONDS


def error_pct() -> Column:
    return try_divide(100.0 * col("n_errors"), col("n"))


def bucket_quantile(q: float) -> Column:
    """Estimate a latency quantile by linear interpolation within the first histogram bucket that reaches its rank."""
    rank, cases = q * col("n"), []
    lower, lower_count = 0.0, lit(0)
    for name, upper in _LATENCY_BUCKETS.items():
        upper_count = col(name)
        cases.append(
            (
                upper_count >= rank,
                lower
                + try_divide(
                    (upper - lower) * (rank - lower_count), upper_count - lower_count
                ),
            )
        )
        lower, lower_count = upper, upper_count
    return case_when(cases, lower)


def with_dashboard_metrics(windows: DataFrame) -> DataFrame:
    """Add rates, severity levels and latency quantiles to five-minute window counters."""

    def classify_severity(value: Column, levels: dict[str, float]) -> Column:
        return case_when(
            ((value >= threshold, name) for name, threshold in levels.items()), "green"
        )

    return windows.withColumns(
        {
            "requests_per_second": per_second("n"),
            "error_pct": error_pct(),
            "error_level": classify_severity(error_pct(), ERROR_LEVELS),
            "violations_per_second": per_second("n_violations"),
            "violation_level": classify_severity(
                per_second("n_violations"), VIOLATION_LEVELS
            ),
            "p50": bucket_quantile(0.5),
            "p95": bucket_quantile(0.95),
        }
    )


def request_rates(
    requests: DataFrame, dimensions: Sequence[str] = ("service", "status_code")
) -> DataFrame:
    """Compute requests per second over sliding windows for each dimension separately, in a single scan."""
    labels = explode_structs(
        named_struct(dimension=name, label=col(name).cast("string"))
        for name in dimensions
    )
    per_minute = aggregate_by_period(requests, dimensions).select(
        "window_start", labels, "n"
    )
    windows = sum_counters(
        explode_sliding_windows(per_minute), ["dimension", "label"], ["n"]
    )
    return windows.withColumn("requests_per_second", per_second("n"))


def with_rate_rank(windows: DataFrame) -> DataFrame:
    """Add the request rate and rank of each route and status. Requires complete counts for five-minute windows."""
    rank_window = Window.partitionBy("window_start").orderBy(desc("n"), *ROUTE_STATUS)
    return windows.select(
        "window_start",
        *ROUTE_STATUS,
        "n",
        per_second("n").alias("requests_per_second"),
        row_number().over(rank_window).alias("busy_rank"),
    )


def with_share(windows: DataFrame) -> DataFrame:
    """Add each status code's share of the requests in its window. Requires complete counts."""
    share = col("n") / F.sum("n").over(Window.partitionBy("window_start"))
    return windows.select("window_start", "status_code", "n", share.alias("share"))


def endpoint_rates(requests: DataFrame) -> DataFrame:
    """Rank route and status combinations by descending request rate within each window."""
    return with_rate_rank(aggregate_sliding_windows(requests, ROUTE_STATUS))


def status_shares(requests: DataFrame, minutes: int = HOUR_MINUTES) -> DataFrame:
    """Compute each status code's request count and share per sliding window."""
    return with_share(aggregate_sliding_windows(requests, ["status_code"], minutes))


def latency_histogram(requests: DataFrame) -> DataFrame:
    """Build a cumulative latency histogram per route, with its request count and total duration."""
    duration_sum = zeroifnull(F.sum(finite_or_null("duration"))).alias("duration_sum")
    counter_by_bound = {
        str(bound): name for name, bound in _LATENCY_BUCKETS.items()
    } | {"+Inf": "n"}
    buckets = explode_structs(
        named_struct(upper_bound=bound, n_at_most=col(name))
        for bound, name in counter_by_bound.items()
    )
    route_stats = (
        filter_completed_requests(requests)
        .groupBy(*ROUTE_LABELS)
        .agg(*counter_aggregates(), duration_sum)
    )
    return route_stats.select(*ROUTE_LABELS, buckets, "n", "duration_sum")


def prediction_counters(requests: DataFrame) -> DataFrame:
    """Compute prediction counts, prediction latency and rate-limited request counts per service."""
    status = col("status_code")
    is_prediction = (col("http_method") == "POST") & col("endpoint").isin(
        *PRICE_ROUTES, *INFERENCE_ROUTES, *INTERNAL_ROUTES
    )
    succeeded = is_prediction & (status == 200)
    failed = is_prediction & status.between(500, 599)
    latency = col("took")
    return (
        filter_completed_requests(requests)
        .withColumn("took", when(succeeded | failed, col("duration")))
        .groupBy("service")
        .agg(
            count_if(succeeded).alias("n_success"),
            count_if(failed).alias("n_error"),
            count_if(status == TOO_MANY_REQUESTS).alias("n_rate_limited"),
            zeroifnull(F.sum(finite_or_null(latency))).alias("duration_sum"),
            array(
                *(count_if(latency <= bound) for bound in PREDICTION_BOUNDS),
                count(latency),
            ).alias("buckets"),
        )
    )


def latency_percentiles(requests: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Compute the approximate p50 and p95 of finite durations per UTC hour, service and endpoint."""
    percentiles = percentile_approx("duration", [0.5, 0.95], accuracy)
    return (
        filter_completed_requests(requests)
        .filter(is_finite("duration"))
        .groupBy(period_start("ts", HOUR).alias("hour_start"), "service", "endpoint")
        .agg(
            *alias_columns(
                {
                    "n": count("*"),
                    "p50": percentiles[0],
                    "p95": percentiles[1],
                    "max_duration": F.max("duration"),
                }
            )
        )
    )
