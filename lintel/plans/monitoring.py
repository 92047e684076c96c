"""Monitoring jobs over service request logs and health probes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, isnull, when

from lintel.functions.times import utc_date
from lintel.operators import alerts, connections, health, limiter, traffic
from lintel.operators.alerts import Thresholds
from lintel.operators.limiter import Quota
from lintel.session import checkpoint
from lintel.sources import sinks
from lintel.sources.tables import read_table


def _read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "http_requests")


def _compute_service_windows(
    spark: SparkSession, data_dir: str, *measures: str
) -> DataFrame:
    windows = traffic.with_dashboard_metrics(
        traffic.aggregate_sliding_windows(_read_requests(spark, data_dir), ["service"])
    )
    return windows.select("window_start", "service", "n", *measures)


def request_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests by service, method, endpoint and status code."""
    requests = traffic.filter_completed_requests(_read_requests(spark, data_dir))
    return requests.groupBy(*traffic.ROUTE_LABELS, "status_code").agg(
        count("*").alias("n")
    )


def prediction_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count successful, failed and rejected predictions per service, with a latency histogram."""
    return traffic.prediction_counters(_read_requests(spark, data_dir))


def latency_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cumulative latency histogram per service, method and endpoint."""
    return traffic.latency_histogram(_read_requests(spark, data_dir))


def request_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute requests per second over sliding five-minute windows, by service and by status code."""
    return traffic.request_rates(_read_requests(spark, data_dir))


def endpoint_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank routes and statuses by request rate in each sliding five-minute window."""
    return traffic.endpoint_rates(_read_requests(spark, data_dir))


def status_distribution(
    spark: SparkSession, data_dir: str, minutes: int = 60
) -> DataFrame:
    """Compute each status code's count and share over a sliding window (one hour by default)."""
    return traffic.status_shares(_read_requests(spark, data_dir), minutes)


def error_and_violation_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each service's error percentage and rate limit violations per second, with dashboard severity levels."""
    error_columns = ["n_errors", "error_pct", "error_level"]
    return _compute_service_windows(
        spark,
        data_dir,
        *error_columns,
        "n_violations",
        "violations_per_second",
        "violation_level",
    )


def latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p50 and p95 latency per service from the histogram buckets."""
    return _compute_service_windows(spark, data_dir, "p50", "p95")


def latency_percentiles_approx(
    spark: SparkSession, data_dir: str, accuracy: int = 1000
) -> DataFrame:
    """Approximate the percentiles of raw latencies per hour and route, with relative rank error ``1 / accuracy``."""
    return traffic.latency_percentiles(_read_requests(spark, data_dir), accuracy)


def rate_limit_replay(
    spark: SparkSession, data_dir: str, quota: Quota = Quota()
) -> DataFrame:
    """Replay historical requests against a quota per client and route, and flag those it would reject."""
    hits = (
        limiter.filter_quota_hits(_read_requests(spark, data_dir))
        .select("request_id", "client", "endpoint", "ts")
        .distinct()
    )
    rejection_values = {
        "new_status": traffic.TOO_MANY_REQUESTS,
        "retry_after": quota.window_seconds,
    }
    flagged_hits = limiter.with_windows(hits, quota).drop("ts")
    return flagged_hits.withColumns(
        {name: when(col("limited"), value) for name, value in rejection_values.items()}
    )


def threshold_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    thresholds: Thresholds = Thresholds(),
) -> DataFrame:
    """Raise alerts for services with high latency, high error rates or no traffic in each five-minute period."""
    periods = checkpoint(
        traffic.aggregate_by_period(
            _read_requests(spark, data_dir), ["service"], traffic.WINDOW_MINUTES
        )
    )
    with sinks.new_release(spark, output_dir) as release_dir:
        return sinks.write(
            alerts.get_fired_alerts(alerts.fill_missing_periods(periods), thresholds),
            f"{release_dir}/alerts",
        )


def active_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct the number of in-flight requests per service and minute."""
    return connections.count_active_connections(_read_requests(spark, data_dir))


def service_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each service is up, based on the last known status of its instances."""
    instances = health.last_status(
        read_table(spark, data_dir, "health_probes"), ["service", "instance_name"]
    )
    return instances.groupBy("service").agg(
        bool_or("is_up").alias("is_up"),
        count_if("is_up").alias("n_up"),
        count_if(~col("is_up")).alias("n_down"),
        count_if(isnull("is_up")).alias("n_unknown"),
        F.max("status_at").alias("status_at"),
    )


def service_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the daily health and readiness of each service instance from its probes."""
    group_keys = ["service", "instance_name", utc_date("ts").alias("probe_date")]
    return health.health(read_table(spark, data_dir, "health_probes"), group_keys)
