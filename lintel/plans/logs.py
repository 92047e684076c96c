"""Log jobs: write request logs, and search, summarize and trace service logs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from lintel.functions.strict_json import allow_duplicate_keys
from lintel.operators import drift, logs
from lintel.operators.joins import union_all
from lintel.operators.logs import SearchFilters
from lintel.operators.request_logs import (
    LOG_PARTITIONS,
    LogSettings,
    build_request_logs,
)
from lintel.session import resolve_output_dir
from lintel.sources import sinks
from lintel.sources.files import exists, read_json, write_json
from lintel.sources.tables import read_table

STANDARD_SEARCHES = {
    "recent": SearchFilters(),
    "errors": SearchFilters(level="error"),
    "api_warnings": SearchFilters(service="api", level="warning"),
}


def _read_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    allow_duplicate_keys(spark)
    return read_table(spark, data_dir, "service_logs")


def write_request_logs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: LogSettings = LogSettings(),
) -> DataFrame:
    """Idempotently append an incoming row and an outgoing or error row per request to the log table."""
    allow_duplicate_keys(spark)
    requests = read_table(spark, data_dir, "http_requests")
    path = f"{resolve_output_dir(spark, output_dir)}/request_logs"
    partition_filter = (
        sinks.build_date_partition_filter(requests, "ts", "log_date")
        if exists(spark, path)
        else None
    )
    log_rows = build_request_logs(requests, settings)
    table = sinks.append_new_rows(
        log_rows,
        path,
        ["request_id", "seq"],
        partition_by=LOG_PARTITIONS,
        within=partition_filter,
    )
    return table.drop("extra_data", *LOG_PARTITIONS)


def parse_log_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the fields of JSON log messages into columns. Other messages are kept unparsed as the event."""
    fields = [*logs.TEXT_FIELDS, *logs.NUMBER_FIELDS]
    return logs.extract_json_fields(_read_logs(spark, data_dir), *fields).select(
        "log_db", "log_id", "is_json", *fields
    )


def search_logs(
    spark: SparkSession,
    data_dir: str,
    search: SearchFilters = SearchFilters(),
    limit: int | None = 10,
) -> DataFrame:
    """Return the latest rows matching the filters in each log store; a limit of 0 returns all matches.

    If no filter is set, run the standard searches: recent rows, errors and API service warnings.
    """
    searches = STANDARD_SEARCHES if search == SearchFilters() else {"custom": search}
    return union_all(
        logs.search(_read_logs(spark, data_dir), filters, limit).select(
            lit(name).alias("search_name"), "*"
        )
        for name, filters in searches.items()
    )


def log_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each log store's rows in total and by level, service and logger, with their time ranges."""
    return logs.summarize_logs(_read_logs(spark, data_dir))


def request_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each request id across both services' logs, reporting the services involved, timing and outcome."""
    return logs.build_traces(_read_logs(spark, data_dir))


def prediction_drift(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    threshold: float = drift.DRIFT_THRESHOLD,
) -> DataFrame:
    """Measure the daily drift of predicted prices from the baseline distribution.

    The first run saves its earliest day as the baseline. Later runs with the same ``output_dir`` reuse it,
    even after that day's logs have expired.
    """
    releases = sinks.ReleaseStore(spark, resolve_output_dir(spark, output_dir))
    prices = logs.filter_events(
        _read_logs(spark, data_dir), {logs.SCORER: logs.COMPLETED}, "housing_price"
    )
    with releases.publish() as release_dir:
        daily_shares = sinks.write(
            drift.compute_daily_shares(prices), f"{release_dir}/daily_shares"
        )
        baseline = [1 / drift.BINS] * drift.BINS
        if baseline_path := releases.latest("baseline.json"):
            baseline = read_json(spark, baseline_path)["shares"]
        elif first_day := daily_shares.orderBy("log_date").first():
            baseline = first_day.shares
            write_json(
                spark,
                f"{release_dir}/baseline.json",
                {"log_date": str(first_day.log_date), "shares": baseline},
            )
    return drift.with_drift(daily_shares, baseline, threshold)
