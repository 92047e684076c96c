"""Build log records for handled requests."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    concat,
    explode,
    isnotnull,
    lit,
    lower,
    map_entries,
    map_filter,
    map_from_entries,
    map_keys,
    sort_array,
    struct,
    to_json,
    transform,
    when,
)

from lintel.functions import maps
from lintel.functions.columns import alias_columns
from lintel.functions.numbers import case_when
from lintel.functions.times import format_utc, add_micros, to_micros, utc_date
from lintel.operators.calls import MAX_BODY_BYTES, with_body_class
from lintel.operators.logs import COMPLETED, SCORER, level_at_least, service_folder

LOGGED_ROUTES = (
    "/api/v1/predict",
    "/v1/predict",
    "/predict/v1/predict",
    "/api/v1/infer",
    "/v1/infer",
)
CREDENTIAL_HEADERS = ("authorization", "cookie", "x-api-key")
METHODS_WITH_BODY = ("POST", "PUT", "PATCH")

LOG_PARTITIONS = ["log_date", "service_folder"]


@dataclass(frozen=True)
class LogSettings:
    """Request logging options. If ``log_request_body`` is false, requests are logged as if they had no body."""

    routes: Sequence[str] = LOGGED_ROUTES
    all_routes: bool = False
    log_request_body: bool = True
    max_body_bytes: int = MAX_BODY_BYTES
    lowest_level: str = "INFO"


def build_request_logs(
    requests: DataFrame, settings: LogSettings = LogSettings()
) -> DataFrame:
    """Build two log records per request: ``seq`` 1 for the incoming request, ``seq`` 2 for its response or error.

    Credential headers are dropped first, so they are never written to shuffle files.
    """
    if not settings.all_routes:
        requests = requests.filter(col("endpoint").isin(*settings.routes))
    credential_pattern = rf"(?i)\A(?:{'|'.join(CREDENTIAL_HEADERS)})\z"
    sanitized_columns = {
        "headers": map_entries(
            map_filter(
                maps.map_or_empty("headers"),
                lambda name, _: ~name.rlike(credential_pattern),
            )
        ),
        "body": when(
            col("http_method").isin(*METHODS_WITH_BODY) & settings.log_request_body,
            col("body"),
        ),
    }
    # Duplicates are identical rows, so distinct() can use a hash aggregate; picking one row per key would sort.
    requests = (
        requests.withColumns(sanitized_columns).drop("arrived_at", "client").distinct()
    )
    requests = with_body_class(
        requests.withColumn("headers", map_from_entries("headers")),
        settings.max_body_bytes,
    )

    is_incoming = col("seq") == 1
    is_error = (col("seq") == 2) & isnotnull("error_type")
    event = case_when(
        [(is_incoming, "Incoming request"), (is_error, "Request processing error")],
        "Outgoing response",
    )
    fields = {
        "logger_name": concat("service", lit("-middleware")),
        "log_level": when(is_error, "ERROR").otherwise("INFO"),
        "event": event,
        **{
            name: when(is_incoming, col(name))
            for name in ("http_method", "endpoint", "headers", "body_class")
        },
        "body": when(
            is_incoming & (col("body_class") == "parsed"), col("body").cast("string")
        ),
        "status_code": when(~is_incoming & ~is_error, col("status_code")),
        "duration": when(~is_incoming, F.round("duration", 4)),
        "error_type": when(is_error, col("error_type")),
        "logged_at": when(is_incoming, col("ts")).otherwise(
            add_micros("ts", to_micros(col("duration")))
        ),
    }
    extra_fields = alias_columns(
        {
            "method": col("http_method"),
            **{name: fields[name] for name in ("status_code", "duration")},
        }
    )
    extra_data = to_json(struct("request_id", "service", "endpoint", *extra_fields))
    logs = requests.withColumn("seq", explode(lit([1, 2]))).withColumns(
        fields | {"extra_data": extra_data}
    )
    return logs.filter(level_at_least(settings.lowest_level)).select(
        "request_id",
        "seq",
        "logged_at",
        "service",
        "logger_name",
        "log_level",
        "event",
        "http_method",
        "endpoint",
        sort_array(array_distinct(transform(map_keys("headers"), lower))).alias(
            "header_names"
        ),
        "body_class",
        "status_code",
        "duration",
        "error_type",
        to_json(struct("request_id", "service", *fields), {"timeZone": "UTC"}).alias(
            "message"
        ),
        "extra_data",
        utc_date("ts").alias("log_date"),
        service_folder().alias("service_folder"),
    )


def build_scoring_logs(responses: DataFrame) -> DataFrame:
    """Build one log record per successful prediction, in the scorer's log schema so the log jobs can read it."""
    service = lit(SCORER).alias("service")
    event = lit(COMPLETED).alias("event")
    return responses.filter("valid").select(
        col("message_id").alias("log_id"),
        lit(SCORER).alias("log_db"),
        format_utc("ts").alias("logged_at"),
        lit("INFO").alias("log_level"),
        lit(f"{SCORER}-service").alias("logger_name"),
        to_json(struct(event, service, "request_id", "housing_price")).alias("message"),
        service,
        "request_id",
        lit(None).cast("string").alias("extra_data"),
        col("ts").alias("created_at"),
    )
