"""Parse and query service logs, whose fields are mostly serialized in a JSON ``message``."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    desc,
    desc_nulls_last,
    isnotnull,
    lit,
    max_by,
    when,
)

from lintel.functions import strict_json as js
from lintel.functions.columns import named_struct, explode_structs
from lintel.functions.numbers import case_when
from lintel.functions.text import empty_to_null, or_default
from lintel.functions.times import SECOND, micros_between, parse_utc
from lintel.operators.joins import left_join_lookup
from lintel.operators.ordering import top_n_per_group, with_row_number

LEVELS = ("DEBUG", "INFO", "WARNING", "ERROR", "CRITICAL")
TEXT_FIELDS = ("event", "service", "request_id")
NUMBER_FIELDS = ("status_code", "duration", "housing_price")

# Log stores of the API service and the downstream scoring service, and the events they log for each request.
FRONT, SCORER = "api", "predict"
RECEIVED = "Received prediction request"
PROCESSING = "Processing prediction request"
COMPLETED = "Prediction completed successfully"


@dataclass(frozen=True)
class SearchFilters:
    """Exact-match filters, combined with AND."""

    store: str | None = None
    service: str | None = None
    level: str | None = None
    request_id: str | None = None


def level_at_least(level: str) -> Column:
    """Return a predicate that matches rows whose ``log_level`` is at least as severe as ``level``."""
    if level.upper() not in LEVELS:
        raise ValueError(
            f"Unknown log level '{level}'; choose from {', '.join(LEVELS)}."
        )
    return col("log_level").isin(*LEVELS[LEVELS.index(level.upper()) :])


def service_folder() -> Column:
    """Return the partition value for ``service``. Names that aren't path-safe map to ``other``."""
    return when(
        col("service").rlike(r"\A[a-z][a-z0-9_-]{0,63}\z"), col("service")
    ).otherwise("other")


def extract_json_fields(logs: DataFrame, *fields: str) -> DataFrame:
    """Extract ``fields`` from messages that are JSON objects, and add ``is_json``.

    If a field is missing or has the wrong type, ``event`` falls back to the whole message, ``service`` and
    ``request_id`` to the existing columns, and numeric fields to ``extra_data``.
    """
    message = col("message")
    logs = js.with_json_object(logs, "fields", when(message.startswith("{"), message))
    if set(fields) & set(NUMBER_FIELDS):
        logs = js.with_json_object(logs, "extras", col("extra_data"))

    def extract_field(name: str) -> Column:
        if name in TEXT_FIELDS:
            return coalesce(
                js.as_string(col("fields")[name]), message if name == "event" else name
            )
        candidates = [
            js.as_number(col(source)[name]) for source in ("fields", "extras")
        ]
        if name == "status_code":
            candidates = [
                when(number % 1 == 0, number.try_cast("int")) for number in candidates
            ]
        return coalesce(*candidates)

    extracted_columns = {name: extract_field(name) for name in fields} | {
        "is_json": isnotnull("fields")
    }
    return logs.withColumns(extracted_columns).drop("fields", "extras")


def filter_events(
    logs: DataFrame, event_by_store: dict[str, str], *fields: str
) -> DataFrame:
    """Filter to one event per store, extract ``fields``, and keep rows with a valid timestamp, added as ``at``.

    Only messages that contain the event text or an escape sequence are parsed.
    """
    event = case_when(
        (col("log_db") == store, e) for store, e in event_by_store.items()
    )
    message = col("message")
    candidates_df = logs.filter(
        col("log_db").isin(*event_by_store)
        & (message.contains(event) | message.contains("\\"))
    )
    matched_df = extract_json_fields(candidates_df, "event", *fields).filter(
        col("event") == event
    )
    return matched_df.withColumn("at", parse_utc(col("logged_at"))).filter(
        isnotnull("at")
    )


def search(
    logs: DataFrame, filters: SearchFilters, limit: int | None = 10
) -> DataFrame:
    """Return the latest matches per store, numbered by ``result_no``. A limit of ``None`` or 0 returns all."""
    if filters.store:
        logs = logs.filter(col("log_db") == filters.store)
    if filters.level:
        logs = logs.filter(col("log_level") == filters.level.upper())

    def get_latest_records(df: DataFrame) -> DataFrame:
        order = [desc_nulls_last("created_at"), desc("log_id")]
        if limit:
            return top_n_per_group(df, limit, "result_no", ["log_db"], order)
        return with_row_number(df, "result_no", ["log_db"], order)

    if filters.service or filters.request_id:
        matched_df = extract_json_fields(logs, "service", "request_id")
        for name, value in (
            ("service", filters.service),
            ("request_id", filters.request_id),
        ):
            matched_df = matched_df.filter(col(name) == value) if value else matched_df
        matched_df = get_latest_records(matched_df)
    else:
        matched_df = extract_json_fields(
            get_latest_records(logs), "service", "request_id"
        )
    return matched_df.select(
        "log_db",
        "result_no",
        "log_id",
        "created_at",
        "log_level",
        "service",
        "request_id",
        "message",
    )


def summarize_logs(logs: DataFrame) -> DataFrame:
    """Compute each store's total and its ranked counts by level, service and logger in a single scan."""
    dimensions = {
        "total": lit("all"),
        "level": "log_level",
        "service": "service",
        "logger": "logger_name",
    }
    labels = (
        named_struct(dimension=name, label=or_default(empty_to_null(c), "unknown"))
        for name, c in dimensions.items()
    )
    counts_df = (
        extract_json_fields(logs, "service")
        .groupBy("log_db", "log_level", "service", "logger_name")
        .agg(
            count("*").alias("n"),
            F.min("created_at").alias("earliest"),
            F.max("created_at").alias("latest"),
        )
        .select("log_db", explode_structs(labels), "n", "earliest", "latest")
        .groupBy("log_db", "dimension", "label")
        .agg(
            F.sum("n").alias("n"),
            F.min("earliest").alias("earliest"),
            F.max("latest").alias("latest"),
        )
    )
    ranked_df = with_row_number(
        counts_df, "label_rank", ["log_db", "dimension"], [desc("n"), "label"]
    )
    return ranked_df.withColumn("label_rank", col("label_rank").cast("int"))


def build_traces(logs: DataFrame) -> DataFrame:
    """Build one trace per request id across both stores. A single aggregation covers both, avoiding a join."""
    is_api = col("log_db") == FRONT
    is_scorer = col("log_db") == SCORER
    timestamp = col("at")
    events_df = extract_json_fields(
        logs.filter(is_api | is_scorer), "request_id", "status_code"
    ).filter(col("request_id") != "")
    seen_in = (
        when(~bool_or(is_scorer), "api_only")
        .when(~bool_or(is_api), "predict_only")
        .otherwise("both")
    )
    response_log_id = when(is_api & isnotnull("status_code"), col("log_id"))
    return (
        events_df.withColumn("at", parse_utc(col("logged_at")))
        .groupBy("request_id")
        .agg(
            seen_in.alias("seen_in"),
            count_if(is_api).alias("n_api"),
            count_if(is_scorer).alias("n_predict"),
            count_if(level_at_least("ERROR")).alias("n_errors"),
            F.min(timestamp).alias("first_at"),
            F.max(timestamp).alias("last_at"),
            micros_between(
                F.min(when(is_api, timestamp)), F.min(when(is_scorer, timestamp))
            ).alias("handoff_micros"),
            max_by("status_code", response_log_id).alias("status_code"),
        )
    )


def get_handoff_times(logs: DataFrame) -> DataFrame:
    """Return the earliest receipt time and the first and last scorer processing times for each request id.

    Each scorer processing event is also emitted as a separate row, with its time in ``seen_at``. In a streaming
    query, those rows bypass the state store.
    """
    events_df = filter_events(
        logs, {FRONT: RECEIVED, SCORER: PROCESSING}, "request_id"
    ).filter(col("request_id") != "")
    received_at, seen_at = (
        when(col("log_db") == store, col("at")) for store in (FRONT, SCORER)
    )
    aggregates = (
        F.min(received_at).alias("received_at"),
        F.min(seen_at).alias("first_seen"),
        F.max(seen_at).alias("last_seen"),
    )
    scorer_events_df = events_df.filter(col("log_db") == SCORER).select(
        "request_id", col("at").alias("seen_at")
    )
    return (
        events_df.groupBy("request_id")
        .agg(*aggregates)
        .unionByName(scorer_events_df, allowMissingColumns=True)
    )


def match_handoffs(
    handoff_times: DataFrame,
    find_scorer_events: Callable[[DataFrame], DataFrame],
    tolerance_seconds: float = 30,
) -> DataFrame:
    """Match each request to its earliest scorer event within the tolerance, which may precede it due to clock skew.

    ``find_scorer_events`` returns nearby ``request_id``/``seen_at`` rows for requests ``handoff_times`` can't resolve.
    """
    tolerance = tolerance_seconds * SECOND
    requests = handoff_times.filter(isnotnull("received_at")).drop("seen_at")
    first_delay, last_delay = (
        micros_between("received_at", name) for name in ("first_seen", "last_seen")
    )
    unresolved_df = requests.filter(
        (first_delay < -tolerance) & (last_delay >= -tolerance)
    ).select("request_id", "received_at")
    candidates_df = left_join_lookup(
        find_scorer_events(unresolved_df), unresolved_df, ["request_id"]
    ).filter(isnotnull("received_at"))
    within_tolerance = F.abs(micros_between("received_at", "seen_at")) <= tolerance
    return (
        requests.select("request_id", "received_at", col("first_seen").alias("seen_at"))
        .unionByName(candidates_df)
        .groupBy("request_id", "received_at")
        .agg(F.min(when(within_tolerance, col("seen_at"))).alias("processed_at"))
        .withColumn("matched", isnotnull("processed_at"))
        .withColumn("wait_micros", micros_between("received_at", "processed_at"))
    )
