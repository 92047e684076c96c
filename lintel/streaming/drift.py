"""Streaming drift detection for served prices, using equal-frequency bins of the baseline."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, lit, posexplode

from lintel.functions.strict_json import allow_duplicate_keys
from lintel.operators import drift, logs
from lintel.session import checkpoint, resolve_output_dir
from lintel.sources import sinks
from lintel.sources.files import read_json, write_json
from lintel.sources.tables import read_table
from lintel.streaming.running import TriggerConfig, run, read_source_stream

_DAILY_DRIFT_SCHEMA = (
    "log_date date, n bigint, counts array<bigint>, psi double, drifted boolean"
)


def _extract_prices(rows: DataFrame) -> DataFrame:
    return drift.get_dated_prices(
        logs.filter_events(rows, {logs.SCORER: logs.COMPLETED}, "housing_price")
    )


def _get_or_create_baseline(
    spark: SparkSession, data_dir: str, baseline_dir: str
) -> dict | None:
    """Load the baseline, computing it from the earliest logged day on the first run. Return None if there is no data."""
    baseline_store = sinks.ReleaseStore(spark, baseline_dir)
    if not baseline_store.latest("baseline.json"):
        prices = _extract_prices(read_table(spark, data_dir, "service_logs"))
        with baseline_store.publish() as release_dir:
            sketches = sinks.write(
                drift.build_daily_sketches(prices), f"{release_dir}/sketches"
            )
            if (baseline_date := sketches.agg(F.min("log_date")).first()[0]) is None:
                return None
            edges = drift.compute_quantile_edges(
                sketches.filter(col("log_date") == baseline_date)
            )
            histogram = drift.compute_daily_counts(
                prices.filter(col("log_date") == baseline_date), edges
            ).first()
            baseline = {
                "log_date": str(baseline_date),
                "n": histogram.n,
                "edges": edges,
                "shares": histogram.shares,
            }
            write_json(spark, f"{release_dir}/baseline.json", baseline)
    return read_json(spark, baseline_store.require("baseline.json"))


def read_drift(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return the latest row per day, with its ``counts`` by bin. Counts only increase, so the highest is the latest."""
    return sinks.get_latest_records(
        sinks.read_or_empty(spark, f"{output_dir}/days", _DAILY_DRIFT_SCHEMA),
        ["log_date"],
        "n",
    )


def read_drift_alerts(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return one alert per drifted day. An alert clears if later prices bring the day back near the baseline."""
    return (
        read_drift(spark, output_dir).filter("drifted").select("log_date", "n", "psi")
    )


def drift_monitor_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    threshold: float = drift.DRIFT_THRESHOLD,
    baseline_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Compare each day's served prices with the baseline's deciles as they arrive, and alert on drift.

    The baseline is computed once and stored in ``baseline_dir``, which several monitors may share. The streaming
    state is only ten counts per day, so no watermark is needed and late prices are always counted. The first result
    that flags a day as drifted is also appended to ``alerts``, exactly once.
    """
    allow_duplicate_keys(spark)
    output_dir = resolve_output_dir(spark, output_dir)
    baseline = _get_or_create_baseline(
        spark, data_dir, baseline_dir or f"{output_dir}/baseline"
    )

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        daily_drift = checkpoint(batch_df).coalesce(1)
        sinks.append(daily_drift, f"{output_dir}/days")
        sinks.append_new_rows(
            daily_drift.filter("drifted").select("log_date", "n", "psi"),
            f"{output_dir}/alerts",
            ["log_date"],
        )

    if baseline:
        daily_counts = drift.compute_daily_counts(
            _extract_prices(read_source_stream(spark, data_dir, "service_logs", pace)),
            baseline["edges"],
        )
        writer = drift.with_drift(
            daily_counts, baseline["shares"], threshold
        ).writeStream.outputMode("update")
        run({"drift": writer.foreachBatch(upsert_batch)}, output_dir, pace)
    bins = read_drift(spark, output_dir).select(
        "*", posexplode("counts").alias("bin_no", "n_bin")
    )
    upper_edge = get(
        lit(baseline["edges"] if baseline else []).cast("array<double>"), "bin_no"
    )
    return bins.select(
        "log_date",
        "bin_no",
        upper_edge.alias("upper_edge"),
        "n",
        "n_bin",
        "psi",
        "drifted",
    )
