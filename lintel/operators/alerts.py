"""Alert rules for counters aggregated over five-minute tumbling windows."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_set,
    explode,
    lit,
    sequence,
    timestamp_micros,
    when,
)

from lintel.functions.columns import named_struct, explode_structs
from lintel.functions.times import DAY, MINUTE, period_index
from lintel.operators.traffic import (
    COUNTERS,
    WINDOW_MINUTES,
    bucket_quantile,
    error_pct,
)

ALERT_KEY = ["window_start", "service", "rule"]


@dataclass(frozen=True)
class Thresholds:
    """Alert thresholds. A value equal to its threshold does not fire. Latency is the 95th percentile."""

    max_latency_ms: float = 1000.0
    max_error_pct: float = 5.0
    min_requests_per_minute: float = 0.1


def fill_missing_periods(periods: DataFrame) -> DataFrame:
    """Zero-fill missing periods for every service, on each day that has any traffic."""
    days = periods.agg(
        collect_set(period_index("window_start", DAY))
    ).scalar()  # One index per calendar day.
    window_starts = sequence(
        col("day") * DAY, (col("day") + 1) * DAY - 1, lit(WINDOW_MINUTES * MINUTE)
    )
    expected_periods = (
        periods.select("service")
        .distinct()
        .withColumn("days", days)
        .select("service", explode("days").alias("day"))
        .select("service", explode(window_starts).alias("start"))
        .select(timestamp_micros("start").alias("window_start"), "service")
    )
    return expected_periods.join(periods, ["window_start", "service"], "left").fillna(
        0, list(COUNTERS)
    )


def get_fired_alerts(
    periods: DataFrame, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Return one row per period, service and fired rule. A period with no requests can only fire ``low_traffic``."""
    return evaluate_alert_rules(periods, thresholds).filter("fires").drop("fires")


def evaluate_alert_rules(
    periods: DataFrame, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Return one row per period, service and rule, with a ``fires`` flag."""
    latency_ms = when(col("n") > 0, 1000 * bucket_quantile(0.95))
    request_rate = col("n") / WINDOW_MINUTES
    rules = [
        named_struct(
            rule="latency",
            observed=latency_ms,
            threshold=float(thresholds.max_latency_ms),
        ),
        named_struct(
            rule="errors",
            observed=error_pct(),
            threshold=float(thresholds.max_error_pct),
        ),
        named_struct(
            rule="low_traffic",
            observed=request_rate,
            threshold=float(thresholds.min_requests_per_minute),
        ),
    ]
    observed = col("observed")
    threshold = col("threshold")
    fires = when(col("rule") == "low_traffic", observed < threshold).otherwise(
        observed > threshold
    )
    rules_df = periods.select("window_start", "service", "n", explode_structs(rules))
    return rules_df.select(*ALERT_KEY, "n", observed, threshold, fires.alias("fires"))
