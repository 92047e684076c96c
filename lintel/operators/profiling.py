"""Column profiling. All statistics are computed over finite values only."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    col,
    count,
    count_if,
    floor,
    get,
    greatest,
    inline,
    isnotnull,
    isnull,
    percentile_approx,
    stddev_samp,
    when,
)

from lintel.functions.columns import named_struct
from lintel.functions.numbers import clamp, finite_or_null, case_when, is_constant, mean
from lintel.operators.joins import left_join_lookup
from lintel.operators.ordering import with_running_aggregates
from lintel.session import checkpoint

QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}

# At this accuracy, the sketch's rank error is at most 0.05% of the rows. With at least _MIN_SKETCHED_ROWS rows,
# the approximate quantiles at _MARGIN on either side of a quartile therefore bound the exact quartile.
_ACCURACY = 2_000
_MARGIN = 0.002
_MIN_SKETCHED_ROWS = 5_000


def _select_finite_values(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    return df.select(
        *by, *(finite_or_null(col(name).cast("double")).alias(name) for name in columns)
    )


def _profile(
    df: DataFrame, columns: Sequence[str], by: Sequence[str], probabilities: list[float]
) -> DataFrame:
    """Compute counts, moments, min/max and approximate quantiles (``sketched``) per group and column."""

    def summarize_column(name: str) -> Column:
        std = when(is_constant(name), 0.0).otherwise(stddev_samp(name))
        return named_struct(
            column_name=name,
            n=count(name),
            n_missing=count("*") - count(name),
            mean=mean(name),
            std=when(count(name) > 1, std),
            min_value=F.min(name),
            max_value=F.max(name),
            sketched=percentile_approx(name, probabilities, _ACCURACY),
        )

    summaries_df = (
        _select_finite_values(df, columns, by)
        .groupBy(*by)
        .agg(array(*map(summarize_column, columns)).alias("summaries"))
    )
    return summaries_df.select(*by, inline("summaries"))


def describe_approx(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Profile each column per group in one pass. Only the quartiles are approximate, with up to 0.05% rank error."""
    profile_df = _profile(df, columns, by, list(QUARTILES.values()))
    quartiles = [
        get("sketched", index).alias(name) for index, name in enumerate(QUARTILES)
    ]
    return profile_df.select(
        *by, "column_name", "n", "mean", "std", "min_value", *quartiles, "max_value"
    )


def _quantile(q: float) -> Column:
    """Build an aggregate that interpolates a quantile of ``n`` values from nearby values and their ranks (``below``)."""
    position = (col("n") - 1) * q
    low, high = (
        F.max(when(col("below") <= round_fn(position), col("value")))
        for round_fn in (floor, ceil)
    )
    return when(low == high, low).otherwise(
        low + (high - low) * (position - floor(position))
    )


def exact_quantile(
    df: DataFrame, by: Sequence[str], value: Column, q: float, name: str
) -> DataFrame:
    """Compute an exact, linearly interpolated quantile of each group's non-null values, as in ``describe``."""
    values_df = df.select(*by, value.alias("value")).filter(isnotnull("value"))
    approx_bounds = percentile_approx(
        "value", [max(q - _MARGIN, 0.0), min(q + _MARGIN, 1.0)], _ACCURACY
    )
    aggregates = count("*").alias("n"), when(
        count("*") >= _MIN_SKETCHED_ROWS, approx_bounds
    ).alias("bracket")
    bracketed_df = left_join_lookup(
        values_df, checkpoint(values_df.groupBy(*by).agg(*aggregates)), by
    )
    clamped_value = clamp(col("value"), get("bracket", 0), get("bracket", 1))
    counts_df = bracketed_df.groupBy(*by, "n", clamped_value.alias("value")).agg(
        count("*").alias("copies")
    )
    ranked_df = with_running_aggregates(
        counts_df, by, ["value"], {"below": col("copies")}
    )
    return ranked_df.groupBy(*by, "n").agg(_quantile(q).alias(name)).drop("n")


def describe(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Profile each column in two passes, with exact, linearly interpolated quartiles.

    Spark's exact ``percentile`` collects a column's distinct values in one task. Here a sketch first brackets
    each quartile. Values below a bracket are clamped to its lower bound, which preserves the ranks inside it and
    lets map-side aggregation reduce them to one count, so only the bracketed values are shuffled and sorted.
    """
    probabilities = [q + sign * _MARGIN for q in QUARTILES.values() for sign in (-1, 1)]
    profile_df = checkpoint(_profile(df, columns, [], probabilities))

    value = col("value")
    bracket_cases = [
        (
            value <= get("sketched", lower_idx + 1),
            greatest(value, get("sketched", lower_idx)),
        )
        for lower_idx in range(0, len(probabilities), 2)
    ]
    clamped_value = case_when([(col("n") < _MIN_SKETCHED_ROWS, value), *bracket_cases])
    counts_df = (
        _select_finite_values(df, columns)
        .unpivot([], list(columns), "column_name", "value")
        .filter(value.isNotNull())
        .join(
            broadcast(profile_df), "column_name"
        )  # Safe to broadcast: one row per column.
        .groupBy("column_name", "n", clamped_value.alias("value"))
        .agg(count("*").alias("copies"))
        .filter(value.isNotNull())
    )
    ranked_df = with_running_aggregates(
        counts_df, ["column_name"], ["value"], {"below": col("copies")}
    )
    quartiles_df = ranked_df.groupBy("column_name", "n").agg(
        *(_quantile(q).alias(n) for n, q in QUARTILES.items())
    )
    return profile_df.join(quartiles_df, ["column_name", "n"], "left").select(
        "column_name",
        "n",
        "n_missing",
        "mean",
        "std",
        "min_value",
        *QUARTILES,
        "max_value",
    )


def profile_numeric_columns(df: DataFrame) -> DataFrame:
    """Return each numeric column's position, row and null counts, and the count and range of its finite values."""
    column_stats = [
        named_struct(
            column_name=name,
            column_no=position,
            n_rows=count("*"),
            n_null=count_if(isnull(name)),
            n_finite=count(value := finite_or_null(col(name).cast("double"))),
            min_value=F.min(value),
            max_value=F.max(value),
        )
        for position, name in enumerate(df.columns, start=1)
    ]
    return df.agg(array(*column_stats).alias("columns")).select(inline("columns"))
