"""UTC time arithmetic on epoch microseconds, independent of the session's time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    concat,
    date_from_unix_date,
    lit,
    pmod,
    replace,
    signum,
    substring_index,
    timestamp_add,
    timestamp_micros,
    translate,
    try_add,
    unix_micros,
    when,
)

SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

ISO_TIME_PATTERN = r"\A\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(?:\.\d+)?\z"


def period_index(timestamp: Column | str, length: int) -> Column:
    """Return the number of whole periods of ``length`` microseconds between the epoch and ``timestamp``."""
    micros = unix_micros(timestamp)
    return call_function("div", micros - pmod(micros, lit(length)), lit(length))


def period_start(timestamp: Column | str, length: int) -> Column:
    return timestamp_micros(period_index(timestamp, length) * length)


def add_micros(timestamp: Column | str, micros: Column | int) -> Column:
    return timestamp_micros(try_add(unix_micros(timestamp), lit(micros)))


def micros_between(start: Column | str, end: Column | str) -> Column:
    return unix_micros(end) - unix_micros(start)


def to_micros(seconds: Column) -> Column:
    """Convert seconds to the nearest microsecond; null if non-finite or out of range for a timestamp."""
    rounded_micros = (seconds * SECOND + signum(seconds) / 2).cast("long")
    return when(F.abs(seconds) < 2.0**62 / SECOND, rounded_micros)


def utc_date(timestamp: Column | str) -> Column:
    return date_from_unix_date(period_index(timestamp, DAY).cast("int"))


def parse_utc(text: Column) -> Column:
    """Parse a timezone-naive ISO timestamp (fractional seconds optional) as UTC; null for any other input."""
    return when(
        text.rlike(ISO_TIME_PATTERN), concat(text, lit("Z")).try_cast("timestamp")
    )


def format_utc(timestamp: Column | str) -> Column:
    """Format a timestamp as the ISO string that ``parse_utc`` accepts."""
    utc_ntz = timestamp_add(
        "MICROSECOND", unix_micros(timestamp), lit("1970-01-01").cast("timestamp_ntz")
    )
    return replace(utc_ntz.cast("string"), lit(" "), lit("T"))


def format_compact_time(text: Column) -> Column:
    """Reformat a timezone-naive ISO timestamp like ``20250131_080509``; null if it can't be parsed."""
    compact = translate(substring_index(text, ".", 1), "T -:", "__")
    return when(parse_utc(text).isNotNull(), compact)
