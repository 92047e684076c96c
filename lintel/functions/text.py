"""String column expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    concat,
    lit,
    nullif,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    when,
)

_CSV_FIELD = r',((?:[^,"]++|"[^"]*+"?)*+)'


def empty_to_null(text: Column | str) -> Column:
    """Replace empty strings with null."""
    return nullif(text, lit(""))


def or_default(value: Column | str, default: object) -> Column:
    return coalesce(value, lit(default))


def strip_line(line: Column) -> Column:
    """Strip a leading byte-order mark and a trailing carriage return from a line."""
    needs_stripping = line.startswith("\ufeff") | line.endswith("\r")
    return when(needs_stripping, regexp_replace(line, r"\A\uFEFF|\r\z", "")).otherwise(
        line
    )


def split_csv_fields(line: Column) -> Column:
    """Split on commas outside double quotes. Quotes are preserved; call ``unquote`` on the fields you need."""
    quote_aware_fields = regexp_extract_all(concat(lit(","), line), lit(_CSV_FIELD), 1)
    return when(line.contains('"'), quote_aware_fields).otherwise(split(line, ","))


def unquote(field: Column) -> Column:
    return replace(field, lit('"'))


def sanitize_model_name(name: Column | str) -> Column:
    """Make a name valid for the registry: collapse separators into single underscores and trim them from both ends."""
    cleaned = btrim(regexp_replace(name, "[/.:_]+", "_"), lit("_"))
    return or_default(empty_to_null(cleaned), "model")
