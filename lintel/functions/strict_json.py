"""Strict parsing of schemaless JSON into variants, with typed accessors.

Spark's JSON parsers stop after the first value and ignore trailing content. To detect this, the text is wrapped in
an array with its own hash appended as a sentinel. The sentinel is the second and last element only if the text is
exactly one well-formed value.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    concat,
    get,
    is_valid_utf8,
    lit,
    schema_of_variant,
    size,
    try_parse_json,
    when,
    xxhash64,
)

from lintel.functions.columns import compute_once


def allow_duplicate_keys(spark: SparkSession) -> None:
    """Keep the last value of a duplicate key. Without this session option, such documents fail to parse."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def _parse_variant(
    df: DataFrame, output_col: str, text: Column
) -> tuple[DataFrame, Column]:
    sentinel = xxhash64(text).cast("string")
    wrapped_json = concat(
        lit("["), when(is_valid_utf8(text), text), lit(',"'), sentinel, lit('"]')
    )
    parsed_df = compute_once(
        df, {output_col: try_parse_json(wrapped_json).try_cast("array<variant>")}
    )
    is_valid = (size(output_col) == 2) & (
        get(output_col, 1).try_cast("string") == sentinel
    )
    return parsed_df, when(is_valid, get(output_col, 0))


def with_json_value(df: DataFrame, output_col: str, text: Column) -> DataFrame:
    """Parse ``text`` into a variant column; null unless it is valid UTF-8 and exactly one JSON value of any type."""
    parsed_df, value = _parse_variant(df, output_col, text)
    return compute_once(parsed_df, {output_col: value})


def with_json_validity(df: DataFrame, output_col: str, text: Column) -> DataFrame:
    """Add a boolean column indicating whether ``text`` is valid UTF-8 and exactly one JSON value of any type."""
    parsed_df, value = _parse_variant(df, output_col, text)
    return parsed_df.withColumn(output_col, value.isNotNull())


def with_json_object(df: DataFrame, output_col: str, text: Column) -> DataFrame:
    """Parse ``text`` into a map column of variants; null unless it is valid UTF-8 and exactly one JSON object."""
    parsed_df, value = _parse_variant(df, output_col, text)
    return compute_once(parsed_df, {output_col: as_object(value)})


def as_object(value: Column) -> Column:
    return value.try_cast("map<string,variant>")


def as_string(value: Column) -> Column:
    return when(schema_of_variant(value) == "STRING", value.try_cast("string"))


def as_number(value: Column) -> Column:
    return when(
        ~schema_of_variant(value).isin("STRING", "BOOLEAN"), value.try_cast("double")
    )
