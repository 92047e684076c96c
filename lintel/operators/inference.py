"""Schema inference for CSV files, based on a full scan of their values.

Each value yields a bitmask of excluded types. The masks combine in any order, so a single aggregation infers a
column's type however its file is partitioned. The same applies when merging types by column name across files.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    bit_or,
    coalesce,
    col,
    collect_list,
    count,
    get,
    isnull,
    lit,
    posexplode,
    sort_array,
    struct,
    transform,
    trim,
    when,
    zip_with,
)

from lintel.functions.columns import compute_once, named_struct
from lintel.functions.numbers import DECIMAL_PATTERN, finite_or_null, case_when
from lintel.functions.text import split_csv_fields, unquote
from lintel.operators.datasets import build_inventory
from lintel.operators.joins import left_join_lookup
from lintel.operators.records import line_content

# Strings that are treated as null.
NULL_MARKERS = ("", "NA", "N/A", "n/a", "NaN", "nan", "NULL", "null", "None")
# In order of precedence: a column gets the first type that fits all its values.
TYPES = ("boolean", "bigint", "double", "string")


def _trim_to_null(field: Column) -> Column:
    """Trim surrounding spaces, returning null if the result is one of the ``NULL_MARKERS``."""
    return when(~trim(field).isin(*NULL_MARKERS), trim(field))


def _type_bitmask(*types: str) -> int:
    return sum(1 << TYPES.index(name) for name in types)


def _excluded_types_mask(value: Column) -> Column:
    is_integer = value.rlike(r"\A[+-]?[0-9]++\z") & value.try_cast("bigint").isNotNull()
    is_number = value.rlike(DECIMAL_PATTERN) | value.rlike(
        r"(?i)\A[+-]?inf(?:inity)?\z"
    )
    cases = [
        (value.isNull(), None),
        (is_integer, _type_bitmask("boolean")),
        (is_number, _type_bitmask("boolean", "bigint")),
        (value.rlike(r"(?i)\A(?:true|false)\z"), _type_bitmask("bigint", "double")),
    ]
    return case_when(cases, _type_bitmask("boolean", "bigint", "double"))


def _narrowest_type(mask_col: str) -> Column:
    return case_when(
        (col(mask_col).bitwiseAND(_type_bitmask(name)) == 0, name) for name in TYPES
    )


def _fields(line: Column) -> Column:
    return transform(split_csv_fields(line), unquote)


def list_csv_files(lines: DataFrame) -> DataFrame:
    """Return the ``build_inventory`` output with each file's column ``names`` and header line number, ``header_no``."""
    non_blank_lines = (
        lines.filter(col("file_path").endswith(".csv"))
        .withColumn("line", line_content())
        .dropna(subset="line")
    )
    headers = (
        non_blank_lines.groupBy("file_path")
        .agg(F.min("line_no").alias("line_no"))
        .join(non_blank_lines, ["file_path", "line_no"])
    )
    parsed_headers = headers.select(
        "file_path",
        col("line_no").alias("header_no"),
        _fields(col("line")).alias("names"),
    )
    return build_inventory(lines).join(parsed_headers, "file_path", "left")


def _parse_records(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Join lines with ``files`` and parse each line after the header into ``fields``."""
    non_blank_lines = left_join_lookup(
        lines.withColumn("line", line_content()).dropna(subset="line"),
        files,
        ["file_path"],
    )
    records = non_blank_lines.filter(col("line_no") > col("header_no"))
    return compute_once(records, {"fields": _fields(col("line"))}).drop(
        "line", "line_text", "header_no"
    )


def profile_columns(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Return each column's name, counts, range and ``ruled_out`` mask for the readable files in ``list_csv_files``."""
    readable_files = files.filter(isnull("error"))
    fields = _parse_records(
        lines, readable_files.select("file_path", "header_no")
    ).select("file_path", posexplode("fields"))
    values = fields.withColumn("value", _trim_to_null(col("col"))).withColumn(
        "ruled_out", _excluded_types_mask(col("value"))
    )
    numeric_value = finite_or_null(
        when(
            _narrowest_type("ruled_out").isin("bigint", "double"),
            col("value").try_cast("double"),
        )
    )
    column_stats = (
        values.withColumn("number", numeric_value)
        .groupBy("file_path", "pos")
        .agg(
            count("value").alias("n_values"),
            bit_or("ruled_out").alias("ruled_out"),
            F.min("number").alias("min_value"),
            F.max("number").alias("max_value"),
        )
    )
    columns = readable_files.select(
        "file_path",
        "n_rows",
        "n_columns",
        posexplode("names").alias("pos", "column_name"),
    )
    return columns.join(column_stats, ["file_path", "pos"], "left").fillna(
        0, "n_values"
    )


def infer_column_types(profiles: DataFrame) -> DataFrame:
    """Infer each column's ``file_type`` and its ``merged_type`` by name across files. Types are null without values."""
    merged_masks = profiles.groupBy("column_name").agg(
        bit_or("ruled_out").alias("ruled_out_anywhere")
    )
    is_numeric = _narrowest_type("ruled_out").isin("bigint", "double")
    return left_join_lookup(profiles, merged_masks, ["column_name"]).select(
        "file_path",
        (col("pos") + 1).alias("column_no"),
        "column_name",
        (col("pos") + 1 == col("n_columns")).alias("is_target"),
        "n_values",
        (col("n_rows") - col("n_values")).alias("n_missing"),
        _narrowest_type("ruled_out").alias("file_type"),
        _narrowest_type("ruled_out_anywhere").alias("merged_type"),
        *(
            when(is_numeric, col(name)).alias(name)
            for name in ("min_value", "max_value")
        ),
    )


def build_file_schemas(columns: DataFrame) -> DataFrame:
    """Group the ``infer_column_types`` output into one row per file, with an ordered ``columns`` array."""
    column_struct = struct("column_no", "column_name", "file_type", "merged_type")
    return columns.groupBy("file_path").agg(
        sort_array(collect_list(column_struct)).alias("columns")
    )


def parse_typed_records(
    lines: DataFrame, files: DataFrame, schemas: DataFrame
) -> DataFrame:
    """Parse records into ``values``: a struct per column with a field per type, of which only ``file_type``'s is set.

    This lets files with different schemas share one table, written in one pass, with numbers stored as numeric types.
    """

    def to_typed_struct(data_type: Column, field: Column) -> Column:
        value = _trim_to_null(field)
        casts = {name: value.try_cast(name) for name in TYPES} | {
            "string": when(value.isNotNull(), field)
        }
        return named_struct(
            **{name: when(data_type == name, cast) for name, cast in casts.items()}
        )

    file_schemas = schemas.join(files, "file_path").select(
        "file_path", "header_no", "columns.file_type"
    )
    values = zip_with("file_type", "fields", to_typed_struct).alias("values")
    return _parse_records(lines, file_schemas).select("file_path", "line_no", values)


def flatten_records(
    records: DataFrame,
    schemas: DataFrame,
    target_schema: Sequence[tuple[str, str | None]],
) -> DataFrame:
    """Flatten the ``parse_typed_records`` output for the files in ``schemas`` into one column per (name, type) pair.

    Columns missing from a file are null. If a file has duplicate column names, the first occurrence is used.
    """
    names = col("columns.column_name")
    positions = transform(
        lit([name for name, _ in target_schema]),
        lambda name: array_position(names, name).cast("int") - 1,
    )
    joined_df = left_join_lookup(
        records, schemas.select("file_path", positions.alias("places")), ["file_path"]
    ).dropna(subset="places")

    def extract_column(index: int, name: str, data_type: str | None) -> Column:
        value = get("values", get("places", index))
        return coalesce(
            *(value[field].try_cast(data_type or "string") for field in TYPES)
        ).alias(name)

    return joined_df.select(
        "file_path",
        "line_no",
        *(extract_column(index, *spec) for index, spec in enumerate(target_schema)),
    )
