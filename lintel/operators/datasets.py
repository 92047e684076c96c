"""File-level summaries, fingerprints and change detection for datasets."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    bround,
    col,
    concat_ws,
    count,
    instr,
    isnotnull,
    isnull,
    lit,
    md5,
    min_by,
    octet_length,
    substr,
    when,
    xxhash64,
    zeroifnull,
)

from lintel.functions.numbers import case_when
from lintel.functions.text import split_csv_fields
from lintel.operators.ordering import counter_block, with_row_number
from lintel.operators.records import line_content


def _size_bytes() -> Column:
    return zeroifnull(F.sum(octet_length("line_text") + 1)).alias("size_bytes")


def build_inventory(lines: DataFrame) -> DataFrame:
    """Return each CSV file's row count, column count and size, or the reason it is unreadable."""
    file_stats = (
        lines.filter(col("file_path").endswith(".csv"))
        .withColumn("line", line_content())
        .withColumn("width", array_size(split_csv_fields(col("line"))))
        .groupBy("file_path")
        .agg(
            min_by("width", when(isnotnull("width"), col("line_no"))).alias(
                "n_columns"
            ),
            F.max("width").alias("widest"),
            (count("width") - 1).alias("n_rows"),
            _size_bytes(),
        )
    )
    error = case_when(
        [
            (isnull("n_columns"), "empty"),
            (col("widest") > col("n_columns"), "too_many_fields"),
        ]
    )
    return file_stats.select(
        "file_path",
        *(
            when(error.isNull(), col(name)).alias(name)
            for name in ("n_rows", "n_columns")
        ),
        "size_bytes",
        bround(col("size_bytes") / 2**20, 2).alias("size_mb"),
        error.alias("error"),
    )


def number_dataset_lines(lines: DataFrame) -> DataFrame:
    """Number each CSV file's lines consecutively. ``dataset`` is the file path without its top-level directory."""
    path = col("file_path")
    csv_lines = lines.filter(path.endswith(".csv")).select(
        substr(path, instr(path, "/") + 1).alias("dataset"), "line_no", "line_text"
    )
    numbered_lines = with_row_number(
        csv_lines, "position", ["dataset"], ["line_no"], block=counter_block("line_no")
    )
    return numbered_lines.select(
        "dataset", col("position").alias("line_no"), "line_text"
    )


def _multiset_hash(*columns: str) -> Column:
    """Aggregate rows into an order-independent 128-bit hash. Sums, unlike a running digest, combine map-side."""
    hash_sums = (
        F.sum(xxhash64(lit(salt), *columns).cast("decimal(28,0)")) for salt in (1, 2)
    )
    return md5(concat_ws(":", *hash_sums))


def build_manifest(dataset_lines: DataFrame) -> DataFrame:
    """Compute dataset sizes and hashes from ``number_dataset_lines``. Only ``fingerprint`` depends on line order."""
    return dataset_lines.groupBy("dataset").agg(
        count("line_text").alias("n_lines"),
        _size_bytes(),
        _multiset_hash("line_no", "line_text").alias("fingerprint"),
        _multiset_hash("line_text").alias("rows_hash"),
    )


def diff_manifests(current: DataFrame, previous: DataFrame) -> DataFrame:
    """Compare two manifests and classify each dataset as new, deleted, unchanged or modified."""
    previous = previous.select(
        "dataset",
        col("n_lines").alias("old_lines"),
        col("fingerprint").alias("old_fingerprint"),
        col("rows_hash").alias("old_rows_hash"),
    )
    state = case_when(
        [
            (isnull("old_fingerprint"), "new"),
            (isnull("fingerprint"), "deleted"),
            (col("fingerprint") == col("old_fingerprint"), "unchanged"),
        ],
        "modified",
    )
    return current.join(previous, "dataset", "full").select(
        "dataset",
        state.alias("state"),
        (col("rows_hash") == col("old_rows_hash")).alias("same_rows"),
        "n_lines",
        "old_lines",
        "fingerprint",
        "old_fingerprint",
    )
