"""DataFrame helpers shared by several operators."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    asc_nulls_last,
    bitwise_not,
    broadcast,
    col,
    lit,
    monotonically_increasing_id,
    shiftright,
    struct,
    xxhash64,
)

from lintel.operators.ordering import with_running_aggregates
from lintel.session import ScratchDir, materialize


def wrap_rows(df: DataFrame, *columns: Column | str) -> DataFrame:
    """Select ``columns`` and nest each input row in a ``_row`` struct to avoid name collisions with internal columns."""
    return df.select(struct("*").alias("_row"), *columns)


def unwrap_rows(df: DataFrame, **columns: Column) -> DataFrame:
    """Restore the rows nested by ``wrap_rows``, adding or replacing ``columns``."""
    row = col("_row")
    for name, value in columns.items():
        row = row.withField(name, value)
    return df.select(row.alias("_row")).select("_row.*")


def skew_join(
    left: DataFrame, right: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join on an integer ``key`` that may be skewed in ``left``. Null keys never match.

    Adaptive query execution (AQE) only splits skewed partitions if the join has its own shuffles. Joining on the
    key's bitwise complement forces those shuffles and, unlike a struct key, keeps the fast integer sort.
    """
    left = left.withColumn("_complement", bitwise_not(key))
    right = right.withColumn("_complement", bitwise_not(key)).drop(key)
    return left.join(right, "_complement", how).drop("_complement")


def text_key() -> Column:
    return xxhash64("text").alias("text_key")


def distinct_texts(
    docs: DataFrame, scratch: ScratchDir, store_copies: bool = False
) -> DataFrame:
    """Return each distinct ``text`` with its ``text_key``. Duplicate keys are found first, without shuffling text.

    If ``store_copies`` is set, the duplicate texts are shuffled once and materialized, so later reads reuse the result.
    """
    texts = docs.select(text_key(), "text")
    duplicate_keys = scratch.store(
        texts.groupBy("text_key").count().filter("count > 1").select("text_key")
    )
    unique_texts, duplicate_texts = (
        skew_join(texts, duplicate_keys, "text_key", how)
        for how in ("left_anti", "left_semi")
    )
    return unique_texts.union(
        scratch.store(duplicate_texts.distinct())
        if store_copies
        else duplicate_texts.distinct()
    )


def with_unique_ids(docs: DataFrame) -> DataFrame:
    """Return the wrapped rows with their ``text`` and a unique ``id`` that increases with ``doc_id``.

    Uses ``doc_id`` directly if it has no nulls or duplicates. Otherwise, rows are sorted and assigned surrogate ids,
    with nulls last and ties broken by a hash of the text.
    """
    wrapped = wrap_rows(docs, col("doc_id").cast("long").alias("id"))
    if wrapped.groupBy("id").count().filter("count > 1 OR id IS NULL").count():
        ordered = wrapped.orderBy(
            asc_nulls_last("id"), xxhash64("_row.text"), monotonically_increasing_id()
        )
        wrapped = materialize(ordered.withColumn("id", monotonically_increasing_id()))
    return wrapped.withColumn("text", col("_row.text"))


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Sample up to ``max_rows`` rows of ``labels`` by a hash of ``doc_id`` and join each ``label`` to its ``text``."""
    sampled_labels = (
        labels.select("doc_id", "label")
        .dropna()
        .orderBy(xxhash64("doc_id"), "label")
        .limit(max_rows)
    )
    return docs.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")


def with_slot(
    df: DataFrame, group_col: str, id_cols: Sequence[str], n_rows: int
) -> DataFrame:
    """Add ``slot``, a zero-based row number per ``group_col``, ordered deterministically by a hash of ``id_cols``.

    Each group is split into about ``sqrt(n_rows)`` blocks, so a task handles at most about that many of its rows.
    """
    sort_hash = xxhash64(*id_cols)
    block = shiftright(sort_hash, 63 - n_rows.bit_length() // 2)
    return with_running_aggregates(
        df, [group_col], [sort_hash, *id_cols], {"slot": lit(1)}, block=block
    )
