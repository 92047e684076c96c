"""A byte-level language model with interpolated, modified Kneser-Ney smoothing (Chen and Goodman, 1998).

Byte n-grams need no vocabulary and work for any script. They capture spelling but little word order, which
``word_model`` covers instead. N-grams are not pruned.

Each n-gram is packed into an integer, with its earliest byte least significant and a leading 1 as a length marker.
Dropping the earliest byte is then a right shift. The model maps each n-gram to its log probability, and each negated
context key to its log backoff weight.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    least,
    lit,
    log,
    monotonically_increasing_id,
    octet_length,
    pmod,
    shiftright,
    xxhash64,
    zeroifnull,
)

from lintel.functions.arrays import (
    GOLDEN_GAMMA,
    sizes_to_offsets,
    encode,
    find_run_offsets,
    sum_segments,
)
from lintel.llm.frames import distinct_texts, skew_join
from lintel.llm.texts import uint64_windows, flatten, map_texts, portions
from lintel.operators.joins import union_all
from lintel.session import ScratchDir, materialize

# Mark the start and end of a text with bytes that never occur in UTF-8.
BEGIN, END = b"\xff", b"\xfe"
# Fallback discounts for counts of 1, 2 and 3+, used when the corpus is too small to estimate them.
_DEFAULT_DISCOUNTS = (0.5, 1.0, 1.5)
_BLOCK_BYTES, _SORTED_BYTES = 32 << 20, 4 << 20
# N-grams per chunk, chosen so that the arrays fit in the CPU cache.
_GRAMS_AT_ONCE = 32_768
_MAX_DIRECTORY_BITS = 22


def _extract_ngrams(column: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram ending at each byte and end marker, without its leading 1, and the per-text offsets."""
    data, offsets = flatten(column, BEGIN * (order - 1), END)
    is_valid_start = np.ones(len(data), bool)
    is_valid_start[offsets[1:, None] - np.arange(1, order)] = False
    ngrams = uint64_windows(data)[:-1].astype(np.uint32 if order <= 4 else np.uint64)[
        is_valid_start
    ]
    ngrams &= 256**order - 1
    return ngrams, sizes_to_offsets(np.diff(offsets) - (order - 1))


def _get_context_key(ngrams: np.ndarray | Column, order: int) -> np.ndarray | Column:
    return ngrams % 256 ** (order - 1) + 256 ** (order - 1)


def _count_ngrams(column: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    ngrams, counts = [], []
    for chunk in portions(column, size=_SORTED_BYTES):
        (sorted_ngrams := _extract_ngrams(column[chunk], order)[0]).sort()
        run_offsets = find_run_offsets(sorted_ngrams)
        ngrams.append(sorted_ngrams.take(run_offsets[:-1]))
        counts.append(np.diff(run_offsets))
    distinct, codes = encode(np.concatenate(ngrams))
    return distinct.astype(np.int64) + 256**order, np.bincount(
        codes, np.concatenate(counts)
    ).astype(np.int64)


def _hashes(keys: np.ndarray) -> np.ndarray:
    """Apply Fibonacci hashing, which is collision-free and distributes keys evenly over the high bits."""
    return keys.view(np.uint64) * GOLDEN_GAMMA


@dataclass(frozen=True)
class HashArrays:
    """A lookup table of sorted key hashes and their values, for a full model or the subset that some texts need.

    ``directory`` maps each hash prefix to the index where linear probing starts. A final sentinel entry, with the
    maximum hash and the value 0, guarantees that probing terminates.
    """

    order: int
    hashes: np.ndarray
    values: np.ndarray
    directory: np.ndarray

    @classmethod
    def of(cls, order: int, entries: pa.Table) -> "HashArrays":
        hashes = np.append(_hashes(entries["key"].to_numpy()), np.uint64(2**64 - 1))
        values = np.append(entries["value"].to_numpy(), np.float32(0))
        sort_indices = np.argsort(hashes)
        prefix_bits = min(len(hashes).bit_length() + 2, _MAX_DIRECTORY_BITS)
        bucket_sizes = np.bincount(
            (hashes >> 64 - prefix_bits).view(np.int64), minlength=1 << prefix_bits
        )
        return cls(
            order,
            hashes[sort_indices],
            values[sort_indices],
            sizes_to_offsets(bucket_sizes)[:-1].astype(np.int32),
        )

    def _find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the value for each key (0 if missing) and the indices of the missing keys."""
        key_hashes = _hashes(keys)
        shift = 65 - len(self.directory).bit_length()
        slots = self.directory.take((key_hashes >> shift).view(np.int64)).astype(
            np.intp
        )
        probing = initial_misses = np.flatnonzero(self.hashes.take(slots) != key_hashes)
        while len(
            probing := probing[self.hashes[slots[probing]] < key_hashes[probing]]
        ):
            slots[probing] += 1
        missing = initial_misses[
            self.hashes[slots[initial_misses]] != key_hashes[initial_misses]
        ]
        slots[missing] = -1
        return self.values.take(slots).astype(float), missing

    def _backed_off(self, ngrams: np.ndarray, order: int) -> np.ndarray:
        log_probs, unseen = self._find(ngrams)
        if len(ngrams := ngrams[unseen]):
            lower_order_log_probs = (
                self._backed_off(ngrams >> 8, order - 1)
                if order > 1
                else -math.log(256)
            )
            log_probs[unseen] = (
                self._find(-_get_context_key(ngrams, order))[0] + lower_order_log_probs
            )
        return log_probs

    def log_probability(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the log probability of each n-gram's last byte given its context.

        Unseen n-grams back off to lower orders, and finally to a uniform distribution.
        """
        return self._backed_off(ngrams, self.order)

    def surprisal(self, column: pa.Array) -> np.ndarray:
        """Return the total negative log-likelihood of each text, in nats."""
        ngrams, offsets = _extract_ngrams(column, self.order)
        log_probs = np.empty(len(ngrams))
        for chunk in (
            slice(start, start + _GRAMS_AT_ONCE)
            for start in range(0, len(ngrams), _GRAMS_AT_ONCE)
        ):
            log_probs[chunk] = self.log_probability(
                ngrams[chunk].astype(np.int64) + 256**self.order
            )
        return -sum_segments(log_probs, offsets)


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model. ``entries`` is a DataFrame of ``key`` and ``value`` that can be saved and loaded as usual."""

    order: int
    entries: DataFrame

    def map_texts(
        self,
        docs: DataFrame,
        batch_fn: Callable[[pa.RecordBatch, HashArrays], dict],
        schema: str,
        max_broadcast: int = 8_000_000,
    ) -> DataFrame:
        """Apply ``batch_fn`` to each batch of ``docs`` and its lookup table, and materialize the resulting columns.

        A model with at most ``max_broadcast`` entries (12 bytes each) is broadcast along with its directory (at most
        16 MB). For a larger model, each block of documents fetches the entries it needs with a join. Both strategies
        give the same results.
        """
        if self.entries.count() > max_broadcast:
            return _map_blocks(self.order, self.entries, docs, batch_fn, schema)
        broadcast_model = docs.sparkSession.sparkContext.broadcast(
            vars(HashArrays.of(self.order, self.entries.toArrow()))
        )
        return materialize(
            map_texts(
                docs,
                lambda batch: batch_fn(batch, HashArrays(**broadcast_model.value)),
                schema,
            )
        )


def _map_blocks(
    order: int, entries: DataFrame, docs: DataFrame, batch_fn: Callable, schema: str
) -> DataFrame:
    def get_lookup_keys(block: pa.Table) -> pa.Table:
        ngrams = _count_ngrams(block["text"].combine_chunks(), order)[0]
        keys = []
        for n in range(order, 0, -1):
            keys += [ngrams, encode(-_get_context_key(ngrams, n))[0]]
            ngrams = encode(ngrams >> 8)[0]
        keys = np.concatenate(keys)
        return pa.table(
            {"_block": pa.repeat(block["_block"][0], len(keys)), "key": keys}
        )

    def process_block(block: pa.Table, block_entries: pa.Table) -> pa.Table:
        lookup_table = HashArrays.of(order, block_entries)
        batches = (
            batch[chunk]
            for batch in block.to_batches()
            for chunk in portions(batch["text"])
        )
        return pa.concat_tables(
            pa.table(batch_fn(batch, lookup_table)) for batch in batches
        )

    # Assign rows to blocks by position rather than content, so that duplicates don't cause skew.
    # The assignment is nondeterministic, so materialize it to keep it stable.
    total_bytes = (
        docs.agg(F.sum(zeroifnull(octet_length("text")) + 100)).first()[0] or 0
    )
    block_id = pmod(
        xxhash64(monotonically_increasing_id()), lit(total_bytes // _BLOCK_BYTES + 1)
    )
    with ScratchDir(docs.sparkSession) as scratch:
        blocks = scratch.store(docs.withColumn("_block", block_id)).groupBy("_block")
        matched_entries = skew_join(
            blocks.applyInArrow(get_lookup_keys, "_block long, key long"),
            entries,
            "key",
        )
        return materialize(
            blocks.cogroup(matched_entries.groupBy("_block")).applyInArrow(
                process_block, schema
            )
        )


def estimate_discounts(n1: int, n2: int, n3: int, n4: int) -> tuple[float, ...]:
    """Estimate the discounts for counts of 1, 2 and 3+ from the number of n-grams with each count from 1 to 4."""
    if not (n1 and n2 and n3 and n4):
        return _DEFAULT_DISCOUNTS
    scale = n1 / (n1 + 2 * n2)
    discounts = (
        1 - 2 * scale * n2 / n1,
        2 - 3 * scale * n3 / n2,
        3 - 4 * scale * n4 / n3,
    )
    return discounts if min(discounts) > 0 else _DEFAULT_DISCOUNTS


def _compute_adjusted_counts(
    texts: DataFrame, order: int, scratch: ScratchDir
) -> DataFrame:
    """Return raw counts for the highest order and continuation counts (distinct preceding bytes) for lower orders."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            pa.record_batch(list(_count_ngrams(batch["text"], order)), ["gram", "n"])
            for batch in batches
        )

    partial_counts = texts.select("text").mapInArrow(
        count_partition, "gram long, n long"
    )
    levels = [scratch.store(partial_counts.groupBy("gram").agg(F.sum("n").alias("n")))]
    for _ in range(order - 1):
        levels.append(
            levels[-1]
            .groupBy(shiftright("gram", 8).alias("gram"))
            .agg(count("n").alias("n"))
        )
    return union_all(
        level.withColumn("order", lit(order - i)) for i, level in enumerate(levels)
    )


def _compute_backoff_weights(counts: DataFrame, order: int) -> DataFrame:
    """Compute each n-gram's discounted probability (``own``) and its context's backoff weight (``back_off``)."""
    counts_of_counts = (
        counts.groupBy("order")
        .agg(*(count_if(col("n") == n) for n in (1, 2, 3, 4)))
        .collect()
    )
    discounts = {row.order: estimate_discounts(*row[1:]) for row in counts_of_counts}

    # A context has at most 256 continuations, and an n-gram at most 256 extensions, so there are no hot keys.
    orders = range(1, order + 1)
    context_window = Window.partitionBy("context")
    discount_table = array(
        *(lit(list(discounts.get(n, _DEFAULT_DISCOUNTS))) for n in orders)
    )
    discount = discount_table[col("order") - 1][least("n", lit(3)) - 1]
    context_key = array(*(_get_context_key(col("gram"), n) for n in orders))[
        col("order") - 1
    ]
    return counts.withColumn("context", context_key).select(
        "order",
        "gram",
        "context",
        ((col("n") - discount) / F.sum("n").over(context_window)).alias("own"),
        (F.sum(discount).over(context_window) / F.sum("n").over(context_window)).alias(
            "back_off"
        ),
        (col("gram") == F.min("gram").over(context_window)).alias("is_first"),
    )


def _interpolate_orders(weights: DataFrame, order: int) -> DataFrame:
    """Interpolate each order's probabilities with those of the next lower order."""
    levels = []
    for n in range(1, order + 1):
        level = weights.filter(col("order") == n).withColumn(
            "suffix", shiftright("gram", 8)
        )
        if levels:
            level = level.join(levels[-1].toDF("suffix", "shorter"), "suffix")
        lower_order_prob = col("shorter") if levels else 1 / 256
        levels.append(
            level.select("gram", col("own") + col("back_off") * lower_order_prob).toDF(
                "key", "value"
            )
        )
    backoff_weights = (
        weights.filter("is_first")
        .select(-col("context"), "back_off")
        .toDF("key", "value")
    )
    return union_all([*levels, backoff_weights]).withColumn(
        "value", log("value").cast("float")
    )


def fit_language_model(
    docs: DataFrame, order: int = 4, distinct: DataFrame | None = None
) -> LanguageModel:
    """Fit a model by counting all n-grams in the ``text`` column and smoothing the counts, entirely in Spark.

    Null texts are treated as empty. Texts are deduplicated so that repetition doesn't inflate their probability.
    Empty input gives a uniform distribution over bytes. If ``distinct_texts`` has already been run on ``docs``,
    pass its result as ``distinct`` to reuse it.
    """
    if not 1 <= order <= 7:
        raise ValueError("The order must be between 1 and 7.")
    with ScratchDir(docs.sparkSession) as scratch:
        counts = scratch.store(
            _compute_adjusted_counts(
                distinct or distinct_texts(docs, scratch), order, scratch
            )
        )
        return LanguageModel(
            order,
            materialize(
                _interpolate_orders(
                    scratch.store(_compute_backoff_weights(counts, order)), order
                )
            ),
        )
