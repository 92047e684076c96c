"""Store a corpus's deduplicated texts once as blocks of word IDs, which later stages process without a shuffle.

Words are hashed to 32 bits.
"""

import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import monotonically_increasing_id

from lintel.functions.arrays import (
    GOLDEN_GAMMA,
    sizes_to_offsets,
    encode,
    mix64,
    concat_ranges,
)
from lintel.llm.frames import distinct_texts
from lintel.llm.parcels import (
    COMPRESSED_COLUMNS_TYPE,
    Runs,
    compress_columns,
    decompress_columns,
)
from lintel.llm.texts import TextBatch, portions
from lintel.session import ScratchDir

# Sentinel hashes for the start and end of a text. 0 is unavailable: it is the hash of the word U+0000.
_BEGIN, _END = 1, 2
# Approximate amount of text per block.
_BLOCK_BYTES = 16 << 20


def _add_boundary_markers(texts: TextBatch) -> tuple[np.ndarray, np.ndarray]:
    offsets = sizes_to_offsets(texts.n_words + 2)
    tokens = np.full(offsets[-1], _END, np.uint32)
    tokens[offsets[:-1]], tokens[concat_ranges(offsets[:-1] + 1, texts.n_words)] = (
        _BEGIN,
        texts.hash_words() >> 32,
    )
    return texts.n_words + 2, tokens


def _encode_block(texts: pa.RecordBatch) -> pa.RecordBatch:
    """Encode texts as one row. Each word is stored as its frequency rank in the block, with ties broken by hash."""
    chunks = (
        _add_boundary_markers(TextBatch(texts["text"][chunk]))
        for chunk in portions(texts["text"])
    )
    lengths, tokens = map(np.concatenate, zip(*chunks))
    vocabulary, word_ids = encode(tokens)
    by_frequency = np.argsort(vocabulary - (np.bincount(word_ids) << 32))
    rank = np.empty(len(vocabulary), np.int32)
    rank[by_frequency] = np.arange(len(rank))
    # Hashes ascend within each frequency, so delta encoding saves space. Deltas wrap around between frequencies.
    deltas = np.diff(vocabulary.take(by_frequency), prepend=np.uint32(0))
    packed = compress_columns([lengths, deltas, rank.take(word_ids)])
    return pa.record_batch(
        {
            "keys": [texts["text_key"].to_numpy()],
            "size": [texts.nbytes],
            "packed": [packed],
        }
    )


class Block:
    """A block decoded within a task. Each text has start and end markers, and n-grams are indexed by end position."""

    def __init__(self, row: pa.Table | pa.RecordBatch):
        self.number = row["block"][0].as_py()
        self.text_keys = row["keys"][0].values
        lengths, deltas, self._ranks = decompress_columns(row["packed"][0].as_py())
        self.bounds = sizes_to_offsets(lengths)
        self._vocabulary = mix64(np.cumsum(deltas, dtype=np.uint32))

    def hashes(self, size: int) -> np.ndarray:
        """Return the hash of the n-gram ending at each position. Texts are left-padded with their start marker."""
        hashes = word_hashes = self._vocabulary.take(self._ranks)
        for _ in range(size - 1):
            prefix_hashes = hashes
            hashes = np.empty_like(word_hashes)
            np.multiply(prefix_hashes[:-1], GOLDEN_GAMMA, out=hashes[1:])
            hashes[self.bounds[:-1]] = prefix_hashes[:1] * GOLDEN_GAMMA
            hashes += word_hashes
        return hashes

    def entries(self, size: int) -> np.ndarray:
        """Return the hashes to sort when deduplicating n-grams: one per position, or the vocabulary for unigrams."""
        return self._vocabulary if size == 1 else self.hashes(size)

    def by_place(self, size: int, entry_values: np.ndarray) -> np.ndarray:
        return entry_values.take(self._ranks) if size == 1 else entry_values

    def sum_by_word(self, values: np.ndarray) -> np.ndarray:
        positions = np.flatnonzero(values)
        return np.bincount(
            self._ranks.take(positions), values.take(positions), len(self._vocabulary)
        ).astype(np.int64)

    def is_new_in_text(self, ngrams: Runs) -> np.ndarray:
        """Flag each n-gram's first occurrence per text, in the sort order of ``ngrams``. Start markers are excluded."""
        n_texts = len(self.text_keys)
        text_ids = np.arange(1, n_texts + 1, dtype=np.min_scalar_type(n_texts)).repeat(
            np.diff(self.bounds)
        )
        text_ids[self.bounds[:-1]] = 0
        text_ids = text_ids.take(ngrams.order)
        is_first = text_ids != np.roll(text_ids, 1)
        is_first[ngrams.bounds[:-1]] = True
        return is_first & (text_ids > 0)


def _write_bucketed_blocks(
    blocks: DataFrame, n_buckets: int, scratch: ScratchDir
) -> DataFrame:
    """Write blocks as a bucketed table. Bucketing requires a catalog entry, which can be dropped once resolved."""
    spark = scratch.spark
    table_name = f"lintel_{uuid.uuid4().hex}"
    blocks.write.bucketBy(n_buckets, "block").saveAsTable(
        table_name, format="parquet", path=scratch.new_path()
    )
    try:
        return spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE {table_name}")


@dataclass(frozen=True)
class WordBlocks:
    """Encoded text blocks. ``rows`` is bucketed in ``scratch``, so a join on block shuffles only the other side."""

    rows: DataFrame
    n_bytes: int
    n_buckets: int
    scratch: ScratchDir

    @classmethod
    def of(
        cls, docs: DataFrame, scratch: ScratchDir, distinct: DataFrame | None = None
    ) -> "WordBlocks":
        def encode_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from (
                    _encode_block(batch[chunk])
                    for chunk in portions(batch["text"], size=_BLOCK_BYTES)
                )

        texts = distinct or distinct_texts(docs, scratch)
        blocks = texts.mapInArrow(
            encode_partition,
            f"keys array<long>, size long, packed {COMPRESSED_COLUMNS_TYPE}",
        )
        max_buckets = int(
            scratch.spark.conf.get("spark.sql.sources.bucketing.maxBuckets")
        )
        n_buckets = min(max(docs.rdd.getNumPartitions(), 1), max_buckets)
        blocks = _write_bucketed_blocks(
            blocks.withColumn("block", monotonically_increasing_id()),
            n_buckets,
            scratch,
        )
        return cls(
            blocks, blocks.agg(F.sum("size")).first()[0] or 0, n_buckets, scratch
        )

    def route(self, messages: DataFrame) -> DataFrame:
        """Repartition ``messages`` by ``block`` to match the bucketing of ``rows``."""
        return messages.repartition(self.n_buckets, "block")

    def deliver(self, messages: DataFrame) -> DataFrame:
        """Write ``messages`` bucketed by ``block``, so that later cogroups don't shuffle them again."""
        return _write_bucketed_blocks(
            self.route(messages), self.n_buckets, self.scratch
        )

    def visit(self, func: Callable[[Block], pa.Table], schema: str) -> DataFrame:
        """Apply ``func`` to each block and return the resulting rows."""

        def process_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for row in (
                batch.slice(i, 1) for batch in batches for i in range(len(batch))
            ):
                yield from func(Block(row)).to_batches()

        return self.rows.mapInArrow(process_partition, schema)

    def visit_with(
        self,
        messages: DataFrame,
        func: Callable[[Block, list[dict]], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Cogroup the blocks with ``messages`` on ``block`` and apply ``func`` to each block and its messages."""

        def process_block(row: pa.Table, block_messages: pa.Table) -> pa.Table:
            return func(Block(row), block_messages.to_pylist())

        return (
            self.rows.groupBy("block")
            .cogroup(messages.groupBy("block"))
            .applyInArrow(process_block, schema)
        )
