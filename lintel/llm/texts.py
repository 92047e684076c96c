"""Vectorized text processing on flat NumPy arrays, avoiding per-word Python overhead.

A word is a run of characters other than ASCII whitespace (space and U+0009 to U+000D). Null text is treated as empty.
Words and word sequences are compared by 64-bit hashes.
"""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from lintel.functions.arrays import (
    GOLDEN_GAMMA,
    sizes_to_offsets,
    mix64,
    concat_ranges,
    find_run_offsets,
    sum_segments,
)

# Process texts in chunks of about this size to limit memory per task. A text is never split across chunks.
_CHUNK_BYTES = 1 << 20
LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def portions(*columns: pa.Array, size: int = _CHUNK_BYTES) -> Iterator[slice]:
    """Yield consecutive row slices that each cover about ``size`` bytes of the text ``columns``."""
    row_sizes = sum(
        pc.binary_length(column).fill_null(0).to_numpy() for column in columns
    )
    return (
        slice(start, end)
        for start, end in pairwise(
            find_run_offsets(sizes_to_offsets(row_sizes)[:-1] // size)
        )
    )


def make_text_udf(
    func: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``func`` to text columns in chunks."""

    def process_batch(*columns: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                func(*(column[chunk] for column in columns))
                for chunk in portions(*columns)
            ]
        )

    return arrow_udf(process_batch, return_type)


def map_texts(
    df: DataFrame, func: Callable[[pa.RecordBatch], dict], schema: str
) -> DataFrame:
    """Apply ``func`` to ``df`` in chunks and return the columns it produces. Requires a ``text`` column."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in portions(batch["text"]):
                yield pa.record_batch(func(batch[chunk]))

    return df.mapInArrow(process_partition, schema)


def struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def flatten(
    column: pa.Array, prefix: bytes = b"", suffix: bytes = b""
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes and offsets of all texts, each wrapped in ``prefix`` and ``suffix``."""
    wrapped = pc.binary_join_element_wise(
        prefix, column.cast(pa.binary()).fill_null(b""), suffix, b""
    )
    offsets = np.frombuffer(wrapped.buffers()[1], np.int32, len(wrapped) + 1).astype(
        np.int64
    )
    return np.frombuffer(wrapped.buffers()[2], np.uint8, offsets[-1]), offsets


def uint64_windows(data: np.ndarray) -> np.ndarray:
    """Return the eight bytes starting at each offset as a little-endian uint64, zero-padded past the end."""
    return np.ndarray(
        len(data) + 1, "<u8", np.concatenate([data, np.zeros(8, np.uint8)]), strides=1
    )


class TextBatch:
    """A flat byte buffer of newline-terminated texts, with their word offsets."""

    def __init__(self, column: pa.Array, fold_case: bool = False):
        """Index the words in ``column``, lowercasing ASCII letters if ``fold_case`` is set."""
        self.data, self.byte_bounds = flatten(column, suffix=b"\n")
        if fold_case:
            self.data = self.data + (self.data - ord("A") < 26) * np.uint8(32)
        is_whitespace = (self.data == ord(" ")) | (self.data - ord("\t") < 5)
        boundaries = np.flatnonzero(np.diff(is_whitespace, prepend=True))
        self.starts = boundaries[::2]
        self.ends = boundaries[1::2]
        self.word_bounds = np.searchsorted(self.starts, self.byte_bounds)
        self.n_words = np.diff(self.word_bounds)

    def line_bounds(self) -> np.ndarray:
        """Return the byte offsets of all lines. Each line includes its trailing newline."""
        return np.concatenate([[0], np.flatnonzero(self.data == ord("\n")) + 1])

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index of every ``size``-word sliding window within a text, and per-text offsets into them."""
        counts = np.maximum(self.n_words - size + 1, 0)
        return concat_ranges(self.word_bounds[:-1], counts), sizes_to_offsets(counts)

    def hash_bytes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash spans of any length, eight bytes at a time."""
        blocks = uint64_windows(self.data)
        sizes = ends - starts
        hashes = mix64(
            (blocks[starts] & LOW_BYTE_MASKS[np.minimum(sizes, 8)])
            - sizes.view(np.uint64) * GOLDEN_GAMMA
        )
        long_span_idx = np.flatnonzero(sizes > 8)
        n_tail_blocks = (sizes[long_span_idx] - 1) // 8
        span_idx = np.repeat(long_span_idx, n_tail_blocks)
        offset = 8 * concat_ranges(1, n_tail_blocks)
        tail_blocks = (
            blocks[starts[span_idx] + offset]
            & LOW_BYTE_MASKS[np.minimum(sizes[span_idx] - offset, 8)]
        )
        hashes[long_span_idx] += sum_segments(
            mix64(tail_blocks + offset.view(np.uint64) * GOLDEN_GAMMA),
            sizes_to_offsets(n_tail_blocks),
        )
        return hashes

    def hash_words(self) -> np.ndarray:
        return self.hash_bytes(self.starts, self.ends)


def make_rolling_hasher(
    word_hashes: np.ndarray,
) -> Callable[[np.ndarray, np.ndarray | int], np.ndarray]:
    """Return a polynomial rolling hash function that hashes ``size`` words from ``first_word`` in constant time."""
    powers = np.cumprod(np.full(len(word_hashes), GOLDEN_GAMMA))
    inverse_powers = np.cumprod(
        np.full(len(word_hashes), pow(int(GOLDEN_GAMMA), -1, 1 << 64), np.uint64)
    )
    prefix_sums = np.concatenate(
        [np.zeros(1, np.uint64), np.cumsum(word_hashes * powers)]
    )
    return lambda first_word, size: mix64(
        (prefix_sums[first_word + size] - prefix_sums[first_word])
        * inverse_powers[first_word]
    )
