"""Serialize arrays of counts and hashes so they are shuffled as a few compressed blocks instead of one row per entry.

Shards partition the 64-bit hash space into equal ranges. Within a shard, a hash is identified by a 42-bit
fingerprint. Shard size is bounded, so a fingerprint's collision probability stays about one in a million at any scale.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from lintel.functions.arrays import find_run_offsets

COMPRESSED_COLUMNS_TYPE = "array<array<binary>>"
_SPARE_BITS = 22

CompressedColumns = list[list[bytes]]


def compress_columns(columns: Iterable[np.ndarray]) -> CompressedColumns:
    """Split arrays of non-negative integers into byte planes and compress each plane separately."""
    codec, compressed = pa.Codec("zstd", 1), []
    for column in columns:
        byte_width = max(1, (int(column.max(initial=0)).bit_length() + 7) // 8)
        planes = (
            np.ascontiguousarray(column)
            .view(np.uint8)
            .reshape(-1, column.itemsize)
            .T[:byte_width]
        )
        compressed.append(
            [
                len(column).to_bytes(4) + codec.compress(plane.copy(), asbytes=True)
                for plane in planes
            ]
        )
    return compressed


def _decompress_column(planes: list[bytes]) -> np.ndarray:
    column = np.zeros(
        int.from_bytes(planes[0][:4]), np.min_scalar_type(256 ** len(planes) - 1)
    )
    for byte_idx, plane in enumerate(planes):
        decompressed = pa.decompress(memoryview(plane)[4:], len(column), "zstd")
        column.view(np.uint8)[byte_idx :: column.itemsize] = np.frombuffer(
            decompressed, np.uint8
        )
    return column


def decompress_columns(*blocks: CompressedColumns) -> list[np.ndarray]:
    """Decompress each column and concatenate it across ``blocks``, using the smallest unsigned dtype that fits."""
    return [
        np.concatenate(list(map(_decompress_column, chunks))) for chunks in zip(*blocks)
    ]


def compress_entries(
    fingerprints: np.ndarray, counts: Iterable[np.ndarray]
) -> CompressedColumns:
    """Compress ascending fingerprints and their counts, delta-encoding the fingerprints to save space."""
    return compress_columns([np.diff(fingerprints, prepend=np.uint64(0)), *counts])


def decompress_entries(
    *blocks: CompressedColumns,
) -> tuple[np.ndarray, list[np.ndarray]]:
    fingerprints = [
        np.cumsum(_decompress_column(block[0]), dtype=np.uint64) for block in blocks
    ]
    return np.concatenate(fingerprints), decompress_columns(
        *(block[1:] for block in blocks)
    )


def count_entries(block: CompressedColumns) -> int:
    return int.from_bytes(block[0][0][:4])


@dataclass(frozen=True)
class Shards:
    """A contiguous range of shards, from ``first`` (inclusive) to ``end`` (exclusive), out of ``total``."""

    first: int
    end: int
    total: int

    def _least_hash(self, shard: int) -> int:
        return (shard << 32) // self.total << 32

    def turns(self, max_splits: int) -> list["Shards"]:
        boundaries = {
            self.first + (self.end - self.first) * i // max_splits
            for i in range(max_splits + 1)
        }
        return [
            Shards(first, end, self.total)
            for first, end in pairwise(sorted(boundaries))
        ]

    def hold(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes >= self._least_hash(self.first)) & (
            hashes <= self._least_hash(self.end) - 1
        )

    def parcels(
        self, hashes: np.ndarray, counts: Sequence[np.ndarray] = ()
    ) -> Iterator[tuple[int, CompressedColumns]]:
        """Yield each non-empty shard with its compressed entries. ``hashes`` must be sorted in ascending order."""
        shards = range(self.first, self.end)
        shift = max(_SPARE_BITS + 1 - self.total.bit_length(), 0)
        lower_bounds = np.array(list(map(self._least_hash, shards)), np.uint64)
        for shard, lower_bound, (start, end) in zip(
            shards,
            lower_bounds,
            pairwise([*hashes.searchsorted(lower_bounds), len(hashes)]),
        ):
            if start < end:
                yield shard, compress_entries(
                    hashes[start:end] - lower_bound >> shift,
                    (column[start:end] for column in counts),
                )


class Runs(NamedTuple):
    """The stable sort ``order`` of an array of hashes, and the ``bounds`` of each run of equal hashes in that order."""

    order: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, hashes: np.ndarray, shards: Shards | None = None) -> "Runs":
        """Group equal hashes. Indices are packed into the low bits, as ``sort`` is several times faster than ``argsort``."""
        index_mask = np.uint64((1 << max(len(hashes).bit_length(), _SPARE_BITS)) - 1)
        keys = np.arange(len(hashes), dtype=np.uint64)
        keys |= hashes & ~index_mask
        if shards:
            keys = keys.compress(shards.hold(keys))
        keys.sort()
        order = (keys & index_mask).view(np.int64)
        keys &= ~index_mask
        return cls(order, find_run_offsets(keys))

    @classmethod
    def of_prints(cls, fingerprints: np.ndarray) -> "Runs":
        return cls.of(fingerprints << _SPARE_BITS)

    def firsts(self) -> np.ndarray:
        """Return the index of the first occurrence of each distinct hash."""
        return self.order.take(self.bounds[:-1])

    def numbers(self) -> np.ndarray:
        """Return the run id of each hash, in input order."""
        is_run_start, run_ids = np.zeros((2, len(self.order)), np.int32)
        is_run_start[self.bounds[1:-1]] = 1
        run_ids[self.order] = np.cumsum(is_run_start, out=is_run_start)
        return run_ids

    def add_up(self, values: np.ndarray) -> np.ndarray:
        """Return the sum of each run in the smallest unsigned dtype. ``values`` must already be arranged by ``order``."""
        prefix_sums = np.zeros(
            len(values) + 1, np.int32 if values.dtype == bool else np.int64
        )
        prefix_sums[1:] = values
        sums = np.diff(np.cumsum(prefix_sums, out=prefix_sums).take(self.bounds))
        return sums.astype(np.min_scalar_type(sums.max(initial=0)))
