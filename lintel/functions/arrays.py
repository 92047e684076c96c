"""NumPy helpers for work inside tasks.

A ragged array is a flat array of values with ``bounds``: part ``i`` is ``values[bounds[i] : bounds[i + 1]]``.
"""

import numpy as np
import pyarrow as pa

# The constants of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble integers, one to one, into unsigned 64-bit hashes."""
    hashes = values.astype(np.uint64)
    hashes += GOLDEN_GAMMA
    hashes ^= hashes >> 30
    hashes *= _MIX_MULTIPLIER_1
    hashes ^= hashes >> 27
    hashes *= _MIX_MULTIPLIER_2
    hashes ^= hashes >> 31
    return hashes


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def segment_ids(bounds: np.ndarray) -> np.ndarray:
    """The part that each value belongs to."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """``sizes[i]`` consecutive integers from each ``starts[i]``, in one array."""
    bounds = sizes_to_offsets(sizes)
    return np.repeat(starts - bounds[:-1], sizes) + np.arange(bounds[-1])


def find_run_offsets(*columns: np.ndarray) -> np.ndarray:
    """The bounds of the runs in which none of ``columns`` changes."""
    edges = np.zeros(len(columns[0]) + 1, bool)
    edges[[0, -1]] = True
    for column in columns:
        edges[1:-1] |= column[1:] != column[:-1]
    return np.flatnonzero(edges)


def reduce_segments(
    fold: np.ufunc, values: np.ndarray, bounds: np.ndarray
) -> np.ndarray:
    """Fold each part on its own. Empty parts give 0, and truth values count as numbers."""
    result = np.zeros(
        (len(bounds) - 1, *values.shape[1:]),
        np.int64 if values.dtype == bool else values.dtype,
    )
    filled = bounds[:-1] < bounds[1:]
    result[filled] = fold.reduceat(values, bounds[:-1][filled], dtype=result.dtype)
    return result


def sum_segments(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    return reduce_segments(np.add, values, bounds)


def encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values in order of appearance, and each value's place among them. Nothing is sorted."""
    encoded = pa.array(values).dictionary_encode()
    return encoded.dictionary.to_numpy(), encoded.indices.to_numpy()


def list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def compress(values: np.ndarray) -> bytes:
    """A flat array without loss, each byte of the numbers on its own, since the high ones hardly vary."""
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.itemsize).T
    codec = pa.Codec("zstd", 1)
    return len(values).to_bytes(4) + b"".join(
        codec.compress(plane.copy(), asbytes=True) for plane in planes
    )


def decompress(packed: bytes, kind: type = np.int64) -> np.ndarray:
    count = int.from_bytes(packed[:4])
    width = np.dtype(kind).itemsize
    planes = np.frombuffer(
        pa.decompress(memoryview(packed)[4:], count * width, "zstd", asbytes=True),
        np.uint8,
    )
    return planes.reshape(width, count).T.flatten().view(kind)
