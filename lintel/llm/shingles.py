"""Word shingle sets, similarity sketches and exact Jaccard similarity."""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from lintel.functions.arrays import (
    sizes_to_offsets,
    encode,
    mix64,
    segment_ids,
    concat_ranges,
    reduce_segments,
    find_run_offsets,
    sum_segments,
)
from lintel.llm.texts import TextBatch, make_rolling_hasher

_SHINGLE_BATCH_SIZE = 4096


@dataclass(frozen=True)
class Sets:
    """Sets of shingle hashes stored as a ragged array, each sorted in ascending order."""

    hashes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of_words(
        cls, texts: TextBatch, first_word: np.ndarray, n_words: np.ndarray, size: int
    ) -> "Sets":
        """Build a set per span of ``n_words`` words from ``first_word``. Spans under ``size`` words form one shingle."""
        counts = np.maximum(n_words - size + 1, n_words > 0)
        hashes = make_rolling_hasher(texts.hash_words())(
            concat_ranges(first_word, counts),
            np.repeat(np.minimum(n_words, size), counts),
        )
        offsets = sizes_to_offsets(counts)
        for start, end in pairwise(offsets.tolist()):
            hashes[start:end].sort()
        distinct_idx = find_run_offsets(hashes, segment_ids(offsets))[:-1]
        return cls(hashes[distinct_idx], np.searchsorted(distinct_idx, offsets))

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    def fingerprints(self) -> np.ndarray:
        """Return a 128-bit fingerprint per set, as two 64-bit columns."""
        return np.column_stack(
            [
                sum_segments(self.hashes, self.bounds),
                sum_segments(mix64(self.hashes), self.bounds),
            ]
        )

    def shared_pairwise(self, other: "Sets") -> np.ndarray:
        """Return the size of each set's intersection with the set at the same index in ``other``."""
        pairs = zip(
            np.split(self.hashes, self.bounds[1:-1]),
            np.split(other.hashes, other.bounds[1:-1]),
        )
        return np.array(
            [len(np.intersect1d(*pair, assume_unique=True)) for pair in pairs]
        )

    def shared_with_each(self, other: "Sets") -> np.ndarray:
        """Compute all-pairs intersection sizes by multiplying incidence matrices over the common shingles."""
        distinct, codes = encode(np.concatenate([self.hashes, other.hashes]))
        left_codes, right_codes = np.split(codes, [len(self.hashes)])
        is_common = (np.bincount(left_codes, minlength=len(distinct)) > 0) & (
            np.bincount(right_codes, minlength=len(distinct)) > 0
        )
        batch_ids, col_idx = np.divmod(
            np.where(is_common, np.cumsum(is_common) - 1, -1), _SHINGLE_BATCH_SIZE
        )

        def build_incidence_matrix(
            sets: Sets, shingle_codes: np.ndarray, batch_id: int
        ) -> np.ndarray:
            matrix = np.zeros(
                (len(sets.sizes), min(is_common.sum(), _SHINGLE_BATCH_SIZE)), np.float32
            )
            in_batch = batch_ids[shingle_codes] == batch_id
            matrix[
                segment_ids(sets.bounds)[in_batch], col_idx[shingle_codes[in_batch]]
            ] = 1
            return matrix

        intersection_sizes = np.zeros((len(self.sizes), len(other.sizes)), np.int64)
        for batch_id in range(batch_ids.max(initial=-1) + 1):
            intersection_sizes += (
                build_incidence_matrix(self, left_codes, batch_id)
                @ build_incidence_matrix(other, right_codes, batch_id).T
            ).astype(np.int64)
        return intersection_sizes


@dataclass(frozen=True)
class JaccardSimilarity:
    """Minimum Jaccard similarity of shingle sets for two texts to match. ASCII letters are lowercased first."""

    shingle_words: int = 5
    percent: int = 80

    def sets(self, column: pa.Array) -> Sets:
        texts = TextBatch(column, fold_case=True)
        return Sets.of_words(
            texts, texts.word_bounds[:-1], texts.n_words, self.shingle_words
        )

    def holds(
        self, intersection_size: np.ndarray, size: np.ndarray, other_size: np.ndarray
    ) -> np.ndarray:
        return (intersection_size > 0) & (
            100 * intersection_size
            >= self.percent * (size + other_size - intersection_size)
        )


def min_hashes(sets: Sets, size: int) -> np.ndarray:
    """Compute classic MinHash signatures: each set's minimum under each of ``size`` permutations of 32-bit integers."""
    hashes = sets.hashes.astype(np.uint32)
    permutations = mix64(np.arange(size)).view(np.uint32).reshape(size, 2)
    return np.column_stack(
        [
            reduce_segments(np.minimum, (hashes ^ mask) * (factor | 1), sets.bounds)
            for mask, factor in permutations
        ]
    )


def fast_sketches(sets: Sets, size: int) -> np.ndarray:
    """Compute fast similarity sketches (Dahlgaard, Knudsen and Thorup, 2017) with ``size`` bins.

    Each of up to ``size`` passes hashes every element to a bin and a value. A bin keeps the minimum value from the
    first pass that hits it. A set is skipped once all its bins are filled, so large sets need only one pass. Any bin
    still empty is then filled with the minimum hash over all elements. The probability that two sketches match in a
    bin equals the sets' Jaccard similarity, and the match count obeys the same Chernoff bounds as independent bins.
    """
    empty_bin = np.iinfo(np.uint64).max
    value_bits = 64 - (2 * size).bit_length()
    sketches = np.full((len(sets.sizes), size), empty_bin, np.uint64)
    salts = mix64(np.arange(2 * size))
    elements, set_sizes = sets.hashes, sets.sizes
    active_idx = np.flatnonzero(set_sizes)
    for pass_idx in range(size):
        if not len(active_idx):
            break
        hashes = mix64(elements ^ salts[pass_idx])
        bins = np.repeat(active_idx * size, set_sizes[active_idx]) + (
            (hashes >> 32) * size >> 32
        ).view(np.int64)
        np.minimum.at(
            sketches.reshape(-1),
            bins,
            mix64(hashes) >> (64 - value_bits) | pass_idx << value_bits,
        )
        has_empty_bins = sketches[active_idx].max(axis=1) == empty_bin
        elements = elements[np.repeat(has_empty_bins, set_sizes[active_idx])]
        active_idx = active_idx[has_empty_bins]

    set_idx, bin_idx = np.nonzero((sketches == empty_bin) & (set_sizes > 0)[:, None])
    hashes = mix64(
        sets.hashes[concat_ranges(sets.bounds[set_idx], set_sizes[set_idx])]
        ^ np.repeat(salts[size + bin_idx], set_sizes[set_idx])
    )
    min_values = reduce_segments(
        np.minimum, hashes >> (64 - value_bits), sizes_to_offsets(set_sizes[set_idx])
    )
    sketches[set_idx, bin_idx] = (
        min_values | (size + bin_idx).astype(np.uint64) << value_bits
    )
    return sketches
