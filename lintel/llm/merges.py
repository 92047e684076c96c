"""Apply ranked byte-pair encoding (BPE) merges to batches of independent fragments."""

import heapq
from typing import NamedTuple

import numpy as np

from lintel.functions.arrays import sizes_to_offsets, concat_ranges

# Tombstone for a symbol that was merged into its predecessor.
REMOVED_TOKEN = -1
# Maximum fragment length for vectorized merging, and the approximate batch size, both in symbols.
_SHORT, _SYMBOLS_AT_ONCE = 128, 200_000
_NO_MERGE_RANK = 2**31 - 1


class Merges(NamedTuple):
    """A BPE merge table: sorted id ``pairs`` packed into integers, their ``ranks``, and the merged id for each rank."""

    pairs: np.ndarray
    ranks: np.ndarray
    results: np.ndarray

    @classmethod
    def of(cls, left: np.ndarray, right: np.ndarray, results: np.ndarray) -> "Merges":
        """Build the table from merges listed in rank order."""
        ranks = np.argsort(left << 32 | right)
        return cls(
            np.append((left << 32 | right)[ranks], 2**63 - 1),
            np.append(ranks, _NO_MERGE_RANK),
            results,
        )

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        indices = self.pairs.searchsorted(pair_keys := left << 32 | right)
        return np.where(
            self.pairs[indices] == pair_keys, self.ranks[indices], _NO_MERGE_RANK
        )

    def apply(self, symbols: np.ndarray, offsets: np.ndarray) -> None:
        """Repeatedly merge the leftmost lowest-rank pair in each fragment, in place, until no merges apply."""
        starts, sizes = offsets[:-1], np.diff(offsets)
        short_indices = np.flatnonzero((1 < sizes) & (sizes <= _SHORT))
        for batch in np.array_split(
            short_indices, sizes[short_indices].sum() // _SYMBOLS_AT_ONCE + 1
        ):
            self._in_rounds(symbols, starts[batch], sizes[batch])
        if len(long_indices := np.flatnonzero(sizes > _SHORT)):
            rank_by_pair = dict(zip(self.pairs.tolist(), self.ranks.tolist()))
            for fragment in (
                symbols[offsets[i] : offsets[i + 1]] for i in long_indices
            ):
                fragment[:] = self._by_heap(fragment.tolist(), rank_by_pair)

    def _in_rounds(
        self, symbols: np.ndarray, starts: np.ndarray, sizes: np.ndarray
    ) -> None:
        """Merge in vectorized rounds, each applying one merge to every fragment that still has a mergeable pair."""
        positions = concat_ranges(starts, sizes)
        ranks = self._rank(symbols[positions], symbols.take(positions + 1, mode="clip"))
        while len(sizes):
            offsets = sizes_to_offsets(sizes)
            ranks[offsets[1:] - 1] = _NO_MERGE_RANK
            min_ranks, merge_idx = np.divmod(
                np.minimum.reduceat(ranks << 32 | np.arange(len(ranks)), offsets[:-1]),
                1 << 32,
            )
            has_merge = min_ranks < _NO_MERGE_RANK
            merge_idx = merge_idx[has_merge]
            merged_ids = self.results[min_ranks[has_merge]]
            symbols[positions[merge_idx]], symbols[positions[merge_idx + 1]] = (
                merged_ids,
                REMOVED_TOKEN,
            )
            # The merged symbol takes the left position. The next round masks pairs that cross fragment boundaries.
            ranks[merge_idx - 1] = self._rank(
                symbols[positions[merge_idx - 1]], merged_ids
            )
            ranks[merge_idx] = self._rank(
                merged_ids, symbols[positions.take(merge_idx + 2, mode="clip")]
            )
            is_active = has_merge.repeat(sizes)
            is_active[merge_idx + 1] = False
            positions = positions[is_active]
            ranks = ranks[is_active]
            sizes = sizes[has_merge] - 1

    def _by_heap(self, symbols: list[int], rank_by_pair: dict[int, int]) -> list[int]:
        """Apply merges to a single fragment of any length in near-linear time, using a min-heap."""
        n_symbols, heap = len(symbols), []
        prev_pos = list(range(-1, n_symbols))
        next_pos = list(range(1, n_symbols + 1))

        def get_pair_rank(pos: int) -> int | None:
            has_pair = pos >= 0 and next_pos[pos] < n_symbols
            return (
                rank_by_pair.get(symbols[pos] << 32 | symbols[next_pos[pos]])
                if has_pair
                else None
            )

        def push_candidate(pos: int) -> None:
            if (rank := get_pair_rank(pos)) is not None:
                heapq.heappush(heap, rank << 32 | pos)

        for pos in range(n_symbols):
            push_candidate(pos)
        while heap:
            rank, pos = divmod(heapq.heappop(heap), 1 << 32)
            if get_pair_rank(pos) == rank:
                symbols[pos], symbols[next_pos[pos]] = (
                    int(self.results[rank]),
                    REMOVED_TOKEN,
                )
                next_pos[pos] = next_pos[next_pos[pos]]
                prev_pos[next_pos[pos]] = pos
                push_candidate(prev_pos[pos])
                push_candidate(pos)
        return symbols
