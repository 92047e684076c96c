"""LSH tables built from Gaussian projections (Datar et al., 2004), with multi-probe lookup (Lv et al., 2007)."""

import heapq
from dataclasses import dataclass

import numpy as np

from lintel.functions.arrays import mix64


def generate_perturbations(hashes: int, n_probes: int) -> np.ndarray:
    """Return the ``n_probes`` perturbation sets most likely to find a neighbour, as rows of 0 and 1.

    A perturbation set lists the boundaries of the query's bucket to cross. Boundaries are numbered from nearest to
    farthest, so ``j`` and ``2 * hashes - 1 - j`` are opposite boundaries of the same hash. A set's cost is the sum
    of the expected squared distances to its boundaries.
    """
    rank = np.arange(1, hashes + 1)
    near_cost = rank * (rank + 1) / (4 * (hashes + 1) * (hashes + 2))
    cost = np.concatenate([near_cost, (1 - rank / (hashes + 1) + near_cost)[::-1]])
    perturbations = [()]
    heap = [(cost[0], (0,))] if hashes else []
    while heap and len(perturbations) < n_probes:
        _, boundaries = heapq.heappop(heap)
        if boundaries[-1] + 1 < 2 * hashes:
            for successor in (
                (*boundaries[:-1], boundaries[-1] + 1),
                (*boundaries, boundaries[-1] + 1),
            ):
                heapq.heappush(heap, (cost[list(successor)].sum(), successor))
        if not any(2 * hashes - 1 - boundary in boundaries for boundary in boundaries):
            perturbations.append(boundaries)
    return np.array(
        [np.isin(np.arange(2 * hashes), boundaries) for boundaries in perturbations],
        np.uint64,
    )


@dataclass(frozen=True)
class Tables:
    """LSH tables whose bucket keys are weighted sums of several hashes of the form ``floor(direction . point + shift)``."""

    directions: np.ndarray
    shifts: np.ndarray
    probes: np.ndarray

    @classmethod
    def draw(
        cls,
        dimension: int,
        tables: int,
        hashes: int,
        width: float,
        probes: int,
        seed: int = 42,
    ) -> "Tables":
        rng = np.random.default_rng(seed)
        directions = rng.standard_normal((dimension, tables, hashes)) / width
        return cls(
            directions,
            rng.random((tables, hashes)),
            generate_perturbations(hashes, probes),
        )

    @classmethod
    def one_bucket(cls, dimension: int) -> "Tables":
        """Create a single-bucket table with no hash functions, which makes the search exact."""
        return cls.draw(dimension, tables=1, hashes=0, width=1.0, probes=1)

    def split(self, group_size: int) -> list["Tables"]:
        """Split the tables into groups of at most ``group_size``."""
        groups = (
            slice(start, start + group_size)
            for start in range(0, len(self.shifts), group_size)
        )
        return [
            Tables(self.directions[:, group], self.shifts[group], self.probes)
            for group in groups
        ]

    def _locate(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        projections = np.tensordot(points, self.directions, 1) + self.shifts
        slots = np.floor(projections)
        weights = mix64(np.arange(self.shifts.shape[1]))
        return (
            slots.astype(np.int64).view(np.uint64) @ weights,
            projections - slots,
            weights,
        )

    def buckets(self, points: np.ndarray) -> np.ndarray:
        """Return each point's bucket in each table."""
        return mix64(self._locate(points)[0]).view(np.int64)

    def probed_buckets(self, points: np.ndarray) -> np.ndarray:
        """Return the buckets to probe for each point and table, most likely first."""
        base_keys, slot_offsets, weights = self._locate(points)
        boundary_order = np.argsort(
            np.concatenate([slot_offsets, 1 - slot_offsets], axis=2), axis=2
        )
        key_deltas = np.concatenate([-weights, weights])[boundary_order]
        return mix64(base_keys[..., None] + key_deltas @ self.probes.T).view(np.int64)


def tune_lsh_tables(
    queries: np.ndarray,
    neighbours: np.ndarray,
    tables: int,
    max_probes: int,
    recall: float,
) -> Tables:
    """Return the most selective tables, with the fewest probes, that reach ``recall`` on row-aligned query-neighbour pairs."""
    distances = np.linalg.norm(queries - neighbours, axis=1)
    width = 3 * max(np.quantile(distances, 0.75), 1e-6)
    unique_queries, query_idx = np.unique(queries, axis=0, return_inverse=True)
    best = Tables.one_bucket(queries.shape[1])
    for hashes in range(1, 33):
        candidate = Tables.draw(queries.shape[1], tables, hashes, width, max_probes)
        probed_buckets, neighbour_buckets = candidate.probed_buckets(
            unique_queries
        ), candidate.buckets(neighbours)
        hits = np.any(
            [
                probed_buckets[query_idx, table] == neighbour_buckets[:, table, None]
                for table in range(tables)
            ],
            axis=0,
        )
        meets_recall = np.logical_or.accumulate(hits, axis=1).mean(axis=0) >= recall
        if not meets_recall.any():
            break
        best = Tables(
            candidate.directions,
            candidate.shifts,
            candidate.probes[: meets_recall.argmax() + 1],
        )
    return best
