"""Find each group's top-k candidate terms, independent of total counts, using a k-skyband (Papadias et al., 2005).

A term *dominates* another in the same group if its group count is no lower, its language count is no higher, and it
sorts earlier in UTF-8 order. It then ranks higher under any score that increases with the group count and decreases
with the language count, with ties broken by term order. A term with ``k`` dominators therefore can't be in the top ``k``.

Dominance is transitive, so it is enough to count dominators among the retained terms, and a group's skyband can be
computed from the union of its per-partition skybands.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from lintel.functions.arrays import find_run_offsets

_TERM_BATCH_SIZE = 256


def _dominates(earlier_counts: np.ndarray, later_counts: np.ndarray) -> np.ndarray:
    return (earlier_counts[0] >= later_counts[0, :, None]) & (
        earlier_counts[1] <= later_counts[1, :, None]
    )


def _prune_dominated(
    by: Sequence[str], k: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Drop terms with ``k`` or more dominators. One pass in term order suffices, as no term dominates an earlier one."""
    current_key = skyband = None
    for batch in batches:
        counts = np.array([batch[name].to_numpy() for name in ("count", "lang_count")])
        retained_idx = []
        for start, end in pairwise(
            find_run_offsets(
                *(batch[name].dictionary_encode().indices.to_numpy() for name in by)
            )
        ):
            if current_key != (group_key := [batch[name][start] for name in by]):
                current_key, skyband = group_key, counts[:, :0]
            for row_idx in np.split(
                np.arange(start, end),
                range(_TERM_BATCH_SIZE, end - start, _TERM_BATCH_SIZE),
            ):
                n_dominators = np.count_nonzero(
                    _dominates(skyband, counts[:, row_idx]), axis=1
                )
                row_idx = row_idx[n_dominators < k]
                n_dominators = n_dominators[n_dominators < k]
                n_dominators += np.tril(
                    _dominates(counts[:, row_idx], counts[:, row_idx]), -1
                ).sum(axis=1)
                retained_idx.append(row_idx[n_dominators < k])
                skyband = np.concatenate(
                    [skyband, counts.take(retained_idx[-1], axis=1)], axis=1
                )
        yield batch.take(np.concatenate(retained_idx))


def compute_skyband(terms: DataFrame, by: Sequence[str], k: int) -> DataFrame:
    """Return rows with fewer than ``k`` dominators in their group, by ``count``, ``lang_count`` and a unique ``term``.

    Each partition is pruned locally first, so only the local skybands are shuffled, regardless of group size.
    """
    prune = partial(_prune_dominated, by, k)
    local_skybands = terms.sortWithinPartitions(*by, "term").mapInArrow(
        prune, terms.schema
    )
    return (
        local_skybands.repartition(*by)
        .sortWithinPartitions(*by, "term")
        .mapInArrow(prune, terms.schema)
    )
