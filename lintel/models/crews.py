"""Group nodes from different trees that cover mostly the same rows, so that one task can grow their subtrees.

Trees that differ only in fold, bootstrap sample or leaf size partition the rows similarly in their upper levels. A
*subtree group* (``crew``) of such nodes receives each row once, and each node adds only one bit per row. Grouping
never affects the resulting trees.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from lintel.functions.arrays import (
    sizes_to_offsets,
    compress,
    decompress,
    find_run_offsets,
)
from lintel.models.planting import (
    OWNER_SHIFT,
    Block,
    Sample,
    ModelGroup,
    Trees,
    decode_draw_ids,
)
from lintel.models.splitting import Branches, Features

NO_SUBTREE_GROUP = -1
# Maximum number of rows sampled to estimate node overlap. This only affects which task grows a node.
_PROBES = 16_384


def _group_rows_by_terminal_node(
    top: np.ndarray, n_trees: int, values: np.ndarray
) -> Iterator[tuple[int, int, np.ndarray]]:
    """Yield (tree index, node index, ascending row indices) for each terminal node reached by rows of ``values``."""
    branches = Branches.of_levels(top)
    rows = np.arange(values.shape[1])
    for tree in range(n_trees):
        terminal_nodes = branches.walk(values, rows, np.full(len(rows), tree)).astype(
            np.min_scalar_type(len(top))
        )
        order = np.argsort(terminal_nodes, kind="stable").astype(np.int32)
        for start, end in pairwise(find_run_offsets(terminal_nodes.take(order))):
            yield tree, int(terminal_nodes[order[start]]), order[start:end]


def form_crews(
    top: np.ndarray,
    chosen: np.ndarray,
    n_trees: int,
    share: float,
    n_tasks: int,
    block: Block,
):
    """Assign the ``chosen`` nodes to about ``n_tasks`` or more subtree groups and return a group ID per node of ``top``.

    ``share`` is the approximate maximum fraction of all rows in one group. Rows are distributed to blocks round-robin,
    so any ``block`` is a representative sample of node overlap.
    """
    sample_rows = np.argsort(block.hashes)[:_PROBES]
    rows_by_node = {
        node: rows
        for _, node, rows in _group_rows_by_terminal_node(
            top, n_trees, block.features.values.take(sample_rows, axis=1)
        )
    }
    max_rows = share * len(sample_rows)
    max_load = top["n_rows"][chosen].sum() / n_tasks
    group_by_node, (sizes, loads) = np.full(len(top), NO_SUBTREE_GROUP), np.zeros(
        (2, len(chosen)), np.int64
    )
    membership = np.zeros((len(sample_rows), 1), np.uint8)
    n_groups = 0
    for node in chosen[np.argsort(-top["n_rows"][chosen], kind="stable")]:
        rows, n_rows = rows_by_node.get(node, sample_rows[:0]), top["n_rows"][node]
        n_added = len(rows) - np.unpackbits(
            membership[rows], axis=1, count=n_groups
        ).sum(axis=0, dtype=np.int64)
        candidates = np.flatnonzero(
            (sizes[:n_groups] + n_added <= max_rows)
            & (loads[:n_groups] + n_rows <= max_load)
        )
        group_id = (
            candidates[n_added[candidates].argmin()] if len(candidates) else n_groups
        )
        # Start a new group for a large node with little overlap, so that similar nodes can join it.
        if group_id < n_groups and n_added[group_id] > max(
            len(rows) / 2, max_rows / 16
        ):
            group_id = n_groups
        sizes[group_id] += n_added[group_id] if group_id < n_groups else len(rows)
        loads[group_id] += n_rows
        if group_id // 8 == membership.shape[1]:
            membership = np.hstack([membership, np.zeros_like(membership)])
        membership[rows, group_id // 8] |= np.uint8(128 >> group_id % 8)
        group_by_node[node], n_groups = group_id, max(n_groups, group_id + 1)
    return group_by_node


class BlockPayload(NamedTuple):
    """The part of a block sent to one subtree group: row indices (``places``), their ``columns``, and node membership.

    ``claims`` maps each node to its tree index, a bitmap of its rows and, for boosted trees, those rows' running sums.
    """

    block: int
    places: bytes
    columns: list[bytes]
    claims: dict[int, tuple[int, bytes, bytes | None]]


def _delta_encode(rows: np.ndarray) -> np.ndarray:
    """Delta-encode ascending row indices using the smallest dtype that fits."""
    deltas = np.diff(rows, prepend=0)
    return deltas.astype(np.min_scalar_type(deltas.max()))


def send_to_crews(
    team: ModelGroup, trees: Trees, top: np.ndarray, crews: np.ndarray, block: Block
) -> Iterator[tuple]:
    """Yield (group ID, ``BlockPayload`` fields) for each subtree group reached by rows of the block."""
    nodes_by_group = {}
    for tree, node, rows in _group_rows_by_terminal_node(
        top, len(trees.member), block.features.values
    ):
        if crews[node] != NO_SUBTREE_GROUP:
            nodes_by_group.setdefault(int(crews[node]), []).append(
                (tree, node, _delta_encode(rows))
            )
    columns = [
        block.labels["fold"].to_numpy(),
        block.hashes,
        block.target,
        *block.features.values,
    ]
    if not team.is_random:
        columns[1] = np.zeros_like(block.hashes)
    for group_id, nodes in nodes_by_group.items():
        mask = np.zeros(len(block.target), bool)
        membership = {}
        nodes = [
            (tree, node, np.cumsum(deltas, dtype=np.int32))
            for tree, node, deltas in nodes
        ]
        for _, _, rows in nodes:
            mask[rows] = True
        group_rows = np.flatnonzero(mask)
        for tree, node, rows in nodes:
            mask[group_rows], mask[rows] = False, True
            sums = (
                compress(block.sums[trees.member[tree]].take(rows).astype(np.int64))
                if team.boosted
                else None
            )
            membership[node] = tree, compress(np.packbits(mask.take(group_rows))), sums
        packed = [compress(column.take(group_rows)) for column in columns]
        yield group_id, (
            block.number,
            compress(np.diff(group_rows, prepend=0)),
            packed,
            membership,
        )


def compress_leaves(draw_ids: np.ndarray, values: np.ndarray) -> tuple[bytes, bytes]:
    """Compress ascending draw IDs and the leaf value to add to each. IDs are delta-encoded to compress better."""
    return compress(np.diff(draw_ids, prepend=0)), compress(values)


def decompress_leaves(draw_ids: bytes, values: bytes) -> tuple[np.ndarray, np.ndarray]:
    return np.cumsum(decompress(draw_ids)), decompress(values)


class SubtreeGroup:
    """Task-local state of a subtree group: its rows and their accumulated leaf values per model."""

    def __init__(self, team: ModelGroup, trees: Trees, raw_payloads: Iterable[tuple]):
        payloads = list(map(BlockPayload._make, raw_payloads))

        def decode_column(index: int, dtype: type) -> np.ndarray:
            return np.concatenate(
                [decompress(payload.columns[index], dtype) for payload in payloads]
            )

        self._team = team
        self._trees = trees
        self._parcels = payloads
        self._sums = {}
        self._places = [np.cumsum(decompress(payload.places)) for payload in payloads]
        self._bounds = sizes_to_offsets(list(map(len, self._places)))
        self._fold = decode_column(0, np.int32)
        self._hashes = decode_column(1, np.uint64)
        self._target = decode_column(2, np.int64)
        values = np.empty((len(team.thresholds), len(self._target)))
        for feature in range(len(values)):
            values[feature] = decode_column(3 + feature, np.float64)
        self._features = Features(values, team.thresholds)

    def samples(self) -> Iterator[tuple[int, Trees, Sample]]:
        """Yield each node with its tree and sample. The sample's ``seat`` values are row indices within the group."""
        for node in sorted(
            {node for payload in self._parcels for node in payload.claims}
        ):
            rows, sums = [], []
            for offset, payload in zip(self._bounds, self._parcels):
                if node in payload.claims:
                    tree, bitmap, packed_sums = payload.claims[node]
                    rows.append(
                        offset
                        + np.flatnonzero(np.unpackbits(decompress(bitmap, np.uint8)))
                    )
                    sums += [decompress(packed_sums)] if packed_sums else []
            rows = np.concatenate(rows)
            model_idx = int(self._trees.member[tree])
            labels = pa.record_batch({"fold": self._fold[rows]})
            sums = np.concatenate(sums)[None] if sums else None
            block = Block(
                0,
                labels,
                self._hashes[rows],
                self._target[rows],
                self._features.take(rows),
                sums,
            )
            single_model = self._team._replace(recipes=self._team.recipes[[model_idx]])
            sample = block.sample(
                single_model, Trees(np.zeros(1, np.int64), self._trees.number[[tree]])
            )
            group_rows = np.where(sample.seat < 0, -1, rows[sample.draws.row])
            yield node, Trees._make(
                field[[tree]] for field in self._trees
            ), sample._replace(seat=group_rows)

    def add(self, draw_ids: np.ndarray, values: np.ndarray) -> None:
        """Add ``values`` to the running sums for ``draw_ids``, which must all belong to the same model."""
        if not len(draw_ids):
            return
        model_indices, draw_ids = decode_draw_ids(draw_ids)
        model_idx = int(model_indices[0])
        sums = np.zeros(len(self._target), np.int64)
        sums[draw_ids] = values
        if model_idx in self._sums:
            draw_ids, values = self._sums[model_idx]
            sums[draw_ids] += values
        draw_ids = np.flatnonzero(sums).astype(np.int32)
        self._sums[model_idx] = draw_ids, sums[draw_ids]

    def leaves(self) -> Iterator[tuple]:
        """Yield each block's number and its accumulated leaf values, encoded by ``compress_leaves``."""
        for payload, block_rows, bounds in zip(
            self._parcels, self._places, pairwise(self._bounds.astype(np.int32))
        ):
            draw_ids, values = [], []
            for model_idx, (rows, sums) in sorted(self._sums.items()):
                block_slice = slice(*rows.searchsorted(bounds))
                draw_ids.append(
                    (model_idx << OWNER_SHIFT)
                    + block_rows[rows[block_slice] - bounds[0]]
                )
                values.append(sums[block_slice])
            if draw_ids:
                yield payload.block, compress_leaves(
                    np.concatenate(draw_ids), np.concatenate(values)
                )
