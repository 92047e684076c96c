"""Compact tree storage using a few compressed rows, and scoring that shuffles each input row once for many trees.

A *bundle* stores subtrees that were grown together, in level order. That order implies all child links and all node
IDs except those of the subtree roots (``tops``). Bundles completed by the same task share a subtree group ID
(``crew``), which is null for upper-level bundles that lead to other bundles.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    broadcast,
    ceil,
    col,
    inline,
    isnotnull,
    isnull,
    pmod,
    size,
    when,
    xxhash64,
)

from lintel.functions.arrays import compress, decompress, mix64, find_run_offsets
from lintel.models.nodes import (
    NODE_SCHEMA,
    NodeTable,
    Pieces,
    nodes_to_record_batch,
    with_summed_values,
)
from lintel.models.splitting import (
    LEAF,
    NODE_DTYPE,
    OPEN,
    Branches,
    child_ids,
    leaf_values,
)
from lintel.operators.joins import left_join_lookup, repartition_by_key
from lintel.session import ScratchDir

BUNDLE_SCHEMA = """
    tier int, crew long, n_nodes long, feature_gains array<double>,
    models array<int>, tops array<long>, depths array<int>,
    features binary, thresholds binary, leaves binary, inner_values binary, gains binary, n_rows binary"""

_TRAVERSAL_COLUMNS = ("tops", "features", "thresholds", "leaves")
_PAYLOAD_SCHEMA = (
    "crew long, first_id long, n_rows long, ids binary, columns array<binary>"
)

# Standardization steps, applied in order. Each holds the per-feature means and standard deviations.
Scaling = Sequence[tuple[Sequence[float], Sequence[float]]]


def bundle_nodes(
    nodes: np.ndarray, n_features: int, tier: int, group_id: int | None = None
) -> dict:
    """Encode level-ordered nodes as one ``BUNDLE_SCHEMA`` row. ``feature_gains`` is ordered by subtree, then feature."""
    feature = nodes["feature"].copy()
    values = leaf_values(nodes)
    splits = np.flatnonzero(feature >= 0)
    roots = nodes[: len(nodes) - 2 * len(splits)]
    gains = nodes["gain"][splits]
    subtree_idx = np.unique(roots["piece"]).searchsorted(nodes["piece"][splits])
    return {
        "tier": tier,
        "crew": group_id,
        "n_nodes": int((feature != OPEN).sum()),
        "feature_gains": np.bincount(
            subtree_idx * n_features + feature[splits], gains
        ).tolist(),
        "models": roots["model"].tolist(),
        "tops": get_stored_node_ids(roots),
        "depths": roots["depth"].tolist(),
        "features": compress(feature - OPEN),
        "thresholds": compress(nodes["threshold"][splits]),
        "leaves": compress(values[feature == LEAF]),
        "inner_values": compress(values[splits]),
        "gains": compress(gains),
        "n_rows": compress(nodes["n_rows"]),
    }


def get_stored_node_ids(nodes: np.ndarray) -> list[int]:
    """Return the IDs that identify the given nodes in ``NODE_SCHEMA`` rows."""
    return (nodes["node"] ^ mix64(nodes["model"])).view(np.int64).tolist()


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    return (
        batch.slice(i, 1).to_pylist()[0] for batch in batches for i in range(len(batch))
    )


def _decode_branches(bundle: dict, scaling: Scaling) -> tuple[Branches, np.ndarray]:
    """Decode a bundle into traversable branches and leaf values indexed by node."""
    feature = decompress(bundle["features"]) + OPEN
    nodes = np.zeros(len(feature), [("feature", np.int64), ("threshold", float)])
    values = np.zeros_like(feature)
    splits = np.flatnonzero(feature >= 0)
    thresholds = decompress(bundle["thresholds"], float)
    for means, stddevs in scaling:
        thresholds = (thresholds - np.take(means, feature[splits])) / np.take(
            stddevs, feature[splits]
        )
    nodes["feature"], nodes["threshold"][splits] = feature, thresholds
    values[feature == LEAF] = decompress(bundle["leaves"])
    return Branches.of_levels(nodes), values


def _bundle_to_node_rows(bundle: dict, scaling: Scaling) -> pa.RecordBatch:
    branches, values = _decode_branches(bundle, scaling)
    nodes = np.zeros(len(values), NODE_DTYPE)
    is_split = branches.feature >= 0
    values[is_split], nodes["gain"][is_split] = decompress(
        bundle["inner_values"]
    ), decompress(bundle["gains"], float)
    nodes["feature"], nodes["threshold"], nodes["n_rows"] = *branches[:2], decompress(
        bundle["n_rows"]
    )
    nodes["total"] = values * nodes["n_rows"]
    level = nodes[: (end := len(bundle["tops"]))]
    level["model"], level["depth"] = bundle["models"], bundle["depths"]
    level["node"] = level["piece"] = np.array(bundle["tops"], np.int64).view(
        np.uint64
    ) ^ mix64(level["model"])
    while len(parents := level[level["feature"] >= 0]):
        level = nodes[end : end + 2 * len(parents)]
        end = end + 2 * len(parents)
        level["node"], level["depth"] = (
            child_ids(parents["node"]).ravel(),
            parents["depth"].repeat(2) + 1,
        )
        level["model"], level["piece"] = parents["model"].repeat(2), parents[
            "piece"
        ].repeat(2)
    return nodes_to_record_batch(nodes[nodes["feature"] != OPEN], bundle["tier"])


def unbundle_nodes(bundles: DataFrame, scaling: Scaling = ()) -> DataFrame:
    """Expand ``BUNDLE_SCHEMA`` rows into one ``NODE_SCHEMA`` row per node."""
    return bundles.mapInArrow(
        lambda batches: (
            _bundle_to_node_rows(row, scaling) for row in _iter_rows(batches)
        ),
        NODE_SCHEMA,
    )


class _Signposts(NamedTuple):
    """Routing table: the ``upper`` nodes of all trees, the ``roots`` indices, and each node's root and subtree group."""

    upper: Pieces
    roots: np.ndarray
    root_of: np.ndarray
    crew_of: np.ndarray
    crews: np.ndarray

    @classmethod
    def of(cls, upper_nodes: pa.Table, subtree_roots: pa.Table) -> "_Signposts":
        """Build the routing table. ``subtree_roots`` has each lower subtree's root ``node``, ``depth`` and ``crew``."""
        defaults = {
            "feature": np.int32(OPEN),
            "value": np.int64(0),
            "threshold": np.float64(0),
        }
        stubs = subtree_roots.drop_columns("crew")
        for name, value in defaults.items():
            stubs = stubs.append_column(name, pa.array(np.full(len(stubs), value)))
        nodes = pa.concat_tables([upper_nodes, stubs], promote_options="default")
        upper = Pieces.of(nodes)
        level = roots = upper.ids.searchsorted(
            nodes["node"].to_numpy()[nodes["depth"].to_numpy() == 0]
        )
        root_by_node = np.arange(len(upper.ids))
        group_by_node = np.full(len(upper.ids), -1)
        while len(level := level[upper.branches.feature[level] >= 0]):
            root_by_node[upper.branches.children[level]] = root_by_node[level, None]
            level = upper.branches.children[level].ravel()
        group_ids, group_indices = np.unique(
            subtree_roots["crew"].to_numpy(), return_inverse=True
        )
        group_by_node[upper.ids.searchsorted(subtree_roots["node"].to_numpy())] = (
            group_indices
        )
        return cls(upper, roots, root_by_node, group_by_node, group_ids)

    def as_arrays(self) -> tuple:
        """Convert to plain arrays for broadcast, since executors without this library can't unpickle its classes."""
        return self.upper.ids, self.upper.values, tuple(self.upper.branches), *self[1:]

    @classmethod
    def from_arrays(
        cls, ids: np.ndarray, values: np.ndarray, branches: tuple, *rest: np.ndarray
    ) -> "_Signposts":
        return cls(Pieces(ids, values, Branches(*branches)), *rest)

    def ends(self, root: int, values: np.ndarray) -> np.ndarray:
        return self.upper.branches.walk(
            values, np.arange(values.shape[1]), np.full(values.shape[1], root)
        )


def _build_payload(
    group_id: int | None, ids: np.ndarray, columns: Iterable[np.ndarray]
) -> pa.RecordBatch:
    packed = {
        "ids": [compress(np.diff(ids, prepend=0))],
        "columns": [list(map(compress, columns))],
    }
    return pa.record_batch(
        {
            "crew": pa.array([group_id], pa.int64()),
            "first_id": ids[:1],
            "n_rows": [len(ids)],
        }
        | packed
    )


def _route_rows(
    shared: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit each row's features once per subtree group it reaches, and its upper-level leaf sum under a null group."""
    routing = _Signposts.from_arrays(*shared.value)
    for batch in filter(len, batches):
        ids = batch["id"].to_numpy()
        sums = np.zeros(len(batch), np.int64)
        routes = []
        values = np.ascontiguousarray(
            batch["features"].flatten().to_numpy().reshape(len(batch), -1).T
        )
        for root in routing.roots:
            sums += routing.upper.values.take(
                terminal_nodes := routing.ends(root, values)
            )
            routed_rows = np.flatnonzero(
                (group_indices := routing.crew_of.take(terminal_nodes)) >= 0
            )
            routes.append(group_indices[routed_rows] << 32 | routed_rows)
        routes = np.sort(np.concatenate(routes))
        routes = routes[find_run_offsets(routes)[:-1]]
        yield _build_payload(None, ids, [sums])
        for start, end in pairwise(find_run_offsets(routes >> 32)):
            rows = routes[start:end] & 0xFFFFFFFF
            yield _build_payload(
                routing.crews[routes[start] >> 32], ids[rows], values.take(rows, axis=1)
            )


def _decode_upper_leaf_sums(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for row in _iter_rows(batches):
        yield pa.record_batch(
            {
                "id": np.cumsum(decompress(row["ids"])),
                "value": decompress(row["columns"][0]),
            }
        )


def _sum_subtree_leaves(
    shared: Broadcast, scaling: Scaling, payloads: pa.Table, bundles: pa.Table
) -> pa.Table:
    """Sum the leaf values that each payload row reaches in the bundles of one subtree group."""
    routing, payloads = _Signposts.from_arrays(*shared.value), payloads.to_pylist()
    ids = np.concatenate(
        [np.cumsum(decompress(payload["ids"])) for payload in payloads]
    )
    values = np.hstack(
        [
            [decompress(column, float) for column in payload["columns"]]
            for payload in payloads
        ]
    )
    sums = np.zeros(len(ids), np.int64)
    for bundle in _iter_rows(bundles.to_batches()):
        branches, leaves = _decode_branches(bundle, scaling)
        for subtree_idx, subtree_root in enumerate(
            routing.upper.ids.searchsorted(bundle["tops"])
        ):
            rows = np.flatnonzero(
                routing.ends(routing.root_of[subtree_root], values) == subtree_root
            )
            sums[rows] += leaves.take(
                branches.walk(values, rows, np.full(len(rows), subtree_idx))
            )
    return pa.table({"id": ids, "value": sums})


@dataclass(frozen=True)
class BundleTable:
    """A ``NodeTable`` counterpart backed by the bundles in ``folder``, with ``scaling`` applied to their thresholds.

    If the model is too large to broadcast, only its upper nodes are broadcast and rows are shuffled to the subtree
    groups below them.
    """

    bundles: DataFrame
    folder: str
    tier_sizes: Sequence[int]
    max_broadcast: int
    rows_per_task: int
    scaling: Scaling = ()

    @cached_property
    def rows(self) -> DataFrame:
        """The bundles expanded to ``NODE_SCHEMA`` rows."""
        return unbundle_nodes(self.bundles, self.scaling)

    @cached_property
    def _node_table(self) -> NodeTable:
        return NodeTable(
            self.rows, self.tier_sizes, self.max_broadcast, self.rows_per_task
        )

    @cached_property
    def _signposts(self) -> Broadcast | None:
        """The broadcast routing table, or None if even the upper nodes exceed the broadcast limit."""
        node_counts = when(isnull("crew"), col("n_nodes")).otherwise(size("tops"))
        if self.bundles.agg(F.sum(node_counts)).first()[0] > self.max_broadcast:
            return None
        root_cols = inline(arrays_zip("tops", "depths")).alias("node", "depth")
        subtree_roots = (
            self.bundles.filter(isnotnull("crew")).select("crew", root_cols).toArrow()
        )
        routing = _Signposts.of(
            unbundle_nodes(self.bundles.filter(isnull("crew")), self.scaling).toArrow(),
            subtree_roots,
        )
        return self.bundles.sparkSession.sparkContext.broadcast(routing.as_arrays())

    def with_leaf_sum(
        self, df: DataFrame, name: str, features: Sequence[Column]
    ) -> DataFrame:
        """Add a column with the sum of each row's leaf values across all trees. ``features`` must not be null."""
        if sum(self.tier_sizes) <= self.max_broadcast or self._signposts is None:
            return self._node_table.with_leaf_sum(df, name, features)
        return with_summed_values(df, name, features, self._partial_sums)

    def _partial_sums(self, indexed_df: DataFrame, scratch: ScratchDir) -> DataFrame:
        routing_bc = self._signposts
        scaling = self.scaling
        schema = "id long, value long"

        def score_group(payloads: pa.Table, bundles: pa.Table) -> pa.Table:
            return _sum_subtree_leaves(routing_bc, scaling, payloads, bundles)

        payloads = scratch.store(
            indexed_df.mapInArrow(partial(_route_rows, routing_bc), _PAYLOAD_SCHEMA)
        )
        routed = payloads.filter(isnotnull("crew"))
        # Traversal needs a fraction of the memory per row that training does, so a task can take more rows.
        salt_counts = routed.groupBy("crew").agg(
            ceil(F.sum("n_rows") / (4 * self.rows_per_task)).alias("n_shares")
        )
        routed = left_join_lookup(routed, broadcast(salt_counts), ["crew"])
        routed = routed.withColumn("share", pmod(xxhash64("first_id"), col("n_shares")))
        salted_keys = broadcast(
            routed.select("crew", "share").distinct().toDF("own_crew", "own_share")
        )
        bundles = self.bundles.join(salted_keys, col("crew") == col("own_crew")).select(
            *salted_keys.columns, *_TRAVERSAL_COLUMNS
        )
        sides = ((routed, ["crew", "share"]), (bundles, salted_keys.columns))
        routed, bundles = (
            repartition_by_key(side, *key).groupBy(*key) for side, key in sides
        )
        upper_sums = payloads.filter(isnull("crew")).mapInArrow(
            _decode_upper_leaf_sums, schema
        )
        return upper_sums.union(
            routed.cogroup(bundles).applyInArrow(score_group, schema)
        )
