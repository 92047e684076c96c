"""Decision trees stored as a table with one row per node, so that tree size is not limited by memory.

Each tree is partitioned into subtrees that fit in a single task. The ``piece`` column identifies a subtree by its
root node ID. A child outside its parent's subtree is the root of a subtree in the next ``tier``. Leaves have no
``feature`` (-1) and no children. ``value`` is a node's mean residual stored as an integer, so that sums of leaf
values are exact regardless of summation order.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    col,
    count,
    explode,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from lintel.functions.arrays import mix64
from lintel.models.splitting import LEAF, OPEN, Branches, child_ids, leaf_values
from lintel.operators.joins import left_join_lookup, union_all
from lintel.session import ScratchDir, checkpoint, materialize

NODE_SCHEMA = """
    model int, tier int, piece long, node long, depth int, n_rows long, value long,
    feature int, threshold double, gain double, left long, right long"""

_TRAVERSAL_COLUMNS = ("node", "value", "feature", "threshold", "left", "right")
_TRAVERSAL_BATCH_SIZE = 50_000


def nodes_to_record_batch(nodes: np.ndarray, tier: int) -> pa.RecordBatch:
    """Convert nodes to a ``NODE_SCHEMA`` record batch, salting their IDs to make them unique across models."""
    is_leaf = nodes["feature"] == LEAF
    salt = mix64(nodes["model"])
    subtree_ids, node_ids, left, right = (
        (ids ^ salt).view(np.int64)
        for ids in (nodes["piece"], nodes["node"], *child_ids(nodes["node"]).T)
    )
    cols = {
        "model": nodes["model"],
        "tier": np.full(len(nodes), tier, np.int32),
        "piece": subtree_ids,
        "node": node_ids,
    }
    cols |= {
        "depth": nodes["depth"],
        "n_rows": nodes["n_rows"],
        "value": leaf_values(nodes),
    }
    cols["feature"] = nodes["feature"].astype(np.int32)
    split_cols = {
        "threshold": nodes["threshold"],
        "gain": nodes["gain"],
        "left": left,
        "right": right,
    }
    return pa.record_batch(
        cols
        | {name: pa.array(values, mask=is_leaf) for name, values in split_cols.items()}
    )


class Pieces(NamedTuple):
    """In-memory subtrees, sorted by node ``ids``. The roots of their child subtrees are included as open nodes."""

    ids: np.ndarray
    values: np.ndarray
    branches: Branches

    @classmethod
    def of(cls, nodes: pa.Table) -> "Pieces":
        local_nodes = nodes["node"].to_numpy()
        child_nodes = [nodes[side].drop_null().to_numpy() for side in ("left", "right")]
        ids, indices = np.unique(
            np.concatenate([local_nodes, *child_nodes]), return_inverse=True
        )
        local_nodes, child_nodes = indices[: len(local_nodes)], indices[
            len(local_nodes) :
        ].reshape(2, -1)
        feature = np.full(len(ids), OPEN)
        values = np.zeros(len(ids), np.int64)
        threshold = np.zeros(len(ids))
        children = np.zeros((len(ids), 2), np.int64)
        feature[local_nodes], values[local_nodes], threshold[local_nodes] = (
            nodes[c].to_numpy() for c in ("feature", "value", "threshold")
        )
        children[local_nodes[feature[local_nodes] >= 0]] = child_nodes.T
        return cls(ids, values, Branches(feature, threshold, children))

    def sum_of_leaves(self, roots: np.ndarray, features: np.ndarray) -> np.ndarray:
        """Return each input row's sum of leaf values over the trees at ``roots``, which must be fully loaded."""
        n_rows = features.shape[1]
        roots = np.searchsorted(self.ids, roots)
        totals = np.zeros(n_rows, np.int64)
        batch_size = max(1, _TRAVERSAL_BATCH_SIZE // max(n_rows, 1))
        for batch in np.split(roots, range(batch_size, len(roots), batch_size)):
            leaf_idx = self.branches.walk(
                features, np.tile(np.arange(n_rows), len(batch)), batch.repeat(n_rows)
            )
            totals += self.values.take(leaf_idx).reshape(len(batch), n_rows).sum(axis=0)
        return totals

    def move(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        """Advance each row's ``node`` as far as these subtrees allow, and set its ``value`` if it reaches a leaf."""
        features = np.ascontiguousarray(
            batch["features"].flatten().to_numpy().reshape(len(batch), -1).T
        )
        node = batch["node"].to_numpy().copy()
        value = np.ma.masked_all(len(batch), np.int64)
        start_idx = np.searchsorted(self.ids, node)
        matched_rows = np.flatnonzero(
            start_idx < np.searchsorted(self.ids, node, "right")
        )
        end_idx = self.branches.walk(features, matched_rows, start_idx[matched_rows])
        node[matched_rows] = self.ids[end_idx]
        value[matched_rows] = np.ma.array(
            self.values[end_idx], mask=self.branches.feature[end_idx] == OPEN
        )
        updated_cols = {"node": node, "value": pa.array(value.data, mask=value.mask)}
        return pa.record_batch(
            dict(zip(batch.column_names, batch.columns)) | updated_cols
        )


def with_summed_values(
    df: DataFrame,
    output_col: str,
    features: Sequence[Column],
    value_fn: Callable[[DataFrame, ScratchDir], DataFrame],
) -> DataFrame:
    """Add ``output_col`` with the per-row sum of the values returned by ``value_fn``.

    ``value_fn`` maps a DataFrame of ``id`` and ``features`` to a DataFrame of ``id`` and ``value``.
    """
    indexed_df = df.select(struct("*").alias("row"), array(*features).alias("features"))
    indexed_df = checkpoint(indexed_df.withColumn("id", monotonically_increasing_id()))
    with ScratchDir(df.sparkSession) as scratch:
        values_df = value_fn(indexed_df.select("id", "features"), scratch)
        sums_df = materialize(
            values_df.groupBy("id").agg(F.sum("value").alias("value"))
        )
    output_row = col("row").withField(output_col, col("value")).alias("row")
    return indexed_df.join(sums_df, "id").select(output_row).select("row.*")


@dataclass(frozen=True)
class NodeTable:
    """A stored ``NODE_SCHEMA`` table and its node count per tier.

    The top tiers are broadcast, up to a total of ``max_broadcast`` nodes. For the remaining tiers, input rows are
    shuffled to the subtrees they reach, with at most about ``rows_per_task`` rows per task.
    """

    rows: DataFrame
    tier_sizes: Sequence[int]
    max_broadcast: int
    rows_per_task: int

    @cached_property
    def _shared_tiers(self) -> int:
        return sum(size <= self.max_broadcast for size in accumulate(self.tier_sizes))

    @cached_property
    def _top(self) -> tuple[Broadcast, np.ndarray]:
        """The broadcast variable holding the top tiers, and the IDs of the tree roots in them."""
        nodes = (
            self.rows.filter(col("tier") < self._shared_tiers)
            .select("depth", *_TRAVERSAL_COLUMNS)
            .toArrow()
        )
        roots = nodes["node"].to_numpy()[nodes["depth"].to_numpy() == 0]
        subtrees = Pieces.of(nodes)
        return (
            self.rows.sparkSession.sparkContext.broadcast(
                (subtrees.ids, subtrees.values, *subtrees.branches)
            ),
            roots,
        )

    def roots(self) -> DataFrame:
        """Return the ``model`` and ``node`` of each tree's root."""
        return self.rows.filter("depth = 0").select("model", "node")

    def with_leaf_sum(
        self, df: DataFrame, output_col: str, features: Sequence[Column]
    ) -> DataFrame:
        """Add ``output_col`` with each row's sum of leaf values over all trees. ``features`` must not be null."""
        if self._shared_tiers == len(self.tier_sizes):
            top_tiers, roots = self._top

            def sum_leaf_values(*cols: pa.Array) -> pa.Array:
                return pa.array(
                    _unpack_subtrees(top_tiers).sum_of_leaves(
                        roots, np.array([c.to_numpy() for c in cols])
                    )
                )

            return df.withColumn(
                output_col, arrow_udf(sum_leaf_values, "long")(*features)
            )

        def traverse_all_trees(indexed_df: DataFrame, scratch: ScratchDir) -> DataFrame:
            roots = [
                node for _, node in self.roots().collect()
            ]  # Collects only one row per tree.
            return self.leaves(
                indexed_df.withColumn("node", explode(lit(roots))), scratch
            )

        return with_summed_values(df, output_col, features, traverse_all_trees)

    def leaves(self, df: DataFrame, scratch: ScratchDir) -> DataFrame:
        """Replace each row's ``features`` array and root ``node`` with the ``value`` of the leaf it reaches."""
        top_tiers, _ = self._top
        df = df.withColumns(
            {"node": col("node").cast("long"), "value": lit(None).cast("long")}
        )
        schema, finished_dfs = df.schema.toNullable(), []

        def traverse_subtree(rows: pa.Table, nodes: pa.Table) -> pa.Table:
            rows = rows.drop_columns("share")
            subtree = Pieces.of(nodes)
            return (
                pa.Table.from_batches(map(subtree.move, rows.to_batches()))
                if len(rows)
                else rows
            )

        df = df.mapInArrow(
            lambda batches: map(_unpack_subtrees(top_tiers).move, batches), schema
        )
        for tier in range(self._shared_tiers, len(self.tier_sizes)):
            df = scratch.store(
                df.withColumn("features", when(isnull("value"), col("features")))
            )
            finished_dfs.append(df.filter(isnotnull("value")))
            pending_df, subtrees_df = self._shared_out(
                df.filter(isnull("value")), tier, scratch
            )
            cogrouped = pending_df.groupBy("node", "share").cogroup(
                subtrees_df.groupBy("piece", "share")
            )
            df = cogrouped.applyInArrow(traverse_subtree, schema)
        return union_all([*finished_dfs, df]).drop("features", "node")

    def _shared_out(
        self, pending_df: DataFrame, tier: int, scratch: ScratchDir
    ) -> tuple[DataFrame, DataFrame]:
        """Salt the pending rows with a ``share`` column to limit skew, and replicate each subtree per salt value."""
        n_salts = ceil(count("*") / self.rows_per_task).alias("n_shares")
        counts_df = scratch.store(pending_df.groupBy("node").agg(n_salts))
        salt = pmod(
            xxhash64(*pending_df.drop("features", "value").columns), col("n_shares")
        )
        subtrees_df = self.rows.filter(col("tier") == tier).join(
            counts_df.withColumnRenamed("node", "piece"), "piece"
        )
        all_salts = explode(sequence(lit(0).cast("long"), col("n_shares") - 1)).alias(
            "share"
        )
        pending_df = (
            left_join_lookup(pending_df, counts_df, ["node"])
            .withColumn("share", salt)
            .drop("n_shares")
        )
        return pending_df, subtrees_df.select("piece", *_TRAVERSAL_COLUMNS, all_salts)


def _unpack_subtrees(top_tiers: Broadcast) -> Pieces:
    ids, values, *branches = top_tiers.value
    return Pieces(ids, values, Branches(*branches))
