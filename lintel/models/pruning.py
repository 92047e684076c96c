"""Cost-complexity pruning (Breiman et al., 1984) of a node table, for many configurations at once.

A subtree's net gain (the ``worth`` column) is the reduction in squared error from its splits, minus a penalty for
each leaf they add. A node keeps its split only if its net gain is positive. Net gain is aggregated bottom-up, one
tier at a time: a single task handles each stored subtree (``piece``), and a join passes the result at its root to
the parent subtree.
"""

from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode

from lintel.functions.arrays import mix64, find_run_offsets
from lintel.models.nodes import NODE_SCHEMA, Pieces
from lintel.models.splitting import LEAF
from lintel.operators.joins import repartition_by_key, union_all
from lintel.session import ScratchDir
from lintel.sources.tables import create_local_df

_PRUNED_NODE_SCHEMA = f"{NODE_SCHEMA}, worth double, grown_node long"


def _prune_subtree(
    cuts: np.ndarray, sources: np.ndarray, nodes: pa.Table, below: pa.Table
) -> pa.Table:
    """Return a pruned copy of one subtree for each pruning config in ``cuts`` that applies to its tree.

    ``below`` holds the net gain of its child subtrees for each config.
    """
    cuts, nodes = cuts[sources == nodes["model"][0].as_py()], nodes.sort_by("depth")
    subtree = Pieces.of(nodes)
    node_idx = np.searchsorted(subtree.ids, nodes["node"].to_numpy())
    children = subtree.branches.children
    depth, n_rows, gain = (
        nodes[name].to_numpy()[:, None] for name in ("depth", "n_rows", "gain")
    )
    can_split = (
        ~np.isnan(gain) & (depth < cuts["max_depth"]) & (n_rows >= cuts["min_split"])
    )
    levels = [slice(*bounds) for bounds in pairwise(find_run_offsets(depth[:, 0]))]

    net_gain = np.zeros((len(subtree.ids), len(cuts)))
    child_roots = np.searchsorted(subtree.ids, below["grown_node"].to_numpy())
    net_gain[child_roots, np.searchsorted(cuts["model"], below["model"].to_numpy())] = (
        below["worth"].to_numpy()
    )
    for level in reversed(levels):
        split_net_gain = (
            gain[level]
            - cuts["leaf_price"]
            + net_gain[children[node_idx[level]]].sum(axis=1)
        )
        net_gain[node_idx[level]] = np.where(
            can_split[level] & (split_net_gain > 0), split_net_gain, 0
        )

    reachable = np.zeros(net_gain.shape, bool)
    reachable[node_idx[0]] = True
    for level in levels:
        splits = node_idx[level][~np.isnan(gain[level, 0])]
        reachable[children[splits]] = (reachable[splits] & (net_gain[splits] > 0))[
            :, None
        ]

    row_idx, config_idx = np.nonzero(reachable[node_idx])
    retained = nodes.take(row_idx)
    net_gain = net_gain[node_idx[row_idx], config_idx]
    model = cuts["model"][config_idx]
    columns = {
        name: retained[name].fill_null(0).to_numpy() for name in retained.column_names
    }
    columns |= {
        "worth": net_gain,
        "grown_node": columns["node"],
        "model": model.astype(np.int32),
    }
    columns["feature"] = np.where(net_gain > 0, columns["feature"], LEAF)
    for name in ("piece", "node", "left", "right"):
        columns[name] = columns[name] + mix64(model).view(np.int64)
    for name in ("threshold", "gain", "left", "right"):
        columns[name] = pa.array(columns[name], mask=net_gain == 0)
    return pa.table(columns)


def prune(
    trees_df: DataFrame,
    n_tiers: int,
    cuts: np.ndarray,
    sources: np.ndarray,
    scratch: ScratchDir,
) -> DataFrame:
    """Return the smallest minimum-cost subtree for each pruning config in ``cuts``.

    ``sources`` identifies the model in ``trees_df`` that each config prunes. A config has its own ``model`` ID (in
    ascending order), a per-leaf penalty ``leaf_price``, and the ``max_depth`` and ``min_split`` that its tree would
    have been trained with. The result has schema ``NODE_SCHEMA`` and is backed by files in ``scratch``.
    """
    tier_dfs = [create_local_df(trees_df.sparkSession, [], _PRUNED_NODE_SCHEMA)]
    for tier in reversed(range(n_tiers)):
        nodes_df = trees_df.filter(col("tier") == tier)
        edges_df = nodes_df.select(
            col("piece").alias("above"),
            explode(array("left", "right")).alias("grown_node"),
        )
        child_gains_df = (
            tier_dfs[0]
            .filter("node = piece")
            .select("model", "grown_node", "worth")
            .join(edges_df, "grown_node")
        )
        cogrouped = (
            repartition_by_key(nodes_df, "piece")
            .groupBy("piece")
            .cogroup(repartition_by_key(child_gains_df, "above").groupBy("above"))
        )
        tier_dfs.insert(
            0,
            scratch.store(
                cogrouped.applyInArrow(
                    partial(_prune_subtree, cuts, sources), _PRUNED_NODE_SCHEMA
                )
            ),
        )

    reachable_dfs = tier_dfs[:1]
    for nodes_df in tier_dfs[1:-1]:
        children_df = reachable_dfs[-1].select(
            explode(array("left", "right")).alias("piece")
        )
        reachable_dfs.append(
            nodes_df.join(
                children_df.union(nodes_df.filter("depth = 0").select("piece")),
                "piece",
                "left_semi",
            )
        )
    return union_all(reachable_dfs).drop("worth", "grown_node")
