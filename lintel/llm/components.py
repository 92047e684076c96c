"""Connected components of a graph with integer node ids.

Results are DataFrames that map each ``id`` to its ``root``, the smallest id in its component. Root nodes are omitted.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, when

from lintel.llm.frames import skew_join
from lintel.session import ScratchDir

EDGE_SCHEMA = "id long, root long"


def compress_edges(left: np.ndarray, right: np.ndarray) -> dict[str, np.ndarray]:
    """Rewrite the edges so that each node points directly to the smallest id in its component."""
    ids, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    root = np.arange(len(ids))
    while endpoints.size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while (root[root] != root).any():
            root = root[root]
        endpoints = root[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_non_root = ids[root] != ids
    return {"id": ids[is_non_root], "root": ids[root][is_non_root]}


def _compress_edge_batches(
    at_once: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for first_batch in batches:
        buffer, n_edges = [first_batch], len(first_batch)
        while n_edges < at_once and (batch := next(batches, None)) is not None:
            buffer.append(batch)
            n_edges += len(batch)
        yield pa.record_batch(
            compress_edges(
                *(column.to_numpy() for column in pa.concat_batches(buffer).columns)
            )
        )


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.union(edges.select("root", "id"))


def _has_converged(edges: DataFrame) -> bool:
    """Check whether every node with a smaller neighbour has exactly one edge."""
    nodes = (
        _symmetrize_edges(edges)
        .groupBy("id")
        .agg(F.min("root").alias("least"), count("*").alias("links"))
    )
    return nodes.filter("least < id AND links > 1").count() == 0


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace the lower endpoint of each edge with that endpoint's smallest neighbour, if it has a smaller one."""
    min_neighbours = edges.groupBy(col("id").alias("root")).agg(
        F.min("root").alias("least")
    )
    return skew_join(edges, min_neighbours, "root", "left").select(
        "id", coalesce("least", "root").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of those neighbours."""
    min_neighbours = edges.groupBy("id").agg(F.min("root").alias("least"))
    source_id = when(col("root") == col("least"), col("id")).otherwise(col("root"))
    return skew_join(edges, min_neighbours, "id").select(
        source_id.alias("id"), col("least").alias("root")
    )


def connected_components(
    edges: DataFrame, scratch: ScratchDir, edges_per_chunk: int = 1_000_000
) -> DataFrame:
    """Compute the connected components of ``edges``, a materialized DataFrame with two id columns.

    Alternates large-star and small-star steps (Kiveris et al., 2014), which converge in few iterations even on
    long chains. In each iteration, every task also compresses its local edges, ``edges_per_chunk`` at a time.
    """
    next_edges = edges.toDF("id", "root")
    while True:
        edges = scratch.store(
            next_edges.hint("rebalance", "root").mapInArrow(
                partial(_compress_edge_batches, edges_per_chunk), EDGE_SCHEMA
            )
        )
        if _has_converged(edges):
            return edges
        next_edges = _small_star(_large_star(edges))


def merge_components(first: DataFrame, second: DataFrame) -> DataFrame:
    """Merge the components in ``first`` using ``second``, the components of their roots and any additional ids."""
    joined = skew_join(first, second.toDF("root", "onward"), "root", "left")
    return joined.select("id", coalesce("onward", "root").alias("root")).union(second)
