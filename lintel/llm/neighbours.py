"""Maximum inner product search using multi-probe p-stable locality-sensitive hashing (LSH).

An extra coordinate maps all vectors onto a sphere, where maximising the inner product is equivalent to
minimising the distance (Neyshabur and Srebro, 2015). Each table's buckets are hash-partitioned into cells. A query
is shuffled only to the cells of the buckets it probes and scored exactly against their vectors, then the candidates
from all tables are merged. Skewed cells are split into tiles, so bucket sizes are never capped.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    array_max,
    array_min,
    avg,
    broadcast,
    col,
    desc,
    lit,
    row_number,
    size,
    sqrt,
    when,
    xxhash64,
    zeroifnull,
)

from lintel.functions.arrays import list_array, concat_ranges, find_run_offsets
from lintel.llm.pstable import Tables, tune_lsh_tables
from lintel.llm.texts import flatten
from lintel.llm.tiles import compute_tile_grids, tiled
from lintel.operators.joins import repartition_by_key, union_all
from lintel.session import ScratchDir, materialize

_CANDIDATE_SCHEMA = "query_id long, vec_id long, score double"
# Target number of indexed vector components and of queries per tile.
_TILE_COMPONENTS, _TILE_QUERIES = 4_000_000, 4096
_ROW_BATCH_SIZE = 1024
# Each hash table shuffles all vectors. Tables run in groups to limit disk usage to about this many components, or one table.
_SHUFFLED_COMPONENTS = 10**10


@dataclass(frozen=True)
class SearchConfig:
    """Search settings. Hashes per table and probes are tuned until ``tuning_queries`` queries reach ``recall``.

    The tuning queries are sampled by a hash of their id, and their ground truth comes from an exact search.
    """

    neighbours: int = 20
    tables: int = 12
    max_probes: int = 128
    recall: float = 0.96
    tuning_queries: int = 200


def _filter_valid_vectors(rows: DataFrame) -> DataFrame:
    vector = col("embedding")
    max_value = array_max(vector)
    min_value = array_min(vector)
    # Spark orders NaN above every number, and array_contains returns null if there is no match and an element is null.
    is_finite = (max_value < math.inf) & ~array_contains(vector, -math.inf)
    valid_df = rows.filter(
        col("vec_id").isNotNull() & is_finite & ((max_value > 0) | (min_value < 0))
    )
    return valid_df.select(
        col("vec_id").cast("long").alias("id"), vector.alias("vector")
    )


@dataclass(frozen=True)
class _VectorSpace:
    n_vectors: int
    dimension: int
    radius: float

    def matrix(self, vectors: pa.ListArray) -> np.ndarray:
        """Return a matrix with one row per vector, preserving single precision if the input uses it."""
        sizes = pc.list_value_length(vectors).to_numpy()
        values = pc.list_flatten(vectors).to_numpy()
        matrix = np.zeros(
            (len(sizes), sizes.max(initial=self.dimension)),
            np.result_type(values, np.float32),
        )
        matrix[np.arange(matrix.shape[1]) < sizes[:, None]] = values
        return matrix[:, : self.dimension]

    def unpacked(self, vectors: pa.ChunkedArray) -> np.ndarray:
        """Deserialize ``matrix`` rows, which are shuffled as binary to avoid per-element overhead in Spark."""
        data, offsets = flatten(vectors.combine_chunks())
        return data.view(f"f{offsets[1] // self.dimension}").reshape(-1, self.dimension)

    def in_unit_ball(
        self, matrix: np.ndarray, is_query: bool, dtype: type = np.float64
    ) -> np.ndarray:
        scale = (
            np.linalg.norm(matrix.astype(float), axis=1, keepdims=True)
            if is_query
            else np.float64(self.radius)
        )
        return np.divide(matrix, scale.clip(1e-300), out=np.empty(matrix.shape, dtype))

    def on_sphere(self, matrix: np.ndarray, is_query: bool) -> np.ndarray:
        points = self.in_unit_ball(matrix, is_query)
        return np.column_stack([points, np.sqrt((1 - (points**2).sum(axis=1)).clip(0))])


def _assign_cells(
    rows: DataFrame, asks: bool, space: _VectorSpace, tables: Tables
) -> DataFrame:
    """Return one row, with its buckets, per cell that a vector hashes to or, if ``asks``, that a query probes."""
    cells_per_table = space.n_vectors * space.dimension // _TILE_COMPONENTS + 1

    def assign_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        matrix = space.matrix(batch["vector"])
        points = space.on_sphere(matrix, asks)
        buckets = (
            tables.probed_buckets(points) if asks else tables.buckets(points)[..., None]
        )
        row_idx, table_idx, _ = np.indices(buckets.shape).reshape(3, -1)
        cell_ids = table_idx * cells_per_table + buckets.ravel() % cells_per_table
        order = np.lexsort((cell_ids, row_idx))
        group_offsets = find_run_offsets(row_idx[order], cell_ids[order])
        first_idx = order[group_offsets[:-1]]
        serialized = pa.record_batch(
            {"id": batch["id"], "vector": [vector.tobytes() for vector in matrix]}
        )
        assigned = serialized.take(row_idx[first_idx]).append_column(
            "cell", pa.array(cell_ids[first_idx])
        )
        return assigned.append_column(
            "buckets", list_array(buckets.ravel()[order], group_offsets)
        )

    def assign_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _ROW_BATCH_SIZE):
                yield assign_batch(batch[start : start + _ROW_BATCH_SIZE])

    cells = rows.mapInArrow(
        assign_partition, "id long, vector binary, cell long, buckets array<long>"
    )
    return cells.withColumn("asks", lit(asks))


def _search_tile(tile: pa.Table, space: _VectorSpace, count: int) -> pa.Table:
    queries = tile.filter(tile["asks"])
    vectors = tile.filter(pc.invert(tile["asks"]))
    results = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
    if len(queries) and len(vectors):
        results += _top_k_in_buckets(queries, vectors, space, count)
    return pa.table(
        [np.concatenate(column) for column in zip(*results)],
        ["query_id", "vec_id", "score"],
    )


def _top_k_in_buckets(
    queries: pa.Table, vectors: pa.Table, space: _VectorSpace, count: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Prune candidates in single precision, then rerank those within rounding error of the top ``count``."""
    vectors = vectors.take(pc.sort_indices(pc.list_flatten(vectors["buckets"])))
    buckets = pc.list_flatten(vectors["buckets"]).to_numpy()
    ids = vectors["id"].to_numpy()
    matrix = space.unpacked(vectors["vector"])
    query_matrix = space.unpacked(queries["vector"]).astype(float)
    scaled = space.in_unit_ball(matrix, False, np.float32)
    unit_queries = space.in_unit_ball(query_matrix, True, np.float32)
    error_bound = (space.dimension + 2) * np.finfo(np.float32).eps
    query_rows = zip(
        queries["id"].to_numpy(),
        query_matrix,
        unit_queries,
        queries["buckets"].to_numpy(),
    )
    for query_id, query, unit_query, probed_buckets in query_rows:
        starts = np.searchsorted(buckets, probed_buckets)
        candidates = concat_ranges(
            starts, np.searchsorted(buckets, probed_buckets, "right") - starts
        )
        candidates = candidates[ids[candidates] != query_id]
        if len(candidates) > count:
            scores = scaled.take(candidates, axis=0) @ unit_query
            candidates = candidates[
                scores >= np.partition(scores, -count)[-count] - 2 * error_bound
            ]
        # Unlike a matrix product, einsum gives identical vectors identical scores regardless of row position.
        scores = np.einsum("ij,j->i", matrix[candidates].astype(float), query)
        top_k = np.lexsort((ids[candidates], -scores))[:count]
        yield np.full(len(top_k), query_id), ids[candidates[top_k]], scores[top_k]


def _find_candidates(
    cells: DataFrame, space: _VectorSpace, count: int, scratch: ScratchDir
) -> DataFrame:
    """Return the top ``count`` vectors for each query in each tile it probes."""
    weight = when(col("asks"), 1 / _TILE_QUERIES).otherwise(
        space.dimension / _TILE_COMPONENTS
    )
    tiles = repartition_by_key(
        tiled(cells, "cell", scratch.store(compute_tile_grids(cells, "cell", weight))),
        "tile",
    ).groupBy("tile")
    return scratch.store(
        tiles.applyInArrow(
            lambda tile: _search_tile(tile, space, count), _CANDIDATE_SCHEMA
        )
    )


def _search_top_k(
    vectors: DataFrame,
    queries: DataFrame,
    space: _VectorSpace,
    tables: Tables,
    count: int,
    scratch: ScratchDir,
) -> DataFrame:
    table_groups = tables.split(
        max(_SHUFFLED_COMPONENTS // (space.n_vectors * space.dimension + 1), 1)
    )
    cell_dfs = (
        _assign_cells(vectors, False, space, group).union(
            _assign_cells(queries, True, space, group)
        )
        for group in table_groups
    )
    candidates = union_all(
        _find_candidates(cells, space, count, scratch) for cells in cell_dfs
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    deduplicated = candidates.groupBy("query_id", "vec_id").agg(
        F.max("score").alias("score")
    )
    return deduplicated.select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    ).filter(col("rank") <= count)


def _fit_vector_space(vectors: DataFrame) -> _VectorSpace:
    norm = sqrt(aggregate("vector", lit(0.0), lambda acc, x: acc + F.pow(x, 2)))
    n_vectors, dimension, radius = vectors.agg(
        F.count("*"), F.max(size("vector")), F.max(norm)
    ).first()
    return _VectorSpace(n_vectors, dimension or 1, radius or 1.0)


def _tune_hash_tables(
    vectors: DataFrame,
    queries: DataFrame,
    space: _VectorSpace,
    config: SearchConfig,
    scratch: ScratchDir,
) -> Tables:
    exact_tables = Tables.one_bucket(space.dimension + 1)
    sample = scratch.store(queries.orderBy(xxhash64("id")).limit(config.tuning_queries))
    ground_truth = _search_top_k(
        vectors, sample, space, exact_tables, config.neighbours, scratch
    ).withColumnRenamed("vec_id", "id")
    pairs = vectors.join(broadcast(ground_truth), "id").join(
        broadcast(sample.toDF("query_id", "query")), "query_id"
    )
    pair_table = pairs.limit(config.tuning_queries * config.neighbours).toArrow()
    if not len(pair_table):
        return exact_tables
    query_points, neighbour_points = (
        space.on_sphere(space.matrix(pair_table[name]), name == "query")
        for name in ("query", "vector")
    )
    return tune_lsh_tables(
        query_points, neighbour_points, config.tables, config.max_probes, config.recall
    )


def _deduplicate_queries(queries: DataFrame) -> DataFrame:
    return (
        _filter_valid_vectors(queries)
        .groupBy("id")
        .agg(F.min("vector").alias("vector"))
    )


def find_nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Return each query's nearest vectors, excluding its own id, as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and ``embedding`` columns. The score is the exact inner product in double precision,
    with ties broken by the smaller id. Queries whose buckets contain too few vectors fall back to an exact search.

    Rows with a null id are dropped, as are vectors that are null, zero, or contain a null or non-finite value.
    Short vectors are zero-padded. A duplicate vector id is returned once, with its highest score, and a duplicate
    query id is searched once, with its minimum vector. Other columns are ignored. If either input is empty, so is
    the result.
    """
    with ScratchDir(vectors.sparkSession) as scratch:
        vectors, queries, count = (
            _filter_valid_vectors(vectors),
            scratch.store(_deduplicate_queries(queries)),
            config.neighbours,
        )
        space = _fit_vector_space(vectors)
        tables = _tune_hash_tables(vectors, queries, space, config, scratch)
        lsh_results = materialize(
            _search_top_k(vectors, queries, space, tables, count, scratch)
        )
        complete_ids = lsh_results.filter(
            col("rank") == min(count, space.n_vectors)
        ).select("query_id")
        if complete_ids.count() == queries.count():
            return lsh_results
        fallback_queries = queries.join(complete_ids.toDF("id"), "id", "left_anti")
        exact_results = materialize(
            _search_top_k(
                vectors,
                fallback_queries,
                space,
                Tables.one_bucket(space.dimension + 1),
                count,
                scratch,
            )
        )
        return lsh_results.join(complete_ids, "query_id", "left_semi").union(
            exact_results
        )


def recall(
    found: DataFrame, vectors: DataFrame, queries: DataFrame, neighbours: int = 20
) -> float | None:
    """Return the fraction of the queries' true nearest ``neighbours`` that are in ``found``, or None if none exist."""
    with ScratchDir(vectors.sparkSession) as scratch:
        vectors, queries = _filter_valid_vectors(vectors), scratch.store(
            _deduplicate_queries(queries)
        )
        space = _fit_vector_space(vectors)
        ground_truth = _search_top_k(
            vectors,
            queries,
            space,
            Tables.one_bucket(space.dimension + 1),
            neighbours,
            scratch,
        )
        hits = ground_truth.join(
            found.select("query_id", "vec_id", lit(1).alias("hit")),
            ["query_id", "vec_id"],
            "left",
        )
        return hits.agg(avg(zeroifnull("hit"))).first()[0]
