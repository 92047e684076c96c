"""Test nearest-neighbour search against a brute-force reference."""

from itertools import combinations

import numpy as np
import pytest

from lintel.llm import jobs, neighbours
from lintel.llm.neighbours import SearchConfig, find_nearest_neighbours, recall
from lintel.llm.pstable import generate_perturbations, tune_lsh_tables
from lintel.llm.tables import SCHEMAS
from lintel.sources.tables import create_local_df
from tests.llm.support import with_clashing_columns
from tests.support import INF, NAN, group_rows, load, collect_rows


def make_embeddings_df(spark, vectors):
    rows = ({"vec_id": vec_id, "embedding": vector} for vec_id, vector in vectors)
    return with_clashing_columns(create_local_df(spark, rows, SCHEMAS["embeddings"]))


def validate_and_compute_recall(results: list[dict], vectors: dict[int, list]) -> float:
    """Validate all ranks and scores, then return recall@20 for the query ids (multiples of 20)."""
    ids = list(vectors)
    matrix = np.array(list(vectors.values()), np.float64)
    rows_by_query = group_rows(
        sorted(results, key=lambda row: row["rank"]), lambda row: row["query_id"]
    )
    hits = []
    assert set(rows_by_query) == {vec_id for vec_id in ids if vec_id % 20 == 0}
    for query_id, rows in rows_by_query.items():
        scores = {
            vec_id: score
            for vec_id, score in zip(ids, (matrix * vectors[query_id]).sum(axis=1))
            if vec_id != query_id
        }
        assert [row["rank"] for row in rows] == list(range(1, 21))
        assert [row["score"] for row in rows] == pytest.approx(
            [scores[row["vec_id"]] for row in rows], abs=1e-12
        )
        assert rows == sorted(rows, key=lambda row: (-row["score"], row["vec_id"]))
        nearest_ids = sorted(scores, key=lambda vec_id: (-scores[vec_id], vec_id))[:20]
        hits += [row["vec_id"] in nearest_ids for row in rows]
    return np.mean(hits)


def test_probes_are_ordered_by_expected_distance():
    boundary_distances = np.sort(np.random.default_rng(0).random((200_000, 3)) / 2)
    cost = np.mean(
        np.hstack([boundary_distances, 1 - boundary_distances[:, ::-1]]) ** 2, axis=0
    )
    valid_sets = [
        s
        for size in range(4)
        for s in combinations(range(6), size)
        if not any(5 - boundary in s for boundary in s)
    ]
    expected = sorted(cost[list(perturbation)].sum() for perturbation in valid_sets)
    assert generate_perturbations(3, 100) @ cost == pytest.approx(expected, abs=0.005)


def test_tuned_lsh_tables_prune_most_candidates_when_neighbours_are_close():
    rng = np.random.default_rng(1)
    points = rng.normal(size=(2000, 32))
    queries = points[:400] + 0.3 * rng.normal(size=(400, 32))
    tables = tune_lsh_tables(
        queries[:200], points[:200], tables=8, max_probes=32, recall=0.96
    )
    probed_buckets = tables.probed_buckets(queries[200:])
    buckets = tables.buckets(points)
    is_candidate = np.array(
        [(buckets[..., None] == probes).any(axis=(1, 2)) for probes in probed_buckets]
    )
    assert is_candidate.diagonal(200).mean() >= 0.9 and is_candidate.mean() < 0.05


def test_recall_on_sample_embeddings(spark, sample_dir):
    vectors = {
        row["vec_id"]: row["embedding"]
        for row in load(sample_dir, "embeddings")
        if row["embedding"]
    }
    assert (
        validate_and_compute_recall(
            collect_rows(jobs.embedding_neighbours(spark, sample_dir)), vectors
        )
        >= 0.9
    )


def test_recall_with_varying_norms_and_duplicate_vectors_across_many_tiles(
    spark, monkeypatch
):
    monkeypatch.setattr(neighbours, "_TILE_COMPONENTS", 16 * 300)
    monkeypatch.setattr(neighbours, "_TILE_QUERIES", 40)
    monkeypatch.setattr(neighbours, "_SHUFFLED_COMPONENTS", 16 * 1500 * 8)
    rng = np.random.default_rng(2)
    matrix = (rng.normal(size=(1500, 16)) * rng.lognormal(0, 0.3, (1500, 1))).astype(
        np.float32
    )
    matrix[::3] = matrix[0]
    vectors = dict(enumerate(matrix.tolist()))
    embeddings_df = make_embeddings_df(spark, vectors.items())
    queries_df = embeddings_df.filter("vec_id % 20 = 0")
    result_df = find_nearest_neighbours(
        embeddings_df, queries_df, SearchConfig(tuning_queries=50)
    )
    assert (
        0.9
        <= recall(result_df, embeddings_df, queries_df)
        == pytest.approx(validate_and_compute_recall(collect_rows(result_df), vectors))
    )


def test_returns_all_candidates_when_fewer_than_k_and_skips_invalid_vectors(spark):
    valid = [
        (1, [1.0, 0.0]),
        (2, [3.0, 4.0]),
        (2, [3.0, 4.0]),
        (3, [3.0]),
        (4, [-1.0, 2.0]),
    ]
    invalid = [
        (5, None),
        (6, []),
        (7, [0.0, -0.0]),
        (8, [1.0, None]),
        (9, [NAN, 1.0]),
        (10, [INF, 1.0]),
        (None, [9.0]),
    ]
    embeddings_df = make_embeddings_df(spark, valid + invalid)
    result_df = find_nearest_neighbours(
        embeddings_df, embeddings_df.filter("vec_id IS NULL OR vec_id NOT IN (3, 4)")
    )
    assert sorted(tuple(row.values()) for row in collect_rows(result_df)) == [
        *[(1, 1, 2, 3.0), (1, 2, 3, 3.0), (1, 3, 4, -1.0)],
        *[(2, 1, 3, 9.0), (2, 2, 4, 5.0), (2, 3, 1, 3.0)],
    ]


def test_empty_embeddings_or_queries_return_no_neighbours(spark):
    empty_df = make_embeddings_df(spark, [])
    single_row_df = make_embeddings_df(spark, [(1, [1.0, 2.0])])
    assert not collect_rows(
        find_nearest_neighbours(empty_df, single_row_df)
    ) and not collect_rows(find_nearest_neighbours(single_row_df, empty_df))
