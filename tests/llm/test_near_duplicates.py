"""Test sketches, connected components and near-duplicate clusters against all-pairs comparison."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from lintel.llm import banding, jobs
from lintel.llm.banding import SKETCH_SCHEMA, Bands, cluster_by_similarity
from lintel.llm.components import connected_components
from lintel.llm.near_duplicates import drop_near_duplicates, cluster_near_duplicates
from lintel.llm.shingles import JaccardSimilarity, fast_sketches, min_hashes
from lintel.llm.tiles import compute_tile_grids, tiled
from lintel.session import ScratchDir
from lintel.sources.tables import create_local_df
from tests.duck import run_sql
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    classes_of,
    make_documents_df,
    apply_random_edits,
    preserves_clashing_columns,
    generate_text,
    find_connected_components,
    get_shingles,
    with_clashing_columns,
)
from tests.support import assert_rows, group_rows, collect_rows


@pytest.fixture
def scratch(spark):
    with ScratchDir(spark) as scratch_dir:
        yield scratch_dir


@pytest.mark.parametrize("sketch", [fast_sketches, min_hashes])
@pytest.mark.parametrize("size", [3, 60, 3000])
def test_sketches_estimate_similarity_as_accurately_as_independent_trials(sketch, size):
    def build_sketches(shift: int) -> np.ndarray:
        texts = [
            " ".join(f"{pair}-{word + shift}" for word in range(size))
            for pair in range(100)
        ]
        return sketch(JaccardSimilarity(1).sets(pa.array(texts)), 128)

    agreement = (build_sketches(0) == build_sketches(size // 3)).mean(axis=1)
    assert agreement.mean() == pytest.approx(
        0.5, abs=0.015
    ) and agreement.std() < 1.2 * np.sqrt(0.25 / 128)
    assert not (build_sketches(0) == build_sketches(size)).any()


def test_tuning_selects_widest_bands_that_meet_recall_target():
    assert Bands.tuned(JaccardSimilarity(3, 85), 256, 1e-4) == Bands(count=32, width=8)
    with pytest.raises(ValueError, match="misses"):
        Bands.tuned(JaccardSimilarity(5, 10), 8, 1e-4)


@pytest.mark.parametrize("links_at_once", [20, 1000])
def test_connected_components_handles_long_chains_and_hubs_across_partitions(
    spark, configure, scratch, links_at_once
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng = random.Random(4)
    chain = rng.sample(range(-100, 200), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(500, 600)),
        (700, 700),
        (801, 800),
        (801, 800),
    ]
    roots = find_connected_components({node for edge in edges for node in edge}, edges)
    expected = [
        {"id": node, "root": root} for node, root in roots.items() if node != root
    ]
    assert_rows(
        connected_components(
            spark.createDataFrame(edges, "a long, b long"), scratch, links_at_once
        ),
        expected,
    )


def test_small_edge_list_is_distributed_across_tasks(spark, configure, scratch):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    components_df = connected_components(
        spark.range(100).select(col("id") + 100, "id"), scratch
    )
    assert_rows(
        components_df, [{"id": root + 100, "root": root} for root in range(100)]
    )
    assert len(components_df.inputFiles()) > 1


def test_tiles_have_bounded_size_and_cover_each_pair_once(spark):
    df = spark.range(400).withColumns(
        {"key": (col("id") < 390).cast("long"), "asks": col("id") % 3 == 0}
    )
    tiles = group_rows(
        collect_rows(tiled(df, "key", compute_tile_grids(df, "key", lit(1 / 20)))),
        lambda row: str(row["tile"]),
    )
    pairs = [
        (a["id"], b["id"])
        for tile in tiles.values()
        for a in tile
        for b in tile
        if a["asks"] and not b["asks"]
    ]

    assert max(map(len, tiles.values())) < 70
    assert sorted(pairs) == [
        (a, b)
        for a in range(0, 400, 3)
        for b in range(400)
        if b % 3 and (a < 390) == (b < 390)
    ]


def assert_clusters_in_one_bucket(spark, scratch, texts: list[str]) -> None:
    shingles = {doc_id: get_shingles(text, 5) for doc_id, text in enumerate(texts)}
    rows = (
        {
            "id": i,
            "text": text,
            "n_shingles": len(shingles[i]),
            "print_high": 0,
            "print_low": i,
            "buckets": [7],
        }
        for i, text in enumerate(texts)
    )
    sketches_df = create_local_df(spark, rows, f"id long, text string, {SKETCH_SCHEMA}")
    expected = [
        {"id": doc_id, "root": root}
        for doc_id, root in classes_of(shingles, 80).items()
        if doc_id != root
    ]
    assert_rows(
        cluster_by_similarity(sketches_df, lambda df: df, JaccardSimilarity(), scratch),
        expected,
    )


@pytest.mark.parametrize("crowd_tiles", [3, 32])
def test_skewed_bucket_with_dissimilar_leader_loses_no_edges(
    spark, scratch, monkeypatch, crowd_tiles
):
    monkeypatch.setattr(banding, "_TILE_TEXTS", 8)
    monkeypatch.setattr(banding, "_CROWD_TILES", crowd_tiles)
    rng = random.Random(5)
    base_texts = [generate_text(rng, 60) for _ in range(12)]
    texts = [
        generate_text(rng, 60),
        *(
            apply_random_edits(rng, rng.choice(base_texts), rng.randrange(3))
            for _ in range(80)
        ),
    ]
    assert_clusters_in_one_bucket(spark, scratch, texts)


def test_skewed_bucket_of_template_pages_and_near_duplicates_avoids_all_pairs_comparison(
    spark, scratch, monkeypatch
):
    row_counts = []

    def tiled_spy(*args):
        tiles_df = tiled(*args)
        row_counts.append(tiles_df.count())
        return tiles_df

    monkeypatch.setattr(banding, "_TILE_TEXTS", 20)
    monkeypatch.setattr(banding, "tiled", tiled_spy)
    rng = random.Random(16)
    template = generate_text(rng, 60)
    original = generate_text(rng, 150)
    pages = [f"{template} {generate_text(rng, 40)}" for _ in range(500)]
    assert_clusters_in_one_bucket(
        spark,
        scratch,
        [*pages, *(apply_random_edits(rng, original, 1) for _ in range(500))],
    )
    assert sum(row_counts) < 1000


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    """Return near-threshold variants, a chain of cumulative edits, many duplicates, very long texts and edge cases."""
    rng = random.Random(6)
    base_texts = [generate_text(rng, size) for size in (20, 60, 100, 100, 300)]
    variants = [
        apply_random_edits(rng, rng.choice(base_texts), rng.randrange(5))
        for _ in range(150)
    ]
    chain = [generate_text(rng, 100)]
    for _ in range(30):
        chain.append(apply_random_edits(rng, chain[-1], 2))
    words = generate_text(rng, 22).split()
    long_text = generate_text(rng, 20_000)
    at_threshold = [" ".join(words), " ".join(words[:19]), " ".join(words[4:])]
    texts = [
        *variants,
        *chain,
        *at_threshold,
        *[base_texts[1].upper()] * 60,
        long_text,
        apply_random_edits(rng, long_text, 50),
        *EDGE_CASE_TEXTS * 2,
    ]
    rng.shuffle(texts)
    return texts


def test_clusters_match_all_pairs_comparison(spark, texts):
    shingles = {doc_id: get_shingles(text, 3) for doc_id, text in enumerate(texts)}
    expected = [
        {
            "doc_id": doc_id,
            "n_shingles": len(shingles[doc_id]),
            "component_id": root,
            "kept": doc_id == root,
        }
        for doc_id, root in classes_of(shingles, 85).items()
    ]
    assert_rows(
        cluster_near_duplicates(
            make_documents_df(spark, texts), JaccardSimilarity(3, 85)
        ),
        expected,
    )


def test_deduplication_keeps_one_row_per_cluster(spark, texts):
    roots = set(
        classes_of(
            {doc_id: get_shingles(text, 5) for doc_id, text in enumerate(texts)}, 80
        ).values()
    )
    dissimilar_rows = [
        {"doc_id": None, "text": "no id"},
        {"doc_id": 0, "text": "the same id"},
    ]
    docs_df = make_documents_df(
        spark,
        [
            *texts,
            *dissimilar_rows,
            *({"doc_id": doc_id, "text": texts[0]} for doc_id in (0, None)),
        ],
    )
    deduplicated_rows = collect_rows(
        drop_near_duplicates(with_clashing_columns(docs_df))
    )

    assert_rows(
        deduplicated_rows,
        [
            *dissimilar_rows,
            *({"doc_id": doc_id, "text": texts[doc_id]} for doc_id in roots),
        ],
    )
    assert preserves_clashing_columns(deduplicated_rows)


def test_clusters_rows_with_duplicate_or_null_ids(spark):
    rows = [
        (7, "a b", 7, True),
        (7, "a b", 7, False),
        (None, "A B", 7, False),
        (None, "d", None, True),
    ]
    clusters_df = cluster_near_duplicates(
        make_documents_df(spark, [{"doc_id": row[0], "text": row[1]} for row in rows])
    )
    assert_rows(
        clusters_df,
        [
            {"doc_id": doc_id, "component_id": root, "kept": kept}
            for doc_id, _, root, kept in rows
        ],
    )


def test_sample_document_clusters_match_sql_reference(spark, sample_dir):
    assert_rows(
        jobs.duplicate_classes(spark, sample_dir),
        run_sql("duplicate_classes", sample_dir),
    )


def test_empty_input_returns_no_clusters(spark):
    assert not collect_rows(cluster_near_duplicates(make_documents_df(spark, [])))
