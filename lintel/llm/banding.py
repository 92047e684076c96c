"""Cluster similar texts from their sketches using LSH banding, exact verification and connected components.

Buckets are neither capped nor expanded into all pairs, yet any two similar texts that share a
bucket end up in the same cluster:

1. Texts with identical shingle sets are deduplicated by fingerprint.
2. Each bucket member is compared with the bucket's leader (its smallest id). This resolves most near-duplicates.
3. If a leader's candidates still span several clusters, those outside the largest cluster are compared with
   all the others, in bounded-size tiles that return only a spanning forest.

Step 3 is quadratic, so oversized candidate groups are pruned first. Pages built from one template are filtered out
because they share too few shingles with other clusters. Edited copies merge into one cluster after a few comparisons.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    lit,
    struct,
    when,
)

from lintel.functions.arrays import mix64, segment_ids, matrix_to_list_array
from lintel.llm.components import (
    EDGE_SCHEMA,
    connected_components,
    merge_components,
    compress_edges,
)
from lintel.llm.frames import skew_join
from lintel.llm.shingles import Sets, JaccardSimilarity
from lintel.llm.texts import map_texts, make_text_udf
from lintel.llm.tiles import compute_tile_grids, tiled
from lintel.operators.joins import union_all
from lintel.session import ScratchDir

SKETCH_SCHEMA = "n_shingles long, print_high long, print_low long, buckets array<long>"
# Each side of a tile holds about this many texts or shingles, whichever limit is reached first.
_TILE_TEXTS, _TILE_SHINGLES = 256, 500_000
# A candidate group is oversized if the members outside its largest cluster fill more than this many tiles.
_CROWD_TILES = 32
# Process the bands in several passes so that only part of their shuffle data is on disk at a time.
_BAND_PASSES = 3


@dataclass(frozen=True)
class Bands:
    count: int
    width: int

    @classmethod
    def tuned(
        cls, similarity: JaccardSimilarity, sketch_size: int, max_miss_rate: float
    ) -> "Bands":
        """Choose the widest bands (fewest false positives) that meet ``max_miss_rate`` at the similarity threshold."""
        for width in range(sketch_size, 0, -1):
            bands = cls(sketch_size // width, width)
            if bands.miss(similarity.percent / 100) <= max_miss_rate:
                return bands
        raise ValueError(
            f"A sketch of {sketch_size} values misses more than {max_miss_rate} of the similar pairs."
        )

    @property
    def size(self) -> int:
        return self.count * self.width

    def miss(self, jaccard: float) -> float:
        """Return the probability that two sets with this Jaccard similarity share no bucket."""
        return (1 - jaccard**self.width) ** self.count

    def columns(
        self, shingle_sets: Sets, sketch_fn: Callable[[Sets, int], np.ndarray]
    ) -> dict:
        """Compute the ``SKETCH_SCHEMA`` columns for ``shingle_sets``."""
        hashes = mix64(sketch_fn(shingle_sets, self.size) + mix64(np.arange(self.size)))
        buckets = hashes.reshape(-1, self.count, self.width).sum(axis=2).view(np.int64)
        high, low = shingle_sets.fingerprints().view(np.int64).T
        return {
            "n_shingles": shingle_sets.sizes,
            "print_high": high,
            "print_low": low,
            "buckets": matrix_to_list_array(buckets),
        }


def _find_exact_duplicates(sketches: DataFrame) -> DataFrame:
    groups = sketches.groupBy("print_high", col("print_low").alias("root_low"))
    roots = groups.agg(F.min("id").alias("root"), F.count("*").alias("size")).filter(
        "size > 1"
    )
    matches = skew_join(
        sketches.select("id", "print_high", "print_low"), roots, "print_high"
    )
    return matches.filter("print_low = root_low AND id != root").select("id", "root")


def _get_bucket_members(
    sketches: DataFrame, duplicates: DataFrame, turn: int
) -> DataFrame:
    """Pair bucket members with their leaders for the bands in pass ``turn``, excluding ``duplicates``."""
    n_bands = ceil(F.size("buckets") / _BAND_PASSES).cast("int")
    band_slice = sketches.select(
        "id", F.slice("buckets", turn * n_bands + 1, n_bands).alias("buckets")
    )
    # Avoid an anti-join: Spark would push it below the slice and shuffle all bands.
    members = (
        band_slice.join(duplicates, "id", "left")
        .filter("root IS NULL")
        .select("id", explode("buckets").alias("bucket"))
    )
    leaders = (
        members.groupBy("bucket")
        .agg(F.min("id").alias("leader"), F.count("*").alias("size"))
        .filter("size > 1")
    )
    return (
        skew_join(members, leaders, "bucket")
        .filter("id != leader")
        .select("id", "leader")
    )


def _compare_with_leaders(
    candidates: DataFrame, texts: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    def is_similar(candidate_texts: pa.Array, leader_texts: pa.Array) -> pa.Array:
        left = similarity.sets(candidate_texts)
        right = similarity.sets(leader_texts)
        return pa.array(
            similarity.holds(left.shared_pairwise(right), left.sizes, right.sizes)
        )

    leaders = texts.select(col("id").alias("leader"), col("text").alias("leading"))
    pairs = skew_join(skew_join(candidates, texts, "id"), leaders, "leader")
    return pairs.select(
        "id",
        "leader",
        "n_shingles",
        make_text_udf(is_similar, "boolean")("text", "leading").alias("alike"),
    )


def _find_unresolved_members(candidates: DataFrame, clusters: DataFrame) -> DataFrame:
    """Return candidates in multi-cluster groups with their ``root``. Those outside the largest add a probe row (``asks``)."""
    members = skew_join(
        candidates.select("id", "leader", "n_shingles"), clusters, "id", "left"
    )
    members = members.withColumn("root", coalesce("root", "id"))
    sizes_by_leader = members.groupBy("leader", "root").count().groupBy("leader")
    largest = sizes_by_leader.agg(
        F.max(struct("count", "root"))["root"].alias("largest"),
        F.count("*").alias("classes"),
    )
    probe_flags = when(col("root") == col("largest"), lit([False])).otherwise(
        lit([False, True])
    )
    unresolved = skew_join(members, largest.filter("classes > 1"), "leader")
    return unresolved.select(*members.columns, explode(probe_flags).alias("asks"))


def _filter_by_shingle_overlap(
    members: DataFrame, texts: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    """Keep ``members`` whose shingle overlap with all other clusters combined could meet the similarity threshold."""

    def explode_shingles(batch: pa.RecordBatch) -> dict:
        shingle_sets = similarity.sets(batch["text"])
        doc_keys = batch.select(["id", "root"]).take(segment_ids(shingle_sets.bounds))
        return {
            "id": doc_keys["id"],
            "root": doc_keys["root"],
            "shingle": shingle_sets.hashes.view(np.int64),
        }

    member_texts = texts.join(members.select("id", "root").distinct(), "id")
    shingles = map_texts(
        member_texts, explode_shingles, "id long, root long, shingle long"
    )
    shared_shingles = (
        shingles.groupBy("shingle")
        .agg((F.min("root") < F.max("root")).alias("is_shared"))
        .filter("is_shared")
    )
    overlap_counts = (
        skew_join(shingles, shared_shingles, "shingle").groupBy("id").count()
    )
    return skew_join(members, overlap_counts, "id").filter(
        100 * col("count") >= similarity.percent * col("n_shingles")
    )


def _find_edges_in_tiles(
    tiles: DataFrame, texts: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    def find_edges(tile: pa.Table) -> pa.Table:
        probes = tile.filter(tile["asks"])
        targets = tile.filter(pc.invert(tile["asks"]))
        left, right = (
            similarity.sets(side["text"].combine_chunks()) for side in (probes, targets)
        )
        probe_idx, target_idx = np.nonzero(
            similarity.holds(
                left.shared_with_each(right), left.sizes[:, None], right.sizes
            )
        )
        return pa.table(
            compress_edges(
                probes["root"].to_numpy()[probe_idx],
                targets["root"].to_numpy()[target_idx],
            )
        )

    tiles_with_text = skew_join(
        tiles.select("tile", "id", "root", "asks"), texts.select("id", "text"), "id"
    )
    return tiles_with_text.groupBy("tile").applyInArrow(find_edges, EDGE_SCHEMA)


def _merge_similar_clusters(
    candidates: DataFrame,
    clusters: DataFrame,
    texts: DataFrame,
    similarity: JaccardSimilarity,
    scratch: ScratchDir,
) -> DataFrame:
    """Merge ``clusters`` linked by similar candidates. Each pruning pass searches deeper; the final pass is exhaustive."""
    weight = greatest(col("n_shingles") / _TILE_SHINGLES, lit(1 / _TILE_TEXTS))
    depth = 1

    def merge_tile_edges(current_clusters: DataFrame, tiles: DataFrame) -> DataFrame:
        return merge_components(
            current_clusters,
            connected_components(
                scratch.store(_find_edges_in_tiles(tiles, texts, similarity)), scratch
            ),
        )

    while True:
        members = scratch.store(_find_unresolved_members(candidates, clusters))
        grids = scratch.store(compute_tile_grids(members, "leader", weight))
        if not grids.filter(col("across") > _CROWD_TILES * depth).count():
            return merge_tile_edges(clusters, tiled(members, "leader", grids))
        members = scratch.store(_filter_by_shingle_overlap(members, texts, similarity))
        clusters = scratch.store(
            merge_tile_edges(
                clusters,
                tiled(
                    members,
                    "leader",
                    compute_tile_grids(members, "leader", weight),
                    depth,
                ),
            )
        )
        candidates = members.filter("NOT asks")
        depth = depth * _CROWD_TILES


def cluster_by_similarity(
    sketches: DataFrame,
    with_text: Callable[[DataFrame], DataFrame],
    similarity: JaccardSimilarity,
    scratch: ScratchDir,
) -> DataFrame:
    """Return the ``root`` of each ``id`` linked directly or transitively to a smaller id. The result reads from ``scratch``.

    ``sketches`` is a materialized table with a unique ``id`` and the ``SKETCH_SCHEMA`` columns. ``with_text`` adds the
    ``text`` column; it is called once, on the rows with bucket collisions. Empty shingle sets are never linked.
    """
    sketches = sketches.filter("n_shingles > 0")
    duplicates = scratch.store(_find_exact_duplicates(sketches))
    candidates = union_all(
        scratch.store(_get_bucket_members(sketches, duplicates, band_pass))
        for band_pass in range(_BAND_PASSES)
    )
    candidates = scratch.store(candidates.distinct())
    colliding_ids = candidates.select(
        explode(array("id", "leader")).alias("id")
    ).distinct()
    texts = scratch.store(
        with_text(sketches.join(colliding_ids, "id", "left_semi")).select(
            "id", "n_shingles", "text"
        )
    )
    candidates = scratch.store(_compare_with_leaders(candidates, texts, similarity))
    clusters = connected_components(
        candidates.filter("alike").select("id", "leader"), scratch
    )
    return merge_components(
        duplicates,
        _merge_similar_clusters(candidates, clusters, texts, similarity, scratch),
    )
