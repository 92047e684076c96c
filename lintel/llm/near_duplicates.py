"""Detect near-duplicate documents using fast similarity sketches, LSH banding and exact verification."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from lintel.llm.banding import SKETCH_SCHEMA, Bands, cluster_by_similarity
from lintel.llm.frames import skew_join, unwrap_rows, with_unique_ids
from lintel.llm.shingles import JaccardSimilarity, fast_sketches
from lintel.llm.texts import map_texts
from lintel.session import ScratchDir, materialize


def _sketch_and_cluster(
    rows: DataFrame, similarity: JaccardSimilarity, bands: Bands, scratch: ScratchDir
) -> tuple[DataFrame, DataFrame]:
    """Return the sketches of rows from ``with_unique_ids``, and the cluster root of each non-root row."""

    def sketch_batch(batch: pa.RecordBatch) -> dict:
        sketch_columns = bands.columns(similarity.sets(batch["text"]), fast_sketches)
        return {"id": batch["id"], "doc_id": batch["doc_id"], **sketch_columns}

    texts = rows.select("id", col("_row.doc_id").cast("long").alias("doc_id"), "text")
    sketches = scratch.store(
        map_texts(texts, sketch_batch, f"id long, doc_id long, {SKETCH_SCHEMA}")
    )
    return sketches, cluster_by_similarity(
        sketches, lambda df: df.join(texts.drop("doc_id"), "id"), similarity, scratch
    )


def cluster_near_duplicates(
    docs: DataFrame,
    similarity: JaccardSimilarity = JaccardSimilarity(),
    sketch_size: int = 256,
    max_miss: float = 1e-4,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` (its connected component's lowest id) and ``kept`` per row.

    Every match is verified on the full shingle sets. The false negative probability is at most ``max_miss`` for a
    pair exactly at the threshold, and far lower for more similar pairs. Texts that are null or have no words never
    match. Each row is a separate document, even if its id is duplicated or null, and only the first in each cluster
    is kept. Texts are compared without truncation, other columns are dropped, and empty input returns no rows.
    """
    rows = with_unique_ids(docs)
    bands = Bands.tuned(similarity, sketch_size, max_miss)
    with ScratchDir(docs.sparkSession) as scratch:
        sketches, clusters = _sketch_and_cluster(rows, similarity, bands, scratch)
        clusters = skew_join(
            clusters, sketches.select("id", "doc_id").toDF("root", "root_doc"), "root"
        )
        is_root = col("root").isNull()
        component_id = (
            when(is_root, col("doc_id"))
            .otherwise(col("root_doc"))
            .alias("component_id")
        )
        clustered_docs = sketches.join(clusters, "id", "left")
        return materialize(
            clustered_docs.select(
                "doc_id", "n_shingles", component_id, is_root.alias("kept")
            )
        )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: JaccardSimilarity = JaccardSimilarity(),
    sketch_size: int = 256,
    max_miss: float = 1e-4,
) -> DataFrame:
    """Return the rows of ``docs`` that ``cluster_near_duplicates`` marks as ``kept``, unchanged."""
    rows = with_unique_ids(docs)
    bands = Bands.tuned(similarity, sketch_size, max_miss)
    with ScratchDir(docs.sparkSession) as scratch:
        _, clusters = _sketch_and_cluster(rows, similarity, bands, scratch)
        return unwrap_rows(
            rows.join(materialize(clusters.select("id")), "id", "left_anti")
        )
