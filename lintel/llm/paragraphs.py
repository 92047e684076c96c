"""Detect exact and near-duplicate paragraphs with MinHash LSH banding."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, monotonically_increasing_id, struct, substring

from lintel.llm.banding import SKETCH_SCHEMA, Bands, cluster_by_similarity
from lintel.llm.frames import skew_join
from lintel.llm.shingles import Sets, JaccardSimilarity, min_hashes
from lintel.llm.texts import TextBatch, map_texts
from lintel.session import ScratchDir

_POSITION_SCHEMA = "doc_id long, first_word long, end_word long, start long, size long"


def _find_long_runs(spans: DataFrame, min_words: int) -> DataFrame:
    """Merge adjacent spans within each document and keep the runs of at least ``min_words`` words."""
    spans = spans.select("doc_id", "span.*")
    doc_window = Window.partitionBy("doc_id").orderBy("first_word")
    # Gaps and islands: the number of preceding words not covered by any span is constant within a run.
    run_id = col("end_word") - F.sum(col("end_word") - col("first_word")).over(
        doc_window
    )
    span = struct(
        F.min("first_word").alias("first_word"), F.max("end_word").alias("end_word")
    )
    runs = (
        spans.withColumn("run", run_id).groupBy("doc_id", "run").agg(span.alias("span"))
    )
    return runs.filter(col("span.end_word") - col("span.first_word") >= min_words).drop(
        "run"
    )


def find_duplicate_paragraphs(
    docs: DataFrame,
    min_words: int,
    similarity: JaccardSimilarity,
    scratch: ScratchDir,
    sketch_size: int = 100,
    max_miss_rate: float = 1e-3,
) -> DataFrame:
    """Return the ``doc_id`` and ``span`` of each run of adjacent duplicate paragraphs with at least ``min_words`` words.

    A paragraph is a line with at least one word. In each cluster of similar paragraphs, all but the earliest are
    duplicates. ``docs`` must have unique ids. A pair exactly at the similarity threshold is missed with a
    probability of at most ``max_miss_rate``.
    """
    bands = Bands.tuned(similarity, sketch_size, max_miss_rate)

    def sketch_paragraphs(batch: pa.RecordBatch) -> dict:
        texts = TextBatch(batch["text"], fold_case=True)
        line_offsets = texts.line_bounds()
        word_offsets = np.searchsorted(texts.starts, line_offsets)
        non_empty = np.flatnonzero(np.diff(word_offsets))
        doc_idx = (
            np.searchsorted(texts.byte_bounds, line_offsets[non_empty], "right") - 1
        )
        shingle_sets = Sets.of_words(
            texts,
            word_offsets[non_empty],
            np.diff(word_offsets)[non_empty],
            similarity.shingle_words,
        )
        return {
            "doc_id": batch["doc_id"].take(doc_idx),
            "first_word": word_offsets[non_empty] - texts.word_bounds[doc_idx],
            "end_word": word_offsets[non_empty + 1] - texts.word_bounds[doc_idx],
            "start": line_offsets[non_empty] - texts.byte_bounds[doc_idx],
            "size": np.diff(line_offsets)[non_empty] - 1,
            **bands.columns(shingle_sets, min_hashes),
        }

    def with_text(df: DataFrame) -> DataFrame:
        paragraph = substring(col("text").cast("binary"), col("start") + 1, col("size"))
        return df.join(docs, "doc_id").withColumn("text", paragraph)

    sketches = map_texts(
        docs, sketch_paragraphs, f"{_POSITION_SCHEMA}, {SKETCH_SCHEMA}"
    )
    paragraphs = scratch.store(sketches.withColumn("id", monotonically_increasing_id()))
    clusters = scratch.store(
        cluster_by_similarity(paragraphs, with_text, similarity, scratch)
    )

    # Paragraph ids depend on the input partitioning, so choose the paragraph to keep by position instead.
    members = paragraphs.join(
        clusters.union(clusters.select("root", "root").distinct()), "id"
    )
    span = struct("first_word", "end_word").alias("span")
    members = members.select("root", struct("doc_id", span).alias("place"))
    earliest = members.groupBy("root").agg(F.min("place").alias("earliest"))
    return _find_long_runs(
        skew_join(members, earliest, "root")
        .filter("place != earliest")
        .select("place.*"),
        min_words,
    )
