"""Detect exact duplicate passages, regardless of paragraph boundaries.

The result matches an all-pairs comparison of the sliding windows of ``min_words`` words, at a fraction of the
cost. A window's anchor is the minimum hash of the shorter n-grams inside it (winnowing; Schleimer, Wilkerson and
Aiken, 2003), so equal windows have equal anchors and adjacent windows usually share one. Only these runs of
windows are shuffled. Runs that share an anchor but differ in content are ambiguous (the ``doubtful`` column): a
single aggregation finds the first document containing each of their windows, and occurrences in other documents
are duplicates. Duplicates within a document are found by comparing its windows locally, without a shuffle.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, struct

from lintel.functions.arrays import (
    encode,
    mix64,
    segment_ids,
    concat_ranges,
    find_run_offsets,
)
from lintel.llm.frames import skew_join
from lintel.llm.texts import TextBatch, map_texts, struct_array, make_rolling_hasher
from lintel.operators.joins import union_all
from lintel.session import ScratchDir


def _sliding_minimum(values: np.ndarray, window_size: int) -> np.ndarray:
    covered = 1
    while covered < window_size:
        step = min(covered, window_size - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


def _stretches(docs: DataFrame, min_words: int) -> DataFrame:
    anchor_words = max(min_words // 3, 1)

    def find_anchor_runs(batch: pa.RecordBatch) -> dict:
        texts = TextBatch(batch["text"], fold_case=True)
        hash_ngrams = make_rolling_hasher(texts.hash_words())
        window_starts, doc_offsets = texts.windows(min_words)
        ngram_hashes = hash_ngrams(
            np.arange(len(texts.starts) - anchor_words + 1), anchor_words
        )
        anchors = _sliding_minimum(ngram_hashes, min_words - anchor_words + 1)[
            window_starts
        ]
        window_docs = segment_ids(doc_offsets)
        run_offsets = find_run_offsets(anchors, window_docs)
        starts = window_starts[run_offsets[:-1]]
        doc_idx = window_docs[run_offsets[:-1]]
        n_words = np.diff(run_offsets) + min_words - 1
        return {
            "doc_id": batch["doc_id"].take(doc_idx),
            "first_word": starts - texts.word_bounds[doc_idx],
            "end_word": starts - texts.word_bounds[doc_idx] + n_words,
            "anchor": anchors[run_offsets[:-1]].view(np.int64),
            "content": hash_ngrams(starts, n_words).view(np.int64),
        }

    return map_texts(
        docs,
        find_anchor_runs,
        "doc_id long, first_word long, end_word long, anchor long, content long",
    )


def _find_intra_document_duplicates(docs: DataFrame, min_words: int) -> DataFrame:
    """Return each ``span`` of windows that also occur earlier in the same document."""

    def find_duplicate_spans(batch: pa.RecordBatch) -> dict:
        texts = TextBatch(batch["text"], fold_case=True)
        starts, doc_offsets = texts.windows(min_words)
        doc_idx = segment_ids(doc_offsets)
        codes = encode(
            make_rolling_hasher(texts.hash_words())(starts, min_words) + mix64(doc_idx)
        )[1]
        is_duplicate = np.diff(np.maximum.accumulate(codes), prepend=-1) == 0
        doc_idx = doc_idx[is_duplicate]
        starts = starts[is_duplicate] - texts.word_bounds[doc_idx]
        run_offsets = find_run_offsets(starts - np.arange(len(starts)), doc_idx)
        span = struct_array(
            first_word=starts[run_offsets[:-1]],
            end_word=starts[run_offsets[1:] - 1] + min_words,
        )
        return {"doc_id": batch["doc_id"].take(doc_idx[run_offsets[:-1]]), "span": span}

    return map_texts(
        docs,
        find_duplicate_spans,
        "doc_id long, span struct<first_word: long, end_word: long>",
    )


def flatten_spans(spans: pa.ListArray) -> tuple[np.ndarray, ...]:
    """Return the row index, first word and end word of every span in a list column."""
    return segment_ids(spans.offsets.to_numpy()), *(
        field.to_numpy() for field in spans.flatten().flatten()
    )


def _hash_windows(
    text_column: pa.Array, spans: pa.ListArray, min_words: int
) -> tuple[np.ndarray, ...]:
    """Return the row index, first word and hash of every window within the texts' ``spans``."""
    texts, (doc_idx, starts, ends) = TextBatch(
        text_column, fold_case=True
    ), flatten_spans(spans)
    n_windows = ends - starts - min_words + 1
    doc_idx = np.repeat(doc_idx, n_windows)
    first_word = concat_ranges(starts, n_windows)
    return (
        doc_idx,
        first_word,
        make_rolling_hasher(texts.hash_words())(
            texts.word_bounds[doc_idx] + first_word, min_words
        ).view(np.int64),
    )


def find_duplicate_windows(
    text_column: pa.Array,
    ambiguous_spans: pa.ListArray,
    first_seen_hashes: pa.ListArray,
    min_words: int,
) -> tuple[np.ndarray, ...]:
    """Return each text's windows in ``ambiguous_spans`` but not in ``first_seen_hashes``, in ``flatten_spans`` format."""
    doc_idx, first_word, hashes = _hash_windows(text_column, ambiguous_spans, min_words)
    salts = mix64(np.arange(len(text_column))).view(np.int64)
    salted_first_seen = (
        first_seen_hashes.flatten().to_numpy()
        + salts[segment_ids(first_seen_hashes.offsets.to_numpy())]
    )
    is_duplicate = ~pc.is_in(
        hashes + salts[doc_idx], pa.array(salted_first_seen)
    ).to_numpy(zero_copy_only=False)
    return (
        doc_idx[is_duplicate],
        first_word[is_duplicate],
        first_word[is_duplicate] + min_words,
    )


def find_duplicate_passages(
    docs: DataFrame, min_words: int, scratch: ScratchDir
) -> DataFrame:
    """Return rows that together identify the windows that occurred earlier, in order of document id and position.

    Each row has a ``doc_id`` and one of ``span`` (a span of duplicate windows), ``doubtful`` (an ambiguous span) or
    ``own`` (the hash of an ambiguous window first seen in this document). Matching ignores ASCII case and
    differences in whitespace. ``docs`` must have unique ids.
    """

    def explode_window_hashes(batch: pa.RecordBatch) -> dict:
        doc_idx, _, hashes = _hash_windows(batch["text"], batch["spans"], min_words)
        return {"doc_id": batch["doc_id"].take(doc_idx), "own": hashes}

    anchor_runs = scratch.store(_stretches(docs, min_words))
    doc_id_bounds = F.min("doc_id").alias("earliest"), F.max("doc_id").alias("latest")
    anchors = anchor_runs.groupBy("anchor").agg(
        *doc_id_bounds, (F.min("content") == F.max("content")).alias("uniform")
    )
    candidates = skew_join(
        anchor_runs, anchors.filter("earliest < latest"), "anchor"
    ).filter("NOT uniform OR doc_id > earliest")
    candidates = scratch.store(
        candidates.select(
            "doc_id", "uniform", struct("first_word", "end_word").alias("span")
        )
    )

    ambiguous_spans = candidates.filter("NOT uniform").select(
        "doc_id", col("span").alias("doubtful")
    )
    ambiguous_docs = docs.join(
        ambiguous_spans.groupBy("doc_id").agg(collect_list("doubtful").alias("spans")),
        "doc_id",
    )
    first_seen = (
        map_texts(ambiguous_docs, explode_window_hashes, "doc_id long, own long")
        .groupBy("own")
        .agg(F.min("doc_id").alias("doc_id"))
    )
    return union_all(
        [
            candidates.filter("uniform").drop("uniform"),
            ambiguous_spans,
            first_seen,
            _find_intra_document_duplicates(docs, min_words),
        ]
    )
