"""Substring deduplication: remove duplicate paragraphs and passages from documents."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, arrow_udf, coalesce, col, collect_list, when

from lintel.functions.arrays import (
    sizes_to_offsets,
    list_array,
    concat_ranges,
    sum_segments,
)
from lintel.functions.columns import compute_once
from lintel.llm.frames import unwrap_rows, with_unique_ids
from lintel.llm.paragraphs import find_duplicate_paragraphs
from lintel.llm.passages import (
    flatten_spans,
    find_duplicate_windows,
    find_duplicate_passages,
)
from lintel.llm.shingles import JaccardSimilarity
from lintel.llm.texts import TextBatch, portions, struct_array
from lintel.operators.joins import union_all
from lintel.session import ScratchDir, materialize

_SPAN_COLUMNS = ("span", "doubtful", "own")
_REMOVAL_SCHEMA = "text string, removed array<struct<first_word: long, end_word: long>>"


def _merge_spans(
    doc_idx: np.ndarray, first_word: np.ndarray, end_word: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Merge adjacent or overlapping spans within each document. Word indices are global across the batch."""
    order = np.argsort(first_word)
    doc_idx = doc_idx[order]
    first_word = first_word[order]
    max_end = np.maximum.accumulate(end_word[order])
    is_boundary = np.ones(len(doc_idx) + 1, bool)
    is_boundary[1:-1] = (first_word[1:] > max_end[:-1]) | (doc_idx[1:] != doc_idx[:-1])
    return (
        doc_idx[is_boundary[:-1]],
        first_word[is_boundary[:-1]],
        max_end[is_boundary[1:]],
    )


def _remove_spans(
    column: pa.Array, doc_idx: np.ndarray, first_word: np.ndarray, end_word: np.ndarray
) -> pa.StructArray:
    texts = TextBatch(column)
    doc_idx, first_word, end_word = _merge_spans(
        doc_idx,
        first_word + texts.word_bounds[doc_idx],
        end_word + texts.word_bounds[doc_idx],
    )

    # Keep the whitespace on only one side of a span: the trailing side if it has a line break or ends the text.
    at_doc_start = first_word == texts.word_bounds[doc_idx]
    at_doc_end = end_word == texts.word_bounds[doc_idx + 1]
    prev_end = np.where(
        at_doc_start, texts.byte_bounds[doc_idx], texts.ends[first_word - 1]
    )
    next_start = np.where(
        at_doc_end,
        texts.byte_bounds[doc_idx + 1] - 1,
        texts.starts[np.where(at_doc_end, 0, end_word)],
    )
    line_offsets = texts.line_bounds()
    has_line_break = np.searchsorted(
        line_offsets, texts.ends[end_word - 1], "right"
    ) < np.searchsorted(line_offsets, next_start, "right")
    keep_trailing = (has_line_break | at_doc_end) & ~at_doc_start
    start_byte = np.where(
        keep_trailing | at_doc_start, prev_end, texts.starts[first_word]
    )
    end_byte = np.where(keep_trailing, texts.ends[end_word - 1], next_start)

    keep_mask = np.ones(len(texts.data), bool)
    keep_mask[concat_ranges(start_byte, end_byte - start_byte)] = keep_mask[
        texts.byte_bounds[1:] - 1
    ] = False
    offsets = sizes_to_offsets(sum_segments(keep_mask, texts.byte_bounds)).astype(
        np.int32
    )
    removed = struct_array(
        first_word=first_word - texts.word_bounds[doc_idx],
        end_word=end_word - texts.word_bounds[doc_idx],
    )
    return struct_array(
        text=pa.StringArray.from_buffers(
            len(column), pa.py_buffer(offsets), pa.py_buffer(texts.data[keep_mask])
        ),
        removed=list_array(
            removed, np.searchsorted(doc_idx, np.arange(len(column) + 1))
        ),
    )


def _remove_duplicate_spans(text: Column, min_words: int) -> Column:
    def process_chunk(
        column: pa.Array, spans: pa.Array, candidates: pa.Array, own: pa.Array
    ) -> pa.Array:
        span_arrays = zip(
            flatten_spans(spans),
            find_duplicate_windows(column, candidates, own, min_words),
        )
        return _remove_spans(column, *map(np.concatenate, span_arrays))

    def process_batch(*columns: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                process_chunk(*(column[chunk] for column in columns))
                for chunk in portions(columns[0])
            ]
        )

    return arrow_udf(process_batch, _REMOVAL_SCHEMA)(
        text, *(coalesce(name, array()) for name in _SPAN_COLUMNS)
    )


def remove_duplicate_passages(
    docs: DataFrame,
    min_words: int = 50,
    similarity: JaccardSimilarity = JaccardSimilarity(),
) -> DataFrame:
    """Remove duplicate passages from ``text``, keeping the first occurrence by ``doc_id`` and then by position.

    Paragraphs (lines) are clustered by ``similarity``. The first in each cluster is kept; the others are removed where
    they form a run of at least ``min_words`` words. This misses passages embedded in a longer paragraph or with
    different line breaks, so any previously seen sequence of ``min_words`` consecutive words is also removed.

    Adds or replaces ``removed``: the removed spans as zero-based, end-exclusive word offsets into the original text.
    Unaffected texts, including null and empty ones, stay byte-identical. A fully removed text becomes an empty string.
    Each row is a separate document, even with a duplicate id; null ids sort last. Texts of any length are searched in
    full, other columns are preserved regardless of name, and empty input produces empty output.
    """
    spark = docs.sparkSession
    keyed_df = with_unique_ids(docs)
    texts_df = keyed_df.select(col("id").alias("doc_id"), "text")
    with ScratchDir(spark) as scratch:
        with ScratchDir(spark) as lsh_scratch:
            duplicate_paragraphs = scratch.store(
                find_duplicate_paragraphs(texts_df, min_words, similarity, lsh_scratch)
            )
        duplicates_df = union_all(
            [
                duplicate_paragraphs,
                find_duplicate_passages(texts_df, min_words, scratch),
            ]
        )
        agg_exprs = (collect_list(name).alias(name) for name in _SPAN_COLUMNS)
        spans_df = materialize(
            duplicates_df.groupBy(col("doc_id").alias("id")).agg(*agg_exprs)
        )

    has_spans = col("span").isNotNull()
    text = col("_row.text")
    deduplicated = _remove_duplicate_spans(when(has_spans, text), min_words)
    result_df = compute_once(
        keyed_df.drop("text").join(spans_df, "id", "left"), {"cut": deduplicated}
    )
    return unwrap_rows(
        result_df,
        text=when(has_spans, col("cut.text")).otherwise(text),
        removed=col("cut.removed"),
    )
