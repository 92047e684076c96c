"""Term distribution divergence between the sources of a language, and between each source and its language.

A term is a run of ASCII letters and non-ASCII characters, with A-Z lowercased. Term shares (relative frequencies)
are smoothed and stored as integer parts per billion, so results are exact and independent of summation order.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    call_function,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
    zeroifnull,
)

from lintel.functions.arrays import sizes_to_offsets, list_array, find_run_offsets
from lintel.functions.columns import compute_once, named_struct, explode_structs
from lintel.llm.skyband import compute_skyband
from lintel.llm.texts import flatten, portions
from lintel.operators.joins import left_join_lookup, repartition_by_key, union_all
from lintel.operators.ordering import with_running_aggregates
from lintel.session import ScratchDir, materialize

GROUP_KEYS = ["lang", "source"]

_SCALE = 10**9
# Per-task limits: approximate text bytes counted at once, and the sources per side and terms in a comparison tile.
_GROUP_BYTES = 32 << 20
_SOURCES_PER_TILE = 64
_TERMS_PER_TILE = 8192
_TILE_KEYS = ["lang", "term_block", "first_block", "second_block"]


@dataclass(frozen=True)
class AuditConfig:
    """Audit settings. ``min_documents`` is the per-language document frequency cutoff; ``smoothing`` is additive."""

    min_documents: int = 30
    smoothing: int = 5
    top_terms: int = 50


def _extract_terms(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of all terms and the number of terms in each text."""
    data, text_offsets = flatten(texts, suffix=b" ")
    data = data + (data - ord("A") < 26) * np.uint8(32)
    in_term = (data - ord("a") < 26) | (data >= 0x80)
    starts, ends = np.flatnonzero(np.diff(in_term, prepend=False)).reshape(-1, 2).T
    term_offsets = pa.py_buffer(sizes_to_offsets(ends - starts).astype(np.int32))
    terms = pa.StringArray.from_buffers(
        len(starts), term_offsets, pa.py_buffer(data[in_term])
    )
    return terms, np.diff(starts.searchsorted(text_offsets))


def _count_terms(docs: pa.RecordBatch) -> pa.RecordBatch:
    """Compute document frequency, total count and per-source counts by language and term, all from one sort."""
    terms, terms_per_doc = zip(
        *(_extract_terms(docs["text"][chunk]) for chunk in portions(docs["text"]))
    )
    terms = pa.chunked_array(terms).dictionary_encode().combine_chunks()
    lang_codes, source_codes = (
        docs[name].dictionary_encode().indices.to_numpy() for name in GROUP_KEYS
    )
    doc_order = np.lexsort([source_codes, lang_codes])
    keys = terms.indices.to_numpy().astype(np.int64) << 32 | np.argsort(
        doc_order
    ).repeat(np.concatenate(terms_per_doc))
    keys.sort()
    doc_offsets = find_run_offsets(keys)
    keys = keys.take(doc_offsets[:-1])
    term_codes = (keys >> 32).astype(np.int32)
    doc_idx = doc_order.take(keys & 0xFFFFFFFF)
    source_offsets = find_run_offsets(
        term_codes, lang_codes.take(doc_idx), source_codes.take(doc_idx)
    )
    term_codes = term_codes.take(source_offsets[:-1])
    doc_idx = doc_idx.take(source_offsets[:-1])
    lang_offsets = find_run_offsets(term_codes, lang_codes.take(doc_idx))
    return pa.record_batch(
        {
            "lang": docs["lang"].take(doc_idx[lang_offsets[:-1]]),
            "term": terms.dictionary.take(term_codes[lang_offsets[:-1]]),
            "n_documents": np.diff(source_offsets[lang_offsets]),
            "count": np.diff(doc_offsets[source_offsets[lang_offsets]]),
            "sources": list_array(docs["source"].take(doc_idx), lang_offsets),
            "counts": list_array(
                np.diff(doc_offsets[source_offsets]).astype(np.int32), lang_offsets
            ),
        }
    )


def _count_terms_per_partition(docs: DataFrame) -> DataFrame:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in portions(batch["text"], size=_GROUP_BYTES):
                yield from pa.table(_count_terms(batch[chunk])).to_batches(50_000)
        pa.default_memory_pool().release_unused()  # Reused workers would otherwise retain the term buffers.

    schema = "lang string, term string, n_documents long, count long, sources array<string>, counts array<int>"
    return docs.mapInArrow(count_partition, schema)


def _share(count: Column, total: str, config: AuditConfig) -> Column:
    """Return the smoothed share in parts per billion, plus one. The product can exceed 64 bits on a large corpus."""
    smoothed_total = greatest(col(total) + config.smoothing * col("n_terms"), lit(1))
    return 1 + call_function(
        "div", (count + config.smoothing).cast("decimal(20,0)") * _SCALE, smoothed_total
    )


def _compute_group_stats(
    docs: DataFrame, vocabulary: DataFrame, counts: DataFrame
) -> DataFrame:
    """Return each group's ``total`` term count and index within its language (``place``), plus language totals."""
    totals = (
        union_all([docs.select(*GROUP_KEYS), counts])
        .groupBy(*GROUP_KEYS)
        .agg(zeroifnull(F.sum("count")).alias("total"))
    )
    indexed = with_running_aggregates(totals, ["lang"], ["source"], {"place": lit(1)})
    lang_aggs = (
        F.count("source").alias("n_sources"),
        F.count("term").alias("n_terms"),
        F.sum("total").alias("lang_total"),
    )
    return left_join_lookup(
        indexed,
        union_all([indexed, vocabulary]).groupBy("lang").agg(*lang_aggs),
        ["lang"],
    )


def _compare_tile(tile: pa.Table) -> pa.Table:
    """Compute partial L1 distances between two blocks of sources over one block of terms.

    Every term missing from both sources contributes the same baseline difference. The first term block counts that
    baseline for the language's whole vocabulary, and each tile adds the correction for its own terms.
    """
    groups = tile.filter(pc.is_null(tile["term"])).sort_by("place")
    cells = tile.filter(pc.is_valid(tile["term"]))
    source_idx = groups["place"].to_numpy()
    unseen_shares = groups["share"].to_numpy()
    terms, (first_row,) = (
        cells["term"].combine_chunks().dictionary_encode(),
        groups.slice(0, 1).to_pylist(),
    )
    shares = unseen_shares[:, None].repeat(len(terms.dictionary), axis=1)
    shares[
        source_idx.searchsorted(cells["place"].to_numpy()), terms.indices.to_numpy()
    ] = cells["share"].to_numpy()

    block = source_idx // _SOURCES_PER_TILE
    pair_mask = (
        (source_idx[:, None] < source_idx)
        & (block[:, None] == first_row["first_block"])
        & (block == first_row["second_block"])
    )
    left, right = np.nonzero(pair_mask)
    distances = np.concatenate(
        [
            np.abs(shares[row_mask] - row).sum(axis=1)
            for row, row_mask in zip(shares, pair_mask)
        ]
    )
    n_baseline_terms = first_row["n_terms"] * (first_row["term_block"] == 0) - len(
        terms.dictionary
    )
    distances += n_baseline_terms * np.abs(unseen_shares[left] - unseen_shares[right])
    pairs = (
        groups.select(GROUP_KEYS)
        .take(left)
        .append_column("item", groups["source"].take(right))
    )
    return pairs.append_column("value", [distances])


def _compute_pairwise_distances(
    shares: DataFrame, groups: DataFrame, config: AuditConfig
) -> DataFrame:
    """Compute the L1 distance between every pair of sources in a language, using tiles of bounded size."""
    n_blocks = greatest(ceil(col("n_terms") / _TERMS_PER_TILE), lit(1))
    cells = shares.withColumn("term_block", pmod(xxhash64("term"), n_blocks)).drop(
        "source", "n_terms"
    )
    baselines = groups.withColumn("share", _share(lit(0), "total", config))
    baselines = baselines.withColumn(
        "term_block", explode(sequence(lit(0), n_blocks - 1))
    )
    source_block, last_block = (
        floor(index / _SOURCES_PER_TILE)
        for index in (col("place"), col("n_sources") - 1)
    )
    tile_rows = union_all([cells, baselines]).withColumn(
        "other", explode(sequence(lit(0), last_block))
    )
    tile_rows = tile_rows.withColumns(
        {
            "first_block": least(source_block, "other"),
            "second_block": greatest(source_block, "other"),
        }
    )
    tiles = repartition_by_key(
        tile_rows.select(*_TILE_KEYS, "place", "source", "n_terms", "term", "share"),
        *_TILE_KEYS,
    ).groupBy(*_TILE_KEYS)
    partial_distances = tiles.applyInArrow(
        _compare_tile, "lang string, source string, item string, value long"
    )
    pairs = partial_distances.groupBy(*GROUP_KEYS, "item").agg(
        F.sum("value").alias("value")
    )
    source, item = col("source"), col("item")
    return pairs.select(
        "lang",
        explode_structs(
            [
                named_struct(source=source, item=item),
                named_struct(source=item, item=source),
            ]
        ),
        "value",
    )


def _find_overrepresented_terms(shares: DataFrame, config: AuditConfig) -> DataFrame:
    """Return the top-k candidates among terms with a higher share in a group than in its language."""
    share_diffs = compute_once(
        shares,
        {"value": col("share") - _share(col("lang_count"), "lang_total", config)},
    )
    candidates = share_diffs.filter("value > 0").select(
        *GROUP_KEYS, "term", "count", "lang_count", "value"
    )
    return compute_skyband(candidates, GROUP_KEYS, config.top_terms).select(
        *GROUP_KEYS, col("term").alias("item"), "value"
    )


def audit_sources(docs: DataFrame, config: AuditConfig = AuditConfig()) -> DataFrame:
    """Return two rankings per ``lang`` and ``source``, identified by ``part``, with ``value`` in parts per billion.

    * ``pair``: all other sources in the language, ranked by L1 distance between term shares over the vocabulary.
    * ``term``: the source's ``top_terms`` most overrepresented terms, ranked by source share minus language share.

    ``rank`` starts at 1 per group and part, by descending value with ties broken by item in UTF-8 order. Null texts,
    languages and sources are treated as empty strings. Texts are not truncated and rows are not deduplicated. A source
    with no terms has a uniform distribution, and all distances are 0 if the vocabulary is empty. Other columns are
    ignored, and empty input gives empty output.
    """
    docs = docs.select(
        *(coalesce(name, lit("")).alias(name) for name in GROUP_KEYS), "text"
    )
    with ScratchDir(docs.sparkSession) as scratch:
        partial_counts = scratch.store(_count_terms_per_partition(docs))
        term_aggs = F.sum("n_documents").alias("n"), F.sum("count").alias("lang_count")
        lang_counts = partial_counts.groupBy("lang", "term").agg(*term_aggs)
        vocabulary = scratch.store(
            lang_counts.filter(col("n") >= config.min_documents).drop("n")
        )
        source_counts = inline(arrays_zip("sources", "counts")).alias("source", "count")
        counts = partial_counts.join(vocabulary, ["lang", "term"]).select(
            "lang", "term", "lang_count", source_counts
        )
        counts = scratch.store(
            counts.groupBy(*GROUP_KEYS, "term", "lang_count").agg(
                F.sum("count").alias("count")
            )
        )
        groups = scratch.store(_compute_group_stats(docs, vocabulary, counts))
        shares = left_join_lookup(counts, groups, GROUP_KEYS).withColumn(
            "share", _share(col("count"), "total", config)
        )

        parts = {
            "pair": _compute_pairwise_distances(shares, groups, config),
            "term": _find_overrepresented_terms(shares, config),
        }
        items = union_all(
            df.withColumn("part", lit(part)) for part, df in parts.items()
        )
        rank = row_number().over(
            Window.partitionBy(*GROUP_KEYS, "part").orderBy(desc("value"), "item")
        )
        ranked = items.select(*GROUP_KEYS, "part", "item", "value", rank.alias("rank"))
        return materialize(
            ranked.filter((col("part") == "pair") | (col("rank") <= config.top_terms))
        )
