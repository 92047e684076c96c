"""Unsupervised quality rules based on basic text counts and per-language perplexity bands."""

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expm1,
    greatest,
    least,
    lit,
    log1p,
    percentile,
    sqrt,
    try_divide,
    when,
)

from lintel.functions.columns import alias_columns
from lintel.llm.frames import skew_join, text_key
from lintel.llm.kneser_ney import HashArrays, LanguageModel
from lintel.llm.statistics import compute_base_counts
from lintel.llm.texts import TextBatch
from lintel.llm.word_blocks import WordBlocks
from lintel.llm.word_model import WordModel
from lintel.operators.joins import left_join_lookup
from lintel.session import ScratchDir, materialize

_COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_PERPLEXITY_UNITS = ("byte", "word", "unigram")


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the quality rules. Each accepted band is centred on a language's median log perplexity.

    Its half-width is ``band_iqrs`` interquartile ranges, and at least ``min_band_share`` of the median. Texts shorter
    than the median length have a noisier mean, so their band is widened by the square root of the length ratio.

    Order gain is the drop in log perplexity from the unigram model to the ``word_order``-gram model. It is near zero
    for randomly ordered words. A text passes if its gain is at least ``min_gain_share`` of its language's median
    gain (scaled down by the same length factor for shorter texts), or at most ``max_gain_gap`` below that median.
    """

    min_words: int = 20
    max_repeat_percent: int = 30
    band_iqrs: float = 3.0
    min_band_share: float = 0.01
    word_order: int = 3
    min_gain_share: float = 0.1
    max_gain_gap: float = 0.5


def _compute_batch_metrics(batch: pa.RecordBatch, model: HashArrays) -> dict:
    texts = TextBatch(batch["text"])
    return {
        "doc_id": batch["doc_id"],
        "lang": batch["lang"],
        "text_key": batch["text_key"],
        **compute_base_counts(texts),
        "n_bytes": texts.byte_bounds[1:] - texts.byte_bounds[:-1],
        "surprisal": model.surprisal(batch["text"]),
    }


def _log_perplexity(unit: str) -> Column:
    return col(unit) if unit == "unigram" else try_divide("surprisal", f"n_{unit}s")


def _compute_quartiles(metrics_df: DataFrame) -> DataFrame:
    """Compute per-language quartiles from histograms of all documents, using log-scale bins about 0.1% wide."""
    metrics = {
        "length": col("n_words"),
        **{unit: _log_perplexity(unit) for unit in _PERPLEXITY_UNITS},
    }
    metrics["gain"] = greatest("order_gain", lit(0))
    binned_df = metrics_df.select(
        "lang",
        *(expm1(F.round(log1p(v), 3)).alias(name) for name, v in metrics.items()),
    )
    histograms = (
        binned_df.unpivot("lang", list(metrics), "measure", "value")
        .groupBy("lang", "measure", "value")
        .count()
    )
    by_measure = {name: when(col("measure") == name, col("value")) for name in metrics}
    quartiles = {
        f"{name}s": percentile(v, [0.25, 0.5, 0.75], col("count"))
        for name, v in by_measure.items()
    }
    return histograms.groupBy("lang").agg(*alias_columns(quartiles))


def compute_word_perplexities(
    texts: WordBlocks,
    rules: QualityRules = QualityRules(),
    reference_model: WordModel | None = None,
) -> DataFrame:
    """Compute log perplexities per ``text_key`` with ``reference_model``, or by default a model fitted on ``texts``."""
    word_model = reference_model or WordModel.fit(
        texts, rules.word_order, keep_shards=False
    )
    return word_model.log_perplexities(texts, are_own=reference_model is None)


def apply_quality_rules(
    docs: DataFrame,
    model: LanguageModel,
    rules: QualityRules = QualityRules(),
    reference_model: WordModel | None = None,
    by_words: DataFrame | None = None,
) -> DataFrame:
    """Return counts, log perplexities, their accepted bands and a ``kept`` flag for each row of ``docs``.

    ``base_failed`` marks texts that are too short (including null and empty ones) or too repetitive. The remaining
    texts define the bands for their ``lang`` and are kept if they fall within them. A null ``lang`` is its own group.
    All-caps and templated texts have low per-byte perplexity; scattered symbols cause high per-word perplexity.
    In addition to the byte-level ``model``, a word model detects unusual vocabulary through ``unigram`` perplexity and
    random word order through ``order_gain``. Only low gain is penalized, since near-duplicates have the highest gain.
    The word model is fitted on ``docs`` unless a ``reference_model`` from another corpus is provided.

    Texts are never truncated, and duplicate rows get the same result. Other columns are dropped, and empty input
    produces empty output. To reuse the result of ``compute_word_perplexities`` for ``docs``, pass it as ``by_words``.
    """
    count_fields = ", ".join(f"{name} long" for name in _COUNT_COLUMNS)
    schema = f"doc_id long, lang string, text_key long, {count_fields}, n_bytes long, surprisal double"
    metrics_df = model.map_texts(
        docs.select(col("doc_id").cast("long"), "lang", text_key(), "text"),
        _compute_batch_metrics,
        schema,
    )
    if by_words is None:
        with ScratchDir(docs.sparkSession) as scratch:
            by_words = compute_word_perplexities(
                WordBlocks.of(docs, scratch), rules, reference_model
            )
    metrics_df = skew_join(metrics_df, by_words, "text_key").withColumn(
        "order_gain", col("unigram") - col("ngram")
    )
    is_repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * col(
        "n_words"
    )
    metrics_df = metrics_df.withColumn(
        "base_failed", (col("n_words") < max(rules.min_words, 1)) | is_repetitive
    )

    length_factor = sqrt(greatest(try_divide(col("lengths")[1], "n_words"), lit(1)))
    passes_rules = ~col("base_failed")
    detail_cols = []
    for unit in _PERPLEXITY_UNITS:
        q1, median, q3 = (col(f"{unit}s")[i] for i in range(3))
        half_width = length_factor * greatest(
            rules.band_iqrs * (q3 - q1), rules.min_band_share * median
        )
        passes_rules &= _log_perplexity(unit).between(
            median - half_width, median + half_width
        )
        detail_cols += [
            _log_perplexity(unit).alias(f"{unit}_log_perplexity"),
            (median - half_width).alias(f"{unit}_band_low"),
            (median + half_width).alias(f"{unit}_band_high"),
        ]
    median_gain = col("gains")[1]
    min_gain = least(
        rules.min_gain_share * median_gain / length_factor,
        median_gain - rules.max_gain_gap,
    )
    passes_rules &= col("order_gain") >= min_gain
    detail_cols += [
        col("ngram").alias("ngram_log_perplexity"),
        "order_gain",
        min_gain.alias("order_gain_low"),
    ]
    joined_df = left_join_lookup(
        metrics_df,
        materialize(_compute_quartiles(metrics_df.filter("NOT base_failed"))),
        ["lang"],
    )
    return joined_df.select(
        "doc_id",
        *_COUNT_COLUMNS,
        "base_failed",
        passes_rules.alias("kept"),
        *detail_cols,
    )
