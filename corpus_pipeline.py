"""Pipeline from raw documents to packed training sequences: filter, deduplicate, mix and pack.

Each stage takes the Spark session, the previous stage's output, and the directory of the corpus tables.
Every stage processes texts of any length without truncation, and returns no rows for empty input. All but the last
pass extra columns through, regardless of their names.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, struct, when

from lintel.llm.jobs import (
    LANGUAGE_WEIGHTS,
    fit_language_classifier,
    packed_sequences,
    packing_manifest,
    quality_labels,
)
from lintel.llm.mixing import MixtureConfig, mix_documents
from lintel.llm.near_duplicates import drop_near_duplicates
from lintel.llm.quality import fit_quality_model, filter_by_quality
from lintel.llm.repeats import remove_duplicate_passages
from lintel.llm.tables import read_corpus
from lintel.session import resolve_output_dir
from lintel.sources.sinks import ReleaseStore

# Disable upsampling, which would reintroduce duplicates right after deduplication.
MIXTURE = MixtureConfig(LANGUAGE_WEIGHTS, size=None, max_rate=1.0)


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a classifier trained on ``labels``; keep all rows if there are no labels.

    Null texts are treated as empty, and duplicate rows are kept or dropped together.
    """
    return filter_by_quality(
        docs, fit_quality_model(docs, quality_labels(spark, sf_dir))
    )


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate cluster (smallest id, nulls last). Texts without words are always kept."""
    return drop_near_duplicates(docs)


def remove_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate paragraphs and passages, and update ``n_chars``.

    Documents left empty are dropped, as are duplicate rows of 50 or more words. Null and already empty texts are kept.
    """
    deduped_df = remove_duplicate_passages(
        docs.select("doc_id", "text", struct("*").alias("original"))
    )
    updated_row = (
        col("original")
        .withField("text", col("text"))
        .withField("n_chars", length("text").cast("long"))
    )
    has_removals = size("removed") > 0
    filtered_df = deduped_df.filter(~has_removals | (col("text") != ""))
    return filtered_df.select(
        when(has_removals, updated_row).otherwise(col("original")).alias("row")
    ).select("row.*")


def mix_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents to match the target language mix. Language is inferred from the text, even if ``lang`` is null.

    Null and empty texts are sampled using the language priors, and rows with the same id share a random draw.
    """
    return mix_documents(docs, fit_language_classifier(docs, MIXTURE.weights), MIXTURE)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a 1,024-token sequence. A null text yields only the end token."""
    return packing_manifest(docs)


STAGES = [
    ("quality_classifier", filter_quality),
    ("near_dedup", remove_near_copies),
    ("substring_dedup", remove_repeats),
    ("mixing", mix_languages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Apply all stages to ``documents``. Each stage's output is written as Parquet and read back.

    Output goes to ``output_dir``, or to a new subdirectory of the shared directory. A rerun skips stages completed there.
    """
    store = ReleaseStore(spark, resolve_output_dir(spark, output_dir))
    docs = read_corpus(spark, sf_dir)
    for name, stage in STAGES:
        if not store.latest(name):
            with store.publish() as release_dir:
                stage(spark, docs, sf_dir).write.parquet(f"{release_dir}/{name}")
        docs = spark.read.parquet(store.require(name))
    return docs


def read_training_sequences(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return the packed token ids for a completed ``run`` in ``output_dir``, one row per sequence."""
    return packed_sequences(
        spark.read.parquet(ReleaseStore(spark, output_dir).require("mixing"))
    )
