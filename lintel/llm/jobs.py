"""Reports that apply one operator each to a whole corpus table."""

import os
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_position,
    coalesce,
    col,
    crc32,
    lit,
    octet_length,
    sha2,
)

from lintel.llm.bpe import BpeCodec
from lintel.llm.divergence import AuditConfig, audit_sources
from lintel.llm.domains import DomainClassifier, fit_domain_classifier
from lintel.llm.frames import distinct_texts
from lintel.llm.kneser_ney import fit_language_model
from lintel.llm.mixing import MixtureConfig, plan_mixture
from lintel.llm.near_duplicates import cluster_near_duplicates
from lintel.llm.neighbours import SearchConfig, find_nearest_neighbours
from lintel.llm.packing import assemble_sequences, pack_pieces
from lintel.llm.prefix_trie import build_prefix_trie
from lintel.llm.quality import fit_quality_model, with_quality_score
from lintel.llm.quality_rules import (
    QualityRules,
    apply_quality_rules,
    compute_word_perplexities,
)
from lintel.llm.repeats import remove_duplicate_passages
from lintel.llm.sharding import assign_shards, compute_shard_id
from lintel.llm.shingles import JaccardSimilarity
from lintel.llm.tables import read_corpus
from lintel.llm.tokens import tokenize_into_pieces
from lintel.llm.word_blocks import WordBlocks
from lintel.session import ScratchDir

LANGUAGE_WEIGHTS = {"en": 0.4, "de": 0.225, "fr": 0.225, "es": 0.15}


def quality_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labels that the quality classifier learns from: 1 for a good document, 0 for a bad one."""
    return read_corpus(spark, data_dir, "labels").select(
        "doc_id", col("quality").alias("label")
    )


def fit_language_classifier(
    docs: DataFrame, weights: Mapping[str, float]
) -> DomainClassifier:
    """A classifier of the weighted languages, learnt from documents that state their ``lang``."""
    return fit_domain_classifier(
        docs, docs.select("doc_id", col("lang").alias("label")), list(weights)
    )


def tokenizer_path(name: str) -> str:
    """The file of that name in the folder that ``TOKENIZER_DIR`` names."""
    if "TOKENIZER_DIR" not in os.environ:
        raise FileNotFoundError(
            f"Pass a tokenizer file, or set TOKENIZER_DIR to the folder that holds {name}."
        )
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packing_manifest(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    capacity: int = 1024,
    end_id: int = 2,
) -> DataFrame:
    """Each piece's place in a training sequence, with the checksum of its ids instead of the ids.

    The tokenizer defaults to ``byte_bpe_50k.json`` in the folder that ``TOKENIZER_DIR`` names.
    """
    pieces = tokenize_into_pieces(
        docs, tokenizer_file or tokenizer_path("byte_bpe_50k.json"), capacity, end_id
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), capacity
    )


def packed_sequences(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    capacity: int = 1024,
    end_id: int = 2,
) -> DataFrame:
    """The sequences that ``packing_manifest`` describes, each with its ids."""
    pieces = tokenize_into_pieces(
        docs, tokenizer_file or tokenizer_path("byte_bpe_50k.json"), capacity, end_id
    )
    return assemble_sequences(pack_pieces(pieces, capacity))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality. A third of the ids is held out of training, to measure accuracy on."""
    docs = read_corpus(spark, data_dir)
    held_out = crc32(col("doc_id").cast("string")) % 3 == 1
    scored = with_quality_score(
        docs, fit_quality_model(docs, quality_labels(spark, data_dir).filter(~held_out))
    )
    predicted = (col("score") >= 0.5).cast("int")
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def perplexity_verdicts(
    spark: SparkSession, data_dir: str, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Judge every document by basic counts, and by its perplexity under a model of the whole corpus."""
    docs = read_corpus(spark, data_dir)
    with ScratchDir(spark) as scratch:
        # Both models share one search for copies. Those leave the disk before the words are counted, which needs most.
        with ScratchDir(spark) as copies:
            distinct = distinct_texts(docs, copies, store_copies=True)
            model = fit_language_model(docs, distinct=distinct)
            texts = WordBlocks.of(docs, scratch, distinct)
        by_words = compute_word_perplexities(texts, rules)
    return apply_quality_rules(docs, model, rules, by_words=by_words)


def texts_without_repeats(
    spark: SparkSession, data_dir: str, min_words: int = 50
) -> DataFrame:
    """Every document's text without the paragraphs and passages that came earlier, and what was cut."""
    n_removed = aggregate(
        "removed",
        lit(0).cast("long"),
        lambda n, span: n + span.end_word - span.first_word,
    )
    cut = remove_duplicate_passages(
        read_corpus(spark, data_dir).select("doc_id", "text"), min_words
    )
    return cut.withColumn("n_removed_words", n_removed)


def embedding_neighbours(
    spark: SparkSession,
    data_dir: str,
    every: int = 20,
    search: SearchConfig = SearchConfig(),
) -> DataFrame:
    """The nearest of all embeddings, by inner product, to each one whose id is a multiple of ``every``."""
    vectors = read_corpus(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        vectors, vectors.filter(col("vec_id") % every == 0), search
    )


def shard_manifest(spark: SparkSession, data_dir: str, shards: int = 8) -> DataFrame:
    """Each document's size with a separator, checksum, shard and slot, and its shard once there is one more.

    ``law`` tells readers of the manifest what decided the shards: the key, not sizes or counts.
    """
    docs = read_corpus(spark, data_dir)
    text = coalesce("text", lit(""))
    digests = docs.select(
        "doc_id",
        (octet_length(text).cast("long") + 1).alias("size"),
        crc32(text).alias("text_crc32"),
        lit("key").alias("law"),
    )
    return assign_shards(digests, shards).withColumn(
        "grown_shard", compute_shard_id(docs, "doc_id", shards + 1)
    )


def language_mixture(
    spark: SparkSession,
    data_dir: str,
    mixture: MixtureConfig = MixtureConfig(LANGUAGE_WEIGHTS),
) -> DataFrame:
    """How often to take each document so that the languages reach their target shares of the tokens."""
    docs = read_corpus(spark, data_dir)
    classifier = fit_language_classifier(docs, mixture.weights)
    likeliest = lit(list(classifier.domains))[
        array_position("posterior", array_max("posterior")) - 1
    ]
    return plan_mixture(docs, classifier, mixture).withColumn("domain", likeliest)


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Pack all documents into sequences of 1,024 tokens, and list where each piece goes."""
    return packing_manifest(read_corpus(spark, data_dir), tokenizer_file)


def duplicate_classes(
    spark: SparkSession,
    data_dir: str,
    similarity: JaccardSimilarity = JaccardSimilarity(3, 85),
) -> DataFrame:
    """Each document's class of near copies, and whether its id is the one that stays."""
    classes = cluster_near_duplicates(read_corpus(spark, data_dir), similarity)
    return classes.withColumn("kept", col("doc_id").eqNullSafe(col("component_id")))


def conversation_trie(spark: SparkSession, data_dir: str) -> DataFrame:
    """The beginnings that conversations share, as a trie, with the tokens that computing each once would save."""
    return build_prefix_trie(read_corpus(spark, data_dir, "conversations"))


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Encode and decode every document, and list its number of tokens and the digests of its ids and decoded text."""
    codec = BpeCodec(spark, tokenizer_file or tokenizer_path("word_bpe_49k.json"))
    digests = {
        "ids_sha256": sha2("ids", 256),
        "decoded_sha256": sha2(codec.decode("ids"), 256),
    }
    return codec.encode(read_corpus(spark, data_dir)).withColumns(digests).drop("ids")


def source_divergence(
    spark: SparkSession, data_dir: str, audit: AuditConfig = AuditConfig()
) -> DataFrame:
    """How far each source lies from the others of its language, and the terms that set it apart."""
    return audit_sources(read_corpus(spark, data_dir), audit)
