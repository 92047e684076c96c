"""Test the base counts, language models and perplexity bands against pure Python references."""

import math
import random
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from lintel.llm import jobs, kneser_ney, word_blocks, word_model
from lintel.llm.frames import text_key
from lintel.llm.kneser_ney import (
    BEGIN,
    END,
    HashArrays,
    estimate_discounts,
    fit_language_model,
)
from lintel.llm.quality_rules import apply_quality_rules
from lintel.llm.statistics import compute_base_counts
from lintel.llm.texts import TextBatch
from lintel.llm.word_blocks import WordBlocks
from lintel.llm.word_model import WordModel
from lintel.session import ScratchDir
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    with_clashing_columns,
    split_words,
)
from tests.support import assert_rows, group_rows, load, collect_rows

NGRAM_ORDER = 3
FRAGMENTS = ["a ", "a b ", "é#", "\n", "\r", "a a a a ", "abcdefgh"]


def counts_of(text: str | None) -> dict:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    window_counts = Counter(windows)
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(character in "#*$%&|<>" for character in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(
            {
                i + k
                for i, window in enumerate(windows)
                if window_counts[window] > 1
                for k in range(8)
            }
        ),
    }


@settings(deadline=None, database=None)
@given(st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1))
@example(EDGE_CASE_TEXTS)
@example([None])
def test_base_counts(texts):
    actual = pa.table(
        compute_base_counts(TextBatch(pa.array(["skipped", *texts], pa.string())[1:]))
    )
    assert actual.to_pylist() == list(map(counts_of, texts))


class ReferenceKneserNeyModel:
    """Reference implementation of interpolated modified Kneser-Ney smoothing."""

    def __init__(self, texts: list[str | None]):
        self.counts = {
            NGRAM_ORDER: Counter(gram for text in texts for gram in self.grams(text))
        }
        for order in range(NGRAM_ORDER - 1, 0, -1):
            self.counts[order] = Counter(gram[1:] for gram in self.counts[order + 1])

    @staticmethod
    def grams(text: str | None) -> list[bytes]:
        padded = BEGIN * (NGRAM_ORDER - 1) + (text or "").encode() + END
        return [
            padded[i : i + NGRAM_ORDER] for i in range(len(padded) - NGRAM_ORDER + 1)
        ]

    def discounts(self, order: int) -> list[float]:
        n = Counter(self.counts[order].values())
        if all(n[k] for k in (1, 2, 3, 4)):
            estimates = [
                k - (k + 1) * n[1] / (n[1] + 2 * n[2]) * n[k + 1] / n[k]
                for k in (1, 2, 3)
            ]
            if min(estimates) > 0:
                return [0, *estimates]
        return [0, 0.5, 1, 1.5]

    def probability(self, gram: bytes) -> float:
        if not gram:
            return 1 / 256
        counts = self.counts[len(gram)]
        discounts = self.discounts(len(gram))
        backoff_prob = self.probability(gram[1:])
        context_counts = [
            count for other, count in counts.items() if other[:-1] == gram[:-1]
        ]
        if not context_counts:
            return backoff_prob
        discount_mass = sum(discounts[min(count, 3)] for count in context_counts)
        return (
            counts[gram]
            - discounts[min(counts[gram], 3)]
            + discount_mass * backoff_prob
        ) / sum(context_counts)

    def surprisal(self, text: str | None) -> float:
        return -sum(
            n * math.log(self.probability(gram))
            for gram, n in Counter(self.grams(text)).items()
        )


@pytest.mark.parametrize("order", [1, 2, 4, 5, 7])
@pytest.mark.parametrize("directory_bits", [1, 22])
def test_hash_arrays_backoff_matches_dict_lookup_for_any_directory_size(
    order, directory_bits, monkeypatch
):
    def encode_key(gram: bytes) -> int:
        return int.from_bytes(gram + b"\1", "little")

    def extract_ngrams(text: str | None) -> list[bytes]:
        padded = BEGIN * (order - 1) + (text or "").encode() + END
        return [padded[i : i + order] for i in range(len(padded) - order + 1)]

    def reference_log_prob(gram: bytes) -> float:
        if not gram:
            return -math.log(256)
        return (
            model[encode_key(gram)]
            if encode_key(gram) in model
            else model.get(-encode_key(gram[:-1]), 0) + reference_log_prob(gram[1:])
        )

    monkeypatch.setattr(kneser_ney, "_MAX_DIRECTORY_BITS", directory_bits)
    monkeypatch.setattr(kneser_ney, "_GRAMS_AT_ONCE", 100)
    rng = random.Random(order)
    texts = [None, "", "é語\0", generate_text(rng, 40), generate_text(rng, 5)]
    suffixes = sorted(
        {
            gram[start:]
            for text in texts
            for gram in extract_ngrams(text)
            for start in range(order)
        }
    )
    keys = [
        key for gram in suffixes for key in (encode_key(gram), -encode_key(gram[:-1]))
    ]
    for known_fraction in (0, 0.5, 1):
        model = {
            key: -rng.randrange(1, 99) / 8
            for key in keys
            if rng.random() < known_fraction
        }
        entries = pa.table(
            [list(model), list(model.values())],
            pa.schema({"key": pa.int64(), "value": pa.float32()}),
        )
        actual = HashArrays.of(order, entries).surprisal(pa.array(texts))
        assert actual.tolist() == pytest.approx(
            [-sum(map(reference_log_prob, extract_ngrams(text))) for text in texts]
        )


def test_byte_model_matches_reference_with_broadcast_and_join(spark, monkeypatch):
    rng = random.Random(2)
    corpus = [*EDGE_CASE_TEXTS, *(generate_text(rng, 12) for _ in range(25))]
    texts = [*corpus[:14], "unseen zebra", generate_text(rng, 10)]
    reference = ReferenceKneserNeyModel(corpus)
    model = fit_language_model(make_documents_df(spark, corpus), NGRAM_ORDER)
    assert reference.discounts(NGRAM_ORDER) != [0, 0.5, 1, 1.5]

    def score_batch(batch: pa.RecordBatch, arrays: HashArrays) -> dict:
        return {"doc_id": batch["doc_id"], "surprisal": arrays.surprisal(batch["text"])}

    monkeypatch.setattr(kneser_ney, "_BLOCK_BYTES", 5000)
    expected = [
        {"doc_id": doc_id, "surprisal": reference.surprisal(text)}
        for doc_id, text in enumerate(texts)
    ]
    for max_broadcast in (10**6, 0):
        scored_df = model.map_texts(
            make_documents_df(spark, texts),
            score_batch,
            "doc_id long, surprisal double",
            max_broadcast,
        )
        assert_rows(scored_df, expected, tolerance=1e-5)

    arrays = HashArrays.of(NGRAM_ORDER, model.entries.toArrow())
    for context in (b"ae", b"zq", BEGIN * 2):
        ngram_keys = int.from_bytes(context + b"\0\1", "little") + (
            np.arange(256) << 16
        )
        assert np.exp(arrays.log_probability(ngram_keys)).sum() == pytest.approx(1)


def score_words(docs_df, model: WordModel | None = None):
    with ScratchDir(docs_df.sparkSession) as scratch:
        blocks = WordBlocks.of(docs_df, scratch)
        scores_df = (model or WordModel.fit(blocks)).log_perplexities(
            blocks, are_own=model is None
        )
    return docs_df.select("doc_id", text_key()).join(scores_df, "text_key")


@pytest.mark.parametrize("shard_bytes", [10**6, 3000])
def test_word_model_matches_leave_one_out_trigram_reference(
    spark, monkeypatch, shard_bytes
):
    monkeypatch.setattr(word_model, "_SHARD_BYTES", shard_bytes)
    monkeypatch.setattr(word_model, "_MAX_TURNS", 3)
    rng = random.Random(5)
    texts = [
        *EDGE_CASE_TEXTS,
        *(" ".join(rng.choices("aaaabbbccdefghijk", k=15)) for _ in range(12)),
    ]
    padded = ([0, 0, *split_words(text), 1] for text in texts)
    trigrams_per_doc = [set(zip(words, words[1:], words[2:])) for words in padded]
    doc_freqs = Counter(
        gram for doc_trigrams in trigrams_per_doc for gram in doc_trigrams
    )

    def count_by_order(trigrams: Counter) -> list[Counter]:
        bigrams = Counter(gram[1:] for gram in trigrams)
        return [Counter(gram[1:] for gram in bigrams), bigrams, trigrams]

    corpus_counts = count_by_order(doc_freqs)
    discounts_by_order = [
        [0, *estimate_discounts(*map(list(order_counts.values()).count, (1, 2, 3, 4)))]
        for order_counts in corpus_counts
    ]

    def compute_surprisals(gram: tuple) -> np.ndarray:
        probs = [1 / len(corpus_counts[0])]
        for order, counts, discounts in zip(
            (1, 2, 3), count_by_order(doc_freqs - Counter([gram])), discounts_by_order
        ):
            gram_count, context_counts = counts[gram[-order:]], [
                n for other, n in counts.items() if other[:-1] == gram[-order:-1]
            ]
            discount_mass = sum(discounts[min(n, 3)] for n in context_counts)
            probs.append(
                (gram_count - discounts[min(gram_count, 3)] + discount_mass * probs[-1])
                / sum(context_counts)
                if context_counts
                else probs[-1]
            )
        return -np.log(probs)

    means = [
        np.mean(list(map(compute_surprisals, doc_trigrams)), axis=0).tolist()
        for doc_trigrams in trigrams_per_doc
    ]
    expected = [
        {"doc_id": doc_id, "unigram": mean[1], "ngram": mean[3]}
        for doc_id, mean in enumerate([*means, means[-1]])
    ]
    assert_rows(
        score_words(make_documents_df(spark, [*texts, texts[-1]]).repartition(3)),
        expected,
        tolerance=1e-5,
    )


def test_saved_word_model_scores_unseen_texts(spark, tmp_path):
    rng = random.Random(4)
    phrases = [generate_text(rng, 3) for _ in range(30)]
    *corpus, unseen = (" ".join(rng.choices(phrases, k=20)) for _ in range(60))
    with ScratchDir(spark) as scratch:
        WordModel.fit(WordBlocks.of(make_documents_df(spark, corpus), scratch)).save(
            str(tmp_path / "words")
        )
    unseen_df = make_documents_df(
        spark,
        [
            unseen,
            " ".join(reversed(split_words(unseen))),
            generate_text(rng, 60, "xyz"),
            None,
        ],
    )
    scored_rows = collect_rows(
        score_words(unseen_df, WordModel.load(spark, str(tmp_path / "words"))).orderBy(
            "doc_id"
        )
    )
    in_domain_score, reversed_score, oov_score, null_score = (
        row["ngram"] for row in scored_rows
    )
    assert in_domain_score < 2.5 < min(reversed_score, oov_score) and math.isfinite(
        null_score
    )


def test_loaded_model_matches_fitted_model_and_blocks_are_not_shuffled(
    spark, monkeypatch, tmp_path
):
    monkeypatch.setattr(word_model, "_SHARD_BYTES", 2000)
    monkeypatch.setattr(word_blocks, "_BLOCK_BYTES", 1000)
    rng = random.Random(7)
    docs_df = make_documents_df(
        spark,
        [
            *EDGE_CASE_TEXTS,
            *(" ".join(rng.choices("aaabbcdefghijklmnop", k=40)) for _ in range(60)),
        ],
    )
    with ScratchDir(spark) as scratch:
        blocks = WordBlocks.of(docs_df, scratch)
        fitted_model = WordModel.fit(blocks, order=4)
        fitted_model.save(str(tmp_path / "words"))
        loaded_scores_df = WordModel.load(
            spark, str(tmp_path / "words")
        ).log_perplexities(blocks, are_own=True)
        assert_rows(
            loaded_scores_df,
            fitted_model.log_perplexities(blocks, are_own=True),
            "text_key",
            tolerance=1e-12,
        )

        visited_df = blocks.visit_with(
            fitted_model.answers,
            lambda block, _: pa.table({"block": [block.number]}),
            "block long",
        )
        assert (
            visited_df._jdf.queryExecution().executedPlan().toString().count("Exchange")
            == 1
        )
    assert fitted_model.n_shards > 2 and not spark.catalog.listTables(
        pattern="lintel_*"
    )


def test_perplexity_bands_are_computed_per_language(spark):
    rng = random.Random(3)
    alphabets = {"en": "abc", None: "defghijklmnopqrstuvw"}
    typical_docs = [
        {"text": generate_text(rng, 300, letters), "lang": lang}
        for lang, letters in [*alphabets.items()] * 20
    ]
    mislabeled_docs = [
        {"text": typical_docs[0]["text"], "lang": None},
        {"text": typical_docs[1]["text"], "lang": "en"},
    ]
    invalid_texts = [*EDGE_CASE_TEXTS, "a b c d e f g h i " * 100_000]
    docs_df = with_clashing_columns(
        make_documents_df(
            spark,
            [
                *typical_docs,
                *mislabeled_docs,
                *invalid_texts,
                typical_docs[0] | {"doc_id": 0},
            ],
        )
    )
    rows = collect_rows(apply_quality_rules(docs_df, fit_language_model(docs_df)))

    expected = [
        {"doc_id": doc_id, "base_failed": doc_id > 41, "kept": doc_id < 40}
        for doc_id in [0, *range(42 + len(invalid_texts))]
    ]
    assert_rows(rows, expected)
    low_outlier, high_outlier = (
        next(row for row in rows if row["doc_id"] == doc_id) for doc_id in (40, 41)
    )
    assert low_outlier["byte_log_perplexity"] < low_outlier["byte_band_low"]
    assert high_outlier["byte_log_perplexity"] > high_outlier["byte_band_high"]


def test_keeps_good_sample_documents_and_rejects_most_bad_ones(spark, sample_dir):
    rows_by_id = {
        row["doc_id"]: row
        for row in collect_rows(jobs.perplexity_verdicts(spark, sample_dir))
    }
    expected = [
        {"doc_id": doc["doc_id"]} | counts_of(doc["text"])
        for doc in load(sample_dir, "documents")
    ]
    assert_rows(list(rows_by_id.values()), expected)

    labels_by_quality = group_rows(
        load(sample_dir, "labels"), lambda label: label["quality"]
    )
    bad_rows, good_rows = (
        [rows_by_id[label["doc_id"]] for label in labels_by_quality[quality]]
        for quality in (0, 1)
    )
    assert np.mean([row["kept"] for row in good_rows if not row["base_failed"]]) > 0.99
    assert np.mean([row["kept"] for row in bad_rows]) < 0.5


def test_perplexity_bands_reject_most_bad_documents_that_pass_base_rules(
    spark, sample_dir
):
    dataset_dir = str(Path(sample_dir).with_name("sf0.1"))
    rows = collect_rows(
        jobs.perplexity_verdicts(spark, dataset_dir).filter("NOT base_failed")
    )
    quality_by_id = {
        label["doc_id"]: label["quality"] for label in load(dataset_dir, "labels")
    }
    bad_kept_flags, good_kept_flags = (
        [row["kept"] for row in rows if quality_by_id.get(row["doc_id"]) == label]
        for label in (0, 1)
    )
    assert np.mean(good_kept_flags) > 0.99
    assert np.mean(bad_kept_flags) < 0.25


def test_rejects_documents_with_shuffled_words(spark, sample_dir):
    dataset_dir = str(Path(sample_dir).with_name("sf0.1"))
    rng = random.Random(6)
    docs = load(dataset_dir, "documents")
    good_ids = {
        label["doc_id"]
        for label in load(dataset_dir, "labels")
        if label["quality"] == 1
    }
    # Generate synthetic incoherent text by shuffling the words of good documents.
    shuffled_docs = [
        doc
        for doc in docs
        if doc["doc_id"] in good_ids and len(split_words(doc["text"])) >= 100
    ][:100]
    for doc in shuffled_docs:
        doc["text"] = " ".join(
            sorted(split_words(doc["text"]), key=lambda _: rng.random())
        )
    docs_df = spark.createDataFrame(pa.Table.from_pylist(docs)).repartition(8)
    kept_by_id = dict(
        apply_quality_rules(docs_df, fit_language_model(docs_df))
        .select("doc_id", "kept")
        .collect()
    )
    assert np.mean([kept_by_id[doc["doc_id"]] for doc in shuffled_docs]) < 0.1


def test_handles_empty_corpus(spark):
    model = fit_language_model(make_documents_df(spark, []))
    assert not collect_rows(apply_quality_rules(make_documents_df(spark, []), model))
    assert_rows(
        apply_quality_rules(make_documents_df(spark, ["abc"]), model),
        [{"byte_log_perplexity": math.log(256)}],
    )


def test_model_without_shards_stores_no_arrays_and_matches_full_model(spark, tmp_path):
    rng = random.Random(8)
    docs_df = make_documents_df(
        spark,
        [
            *EDGE_CASE_TEXTS,
            *(" ".join(rng.choices("aaabbcdefghijklmnop", k=40)) for _ in range(30)),
        ],
    )
    with ScratchDir(spark) as scratch:
        blocks = WordBlocks.of(docs_df, scratch)
        no_shards_model, full_model = (
            WordModel.fit(blocks, keep_shards=keep) for keep in (False, True)
        )
        stored_df = spark.read.parquet(*no_shards_model.answers.inputFiles())

        assert stored_df.filter("block IS NULL AND packed IS NOT NULL").isEmpty()
        assert_rows(
            *(
                model.log_perplexities(blocks, are_own=True)
                for model in (no_shards_model, full_model)
            ),
            "text_key",
            tolerance=0,
        )
        with pytest.raises(ValueError, match="keep_shards"):
            no_shards_model.save(str(tmp_path / "words"))


def test_trigram_lookup_results_join_blocks_without_extra_shuffle(spark, monkeypatch):
    monkeypatch.setattr(word_model, "_SHARD_BYTES", 2000)
    rng = random.Random(9)
    docs_df = make_documents_df(
        spark,
        [
            *EDGE_CASE_TEXTS,
            *(" ".join(rng.choices("aaabbcdefghijklmnop", k=40)) for _ in range(60)),
        ],
    )
    with ScratchDir(spark) as scratch:
        blocks = WordBlocks.of(docs_df.repartition(3), scratch)
        no_shards_model, full_model = (
            WordModel.fit(blocks, keep_shards=keep) for keep in (False, True)
        )
        visited_df = blocks.visit_with(
            no_shards_model.answers,
            lambda block, _: pa.table({"block": [block.number]}),
            "block long",
        )
        plan = visited_df._jdf.queryExecution().executedPlan().toString()

        # The blocks and both rounds of trigram lookup results use bucketed scans, listed before the only shuffle.
        assert (
            plan.count("Exchange") == 1
            and plan.partition("Exchange")[0].count("Bucketed: true") == 3
        )
        assert_rows(
            *(
                model.log_perplexities(blocks, are_own=True)
                for model in (no_shards_model, full_model)
            ),
            "text_key",
            tolerance=0,
        )


def test_models_share_one_deduplication_pass_and_preserve_edge_case_results(
    spark, tmp_path, monkeypatch
):
    rng = random.Random(10)
    texts = [*EDGE_CASE_TEXTS, None, "", *(generate_text(rng, 40) for _ in range(12))]
    docs_df = make_documents_df(spark, [*texts, *texts[-3:]])
    docs_df = docs_df.union(docs_df.filter("doc_id % 4 = 0")).union(
        docs_df.filter("doc_id = 1").withColumn("doc_id", lit(None))
    )
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    expected = collect_rows(apply_quality_rules(docs_df, fit_language_model(docs_df)))

    for module in (kneser_ney, word_blocks):
        monkeypatch.setattr(
            module,
            "distinct_texts",
            lambda *_: pytest.fail("The copies are searched for again."),
        )
    assert_rows(jobs.perplexity_verdicts(spark, str(tmp_path)), expected)
