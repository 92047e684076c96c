"""Test the quality classifier's held-out accuracy and score invariance."""

import random
import string
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import coalesce, col, lit, when

from lintel.llm import jobs
from lintel.llm.boosting import BoostingConfig, fit_trees, sigmoid
from lintel.llm.quality import fit_quality_model, filter_by_quality, with_quality_score
from lintel.llm.statistics import compute_text_features
from lintel.llm.tables import read_corpus
from lintel.llm.texts import TextBatch
from lintel.sources.tables import create_local_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    preserves_clashing_columns,
    generate_text,
    with_clashing_columns,
    split_words,
)
from tests.llm.test_quality_rules import counts_of
from tests.support import assert_rows, load, collect_rows

LABELS_SCHEMA = "doc_id long, label int"


def test_boosted_trees_learn_feature_interaction_and_match_recursive_traversal():
    features = np.random.default_rng(1).normal(size=(3000, 3))
    labels = ((features[:, 0] > 0.3) ^ (features[:, 1] > -0.2)).astype(int)
    model = fit_trees(
        features[:2000], labels[:2000], BoostingConfig(trees=30, feature_share=1.0)
    )
    assert np.mean((model.probability(features[2000:]) > 0.5) == labels[2000:]) > 0.98

    def get_leaf_value(tree: int, row: np.ndarray, node: int = 1) -> float:
        if node >= 16:
            return model.leaves[tree, node - 16]
        return get_leaf_value(
            tree,
            row,
            2 * node + (row[model.features[tree, node]] > model.thresholds[tree, node]),
        )

    expected = [
        sigmoid(model.base + sum(get_leaf_value(tree, row) for tree in range(30)))
        for row in features[:50]
    ]
    assert model.probability(features[:50]) == pytest.approx(expected)


def test_split_maximizes_gain_over_all_features_and_thresholds():
    rng = np.random.default_rng(2)
    features = rng.normal(size=(80, 4))
    labels = (features[:, 2] + rng.normal(size=80) > 0).astype(int)
    model = fit_trees(
        features, labels, BoostingConfig(trees=1, depth=1, feature_share=1.0)
    )
    prior = sigmoid(model.base)

    def score_split(feature: int, threshold: float) -> float:
        children = (
            labels[(features[:, feature] > threshold) == is_right]
            for is_right in (False, True)
        )
        return sum(
            (prior - child).sum() ** 2 / (len(child) * prior * (1 - prior) + 1)
            for child in children
        )

    best_score = max(
        score_split(feature, threshold)
        for feature in range(4)
        for threshold in features[:, feature]
    )
    assert score_split(model.features[0, 1], model.thresholds[0, 1]) == pytest.approx(
        best_score
    )


def test_text_features_match_python_reference():
    texts = [*EDGE_CASE_TEXTS, "Go! go, GO! (12) a b c d e f g h a b c d e f g h"]
    for text, actual in zip(
        texts, pa.table(compute_text_features(TextBatch(pa.array(texts)))).to_pylist()
    ):
        words, counts = [word.encode() for word in split_words(text)], counts_of(text)
        word_bytes, punctuation = b"".join(words), string.punctuation.encode()
        n_lines = sum(bool(split_words(line)) for line in (text or "").split("\n")) or 1
        word_counts = {
            "tiny_word": sum(len(word) == 1 for word in words),
            "short_word": sum(len(word) in (2, 3) for word in words),
            "mark_first": sum(word[0] in punctuation for word in words),
            "mark_last": sum(word[-1] in punctuation for word in words),
            "distinct_word": len(set(words)),
            "top_word": max(Counter(words).values(), default=0),
            "repeat_word": counts["n_repeat_words"],
        }
        byte_classes = {
            "lower_case": string.ascii_lowercase,
            "upper_case": string.ascii_uppercase,
            "digit": string.digits,
        }
        byte_classes |= {
            "symbol": "#*$%&|<>",
            "pause": ".,;:",
            "exclamation": "!?",
            "punctuation": string.punctuation,
        }
        byte_classes["non_ascii"] = "".join(map(chr, range(128, 256)))
        expected = {
            f"{name}_share": n / (len(words) or 1) for name, n in word_counts.items()
        }
        for name, chars in byte_classes.items():
            expected[f"{name}_share"] = sum(
                chr(byte) in chars for byte in word_bytes
            ) / (len(word_bytes) or 1)
        expected |= {
            "words": len(words),
            "longest_word": max(map(len, words), default=0),
        }
        expected |= {
            "words_per_line": len(words) / n_lines,
            "repeated_line_share": counts["n_dup_lines"] / n_lines,
        }
        assert actual == pytest.approx(
            expected | {"mean_word_size": len(word_bytes) / (len(words) or 1)}
        )


def test_predicts_held_out_labels_without_leakage(spark, sample_dir, tmp_path):
    scores = {
        row["doc_id"]: row
        for row in collect_rows(jobs.quality_scores(spark, sample_dir))
    }
    labels = [row for row in load(sample_dir, "labels") if row["quality"] is not None]
    held_out = [row for row in labels if scores[row["doc_id"]]["held_out"]]

    assert len(scores) == len(load(sample_dir, "documents"))
    assert all(
        row["held_out"] == (zlib.crc32(str(doc_id).encode()) % 3 == 1)
        for doc_id, row in scores.items()
    )
    assert (
        np.mean(
            [scores[row["doc_id"]]["predicted"] == row["quality"] for row in held_out]
        )
        >= 0.95
    )

    flipped_label = when(
        col("doc_id").isin([row["doc_id"] for row in held_out]), 1 - col("quality")
    )
    modified_labels_df = read_corpus(spark, sample_dir, "labels").withColumn(
        "quality", coalesce(flipped_label, "quality")
    )
    modified_labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    modified_docs_df = read_corpus(spark, sample_dir).withColumns(
        {"lang": lit("xx"), "source": lit("other")}
    )
    modified_docs_df.repartition(3).write.parquet(str(tmp_path / "documents.parquet"))
    assert_rows(jobs.quality_scores(spark, str(tmp_path)), list(scores.values()))


def test_scores_edge_case_rows_and_preserves_columns(spark):
    rng = random.Random(1)
    # The low-quality texts are corrupted on purpose.
    clean_texts = [generate_text(rng, rng.randint(30, 300)) for _ in range(40)]
    corrupted_texts = [text.replace(" ", "### ") for text in clean_texts[:20]]
    corrupted_suffix_text = generate_text(rng, 2000) + " " + corrupted_texts[0] * 3000
    docs_df = make_documents_df(
        spark,
        [
            *clean_texts,
            *corrupted_texts,
            *EDGE_CASE_TEXTS,
            {"doc_id": None, "text": clean_texts[0]},
            corrupted_suffix_text,
        ],
    )
    labels = [
        {"doc_id": doc_id, "label": int(doc_id < 40)}
        for doc_id in [*range(60), 0, 999, -1]
    ]
    labels += [
        {"doc_id": None, "label": 0},
        {"doc_id": 1, "label": None},
        {"doc_id": 2, "label": 7},
    ]
    model = fit_quality_model(
        with_clashing_columns(docs_df), create_local_df(spark, labels, LABELS_SCHEMA)
    )
    rows = collect_rows(
        with_quality_score(
            with_clashing_columns(docs_df.union(docs_df)).withColumn(
                "score", lit("old")
            ),
            model,
        )
    )
    scores = {row["text"]: row["score"] for row in rows}

    assert len(rows) == 2 * docs_df.count() and preserves_clashing_columns(rows)
    assert (
        all(0 <= row["score"] == scores[row["text"]] <= 1 for row in rows)
        and scores[None] == scores[""]
    )
    assert (
        min(scores[text] for text in clean_texts)
        > 0.5
        > max(scores[text] for text in [*corrupted_texts, corrupted_suffix_text])
    )
    assert (
        filter_by_quality(docs_df, model).count()
        == sum(row["score"] >= 0.5 for row in rows) / 2
    )


def test_scores_default_to_one_half_without_labels(spark):
    model = fit_quality_model(
        make_documents_df(spark, []), create_local_df(spark, [], LABELS_SCHEMA)
    )
    assert {
        row["score"]
        for row in collect_rows(
            with_quality_score(make_documents_df(spark, EDGE_CASE_TEXTS), model)
        )
    } == {0.5}
    assert not collect_rows(with_quality_score(make_documents_df(spark, []), model))
