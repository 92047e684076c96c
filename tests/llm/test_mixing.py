"""Tests for domain posteriors and for fitting sampling rates to target mixture weights."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col

from lintel.llm import jobs
from lintel.llm.domains import fit_domain_classifier
from lintel.llm.mixing import (
    MixtureConfig,
    fit_sampling_rates,
    mix_documents,
    plan_mixture,
)
from lintel.llm.tables import read_corpus
from lintel.sources.tables import create_local_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    preserves_clashing_columns,
    generate_text,
    with_clashing_columns,
)
from tests.support import collect_rows


def fitted(
    spark, token_counts: np.ndarray, posteriors: np.ndarray, config: MixtureConfig
) -> np.ndarray:
    rows = (
        {"no": i, "n_tokens": n, "posterior": p}
        for i, (n, p) in enumerate(zip(token_counts, posteriors))
    )
    membership_df = create_local_df(
        spark, rows, "no int, n_tokens long, posterior array<double>"
    )
    rates = fit_sampling_rates(membership_df, tuple(config.weights), config)
    return np.array(
        membership_df.orderBy("no").select(rates.of(col("posterior"))).collect()
    ).ravel()


def test_soft_memberships_meet_targets_with_minimal_rate_change(spark):
    rng = np.random.default_rng(3)
    token_counts = rng.integers(1, 500, 300)
    posteriors = rng.dirichlet([0.3, 0.2, 0.1], 300)
    rates = fitted(
        spark, token_counts, posteriors, MixtureConfig({"a": 4, "b": 3.5, "c": 2.5})
    )

    residuals = (
        np.array([0.4, 0.35, 0.25]) * token_counts.sum() - token_counts @ posteriors
    )
    assert rates == pytest.approx(
        1
        + posteriors
        @ np.linalg.solve(posteriors.T * token_counts @ posteriors, residuals),
        abs=1e-3,
    )


def test_rates_stay_within_bounds_when_targets_cannot_be_met(spark):
    config = MixtureConfig({"large": 1, "scarce": 1, "unwanted": 0}, max_rate=3)
    assert fitted(spark, np.array([800, 100, 100]), np.eye(3), config) == pytest.approx(
        [0.625, 3, 0]
    )


def test_reports_non_convergence_at_max_steps(spark, caplog):
    rows = [
        {"n_tokens": 1, "posterior": [probability, 1 - probability]}
        for probability in (0.4, 0.6)
    ]
    membership_df = create_local_df(
        spark, rows, "n_tokens long, posterior array<double>"
    )
    assert not fit_sampling_rates(
        membership_df, ("a", "b"), MixtureConfig({"a": 11, "b": 9}, max_steps=2)
    ).converged
    assert "haven't converged" in caplog.text


def test_posteriors_match_reference_naive_bayes_for_any_text_length(spark):
    texts_by_label = {"a": ["x x y", "x z"], "b": ["y y y w"]}
    texts = ["x", "y w unseen", "", "x y " * 300_000]
    train_df = make_documents_df(
        spark,
        [
            {"text": text, "lang": label}
            for label, examples in texts_by_label.items()
            for text in examples
        ],
    )
    classifier = fit_domain_classifier(
        train_df,
        train_df.select("doc_id", col("lang").alias("label")),
        list(texts_by_label),
    )
    class_counts = [
        Counter(" ".join(examples).split()) for examples in texts_by_label.values()
    ]
    corpus_counts = sum(class_counts, Counter())

    def compute_posterior(word_counts: Counter) -> np.ndarray:
        scores = np.log([len(examples) + 1 for examples in texts_by_label.values()])
        for word, n in word_counts.items():
            background_prob = (corpus_counts[word] + 1) / (
                corpus_counts.total() + 2**16
            )
            likelihoods = [
                0.9 * counts[word] / counts.total() + 0.1 * background_prob
                for counts in class_counts
            ]
            scores += n * np.log(likelihoods) / word_counts.total() ** 0.5
        return np.exp(scores - np.logaddexp.reduce(scores))

    for text, actual in (
        make_documents_df(spark, texts)
        .select("text", classifier.membership("text")["posterior"])
        .collect()
    ):
        assert actual == pytest.approx(
            compute_posterior(Counter(text.split())), abs=1e-5
        )


def test_limiting_domain_is_fully_sampled_when_size_is_none(spark):
    config = MixtureConfig({"large": 3, "scarce": 1}, size=None, max_rate=1)
    assert fitted(spark, np.array([900, 100]), np.eye(2), config) == pytest.approx(
        [1 / 3, 1]
    )


def test_predicts_language_of_unlabelled_documents(spark, sample_dir):
    docs = read_corpus(spark, sample_dir).filter(
        "text IS NOT NULL AND lang IS NOT NULL"
    )
    labels = docs.filter("doc_id % 2 = 0").select("doc_id", col("lang").alias("label"))
    classifier = fit_domain_classifier(
        docs, labels, [*jobs.LANGUAGE_WEIGHTS, "absent"], max_labelled=200
    )
    rows = (
        docs.filter("doc_id % 2 = 1")
        .select("lang", classifier.membership("text")["posterior"])
        .collect()
    )

    assert classifier.domains == tuple(jobs.LANGUAGE_WEIGHTS)
    assert (
        np.mean(
            [
                classifier.domains[np.argmax(posterior)] == lang
                for lang, posterior in rows
            ]
        )
        > 0.95
    )


def test_mixture_matches_target_weights_on_sample_documents(spark, sample_dir):
    plan = collect_rows(jobs.language_mixture(spark, sample_dir))
    weights = list(jobs.LANGUAGE_WEIGHTS.values())
    total_tokens = sum(row["n_tokens"] for row in plan)
    for multiplier_col, tolerance in (("rate", 1e-4), ("copies", 0.07)):
        domain_tokens = sum(
            row[multiplier_col] * row["n_tokens"] * np.array(row["posterior"])
            for row in plan
        )
        assert domain_tokens / total_tokens == pytest.approx(weights, abs=tolerance)
    assert all(abs(row["copies"] - row["rate"]) < 1 for row in plan)


def test_edge_case_rows_are_sampled_as_planned(spark):
    rng = random.Random(10)
    labelled_docs = [
        {"text": generate_text(rng, 80, alphabet), "lang": alphabet}
        for alphabet in ["ab"] * 30 + ["yz"] * 10
    ]
    bilingual_doc = {
        "text": f"{labelled_docs[0]['text']} {labelled_docs[-1]['text']}",
        "lang": "other",
    }
    edge_case_docs = [
        {"text": text, "lang": None, "n_chars": None} for text in EDGE_CASE_TEXTS
    ]
    duplicate_docs = [
        labelled_docs[0] | {"doc_id": 0},
        labelled_docs[-1] | {"doc_id": None},
    ]
    docs = with_clashing_columns(
        make_documents_df(
            spark, [*labelled_docs, bilingual_doc, *edge_case_docs, *duplicate_docs]
        )
    )
    config = MixtureConfig({"ab": 1, "yz": 1}, tokens="n_chars")
    classifier = jobs.fit_language_classifier(docs, config.weights)
    plan, mixed_rows = (
        collect_rows(transform(docs, classifier, config))
        for transform in (plan_mixture, mix_documents)
    )
    plan_by_id = {row["doc_id"]: row for row in plan}

    assert Counter(row["doc_id"] for row in mixed_rows) == Counter(
        r["doc_id"] for r in plan for _ in range(r["copies"])
    )
    assert preserves_clashing_columns(mixed_rows) and len(plan) == docs.count()
    assert plan_by_id[0]["rate"] < plan_by_id[40]["rate"] < plan_by_id[39]["rate"]
    assert plan_by_id[41]["n_tokens"] == 0 and plan_by_id[41][
        "posterior"
    ] == pytest.approx([0.75, 0.25], abs=0.02)


def test_handles_missing_labels_and_empty_input(spark):
    config = MixtureConfig({"a": 3, "b": 1}, size=0.5)
    empty_df = make_documents_df(spark, [])
    classifier = jobs.fit_language_classifier(empty_df, config.weights)
    assert not collect_rows(mix_documents(empty_df, classifier, config))
    assert {
        row["rate"]
        for row in collect_rows(
            plan_mixture(make_documents_df(spark, EDGE_CASE_TEXTS), classifier, config)
        )
    } == {0.5}
