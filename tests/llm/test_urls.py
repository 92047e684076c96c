"""Tests for URL parsing, rule matching and held-out accuracy. All URLs are synthetic."""

import random
from collections import Counter

import numpy as np
import pytest

from lintel.llm.urls import (
    ALLOW,
    BLOCK,
    UrlRule,
    fit_url_model,
    held_out_accuracy,
    classify_urls,
)
from lintel.sources.tables import create_local_df
from tests.llm.support import (
    preserves_clashing_columns,
    generate_text,
    with_clashing_columns,
)
from tests.support import collect_rows

LABELLED_URLS_SCHEMA = "url string, label int"
RULES = [
    UrlRule(ALLOW, "test", "/"),
    UrlRule(BLOCK, "shop.test", "/es/"),
    UrlRule(ALLOW, "shop.test", "/es/1"),
    UrlRule(BLOCK, "a.shop.test", "/es"),
    UrlRule(BLOCK, "invalid"),
]


@pytest.fixture(scope="module")
def untrained(spark):
    return fit_url_model(create_local_df(spark, [], LABELLED_URLS_SCHEMA))


def test_parses_urls_and_applies_longest_matching_rule(spark, untrained):
    long_path = "x" * 2_000_000
    cases = {
        "https://WWW.Shop.TEST/es/2?q=/es/1#f": (
            "www.shop.test",
            "/es/2",
            "shop.test/es/",
            BLOCK,
        ),
        "http://shop.test/es/17": ("shop.test", "/es/17", "shop.test/es/1", ALLOW),
        "http://a.shop.test/es/17": ("a.shop.test", "/es/17", "a.shop.test/es", BLOCK),
        "http://workshop.test/es/": ("workshop.test", "/es/", "test/", ALLOW),
        "http://shop.test/ES/": ("shop.test", "/ES/", "test/", ALLOW),
        "http://shop.test?x=://b/c": ("shop.test", "", None, ALLOW),
        "http://shop.test:80/es/": ("shop.test:80", "/es/", None, ALLOW),
        "a/b://É.invalid#/x": ("É.invalid", "", "invalid", BLOCK),
        "x://a\nb/c\nd": ("a\nb", "/c\nd", None, ALLOW),
        f"x://test/{long_path}": ("test", f"/{long_path}", "test/", ALLOW),
        "shop.test/es/": ("", "", None, ALLOW),
        "": ("", "", None, ALLOW),
        None: ("", "", None, ALLOW),
    }
    pages = create_local_df(
        spark,
        [{"url": url, "host": 1} for url in [*cases, None]],
        "url string, host int",
    )
    rows = collect_rows(classify_urls(with_clashing_columns(pages), untrained, RULES))

    assert {
        row["url"]: (row["host"], row["path"], row["rule"], row["verdict"])
        for row in rows
    } == cases
    assert len(rows) == len(cases) + 1 and preserves_clashing_columns(rows)
    assert not collect_rows(classify_urls(pages.limit(0), untrained))


def test_classifies_unseen_hosts_by_ngrams(spark):
    rng = random.Random(12)

    def generate_example() -> dict:
        is_blocked = rng.random() < 0.1
        site, page = (
            rng.choice([("casino", "p"), ("pills", "p"), ("news", "jackpot")])
            if is_blocked
            else ("news", "p")
        )
        return {
            "url": f"https://{generate_text(rng, 1)}{site}.test/{page}/{rng.randrange(999)}",
            "label": int(is_blocked),
        }

    train, held_out = ([generate_example() for _ in range(1000)] for _ in range(2))
    model = fit_url_model(
        create_local_df(
            spark,
            [*train, *train[:9], {"label": 1}, {"url": "x"}],
            LABELLED_URLS_SCHEMA,
        ),
        500,
    )
    rows = collect_rows(
        classify_urls(create_local_df(spark, held_out, LABELLED_URLS_SCHEMA), model)
    )
    for label, verdict in enumerate((ALLOW, BLOCK)):
        assert (
            np.mean(
                [row["verdict"] == verdict for row in rows if row["label"] == label]
            )
            > 0.98
        )
    assert held_out_accuracy(create_local_df(spark, train, LABELLED_URLS_SCHEMA)) > 0.98


def test_scores_match_reference_logistic_regression_on_ngrams(spark):
    examples = {
        ("bet.test", "/win/1"): 1,
        ("betbet.test", "/"): 1,
        ("news.test", "/win"): 0,
        ("news.test", "/a/1"): 0,
    }
    examples |= {("maps.test", "/a"): 0, ("unseen.bet", "/win/a"): None}
    feature_rows = [Counter() for _ in examples]
    for features, parts in zip(feature_rows, examples):
        for field, text in enumerate(f"^{part}$" for part in parts):
            for gram in (
                text[i : i + size]
                for size in (3, 4, 5)
                for i in range(len(text) - size + 1)
            ):
                features[field, gram] += (3 * len(text)) ** -0.5
    feature_matrix = np.array(
        [
            [*(row[name] for name in sum(feature_rows, Counter())), 1]
            for row in feature_rows
        ]
    )
    train_matrix = feature_matrix[:-1]
    labels = np.array(list(examples.values())[:-1])
    l2 = 0.02
    sample_weights = 0.5 / np.bincount(labels)[labels]
    weights = np.zeros(feature_matrix.shape[1])
    penalty = np.diag([l2] * (len(weights) - 1) + [0])
    for _ in range(20):
        probs = 1 / (1 + np.exp(-train_matrix @ weights))
        hessian = (
            train_matrix.T * sample_weights * probs * (1 - probs) @ train_matrix
            + penalty
        )
        weights -= np.linalg.solve(
            hessian,
            sample_weights * (probs - labels) @ train_matrix + penalty @ weights,
        )

    urls_df = create_local_df(
        spark,
        (
            {"url": f"x://{host}{path}", "label": label}
            for (host, path), label in examples.items()
        ),
        LABELLED_URLS_SCHEMA,
    )
    scores = [
        row["block_score"]
        for row in collect_rows(classify_urls(urls_df, fit_url_model(urls_df, l2=l2)))
    ]
    assert scores == pytest.approx(
        1 / (1 + np.exp(-feature_matrix @ weights)), abs=1e-3
    )
