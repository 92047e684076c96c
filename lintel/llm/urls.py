"""Classify URLs with explicit rules, falling back to logistic regression on character n-grams."""

import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    concat,
    lit,
    pmod,
    regexp_extract,
    translate,
    when,
    xxhash64,
)

from lintel.functions.arrays import encode, mix64, concat_ranges
from lintel.functions.columns import compute_once, named_struct
from lintel.llm.boosting import sigmoid
from lintel.llm.frames import unwrap_rows, wrap_rows
from lintel.llm.texts import LOW_BYTE_MASKS, uint64_windows, flatten, make_text_udf

ALLOW, BLOCK = "allow", "block"
_NUM_FEATURES = 1 << 18
_NGRAM_SIZES = (3, 4, 5)


@dataclass(frozen=True)
class UrlRule:
    """A rule matching URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = ""


def _extract_host(url: Column) -> Column:
    host = regexp_extract(coalesce(url, lit("")), r"://([^/?#]*)", 1)
    return translate(host, string.ascii_uppercase, string.ascii_lowercase).alias("host")


def _path(url: Column) -> Column:
    return regexp_extract(coalesce(url, lit("")), r"://[^/?#]*([^?#]*)", 1).alias(
        "path"
    )


def _features(hosts: pa.Array, paths: pa.Array) -> tuple[np.ndarray, ...]:
    """Return hashed n-gram features as a sparse COO matrix. Host and path have equal weight regardless of length."""
    entries = []
    for field, column in enumerate((hosts, paths)):
        data, offsets = flatten(column, b"^", b"$")
        windows = uint64_windows(data)
        scale = 1 / np.sqrt(len(_NGRAM_SIZES) * np.diff(offsets))
        for size in _NGRAM_SIZES:
            counts = np.maximum(np.diff(offsets) - size + 1, 0)
            ngrams = (
                windows[concat_ranges(offsets[:-1], counts)] & LOW_BYTE_MASKS[size]
                | (2 * size + field) << 56
            )
            rows = np.repeat(np.arange(len(column)), counts)
            entries.append(
                (rows, (mix64(ngrams) % _NUM_FEATURES).view(np.int64), scale[rows])
            )
    return tuple(np.concatenate(part) for part in zip(*entries))


@dataclass(frozen=True)
class UrlModel:
    intercept: float
    weights: np.ndarray

    def block_probability(self, hosts: pa.Array, paths: pa.Array) -> pa.Array:
        rows, columns, values = _features(hosts, paths)
        return pa.array(
            sigmoid(
                self.intercept
                + np.bincount(rows, self.weights[columns] * values, len(hosts))
            )
        )


def fit_url_model(
    labelled: DataFrame,
    max_per_label: int = 5_000,
    l2: float = 1e-4,
    max_iter: int = 150,
) -> UrlModel:
    """Fit a model that predicts ``label`` (1 to block, 0 to allow) from ``url``, using accelerated gradient descent.

    Collects at most ``max_per_label`` distinct URLs per label, sampled by hash, and uses balanced class weights.
    Other labels and null URLs are ignored. With no training rows, the model always predicts 0.5.
    """
    valid = labelled.select("url", col("label").cast("int")).dropna().distinct()
    samples = [
        valid.filter(col("label") == label)
        .orderBy(xxhash64("url"))
        .limit(max_per_label)
        for label in (0, 1)
    ]
    sample = (
        samples[0]
        .union(samples[1])
        .select(_extract_host(col("url")), _path(col("url")), "label")
        .toArrow()
    )
    labels = sample["label"].to_numpy()
    rows, columns, values = _features(
        sample["host"].combine_chunks(), sample["path"].combine_chunks()
    )
    feature_ids, columns = encode(columns)
    sample_weights = 0.5 / np.bincount(labels)[labels]

    # The last weight is the intercept. Repeated n-grams increase a row's norm, which limits the step size.
    _, cell_ids = encode(rows * len(feature_ids) + columns)
    step_size = 4 / (
        1
        + (
            sample_weights[rows] * values * np.bincount(cell_ids, values)[cell_ids]
        ).sum()
    )
    weights = lookahead = np.zeros(len(feature_ids) + 1)
    for step in range(max_iter):
        errors = sample_weights * (
            sigmoid(
                lookahead[-1]
                + np.bincount(rows, lookahead[columns] * values, len(labels))
            )
            - labels
        )
        gradient = np.append(
            np.bincount(columns, errors[rows] * values, len(feature_ids))
            + l2 * lookahead[:-1],
            errors.sum(),
        )
        prev_weights = weights
        weights = lookahead - step_size * gradient
        lookahead = weights + step / (step + 3) * (weights - prev_weights)
    return UrlModel(
        float(weights[-1]),
        np.bincount(feature_ids, weights[:-1], _NUM_FEATURES).astype(np.float32),
    )


def held_out_accuracy(labelled: DataFrame, n_buckets: int = 4) -> float | None:
    """Return the balanced accuracy (mean per-label recall) on held-out hosts, or None if there are none.

    Hosts are hashed into ``n_buckets`` buckets, one of which is held out from training.
    """
    is_held_out = pmod(xxhash64(_extract_host(col("url"))), lit(n_buckets)) == 0
    valid = (
        labelled.select("url", col("label").cast("int"))
        .dropna()
        .filter(col("label").isin(0, 1))
    )
    predictions = classify_urls(
        valid.filter(is_held_out), fit_url_model(valid.filter(~is_held_out))
    )
    is_correct = (col("verdict") == BLOCK) == (col("label") == 1)
    return (
        predictions.groupBy("label")
        .agg(avg(is_correct.cast("int")).alias("share"))
        .agg(avg("share"))
        .first()[0]
    )


def _match_rule(rules: Sequence[UrlRule]) -> Column:
    host = concat(lit("."), "host")
    path = col("path")
    ranked_rules = sorted(
        rules,
        key=lambda rule: (
            -len(rule.host + rule.path),
            -len(rule.host),
            rule.verdict != BLOCK,
        ),
    )
    matches = (
        when(
            host.endswith(f".{rule.host.lower()}") & path.startswith(rule.path),
            named_struct(name=rule.host + rule.path, verdict=rule.verdict),
        )
        for rule in ranked_rules
    )
    return coalesce(*matches, lit(None).cast("struct<name: string, verdict: string>"))


def classify_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Sequence[UrlRule] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Add or replace ``host``, ``path``, ``rule``, ``verdict`` and ``block_score`` for each row's ``url``.

    The longest matching rule takes precedence; ties go to the longer host, then to a blocking rule. If no rule
    matches, a URL is blocked when its score exceeds ``threshold``. A URL that is null or has no ``://`` is scored
    with an empty host and path. URLs are never truncated, other columns are preserved, and empty input returns no
    rows. No shuffle is required.
    """
    score = make_text_udf(model.block_probability, "double")("host", "path")
    url_parts = wrap_rows(pages, _extract_host(col("url")), _path(col("url")))
    return unwrap_rows(
        compute_once(url_parts, {"rule": _match_rule(rules), "score": score}),
        host=col("host"),
        path=col("path"),
        rule=col("rule.name"),
        verdict=coalesce(
            "rule.verdict", when(col("score") > threshold, BLOCK).otherwise(ALLOW)
        ),
        block_score=col("score"),
    )
