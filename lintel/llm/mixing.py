"""Resample documents to match target domain proportions, where a document may belong to several domains.

A document with ``n`` tokens and posterior ``p``, sampled at rate ``r``, contributes an expected ``r * n * p[d]``
tokens to domain ``d``. The rates minimize the squared errors between the domain totals and their targets, each
divided by the domain's available tokens, subject to ``0 <= r <= max_rate``.
"""

import logging
from collections.abc import Mapping
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    coalesce,
    col,
    explode,
    floor,
    greatest,
    least,
    lit,
    zeroifnull,
)

from lintel.functions.columns import compute_once
from lintel.functions.hashing import SEED, key_uniform
from lintel.llm.domains import DomainClassifier
from lintel.llm.frames import unwrap_rows, wrap_rows
from lintel.session import ScratchDir, materialize

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class MixtureConfig:
    """Settings for a mixture with relative domain ``weights`` and ``size`` times the corpus's token count.

    If ``size`` is None, the output is as large as the scarcest domain allows at ``max_rate``.
    ``tokens`` names a token count column, in which nulls and negatives are treated as 0. If it is unset, word
    counts are used instead.
    """

    weights: Mapping[str, float]
    size: float | None = 1.0
    max_rate: float = 4.0
    tokens: str | None = None
    tolerance: float = 1e-5
    max_steps: int = 200
    seed: int = SEED

    def __post_init__(self):
        if (
            min(self.weights.values(), default=-1) < 0
            or (self.size or 0) < 0
            or self.max_rate < 0
        ):
            raise ValueError(
                "A mixture needs weights, and none of its settings can be negative."
            )


@dataclass(frozen=True)
class SamplingRates:
    """Per-document sampling rates, represented as a sequence of projected gradient descent steps.

    Each step adds the dot product of the document's posterior and a short update vector to the rate, then clips it.
    These vectors are the only state, so nothing is stored per document and any task can replay the steps.
    """

    start: float
    max_rate: float
    steps: tuple[tuple[float, ...], ...] = ()
    converged: bool = True

    def of(self, posterior: Column) -> Column:
        def apply_step(rate: Column, step: Column) -> Column:
            updated_rate = sum(
                (posterior[i] * step[i] for i in range(len(self.steps[0]))), rate
            )
            return greatest(lit(0.0), least(updated_rate, lit(self.max_rate)))

        initial_rate = lit(float(self.start))
        return (
            aggregate(
                lit([list(step) for step in self.steps]), initial_rate, apply_step
            )
            if self.steps
            else initial_rate
        )


def _compute_domain_membership(
    docs: DataFrame, classifier: DomainClassifier, mixture: MixtureConfig
) -> DataFrame:
    token_count = greatest(col(mixture.tokens), lit(0)) if mixture.tokens else lit(None)
    rows = wrap_rows(docs, "doc_id", "text", token_count.cast("long").alias("given"))
    rows = compute_once(rows, {"member": classifier.membership("text")})
    return rows.select(
        "_row",
        "doc_id",
        coalesce("given", "member.n_words").alias("n_tokens"),
        "member.posterior",
    )


def fit_sampling_rates(
    memberships: DataFrame, domains: tuple[str, ...], mixture: MixtureConfig
) -> SamplingRates:
    """Run projected gradient descent from uniform rates, aggregating ``n_tokens`` and ``posterior`` once per step.

    Dividing each document's gradient by its token count bounds the curvature by 1, so the step size is 1.
    Iteration stops when no domain's total changes by more than ``tolerance`` times the corpus size. Infeasible
    targets are approximated as closely as possible. ``converged`` is False if the totals are still changing after
    ``max_steps``.
    """

    def sum_domain_tokens(rates: SamplingRates) -> np.ndarray:
        weighted_docs = memberships.select(
            "posterior", (col("n_tokens") * rates.of(col("posterior"))).alias("taken")
        )
        sums = (
            zeroifnull(F.sum(col("taken") * col("posterior")[i]))
            for i in range(len(domains))
        )
        return np.array(weighted_docs.agg(*sums).first())

    available = sum_domain_tokens(SamplingRates(1.0, 1.0))
    weights = np.array([mixture.weights.get(domain, 0.0) for domain in domains])
    base_targets = available.sum() * weights / (weights.sum() or 1)
    max_size = mixture.max_rate * float(
        min(available[base_targets > 0] / base_targets[base_targets > 0], default=1)
    )
    size = max_size if mixture.size is None else mixture.size
    targets, rates = size * base_targets, SamplingRates(
        min(size, mixture.max_rate), mixture.max_rate
    )
    totals = rates.start * available
    for _ in range(mixture.max_steps):
        step = np.divide(
            targets - totals,
            available,
            out=np.zeros_like(available),
            where=available > 0,
        )
        rates = replace(rates, steps=(*rates.steps, tuple(step.tolist())))
        prev_totals = totals
        totals = sum_domain_tokens(rates)
        if np.abs(totals - prev_totals).max() <= mixture.tolerance * available.sum():
            return rates
    log.warning(
        "The rates of %s haven't converged after %d steps.",
        mixture.weights,
        mixture.max_steps,
    )
    return replace(rates, converged=False)


def _with_copy_counts(
    memberships: DataFrame, rates: SamplingRates, seed: int
) -> DataFrame:
    with_rates = memberships.withColumn("rate", rates.of(col("posterior")))
    return with_rates.withColumn(
        "copies",
        floor(col("rate") + key_uniform("mix", "doc_id", seed=seed)).cast("int"),
    )


def plan_mixture(
    docs: DataFrame, classifier: DomainClassifier, mixture: MixtureConfig
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``posterior``, ``rate`` and ``copies`` for each row of ``docs``.

    ``copies`` is the rate, stochastically rounded using a hash of the id, so rows with duplicate or null ids share
    the same random draw. Texts without words contribute no tokens and fall back to the priors. Tokens are allocated
    only to the classifier's domains. Texts are classified without truncation, other columns are dropped, and empty
    input returns no rows.
    """
    memberships = materialize(
        _compute_domain_membership(docs, classifier, mixture).drop("_row")
    )
    return _with_copy_counts(
        memberships,
        fit_sampling_rates(memberships, classifier.domains, mixture),
        mixture.seed,
    )


def mix_documents(
    docs: DataFrame, classifier: DomainClassifier, mixture: MixtureConfig
) -> DataFrame:
    """Return each row of ``docs`` unchanged, repeated according to its ``copies`` in ``plan_mixture``.

    Texts are scanned twice and never shuffled.
    """
    memberships = _compute_domain_membership(docs, classifier, mixture)
    with ScratchDir(docs.sparkSession) as scratch:
        rates = fit_sampling_rates(
            scratch.store(memberships.select("n_tokens", "posterior")),
            classifier.domains,
            mixture,
        )
    sampling_plan = _with_copy_counts(memberships, rates, mixture.seed)
    return unwrap_rows(
        sampling_plan.select("_row", explode(array_repeat(lit(0), col("copies"))))
    )
