"""A naive Bayes text classifier that estimates class probabilities over a small set of domains."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_position, col, lit

from lintel.functions.arrays import encode, matrix_to_list_array, sum_segments
from lintel.llm.frames import sample_labelled_docs
from lintel.llm.texts import TextBatch, map_texts, struct_array, make_text_udf

_NUM_BUCKETS = 1 << 16
# Interpolate each domain's word distribution with the global one so that an unseen word can't dominate the score.
_SHARED_WEIGHT = 0.1


def _hash_words_to_buckets(texts: TextBatch) -> np.ndarray:
    return (texts.hash_words() % _NUM_BUCKETS).view(np.int64)


@dataclass(frozen=True)
class DomainClassifier:
    domains: tuple[str, ...]
    log_priors: np.ndarray
    log_likelihoods: np.ndarray

    def _describe(self, column: pa.Array) -> pa.StructArray:
        texts = TextBatch(column)
        doc_log_likelihoods = sum_segments(
            self.log_likelihoods[_hash_words_to_buckets(texts)], texts.word_bounds
        )
        # Words aren't independent. Without this scaling, even mixed-domain texts would get overconfident posteriors.
        scores = (
            self.log_priors
            + doc_log_likelihoods / np.sqrt(np.maximum(texts.n_words, 1))[:, None]
        )
        exp_scores = np.exp(scores - scores.max(axis=1, keepdims=True))
        return struct_array(
            n_words=texts.n_words,
            posterior=matrix_to_list_array(
                exp_scores / exp_scores.sum(axis=1, keepdims=True)
            ),
        )

    def membership(self, text: Column | str) -> Column:
        """Return a struct of ``n_words`` and ``posterior`` (in ``domains`` order). Texts with no words get the priors."""
        return make_text_udf(self._describe, "n_words long, posterior array<double>")(
            text
        )


def fit_domain_classifier(
    docs: DataFrame,
    labels: DataFrame,
    domains: Sequence[str],
    max_labelled: int = 20_000,
) -> DomainClassifier:
    """Fit a classifier on hashed word counts from up to ``max_labelled`` rows of ``labels`` (``doc_id``, ``label``).

    Rows are sampled by a hash of their id, and labels not in ``domains`` are ignored. Domains with no labelled
    documents are dropped. If no domain has any, all are kept with equal probability.
    """

    def count_features(batch: pa.RecordBatch) -> dict:
        texts = TextBatch(batch["text"])
        label_offsets = batch["label"].to_numpy() * (_NUM_BUCKETS + 1)
        word_cells = np.repeat(label_offsets, texts.n_words) + _hash_words_to_buckets(
            texts
        )
        doc_cells = label_offsets + _NUM_BUCKETS
        cells, codes = encode(np.concatenate([word_cells, doc_cells]))
        return {"cell": cells, "n": np.bincount(codes)}

    label_index = array_position(lit(list(domains)), col("label")) - 1
    indexed_labels = labels.select("doc_id", label_index.alias("label")).filter(
        "label >= 0"
    )
    partial_counts = map_texts(
        sample_labelled_docs(docs, indexed_labels, max_labelled),
        count_features,
        "cell long, n long",
    )
    cells, totals = partial_counts.groupBy("cell").sum("n").toArrow().columns
    counts = np.bincount(
        cells.to_numpy(), totals.to_numpy(), len(domains) * (_NUM_BUCKETS + 1)
    ).reshape(len(domains), -1)

    domain_mask = (counts[:, -1] > 0) | (not counts.any())
    word_counts = counts[domain_mask, :-1]
    doc_counts = counts[domain_mask, -1] + 1
    domain_word_probs = word_counts / np.maximum(
        word_counts.sum(axis=1, keepdims=True), 1
    )
    global_word_probs = (word_counts.sum(axis=0) + 1) / (
        word_counts.sum() + _NUM_BUCKETS
    )
    return DomainClassifier(
        tuple(
            domain for domain, is_included in zip(domains, domain_mask) if is_included
        ),
        np.log(doc_counts / doc_counts.sum()),
        np.log(
            (1 - _SHARED_WEIGHT) * domain_word_probs
            + _SHARED_WEIGHT * global_word_probs
        ).T.astype(np.float32, order="C"),
    )
