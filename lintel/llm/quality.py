"""Document quality classifier using gradient-boosted trees on text-only features."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from lintel.functions.arrays import matrix_to_list_array
from lintel.functions.columns import compute_once
from lintel.llm.boosting import BoostingConfig, FlatTrees, fit_trees
from lintel.llm.frames import sample_labelled_docs, unwrap_rows, wrap_rows
from lintel.llm.statistics import compute_text_features
from lintel.llm.texts import TextBatch, make_text_udf


def _extract_features(column: pa.Array) -> np.ndarray:
    return np.column_stack(list(compute_text_features(TextBatch(column)).values()))


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_labelled: int = 50_000,
    boosting_config: BoostingConfig = BoostingConfig(),
) -> FlatTrees:
    """Train a classifier on the ``text`` of ``docs`` using ``labels`` (``doc_id``, ``label``: 1 = good, 0 = bad).

    Samples at most ``max_labelled`` labelled rows by id hash and collects their features, not their text, to the
    driver. Other label values, null ids and labels with no matching document are ignored. Rows are not deduplicated.
    """
    sample_df = sample_labelled_docs(
        docs, labels.filter(col("label").isin(0, 1)), max_labelled
    )
    features_udf = make_text_udf(
        lambda column: matrix_to_list_array(_extract_features(column)), "array<double>"
    )
    features_df = sample_df.select(
        "doc_id", "label", features_udf("text").alias("values")
    )
    training_table = (
        features_df.orderBy(*features_df.columns).limit(max_labelled).toArrow()
    )
    features = np.array(training_table["values"].to_numpy().tolist())
    return fit_trees(features, training_table["label"].to_numpy(), boosting_config)


def with_quality_score(docs: DataFrame, model: FlatTrees) -> DataFrame:
    """Add or replace ``score``, the probability that the full ``text`` is good quality. Requires no shuffle.

    Null text is scored as empty text. A model trained without labels returns 0.5. Duplicate rows get the same score,
    other columns are preserved regardless of name, and empty input produces empty output.
    """
    return unwrap_rows(_score_documents(docs, model), score=col("score"))


def filter_by_quality(
    docs: DataFrame, model: FlatTrees, min_score: float = 0.5
) -> DataFrame:
    """Return the rows with a quality score of at least ``min_score``, unchanged."""
    return unwrap_rows(_score_documents(docs, model).filter(col("score") >= min_score))


def _score_documents(docs: DataFrame, model: FlatTrees) -> DataFrame:
    score_udf = make_text_udf(
        lambda column: pa.array(model.probability(_extract_features(column))), "double"
    )
    return compute_once(wrap_rows(docs, "text"), {"score": score_udf("text")})
