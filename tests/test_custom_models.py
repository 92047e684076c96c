"""Test custom estimators, preprocessing and scoring through search, refit and save."""

import numpy as np
import pytest
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql.functions import udf

from lintel.housing import FEATURES
from lintel.models import spaces
from lintel.models.data import TrainingData
from lintel.models.estimators import EstimatorTrainer, ModelVariant, assembled
from lintel.models.gamma import GammaRegression, build_gamma_variant, signed_logs
from lintel.models.linear import LinearTrainer
from lintel.models.settings import ModelConfig
from lintel.sources.tables import read_table
from tests.support import load


def reference_gamma_mae(
    train: list[dict], held_out: list[dict], alpha: float, use_scaling: bool
) -> float:
    """Fit a gamma regression by damped Fisher scoring and return its MAE on the held-out rows."""
    x_train, x_test = (
        np.array([[row[name] for name in FEATURES] for row in rows])
        for rows in (train, held_out)
    )
    x_train, x_test = (
        np.sign(values) * np.log1p(np.abs(values)) for values in (x_train, x_test)
    )
    shift, scale = (
        (x_train.mean(axis=0), x_train.std(axis=0)) if use_scaling else (0, 1)
    )
    x_train, x_test = (
        np.column_stack([(values - shift) / scale, np.ones(len(values))])
        for values in (x_train, x_test)
    )
    penalty = np.diag([alpha] * 8 + [0])
    weights = np.zeros(9)
    y_train = np.array([row["target"] for row in train])
    fisher_info = x_train.T @ x_train / len(x_train) + penalty
    for _ in range(200):
        gradient = (1 - y_train / np.exp(x_train @ weights)) @ x_train / len(
            x_train
        ) + penalty @ weights
        weights -= 0.3 * np.linalg.solve(fisher_info, gradient)
    return np.abs([row["target"] for row in held_out] - np.exp(x_test @ weights)).mean()


@pytest.fixture(scope="module")
def data(spark, sample_dir) -> TrainingData:
    return TrainingData.from_table(
        read_table(spark, sample_dir, "districts").filter("target > 0")
    )


def test_batched_gamma_fits_match_mllib_and_isolate_failures(data):
    configs = [spaces.setting("gamma", {"alpha": alpha}) for alpha in (0.1, -1.0, 10.0)]
    mllib_variant = ModelVariant(
        "mllib",
        GeneralizedLinearRegression(family="gamma", link="log"),
        preprocessing=signed_logs,
    )
    (expected,) = EstimatorTrainer(data, mllib_variant).cross_validate(
        [spaces.setting("mllib", {"regParam": 0.1})]
    )
    low_alpha, invalid_alpha, high_alpha = EstimatorTrainer(
        data, build_gamma_variant()
    ).cross_validate(configs)

    assert (
        low_alpha.fold_scores == pytest.approx(expected.fold_scores, abs=1e-5)
        and high_alpha.mean < low_alpha.mean
    )
    assert invalid_alpha.mean is None and "negative" in invalid_alpha.error


def test_ridge_without_scaling_penalizes_coefficients_in_original_units(data):
    train = np.array(
        data.rows.filter("split = 'train'").select(*FEATURES, "target").collect()
    )
    centred = train - train.mean(axis=0)
    cross_products = centred[:, :-1].T @ centred
    model = LinearTrainer(data, use_scaling=False).fit(
        ModelConfig("ridge", {"alpha": 500.0})
    )
    coefficients = [
        model.weights[name] / model.scaler.deviations[name] for name in FEATURES
    ]
    assert coefficients == pytest.approx(
        np.linalg.solve(cross_products[:, :-1] + 500 * np.eye(8), cross_products[:, -1])
    )


def test_gamma_regression_computes_its_input_once_and_leaves_no_cache(spark, data):
    n_computed = spark.sparkContext.accumulator(0)

    def count_calls(label: float) -> float:
        n_computed.add(1)
        return label

    (assembler,) = assembled(["med_inc", "house_age"])
    input_df = assembler.transform(data.rows).withColumn(
        "label", udf(count_calls, "double")("target")
    )
    cached_before = set(spark.sparkContext._jsc.getPersistentRDDs())
    GammaRegression(0.1).fit(input_df)
    assert (
        n_computed.value == data.rows.count()
        and set(spark.sparkContext._jsc.getPersistentRDDs()) <= cached_before
    )
