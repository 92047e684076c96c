"""Tests for linear model training and tuning against reference solvers that fit on raw rows."""

import json
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lintel.housing import FEATURES
from lintel.models import tracking
from lintel.models.least_squares import Moments
from lintel.models.linear import LinearTrainer
from lintel.models.settings import ModelConfig
from lintel.plans import training
from lintel.sources.registry import Registry
from lintel.sources.tables import read_table
from tests.support import (
    assert_rows,
    group_rows,
    is_finite,
    load,
    make_tables,
    md5,
    collect_rows,
)

TERMS = [*FEATURES, "intercept"]


def load_usable_rows(data_dir: str) -> list[dict]:
    rows = [
        row
        for row in load(data_dir, "districts")
        if all(is_finite(row[name]) for name in (*FEATURES, "target"))
    ]
    for row in rows:
        is_test = int(md5(f"split:42:{row['row_id']}")[:8], 16) / 2**32 < 0.2
        row["fold"] = (
            None if is_test else int(md5(f"fold:42:{row['row_id']}")[:8], 16) % 5
        )
    return rows


def to_arrays(rows: list[dict], folds) -> tuple[np.ndarray, np.ndarray]:
    data = np.array(
        [
            [row[name] for name in (*FEATURES, "target")]
            for row in rows
            if row["fold"] in folds
        ]
    )
    return data.reshape(-1, 9)[:, :-1], data.reshape(-1, 9)[:, -1]


class ReferenceLinearModel:
    """NumPy reference model: SVD for OLS, closed form for ridge and proximal gradient descent for L1 penalties."""

    def __init__(
        self,
        x: np.ndarray,
        y: np.ndarray,
        model_type: str = "linear",
        alpha=1.0,
        l1_ratio=0.5,
    ):
        is_constant = np.ptp(x, axis=0) == 0
        self.mean = np.where(is_constant, x[0], x.mean(axis=0))
        self.std = np.where(is_constant, 1, x.std(axis=0))
        z = (x - self.mean) / self.std
        y_centered = y - y.mean()
        n = len(y)
        if model_type == "linear":
            weights = np.linalg.lstsq(z, y_centered, rcond=1e-8)[0]
        elif model_type == "ridge":
            weights = np.linalg.solve(z.T @ z + alpha * np.eye(8), z.T @ y_centered)
        else:
            l1 = alpha * (1 if model_type == "lasso" else l1_ratio)
            gram = z.T @ z / n + (alpha - l1) * np.eye(8)
            target_covariance = z.T @ y_centered / n
            weights = np.zeros(8)
            step_size = 1 / np.linalg.eigvalsh(gram)[-1]
            for _ in range(1500):
                updated_weights = weights - step_size * (
                    gram @ weights - target_covariance
                )
                weights = np.sign(updated_weights) * np.maximum(
                    abs(updated_weights) - step_size * l1, 0
                )
        self.terms = dict(zip(TERMS, [*weights.tolist(), float(y.mean())]))

    def predict(self, x: np.ndarray) -> np.ndarray:
        *weights, intercept = self.terms.values()
        return (x - self.mean) / self.std @ weights + intercept

    def rmse(self, x: np.ndarray, y: np.ndarray) -> float | None:
        return float(np.sqrt(np.mean((y - self.predict(x)) ** 2))) if len(y) else None

    def r2(self, x: np.ndarray, y: np.ndarray) -> float:
        return float(1 - self.rmse(x, y) ** 2 / y.var())


@pytest.fixture(scope="module")
def rows(data_dir) -> list[dict]:
    return load_usable_rows(data_dir)


@pytest.fixture(scope="module")
def train(rows):
    return to_arrays(rows, range(5))


@pytest.fixture(scope="module")
def held_out(rows):
    return to_arrays(rows, [None])


@pytest.fixture(scope="module")
def fold_scores(rows):
    folds = [
        (to_arrays(rows, set(range(5)) - {fold}), to_arrays(rows, [fold]))
        for fold in range(5)
    ]
    return lambda *params: [
        ReferenceLinearModel(*train_set, *params).r2(*val_set)
        for train_set, val_set in folds
    ]


def test_least_squares_matches_reference(
    spark, data_dir, train, held_out, fold_scores, out
):
    reference = ReferenceLinearModel(*train)
    ranks = {
        term: rank
        for rank, term in enumerate(
            sorted(FEATURES, key=lambda term: -abs(reference.terms[term])), start=1
        )
    }
    common_fields = {
        "n_train": len(train[1]),
        "n_test": len(held_out[1]),
        "train_r2": reference.r2(*train),
        "test_r2": reference.r2(*held_out),
        "test_rmse": reference.rmse(*held_out),
        "test_mae": np.mean(abs(held_out[1] - reference.predict(held_out[0]))),
    }
    expected = [
        {"term": t, "weight": weight, "weight_rank": ranks.get(t)} | common_fields
        for t, weight in reference.terms.items()
    ]
    assert_rows(training.fit_linear(spark, data_dir, out), expected)

    (run,) = load(out, "training_runs")
    assert run["metrics"]["cv_r2_mean"] == pytest.approx(np.mean(fold_scores()))
    assert list(
        tracking.load_model(spark, run["tags"]["model_path"]).scaler.means.values()
    ) == pytest.approx(reference.mean)


def test_collinear_features_share_weight_and_constant_features_get_zero(
    spark, rows, tmp_path
):
    collinear_rows = [
        row | {"ave_rooms": 3 * row["med_inc"] + 1e6, "latitude": 0.1} for row in rows
    ]
    reference = ReferenceLinearModel(*to_arrays(collinear_rows, range(5)))
    result_df = training.fit_linear(
        spark, make_tables(tmp_path, districts=collinear_rows)
    )

    assert reference.terms["ave_rooms"] == pytest.approx(reference.terms["med_inc"])
    assert_rows(
        result_df,
        [{"term": term, "weight": weight} for term, weight in reference.terms.items()],
        tolerance=1e-7,
    )


@pytest.mark.parametrize(
    ("job", "model_type", "powers"),
    [
        (training.fit_ridge, "ridge", range(-2, 4)),
        (training.fit_lasso, "lasso", range(-3, 3)),
        (training.fit_elastic_net, "elastic", range(-3, 2)),
    ],
)
def test_regularization_paths_match_reference(
    spark, data_dir, train, held_out, job, model_type, powers
):
    expected = [
        {"alpha": 10.0**power, "term": term, "weight": w}
        | {"test_r2": reference.r2(*held_out), "test_rmse": reference.rmse(*held_out)}
        for power in powers
        for reference in [ReferenceLinearModel(*train, model_type, 10.0**power)]
        for term, w in reference.terms.items()
    ]
    actual = collect_rows(job(spark, data_dir))

    assert_rows(actual, expected, key="alpha term")
    assert sum(row["weight"] == 0 for row in actual) == sum(
        row["weight"] == 0 for row in expected
    )


def test_fits_one_ridge_model_per_market(spark, data_dir, rows):
    expected = []
    for market, market_rows in group_rows(
        rows, lambda row: "unknown" if row["market"] is None else row["market"]
    ).items():
        (x, y), test_set = to_arrays(market_rows, range(5)), to_arrays(
            market_rows, [None]
        )
        if len(y):
            reference = ReferenceLinearModel(x, y, "ridge")
            common_fields = {
                "market": market,
                "n_train": len(y),
                "n_test": len(test_set[1]),
                "test_rmse": reference.rmse(*test_set),
            }
            expected += [
                common_fields | {"term": term, "weight": weight}
                for term, weight in reference.terms.items()
            ]
    assert_rows(training.fit_ridge_per_market(spark, data_dir), expected)


def test_fit_failure_is_isolated_to_one_market(spark, rows, tmp_path):
    first, second, third = [row for row in rows if row["fold"] is not None][:3]
    districts = [
        first | {"market": "fine"},
        second | {"market": "huge"},
        third | {"market": "huge", "med_inc": 1e200},
    ]
    result_df = training.fit_ridge_per_market(
        spark, make_tables(tmp_path, districts=districts)
    )
    expected = [
        {"market": "fine", "weight": first["target"]},
        {"market": "huge", "weight": None},
    ]
    assert_rows(result_df.filter("term = 'intercept'"), expected)


def test_registered_model_predictions_match_reference(spark, data_dir, train, out):
    reference = ReferenceLinearModel(*train, "ridge")
    expected = []
    for row in load(data_dir, "districts"):
        features = [row[name] for name in FEATURES]
        prediction = (
            float(reference.predict(np.array(features)))
            if all(map(is_finite, features))
            else None
        )
        residual = (
            row["target"] - prediction
            if is_finite(row["target"]) and is_finite(prediction)
            else None
        )
        expected.append(
            {"row_id": row["row_id"], "prediction": prediction, "residual": residual}
        )
    assert_rows(training.save_load_and_score(spark, data_dir, out), expected)

    session = spark.newSession()
    registry = Registry(session, f"{out}/registry")
    districts_df = read_table(session, data_dir, "districts")
    model = tracking.load_registered(registry, "district_ridge", version=1)
    scored_df = model.predict(districts_df.select(*reversed(districts_df.columns)))
    assert_rows(
        scored_df,
        [
            {"row_id": row["row_id"], "prediction": row["prediction"]}
            for row in expected
        ],
    )
    with pytest.raises(ValueError, match="house_age"):
        model.predict(districts_df.drop("house_age"))
    with pytest.raises(LookupError, match="Staging"):
        tracking.load_registered(registry, "district_ridge", "Staging")


def test_quality_gate_evaluates_price_predictions(spark, data_dir, train, held_out):
    reference = ReferenceLinearModel(*train)
    expected = []
    for split, (x, y) in {"train": train, "test": held_out}.items():
        r2 = reference.r2(x, y)
        mape = 100 * np.mean(abs(1 - reference.predict(x) / y))
        coverage = 100 * np.mean(
            (reference.predict(x) >= 0.5) & (reference.predict(x) <= 20)
        )
        recommendation = (
            "APPROVE" if r2 >= 0.7 and mape <= 25 and coverage >= 95 else "REJECT"
        )
        metrics = {
            "rmse": 100_000 * reference.rmse(x, y),
            "r2": r2,
            "mape": mape,
            "coverage": coverage,
        }
        expected.append(
            {"split": split, "n": len(y), "recommendation": recommendation} | metrics
        )
    assert_rows(training.train_and_check_quality(spark, data_dir), expected)


def validate_and_group_trials(
    trials_df, trial_col: str, score_col: str, fold_scores, stride: int
) -> dict[str, list[dict]]:
    """Group trials by model type, verifying the best-trial flag and the score of every ``stride``-th trial."""
    trials_by_model = group_rows(
        sorted(collect_rows(trials_df), key=lambda row: row[trial_col]),
        lambda row: row["model_type"],
    )
    for model_type, trials in trials_by_model.items():
        assert [trial for trial in trials if trial["is_best"]] == [
            max(trials, key=lambda trial: trial[score_col])
        ]
        for trial in trials[::stride]:
            scores = fold_scores(model_type, trial["alpha"], trial["l1_ratio"])
            assert trial[score_col] == pytest.approx(np.mean(scores), abs=1e-9)
    return trials_by_model


def test_failed_trial_has_no_score_and_does_not_abort_other_trials(
    spark, data_dir, caplog
):
    trainer = LinearTrainer(training.load_district_data(spark, data_dir))
    failed, succeeded = trainer.cross_validate(
        [ModelConfig("ridge", {"alpha": -1.0}), ModelConfig("ridge")]
    )

    assert failed.mean is None and "alpha" in failed.error and "failed" in caplog.text
    assert succeeded.mean > 0


def compute_moments(data: np.ndarray) -> Moments:
    covariance = np.cov(data.T, bias=True)
    return Moments(len(data), data.mean(0), covariance, data.min(0), data.max(0))


@settings(deadline=None, max_examples=200, derandomize=True, database=None)
@given(
    st.integers(0, 10**6),
    st.integers(2, 40),
    st.floats(1e-5, 1),
    st.sampled_from([0, 1e-4, 1]),
)
def test_lasso_on_merged_moments_satisfies_kkt_conditions(seed, n, l1, noise):
    rng = np.random.default_rng(seed)
    data = rng.normal(size=(n, 3)) @ rng.normal(size=(3, 7)) + noise * rng.normal(
        size=(n, 7)
    )
    fit = (compute_moments(data[:1]) + compute_moments(data[1:])).fit(l1=l1)

    z = (data[:, :-1] - data[:, :-1].mean(0)) / data[:, :-1].std(0)
    negative_gradient = z.T @ (data[:, -1] - fit.intercept - z @ fit.weights) / n
    is_nonzero = fit.weights != 0
    assert fit.converged
    assert negative_gradient[is_nonzero] == pytest.approx(
        l1 * np.sign(fit.weights[is_nonzero]), abs=1e-8
    )
    assert (abs(negative_gradient[~is_nonzero]) <= l1 + 1e-8).all()


def test_fit_reports_non_convergence_at_max_iterations():
    rng = np.random.default_rng(0)
    data = rng.normal(size=(50, 1)) + 0.1 * rng.normal(size=(50, 7))
    assert not compute_moments(data).fit(l1=0.001, max_iterations=1).converged
