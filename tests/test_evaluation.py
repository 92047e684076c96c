"""Test metrics, residual diagnostics and the evaluation job against NumPy reference implementations."""

import numpy as np
import pytest
from pyspark.sql.functions import col, count_if, when

from lintel.functions.columns import alias_columns
from lintel.housing import HOLDOUT_COLUMNS, HOLDOUT_FEATURES
from lintel.operators import holdout
from lintel.operators.metrics import measure
from tests.support import assert_rows, at, group_rows, is_finite, load


@pytest.fixture(scope="module")
def residuals(data_dir) -> dict[tuple, list[float]]:
    rows = load(data_dir, "past_predictions")
    rows = [
        r
        for r in rows
        if r["split"] == "test" and is_finite(r["actual"]) and is_finite(r["predicted"])
    ]
    rows_by_version = group_rows(
        rows, lambda row: (row["model_name"], row["model_version"])
    )
    return {
        key: sorted(row["actual"] - row["predicted"] for row in group)
        for key, group in rows_by_version.items()
    }


def test_metrics_match_known_values(spark):
    df = spark.createDataFrame(
        [(3.0, 2.5), (-0.5, 0.0), (2.0, 2.0), (7.0, 8.0)],
        "actual double, predicted double",
    )
    extra_metrics = {
        "n_too_high": lambda actual, predicted: count_if(predicted > actual)
    }
    expected = {
        "mse": 0.375,
        "mae": 0.5,
        "r2": 0.948608,
        "mape": 32.738095,
        "explained_variance": 0.957173,
    }
    assert_rows(
        measure(df, [], extra=extra_metrics),
        [expected | {"n_too_high": 2}],
        tolerance=1e-6,
    )


def reference_evaluation(version: dict | None, records: list[dict]) -> dict:
    if version is None:
        return {"outcome": "no_version"}
    if version["weights"] is None or not all(
        map(is_finite, [version["intercept"], *version["weights"].values()])
    ):
        return {"outcome": "no_artifact"}
    if set(version["weights"]) != set(HOLDOUT_FEATURES):
        return {"outcome": "wrong_features"}
    if not records:
        return {"outcome": "no_data"}
    actual = np.array([record["median_house_value"] for record in records])
    predicted = version["intercept"] + np.array(
        [sum(w * r[n] for n, w in version["weights"].items()) for r in records]
    )
    error = actual - predicted
    r2 = (
        1 - np.mean(error**2) / actual.var()
        if np.ptp(actual)
        else float(not error.any())
    )
    mape = 100 * np.mean(abs(error / actual)) if actual.all() else None
    coverage = 100 * np.mean((predicted >= 50_000) & (predicted <= 2_000_000))
    checks = {
        "r2": r2 >= 0.7,
        "mape": mape is not None and mape <= 25,
        "coverage": coverage >= 95,
    }
    return {
        "outcome": "evaluated",
        "n": len(records),
        "rmse": np.mean(error**2) ** 0.5,
        "mae": np.mean(abs(error)),
        "r2": r2,
        "mape": mape,
        "coverage": coverage,
        "failed_checks": [name for name, passed in checks.items() if not passed],
        "recommendation": "APPROVE" if all(checks.values()) else "REJECT",
    }


def test_tiled_join_scores_each_eval_file_record_once_per_model(spark):
    path_col = when(col("id") % 3 == 0, "small").otherwise("large")
    model_cols = {
        "model_name": col("id").cast("string"),
        "model_version": 1,
        "outcome": "evaluated",
        "eval_path": path_col,
    }
    plan_df = spark.range(30).select(
        *alias_columns(
            model_cols | {"last_record": 59, "intercept": 0.0, "weights": [1.0] * 8}
        )
    )
    values = dict.fromkeys(HOLDOUT_COLUMNS, 1.0)
    records_df = spark.range(60).select(
        *alias_columns(values | {"file_path": path_col, "record_no": col("id")})
    )
    expected = [
        {"model_name": str(model_id), "record_no": record_no, "predicted": 8.0}
        for model_id in range(30)
        for record_no in range(60)
        if (model_id % 3 == 0) == (record_no % 3 == 0)
    ]
    assert_rows(holdout.predictions(plan_df, records_df, tile_size=4), expected)
