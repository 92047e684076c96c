"""Tests for training result ingestion and run comparison."""

import re
from datetime import datetime

import pytest

from lintel.operators.runs import SelectionCriteria
from lintel.plans import experiments
from lintel.sources import sinks
from tests.support import (
    assert_rows,
    at,
    is_number,
    parse_json_object,
    load,
    make_tables,
    collect_rows,
)


@pytest.fixture(scope="module")
def results(data_dir) -> list[tuple[dict, dict]]:
    parsed_results = []
    for line in load(data_dir, "file_lines"):
        match = re.fullmatch(r"results/([^/]+)/[^/]+\.jsonl", line["file_path"])
        if match and isinstance(
            (result := parse_json_object(line.pop("line_text")) or {}).get(
                "model_type"
            ),
            str,
        ):
            parsed_results.append((line | {"experiment": match[1]}, result))
    return parsed_results


def get_section(result: dict, name: str) -> dict:
    return result[name] if isinstance(result.get(name), dict) else {}


def test_combined_results_round_trip_through_json_and_csv(
    spark, data_dir, results, out
):
    def float_or_none(value):
        return float(value) if is_number(value) else None

    def dict_size_or_none(value):
        return len(value) if isinstance(value, dict) else None

    expected = [
        metadata
        | {
            "model_type": result["model_type"],
            "test_r2": float_or_none(
                get_section(result, "test_metrics").get("r2_score")
            ),
            "test_rmse": float_or_none(get_section(result, "test_metrics").get("rmse")),
            "cv_r2_mean": float_or_none(
                get_section(result, "cv_metrics").get("cv_r2_mean")
            ),
            "training_time": float_or_none(result.get("training_time")),
            "search_type": (
                result["search_type"]
                if isinstance(result.get("search_type"), str)
                else None
            ),
            "n_params": dict_size_or_none(result.get("best_params")),
            "n_importances": dict_size_or_none(result.get("feature_importance")),
            "tuned": bool(get_section(result, "best_params")),
        }
        for metadata, result in results
    ]
    combined_df = experiments.combine_training_results(spark, data_dir, out)
    release_store = sinks.ReleaseStore(spark, out)

    assert_rows(combined_df, expected)
    assert_rows(
        sinks.read(
            spark, release_store.require("results_json"), combined_df.schema, "json"
        ),
        expected,
    )
    assert_rows(
        sinks.read(
            spark,
            release_store.require("results_csv"),
            combined_df.schema,
            "csv",
            multiLine=True,
        ),
        expected,
    )
    quarantined_df = spark.read.json(release_store.require("quarantine")).filter(
        "file_path = 'results/odd/all.jsonl'"
    )
    assert sorted(row.line_no for row in quarantined_df.collect()) == [
        3,
        4,
        5,
        6,
        8,
        13,
    ]


def test_record_runs_is_idempotent(spark, data_dir, results, out):
    expected = []
    for metadata, result in results:
        try:
            run_name = f"{result['model_type']}_{datetime.fromisoformat(result['finished_at']):%Y%m%d_%H%M%S}"
        except (KeyError, TypeError, ValueError):
            run_name = result["model_type"]
        metrics = {
            key: value
            for key, value in get_section(result, "cv_metrics").items()
            if key.startswith("cv_")
        }
        for section in ("train_metrics", "test_metrics", "feature_importance"):
            metrics |= {
                f"{section.removesuffix('_metrics')}_{key}": v
                for key, v in get_section(result, section).items()
            }
        numeric_metrics = {
            key: float(value) for key, value in metrics.items() if is_number(value)
        }
        expected += [
            metadata | {"run_name": run_name, "metric": key, "metric_value": v}
            for key, v in numeric_metrics.items()
        ]

    for _ in range(2):
        assert_rows(experiments.record_runs(spark, data_dir, out), expected)
    assert experiments.leaderboard(spark, out).count() == len(results)


@pytest.fixture
def four_runs(spark, tmp_path) -> str:
    run_specs = {
        "forest": (0.8, 6, 0.02),
        "ridge": (0.64, 1, 0.01),
        "linear": (0.64, 0, 0.01),
        "lasso": (0.5, 1, 0.04),
    }
    runs = [
        {"run_id": run_id, "experiment_name": "e", "start_time": at(), "active": True}
        | {
            "metrics": {"test_r2_score": r2, "cv_r2_std": std},
            "params": {f"final_{i}": "1" for i in range(n_params)},
        }
        for run_id, (r2, n_params, std) in run_specs.items()
    ]
    return make_tables(tmp_path, training_runs=runs)


def test_model_selection_weighs_simplicity_and_stability_against_performance(
    spark, four_runs
):
    expected = {
        "run_id": "ridge",
        "run_rank": 3,
        "score": 0.56 + 0.2 * 5 / 6 + 0.05,
        "n_survivors": 3,
    }
    assert_rows(experiments.select_best_model(spark, four_runs), [expected])

    performance_only = SelectionCriteria(
        threshold=0.0,
        performance_weight=1.0,
        simplicity_weight=0.0,
        stability_weight=0.0,
    )
    expected = {"run_id": "forest", "run_rank": 1, "score": 1.0, "n_survivors": 4}
    assert_rows(
        experiments.select_best_model(spark, four_runs, criteria=performance_only),
        [expected],
    )


def test_ranking_metric_and_sort_order_are_configurable(spark, four_runs):
    ranking = collect_rows(
        experiments.leaderboard(
            spark, four_runs, primary_metric="cv_r2_std", ascending=True
        )
    )
    assert {row["run_rank"]: row["run_id"] for row in ranking} == {
        1: "linear",
        2: "ridge",
        3: "forest",
        4: "lasso",
    }

    top_runs_df = experiments.top_runs(
        spark, four_runs, highest=["cv_r2_std"], lowest=[], count=1, experiments=["e"]
    )
    assert_rows(top_runs_df, [{"run_id": "lasso", "place": 1}])
    assert experiments.top_runs(spark, four_runs, experiments=["another"]).isEmpty()
