"""Test reports against hand-calculated results on small tables covering boundary values, ties and NaN."""

import math
from datetime import date

import pytest

from lintel.plans import experiments, monitoring, registry
from tests.odd_rows import make_request
from tests.support import INF, NAN, assert_rows, at, make_tables, md5


def table(columns: str, *rows: tuple, **defaults) -> list[dict]:
    return [defaults | dict(zip(columns.split(), row, strict=True)) for row in rows]


@pytest.fixture(scope="module")
def tracked(tmp_path_factory) -> str:
    runs = table(
        "run_id active metrics params",
        (
            "b",
            True,
            {"test_r2_score": 0.7, "test_rmse": 1.0, "test_mae": 5.0},
            {"search_type": "grid", "gone": None},
        ),
        (
            "B",
            True,
            {"test_r2_score": 0.7, "test_rmse": 2.0, "test_mae": 5.0},
            {"Search_type": "other"},
        ),
        ("c", True, {"test_r2_score": 0.4, "test_rmse": 3.0, "cv_r2_mean": 0.5}, None),
        ("a", True, {"test_r2_score": NAN, "test_rmse": INF}, {}),
        ("deleted", False, {"test_r2_score": 0.9}, None),
        experiment_name="e",
    )
    trials = table(
        "study trial_no params objective",
        ("mixed", 1, {"x": "a", "y": "p"}, 0.0),
        ("mixed", 2, {"x": "a", "y": "q"}, 2.0),
        ("mixed", 9, {"x": "b", "y": "q"}, 3.0),
        ("mixed", 4, {"y": "p", "x": "b", "z": None}, 3.0),
        ("mixed", 5, {"x": "c"}, NAN),
        ("mixed", 6, {"x": "c"}, INF),
        ("failed", 1, {"x": "a"}, -INF),
        *(
            ("binned", trial_no, {"x": f"{trial_no}e0"}, float(trial_no == 0))
            for trial_no in range(11)
        ),
    )
    versions = table(
        "model_version stage run_id tags",
        (
            2,
            "Production",
            "b",
            {"metric_r2": " 1e-1 ", "metric_note": "nan", "Metric_x": "1"},
        ),
        (9, "Production", "deleted", None),
        (10, "None", "lost", {}),
        (11, "Archived", None, {"metric_r2": ""}),
        model_name="m",
    )
    decisions = table(
        "action_id model_version evaluation",
        (1, 10, {"r2": 0.8, "mape": 15.0, "coverage": 95.0}),
        (2, 10, {"r2": 0.7, "mape": 25.0, "coverage": 94.9}),
        (3, 9, {"r2": NAN, "mape": None, "coverage": INF}),
        (4, 99, None),
        model_name="m",
        kind="approval",
        decision="review",
        actor="someone",
        acted_at=at(),
    )
    return make_tables(
        tmp_path_factory.mktemp("tracked"),
        training_runs=runs,
        tuning_trials=trials,
        registered_models=table(
            "model_name description", ("m", "Main"), ("empty", None)
        ),
        model_versions=versions,
        registry_actions=decisions,
    )


def test_correlations_use_the_runs_that_have_both_metrics(spark, tracked):
    correlations_df = experiments.metric_correlation(spark, tracked)
    expected = [("test_r2_score", 3, 1.0), ("test_rmse", 3, -math.sqrt(0.75))]
    expected += [("test_mae", 2, None), ("cv_r2_mean", 1, None)]
    assert_rows(
        correlations_df.filter("metric_a = 'test_r2_score'"),
        table("metric_b n correlation", *expected),
    )
    assert correlations_df.count() == 16


def test_compare_runs_breaks_ties_by_id_and_ranks_missing_scores_last(spark, tracked):
    expected = [
        ("B", 1, 2.0, None),
        ("b", 2, 1.0, "grid"),
        ("c", 3, 3.0, None),
        ("a", 4, None, None),
    ]
    columns = "run_id place test_rmse param_search_type"
    assert_rows(
        experiments.compare_runs(spark, tracked),
        table(columns, *expected, run_name="Unknown"),
    )


def test_best_trials_breaks_ties_by_lowest_trial_number(spark, tracked):
    expected = table(
        "study n_trials n_unfinished n_failed n_scored best_trial_no best_score best_params",
        ("mixed", 6, 1, 1, 4, 4, 3.0, ["x=b", "y=p"]),
        ("failed", 1, 0, 1, 0, None, None, None),
        ("binned", 11, 0, 0, 11, 0, 1.0, ["x=0e0"]),
    )
    assert_rows(experiments.best_trials(spark, tracked), expected)


def test_parameter_importance_normalizes_main_effects(spark, tracked):
    expected = [
        ("mixed", "x", 4, 2, 4 / 6, 0.8),
        ("mixed", "y", 4, 2, 1 / 6, 0.2),
        ("binned", "x", 11, 10, 0.45, 1.0),
    ]
    columns = "study param_name n n_groups effect importance"
    assert_rows(
        experiments.parameter_importance(spark, tracked), table(columns, *expected)
    )


def test_latest_versions_compares_numerically_and_excludes_archived(spark, tracked):
    columns = "model_name latest_version latest_stage deploy_version deploy_stage n_production"
    expected = table(
        columns,
        ("m", 10, "None", 9, "Production", 2),
        ("empty", None, None, None, None, 0),
    )
    assert_rows(registry.latest_versions(spark, tracked), expected)


def test_lineage_matches_soft_deleted_runs_and_flags_missing_runs(spark, tracked):
    expected = table(
        "model_uri run_found test_r2 run_params",
        ("models:/m/2", True, 0.7, ["search_type=grid"]),
        ("models:/m/9", True, 0.9, []),
        ("models:/m/10", False, None, None),
        ("models:/m/11", False, None, None),
        description="Main",
        run_name="Unknown",
    )
    assert_rows(registry.version_lineage(spark, tracked), expected)


def test_metric_tags_are_parsed_as_numbers_with_text_fallback(spark, tracked):
    expected = table(
        "model_version recency metric metric_value value_text",
        (2, 4, "r2", 0.1, None),
        (2, 4, "note", None, "nan"),
        (9, 3, "", None, None),
        (10, 2, "", None, None),
        (11, 1, "r2", None, ""),
    )
    assert_rows(registry.version_metric_summary(spark, tracked), expected)


@pytest.fixture(scope="module")
def predicted(tmp_path_factory) -> str:
    """Create edge-case predictions: R-squared of exactly 0.7 (v1), MAPE of exactly 25 (v2), actual price of 0 (v3)."""
    scale = 2.0**16
    errors = {7: 1, 8: -1, 9: 0, 10: 0, 11: 1}
    predictions = table(
        "model_version row_id actual predicted",
        *(
            (1, actual, actual * scale, (actual - error) * scale)
            for actual, error in errors.items()
        ),
        *[(2, 1, 1_600_000.0, 2_000_000.0)] * 2,
        (2, 2, NAN, 1.0),
        (3, 2, 0.0, 49_999.0),
        model_name="m",
        split="test",
    )
    stages = enumerate(["Staging", "Production", "Production"], start=1)
    return make_tables(
        tmp_path_factory.mktemp("predicted"),
        past_predictions=[*predictions, predictions[0] | {"split": "train"}],
        model_versions=table("model_version stage", *stages, model_name="m"),
        districts=table("row_id market", (1, "coast"), (2, None)),
    )


@pytest.fixture(scope="module")
def served(tmp_path_factory) -> str:
    """Create health probes and requests: 20 in the first minute, one at the five-minute mark, and one that crashed."""
    requests = [make_request(i, 0, duration=0.01) for i in range(9)] + [
        make_request(0, 0, duration=0.01)
    ]
    requests += [make_request(10 + i, 59.999999, duration=0.25) for i in range(9)]
    requests += [
        make_request(20, 30, duration=-1.0, status_code=429),
        make_request(21, 30, status_code=None),
    ]
    requests += [
        make_request(
            22,
            300,
            duration=11.0,
            status_code=500,
            service="predict",
            endpoint="/predict",
        )
    ]
    probes = table(
        "probe_id ts instance_name is_up prediction latency_ms",
        (1, at(), "one", True, 50_000.0, 999.9),
        (2, at(-0.000001), "one", True, 2_000_000.0, 1000.0),
        (3, at(5), "two", True, NAN, NAN),
        (4, at(5), "two", False, None, 1.0),
        (5, at(9), "two", None, 49_999.0, None),
        service="api",
    )
    return make_tables(
        tmp_path_factory.mktemp("served"), http_requests=requests, health_probes=probes
    )


def test_counters_include_duplicates_and_exclude_crashed_requests(spark, served):
    expected = table(
        "service status_code n", ("api", 200, 19), ("api", 429, 1), ("predict", 500, 1)
    )
    assert_rows(monitoring.request_counters(spark, served), expected)
    expected = table(
        "service n_success n_error n_rate_limited duration_sum buckets",
        ("api", 19, 0, 1, 2.35, [10, 10, 10, 19, 19, 19, 19, 19, 19]),
        ("predict", 0, 1, 0, 11.0, [0, 0, 0, 0, 0, 0, 0, 0, 1]),
    )
    assert_rows(monitoring.prediction_counters(spark, served), expected)


def test_latency_histogram_upper_bounds_are_inclusive(spark, served):
    buckets_df = monitoring.latency_histogram(spark, served).filter(
        "upper_bound IN ('0.01', '0.25', '10.0', '+Inf')"
    )
    columns = "upper_bound n_at_most"
    expected = table(
        columns,
        ("0.01", 11),
        ("0.25", 20),
        ("10.0", 20),
        ("+Inf", 20),
        n=20,
        duration_sum=1.35,
    )
    expected += table(
        columns,
        ("0.01", 0),
        ("0.25", 0),
        ("10.0", 0),
        ("+Inf", 1),
        n=1,
        duration_sum=11.0,
    )
    assert_rows(buckets_df, expected)


def repeat_per_window(minutes: range, rows: list[dict]) -> list[dict]:
    return [
        {"window_start": at(60 * minute)} | row for minute in minutes for row in rows
    ]


EARLY, LATE = range(-4, 1), range(1, 6)


def test_quantiles_are_interpolated_within_their_bucket(spark, served):
    expected = repeat_per_window(
        EARLY, table("n p50 p95", (20, 0.01 * 10 / 11, 0.1 + 0.15 * 8 / 9))
    )
    expected += repeat_per_window(LATE, table("n p50 p95", (1, 10.0, 10.0)))
    assert_rows(monitoring.latency_quantiles(spark, served), expected)


def test_window_end_is_exclusive(spark, served):
    columns = "label n requests_per_second"
    expected = repeat_per_window(
        EARLY,
        table(
            columns, ("api", 20, 20 / 300), ("200", 19, 19 / 300), ("429", 1, 1 / 300)
        ),
    )
    expected += repeat_per_window(
        LATE, table(columns, ("predict", 1, 1 / 300), ("500", 1, 1 / 300))
    )
    assert_rows(monitoring.request_rate(spark, served), expected)

    columns = "status_code n busy_rank"
    expected = repeat_per_window(EARLY, table(columns, (200, 19, 1), (429, 1, 2)))
    expected += repeat_per_window(LATE, table(columns, (500, 1, 1)))
    assert_rows(monitoring.endpoint_rates(spark, served), expected)


def test_status_distribution_uses_one_hour_sliding_window(spark, served):
    columns = "status_code share"
    expected = repeat_per_window(
        range(-59, -54), table(columns, (200, 0.95), (429, 0.05))
    )
    expected += repeat_per_window(
        range(-54, 1), table(columns, (200, 19 / 21), (429, 1 / 21), (500, 1 / 21))
    )
    expected += repeat_per_window(LATE, table(columns, (500, 1.0)))
    assert_rows(monitoring.status_distribution(spark, served), expected)


def test_error_level_is_red_at_five_percent_error_rate(spark, served):
    columns = "n n_errors error_pct n_violations violations_per_second"
    levels = {"error_level": "red", "violation_level": "green"}
    expected = repeat_per_window(
        EARLY, table(columns, (20, 1, 5.0, 1, 1 / 300), **levels)
    )
    expected += repeat_per_window(LATE, table(columns, (1, 1, 100.0, 0, 0.0), **levels))
    assert_rows(monitoring.error_and_violation_rates(spark, served), expected)


def test_health_is_scored_per_utc_day(spark, served):
    expected = table(
        "instance_name probe_date n_reachable n_responsive n_in_bounds n_fast health_score verdict ready",
        ("one", date(2025, 4, 1), 1, 1, 1, 1, 100.0, "excellent", True),
        ("one", date(2025, 3, 31), 1, 1, 1, 0, 75.0, "good", False),
        ("two", date(2025, 4, 1), 1, 2, 0, 1, 100 / 3, "needs_attention", False),
    )
    assert_rows(monitoring.service_health(spark, served), expected)


def test_service_status_uses_latest_non_null_probe_result(spark, served):
    expected = table(
        "service is_up n_up n_down n_unknown status_at", ("api", True, 1, 1, 0, at(5))
    )
    assert_rows(monitoring.service_status(spark, served), expected)
