"""Parse training results stored as JSON Lines in ``results/<experiment>/<name>.jsonl``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    concat_ws,
    current_timestamp,
    isnotnull,
    isnull,
    lit,
    map_concat,
    map_keys,
    md5,
    split,
    transform_values,
    when,
)

from lintel.functions import maps
from lintel.functions import strict_json as js
from lintel.functions.numbers import holds
from lintel.functions.times import format_compact_time, parse_utc
from lintel.operators.runs import TUNED_PREFIX

RESULTS_FOLDER = "results"

# Maps each result section to the prefix used for its entries in a run's metrics.
METRIC_SECTIONS = {
    "train_metrics": "train_",
    "test_metrics": "test_",
    "feature_importance": "feature_importance_",
}


def _field(name: str) -> Column:
    return col("members")[name]


def _section(name: str) -> Column:
    return js.as_object(_field(name))


def parse_results(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split lines into valid results (JSON objects with a string ``model_type``) and rejected non-blank lines."""
    path = col("file_path")
    text = col("line_text")
    lines = lines.filter(path.rlike(rf"\A{RESULTS_FOLDER}/[^/]+/[^/]+\.jsonl\z"))
    parsed_df = js.with_json_object(lines, "members", text).withColumns(
        {
            "experiment": split(path, "/")[1],
            "model_type": js.as_string(_field("model_type")),
        }
    )
    reason = (
        when(isnull("members"), "not_a_json_object")
        .otherwise("no_model_type")
        .alias("reason")
    )
    rejected_df = parsed_df.filter(isnull("model_type") & text.rlike(r"\S")).select(
        *lines.columns, reason
    )
    return parsed_df.filter(isnotnull("model_type")), rejected_df


def flatten_results(results: DataFrame) -> DataFrame:
    """Flatten each result into one row. A missing or wrongly typed field is null without affecting other columns."""
    n_params = array_size(map_keys(_section("best_params")))
    return results.select(
        "file_path",
        "line_no",
        "experiment",
        "model_type",
        js.as_number(_section("test_metrics")["r2_score"]).alias("test_r2"),
        js.as_number(_section("test_metrics")["rmse"]).alias("test_rmse"),
        js.as_number(_section("cv_metrics")["cv_r2_mean"]).alias("cv_r2_mean"),
        js.as_number(_field("training_time")).alias("training_time"),
        js.as_string(_field("search_type")).alias("search_type"),
        n_params.alias("n_params"),
        array_size(map_keys(_section("feature_importance"))).alias("n_importances"),
        holds(n_params > 0).alias("tuned"),
    )


def results_to_runs(results: DataFrame) -> DataFrame:
    """Convert each result to a tracked run, keeping ``file_path`` and ``line_no``. Non-numeric metrics are dropped."""
    raw_metrics = map_concat(
        *(
            maps.prefix_keys(maps.map_or_empty(_section(name)), prefix)
            for name, prefix in METRIC_SECTIONS.items()
        ),
        maps.filter_keys_by_prefix(_section("cv_metrics"), "cv_"),
    )
    raw_params = map_concat(
        maps.build_map(
            {name: _field(name) for name in ("model_type", "search_type", "n_features")}
        ),
        maps.prefix_keys(maps.map_or_empty(_section("best_params")), TUNED_PREFIX),
    )
    metrics = transform_values(raw_metrics, lambda _, value: js.as_number(value))
    params = transform_values(raw_params, lambda _, value: value.try_cast("string"))
    finished_at = js.as_string(_field("finished_at"))
    tags = {
        "source_file": col("file_path"),
        "source_line": col("line_no").cast("string"),
    }
    return results.select(
        md5(concat_ws("\n", "file_path", "line_no", "line_text")).alias("run_id"),
        col("experiment").alias("experiment_name"),
        concat_ws("_", "model_type", format_compact_time(finished_at)).alias(
            "run_name"
        ),
        "model_type",
        coalesce(parse_utc(finished_at), current_timestamp()).alias("start_time"),
        lit(True).alias("active"),
        maps.drop_null_values(params).alias("params"),
        maps.drop_null_values(metrics).alias("metrics"),
        maps.build_map(tags).alias("tags"),
        "file_path",
        "line_no",
    )
