"""Schemas and readers for the input tables. Each is a file or directory at ``<data_dir>/<name>.parquet``."""

from collections.abc import Iterable, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lintel.sources.files import escape_glob

SCHEMAS = {
    "districts": """
        row_id bigint, market string, med_inc double, house_age double, ave_rooms double, ave_bedrms double,
        population double, ave_occup double, latitude double, longitude double, target double""",
    "file_lines": "file_path string, line_no bigint, line_text string",
    "past_predictions": """
        model_name string, model_version bigint, split string, row_id bigint, actual double, predicted double""",
    "training_runs": """
        run_id string, experiment_name string, run_name string, model_type string, start_time timestamp,
        active boolean, params map<string,string>, metrics map<string,double>, tags map<string,string>""",
    "tuning_trials": "study string, trial_no bigint, params map<string,string>, objective double",
    "registered_models": "model_name string, description string, created_at timestamp, eval_path string",
    "model_versions": """
        model_name string, model_version bigint, stage string, status string, created_at timestamp,
        run_id string, tags map<string,string>, intercept double, weights map<string,double>""",
    "registry_actions": """
        action_id bigint, kind string, model_name string, model_version bigint, decision string, actor string,
        acted_at timestamp, comments string, run_id string,
        evaluation struct<r2: double, mape: double, coverage: double>""",
    "scoring_requests": """
        message_id bigint, request_id string, ts timestamp, endpoint string, content_type string, body binary""",
    "http_requests": """
        request_id string, ts timestamp, arrived_at timestamp, client string, service string,
        http_method string, endpoint string, status_code int, duration double, error_type string,
        headers map<string,string>, content_type string, body binary""",
    "service_logs": """
        log_id bigint, log_db string, logged_at string, log_level string, logger_name string, message string,
        service string, request_id string, extra_data string, created_at timestamp""",
    "health_probes": """
        probe_id bigint, ts timestamp, service string, instance_name string, action_id bigint, is_up boolean,
        prediction double, latency_ms double""",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read the table as a file stream, oldest files first."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file source only accepts a single file through a glob pattern; this one also matches a directory.
    return reader.parquet(table_path(escape_glob(data_dir), "{" + name + "}"))


def create_local_df(
    spark: SparkSession, rows: Iterable[Mapping], schema: str | StructType
) -> DataFrame:
    """Create a DataFrame from small driver-side data, such as weights or trial scores. Missing keys become null."""
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(spark_schema)), spark_schema
    )
