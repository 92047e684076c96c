"""Run a job's reference SQL query in DuckDB."""

from pathlib import Path

import duckdb
import pyarrow as pa

import lintel


def run_sql(job: str, data_dir) -> pa.Table:
    (sql_path,) = Path(lintel.__file__).parent.glob(f"*/sql/{job}.sql")
    connection = duckdb.connect()
    for table_path in Path(data_dir).glob("*.parquet"):
        source = table_path / "*.parquet" if table_path.is_dir() else table_path
        connection.execute(
            f"CREATE TABLE {table_path.stem} AS FROM read_parquet('{source}')"
        )
    return pa.table(connection.sql(sql_path.read_text()))
