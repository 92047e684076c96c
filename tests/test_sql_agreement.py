"""Tests that every job with an equivalent SQL query matches DuckDB's result for that query."""

from pathlib import Path

import pytest

import lintel
from lintel.cli import JOBS
from tests.duck import run_sql
from tests.support import assert_rows

LIBRARY = Path(lintel.__file__).parent
STATEMENTS = sorted(
    [*LIBRARY.glob("plans/sql/*.sql"), *LIBRARY.glob("streaming/sql/*.sql")]
)


@pytest.mark.parametrize("job", [path.stem for path in STATEMENTS])
def test_job_matches_reference_sql(spark, data_dir, job):
    expected = run_sql(job, data_dir)
    result_df = JOBS[job](spark, data_dir)

    assert expected.num_rows > 0
    assert result_df.columns == expected.column_names
    assert_rows(result_df, expected)
