"""Tests for job efficiency: scans of the largest inputs and the history read by each streaming micro-batch."""

import json
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter
from lintel.plans import logs, monitoring
from lintel.session import ScratchDir, get_shared_dir
from lintel.streaming.alerts import threshold_alerts_stream
from lintel.streaming.dashboard import dashboard_stream
from lintel.streaming.logs import request_trace_stream
from lintel.streaming.panels import traffic_panels_stream
from lintel.streaming.running import TriggerConfig
from lintel.streaming.stores import DatePartitionedTable
from tests.odd_rows import make_request
from tests.support import add_file, at


@pytest.fixture
def plans(spark, monkeypatch, configure) -> list[str]:
    """Capture the physical plan of every DataFrame that is written or checkpointed."""
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    captured_plans = []

    def spy_on(cls: type, method: str) -> None:
        original = getattr(cls, method)

        def capture_plan(self, *args, **kwargs):
            df = self._df if cls is DataFrameWriter else self
            captured_plans.append(df._jdf.queryExecution().executedPlan().toString())
            return original(self, *args, **kwargs)

        monkeypatch.setattr(cls, method, capture_plan)

    for cls, method in (
        (DataFrameWriter, "save"),
        (DataFrameWriter, "parquet"),
        (type(spark.range(0)), "checkpoint"),
    ):
        spy_on(cls, method)
    return captured_plans


def test_logs_are_rebalanced_by_partition_before_write(spark, data_dir, plans, out):
    logs.write_request_logs(spark, data_dir, out)
    assert "REBALANCE_PARTITIONS_BY_COL" in plans[-1]
    assert set(
        Counter(path.parent for path in Path(out).rglob("*.parquet")).values()
    ) == {1}


def test_active_connections_scans_requests_once_without_shuffling_events(
    spark, data_dir, plans, out
):
    monitoring.active_connections(spark, data_dir).write.parquet(out)
    (plan,) = (plan for plan in plans if "http_requests" in plan)
    assert plan.count("FileScan") == 1 and plan.count("Exchange") == 3
    assert plan.partition("Generate inline")[2].count("Exchange") == 2


def test_scratch_tables_are_removed_even_after_a_failure(spark):
    shared_dir = Path(get_shared_dir(spark))
    initial_paths = set(shared_dir.iterdir())
    with pytest.raises(InterruptedError), ScratchDir(spark) as scratch:
        assert (
            scratch.store(spark.range(5)).count() == 5
            and set(shared_dir.iterdir()) > initial_paths
        )
        raise InterruptedError
    assert set(shared_dir.iterdir()) == initial_paths


def test_overlapping_scratch_dirs_restore_session_config(spark):
    config_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    first = ScratchDir(spark).__enter__()
    second = ScratchDir(spark).__enter__()
    first.__exit__()
    assert spark.conf.get(config_key) == "true"
    second.__exit__()
    assert spark.conf.get(config_key) == "false"


def failing_requests(hour: int) -> list[dict]:
    return [
        make_request(100 * hour + minute, 3600 * hour + 60 * minute, status_code=500)
        for minute in range(60)
    ]


def handoffs(hour: int) -> list[dict]:
    """Build logs for a request with scorer events before and after API receipt, forcing a lookup of stored events."""
    events = [
        ("predict", "Processing", -100),
        ("api", "Received", 0),
        ("predict", "Processing", 1),
    ]
    return [
        {
            "log_id": 3 * hour + i,
            "log_db": log_db,
            "logged_at": f"{at(3600 * hour + offset_seconds):%FT%T}",
        }
        | {
            "message": json.dumps(
                {"event": f"{event} prediction request", "request_id": f"call-{hour}"}
            )
        }
        for i, (log_db, event, offset_seconds) in enumerate(events)
    ]


@pytest.mark.parametrize(
    ("stream", "table", "rows_of_hour"),
    [
        (dashboard_stream, "http_requests", failing_requests),
        (threshold_alerts_stream, "http_requests", failing_requests),
        (traffic_panels_stream, "http_requests", failing_requests),
        (request_trace_stream, "service_logs", handoffs),
    ],
)
def test_rows_read_per_batch_do_not_grow_with_history(
    spark, tmp_path, out, monkeypatch, stream, table, rows_of_hour
):
    row_counts = []
    original_read = DatePartitionedTable.read

    def spy_read(self, *time_ranges):
        df = original_read(self, *time_ranges)
        row_counts.append(df.count() if time_ranges else 0)
        return df

    def count_rows_read(hours: range) -> int:
        row_counts.clear()
        for hour in hours:
            add_file(tmp_path / "inbox", table, rows_of_hour(hour))
        stream(
            spark, str(tmp_path / "inbox"), out, pace=TriggerConfig(files_per_batch=6)
        )
        return sum(row_counts)

    monkeypatch.setattr(DatePartitionedTable, "read", spy_read)
    _, count_after_2h, _, count_after_20h = map(
        count_rows_read, (range(2), range(2, 3), range(3, 20), range(20, 21))
    )
    assert 0 < count_after_20h == count_after_2h
