"""Tests for the time-bounded stream-stream join of predictions and outcomes across a restart."""

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import col, expr, timestamp_seconds

from lintel.operators.rollouts import MatchWindow
from lintel.streaming.rollouts import read_unmatched, monitor_rollouts
from tests.support import assert_rows


def test_joins_outcomes_within_horizon_and_retains_unmatched_predictions(
    spark, tmp_path, out, configure
):
    configure({"spark.sql.shuffle.partitions": "2"})

    def append_and_read_stream(
        source_name: str, rows: list[tuple], value_expr: str, timestamp_col: str
    ):
        """Append synthetic (district row ID, minute) rows to the source directory and read it as a stream."""
        (source_dir := tmp_path / source_name).mkdir(exist_ok=True)
        row_ids, minutes = zip(*rows)
        pq.write_table(
            pa.table({"row_id": row_ids, "minute": minutes}),
            source_dir / f"{row_ids[0]}.parquet",
        )
        stream_df = spark.readStream.schema("row_id long, minute long").parquet(
            str(source_dir)
        )
        return stream_df.select(
            "row_id",
            expr(value_expr),
            timestamp_seconds(60 * col("minute")).alias(timestamp_col),
        )

    def run_monitor(predictions: list[tuple], outcomes: list[tuple]):
        predictions_df = append_and_read_stream(
            "answers", predictions, "10D AS predicted", "answered_at"
        )
        predictions_df = predictions_df.selectExpr(
            "'homes' AS model_name", "explode(array(1L, 2L)) AS model_version", "*"
        )
        outcomes_df = append_and_read_stream(
            "outcomes", outcomes, "10D + row_id AS actual", "observed_at"
        )
        return monitor_rollouts(
            predictions_df, outcomes_df, out, stages=[100], horizon=MatchWindow(60, 10)
        )

    # Outcomes 1 and 2 fall on the join bounds, 3 and 4 just outside. Row 5 has two predictions, one within the horizon.
    predictions = [
        (1, 100),
        (2, 100),
        (3, 100),
        (4, 100),
        (5, 100),
        (5, 200),
        (6, 100),
        (7, 990),
        (8, None),
    ]
    outcomes = [(1, 100), (2, 160), (3, 99), (4, 161), (5, 210), (8, 100), (9, 1000)]
    assert_rows(
        run_monitor(predictions, outcomes),
        [{"arm": "new", "n": 3, "n_unmatched": 6, "mae": (1 + 2 + 5) / 3}],
    )

    # Prediction 7 and outcome 9 stay in state across the restart. Prediction 6 has been evicted, and 10 is behind the watermark.
    metrics_df = run_monitor([(9, 995), (10, 100)], [(7, 1010), (6, 110), (10, 110)])
    assert_rows(
        metrics_df,
        [{"arm": "new", "n": 5, "n_unmatched": 6, "mae": (1 + 2 + 5 + 7 + 9) / 5}],
    )
    unmatched_df = read_unmatched(spark, out).filter("model_version = 2")
    assert_rows(unmatched_df, [{"row_id": row_id} for row_id in (3, 4, 5, 6, 8, 10)])

    join_state_df = (
        spark.read.format("statestore")
        .option("joinSide", "left")
        .load(f"{out}/checkpoints/rollouts")
    )
    assert {row.value.row_id for row in join_state_df.collect()} == {7, 9}
