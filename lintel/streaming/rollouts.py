"""Prediction error monitoring for rollouts, where predictions and outcomes arrive in separate streams."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull, isnull

from lintel.operators import rollouts
from lintel.operators.scoring import ROLLOUT_STAGES
from lintel.session import resolve_output_dir
from lintel.sources import sinks
from lintel.sources.tables import create_local_df
from lintel.streaming.running import (
    TriggerConfig,
    lean_join_state,
    run,
    read_source_stream,
    state_off_heap,
)
from lintel.streaming.stores import (
    get_batch_release_store,
    list_batch_paths,
    read_batches,
)

_EVENTS_SCHEMA = "model_name string, model_version bigint, row_id bigint, predicted double, actual double"
_ERRORS_SCHEMA = """
    model_name string, model_version bigint, old_version bigint, stage_pct int, arm string, n bigint,
    n_unmatched bigint, mse double, rmse double, mae double, r2 double, mape double, max_error double,
    mean_error double"""


def read_errors(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return the error metrics as of the last completed batch."""
    paths = list(list_batch_paths(spark, f"{output_dir}/batches", "errors").values())
    return (
        sinks.read(spark, paths[-1], _ERRORS_SCHEMA)
        if paths
        else create_local_df(spark, [], _ERRORS_SCHEMA)
    )


def read_unmatched(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return the predictions that have no matching outcome yet."""
    events = read_batches(spark, f"{output_dir}/batches", "events", _EVENTS_SCHEMA)
    predictions, matched_predictions = (
        events.filter(predicate("actual")).drop("actual")
        for predicate in (isnull, isnotnull)
    )
    return predictions.exceptAll(matched_predictions)


def monitor_rollouts(
    predictions: DataFrame,
    outcomes: DataFrame,
    output_dir: str | None = None,
    stages: Sequence[int] = ROLLOUT_STAGES,
    lanes: int = 4,
    pace: TriggerConfig = TriggerConfig(),
    horizon: rollouts.MatchWindow | None = None,
) -> DataFrame:
    """Join a prediction stream to an outcome stream, and return the updated error metrics.

    Each batch merges its sums with the previous batch's and publishes the metrics. Predictions without an outcome are
    written to ``unmatched`` at the end of a run. They stay in the join state for later runs, indefinitely unless
    ``horizon`` bounds that state. ``stages``, ``lanes`` and ``horizon`` must not change for a given ``output_dir``.
    """
    spark = predictions.sparkSession
    output_dir = resolve_output_dir(spark, output_dir)
    root = f"{output_dir}/batches"

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if (batch_store := get_batch_release_store(spark, root, batch_id)).latest(
            "errors"
        ):
            batch_df.write.format("noop").mode(
                "append"
            ).save()  # A replayed batch must still update the join state.
            return
        with batch_store.publish() as release_dir:
            error_sums = rollouts.compute_error_sums(
                sinks.write(batch_df, f"{release_dir}/events"), stages
            )
            if prev_sums_path := get_batch_release_store(
                spark, root, batch_id - 1
            ).latest("sums"):
                error_sums = rollouts.merge_error_sums(
                    error_sums.unionByName(
                        sinks.read(
                            batch_df.sparkSession, prev_sums_path, error_sums.schema
                        )
                    )
                )
            sinks.write(
                rollouts.compute_errors_by_arm(
                    sinks.write(error_sums, f"{release_dir}/sums"), stages
                ),
                f"{release_dir}/errors",
            )

    events = rollouts.match_predictions_to_outcomes(
        predictions, outcomes, lanes, horizon
    )
    with state_off_heap(spark), lean_join_state(spark):
        run(
            {"rollouts": events.writeStream.foreachBatch(process_batch)},
            output_dir,
            pace,
        )
    with sinks.new_release(spark, f"{output_dir}/unmatched") as release_dir:
        sinks.write(read_unmatched(spark, output_dir), f"{release_dir}/answers")
    return read_errors(spark, output_dir)


def rollout_errors_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    stages: Sequence[int] = ROLLOUT_STAGES,
    lanes: int = 4,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Join predictions to outcomes as they arrive, and update per-stage error metrics for the old and new versions.

    Neither stream has event times, and either side may be arbitrarily late, so the join has no watermark and keeps
    its state off-heap. For streams with event times, pass a ``horizon`` to ``monitor_rollouts``.
    """
    predictions = rollouts.select_holdout_predictions(
        read_source_stream(spark, data_dir, "past_predictions", pace)
    )
    outcomes = rollouts.select_outcomes(
        read_source_stream(spark, data_dir, "districts", pace)
    )
    return monitor_rollouts(predictions, outcomes, output_dir, stages, lanes, pace)
