"""Rate limiting for the request stream.

Hits are evaluated in event-time order, not arrival order, so a window stays *open* until no more on-time hits can
fall into it. The hits in open windows are the only state: each batch re-evaluates them together with the new hits,
and evicts those whose window is finalized (``settled``). Keeping that state in a table, rather than per key in
the state store, lets ``with_windows`` distribute a high-volume client across many tasks.

Finalized decisions never change. If files aren't delivered in ``arrived_at`` order, an on-time hit may appear after
its time range has been finalized. It then consumes no quota, and is reported with the outcome ``out_of_order``.
"""

from collections.abc import Iterator, Sequence
from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, unix_micros, when

from lintel.functions.times import MINUTE, SECOND
from lintel.operators import limiter
from lintel.operators.limiter import Quota
from lintel.session import checkpoint, resolve_output_dir
from lintel.sources import sinks
from lintel.sources.files import read_json, write_json
from lintel.sources.tables import create_local_df
from lintel.streaming.running import (
    LATENESS_MINUTES,
    TriggerConfig,
    is_late,
    run,
    read_source_stream,
)
from lintel.streaming.stores import get_batch_release_store, list_batch_paths

_LAST_ARRIVAL_FILE = "_last_arrival.json"
_HIT_COLUMNS = ["request_id", "client", "endpoint", "ts", "arrived_at"]
_DECISIONS_SCHEMA = """
    request_id string, client string, endpoint string, ts timestamp, arrived_at timestamp,
    window_start timestamp, hit_no bigint, outcome string, state string"""


def rate_limit_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    quota: Quota = Quota(),
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Check each incoming hit against its client's quota. Late hits consume no quota."""
    output_dir = resolve_output_dir(spark, output_dir)
    root = f"{output_dir}/decisions"

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_store = get_batch_release_store(spark, root, batch_id)
        if not batch_store.latest("hits"):
            with batch_store.publish() as release_dir:
                _write_decisions(
                    checkpoint(batch_df.distinct()),
                    root,
                    batch_id,
                    f"{release_dir}/hits",
                    quota,
                )

    hits = limiter.filter_quota_hits(
        read_source_stream(spark, data_dir, "http_requests", pace)
    ).select(*_HIT_COLUMNS)
    run({"limiter": hits.writeStream.foreachBatch(process_batch)}, output_dir, pace)
    completed_paths = list(list_batch_paths(spark, root, "hits").values())
    return _read_current_decisions(spark, completed_paths).select(
        "request_id", "outcome", "window_start", "hit_no"
    )


def _read_decisions_by_state(
    spark: SparkSession, paths: Sequence[str], state: str
) -> DataFrame:
    decisions = (
        spark.read.schema(_DECISIONS_SCHEMA).parquet(*paths)
        if paths
        else create_local_df(spark, [], _DECISIONS_SCHEMA)
    )
    return decisions.filter(col("state") == state)


def _read_current_decisions(spark: SparkSession, done: Sequence[str]) -> DataFrame:
    """Return the finalized decisions from all batch paths in ``done``, plus the open decisions from the last one."""
    return _read_decisions_by_state(spark, done, "settled").unionByName(
        _read_decisions_by_state(spark, done[-1:], "open")
    )


def _iter_previous_batches(
    spark: SparkSession, root: str, batch_id: int
) -> Iterator[tuple[str, int | None]]:
    """Yield each previous batch's decisions path and the latest arrival time as of that batch, newest first."""
    for prev_batch_id in reversed(range(batch_id)):
        path = get_batch_release_store(spark, root, prev_batch_id).require("hits")
        yield path, read_json(spark, f"{path}/{_LAST_ARRIVAL_FILE}")


def _write_decisions(
    new_hits: DataFrame, root: str, batch_id: int, path: str, quota: Quota
) -> None:
    """Write the decisions for new hits and hits in open windows to ``path``, with the latest arrival time so far."""
    spark = new_hits.sparkSession
    allowed_lateness = LATENESS_MINUTES * MINUTE
    batch_min_arrival, batch_max_arrival = new_hits.agg(
        *(agg_fn(unix_micros("arrived_at")) for agg_fn in (F.min, F.max))
    ).first()
    prev_path, prev_max_arrival = next(
        _iter_previous_batches(spark, root, batch_id), (None, None)
    )
    max_arrival = max(
        (
            arrival
            for arrival in (prev_max_arrival, batch_max_arrival)
            if arrival is not None
        ),
        default=None,
    )

    skip_reason = when(is_late(), "late")
    if (
        None not in (prev_max_arrival, batch_min_arrival)
        and batch_min_arrival <= prev_max_arrival
    ):
        # Duplicates are only possible where arrival times overlap earlier batches, so deduplicate against just those.
        prev_batches = _iter_previous_batches(spark, root, batch_id)
        overlapping_batches = takewhile(
            lambda batch: batch[1] is not None and batch[1] >= batch_min_arrival,
            prev_batches,
        )
        new_hits = new_hits.join(
            _read_current_decisions(
                spark, [path for path, _ in overlapping_batches][::-1]
            ),
            "request_id",
            "left_anti",
        )
        skip_reason = skip_reason.when(
            unix_micros("ts") < prev_max_arrival - allowed_lateness, "out_of_order"
        )

    open_hits = _read_decisions_by_state(
        spark, [prev_path] if prev_path else [], "open"
    )
    hits = open_hits.select(*_HIT_COLUMNS).unionByName(
        new_hits.filter(skip_reason.isNull())
    )
    window_end = unix_micros("window_start") + quota.window_seconds * SECOND
    decisions = limiter.with_windows(hits, quota).withColumns(
        {
            "outcome": when(col("limited"), "limited").otherwise("allowed"),
            "state": when(
                window_end + allowed_lateness <= lit(max_arrival), "settled"
            ).otherwise("open"),
        }
    )
    skipped_hits = new_hits.filter(skip_reason.isNotNull()).withColumns(
        {"outcome": skip_reason, "state": lit("settled")}
    )
    sinks.write(
        decisions.drop("limited").unionByName(skipped_hits, allowMissingColumns=True),
        path,
    )
    write_json(spark, f"{path}/{_LAST_ARRIVAL_FILE}", max_arrival)
