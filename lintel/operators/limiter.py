"""A fixed-window rate limiter with windows anchored to each client's hits.

A key's first hit opens a window, and the first hit at or after its end opens the next. Every window thus
depends on all earlier ones, which no built-in window function can express. To avoid processing a hot key in
a single task, time is split into blocks. The hits of one key in one block form a *lane*:

1. Each lane computes its final window for every hit that could open its first window.
2. These *exit states* are chained to find the window that carries over into each lane. *Runs* of consecutive
   blocks are first composed recursively into larger blocks, so no task gets all the exit states of a key.
3. Each lane numbers its hits, starting from its carryover window.

Window starts are found by binary search, vectorized across a task's lanes; no Python code runs per hit.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    concat_ws,
    floor,
    isnotnull,
    lit,
    timestamp_micros,
    unix_micros,
)
from pyspark.sql.types import LongType, StructField, StructType

from lintel.functions.arrays import sizes_to_offsets, segment_ids, find_run_offsets
from lintel.functions.times import SECOND, period_index
from lintel.housing import INFERENCE_ROUTES, PRICE_ROUTES
from lintel.session import checkpoint

Batches = Iterator[pa.RecordBatch]

WINDOWS_PER_BLOCK = 32

# Fan-in and depth of the recursive block composition.
_BLOCKS_PER_RUN, _LEVELS = 16, 2

_LANE, _RUN = ["block", "key"], ["run", "key"]
# If a block's first window opens at or before ``opener``, its last window has this ``start`` and hit ``count``.
_EXIT_STATE_SCHEMA = "key string, block long, opener long, start long, count long"


@dataclass(frozen=True)
class Quota:
    """The maximum number of calls per client, route and window."""

    limit: int = 150
    window_seconds: int = 60

    def __post_init__(self):
        if self.limit < 0 or self.window_seconds <= 0:
            raise ValueError(
                "A quota needs a limit of 0 or more and a positive window."
            )


def filter_quota_hits(requests: DataFrame) -> DataFrame:
    """Return requests that count toward the quota. Validation runs before the limiter, so 422s are excluded."""
    return requests.filter(
        (col("service") == "api")
        & (col("http_method") == "POST")
        & col("endpoint").isin(*PRICE_ROUTES, *INFERENCE_ROUTES)
        & ~col("status_code").eqNullSafe(422)
    )


def with_windows(
    distinct_hits: DataFrame, quota: Quota, windows_per_block: int = WINDOWS_PER_BLOCK
) -> DataFrame:
    """Add ``window_start``, ``hit_no`` and ``limited`` to hits with a client, endpoint, timestamp and request id."""
    length = quota.window_seconds * SECOND
    span = max(windows_per_block, 2) * length
    durations = {"length": length, "span": span}
    key = concat_ws(" ", F.length("endpoint"), "endpoint", "client")
    hits_df = distinct_hits.withColumns(
        {"key": key, "block": period_index("ts", span), "at": unix_micros("ts")}
    )

    lanes_df = (
        hits_df.select(*_LANE, "at")
        .repartition(*_LANE)
        .sortWithinPartitions(*_LANE, "at")
    )
    carryover_df = _compute_carryover_windows(
        checkpoint(
            lanes_df.mapInArrow(
                partial(_compute_exit_states, **durations), _EXIT_STATE_SCHEMA
            )
        ),
        _LEVELS,
        **durations,
    )
    schema = StructType(
        [
            *distinct_hits.schema,
            *(StructField(n, LongType()) for n in ("window_start", "hit_no")),
        ]
    )
    numbered_df = (
        hits_df.unionByName(carryover_df, allowMissingColumns=True)
        .repartition(*_LANE)
        .sortWithinPartitions(*_LANE, asc_nulls_first("at"), "request_id")
        .mapInArrow(
            partial(_number_hits, columns=distinct_hits.columns, **durations), schema
        )
    )
    return numbered_df.withColumns(
        {
            "window_start": timestamp_micros("window_start"),
            "limited": col("hit_no") > quota.limit,
        }
    )


def _compute_carryover_windows(
    states_df: DataFrame, levels: int, length: int, span: int
) -> DataFrame:
    """Return the ``start`` and ``count`` of the window, if any, that carries into each ``block`` of a ``key``."""

    def partition_by_run(df: DataFrame) -> DataFrame:
        return df.repartition(*_RUN).sortWithinPartitions(*_RUN, "block", "opener")

    run = floor(col("block") / _BLOCKS_PER_RUN) if levels else lit(0)
    states_df = states_df.withColumn("run", run)
    if levels:
        composed_df = partition_by_run(states_df).mapInArrow(
            partial(_compose_exit_states, length=length, span=span), _EXIT_STATE_SCHEMA
        )
        carryover_df = _compute_carryover_windows(
            composed_df, levels - 1, length, span * _BLOCKS_PER_RUN
        )
        initial_df = carryover_df.withColumns(
            {"run": col("block"), "block": col("block") * _BLOCKS_PER_RUN - 1}
        )
        states_df = states_df.unionByName(initial_df, allowMissingColumns=True)
    resolved_df = partition_by_run(states_df).mapInArrow(
        partial(_resolve_exit_states, length=length, span=span), states_df.schema
    )
    is_open = isnotnull("opener") & (col("start") + length > (col("block") + 1) * span)
    return resolved_df.filter(is_open).select(
        "key", (col("block") + 1).alias("block"), "start", "count"
    )


def _column_to_numpy(batch: pa.RecordBatch, name: str) -> np.ndarray:
    return batch[name].fill_null(0).to_numpy()


def _group_bounds(batch: pa.RecordBatch, by: Sequence[str]) -> np.ndarray:
    return find_run_offsets(
        *(batch[name].dictionary_encode().indices.to_numpy() for name in by)
    )


def _rebatch_by_group(batches: Batches, by: Sequence[str]) -> Batches:
    """Rebatch sorted rows so that no group is split across batches."""
    buffered = []
    for batch in filter(len, batches):
        if last_group_start := _group_bounds(batch, by)[-2]:
            yield pa.concat_batches([*buffered, batch[:last_group_start]])
            buffered = []
        buffered.append(batch[last_group_start:])
    if buffered:
        yield pa.concat_batches(buffered)


def _find_chain_ends(successors: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Return the terminal index of each chain starting at ``indices``. A terminal row is its own successor."""
    while (successors[indices] != indices).any():
        indices = successors[indices]
    return indices


def _mark_reachable_rows(successors: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the rows reachable from ``indices``."""
    visited = np.zeros(len(successors), bool)
    while len(indices):
        visited[indices] = True
        indices = successors[indices][successors[indices] != indices]
    return visited


def _find_next_window_starts(
    offsets: np.ndarray, lane_bounds: np.ndarray, length: int, span: int
) -> np.ndarray:
    """For each hit, assuming it opens a window, return the index of the hit that opens the next one."""
    lane_ids = segment_ids(lane_bounds)
    sort_keys = lane_ids * (span + 2 * length) + offsets
    successors = np.searchsorted(sort_keys, sort_keys + length)
    return np.where(
        successors < lane_bounds[lane_ids + 1], successors, np.arange(len(lane_ids))
    )


def _compute_exit_states(batches: Batches, length: int, span: int) -> Batches:
    for batch in _rebatch_by_group(batches, _LANE):
        times = _column_to_numpy(batch, "at")
        lane_bounds = _group_bounds(batch, _LANE)
        offsets = times % span
        lane_ids = segment_ids(lane_bounds)
        start_idx = find_run_offsets(times, lane_ids)[:-1]
        lane_ends = lane_bounds[lane_ids[start_idx] + 1]
        # A carryover window extends less than ``length`` into the block. Lanes that end early have no carryover.
        is_candidate = (start_idx == lane_bounds[lane_ids[start_idx]]) | (
            offsets[start_idx - 1] < length
        )
        is_candidate &= offsets[lane_ends - 1] + length > span
        start_idx = start_idx[is_candidate]
        lane_ends = lane_ends[is_candidate]
        last_idx = _find_chain_ends(
            _find_next_window_starts(offsets, lane_bounds, length, span), start_idx
        )
        unique_idx = find_run_offsets(last_idx)[1:] - 1
        entry_rows = batch.take(start_idx[unique_idx])
        yield pa.record_batch(
            [
                entry_rows["key"],
                entry_rows["block"],
                times[start_idx[unique_idx]],
                times[last_idx[unique_idx]],
                (lane_ends - last_idx)[unique_idx],
            ],
            ["key", "block", "opener", "start", "count"],
        )


def _link_exit_states(
    batch: pa.RecordBatch, length: int, span: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each exit state's successor in the run's next block, along with the run and block bounds."""
    run_bounds = _group_bounds(batch, _RUN)
    block_bounds = _group_bounds(batch, [*_RUN, "block"])
    block_ids = segment_ids(block_bounds)
    block_starts = _column_to_numpy(batch, "block") * span
    next_block_idx = block_bounds[block_ids + 1]
    sort_keys = block_ids * (length + 1) + (
        _column_to_numpy(batch, "opener") - block_starts
    ).clip(0, length)
    expiry_offsets = (
        _column_to_numpy(batch, "start")
        + length
        - block_starts.take(next_block_idx, mode="clip")
    ).clip(0, length)
    successors = np.searchsorted(
        sort_keys, (block_ids + 1) * (length + 1) + expiry_offsets
    )
    return (
        np.where(
            next_block_idx < run_bounds[segment_ids(run_bounds) + 1],
            successors,
            np.arange(len(block_ids)),
        ),
        run_bounds,
        block_bounds,
    )


def _compose_exit_states(batches: Batches, length: int, span: int) -> Batches:
    """Compute each run's exit states by following those of its first block to the end of the run."""
    for batch in _rebatch_by_group(batches, _RUN):
        successors, run_bounds, block_bounds = _link_exit_states(batch, length, span)
        first_idx = np.flatnonzero(
            block_bounds[segment_ids(block_bounds)]
            == run_bounds[segment_ids(run_bounds)]
        )
        last_idx = _find_chain_ends(successors, first_idx)
        unique_idx = find_run_offsets(last_idx)[1:] - 1
        entry_rows = batch.take(first_idx[unique_idx])
        exit_rows = batch.take(last_idx[unique_idx])
        yield pa.record_batch(
            [
                entry_rows["key"],
                entry_rows["run"],
                entry_rows["opener"],
                exit_rows["start"],
                exit_rows["count"],
            ],
            ["key", "block", "opener", "start", "count"],
        )


def _resolve_exit_states(batches: Batches, length: int, span: int) -> Batches:
    """Select each block's actual exit state. A run's carryover window is passed in as an extra leading row."""
    for batch in _rebatch_by_group(batches, _RUN):
        successors, run_bounds, _ = _link_exit_states(batch, length, span)
        yield batch.filter(_mark_reachable_rows(successors, run_bounds[:-1]))


def _number_hits(
    batches: Batches, columns: list[str], length: int, span: int
) -> Batches:
    """Number the hits within each window. A lane's carryover window is passed in as an extra leading row."""
    open_window = []
    for batch in filter(len, batches):
        combined = pa.concat_batches(
            [*open_window, batch.select([*_LANE, "at", "start", "count"])]
        )
        lane_bounds = _group_bounds(combined, _LANE)
        carryover_counts = _column_to_numpy(combined, "count")
        times = np.where(
            carryover_counts > 0,
            _column_to_numpy(combined, "start"),
            _column_to_numpy(combined, "at"),
        )
        is_start = _mark_reachable_rows(
            _find_next_window_starts(
                times - _column_to_numpy(combined, "block") * span,
                lane_bounds,
                length,
                span,
            ),
            lane_bounds[:-1],
        )
        start_idx = np.flatnonzero(is_start)[np.cumsum(is_start) - 1]
        cumulative_hits = sizes_to_offsets(np.maximum(carryover_counts, 1))
        window_starts = times[start_idx]
        hit_numbers = cumulative_hits[1:] - cumulative_hits[start_idx]
        last_row = combined[-1:].to_pylist()[0] | {
            "start": window_starts[-1],
            "count": hit_numbers[-1],
        }
        open_window = [pa.RecordBatch.from_pylist([last_row], combined.schema)]

        output = batch.select(columns).append_column(
            "window_start", pa.array(window_starts[-len(batch) :])
        )
        yield output.append_column(
            "hit_no", pa.array(hit_numbers[-len(batch) :])
        ).filter(batch["at"].is_valid())
