"""Pack document pieces into training sequences with little padding.

The packing plan is computed from the length histogram alone. Spark then numbers the pieces of each length, and
that index determines each piece's sequence and offset.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    col,
    collect_list,
    concat,
    lit,
    sort_array,
    struct,
    when,
)

from lintel.functions.arrays import sizes_to_offsets
from lintel.llm.frames import unwrap_rows, with_slot, wrap_rows
from lintel.llm.linear_grouping import PackingLayout, plan_layouts
from lintel.llm.texts import struct_array
from lintel.session import materialize


def _locate_piece(
    layouts: Sequence[PackingLayout], length_counts: np.ndarray
) -> Column:
    """Return a column that maps a piece's ``length`` and ``slot`` to its ``sequence_id`` and ``offset``."""
    slot_groups, sequence_id = [], 0
    for layout in layouts:
        offset = 0
        for length, n_pieces in layout.contents:
            slot_groups.append(
                (length, sequence_id, offset, n_pieces, layout.count * n_pieces)
            )
            offset += length * n_pieces
        sequence_id += layout.count
    _, first_ids, offsets, per_sequence, sizes = (
        np.array(sorted(slot_groups), np.int64).reshape(-1, 5).T
    )
    group_starts = sizes_to_offsets(sizes)
    length_starts = sizes_to_offsets(length_counts)

    def lookup_position(length: pa.Array, slot: pa.Array) -> pa.Array:
        global_slot = length_starts[length.to_numpy()] + slot.to_numpy()
        group = np.searchsorted(group_starts, global_slot, "right") - 1
        sequence_idx, piece_idx = np.divmod(
            global_slot - group_starts[group], per_sequence[group]
        )
        return struct_array(
            sequence_id=first_ids[group] + sequence_idx,
            offset=offsets[group] + piece_idx * length.to_numpy(),
        )

    return arrow_udf(lookup_position, "sequence_id long, offset long")("length", "slot")


def pack_pieces(
    pieces: DataFrame,
    capacity: int,
    key_columns: Sequence[str] = ("doc_id", "piece"),
    groups: int = 400,
) -> DataFrame:
    """Add or replace ``sequence_id`` and ``offset``, both contiguous from 0, for rows that have a ``length``.

    Pieces of equal length are assigned to slots in a deterministic pseudo-random order based on ``key_columns``.
    Duplicate rows each get a slot. Rows whose length is null or not between 1 and ``capacity`` can't be packed and
    are kept with nulls. Other columns pass through regardless of their names, and empty input gives empty output.
    See ``plan_layouts`` for the meaning of ``groups``.
    """
    length = when(col("length").between(1, capacity), col("length")).cast("long")
    wrapped_df = wrap_rows(
        materialize(pieces),
        length.alias("length"),
        struct(*key_columns).alias("identity"),
    )
    valid_df = wrapped_df.filter(col("length").isNotNull())
    length_counts = np.zeros(capacity + 1, np.int64)
    for size, count in valid_df.groupBy("length").count().collect():
        length_counts[size] = count
    slotted_df = with_slot(valid_df, "length", ["identity"], int(length_counts.sum()))
    packed_df = slotted_df.select(
        "_row",
        _locate_piece(plan_layouts(length_counts, groups), length_counts).alias(
            "place"
        ),
    )
    packed_df = packed_df.unionByName(
        wrapped_df.filter(col("length").isNull()).select("_row"),
        allowMissingColumns=True,
    )
    return unwrap_rows(
        packed_df, sequence_id=col("place.sequence_id"), offset=col("place.offset")
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Aggregate packed ``tokenize_into_pieces`` output into the ``ids``, ``doc_ids`` and ``lengths`` of each sequence."""
    parts = sort_array(collect_list(struct("offset", "doc_id", "length", "ids")))
    sequences = (
        packed_df.filter(col("sequence_id").isNotNull())
        .groupBy("sequence_id")
        .agg(parts.alias("parts"))
    )
    return sequences.select(
        "sequence_id",
        aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
        col("parts.doc_id").alias("doc_ids"),
        col("parts.length").alias("lengths"),
    )
