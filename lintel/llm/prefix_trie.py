"""Build a trie of shared conversation prefixes and compute how many tokens prefix sharing would save.

Texts are compared once, to assign identical turns the same ``reference``; later steps never read the text. Each
prefix is fingerprinted with a running sum. For a prefix grafted onto another conversation's head, the fingerprint is
derived algebraically from those of its parts. Prefixes with the same fingerprint form a node, and their equality is
verified by induction: all must end in the same reference and have the same parent. If that check detects a
collision, the computation is retried with longer fingerprints.

No step iterates over the depth. Subtree sums are computed over the members of the subtree's root, because the
conversation with the smallest id in a node also has the smallest id in every deeper node it belongs to.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import replace
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    bool_or,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    monotonically_increasing_id,
    regexp_count,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from lintel.functions.arrays import list_array, find_run_offsets
from lintel.functions.columns import compute_once, alias_columns, named_struct
from lintel.llm.fingerprints import Fingerprints
from lintel.llm.frames import skew_join
from lintel.operators.joins import left_join_lookup, union_all
from lintel.operators.ordering import (
    counter_block,
    with_running_aggregates,
    with_row_number,
)
from lintel.session import ScratchDir, materialize
from lintel.sources.tables import create_local_df

GRAFT_SCHEMA = "conv_id long, base_id long, head_turns long"

_TURN_COLUMNS = ["reference", "n_words"]


def _content_hash() -> Column:
    return xxhash64("content.role", "content.text")


def _assign_turn_references(conversations: DataFrame, scratch: ScratchDir) -> DataFrame:
    """Return each turn's ``depth`` in its conversation, its ``n_words``, and a ``reference`` unique to its content."""
    content = struct(
        *(coalesce(name, lit("")).alias(name) for name in ("role", "text"))
    ).alias("content")
    turns = conversations.select(col("conv_id").cast("long"), "turn", content).dropna(
        subset="conv_id"
    )
    turns = turns.withColumn("hash", _content_hash())
    contents = turns.select("hash", "content")
    turn_key = ["conv_id", "turn"]
    collisions = scratch.store(
        contents.distinct().groupBy("hash").count().filter("count > 1").select("hash")
    )
    variant_number = row_number().over(Window.partitionBy("hash").orderBy("content"))
    variants = scratch.store(
        contents.join(collisions, "hash")
        .distinct()
        .withColumn("variant", variant_number)
    )
    duplicate_keys = scratch.store(turns.groupBy(*turn_key).count().filter("count > 1"))

    encoded_turns = left_join_lookup(
        turns.join(variants, ["hash", "content"], "left"), duplicate_keys, turn_key
    ).select(
        *turn_key,
        when(isnotnull("count"), col("content")).alias("tie"),
        monotonically_increasing_id().alias("row"),
        struct("hash", zeroifnull("variant").alias("variant")).alias("reference"),
        regexp_count("content.text", lit(r"[^\x20\x09-\x0D]++"))
        .cast("long")
        .alias("n_words"),
    )
    numbered_turns = with_row_number(
        scratch.store(encoded_turns), "depth", ["conv_id"], ["turn", "tie", "row"]
    )
    return numbered_turns.select("conv_id", "depth", *_TURN_COLUMNS)


def _fingerprint_prefixes(turns: DataFrame, prints: Fingerprints) -> DataFrame:
    """Add ``words_before`` and the prefix fingerprints excluding (``before``) and including (``through``) each turn."""
    terms = {
        f"term_{lane}": term
        for lane, term in enumerate(prints.terms(col("reference"), col("depth") - 1))
    }
    sums = {f"earlier_{name}": col(name) for name in terms}
    running_totals = with_running_aggregates(
        compute_once(turns, terms),
        ["conv_id"],
        ["depth"],
        sums | {"words_before": col("n_words")},
        block=counter_block("depth"),
    )
    inclusive_fingerprint = prints.reduced(
        [col(sum_name) + term for sum_name, term in sums.items()]
    )
    fingerprints = {
        "before": prints.reduced(list(sums)),
        "through": inclusive_fingerprint,
    }
    return running_totals.select(
        *turns.columns, "words_before", *alias_columns(fingerprints)
    )


def _compute_graft_boundaries(
    own: DataFrame, grafts: DataFrame, prints: Fingerprints
) -> DataFrame:
    """Return the turn count, word count and fingerprint of each conversation's ``old`` head and its ``new`` replacement."""
    sizes = own.groupBy("conv_id").agg(
        count("*").alias("own_turns"), F.sum("n_words").alias("own_words")
    )
    min_graft = F.min(
        named_struct(
            base_id=col("base_id").cast("long"), wanted=greatest("head_turns", lit(0))
        )
    )
    unique_grafts = (
        grafts.groupBy("conv_id")
        .agg(min_graft.alias("graft"))
        .select("conv_id", "graft.*")
    )
    bases = sizes.select(
        col("conv_id").alias("base_id"), col("own_turns").alias("base_turns")
    )
    boundaries = skew_join(
        sizes.join(unique_grafts, "conv_id", "left"), bases, "base_id", "left"
    ).fillna(0, ["wanted", "base_turns"])
    for side, id_column, length_column in (
        ("old", "conv_id", "own_turns"),
        ("new", "base_id", "base_turns"),
    ):
        heads = own.select(
            "conv_id", "depth", "through", col("words_before") + col("n_words")
        )
        heads = heads.toDF(id_column, f"{side}_turns", f"{side}_print", f"{side}_words")
        boundaries = left_join_lookup(
            boundaries.withColumn(f"{side}_turns", least("wanted", length_column)),
            heads,
            [id_column, f"{side}_turns"],
        )
        boundaries = boundaries.withColumn(
            f"{side}_print", coalesce(f"{side}_print", prints.empty())
        )
        boundaries = boundaries.fillna(0, f"{side}_words")
    deltas = {
        unit: col(f"new_{unit}") - col(f"old_{unit}") for unit in ("turns", "words")
    }
    totals = {
        f"all_{unit}": col(f"own_{unit}") + delta for unit, delta in deltas.items()
    }
    return boundaries.withColumns(totals | {"shift": prints.powers(deltas["turns"])})


def _rebuild_prefixes(
    own: DataFrame, boundaries: DataFrame, prints: Fingerprints
) -> DataFrame:
    """Apply grafts and return every prefix, including the empty one. ``words_left`` counts from the prefix's last turn."""
    root_columns = {
        "depth": lit(0),
        "n_words": lit(0),
        "through": prints.empty(),
        "words_left": col("all_words"),
    }
    roots = boundaries.withColumns(root_columns)
    inherited_turns = boundaries.filter("new_turns > 0").withColumn(
        "depth", explode(sequence(lit(1), "new_turns"))
    )
    heads = left_join_lookup(
        inherited_turns,
        own.withColumnRenamed("conv_id", "base_id"),
        ["base_id", "depth"],
    )
    heads = heads.withColumn("words_left", col("all_words") - col("words_before"))

    boundary_columns = [col(name) for name in ("old_print", "new_print", "shift")]
    tail_columns = {
        name: prints.with_head_replaced(col(name), *boundary_columns)
        for name in ("before", "through")
    }
    tail_columns["depth"] = col("depth") + col("new_turns") - col("old_turns")
    tail_columns["words_left"] = col("own_words") - col("words_before")
    tails = (
        skew_join(own, boundaries, "conv_id")
        .filter("depth > old_turns")
        .withColumns(tail_columns)
    )

    is_end = (col("depth") == col("all_turns")).alias("is_end")
    prefixes = union_all([roots, heads, tails])
    return prefixes.select(
        "conv_id", "depth", "through", "before", *_TURN_COLUMNS, "words_left", is_end
    )


def _format_node_id(depth: Column, fingerprint: Column) -> Column:
    return concat_ws(":", depth, fingerprint.cast("array<string>"))


def _node_id_column() -> Column:
    return _format_node_id(col("depth"), col("through")).alias("node")


def _grouped(prefixes: DataFrame, prints: Fingerprints) -> DataFrame:
    """Aggregate prefixes into one row per ``node``, with ``proved`` set if its members pass the equality check."""
    parent_lanes = [col("before")[lane] for lane in range(prints.lanes)]
    check_columns = [*parent_lanes, "reference.hash", "reference.variant"]
    min_values = list(map(F.min, check_columns))
    max_values = list(map(F.max, check_columns))
    aggregates = {
        "conv_id": F.min("conv_id"),
        "parent": _format_node_id(col("depth") - 1, array(*min_values[: prints.lanes])),
        "n_convs": count("*"),
        "is_leaf": bool_and("is_end"),
        "n_words": F.min("n_words"),
        "proved": array(*min_values) == array(*max_values),
    }
    return prefixes.groupBy(_node_id_column(), "depth").agg(*alias_columns(aggregates))


def _aggregate_subtrees(prefixes: DataFrame, nodes: DataFrame) -> DataFrame:
    """Compute the child count, leaf count and saved tokens for each node.

    Each leaf is counted once, through its member with the smallest id. Every other member of a node saves that
    node's words.
    """
    representatives = nodes.groupBy("conv_id").agg(
        F.sum("n_words").alias("words_paid"), bool_or("is_leaf").alias("has_leaf")
    )
    saved_words = greatest(col("words_left") - zeroifnull("words_paid"), lit(0))
    members = skew_join(prefixes, representatives, "conv_id", "left").select(
        _node_id_column(), "has_leaf", saved_words.alias("saved")
    )
    children = nodes.filter("depth > 0").select(
        col("parent").alias("node"), lit(True).alias("is_child")
    )
    aggregates = {
        "n_children": count("is_child"),
        "n_leaves": count_if("has_leaf"),
        "saved_tokens": F.sum("saved"),
    }
    return (
        union_all([members, children]).groupBy("node").agg(*alias_columns(aggregates))
    )


def _concat_ids_by_node(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        node_offsets = find_run_offsets(
            batch["node"].dictionary_encode().indices.to_numpy()
        )
        joined_ids = pc.binary_join(
            list_array(batch["conv_id"].cast(pa.string()), node_offsets), ","
        )
        yield batch.take(node_offsets[:-1]).append_column("listed", joined_ids)


def _hash_ids_by_node(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def compute_digest(chunks: Iterator[tuple[str, str]]) -> str:
        hasher = hashlib.sha256(next(chunks)[1].encode())
        for _, joined_ids in chunks:
            hasher.update(f",{joined_ids}".encode())
        return hasher.hexdigest()

    chunks = (
        chunk
        for batch in batches
        for chunk in zip(batch["node"].to_pylist(), batch["listed"].to_pylist())
    )
    digests = (
        {"node": node, "ends_sha256": compute_digest(group)}
        for node, group in groupby(chunks, itemgetter(0))
    )
    while rows := list(islice(digests, 10_000)):
        yield pa.RecordBatch.from_pylist(rows)


def _compute_terminal_digests(prefixes: DataFrame) -> DataFrame:
    """Hash the sorted ids of the conversations that end at each node.

    Ids are sorted and concatenated in parallel. SHA-256 is sequential, so each node's chunks are then streamed
    through a single hasher.
    """
    sort_keys = ["node", "conv_id"]
    terminals = (
        prefixes.filter("is_end")
        .select(_node_id_column(), "conv_id")
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    chunks = terminals.mapInArrow(
        _concat_ids_by_node, "node string, conv_id long, listed string"
    )
    sorted_chunks = chunks.repartition("node").sortWithinPartitions(*sort_keys)
    return sorted_chunks.mapInArrow(
        _hash_ids_by_node, "node string, ends_sha256 string"
    )


def build_prefix_trie(
    conversations: DataFrame,
    grafts: DataFrame | None = None,
    prints: Fingerprints = Fingerprints(),
) -> DataFrame:
    """Return one row per distinct prefix of turns in ``conversations`` (``conv_id``, ``turn``, ``role``, ``text``).

    ``grafts`` (see ``GRAFT_SCHEMA``) describes forks and shared prefixes that are stored only once: a grafted
    conversation's first ``head_turns`` turns are replaced by up to that many leading turns stored for ``base_id``.

    A node is identified by its ``depth`` and the smallest ``conv_id`` among its ``n_convs`` members, the
    conversations that start with its prefix. It has a ``parent_conv_id`` (null at the root), ``n_children``, the
    ``n_leaves`` of its subtree, the ``saved_tokens`` (words) if each node of that subtree is computed once for all
    its members, and ``ends_sha256``, the digest of the ascending, comma-separated ids of the members that end there.

    Turns are ordered by ``turn``, nulls first, then by role and text; duplicate rows count as separate turns. A null
    role or text is treated as empty, and texts are compared in full regardless of length. Rows with a null
    ``conv_id`` and all other columns are ignored. If a conversation has several grafts, the minimum is used. A graft
    with an unknown base only removes turns, and a conversation left with no turns ends at the root. Empty input
    produces no nodes.
    """
    spark = conversations.sparkSession
    grafts = create_local_df(spark, [], GRAFT_SCHEMA) if grafts is None else grafts
    with ScratchDir(spark) as scratch:
        turns = _assign_turn_references(conversations, scratch)
        while True:
            raw_prefixes = scratch.store(_fingerprint_prefixes(turns, prints))
            prefixes = scratch.store(
                _rebuild_prefixes(
                    raw_prefixes,
                    scratch.store(
                        _compute_graft_boundaries(raw_prefixes, grafts, prints)
                    ),
                    prints,
                )
            )
            nodes = scratch.store(_grouped(prefixes, prints))
            if nodes.filter("NOT proved").isEmpty():
                break
            prints = replace(prints, lanes=2 * prints.lanes)

        parents = nodes.select("node", "conv_id").toDF("parent", "parent_conv_id")
        trie = left_join_lookup(nodes, parents, ["parent"]).join(
            _aggregate_subtrees(prefixes, nodes), "node"
        )
        trie = trie.join(_compute_terminal_digests(prefixes), "node", "left").fillna(
            hashlib.sha256().hexdigest(), "ends_sha256"
        )
        count_columns = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
        return materialize(
            trie.select(
                "conv_id", "depth", "parent_conv_id", *count_columns, "ends_sha256"
            )
        )
