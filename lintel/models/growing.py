"""Distributed tree training for many model configs and folds (based on Panda et al., PLANET, 2009).

A node's row count determines where it is split. If its rows fit in one task, they are shuffled to a task that grows
the whole subtree. Larger nodes form the *top* of the trees, which grows one level per pass from merged histograms,
without shuffling rows. If even the roots fit, one task has all of a model's training data and runs successive
boosting stages locally. Nodes from different trees with largely overlapping rows share a task; see ``crews``.

Only the top nodes reach the driver, and their number is bounded. Large nodes that remain once this limit is reached
also have their rows shuffled, and become the roots of the next *tier*, which is grown in batches.

Passes use RDDs because their state is a few NumPy arrays per block, updated thousands of times; planning a
query per pass would cost more than the pass itself.
"""

import io
import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, lit, sequence, spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lintel.functions.arrays import (
    sizes_to_offsets,
    mix64,
    segment_ids,
    concat_ranges,
    find_run_offsets,
)
from lintel.models import splitting
from lintel.models.bundles import BUNDLE_SCHEMA, bundle_nodes, get_stored_node_ids
from lintel.models.crews import (
    NO_SUBTREE_GROUP,
    SubtreeGroup,
    form_crews,
    compress_leaves,
    send_to_crews,
    decompress_leaves,
)
from lintel.models.planting import (
    BLOCK_SHIFT,
    DRAWS_PER_BATCH,
    Block,
    TreeConsumers,
    Sample,
    ModelGroup,
    Trees,
)
from lintel.models.splitting import (
    BINS,
    KEY_BITS,
    NODE_DTYPE,
    OPEN,
    Branches,
    Draws,
    Features,
    build_level_histograms,
)
from lintel.session import ScratchDir
from lintel.sources import sinks
from lintel.sources.files import delete_temp_dir, exists
from lintel.sources.tables import create_local_df

# Approximate maximum number of tasks whose histograms one reducer merges, and the nodes per shuffle message.
_FAN_IN, _NODES_PER_MESSAGE = 32, 32
# Maximum number of nodes whose histograms are collected in one pass.
_NODES_PER_PASS = 4096
# Trees with at most this many nodes in total may be grown entirely by histogram passes.
_SMALL_NODE_COUNT = 16_384
# Trees in a round share shuffled rows. Persisted trees are also scored together, so their limit is lower.
_KEPT_TREES_PER_ROUND = 50
_TRIED_TREES_PER_ROUND = 128
# Each model in a group uses eight bytes of cache per row.
_MODELS_PER_GROUP = 50
# Checkpointing limits how many rounds must be recomputed after losing an executor.
_CHECKPOINT_INTERVAL = 20
_TASKS_PER_CORE, _LEAST_BLOCK_ROWS = 3, 10_000
# Complete trees are scored in groups of this many bundles.
_BUNDLES_PER_SUBGROUP = 32
# Row limit multipliers for a subtree group and for a task that cross-validates many ensemble trees.
_CREW_SLACK, _SEARCH_SLACK = 2, 5


@dataclass(frozen=True)
class MemoryLimits:
    """Memory limits for training and scoring. They do not affect the trees or their predictions.

    A task holds about ``rows_per_task`` training rows, or up to ``rows_per_search_task`` when cross-validating many
    ensemble trees. The driver holds at most ``max_top_nodes`` nodes per top and collects histograms for at most
    one level at a time. A model with more than ``max_broadcast_nodes`` nodes is joined to the rows it scores
    instead of being broadcast.
    """

    rows_per_task: int = 100_000
    max_top_nodes: int = 65_536
    max_broadcast_nodes: int = 1_000_000

    def __post_init__(self):
        if not 0 < self.rows_per_task <= 1 << KEY_BITS - 1 or self.max_top_nodes < 3:
            raise ValueError(
                f"A task takes 1 to {1 << KEY_BITS - 1} rows, and a top needs room for 3 nodes."
            )

    @property
    def rows_per_search_task(self) -> int:
        return min(_SEARCH_SLACK * self.rows_per_task, 1 << KEY_BITS - 1)

    def n_blocks(self, n_rows: int, cores: int) -> int:
        """Return the block count. Data too large for one task uses all cores, subject to a minimum block size."""
        min_blocks = math.ceil(n_rows / self.rows_per_task)
        return (
            max(min_blocks, min(cores, n_rows // _LEAST_BLOCK_ROWS))
            if min_blocks > 1
            else 1
        )


def _serialize_batches(batches: Iterable[pa.RecordBatch]) -> bytes:
    """Serialize one or more batches to an Arrow IPC stream, consuming them one at a time."""
    first, sink = next(batches := iter(batches)), io.BytesIO()
    with pa.ipc.new_stream(sink, first.schema) as writer:
        for batch in chain([first], batches):
            writer.write_batch(batch)
    return sink.getvalue()


def pack_blocks(rows: DataFrame, n_blocks: int) -> DataFrame:
    """Repartition and serialize rows for ``Block.of``: one row per block, with its ``number`` and ``packed`` bytes."""

    def serialize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if (first := next(batches, None)) is not None:
            payload = pa.py_buffer(_serialize_batches(chain([first], batches)))
            offsets = pa.py_buffer(np.array([0, len(payload)], np.int32))
            yield pa.record_batch(
                {
                    "packed": pa.Array.from_buffers(
                        pa.binary(), 1, [None, offsets, payload]
                    )
                }
            )

    return (
        rows.repartition(n_blocks)
        .mapInArrow(serialize_partition, "packed binary")
        .withColumn("number", spark_partition_id())
    )


def _group_by_family(recipes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the model specs in the order ``ModelGroup`` requires, along with the family offsets.

    Specs for the same fold are adjacent because their top nodes are the most similar.
    """
    family_keys = (
        "held_out",
        "bootstrap",
        "subsample",
        "start",
        "min_leaf",
        "min_split",
    )
    sorted_specs = recipes[
        np.lexsort(
            [-recipes["max_depth"], *(recipes[name] for name in reversed(family_keys))]
        )
    ]
    offsets = find_run_offsets(*(sorted_specs[name] for name in family_keys))
    return sorted_specs, find_run_offsets(
        segment_ids(offsets), concat_ranges(0, np.diff(offsets)) // _MODELS_PER_GROUP
    )


def _build_model_groups(
    recipes: np.ndarray, thresholds: np.ndarray, size: Callable, keeps_nodes: bool
) -> Iterator[ModelGroup]:
    """Yield groups of similar models, targeting ``size(specs)`` models per group without splitting a family."""
    sorted_specs = np.sort(
        recipes, order=["boosted", "max_features", "n_trees", "max_depth", "model"]
    )
    for start, end in pairwise(
        find_run_offsets(sorted_specs["boosted"], sorted_specs["max_features"])
    ):
        specs = sorted_specs[start:end]
        offsets = np.arange(end - start + 1)
        if not keeps_nodes and not specs["boosted"][0]:
            specs, offsets = _group_by_family(specs)
        family_ids = segment_ids(offsets)
        n_groups = math.ceil(len(specs) / size(specs))
        for group_start, group_end in pairwise(
            find_run_offsets(offsets[family_ids] * n_groups // len(specs))
        ):
            yield ModelGroup(
                specs[group_start:group_end],
                family_ids[group_start:group_end],
                thresholds,
            )


def _grow_trees_locally(
    block: Block, team: ModelGroup, tree_slice: slice
) -> Iterator[np.ndarray]:
    """Grow a slice of a model group's trees on a block containing all rows, updating its prediction sums."""
    candidates = team.candidates()
    for trees in team.rounds(DRAWS_PER_BATCH // len(block.target), tree_slice):
        features, draws, _ = sample = block.sample(team, trees)
        n_rows, totals = np.zeros((2, len(trees.member)), np.int64)
        np.add.at(n_rows, draws.node, draws.weight)
        np.add.at(totals, draws.node, draws.weight * draws.residual)
        nodes = splitting.grow_subtrees(
            team.roots(trees, n_rows, totals), features, draws, candidates
        )
        for leaves in sample.leaves(nodes, team.readers(trees)):
            block.add(*leaves)
        yield nodes


def _estimate_cost(job: tuple[ModelGroup, slice]) -> int:
    (specs, family_ids, _), tree_slice = job
    cost_per_tree = np.minimum(specs["max_depth"], 16) * (specs["max_features"] + 2)
    return (
        np.maximum.reduceat(
            specs["n_trees"] * cost_per_tree, find_run_offsets(family_ids)[:-1]
        ).sum()
        // tree_slice.step
    )


def _route_to_leaves(nodes: np.ndarray, sample: Sample) -> Draws:
    """Return the sample's draws, each assigned to the deepest node it reaches in ``nodes``."""
    draws = sample.draws
    return draws._replace(
        node=Branches.of_levels(nodes).walk(
            sample.features.values, draws.row, draws.node
        )
    )


def _ask(
    samples: RDD,
    levels: list[np.ndarray],
    measure: Callable,
    fold: np.ufunc,
    chosen: np.ndarray,
    *per_node,
):
    """Aggregate ``measure`` for the ``chosen`` nodes of the last level in one pass. See ``splitting.AggregateFn``."""
    top = np.concatenate(levels, dtype=NODE_DTYPE)
    chosen = chosen + len(top) - len(levels[-1])

    def compute_partition_stats(
        partition_id: int, partition: Iterable[Sample]
    ) -> Iterator[tuple]:
        for sample in partition:
            draws = _route_to_leaves(
                top,
                sample._replace(
                    draws=sample.draws.take(np.flatnonzero(sample.draws.weight))
                ),
            )
            draws = draws.within(chosen, len(top))
            message_ids = np.flatnonzero(
                np.bincount(draws.node // _NODES_PER_MESSAGE)
            ).tolist() or [0]
            start, end = (
                message_ids[0] * _NODES_PER_MESSAGE,
                (message_ids[-1] + 1) * _NODES_PER_MESSAGE,
            )
            stats = measure(
                sample.features,
                draws._replace(node=draws.node - start),
                *(a[start:end] for a in per_node),
            )
            for message_id in message_ids:
                yield (message_id, partition_id), stats[
                    :, message_id * _NODES_PER_MESSAGE - start :
                ][:, :_NODES_PER_MESSAGE]

    stats_rdd = samples.mapPartitionsWithIndex(compute_partition_stats)
    n_sources = samples.getNumPartitions()
    n_messages = math.ceil(len(chosen) / _NODES_PER_MESSAGE)
    while True:
        n_sources = math.ceil(n_sources / _FAN_IN)
        n_tasks = max(n_sources, min(n_messages, samples.context.defaultParallelism))
        stats_rdd = stats_rdd.map(
            lambda pair: ((pair[0][0], pair[0][1] // _FAN_IN), pair[1])
        ).reduceByKey(fold, n_tasks)
        if n_sources == 1:
            break
    messages = stats_rdd.collect()
    result = np.zeros((2, len(chosen), *messages[0][1].shape[2:]), messages[0][1].dtype)
    for (message_id, _), chunk in messages:
        result[:, message_id * _NODES_PER_MESSAGE :][:, :_NODES_PER_MESSAGE] = chunk
    return result


def _coalesce_blocks(blocks: RDD) -> RDD:
    """Cap the partition count: each task sends a histogram per node, and the node count already grows with the data."""
    n_tasks = 2 * blocks.context.defaultParallelism
    return blocks.coalesce(n_tasks) if blocks.getNumPartitions() > n_tasks else blocks


def _partition_by_open_node(
    top: np.ndarray, n_shares: np.ndarray, sample: Sample
) -> Iterator[tuple]:
    """Yield the sampled rows that reach an open node of ``top``, keyed by ``(node, shard)``."""
    draws = _route_to_leaves(top, sample)
    open_indices = np.flatnonzero(top["feature"][draws.node] == OPEN)
    node_ids = draws.node[open_indices]
    # Hash the position with a per-sample salt so that identical rows are also spread across shards.
    shard_ids = (mix64(open_indices + sample.draws.residual.sum()) >> 1).view(
        np.int64
    ) % n_shares[node_ids]
    order = np.lexsort([shard_ids, node_ids])
    for start, end in pairwise(find_run_offsets(node_ids[order], shard_ids[order])):
        first = order[start]
        indices = open_indices[order[start:end]]
        values = sample.features.values.take(draws.row[indices], axis=1)
        rows = (
            values,
            draws.weight[indices],
            draws.residual[indices],
            sample.seat[indices],
        )
        yield (int(node_ids[first]), int(shard_ids[first])), rows


def _merge_sample_parts(
    thresholds: np.ndarray, root: int, parts: Iterable[tuple]
) -> Sample:
    values, weights, residuals, slots = (
        np.concatenate(arrays, axis=-1) for arrays in zip(*parts)
    )
    draws = Draws(np.arange(len(slots)), np.full(len(slots), root), weights, residuals)
    return Sample(Features(values, thresholds), draws, slots)


def _as_roots(nodes: np.ndarray) -> np.ndarray:
    roots = nodes.copy()
    roots["piece"] = roots["node"]
    return roots


def _pack_leaves_by_block(
    nodes: np.ndarray, readers: list[TreeConsumers], sample: Sample
) -> Iterator[tuple]:
    """Yield the sample's compressed leaf values from ``nodes``, keyed by block number."""
    for slots, values in sample.leaves(nodes, readers):
        order = np.argsort(slots)
        slots, values = slots[order], values[order]
        for start, end in pairwise(find_run_offsets(slots >> BLOCK_SHIFT)):
            yield int(slots[start] >> BLOCK_SHIFT), compress_leaves(
                slots[start:end], values[start:end]
            )


def _grow_partition_subtrees(
    team: ModelGroup,
    readers: list[TreeConsumers],
    top: np.ndarray,
    tier: int,
    parcels: Iterable[tuple],
):
    """Grow each subtree in a partition. Yield node bundles keyed by None and leaf values keyed by block number."""
    candidates = team.candidates()
    for (node, _), parts in parcels:
        sample = _merge_sample_parts(team.thresholds, 0, parts)
        nodes = splitting.grow_subtrees(
            _as_roots(top[[node]]), sample.features, sample.draws, candidates
        )
        yield None, bundle_nodes(
            nodes, len(team.thresholds), tier, get_stored_node_ids(nodes[:1])[0]
        )
        yield from _pack_leaves_by_block(nodes, readers, sample)


def _grow_subgroup_subtrees(
    team: ModelGroup,
    trees: Trees,
    top: np.ndarray,
    keeps_nodes: bool,
    mail: Iterable[tuple],
):
    """Grow one subtree group below a tier-0 top. The output format matches ``_grow_partition_subtrees``."""
    if not (payloads := [payload for _, payload in mail]):
        return
    subgroup = SubtreeGroup(team, trees, payloads)
    candidates = team.candidates()
    subgroup_id = None
    for node, tree, sample in subgroup.samples():
        nodes = splitting.grow_subtrees(
            _as_roots(top[[node]]), sample.features, sample.draws, candidates
        )
        if keeps_nodes:
            subgroup_id = subgroup_id or get_stored_node_ids(nodes[:1])[0]
            yield None, bundle_nodes(nodes, len(team.thresholds), 1, subgroup_id)
        for leaves in sample.leaves(nodes, team.readers(tree)):
            subgroup.add(*leaves)
    yield from subgroup.leaves()


def _apply_top_nodes(
    team: ModelGroup, trees: Trees, top: np.ndarray, block: Block
) -> Block:
    updated_block = block._replace(sums=block.sums.astype(np.int64))
    consumers = team.readers(trees)
    for sample in block.samples(team, trees):
        for leaves in sample.leaves(top, consumers):
            updated_block.add(*leaves)
    return updated_block


def _apply_leaves(pair: tuple[Block, Iterable[tuple] | None]) -> Block:
    updated_block = pair[0]._replace(sums=pair[0].sums.astype(np.int64))
    for compressed in pair[1] or ():
        updated_block.add(*decompress_leaves(*compressed))
    return updated_block


class _TrainingState:
    """Tracks a model group's keyed block RDD and manages its caches and checkpoints."""

    def __init__(self, scratch: ScratchDir, blocks: RDD):
        self._spark = scratch.spark
        self._rounds = 0
        self._cached = []
        self._checkpointed = []
        self.advance(blocks)

    def advance(self, blocks: RDD) -> None:
        """Advance to the next state. The current state must already be materialized."""
        self.release(keep=1)
        self.blocks, self._rounds = (
            blocks.persist(StorageLevel.MEMORY_AND_DISK),
            self._rounds + 1,
        )
        self._cached.append(blocks)
        if self._rounds % _CHECKPOINT_INTERVAL == 0:
            blocks.checkpoint()
            self._checkpointed.append(blocks)

    def release(self, keep: int = 0) -> None:
        while len(self._cached) > keep:
            self._cached.pop(0).unpersist()
        while len(self._checkpointed) > keep:
            if checkpoint_dir := self._checkpointed.pop(0).getCheckpointFile():
                delete_temp_dir(self._spark, checkpoint_dir)


class TreeGrower:
    """Trains models from ``MODEL_SPEC_DTYPE`` specs on ``n_rows`` rows serialized into ``blocks`` by ``pack_blocks``.

    With ``held_out_schema``, it returns the output of ``Block.held_out`` and discards the trees. Otherwise it returns
    ``BUNDLE_SCHEMA`` rows. ``summarize`` can pre-aggregate each batch of held-out rows within its task, in which case
    ``held_out_schema`` describes the aggregated output.
    """

    def __init__(
        self,
        blocks: DataFrame,
        n_rows: int,
        thresholds: np.ndarray,
        limits: MemoryLimits,
        scratch: ScratchDir,
        held_out_schema: str | None = None,
        summarize: Callable[[pa.RecordBatch], pa.RecordBatch] = lambda rows: rows,
    ):
        self._blocks = blocks
        self._n_rows = n_rows
        self._thresholds = thresholds
        self._limits = limits
        self._spark = blocks.sparkSession
        self._scratch = scratch
        self._path = scratch.new_path()
        self._keeps_nodes = held_out_schema is None
        self._schema = held_out_schema or BUNDLE_SCHEMA
        self._summarize = summarize

    def run(self, recipes: np.ndarray, folder: str | None = None) -> DataFrame:
        """Train the models, optionally writing the result to a new ``folder``.

        Without ``folder``, the result may depend on the scratch directory or retrain the models on every action.
        """
        if self._n_rows <= self._limits.rows_per_task:
            return (
                sinks.write(self._in_tasks(recipes), folder)
                if folder
                else self._in_tasks(recipes)
            )
        if folder and exists(self._spark, folder):
            raise FileExistsError(f"{folder} exists already.")
        self._path = folder or self._path

        def get_group_size(specs: np.ndarray) -> int:
            return min(
                _MODELS_PER_GROUP,
                self._roots_per_top(specs["max_depth"].max(), self._n_rows),
            )

        is_task_local = recipes["boosted"] & self._deals_out_boosting(
            recipes["boosted"].sum()
        )
        for model_group in _build_model_groups(
            recipes[~is_task_local], self._thresholds, get_group_size, self._keeps_nodes
        ):
            self._in_passes(model_group)
        result_df = sinks.read_or_empty(self._spark, self._path, self._schema)
        return (
            result_df.union(self._in_tasks(recipes[is_task_local]))
            if is_task_local.any()
            else result_df
        )

    def _deals_out_boosting(self, n_models: int) -> bool:
        """Return whether to train each boosted model within one task, avoiding shuffles at every boosting stage.

        This requires enough models to saturate all cores, and data that fits in a task.
        """
        saturates_cores = (
            n_models >= _TASKS_PER_CORE * self._spark.sparkContext.defaultParallelism
        )
        return (
            saturates_cores
            and not self._keeps_nodes
            and self._n_rows <= self._limits.rows_per_search_task
        )

    def _in_tasks(self, recipes: np.ndarray) -> DataFrame:
        """Distribute models across tasks for local training, most expensive first.

        A forest's trees are also split across tasks when their predictions don't need to be summed.
        """
        keeps_nodes = self._keeps_nodes
        thresholds = self._thresholds
        summarize = self._summarize
        cores = self._spark.sparkContext.defaultParallelism
        group_size = max(
            1,
            min(
                DRAWS_PER_BATCH // self._n_rows,
                len(recipes) // (_TASKS_PER_CORE * cores),
            ),
        )
        jobs = []
        for model_group in _build_model_groups(
            recipes, thresholds, lambda _: group_size, keeps_nodes
        ):
            n_shards = (
                min(cores, model_group.recipes["n_trees"].max())
                if keeps_nodes and not model_group.boosted
                else 1
            )
            jobs += [
                (model_group, slice(start, None, n_shards)) for start in range(n_shards)
            ]
        jobs.sort(key=_estimate_cost, reverse=True)
        n_tasks = max(1, min(len(jobs), _TASKS_PER_CORE * cores))
        schema = to_arrow_schema(StructType.fromDDL(BUNDLE_SCHEMA))

        def train_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            if not (batches := list(batches)):
                return
            table = pa.Table.from_batches(batches)
            payloads = (
                table["packed"][index].as_buffer()
                for index in np.argsort(table["number"].to_pylist())
            )
            full_block = Block.of(0, payloads, thresholds)
            for model_group, tree_slice in jobs[table["task"][0].as_py() :: n_tasks]:
                block = full_block.for_team(model_group)
                for index, nodes in enumerate(
                    _grow_trees_locally(block, model_group, tree_slice)
                ):
                    if index % _BUNDLES_PER_SUBGROUP == 0:
                        (subgroup_id,) = get_stored_node_ids(nodes[:1])
                    if keeps_nodes:
                        yield pa.RecordBatch.from_pylist(
                            [bundle_nodes(nodes, len(thresholds), 0, subgroup_id)],
                            schema,
                        )
                if not keeps_nodes:
                    yield from map(summarize, block.held_out(model_group))

        replicated_df = self._blocks.withColumn(
            "task", explode(sequence(lit(0), lit(n_tasks - 1)))
        )
        return replicated_df.repartitionById(n_tasks, "task").mapInArrow(
            train_partition, self._schema
        )

    def _roots_per_top(self, depth: int, n_rows: int) -> int:
        """Estimate how many roots of this size can be split down to task-sized nodes within ``max_top_nodes``."""
        nodes_per_root = min(
            2 ** min(int(depth) + 1, 62),
            4 * math.ceil(n_rows / self._limits.rows_per_task),
        )
        return max(1, self._limits.max_top_nodes // nodes_per_root)

    @cached_property
    def _numbered(self) -> RDD:
        """Blocks keyed by number, pre-partitioned once when many model groups will join them to their leaf values."""
        thresholds = self._thresholds
        keyed_blocks = self._blocks.rdd.map(
            lambda row: (row.number, Block.of(row.number, [row.packed], thresholds))
        )
        return (
            keyed_blocks
            if self._keeps_nodes
            else keyed_blocks.partitionBy(keyed_blocks.getNumPartitions())
        )

    def _in_passes(self, team: ModelGroup) -> None:
        keyed_blocks = self._numbered
        n_blocks = self._numbered.getNumPartitions()
        summarize = self._summarize
        # All sums are 0 until the first round ends, so one byte each is enough for its passes and the first join.
        state = _TrainingState(
            self._scratch,
            keyed_blocks.mapValues(lambda block: block.for_team(team, np.int8)),
        )
        max_trees = (
            _KEPT_TREES_PER_ROUND if self._keeps_nodes else _TRIED_TREES_PER_ROUND
        )
        trees_per_round = min(
            max_trees,
            self._roots_per_top(team.recipes["max_depth"].max(), self._n_rows),
        )
        try:
            for trees in team.rounds(trees_per_round):
                samples = (
                    _coalesce_blocks(state.blocks)
                    .values()
                    .flatMap(partial(Block.samples, team=team, trees=trees))
                )
                top = self._grow_top(team, samples, team.roots(trees), 0)
                grow_subgroups = partial(self._in_crews, team, trees, state.blocks)
                leaf_rdds = self._grow_below(
                    team, trees, samples, top, 1, grow_subgroups
                )
                if self._adds_up(team):
                    blocks = state.blocks
                    if leaf_rdds:
                        leaves_by_block = self._spark.sparkContext.union(
                            leaf_rdds
                        ).groupByKey(n_blocks)
                        blocks = blocks.leftOuterJoin(
                            leaves_by_block, n_blocks
                        ).mapValues(_apply_leaves)
                    state.advance(
                        blocks.mapValues(partial(_apply_top_nodes, team, trees, top))
                    )
            if not self._keeps_nodes:
                self._append(
                    state.blocks.values().flatMap(
                        lambda block: map(summarize, block.held_out(team))
                    )
                )
        finally:
            state.release()

    def _adds_up(self, team: ModelGroup) -> bool:
        return team.boosted or not self._keeps_nodes

    def _capacity(self, team: ModelGroup) -> float:
        """Return the maximum sampled rows of a node that fits in one task, leaving room for its out-of-bag rows."""
        return max(BINS, self._limits.rows_per_task * team.recipes["subsample"].min())

    def _grow_top(
        self, team: ModelGroup, samples: RDD, roots: np.ndarray, tier: int
    ) -> np.ndarray:
        """Split large nodes one level per pass until none remain or the node limit is reached.

        Return the top nodes, and write them out if trees are being persisted. If the complete trees fit within the
        limit, smaller nodes are split too, which may avoid a shuffle.
        """
        levels = [roots]
        candidates = team.candidates()
        capacity = self._capacity(team)
        heights = np.minimum(roots["max_depth"] - roots["depth"], 62)
        fits_in_top = (2.0 ** (heights + 1)).sum() <= min(
            _SMALL_NODE_COUNT, self._limits.max_top_nodes
        )
        aggregate = partial(_ask, samples, levels)
        root_histograms = None
        parent_stats = None
        if tier == 0:  # The root histograms also give each tree's sampled row count.
            root_histograms = aggregate(
                splitting.count_bins,
                np.add,
                np.arange(len(roots)),
                candidates.offered(roots),
            )
            roots["n_rows"], roots["total"] = root_histograms[:, :, 0].sum(axis=2)
            splitting.opened(roots)
        while True:
            level = levels[-1]
            remaining_splits = (self._limits.max_top_nodes - sum(map(len, levels))) // 2
            sizes = np.where(level["feature"] == OPEN, level["n_rows"], 0)
            if not remaining_splits or sizes.max(initial=0) <= capacity:
                break
            large_nodes = np.flatnonzero(sizes > (BINS if fits_in_top else capacity))[
                :remaining_splits
            ]
            updated_level = (
                level.copy()
            )  # Passes traverse the top, so a node can't be marked split until it has children.
            for batch in np.array_split(
                large_nodes, math.ceil(len(large_nodes) / _NODES_PER_PASS)
            ):
                histograms = (
                    build_level_histograms(
                        level, batch, parent_stats, candidates, aggregate
                    )
                    if root_histograms is None
                    else root_histograms[:, batch]
                )
                splitting.split_by_bins(
                    updated_level, batch, histograms, candidates, aggregate
                )
            level[:] = updated_level
            parent_stats = (
                (histograms, np.flatnonzero(level["feature"][large_nodes] >= 0))
                if len(batch) == len(large_nodes)
                else None
            )
            levels.append(splitting.children(level[level["feature"] >= 0]))
            root_histograms = None
        top = np.concatenate(levels, dtype=NODE_DTYPE)
        if self._keeps_nodes:
            bundle_df = create_local_df(
                self._spark,
                [bundle_nodes(top, len(self._thresholds), tier)],
                BUNDLE_SCHEMA,
            )
            sinks.append(bundle_df.coalesce(1), self._path)
        return top

    def _in_crews(
        self,
        team: ModelGroup,
        trees: Trees,
        blocks: RDD,
        top: np.ndarray,
        chosen: np.ndarray,
    ) -> RDD:
        """Grow the subtrees of the ``chosen`` nodes of a tier-0 top, using one task per subtree group."""
        n_tasks = _TASKS_PER_CORE * blocks.context.defaultParallelism
        subgroup_ids = np.full(len(top), NO_SUBTREE_GROUP)
        if len(trees.member) > 1 and len(chosen) > n_tasks:
            row_fraction = _CREW_SLACK / math.ceil(
                self._n_rows / self._limits.rows_per_task
            )
            if (
                not self._keeps_nodes
                and not team.boosted
                and team.recipes["n_trees"].max() > 1
            ):
                row_fraction = self._limits.rows_per_search_task / self._n_rows
            subgroup_ids = (
                blocks.values()
                .map(
                    partial(
                        form_crews,
                        top,
                        chosen,
                        len(trees.member),
                        row_fraction,
                        n_tasks,
                    )
                )
                .first()
            )
        else:
            rows_per_subgroup = min(
                self._capacity(team),
                top["n_rows"][chosen].sum() / blocks.context.defaultParallelism,
            )
            subgroup_ids[chosen] = np.unique(
                sizes_to_offsets(top["n_rows"][chosen])[:-1] // rows_per_subgroup,
                return_inverse=True,
            )[1]
        payloads = blocks.values().flatMap(
            partial(send_to_crews, team, trees, top, subgroup_ids)
        )
        grow_subtrees = partial(
            _grow_subgroup_subtrees, team, trees, top, self._keeps_nodes
        )
        return payloads.partitionBy(int(subgroup_ids.max()) + 1, int).mapPartitions(
            grow_subtrees
        )

    def _grow_below(
        self,
        team: ModelGroup,
        trees: Trees,
        samples: RDD,
        top: np.ndarray,
        tier: int,
        grow_subgroups: Callable | None = None,
    ) -> list[RDD]:
        """Grow and store the subtrees below the open nodes of ``top``. Return RDDs of leaf values keyed by block."""
        is_open = top["feature"] == OPEN
        if not is_open.any():
            return []
        task_loads = np.where(is_open, top["n_rows"] / self._capacity(team), 0)
        n_shards = np.ceil(task_loads).astype(np.int64)
        sc = self._spark.sparkContext
        n_tasks = max(
            math.ceil(task_loads.sum()), min(int(is_open.sum()), sc.defaultParallelism)
        )
        sample_parts = samples.flatMap(partial(_partition_by_open_node, top, n_shards))
        if grow_subgroups and (n_shards == 1).any():
            results = grow_subgroups(top, np.flatnonzero(n_shards == 1))
        else:
            small_node_parts = sample_parts.filter(
                lambda pair: n_shards[pair[0][0]] == 1
            ).groupByKey(n_tasks)
            results = small_node_parts.mapPartitions(
                partial(_grow_partition_subtrees, team, team.readers(trees), top, tier)
            )
        leaf_rdds = []
        if self._adds_up(team):
            results = self._stored(
                results
                if self._keeps_nodes
                else results.filter(lambda pair: pair[0] is not None)
            )
            leaf_rdds.append(results.filter(lambda pair: pair[0] is not None))
        if self._keeps_nodes:
            bundles = results.filter(lambda pair: pair[0] is None).values()
            sinks.append(
                self._spark.createDataFrame(bundles, BUNDLE_SCHEMA), self._path
            )

        large_nodes = np.flatnonzero(n_shards > 1)
        thresholds = self._thresholds
        sample_parts = sample_parts.filter(
            lambda pair: n_shards[pair[0][0]] > 1
        ).groupByKey(n_tasks)
        batch_size = self._roots_per_top(
            top["max_depth"].max(), top["n_rows"][is_open].max()
        )
        for batch in (
            large_nodes[start : start + batch_size]
            for start in range(0, len(large_nodes), batch_size)
        ):
            root_indices = {int(node): index for index, node in enumerate(batch)}
            batch_samples = sample_parts.filter(lambda pair: pair[0][0] in root_indices)
            batch_samples = batch_samples.map(
                lambda pair: _merge_sample_parts(
                    thresholds, root_indices[pair[0][0]], pair[1]
                )
            )
            batch_samples.persist(StorageLevel.MEMORY_AND_DISK)
            try:
                next_top = self._grow_top(
                    team, batch_samples, _as_roots(top[batch]), tier
                )
                leaf_rdds += self._grow_below(
                    team, trees, batch_samples, next_top, tier + 1
                )
                if self._adds_up(team):
                    leaf_rdds.append(
                        self._stored(
                            batch_samples.flatMap(
                                partial(
                                    _pack_leaves_by_block, next_top, team.readers(trees)
                                )
                            )
                        )
                    )
            finally:
                batch_samples.unpersist()
        return leaf_rdds

    def _stored(self, values: RDD) -> RDD:
        values.saveAsPickleFile(path := self._scratch.new_path())
        return self._spark.sparkContext.pickleFile(path, 1)

    def _append(self, batches: RDD) -> None:
        def deserialize_partition(
            packed_batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return (
                batch
                for packed in packed_batches
                for payload in packed["packed"]
                for batch in pa.ipc.open_stream(payload.as_buffer())
            )

        packed_df = self._spark.createDataFrame(
            batches.map(lambda batch: (_serialize_batches([batch]),)), "packed binary"
        )
        sinks.append(
            packed_df.mapInArrow(deserialize_partition, self._schema), self._path
        )
