"""Regression trees, random forests and gradient boosting, of any depth."""

import math
from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    count_if,
    get,
    isnotnull,
    isnull,
    lit,
    posexplode_outer,
    rint,
    when,
    xxhash64,
    zeroifnull,
)

from lintel.functions.hashing import SEED
from lintel.functions.numbers import all_finite, clamp
from lintel.models.bundles import BUNDLE_SCHEMA, BundleTable, unbundle_nodes
from lintel.models.data import TrainingData, require_features
from lintel.models.growing import TreeGrower, MemoryLimits, pack_blocks
from lintel.models.linear import compute_fold_moments, merge_moments, compute_test_r2
from lintel.models.nodes import NODE_SCHEMA, NodeTable
from lintel.models.planting import MODEL_SPEC_DTYPE
from lintel.models.pruning import prune
from lintel.models.scoring import (
    LOSS_SUMS_SCHEMA,
    AnyScore,
    HeldOutPredictions,
    Scoring,
    score_mean_losses,
    average_loss_sums,
    score_trials,
    resolve_scoring,
    build_trials,
)
from lintel.models.settings import ModelConfig, Trial
from lintel.models.splitting import BINS
from lintel.models.thresholds import quantile_thresholds
from lintel.operators.joins import union_all
from lintel.operators.preparation import Scaler
from lintel.session import (
    ScratchDir,
    checkpoint,
    materialize,
    resolve_output_dir,
    run_concurrently,
)
from lintel.sources.files import write_json
from lintel.sources.tables import create_local_df

_NO_FOLD = -1
_UNLIMITED = 2**31 - 1


@dataclass(frozen=True)
class TreeModel:
    """Tree ensemble that predicts ``start + step * sum(leaf values)``, clamped to ``bounds``.

    The trees are stored in the ``nodes`` table. ``scaler`` holds the statistics of the training features.
    """

    setting: ModelConfig
    scaler: Scaler
    start: float
    step: float
    bounds: Sequence[float | None]
    gains: dict[str, float]
    nodes: NodeTable | BundleTable

    @classmethod
    def from_document(
        cls, spark: SparkSession, document: dict, folder: str
    ) -> "TreeModel":
        path = f"{folder}/nodes"
        if "bundles" in document["nodes"]:
            bundle_fields = {
                "bundles": spark.read.schema(BUNDLE_SCHEMA).parquet(path),
                "folder": path,
            }
            nodes = BundleTable(**document["nodes"] | bundle_fields)
        else:
            nodes = NodeTable(
                **document["nodes"]
                | {"rows": spark.read.schema(NODE_SCHEMA).parquet(path)}
            )
        fields = {
            "setting": ModelConfig(**document["setting"]),
            "scaler": Scaler(**document["scaler"]),
            "nodes": nodes,
        }
        return cls(**document | fields)

    @property
    def features(self) -> tuple[str, ...]:
        return tuple(self.gains)

    def for_standardized_features(self) -> "TreeModel":
        """Return an equivalent model for features standardized with this model's training statistics."""
        scaling_step = [
            [stats[name] for name in self.features]
            for stats in (self.scaler.means, self.scaler.deviations)
        ]
        if isinstance(self.nodes, BundleTable):
            nodes = replace(self.nodes, scaling=[*self.nodes.scaling, scaling_step])
        else:
            mean, stddev = (get(lit(stats), "feature") for stats in scaling_step)
            rescaled_df = self.nodes.rows.withColumn(
                "threshold", (col("threshold") - mean) / stddev
            )
            nodes = replace(self.nodes, rows=rescaled_df)
        return replace(self, nodes=nodes, scaler=Scaler.identity(self.features))

    def predict(self, rows: DataFrame, output_col: str = "prediction") -> DataFrame:
        """Add a prediction column, which is null unless all features are finite."""
        require_features(rows, self.features)
        leaf_sums = self.nodes.with_leaf_sum(
            rows,
            output_col,
            [zeroifnull(name).cast("double") for name in self.features],
        )
        predicted = clamp(self.start + self.step * col(output_col), *self.bounds)
        return leaf_sums.withColumn(
            output_col, when(all_finite(self.features), predicted)
        )

    def importances(self) -> dict[str, float]:
        """Return each feature's share of the squared error reduction, or all zeros if there are no splits."""
        return {
            name: gain / (sum(self.gains.values()) or 1)
            for name, gain in self.gains.items()
        }

    def save(self, spark: SparkSession, folder: str) -> None:
        if isinstance(self.nodes, BundleTable):
            if self.nodes.folder != f"{folder}/nodes":
                self.nodes.bundles.write.parquet(f"{folder}/nodes")
            node_metadata = replace(self.nodes, bundles=None, folder=None)
        else:
            self.nodes.rows.write.parquet(f"{folder}/nodes")
            node_metadata = replace(self.nodes, rows=None)
        write_json(
            spark, f"{folder}/model.json", asdict(replace(self, nodes=node_metadata))
        )


def _tier_sizes(counts: Sequence[tuple[int, int]]) -> list[int]:
    sizes = Counter()
    for tier, n in counts:
        sizes[tier] += n
    return [sizes[tier] for tier in range(max(sizes) + 1)]


class TreeTrainer:
    """Fits and cross-validates tree models on training data that is packed into blocks once.

    Configurations that set ``ccp_alpha`` are pruned from shared base trees. One tree per fold, ``min_leaf`` and
    ``max_features`` is reused for all values of ``ccp_alpha``, ``max_depth`` and ``min_split``.
    """

    def __init__(
        self,
        data: TrainingData,
        scoring: AnyScore = "r2",
        limits: MemoryLimits = MemoryLimits(),
    ):
        self.data = data
        self.scoring = resolve_scoring(scoring)
        self._limits = limits
        self._spark = data.rows.sparkSession
        train_df = data.rows.filter(isnotnull("fold"))
        features = [col(name).cast("double") for name in data.features]
        self.folds, self._test = compute_fold_moments(data, [data.target])
        if not self.folds:
            raise ValueError("There are no usable train rows to fit on.")

        # Quantize the targets to integers, at the largest scale that keeps their sums from overflowing.
        self._train = moments = merge_moments(self.folds.values())
        self._low = float(moments.lows[0])
        self._high = float(moments.highs[0])
        self._unit = (self._high - self._low) / 2 ** min(
            44, 58 - moments.n.bit_length()
        ) or 1.0
        key = col(data.key)
        actual = col(data.target).cast("double")
        self._labels = [
            key.alias("key"),
            col("fold").cast("int"),
            actual.alias("actual"),
        ]
        quantized_target = rint((actual - self._low) / self._unit).cast("long")
        numeric_cols = enumerate(
            [xxhash64(lit(SEED), key.cast("string")), quantized_target, *features]
        )
        encoded_df = train_df.select(
            *self._labels,
            *(column.alias(f"number_{index}") for index, column in numeric_cols),
        )
        n_blocks = limits.n_blocks(
            moments.n, self._spark.sparkContext.defaultParallelism
        )
        jobs = [
            partial(checkpoint, pack_blocks(encoded_df, n_blocks)),
            partial(Scaler.fit, train_df.select(*features), data.features),
            partial(
                quantile_thresholds,
                train_df,
                data.features,
                moments.n,
                limits.rows_per_task,
            ),
        ]
        self._blocks, self._scaler, thresholds = run_concurrently(self._spark, jobs)
        self._thresholds = np.array(
            [values + [math.inf] * (BINS - len(values)) for values in thresholds]
        )

    def _recipe(self, setting: ModelConfig, held_out_fold: int) -> tuple:
        params = {"n_trees": 1, "subsample": 1.0, "max_features": None} | setting.values
        ccp_alpha = params.pop("ccp_alpha", 0.0)
        bootstrap = params.pop("bootstrap", False)
        upper_limits = {
            "max_features": len(self.data.features),
            "max_depth": _UNLIMITED,
        }
        params |= {
            name: value for name, value in upper_limits.items() if params[name] is None
        }
        if min(params.values()) <= 0 or not ccp_alpha >= 0:
            raise ValueError(f"The numbers of {setting} must be positive.")
        if (
            moments := merge_moments(
                stats for fold, stats in self.folds.items() if fold != held_out_fold
            )
        ) is None:
            raise ValueError("There are no usable train rows to fit on.")
        # A rounded initial prediction works as well as the exact mean, whose last digits depend on summation order.
        rounding_step = max(1, round((self._high - self._low) / self._unit) >> 20)
        params |= {
            "model": 0,
            "held_out": held_out_fold,
            "start": round((moments.means[0] - self._low) / self._unit / rounding_step)
            * rounding_step,
            "rate": params.get("learning_rate", 1 / params["n_trees"]),
            "leaf_price": ccp_alpha * moments.n / self._unit / self._unit,
            "boosted": setting.model_type == "gradient_boosting",
            "bootstrap": bootstrap,
        }
        return tuple(params[name] for name in MODEL_SPEC_DTYPE.names)

    def _grow(
        self,
        specs: np.ndarray,
        scratch: ScratchDir,
        *held_out_args,
        folder: str | None = None,
    ) -> DataFrame:
        grower = TreeGrower(
            self._blocks,
            self._train.n,
            self._thresholds,
            self._limits,
            scratch,
            *held_out_args,
        )
        return grower.run(specs, folder)

    def _pruned(self, specs: np.ndarray, scratch: ScratchDir) -> DataFrame:
        group_keys = np.column_stack(
            [specs[name] for name in ("held_out", "min_leaf", "max_features")]
        )
        _, first_indices, base_indices = np.unique(
            group_keys, axis=0, return_index=True, return_inverse=True
        )
        base_specs = _numbered(specs[first_indices])
        np.maximum.at(base_specs["max_depth"], base_indices, specs["max_depth"])
        np.minimum.at(base_specs["min_split"], base_indices, specs["min_split"])
        base_nodes = scratch.store(unbundle_nodes(self._grow(base_specs, scratch)))
        return prune(
            base_nodes,
            base_nodes.agg(F.max("tier")).first()[0] + 1,
            specs,
            base_indices,
            scratch,
        )

    def _node_table(
        self, nodes: DataFrame, counts: Sequence[tuple[int, int]]
    ) -> NodeTable:
        return NodeTable(
            nodes,
            _tier_sizes(counts),
            self._limits.max_broadcast_nodes,
            self._limits.rows_per_task,
        )

    def _removed_error(self) -> Column:
        """Aggregate the MSE reduction from the nodes' splits. Summing decimals makes it order-independent."""
        target_range = (self._high - self._low) or 1.0
        normalized_gain = (
            col("gain") * ((self._unit / target_range) ** 2 / self._train.n)
        ).try_cast("decimal(28,22)")
        return (
            zeroifnull(F.sum(normalized_gain)).cast("double")
            * target_range
            * target_range
        )

    def _fit_pruned(self, specs: np.ndarray) -> tuple[NodeTable, list]:
        """Return the pruned node table, plus the node count and error reduction per tier and feature."""
        with ScratchDir(self._spark) as scratch:
            nodes = materialize(self._pruned(specs, scratch))
        stats = (
            nodes.groupBy("tier", "feature")
            .agg(count("*"), self._removed_error())
            .collect()
        )
        return self._node_table(nodes, [(tier, n) for tier, _, n, _ in stats]), stats

    def _fit_whole(self, specs: np.ndarray, folder: str) -> tuple[BundleTable, list]:
        """Like ``_fit_pruned``, but without pruning. A bundle's node count is attributed to its first feature."""
        with ScratchDir(self._spark) as scratch:
            bundles = self._grow(specs, scratch, folder=folder)
        gains = bundles.select(
            "tier", "n_nodes", posexplode_outer("feature_gains").alias("place", "gain")
        )
        n_nodes = F.sum(when(zeroifnull("place") == 0, col("n_nodes")).otherwise(0))
        feature = col("place") % len(self.data.features)
        stats = (
            gains.groupBy("tier", feature).agg(n_nodes, self._removed_error()).collect()
        )
        sizes = _tier_sizes([(tier, n) for tier, _, n, _ in stats])
        return (
            BundleTable(
                bundles,
                folder,
                sizes,
                self._limits.max_broadcast_nodes,
                self._limits.rows_per_task,
            ),
            stats,
        )

    def fit(self, setting: ModelConfig, folder: str | None = None) -> TreeModel:
        """Fit on all training rows. Pass the ``folder`` the model will be saved to, to avoid copying its trees."""
        (spec,) = specs = _numbered([self._recipe(setting, _NO_FOLD)])
        if _is_pruned(setting):
            nodes, stats = self._fit_pruned(specs)
        else:
            nodes, stats = self._fit_whole(
                specs, f"{resolve_output_dir(self._spark, folder)}/nodes"
            )
        return TreeModel(
            setting,
            self._scaler,
            start=float(self._low + self._unit * spec["start"]),
            step=float(self._unit * spec["rate"]),
            bounds=self._bounds(spec),
            gains={
                name: math.fsum(
                    gain for _, feature, _, gain in stats if feature == index
                )
                for index, name in enumerate(self.data.features)
            },
            nodes=nodes,
        )

    def _bounds(self, spec: np.void) -> tuple[float | None, float | None]:
        return (None, None) if spec["boosted"] else (self._low, self._high)

    def pruning_path(self, settings: Sequence[ModelConfig]) -> list[tuple[int, float]]:
        """Return the leaf count and training MSE of each single-tree configuration, fitted on all training rows."""
        with ScratchDir(self._spark) as scratch:
            nodes = self._pruned(
                _numbered([self._recipe(setting, _NO_FOLD) for setting in settings]),
                scratch,
            )
            tree_stats = (
                nodes.groupBy("model")
                .agg(count_if(isnull("left")), self._removed_error())
                .collect()
            )
        variance = float(self._train.covariance[0, 0])
        return [
            (n_leaves, max(variance - gain, 0.0))
            for _, n_leaves, gain in sorted(tree_stats)
        ]

    def test_r2(self, model: TreeModel) -> float | None:
        return compute_test_r2(model, self.data, self._test)

    def _fold_models(
        self, settings: Sequence[ModelConfig]
    ) -> tuple[np.ndarray, list[dict], dict[int, Exception]]:
        """Return model specs and prediction terms per candidate and fold, plus the errors of invalid candidates."""
        errors, specs, candidates = {}, [], []
        for index, setting in enumerate(settings):
            try:
                specs += [self._recipe(setting, fold) for fold in self.folds]
                candidates += [index] * len(self.folds)
            except ValueError as error:
                errors[index] = error
        specs = _numbered(specs)
        terms = [
            dict(zip(("low", "high"), self._bounds(spec)))
            | {
                "model": model_id,
                "candidate": candidate,
                "step": self._unit * spec["rate"],
            }
            | {"start": self._low + self._unit * spec["start"]}
            for model_id, (candidate, spec) in enumerate(zip(candidates, specs))
        ]
        return specs, terms, errors

    def held_out(
        self, settings: Sequence[ModelConfig], scratch: ScratchDir
    ) -> HeldOutPredictions:
        """Return out-of-fold predictions, which should be read only once."""
        specs, terms, errors = self._fold_models(settings)
        is_pruned = np.array(
            [_is_pruned(settings[model_terms["candidate"]]) for model_terms in terms],
            bool,
        )
        train_df = self.data.rows.filter(isnotnull("fold"))
        schema = f"{train_df.select(*self._labels).schema.toNullable().toDDL()}, model long, leaf_sum long"
        leaf_sums = [
            (
                create_local_df(self._spark, [], schema)
                if is_pruned.all()
                else self._grow(specs[~is_pruned], scratch, schema)
            )
        ]
        if is_pruned.any():
            leaf_sums.append(self._pruned_leaves(train_df, specs[is_pruned], scratch))

        schema = "model long, candidate int, start double, step double, low double, high double"
        joined_df = union_all(leaf_sums).join(
            broadcast(create_local_df(self._spark, terms, schema)), "model"
        )
        predicted = clamp(
            col("start") + col("step") * col("leaf_sum"), col("low"), col("high")
        )
        return HeldOutPredictions(
            joined_df.select(
                "candidate", "fold", "key", "actual", predicted.alias("predicted")
            ),
            errors,
        )

    def _pruned_leaves(
        self, train_df: DataFrame, specs: np.ndarray, scratch: ScratchDir
    ) -> DataFrame:
        nodes = scratch.store(self._pruned(specs, scratch))
        node_table = self._node_table(nodes, nodes.groupBy("tier").count().collect())
        model_folds = (
            {"model": spec["model"], "fold": spec["held_out"]} for spec in specs
        )
        roots = node_table.roots().join(
            create_local_df(self._spark, model_folds, "model int, fold int"), "model"
        )
        features = array(*self.data.features).cast("array<double>").alias("features")
        traversal_df = train_df.select(*self._labels, features).join(
            broadcast(roots), "fold"
        )  # One root per pruned tree.
        return node_table.leaves(traversal_df, scratch).withColumnRenamed(
            "value", "leaf_sum"
        )

    def cross_validate(self, settings: Sequence[ModelConfig]) -> list[Trial]:
        """Score each fold with a model fitted on the remaining folds.

        For mean-loss metrics, losses are summed in the tasks that hold the rows, so no predictions are stored.
        """
        with ScratchDir(self._spark) as scratch:
            if not isinstance(self.scoring, Scoring) or any(map(_is_pruned, settings)):
                return score_trials(
                    settings, self.held_out(settings, scratch), self.scoring, self.folds
                )
            (specs, terms, errors), scores = self._fold_models(settings), {}
            if len(specs):
                loss_sums = self._grow(
                    specs,
                    scratch,
                    LOSS_SUMS_SCHEMA,
                    partial(_sum_losses, self.scoring.loss, terms),
                )
                scores = score_mean_losses(
                    average_loss_sums(loss_sums), self.scoring, self.folds
                )
            return build_trials(settings, scores, errors, self.folds)


def _sum_losses(
    loss: Callable, terms: Sequence[dict], rows: pa.RecordBatch
) -> pa.RecordBatch:
    """Aggregate a batch of one model's held-out rows into a single ``LOSS_SUMS_SCHEMA`` row."""
    model_terms = terms[rows["model"][0].as_py()]
    predicted = model_terms["start"] + model_terms["step"] * rows["leaf_sum"].to_numpy()
    if model_terms["low"] is not None:
        predicted = predicted.clip(model_terms["low"], model_terms["high"])
    loss_sum = loss(rows["actual"].to_numpy(), predicted).astype(float).sum()
    key_cols = {
        "candidate": pa.array([model_terms["candidate"]], pa.int32()),
        "fold": rows["fold"][:1],
    }
    return pa.record_batch(
        key_cols | {"loss_sum": [loss_sum], "loss_count": [len(rows)]}
    )


def _is_pruned(setting: ModelConfig) -> bool:
    return "ccp_alpha" in setting.params


def _numbered(specs: Sequence) -> np.ndarray:
    spec_array = np.array(specs, MODEL_SPEC_DTYPE)
    spec_array["model"] = np.arange(len(spec_array))
    return spec_array
