"""MLlib stages for gamma regression with a log link. Suited to prices, where errors scale with the value."""

from collections.abc import Iterator, Mapping, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml import Estimator, Model, Transformer
from pyspark.ml.feature import SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from lintel.models.estimators import ModelVariant, assembled
from lintel.models.spaces import Choice, Range
from lintel.operators.preparation import Scaler

_MAX_PASSES, _TOLERANCE = 100, 1e-4
# Small enough for a block's pairwise products to fit in the CPU cache.
_ROWS_PER_BLOCK = 2048


def _replace_columns_transformer(expressions: Mapping[str, str]) -> SQLTransformer:
    names = ", ".join(f"`{name}`" for name in expressions)
    projections = ", ".join(
        f"{expression} AS `{name}`" for name, expression in expressions.items()
    )
    return SQLTransformer(
        statement=f"SELECT * EXCEPT ({names}), {projections} FROM __THIS__"
    )


class Standardizer(Estimator):
    """Standardizes columns in place. Unlike MLlib's scaler, it uses the population standard deviation."""

    def __init__(self, features: Sequence[str]):
        super().__init__()
        self.features = features

    def _fit(self, df: DataFrame) -> Transformer:
        scaler = Scaler.fit(df, self.features)
        return _replace_columns_transformer(
            {
                n: f"(`{n}` - ({scaler.means[n]}D)) / {scaler.deviations[n]}D"
                for n in self.features
            }
        )


def _pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack rows into column-major binary blocks (features, then label) to avoid Spark's per-row overhead."""
    for batch in filter(len, batches):
        values = batch["values"].flatten().to_numpy().reshape(len(batch), -1)
        columns = np.vstack([values.T, batch["label"].to_numpy()])
        blocks = np.split(
            columns, range(_ROWS_PER_BLOCK, len(batch), _ROWS_PER_BLOCK), axis=1
        )
        yield pa.RecordBatch.from_pylist(
            [
                {
                    "lowest": block[-1].min(),
                    "n_features": len(block) - 1,
                    "columns": block.tobytes(),
                }
                for block in blocks
            ]
        )


def _compute_moments(
    weights: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compute one Gram matrix per model, weighted by ``label / prediction``, followed by an unweighted one."""
    n_terms = weights.shape[1]
    sums, (i, j) = np.zeros((len(weights) + 1, n_terms, n_terms)), np.triu_indices(
        n_terms
    )
    for block in (block for batch in batches for block in batch["columns"]):
        *values, labels = np.frombuffer(block.as_buffer()).reshape(n_terms, -1)
        terms = np.array([*values, ones := np.ones(len(labels))])
        with np.errstate(over="ignore", invalid="ignore"):
            ratios = np.vstack([labels * np.exp(-weights @ terms), ones])
            sums[:, i, j] += ratios @ (terms[i] * terms[j]).T
    sums[:, j, i] = sums[:, i, j]
    yield pa.record_batch({"cell": np.arange(sums.size), "value": sums.ravel()})


def _fit_weights(blocks_df: DataFrame, alphas: Sequence[float]) -> np.ndarray:
    """Fit one row of weights per alpha (intercept last) by Newton's method. All alphas share each pass over the data."""
    min_label, n_features = blocks_df.agg(F.min("lowest"), F.max("n_features")).first()
    if min_label is None or min_label <= 0 or min(alphas) < 0:
        raise ValueError(
            "Gamma regression needs rows, positive labels, and an alpha that isn't negative."
        )
    penalties = np.outer(alphas, [1.0] * n_features + [0.0])
    best_weights = np.zeros_like(penalties)
    steps = np.zeros_like(penalties)
    best_losses = np.full(len(alphas), np.inf)
    for _ in range(_MAX_PASSES):
        weights = best_weights - steps
        moments_df = (
            blocks_df.mapInArrow(
                partial(_compute_moments, weights), "cell long, value double"
            )
            .groupBy("cell")
            .sum("value")
        )
        sums = (
            moments_df.toArrow()
            .sort_by("cell")[1]
            .to_numpy()
            .reshape(-1, n_features + 1, n_features + 1)
        )
        means = sums[-1, -1] / sums[-1, -1, -1]
        ratios = sums[:-1, -1, -1] / sums[-1, -1, -1]

        # With the other weights fixed, the optimal intercept makes the mean of label / prediction equal to 1.
        weights[:, -1] += np.log(ratios)
        losses = (
            weights @ means + (penalties[:, :-1] * weights[:, :-1] ** 2).sum(axis=1) / 2
        )
        steps /= 2
        for model in np.flatnonzero(losses <= best_losses):
            hessian = sums[model] / sums[model, -1, -1]
            gradient = means - hessian[-1] + penalties[model] * weights[model]
            best_weights[model], best_losses[model] = weights[model], losses[model]
            steps[model] = np.linalg.lstsq(
                hessian + np.diag(penalties[model]), gradient
            )[0]
        if np.abs(steps).max() < _TOLERANCE:
            return best_weights - steps
    raise ValueError(f"Gamma regression hasn't converged after {_MAX_PASSES} passes.")


class GammaModel(Model, DefaultParamsReadable, DefaultParamsWritable):
    weights = Param(
        Params._dummy(),
        "weights",
        "one per feature, then the intercept",
        TypeConverters.toListFloat,
    )

    def __init__(self, weights: Sequence[float] = ()):
        super().__init__()
        self.set(self.weights, list(weights))

    def _transform(self, df: DataFrame) -> DataFrame:
        *coefficients, intercept = self.getOrDefault(self.weights)
        terms = "".join(
            f" + _values[{i}] * {coefficient}D"
            for i, coefficient in enumerate(coefficients)
        )
        df = df.withColumn("_values", vector_to_array("features"))
        return df.selectExpr(
            "* EXCEPT (_values)", f"exp({intercept}D{terms}) AS prediction"
        )


class GammaRegression(Estimator):
    """Minimizes the mean of ``label / prediction + ln(prediction)`` plus ``alpha / 2`` times the squared weights."""

    alpha = Param(
        Params._dummy(), "alpha", "the strength of the penalty", TypeConverters.toFloat
    )

    def __init__(self, alpha: float = 1.0):
        super().__init__()
        self.set(self.alpha, alpha)

    def _fit(self, df: DataFrame) -> GammaModel:
        return next(self.fitMultiple(df, [{}]))[1]

    def fitMultiple(
        self, dataset: DataFrame, paramMaps: Sequence[dict]
    ) -> Iterator[tuple[int, GammaModel]]:
        alphas = [self.extractParamMap(params)[self.alpha] for params in paramMaps]
        df = dataset.select(
            vector_to_array("features").alias("values"), col("label").cast("double")
        )
        # Cache the blocks to avoid recomputing the upstream stages on every pass.
        blocks_df = df.mapInArrow(
            _pack_batches, "lowest double, n_features long, columns binary"
        ).persist()
        try:
            return enumerate(map(GammaModel, _fit_weights(blocks_df, alphas).tolist()))
        finally:
            blocks_df.unpersist()


def signed_logs(
    features: Sequence[str], use_scaling: bool = True
) -> list[Estimator | Transformer]:
    """Build stages that apply ``sign(x) * ln(1 + |x|)`` to reduce outlier influence, then optionally standardize."""
    log_transformer = _replace_columns_transformer(
        {name: f"signum(`{name}`) * log1p(abs(`{name}`))" for name in features}
    )
    return [
        log_transformer,
        *([Standardizer(features)] if use_scaling else []),
        *assembled(features),
    ]


def build_gamma_variant() -> ModelVariant:
    ranges = {
        "alpha": Range(0.00001, 1000.0, log=True),
        "use_scaling": Choice((True, False)),
    }
    return ModelVariant("gamma", GammaRegression(), ranges, signed_logs)
