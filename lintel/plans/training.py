"""Training jobs: fit a single model type, or train a suite of models and select the best.

Models are fitted on the districts whose features and target are all finite. Splits and folds are assigned by
hashing the row id, so they are consistent across all jobs here and in ``tuning``.
"""

from collections.abc import Sequence
from dataclasses import asdict, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from lintel.functions.numbers import finite_or_null
from lintel.functions.text import or_default
from lintel.housing import PRICE_UNIT, TARGET
from lintel.models import spaces, suite, tracking
from lintel.models.data import TrainingData
from lintel.models.estimators import ModelVariant
from lintel.models.growing import MemoryLimits
from lintel.models.linear import LinearModel, LinearTrainer, fit_ridge_per_segment
from lintel.models.settings import TREE_TYPES, ModelConfig
from lintel.models.suite import SuiteConfig
from lintel.models.trees import TreeTrainer
from lintel.operators.gates import Gate, with_decision
from lintel.operators.joins import union_all
from lintel.operators.metrics import measure
from lintel.session import resolve_output_dir, run_concurrently
from lintel.sources import sinks
from lintel.sources.files import read_json, write_json
from lintel.sources.prepared import read_splits
from lintel.sources.registry import Registry
from lintel.sources.tables import create_local_df, read_table


def load_district_data(spark: SparkSession, data_dir: str) -> TrainingData:
    return TrainingData.from_table(read_table(spark, data_dir, "districts"))


def _get_registry(
    spark: SparkSession, data_dir: str, output_dir: str, registry_dir: str | None
) -> Registry:
    """Return the shared registry if ``registry_dir`` is set, otherwise an unseeded one under ``output_dir``."""
    return (
        Registry(spark, registry_dir, data_dir)
        if registry_dir
        else Registry(spark, f"{output_dir}/registry")
    )


def _get_coefficient_rows(model: LinearModel) -> list[dict]:
    return [
        {"term": term, "weight": weight}
        for term, weight in (model.weights | {"intercept": model.intercept}).items()
    ]


def _ranks(values: dict[str, float]) -> dict[str, int]:
    """Return 1-based ranks by descending absolute value, breaking ties by name."""
    return {
        name: rank
        for rank, name in enumerate(
            sorted(values, key=lambda n: (-abs(values[n]), n)), start=1
        )
    }


def fit_linear(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit least squares on standardized features, rank the coefficients, save the model and record the run."""
    schema = """
        term string, weight double, weight_rank int, n_train bigint, n_test bigint,
        train_r2 double, test_r2 double, test_rmse double, test_mae double"""
    output_dir = resolve_output_dir(spark, output_dir)
    data = load_district_data(spark, data_dir)
    trainer = LinearTrainer(data)
    config = ModelConfig("linear")
    if trainer.train is None:
        return create_local_df(spark, [], schema)

    model = trainer.fit(config)
    (trial,) = trainer.cross_validate([config])
    metrics = tracking.compute_split_metrics(model.predict(data.rows), data)
    with sinks.new_release(spark, output_dir) as release_dir:
        model.save(spark, f"{release_dir}/model")
        tracking.record_runs(
            spark,
            [tracking.build_run_record(model, f"{release_dir}/model", metrics, trial)],
            output_dir,
        )

    common_fields = {
        name.removesuffix("_score"): value for name, value in metrics.items()
    }
    common_fields |= {
        "n_train": trainer.train.n,
        "n_test": trainer.test.n if trainer.test else 0,
    }
    ranks = _ranks(model.weights)
    return create_local_df(
        spark,
        (
            common_fields | row | {"weight_rank": ranks.get(row["term"])}
            for row in _get_coefficient_rows(model)
        ),
        schema,
    )


def _fit_regularization_path(
    spark: SparkSession, data_dir: str, output_dir: str | None, default: ModelConfig
) -> DataFrame:
    """Return coefficients and test scores for each ``alpha`` in the standard grid, and save the ``default`` model."""
    trainer = LinearTrainer(load_district_data(spark, data_dir))
    rows = []
    if trainer.train is not None:
        for alpha in spaces.GRIDS[default.model_type]["alpha"]:
            config = replace(default, params=default.params | {"alpha": alpha})
            common_fields = {"alpha": alpha} | trainer.test_scores(config)
            rows += [
                common_fields | row
                for row in _get_coefficient_rows(trainer.fit(config))
            ]
        with sinks.new_release(spark, output_dir) as release_dir:
            trainer.fit(default).save(spark, f"{release_dir}/model")
    return create_local_df(
        spark,
        rows,
        "alpha double, term string, weight double, test_r2 double, test_rmse double",
    )


def fit_ridge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit ridge regression for each ``alpha`` in the standard grid to show coefficient shrinkage."""
    return _fit_regularization_path(spark, data_dir, output_dir, ModelConfig("ridge"))


def fit_lasso(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit lasso regression for each ``alpha`` in the standard grid to show which coefficients shrink to zero."""
    return _fit_regularization_path(spark, data_dir, output_dir, ModelConfig("lasso"))


def fit_elastic_net(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    l1_ratio: float = 0.5,
) -> DataFrame:
    """Fit elastic net (combined L1 and L2 penalties) for each ``alpha`` in the standard grid."""
    return _fit_regularization_path(
        spark, data_dir, output_dir, ModelConfig("elastic", {"l1_ratio": l1_ratio})
    )


def fit_ridge_per_market(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    alpha: float = 1.0,
) -> DataFrame:
    """Fit a separate ridge model per market, and write all coefficients and scaling parameters to one table."""
    districts = read_table(spark, data_dir, "districts").withColumn(
        "market", or_default("market", "unknown")
    )
    models = fit_ridge_per_segment(TrainingData.from_table(districts), "market", alpha)
    with sinks.new_release(spark, output_dir) as release_dir:
        return sinks.write(models, f"{release_dir}/market_models").drop(
            "mean", "deviation"
        )


def _fit_trees(
    spark: SparkSession, data_dir: str, output_dir: str | None, setting: ModelConfig
) -> DataFrame:
    output_dir = resolve_output_dir(spark, output_dir)
    data = load_district_data(spark, data_dir)
    model = TreeTrainer(data).fit(setting)
    predictions = model.predict(data.rows).select(
        "row_id", "split", TARGET, "prediction"
    )
    with sinks.new_release(spark, output_dir) as release_dir:
        model_path = f"{release_dir}/model"
        write_jobs = [
            partial(sinks.write, predictions, f"{release_dir}/predictions"),
            partial(model.save, spark, model_path),
        ]
        predictions, _ = run_concurrently(spark, write_jobs)
        run = tracking.build_run_record(
            model, model_path, tracking.compute_split_metrics(predictions, data)
        )
        tracking.record_runs(spark, [run], output_dir)
    return predictions


def fit_decision_tree(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_depth: int = 10,
    min_leaf: int = 5,
    max_features: int | None = None,
    min_split: int = 2,
    ccp_alpha: float | None = None,
) -> DataFrame:
    """Fit and save a regression tree, pruned if ``ccp_alpha`` is set, and score all valid districts."""
    params = {
        "max_depth": max_depth,
        "min_leaf": min_leaf,
        "min_split": min_split,
        "max_features": max_features,
    }
    params |= {} if ccp_alpha is None else {"ccp_alpha": ccp_alpha}
    return _fit_trees(spark, data_dir, output_dir, ModelConfig("decision_tree", params))


def fit_random_forest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_trees: int = 100,
    max_depth: int = 10,
    min_leaf: int = 1,
    max_features: int | None = None,
    min_split: int = 2,
) -> DataFrame:
    """Fit and save a random forest using bootstrap samples, and score all valid districts."""
    params = {
        "n_trees": n_trees,
        "max_depth": max_depth,
        "min_leaf": min_leaf,
        "max_features": max_features,
    }
    return _fit_trees(
        spark,
        data_dir,
        output_dir,
        ModelConfig("random_forest", params | {"min_split": min_split}),
    )


def fit_gradient_boosting(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_trees: int = 100,
    learning_rate: float = 0.1,
    max_depth: int = 3,
    subsample: float = 1.0,
    min_split: int = 2,
) -> DataFrame:
    """Fit and save a gradient boosting model with squared-error loss, and score all valid districts."""
    params = {
        "n_trees": n_trees,
        "learning_rate": learning_rate,
        "max_depth": max_depth,
        "subsample": subsample,
    }
    return _fit_trees(
        spark,
        data_dir,
        output_dir,
        ModelConfig("gradient_boosting", params | {"min_split": min_split}),
    )


def fit_fully_grown_trees(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_types: Sequence[str] = ("decision_tree", "random_forest"),
    limits: MemoryLimits = MemoryLimits(),
) -> DataFrame:
    """Fit a tree and a forest with no depth limit, then save and reload them to score all valid districts.

    Model size grows with the training set, so nodes are stored in tables throughout; see ``MemoryLimits``.
    """
    output_dir = resolve_output_dir(spark, output_dir)
    data = load_district_data(spark, data_dir)
    trainer = TreeTrainer(data, limits=limits)

    def fit_and_score(model_type: str, release_dir: str) -> tuple[DataFrame, dict]:
        model_path = f"{release_dir}/models/{model_type}"
        trainer.fit(
            ModelConfig(model_type, {"max_depth": None, "min_leaf": 1}), model_path
        ).save(spark, model_path)
        loaded_model = tracking.load_model(spark, model_path)
        scored = loaded_model.predict(
            data.rows.select("row_id", "split", TARGET, *data.features)
        ).drop(*data.features)
        scored = sinks.write(scored, f"{release_dir}/predictions/{model_type}")
        run = tracking.build_run_record(
            loaded_model, model_path, tracking.compute_split_metrics(scored, data)
        )
        return scored.select(lit(model_type).alias("model_type"), "*"), run

    with sinks.new_release(spark, output_dir) as release_dir:
        predictions, runs = zip(
            *run_concurrently(
                spark,
                (partial(fit_and_score, name, release_dir) for name in model_types),
            )
        )
        tracking.record_runs(spark, runs, output_dir)
    return union_all(predictions)


def tree_feature_importance(
    spark: SparkSession, data_dir: str, model_types: Sequence[str] = TREE_TYPES
) -> DataFrame:
    """Rank features by impurity-based importance for each tree model type."""
    trainer = TreeTrainer(load_district_data(spark, data_dir))
    models = run_concurrently(
        spark,
        (partial(trainer.fit, ModelConfig(model_type)) for model_type in model_types),
    )
    rows = [
        {
            "model_type": model_type,
            "feature": feature,
            "importance": importances[feature],
            "importance_rank": rank,
        }
        for model_type, importances in zip(
            model_types, (model.importances() for model in models)
        )
        for feature, rank in _ranks(importances).items()
    ]
    return create_local_df(
        spark,
        rows,
        "model_type string, feature string, importance double, importance_rank int",
    )


def save_load_and_score(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    registry_dir: str | None = None,
    model_name: str = "district_ridge",
) -> DataFrame:
    """Fit a ridge model, promote it to Production, reload it by name and stage, and score all districts."""
    output_dir = resolve_output_dir(spark, output_dir)
    districts = read_table(spark, data_dir, "districts")
    registry = _get_registry(spark, data_dir, output_dir, registry_dir)
    trainer = LinearTrainer(TrainingData.from_table(districts))
    config = ModelConfig("ridge")
    with sinks.new_release(spark, output_dir) as release_dir:
        model = trainer.fit(config)
        model_path = f"{release_dir}/model"
        model.save(spark, model_path)
        run = tracking.build_run_record(
            model, model_path, {}, *trainer.cross_validate([config])
        )
        (version,) = tracking.register_models(
            registry, model_name, [(model, run)], promote=True
        )

        scored = tracking.load_registered(registry, version.model_name).predict(
            districts
        )
        residual = (finite_or_null(TARGET) - finite_or_null("prediction")).alias(
            "residual"
        )
        return sinks.write(
            scored.select("row_id", "prediction", residual),
            f"{release_dir}/predictions",
        )


def train_and_check_quality(
    spark: SparkSession, data_dir: str, gate: Gate = Gate()
) -> DataFrame:
    """Fit a linear model and check it against the quality gate, in two passes over the districts."""
    data = load_district_data(spark, data_dir)
    scored = LinearTrainer(data).fit(ModelConfig("linear")).predict(data.rows)
    prices = scored.withColumns(
        {
            "actual": col(TARGET) * PRICE_UNIT,
            "predicted": col("prediction") * PRICE_UNIT,
        }
    )
    return with_decision(measure(prices, ["split"], gate.price_bounds), gate).select(
        "split",
        "n",
        "rmse",
        "mae",
        "r2",
        "mape",
        "coverage",
        "quality",
        "recommendation",
    )


def train_model_suite(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    registry_dir: str | None = None,
    prepared_dir: str | None = None,
    config: SuiteConfig = SuiteConfig(),
    config_file: str | None = None,
) -> DataFrame:
    """Tune, refit and test the configured regressors, select the best, and save all models and run records.

    Uses the splits in ``prepared_dir`` if set, otherwise the districts table. Values in the JSON
    ``config_file`` override ``config``. Failed variants are reported and skipped.
    """
    config = config.updated(read_json(spark, config_file)) if config_file else config
    return run_suite(spark, config, data_dir, output_dir, registry_dir, prepared_dir)


def run_suite(
    spark: SparkSession,
    config: SuiteConfig,
    data_dir: str,
    output_dir: str | None = None,
    registry_dir: str | None = None,
    prepared_dir: str | None = None,
    custom: Sequence[ModelVariant] = (),
) -> DataFrame:
    """Run the suite as in ``train_model_suite``, evaluating ``custom`` variants alongside the configured ones."""
    output_dir = resolve_output_dir(spark, output_dir)
    with sinks.new_release(spark, output_dir) as release_dir:
        if prepared_dir:
            data = TrainingData.from_table(
                sinks.write(read_splits(spark, prepared_dir), f"{release_dir}/splits")
            )
        else:
            data = load_district_data(spark, data_dir)
        results, failures = suite.train_variants(
            data, config, output_dir, release_dir, custom
        )
        for result in results:
            result.run["tags"] |= (
                {"splits_path": f"{release_dir}/splits"} if prepared_dir else {}
            )
        tracking.record_runs(spark, (result.run for result in results), output_dir)
        tracking.record_trials(
            spark,
            (t for result in results for t in enumerate(result.trials, start=1)),
            release_dir,
        )

        comparison = sinks.export_csv(
            suite.compare(spark, results, config.criteria), f"{release_dir}/comparison"
        )
        best_summary = comparison.filter("selected").first().asDict()
        best_result = next(
            result
            for result in results
            if result.run["model_type"] == best_summary["model_type"]
        )
        best_summary |= {
            "run_id": best_result.run["run_id"],
            "criteria": asdict(config.criteria),
            **best_result.run["tags"],
        }
        if config.register:
            registry = _get_registry(spark, data_dir, output_dir, registry_dir)
            registration_args = config.promote, config.description, config.tags
            (version,) = tracking.register_models(
                registry,
                config.model_name,
                [(best_result.model, best_result.run)],
                *registration_args,
            )
            best_summary |= version.asDict()

        runs = [result.run for result in results]
        write_json(
            spark, f"{release_dir}/results.json", {"runs": runs, "failures": failures}
        )
        write_json(spark, f"{release_dir}/best_model.json", best_summary)
    return comparison


def train_quick_suite(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    registry_dir: str | None = None,
    prepared_dir: str | None = None,
) -> DataFrame:
    """Tune only ridge, lasso and a decision tree, then select the best model with lenient criteria and register it."""
    return train_model_suite(
        spark, data_dir, output_dir, registry_dir, prepared_dir, suite.QUICK
    )
