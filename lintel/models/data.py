"""Datasets for model training and evaluation."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from lintel.functions.numbers import all_finite
from lintel.housing import FEATURES, TARGET
from lintel.operators.preparation import FOLDS, assign_fold, stable_split


def require_features(df: DataFrame, features: Sequence[str]) -> None:
    if missing := [name for name in features if name not in df.columns]:
        raise ValueError(f"The table lacks the feature column(s) {', '.join(missing)}.")


@dataclass(frozen=True)
class TrainingData:
    """Rows with finite features and target. Each row has a ``split``, and training rows also have a ``fold``."""

    rows: DataFrame
    features: tuple[str, ...]
    target: str
    key: str

    @classmethod
    def from_table(
        cls,
        table: DataFrame,
        features: Sequence[str] = FEATURES,
        target: str = TARGET,
        key: str = "row_id",
        folds: int = FOLDS,
    ) -> "TrainingData":
        """Assign folds by ``key``. Also assign splits unless the table already has a ``split`` column."""
        require_features(table, features)
        valid_df = table.filter(all_finite([*features, target]))
        if "split" not in valid_df.columns:
            valid_df = valid_df.withColumn("split", stable_split(key))
        valid_df = valid_df.withColumn(
            "fold", when(col("split") == "train", assign_fold(key, folds))
        )
        return cls(valid_df, tuple(features), target, key)
