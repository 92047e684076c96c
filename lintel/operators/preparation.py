"""Train/test splitting and feature scaling."""

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, lit, struct, substring, when

from lintel.functions.hashing import SEED, key_digest, key_uniform, key_hash32
from lintel.functions.numbers import finite_or_null, mean, population_std
from lintel.operators.ordering import with_row_number

TEST_FRACTION = 0.2
FOLDS = 5


def stable_split(
    key: Column | str, test_fraction: float = TEST_FRACTION, seed: int = SEED
) -> Column:
    """Assign ``train`` or ``test`` by hashing the key, so adding rows never changes existing assignments."""
    return when(key_uniform("split", key, seed=seed) < test_fraction, "test").otherwise(
        "train"
    )


def assign_fold(key: Column | str, n_folds: int = FOLDS, seed: int = SEED) -> Column:
    return (key_hash32("fold", key, seed=seed) % n_folds).cast("int")


def with_exact_split(
    df: DataFrame,
    key_columns: Sequence[str],
    test_fraction: float = TEST_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Add ``split``, assigning exactly ``test_fraction`` of the rows (rounded up) to test, lowest digests first.

    This avoids a global sort. Counts per digest prefix (4,096 at most) identify the prefix that contains the
    last test row, and only rows with that prefix are ranked.
    """
    digest = key_digest("split", *key_columns, seed=seed)
    digests_df = df.select(digest.alias("digest"), *key_columns)
    prefix_counts = sorted(
        digests_df.groupBy(substring("digest", 1, 3)).count().collect()
    )
    total = sum(count for _, count in prefix_counts)
    remaining = math.ceil(total * Fraction(str(test_fraction)))
    if not 0 < remaining < total:
        raise ValueError(
            f"Can't split {total} row(s) at {test_fraction}: train and test each need at least one."
        )

    for prefix, count in prefix_counts:
        if remaining <= count:
            boundary_df = digests_df.filter(col("digest").startswith(prefix))
            break
        remaining -= count
    ranked_df = with_row_number(
        boundary_df, "position", [], digests_df.columns, block=substring("digest", 1, 5)
    )
    last_test_row = ranked_df.filter(col("position") == remaining).collect()[0]
    cutoff = struct(
        *(
            lit(last_test_row[f.name]).cast(f.dataType).alias(f.name)
            for f in digests_df.schema
        )
    )
    is_test = struct(digest.alias("digest"), *key_columns) <= cutoff
    return df.withColumn("split", when(is_test, "test").otherwise("train"))


@dataclass(frozen=True)
class Scaler:
    """Per-feature means and population standard deviations. Both are ``None`` if a feature has no finite values."""

    means: dict[str, float | None]
    deviations: dict[str, float | None]

    @classmethod
    def fit(cls, train_df: DataFrame, features: Sequence[str]) -> "Scaler":
        """Fit on each feature's finite values in one pass. Constant features get a standard deviation of 1."""
        finite_df = train_df.select(
            *(finite_or_null(name).alias(name) for name in features)
        )
        means, stds = finite_df.agg(
            array(*map(mean, features)), array(*map(population_std, features))
        ).first()
        return cls(
            dict(zip(features, means)),
            {n: 1.0 if std == 0 else std for n, std in zip(features, stds)},
        )

    @classmethod
    def identity(cls, features: Iterable[str]) -> "Scaler":
        return cls(dict.fromkeys(features, 0.0), dict.fromkeys(features, 1.0))

    def standardized(self, feature: str) -> Column:
        return (finite_or_null(feature) - lit(self.means[feature])) / lit(
            self.deviations[feature]
        )

    def transform(self, df: DataFrame) -> DataFrame:
        return df.withColumns({name: self.standardized(name) for name in self.means})
