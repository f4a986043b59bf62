"""Training data preparation and the interfaces shared by all classifiers."""

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, exp, expr, lit

from ledgerlens.errors import NotEnoughDataError
from ledgerlens.functions.names import quote_identifier, quote_identifiers
from ledgerlens.functions.numeric import is_binary
from ledgerlens.workspace import checkpoint_and_free_shuffles

# Minimum and maximum rows per partition, and the target partition count within those bounds.
PARTITION_ROW_BOUNDS = (4_000, 500_000)
DEFAULT_NUM_PARTITIONS = 64

Subset = Collection[int]


class Classifier(Protocol):
    """A fitted model that reads the `point` array column produced by `assemble_features`."""

    def score(self, df: DataFrame, into: str) -> DataFrame:
        """Add the raw score, which increases with the probability of class 1."""

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to the directory `path`. Restore it with the `load` class method."""


class Learner(Protocol):
    """An estimator that holds the hyperparameters for one type of classifier."""

    def fit(
        self, training: "TrainingRows", subsets: Sequence[Subset]
    ) -> list[Classifier]:
        """Fit one model per subset of parts, sharing passes over the data where possible."""


def assemble_features(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Replace the feature columns, which must be non-null and finite, with a single array column `point`."""
    return df.withColumn(
        "point", array(*quote_identifiers(features)).cast("array<double>")
    ).drop(*features)


def sigmoid(margin: Column) -> Column:
    """Convert log-odds to a probability."""
    return 1 / (1 + exp(-margin))


def repartition_deterministically(df: DataFrame, key: str, n_rows: int) -> DataFrame:
    """Repartition and sort `df` so that its layout depends only on the unique `key` and the row count.

    Seeded learners sample per partition, so this makes models reproducible on any cluster and for any input order.
    """
    min_rows, max_rows = PARTITION_ROW_BOUNDS
    n_partitions = max(
        1, min(n_rows // min_rows, DEFAULT_NUM_PARTITIONS), -(-n_rows // max_rows)
    )
    return checkpoint_and_free_shuffles(
        df.repartition(n_partitions, quote_identifier(key)).sortWithinPartitions(
            quote_identifier(key)
        )
    )


@dataclass(frozen=True)
class TrainingRows:
    """Labelled feature vectors, split into numbered parts such as folds or years.

    `rows` has the columns `id`, `part`, `label` and `point`, and is partitioned by `repartition_deterministically`.
    """

    rows: DataFrame
    width: int
    sizes: dict[tuple[int, int], int]

    @classmethod
    def of(
        cls, features_df: DataFrame, key: str, label: str, part: Column | None = None
    ) -> "TrainingRows":
        """Build a training set from the rows labelled 0 or 1. If `part` is omitted, all rows go to part 0."""
        labelled_df = features_df.filter(is_binary(label)).select(
            expr(f"bigint({quote_identifier(key)}) AS id"),
            (lit(0) if part is None else part).alias("part"),
            expr(f"if({quote_identifier(label)} = 1, 1, 0) AS label"),
            "point",
        )
        counts = (
            labelled_df.groupBy("part", "label")
            .agg(count("*"), F.max(F.size("point")))
            .collect()
        )
        sizes = {
            (part_id, label_value): size for part_id, label_value, size, _ in counts
        }
        return cls(
            repartition_deterministically(labelled_df, "id", sum(sizes.values())),
            max((row[3] for row in counts), default=0),
            sizes,
        )

    @property
    def parts(self) -> list[int]:
        return sorted({part for part, _ in self.sizes})

    def subset(self, parts: Subset) -> DataFrame:
        return self.rows.filter(col("part").isin(list(parts)))

    def class_sizes(self, parts: Subset) -> dict[int, int]:
        """Return the row count per class in `parts`. Raises `NotEnoughDataError` if either class is missing."""
        sizes = {
            label: sum(self.sizes.get((part, label), 0) for part in parts)
            for label in (0, 1)
        }
        require_min_class_sizes(sizes, 1)
        return sizes


def require_min_class_sizes(sizes: dict[int, int], min_rows: int) -> None:
    """Raise `NotEnoughDataError` unless both classes have at least `min_rows` rows."""
    for label in (0, 1):
        if sizes.get(label, 0) < min_rows:
            raise NotEnoughDataError(
                f"Fitting needs at least {min_rows} training row(s) of each class, "
                f"but class {label} has {sizes.get(label, 0)}"
            )
