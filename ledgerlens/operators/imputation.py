"""Median and k-nearest-neighbour imputation of missing values."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count_if,
    expr,
    isnull,
    lit,
    posexplode,
    size,
)

from ledgerlens.functions.names import quote_identifier, quote_identifiers
from ledgerlens.functions.numeric import (
    count_true,
    double,
    double_array_literal,
    finite,
)
from ledgerlens.operators.columns import unpivot_numeric
from ledgerlens.operators.neighbours import NEIGHBOURS, NeighbourIndex, as_point
from ledgerlens.operators.quantiles import MEDIAN, column_quantiles
from ledgerlens.operators.scaling import Scaler
from ledgerlens.operators.summaries import column_means
from ledgerlens.sources.files import read_json, write_json
from ledgerlens.sources.tables import write_table
from ledgerlens.workspace import brief_checkpoints, run_concurrently


def impute_median(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Impute missing values with the column's exact median, and count them per row in `n_filled`.

    A column with no valid values stays null.
    """
    medians = {
        name: row.median for name, row in column_quantiles(df, names, MEDIAN).items()
    }
    imputed_flags = (
        isnull(finite(name)) for name, median in medians.items() if median is not None
    )
    return df.withColumns(
        {
            **{
                name: coalesce(finite(name), double(median))
                for name, median in medians.items()
            },
            "n_filled": count_true(*imputed_flags),
        }
    )


@dataclass(frozen=True)
class KnnImputer:
    """Imputes a missing value with the unweighted mean of its donors, the nearest training rows that have the value.

    Distances use observed values only. Without any donor, the value falls back to the fitted column mean.
    """

    names: list[str]
    means: list[float | None]
    index: NeighbourIndex

    @classmethod
    def fit(
        cls,
        donors_df: DataFrame,
        key: str,
        names: Sequence[str],
        k: int = NEIGHBOURS,
        scaled: bool = False,
    ) -> "KnnImputer":
        """Fit the imputer on `donors_df`, using its integer `key` column to break ties.

        With `scaled`, differences are divided by the interquartile range, so large-scale columns do not dominate.
        """

        def build_index() -> NeighbourIndex:
            scales = Scaler.robust(donors_df, names).scales if scaled else {}
            points_df = donors_df.select(
                expr(f"bigint({quote_identifier(key)}) AS id"),
                as_point(names).alias("point"),
            )
            return NeighbourIndex.build(
                points_df, [scales.get(name) or 1.0 for name in names], k
            )

        index, means = run_concurrently(
            donors_df.sparkSession, build_index, lambda: column_means(donors_df, names)
        )
        return cls(list(names), means, index)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "KnnImputer":
        settings = read_json(spark, f"{path}/settings.json")
        index = NeighbourIndex.build(
            spark.read.parquet(f"{path}/donors"), settings["scales"], settings["k"]
        )
        return cls(settings["names"], settings["means"], index)

    def save(self, path: str) -> None:
        donors_df = self.index.candidates.select("id", "point")
        write_table(donors_df, f"{path}/donors")
        index_params = {"scales": self.index.space.scales.tolist(), "k": self.index.k}
        write_json(
            donors_df.sparkSession,
            f"{path}/settings.json",
            {"names": self.names, "means": self.means, **index_params},
        )

    def donors(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return one row per missing value and donor, with the donor's 1-based rank, distance and value."""
        ranked_df = self._search(df, keys).select(
            *quote_identifiers(keys),
            self._measure_name(),
            posexplode("neighbours").alias("position", "donor"),
        )
        return ranked_df.selectExpr(
            *quote_identifiers(keys),
            "measure",
            "position + 1 AS donor_rank",
            "donor.id AS donor_id",
            "donor.distance",
            "donor.value AS donor_value",
            "donor.n_shared",
        )

    def fills(
        self, df: DataFrame, keys: Sequence[str], slack: float = 0.0
    ) -> DataFrame:
        """Return `measure`, `filled_value` and `n_donors` per missing value. `slack` makes the search approximate."""
        return self._search(df, keys, slack).select(
            *quote_identifiers(keys),
            self._measure_name(),
            self._filled_value(),
            size("neighbours").alias("n_donors"),
        )

    def transform(
        self, df: DataFrame, keys: Sequence[str], num_partitions: int | None = None
    ) -> DataFrame:
        """Return `df` with missing values imputed and counted in `n_filled`. `keys` must uniquely identify a row.

        If `num_partitions` is set, the join with the imputed values uses at least that many shuffle partitions.
        """
        pivot_sql = ", ".join(
            f"max(if(pool = {pool}, filled_value, NULL))"
            for pool in range(len(self.names))
        )
        agg_exprs = expr(f"array({pivot_sql}) AS _fills"), expr(
            "int(count(filled_value)) AS _filled"
        )
        with brief_checkpoints(df.sparkSession) as retain:
            imputed_df = self._search(df, keys).select(
                *quote_identifiers(keys), "pool", self._filled_value()
            )
            per_row_df = retain(
                imputed_df.groupBy(*quote_identifiers(keys)).agg(*agg_exprs)
            )
        input_df = (
            df.repartition(num_partitions, *quote_identifiers(keys))
            if num_partitions
            else df
        )
        imputed_cols = {
            name: coalesce(finite(name), expr(f"_fills[{pool}]"))
            for pool, name in enumerate(self.names)
        }
        joined_df = input_df.join(per_row_df, list(keys), "left").withColumns(
            imputed_cols
        )
        return joined_df.selectExpr(
            *quote_identifiers(df.columns), "coalesce(_filled, 0) AS n_filled"
        )

    def _search(
        self, df: DataFrame, keys: Sequence[str], slack: float = 0.0
    ) -> DataFrame:
        points_df = df.select(
            *quote_identifiers(keys), as_point(self.names).alias("point")
        )
        missing_df = (
            points_df.selectExpr("*", "posexplode(point) AS (pool, _cell)")
            .filter("isnan(_cell)")
            .drop("_cell")
        )
        return self.index.search(missing_df, slack)

    def _measure_name(self) -> Column:
        return lit(self.names)[col("pool")].alias("measure")

    def _filled_value(self) -> Column:
        mean_sql = "try_divide(aggregate(neighbours.value, 0D, (total, value) -> total + value), size(neighbours))"
        # Clamp to the donors' range: a floating-point mean of identical values may not equal that value exactly.
        clamped_mean = expr(
            f"least(greatest({mean_sql}, array_min(neighbours.value)), array_max(neighbours.value))"
        )
        return coalesce(
            clamped_mean, double_array_literal(self.means)[col("pool")]
        ).alias("filled_value")


def imputation_audit(
    before_df: DataFrame, after_df: DataFrame, names: Sequence[str]
) -> DataFrame:
    """Report the imputed count, remaining missing count and mean before and after, per column with missing values."""

    def summarise_columns(
        df: DataFrame, missing_alias: str, mean_alias: str
    ) -> DataFrame:
        grouped = unpivot_numeric(df, names, name="measure").groupBy("measure")
        return grouped.agg(
            count_if(isnull("value")).alias(missing_alias),
            avg("value").alias(mean_alias),
        )

    return (
        summarise_columns(before_df, "n_gaps", "mean_before")
        .filter("n_gaps > 0")
        .join(summarise_columns(after_df, "n_left", "mean_after"), "measure")
        .selectExpr(
            "measure",
            "n_gaps - n_left AS n_filled",
            "n_left",
            "mean_before",
            "mean_after",
        )
    )
