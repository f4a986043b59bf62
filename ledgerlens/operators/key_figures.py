"""Summary statistics on two columns for a short report."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, when

from ledgerlens.operators.columns import unpivot_numeric
from ledgerlens.operators.distributions import box_fences
from ledgerlens.operators.joins import join_lookup
from ledgerlens.operators.quantiles import QUARTILES
from ledgerlens.operators.summaries import column_mode, moment_columns


def compute_summary_statistics(
    df: DataFrame, centre_col: str, spread_col: str, fences: DataFrame | None = None
) -> DataFrame:
    """Return one row with the mean and median of `centre_col` and the distribution statistics of `spread_col`.

    These are its mode, standard deviation, variance, quartiles and upper fence. `n_removed` counts the rows that
    trimming at that fence would remove. Pass both columns' `box_fences` as `fences` to avoid recomputing them.
    """
    long_df = unpivot_numeric(df, [centre_col, spread_col])
    fences = box_fences(long_df, ["variable"]) if fences is None else fences
    stats_df = (
        join_lookup(long_df, fences.drop("n"), ["variable"], "left")
        .groupBy("variable", *QUARTILES, "fence_high")
        .agg(
            *moment_columns(),
            expr("count_if(value IS NULL OR value > fence_high) AS n_removed"),
        )
        .withColumn("mode", column_mode(df, spread_col).scalar())
    )

    def get_stat(variable: str, stat: str) -> Column:
        return F.max(when(col("variable") == variable, expr(stat)))

    spread_stats = {
        "mode": "mode",
        "std": "std",
        "var": "variance",
        **{name: name for name in QUARTILES},
    }
    return stats_df.agg(
        coalesce(get_stat(spread_col, "n + n_missing"), lit(0)).alias("n_rows"),
        *(
            get_stat(centre_col, stat).alias(f"{centre_col}_{stat}")
            for stat in ("mean", "median")
        ),
        *(
            get_stat(spread_col, stat).alias(f"{spread_col}_{suffix}")
            for suffix, stat in spread_stats.items()
        ),
        get_stat(spread_col, "fence_high").alias(f"{spread_col}_fence"),
        coalesce(get_stat(spread_col, "n_removed"), lit(0)).alias("n_removed"),
    )
