"""Descriptive statistics. All of them ignore missing values."""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    expr,
    lit,
    posexplode,
    when,
)

from ledgerlens.functions.names import to_column, quote_identifier
from ledgerlens.functions.numeric import finite
from ledgerlens.operators.columns import (
    non_finite_to_null,
    unpivot_numeric,
    unpivot_as_text,
)
from ledgerlens.operators.ordering import add_row_number
from ledgerlens.operators.quantiles import MEDIAN, QUARTILES, quantiles
from ledgerlens.operators.rows import drop_missing


def table_shape(df: DataFrame) -> DataFrame:
    """Return one row with the row count, column count and `|`-separated column names."""
    return df.agg(
        count("*").alias("n_rows"),
        lit(len(df.columns)).alias("n_columns"),
        lit("|".join(df.columns)).alias("column_names"),
    )


def null_counts(df: DataFrame, nonzero: bool = False) -> DataFrame:
    """Count missing values per column and overall, with the table's shape. `nonzero` omits columns with none."""
    null_count_exprs = ", ".join(
        f"count(*) - count({quote_identifier(name)})" for name in df.columns
    )
    totals_df = non_finite_to_null(df).selectExpr(
        "count(*) AS n_rows", f"array({null_count_exprs}) AS gaps"
    )
    counts_df = totals_df.select(
        "*", posexplode(lit(df.columns)).alias("position", "column_name")
    ).selectExpr(
        "column_name",
        "position + 1 AS column_no",
        "n_rows",
        "size(gaps) AS n_columns",
        "gaps[position] AS n_missing",
        "aggregate(gaps, 0L, (total, gap) -> total + gap) AS table_missing",
    )
    return counts_df.filter("n_missing > 0") if nonzero else counts_df


def distinct_values(df: DataFrame, column: str) -> DataFrame:
    """Return the column's distinct values in ascending order."""
    return (
        drop_missing(df, column)
        .select(quote_identifier(column))
        .distinct()
        .orderBy(quote_identifier(column))
    )


def distinct_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's exact non-missing count (`n`) and distinct count (`n_distinct`)."""
    counts_df = (
        _count_categories(df, columns)
        .groupBy("variable")
        .agg(F.sum("n").alias("n"), count("*").alias("n_distinct"))
    )
    return _add_missing_variables(counts_df, columns).fillna(0)


def value_counts(
    df: DataFrame, columns: Sequence[str], in_value_order: Collection[str] = ()
) -> DataFrame:
    """Build frequency tables with a `sort_position` per variable: most frequent first, ties broken by category.

    Numeric variables listed in `in_value_order` are ordered by ascending value instead.
    """
    sort_by_value = col("variable").isin(list(in_value_order))
    sort_key = when(sort_by_value, col("category").try_cast("double")).otherwise(
        -col("n")
    )
    return add_row_number(
        _count_categories(df, columns),
        [sort_key, "category"],
        "sort_position",
        by=["variable"],
    )


def column_mode(df: DataFrame, column: str) -> DataFrame:
    """Return one row with the most frequent value as `mode`, choosing the smallest on ties."""
    counts_df = (
        drop_missing(df, column)
        .groupBy(to_column(column).alias("value"))
        .agg(count("*").alias("n"))
    )
    return counts_df.selectExpr("min(struct(-n, value)).value AS mode")


def moment_columns() -> list[Column]:
    """Return aggregates of `value`: counts, mean, sample standard deviation and variance, min and max."""
    # Merging partial sums introduces floating-point error, so special-case constant groups to keep them exact.
    is_constant = "min(value) = max(value)"
    return [
        expr("count(value) AS n"),
        expr("count_if(value IS NULL) AS n_missing"),
        expr(f"if({is_constant}, min(value), avg(value)) AS mean"),
        expr(f"if({is_constant}, 0, 1) * sqrt(var_samp(value)) AS std"),
        expr(f"if({is_constant}, 0, 1) * var_samp(value) AS variance"),
        expr("min(value) AS min_value"),
        expr("max(value) AS max_value"),
    ]


def moments(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute one row of `moment_columns` per variable in a single pass."""
    stats_df = unpivot_numeric(df, columns).groupBy("variable").agg(*moment_columns())
    return _add_missing_variables(stats_df, columns).fillna(0, ["n", "n_missing"])


def column_moments(df: DataFrame, columns: Sequence[str]) -> dict[str, Row]:
    """Collect `moments` into a dict keyed by column name."""
    stats_by_column = {row.variable: row for row in moments(df, columns).collect()}
    return {name: stats_by_column[name] for name in columns}


def column_means(df: DataFrame, columns: Sequence[str]) -> list[float | None]:
    """Compute column means, clamped to [min, max] to guard against floating-point error. Cheaper than `moments`."""
    values_df = df.select(
        *(
            finite(name).cast("double").alias(f"x{position}")
            for position, name in enumerate(columns)
        )
    )
    return list(
        values_df.selectExpr(
            *(
                f"least(greatest(avg({x}), min({x})), max({x}))"
                for x in values_df.columns
            )
        ).first()
    )


def describe(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per variable with its counts, mean, sample standard deviation, min, max and exact quartiles."""
    quartiles_df = quantiles(
        unpivot_numeric(df, columns), ["variable"], QUARTILES
    ).drop("n")
    return (
        moments(df, columns)
        # Safe to broadcast: there is only one row per column.
        .join(broadcast(quartiles_df), "variable", "left").select(
            "variable",
            "n",
            "n_missing",
            "mean",
            "std",
            "min_value",
            *QUARTILES,
            "max_value",
        )
    )


def group_medians(df: DataFrame, by: str, columns: Sequence[str]) -> DataFrame:
    """For each non-null group, compute `n_rows` and each column's count (`n_<name>`) and median (`median_<name>`)."""
    non_null_df = df.filter(to_column(by).isNotNull())
    pivot_aggs = []
    for name in columns:
        matches_variable = col("variable") == name
        pivot_aggs += [
            F.max(when(matches_variable, col(stat))).alias(f"{stat}_{name}")
            for stat in ("n", "median")
        ]
    medians_df = (
        quantiles(unpivot_numeric(non_null_df, columns, [by]), [by, "variable"], MEDIAN)
        .groupBy(quote_identifier(by))
        .agg(*pivot_aggs)
    )
    group_sizes_df = non_null_df.groupBy(quote_identifier(by)).agg(
        count("*").alias("n_rows")
    )
    return group_sizes_df.join(medians_df, by, "left").fillna(
        0, [quote_identifier(f"n_{name}") for name in columns]
    )


def rank_groups_by_median(
    df: DataFrame, by: str, column: str, tie_digits: int | None = None
) -> DataFrame:
    """Return `group_medians` with a `rank` by descending median, nulls last and ties broken by group key.

    With `tie_digits`, medians are rounded to that many decimal places for comparison.
    """
    median = to_column(f"median_{column}")
    sort_key = median if tie_digits is None else F.round(median, tie_digits)
    return add_row_number(
        group_medians(df, by, [column]), [sort_key.desc_nulls_last(), by], "rank"
    )


def _count_categories(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    long_df = unpivot_as_text(df, columns).filter("category IS NOT NULL")
    return long_df.groupBy("variable", "category").agg(count("*").alias("n"))


def _add_missing_variables(stats_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add a row of nulls for each variable absent from `stats_df`, which has only one row per column to broadcast."""
    variables_df = stats_df.sparkSession.range(1, numPartitions=1).select(
        explode(lit(list(columns))).alias("variable")
    )
    return variables_df.join(broadcast(stats_df), "variable", "left")
