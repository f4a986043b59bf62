"""Temporal splits, stratified folds and class weights for labelled data."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, count_if, lit, when

from ledgerlens.functions.names import to_column, quote_identifier, quote_identifiers
from ledgerlens.functions.numeric import binary_label, is_binary
from ledgerlens.operators.ordering import add_row_number
from ledgerlens.operators.rows import drop_missing

NUM_FOLDS = 3


def get_latest_periods(df: DataFrame, period_col: str, k: int = 2) -> list:
    """Return the k latest distinct periods in descending order. They need not be consecutive."""
    periods_df = (
        drop_missing(df, period_col).select(quote_identifier(period_col)).distinct()
    )
    return [
        row[0]
        for row in periods_df.orderBy(to_column(period_col).desc()).limit(k).collect()
    ]


def temporal_split_column(period_col: str, latest_periods: Sequence) -> Column:
    """Build a column that is `test` in the latest period, `valid` in the previous one, and `train` otherwise."""
    holdout_cases = [
        when(to_column(period_col) == period, split)
        for split, period in zip(("test", "valid"), latest_periods)
    ]
    return coalesce(*holdout_cases, lit("train"))


def temporal_split(df: DataFrame, period_col: str) -> DataFrame:
    """Add a `split` column that assigns each row to `train`, `valid` or `test` by period."""
    return df.withColumn(
        "split", temporal_split_column(period_col, get_latest_periods(df, period_col))
    )


def prevalence(
    df: DataFrame, label_col: str, by: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Compute any `extra_aggs`, the total, labelled and positive row counts, and the positive rate per group."""
    label = binary_label(label_col)
    return df.groupBy(*quote_identifiers(by)).agg(
        *extra_aggs,
        count("*").alias("n"),
        count(label).alias("n_labelled"),
        count_if(label == 1).alias("n_positive"),
        avg(label).alias("prevalencia"),
    )


def class_sizes(df: DataFrame, label_col: str, order_col: str) -> dict[int, int]:
    """Return the row count of each binary class present, in order of first appearance by `order_col`."""
    class_counts_df = (
        df.filter(is_binary(label_col))
        .groupBy(to_column(label_col).alias("label"))
        .agg(
            count("*").alias("size"), F.min(quote_identifier(order_col)).alias("first")
        )
    )
    return {
        row.label: row.size
        for row in sorted(class_counts_df.collect(), key=lambda row: row.first)
    }


def balanced_class_weights(class_counts: dict[int, int]) -> dict[int, float]:
    """Compute row weights that give every class the same total weight and sum to the row count."""
    return {
        label: sum(class_counts.values()) / (len(class_counts) * size)
        for label, size in class_counts.items()
    }


def class_weight_column(label_col: str, class_counts: dict[int, int]) -> Column:
    """Build a column that maps each row's label to its weight from `balanced_class_weights`."""
    cases = [
        when(to_column(label_col) == label, weight)
        for label, weight in balanced_class_weights(class_counts).items()
    ]
    return coalesce(*cases, lit(None).cast("double"))


def fold_sizes(
    class_counts: dict[int, int], k: int = NUM_FOLDS
) -> dict[int, list[int]]:
    """Return each class's row count per fold, allocating rows round-robin one class at a time."""
    offsets = accumulate(class_counts.values(), initial=0)
    return {
        label: [len(range((fold - offset) % k, size, k)) for fold in range(k)]
        for (label, size), offset in zip(class_counts.items(), offsets)
    }


def stratified_fold(
    df: DataFrame,
    label_col: str,
    order_col: str,
    class_counts: dict[int, int],
    k: int = NUM_FOLDS,
) -> Column:
    """Build a column with each labelled row's fold. Folds are contiguous ranges of `order_col` within each class.

    Only the keys are ranked, to find the fold boundaries, so the full table is not shuffled.
    """
    fold_ends, position = {}, 0
    for label, sizes in sorted(fold_sizes(class_counts, k).items()):
        for fold, size in enumerate(sizes):
            position += size
            if size:
                fold_ends[position] = (label, fold)
    keys_df = df.filter(is_binary(label_col)).select(
        to_column(label_col).alias("label"), to_column(order_col).alias("key")
    )
    boundary_df = add_row_number(keys_df, ["label", "key"], "position").filter(
        col("position").isin(list(fold_ends))
    )
    boundary_keys = {row.position: row.key for row in boundary_df.collect()}
    cases = [
        when(
            (to_column(label_col) == label)
            & (to_column(order_col) <= boundary_keys[position]),
            fold,
        )
        for position, (label, fold) in fold_ends.items()
    ]
    return coalesce(*cases, lit(None).cast("int"))
