"""Row filtering, sampling, sorting, top-k selection and deduplication."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    coalesce,
    explode,
    isnotnull,
    lit,
    posexplode,
    row_number,
    when,
    xxhash64,
)

from ledgerlens.functions.names import to_column, quote_identifiers
from ledgerlens.functions.numeric import finite, holds
from ledgerlens.operators.columns import FLOATING_TYPES

SEED = 42


def filter_rows(df: DataFrame, condition: Column, negate: bool = False) -> DataFrame:
    """Keep rows where the condition is true or, with `negate`, where it is false or null."""
    return df.filter(~holds(condition) if negate else condition)


def filter_without_pushdown(df: DataFrame, condition: Column) -> DataFrame:
    """Filter on columns that are expensive to compute, such as parsed text, without predicate pushdown.

    Spark would push a plain filter below their projection and so recompute them for every reference. It
    does not push a filter through a generator.
    """
    return (
        df.withColumn("_keep", explode(array(condition))).filter("_keep").drop("_keep")
    )


def filter_between(df: DataFrame, column: str, low: float, high: float) -> DataFrame:
    """Keep rows whose value lies in the inclusive range. Missing values are dropped."""
    return df.filter(to_column(column).between(low, high))


def drop_missing(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null, NaN or infinite value in any of the given columns."""
    dtypes = dict(df.dtypes)
    for name in columns:
        df = df.filter(
            isnotnull(
                finite(name) if dtypes[name] in FLOATING_TYPES else to_column(name)
            )
        )
    return df


def filter_audit(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Count, in one pass, the rows that enter, pass and fail each of a chain of filters."""
    first_failed_step = coalesce(
        *(when(~holds(rule), step) for step, rule in enumerate(rules.values(), 1)),
        lit(len(rules) + 1),
    )
    pass_counts_df = df.select(first_failed_step.alias("failed_at")).selectExpr(
        *(
            f"count_if(failed_at > {step}) AS passed_{step}"
            for step in range(len(rules) + 1)
        )
    )
    steps_df = pass_counts_df.select(
        posexplode(lit(list(rules))).alias("earlier", "rule_name"),
        array(*pass_counts_df.columns).alias("passed"),
    )
    return steps_df.selectExpr(
        "earlier + 1 AS step",
        "rule_name",
        "passed[earlier] AS n_in",
        "passed[earlier + 1] AS n_kept",
        "passed[earlier] - passed[earlier + 1] AS n_removed",
    )


def sample_rows(
    df: DataFrame, key: str, n: int = 2000, seed: int = SEED, among: int | None = None
) -> DataFrame:
    """Sample exactly min(n, row count) rows by hashing the unique key, so the result is independent of row order.

    `among` is the total row count, which is computed if not provided.
    """
    among = df.count() if among is None else among
    key_hash = xxhash64(lit(seed), to_column(key))
    # The n smallest hashes lie far below this bound, so pre-filtering avoids sending n rows from every partition.
    fraction = (2 * n + 200) / max(among, 1)
    if fraction < 1:
        df = df.filter(key_hash < int((fraction - 0.5) * 2**64))
    return df.orderBy(key_hash, to_column(key)).limit(n)


def _sort_columns(by: str, key: Column | str, ascending: bool) -> list[Column]:
    return [
        (
            to_column(by).asc_nulls_last()
            if ascending
            else to_column(by).desc_nulls_last()
        ),
        to_column(key),
    ]


def sort_rows(
    df: DataFrame, by: str, key: Column | str, ascending: bool = True
) -> DataFrame:
    """Sort by one column with nulls last, breaking ties by ascending `key`."""
    return df.orderBy(*_sort_columns(by, key, ascending))


def top_k(df: DataFrame, by: str, key: Column | str, k: int = 10) -> DataFrame:
    """Return the k rows with the largest `by` value, breaking ties by ascending `key`."""
    return sort_rows(df, by, key, ascending=False).limit(k)


def top_row(df: DataFrame, by: str, key: Column | str) -> DataFrame:
    """Return the row with the largest `by` value, breaking ties by ascending `key`."""
    return top_k(df, by, key, 1)


def top_k_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    by: str,
    key: str,
    k: int = 10,
    into: str = "rank",
) -> DataFrame:
    """Return the k rows with the largest `by` value in each group, ranked from 1.

    Spark applies the limit before the shuffle too, so a skewed group sends only k rows per input partition.
    """
    window = Window.partitionBy(*quote_identifiers(group_cols)).orderBy(
        *_sort_columns(by, key, ascending=False)
    )
    return df.withColumn(into, row_number().over(window)).filter(to_column(into) <= k)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Deduplicate on `keys`, keeping the row with the highest `version_cols` values."""
    window = Window.partitionBy(*quote_identifiers(keys)).orderBy(
        *(to_column(name).desc() for name in version_cols)
    )
    return (
        df.withColumn("_recency", row_number().over(window))
        .filter("_recency = 1")
        .drop("_recency")
    )
