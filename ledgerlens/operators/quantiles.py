"""Exact quantiles of groups of any size, without sorting or shuffling the values.

Spark's `percentile` collects all of a group's values in one task. Instead, one pass builds a log-scale
histogram, which identifies the buckets containing the target ranks. Oversized buckets are split repeatedly
until they are small or contain one distinct value. A final pass counts each value in just those buckets.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import count, explode, expr, lit, percentile_approx

from ledgerlens.functions.names import quote_identifier, quote_identifiers
from ledgerlens.operators.joins import join_lookup
from ledgerlens.workspace import limit_sketch_partitions, materialise_stats

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
MEDIAN = {"median": 0.5}

MAX_SORT_VALUES = 500_000
SLICES_PER_PASS = 4096

# Buckets are about 1% wide. The offset exceeds any double's logarithm, so bucket IDs preserve value order.
_BUCKET_EXPR = (
    "coalesce(int(signum(value) * (ln(abs(value)) + 750) * 100), 0) AS _bucket"
)
_IS_FINITE_EXPR = "abs(value) < double('inf')"


def quantiles(
    df: DataFrame, by: Sequence[str], probs: Mapping[str, float]
) -> DataFrame:
    """Compute exact quantiles of the finite numbers in `value`, interpolated linearly at rank (n - 1) * p.

    Returns one row per group that has values: the `by` columns, `n`, and a column for each of `probs`.
    The input is scanned at least twice. For ungrouped columns, use `column_quantiles`.
    """
    finite_df = df.filter(_IS_FINITE_EXPR).selectExpr(
        *quote_identifiers(by), "value", _BUCKET_EXPR
    )
    return _select_quantiles(
        finite_df,
        finite_df.groupBy(*quote_identifiers(by), "_bucket").agg(
            *_bucket_stats_columns()
        ),
        by,
        by,
        "true",
        probs,
    )


def quantiles_before(
    df: DataFrame,
    by: Sequence[str],
    period_col: str,
    cutoffs: Sequence[int],
    probs: Mapping[str, float],
) -> DataFrame:
    """Compute `quantiles` for each `cutoff` and group, over the rows whose `period_col` precedes the cutoff.

    Values are counted once per period and the counts are accumulated, so rows are not copied for each cutoff.
    """
    group_cols = quote_identifiers(by)
    is_before_cutoff = f"{quote_identifier(period_col)} < cutoff"
    finite_df = df.filter(_IS_FINITE_EXPR).selectExpr(
        *group_cols, quote_identifier(period_col), "value", _BUCKET_EXPR
    )
    per_period_df = finite_df.groupBy(
        *group_cols, quote_identifier(period_col), "_bucket"
    ).agg(*_bucket_stats_columns())
    per_cutoff_df = per_period_df.withColumn(
        "cutoff", explode(lit(list(cutoffs)).cast("array<int>"))
    ).filter(is_before_cutoff)
    buckets_df = per_cutoff_df.groupBy(*group_cols, "cutoff", "_bucket").agg(
        expr("sum(_size) AS _size"),
        expr("min(_low) AS _low"),
        expr("max(_high) AS _high"),
    )
    return _select_quantiles(
        finite_df, buckets_df, by, [*by, "cutoff"], is_before_cutoff, probs
    )


def approx_quantiles(
    df: DataFrame, by: Sequence[str], probs: Mapping[str, float], rank_error: float
) -> DataFrame:
    """Approximate `quantiles` in a single pass. Each estimate is a value whose rank is within `rank_error` * n."""
    # Merging per-partition sketches adds error, so build them at twice the requested accuracy.
    estimates = percentile_approx("value", list(probs.values()), round(2 / rank_error))
    group_cols = quote_identifiers(by)
    finite_df = limit_sketch_partitions(df.filter(_IS_FINITE_EXPR))
    estimates_df = finite_df.groupBy(*group_cols).agg(
        count("*").alias("n"), estimates.alias("_estimates")
    )
    return estimates_df.selectExpr(
        *group_cols,
        "n",
        *(
            f"_estimates[{position}] AS {quote_identifier(name)}"
            for position, name in enumerate(probs)
        ),
    )


def column_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    probs: Mapping[str, float],
    rank_error: float = 0.0,
) -> dict[str, Row]:
    """Return each column's `n` and quantiles, exact unless `rank_error` is set; null if it has no values."""
    array_expr = (
        f"cast(array({', '.join(quote_identifiers(columns))}) AS array<double>)"
    )
    long_df = df.selectExpr(f"posexplode({array_expr}) AS (position, value)")
    if rank_error:
        quantiles_df = approx_quantiles(long_df, ["position"], probs, rank_error)
    else:
        quantiles_df = quantiles(long_df, ["position"], probs)
    stats_by_column = {columns[row.position]: row for row in quantiles_df.collect()}
    return {
        name: stats_by_column.get(name, Row(n=0, **dict.fromkeys(probs)))
        for name in columns
    }


def _select_quantiles(
    values_df: DataFrame,
    buckets_df: DataFrame,
    join_keys: Sequence[str],
    by: Sequence[str],
    join_condition: str,
    probs: Mapping[str, float],
) -> DataFrame:
    """Refine each `by` group's buckets to single values and interpolate. `join_condition` matches values to groups."""
    group_cols = quote_identifiers(by)
    contains_target_rank = " OR ".join(
        _contains_rank_expr(rounding, p)
        for p in probs.values()
        for rounding in ("floor", "ceil")
    )

    def split_buckets(
        targets_df: DataFrame, split_condition: str, slice_expr: str
    ) -> DataFrame:
        """Replace the buckets matching `split_condition` with their slices that contain a target rank."""
        in_target = expr(
            f"{join_condition} AND {split_condition} AND value BETWEEN _low AND _high"
        )
        slices_df = _count_slices(
            join_lookup(
                values_df, targets_df, [*join_keys, "_bucket"], where=in_target
            ),
            group_cols,
            slice_expr,
        )
        return slices_df.filter(contains_target_rank).unionByName(
            targets_df.filter(f"NOT ({split_condition})")
        )

    targets_df = materialise_stats(
        _rank_buckets(buckets_df, group_cols).filter(contains_target_rank)
    )
    is_oversized = f"_size > {MAX_SORT_VALUES} AND _low < _high"
    while not targets_df.filter(is_oversized).isEmpty():
        targets_df = materialise_stats(
            split_buckets(
                targets_df,
                is_oversized,
                f"int((value - _low) / (_high - _low) * {SLICES_PER_PASS})",
            )
        )
    single_values_df = split_buckets(targets_df, "_low < _high", "value")
    return single_values_df.groupBy(*group_cols, expr("_n AS n")).agg(
        *(
            expr(f"{_interpolation_expr(p)} AS {quote_identifier(name)}")
            for name, p in probs.items()
        )
    )


def _bucket_stats_columns() -> list[Column]:
    return [
        expr("count(*) AS _size"),
        expr("min(value) AS _low"),
        expr("max(value) AS _high"),
    ]


def _preceding_count_expr(partition_cols: Sequence[str]) -> str:
    window = f"PARTITION BY {', '.join(partition_cols)} ORDER BY _low ROWS UNBOUNDED PRECEDING"
    return f"sum(_size) OVER ({window}) - _size"


def _rank_buckets(buckets_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Add each bucket's group size (`_n`) and the number of values in preceding buckets (`_below`)."""
    group_size = f"sum(_size) OVER (PARTITION BY {', '.join(group_cols)})"
    return buckets_df.selectExpr(
        "*", f"{_preceding_count_expr(group_cols)} AS _below", f"{group_size} AS _n"
    )


def _count_slices(
    joined_df: DataFrame, group_cols: Sequence[str], slice_expr: str
) -> DataFrame:
    """Aggregate values already joined to their buckets into slices, each with its size, bounds, `_below` and `_n`."""
    slices_df = joined_df.groupBy(
        *group_cols, "_bucket", "_n", "_below", expr(slice_expr)
    ).agg(*_bucket_stats_columns())
    below_expr = f"_below + {_preceding_count_expr([*group_cols, '_below'])}"
    return slices_df.selectExpr(
        *group_cols,
        "_bucket",
        "_size",
        "_low",
        "_high",
        f"{below_expr} AS _below",
        "_n",
    )


def _quantile_position_expr(p: float) -> str:
    if not 0 <= p <= 1:
        raise ValueError(f"A quantile's probability must lie between 0 and 1, not {p}")
    return f"((_n - 1) * {float(p)!r}D)"


def _contains_rank_expr(rounding: str, p: float) -> str:
    """Build a SQL predicate for whether a bucket contains the `floor` or `ceil` of a quantile's position."""
    return f"{rounding}({_quantile_position_expr(p)}) BETWEEN _below AND _below + _size - 1"


def _interpolation_expr(p: float) -> str:
    lower, upper = (
        f"max(if({_contains_rank_expr(rounding, p)}, _low, NULL))"
        for rounding in ("floor", "ceil")
    )
    fraction = f"({_quantile_position_expr(p)} - floor({_quantile_position_expr(p)}))"
    return f"if({lower} = {upper}, {lower}, {lower} * (1 - {fraction}) + {upper} * {fraction})"
