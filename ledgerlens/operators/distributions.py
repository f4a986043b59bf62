"""Plot data for histograms, density curves, box plots and scatter plots.

Most functions take a long-format DataFrame, as produced by `unpivot_numeric`, with a finite or null `value` and
the grouping columns `by`. Bin edges, bandwidths and fences are computed per group. The input is scanned several times.
"""

import math
from collections.abc import Sequence
from functools import reduce
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, expr, inline, lit, log1p, struct

from ledgerlens.functions.names import to_column, quote_identifier, quote_identifiers
from ledgerlens.operators.columns import select_columns, unpivot_numeric
from ledgerlens.operators.joins import join_lookup
from ledgerlens.operators.quantiles import QUARTILES, quantiles
from ledgerlens.operators.rows import SEED, drop_missing, sample_rows
from ledgerlens.workspace import materialise_stats

WHISKER_FACTOR = 1.5
DENSITY_FLOOR = 1e-12

# This cell width and number of Taylor terms give about 12 digits of accuracy for kernel values above the floor.
_CELLS_PER_BANDWIDTH = 16
_SERIES_TERMS = 10


def histogram(long_df: DataFrame, by: Sequence[str], bins: int = 60) -> DataFrame:
    """Count values in equal-width bins spanning each group's range. Empty bins are kept; the last bin is right-closed."""
    range_df = (
        long_df.filter("value IS NOT NULL")
        .groupBy(*quote_identifiers(by))
        .agg(
            F.min("value").alias("_min"),
            F.max("value").alias("_max"),
            lit(bins).alias("n_bins"),
        )
    )
    return _count_bins(long_df, _compute_bin_layout(range_df, by), by).drop("n_bins")


def log_histogram(df: DataFrame, names: Sequence[str], bins: int = 60) -> DataFrame:
    """Compute a histogram of ln(1 + x) over each column's positive values."""
    log_df = (
        unpivot_numeric(df, names)
        .filter("value > 0")
        .withColumn("value", log1p("value"))
    )
    return histogram(log_df, ["variable"], bins)


def class_histogram(
    df: DataFrame, names: Sequence[str], label: str, bins: int
) -> DataFrame:
    """Compute one histogram per column and class label."""
    return histogram(unpivot_numeric(df, names, [label]), ["variable", label], bins)


def auto_bins(long_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Choose `n_bins`, `first_edge` and `last_edge` for each group from its data.

    The bin count is the larger of the Sturges and Freedman-Diaconis estimates, with the latter capped at 2 * sqrt(n).
    """
    quantiles_df = quantiles(
        long_df, by, {"_min": 0.0, "q1": 0.25, "q3": 0.75, "_max": 1.0}
    )
    # A zero IQR makes `try_divide` return null, which `least` ignores.
    freedman_diaconis = (
        "least(try_divide((_max - _min) * cbrt(n), 2 * (q3 - q1)), 2 * sqrt(n))"
    )
    sturges = "length(bin(n - 1)) + 1"
    n_bins = expr(
        f"int(if(_min = _max, 1, greatest({sturges}, ceil({freedman_diaconis}))))"
    )
    return _compute_bin_layout(quantiles_df.withColumn("n_bins", n_bins), by)


def auto_histogram(
    long_df: DataFrame, by: Sequence[str], layout: DataFrame | None = None
) -> DataFrame:
    """Compute a `histogram` for each group using `auto_bins`, and include the bin count as `n_bins`."""
    return _count_bins(
        long_df, auto_bins(long_df, by) if layout is None else layout, by
    )


def _compute_bin_layout(range_df: DataFrame, by: Sequence[str]) -> DataFrame:
    padding = "if(_min = _max, 0.5D, 0D)"
    edges = (f"_min - {padding} AS first_edge", f"_max + {padding} AS last_edge")
    return materialise_stats(
        range_df.selectExpr(*quote_identifiers(by), "n_bins", *edges)
    )


def _count_bins(long_df: DataFrame, layout: DataFrame, by: Sequence[str]) -> DataFrame:
    group_cols = quote_identifiers(by)
    span = "(last_edge - first_edge)"
    bin_index = f"int(least(floor(try_divide((value - first_edge) * n_bins, {span})), n_bins - 1))"
    non_null_df = long_df.filter("value IS NOT NULL").select(*group_cols, "value")
    binned_df = join_lookup(non_null_df, layout, by).selectExpr(
        *group_cols, f"{bin_index} AS bin", "1L AS n"
    )
    zero_fill_df = layout.selectExpr(
        *group_cols, "explode(sequence(0, n_bins - 1)) AS bin", "0L AS n"
    )
    counts_df = (
        binned_df.unionByName(zero_fill_df)
        .groupBy(*group_cols, "bin")
        .agg(F.sum("n").alias("n"))
    )
    return join_lookup(counts_df, layout, by).selectExpr(
        *group_cols,
        "n_bins",
        "bin",
        f"first_edge + {span} * bin / n_bins AS bin_low",
        f"if(bin + 1 = n_bins, last_edge, first_edge + {span} * (bin + 1) / n_bins) AS bin_high",
        "n",
    )


def kernel_density(
    long_df: DataFrame, by: Sequence[str], n_points: int = 200, cut: float = 3.0
) -> DataFrame:
    """Compute a Gaussian KDE with Scott's bandwidth, on a grid extending `cut` bandwidths beyond the data.

    Returns `point_no`, `x`, `density`, `bandwidth` and `n` for each non-constant group. Densities below
    `DENSITY_FLOOR` are set to 0.
    """
    group_cols = quote_identifiers(by)
    non_null_df = long_df.filter("value IS NOT NULL").select(*group_cols, "value")
    stats_df = non_null_df.groupBy(*group_cols).agg(
        expr("count(*) AS n"),
        expr("stddev_samp(value) * pow(count(*), -0.2D) AS bandwidth"),
        expr("min(value) AS _min"),
        expr("max(value) AS _max"),
    )
    grid_df = materialise_stats(
        stats_df.filter("_min < _max AND bandwidth > 0").selectExpr(
            *group_cols,
            "n",
            "bandwidth",
            f"_min - {cut}D * bandwidth AS _start",
            f"(_max - _min + {2 * cut}D * bandwidth) / {n_points - 1} AS _step",
        )
    )
    zero_fill_df = grid_df.selectExpr(
        *group_cols, f"explode(sequence(0, {n_points - 1})) AS point_no", "0D AS _mass"
    )
    kernel_sums_df = _compute_kernel_sums(
        non_null_df, grid_df, by, n_points
    ).unionByName(zero_fill_df)
    density = "_mass / (n * bandwidth * sqrt(2 * pi()))"
    return join_lookup(
        kernel_sums_df.groupBy(*group_cols, "point_no").agg(
            F.sum("_mass").alias("_mass")
        ),
        grid_df,
        by,
    ).selectExpr(
        *group_cols,
        "point_no",
        "_start + point_no * _step AS x",
        f"if({density} < {DENSITY_FLOOR!r}D, 0D, {density}) AS density",
        "bandwidth",
        "n",
    )


def _compute_kernel_sums(
    long_df: DataFrame, grid_df: DataFrame, by: Sequence[str], n_points: int
) -> DataFrame:
    """Bucket the values into narrow cells and evaluate each cell's kernel sum at the nearby grid points.

    For a value at u and a grid point at z, both measured in bandwidths from the cell centre, the kernel is
    exp(-z^2 / 2) * exp(-u^2 / 2) * sum of (z * u)^k / k!. A few sums over u therefore summarise all values in a
    cell, which avoids a cross join between the values and the grid.
    """
    group_cols = quote_identifiers(by)
    position = f"(value - _start) / bandwidth * {_CELLS_PER_BANDWIDTH}"
    coefficients = (
        f"sum(exp(-u * u / 2){' * u' * power}) / {math.factorial(power)}"
        for power in range(_SERIES_TERMS)
    )
    cells_df = (
        join_lookup(long_df, grid_df, by)
        .selectExpr(*group_cols, f"{position} AS place")
        .selectExpr(
            *group_cols,
            "bigint(rint(place)) AS _cell",
            f"(place - rint(place)) / {_CELLS_PER_BANDWIDTH} AS u",
        )
        .groupBy(*group_cols, "_cell")
        .agg(expr(f"array({', '.join(coefficients)}) AS _terms"))
    )
    centre = f"_cell / {_CELLS_PER_BANDWIDTH}"
    # Truncation radius in bandwidths. Beyond it, the kernel is below `DENSITY_FLOOR` squared.
    radius = f"sqrt(greatest(0, -2 * ln({DENSITY_FLOOR**2!r}D * bandwidth)))"
    first_point = f"int(greatest(0, least({n_points - 1}, floor(({centre} - {radius}) * bandwidth / _step))))"
    last_point = (
        f"int(least({n_points - 1}, ceil(({centre} + {radius}) * bandwidth / _step)))"
    )
    taylor_series = reduce(
        lambda acc, power: f"_terms[{power}] + z * ({acc})",
        reversed(range(_SERIES_TERMS)),
        "0",
    )
    return (
        join_lookup(cells_df, grid_df, by)
        .selectExpr("*", f"explode(sequence({first_point}, {last_point})) AS point_no")
        .selectExpr("*", f"point_no * _step / bandwidth - {centre} AS z")
        .selectExpr(
            *group_cols, "point_no", f"exp(-z * z / 2) * ({taylor_series}) AS _mass"
        )
    )


def box_fences(long_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute each group's `n`, quartiles and Tukey fences (1.5 * IQR beyond the quartiles)."""
    margin = f"{WHISKER_FACTOR}D * (q3 - q1)"
    quartiles_df = quantiles(long_df, by, QUARTILES)
    return materialise_stats(
        quartiles_df.selectExpr(
            "*", f"q1 - {margin} AS fence_low", f"q3 + {margin} AS fence_high"
        )
    )


def box_summary(
    long_df: DataFrame, by: Sequence[str], fences: DataFrame | None = None
) -> DataFrame:
    """Compute each group's quartiles, whiskers (the most extreme values within `box_fences`) and outlier count."""
    fences = box_fences(long_df, by) if fences is None else fences
    within_fences = "value BETWEEN fence_low AND fence_high"
    return (
        join_lookup(long_df.select(*quote_identifiers(by), "value"), fences, by)
        .groupBy(*quote_identifiers(by), "n", *QUARTILES)
        .agg(
            expr(f"min(if({within_fences}, value, NULL)) AS whisker_low"),
            expr(f"max(if({within_fences}, value, NULL)) AS whisker_high"),
            expr(f"count_if(NOT {within_fences}) AS n_outliers"),
        )
    )


def box_outliers(
    long_df: DataFrame, by: Sequence[str], fences: DataFrame | None = None
) -> DataFrame:
    """Return the rows outside their group's `box_fences`, adding the fences and a `side` column (low or high)."""
    fences = box_fences(long_df, by) if fences is None else fences
    outliers_df = join_lookup(
        long_df, fences, by, where=expr("value < fence_low OR value > fence_high")
    )
    return outliers_df.selectExpr(
        *quote_identifiers(long_df.columns),
        "fence_low",
        "fence_high",
        "if(value < fence_low, 'low', 'high') AS side",
    )


def scatter_points(df: DataFrame, key: str, x: str, y: str, label: str) -> DataFrame:
    """Select the key, coordinates and label, dropping rows with a missing coordinate or label."""
    return drop_missing(select_columns(df, [key, x, y, label]), x, y, label)


def scatter_matrix_points(
    df: DataFrame, key: str, names: Sequence[str], n: int = 2000, seed: int = SEED
) -> DataFrame:
    """Sample `n` rows for a scatter-plot matrix and return one point per sampled row and column pair."""
    panels = [
        struct(
            lit(x).alias("x_feature"),
            lit(y).alias("y_feature"),
            to_column(x).alias("x"),
            to_column(y).alias("y"),
        )
        for x, y in combinations(names, 2)
    ]
    sample_df = sample_rows(select_columns(df, [key, *names]), key, n, seed)
    return sample_df.select(quote_identifier(key), inline(array(*panels)))
