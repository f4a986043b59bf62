"""Shared SQL fragments in the DuckDB dialect.

Helpers that take `relation` expect it to have the `group_by` columns and a numeric column `x`.
"""

from collections.abc import Iterable, Sequence


def repeat_template(template: str, names: Iterable[str], separator: str = ", ") -> str:
    """Substitute each name for `{c}` in the template and join the results."""
    return separator.join(template.replace("{c}", name) for name in names)


def finite_or_null_sql(expr: str) -> str:
    return f"CASE WHEN isfinite({expr}) THEN {expr} END"


def unpivot_sql(
    table: str, columns: Sequence[str], keep: str = "", name: str = "variable"
) -> str:
    template = f"SELECT {keep + ', ' if keep else ''}'{{c}}' AS {name}, {finite_or_null_sql('{c}::DOUBLE')} AS x FROM {table}"
    return f"({repeat_template(template, columns, ' UNION ALL ')})"


def robust_scale_sql(expr: str, fit_condition: str = "true") -> str:
    def quantile(p: float) -> str:
        return f"quantile_cont({expr}, {p}::DOUBLE) FILTER ({fit_condition}) OVER ()"

    return f"({expr} - {quantile(0.5)}) / coalesce(nullif({quantile(0.75)} - {quantile(0.25)}, 0), 1)"


_SUMMARY_STATS_SQL = """
    count(x) AS n, count(*) - count(x) AS n_missing, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min_value,
    quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3,
    max(x) AS max_value"""


def summary(table: str, columns: Sequence[str]) -> str:
    template = f"SELECT '{{c}}' AS variable, {_SUMMARY_STATS_SQL} FROM (SELECT {finite_or_null_sql('{c}::DOUBLE')} AS x FROM {table})"
    return repeat_template(template, columns, " UNION ALL ")


def histogram_sql(relation: str, group_by: str, bins: str | int) -> str:
    return f"""
        WITH edges AS (
            SELECT {group_by}, ({bins})::INT AS n_bins,
                   min(x) - if(min(x) = max(x), 0.5, 0) AS lo, max(x) + if(min(x) = max(x), 0.5, 0) AS hi
            FROM {relation} WHERE x IS NOT NULL GROUP BY {group_by}),
        hits AS (
            SELECT {group_by}, least(floor((x - lo) * n_bins / (hi - lo)), n_bins - 1)::INT AS bin, count(*) AS n
            FROM {relation} JOIN edges USING ({group_by}) WHERE x IS NOT NULL GROUP BY ALL)
        SELECT {group_by}, n_bins, bin, lo + (hi - lo) * bin / n_bins AS bin_low,
               lo + (hi - lo) * (bin + 1) / n_bins AS bin_high, coalesce(n, 0) AS n
        FROM (SELECT *, unnest(range(n_bins))::INT AS bin FROM edges) LEFT JOIN hits USING ({group_by}, bin)"""


def kde_sql(relation: str, group_by: str, cut: int) -> str:
    return f"""
        WITH spread AS (
            SELECT {group_by}, count(x) AS n, stddev_samp(x) * pow(count(x), -0.2) AS h, min(x) AS lo, max(x) AS hi
            FROM {relation} GROUP BY {group_by} HAVING min(x) < max(x)),
        grid AS (
            SELECT *, lo - {cut} * h + point_no * (hi - lo + 2 * {cut} * h) / 199 AS grid_x
            FROM (SELECT *, unnest(range(200))::INT AS point_no FROM spread)),
        estimate AS (
            SELECT {group_by}, point_no, grid_x, h, n,
                   avg(exp(-pow((grid_x - x) / h, 2) / 2)) / (h * sqrt(2 * pi())) AS height
            FROM grid JOIN {relation} USING ({group_by}) GROUP BY {group_by}, point_no, grid_x, h, n)
        SELECT {group_by}, point_no, grid_x AS x, if(height < 1e-12, 0, height) AS density, h AS bandwidth, n
        FROM estimate"""


def iqr_fences_sql(relation: str, group_by: str) -> str:
    return f"""(
        SELECT *, q1 - 1.5 * (q3 - q1) AS fence_low, q3 + 1.5 * (q3 - q1) AS fence_high
        FROM {relation} JOIN (SELECT {group_by}, {_SUMMARY_STATS_SQL} FROM {relation} GROUP BY {group_by}) USING ({group_by})
        WHERE x IS NOT NULL)"""


BOX_PLOT_AGGREGATES = """
    count(x) AS n, max(q1) AS q1, max(median) AS median, max(q3) AS q3,
    min(x) FILTER (x >= fence_low) AS whisker_low, max(x) FILTER (x <= fence_high) AS whisker_high,
    count(*) FILTER (x NOT BETWEEN fence_low AND fence_high) AS n_outliers"""

PEARSON_AGGREGATES = """
    count(a + b) AS n,
    CASE WHEN min(a + 0 * b) < max(a + 0 * b) AND min(b + 0 * a) < max(b + 0 * a) THEN corr(a, b) END AS corr"""


def correlations(table: str, pairs: Iterable[tuple[str, str]]) -> str:
    return " UNION ALL ".join(
        f"""SELECT '{a}' AS col_a, '{b}' AS col_b, {PEARSON_AGGREGATES}
            FROM (SELECT {finite_or_null_sql(a + "::DOUBLE")} AS a, {finite_or_null_sql(b + "::DOUBLE")} AS b FROM {table})"""
        for a, b in pairs
    )


def pairwise_correlations_sql(table: str, columns: Sequence[str]) -> str:
    return correlations(
        table, ((a, b) for i, a in enumerate(columns) for b in columns[:i])
    )
