"""DuckDB reference SQL for the queries in `risk_profile`."""

from ledgerlens.plans.common_sql import (
    BOX_PLOT_AGGREGATES,
    correlations,
    histogram_sql,
    unpivot_sql,
    pairwise_correlations_sql,
    summary,
    iqr_fences_sql,
)
from ledgerlens.plans.risk_profile import (
    PANEL_BOX_PLOT_COLUMNS,
    PANEL_HISTOGRAM_COLUMNS,
)
from ledgerlens.sources.schemas import CASE_MEASURES, MEASURES

_LABELLED_CTES = """
cases AS (FROM risk_cases WHERE label IN (0, 1)), panel AS (FROM unit_years WHERE label IN (0, 1))"""

RISK_SUMMARY = f"""
SELECT 'risk_cases' AS dataset, * FROM ({summary("risk_cases", [*CASE_MEASURES, "label"])})
UNION ALL
SELECT 'unit_years', * FROM ({summary("unit_years", ["anio", *MEASURES, "label"])})"""

RISK_ROW_COUNTS = """
WITH cells AS (
    SELECT 'risk_cases' AS dataset, 'label' AS variable, label AS x FROM risk_cases
    UNION ALL SELECT 'unit_years', 'label', label FROM unit_years
    UNION ALL SELECT 'unit_years', 'anio', anio FROM unit_years)
SELECT dataset, variable, x::VARCHAR AS category, count(*) AS n,
       row_number() OVER (PARTITION BY dataset, variable ORDER BY if(variable = 'anio', x, -count(*)), x::VARCHAR)
           AS sort_position
FROM cells WHERE x IS NOT NULL GROUP BY dataset, variable, x"""

RISK_CLASS_HISTOGRAMS = f"""
WITH {_LABELLED_CTES}
SELECT 'risk_cases' AS dataset, * EXCLUDE (n_bins)
FROM ({histogram_sql(unpivot_sql("cases", CASE_MEASURES, keep="label"), "variable, label", 20)})
UNION ALL
SELECT 'unit_years', * EXCLUDE (n_bins)
FROM ({histogram_sql(unpivot_sql("panel", PANEL_HISTOGRAM_COLUMNS, keep="label"), "variable, label", 12)})"""

RISK_CLASS_BOXES = f"""
WITH {_LABELLED_CTES}
SELECT variable, label, {BOX_PLOT_AGGREGATES}
FROM {iqr_fences_sql(unpivot_sql("panel", PANEL_BOX_PLOT_COLUMNS, keep="label"), "variable, label")} GROUP BY variable, label"""

RISK_CASES_CORRELATIONS = pairwise_correlations_sql(
    "risk_cases", [*CASE_MEASURES, "label"]
)

RISK_LABEL_CORRELATIONS = f"""
SELECT col_a AS variable, n, corr, CASE WHEN corr < 0 THEN 'protective' WHEN corr > 0 THEN 'risk' END AS effect,
       (row_number() OVER (ORDER BY corr NULLS LAST, col_a))::INT AS sort_position
FROM ({correlations("unit_years", [(name, "label") for name in ("anio", *MEASURES)])})"""
