"""DuckDB reference SQL for the exact (non-approximate) queries in `company_profile`."""

from ledgerlens.plans.common_sql import (
    BOX_PLOT_AGGREGATES,
    repeat_template,
    histogram_sql,
    unpivot_sql,
    pairwise_correlations_sql,
    summary,
    iqr_fences_sql,
)
from ledgerlens.plans.filings_sql import CLEAN_FILINGS_CTE
from ledgerlens.sources.schemas import AMOUNT_COLUMNS, FILING_HEADERS

COMPANY_SUMMARY = (
    f"WITH {CLEAN_FILINGS_CTE} {summary('clean', [*AMOUNT_COLUMNS, 'anio_corte'])}"
)

_VALUE_COUNTS_TEMPLATE = """
    SELECT '{c}' AS variable, {c} AS category, count(*) AS n,
           row_number() OVER (ORDER BY count(*) DESC, {c}) AS sort_position
    FROM clean WHERE {c} IS NOT NULL GROUP BY {c}"""

FILINGS_VALUE_COUNTS = f"""
WITH {CLEAN_FILINGS_CTE}
{repeat_template(_VALUE_COUNTS_TEMPLATE, ["macrosector", "ciiu"], " UNION ALL ")}
UNION ALL
SELECT 'anio_corte', anio_corte::VARCHAR, count(*), row_number() OVER (ORDER BY anio_corte)
FROM clean WHERE anio_corte IS NOT NULL GROUP BY anio_corte"""

_DISTINCT_COUNT_TEMPLATE = "SELECT '{c}' AS variable, count({c}) AS n, count(DISTINCT {c}) AS n_distinct FROM clean"

FILINGS_DISTINCT_COUNTS = f"""
WITH {CLEAN_FILINGS_CTE} {repeat_template(_DISTINCT_COUNT_TEMPLATE, [name for name in FILING_HEADERS if name not in AMOUNT_COLUMNS], " UNION ALL ")}"""

FILINGS_LOG_HISTOGRAMS = f"""
WITH {CLEAN_FILINGS_CTE}, logs AS (SELECT variable, ln(1 + x) AS x FROM {unpivot_sql("clean", AMOUNT_COLUMNS)} WHERE x > 0)
SELECT * EXCLUDE (n_bins) FROM ({histogram_sql("logs", "variable", 60)})"""

FILINGS_CORRELATIONS = (
    f"WITH {CLEAN_FILINGS_CTE} {pairwise_correlations_sql('clean', AMOUNT_COLUMNS)}"
)

FILINGS_MEDIAN_TREND = f"""
WITH {CLEAN_FILINGS_CTE}
SELECT anio_corte, count(*) AS n_filings, median(total_activos) AS median_activos,
       median(total_pasivos) AS median_pasivos, median(total_patrimonio) AS median_patrimonio
FROM clean WHERE anio_corte IS NOT NULL GROUP BY anio_corte"""

_DEBT_RATIO_CTE = """debt AS (
    SELECT filing_id, ciiu, macrosector, total_pasivos / total_activos AS x
    FROM clean WHERE total_activos > 0 AND total_pasivos / total_activos BETWEEN 0 AND 5)"""

SECTOR_DEBT_BOXES = f"""
WITH {CLEAN_FILINGS_CTE}, {_DEBT_RATIO_CTE},
sectors AS (
    SELECT macrosector, median(total_pasivos) AS median_pasivos,
           (row_number() OVER (ORDER BY median(total_pasivos) DESC NULLS LAST, macrosector))::INT AS sector_rank
    FROM clean WHERE macrosector IS NOT NULL GROUP BY macrosector)
SELECT macrosector, sector_rank, median_pasivos, {BOX_PLOT_AGGREGATES}
FROM sectors LEFT JOIN {iqr_fences_sql("debt", "macrosector")} USING (macrosector)
GROUP BY macrosector, sector_rank, median_pasivos"""

INDUSTRY_MEDIAN_RANKING = f"""
WITH {CLEAN_FILINGS_CTE}
SELECT ciiu, count(*) AS n_filings, count(total_pasivos) AS n_values, median(total_pasivos) AS median_pasivos,
       (row_number() OVER (ORDER BY round(median(total_pasivos), 6) DESC NULLS LAST, ciiu))::INT AS industry_rank
FROM clean WHERE ciiu IS NOT NULL GROUP BY ciiu"""

INDUSTRY_DEBT_OUTLIERS = f"""
WITH {CLEAN_FILINGS_CTE}, {_DEBT_RATIO_CTE}
SELECT filing_id, ciiu, x AS debt_ratio, fence_low, fence_high, if(x < fence_low, 'low', 'high') AS side
FROM {iqr_fences_sql("debt", "ciiu")} WHERE x NOT BETWEEN fence_low AND fence_high"""
