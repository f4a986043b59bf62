"""DuckDB reference queries for the expected output of the streaming jobs once all input has been processed."""

from ledgerlens.functions.finance import RATIOS
from ledgerlens.plans.common_sql import repeat_template, unpivot_sql
from ledgerlens.plans.filings_sql import CLEAN_FILINGS_CTE, FILINGS_UNREADABLE_CELLS
from ledgerlens.plans.leverage_sql import PREPARED_LEVERAGE_CTES
from ledgerlens.plans.scores_sql import (
    LOSS_AGGREGATES,
    VALID_SCORE_FILTER,
    confusion_matrix_sql,
)
from ledgerlens.sources.schemas import AMOUNT_COLUMNS

ACCEPTED_FILINGS = f"WITH {CLEAN_FILINGS_CTE} FROM clean ANTI JOIN ({FILINGS_UNREADABLE_CELLS}) USING (filing_id)"

LATEST_FILINGS = f"""
WITH {CLEAN_FILINGS_CTE}
SELECT nit, anio_corte, filing_id, filed_at, razon_social, ciiu, macrosector, {repeat_template("{c}", AMOUNT_COLUMNS)}
FROM clean WHERE nit IS NOT NULL AND anio_corte IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY nit, anio_corte ORDER BY filed_at DESC, filing_id DESC) = 1"""

LEVERAGE_STATUSES = f"""
WITH {PREPARED_LEVERAGE_CTES}
SELECT filing_id,
       CASE WHEN NOT coalesce(r.total_activos > 0, false) THEN 'bad_assets'
            WHEN {repeat_template("r.{c} IS NULL", RATIOS, " OR ")} THEN 'incomplete'
            WHEN prepared.filing_id IS NULL THEN 'outlier' ELSE 'kept' END AS status,
       {repeat_template("{c}_lm", RATIOS)}
FROM ratios r LEFT JOIN prepared USING (filing_id)"""

INDUSTRY_MOMENTS = f"""
WITH {CLEAN_FILINGS_CTE}
SELECT ciiu, variable, count(x) AS n, count(*) - count(x) AS n_missing, avg(x) AS mean, stddev_samp(x) AS std,
       var_samp(x) AS variance, min(x) AS min_value, max(x) AS max_value
FROM {unpivot_sql("clean", AMOUNT_COLUMNS, keep="ciiu")} WHERE ciiu IS NOT NULL GROUP BY ciiu, variable"""

DAILY_SCORE_QUALITY = f"""
WITH scores AS (
    SELECT modelo, scored_at::DATE AS score_date,
           if(is_usable, y_true, NULL) AS y_true, if(is_usable, prob, NULL) AS prob
    FROM (SELECT DISTINCT ON (score_id) *, {VALID_SCORE_FILTER} AS is_usable FROM model_scores))
SELECT modelo, score_date, count(prob) AS n, count(*) - count(prob) AS n_unusable, {confusion_matrix_sql("prob >= 0.5")}, {LOSS_AGGREGATES}
FROM scores GROUP BY modelo, score_date"""
