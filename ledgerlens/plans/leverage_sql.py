"""DuckDB reference SQL for the exact (non-approximate) queries in `leverage` and `leverage_profile`."""

from ledgerlens.functions.finance import RATIOS
from ledgerlens.plans.common_sql import (
    kde_sql,
    repeat_template,
    finite_or_null_sql,
    histogram_sql,
    unpivot_sql,
    pairwise_correlations_sql,
    robust_scale_sql,
    summary,
)
from ledgerlens.plans.filings_sql import CLEAN_FILINGS_CTE

_FEATURES = [f"{ratio}_lm" for ratio in RATIOS]

_RATIOS_CTES = f"""{CLEAN_FILINGS_CTE},
quotients AS (
    SELECT *, total_pasivos / (total_activos + 1e-9) AS deuda_activos,
           total_pasivos / (abs(total_patrimonio) + 1e-9) AS deuda_patrimonio,
           total_activos / (abs(total_patrimonio) + 1e-9) AS multiplicador_cap,
           ingresos_operacionales / (total_pasivos + 1e-9) AS cobertura_ingresos,
           ganancia_perdida / (abs(ingresos_operacionales) + 1e-9) AS margen_neto,
           ganancia_perdida / (total_activos + 1e-9) AS roa,
           ganancia_perdida / (abs(total_patrimonio) + 1e-9) AS roe
    FROM clean),
ratios AS (SELECT * REPLACE ({repeat_template(finite_or_null_sql("{c}") + " AS {c}", RATIOS)}) FROM quotients)"""

_PERCENTILES_TEMPLATE = (
    "quantile_cont({c}, [0.01, 0.99]::DOUBLE[]) FILTER (is_fitted) OVER () AS {c}_p"
)
_FENCES_TEMPLATE = "{c}_p[1] - 5 * ({c}_p[2] - {c}_p[1]) AS {c}_low, {c}_p[2] + 5 * ({c}_p[2] - {c}_p[1]) AS {c}_high"
_WITHIN_FENCES_TEMPLATE = "{c} BETWEEN {c}_low AND {c}_high"


def _build_preprocessing_ctes(fit_condition: str) -> str:
    return f"""{_RATIOS_CTES},
with_assets AS (SELECT *, {fit_condition} AS is_fitted FROM ratios WHERE total_activos > 0),
fenced AS MATERIALIZED (
    SELECT *, {repeat_template(_FENCES_TEMPLATE, RATIOS)} FROM (SELECT *, {repeat_template(_PERCENTILES_TEMPLATE, RATIOS)} FROM with_assets)),
prepared AS MATERIALIZED (
    SELECT *, {repeat_template(robust_scale_sql("sign({c}) * ln(1 + abs({c}))", "is_fitted") + " AS {c}_lm", RATIOS)}
    FROM fenced WHERE {repeat_template(_WITHIN_FENCES_TEMPLATE, RATIOS, " AND ")})"""


PREPARED_LEVERAGE_CTES = _build_preprocessing_ctes("true")

LEVERAGE_RATIOS = f"WITH {_RATIOS_CTES} SELECT filing_id, {repeat_template('{c}', RATIOS)} FROM ratios"

LEVERAGE_DATASET = f"""
WITH {PREPARED_LEVERAGE_CTES}
SELECT filing_id, nit, razon_social, macrosector, region, anio_corte, {repeat_template("{c}", [*RATIOS, *_FEATURES])}
FROM prepared"""

LEVERAGE_RATIO_SUMMARY = f"""
WITH {_RATIOS_CTES}
SELECT variable AS ratio, n, mean, std, min_value, median, max_value FROM ({summary("ratios", RATIOS)})"""

_FENCE_AUDIT_SQL = " UNION ALL ".join(
    f"""SELECT {i + 2}, '{ratio}', max({ratio}_low), max({ratio}_high),
               count(*) FILTER ({repeat_template(_WITHIN_FENCES_TEMPLATE, RATIOS[:i], " AND ") or "true"}),
               count(*) FILTER ({repeat_template(_WITHIN_FENCES_TEMPLATE, RATIOS[: i + 1], " AND ")})
        FROM fenced""" for i, ratio in enumerate(RATIOS)
)

LEVERAGE_FILTER_AUDIT = f"""
WITH {PREPARED_LEVERAGE_CTES}
SELECT *, n_in - n_kept AS n_removed FROM (
    SELECT 1 AS step, 'total_activos' AS rule_name, NULL::DOUBLE AS fence_low, NULL::DOUBLE AS fence_high,
           count(*) AS n_in, count(*) FILTER (total_activos > 0) AS n_kept
    FROM ratios
    UNION ALL {_FENCE_AUDIT_SQL})"""

LEVERAGE_MEDIAN_FILL = f"""
WITH {_RATIOS_CTES}
SELECT filing_id, {repeat_template("coalesce(r.{c}, median(r.{c}) OVER ()) AS {c}", RATIOS)},
       {repeat_template("(r.{c} IS NULL AND count(r.{c}) OVER () > 0)::INT", RATIOS, " + ")} AS n_filled
FROM ratios r WHERE total_activos > 0"""

LEVERAGE_OF_LATEST_YEAR = f"""
WITH {_build_preprocessing_ctes("anio_corte < max(anio_corte) OVER ()")}
SELECT filing_id, anio_corte, {repeat_template("{c}", _FEATURES)} FROM prepared
WHERE anio_corte = (SELECT max(anio_corte) FROM with_assets) AND EXISTS (FROM prepared WHERE is_fitted)"""

LEVERAGE_FEATURE_HISTOGRAMS = f"""
WITH {PREPARED_LEVERAGE_CTES}
SELECT * EXCLUDE (n_bins) FROM ({histogram_sql(unpivot_sql("prepared", _FEATURES, name="feature"), "feature", 60)})"""

LEVERAGE_FEATURE_CORRELATIONS = (
    f"WITH {PREPARED_LEVERAGE_CTES} {pairwise_correlations_sql('prepared', _FEATURES)}"
)

LEVERAGE_FEATURE_DENSITY = f"""
WITH {PREPARED_LEVERAGE_CTES}
SELECT * EXCLUDE (n) FROM ({kde_sql(unpivot_sql("prepared", _FEATURES[:4], name="feature"), "feature", cut=3)})"""
