"""DuckDB reference SQL for the exact queries in `panel` and `neighbours`.

Nearest neighbours are found by brute force, so these queries are only suitable for small tables.
"""

from ledgerlens.plans.common_sql import (
    repeat_template,
    finite_or_null_sql,
    unpivot_sql,
    robust_scale_sql,
)
from ledgerlens.plans.panel import CASE_FEATURES, FEATURES
from ledgerlens.sources.schemas import CASE_MEASURES, MEASURES

_PANEL_CTES = f"""
panel AS MATERIALIZED (
    SELECT row_id, anio, unidad, {repeat_template(finite_or_null_sql("{c}") + " AS {c}", MEASURES)}, label,
           coalesce(['test', 'valid'][dense_rank() OVER (ORDER BY anio DESC)], 'train') AS split
    FROM unit_years),
cells AS MATERIALIZED {unpivot_sql("panel", MEASURES, keep="row_id, split", name="measure")}"""

_TENSION_SIGNAL_EXPR = (
    "(coalesce(cfo < 0, false)::INT + coalesce(liquidez < 1, false)::INT)"
)

_DERIVED_FEATURE_EXPRS = f"""
    {finite_or_null_sql("cfo / ingresos_totales")} AS cfo_ratio, {finite_or_null_sql("liquidez * dias_efectivo")} AS liquidez_x_dias,
    {_TENSION_SIGNAL_EXPR} AS tension_signal, 1 - hhi_fuentes AS diversificacion,
    participacion_servicios + participacion_matriculas AS participacion_propia,
    CASE WHEN ingresos_totales > -1 THEN ln(1 + ingresos_totales) END AS log_ingresos,
    CASE WHEN gastos_personal > -1 THEN ln(1 + gastos_personal) END AS log_gastos_personal"""


def _build_imputation_ctes(donor_filter: str, scale_template: str) -> str:
    shared_count_expr = repeat_template(
        "(a.{c} + b.{c} IS NOT NULL)::INT", MEASURES, " + "
    )
    squared_distance_expr = repeat_template(
        f"coalesce(pow((a.{{c}} - b.{{c}}) / {scale_template}, 2), 0)", MEASURES, " + "
    )
    return f"""{_PANEL_CTES},
gaps AS (SELECT row_id, measure FROM cells WHERE x IS NULL),
pairs AS (
    SELECT a.row_id, b.row_id AS donor_id, {shared_count_expr} AS n_shared, sqrt(12 / n_shared * ({squared_distance_expr})) AS distance
    FROM (FROM panel SEMI JOIN gaps USING (row_id)) a JOIN (FROM panel WHERE {donor_filter}) b ON a.row_id <> b.row_id),
donors AS MATERIALIZED (
    SELECT gaps.row_id, gaps.measure,
           (row_number() OVER (PARTITION BY gaps.row_id, gaps.measure ORDER BY distance, donor_id))::INT
               AS donor_rank,
           donor_id, distance, x AS donor_value, n_shared
    FROM gaps JOIN pairs USING (row_id) JOIN cells ON cells.row_id = donor_id AND cells.measure = gaps.measure
    WHERE x IS NOT NULL AND n_shared > 0 QUALIFY donor_rank <= 5),
means AS (SELECT measure, avg(x) FILTER ({donor_filter}) AS mean FROM cells GROUP BY measure),
fills AS (
    SELECT row_id, measure, coalesce(avg(donor_value ORDER BY donor_rank), max(mean)) AS filled_value,
           count(donor_id)::INT AS n_donors
    FROM gaps JOIN means USING (measure) LEFT JOIN donors USING (row_id, measure) GROUP BY row_id, measure)"""


_IMPUTED_CTES = f"""{_build_imputation_ctes("true", "1")},
imputed AS MATERIALIZED (
    SELECT row_id, anio, unidad,
           {repeat_template("coalesce(max(panel.{c}), max(filled_value) FILTER (measure = '{c}')) AS {c}", MEASURES)},
           label, count(filled_value)::INT AS n_filled, split
    FROM panel LEFT JOIN fills USING (row_id) GROUP BY row_id, anio, unidad, label, split)"""

_ROBUST_SCALE_TEMPLATE = robust_scale_sql("f.{c}::DOUBLE", "split = 'train'")

_FEATURE_MATRIX_CTES = f"""{_IMPUTED_CTES},
matrix AS MATERIALIZED (
    SELECT row_id, anio, unidad, split, if(label IN (0, 1), label, NULL) AS label,
           {repeat_template(f"coalesce({_ROBUST_SCALE_TEMPLATE}, 0) AS {{c}}", FEATURES)}
    FROM (SELECT *, {_DERIVED_FEATURE_EXPRS} FROM imputed) f)"""

_NEAREST_NEIGHBOURS_CTES = f"""{_FEATURE_MATRIX_CTES},
distances AS (
    SELECT a.row_id, b.row_id AS neighbour_id, b.label AS neighbour_label,
           sqrt({repeat_template("pow(a.{c} - b.{c}, 2)", FEATURES, " + ")}) AS distance
    FROM matrix a JOIN matrix b ON b.split = 'train' AND b.label IS NOT NULL),
nearest AS (
    SELECT row_id, (row_number() OVER (PARTITION BY row_id ORDER BY distance, neighbour_id))::INT AS neighbour_rank,
           neighbour_id, neighbour_label, distance
    FROM distances QUALIFY neighbour_rank <= 5)"""

KNN_IMPUTE = f"WITH {_IMPUTED_CTES} SELECT * EXCLUDE (split) FROM imputed"

KNN_IMPUTE_DONORS = f"WITH {_IMPUTED_CTES} FROM donors"

KNN_IMPUTE_AUDIT = f"""
WITH {_IMPUTED_CTES}
SELECT measure, count(filled_value) AS n_filled, count(*) - count(coalesce(x, filled_value)) AS n_left,
       avg(x) AS mean_before, avg(coalesce(x, filled_value)) AS mean_after
FROM cells LEFT JOIN fills USING (row_id, measure) GROUP BY measure HAVING count(x) < count(*)"""

_TRAIN_IQR_TEMPLATE = """(SELECT coalesce(nullif(quantile_cont({c}, 0.75) - quantile_cont({c}, 0.25), 0), 1)
                    FROM panel WHERE split = 'train')"""

KNN_IMPUTE_TRAIN_ONLY = f"""WITH {_build_imputation_ctes("split = 'train'", _TRAIN_IQR_TEMPLATE)} FROM fills"""

RISK_FEATURE_MATRIX = f"WITH {_FEATURE_MATRIX_CTES} FROM matrix"

NEAREST_TRAIN_NEIGHBOURS = f"WITH {_NEAREST_NEIGHBOURS_CTES} FROM nearest"

KNN_VOTE_SCORES = f"""
WITH {_NEAREST_NEIGHBOURS_CTES},
weighted AS (
    SELECT *, if(min(distance) OVER (PARTITION BY row_id) = 0, (distance = 0)::DOUBLE, 1 / distance) AS weight
    FROM nearest)
SELECT row_id, split, label, sum(weight * neighbour_label) / sum(weight) AS prob, (prob >= 0.5)::INT AS pred
FROM matrix LEFT JOIN weighted USING (row_id) GROUP BY row_id, split, label"""

RISK_DERIVED_FEATURES = (
    f"WITH {_PANEL_CTES} SELECT row_id, {_DERIVED_FEATURE_EXPRS} FROM panel"
)

RISK_CASES_MATRIX = f"""
WITH cases AS (SELECT case_id, label, {repeat_template(finite_or_null_sql("{c}") + " AS {c}", CASE_MEASURES)} FROM risk_cases)
SELECT case_id, label, {repeat_template(robust_scale_sql("f.{c}::DOUBLE") + " AS {c}", CASE_FEATURES)}
FROM (SELECT *, {_TENSION_SIGNAL_EXPR} AS tension_signal, 1 - hhi_fuentes AS diversificacion FROM cases) f"""

SCALERS_FIT_ON_TRAIN = f"""
WITH {_PANEL_CTES},
fitted AS (
    SELECT measure, avg(x) AS mean, stddev_pop(x) AS deviation, min(x) AS lo, max(x) - min(x) AS extent,
           median(x) AS middle, quantile_cont(x, 0.75) - quantile_cont(x, 0.25) AS spread
    FROM cells WHERE split = 'train' GROUP BY measure)
SELECT row_id, measure, (x - mean) / if(deviation = 0, 1, deviation) AS standard_scaled,
       (x - lo) / if(extent = 0, 1, extent) AS minmax_scaled, (x - middle) / if(spread = 0, 1, spread) AS robust_scaled
FROM cells LEFT JOIN fitted USING (measure)"""

SPLIT_PREVALENCE = f"""
WITH {_PANEL_CTES}
SELECT split, min(anio) AS first_year, max(anio) AS last_year, count(*) AS n,
       count(*) FILTER (label IN (0, 1)) AS n_labelled, count(*) FILTER (label = 1) AS n_positive,
       n_positive / nullif(n_labelled, 0) AS prevalencia
FROM panel GROUP BY split"""

STRATIFIED_FOLDS = f"""
WITH {_PANEL_CTES},
train AS (
    SELECT row_id, label, min(row_id) OVER (PARTITION BY label) AS first_of_class,
           row_number() OVER (PARTITION BY label ORDER BY row_id) AS place,
           count(*) OVER () / (count(DISTINCT label) OVER () * count(*) OVER (PARTITION BY label)) AS weight
    FROM panel WHERE split = 'train' AND label IN (0, 1)),
dealt AS (SELECT label, ((row_number() OVER (ORDER BY first_of_class, row_id) - 1) % 3)::INT AS fold FROM train),
seats AS (SELECT *, row_number() OVER (PARTITION BY label ORDER BY fold) AS place FROM dealt)
SELECT row_id, label, fold, weight FROM train JOIN seats USING (label, place)"""
