"""DuckDB reference SQL for the queries in `passengers`."""

from ledgerlens.functions.text import MISSING_TOKENS
from ledgerlens.plans.common_sql import (
    BOX_PLOT_AGGREGATES,
    PEARSON_AGGREGATES,
    kde_sql,
    repeat_template,
    finite_or_null_sql,
    histogram_sql,
    unpivot_sql,
    iqr_fences_sql,
)

_TRIMMED_CTES = f"""
passengers AS (SELECT * REPLACE ({finite_or_null_sql("age")} AS age, {finite_or_null_sql("fare")} AS fare) FROM passenger_records),
fence AS (
    SELECT quantile_cont(fare, 0.75) + 1.5 * (quantile_cont(fare, 0.75) - quantile_cont(fare, 0.25)) AS height
    FROM passengers),
trimmed AS MATERIALIZED (SELECT * FROM passengers WHERE fare <= (SELECT height FROM fence))"""

_ENCODED_CTES = f"""{_TRIMMED_CTES},
classes AS (
    SELECT pclass, row_number() OVER (ORDER BY min(passenger_id)) AS code
    FROM trimmed WHERE pclass IS NOT NULL GROUP BY pclass),
ports AS (SELECT DISTINCT embarked AS port FROM trimmed WHERE embarked IS NOT NULL),
filled AS (SELECT *, coalesce(age, median(age) OVER ()) AS known_age FROM trimmed),
encoded AS MATERIALIZED (
    SELECT *, lpad(bin(coalesce(code, 0)), (SELECT ceil(log2(count(*) + 1))::INT FROM classes), '0') AS pclass_bits,
           if(sex IS NULL, NULL, dense_rank() OVER (ORDER BY sex NULLS LAST) - 1)::INT AS sex_encoded,
           coalesce((SELECT string_agg(if(port = embarked, '1', '0'), '' ORDER BY port) FROM ports), '')
               AS port_flags,
           (known_age - avg(known_age) OVER ()) / coalesce(nullif(stddev_pop(known_age) OVER (), 0), 1)
               AS age_scaled,
           (fare - min(fare) OVER ()) / coalesce(nullif(max(fare) OVER () - min(fare) OVER (), 0), 1)
               AS fare_scaled,
           CASE WHEN fare > -1 THEN ln(1 + fare) END AS fare_log
    FROM filled LEFT JOIN classes USING (pclass))"""

_AGE_FARE_LONG_SQL = unpivot_sql("trimmed", ["age", "fare"])
_AUTO_BIN_COUNT_EXPR = """
    if(min(x) = max(x), 1, ceil(greatest(log2(count(*)) + 1, least(
        (max(x) - min(x)) * cbrt(count(*)) / nullif(2 * (quantile_cont(x, 0.75) - quantile_cont(x, 0.25)), 0),
        2 * sqrt(count(*))))))"""

PASSENGER_ENCODING = f"""
WITH {_ENCODED_CTES}
SELECT passenger_id, survived, pclass_bits, sib_sp, parch, sex_encoded, port_flags, age_scaled, fare_scaled,
       fare_log
FROM encoded"""

PASSENGER_KEY_FIGURES = f"""
WITH {_TRIMMED_CTES}
SELECT count(*) AS n_rows, avg(age) AS age_mean, median(age) AS age_median,
       (SELECT fare FROM passengers WHERE fare IS NOT NULL GROUP BY fare ORDER BY count(*) DESC, fare LIMIT 1)
           AS fare_mode,
       stddev_samp(fare) AS fare_std, var_samp(fare) AS fare_var, quantile_cont(fare, 0.25) AS fare_q1,
       median(fare) AS fare_median, quantile_cont(fare, 0.75) AS fare_q3,
       (SELECT height FROM fence) AS fare_fence, count(*) - (SELECT count(*) FROM trimmed) AS n_removed
FROM passengers"""

PASSENGER_FARE_BOX = f"""
WITH {_TRIMMED_CTES} SELECT {BOX_PLOT_AGGREGATES} FROM {iqr_fences_sql(unpivot_sql("passengers", ["fare"]), "variable")}"""

PASSENGER_AUTO_HISTOGRAMS = f"WITH {_TRIMMED_CTES} FROM ({histogram_sql(_AGE_FARE_LONG_SQL, 'variable', _AUTO_BIN_COUNT_EXPR)})"

PASSENGER_DENSITY_CURVES = f"""
WITH {_TRIMMED_CTES},
widths AS (
    SELECT variable, (max(x) - min(x)) / {_AUTO_BIN_COUNT_EXPR} AS width
    FROM {_AGE_FARE_LONG_SQL} WHERE x IS NOT NULL GROUP BY variable)
SELECT variable, point_no, x, density, density * n * width AS scaled_count
FROM ({kde_sql(_AGE_FARE_LONG_SQL, "variable", cut=0)}) JOIN widths USING (variable)"""

PASSENGER_SCATTER_POINTS = f"""
WITH {_TRIMMED_CTES}
SELECT passenger_id, age, fare, survived FROM trimmed WHERE age IS NOT NULL AND survived IS NOT NULL"""

_NUMERIC_COLUMNS = "passenger_id survived sib_sp parch sex_encoded age_scaled fare_scaled fare_log age fare".split()

PASSENGER_ENCODED_CORRELATIONS = f"""
WITH {_ENCODED_CTES},
cells AS (
    FROM {unpivot_sql("encoded", _NUMERIC_COLUMNS, keep="passenger_id AS id")}
    UNION ALL
    SELECT passenger_id, 'pclass_' || place, pclass_bits[place + 1]::DOUBLE
    FROM (SELECT *, unnest(range(length(pclass_bits))) AS place FROM encoded)
    UNION ALL
    SELECT passenger_id, 'port_' || port, (port IS NOT DISTINCT FROM embarked)::DOUBLE
    FROM (SELECT *, unnest((SELECT list(port) FROM ports)) AS port FROM encoded))
SELECT col_a, col_b, {PEARSON_AGGREGATES}
FROM cells AS one (id, col_a, a) JOIN cells AS other (id, col_b, b) USING (id) GROUP BY col_a, col_b"""

TICKET_LABEL_CODES = """
SELECT passenger_id, ticket,
       if(ticket IS NULL, NULL, dense_rank() OVER (ORDER BY ticket NULLS LAST) - 1) AS ticket_code
FROM passenger_records"""

_STRING_COLUMNS = ("full_name", "sex", "ticket", "cabin", "embarked")

PASSENGERS_AFTER_CSV = f"""
WITH {_TRIMMED_CTES}
SELECT * REPLACE ({repeat_template(f"if({{c}} IN {MISSING_TOKENS}, NULL, {{c}}) AS {{c}}", _STRING_COLUMNS)}) FROM passengers"""
