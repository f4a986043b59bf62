"""DuckDB reference SQL for the queries in `inventory`."""

from ledgerlens.plans.common_sql import repeat_template

_TABLE_NAMES = ("company_filings", "passenger_records", "unit_years", "risk_cases")

_MISSING_COUNTS_TEMPLATE = """
    SELECT '{c}' AS table_name, column_name, n_missing, (SELECT count(*) FROM {c}) AS n_rows
    FROM (SELECT count(CASE WHEN COLUMNS(*) IS NULL THEN 1
                            WHEN typeof(COLUMNS(*)) = 'DOUBLE' AND COLUMNS(*)::VARCHAR SIMILAR TO '-?(nan|inf)' THEN 1
                       END) AS "\\0"
          FROM {c})
    UNPIVOT (n_missing FOR column_name IN (COLUMNS(*)))"""

TABLE_MISSING_COUNTS = f"""
SELECT table_name, column_name, ordinal_position::INT AS column_no, n_rows,
       (count(*) OVER own_table)::INT AS n_columns, n_missing, (sum(n_missing) OVER own_table)::BIGINT AS table_missing
FROM ({repeat_template(_MISSING_COUNTS_TEMPLATE, _TABLE_NAMES, " UNION ALL ")}) JOIN information_schema.columns USING (table_name, column_name)
WINDOW own_table AS (PARTITION BY table_name)"""

TABLE_SHAPES = f"""
SELECT table_name, n_rows, n_columns, string_agg(column_name, '|' ORDER BY column_no) AS column_names
FROM ({TABLE_MISSING_COUNTS}) GROUP BY table_name, n_rows, n_columns"""
