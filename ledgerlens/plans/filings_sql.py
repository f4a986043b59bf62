"""DuckDB reference SQL for the queries in `filings`."""

from ledgerlens.plans.common_sql import repeat_template
from ledgerlens.sources.schemas import AMOUNT_COLUMNS

DECIMAL_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"


def _trim_sql(expr: str) -> str:
    return rf"regexp_replace({expr}, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')"


_AMOUNT_TEXT = _trim_sql("translate({c}, '$,', '')")
_PARSE_AMOUNT_TEMPLATE = f"""CASE WHEN regexp_full_match({_AMOUNT_TEXT}, '{DECIMAL_PATTERN}')
                    AND isfinite(TRY_CAST({_AMOUNT_TEXT} AS DOUBLE)) THEN {_AMOUNT_TEXT}::DOUBLE END"""
_YEAR_TEXT = _trim_sql("replace(anio_corte, ',', '')")
_PARSE_YEAR_EXPR = f"CASE WHEN regexp_full_match({_YEAR_TEXT}, '[0-9]{{1,9}}') THEN {_YEAR_TEXT}::INT END"

CLEANED_COLUMNS = f"""* REPLACE (
    nullif({_trim_sql("replace(nit, ',', '')")}, '') AS nit,
    {repeat_template(_PARSE_AMOUNT_TEMPLATE + " AS {c}", AMOUNT_COLUMNS)},
    {_PARSE_YEAR_EXPR} AS anio_corte)"""

CLEAN_FILINGS_CTE = (
    f"clean AS MATERIALIZED (SELECT {CLEANED_COLUMNS} FROM company_filings)"
)

FILINGS_CLEAN = f"WITH {CLEAN_FILINGS_CTE} SELECT * EXCLUDE (filed_at) FROM clean"

_NON_NULL_CELLS_TEMPLATE = "SELECT filing_id, '{c}' AS column_name, {c} AS raw_value FROM company_filings WHERE {c} IS NOT NULL"

FILINGS_UNREADABLE_CELLS = f"""
{repeat_template(f"{_NON_NULL_CELLS_TEMPLATE} AND {_PARSE_AMOUNT_TEMPLATE} IS NULL", AMOUNT_COLUMNS, " UNION ALL ")}
UNION ALL {repeat_template(_NON_NULL_CELLS_TEMPLATE, ["anio_corte"])} AND {_PARSE_YEAR_EXPR} IS NULL"""

FILINGS_SORTED_EXPORT = f"""
WITH {CLEAN_FILINGS_CTE}
SELECT filing_id, row_number() OVER (ORDER BY ingresos_operacionales DESC NULLS LAST, filing_id) AS sort_position,
       nit, razon_social, anio_corte, ingresos_operacionales
FROM clean"""

INDUSTRY_TOP_FILINGS = f"""
WITH {CLEAN_FILINGS_CTE}
SELECT ciiu, anio_corte,
       (row_number() OVER (PARTITION BY ciiu, anio_corte ORDER BY ingresos_operacionales DESC, filing_id))::INT
           AS revenue_rank,
       filing_id, nit, razon_social, ingresos_operacionales
FROM clean WHERE ciiu IS NOT NULL AND anio_corte IS NOT NULL AND ingresos_operacionales IS NOT NULL
QUALIFY revenue_rank <= 10"""

INDUSTRY_BINARY_CODES = """
WITH codes AS (
    SELECT ciiu, row_number() OVER (ORDER BY min(filing_id)) AS code
    FROM company_filings WHERE ciiu IS NOT NULL GROUP BY ciiu)
SELECT filing_id, ciiu, coalesce(code, 0) AS ciiu_code,
       lpad(bin(coalesce(code, 0)), (SELECT ceil(log2(count(*) + 1))::INT FROM codes), '0') AS ciiu_bits
FROM company_filings LEFT JOIN codes USING (ciiu)"""

SECTOR_ONE_HOT = """
WITH vocabulary AS (SELECT DISTINCT macrosector AS word FROM company_filings WHERE macrosector IS NOT NULL)
SELECT filing_id,
       coalesce((SELECT string_agg(if(word = macrosector, '1', '0'), '' ORDER BY word) FROM vocabulary), '')
           AS sector_flags,
       'sector_' || macrosector AS hot_column
FROM company_filings"""
