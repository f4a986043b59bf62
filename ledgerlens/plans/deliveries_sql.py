"""DuckDB reference SQL for the queries in `deliveries`."""

from ledgerlens.functions.text import MISSING_TOKENS
from ledgerlens.plans.common_sql import repeat_template
from ledgerlens.plans.filings_sql import CLEANED_COLUMNS, DECIMAL_PATTERN
from ledgerlens.sources.schemas import FILING_HEADERS, MEASURES

_CSV_FIELD_PATTERN = '("([^"]|"")*"|[^",]*),'

_RECORDS_CTES = f"""
texts AS (
    SELECT *, if(line_no = 1, regexp_replace(line_text, '^\\x{{FEFF}}', ''), line_text) AS text FROM export_lines),
parsed AS MATERIALIZED (
    SELECT *, CASE WHEN text <> '' AND regexp_full_match(text || ',', '({_CSV_FIELD_PATTERN})+') THEN
                  [if(field LIKE '"%', replace(field[2:-2], '""', '"'), field)
                   FOR field IN regexp_extract_all(text || ',', '{_CSV_FIELD_PATTERN}', 1)] END AS fields
    FROM texts),
headers AS (SELECT feed, file_name, fields AS header FROM parsed WHERE line_no = 1),
body AS (
    SELECT feed, file_name, line_no, text, header, coalesce(len(fields) = len(header), false) AS is_accepted,
           [if(field IN {MISSING_TOKENS}, NULL, field) FOR field IN fields] AS cells
    FROM parsed LEFT JOIN headers USING (feed, file_name) WHERE line_no <> 1)"""


def _feed_rows_sql(feed: str, headers: dict[str, str]) -> str:
    select_list = ", ".join(
        f"cells[list_position(header, '{header}')] AS {name}"
        for name, header in headers.items()
    )
    return f"(SELECT file_name, line_no, {select_list} FROM body WHERE is_accepted AND feed = '{feed}')"


CSV_FILINGS = f"WITH {_RECORDS_CTES} SELECT {CLEANED_COLUMNS} FROM {_feed_rows_sql('filings', FILING_HEADERS)}"

_PARSE_INT_TEMPLATE = (
    "CASE WHEN regexp_full_match({c}, ' *[+-]?[0-9]{1,9} *') THEN {c}::INT END AS {c}"
)
_PARSE_DOUBLE_TEMPLATE = f"""CASE WHEN regexp_full_match({{c}}, ' *{DECIMAL_PATTERN} *') AND isfinite(TRY_CAST({{c}} AS DOUBLE))
                    THEN {{c}}::DOUBLE END AS {{c}}"""

CSV_UNIT_YEARS = f"""
WITH {_RECORDS_CTES}
SELECT * REPLACE ({repeat_template(_PARSE_INT_TEMPLATE, ["anio", "label"])}, {repeat_template(_PARSE_DOUBLE_TEMPLATE, MEASURES)})
FROM {_feed_rows_sql("unit_years", {name: name for name in ("anio", "unidad", *MEASURES, "label")})}"""

CSV_FEED_SCHEMAS = f"""
WITH {_RECORDS_CTES},
named AS (SELECT DISTINCT feed, file_name, unnest(header) AS column_name FROM headers),
cells AS (
    SELECT feed, file_name, column_name, line_no, cells[list_position(header, column_name)] AS cell
    FROM named LEFT JOIN (FROM body WHERE is_accepted) USING (feed, file_name))
SELECT feed, column_name, count(DISTINCT file_name) AS n_files, count(cell) AS n_present,
       count(line_no) - count(cell) AS n_missing,
       CASE WHEN count(cell) = 0 THEN 'double'
            WHEN bool_and(regexp_full_match(cell, ' *[+-]?[0-9]{{1,18}} *')) THEN 'bigint'
            WHEN bool_and(regexp_full_match(cell, ' *({DECIMAL_PATTERN}|inf|-inf) *')) THEN 'double'
            ELSE 'string' END AS inferred_type,
       inferred_type <> 'string' AS is_numeric
FROM cells GROUP BY feed, column_name"""

CSV_FILE_AUDIT = f"""
WITH {_RECORDS_CTES}
SELECT file_name, len(any_value(headers.header))::INT AS n_columns,
       array_to_string(any_value(headers.header), '|') AS column_names,
       count(*) FILTER (is_accepted) AS n_records, count(*) FILTER (NOT is_accepted AND text <> '') AS n_rejected,
       count(*) FILTER (text = '') AS n_blank,
       coalesce(sum(len(cells) - list_count(cells)) FILTER (is_accepted), 0)::BIGINT AS n_missing_cells
FROM headers FULL JOIN body USING (file_name) GROUP BY file_name"""
