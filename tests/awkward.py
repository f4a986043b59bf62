"""Edge-case rows to append to the input tables. All values, including the malformed text, are synthetic."""

from math import inf, nan

import pyarrow as pa

from ledgerlens.sources.schemas import AMOUNT_COLUMNS, MEASURES

_PANEL_HEADER = "label,anio,unidad,cfo,cfo,liquidez"

# Each entry overrides column values in a copy of the table's first row.
_EDGE_CASE_OVERRIDES = {
    "company_filings": [
        *[{}] * 60,
        dict.fromkeys(
            (
                *AMOUNT_COLUMNS,
                "nit",
                "razon_social",
                "ciiu",
                "macrosector",
                "anio_corte",
            )
        ),
        {
            "total_activos": "\u00a0$ 1,000.5\t",
            "total_pasivos": "$-3.10",
            "total_patrimonio": "0",
            "nit": " , ",
        },
        {
            "ingresos_operacionales": "1e999",
            "ganancia_perdida": "0x1p3",
            "total_activos": "12d",
            "anio_corte": "-2021",
        },
        {
            "total_activos": "١٢",
            "total_pasivos": "NaN",
            "total_patrimonio": "",
            "anio_corte": "1234567890",
        },
        {
            "total_activos": "-1e-9",
            "total_pasivos": ".5",
            "total_patrimonio": "5.",
            "nit": "\u2003007-1 2\n",
        },
        {"macrosector": "sin.deuda `x`", "ciiu": "", "total_pasivos": None},
        {"macrosector": "\U0001f600", "ciiu": "\uff5e", "total_activos": "0"},
        {
            "macrosector": "\uff5e",
            "ciiu": "\U0001f600",
            "anio_corte": " 0,999 ",
            **dict.fromkeys(AMOUNT_COLUMNS),
        },
    ],
    "passenger_records": [
        *[{}] * 30,
        {"age": inf, "fare": -inf},
        {
            "age": nan,
            "fare": -1.0,
            "pclass": None,
            "sex": None,
            "embarked": None,
            "survived": None,
        },
        {"fare": -7.5, "pclass": 9, "sex": "", "embarked": "v", "ticket": ""},
        {
            "full_name": ' "a", \\" b\\\r\nc\rd\n ',
            "ticket": "\U0001f600",
            "cabin": "N/A",
            "embarked": "a.b`",
        },
        {
            "full_name": "#",
            "ticket": "\uff5e",
            "cabin": " NA",
            "fare": 5e-324,
            "age": 0.1 + 0.2,
        },
    ],
    "unit_years": [
        *[{}] * 12,
        *[{"cfo": None, "label": 1}] * 7,
        dict.fromkeys(MEASURES),
        {**dict.fromkeys(MEASURES, nan), "liquidez": 1.25},
        {"ingresos_totales": 0.0, "gp_ratio": inf, "gastos_personal": -5.0, "label": 2},
        {
            "ingresos_totales": None,
            "gastos_personal": -inf,
            "label": None,
            "anio": 2025,
        },
    ],
    "risk_cases": [
        {},
        {"liquidez": inf, "cfo": nan, "label": None},
        {"hhi_fuentes": None, "label": 3},
    ],
    "model_scores": [
        *[
            {"prob": prob, "y_true": label}
            for prob in (0.0, 0.07, 0.29, 0.57, 1.0)
            for label in (0, 1)
        ],
        *[{"prob": prob} for prob in (None, nan, inf, -0.0, 1.5)],
        {"y_true": 2},
        {"modelo": "negatives only", "split": "test", "y_true": 0},
        {"modelo": "Logistic ", "split": "Test", "prob": None},
    ],
    "baseline_scores": [{"prob": nan}, {"pred": 7}, {"y_true": None}],
    "baseline_metrics": [],
    "export_lines": [
        {"feed": feed, "file_name": file_name, "line_no": line_no, "line_text": text}
        for feed, file_name, first_line_no, lines in [
            (
                "unit_years",
                "odd cells.csv",
                1,
                [
                    _PANEL_HEADER,
                    ' +1 ,2020," a ""b"", ",1e3,x,"88,5"',
                    '1.0,"",NA,inf,,"NaN"',
                    "",
                    ",,,,,",
                    " ",
                ],
            ),
            (
                "unit_years",
                "odd quotes.csv",
                1,
                [_PANEL_HEADER, '1,2,a"b,4,5,6', '1,2,"a"b,4,5,6', '1,2,3,4,5,"6'],
            ),
            ("unit_years", "header only.csv", 1, ['\ufeff"anio",unseen']),
            ("filings", "broken header.csv", 1, ['"NIT,CIIU', "1,2", ""]),
            ("filings", "no header.csv", 2, ["1,2"]),
        ]
        for line_no, text in enumerate(lines, first_line_no)
    ],
}

EDGE_CASE_TABLES = tuple(_EDGE_CASE_OVERRIDES)


def with_edge_case_rows(table_name: str, table: pa.Table) -> pa.Table:
    key_column = table.column_names[0]
    base_row = table.slice(0, 1).to_pylist()[0]
    edge_case_rows = [
        {**base_row, **overrides, key_column: 10**12 + i}
        for i, overrides in enumerate(_EDGE_CASE_OVERRIDES[table_name])
    ]
    return pa.concat_tables([table, pa.Table.from_pylist(edge_case_rows, table.schema)])
