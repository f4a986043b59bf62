import csv
import io
from math import inf, log, nan

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, transform

from ledgerlens.functions.csv_fields import split_fields, unquote
from ledgerlens.functions.finance import (
    leverage_ratio_columns,
    risk_feature_columns,
    stress_signal_count,
)
from ledgerlens.functions.names import make_unique_names
from ledgerlens.functions.numeric import (
    apply_threshold,
    finite,
    log_modulus,
    round_half_even,
)
from ledgerlens.functions.text import (
    clean_identifier,
    clean_integer,
    clean_money,
    parse_as,
)
from ledgerlens.sources.schemas import AMOUNT_COLUMNS, MEASURES
from ledgerlens.workspace import create_local_df

SPECIAL_CHAR_COLUMN = "GANANCIA (PÉRDIDA) v1.0"


def assert_column_results(spark, column_fn, input_type: str, expected: dict) -> None:
    df = create_local_df(
        spark, [(value,) for value in expected], f"`{SPECIAL_CHAR_COLUMN}` {input_type}"
    )
    assert [
        row[0] for row in df.select(column_fn(SPECIAL_CHAR_COLUMN)).collect()
    ] == list(expected.values())


def test_clean_money_parses_supported_formats(spark):
    valid_cases = {
        "$1,234.50": 1234.5,
        "-$3.10": -3.1,
        "$-3.10": -3.1,
        "$ 8.00": 8.0,
        "\u00a03.313E+02\t": 331.3,
    }
    invalid_cases = dict.fromkeys(
        [None, "", "n.d.", "($12.50)", "inf", "NaN", "1e999", "1 2", "5f", "0x1p2", "."]
    )
    assert_column_results(spark, clean_money, "string", valid_cases | invalid_cases)


def test_clean_integer_strips_thousands_separators(spark):
    assert_column_results(
        spark,
        clean_integer,
        "string",
        {"2,022": 2022, " 2022\u00a0": 2022, "+1": None, "2022.0": None, None: None},
    )


def test_clean_identifier_preserves_string_type(spark):
    assert_column_results(
        spark,
        clean_identifier,
        "string",
        {"\t0,041-7 2\n": "0041-7 2", "7": "7", " , ": None, None: None},
    )


def test_parse_as_returns_null_for_malformed_values(spark):
    assert_column_results(
        spark,
        lambda name: parse_as(name, "int"),
        "string",
        {" -12 ": -12, "1.0": None, "\t1": None},
    )
    assert_column_results(
        spark,
        lambda name: parse_as(name, "double"),
        "string",
        {" 1e3": 1000.0, "88,5": None, "inf": None},
    )


def test_finite_replaces_nan_and_infinity_with_null(spark):
    assert_column_results(
        spark,
        finite,
        "double",
        {1.5: 1.5, -1e308: -1e308, nan: None, inf: None, -inf: None, None: None},
    )


def test_round_half_even_rounds_ties_to_even(spark):
    assert_column_results(
        spark,
        lambda name: round_half_even(name, 4),
        "double",
        {0.40625: 0.4062, 0.00015: 0.0001, 0.71875: 0.7188},
    )


def test_apply_threshold_is_inclusive(spark):
    assert_column_results(
        spark, apply_threshold, "double", {0.5: 1, 0.49999: 0, None: None}
    )


def test_log_modulus_preserves_sign(spark):
    assert_column_results(
        spark,
        log_modulus,
        "double",
        {3.0: pytest.approx(log(4)), -3.0: pytest.approx(-log(4)), 0.0: 0.0},
    )


def test_stress_signal_count_ignores_nulls(spark):
    units_df = create_local_df(
        spark,
        [(None, 0.9), (-1.0, 0.5), (0.0, 1.0), (None, None)],
        "cfo double, liquidez double",
    )
    assert [row[0] for row in units_df.select(stress_signal_count()).collect()] == [
        1,
        2,
        0,
        0,
    ]


def test_zero_equity_yields_large_finite_leverage_ratio(spark):
    filing_df = create_local_df(
        spark,
        [(None, 1.0, 4.0, 2.0, 0.0)],
        ", ".join(f"{name} double" for name in AMOUNT_COLUMNS),
    )
    ratios = filing_df.withColumns(leverage_ratio_columns()).first()
    assert ratios.deuda_patrimonio == pytest.approx(2e9)
    assert ratios.deuda_activos == pytest.approx(0.5)
    assert ratios.margen_neto is None


@pytest.mark.parametrize(
    ("absent", "skipped"),
    [
        ("ingresos_totales", {"cfo_ratio", "log_ingresos", "log_gastos_personal"}),
        ("participacion_matriculas", {"participacion_propia"}),
    ],
)
def test_risk_features_with_missing_input_columns_are_skipped(spark, absent, skipped):
    assert (
        risk_feature_columns(MEASURES).keys()
        - risk_feature_columns(set(MEASURES) - {absent}).keys()
        == skipped
    )


def test_make_unique_names_suffixes_case_insensitive_duplicates():
    names = make_unique_names(["port_M", "port_m", "port_m_2", "age"], taken=["Age"])
    assert names == ["port_M", "port_m_2", "port_m_2_2", "age_2"]


@settings(max_examples=10, deadline=None, database=None)
@given(
    records=st.lists(
        st.lists(st.text('a", \\ñ', max_size=5), min_size=1, max_size=5),
        min_size=20,
        max_size=40,
    )
)
def test_split_fields_round_trips_csv_writer_output(spark, records):
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="\n").writerows(records)
    lines_df = create_local_df(
        spark, [(line,) for line in buffer.getvalue().splitlines()], "line string"
    )
    assert [
        row[0]
        for row in lines_df.select(
            transform(split_fields(col("line")), unquote)
        ).collect()
    ] == records


def test_split_fields_rejects_malformed_quoting_and_accepts_long_fields(spark):
    # The malformed lines are synthetic test data.
    long_field = '"' + 'x""' * 100_000 + '"'
    expected = dict.fromkeys(['a,"b', 'a"b,c', '"a"b,c', ' "a",b', 'a,"b""', '"']) | {
        long_field: [long_field]
    }
    assert_column_results(
        spark, lambda name: split_fields(col(f"`{name}`")), "string", expected
    )
