"""Tests for CSV I/O, input directories and table lookup. All file contents are synthetic."""

import gzip

import numpy as np
import pandas as pd
import pytest

from ledgerlens.errors import InputError, MalformedRecordError
from ledgerlens.functions.text import MISSING_TOKENS
from ledgerlens.sources.csv_files import read_csv, write_csv
from ledgerlens.sources.schemas import UNIT_YEARS
from ledgerlens.sources.tables import read_table
from ledgerlens.workspace import create_local_df


@pytest.fixture
def small_blocks(spark):
    spark.conf.set("spark.sql.files.maxPartitionBytes", 10_000)
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


@pytest.mark.parametrize(
    "line_breaks", [["\n", "\r\n"], []], ids=["records span lines", "one line each"]
)
def test_csv_round_trip_preserves_arbitrary_text(
    spark, small_blocks, tmp_path, line_breaks
):
    rng = np.random.default_rng(14)
    tokens = [
        '"',
        '""',
        ",",
        "\\",
        *line_breaks,
        "\r",
        " ",
        "\t",
        "#",
        "a",
        "ñ",
        "語",
        "\ufeff",
        "\u2028",
        "'",
    ]
    tokens = np.array([*tokens, "\0"], dtype=object)
    texts = ["".join(rng.choice(tokens, rng.integers(1, 6))) for _ in range(4000)] + [
        *MISSING_TOKENS,
        None,
    ]
    rows = [
        (text, row_id, rng.normal() * 10.0 ** (row_id % 40), text)
        for row_id, text in enumerate(texts)
    ]
    df = create_local_df(spark, rows, "first string, id int, x double, last string")
    for _ in range(2):
        write_csv(df, str(tmp_path))
    actual = {
        row.id: tuple(row)
        for row in read_csv(spark, str(tmp_path), dict(df.dtypes)).collect()
    }
    assert actual == {
        row[1]: tuple(None if value in MISSING_TOKENS else value for value in row)
        for row in rows
    }


@pytest.mark.parametrize(
    ("damage", "fault"),
    [
        ({12: '12,"cut sho'}, "line 12: broken quoting"),
        ({12: '12,"cut sho', 700: '700,"and ag'}, "line 12: broken quoting"),
        ({1000: '1000,"at the very e'}, "line 1000: broken quoting"),
        ({40: "40,name,1,surplus"}, "line 40: 4 fields instead of 3"),
        ({41: "41,short"}, "line 41: 2 fields instead of 3"),
        ({1: 'id,"name,size'}, "line 1: broken quoting"),
    ],
    ids=[
        "cut quote",
        "two cut quotes",
        "cut last line",
        "surplus field",
        "short line",
        "cut header",
    ],
)
def test_malformed_record_error_reports_file_and_line(
    spark, small_blocks, tmp_path, damage, fault
):
    lines = (
        {1: "id,name,size"}
        | {line_number: f"{line_number},plain name,7" for line_number in range(2, 1001)}
        | damage
    )
    (tmp_path / "some units.csv").write_text("\n".join(lines.values()))
    with pytest.raises(
        MalformedRecordError, match=f"first of all: file:[^;]*some units.csv, {fault}"
    ):
        read_csv(spark, str(tmp_path))


def test_missing_table_error_includes_table_name(spark, tmp_path):
    with pytest.raises(InputError, match="no table unit_years"):
        read_table(spark, str(tmp_path), UNIT_YEARS)
