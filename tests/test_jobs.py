"""Tests for batch job inputs and outputs, and for filings queries with more than one valid result."""

import json

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from ledgerlens import cli
from ledgerlens.catalog import QUERIES
from ledgerlens.plans import (
    filings,
    panel,
)


def assert_rank_within(
    values: pd.Series, estimate: float, quantile: float, relative_error: float
) -> None:
    assert (values < estimate).sum() <= (quantile + relative_error) * values.count() + 1
    assert (values <= estimate).sum() >= (
        quantile - relative_error
    ) * values.count() - 1


def test_split_prevalence_writes_every_split(spark, small_tables, tmp_path):
    split_counts = {
        row.split: row.n
        for row in panel.split_prevalence(spark, small_tables, str(tmp_path)).collect()
    }
    assert (
        pd.read_parquet(tmp_path / "unit_years").split.value_counts().to_dict()
        == split_counts
    )


def test_cli_lists_and_runs_queries(spark, small_tables, tmp_path, capsys):
    cli.main(["list"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        QUERIES
    )
    cli.main(["run", "passenger_fare_box", small_tables, str(tmp_path)])
    assert pd.read_parquet(tmp_path / "result").n_outliers.item() == len(
        pd.read_parquet(tmp_path / "fare_outliers")
    )
    with pytest.raises(SystemExit):
        cli.main(["run", "filings_clean", str(tmp_path), str(tmp_path)])
    assert "no table company_filings" in capsys.readouterr().err
    with pytest.raises(SystemExit):
        cli.main(["run", "filings_clean", small_tables, str(tmp_path), "--leak-free"])
    assert "no setting leak_free" in capsys.readouterr().err
