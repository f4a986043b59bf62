"""Tests for column selection, row filtering, joins and sorting."""

from math import inf, nan

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from ledgerlens.errors import MissingColumnsError
from ledgerlens.operators import columns, rows
from ledgerlens.workspace import create_local_df, materialise_stats


@pytest.fixture
def mixed(spark):
    data = [
        (1, 2.0, "a", True),
        (2, None, "b", False),
        (3, 7.0, None, True),
        (4, 7.0, "a", None),
        (5, 0.0, "c", True),
    ]
    return create_local_df(
        spark, data, "id int, `x.y` double, name string, flag boolean"
    )


def ids(df) -> list[int]:
    return [row.id for row in df.collect()]


def test_missing_columns_are_reported_or_skipped(mixed):
    assert columns.select_columns(
        mixed, ["name", "gone", "x.y"], if_present=True
    ).columns == ["name", "x.y"]
    assert columns.drop_columns(mixed, ["x.y", "gone"], strict=False).columns == [
        "id",
        "name",
        "flag",
    ]
    for operator in (columns.select_columns, columns.drop_columns):
        with pytest.raises(MissingColumnsError, match="gone, lost"):
            operator(mixed, ["gone", "id", "lost"])


def test_select_numeric_excludes_booleans(mixed):
    assert columns.select_numeric(mixed, exclude=["id"]).columns == ["x.y"]


def test_log_features_propagate_nulls_from_sentinel_values(mixed):
    result_df = columns.add_log_features(
        columns.values_to_null(mixed, ["x.y"], [0.0, 7.0]), ["x.y"]
    )
    assert [row["log_x.y"] for row in result_df.collect()] == [
        pytest.approx(np.log(3)),
        None,
        None,
        None,
        None,
    ]


def test_null_comparison_is_false_and_true_when_negated(mixed):
    assert ids(rows.filter_rows(mixed, col("`x.y`") > 1)) == [1, 3, 4]
    assert ids(rows.filter_rows(mixed, col("`x.y`") > 1, negate=True)) == [2, 5]
    assert ids(rows.filter_between(mixed, "x.y", 0, 2)) == [1, 5]


def test_nan_and_infinity_are_treated_as_missing(spark):
    df = create_local_df(
        spark, [(1, nan), (2, 1.0), (3, -inf), (4, None)], "id int, x double"
    )
    assert ids(rows.drop_missing(df, "x")) == [2]
    assert ids(rows.filter_rows(columns.non_finite_to_null(df), col("x") > 0)) == [2]


def test_sort_puts_nulls_last_and_breaks_ties_by_key(mixed):
    assert ids(rows.sort_rows(mixed, "x.y", "id")) == [5, 1, 3, 4, 2]
    assert ids(rows.top_k(mixed, "x.y", "id", 3)) == [3, 4, 1]
    assert ids(rows.top_row(mixed, "x.y", "id")) == [3]


def test_sample_is_exact_size_uniform_and_independent_of_partitioning(spark):
    population_df = spark.range(50_000)
    sample_ids = sorted(ids(rows.sample_rows(population_df, "id")))
    assert len(set(sample_ids)) == 2000
    assert np.abs(np.array(sample_ids) / 50_000 - np.arange(2000) / 2000).max() < 0.04
    assert (
        sorted(ids(rows.sample_rows(population_df.repartition(5), "id", among=1)))
        == sample_ids
    )
    assert sorted(ids(rows.sample_rows(population_df, "id", seed=1))) != sample_ids
    assert rows.sample_rows(spark.range(7), "id").count() == 7


@pytest.fixture
def small_batches(spark):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 16)
    yield
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
