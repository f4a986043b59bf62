"""Profile the shape and completeness of the raw input tables."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators.columns import union_with_source
from ledgerlens.operators.summaries import null_counts, table_shape
from ledgerlens.sources.schemas import (
    COMPANY_FILINGS,
    PASSENGER_RECORDS,
    RISK_CASES,
    UNIT_YEARS,
)
from ledgerlens.sources.tables import read_table
from ledgerlens.workspace import run_concurrently

INPUT_TABLES = (COMPANY_FILINGS, PASSENGER_RECORDS, UNIT_YEARS, RISK_CASES)


def table_missing_counts(spark: SparkSession, source: str) -> DataFrame:
    """Count missing values per column in the four input tables, with each table's shape and total missing count."""
    return _profile_input_tables(spark, source, null_counts)


def table_shapes(spark: SparkSession, source: str) -> DataFrame:
    """Return the row count, column count and column names of each of the four input tables."""
    return _profile_input_tables(spark, source, table_shape)


def _profile_input_tables(
    spark: SparkSession, source: str, profile_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    dfs = run_concurrently(
        spark, *(partial(read_table, spark, source, table) for table in INPUT_TABLES)
    )
    return union_with_source(
        {table.name: profile_fn(df) for table, df in zip(INPUT_TABLES, dfs)},
        "table_name",
    )
