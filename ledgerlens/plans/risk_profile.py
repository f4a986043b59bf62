"""Data profiling for both labelled risk tables, overall and by class. Statistics use the unimputed data."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.functions.numeric import is_binary
from ledgerlens.operators.columns import (
    numeric_columns,
    select_numeric,
    union_with_source,
    unpivot_numeric,
)
from ledgerlens.operators.correlation import correlation_matrix, target_correlation
from ledgerlens.operators.distributions import box_summary, class_histogram
from ledgerlens.operators.summaries import (
    describe,
    null_counts,
    table_shape,
    value_counts,
)
from ledgerlens.plans.neighbours import audit_imputation
from ledgerlens.plans.panel import read_cases, read_panel
from ledgerlens.sources.schemas import CASE_MEASURES, RISK_CASES, UNIT_YEARS
from ledgerlens.sources.tables import write_and_reload_all
from ledgerlens.workspace import resolve_output_folder, run_concurrently

PANEL_HISTOGRAM_COLUMNS = (
    "liquidez",
    "dias_efectivo",
    "cfo",
    "hhi_fuentes",
    "gp_ratio",
    "tendencia_ingresos",
)
PANEL_BOX_PLOT_COLUMNS = ("liquidez", "dias_efectivo", "gp_ratio", "endeudamiento")
CASE_BINS, PANEL_BINS = 20, 12

ProfileFn = Callable[[DataFrame], DataFrame]


def risk_profile_job(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write all profile tables and the panel's imputation audit, and return the summary statistics."""
    cases = read_cases(spark, source)
    panel = read_panel(spark, source)
    table_builders = {
        "summary": lambda: _profile_cases_and_panel(cases, panel, _summary_stats),
        "shapes": lambda: _profile_cases_and_panel(cases, panel, table_shape),
        "missing_cells": lambda: _profile_cases_and_panel(cases, panel, null_counts),
        "row_counts": lambda: _row_counts(cases, panel),
        "class_histograms": lambda: _class_histograms(cases, panel),
        "class_boxes": lambda: _class_box_stats(panel),
        "case_correlations": lambda: _case_correlations(cases),
        "label_correlations": lambda: _label_correlations(panel),
        "imputation_audit": lambda: audit_imputation(panel),
    }
    return write_and_reload_all(
        spark, resolve_output_folder(spark, output, "risk_profile"), table_builders
    )["summary"]


def risk_row_counts(spark: SparkSession, source: str) -> DataFrame:
    """Count rows per label in both tables and per year in the panel, to show class balance and coverage."""
    return _row_counts(read_cases(spark, source), read_panel(spark, source))


def risk_class_histograms(spark: SparkSession, source: str) -> DataFrame:
    """Return per-class histograms of the key measures in both tables, with separate bin edges for each class."""
    return _class_histograms(read_cases(spark, source), read_panel(spark, source))


def risk_class_boxes(spark: SparkSession, source: str) -> DataFrame:
    """Return box plot statistics of four panel measures for stressed and unstressed unit-years."""
    return _class_box_stats(read_panel(spark, source))


def risk_cases_correlations(spark: SparkSession, source: str) -> DataFrame:
    """Return the lower triangle of the correlation matrix of the risk cases' measures and label."""
    return _case_correlations(read_cases(spark, source))


def risk_label_correlations(spark: SparkSession, source: str) -> DataFrame:
    """Rank the panel's numeric columns by correlation with the stress label, as protective or risk factors."""
    return _label_correlations(read_panel(spark, source))


def _profile_cases_and_panel(
    cases: DataFrame,
    panel: DataFrame,
    profile_fn: ProfileFn,
    panel_profile_fn: ProfileFn | None = None,
) -> DataFrame:
    """Profile both tables and union the results by `dataset`. The panel uses `panel_profile_fn` if given."""
    results = run_concurrently(
        cases.sparkSession,
        partial(profile_fn, cases),
        partial(panel_profile_fn or profile_fn, panel),
    )
    return union_with_source(
        dict(zip((RISK_CASES.name, UNIT_YEARS.name), results)), "dataset"
    )


def _summary_stats(rows: DataFrame) -> DataFrame:
    numeric_df = select_numeric(rows, exclude=[RISK_CASES.key, UNIT_YEARS.key])
    return describe(numeric_df, numeric_df.columns)


def _row_counts(cases: DataFrame, panel: DataFrame) -> DataFrame:
    return _profile_cases_and_panel(
        cases,
        panel,
        lambda rows: value_counts(rows, ["label"]),
        lambda rows: value_counts(rows, ["label", "anio"], in_value_order=["anio"]),
    )


def _class_histograms(cases: DataFrame, panel: DataFrame) -> DataFrame:
    return _profile_cases_and_panel(
        cases.filter(is_binary("label")),
        panel.filter(is_binary("label")),
        lambda rows: class_histogram(rows, CASE_MEASURES, "label", CASE_BINS),
        lambda rows: class_histogram(
            rows, _existing_columns(panel, PANEL_HISTOGRAM_COLUMNS), "label", PANEL_BINS
        ),
    )


def _class_box_stats(panel: DataFrame) -> DataFrame:
    long_df = unpivot_numeric(
        panel.filter(is_binary("label")),
        _existing_columns(panel, PANEL_BOX_PLOT_COLUMNS),
        ["label"],
    )
    return box_summary(long_df, ["variable", "label"])


def _case_correlations(cases: DataFrame) -> DataFrame:
    return correlation_matrix(cases, [*CASE_MEASURES, "label"], lower=True)


def _label_correlations(panel: DataFrame) -> DataFrame:
    return target_correlation(
        panel, numeric_columns(panel, exclude=[UNIT_YEARS.key, "label"]), "label"
    )


def _existing_columns(rows: DataFrame, columns: Sequence[str]) -> list[str]:
    return [name for name in columns if name in rows.columns]
