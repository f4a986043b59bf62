"""Exploratory data profiling of the company filings. Filings are not deduplicated."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit, theta_sketch_agg, theta_sketch_estimate

from ledgerlens.functions.finance import debt_to_assets
from ledgerlens.operators.columns import unpivot_numeric, unpivot_as_text
from ledgerlens.operators.correlation import correlation_matrix
from ledgerlens.operators.distributions import box_outliers, box_summary, log_histogram
from ledgerlens.operators.quantiles import approx_quantiles
from ledgerlens.operators.rows import filter_between
from ledgerlens.operators.summaries import (
    describe,
    distinct_counts,
    group_medians,
    rank_groups_by_median,
    value_counts,
)
from ledgerlens.plans.filings import (
    NUMERIC_FIELDS,
    clean_filings,
    read_filings,
    stage_clean_filings,
)
from ledgerlens.sources.schemas import AMOUNT_COLUMNS, FILING_HEADERS
from ledgerlens.sources.tables import write_and_reload_all
from ledgerlens.workspace import (
    limit_sketch_partitions,
    resolve_output_folder,
    run_concurrently,
    ensure_parallelism,
    stage_as_parquet,
)

CATEGORICAL_COLUMNS = ("anio_corte", "macrosector", "ciiu")
DESCRIPTIVE_COLUMNS = tuple(
    name for name in FILING_HEADERS if name not in AMOUNT_COLUMNS
)
BALANCE_SHEET_COLUMNS = ("total_activos", "total_pasivos", "total_patrimonio")

# Debt ratios outside this range are treated as reporting errors and excluded from box plot statistics.
DEBT_RATIO_BOUNDS = (0.0, 5.0)
PERCENTILES = (1, 25, 50, 75, 99)


def company_profile_job(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Stage the cleaned filings, write all profile tables and return summary statistics for amounts and years."""
    raw_df = read_filings(spark, source, *FILING_HEADERS)
    filings = stage_as_parquet(
        clean_filings(
            ensure_parallelism(raw_df.select("macrosector", "ciiu", *NUMERIC_FIELDS))
        )
    )
    table_builders = {
        "summary": lambda: describe(filings, NUMERIC_FIELDS),
        "value_counts": lambda: _value_counts(filings),
        "distinct_counts": lambda: distinct_counts(
            clean_filings(raw_df), DESCRIPTIVE_COLUMNS
        ),
        "log_histograms": lambda: log_histogram(filings, AMOUNT_COLUMNS),
        "sector_debt_boxes": lambda: _sector_box_stats(filings),
        "correlations": lambda: correlation_matrix(filings, AMOUNT_COLUMNS, lower=True),
        "median_trend": lambda: _median_trend(filings),
    }
    return write_and_reload_all(
        spark, resolve_output_folder(spark, output, "company_profile"), table_builders
    )["summary"]


def filings_value_counts(spark: SparkSession, source: str) -> DataFrame:
    """Count filings per year (ranked chronologically) and per sector and industry (ranked by descending count)."""
    return _value_counts(
        clean_filings(read_filings(spark, source, *CATEGORICAL_COLUMNS))
    )


def filings_distinct_counts(spark: SparkSession, source: str) -> DataFrame:
    """Return exact distinct counts of companies, names, locations, industries, sectors and years."""
    return distinct_counts(
        clean_filings(read_filings(spark, source, *DESCRIPTIVE_COLUMNS)),
        DESCRIPTIVE_COLUMNS,
    )


def filings_log_histograms(spark: SparkSession, source: str) -> DataFrame:
    """Compute 60-bin histograms of the positive amounts, using a log scale to compress their long tails."""
    return log_histogram(
        stage_clean_filings(spark, source, *AMOUNT_COLUMNS), AMOUNT_COLUMNS
    )


def filings_correlations(spark: SparkSession, source: str) -> DataFrame:
    """Return the lower triangle of the correlation matrix for the five amount columns."""
    return correlation_matrix(
        clean_filings(read_filings(spark, source, *AMOUNT_COLUMNS)),
        AMOUNT_COLUMNS,
        lower=True,
    )


def filings_median_trend(spark: SparkSession, source: str) -> DataFrame:
    """Compute median assets, liabilities and equity for each reporting year."""
    return _median_trend(
        stage_clean_filings(spark, source, "anio_corte", *BALANCE_SHEET_COLUMNS)
    )


def sector_debt_boxes(spark: SparkSession, source: str) -> DataFrame:
    """Compute box plot statistics of the debt-to-assets ratio per sector, ranking sectors by median liabilities."""
    return _sector_box_stats(
        stage_clean_filings(
            spark, source, "macrosector", "total_activos", "total_pasivos"
        )
    )


def industry_median_ranking(spark: SparkSession, source: str) -> DataFrame:
    """Rank industries by exact median liabilities. Medians equal to six decimal places are treated as ties."""
    filings = stage_clean_filings(spark, source, "ciiu", "total_pasivos")
    return rank_groups_by_median(
        filings, "ciiu", "total_pasivos", tie_digits=6
    ).selectExpr(
        "ciiu",
        "n_rows AS n_filings",
        "n_total_pasivos AS n_values",
        "median_total_pasivos AS median_pasivos",
        "int(rank) AS industry_rank",
    )


def industry_debt_outliers(spark: SparkSession, source: str) -> DataFrame:
    """Return filings whose debt ratio falls outside the IQR fences for their industry."""
    filings = stage_clean_filings(
        spark, source, "filing_id", "ciiu", "total_activos", "total_pasivos"
    )
    ratios = _debt_ratios(filings.filter("ciiu IS NOT NULL"), "filing_id", "ciiu")
    return box_outliers(ratios, ["ciiu"]).withColumnRenamed("value", "debt_ratio")


def approx_amount_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Estimate five percentiles of each amount per year in a single pass, with at most 0.1% rank error."""
    filings = clean_filings(read_filings(spark, source, *NUMERIC_FIELDS))
    probs = {str(pct): pct / 100 for pct in PERCENTILES}
    group_cols = ["anio_corte", "variable"]
    estimates = approx_quantiles(
        unpivot_numeric(filings, AMOUNT_COLUMNS, ["anio_corte"]),
        group_cols,
        probs,
        rank_error=0.001,
    )
    return (
        estimates.unpivot([*group_cols, "n"], list(probs), "pct", "estimate")
        .dropna()
        .selectExpr(*group_cols, "int(pct) AS pct", "n", "estimate")
    )


def approx_distinct_companies(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the distinct company count overall, per year and per industry."""
    filings = clean_filings(
        read_filings(spark, source, "nit", "anio_corte", "ciiu")
    ).withColumn("all", lit("all"))
    unpivoted_df = limit_sketch_partitions(
        unpivot_as_text(filings, ["all", "anio_corte", "ciiu"], keep=["nit"]).dropna()
    )
    # A theta sketch depends only on the set of IDs. It is exact up to 2^14 IDs, with about 0.8% error above that.
    company_count = theta_sketch_estimate(theta_sketch_agg("nit", 14)).alias(
        "n_companies"
    )
    return unpivoted_df.groupBy("variable", "category").agg(
        count("*").alias("n_filings"), company_count
    )


def _value_counts(filings: DataFrame) -> DataFrame:
    return value_counts(filings, CATEGORICAL_COLUMNS, in_value_order=["anio_corte"])


def _median_trend(filings: DataFrame) -> DataFrame:
    return group_medians(filings, "anio_corte", BALANCE_SHEET_COLUMNS).selectExpr(
        "anio_corte",
        "n_rows AS n_filings",
        *(
            f"median_{name} AS median_{name.removeprefix('total_')}"
            for name in BALANCE_SHEET_COLUMNS
        ),
    )


def _debt_ratios(filings: DataFrame, *keep_cols: str) -> DataFrame:
    return filter_between(
        filings.select(*keep_cols, debt_to_assets().alias("value")),
        "value",
        *DEBT_RATIO_BOUNDS,
    )


def _sector_box_stats(filings: DataFrame) -> DataFrame:
    ranking, box_stats = run_concurrently(
        filings.sparkSession,
        lambda: rank_groups_by_median(filings, "macrosector", "total_pasivos"),
        lambda: box_summary(_debt_ratios(filings, "macrosector"), ["macrosector"]),
    )
    sectors = ranking.selectExpr(
        "macrosector",
        "int(rank) AS sector_rank",
        "median_total_pasivos AS median_pasivos",
    )
    return sectors.join(box_stats, "macrosector", "left").fillna(0, ["n", "n_outliers"])
