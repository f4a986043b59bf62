"""Clean, validate, sort and encode annual company financial statements."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    concat,
    desc_nulls_last,
    expr,
    isnotnull,
    lit,
    size,
    struct,
)

from ledgerlens.functions.text import clean_identifier, clean_integer, clean_money
from ledgerlens.operators.encoding import BinaryEncoder, OneHotEncoder
from ledgerlens.operators.ordering import add_row_number
from ledgerlens.operators.rows import filter_without_pushdown, top_k_per_group
from ledgerlens.sources.csv_files import write_csv
from ledgerlens.sources.schemas import AMOUNT_COLUMNS, COMPANY_FILINGS, FILING_HEADERS
from ledgerlens.sources.tables import read_table, write_table
from ledgerlens.workspace import (
    resolve_output_folder,
    run_concurrently,
    ensure_parallelism,
    stage_as_parquet,
)

NUMERIC_FIELDS = (*AMOUNT_COLUMNS, "anio_corte")
_CLEANERS = {
    "nit": clean_identifier,
    **dict.fromkeys(AMOUNT_COLUMNS, clean_money),
    "anio_corte": clean_integer,
}


def read_filings(spark: SparkSession, source: str, *columns: str) -> DataFrame:
    """Read the given columns of the raw filings without parsing them."""
    return read_table(spark, source, COMPANY_FILINGS, columns).select(*columns)


def clean_filings(raw_df: DataFrame) -> DataFrame:
    """Parse the amount and year columns and normalize the tax ID, where present. No rows are dropped."""
    return raw_df.withColumns(
        {
            name: cleaner(name)
            for name, cleaner in _CLEANERS.items()
            if name in raw_df.columns
        }
    )


def stage_clean_filings(spark: SparkSession, source: str, *columns: str) -> DataFrame:
    """Clean the given columns and stage them as Parquet so that multi-pass queries parse them only once."""
    return stage_as_parquet(
        clean_filings(ensure_parallelism(read_filings(spark, source, *columns)))
    )


def validate_filings(raw_df: DataFrame) -> DataFrame:
    """Clean the filings, keeping the original row in `raw` and listing parse failures in `unreadable_columns`.

    A parse failure is a non-null amount or year that cannot be converted to a number.
    """
    cleaned_df = clean_filings(raw_df.withColumn("raw", struct("*")))
    parse_checks_sql = ", ".join(
        f"if({name} IS NULL AND raw.{name} IS NOT NULL, '{name}', '')"
        for name in NUMERIC_FIELDS
    )
    return cleaned_df.withColumn(
        "unreadable_columns", expr(f"array_remove(array({parse_checks_sql}), '')")
    )


def filings_clean(spark: SparkSession, source: str) -> DataFrame:
    """Return all filings with amounts and years parsed and tax IDs normalized."""
    return clean_filings(read_filings(spark, source, "filing_id", *FILING_HEADERS))


def filings_unreadable_cells(spark: SparkSession, source: str) -> DataFrame:
    """Return one row per non-null amount or year that fails to parse, with its raw value."""
    validated_df = validate_filings(
        read_filings(spark, source, "filing_id", *NUMERIC_FIELDS)
    )
    invalid_df = filter_without_pushdown(
        validated_df, size("unreadable_columns") > 0
    ).select("raw.*", "unreadable_columns")
    unpivoted_df = invalid_df.unpivot(
        ["filing_id", "unreadable_columns"], NUMERIC_FIELDS, "column_name", "raw_value"
    )
    return unpivoted_df.filter("array_contains(unreadable_columns, column_name)").drop(
        "unreadable_columns"
    )


def filings_sorted_export(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Rank all filings by descending revenue and export them as CSV files whose names sort in rank order."""
    output_cols = ("nit", "razon_social", "anio_corte", "ingresos_operacionales")
    filings = clean_filings(read_filings(spark, source, "filing_id", *output_cols))
    sort_keys = [desc_nulls_last("ingresos_operacionales"), "filing_id"]
    ranked_df = add_row_number(filings, sort_keys, "sort_position").select(
        "filing_id", "sort_position", *output_cols
    )
    write_csv(
        ranked_df,
        f"{resolve_output_folder(spark, output, 'filings_sorted_export')}/filings_by_revenue.csv",
    )
    return ranked_df


def industry_top_filings(spark: SparkSession, source: str) -> DataFrame:
    """Return the top ten filings by revenue for each industry and year."""
    group_cols = ["ciiu", "anio_corte"]
    output_cols = ["filing_id", "nit", "razon_social", "ingresos_operacionales"]
    filings = clean_filings(
        read_filings(spark, source, *group_cols, *output_cols).filter(
            "ciiu IS NOT NULL"
        )
    )
    non_null_df = filter_without_pushdown(
        filings, isnotnull("anio_corte") & isnotnull("ingresos_operacionales")
    )
    top_df = top_k_per_group(
        non_null_df,
        group_cols,
        "ingresos_operacionales",
        "filing_id",
        into="revenue_rank",
    )
    return top_df.select(*group_cols, "revenue_rank", *output_cols)


def industry_binary_codes(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Binary-encode industries in order of first appearance, and write the encoded table and code mapping."""
    output_folder = resolve_output_folder(spark, output, "industry_binary_codes")
    filings = read_table(spark, source, COMPANY_FILINGS, ["filing_id", "ciiu"])
    encoder = BinaryEncoder.fit(filings, "ciiu", order="filing_id")
    run_concurrently(
        spark,
        lambda: encoder.save(f"{output_folder}/codes"),
        lambda: write_table(
            encoder.transform(ensure_parallelism(filings)),
            f"{output_folder}/encoded_filings",
        ),
    )
    encoded_df = encoder.with_codes(filings.select("filing_id", "ciiu"), "ciiu_code")
    return encoded_df.withColumn("ciiu_bits", encoder.bit_text("ciiu_code"))


def sector_one_hot(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """One-hot encode the sector with one column per distinct value, and write the encoded table and vocabulary."""
    output_folder = resolve_output_folder(spark, output, "sector_one_hot")
    filings = read_table(spark, source, COMPANY_FILINGS, ["filing_id", "macrosector"])
    encoder = OneHotEncoder.fit(filings, "macrosector", prefix="sector")
    encoder.save(spark, f"{output_folder}/vocabulary.json")
    write_table(
        encoder.transform(ensure_parallelism(filings)),
        f"{output_folder}/encoded_filings",
    )
    hot_column = concat(lit(f"{encoder.prefix}_"), "macrosector")
    return filings.select(
        "filing_id",
        encoder.flag_text().alias("sector_flags"),
        hot_column.alias("hot_column"),
    )
