"""Streaming jobs for company filings. Late-arriving filings are never dropped."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, isnotnull, size, when

from ledgerlens.operators.columns import unpivot_numeric
from ledgerlens.operators.rows import filter_without_pushdown
from ledgerlens.operators.summaries import moment_columns
from ledgerlens.plans.filings import validate_filings, clean_filings
from ledgerlens.plans.leverage import LeveragePreparation, staged_ratios, with_ratios
from ledgerlens.sources.files import exists
from ledgerlens.sources.schemas import AMOUNT_COLUMNS, COMPANY_FILINGS
from ledgerlens.streaming.batch_tables import AppendTable, KeyedTable
from ledgerlens.streaming.running import (
    build_parquet_sink,
    run_available_now,
    read_stream,
    build_checkpointed_writer,
)
from ledgerlens.workspace import resolve_output_folder, stage_briefly

STATEMENT_KEY = ("nit", "anio_corte")
STATEMENT_COLUMNS = (
    *STATEMENT_KEY,
    "filing_id",
    "filed_at",
    "razon_social",
    "ciiu",
    "macrosector",
    *AMOUNT_COLUMNS,
)


def stream_filings_ingest(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Append cleaned filings to a table and return it. Filings with unparseable values are quarantined."""
    output_dir = resolve_output_folder(spark, output, "stream_filings_ingest")
    validated_df = validate_filings(
        read_stream(spark, source, COMPANY_FILINGS, files_per_batch)
    )
    is_valid = size("unreadable_columns") == 0

    def split_by_validity(df: DataFrame) -> tuple[DataFrame, DataFrame]:
        valid_df = df.filter(is_valid).drop("raw", "unreadable_columns")
        return valid_df, df.filter(~is_valid).select("raw.*", "unreadable_columns")

    outputs = zip(("filings", "quarantine"), split_by_validity(validated_df))
    tables = [
        AppendTable(spark, f"{output_dir}/{name}", output_df.schema)
        for name, output_df in outputs
    ]

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Only quarantined rows need the raw text. Staged Parquet, unlike a cache, is read back in bounded splits.
        with stage_briefly(
            batch_df.withColumn("raw", when(~is_valid, col("raw")))
        ) as staged_df:
            for table, output_df in zip(tables, split_by_validity(staged_df)):
                table.append(output_df, batch_id)

    run_available_now(
        build_checkpointed_writer(validated_df, output_dir, "filings").foreachBatch(
            append_batch
        )
    )
    return tables[0].read()


def stream_latest_filings(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Upsert the most recently filed statement for each company and year, regardless of arrival order."""
    output_dir = resolve_output_folder(spark, output, "stream_latest_filings")
    raw_df = read_stream(spark, source, COMPANY_FILINGS, files_per_batch).select(
        *STATEMENT_COLUMNS
    )
    filings_df = filter_without_pushdown(
        clean_filings(raw_df), isnotnull("nit") & isnotnull("anio_corte")
    )
    table = KeyedTable.declare(
        spark,
        f"{output_dir}/statements",
        filings_df.schema,
        STATEMENT_KEY,
        ["filed_at", "filing_id"],
    )
    run_available_now(
        build_checkpointed_writer(filings_df, output_dir, "statements").foreachBatch(
            table.upsert
        )
    )
    return table.read()


def stream_leverage_features(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Apply the saved `LeveragePreparation` to assign each incoming filing a status and, if `kept`, its features.

    The preparation is fitted on the filings available at the first run and is never refitted.
    """
    output_dir = resolve_output_folder(spark, output, "stream_leverage_features")
    preparation_path = f"{output_dir}/preparation.json"
    if not exists(spark, preparation_path):
        LeveragePreparation.fit(staged_ratios(spark, source)).save(
            spark, preparation_path
        )
    preparation = LeveragePreparation.load(spark, preparation_path)

    raw_df = read_stream(spark, source, COMPANY_FILINGS, files_per_batch).select(
        "filing_id", *AMOUNT_COLUMNS
    )
    status_df = with_ratios(clean_filings(raw_df)).withColumn(
        "status", preparation.status()
    )
    is_kept = col("status") == "kept"
    features_df = status_df.select(
        "filing_id",
        "status",
        *(
            when(is_kept, value).alias(name)
            for name, value in preparation.features().items()
        ),
    )
    run_available_now(build_parquet_sink(features_df, output_dir, "features"))
    return spark.read.schema(features_df.schema).parquet(f"{output_dir}/features")


def stream_industry_moments(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Upsert the running count, null count, mean, standard deviation and range of each amount per industry."""
    output_dir = resolve_output_folder(spark, output, "stream_industry_moments")
    raw_df = read_stream(spark, source, COMPANY_FILINGS, files_per_batch).select(
        "ciiu", *AMOUNT_COLUMNS
    )
    group_keys = ["ciiu", "variable"]
    unpivoted_df = unpivot_numeric(
        clean_filings(raw_df.filter("ciiu IS NOT NULL")), AMOUNT_COLUMNS, ["ciiu"]
    )
    # A group's filing count increases monotonically, so it serves as the version column for upserts.
    moments_df = unpivoted_df.groupBy(*group_keys).agg(
        *moment_columns(), count("*").alias("n_filings")
    )
    table = KeyedTable.declare(
        spark, f"{output_dir}/moments", moments_df.schema, group_keys, ["n_filings"]
    )
    run_available_now(
        build_checkpointed_writer(moments_df, output_dir, "moments")
        .outputMode("update")
        .foreachBatch(table.upsert)
    )
    return table.read().drop("n_filings")
