"""Streaming jobs that score unit-years and monitor the quality of incoming model scores."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    to_date,
    when,
)
from pyspark.sql.types import StructType

from ledgerlens.functions.arrays import Batches
from ledgerlens.functions.numeric import apply_threshold
from ledgerlens.operators.metrics import (
    confusion_columns,
    is_usable,
    row_log_loss,
    squared_error,
)
from ledgerlens.plans.classifiers import RiskScorer
from ledgerlens.plans.panel import read_panel
from ledgerlens.sources.files import exists
from ledgerlens.sources.schemas import MODEL_SCORES, UNIT_YEARS
from ledgerlens.streaming.batch_tables import AppendTable, KeyedTable
from ledgerlens.streaming.running import (
    run_available_now,
    run_available_now_with_rocksdb,
    read_stream,
    build_checkpointed_writer,
)
from ledgerlens.workspace import resolve_output_folder

_SCORED_UNIT_YEAR_SCHEMA = (
    "row_id bigint, anio int, unidad string, n_filled int, prob double, pred int"
)


def stream_risk_scoring(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Append the probability of financial stress for each incoming unit-year to a table and return the table.

    The imputer, scaler and logistic model are fitted on the panel data available before the stream first
    starts and are never refitted.
    """
    output_dir = resolve_output_folder(spark, output, "stream_risk_scoring")
    if not exists(spark, f"{output_dir}/progress"):
        RiskScorer.fit(read_panel(spark, source)).save(spark, f"{output_dir}/scorer")
    scorer = RiskScorer.load(spark, f"{output_dir}/scorer")
    table = AppendTable(
        spark, f"{output_dir}/scores", StructType.fromDDL(_SCORED_UNIT_YEAR_SCHEMA)
    )

    # Use foreachBatch because imputation needs a multi-step join to the saved donors, which streaming cannot express.
    def score_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.append(
            scorer.score(batch_df, ["row_id"]).withColumn(
                "pred", apply_threshold("prob")
            ),
            batch_id,
        )

    unit_years_df = read_stream(spark, source, UNIT_YEARS, files_per_batch).drop(
        "label"
    )
    run_available_now(
        build_checkpointed_writer(unit_years_df, output_dir, "scores").foreachBatch(
            score_batch
        )
    )
    return table.read()


def stream_score_monitor(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Upsert daily quality metrics for each model, updating them when late scores arrive.

    Each score counts once, even if duplicated or late, so there is no watermark and all IDs are kept in state.
    """
    output_dir = resolve_output_folder(spark, output, "stream_score_monitor")
    scores_df = read_stream(spark, source, MODEL_SCORES, files_per_batch).select(
        "score_id",
        "modelo",
        to_date("scored_at").alias("score_date"),
        *(when(is_usable(), col(name)).alias(name) for name in ("y_true", "prob")),
    )
    group_keys = ["modelo", "score_date"]
    deduplicated_df = scores_df.mapInArrow(
        _deduplicate_within_batches, scores_df.schema
    ).dropDuplicates(["score_id"])
    daily_df = deduplicated_df.groupBy(*group_keys).agg(
        count("*").alias("n_scores"),
        count("prob").alias("n"),
        count_if(isnull("prob")).alias("n_unusable"),
        *confusion_columns(),
        avg(squared_error()).alias("brier"),
        avg(when(isnotnull("prob"), row_log_loss())).alias("log_loss"),
    )
    # A day's score count increases monotonically, so it serves as the version column for upserts.
    table = KeyedTable.declare(
        spark, f"{output_dir}/daily_quality", daily_df.schema, group_keys, ["n_scores"]
    )
    writer = (
        build_checkpointed_writer(daily_df, output_dir, "daily_quality")
        .outputMode("update")
        .foreachBatch(table.upsert)
    )
    run_available_now_with_rocksdb(spark, writer)
    return table.read().drop("n_scores")


def _deduplicate_within_batches(batches: Batches) -> Batches:
    """Deduplicate each Arrow batch by `score_id` to limit skew, as streaming `dropDuplicates` has no map-side step."""
    for batch in batches:
        yield batch.take(np.unique(batch["score_id"], return_index=True)[1])
