"""Utilities for materialising intermediate results, tuning partitions and running jobs concurrently."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    collect_list,
    count,
    lit,
    octet_length,
    struct,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from ledgerlens.functions.names import to_column
from ledgerlens.sources.files import remove, remove_at_exit

SMALL_TABLE_MAX_ROWS = 20_000
SMALL_TABLE_MAX_BYTES = 8 << 20
BROADCAST_THRESHOLD_BYTES = 32 << 20
MAX_SKETCH_PARTITIONS = 8192

_HASH_ENTRY_BYTES = 48


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by `spark.checkpoint.dir`."""
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if folder:
        return folder
    if not context.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="ledgerlens-"))
    return context.getCheckpointDir()


def resolve_output_folder(
    spark: SparkSession, output: str | None, job_name: str
) -> str:
    """Return `output` if provided, otherwise a unique path for the job under the shared folder."""
    return (
        str(output)
        if output
        else f"{get_shared_folder(spark)}/outputs/{job_name}-{uuid.uuid4().hex[:12]}"
    )


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint `df` to the shared folder so it survives executor loss, unless it is already materialised."""
    if vars(df).get("_is_stored"):
        return df
    context = df.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(get_shared_folder(df.sparkSession))
    checkpointed_df = _mark_materialised(df.checkpoint())
    _get_scoped_checkpoints(df.sparkSession).get([]).append(checkpointed_df)
    return checkpointed_df


def checkpoint_and_free_shuffles(df: DataFrame) -> DataFrame:
    """Checkpoint `df` and delete its upstream shuffle files, which must not be in use by any running job.

    Spark otherwise keeps them until garbage collection, so a long job accumulates the files of all its steps.
    """
    checkpointed_df = checkpoint(df)
    free_shuffles(df)
    return checkpointed_df


def free_shuffles(computed_df: DataFrame) -> None:
    """Delete the upstream shuffle files of a DataFrame that was just collected or checkpointed."""
    rdd = computed_df.rdd
    # Spark only cleans dependencies it has already resolved; listing the partitions forces that resolution.
    rdd.getNumPartitions()
    rdd.cleanShuffleDependencies(blocking=True)


@contextmanager
def brief_checkpoints(
    spark: SparkSession,
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Track the checkpoints this thread writes inside a `with` block and delete them on exit.

    Yields a `retain` function that keeps a result valid after the block, checkpointing it if it may
    depend on one of the temporary checkpoints.
    """
    outer_checkpoints = _get_scoped_checkpoints(spark).get([])
    scoped_checkpoints = []

    def retain(df: DataFrame) -> DataFrame:
        retained_df = checkpoint_and_free_shuffles(df) if scoped_checkpoints else df
        if retained_df in scoped_checkpoints:
            scoped_checkpoints.remove(retained_df)
            outer_checkpoints.append(retained_df)
        return retained_df

    token = _get_scoped_checkpoints(spark).set(scoped_checkpoints)
    try:
        yield retain
    finally:
        _get_scoped_checkpoints(spark).reset(token)
        for checkpointed_df in scoped_checkpoints:
            remove(
                spark,
                checkpointed_df._jdf.logicalPlan().rdd().getCheckpointFile().get(),
            )


def _get_scoped_checkpoints(spark: SparkSession) -> ContextVar[list[DataFrame]]:
    """Return the context variable that tracks the innermost scope's checkpoints.

    It is stored on the SparkContext because a module global would be pickled with the code sent to tasks.
    """
    return vars(spark.sparkContext).setdefault(
        "_brief_checkpoints", ContextVar("brief_checkpoints")
    )


def stage_as_parquet(df: DataFrame) -> DataFrame:
    """Materialise `df` as Parquet so downstream steps benefit from column pruning. Row order is not preserved.

    The data is written to a unique staging folder, which is deleted when the application exits.
    """
    folder = _new_staging_folder(df.sparkSession)
    staged_df = _round_trip_parquet(df, folder)
    remove_at_exit(df.sparkSession, folder)
    return staged_df


@contextmanager
def stage_briefly(df: DataFrame) -> Iterator[DataFrame]:
    """Stage `df` as Parquet for the duration of a `with` block, so streaming batches do not accumulate."""
    folder = _new_staging_folder(df.sparkSession)
    try:
        yield _round_trip_parquet(df, folder)
    finally:
        remove(df.sparkSession, folder)


@contextmanager
def brief_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary path under the shared folder and delete it on exit."""
    folder = _new_staging_folder(spark)
    try:
        yield folder
    finally:
        remove(spark, folder)


def _new_staging_folder(spark: SparkSession) -> str:
    return f"{get_shared_folder(spark)}/staged/{uuid.uuid4().hex}"


def _round_trip_parquet(df: DataFrame, folder: str) -> DataFrame:
    df.write.parquet(folder)
    return _mark_materialised(df.sparkSession.read.schema(df.schema).parquet(folder))


def _mark_materialised(df: DataFrame) -> DataFrame:
    """Flag a DataFrame as read directly from the shared folder, so it is not checkpointed again."""
    df._is_stored = True
    return df


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame, e.g. of fitted values. Arrow embeds the rows in the plan, so no job is needed."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def materialise_stats(df: DataFrame) -> DataFrame:
    """Materialise a statistics DataFrame for reuse, returning a local DataFrame if it is small enough."""
    if df.isLocal():
        return df
    checkpointed_df = checkpoint(df)
    is_small = (count("*") <= SMALL_TABLE_MAX_ROWS) & (
        _estimate_total_bytes(checkpointed_df) <= SMALL_TABLE_MAX_BYTES
    )
    head_df = checkpointed_df.coalesce(1).limit(SMALL_TABLE_MAX_ROWS + 1)
    rows = head_df.agg(when(is_small, collect_list(struct("*")))).toArrow()[0][0]
    if not rows.is_valid:
        return checkpointed_df
    return df.sparkSession.createDataFrame(
        pa.Table.from_struct_array(rows.values), df.schema
    )


def fits_broadcast(materialised_df: DataFrame) -> bool:
    """Check whether a local, checkpointed or staged DataFrame is small enough to broadcast.

    Local DataFrames always qualify; others are sized on the executors against `BROADCAST_THRESHOLD_BYTES`.
    """
    if materialised_df.isLocal():
        return True
    return (
        materialised_df.agg(
            _estimate_total_bytes(materialised_df) + count("*") * _HASH_ENTRY_BYTES
        ).first()[0]
        <= BROADCAST_THRESHOLD_BYTES
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Checkpoint one side of a join, then hint a broadcast join if it is small or a sort-merge join otherwise."""
    checkpointed_df = checkpoint(df)
    return (
        broadcast(checkpointed_df)
        if fits_broadcast(checkpointed_df)
        else checkpointed_df.hint("merge")
    )


def _estimate_total_bytes(df: DataFrame) -> Column:
    return coalesce(
        F.sum(
            sum(
                _estimate_value_bytes(to_column(field.name), field.dataType)
                for field in df.schema
            )
        ),
        lit(0),
    )


def _estimate_value_bytes(value: Column, data_type: DataType) -> Column:
    """Estimate the size of a value, in bytes, in Spark's internal row format."""
    slot_bytes = lit(8).cast("long")
    match data_type:
        case StringType() | BinaryType():
            payload_bytes = octet_length(value)
        case ArrayType():
            payload_bytes = aggregate(
                value,
                slot_bytes,
                lambda acc, element: acc
                + _estimate_value_bytes(element, data_type.elementType),
            )
        case MapType():
            payload_bytes = octet_length(value.cast("string"))
        case StructType():
            payload_bytes = sum(
                _estimate_value_bytes(value[field.name], field.dataType)
                for field in data_type
            )
        case _:
            return slot_bytes
    return coalesce(slot_bytes + payload_bytes, slot_bytes)


def choose_partition_count(
    spark: SparkSession,
    row_count: int,
    min_partition_rows: int,
    max_partition_rows: int,
) -> int:
    """Return a partition count that uses every core, subject to the limits on rows per partition."""
    useful_parallelism = min(
        spark.sparkContext.defaultParallelism, row_count // min_partition_rows
    )
    return max(1, useful_parallelism, -(-row_count // max_partition_rows))


def ensure_parallelism(input_df: DataFrame) -> DataFrame:
    """Rebalance an input that would leave most cores idle during expensive per-row work.

    A single unsplittable file is the typical case. Inputs with enough partitions are not shuffled.
    """
    num_cores = input_df.sparkSession.sparkContext.defaultParallelism
    return (
        input_df
        if 2 * input_df.rdd.getNumPartitions() >= num_cores
        else input_df.hint("rebalance")
    )


def limit_sketch_partitions(df: DataFrame) -> DataFrame:
    """Cap the partition count before a sketch aggregation so it does not grow with the data.

    Every partition contributes a partial sketch per group, and a single task has to merge them all.
    """
    return df.coalesce(
        max(MAX_SKETCH_PARTITIONS, df.sparkSession.sparkContext.defaultParallelism)
    )


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps in parallel threads, so each one's stages can use cores the others leave idle."""
    with ThreadPoolExecutor(max_workers=max(1, len(steps))) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]
