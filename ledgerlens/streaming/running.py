"""Helpers for reading tables as streams and running streaming queries with the `availableNow` trigger."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from ledgerlens.errors import InputError
from ledgerlens.sources.schemas import TableSpec
from ledgerlens.sources.tables import locate

_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_STATE_CONF = {
    _STATE_STORE_PROVIDER_KEY: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_stream(
    spark: SparkSession,
    source: str,
    table: TableSpec,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read a table's Parquet files as a stream, using its declared schema."""
    path = locate(spark, source, table)
    if not path.endswith(".parquet"):
        raise InputError(f"Streams read Parquet, but {table.name} is stored as {path}")
    reader = spark.readStream.schema(table.ddl)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file source requires a directory or a glob. Wrapping the name in braces lets it match a single file too.
    parent, _, name = path.rpartition("/")
    return reader.parquet(f"{parent}/{{{name}}}")


def build_parquet_sink(df: DataFrame, output_dir: str, name: str) -> DataStreamWriter:
    """Build a writer that appends each row exactly once to the Parquet table `name` in `output_dir`."""
    return (
        build_checkpointed_writer(df, output_dir, name)
        .format("parquet")
        .option("path", f"{output_dir}/{name}")
    )


def build_checkpointed_writer(
    df: DataFrame, output_dir: str, name: str
) -> DataStreamWriter:
    """Build a writer that checkpoints under `output_dir` and stops after processing all available data."""
    return df.writeStream.option(
        "checkpointLocation", f"{output_dir}/progress/{name}"
    ).trigger(availableNow=True)


def run_available_now(writer: DataStreamWriter) -> None:
    """Start the streaming query and block until it has processed all available data."""
    query = writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def run_available_now_with_rocksdb(
    spark: SparkSession, writer: DataStreamWriter
) -> None:
    """Like `run_available_now`, but keep state off-heap in RocksDB unless the session already sets a state store."""
    conf_overrides = (
        {} if spark.conf.get(_STATE_STORE_PROVIDER_KEY, None) else _ROCKSDB_STATE_CONF
    )
    for key, value in conf_overrides.items():
        spark.conf.set(key, value)
    try:
        run_available_now(writer)
    finally:
        for key in conf_overrides:
            spark.conf.unset(key)
