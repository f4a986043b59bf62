"""Locate and read input tables, and write output tables."""

from collections.abc import Callable, Iterable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.errors import InputError
from ledgerlens.operators.columns import require_columns
from ledgerlens.sources.csv_files import read_csv
from ledgerlens.sources.files import exists, replace_folder
from ledgerlens.sources.schemas import TableSpec
from ledgerlens.workspace import run_concurrently

_FILE_EXTENSIONS = (".parquet", ".csv")


def locate(spark: SparkSession, source: str, table: TableSpec) -> str:
    """Return the table's path: `<source>/<name>.parquet` or `.csv`, or `source` itself if it has either extension."""
    source = str(source).rstrip("/")
    candidates = [f"{source}/{table.name}{extension}" for extension in _FILE_EXTENSIONS]
    for path in (
        [*candidates, source] if source.endswith(_FILE_EXTENSIONS) else candidates
    ):
        if exists(spark, path):
            return path
    raise InputError(
        f"Found no table {table.name} in {source}; looked for {' and '.join(candidates)}"
    )


def read_table(
    spark: SparkSession, source: str, table: TableSpec, needed: Iterable[str] = ()
) -> DataFrame:
    """Read a table from Parquet or CSV with a header, and validate that it has the `needed` columns.

    CSV columns are matched by name, using either the schema's column name or the source header name.
    """
    path = locate(spark, source, table)
    df = (
        _read_csv_table(spark, path, table)
        if path.endswith(".csv")
        else spark.read.parquet(path)
    )
    return require_columns(df, needed, table.name)


def _read_csv_table(spark: SparkSession, path: str, table: TableSpec) -> DataFrame:
    header_to_column = {header: name for name, header in table.headers.items()}
    return read_csv(
        spark, path, table.columns, row_number=table.key, renamed=header_to_column
    )


def write_table(df: DataFrame, path: str) -> None:
    """Overwrite the Parquet table at `path`."""
    replace_folder(df.sparkSession, path, df.write.parquet)


def write_and_reload(df: DataFrame, path: str) -> DataFrame:
    """Write a table and read it back, so that downstream actions do not recompute it."""
    write_table(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_and_reload_all(
    spark: SparkSession,
    output_dir: str,
    builders: Mapping[str, Callable[[], DataFrame]],
) -> dict[str, DataFrame]:
    """Build, write and reload independent tables concurrently, each at `<output_dir>/<name>`."""

    def build_table(name: str) -> DataFrame:
        return write_and_reload(builders[name](), f"{output_dir}/{name}")

    return dict(
        zip(
            builders,
            run_concurrently(spark, *(partial(build_table, name) for name in builders)),
        )
    )
