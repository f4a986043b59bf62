"""Helpers for keying documents, running vectorised UDFs over their text, and joining results back to them."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    crc32,
    lit,
    md5,
    struct,
    unhex,
    xxhash64,
)

from ledgerlens.functions.names import quote_identifier
from ledgerlens.llm.sieve import sparse_join

SLICE_BYTES = 2 << 20
MAX_DOC_ID = (1 << 63) - 1

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def read_corpus_table(
    spark: SparkSession, source_dir: str, table_name: str
) -> DataFrame:
    """Read the Parquet table `table_name` from `source_dir`."""
    return spark.read.parquet(f"{str(source_dir).rstrip('/')}/{table_name}.parquet")


def text_or_empty() -> Column:
    return coalesce(col("text"), lit(""))


def text_digest(text: Column) -> Column:
    """Return the 128-bit MD5 digest of a text, wide enough to make accidental collisions negligible in any corpus."""
    return unhex(md5(text))


def row_key() -> Column:
    """Build a non-null join key shared only by duplicate rows. Its `id` field defines the document order."""
    non_null_id = coalesce(col("doc_id").cast("long"), lit(MAX_DOC_ID))
    return struct(non_null_id.alias("id"), xxhash64(text_or_empty()).alias("text_hash"))


def in_fold(fold: int, num_folds: int) -> Column:
    """Check whether the CRC-32 of `doc_id` as a string, modulo `num_folds`, equals `fold`. False for null ids."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def join_doc_results(docs: DataFrame, results_df: DataFrame) -> DataFrame:
    """Nest each document in a `doc` struct and left join `results_df`, matching its `key` column to `row_key`."""
    keyed_docs = docs.select(struct("*").alias("doc"), row_key().alias("key"))
    return sparse_join(keyed_docs, results_df, "key", "left")


def flatten_doc_struct(rows: DataFrame, **result_columns: Column) -> DataFrame:
    """Flatten the `doc` struct into columns. `result_columns` replace fields with the same name or are appended."""
    field_names = rows.schema["doc"].dataType.names
    doc_columns = [
        result_columns.pop(name.lower(), col(f"doc.{quote_identifier(name)}")).alias(
            name
        )
        for name in field_names
    ]
    return rows.select(
        *doc_columns, *(column.alias(name) for name, column in result_columns.items())
    )


def slice_by_size(sizes: np.ndarray, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Split rows into contiguous slices, each with a total size below `limit` plus the size of its last row."""
    start_indices = np.unique((np.cumsum(sizes) - sizes) // limit, return_index=True)[1]
    return (
        slice(start, end)
        for start, end in pairwise([*start_indices.tolist(), len(sizes)])
    )


def byte_lengths(texts: pa.Array) -> np.ndarray:
    return pc.binary_length(texts).to_numpy().astype(np.int64)


def limit_arrow_batch_bytes(spark: SparkSession) -> None:
    """Cap the size of Arrow batches sent to Python, unless the session already sets a limit. Results are unaffected.

    Spark's default suits narrow rows. Text batches grow to tens of megabytes, with several copies held off-heap.
    """
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, 2 * SLICE_BYTES)


def make_text_udf(
    func: Callable[..., pa.Array], return_type: str, slice_bytes: int = SLICE_BYTES
) -> Callable:
    """Create an Arrow UDF from a function over Arrow arrays whose first argument is the text column.

    Null texts become empty strings, and `func` receives about `slice_bytes` of text per call to bound memory usage.
    """

    def apply_in_slices(*columns: pa.Array) -> pa.Array:
        texts = columns[0].fill_null("")
        other_columns = columns[1:]
        slices = slice_by_size(byte_lengths(texts), slice_bytes)
        return pa.concat_arrays(
            [
                func(texts[rows], *(column[rows] for column in other_columns))
                for rows in slices
            ]
        )

    limit_arrow_batch_bytes(SparkSession.active())
    return arrow_udf(apply_in_slices, return_type)
