"""Read and write RFC 4180 CSV: UTF-8 with a header, comma-delimited, with quotes doubled inside quoted fields.

Spark's built-in reader silently repairs malformed records, maps fields by position, and reads each file in a
single task in multiline mode. This module reads files as splittable text instead. A multiline record starts and
ends with a line that has an odd number of quotes, and only the lines of those records are reassembled.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    collect_list,
    explode,
    expr,
    format_string,
    get,
    regexp_replace,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from ledgerlens.errors import InputError, MalformedRecordError
from ledgerlens.functions.csv_fields import split_fields, unquote
from ledgerlens.functions.names import to_column, quote_identifiers, make_unique_names
from ledgerlens.functions.text import MISSING_TOKENS, type_name_from_rank, type_rank
from ledgerlens.operators.columns import (
    non_finite_to_null,
    unpivot_as_text,
    values_to_null,
)
from ledgerlens.operators.joins import join_lookup
from ledgerlens.operators.ordering import add_row_number
from ledgerlens.sources.file_order import add_line_numbers
from ledgerlens.sources.files import decode_path, replace_folder
from ledgerlens.workspace import checkpoint, create_local_df, stage_as_parquet

# A quoted field that spans more lines than this is treated as malformed.
MAX_LINES_PER_RECORD = 100_000

# Override Spark's defaults, which escape with backslashes and trim whitespace.
_CSV_OPTIONS = {
    "header": True,
    "lineSep": "\n",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_MAX_ERRORS_SHOWN = 5


def write_csv(df: DataFrame, path: str) -> None:
    """Overwrite the directory `path` with CSV files. Nulls and non-finite values are written as empty fields."""
    replace_folder(
        df.sparkSession, path, non_finite_to_null(df).write.options(**_CSV_OPTIONS).csv
    )


def read_csv(
    spark: SparkSession,
    path: str,
    column_types: Mapping[str, str] | None = None,
    row_number: str | None = None,
    renamed: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read a CSV file, or a directory of CSV files whose columns may be reordered or missing.

    Blank lines are skipped. A record with invalid quoting, or with more or fewer fields than its header, raises
    `MalformedRecordError` with its file and line number.

    Header names are first mapped through `renamed`. Columns in `column_types` are cast to the given type, with
    null where the cast fails; the others get the narrowest type that fits all their values. If `row_number`
    names a column that the files lack, it is added with each row's position in file order.
    """
    records = _assemble_records(add_line_numbers(spark.read.text(path, lineSep="\n")))
    columns, headers = _parse_headers(records, renamed or {})
    if headers.isEmpty():
        raise InputError(f"Found no CSV file with a header in {path}")
    parsed_df = stage_as_parquet(_map_fields_to_columns(records, headers, columns))
    _raise_on_malformed_records(parsed_df)
    if row_number and row_number not in columns:
        parsed_df = add_row_number(parsed_df, ["_file", "_line"], row_number)
    text_df = values_to_null(parsed_df, columns, MISSING_TOKENS)
    dtypes = dict(column_types or {})
    dtypes |= infer_types(text_df, [name for name in columns if name not in dtypes])
    added_columns = [row_number] if row_number and row_number not in columns else []
    return non_finite_to_null(
        text_df.select(
            *quote_identifiers(added_columns),
            *(_cast_column(name, dtypes[name]).alias(name) for name in columns),
        )
    )


def infer_types(df: DataFrame, columns: Sequence[str]) -> dict[str, str]:
    """Infer `bigint`, `double` or `string` for each string column from all of its values."""
    if not columns:
        return {}
    types_df = (
        unpivot_as_text(df, columns)
        .groupBy("variable")
        .agg(type_name_from_rank(F.max(type_rank("category"))))
    )
    return dict.fromkeys(columns, "double") | dict(types_df.collect())


def _cast_column(name: str, data_type: str) -> Column:
    if data_type in ("int", "bigint"):
        # Tools without nullable integers write an integer column with missing values as 1.0, 2.0 and so on.
        return regexp_replace(to_column(name), r"\.0*\s*\z", "").try_cast(data_type)
    return to_column(name).try_cast(data_type)


def _assemble_records(lines: DataFrame) -> DataFrame:
    """Merge multiline records and return each record's `file`, first `line_no` and full `value`, headers included."""
    odd_quote_lines = lines.filter(
        """(octet_length(value) - octet_length(replace(value, '"'))) % 2 = 1"""
    ).drop("value")
    odd_quote_lines = checkpoint(odd_quote_lines)
    if not odd_quote_lines.isEmpty():
        pairs = add_row_number(odd_quote_lines, ["line_no"], "n", by=["file"]).groupBy(
            "file", expr("(n - 1) DIV 2")
        )
        spans = pairs.agg(
            F.min("line_no").alias("opens"), F.max("line_no").alias("closes")
        )
        span_lines = spans.filter(
            f"closes - opens < {MAX_LINES_PER_RECORD}"
        ).selectExpr("file", "opens", "explode(sequence(opens, closes)) AS line_no")
        tagged_df = join_lookup(lines, span_lines, ["file", "line_no"], "left")
        by_record = tagged_df.filter("opens IS NOT NULL").groupBy("file", "opens")
        multiline_df = by_record.agg(
            array_join(sort_array(collect_list(struct("line_no", "value"))).value, "\n")
        )
        lines = (
            tagged_df.filter("opens IS NULL")
            .drop("opens")
            .unionByName(multiline_df.toDF("file", "line_no", "value"))
        )
    return lines.filter(~col("value").isin("", "\r"))


def _parse_headers(
    records: DataFrame, renamed: Mapping[str, str]
) -> tuple[list[str], DataFrame]:
    """Return all column names and a DataFrame of each file's header line, field count and column `positions`."""
    headers = checkpoint(
        records.groupBy("file").agg(F.min(struct("line_no", "value")).alias("first"))
    )
    headers = headers.selectExpr(
        "file", "first.line_no AS header_line", "first.value AS header"
    )
    distinct_headers = headers.groupBy("header").agg(F.min("file").alias("file"))
    fields = transform(split_fields(_strip_trailing_cr("header")), unquote)
    columns_by_header = {
        header: make_unique_names(renamed.get(name, name) for name in names or [])
        for _, header, names in sorted(
            distinct_headers.select("file", "header", fields).collect()
        )
    }
    columns = list(
        dict.fromkeys(name for names in columns_by_header.values() for name in names)
    )
    positions_by_header = {
        header: {name: i for i, name in enumerate(names)}
        for header, names in columns_by_header.items()
    }
    rows = [
        (header, len(positions), [positions.get(name) for name in columns])
        for header, positions in positions_by_header.items()
    ]
    positions_df = create_local_df(
        records.sparkSession, rows, "header string, width int, positions array<int>"
    )
    return columns, checkpoint(join_lookup(headers, positions_df, ["header"]))


def _map_fields_to_columns(
    records: DataFrame, headers: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Split records into named columns, adding `_file`, `_line` and the parse error `_fault` (null if valid)."""
    # A carriage return at the end of a record belongs to the last field, unless the header has one too.
    text = when(col("header").endswith("\r"), _strip_trailing_cr("value")).otherwise(
        col("value")
    )
    split_df = join_lookup(records, headers, ["file"]).withColumn(
        "fields", explode(array(split_fields(text)))
    )
    parse_error = when(col("fields").isNull(), "broken quoting").when(
        size("fields") != col("width"),
        format_string("%d fields instead of %d", size("fields"), "width"),
    )
    return split_df.filter(
        (col("line_no") > col("header_line")) | parse_error.isNotNull()
    ).select(
        col("file").alias("_file"),
        col("line_no").alias("_line"),
        parse_error.alias("_fault"),
        *(
            unquote(get("fields", col("positions")[i])).alias(name)
            for i, name in enumerate(columns)
        ),
    )


def _strip_trailing_cr(name: str) -> Column:
    return regexp_replace(name, r"\r\z", "")


def _raise_on_malformed_records(parsed_df: DataFrame) -> None:
    errors_df = parsed_df.filter("_fault IS NOT NULL").select(
        decode_path("_file").alias("file"), "_line", "_fault"
    )
    if first_errors := errors_df.orderBy("file", "_line").take(_MAX_ERRORS_SHOWN):
        details = "; ".join(
            f"{file}, line {line}: {error}" for file, line, error in first_errors
        )
        raise MalformedRecordError(
            f"Found malformed CSV records, first of all: {details}"
        )
