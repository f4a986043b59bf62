"""Column selection, cleaning and reshaping."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, log1p, when
from pyspark.sql.types import NumericType

from ledgerlens.errors import MissingColumnsError
from ledgerlens.functions.names import to_column, quote_identifiers
from ledgerlens.functions.numeric import finite, round_half_even

FLOATING_TYPES = ("double", "float")


def require_columns(
    df: DataFrame, names: Iterable[str], table_name: str = "The table"
) -> DataFrame:
    """Return `df` unchanged, or raise `MissingColumnsError` listing every missing column."""
    existing = set(df.columns)
    missing = [name for name in names if name not in existing]
    if missing:
        raise MissingColumnsError(
            f"{table_name} lacks the needed column(s): {', '.join(missing)}"
        )
    return df


def select_columns(
    df: DataFrame, names: Sequence[str], if_present: bool = False
) -> DataFrame:
    """Select the named columns in the given order. Missing columns raise an error unless `if_present` is set."""
    if if_present:
        names = [name for name in names if name in df.columns]
    return require_columns(df, names).select(*quote_identifiers(names))


def drop_columns(df: DataFrame, names: Sequence[str], strict: bool = True) -> DataFrame:
    """Drop the named columns. Missing columns raise an error if `strict` is set and are ignored otherwise."""
    return (require_columns(df, names) if strict else df).drop(*names)


def numeric_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    """Return the names of the numeric columns, omitting booleans and any listed in `exclude`."""
    return [
        f.name
        for f in df.schema
        if isinstance(f.dataType, NumericType) and f.name not in exclude
    ]


def select_numeric(df: DataFrame, exclude: Sequence[str] = ()) -> DataFrame:
    """Select only the columns returned by `numeric_columns`."""
    return select_columns(df, numeric_columns(df, exclude))


def map_columns(
    df: DataFrame, names: Iterable[str], func: Callable[[str], Column], into: str = "{}"
) -> DataFrame:
    """Apply `func` to each column name, writing the results in place or to columns named by the template `into`."""
    return df.withColumns({into.format(name): func(name) for name in names})


def non_finite_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN and infinite values with null in every floating-point column."""
    return map_columns(
        df, [name for name, dtype in df.dtypes if dtype in FLOATING_TYPES], finite
    )


def values_to_null(df: DataFrame, names: Sequence[str], values: Sequence) -> DataFrame:
    """Replace sentinel values, such as 0 or -1, with null."""
    return map_columns(
        df, names, lambda name: when(~to_column(name).isin(*values), to_column(name))
    )


def add_log_features(
    df: DataFrame, names: Sequence[str], into: str = "log_{}"
) -> DataFrame:
    """Add ln(1 + x) for each column. The result is null where x <= -1."""
    return map_columns(df, names, lambda name: log1p(to_column(name)), into)


def round_columns(df: DataFrame, digits: Mapping[str, int]) -> DataFrame:
    """Round each column in `digits` to its number of decimal places, using half-even rounding."""
    return df.withColumns(
        {name: round_half_even(name, scale) for name, scale in digits.items()}
    )


def unpivot_numeric(
    df: DataFrame,
    names: Sequence[str],
    keep: Sequence[str] = (),
    name: str = "variable",
) -> DataFrame:
    """Unpivot numeric columns to long format: the `keep` columns, the column name in `name`, and a finite or null `value`.

    The statistics operators take long format so that a single aggregation handles any number of columns.
    """
    doubles_df = df.selectExpr(
        *quote_identifiers(keep),
        *(f"double({c}) AS {c}" for c in quote_identifiers(names)),
    )
    long_df = doubles_df.unpivot(
        quote_identifiers(keep), quote_identifiers(names), name, "value"
    )
    return long_df.withColumn("value", finite("value"))


def unpivot_as_text(
    df: DataFrame, names: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot columns of any type to long format: the `keep` columns, `variable`, and the string value in `category`."""
    strings_df = df.selectExpr(
        *quote_identifiers(keep),
        *(f"string({c}) AS {c}" for c in quote_identifiers(names)),
    )
    return strings_df.unpivot(
        quote_identifiers(keep), quote_identifiers(names), "variable", "category"
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicate rows and filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_with_source(dfs: Mapping[str, DataFrame], name: str) -> DataFrame:
    """Union DataFrames, prepending a column `name` that identifies the source of each row."""
    return union_by_name(
        df.select(lit(source).alias(name), "*") for source, df in dfs.items()
    )
