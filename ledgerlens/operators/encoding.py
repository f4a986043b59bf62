"""Encoders for categorical columns. Strings are matched exactly and sorted by code point.

Label and binary encoders keep their mappings in a DataFrame. One-hot encoding adds a column per category, so its
vocabulary becomes part of the schema; the other two are far cheaper for high-cardinality columns.
"""

import json
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    expr,
    from_json,
    getbit,
    lit,
    lpad,
    rpad,
)

from ledgerlens.functions.names import (
    to_column,
    quote_identifier,
    quote_identifiers,
    make_unique_names,
)
from ledgerlens.operators.joins import join_lookup
from ledgerlens.operators.ordering import add_row_number
from ledgerlens.operators.rows import drop_missing
from ledgerlens.operators.summaries import distinct_values
from ledgerlens.sources.files import JsonPersistenceMixin
from ledgerlens.sources.tables import write_table


@dataclass(frozen=True)
class LabelEncoder:
    """Encodes a column's sorted distinct values as 0 to k - 1, using a lookup table of that column and `_code`."""

    name: str
    codes: DataFrame

    @classmethod
    def fit(cls, df: DataFrame, name: str) -> "LabelEncoder":
        numbered_df = add_row_number(
            drop_missing(df, name).select(quote_identifier(name)).distinct(),
            [name],
            "_code",
        )
        return cls(
            name, numbered_df.selectExpr(quote_identifier(name), "_code - 1 AS _code")
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LabelEncoder":
        codes = spark.read.parquet(path)
        return cls(codes.columns[0], codes)

    def save(self, path: str) -> None:
        write_table(self.codes, path)

    def transform(self, df: DataFrame, into: str) -> DataFrame:
        """Add each row's code as the column `into`. Missing and unseen values map to null."""
        return join_lookup(df, self.codes, [self.name], "left").withColumnRenamed(
            "_code", into
        )


@dataclass(frozen=True)
class BinaryEncoder:
    """Encodes values as 1 to k in order of first appearance, using `width` bits. Missing and unseen values map to 0."""

    name: str
    codes: DataFrame
    width: int

    @classmethod
    def fit(cls, df: DataFrame, name: str, order: str) -> "BinaryEncoder":
        """Assign codes by each value's minimum `order`, a unique key column that defines the row order."""
        first_seen_df = (
            drop_missing(df, name)
            .groupBy(quote_identifier(name))
            .agg(F.min(quote_identifier(order)).alias("_first"))
        )
        return cls._of(
            add_row_number(first_seen_df, ["_first"], "_code").drop("_first")
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "BinaryEncoder":
        return cls._of(spark.read.parquet(path))

    @classmethod
    def _of(cls, codes: DataFrame) -> "BinaryEncoder":
        return cls(codes.columns[0], codes, codes.count().bit_length())

    def save(self, path: str) -> None:
        write_table(self.codes, path)

    def with_codes(self, df: DataFrame, into: str) -> DataFrame:
        """Add each row's integer code as the column `into`."""
        encoded_df = join_lookup(df, self.codes, [self.name], "left")
        return encoded_df.withColumn(into, expr("coalesce(_code, 0)")).drop("_code")

    def bits(self, code_col: str) -> dict[str, Column]:
        """Split a code into the 0/1 columns `<name>_0`, `<name>_1` and so on, most significant bit first."""
        return {
            f"{self.name}_{position}": getbit(
                to_column(code_col), lit(self.width - 1 - position)
            ).cast("int")
            for position in range(self.width)
        }

    def bit_text(self, code_col: str) -> Column:
        return lpad(F.bin(to_column(code_col)), self.width, "0")

    def transform(self, df: DataFrame) -> DataFrame:
        """Replace the input column with its bit columns, at the same position."""
        encoded_df = self.with_codes(df, "_own_code")
        return replace_column(encoded_df, self.name, self.bits("_own_code")).drop(
            "_own_code"
        )


@dataclass(frozen=True)
class OneHotEncoder(JsonPersistenceMixin):
    """Creates one indicator per sorted category, dropping none. Missing and unseen values are false in every indicator."""

    name: str
    prefix: str
    vocabulary: list

    @classmethod
    def fit(cls, df: DataFrame, name: str, prefix: str) -> "OneHotEncoder":
        return cls(
            name, prefix, [row[0] for row in distinct_values(df, name).collect()]
        )

    @property
    def labels(self) -> list[str]:
        return [f"{self.prefix}_{value}" for value in self.vocabulary]

    def position(self) -> Column:
        """Return the value's 1-based index in the vocabulary, or 0 if it is missing or unseen."""
        dtype = {bool: "boolean", int: "bigint", float: "double"}.get(
            type(next(iter(self.vocabulary), "")), "string"
        )
        categories = from_json(
            lit(json.dumps(self.vocabulary, default=str)), f"array<{dtype}>"
        )
        return coalesce(
            array_position(categories, to_column(self.name).cast(dtype)).cast("int"),
            lit(0),
        )

    def flag_text(self) -> Column:
        """Return the one-hot vector as a bit string, with one digit per indicator."""
        return rpad(lpad(lit("1"), self.position(), "0"), len(self.vocabulary), "0")

    def transform(self, df: DataFrame) -> DataFrame:
        """Replace the input column with boolean indicators. `labels` that differ only in case get a numeric suffix."""
        names = make_unique_names(self.labels, taken=df.columns)
        indicators = {
            name: expr(f"_hot = {position}") for position, name in enumerate(names, 1)
        }
        return replace_column(
            df.withColumn("_hot", self.position()), self.name, indicators
        ).drop("_hot")


def replace_column(
    df: DataFrame, name: str, replacements: dict[str, Column]
) -> DataFrame:
    """Replace the named column with `replacements`, at the same position."""
    index = df.columns.index(name)
    return df.select(
        *quote_identifiers(df.columns[:index]),
        *(column.alias(new_name) for new_name, column in replacements.items()),
        *quote_identifiers(df.columns[index + 1 :]),
    )
