"""Scalers that work on named columns, ignore missing values and use exact quantiles.

MLlib's scalers require complete vectors, use approximate quantiles and map a constant column to 0.5 in
min-max scaling, so they do not give the same results.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_position, col, element_at, lit

from ledgerlens.functions.names import to_column
from ledgerlens.functions.numeric import double, double_array_literal, finite
from ledgerlens.operators.quantiles import QUARTILES, column_quantiles
from ledgerlens.operators.summaries import column_moments
from ledgerlens.sources.files import JsonPersistenceMixin


@dataclass(frozen=True)
class Scaler(JsonPersistenceMixin):
    """Maps x to (x - centre) / scale. A zero scale is treated as 1; a column fitted without values gives null."""

    centres: dict[str, float | None]
    scales: dict[str, float | None]

    @classmethod
    def standard(cls, df: DataFrame, columns: Sequence[str]) -> "Scaler":
        """Fit the mean and the population standard deviation."""
        stats = column_moments(df, columns).items()
        return cls(
            {name: row.mean for name, row in stats},
            {
                name: row.variance and math.sqrt(row.variance * (row.n - 1) / row.n)
                for name, row in stats
            },
        )

    @classmethod
    def minmax(cls, df: DataFrame, columns: Sequence[str]) -> "Scaler":
        """Fit the minimum and the range. Values outside the fitted range are not clipped."""
        stats = column_moments(df, columns).items()
        return cls(
            {name: row.min_value for name, row in stats},
            {
                name: row.max_value - row.min_value if row.n else None
                for name, row in stats
            },
        )

    @classmethod
    def robust(cls, df: DataFrame, columns: Sequence[str]) -> "Scaler":
        """Fit the median and the interquartile range."""
        stats = column_quantiles(df, columns, QUARTILES)
        return cls.from_quartiles(
            {name: (row.q1, row.median, row.q3) for name, row in stats.items()}
        )

    @classmethod
    def from_quartiles(cls, quartiles: dict[str, Sequence[float | None]]) -> "Scaler":
        return cls(
            {name: median for name, (_, median, _) in quartiles.items()},
            {
                name: None if q1 is None else q3 - q1
                for name, (q1, _, q3) in quartiles.items()
            },
        )

    def scaled(self, column: str, value: Column | None = None) -> Column:
        """Scale `column`, or the `value` expression if given, using the parameters fitted for `column`."""
        value = finite(column) if value is None else value
        return (value - double(self.centres[column])) / (self.scales[column] or 1.0)

    def scaled_long(self, variable_col: str = "variable") -> Column:
        """Scale the `value` column of a long-format table, where `variable_col` names each row's fitted column."""
        position = array_position(
            lit(list(self.centres)), to_column(variable_col)
        ).cast("int")
        scales = [self.scales[name] or 1.0 for name in self.centres]
        centre, scale = (
            element_at(double_array_literal(params), position)
            for params in (self.centres.values(), scales)
        )
        return (col("value") - centre) / scale

    def transform(self, df: DataFrame) -> DataFrame:
        """Replace every fitted column with its scaled values."""
        return df.withColumns({name: self.scaled(name) for name in self.centres})
