"""Outlier fences that can be fitted on one DataFrame and applied to any other."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame

from ledgerlens.functions.names import to_column
from ledgerlens.functions.numeric import double
from ledgerlens.operators.quantiles import column_quantiles
from ledgerlens.sources.files import JsonPersistenceMixin


@dataclass(frozen=True)
class Fences(JsonPersistenceMixin):
    """Per-column outlier bounds, set `factor` times the interquantile range beyond a lower and an upper quantile."""

    quantiles: dict[str, Sequence[float | None]]
    factor: float

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        names: Sequence[str],
        quantile_range: tuple[float, float],
        factor: float,
        rank_error: float = 0.0,
    ) -> "Fences":
        """Compute the quantiles of all columns from the same untrimmed rows."""
        quantiles_by_column = column_quantiles(
            df, names, {"low": quantile_range[0], "high": quantile_range[1]}, rank_error
        )
        return cls(
            {name: [row.low, row.high] for name, row in quantiles_by_column.items()},
            factor,
        )

    def bounds(self, name: str) -> tuple[float | None, float | None]:
        """Return the column's lower and upper fences, or `(None, None)` if it had no values when fitted."""
        low, high = self.quantiles[name]
        if low is None:
            return None, None
        return low - self.factor * (high - low), high + self.factor * (high - low)

    def within(self, name: str) -> Column:
        """Return a predicate for values between the fences, inclusive."""
        return to_column(name).between(*map(double, self.bounds(name)))

    def within_all(self) -> Column:
        return reduce(and_, map(self.within, self.quantiles))

    def under(self, name: str) -> Column:
        """Return a predicate for finite values at or below the upper fence."""
        return (to_column(name) > -math.inf) & (
            to_column(name) <= double(self.bounds(name)[1])
        )


def quartile_fences(df: DataFrame, names: Sequence[str], factor: float = 1.5) -> Fences:
    """Fit Tukey's fences at `factor` * IQR beyond the quartiles."""
    return Fences.fit(df, names, (0.25, 0.75), factor)


def percentile_fences(
    df: DataFrame, names: Sequence[str], factor: float = 5.0, rank_error: float = 0.0
) -> Fences:
    """Fit wide fences around the 1st and 99th percentiles, intended to catch only extreme outliers."""
    return Fences.fit(df, names, (0.01, 0.99), factor, rank_error)


def trim_upper_fence(df: DataFrame, name: str, factor: float = 1.5) -> DataFrame:
    """Keep rows at or below Q3 + factor * IQR. No lower fence is applied; rows with missing values are dropped."""
    return df.filter(quartile_fences(df, [name], factor).under(name))
