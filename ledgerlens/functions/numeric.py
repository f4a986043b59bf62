"""Numeric column expressions that represent missing values only as null."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    expr,
    lit,
    log1p,
    nanvl,
    rint,
    signum,
    split,
    try_divide,
    when,
)

from ledgerlens.functions.names import to_column, quote_identifier

DECISION_THRESHOLD = 0.5


def double(value: float | None) -> Column:
    """Return a double literal, or a null of type double if `value` is None."""
    return lit(None).cast("double") if value is None else lit(float(value))


def double_array_literal(values: Iterable[float | None]) -> Column:
    """Return an array literal of doubles."""
    sql_literals = (
        "double(NULL)" if value is None else f"double('{float(value)!r}')"
        for value in values
    )
    return expr(f"array({', '.join(sql_literals)})")


def integers(values: Iterable[int], element_type: str = "int") -> Column:
    """Return an array literal of integers, parsed from a single string to keep planning cheap for long arrays."""
    return split(lit(",".join(map(str, values))), ",").cast(f"array<{element_type}>")


def finite(value: Column | str) -> Column:
    """Replace NaN and positive or negative infinity with null."""
    # x * 0 is NaN in all three cases. Avoiding a branch lets Spark evaluate an expensive x once instead of twice.
    if isinstance(value, str):
        return expr(
            f"nanvl({quote_identifier(value)} * 0 + {quote_identifier(value)}, NULL)"
        )
    return nanvl(value * 0 + value, lit(None))


def safe_ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the quotient, or null if it is undefined or not finite."""
    return finite(try_divide(to_column(numerator), to_column(denominator)))


def log_modulus(value: Column | str) -> Column:
    """Compute sign(x) * ln(1 + |x|), which compresses both tails and preserves the sign."""
    value = to_column(value)
    return signum(value) * log1p(F.abs(value))


def round_half_even(value: Column | str, digits: int) -> Column:
    """Round to `digits` decimal places with ties to even, scaling and rounding entirely in double precision."""
    scale = 10.0**digits
    return rint(to_column(value) * scale) / scale


def apply_threshold(
    prob: Column | str, threshold: float = DECISION_THRESHOLD
) -> Column:
    """Return 1 if `prob` is at or above the threshold, 0 if it is below, and null if it is null."""
    return (to_column(prob) >= threshold).cast("int")


def is_probability(value: Column | str) -> Column:
    """Check whether the value is in [0, 1]. False for NaN."""
    return to_column(value).between(0.0, 1.0)


def is_binary(value: Column | str) -> Column:
    """Check whether the value is 0 or 1."""
    return to_column(value).isin(0, 1)


def binary_label(value: Column | str) -> Column:
    """Return the label if it is 0 or 1, otherwise null (unlabelled)."""
    return when(is_binary(value), to_column(value))


def holds(condition: Column) -> Column:
    """Coalesce a null condition to false, so that it can be negated safely."""
    return coalesce(condition, lit(False))


def count_true(*conditions: Column) -> Column:
    """Count the conditions that are true for each row."""
    return sum((holds(condition).cast("int") for condition in conditions), lit(0))
