"""Parsing of numbers and identifiers from formatted strings. Unparseable values become null."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, regexp_extract, regexp_substr, replace, when

from ledgerlens.functions.names import to_column
from ledgerlens.functions.numeric import finite

# Tokens that represent a missing value in delivered files.
MISSING_TOKENS = ("", "NA", "N/A", "NULL", "null", "NaN", "nan")

# Stricter than Spark's casts, which also accept hexadecimal numbers, type suffixes and "Infinity".
DECIMAL_PATTERN = r"[+-]?(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
_WHITESPACE_PATTERN = r"\p{IsWhite_Space}"


def _remove_characters(text: Column | str, characters: str) -> Column:
    text = to_column(text)
    for character in characters:
        text = replace(text, lit(character))
    return text


def _extract_full_match(text: Column, pattern: str, padding: str) -> Column:
    """Return the text stripped of `padding` if it fully matches `pattern`, otherwise an empty string."""
    return regexp_extract(text, rf"\A{padding}*+({pattern}){padding}*+\z", 1)


def clean_money(text: Column | str) -> Column:
    """Parse an amount such as `$1,234.50`, `-$3.10` or `3.313E+02` as a finite double."""
    return finite(
        _extract_full_match(
            _remove_characters(text, "$,"), DECIMAL_PATTERN, _WHITESPACE_PATTERN
        ).try_cast("double")
    )


def clean_integer(text: Column | str) -> Column:
    """Parse an unsigned integer that may contain thousands separators, such as the year `2,022`."""
    return _extract_full_match(
        _remove_characters(text, ","), "[0-9]{1,9}", _WHITESPACE_PATTERN
    ).try_cast("int")


def clean_identifier(text: Column | str) -> Column:
    """Remove commas and trim whitespace from an identifier. It remains a string to preserve leading zeros."""
    return regexp_substr(
        _remove_characters(text, ","),
        lit(rf"(?s)[^{_WHITESPACE_PATTERN}](?:.*[^{_WHITESPACE_PATTERN}])?"),
    )


def parse_as(text: Column | str, data_type: str) -> Column:
    """Parse a plain CSV field as `data_type`. Numbers may have surrounding spaces but no other formatting."""
    text = to_column(text)
    if data_type == "double":
        return finite(
            _extract_full_match(text, DECIMAL_PATTERN, " ").try_cast("double")
        )
    if data_type == "int":
        return _extract_full_match(text, "[+-]?[0-9]{1,9}", " ").try_cast("int")
    if data_type == "bigint":
        return _extract_full_match(text, "[+-]?[0-9]{1,19}", " ").try_cast("bigint")
    return text.try_cast(data_type)


def type_rank(text: Column | str) -> Column:
    """Infer a field's narrowest type as a rank that can be aggregated with `max`. Return null for a null field."""
    text = to_column(text)
    return (
        when(text.rlike(r"\A *+[+-]?[0-9]{1,18} *+\z"), 0)
        .when(text.rlike(rf"\A *+(?:{DECIMAL_PATTERN}|-?inf) *+\z"), 1)
        .when(text.isNotNull(), 2)
    )


def type_name_from_rank(rank: Column) -> Column:
    """Map a `type_rank` to its Spark type name. All-null columns default to double."""
    return when(rank == 0, "bigint").when(rank == 2, "string").otherwise("double")
