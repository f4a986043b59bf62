"""Strict RFC 4180 parsing of individual CSV lines.

Spark's CSV reader silently repairs malformed quoting and binds fields by position. Neither is acceptable
when validating delivered files, so these expressions parse the raw line.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    concat,
    length,
    lit,
    octet_length,
    regexp_extract_all,
    replace,
    substring,
    when,
)

from ledgerlens.functions.text import MISSING_TOKENS

# Possessive quantifiers keep matching linear-time and avoid stack overflows on long fields.
_FIELD_PATTERN = r'"(?:[^"]++|"")*+"|[^",]*+'
_MISSING_FIELDS = (*MISSING_TOKENS, *(f'"{token}"' for token in MISSING_TOKENS))


def split_fields(line: Column) -> Column:
    """Split a line into fields, keeping their quotes. Return null if the quoting is malformed."""
    terminated_line = concat(line, lit(","))
    fields = regexp_extract_all(terminated_line, lit(rf"\G({_FIELD_PATTERN}),"), 1)
    # Matching stops at the first malformed field, so only a well-formed line is fully consumed.
    return when(octet_length(array_join(fields, ",")) == octet_length(line), fields)


def unquote(field: Column) -> Column:
    """Strip a field's enclosing quotes and unescape doubled quotes."""
    content = substring(field, 2, length(field) - 2)
    return when(field.startswith('"'), replace(content, lit('""'), lit('"'))).otherwise(
        field
    )


def is_missing(field: Column) -> Column:
    """Check whether a field, quoted or unquoted, is a missing-value token."""
    return field.isin(*_MISSING_FIELDS)


def parse_field_value(field: Column) -> Column:
    """Return the unquoted field, or null if it is a missing-value token."""
    return when(~is_missing(field), unquote(field))
