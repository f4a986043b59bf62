"""Helpers for raw column names, which may contain spaces, accents, dots and parentheses."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import expr


def quote_identifier(name: str) -> str:
    """Quote `name` with backticks so that Spark treats it as a literal identifier."""
    return "`" + name.replace("`", "``") + "`"


def quote_identifiers(names: Iterable[str]) -> list[str]:
    return [quote_identifier(name) for name in names]


def to_column(col: Column | str) -> Column:
    """Resolve a string to the column with that literal name. A Column is returned unchanged."""
    return expr(quote_identifier(col)) if isinstance(col, str) else col


def make_unique_names(names: Iterable[str], taken: Iterable[str] = ()) -> list[str]:
    """Add numeric suffixes to names that collide with each other or with `taken`, ignoring case as Spark does."""
    seen = {name.casefold() for name in taken}
    unique_names = []
    for name in names:
        candidate, suffix = name, 1
        while candidate.casefold() in seen:
            suffix += 1
            candidate = f"{name}_{suffix}"
        seen.add(candidate.casefold())
        unique_names.append(candidate)
    return unique_names
