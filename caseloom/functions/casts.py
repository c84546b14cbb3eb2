"""Strict casts that accept only well-formed values, regardless of the session's ANSI mode."""

from caseloom.functions.sql import INTEGRAL_TYPES, literal, quote

# Valid string format per target type. Spark's built-in casts also accept padding, bare years and trailing text.
CAST_PATTERNS = {
    "bigint": r"\A[+-]?[0-9]+\z",
    "double": r"\A[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z",
    "date": r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z",
}


def try_convert(column: str, stored: str, wanted: str) -> str:
    """Cast a column from type ``stored`` to type ``wanted``, returning null for invalid values."""
    quoted_col = quote(column)
    if stored == wanted:
        return quoted_col
    if stored in INTEGRAL_TYPES and wanted == "date":
        return f"date_from_unix_date(try_cast({quoted_col} AS int))"
    cast_expr = f"try_cast({quoted_col} AS {wanted})"
    if stored != "string":
        return cast_expr
    is_valid = f"{quoted_col} RLIKE {literal(CAST_PATTERNS[wanted])}"
    if wanted == "double":
        is_valid += f" AND abs({cast_expr}) < double('inf')"
    return f"IF({is_valid}, {cast_expr}, NULL)"


def is_uncastable(column: str, stored: str, wanted: str) -> str:
    """Return a predicate matching non-null values that cannot be cast to ``wanted``."""
    return f"({quote(column)} IS NOT NULL AND {try_convert(column, stored, wanted)} IS NULL)"


def convert(column: str, stored: str, wanted: str) -> str:
    """Cast a column to ``wanted``. An invalid value fails the job and is included in the error message."""
    quoted_col = quote(column)
    if stored == wanted:
        return quoted_col
    error_prefix = literal(f"column {column} holds a value that is no {wanted}: ")
    error_expr = f"raise_error(concat({error_prefix}, CAST({quoted_col} AS string)))"
    return f"IF({quoted_col} IS NULL, NULL, coalesce({try_convert(column, stored, wanted)}, {error_expr}))"
