"""SQL quoting helpers and the data type groups that other functions dispatch on."""

import json
from collections.abc import Collection, Iterable

from pyspark.sql import DataFrame

STRING_TYPES = frozenset({"string"})
INTEGRAL_TYPES = frozenset({"tinyint", "smallint", "int", "bigint"})
FLOATING_TYPES = frozenset({"float", "double"})
NUMERIC_TYPES = INTEGRAL_TYPES | FLOATING_TYPES | {"decimal"}
NUMERIC_OR_BOOLEAN_TYPES = NUMERIC_TYPES | {"boolean"}
TEMPORAL_TYPES = frozenset({"date", "timestamp", "timestamp_ntz"})


def quote(column: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + column.replace("`", "``") + "`"


def literal(text: str) -> str:
    """Escape text as a SQL string literal, preventing Spark's ``${variable}`` substitution."""
    return (
        "'"
        + text.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        + "'"
    )


def json_literal(value: list | dict, dtype: str) -> str:
    """Encode a large list or map as a single JSON literal, which Spark parses once during query planning."""
    return f"from_json({literal(json.dumps(value))}, '{dtype}')"


def array_of(expressions: Iterable[str], element_type: str) -> str:
    """Build an array of expressions cast to ``element_type``, preserving that type even when empty."""
    elements = ", ".join(
        f"CAST({expression} AS {element_type})" for expression in expressions
    )
    return f"CAST(array({elements}) AS array<{element_type}>)"


def is_type_in(dtype: str, types: Collection[str]) -> bool:
    """Check whether ``dtype`` is in ``types``, ignoring precision and scale."""
    return dtype.partition("(")[0] in types


def get_columns_by_type(
    df: DataFrame, types: Collection[str], exclude: Collection[str] = ()
) -> list[str]:
    """Return the names of the columns with the given types, in schema order."""
    return [
        column
        for column, dtype in df.dtypes
        if is_type_in(dtype, types) and column not in exclude
    ]
