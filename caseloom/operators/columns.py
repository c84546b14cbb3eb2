"""Projections that depend only on a table's schema. All support streaming DataFrames."""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from caseloom.conventions import (
    CASE_ID_COL,
    DECISION_DATE_COL,
    MONTH,
    resolve_target_type,
    filter_columns_by_suffix,
)
from caseloom.functions.casts import convert, try_convert
from caseloom.functions.dates import days_from
from caseloom.functions.numbers import finite_or_null
from caseloom.functions.sql import (
    TEMPORAL_TYPES,
    STRING_TYPES,
    get_columns_by_type,
    quote,
)

CATEGORICAL_METADATA_KEY = "categorical"


def cast_by_convention(frame: DataFrame, strict: bool = True) -> DataFrame:
    """Cast each column to the type implied by its name.

    A value that can't be cast fails the job, or becomes null if ``strict`` is false.
    """
    cast_fn = convert if strict else try_convert
    return frame.selectExpr(
        *[
            f"{cast_fn(column, source_type, resolve_target_type(column, source_type))} AS {quote(column)}"
            for column, source_type in frame.dtypes
        ]
    )


def to_relative_days(
    frame: DataFrame,
    anchor_col: str = DECISION_DATE_COL,
    calendar_cols: Collection[str] = (MONTH,),
) -> DataFrame:
    """Convert each date column to a signed offset in whole days from ``anchor_col``.

    ``anchor_col`` and ``calendar_cols`` are dropped so that a model can't learn from when
    a case was decided.
    """
    return frame.selectExpr(
        *[
            (
                f"{days_from(quote(anchor_col), quote(column), dtype)} AS {quote(column)}"
                if dtype in TEMPORAL_TYPES
                else quote(column)
            )
            for column, dtype in frame.dtypes
            if column != anchor_col and column not in calendar_cols
        ]
    )


def select_by_suffix(
    frame: DataFrame,
    suffixes: str,
    prefix: str = "",
    key_cols: Sequence[str] = (CASE_ID_COL,),
) -> DataFrame:
    """Select the keys and the columns ending in any letter of ``suffixes``, adding ``prefix`` to non-key names."""
    matching_cols = [
        column
        for column in filter_columns_by_suffix(frame.columns, suffixes)
        if column not in key_cols
    ]
    return frame.selectExpr(
        *map(quote, key_cols),
        *[f"{quote(column)} AS {quote(prefix + column)}" for column in matching_cols],
    )


def select_finite_numbers(frame: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select the given columns as doubles, replacing NaN and infinity with null."""
    return frame.selectExpr(
        *[f"{finite_or_null(quote(column))} AS {quote(column)}" for column in columns]
    )


def mark_categoricals(frame: DataFrame) -> DataFrame:
    """Mark each string column as categorical in its field metadata, which survives joins and Parquet round trips."""
    marked_cols = {}
    for column in get_columns_by_type(frame, STRING_TYPES):
        metadata = {**frame.schema[column].metadata, CATEGORICAL_METADATA_KEY: True}
        marked_cols[column] = expr(quote(column)).alias(column, metadata=metadata)
    return frame.select(
        *[marked_cols.get(column, quote(column)) for column in frame.columns]
    )


def get_categorical_columns(frame: DataFrame) -> list[str]:
    """Return the names of the columns marked by :func:`mark_categoricals`."""
    return [
        field.name
        for field in frame.schema
        if field.metadata.get(CATEGORICAL_METADATA_KEY)
    ]


def split_by_type(
    frame: DataFrame, key_col: str = CASE_ID_COL
) -> tuple[DataFrame, DataFrame]:
    """Split the columns into a non-categorical and a categorical DataFrame, each with the key column first."""
    categorical_cols = [
        column for column in get_categorical_columns(frame) if column != key_col
    ]
    other_cols = [
        column
        for column in frame.columns
        if column != key_col and column not in categorical_cols
    ]
    return frame.selectExpr(*map(quote, [key_col, *other_cols])), frame.selectExpr(
        *map(quote, [key_col, *categorical_cols])
    )
