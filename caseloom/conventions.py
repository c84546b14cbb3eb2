"""Naming conventions that determine column roles and data types."""

from collections.abc import Iterable

CASE_ID_COL = "case_id"
WEEK_COL = "WEEK_NUM"
MONTH = "MONTH"
LABEL_COL = "target"
DECISION_DATE_COL = "date_decision"

# Record index columns of history tables, outermost level first.
ORDINAL_COLS = ("num_group1", "num_group2")

# Columns that feature selection must never drop.
PROTECTED_COLS = (CASE_ID_COL, WEEK_COL, LABEL_COL)

# Types are resolved by exact name, then by suffix: A (amount), P (delay), M (masked category), D (date).
TYPE_BY_NAME = {
    CASE_ID_COL: "bigint",
    WEEK_COL: "bigint",
    **dict.fromkeys(ORDINAL_COLS, "bigint"),
    DECISION_DATE_COL: "date",
}
TYPE_BY_SUFFIX = {"A": "double", "P": "double", "M": "string", "D": "date"}


def resolve_target_type(column: str, source_type: str) -> str:
    """Return the type implied by the column name, or ``source_type`` if no rule matches."""
    return TYPE_BY_NAME.get(column) or TYPE_BY_SUFFIX.get(column[-1:], source_type)


def filter_columns_by_suffix(columns: Iterable[str], suffixes: str) -> list[str]:
    """Return the columns whose last character is in ``suffixes`` (case-sensitive)."""
    return [column for column in columns if column.endswith(tuple(suffixes))]
