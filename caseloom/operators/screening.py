"""Drop mostly null columns, and string columns that are constant or high-cardinality."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, when

from caseloom.conventions import PROTECTED_COLS
from caseloom.frames import Tables, union_table_reports, materialize_report
from caseloom.functions.sql import STRING_TYPES, get_columns_by_type, quote
from caseloom.operators.profiles import (
    profile_cardinality,
    count_distinct_capped,
    null_counts,
    null_profile,
    aggregate_per_column,
)

KEPT = "kept"
SPARSE = "sparse"
CONSTANT = "constant"
TOO_MANY_VALUES = "too_many_values"
CORRELATED = "correlated"


@dataclass(frozen=True)
class ColumnRules:
    """Thresholds above which a column is dropped. A column exactly at a threshold is kept."""

    max_null_ratio: float = 0.7
    max_categories: int = 200
    max_correlation: float = 0.8

    def is_sparse(self, n_null: Column, n_rows: Column) -> Column:
        """Check whether the null ratio exceeds the threshold. Decimal arithmetic keeps the boundary exact."""
        return n_null > n_rows * expr(f"{self.max_null_ratio}BD")

    def verdict_on_values(self, n_distinct: Column) -> Column:
        """Classify a string column by its distinct count."""
        return (
            when(n_distinct == 1, CONSTANT)
            .when(n_distinct > self.max_categories, TOO_MANY_VALUES)
            .otherwise(KEPT)
        )


DEFAULT_RULES = ColumnRules()


def classify_columns(df: DataFrame, rules: ColumnRules = DEFAULT_RULES) -> DataFrame:
    """Return each column's ``n_rows``, ``n_null``, ``n_values`` and ``fate`` under the null and cardinality rules.

    ``n_values`` is a string column's distinct count, including null, capped at ``max_categories + 1``.
    The cap makes this a single aggregation with a small state, which shuffles no raw values and also
    works on streaming DataFrames.
    """
    string_cols = set(get_columns_by_type(df, STRING_TYPES))

    def build_aggs(column: str) -> dict[str, str]:
        n_distinct = (
            count_distinct_capped(column, rules.max_categories + 1)
            if column in string_cols
            else "NULL"
        )
        return {**null_counts(column), "n_values": f"CAST({n_distinct} AS int)"}

    status = (
        when(_is_protected(), KEPT)
        .when(rules.is_sparse(col("n_null"), col("n_rows")), SPARSE)
        .otherwise(rules.verdict_on_values(col("n_values")))
    )
    return aggregate_per_column(df, df.columns, build_aggs).withColumn("fate", status)


def drop_sparse_columns(
    tables: Tables, rules: ColumnRules = DEFAULT_RULES
) -> tuple[Tables, DataFrame]:
    """Drop mostly null columns. Return the resulting tables and the decision for every column."""
    is_kept = _is_protected() | ~rules.is_sparse(col("n_null"), col("n_rows"))
    decisions_df = materialize_report(
        union_table_reports(tables, null_profile).withColumn("kept", is_kept)
    )
    return _drop_columns(tables, decisions_df.filter("NOT kept")), decisions_df


def drop_degenerate_strings(
    tables: Tables, rules: ColumnRules = DEFAULT_RULES
) -> tuple[Tables, DataFrame]:
    """Drop constant and high-cardinality string columns. Return the tables and the decision per string column."""
    string_tables = {
        name: df.selectExpr(*map(quote, get_columns_by_type(df, STRING_TYPES)))
        for name, df in tables.items()
    }
    status = when(_is_protected(), KEPT).otherwise(
        rules.verdict_on_values(col("n_distinct"))
    )
    decisions_df = materialize_report(
        profile_cardinality(string_tables)
        .drop("has_null")
        .withColumn("verdict", status)
    )
    return (
        _drop_columns(tables, decisions_df.filter(col("verdict") != KEPT)),
        decisions_df,
    )


def _is_protected() -> Column:
    return col("column_name").isin(*PROTECTED_COLS)


def _drop_columns(tables: Tables, dropped_df: DataFrame) -> Tables:
    dropped_cols = {(row.table_name, row.column_name) for row in dropped_df.collect()}
    return {
        name: df.selectExpr(
            *[
                quote(column)
                for column in df.columns
                if (name, column) not in dropped_cols
            ]
        )
        for name, df in tables.items()
    }
