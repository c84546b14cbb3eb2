"""Helpers for building small test inputs and comparing results."""

import math
from collections.abc import Iterable
from fractions import Fraction
from operator import mul
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

NAN = float("nan")
INF = float("inf")


def write_parquet(path: Path, **columns) -> str:
    """Write a single Parquet file, preserving row order."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.table(columns), path)
    return str(path)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run SQL in DuckDB, with each Parquet file in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def sql_rows(sql: str, data_dir: str) -> list[tuple]:
    """Return the result of :func:`run_sql` as a list of tuples."""
    return _to_tuples(run_sql(sql, data_dir))


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the DataFrame has the same columns, types and rows as the SQL result."""
    actual = df.toArrow()
    expected = run_sql(sql, data_dir)
    assert _column_types(actual) == _column_types(expected)
    assert_rows(_to_tuples(actual), _to_tuples(expected))


def assert_rows(actual: DataFrame | Iterable, expected: DataFrame | Iterable) -> None:
    """Assert that rows match in any order, comparing floats with a tolerance and treating NaNs as equal."""
    actual, expected = (
        sorted(
            map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    assert len(actual) == len(expected), f"{actual[:20]} != {expected[:20]}"
    for left, right in zip(actual, expected):
        assert _values_equal(left, right), f"{left} != {right}"


def pairwise_auc(labelled_scores: Iterable[tuple[int, float | None]]) -> float | None:
    """Compute a reference AUC by comparing every positive-negative pair."""
    scored = [
        (label, score)
        for label, score in labelled_scores
        if score is not None and not math.isnan(score)
    ]
    positives, negatives = (
        [score for label, score in scored if label == class_label]
        for class_label in (1, 0)
    )
    u_statistic = sum(
        (pos > neg) + (pos == neg) / 2 for pos in positives for neg in negatives
    )
    return (
        u_statistic / (len(positives) * len(negatives))
        if positives and negatives
        else None
    )


def exact_correlation(left: list, right: list) -> tuple[int, float | None]:
    """Return the number of non-null pairs and their Pearson correlation, using rational arithmetic."""
    rows = [pair for pair in zip(left, right) if None not in pair]
    if not all(math.isfinite(value) for pair in rows for value in pair):
        return len(rows), None
    xs, ys = ([Fraction(pair[i]) for pair in rows] for i in (0, 1))
    xy, xx, yy = (
        len(a) * sum(map(mul, a, b)) - sum(a) * sum(b)
        for a, b in [(xs, ys), (xs, xs), (ys, ys)]
    )
    return len(rows), (
        math.sqrt(xy * xy / (xx * yy)) * (1 if xy > 0 else -1) if xx and yy else None
    )


def physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def _column_types(table: pa.Table) -> list[tuple]:
    """Return column names and types, ignoring engine-specific list element names."""
    return [
        (f.name, [f.type.value_type] if pa.types.is_list(f.type) else f.type)
        for f in table.schema
    ]


def _to_tuples(table: pa.Table) -> list[tuple]:
    return [tuple(row.values()) for row in table.to_pylist()]


def _sort_key(row: tuple) -> tuple:
    exact_values = [
        repr(value) for value in row if not isinstance(value, (float, list))
    ]
    return exact_values, [f"{value:.6e}" for value in row if isinstance(value, float)]


def _values_equal(left, right) -> bool:
    if isinstance(left, (tuple, list)) and isinstance(right, (tuple, list)):
        return len(left) == len(right) and all(map(_values_equal, left, right))
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-10, abs_tol=1e-12) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right
