"""Pearson correlation for all column pairs, using pairwise-complete observations.

MLlib's correlation doesn't support pairwise deletion of missing values, and ``corr`` needs one
aggregate per pair. Instead, each task computes partial moments per pair and Spark merges them. The
table is scanned once and no input rows are shuffled.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, struct

from caseloom.frames import local_frame
from caseloom.functions.sql import quote
from caseloom.operators.folds import FOLD_COL, explode_training_folds
from caseloom.operators.moments import PARTIAL_MOMENTS_SCHEMA, partition_moments
from caseloom.operators.profiles import column_name_at
from caseloom.operators.screening import DEFAULT_RULES, ColumnRules


def pairwise_correlation(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute ``n_rows`` and ``r`` for each column pair, where ``column_a`` comes first in ``columns``.

    ``r`` is null if there are fewer than two complete rows, or if either column is constant or non-finite on them.
    """
    n_cols = len(columns)
    pairs_df = df.sparkSession.range(n_cols * n_cols, numPartitions=1)
    pairs_df = pairs_df.selectExpr(
        f"int(id div {n_cols}) AS a", f"int(id % {n_cols}) AS b"
    ).filter("a < b")
    corr_df = _merge_partial_moments(
        _compute_partial_moments(df, columns, lit(0), "float64")
    )
    return _resolve_column_names(
        pairs_df.join(corr_df, ["a", "b"], "left").fillna(0, ["n_rows"]), columns
    )


def find_correlated_pairs(
    df: DataFrame,
    columns: Sequence[str],
    rules: ColumnRules = DEFAULT_RULES,
    approximate: bool = False,
) -> DataFrame:
    """Return the pairs whose ``r`` exceeds the threshold. The comparison is signed, so anticorrelated pairs are excluded.

    ``approximate`` multiplies in single precision, which keeps ``r`` within 0.01. It still scans
    every row, because a single outlier can dominate a correlation, so sampling can't bound the error.
    The scan accounts for most of the cost, so there is no speedup at a few dozen columns.
    """
    corr_df = _merge_partial_moments(
        _compute_partial_moments(
            df, columns, lit(0), "float32" if approximate else "float64"
        )
    )
    return _resolve_column_names(
        corr_df.filter(col("r") > rules.max_correlation), columns
    )


def find_correlated_pairs_by_fold(
    df: DataFrame,
    columns: Sequence[str],
    n_folds: int,
    rules: ColumnRules = DEFAULT_RULES,
) -> DataFrame:
    """Find the correlated pairs in the training rows (all other folds) of each ``fold``, in one pass."""
    partials_df = _compute_partial_moments(
        df, columns, col(FOLD_COL), "float64"
    ).withColumn(FOLD_COL, explode_training_folds("part", n_folds))
    return _resolve_column_names(
        _merge_partial_moments(partials_df, [FOLD_COL]).filter(
            col("r") > rules.max_correlation
        ),
        columns,
        [FOLD_COL],
    )


def _compute_partial_moments(
    df: DataFrame, columns: Sequence[str], group_id: Column, precision: str
) -> DataFrame:
    if len(columns) < 2:
        return local_frame(df.sparkSession, [], PARTIAL_MOMENTS_SCHEMA)
    cast_exprs = [
        expr(f"CAST({quote(column)} AS double) AS x{position}")
        for position, column in enumerate(columns)
    ]
    numeric_df = df.select(group_id.cast("int").alias("part"), *cast_exprs)
    return numeric_df.mapInArrow(
        partial(partition_moments, precision=precision), PARTIAL_MOMENTS_SCHEMA
    ).filter("n > 0")


def _merge_partial_moments(partials_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Merge each pair's partial moments (at most one per task and ``part``) and compute ``r``.

    Means are centered on the mean of the largest partial. This avoids catastrophic cancellation and
    keeps the variance of a constant column at exactly 0.
    """
    group_cols = [*by, "a", "b"]
    largest_partial = F.max(
        struct("n", "origin_a", "mean_a", "origin_b", "mean_b")
    ).over(Window.partitionBy(*group_cols))
    mean_deltas = {
        f"gap_{x}": expr(
            f"(origin_{x} - largest.origin_{x}) + (mean_{x} - largest.mean_{x})"
        )
        for x in "ab"
    }

    def merge_moment(moment_col: str, x: str, y: str) -> Column:
        return expr(
            f"sum({moment_col} + n * gap_{x} * gap_{y}) - sum(n * gap_{x}) * sum(n * gap_{y}) / sum(n) AS {x}{y}"
        )

    moments_df = (
        partials_df.withColumn("largest", largest_partial)
        .withColumns(mean_deltas)
        .groupBy(*group_cols)
        .agg(
            F.sum("n").alias("n_rows"),
            merge_moment("spread_a", "a", "a"),
            merge_moment("spread_b", "b", "b"),
            merge_moment("cospread", "a", "b"),
        )
    )
    is_defined = "least(aa, bb) > 0 AND greatest(aa, bb, abs(ab)) < double('inf')"
    r = "greatest(-1, least(1, ab / sqrt(aa) / sqrt(bb)))"
    return moments_df.selectExpr(
        *group_cols, "n_rows", f"IF({is_defined}, {r}, NULL) AS r"
    )


def _resolve_column_names(
    pairs_df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    name_exprs = [
        column_name_at(columns, side).alias(f"column_{side}") for side in "ab"
    ]
    return pairs_df.select(*by, *name_exprs, "n_rows", "r")
