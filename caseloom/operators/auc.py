"""Area under the ROC curve (AUC): the fraction of positive-negative pairs that a score ranks correctly.

To avoid materializing pairs or sorting a whole group in one task, rows are counted by score and the
distinct scores are bucketed into ranges. Pairs are counted within each range, and cross-range pairs
are derived from the range totals.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, expr, lit, regr_slope, row_number

from caseloom.conventions import LABEL_COL
from caseloom.frames import get_shuffle_partitions
from caseloom.functions.numbers import nan_as_null, round_to_six_decimals
from caseloom.functions.sql import json_literal, quote
from caseloom.operators.profiles import (
    unpivot_columns,
    column_name_at,
    compute_quantile_points,
)

COUNT_COLS = ("n_positive", "n_negative", "n_unscored", "n_unscored_positive")

# Use about four score ranges per shuffle partition, capped at 2**12. The number of ranges does not affect the AUC.
MAX_RANGE_BITS = 12


def roc_auc(
    scored_df: DataFrame,
    score_col: str,
    label_col: str = LABEL_COL,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute the exact ``auc`` per group, counting ties as half. It is null if either class is missing.

    ``n_positive`` and ``n_negative`` count the scored rows and sum to ``n_scored``.
    ``n_unscored`` counts rows with a null or NaN score, and ``n_unscored_positive`` the positives among them.
    """
    return auc_from_histogram(score_histogram(scored_df, score_col, label_col, by), by)


def score_histogram(
    scored_df: DataFrame,
    score_col: str,
    label_col: str = LABEL_COL,
    by: Sequence[str] = (),
) -> DataFrame:
    """Count ``positives`` and ``negatives`` per group and ``score``. Supports streaming DataFrames."""
    return scored_df.groupBy(
        *by, expr(nan_as_null(quote(score_col))).alias("score")
    ).agg(
        expr(f"count_if(int({quote(label_col)}) = 1) AS positives"),
        expr(f"count_if(int({quote(label_col)}) = 0) AS negatives"),
    )


def auc_from_histogram(histogram_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the :func:`roc_auc` result from the output of :func:`score_histogram`."""
    runs_df = histogram_df.selectExpr(
        *map(quote, by),
        "score",
        "IF(score IS NULL, 0, positives) AS n_positive",
        "IF(score IS NULL, 0, negatives) AS n_negative",
        "IF(score IS NULL, positives + negatives, 0) AS n_unscored",
        "IF(score IS NULL, positives, 0) AS n_unscored_positive",
        "IF(score IS NULL, 0, double(positives) * negatives / 2) AS wins",
    )
    return _merge_score_runs(
        _merge_score_runs(_assign_score_ranges(runs_df), [*by, "_range"]), by
    ).selectExpr(
        *map(quote, by),
        "n_positive",
        "n_negative",
        "n_positive + n_negative AS n_scored",
        "n_unscored",
        "n_unscored_positive",
        "try_divide(wins, double(n_positive) * n_negative) AS auc",
    )


def auc_by_column(
    df: DataFrame,
    score_cols: Sequence[str],
    label_col: str = LABEL_COL,
    by: Sequence[str] = (),
    rounded: bool = False,
) -> DataFrame:
    """Compute :func:`roc_auc` for multiple columns in one pass, identifying each by ``score_name``.

    With ``rounded``, scores that are equal to six decimals count as ties.
    """
    unpivoted_df = unpivot_columns(df, score_cols, "double", keep=[label_col, *by])
    if rounded:
        unpivoted_df = unpivoted_df.withColumn(
            "value", expr(round_to_six_decimals("value"))
        )
    auc_df = roc_auc(unpivoted_df, "value", label_col, ["position", *by])
    return auc_df.select(column_name_at(score_cols).alias("score_name"), "*").drop(
        "position"
    )


def rank_by_auc(
    df: DataFrame, feature_cols: Sequence[str], label_col: str = LABEL_COL
) -> DataFrame:
    """Rank features by the absolute distance of their univariate AUC from 0.5."""
    auc_df = auc_by_column(df, feature_cols, label_col, rounded=True).selectExpr(
        "score_name AS feature", "n_scored AS n_cases", "n_positive", "auc"
    )
    # There is only one row per feature at this point, so an unpartitioned window is cheap.
    rank_window = Window.orderBy(
        expr("round(abs(auc - 0.5), 9)").desc_nulls_last(), "feature"
    )
    return auc_df.withColumn("strength_rank", row_number().over(rank_window))


def with_max_auc(fold_scores_df: DataFrame, by: str) -> DataFrame:
    """Add ``max_auc``, the highest AUC in each ``by`` group. Groups are expected to be small."""
    return fold_scores_df.withColumn(
        "max_auc", F.max("auc").over(Window.partitionBy(by))
    )


def with_auc_trend(period_scores_df: DataFrame, by: str, period_col: str) -> DataFrame:
    """Add ``mean_auc`` and the least-squares ``slope`` over the periods with a non-null AUC."""
    group_window = Window.partitionBy(by)
    return period_scores_df.withColumns(
        {
            "mean_auc": avg("auc").over(group_window),
            "slope": regr_slope("auc", period_col).over(group_window),
        }
    )


def approx_auc_by_column(
    df: DataFrame,
    score_cols: Sequence[str],
    label_col: str = LABEL_COL,
    max_error: float = 0.004,
) -> DataFrame:
    """Approximate each column's AUC to within ``max_error``, in one pass that shuffles only quantile sketches.

    Each class is approximated by evenly spaced quantiles, which shifts its CDF by at most half of
    ``max_error``. The AUC error is bounded by the sum of both shifts, regardless of ties or tails.
    """
    n_points = math.ceil(2 / max_error)
    quantiles_df = compute_quantile_points(df, score_cols, n_points, by=[label_col])
    runs_df = quantiles_df.groupBy(
        col("column_name").alias("score_name"), col("value").alias("score")
    ).agg(
        expr(f"sum(IF(int({quote(label_col)}) = 1, weight, 0)) AS n_positive"),
        expr(f"sum(IF(int({quote(label_col)}) = 0, weight, 0)) AS n_negative"),
    )
    runs_df = runs_df.selectExpr("*", "double(n_positive) * n_negative / 2 AS wins")
    return _merge_score_runs(runs_df, ["score_name"]).selectExpr(
        "score_name",
        f"n_positive div {n_points} AS n_positive",
        f"n_negative div {n_points} AS n_negative",
        "try_divide(least(wins, double(n_positive) * n_negative), double(n_positive) * n_negative) AS approx_auc",
    )


def _assign_score_ranges(runs_df: DataFrame) -> DataFrame:
    """Assign each score a ``_range`` by binary search over the quantiles of all groups' distinct scores."""
    n_bits = min(
        get_shuffle_partitions(runs_df.sparkSession).bit_length() + 1, MAX_RANGE_BITS
    )
    probabilities = json_literal(
        [i / 2**n_bits for i in range(2**n_bits)], "array<double>"
    )
    # Referencing the counts lets Spark reuse the histogram's shuffle when computing the boundaries.
    non_empty_df = runs_df.filter("n_positive + n_negative > 0")
    boundaries = non_empty_df.agg(
        expr(f"percentile_approx(score, {probabilities}, {2**n_bits})")
    ).scalar()
    ranges_df = runs_df.withColumns({"_borders": boundaries, "_range": lit(0)})
    for step in (2**bit for bit in reversed(range(n_bits))):
        ranges_df = ranges_df.withColumn(
            "_range",
            expr(f"_range + IF(score >= _borders[_range + {step}], {step}, 0)"),
        )
    return ranges_df.drop("_borders")


def _merge_score_runs(runs_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Merge score runs into one row per group, counting each run's positives as wins over lower runs' negatives.

    ``wins`` is a double because pair counts can overflow a 64-bit integer.
    """
    running_window = (
        Window.partitionBy(*by)
        .orderBy("score")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    negatives_below = F.sum("n_negative").over(running_window) - col("n_negative")
    count_exprs = [
        expr(f"coalesce(sum({name}), 0) AS {name}")
        for name in COUNT_COLS
        if name in runs_df.columns
    ]
    wins_expr = expr("sum(wins + double(n_positive) * _below) AS wins")
    return (
        runs_df.withColumn("_below", negatives_below)
        .groupBy(*by)
        .agg(F.min("score").alias("score"), *count_exprs, wins_expr)
    )
