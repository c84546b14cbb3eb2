"""Distribution drift of columns between baseline and new rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr

from caseloom.frames import local_frame
from caseloom.functions.numbers import round_to_six_decimals
from caseloom.operators.profiles import unpivot_columns, column_name_at
from caseloom.operators.running import with_running_total


def population_stability(
    df: DataFrame,
    numeric_cols: Sequence[str],
    string_cols: Sequence[str],
    is_new: Column,
    n_quantiles: int = 10,
) -> DataFrame:
    """Compute the population stability index (``psi``) and non-empty bin count (``n_bins``) per ``feature``.

    Each distinct string, null and NaN gets its own bin. Numbers are binned at the exact baseline quantiles,
    using the count of smaller baseline values instead of explicit bin edges. Bin counts in both groups are
    smoothed by adding 0.5 to avoid zero proportions. ``psi`` is null if either group is empty.
    """
    flagged_df = df.withColumn("_new", is_new)
    count_exprs = [count_if(~col("_new")).alias("past"), count_if("_new").alias("new")]
    numeric_df = unpivot_columns(
        flagged_df, numeric_cols, "double", ["_new"]
    ).withColumn("value", expr(round_to_six_decimals("value")))
    baseline_count = expr("IF(value IS NULL OR isnan(value), 0, past)")
    cumulative_df = with_running_total(
        numeric_df.groupBy("position", "value").agg(*count_exprs),
        "position",
        "value",
        baseline_count,
    )
    quantile = (
        f"least(before * {n_quantiles} DIV greatest(total, 1), {n_quantiles - 1})"
    )
    bin_expr = expr(
        f"CASE WHEN value IS NULL THEN -1 WHEN isnan(value) THEN -2 ELSE {quantile} END"
    )
    numeric_bins_df = cumulative_df.groupBy("position", bin_expr).agg(
        F.sum("past").alias("past"), F.sum("new").alias("new")
    )
    string_bins_df = (
        unpivot_columns(flagged_df, string_cols, "string", ["_new"])
        .groupBy("position", "value")
        .agg(*count_exprs)
    )

    feature_names_df = local_frame(
        df.sparkSession,
        [(name,) for name in [*numeric_cols, *string_cols]],
        "feature string",
    )
    psi_df = _compute_psi(numeric_bins_df, numeric_cols).union(
        _compute_psi(string_bins_df, string_cols)
    )
    return feature_names_df.join(psi_df, "feature", "left").fillna(0, ["n_bins"])


def _compute_psi(bins_df: DataFrame, feature_cols: Sequence[str]) -> DataFrame:
    """Compute the PSI per feature from bin counts.

    Each group's proportions sum to 1, so the totals inside the logarithm cancel and one aggregation suffices.
    """
    log_ratio = "ln((new + 0.5D) / (past + 0.5D))"
    new_term, baseline_term = (
        f"sum(({group} + 0.5D) * {log_ratio}) / sum({group} + 0.5D)"
        for group in ("new", "past")
    )
    psi = expr(
        f"IF(least(sum(past), sum(new)) > 0, greatest({new_term} - {baseline_term}, 0), NULL) AS psi"
    )
    return bins_df.groupBy(column_name_at(feature_cols).alias("feature")).agg(
        count("*").cast("int").alias("n_bins"), psi
    )
