"""Stratified group k-fold splits that keep each week in one fold and balance the classes across folds."""

from collections import defaultdict
from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, try_divide

from caseloom.conventions import LABEL_COL, WEEK_COL
from caseloom.functions.sql import literal, quote
from caseloom.operators.profiles import unpivot_columns, column_name_at

FOLD_COL = "fold"
N_FOLDS = 5

# Groups are assigned sequentially, so their class counts are collected to the driver. This allows 1,900 years of weeks.
MAX_GROUPS = 100_000

# Costs within these absolute and relative tolerances of the minimum count as ties.
TIE_ABS_TOLERANCE = 1e-8
TIE_REL_TOLERANCE = 1e-5


def stratified_group_folds(
    cases_df: DataFrame,
    n_folds: int = N_FOLDS,
    group_col: str = WEEK_COL,
    label_col: str = LABEL_COL,
) -> DataFrame:
    """Add a ``fold`` column that depends only on ``group_col``, an integer or string column.

    The assignment is deterministic, and the cases are neither shuffled nor joined.
    """
    class_counts = _class_counts(cases_df, group_col, label_col)
    if not 2 <= n_folds <= len(class_counts):
        raise ValueError(
            f"{len(class_counts)} values of {group_col} can't be split into {n_folds} folds"
        )
    groups_by_fold = defaultdict(list)
    for value, fold in assign_groups_to_folds(class_counts, n_folds).items():
        groups_by_fold[fold].append(
            str(value) if isinstance(value, int) else literal(str(value))
        )
    when_clauses = [
        f"WHEN {quote(group_col)} IN ({', '.join(values)}) THEN {fold}"
        for fold, values in groups_by_fold.items()
    ]
    return cases_df.withColumn(FOLD_COL, expr(f"CASE {' '.join(when_clauses)} END"))


def assign_groups_to_folds(
    class_counts: Mapping[object, Sequence[int]], n_folds: int
) -> dict:
    """Greedily assign each group to a fold based on its negative and positive case counts.

    The most imbalanced groups are assigned first, each to the fold that best balances each class
    across folds. Ties are broken by smallest fold size, then lowest fold index.
    """
    class_totals = np.sum(list(class_counts.values()), axis=0)
    class_present = class_totals > 0
    fold_counts = np.zeros((n_folds, len(class_totals)))
    fold_one_hot = np.eye(n_folds)[:, :, None]
    assignments = {}
    for group, counts in sorted(
        class_counts.items(), key=lambda item: (-abs(item[1][0] - item[1][1]), item[0])
    ):
        candidate_counts = fold_counts + fold_one_hot * counts
        costs = (
            (candidate_counts[:, :, class_present] / class_totals[class_present])
            .std(axis=1)
            .mean(axis=1)
        )
        is_tied = (
            costs - costs.min() <= TIE_ABS_TOLERANCE + TIE_REL_TOLERANCE * costs.min()
        )
        assignments[group] = int(
            np.where(is_tied, fold_counts.sum(axis=1), np.inf).argmin()
        )
        fold_counts[assignments[group]] += counts
    return assignments


def split_by_fold(df: DataFrame, fold: int) -> tuple[DataFrame, DataFrame]:
    """Return the training rows and the held-out rows for one fold."""
    return df.filter(col(FOLD_COL) != fold), df.filter(col(FOLD_COL) == fold)


def explode_training_folds(fold_col: str, n_folds: int) -> Column:
    """Return an expression that explodes a row into the folds that train on it: all except its own."""
    return expr(f"explode(array_remove(sequence(0, {n_folds - 1}), {quote(fold_col)}))")


def count_distinct_by_fold(unpivoted_df: DataFrame, n_folds: int) -> DataFrame:
    """Count each column's distinct training values per fold, given unpivoted rows with a ``fold`` column.

    A value is absent from training only if it occurs solely in the held-out fold. One aggregation by value
    therefore covers every fold, and also yields ``n_unseen_values`` and their row count, ``n_unseen_rows``.
    """
    value_counts_df = unpivoted_df.groupBy("position", "value").agg(
        expr(
            f"IF(min({FOLD_COL}) = max({FOLD_COL}), min({FOLD_COL}), -1) AS only_fold"
        ),
        count("*").alias("n_rows"),
    )
    return (
        value_counts_df.groupBy("position", "only_fold")
        .agg(count("*").alias("n_values"), F.sum("n_rows").alias("n_rows"))
        .withColumn(FOLD_COL, expr(f"explode(sequence(0, {n_folds - 1}))"))
        .groupBy(FOLD_COL, "position")
        .agg(
            expr(f"sum(IF(only_fold = {FOLD_COL}, 0, n_values)) AS n_train_values"),
            expr(f"sum(IF(only_fold = {FOLD_COL}, n_values, 0)) AS n_unseen_values"),
            expr(f"sum(IF(only_fold = {FOLD_COL}, n_rows, 0)) AS n_unseen_rows"),
        )
    )


def count_unseen_categories(
    df: DataFrame, columns: Sequence[str], n_folds: int = N_FOLDS
) -> DataFrame:
    """For each fold and string column, count the held-out categories unseen in training and the cases that have them."""
    held_out_counts_df = df.groupBy(FOLD_COL).agg(count("*").alias("n_held_out"))
    distinct_counts_df = count_distinct_by_fold(
        unpivot_columns(df, columns, "string", keep=[FOLD_COL]), n_folds
    )
    return distinct_counts_df.join(held_out_counts_df, FOLD_COL, "left").select(
        FOLD_COL,
        column_name_at(columns).alias("column_name"),
        col("n_train_values").alias("n_train_categories"),
        col("n_unseen_values").alias("n_unseen_categories"),
        col("n_unseen_rows").alias("n_unseen_cases"),
        try_divide("n_unseen_rows", "n_held_out").alias("unseen_share"),
    )


def _class_counts(
    cases_df: DataFrame, group_col: str, label_col: str
) -> dict[object, list[int]]:
    count_exprs = [count_if(col(label_col).cast("double") == value) for value in (0, 1)]
    histogram = (
        cases_df.groupBy(group_col)
        .agg(count("*"), *count_exprs)
        .orderBy(group_col)
        .limit(MAX_GROUPS + 1)
        .collect()
    )
    if len(histogram) > MAX_GROUPS:
        raise ValueError(
            f"{group_col} has over {MAX_GROUPS} values; group the cases by something coarser"
        )
    if any(value is None for value, *_ in histogram):
        raise ValueError(f"{group_col} must not be null")
    if any(n_rows != sum(counts) for _, n_rows, *counts in histogram):
        raise ValueError(f"{label_col} must be 0 or 1, and not null")
    return {value: counts for value, _, *counts in histogram}
