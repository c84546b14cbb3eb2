"""Correlation-based feature selection.

Spark computes the correlations and distinct counts. Selection runs on the driver over the list of
correlated pairs, whose size is bounded by the number of columns rather than the number of rows.
"""

from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from caseloom.conventions import PROTECTED_COLS
from caseloom.frames import run_concurrently, local_frame
from caseloom.functions.numbers import round_to_six_decimals
from caseloom.functions.sql import NUMERIC_OR_BOOLEAN_TYPES, get_columns_by_type, quote
from caseloom.operators.correlation import (
    find_correlated_pairs,
    find_correlated_pairs_by_fold,
)
from caseloom.operators.folds import (
    FOLD_COL,
    N_FOLDS,
    explode_training_folds,
    count_distinct_by_fold,
)
from caseloom.operators.profiles import unpivot_columns, null_profile
from caseloom.operators.screening import (
    CORRELATED,
    DEFAULT_RULES,
    KEPT,
    SPARSE,
    ColumnRules,
)

ColumnPair = tuple[str, str]


@dataclass(frozen=True)
class Pruning:
    """Candidate columns and their ordered correlated pairs. ``lost_to`` maps dropped columns to the preferred ones."""

    columns: tuple[str, ...]
    pairs: tuple[ColumnPair, ...]
    lost_to: Mapping[str, str]

    @classmethod
    def decide(
        cls,
        columns: Sequence[str],
        pairs: Iterable[ColumnPair],
        n_distinct: Mapping[str, int] | None,
    ) -> "Pruning":
        """Drop one column from each pair, in column order, skipping pairs with an already dropped column.

        The column with fewer distinct values is dropped. On a tie, or without counts, the later one is.
        """
        position = {column: index for index, column in enumerate(columns)}
        sorted_pairs = sorted(
            pairs, key=lambda pair: (position[pair[0]], position[pair[1]])
        )
        dropped_to_preferred = {}
        for earlier, later in sorted_pairs:
            if earlier in dropped_to_preferred or later in dropped_to_preferred:
                continue
            if n_distinct and n_distinct[earlier] < n_distinct[later]:
                dropped_to_preferred[earlier] = later
            else:
                dropped_to_preferred[later] = earlier
        return cls(tuple(columns), tuple(sorted_pairs), dropped_to_preferred)

    def partners(self) -> Counter:
        """Count the correlated pairs each column appears in, before pruning."""
        return Counter(column for pair in self.pairs for column in pair)

    def kept(self, only_correlated: bool = False) -> list[str]:
        """Return the retained candidates, or with ``only_correlated``, just those in a correlated pair."""
        pair_counts = self.partners()
        retained_cols = [
            column for column in self.columns if column not in self.lost_to
        ]
        return [
            column
            for column in retained_cols
            if pair_counts[column] or not only_correlated
        ]

    def groups(self) -> list[list[str]]:
        """Group the candidates into connected components of the correlation graph, each in column order."""
        components = {column: {column} for column in self.columns}
        for earlier, later in self.pairs:
            if components[earlier] is not components[later]:
                merged = components[earlier] | components[later]
                components.update(dict.fromkeys(merged, merged))
        groups = {}
        for column in self.columns:
            groups.setdefault(frozenset(components[column]), []).append(column)
        return list(groups.values())

    def apply(self, df: DataFrame, only_correlated: bool = False) -> DataFrame:
        """Drop the pruned candidates from the DataFrame. Non-candidate columns are kept."""
        dropped_cols = set(self.columns) - set(self.kept(only_correlated))
        return df.selectExpr(
            *[quote(column) for column in df.columns if column not in dropped_cols]
        )


def get_pruning_candidates(df: DataFrame) -> list[str]:
    """Return the numeric and boolean columns, excluding the key, week and label."""
    return get_columns_by_type(df, NUMERIC_OR_BOOLEAN_TYPES, exclude=PROTECTED_COLS)


def collect_correlated_pairs(
    df: DataFrame, columns: Sequence[str], rules: ColumnRules = DEFAULT_RULES
) -> list[ColumnPair]:
    """Collect the column names of each correlated pair to the driver."""
    return _pairs(find_correlated_pairs(df, columns, rules).collect())


def count_distinct_numbers(
    df: DataFrame, columns: Sequence[str], rounded: bool = True
) -> dict[str, int]:
    """Return the exact distinct count of each column. Null and NaN each count as one value.

    ``rounded`` compares at six decimals, so the summation order of a mean cannot change a count.
    """
    counts = (
        _unpivot_numeric(df, columns, rounded)
        .distinct()
        .groupBy("position")
        .count()
        .collect()
    )
    return dict.fromkeys(columns, 0) | {
        columns[position]: count for position, count in counts
    }


def prune_correlated(
    df: DataFrame,
    columns: Sequence[str] | None = None,
    rules: ColumnRules = DEFAULT_RULES,
    keep: Literal["most_distinct", "first"] = "most_distinct",
) -> Pruning:
    """Decide which column of each correlated pair to keep. Distinct counts are computed only for paired columns."""
    if keep not in ("most_distinct", "first"):
        raise ValueError(f"keep must be 'most_distinct' or 'first', not {keep!r}")
    columns = get_pruning_candidates(df) if columns is None else columns
    pairs = collect_correlated_pairs(df, columns, rules)
    paired_cols = [
        column for column in columns if any(column in pair for pair in pairs)
    ]
    return Pruning.decide(
        columns,
        pairs,
        (
            count_distinct_numbers(df, paired_cols)
            if paired_cols and keep != "first"
            else None
        ),
    )


def prune_per_fold(
    df: DataFrame,
    columns: Sequence[str],
    n_folds: int = N_FOLDS,
    rules: ColumnRules = DEFAULT_RULES,
) -> DataFrame:
    """Prune sparse and correlated columns with each fold held out, and report each column's status as ``fate``.

    Every statistic is computed once per fold and then combined, so the table is scanned three times
    regardless of the number of folds.
    """
    spark = df.sparkSession
    sparse = (
        null_profile(df, columns, by=[FOLD_COL])
        .withColumn(FOLD_COL, explode_training_folds(FOLD_COL, n_folds))
        .groupBy(FOLD_COL, "column_name")
        .agg(rules.is_sparse(F.sum("n_null"), F.sum("n_rows")).alias("sparse"))
        .filter("sparse")
    )
    distinct = count_distinct_by_fold(
        _unpivot_numeric(df, columns, rounded=True, keep=[FOLD_COL]), n_folds
    )
    pairs = find_correlated_pairs_by_fold(df, columns, n_folds, rules)
    sparse, distinct, pairs = run_concurrently(
        spark, lambda report: report.collect(), [sparse, distinct, pairs]
    )

    decisions = []
    for fold in range(n_folds):
        sparse_cols = {row.column_name for row in sparse if row.fold == fold}
        eligible_pairs = [
            pair
            for pair in _pairs(row for row in pairs if row.fold == fold)
            if sparse_cols.isdisjoint(pair)
        ]
        n_distinct = {
            columns[row.position]: row.n_train_values
            for row in distinct
            if row.fold == fold
        }
        dropped_to_preferred = Pruning.decide(
            columns, eligible_pairs, n_distinct
        ).lost_to
        for column in columns:
            status = (
                SPARSE
                if column in sparse_cols
                else CORRELATED if column in dropped_to_preferred else KEPT
            )
            decisions.append((fold, column, status, dropped_to_preferred.get(column)))
    n_folds_kept = Counter(
        column for _, column, status, _ in decisions if status == KEPT
    )
    rows = [(*decision, n_folds_kept[decision[1]]) for decision in decisions]
    return local_frame(
        spark,
        rows,
        "fold int, feature string, fate string, lost_to string, n_folds_kept int",
    )


def _unpivot_numeric(
    df: DataFrame, columns: Sequence[str], rounded: bool, keep: Sequence[str] = ()
) -> DataFrame:
    unpivoted_df = unpivot_columns(df, columns, "double", keep)
    return (
        unpivoted_df.withColumn("value", expr(round_to_six_decimals("value")))
        if rounded
        else unpivoted_df
    )


def _pairs(rows: Iterable[Row]) -> list[ColumnPair]:
    return [(row.column_a, row.column_b) for row in rows]
