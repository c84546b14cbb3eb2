"""Aggregate history tables from many rows per case to one row per case.

Every aggregation has a fixed-size state, so Spark partially aggregates before the shuffle. Even a
skewed case holding a third of the table shuffles only one row per input partition. The states can
also be stored and merged later, as incremental loads and streaming jobs do.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from caseloom.conventions import CASE_ID_COL, ORDINAL_COLS, filter_columns_by_suffix
from caseloom.functions.dates import mean_date
from caseloom.functions.numbers import max_ignoring_nan
from caseloom.functions.sql import (
    FLOATING_TYPES,
    INTEGRAL_TYPES,
    NUMERIC_OR_BOOLEAN_TYPES,
    TEMPORAL_TYPES,
    is_type_in,
    quote,
)
from caseloom.sources.scan import ROW_ORDER

# Statistics to compute for each group of one-letter column suffixes, in output order.
STATISTICS_BY_SUFFIX = {
    "AP": ("max", "last", "mean"),
    "D": ("max", "last", "mean"),
    "M": ("max", "last"),
    "TL": ("max", "last"),
}

ROW_COUNT_COL = "n_rows"
LAST_ROW_COL = "_last_row"
MIN_ORDINAL = -(2**63)


@dataclass(frozen=True)
class Aggregation:
    """A statistic to compute over one column.

    ``max`` and ``mean`` ignore nulls. NaN ranks lowest in ``max`` and propagates through ``mean``.
    ``last`` is the value in the last row, even if it is null.
    """

    statistic: str
    column: str

    def __post_init__(self) -> None:
        if self.statistic not in ("max", "last", "mean"):
            raise ValueError(f"unknown statistic {self.statistic!r}")

    @property
    def name(self) -> str:
        """The output column name, which preserves the input column's type suffix."""
        return f"{self.statistic}_{self.column}"


def build_aggregations(
    columns: Sequence[str], statistics: Iterable[str]
) -> list[Aggregation]:
    """Build an aggregation for every statistic and column, grouped by statistic."""
    return [
        Aggregation(statistic, column) for statistic in statistics for column in columns
    ]


def build_suffix_aggregations(
    columns: Sequence[str], suffix_groups: Iterable[str] = tuple(STATISTICS_BY_SUFFIX)
) -> list[Aggregation]:
    """Build the default aggregations for each column based on its suffix."""
    return [
        agg
        for suffixes in suffix_groups
        for agg in build_aggregations(
            filter_columns_by_suffix(columns, suffixes), STATISTICS_BY_SUFFIX[suffixes]
        )
    ]


def build_ordinal_aggregations(columns: Sequence[str]) -> list[Aggregation]:
    """Build ``max`` and ``last`` aggregations for each ordinal (record number) column."""
    return build_aggregations(
        [ordinal for ordinal in ORDINAL_COLS if ordinal in columns], ("max", "last")
    )


def get_order_columns(columns: Sequence[str]) -> list[str]:
    """Return the sort columns that determine the last row: file order if present, otherwise the ordinals."""
    order_cols = (
        [ROW_ORDER]
        if ROW_ORDER in columns
        else [ordinal for ordinal in ORDINAL_COLS if ordinal in columns]
    )
    if not order_cols:
        raise ValueError(
            "a last value needs record numbers, a scan with row order, or an explicit order"
        )
    return order_cols


class Rollup:
    """A three-step aggregation: compute partial states, merge them, and finalize them into features.

    ``order_by`` must be unique within a group, except for exact duplicate rows. Nulls sort first.
    """

    def __init__(
        self,
        template_df: DataFrame,
        aggregations: Sequence[Aggregation] | None = None,
        by: Sequence[str] = (CASE_ID_COL,),
        order_by: Sequence[str] | None = None,
    ):
        self.by = list(by)
        value_cols = [column for column in template_df.columns if column not in by]
        self.summaries = (
            build_suffix_aggregations(value_cols)
            if aggregations is None
            else list(aggregations)
        )
        self.order_by = (
            list(order_by or get_order_columns(template_df.columns))
            if self._columns("last")
            else []
        )
        self._types = dict(template_df.dtypes)

    @property
    def inputs(self) -> list[str]:
        """The input columns required in addition to the grouping keys."""
        return list(
            dict.fromkeys(self.order_by + [agg.column for agg in self.summaries])
        )

    def states(self, df: DataFrame, *extra_aggs: Column) -> DataFrame:
        """Compute one mergeable state per group, along with any ``extra_aggs``."""
        state_exprs = {ROW_COUNT_COL: "count(1)"}
        for column in self._columns("max"):
            state_exprs[f"max_{column}"] = self._max(column, quote(column))
        for column in self._columns("mean"):
            cast_template = (
                "unix_date({})"
                if self._types[column] == "date"
                else "CAST({} AS double)"
            )
            state_exprs[f"sum_{column}"] = f"sum({cast_template.format(quote(column))})"
            state_exprs[f"count_{column}"] = f"count({quote(column)})"
        if self.order_by:
            state_exprs[LAST_ROW_COL] = self._last_row()
        return self._aggregate(df, state_exprs, extra_aggs)

    def merge(self, states_df: DataFrame, *extra_aggs: Column) -> DataFrame:
        """Merge states computed from disjoint sets of rows, in any order, into one per group."""
        state_exprs = {ROW_COUNT_COL: f"sum({ROW_COUNT_COL})"}
        for column in self._columns("max"):
            state_exprs[f"max_{column}"] = self._max(column, quote(f"max_{column}"))
        for column in self._columns("mean"):
            for state_col in (f"sum_{column}", f"count_{column}"):
                state_exprs[state_col] = f"sum({quote(state_col)})"
        if self.order_by:
            state_exprs[LAST_ROW_COL] = f"max({LAST_ROW_COL})"
        return self._aggregate(states_df, state_exprs, extra_aggs)

    def features(self, states_df: DataFrame, *passthrough_cols: str) -> DataFrame:
        """Finalize the states, selecting the grouping keys, ``passthrough_cols`` and then the features."""
        feature_exprs = [
            f"{self._value(agg)} AS {quote(agg.name)}" for agg in self.summaries
        ]
        return states_df.selectExpr(
            *map(quote, [*self.by, *passthrough_cols]), *feature_exprs
        )

    def _columns(self, statistic: str) -> list[str]:
        return [agg.column for agg in self.summaries if agg.statistic == statistic]

    def _aggregate(
        self, df: DataFrame, state_exprs: dict[str, str], extra_aggs: Sequence[Column]
    ) -> DataFrame:
        aggregates = [
            expr(f"{expression} AS {quote(name)}")
            for name, expression in state_exprs.items()
        ]
        return df.groupBy(*self.by).agg(*aggregates, *extra_aggs)

    def _max(self, column: str, value: str) -> str:
        return (
            max_ignoring_nan(value)
            if self._types[column] in FLOATING_TYPES
            else f"max({value})"
        )

    def _value(self, agg: Aggregation) -> str:
        if agg.statistic == "max":
            return quote(agg.name)
        if agg.statistic == "last":
            return f"{LAST_ROW_COL}.{quote(agg.column)}"
        total = quote(f"sum_{agg.column}")
        count = quote(f"count_{agg.column}")
        return (
            mean_date(total, count)
            if self._types[agg.column] == "date"
            else f"{total} / nullif({count}, 0)"
        )

    def _last_row(self) -> str:
        """Build the last-row aggregate as a struct with the sort columns first, so ``max`` picks the later row."""
        fields = [
            quote(column)
            for column in dict.fromkeys(self.order_by + self._columns("last"))
        ]
        has_single_ordinal = (
            len(self.order_by) == 1 and self._types[self.order_by[0]] in INTEGRAL_TYPES
        )
        if has_single_ordinal and all(
            is_type_in(self._types[column], NUMERIC_OR_BOOLEAN_TYPES | TEMPORAL_TYPES)
            for column in self.inputs
        ):
            # With no strings or structs in the buffer, Spark uses hash aggregation and avoids a sort.
            sort_key = f"coalesce({fields[0]}, {MIN_ORDINAL}L)"
            return f"struct({', '.join(f'max_by({field}, {sort_key}) AS {field}' for field in fields)})"
        return f"max(struct({', '.join(fields)}))"


def roll_up(
    df: DataFrame,
    aggregations: Sequence[Aggregation] | None = None,
    by: Sequence[str] = (CASE_ID_COL,),
    order_by: Sequence[str] | None = None,
    with_count: bool = False,
) -> DataFrame:
    """Aggregate to one row per case. By default, aggregations are chosen by column suffix.

    Two-level histories are handled the same way: a mean covers all rows, rather than averaging per-record means.
    """
    rollup = Rollup(df, aggregations, by, order_by)
    return rollup.features(rollup.states(df), *([ROW_COUNT_COL] if with_count else []))
