"""Build a wide feature table with one row per case from a catalog of related tables.

Each history table is read and shuffled once. Its rollup is cached, screened, and then joined using
its existing partitioning.
"""

from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession

from caseloom.conventions import CASE_ID_COL
from caseloom.frames import Tables, cached, run_concurrently
from caseloom.operators.columns import to_relative_days
from caseloom.operators.joins import (
    resolve_joined_names,
    build_key_range_filter,
    filter_to_cases,
)
from caseloom.operators.rollup import (
    Aggregation,
    build_suffix_aggregations,
    build_ordinal_aggregations,
    roll_up,
)
from caseloom.operators.screening import (
    DEFAULT_RULES,
    KEPT,
    ColumnRules,
    classify_columns,
)
from caseloom.plans.feature_spec import FeatureCandidate, FeatureSpec
from caseloom.sinks.tables import Table
from caseloom.sources.catalog import Catalog

PRUNING_STRATEGIES = ("none", "most_distinct", "first", "only_correlated")


@dataclass(frozen=True)
class BuildOptions:
    """Options for building a feature table.

    ``ordinals`` adds the max and last ordinals of each history table. ``prefix_tables`` names
    features ``<table>__<column>``. ``file_order`` takes last values from the last row in file order,
    even if the table has ordinals. ``pruning`` sets which of two correlated columns a training table
    keeps: both, the one with more distinct values, or the first; ``only_correlated`` also drops
    columns that are not in any correlated pair.
    """

    rules: ColumnRules = DEFAULT_RULES
    ordinals: bool = False
    prefix_tables: bool = False
    file_order: bool = False
    pruning: str = "most_distinct"

    def __post_init__(self) -> None:
        if self.pruning not in PRUNING_STRATEGIES:
            raise ValueError(
                f"pruning must be one of {PRUNING_STRATEGIES}, not {self.pruning!r}"
            )


DEFAULT_OPTIONS = BuildOptions()


@dataclass(frozen=True)
class FeatureTable:
    """Cases with their selected features, plus the spec describing every candidate feature."""

    frame: DataFrame
    spec: FeatureSpec

    def save(self, path: str) -> "FeatureTable":
        """Write the data and spec as one table and return the persisted table."""
        saved_df = Table(self.frame.sparkSession, path).write(
            self.frame, {"spec": self.spec.to_dict()}
        )
        return FeatureTable(saved_df, self.spec)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "FeatureTable":
        """Load a table written by :meth:`save`."""
        table = Table(spark, path)
        return cls(table.read(), FeatureSpec.from_dict(table.notes()["spec"]))


class FeatureBuild:
    """A catalog's tables, cast and aggregated to one row per case, before feature screening."""

    def __init__(
        self,
        spark: SparkSession,
        catalog: Catalog,
        options: BuildOptions = DEFAULT_OPTIONS,
    ):
        self.options = options
        tables = catalog.read_ordered(spark, options.file_order)
        self.cases = tables[catalog.base.name]
        self._summaries = {
            table.name: self._summaries_of(tables[table.name])
            for table in catalog.sources
            if table.is_history
        }
        self.per_case: Tables = {
            table.name: (
                roll_up(tables[table.name], self._summaries[table.name])
                if table.is_history
                else tables[table.name]
            )
            for table in catalog.sources
        }

    def judge(self, only: Column | None = None) -> FeatureSpec:
        """Screen each table separately with the sparsity and string column rules, before any join.

        Statistics cover all rows of a table or, if ``only`` is given, the rows of cases matching that filter.
        """
        n_filtered_cases = 0 if only is None else self.cases.filter(only).count()

        def screen_table(df: DataFrame) -> list:
            filtered_df = (
                df
                if only is None
                else filter_to_cases(
                    df, self.cases.filter(only), n_cases=n_filtered_cases
                )
            )
            return [
                row
                for row in classify_columns(filtered_df, self.options.rules).collect()
                if row.column_name != CASE_ID_COL
            ]

        features, used_names = [], list(self.cases.columns)
        for table_name, screening_rows in zip(
            self.per_case,
            run_concurrently(
                self.cases.sparkSession, screen_table, self.per_case.values()
            ),
        ):
            features += self._describe(table_name, screening_rows, used_names)
            used_names += [
                feature.name
                for feature in features
                if feature.table == table_name and feature.fate == KEPT
            ]
        return FeatureSpec(tuple(features), self.options.file_order)

    def rollups_cached(self) -> AbstractContextManager:
        """Return a context manager that caches the history rollups so each is computed only once."""
        return cached(*[self.per_case[table_name] for table_name in self._summaries])

    @contextmanager
    def assembled(self, only: Column | None = None) -> Iterator[FeatureTable]:
        """Yield the feature table without writing it, keeping the rollups cached until the context exits.

        If ``only`` is given, both screening and the output are restricted to cases matching that filter.
        """
        with self.rollups_cached():
            spec = self.judge(only)
            cases_df = self.cases if only is None else self.cases.filter(only)
            yield FeatureTable(spec.attach(cases_df, self.per_case), spec)

    def _summaries_of(self, history_df: DataFrame) -> list[Aggregation]:
        return build_suffix_aggregations(history_df.columns) + (
            build_ordinal_aggregations(history_df.columns)
            if self.options.ordinals
            else []
        )

    def _describe(
        self, table_name: str, screening_rows: list, used_names: list[str]
    ) -> list[FeatureCandidate]:
        """Build a table's feature candidates. Only kept features are joined, so only their names can collide."""
        kept_cols = [row.column_name for row in screening_rows if row.fate == KEPT]
        dropped_cols = [row.column_name for row in screening_rows if row.fate != KEPT]
        feature_names = dict(
            zip(
                kept_cols,
                resolve_joined_names(
                    used_names, kept_cols, table_name, self.options.prefix_tables
                ),
            )
        )
        feature_names.update(
            zip(
                dropped_cols,
                resolve_joined_names(
                    (), dropped_cols, table_name, self.options.prefix_tables
                ),
            )
        )
        lineage = {
            agg.name: (agg.column, agg.statistic)
            for agg in self._summaries.get(table_name, ())
        }
        dtypes = dict(self.per_case[table_name].dtypes)
        return [
            FeatureCandidate(
                feature_names[row.column_name],
                table_name,
                *lineage.get(row.column_name, (row.column_name, None)),
                dtype=dtypes[row.column_name],
                null_ratio=row.n_null / row.n_rows if row.n_rows else None,
                fate=row.fate,
            )
            for row in screening_rows
        ]


def build_feature_table(
    spark: SparkSession,
    catalog: Catalog,
    path: str,
    options: BuildOptions = DEFAULT_OPTIONS,
    relative_dates: bool = False,
) -> FeatureTable:
    """Build and write the feature table. ``relative_dates`` converts dates to days from the decision date."""
    with FeatureBuild(spark, catalog, options).assembled() as table:
        return FeatureTable(
            to_relative_days(table.frame) if relative_dates else table.frame, table.spec
        ).save(path)


def build_from_config(
    spark: SparkSession,
    config_path: str,
    path: str,
    options: BuildOptions = DEFAULT_OPTIONS,
) -> FeatureTable:
    """Build and write the feature table from the tables listed in a config file."""
    return build_feature_table(
        spark, Catalog.from_config(spark, config_path), path, options
    )


def apply_feature_spec(
    spark: SparkSession, catalog: Catalog, spec: FeatureSpec, only: Column | None = None
) -> FeatureTable:
    """Compute the features selected by an earlier build, for all cases or those matching ``only``.

    No screening statistics are computed, so one case's data cannot affect another's row. With ``only``,
    every table scan is limited to the ID ranges of the matching cases.
    """
    tables = catalog.read_ordered(spark, spec.file_order)
    cases_df = tables[catalog.base.name]
    if only is not None:
        cases_df = cases_df.filter(only)
        key_range_filter = build_key_range_filter(cases_df)
        tables = {name: df.filter(key_range_filter) for name, df in tables.items()}
    return FeatureTable(spec.attach(cases_df, spec.roll_up(tables)), spec)
