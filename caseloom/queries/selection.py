"""Feature selection queries that report which columns each rule keeps or drops."""

from pyspark.sql import DataFrame, SparkSession

from caseloom.frames import Tables, cached, local_frame, union_table_reports
from caseloom.functions.sql import quote
from caseloom.operators import columns, correlation, joins, pruning, screening
from caseloom.operators.folds import FOLD_COL, stratified_group_folds
from caseloom.operators.profiles import category_frequencies
from caseloom.operators.rollup import roll_up
from caseloom.queries.defaults import BASE, STATIC_TABLES
from caseloom.sinks.tables import Table, write_tables
from caseloom.sinks.workspace import new_scratch_path
from caseloom.sources.catalog import Catalog, read_table


def drop_sparse_columns(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the applications and person rollup without mostly null columns, and return per-column decisions."""
    tables = Catalog.at(data_dir, "static_0", "person_1").read(spark)
    tables["person_1"] = roll_up(tables["person_1"])
    with cached(tables["person_1"]):
        screened_tables, decisions_df = screening.drop_sparse_columns(tables)
        write_tables(
            spark, screened_tables, output or new_scratch_path(spark, "dense-columns")
        )
    return decisions_df


def drop_degenerate_strings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the applications and contract rollup without constant or high-cardinality string columns.

    Return the decision for each string column.
    """
    tables = Catalog.at(data_dir, "static_0", "credit_bureau_a_1").read(spark)
    tables["credit_bureau_a_1"] = roll_up(tables["credit_bureau_a_1"])
    with cached(tables["credit_bureau_a_1"]):
        screened_tables, decisions_df = screening.drop_degenerate_strings(tables)
        write_tables(
            spark,
            screened_tables,
            output or new_scratch_path(spark, "informative-text"),
        )
    return decisions_df


def mark_categoricals(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the static tables with string columns marked as categorical, and return their category frequencies."""
    tables = Catalog.at(data_dir, *STATIC_TABLES).read(spark)
    marked_tables = {name: columns.mark_categoricals(df) for name, df in tables.items()}
    written_tables = write_tables(
        spark, marked_tables, output or new_scratch_path(spark, "categoricals")
    )
    return union_table_reports(
        written_tables,
        lambda df: category_frequencies(df, columns.get_categorical_columns(df)),
    )


def pairwise_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between the numeric application columns."""
    applications_df = read_table(spark, data_dir, "static_0")
    return correlation.pairwise_correlation(
        applications_df, pruning.get_pruning_candidates(applications_df)
    )


def approx_correlated_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find correlated pairs of static features in single precision, treating NaN and infinity as missing."""
    features_df = _build_static_features(
        Catalog.at(data_dir, BASE, *STATIC_TABLES).read(spark)
    )
    candidates = pruning.get_pruning_candidates(features_df)
    pairs_df = correlation.find_correlated_pairs(
        columns.select_finite_numbers(features_df, candidates),
        candidates,
        approximate=True,
    )
    return pairs_df.selectExpr(
        "column_a AS feature_a", "column_b AS feature_b", "r AS approx_r"
    )


def prune_correlated(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the applications, keeping the higher-cardinality column of each correlated pair.

    Return the decision for each candidate column.
    """
    applications_df = read_table(spark, data_dir, "static_0")
    candidates = pruning.get_pruning_candidates(applications_df)
    distinct_counts = pruning.count_distinct_numbers(
        applications_df, candidates, rounded=False
    )
    selection = pruning.Pruning.decide(
        candidates,
        pruning.collect_correlated_pairs(applications_df, candidates),
        distinct_counts,
    )
    Table(spark, output or new_scratch_path(spark, "pruned")).write(
        selection.apply(applications_df)
    )
    return local_frame(
        spark,
        [
            (
                name,
                distinct_counts[name],
                name not in selection.lost_to,
                selection.lost_to.get(name),
            )
            for name in candidates
        ],
        "column_name string, n_distinct bigint, kept boolean, lost_to string",
    )


def prune_correlated_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report decisions when keeping the first column of each correlated pair, with and without uncorrelated columns."""
    selection = pruning.prune_correlated(
        read_table(spark, data_dir, "static_0"), keep="first"
    )
    pair_counts = selection.partners()
    retained_correlated_columns = selection.kept(only_correlated=True)
    return local_frame(
        spark,
        [
            (
                name,
                pair_counts[name],
                name not in selection.lost_to,
                selection.lost_to.get(name),
                name in retained_correlated_columns,
            )
            for name in selection.columns
        ],
        "column_name string, n_partners int, kept_first boolean, lost_to string, kept_only_correlated boolean",
    )


def prune_correlated_per_fold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each static feature's selection status per fold, using only that fold's training cases."""
    tables = Catalog.at(data_dir, BASE, *STATIC_TABLES).read(spark)
    features_df = _build_static_features(
        {**tables, BASE: stratified_group_folds(tables[BASE])}
    )
    candidates = pruning.get_pruning_candidates(features_df.drop(FOLD_COL))
    fold_features_df = features_df.select(FOLD_COL, *candidates)
    with cached(fold_features_df):
        return pruning.prune_per_fold(fold_features_df, candidates)


def combine_feature_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the numeric application columns retained by correlation pruning, plus all categorical columns."""
    applications_df = columns.mark_categoricals(read_table(spark, data_dir, "static_0"))
    numeric_df, _ = columns.split_by_type(applications_df)
    retained_columns = pruning.prune_correlated(numeric_df).apply(numeric_df).columns
    return applications_df.select(
        *map(
            quote,
            [*retained_columns, *columns.get_categorical_columns(applications_df)],
        )
    )


def _build_static_features(tables: Tables) -> DataFrame:
    return columns.to_relative_days(
        joins.merge_tables(tables[BASE], {name: tables[name] for name in STATIC_TABLES})
    )
