"""Queries that build the feature and training tables and report on their contents."""

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from caseloom.conventions import CASE_ID_COL
from caseloom.frames import local_frame, materialize_report
from caseloom.functions.sql import (
    NUMERIC_OR_BOOLEAN_TYPES,
    TEMPORAL_TYPES,
    STRING_TYPES,
    array_of,
    is_type_in,
    quote,
)
from caseloom.learning import features as learner_input
from caseloom.operators import correlation
from caseloom.operators.auc import rank_by_auc
from caseloom.operators.audits import count_nulls_after_join
from caseloom.operators.columns import to_relative_days
from caseloom.operators.drift import population_stability
from caseloom.operators.pruning import prune_correlated, get_pruning_candidates
from caseloom.operators.screening import KEPT
from caseloom.plans import feature_table, training_table
from caseloom.plans.feature_spec import FeatureSpec
from caseloom.plans.feature_table import BuildOptions, FeatureBuild
from caseloom.plans.quarantine import ingest_with_quarantine
from caseloom.queries.defaults import (
    BASE,
    FEED_SORT_COLUMNS,
    IS_NEW_CASE,
    IS_HISTORICAL_CASE,
    STATIC_TABLES,
    UNVALIDATED_FEED,
)
from caseloom.sinks.workspace import new_scratch_path
from caseloom.sources.catalog import Catalog, TableSpec

CREDIT_HISTORY_TABLES = (
    BASE,
    "static_0",
    "applprev_1",
    "credit_bureau_a_1",
    "credit_bureau_a_2",
)

# The selected columns depend on the data, so results pack features into arrays to keep the schema fixed.
# Each layout maps an array column to its element type and the feature types it holds.
FEATURE_ARRAY_LAYOUT = {
    "numeric_features": ("double", NUMERIC_OR_BOOLEAN_TYPES),
    "date_features": ("timestamp_ntz", TEMPORAL_TYPES),
    "categorical_features": ("string", STRING_TYPES),
}
TRAINING_ARRAY_LAYOUT = {
    "numeric_features": ("double", NUMERIC_OR_BOOLEAN_TYPES | TEMPORAL_TYPES),
    "categorical_features": ("string", STRING_TYPES),
}


def build_feature_table(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write one wide, typed row per case from all standard tables, dropping sparse or uninformative columns."""
    table = feature_table.build_feature_table(
        spark, Catalog.at(data_dir), output or new_scratch_path(spark, "features")
    )
    return pack_feature_arrays(table.frame, table.spec, FEATURE_ARRAY_LAYOUT)


def build_feature_table_file_order(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the feature table, taking last values from each case's last row in file order."""
    path = output or new_scratch_path(spark, "features")
    options = BuildOptions(file_order=True)
    table = feature_table.build_feature_table(
        spark, Catalog.at(data_dir), path, options
    )
    return pack_feature_arrays(table.frame, table.spec, FEATURE_ARRAY_LAYOUT)


def build_with_quarantined_feed(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the feature table with the unvalidated tax feed's accepted rows as an additional source.

    The result also includes each case's accepted and quarantined row counts.
    """
    output_dir = output or new_scratch_path(spark, "features-with-feed")
    ingestion_result = ingest_with_quarantine(
        Catalog.at(data_dir, UNVALIDATED_FEED).read_stored(spark)[UNVALIDATED_FEED],
        output_dir,
    )
    feed_spec = TableSpec.named(
        UNVALIDATED_FEED,
        pattern=f"{output_dir}/accepted",
        stored=True,
        order_by=FEED_SORT_COLUMNS,
    )
    catalog = Catalog.at(data_dir).with_table(feed_spec, after="tax_registry_b_1")
    table = feature_table.build_feature_table(spark, catalog, f"{output_dir}/features")
    counts_df = ingestion_result.counts_by_case()
    return pack_feature_arrays(
        table.frame.join(counts_df, CASE_ID_COL, "left").fillna(
            0, counts_df.columns[1:]
        ),
        table.spec,
        FEATURE_ARRAY_LAYOUT,
    )


def build_feature_table_from_config(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Create a config file listing the credit history tables, then build and write the feature table from it."""
    config_path = f"{new_scratch_path(spark, 'config')}/credit_history.json"
    Catalog.at(data_dir, *CREDIT_HISTORY_TABLES).save_config(spark, config_path)
    table = feature_table.build_from_config(
        spark, config_path, output or new_scratch_path(spark, "credit-history")
    )
    return pack_feature_arrays(table.frame, table.spec, FEATURE_ARRAY_LAYOUT)


def apply_feature_spec(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Select features on historical cases, save the spec, and write features for new cases using only that spec."""
    output_dir = output or new_scratch_path(spark, "new-features")
    catalog = Catalog.at(data_dir, BASE, *STATIC_TABLES, "tax_registry_b_1", "person_1")
    FeatureBuild(spark, catalog).judge(expr(IS_HISTORICAL_CASE)).save(
        spark, f"{output_dir}/spec"
    )
    spec = FeatureSpec.load(spark, f"{output_dir}/spec")
    table = feature_table.apply_feature_spec(
        spark, catalog, spec, expr(IS_NEW_CASE)
    ).save(f"{output_dir}/features")
    return pack_feature_arrays(table.frame, table.spec, FEATURE_ARRAY_LAYOUT)


def build_training_table(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the training table: label, week and features, with relative dates and correlated columns pruned."""
    table = training_table.build_training_table(
        spark, Catalog.at(data_dir), output or new_scratch_path(spark, "training")
    )
    return pack_feature_arrays(table.frame, table.spec, TRAINING_ARRAY_LAYOUT)


def training_frame(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the label, week and two feature arrays per application, and save the feature names in array order."""
    with training_table.selected_features(
        spark, Catalog.at(data_dir, BASE, "static_0"), prune=False
    ) as table:
        roles = learner_input.FeatureRoles.of(table.frame)
        roles.save(spark, output or new_scratch_path(spark, "feature-names"))
        return learner_input.build_training_frame(table.frame, roles)


def feature_selection_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each candidate feature's source table and the rule that dropped it, if any."""
    with training_table.selected_features(spark, Catalog.at(data_dir)) as table:
        rows = [
            (
                feature.name,
                feature.table,
                position,
                feature.null_ratio,
                feature.fate,
                feature.lost_to,
            )
            for position, feature in enumerate(table.spec.features, 1)
        ]
    schema = "feature string, source_table string, position int, null_ratio double, fate string, lost_to string"
    return local_frame(spark, rows, schema)


def feature_table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each selected feature's null count after the join, and how many nulls come from unmatched cases."""
    build = FeatureBuild(spark, Catalog.at(data_dir))
    with build.rollups_cached():
        return materialize_report(
            count_nulls_after_join(build.cases, build.judge().blocks(build.per_case))
        )


def correlated_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find strongly correlated pairs of numeric features, within and across source tables."""
    with FeatureBuild(spark, Catalog.at(data_dir)).assembled() as table:
        features_df = to_relative_days(table.frame)
        pairs = correlation.find_correlated_pairs(
            features_df, get_pruning_candidates(features_df)
        ).collect()
    source_tables = table.spec.source_tables()
    return local_frame(
        spark,
        [
            (*pair, source_tables[pair.column_a] == source_tables[pair.column_b])
            for pair in pairs
        ],
        "feature_a string, feature_b string, n_cases bigint, r double, same_table boolean",
    )


def correlated_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group numeric features into connected components by strong correlation, each named after its first member."""
    with FeatureBuild(spark, Catalog.at(data_dir)).assembled() as table:
        pruning_result = prune_correlated(to_relative_days(table.frame), keep="first")
    source_tables = table.spec.source_tables()
    partner_counts = pruning_result.partners()
    return local_frame(
        spark,
        [
            (
                feature,
                group[0],
                len(group),
                len({source_tables[member] for member in group}),
                partner_counts[feature],
            )
            for group in pruning_result.groups()
            for feature in group
        ],
        "feature string, group_name string, group_size int, n_tables int, n_partners int",
    )


def feature_auc_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank numeric features by how well each separates defaults from good loans, using univariate AUC."""
    with FeatureBuild(spark, Catalog.at(data_dir)).assembled() as table:
        features_df = to_relative_days(table.frame)
        return materialize_report(
            rank_by_auc(features_df, get_pruning_candidates(features_df))
        )


def feature_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each feature's population stability index (PSI) between historical and new cases."""
    with FeatureBuild(spark, Catalog.at(data_dir)).assembled() as table:
        features_df = to_relative_days(table.frame)
        roles = learner_input.FeatureRoles.of(features_df)
        rows = population_stability(
            features_df, roles.numeric, roles.categorical, expr(IS_NEW_CASE)
        ).collect()
    source_tables = table.spec.source_tables()
    schema = "feature string, source_table string, n_bins int, psi double"
    return local_frame(
        spark,
        [(name, source_tables[name], n_bins, psi) for name, n_bins, psi in rows],
        schema,
    )


def pack_feature_arrays(
    df: DataFrame, spec: FeatureSpec, layout: Mapping[str, tuple[str, Collection[str]]]
) -> DataFrame:
    """Select the non-feature columns and pack all candidate features into arrays, with null for dropped features."""
    kept_names = {feature.name for feature in spec.kept}
    array_exprs = []
    for name, (element_type, feature_types) in layout.items():
        array_features = [
            feature
            for feature in spec.features
            if is_type_in(feature.dtype, feature_types)
        ]
        element_exprs = [
            quote(feature.name) if feature.fate == KEPT else "NULL"
            for feature in array_features
        ]
        array_exprs.append(f"{array_of(element_exprs, element_type)} AS {name}")
    return df.selectExpr(
        *[quote(column) for column in df.columns if column not in kept_names],
        *array_exprs,
    )
