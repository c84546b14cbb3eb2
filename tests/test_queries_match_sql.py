"""Tests that every query expressible in SQL matches its reference SQL on both clean and dirty data."""

import pytest

from caseloom.queries import (
    features,
    features_sql,
    loading,
    loading_sql,
    quality,
    quality_sql,
    rollups,
    rollups_sql,
    selection,
    selection_sql,
    validation,
    validation_sql,
)
from tests.helpers import assert_matches_sql

QUERY_SQL_PAIRS = [
    (features.build_feature_table, features_sql.FEATURE_TABLE),
    (features.build_feature_table_from_config, features_sql.CREDIT_HISTORY_FEATURES),
    (features.build_feature_table_file_order, features_sql.FEATURE_TABLE_IN_FILE_ORDER),
    (features.feature_drift_report, features_sql.FEATURE_DRIFT),
    (features.apply_feature_spec, features_sql.NEW_CASE_FEATURES),
    (features.build_training_table, features_sql.TRAINING_TABLE),
    (features.training_frame, features_sql.TRAINING_FRAME),
    (features.feature_selection_report, features_sql.FEATURE_SELECTION_REPORT),
    (features.feature_table_profile, features_sql.NULLS_AFTER_JOIN),
    (features.correlated_pairs, features_sql.CORRELATED_PAIRS),
    (features.correlated_groups, features_sql.CORRELATED_GROUPS),
    (features.feature_auc_ranking, features_sql.FEATURE_AUC_RANKING),
    (loading.scan_table, loading_sql.STORED_CASES),
    (loading.load_catalog, loading_sql.CATALOG_CONTENTS),
    (loading.cast_by_convention, loading_sql.TYPED_APPLICATIONS),
    (loading.cast_failure_report, loading_sql.CAST_FAILURES),
    (loading.ingest_with_quarantine, loading_sql.FEED_STATUSES),
    (loading.merge_tables, loading_sql.MERGED_RAW_TABLES),
    (loading.relative_days, loading_sql.DAYS_FROM_DECISION),
    (loading.select_by_suffix, loading_sql.APPLICATION_AMOUNTS),
    (loading.split_by_type, loading_sql.CATEGORICAL_BLOCK),
    (rollups.rollup_numeric, rollups_sql.CONTRACT_AMOUNTS),
    (rollups.rollup_dates, rollups_sql.PERSON_DATES),
    (rollups.rollup_strings, rollups_sql.EMPLOYERS),
    (rollups.rollup_other, rollups_sql.PERSON_ATTRIBUTES),
    (rollups.rollup_depth1, rollups_sql.APPLICATION_ROLLUP),
    (rollups.rollup_depth2, rollups_sql.PAYMENT_ROLLUP),
    (rollups.rollup_ordinals, rollups_sql.RECORD_NUMBERS),
    (rollups.rollup_two_stage, rollups_sql.PAYMENTS_BY_CONTRACT),
    (rollups.rollup_as_of_decision, rollups_sql.PAYMENTS_AS_OF_DECISION),
    (quality.null_profile, quality_sql.NULL_COUNTS),
    (quality.cardinality_profile, quality_sql.DISTINCT_COUNTS),
    (quality.catalog_key_audit, quality_sql.KEY_AUDIT),
    (quality.case_fanout_profile, quality_sql.CASE_FANOUT),
    (quality.source_coverage_by_week, quality_sql.WEEKLY_COVERAGE),
    (quality.null_profile_by_week, quality_sql.WEEKLY_NULL_RATIOS),
    (quality.future_date_audit, quality_sql.FUTURE_DATES),
    (selection.drop_sparse_columns, selection_sql.SPARSITY_DECISIONS),
    (selection.drop_degenerate_strings, selection_sql.TEXT_COLUMN_DECISIONS),
    (selection.mark_categoricals, selection_sql.CATEGORY_FREQUENCIES),
    (selection.pairwise_correlation, selection_sql.APPLICATION_CORRELATIONS),
    (selection.prune_correlated, selection_sql.PRUNING_BY_CARDINALITY),
    (selection.prune_correlated_keep_first, selection_sql.PRUNING_BY_POSITION),
    (selection.prune_correlated_per_fold, selection_sql.PRUNING_PER_FOLD),
    (validation.stratified_group_folds, validation_sql.CASE_FOLDS),
    (validation.fold_split, validation_sql.FOLD_ROLES),
    (validation.unseen_categories_by_fold, validation_sql.UNSEEN_CATEGORIES),
    (validation.encode_categoricals, validation_sql.CATEGORY_CODES),
    (validation.ordered_target_encoding, validation_sql.TARGET_STATISTICS),
    (validation.roc_auc, validation_sql.SCORE_AUCS),
    (validation.auc_by_week, validation_sql.WEEKLY_AUCS),
    (validation.cv_summary, validation_sql.FOLD_AUCS),
]


@pytest.mark.parametrize(
    ("query", "sql"),
    QUERY_SQL_PAIRS,
    ids=[query.__name__ for query, _ in QUERY_SQL_PAIRS],
)
def test_query_matches_reference_sql(spark, compared_dir, query, sql):
    assert_matches_sql(query(spark, compared_dir), sql, compared_dir)


@pytest.mark.parametrize(
    "query",
    [
        features.build_feature_table,
        features.build_training_table,
        rollups.rollup_as_of_decision,
        validation.cv_summary,
    ],
)
def test_main_jobs_match_reference_sql_on_edge_case_data(spark, hostile_dir, query):
    assert_matches_sql(
        query(spark, hostile_dir), dict(QUERY_SQL_PAIRS)[query], hostile_dir
    )
