"""DuckDB reference queries that compute the exact results for :mod:`caseloom.queries.validation`."""

from caseloom.queries.tables_sql import (
    FOLD_CTES,
    STATIC_TABLES,
    auc,
    build_feature_ctes,
    comma_join,
    union_all,
)

_CATEGORICAL_COLUMNS = ("product_L", "channel_M", "purpose_M", "branch_M")
_STATIC_TABLE_JOINS = (
    "LEFT JOIN static_cb_0 USING (case_id) LEFT JOIN static_0 USING (case_id)"
)
_SPLIT_CASES_CTE = "split_cases AS (SELECT *, WEEK_NUM < 78 AS is_train FROM case_base LEFT JOIN static_0 USING (case_id))"


def _unpivot_scores_sql(cases_table: str, *score_columns: str) -> str:
    return union_all(
        f"SELECT '{column}' AS score_name, {column} AS score, * FROM {cases_table} {_STATIC_TABLE_JOINS}"
        for column in score_columns
    )


def _category_code_sql(name: str) -> str:
    train_categories = f"(SELECT list(DISTINCT {name} ORDER BY {name} NULLS FIRST) FROM split_cases WHERE is_train)"
    return f"coalesce(list_position({train_categories}, {name}) - 1, len({train_categories}), 0)::INT AS code_{name}"


def _target_encoding_sql(name: str) -> str:
    preceding_window = f"""OVER (PARTITION BY {name} ORDER BY is_train DESC, md5('3107:' || case_id), case_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""
    positive_count = f"count(*) FILTER (is_train AND target = 1) {preceding_window}"
    return f"({positive_count} + 0.5::DOUBLE) / (count(*) FILTER (is_train) {preceding_window} + 1) AS enc_{name}"


CASE_FOLDS = (
    f"WITH RECURSIVE {FOLD_CTES} SELECT case_id, WEEK_NUM, target, fold FROM folded"
)

FOLD_ROLES = f"""
    WITH RECURSIVE {FOLD_CTES}
    SELECT held_out::INT AS fold, case_id, IF(held_out = copies.fold, 'valid', 'train') AS role, WEEK_NUM, target,
        riskscore_T, principal_A
    FROM (SELECT *, unnest(range(5)) AS held_out FROM folded) copies {_STATIC_TABLE_JOINS}"""

UNSEEN_CATEGORIES = f"""
    WITH RECURSIVE {build_feature_ctes(["static_0"])}, {FOLD_CTES},
    categories AS (
        SELECT held_out, feature, as_text,
            count(*) FILTER (fold <> held_out) AS n_train, count(*) FILTER (fold = held_out) AS n_valid
        FROM (
            SELECT unnest(range(5)) AS held_out, fold, feature, as_text
            FROM wide JOIN folded USING (case_id) WHERE kind = 'text')
        GROUP BY ALL)
    SELECT held_out::INT AS fold, feature AS column_name, count(*) FILTER (n_train > 0) AS n_train_categories,
        count(*) FILTER (n_train = 0) AS n_unseen_categories,
        sum(IF(n_train = 0, n_valid, 0))::BIGINT AS n_unseen_cases,
        n_unseen_cases / nullif(sum(n_valid), 0) AS unseen_share
    FROM categories GROUP BY held_out, feature"""

CATEGORY_CODES = f"WITH {_SPLIT_CASES_CTE} SELECT case_id, is_train, {comma_join(map(_category_code_sql, _CATEGORICAL_COLUMNS))} FROM split_cases"

TARGET_STATISTICS = f"""
    WITH {_SPLIT_CASES_CTE} SELECT case_id, is_train, {comma_join(map(_target_encoding_sql, _CATEGORICAL_COLUMNS))} FROM split_cases"""

SCORE_AUCS = f"""
    SELECT score_name, n_positive, n_negative, n_all - n_cases AS n_unscored, auc
    FROM ({auc(_unpivot_scores_sql("case_base", "riskscore_T", "appscore_L", "debtratio_L"), "score_name")})"""

# Exact AUCs of the non-string, non-date static columns, which the approximate query estimates.
STATIC_AUCS = f"""
    WITH {build_feature_ctes(STATIC_TABLES)}
    SELECT feature AS score_name, n_positive, n_negative, auc
    FROM ({auc("SELECT feature, target, x AS score FROM wide WHERE kind = 'number'", "feature")})"""

WEEKLY_AUCS = f"""
    SELECT score_name, WEEK_NUM::BIGINT AS WEEK_NUM, n_cases, n_positive, auc, avg(auc) OVER own AS mean_auc,
        IF(count(auc) OVER own > 1, regr_slope(auc, WEEK_NUM) OVER own, NULL) AS slope
    FROM ({auc(_unpivot_scores_sql("case_base", "riskscore_T", "appscore_L"), "score_name, WEEK_NUM")})
    WINDOW own AS (PARTITION BY score_name)"""

FOLD_AUCS = f"""
    WITH RECURSIVE {FOLD_CTES}
    SELECT IF(score_name = 'riskscore_T', 'bureau', 'scorecard') AS learner, fold, n_cases, n_positive, auc,
        max(auc) OVER (PARTITION BY score_name) AS max_auc
    FROM ({auc(_unpivot_scores_sql("folded", "riskscore_T", "appscore_L"), "score_name, fold")})"""
