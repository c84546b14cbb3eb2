"""DuckDB reference queries for :mod:`caseloom.queries.features`."""

from caseloom.queries.tables_sql import (
    SOURCE_TABLES,
    STATIC_TABLES,
    auc,
    build_correlation_ctes,
    build_feature_ctes,
    pruning,
)

_SELECTED_NUMERIC_VALUES = "SELECT 0 AS part, case_id, target, place, feature, x FROM wide WHERE fate = 'kept' AND kind <> 'text'"
_CORRELATION_CTES = f"{build_feature_ctes(SOURCE_TABLES)}, {build_correlation_ctes(_SELECTED_NUMERIC_VALUES)}"
_PRUNING_CTES = f"{_CORRELATION_CTES}, {pruning('round(x, 6)')}"

_SELECT_FEATURE_ARRAYS = """
    SELECT case_id, date_decision, "MONTH", WEEK_NUM, target,
        list(IF(fate = 'kept', as_number, NULL) ORDER BY place) FILTER (kind = 'number') AS numeric_features,
        list(IF(fate = 'kept', as_date, NULL) ORDER BY place) FILTER (kind = 'date') AS date_features,
        list(IF(fate = 'kept', as_text, NULL) ORDER BY place) FILTER (kind = 'text') AS categorical_features
    FROM wide"""

_IS_HISTORICAL_CASE = "case_id IN (SELECT case_id FROM case_base WHERE WEEK_NUM < 78)"

FEATURE_TABLE = (
    f"WITH {build_feature_ctes(SOURCE_TABLES)} {_SELECT_FEATURE_ARRAYS} GROUP BY ALL"
)

FEATURE_TABLE_IN_FILE_ORDER = f"WITH {build_feature_ctes(SOURCE_TABLES, file_order=True)} {_SELECT_FEATURE_ARRAYS} GROUP BY ALL"

CREDIT_HISTORY_FEATURES = f"""
    WITH {build_feature_ctes(["static_0", "applprev_1", "credit_bureau_a_1", "credit_bureau_a_2"])}
    {_SELECT_FEATURE_ARRAYS} GROUP BY ALL"""

NEW_CASE_FEATURES = f"""
    WITH {build_feature_ctes([*STATIC_TABLES, "tax_registry_b_1", "person_1"], judged=_IS_HISTORICAL_CASE)}
    {_SELECT_FEATURE_ARRAYS} WHERE WEEK_NUM >= 78 GROUP BY ALL"""

TRAINING_TABLE = f"""
    WITH RECURSIVE {_PRUNING_CTES}
    SELECT case_id, WEEK_NUM, target,
        list(IF(fate = 'kept' AND lost_to IS NULL, x, NULL) ORDER BY place) FILTER (kind <> 'text') AS numeric_features,
        list(IF(fate = 'kept', as_text, NULL) ORDER BY place) FILTER (kind = 'text') AS categorical_features
    FROM wide LEFT JOIN losses USING (feature) GROUP BY ALL"""

TRAINING_FRAME = f"""
    WITH {build_feature_ctes(["static_0"])}
    SELECT case_id, target AS label, WEEK_NUM AS week,
        list(x ORDER BY place) FILTER (kind <> 'text') AS numeric_features,
        list(as_text ORDER BY place) FILTER (kind = 'text') AS categorical_features
    FROM wide WHERE fate = 'kept' GROUP BY ALL"""

FEATURE_SELECTION_REPORT = f"""
    WITH RECURSIVE {_PRUNING_CTES}
    SELECT feature, source_table, place AS position, null_ratio,
        IF(lost_to IS NULL, fate, 'correlated') AS fate, lost_to
    FROM fates LEFT JOIN losses USING (feature)"""

NULLS_AFTER_JOIN = f"""
    WITH {build_feature_ctes(SOURCE_TABLES)}
    SELECT feature, source_table, count(*) AS n_cases, count(*) FILTER (NOT has_row) AS n_unmatched,
        count(*) - count(x) - count(as_text) AS n_null, count(*) FILTER (isnan(x)) AS n_nan,
        n_null / n_cases AS null_ratio, n_null * 10 > n_cases * 7 AS sparse_after_join
    FROM wide WHERE fate = 'kept' GROUP BY feature, source_table"""

CORRELATED_PAIRS = f"""
    WITH {_CORRELATION_CTES}
    SELECT feature_a, feature_b, n AS n_cases, r, a.source_table = b.source_table AS same_table
    FROM pairs JOIN features a ON a.feature = feature_a JOIN features b ON b.feature = feature_b
    WHERE r > 0.8"""

CORRELATED_GROUPS = f"""
    WITH RECURSIVE {_CORRELATION_CTES},
    links AS MATERIALIZED (
        SELECT unnest([feature_a, feature_b]) AS near, unnest([feature_b, feature_a]) AS far FROM pairs WHERE r > 0.8),
    reach(feature, member) AS (
        SELECT feature, feature FROM fates WHERE fate = 'kept' AND kind <> 'text'
        UNION
        SELECT feature, far FROM reach JOIN links ON near = member)
    SELECT reach.feature, arg_min(member, place) AS group_name, count(*)::INT AS group_size,
        count(DISTINCT source_table)::INT AS n_tables,
        (SELECT count(*)::INT FROM links WHERE near = reach.feature) AS n_partners
    FROM reach JOIN features ON features.feature = member GROUP BY reach.feature"""

FEATURE_AUC_RANKING = f"""
    WITH {build_feature_ctes(SOURCE_TABLES)}
    SELECT feature, n_cases, n_positive, auc,
        (row_number() OVER (ORDER BY round(abs(auc - 0.5), 9) DESC NULLS LAST, feature))::INT AS strength_rank
    FROM ({auc(f"SELECT feature, target, round(x, 6) AS score FROM ({_SELECTED_NUMERIC_VALUES})", "feature")})"""

FEATURE_DRIFT = f"""
    WITH {build_feature_ctes(SOURCE_TABLES)},
    kept AS MATERIALIZED (
        SELECT feature, source_table, WEEK_NUM >= 78 AS is_new, round(x, 6) AS x, as_text
        FROM wide WHERE fate = 'kept'),
    sorted AS (SELECT feature, list(x ORDER BY x) AS xs FROM kept WHERE NOT is_new AND NOT isnan(x) GROUP BY 1),
    deciles AS (SELECT feature, [xs[(len(xs) * k + 9) // 10] FOR k IN range(1, 10)] AS borders FROM sorted),
    bins AS (
        SELECT feature, source_table, count(*) FILTER (NOT is_new) AS n_past, count(*) FILTER (is_new) AS n_new
        FROM (
            SELECT *, CASE WHEN isnan(x) THEN -1
                WHEN x IS NOT NULL THEN coalesce(len([b FOR b IN borders IF b < x]), 0) END AS bin
            FROM kept LEFT JOIN deciles USING (feature))
        GROUP BY feature, source_table, as_text, bin),
    shares AS (
        SELECT *, (n_past + 0.5) / sum(n_past + 0.5) OVER own AS p, (n_new + 0.5) / sum(n_new + 0.5) OVER own AS q
        FROM bins WINDOW own AS (PARTITION BY feature))
    SELECT feature, source_table, count(*)::INT AS n_bins,
        IF(sum(n_past) > 0 AND sum(n_new) > 0, sum((q - p) * ln(q / p)), NULL) AS psi
    FROM shares GROUP BY ALL"""
