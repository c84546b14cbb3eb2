"""DuckDB reference SQL giving exact results for the queries in :mod:`caseloom.queries.selection`."""

from caseloom.queries.tables_sql import (
    FOLD_CTES,
    STATIC_TABLES,
    build_correlation_ctes,
    build_feature_ctes,
    feature_names,
    infer_column_type,
    per_case,
    pruning,
    union_all,
)

_APPLICATION_NUMERIC_VALUES = """
    SELECT 0 AS part, case_id, place, feature, as_number AS x
    FROM cells JOIN features USING (feature) WHERE kind = 'number'"""
_APPLICATION_CORRELATION_CTES = f"{build_feature_ctes(['static_0'])}, {build_correlation_ctes(_APPLICATION_NUMERIC_VALUES)}"

_FINITE_NUMERIC_VALUES = (
    "SELECT 0 AS part, case_id, place, feature, x FROM wide WHERE isfinite(x)"
)

SPARSITY_DECISIONS = union_all(
    f"""
    SELECT '{table}' AS table_name, '{name}' AS column_name, count(*) AS n_rows, count(*) - count({name}) AS n_null,
        n_null / nullif(n_rows, 0) AS null_ratio, n_null * 10 <= n_rows * 7 AS kept
    FROM {per_case(table)}"""
    for table in ("static_0", "person_1")
    for name in ["case_id", *feature_names(table)]
)

TEXT_COLUMN_DECISIONS = union_all(
    f"""
    SELECT '{table}' AS table_name, '{name}' AS column_name, count(*) AS n_distinct,
        CASE WHEN n_distinct = 1 THEN 'constant' WHEN n_distinct > 200 THEN 'too_many_values' ELSE 'kept' END AS verdict
    FROM (SELECT DISTINCT {name} FROM {per_case(table)})"""
    for table in ("static_0", "credit_bureau_a_1")
    for name in feature_names(table)
    if infer_column_type(name) == "text"
)

CATEGORY_FREQUENCIES = union_all(
    f"""
    SELECT '{table}' AS table_name, '{name}' AS column_name, {name} AS category, count(*) AS n_rows,
        count(*) / (SELECT count(*) FROM {table}) AS share
    FROM {per_case(table)} WHERE {name} IS NOT NULL GROUP BY {name}"""
    for table in STATIC_TABLES
    for name in feature_names(table)
    if infer_column_type(name) == "text"
)

APPLICATION_CORRELATIONS = f"""
    WITH {_APPLICATION_CORRELATION_CTES}
    SELECT a.feature AS column_a, b.feature AS column_b, coalesce(n, 0) AS n_rows, r
    FROM features a JOIN features b ON a.kind = b.kind AND a.place < b.place
    LEFT JOIN pairs ON feature_a = a.feature AND feature_b = b.feature
    WHERE a.kind = 'number'"""

# Exact correlations, used as the reference for approximate correlation screening.
STATIC_CORRELATIONS = f"""
    WITH {build_feature_ctes(STATIC_TABLES)}, {build_correlation_ctes(_FINITE_NUMERIC_VALUES)}
    SELECT feature_a, feature_b, r FROM pairs WHERE r IS NOT NULL"""

PRUNING_BY_CARDINALITY = f"""
    WITH RECURSIVE {_APPLICATION_CORRELATION_CTES}, {pruning("x")}
    SELECT feature AS column_name, n_distinct, lost_to IS NULL AS kept, lost_to
    FROM variety LEFT JOIN losses USING (feature)"""

PRUNING_BY_POSITION = f"""
    WITH RECURSIVE {_APPLICATION_CORRELATION_CTES}, {pruning("0")},
    partners AS (
        SELECT feature, count(*) AS n
        FROM (SELECT unnest([feature_a, feature_b]) AS feature FROM pairs WHERE r > 0.8) GROUP BY 1)
    SELECT feature AS column_name, coalesce(n, 0)::INT AS n_partners, lost_to IS NULL AS kept_first, lost_to,
        kept_first AND n_partners > 0 AS kept_only_correlated
    FROM variety LEFT JOIN losses USING (feature) LEFT JOIN partners USING (feature)"""

PRUNING_PER_FOLD = f"""
    WITH RECURSIVE {build_feature_ctes(STATIC_TABLES)}, {FOLD_CTES},
    training AS MATERIALIZED (
        SELECT *, (count(*) OVER own - count(x) OVER own) * 10 > count(*) OVER own * 7 AS sparse
        FROM (
            SELECT unnest(range(5)) AS part, fold, case_id, place, feature, x
            FROM wide JOIN folded USING (case_id) WHERE kind <> 'text')
        WHERE part <> fold
        WINDOW own AS (PARTITION BY part, feature)),
    {build_correlation_ctes("SELECT * FROM training WHERE NOT sparse")}, {pruning("round(x, 6)")}
    SELECT *, (count(*) FILTER (fate = 'kept') OVER (PARTITION BY feature))::INT AS n_folds_kept
    FROM (
        SELECT part::INT AS fold, feature,
            CASE WHEN sparse THEN 'sparse' WHEN lost_to IS NULL THEN 'kept' ELSE 'correlated' END AS fate, lost_to
        FROM (SELECT DISTINCT part, feature, sparse FROM training) LEFT JOIN losses USING (part, feature))"""
