"""DuckDB reference SQL for the exact queries in :mod:`caseloom.queries.quality`."""

from caseloom.queries.tables_sql import (
    HISTORY_TABLES,
    SOURCE_TABLES,
    STATIC_TABLES,
    TABLES,
    columns,
    comma_join,
    union_all,
    typed,
)


def _key_audit_sql(table: str) -> str:
    key_columns = comma_join(["case_id", *columns(table, "12")])
    missing_parent_count_sql = f"(SELECT count(*) FROM {table} ANTI JOIN {table[:-1]}1 USING (case_id, num_group1))"
    return f"""
    SELECT '{table}' AS table_name, count(*) AS n_rows,
        (SELECT count(*) FROM (SELECT 1 FROM {table} GROUP BY {key_columns} HAVING count(*) > 1)) AS n_repeated_keys,
        count(*) - count(DISTINCT [{key_columns}]) AS n_surplus_rows,
        count(*) FILTER (orphan) AS n_orphan_rows, count(DISTINCT case_id) FILTER (orphan) AS n_orphan_cases,
        (SELECT count(*) FROM case_base WHERE case_id NOT IN (SELECT case_id FROM {table})) AS n_uncovered_cases,
        {missing_parent_count_sql if table.endswith("2") else "NULL::BIGINT"} AS n_parentless_rows
    FROM (SELECT *, case_id NOT IN (SELECT case_id FROM case_base) AS orphan FROM {table})"""


NULL_COUNTS = union_all(f"""
    SELECT '{table}' AS table_name, '{name}' AS column_name, count(*) AS n_rows, count(*) - count("{name}") AS n_null,
        n_null / nullif(n_rows, 0) AS null_ratio
    FROM {table}""" for table in TABLES for name in columns(table))

DISTINCT_COUNTS = union_all(
    f"""
    SELECT '{table}' AS table_name, '{name}' AS column_name, count(*) AS n_distinct, count(x) < count(*) AS has_null
    FROM (SELECT DISTINCT "{name}" AS x FROM {typed(table)})"""
    for table in TABLES
    for name in columns(table)
)

KEY_AUDIT = union_all(map(_key_audit_sql, TABLES))

CASE_FANOUT = union_all(
    f"""
    SELECT '{table}' AS table_name, count(*) AS n_cases, avg(n) AS mean_rows,
        list(n ORDER BY n)[(count(*) + 1) // 2] AS median_rows,
        list(n ORDER BY n)[(count(*) * 99 + 99) // 100] AS p99_rows,
        max(n) AS max_rows, first(case_id ORDER BY n DESC, case_id) AS top_case_id, max(n) / sum(n) AS top_share
    FROM (SELECT case_id, count(*) AS n FROM {table} GROUP BY 1)"""
    for table in HISTORY_TABLES
)

WEEKLY_COVERAGE = union_all(f"""
    SELECT '{table}' AS table_name, WEEK_NUM::BIGINT AS WEEK_NUM, count(*) AS n_cases, count(n) AS n_covered,
        coalesce(sum(n), 0)::BIGINT AS n_rows, avg(target) FILTER (n IS NOT NULL) AS rate_covered,
        avg(target) FILTER (n IS NULL) AS rate_uncovered
    FROM case_base LEFT JOIN (SELECT case_id, count(*) AS n FROM {table} GROUP BY 1) USING (case_id)
    GROUP BY 2""" for table in SOURCE_TABLES)

WEEKLY_NULL_RATIOS = union_all(
    f"""
    SELECT '{table}' AS table_name, '{name}' AS column_name, WEEK_NUM::BIGINT AS WEEK_NUM, n_rows,
        n_null / n_rows AS null_ratio, sum(n_null) OVER () / sum(n_rows) OVER () AS overall_ratio,
        (n_null * 10 > n_rows * 7) <> (sum(n_null) OVER () * 10 > sum(n_rows) OVER () * 7) AS flips
    FROM (
        SELECT WEEK_NUM, count(*) AS n_rows, count(*) - count({name}) AS n_null
        FROM {table} JOIN case_base USING (case_id) GROUP BY 1)"""
    for table in STATIC_TABLES
    for name in columns(table)[1:]
)

FUTURE_DATES = union_all(
    f"""
    SELECT '{table}' AS table_name, '{name}' AS column_name, count(gap) AS n_dates,
        count(*) FILTER (gap > 0) AS n_after, count(DISTINCT case_id) FILTER (gap > 0) AS n_cases_after,
        min(gap) AS min_days, max(gap) AS max_days
    FROM (SELECT case_id, {name}::DATE - date_decision::DATE AS gap FROM {table} JOIN case_base USING (case_id))"""
    for table in SOURCE_TABLES
    for name in columns(table, "D")
)
