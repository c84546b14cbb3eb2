"""DuckDB reference queries for :mod:`caseloom.queries.loading`."""

from caseloom.queries.tables_sql import (
    TABLES,
    columns,
    infer_column_type,
    comma_join,
    aggregate_by_case,
    union_all,
    summaries,
    typed,
    relative_date_projection,
)

_PARSERS = {
    "bigint": "IF(regexp_full_match({0}, '[+-]?[0-9]+'), try_cast({0} AS BIGINT), NULL)",
    "double": """IF(regexp_full_match({0}, '[+-]?[0-9]+([.][0-9]+)?([eE][+-]?[0-9]+)?')
        AND isfinite(try_cast({0} AS DOUBLE)), try_cast({0} AS DOUBLE), NULL)""",
    "date": "IF(length({0}) = 10 AND try_cast({0} AS DATE)::VARCHAR = {0}, try_cast({0} AS DATE), NULL)",
}

_COLUMNS_TO_CAST = [
    *[
        (table, name, "date")
        for table in TABLES[:8]
        for name in columns(table)
        if infer_column_type(name) == "date"
    ],
    ("static_0", "income_A", "double"),
    ("tax_registry_c_1", "num_group1", "bigint"),
    ("tax_registry_c_1", "levy_A", "double"),
    ("tax_registry_c_1", "levied_D", "date"),
]


def _table_summary_sql(table: str) -> str:
    date_cols_sql = (
        comma_join(name for name in columns(table) if infer_column_type(name) == "date")
        or "NULL::DATE"
    )
    schema_join_sql = f"""(DESCRIBE FROM {typed(table)}) wanted JOIN (DESCRIBE FROM {table}) stored USING (column_name)"""
    type_predicates = {
        "double": "= 'DOUBLE'",
        "date": "= 'DATE'",
        "text": "= 'VARCHAR'",
        "retyped": "<> stored.column_type",
    }
    count_exprs = (
        f"(SELECT count(*)::INT FROM {schema_join_sql} WHERE wanted.column_type {predicate}) AS n_{name}"
        for name, predicate in type_predicates.items()
    )
    return f"""
    SELECT '{table}' AS table_name, try_cast('{table[-1]}' AS INT) AS depth, count(*) AS n_rows,
        count(DISTINCT case_id) AS n_cases, {len(columns(table))} AS n_columns, {comma_join(count_exprs)},
        min(least({date_cols_sql})) AS earliest, max(greatest({date_cols_sql})) AS latest
    FROM {typed(table)}"""


STORED_CASES = "SELECT * FROM case_base"

CATALOG_CONTENTS = union_all(map(_table_summary_sql, TABLES))

TYPED_APPLICATIONS = f"SELECT * FROM {typed('static_0')}"

CAST_FAILURES = union_all(
    f"""
    SELECT '{table}' AS table_name, '{name}' AS column_name, '{target_type}' AS wanted_type, count(*) AS n_rows,
        count(*) - count({name}) AS n_null, count(bad) AS n_bad, min(bad) AS least_bad
    FROM (SELECT {name}, IF({_PARSERS[target_type].format(name)} IS NULL, {name}, NULL) AS bad FROM {table})"""
    for table, name, target_type in _COLUMNS_TO_CAST
)

FEED_STATUSES = f"""
    SELECT case_id, parsed_ordinal AS num_group1, parsed_amount AS levy_A, parsed_date AS levied_D, levypayer_M,
        CASE WHEN case_id IS NULL OR feed.num_group1 IS NULL THEN 'missing_key'
            WHEN parsed_ordinal IS NULL THEN 'bad_ordinal'
            WHEN parsed_amount IS NULL AND feed.levy_A IS NOT NULL THEN 'bad_amount'
            WHEN parsed_date IS NULL AND feed.levied_D IS NOT NULL THEN 'bad_date'
            ELSE 'accepted' END AS status
    FROM (
        SELECT *, {_PARSERS["bigint"].format("num_group1")} AS parsed_ordinal,
            {_PARSERS["double"].format("levy_A")} AS parsed_amount, {_PARSERS["date"].format("levied_D")} AS parsed_date
        FROM tax_registry_c_1) feed"""

MERGED_RAW_TABLES = """
    SELECT cases.*, bureau.* EXCLUDE (case_id), deposits.* EXCLUDE (case_id),
        taxes.num_group1 AS num_group1_right, levy_A, levied_D, levypayer_M
    FROM case_base cases
    LEFT JOIN static_cb_0 bureau ON bureau.case_id = cases.case_id
    LEFT JOIN deposit_1 deposits ON deposits.case_id = cases.case_id
    LEFT JOIN tax_registry_c_1 taxes ON taxes.case_id = cases.case_id"""

DAYS_FROM_DECISION = f"""
    SELECT case_id, WEEK_NUM, target, {relative_date_projection(columns("static_cb_0", "D"))},
        {relative_date_projection(summaries("deposit_1", ["D"]))}
    FROM {typed("case_base")}
    LEFT JOIN {typed("static_cb_0")} USING (case_id)
    LEFT JOIN ({aggregate_by_case(typed("deposit_1"), summaries("deposit_1", ["D"]))}) USING (case_id)"""

APPLICATION_AMOUNTS = f"""
    SELECT case_id, {comma_join(f"{name} AS application_{name}" for name in columns("static_0", "AP"))}
    FROM {typed("static_0")}"""

CATEGORICAL_BLOCK = f"""
    SELECT case_id, {comma_join(name for name in columns("static_0") if infer_column_type(name) == "text")} FROM {typed("static_0")}"""
