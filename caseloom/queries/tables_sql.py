"""DuckDB SQL fragments for the standard tables, shared by the other ``*_sql`` modules.

They are implemented independently of the operators and favour readability over performance.
"""

from collections.abc import Iterable

# The columns of each standard table after case_id, in schema order.
TABLE_COLUMNS = {
    "case_base": "date_decision MONTH WEEK_NUM target",
    "static_cb_0": """birth_D birthalt_D replied_D enq30_L enq90_L enq180_L enq360_L riskscore_T riskband_L
        schooling_M marital_M paidold_A paidnew_A pension_A""",
    "static_0": """principal_A disbursed_A goodsprice_A instalment_A downpay_A income_A debt_A totaldebt_A
        lastpaid_A arrears_A dpd3m_P dpd12m_P dpd24m_P dpdnow_P term_L rate_L ontimeshare_L lateshare_L
        debtratio_L appscore_L tariff_T isrepeat_L hasaccount_L insured_L oldflag_L product_L remark_L
        channel_M purpose_M branch_M district_M currency_M promo_M dealer_M firstloan_D lastloan_D lastlate_D""",
    "applprev_1": """num_group1 prevamount_A previnstal_A prevdebt_A prevdpd_P created_D approved_D refusal_M
        prevstatus_L prevterm_L revolving_L load_id""",
    "tax_registry_a_1": "num_group1 taxpaid_A taxposted_D employer_M",
    "tax_registry_b_1": "num_group1 withheld_A deducted_D withholder_M",
    "credit_bureau_a_1": """num_group1 creditlimit_A outstanding_A overdue_A worstdpd_P usage_P opened_D closed_D
        lender_M loankind_M instalcount_L secured_L worstyear_T""",
    "person_1": "num_group1 salary_A born_D hired_D occupation_M postcode_M role_T housing_L children_L reachable_L",
    "deposit_1": "num_group1 balance_A placed_D matures_D",
    "credit_bureau_a_2": "num_group1 num_group2 paid_A shortfall_A paydpd_P due_D collateral_M paystate_T",
    "applprev_2": "num_group1 num_group2 fee_A blockreason_M contactkind_L cardstate_L",
}

# Columns stored as strings that no casting rule applies to.
UNTYPED_TEXT_COLUMNS = """riskband_L product_L remark_L prevstatus_L load_id role_T housing_L paystate_T contactkind_L
    cardstate_L""".split()

TABLES = list(TABLE_COLUMNS)
SOURCE_TABLES = TABLES[1:]
STATIC_TABLES = TABLES[1:3]
HISTORY_TABLES = TABLES[3:]
INTEGER_COLUMNS = ("case_id", "WEEK_NUM", "num_group1", "num_group2")


def columns(table: str, suffixes: str = "") -> list[str]:
    """Return a table's column names, optionally only those whose last character is in ``suffixes``."""
    return [
        name
        for name in ["case_id", *TABLE_COLUMNS[table].split()]
        if not suffixes or name[-1] in suffixes
    ]


def infer_column_type(column: str) -> str:
    """Return the type of a column or its rollup after casting: ``date``, ``text`` or ``number``."""
    if column == "date_decision" or column.endswith("D"):
        return "date"
    return "text" if column.endswith(("_M", *UNTYPED_TEXT_COLUMNS)) else "number"


def comma_join(parts: Iterable[str]) -> str:
    """Join SQL fragments with commas."""
    return ", ".join(parts)


def union_all(queries: Iterable[str]) -> str:
    """Combine queries with UNION ALL."""
    return "\nUNION ALL\n".join(f"({query})" for query in queries)


def typed(table: str, *extra_exprs: str) -> str:
    """Build a subquery that casts the table's columns by naming convention and appends ``extra_exprs``."""
    types_by_suffix = {"A": "DOUBLE", "P": "DOUBLE", "M": "VARCHAR", "D": "DATE"}
    types_by_name = {
        **dict.fromkeys(INTEGER_COLUMNS, "BIGINT"),
        "date_decision": "DATE",
    }
    column_types = {
        name: types_by_name.get(name) or types_by_suffix.get(name[-1])
        for name in columns(table)
    }
    casts = (
        f"{name}::{dtype} AS {name}" if dtype else f'"{name}"'
        for name, dtype in column_types.items()
    )
    return f"(SELECT {comma_join([*casts, *extra_exprs])} FROM {table})"


def nan_safe_max(expr: str) -> str:
    """Build a max aggregate that orders NaN below every number."""
    return f"coalesce(max({expr}) FILTER (NOT isnan({expr}::DOUBLE)), max({expr}))"


def summaries(
    table: str, suffix_groups: Iterable[str] = ("AP", "D", "M", "TL"), order: str = ""
) -> dict[str, str]:
    """Return a history table's aggregate expressions keyed by alias, in output column order."""
    order = order or comma_join(columns(table, "12"))
    aggregates = {}
    for suffixes in suffix_groups:
        column_names = columns(table, suffixes)
        aggregates |= {
            f"max_{c}": (
                nan_safe_max(c) if infer_column_type(c) == "number" else f"max({c})"
            )
            for c in column_names
        }
        aggregates |= {f"last_{c}": f"last({c} ORDER BY {order})" for c in column_names}
        if suffixes == "AP":
            aggregates |= {f"mean_{c}": f"avg({c})" for c in column_names}
        if suffixes == "D":
            mean_date_template = "epoch_ms((sum({0} - DATE '1970-01-01') * 86400000 // count({0}))::BIGINT)"
            aggregates |= {
                f"mean_{c}": mean_date_template.format(c) for c in column_names
            }
    return aggregates


def aggregate_by_case(source_sql: str, aggregates: dict[str, str]) -> str:
    """Build a query that computes ``aggregates`` grouped by ``case_id``."""
    return f"SELECT case_id, {comma_join(f'{sql} AS {name}' for name, sql in aggregates.items())} FROM {source_sql} GROUP BY 1"


def per_case(table: str, file_order: bool = False) -> str:
    """Build a case-level subquery: a typed static table or the rollup of a history table."""
    if file_order and table in HISTORY_TABLES:
        return f"({aggregate_by_case(typed(table, 'row_number() OVER () AS stored'), summaries(table, order='stored'))})"
    return (
        f"({aggregate_by_case(typed(table), summaries(table))})"
        if table in HISTORY_TABLES
        else typed(table)
    )


def feature_names(table: str) -> list[str]:
    """Return the output columns of :func:`per_case`, excluding ``case_id``."""
    return list(summaries(table)) if table in HISTORY_TABLES else columns(table)[1:]


def days(date_expr: str) -> str:
    """Build an expression for whole days relative to the decision date, truncated toward zero."""
    return f"((epoch_ms({date_expr}::TIMESTAMP) - epoch_ms(date_decision::TIMESTAMP)) // 86400000)"


def relative_date_projection(column_names: Iterable[str]) -> str:
    """Build a select list that converts date columns to days relative to the decision date."""
    return comma_join(
        f"{days(name)} AS {name}" if infer_column_type(name) == "date" else name
        for name in column_names
    )


def build_feature_ctes(
    tables: Iterable[str], judged: str = "true", file_order: bool = False
) -> str:
    """Build the feature CTEs in long format, with one row per case and feature.

    ``cells`` holds each table's unpivoted values. ``fates`` holds each feature's screening status,
    computed over the rows matching the ``judged`` predicate. ``wide`` holds every combination of
    case and feature, where ``x`` is the numeric model input.
    """
    sql_types = {"number": "DOUBLE", "date": "TIMESTAMP", "text": "VARCHAR"}
    features = [(table, name) for table in tables for name in feature_names(table)]

    def build_feature_struct(name: str) -> str:
        fields = (
            f"'as_{kind}': {name if infer_column_type(name) == kind else 'NULL'}::{dtype}"
            for kind, dtype in sql_types.items()
        )
        return f"{{'feature': '{name}', {comma_join(fields)}}}"

    unpivot_queries = (
        f"SELECT case_id, unnest([{comma_join(map(build_feature_struct, feature_names(table)))}], recursive := true)"
        f" FROM {per_case(table, file_order)}"
        for table in tables
    )
    metadata_rows = (
        f"({position}, '{name}', '{table}', '{infer_column_type(name)}')"
        for position, (table, name) in enumerate(features, 1)
    )
    return f"""
    cases AS {typed("case_base")},
    cells AS MATERIALIZED ({union_all(unpivot_queries)}),
    features(place, feature, source_table, kind) AS (VALUES {comma_join(metadata_rows)}),
    counted AS (
        SELECT feature, count(*) AS n_rows,
            count(*) - count(as_number) - count(as_date) - count(as_text) AS n_null,
            count(DISTINCT as_text) + max((as_text IS NULL)::INT) AS n_values
        FROM cells WHERE {judged} GROUP BY feature),
    fates AS MATERIALIZED (
        SELECT features.*, n_null / n_rows AS null_ratio,
            CASE WHEN n_null * 10 > n_rows * 7 THEN 'sparse'
                WHEN kind = 'text' AND n_values = 1 THEN 'constant'
                WHEN kind = 'text' AND n_values > 200 THEN 'too_many_values'
                ELSE 'kept' END AS fate
        FROM features LEFT JOIN counted USING (feature)),
    wide AS MATERIALIZED (
        SELECT grid.*, fates.* EXCLUDE (feature), cells.case_id IS NOT NULL AS has_row,
            as_number, as_date, as_text, coalesce(as_number, {days("as_date")}) AS x
        FROM (SELECT *, unnest((SELECT list(feature) FROM features)) AS feature FROM cases) grid
        JOIN fates USING (feature)
        LEFT JOIN cells ON cells.case_id = grid.case_id AND cells.feature = grid.feature)"""


def build_correlation_ctes(numeric_values_sql: str) -> str:
    """Build the ``numbers`` and ``pairs`` correlation CTEs from a query of (part, case_id, place, feature, x)."""
    return f"""
    numbers AS MATERIALIZED ({numeric_values_sql}),
    pairs AS MATERIALIZED (
        SELECT part, a.place AS place_a, b.place AS place_b, a.feature AS feature_a, b.feature AS feature_b,
            count(*) AS n,
            CASE WHEN bool_and(isfinite(a.x) AND isfinite(b.x)) AND min(a.x) < max(a.x) AND min(b.x) < max(b.x)
                THEN corr(a.x, b.x) FILTER (isfinite(a.x) AND isfinite(b.x)) END AS r
        FROM numbers a JOIN numbers b USING (part, case_id)
        WHERE a.place < b.place AND a.x IS NOT NULL AND b.x IS NOT NULL
        GROUP BY ALL)"""


def pruning(distinct_expr: str) -> str:
    """Build recursive CTEs that prune correlated ``pairs`` in order and list the dropped features in ``losses``.

    A feature's cardinality is the distinct count of ``distinct_expr``.
    """
    return f"""
    variety AS (SELECT part, place, feature, count(DISTINCT [{distinct_expr}]) AS n_distinct FROM numbers GROUP BY ALL),
    contests AS MATERIALIZED (
        SELECT pairs.part, row_number() OVER (PARTITION BY pairs.part ORDER BY place_a, place_b) AS step,
            IF(a.n_distinct < b.n_distinct, feature_a, feature_b) AS loser,
            IF(a.n_distinct < b.n_distinct, feature_b, feature_a) AS winner
        FROM pairs
        JOIN variety a ON a.part = pairs.part AND a.feature = feature_a
        JOIN variety b ON b.part = pairs.part AND b.feature = feature_b
        WHERE r > 0.8),
    walk(part, step, dropped, decided) AS (
        SELECT DISTINCT part, 0::BIGINT, []::VARCHAR[], false FROM contests
        UNION ALL
        SELECT walk.part, contests.step,
            IF(list_has_any(dropped, [loser, winner]), dropped, list_append(dropped, loser)),
            NOT list_has_any(dropped, [loser, winner])
        FROM walk JOIN contests ON contests.part = walk.part AND contests.step = walk.step + 1),
    losses AS (
        SELECT part, loser AS feature, winner AS lost_to FROM walk JOIN contests USING (part, step) WHERE decided)"""


def auc(scores_sql: str, group_by: str) -> str:
    """Build a query for each group's counts and rank-sum AUC from rows with ``score`` and ``target`` columns."""
    return f"""
    SELECT {group_by}, count(*) AS n_all, count(*) FILTER (target = 1) AS n_all_positive, count(score) AS n_cases,
        count(score) FILTER (target = 1) AS n_positive, count(score) FILTER (target = 0) AS n_negative,
        (sum(mid_rank) FILTER (target = 1 AND score IS NOT NULL) - n_positive * (n_positive + 1) / 2)
            / nullif(n_positive * n_negative, 0) AS auc
    FROM (
        SELECT *, rank() OVER (PARTITION BY {group_by} ORDER BY score NULLS LAST)
            + (count(*) OVER (PARTITION BY {group_by}, score) - 1) / 2 AS mid_rank
        FROM (SELECT * REPLACE (IF(isnan(score), NULL, score) AS score) FROM ({scores_sql})))
    GROUP BY {group_by}"""


# Recursive CTEs that greedily assign each week to a fold. The final CTE, ``folded``, holds each case with its fold.
FOLD_CTES = f"""
    weeks AS MATERIALIZED (
        SELECT *, row_number() OVER (ORDER BY abs(good - bad) DESC, WEEK_NUM) AS turn,
            sum(good) OVER () AS all_good, sum(bad) OVER () AS all_bad
        FROM (SELECT WEEK_NUM, count(*) FILTER (target = 0) AS good, count(*) FILTER (target = 1) AS bad
            FROM case_base GROUP BY 1)),
    placed(turn, fold, goods, bads) AS (
        SELECT 0::BIGINT, NULL::INT, [0, 0, 0, 0, 0]::BIGINT[], [0, 0, 0, 0, 0]::BIGINT[]
        UNION ALL
        SELECT turn, (trial - 1)::INT, new_goods, new_bads FROM (
            SELECT *, min(unevenness) OVER () AS lowest FROM (
                SELECT turn, trial, goods[trial] + bads[trial] AS size,
                    [goods[i] + IF(i = trial, good, 0) FOR i IN range(1, 6)] AS new_goods,
                    [bads[i] + IF(i = trial, bad, 0) FOR i IN range(1, 6)] AS new_bads,
                    list_avg([list_stddev_pop(new_goods) / nullif(all_good, 0),
                        list_stddev_pop(new_bads) / nullif(all_bad, 0)]) AS unevenness
                FROM (SELECT weeks.*, goods, bads, unnest(range(1, 6)) AS trial
                    FROM placed JOIN weeks ON weeks.turn = placed.turn + 1)))
        WHERE unevenness - lowest <= 1e-8 + 1e-5 * lowest
        QUALIFY row_number() OVER (ORDER BY size, trial) = 1),
    folded AS MATERIALIZED (
        SELECT c.*, fold FROM {typed("case_base")} c JOIN weeks USING (WEEK_NUM) JOIN placed USING (turn))"""
