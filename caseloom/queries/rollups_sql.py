"""DuckDB reference SQL for the queries in :mod:`caseloom.queries.rollups`."""

from caseloom.queries.tables_sql import (
    HISTORY_TABLES,
    columns,
    nan_safe_max,
    comma_join,
    aggregate_by_case,
    summaries,
    typed,
    relative_date_projection,
)


def _ordinal_rollup_join_sql(table: str) -> str:
    ordinal_columns = columns(table, "12")
    aggregates = {f"{table}__max_{name}": f"max({name})" for name in ordinal_columns}
    aggregates |= {
        f"{table}__last_{name}": f"last({name} ORDER BY {comma_join(ordinal_columns)})"
        for name in ordinal_columns
    }
    return f"LEFT JOIN ({aggregate_by_case(table, aggregates)}) USING (case_id)"


def _contract_aggregates_sql(name: str) -> str:
    return f"{nan_safe_max(name)} AS max_{name}, last({name} ORDER BY num_group1) AS last_{name}, avg({name}) AS mean_{name}"


_PAYMENTS_WITH_DECISION_DATE = (
    f"{typed('credit_bureau_a_2')} JOIN {typed('case_base')} USING (case_id)"
)

CONTRACT_AMOUNTS = aggregate_by_case(
    typed("credit_bureau_a_1"), summaries("credit_bureau_a_1", ["AP"])
)

PERSON_DATES = aggregate_by_case(typed("person_1"), summaries("person_1", ["D"]))

EMPLOYERS = aggregate_by_case(
    typed("tax_registry_a_1"), summaries("tax_registry_a_1", ["M"])
)

PERSON_ATTRIBUTES = aggregate_by_case(typed("person_1"), summaries("person_1", ["TL"]))

APPLICATION_ROLLUP = aggregate_by_case(typed("applprev_1"), summaries("applprev_1"))

PAYMENT_ROLLUP = aggregate_by_case(
    typed("credit_bureau_a_2"), summaries("credit_bureau_a_2")
)

RECORD_NUMBERS = f"SELECT * FROM (SELECT case_id FROM case_base) {' '.join(map(_ordinal_rollup_join_sql, HISTORY_TABLES))}"

PAYMENTS_BY_CONTRACT = f"""
    SELECT case_id, count(*) AS n_contracts, count(n_payments) AS n_reported, avg(creditlimit_A) AS mean_creditlimit_A,
        {comma_join(map(_contract_aggregates_sql, ["max_paydpd_P", "mean_paydpd_P", "mean_paid_A"]))}
    FROM (SELECT DISTINCT case_id, num_group1, creditlimit_A FROM credit_bureau_a_1)
    LEFT JOIN (
        SELECT case_id, num_group1, count(*) AS n_payments, {nan_safe_max("paydpd_P")} AS max_paydpd_P,
            avg(paydpd_P) AS mean_paydpd_P, avg(paid_A) AS mean_paid_A
        FROM {typed("credit_bureau_a_2")} GROUP BY ALL) USING (case_id, num_group1)
    GROUP BY case_id"""

PAYMENTS_AS_OF_DECISION = f"""
    SELECT case_id, coalesce(n_used, 0) AS n_used, coalesce(n_future, 0) AS n_future,
        coalesce(n_undated, 0) AS n_undated, {relative_date_projection(summaries("credit_bureau_a_2"))}
    FROM {typed("case_base")}
    LEFT JOIN (
        SELECT case_id, count(*) FILTER (due_D <= date_decision) AS n_used,
            count(*) FILTER (due_D > date_decision) AS n_future, count(*) FILTER (due_D IS NULL) AS n_undated
        FROM {_PAYMENTS_WITH_DECISION_DATE} GROUP BY 1) USING (case_id)
    LEFT JOIN ({aggregate_by_case(_PAYMENTS_WITH_DECISION_DATE + " WHERE due_D <= date_decision", summaries("credit_bureau_a_2"))})
        USING (case_id)"""
