"""Rollups that join a second table: either case decision dates or parent records."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from caseloom.conventions import CASE_ID_COL, DECISION_DATE_COL, ORDINAL_COLS
from caseloom.functions.sql import quote
from caseloom.operators.columns import to_relative_days
from caseloom.operators.joins import join_history
from caseloom.operators.rollup import ROW_COUNT_COL, Rollup, Aggregation, roll_up


def roll_up_as_of(
    cases_df: DataFrame, history_df: DataFrame, dated_by: str
) -> DataFrame:
    """Aggregate only the rows dated on or before each case's decision date, to prevent data leakage.

    Returns one row per case. ``n_used``, ``n_future`` and ``n_undated`` sum to the case's history row
    count, and dates are converted to day offsets from the decision date.
    """
    decisions_df = cases_df.select(CASE_ID_COL, DECISION_DATE_COL)
    rollup = Rollup(history_df)
    within_cutoff = f"{quote(dated_by)} <= {DECISION_DATE_COL}"
    # Nulled-out rows don't affect the aggregates, so one aggregation can both count and exclude them.
    masked_df = _with_cutoff_date(
        history_df, decisions_df, col(quote(dated_by))
    ).selectExpr(
        CASE_ID_COL,
        f"{within_cutoff} AS _known",
        *[
            f"IF({within_cutoff}, {quote(column)}, NULL) AS {quote(column)}"
            for column in rollup.inputs
        ],
    )
    count_conditions = {
        "n_used": "_known",
        "n_future": "NOT _known",
        "n_undated": "_known IS NULL",
    }
    states_df = rollup.states(
        masked_df,
        *[
            expr(f"count_if({condition}) AS {name}")
            for name, condition in count_conditions.items()
        ],
    )
    features_df = decisions_df.join(
        rollup.features(states_df, *count_conditions), CASE_ID_COL, "left"
    )
    return to_relative_days(features_df.fillna(0, list(count_conditions)))


def roll_up_two_stage(
    records_df: DataFrame,
    details_df: DataFrame,
    record_aggs: Sequence[Aggregation],
    case_aggs: Sequence[Aggregation],
) -> DataFrame:
    """Aggregate details by record and then records by case, so that each record has equal weight.

    ``case_aggs`` may reference record columns and the outputs of ``record_aggs``. Records are
    deduplicated, and details without a parent record are dropped. ``n_records`` counts a case's
    records and ``n_reported`` counts those that have details.
    """
    record_key = [CASE_ID_COL, ORDINAL_COLS[0]]
    aggregated_df = roll_up(
        details_df, record_aggs, by=record_key, with_count=True
    ).withColumnRenamed(ROW_COUNT_COL, "_details")
    joined_df = records_df.dropDuplicates(record_key).join(
        aggregated_df, record_key, "left"
    )
    rollup = Rollup(joined_df, case_aggs)
    states_df = rollup.states(joined_df, count("_details").alias("n_reported"))
    return rollup.features(states_df, ROW_COUNT_COL, "n_reported").withColumnRenamed(
        ROW_COUNT_COL, "n_records"
    )


def _with_cutoff_date(
    history_df: DataFrame, decisions_df: DataFrame, event_date: Column
) -> DataFrame:
    """Add a decision date to each history row, as the cutoff for its ``event_date``.

    Most history rows predate the earliest decision overall. For them, that date gives the same result
    as their own case's decision date, so only the more recent rows are shuffled for a join.
    """
    earliest_decision = lit(
        decisions_df.agg(F.min(DECISION_DATE_COL).cast("string")).first()[0]
    ).cast("date")
    early_or_undated_df = history_df.filter(
        event_date.isNull() | (event_date <= earliest_decision)
    ).withColumn(DECISION_DATE_COL, earliest_decision)
    return early_or_undated_df.unionByName(
        join_history(decisions_df, history_df.filter(event_date > earliest_decision))
    )
