"""Tests for aggregating history tables to one row per case."""

from datetime import date, timedelta

import pytest

from caseloom.functions.dates import mean_date
from caseloom.operators.histories import roll_up_as_of, roll_up_two_stage
from caseloom.operators.joins import ROWS_PER_SALT_BUCKET
from caseloom.operators.rollup import (
    Rollup,
    Aggregation,
    build_ordinal_aggregations,
    roll_up,
)
from tests.helpers import INF, NAN, assert_rows, physical_plan
from tests.payments import EPOCH, PAYMENT_SCHEMA, random_payments, reference_rollup


@pytest.mark.parametrize(
    ("values", "expected"),
    [
        ([10.0, 30.0, None], (30.0, None, 20.0)),
        ([1.0, NAN], (1.0, NAN, NAN)),
        ([NAN, None], (NAN, None, NAN)),
        ([NAN, -INF], (-INF, -INF, NAN)),
        ([None], (None, None, None)),
    ],
)
def test_numeric_rollup_computes_max_last_and_mean(frame, values, expected):
    rows = [(1, ordinal, value) for ordinal, value in enumerate(values)]
    assert_rows(
        roll_up(frame(reversed(rows), "case_id long, num_group1 long, x_A double")),
        [(1, *expected)],
    )


@pytest.mark.parametrize("partitions", [1, 7])
def test_rollup_matches_reference_implementation(frame, partitions):
    rows = random_payments(partitions)
    assert_rows(
        roll_up(frame(rows, PAYMENT_SCHEMA).repartition(partitions)),
        reference_rollup(rows),
    )


def test_merged_partial_aggregates_match_full_rollup(frame):
    rows = random_payments(3)
    rollup = Rollup(frame([], PAYMENT_SCHEMA))
    first_df, second_df, third_df = (
        rollup.states(frame(rows[start::3], PAYMENT_SCHEMA)) for start in range(3)
    )
    merged_df = rollup.merge(third_df.union(rollup.merge(second_df.union(first_df))))
    assert_rows(rollup.features(merged_df), reference_rollup(rows))


def test_columns_are_ordered_by_family_then_statistic_then_schema_position(frame):
    schema = "case_id long, num_group1 long, t_T int, m_M string, p_P double, d_D date, a_A double, load_id string"
    assert " ".join(roll_up(frame([], schema)).columns) == (
        "case_id max_p_P max_a_A last_p_P last_a_A mean_p_P mean_a_A "
        "max_d_D last_d_D mean_d_D max_m_M last_m_M max_t_T last_t_T"
    )


@pytest.mark.parametrize(
    ("total", "count"),
    [(19_000 * 10**12 + 10**12 // 7, 10**12), (-1, 7), (-3 * 10**15 - 5, 10**12)],
)
def test_mean_date_is_exact_for_any_row_count(spark, total, count):
    millis = abs(total) * 86_400_000 // count * (1 if total > 0 else -1)
    actual = spark.range(1).selectExpr(mean_date(f"({total}L)", f"{count}L")).first()[0]
    assert actual == EPOCH + timedelta(milliseconds=millis)


def test_last_inner_ordinal_can_differ_from_max(frame):
    df = frame(
        [(1, 0, 9), (1, 5, 2), (1, 5, 0)],
        "case_id long, num_group1 long, num_group2 long",
    )
    assert_rows(roll_up(df, build_ordinal_aggregations(df.columns)), [(1, 5, 9, 5, 2)])


def test_last_aggregation_requires_ordering_columns(frame):
    df = frame(
        [(1, None, 5.0), (1, 2, 4.0), (2, None, 3.0)],
        "case_id long, turn int, x_A double",
    )
    with pytest.raises(ValueError, match="last value needs"):
        roll_up(df)
    assert_rows(
        roll_up(df, [Aggregation("last", "x_A")], order_by=["turn"]),
        [(1, 4.0), (2, 3.0)],
    )


def test_partial_aggregation_precedes_single_shuffle(frame):
    payments_df = frame(random_payments(0), PAYMENT_SCHEMA)
    post_shuffle_plan, pre_shuffle_plan = physical_plan(roll_up(payments_df)).split(
        "Exchange"
    )
    assert "partial_max" in pre_shuffle_plan and "partial_" not in post_shuffle_plan
    assert "Sort" not in physical_plan(roll_up(payments_df.drop("num_group2", "x_M")))


def test_as_of_rollup_uses_only_records_due_by_decision_date(frame):
    decisions = [(1, date(2020, 1, 10)), (2, date(2020, 1, 5)), (3, date(2020, 1, 1))]
    cases = frame(decisions, "case_id long, date_decision date")
    rows = [
        (1, 0, 1.0, date(2020, 1, 1)),
        (1, 1, 3.0, date(2020, 1, 10)),
        (1, 2, 9.0, date(2020, 1, 11)),
        (1, 3, NAN, None),
        (2, 0, 9.0, date(2021, 1, 1)),
        (4, 0, 9.0, date(2019, 1, 1)),
    ]
    result = roll_up_as_of(
        cases,
        frame(rows, "case_id long, num_group1 long, x_A double, due_D date"),
        "due_D",
    )
    assert_rows(
        result,
        [
            (1, 2, 1, 1, 3.0, 3.0, 2.0, 0, 0, -4),
            (2, 0, 1, 0, *[None] * 6),
            (3, 0, 0, 0, *[None] * 6),
        ],
    )


def test_as_of_rollup_salts_hot_key(spark, frame):
    n_rows = 2 * ROWS_PER_SALT_BUCKET
    cases = frame(
        [(1, date(2020, 1, 10)), (2, date(2019, 1, 1))],
        "case_id long, date_decision date",
    )
    history = spark.range(n_rows).selectExpr(
        "1L case_id", "id num_group1", "DATE '2020-01-08' + int(id % 4) AS due_D"
    )
    result = roll_up_as_of(cases, history, "due_D")
    assert "_slice" in physical_plan(result)
    assert_rows(
        result,
        [
            (1, n_rows * 3 // 4, n_rows // 4, 0, 0, 0, -1),
            (2, 0, 0, 0, None, None, None),
        ],
    )


def test_two_stage_rollup_weights_parent_records_equally(frame):
    parents = frame([(1, 0), (1, 0), (1, 1), (1, 2)], "case_id long, num_group1 long")
    details = frame(
        [(1, 0, 1.0), (1, 0, 3.0), (1, 1, 8.0), (1, 7, 99.0)],
        "case_id long, num_group1 long, x_A double",
    )
    case_aggs = [Aggregation("mean", "mean_x_A"), Aggregation("last", "mean_x_A")]
    assert_rows(
        roll_up_two_stage(parents, details, [Aggregation("mean", "x_A")], case_aggs),
        [(1, 3, 2, 5.0, None)],
    )
