"""Tests for exact and approximate AUC."""

import random
import re

import pytest

from caseloom.operators.auc import (
    approx_auc_by_column,
    auc_by_column,
    auc_from_histogram,
    rank_by_auc,
    roc_auc,
    with_auc_trend,
)
from caseloom.queries import validation, validation_sql
from tests.helpers import INF, NAN, assert_rows, pairwise_auc, physical_plan, sql_rows

NO_PARTITION_COALESCING = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def test_ties_count_half_and_missing_scores_are_excluded(frame):
    scored_df = frame(
        [(0, 0.1), (0, 0.4), (1, 0.4), (1, 0.8), (1, None), (0, NAN)],
        "target int, score double",
    )
    assert_rows(roc_auc(scored_df, "score"), [(2, 2, 4, 2, 1, 0.875)])


@pytest.mark.parametrize("rows", [[], [(1, 0.5), (1, 0.7)], [(0, 0.5), (1, None)]])
def test_auc_is_null_without_both_classes(frame, rows):
    assert roc_auc(frame(rows, "target int, score double"), "score").first().auc is None


def test_auc_across_many_score_ranges_matches_pairwise_reference(frame, configured):
    rng = random.Random(1)
    scores = [
        None,
        NAN,
        INF,
        -INF,
        0.0,
        -0.0,
        *[0.5] * 40,
        *(rng.gauss(0, 1) for _ in range(120)),
    ]
    groups = ["big", "big", "big", "small", None]
    rows = [
        (rng.choice(groups), rng.randint(0, 1), rng.choice(scores)) for _ in range(900)
    ]
    expected = [
        (group, pairwise_auc(row[1:] for row in rows if row[0] == group))
        for group in set(groups)
    ]
    with configured(NO_PARTITION_COALESCING):
        result = roc_auc(
            frame(rows, "g string, target int, score double"), "score", by=["g"]
        )
        assert_rows(result.select("g", "auc"), expected)


def test_input_is_scanned_once_and_histogram_shuffle_is_reused(spark):
    result = roc_auc(
        spark.range(5000).selectExpr("int(id % 2) AS target", "double(id) AS score"),
        "score",
    )
    assert result.collect()[0].auc == pytest.approx(0.5002)
    plan = physical_plan(result)
    assert "rangepartitioning" not in plan and "ReusedExchange" in plan


def test_pair_counts_beyond_64_bits_do_not_overflow(frame):
    large_count = 10**11
    counts = [
        (0.1, 0, large_count),
        (0.4, large_count, large_count),
        (0.8, large_count, 0),
    ]
    histogram = frame(counts, "score double, positives long, negatives long")
    assert auc_from_histogram(histogram).first().auc == pytest.approx(0.875, abs=1e-15)


def test_features_rank_by_distance_from_chance_then_by_name(frame):
    rows = [(0, 1.0, 9.0, 0.3, None), (1, 2.0, 8.0, 0.1 + 0.2, 1.0)]
    df = frame(rows, "target int, up double, Down double, flat double, lone double")
    ranked_df = rank_by_auc(df, df.columns[1:]).select(
        "feature", "auc", "strength_rank"
    )
    assert_rows(
        ranked_df,
        [("Down", 0.0, 1), ("up", 1.0, 2), ("flat", 0.5, 3), ("lone", None, 4)],
    )


def test_trend_requires_two_weeks_with_non_null_auc(frame):
    rows = [
        ("a", 0, 0.8),
        ("a", 1, None),
        ("a", 4, 0.6),
        ("b", 0, 0.7),
        ("b", 1, None),
        ("c", 0, None),
    ]
    trends = with_auc_trend(
        frame(rows, "name string, week long, auc double"), "name", "week"
    )
    expected = [("a", 0.7, -0.05), ("b", 0.7, None), ("c", None, None)]
    assert_rows(trends.select("name", "mean_auc", "slope").distinct(), expected)


def test_approx_auc_is_within_tolerance_with_ties_and_long_tails(spark):
    cases = (
        spark.range(80_000)
        .selectExpr("int(rand(1) < 0.05) AS target")
        .selectExpr("*", "randn(2) + target AS x")
    )
    score_exprs = {
        "long_tail": "exp(x * 40)",
        "mostly_zero": "greatest(x - 2, 0)",
        "few_values": "round(x)",
        "narrow": "1e12 + x",
        "odd": "CASE WHEN x > 2 THEN double('inf') WHEN x < -1 THEN double('nan') ELSE x END",
        "one_class": "IF(target = 0, x, NULL)",
        "nothing": "double(NULL)",
    }
    df = cases.selectExpr(
        "target", *[f"{sql} AS {name}" for name, sql in score_exprs.items()]
    )
    exact = {
        row.score_name: row for row in auc_by_column(df, list(score_exprs)).collect()
    }
    for name, *result in approx_auc_by_column(df, list(score_exprs)).collect():
        row = exact.pop(name)
        assert result == pytest.approx(
            [row.n_positive, row.n_negative, row.auc], abs=0.004
        )
    assert not exact


def test_partial_sketches_are_merged_by_salted_key(spark):
    cases = spark.range(100).selectExpr("int(id % 2) AS target", "double(id) AS x")
    assert re.search(
        r"hashpartitioning\(target#\d+, _lane#",
        physical_plan(approx_auc_by_column(cases, ["x"])),
    )


def test_approx_auc_is_null_for_empty_input(frame):
    assert_rows(
        approx_auc_by_column(frame([], "target int, x double"), ["x"]),
        [("x", 0, 0, None)],
    )


def test_approx_auc_is_within_tolerance_for_static_columns(spark, compared_dir):
    exact = {
        name: metrics
        for name, *metrics in sql_rows(validation_sql.STATIC_AUCS, compared_dir)
    }
    for name, *result in validation.approx_roc_auc(spark, compared_dir).collect():
        assert result == pytest.approx(exact.pop(name), abs=0.004)
    assert set(exact) == {"isrepeat_L", "hasaccount_L", "insured_L", "oldflag_L"}
