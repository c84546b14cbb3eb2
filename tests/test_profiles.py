"""Tests for column profiling, column screening rules and raw table audits."""

from datetime import date

import numpy as np
import pytest

from caseloom.operators import audits
from caseloom.operators.profiles import (
    approx_cardinality_profile,
    approx_percentiles,
    profile_cardinality,
    category_frequencies,
    null_profile,
)
from caseloom.operators.screening import (
    ColumnRules,
    classify_columns,
    drop_degenerate_strings,
    drop_sparse_columns,
)
from caseloom.queries import quality, quality_sql
from caseloom.queries.tables_sql import typed
from tests.helpers import INF, NAN, assert_rows, physical_plan, run_sql, sql_rows


@pytest.fixture
def boundaries(spark):
    """Create 1,000 rows with a column on each side of every screening threshold."""
    return spark.range(1000).selectExpr(
        "id AS case_id",
        "int(NULL) AS target",
        "IF(id < 300, 1D, NULL) AS at_limit",
        "IF(id < 299, 1D, NULL) AS over_limit",
        "double('nan') AS all_nan",
        "'x' AS constant",
        "IF(id < 500, '', NULL) AS empty_and_null",
        "nullif(string(id % 200), '0') AS codes_199_and_null",
        "nullif(string(id % 201), '0') AS codes_200_and_null",
        "IF(id < 250, string(id), NULL) AS sparse_and_varied",
    )


def assert_percentiles(values: np.ndarray, estimates: list) -> None:
    """Assert that each estimate is an input value within 0.1 percentage points of its target rank."""
    assert sorted(row.percentile for row in estimates) == list(range(1, 100))
    for row in estimates:
        assert row.n_values == len(values) and row.approx_value in values
        assert np.mean(values < row.approx_value) * 100 <= row.percentile + 0.1
        assert np.mean(values <= row.approx_value) * 100 >= row.percentile - 0.1


def test_columns_exactly_at_threshold_are_kept(boundaries):
    drop_reasons = {
        row.column_name: row.fate
        for row in classify_columns(boundaries).collect()
        if row.fate != "kept"
    }
    assert drop_reasons == {
        "over_limit": "sparse",
        "constant": "constant",
        "codes_200_and_null": "too_many_values",
        "sparse_and_varied": "sparse",
    }


def test_screening_rules_apply_independently(boundaries):
    def get_dropped_columns(rule) -> set[str]:
        return set(boundaries.columns) - set(rule({"t": boundaries})[0]["t"].columns)

    assert get_dropped_columns(drop_sparse_columns) == {
        "over_limit",
        "sparse_and_varied",
    }
    assert get_dropped_columns(drop_degenerate_strings) == {
        "constant",
        "codes_200_and_null",
        "sparse_and_varied",
    }


@pytest.mark.parametrize("limit", [1, 3, 4096, 50_000])
def test_cardinality_limit_is_exact_at_any_size(spark, limit):
    df = spark.range(200_000).selectExpr(
        f"string(id % {limit}) a", f"string(id % {limit + 1}) b", "string(id) c"
    )
    counts = [
        row.n_values
        for row in classify_columns(df, ColumnRules(max_categories=limit)).collect()
    ]
    assert counts == [limit, limit + 1, limit + 1]


def test_keeps_all_columns_when_table_is_empty_or_has_no_strings(boundaries):
    empty_df = boundaries.limit(0)
    assert {row.fate for row in classify_columns(empty_df).collect()} == {"kept"}
    assert {row.null_ratio for row in null_profile(empty_df).collect()} == {None}
    assert drop_degenerate_strings({"t": empty_df})[0]["t"].columns == empty_df.columns
    assert drop_degenerate_strings({"t": boundaries.select("all_nan")})[0][
        "t"
    ].columns == ["all_nan"]


def test_distinct_counts_compare_values_losslessly(frame):
    rows = [
        (0.0, 2**60, "é", None),
        (-0.0, 2**60 + 1, "é", None),
        (NAN, 2**60, "É", None),
        (None, 2**60, "", None),
    ]
    df = frame(rows, "x double, n long, t string, d date")
    expected = [("x", 3, True), ("n", 2, False), ("t", 4, False), ("d", 1, True)]
    assert_rows(profile_cardinality({"t": df}).drop("table_name"), expected)
    assert_rows(
        approx_cardinality_profile(df).select(
            "column_name", "approx_distinct", "has_null"
        ),
        expected,
    )


def test_large_cardinalities_are_estimated_within_five_percent(spark):
    df = spark.range(600_000).selectExpr("id", "string(id % 100000) AS text")
    estimates = [
        row.approx_distinct for row in approx_cardinality_profile(df).collect()
    ]
    assert estimates == pytest.approx([600_000, 100_000], rel=0.05)


def test_catalog_cardinality_estimates_are_close_to_exact_counts(spark, compared_dir):
    estimates = {
        row[:2]: row
        for row in quality.approx_cardinality_profile(spark, compared_dir).collect()
    }
    for table, column, n_distinct, has_null in sql_rows(
        quality_sql.DISTINCT_COUNTS, compared_dir
    ):
        estimate = estimates.pop((table, column))
        assert estimate.has_null == has_null
        assert estimate.approx_distinct == pytest.approx(n_distinct, rel=0.05)
    assert not estimates


@pytest.mark.parametrize("size", [1, 7, 60_000])
def test_percentiles_ignore_null_and_nan_and_are_within_rank_tolerance(frame, size):
    values = np.append(np.random.default_rng(size).pareto(0.7, size - 1).round(2), INF)
    df = frame(
        [(value, None) for value in [*values, None, NAN]], "x double, nothing double"
    ).repartition(5)
    estimates = approx_percentiles(df, ["x", "nothing"]).collect()
    assert_percentiles(values, [row for row in estimates if row.column_name == "x"])
    assert [
        (row.n_values, row.approx_value)
        for row in estimates
        if row.column_name == "nothing"
    ] == [(0, None)] * 99


def test_percentiles_from_skewed_partitions_are_merged_by_weight(spark):
    df = (
        spark.range(0, 60_000, numPartitions=6)
        .filter("id < 10000 OR id % 7 = 0")
        .selectExpr("double(id) AS x")
    )
    estimates_df = approx_percentiles(df, ["x"])
    assert "hashpartitioning(_lane" in physical_plan(estimates_df)
    assert_percentiles(df.toArrow()["x"].to_numpy(), estimates_df.collect())


def test_amount_percentiles_are_within_rank_tolerance(spark, compared_dir):
    estimates = quality.approx_feature_quantiles(spark, compared_dir).collect()
    for table, column in {row[:2] for row in estimates}:
        values = run_sql(
            f"SELECT {column} FROM {typed(table)} WHERE NOT isnan({column})",
            compared_dir,
        )[0].to_numpy()
        assert_percentiles(
            values, [row for row in estimates if row[:2] == (table, column)]
        )


def test_category_frequency_denominator_includes_nulls(frame):
    df = frame([("a",), ("a",), ("",), (None,)], "x string")
    assert_rows(
        category_frequencies(df, ["x"]), [("x", "a", 2, 0.5), ("x", "", 1, 0.25)]
    )


@pytest.fixture
def tables(frame):
    decision_date = date(2020, 1, 10)
    records = [(1, 0, date(2020, 1, 11))] * 2 + [
        (1, 1, decision_date),
        (2, 0, None),
        (9, 0, date(2030, 1, 1)),
    ]
    cases = [
        (1, 0, 1, decision_date),
        (2, 0, 0, decision_date),
        (3, 1, 0, decision_date),
    ]
    return {
        "base": frame(
            cases, "case_id long, WEEK_NUM long, target int, date_decision date"
        ),
        "a_1": frame(records, "case_id long, num_group1 long, x_D date"),
        "a_2": frame(
            [(1, 0, 0), (1, 5, 0), (1, 5, 0)],
            "case_id long, num_group1 long, num_group2 long",
        ),
        "empty_1": frame([], "case_id long, num_group1 long, y_D date"),
    }


def test_key_audit_counts_each_violation_type(tables):
    expected = [
        ("base", 3, 0, 0, 0, 0, 0, None),
        ("a_1", 5, 1, 1, 1, 1, 1, None),
        ("a_2", 3, 1, 1, 0, 0, 2, 2),
        ("empty_1", 0, 0, 0, 0, 0, 3, None),
    ]
    assert_rows(audits.audit_keys(tables, "base", {"a_2": "a_1"}), expected)


def test_audits_include_empty_tables(tables):
    cases_df = tables["base"]
    histories = {name: tables[name] for name in ("a_1", "empty_1")}
    expected_summary = [
        ("a_1", 5, 3, date(2020, 1, 10), date(2030, 1, 1)),
        ("empty_1", 0, 0, None, None),
    ]
    assert_rows(audits.summarize_tables(histories), expected_summary)
    assert_rows(
        audits.profile_fanout(histories),
        [("a_1", 3, 5 / 3, 1, 3, 3, 1, 0.6), ("empty_1", 0, *[None] * 6)],
    )
    expected_date_audit = [
        ("a_1", "x_D", 3, 2, 1, 0, 1),
        ("empty_1", "y_D", 0, 0, 0, None, None),
    ]
    assert_rows(audits.audit_future_dates(cases_df, histories), expected_date_audit)
    expected_coverage = [
        ("a_1", 0, 2, 2, 4, 0.5, None),
        ("a_1", 1, 1, 0, 0, None, 0.0),
        ("empty_1", 0, 2, 0, 0, None, 0.5),
        ("empty_1", 1, 1, 0, 0, None, 0.0),
    ]
    assert_rows(audits.coverage_by_week(cases_df, histories), expected_coverage)


def test_audits_report_post_join_nulls_and_weekly_null_ratios(frame):
    cases_df = frame([(1, 0), (2, 0), (3, 1), (4, 1)], "case_id long, WEEK_NUM long")
    tables = {
        "t": frame([(1, NAN), (2, 1.0), (3, None), (9, 2.0)], "case_id long, x double")
    }
    assert_rows(
        audits.count_nulls_after_join(cases_df, tables),
        [("x", "t", 4, 1, 2, 1, 0.5, False)],
    )
    weekly_df = audits.audit_null_drift(cases_df, tables).select(
        "WEEK_NUM", "n_rows", "null_ratio", "flips"
    )
    assert_rows(weekly_df, [(0, 2, 0.0, False), (1, 1, 1.0, True)])
