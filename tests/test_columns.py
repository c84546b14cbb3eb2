"""Tests for casting by naming convention, relative dates and other schema-driven projections."""

from datetime import date, datetime

import pytest

from caseloom.functions.numbers import round_to_six_decimals
from caseloom.functions.sql import literal
from caseloom.operators.columns import (
    cast_by_convention,
    get_categorical_columns,
    select_finite_numbers,
    mark_categoricals,
    to_relative_days,
    select_by_suffix,
    split_by_type,
)
from caseloom.operators.joins import combine_feature_blocks
from caseloom.operators.profiles import cast_failures
from tests.helpers import INF, NAN, assert_rows

# Synthetic malformed values, keyed by column name.
MALFORMED = {
    "num_group1": ["", " 3", "3 ", "3\n", "3.0", "+", "9223372036854775808", "٣"],
    "x_A": [
        "",
        "12,50",
        "n/a",
        " 1",
        "1\n",
        ".5",
        "5.",
        "1e",
        "1e999",
        "NaN",
        "Infinity",
        "1d",
        "0x10",
    ],
    "x_D": [
        "",
        "2020",
        "2020-1-2",
        "2021-02-30",
        "2020-01-02 junk",
        "2020-01-02T",
        "0000-01-01",
        "2020-01-02\n",
    ],
}


def test_first_matching_naming_rule_determines_column_type(frame):
    names = [
        "WEEK_NUM",
        "date_decision",
        "x_A",
        "x_P",
        "x_D",
        "lower_d",
        "x_L",
        "odd name.`_A",
    ]
    schema = (
        ", ".join(f"`{name.replace('`', '``')}` string" for name in names)
        + ", x_M int, days_D int"
    )
    typed_df = cast_by_convention(
        frame(
            [("3", "2020-01-02", "1.5", "-2e1", "0001-01-01", "a", "7", "1", 42, -1)],
            schema,
        )
    )
    expected = (
        3,
        date(2020, 1, 2),
        1.5,
        -20.0,
        date(1, 1, 1),
        "a",
        "7",
        1.0,
        "42",
        date(1969, 12, 31),
    )
    assert_rows(typed_df, [expected])
    assert cast_by_convention(typed_df).dtypes == typed_df.dtypes


def test_cast_preserves_null_nan_and_extreme_integers(frame):
    rows = [(None, NAN), ("-9223372036854775808", None), ("+007", INF)]
    assert_rows(
        cast_by_convention(frame(rows, "case_id string, x_A float")),
        [(None, NAN), (-(2**63), None), (7, INF)],
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_invalid_cast_raises_with_column_and_value(frame, configured, ansi):
    with configured({"spark.sql.ansi.enabled": ansi}), pytest.raises(
        Exception, match="x_A .* no double: abc"
    ):
        cast_by_convention(frame([("1",), ("abc",)], "x_A string")).collect()


@pytest.mark.parametrize("column", MALFORMED)
def test_malformed_strings_cast_to_null_and_are_reported(frame, column):
    raw_df = frame([(text,) for text in [*MALFORMED[column], None]], f"{column} string")
    assert {
        value for (value,) in cast_by_convention(raw_df, strict=False).collect()
    } == {None}
    report = cast_failures(raw_df).first()
    assert (report.n_null, report.n_bad, report.least_bad) == (
        1,
        len(MALFORMED[column]),
        "",
    )


def test_relative_days_truncate_toward_zero_across_dst_transition(frame):
    decision_date = date(2018, 11, 4)
    rows = [
        (1, decision_date, 201811, date(1960, 1, 1), datetime(2018, 10, 26, 12)),
        (2, decision_date, 201811, decision_date, datetime(2018, 11, 12, 12)),
        (3, decision_date, 201811, None, datetime(2018, 11, 5)),
    ]
    result = to_relative_days(
        frame(
            rows,
            "case_id long, date_decision date, MONTH int, a_D date, mean_D timestamp_ntz",
        )
    )
    assert result.dtypes == [
        ("case_id", "bigint"),
        ("a_D", "bigint"),
        ("mean_D", "bigint"),
    ]
    assert_rows(
        result,
        [(1, (date(1960, 1, 1) - decision_date).days, -8), (2, 0, 8), (3, None, 1)],
    )


def test_select_by_suffix_matches_uppercase_last_letter(frame):
    df = frame(
        [], "case_id long, a_A double, b_a double, c_P double, `d|` int, e_M string"
    )
    assert select_by_suffix(df, "AP", "x_").columns == ["case_id", "x_a_A", "x_c_P"]


def test_categorical_metadata_survives_split_join_and_parquet_round_trip(
    spark, frame, tmp_path
):
    rows = [(1, "a", 2.0, None), (2, None, NAN, "")]
    marked_df = mark_categoricals(
        frame(rows, "case_id long, a_M string, b_A double, c_L string")
    )
    numeric_df, categorical_df = split_by_type(marked_df)
    assert (numeric_df.columns, categorical_df.columns) == (
        ["case_id", "b_A"],
        ["case_id", "a_M", "c_L"],
    )
    combine_feature_blocks(numeric_df, categorical_df.repartition(3)).write.parquet(
        str(tmp_path / "blocks")
    )
    loaded_df = spark.read.parquet(str(tmp_path / "blocks"))
    assert get_categorical_columns(loaded_df) == ["a_M", "c_L"]
    assert_rows(loaded_df, [(1, 2.0, "a", None), (2, NAN, None, "")])


def test_non_finite_values_become_null(frame):
    df = frame([(1.5, True), (NAN, None), (-INF, False)], "a double, b boolean")
    assert_rows(
        select_finite_numbers(df, ["a", "b"]), [(1.5, 1.0), (None, None), (None, 0.0)]
    )


def test_fast_rounding_matches_spark_round(spark, frame):
    edge_cases_df = frame(
        [
            (x,)
            for x in (0.0078125, -0.0000005, 2.5e-6, 1e7, 1e300, NAN, INF, None, -0.0)
        ],
        "x double",
    )
    random_df = spark.range(20_000).selectExpr("randn(1) * pow(10, id % 16 - 6) AS x")
    ties_df = spark.range(20_000).selectExpr("id / 128 / 100 AS x")
    assert (
        edge_cases_df.union(random_df)
        .union(ties_df)
        .filter(f"NOT ({round_to_six_decimals('x')} <=> round(x, 6))")
        .count()
        == 0
    )


def test_sql_literal_escapes_special_characters(spark):
    text = "it's \\ 100\\% \n ${spark.app.name} `𝐙` \\u0041"
    assert spark.range(1).selectExpr(literal(text)).first()[0] == text
