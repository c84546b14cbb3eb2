"""Tests for joining tables to cases, including column name collisions and skewed keys."""

import pytest
from pyspark.sql.functions import spark_partition_id

from caseloom.operators.joins import (
    ROWS_PER_SALT_BUCKET,
    find_hot_keys,
    build_key_range_filter,
    merge_tables,
    salted_join,
)
from caseloom.queries import selection
from caseloom.sources.catalog import Catalog
from tests.helpers import assert_rows, physical_plan

NO_BROADCAST = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def test_duplicate_keys_fan_out_and_null_keys_never_match(frame):
    base_df = frame(
        [("one", 1), ("two", 2), ("none", None)], "name string, case_id long"
    )
    left_df = frame(
        [(1, "a"), (1, "b"), (None, "x"), (3, "x")], "case_id long, l string"
    )
    right_df = frame([(1, 7), (1, 7)], "case_id long, r int")
    merged_df = merge_tables(
        base_df, {"left": left_df, "right": right_df}, repeated_keys=True
    )
    unmatched_rows = [("two", 2, None, None), ("none", None, None, None)]
    assert_rows(
        merged_df, [("one", 1, "a", 7), ("one", 1, "b", 7)] * 2 + unmatched_rows
    )


def test_second_column_name_collision_raises_unless_tables_are_prefixed(frame):
    base = frame([], "case_id long, x_A double")
    other = frame([], "case_id long, X_a double")
    assert merge_tables(base, {"a": other}).columns == ["case_id", "x_A", "X_a_right"]
    with pytest.raises(ValueError, match="X_a of table b clashes twice"):
        merge_tables(base, {"a": other, "b": other})
    assert merge_tables(base, {"a": other, "b": other}, prefix=True).columns == [
        "case_id",
        "x_A",
        "a__X_a",
        "b__X_a",
    ]


def test_key_only_table_adds_no_columns(frame):
    base_df = frame([(1,)], "case_id long")
    assert_rows(merge_tables(base_df, {"keys": base_df}), [(1,)])


def test_merge_prunes_unused_columns_from_scan(spark, data_dir):
    tables = Catalog.at(data_dir, "case_base", "static_0").read(spark)
    plan = physical_plan(
        merge_tables(tables.pop("case_base"), tables).select("target", "rate_L")
    )
    assert "ReadSchema: struct<case_id:bigint,rate_L:double>" in plan


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join(frame, how):
    left_df = frame(
        [(1, "a"), (1, "b"), (2, "c"), (3, "d"), (4, "e"), (None, "f")],
        "case_id long, l string",
    )
    rows = [(1, n) for n in range(20)] + [(2, None), (None, 0), (9, 0)] * 5 + [(3, 0)]
    right_df = frame(rows, "case_id long, r int")
    hot_keys = find_hot_keys(right_df, rows_per_slice=1)
    assert hot_keys == {1: 20, 2: 5, 9: 5}
    assert_rows(
        salted_join(left_df, right_df, "case_id", how, hot_keys),
        left_df.join(right_df, "case_id", how),
    )


def test_salted_join_distributes_hot_key_across_partitions(spark, configured):
    cases_df = spark.range(1000).toDF("case_id")
    history_df = spark.range(30_000).selectExpr(
        "IF(id % 2 = 0, 0, id % 1000) AS case_id", "id"
    )
    with configured(NO_BROADCAST):
        joined_df = salted_join(
            cases_df,
            history_df,
            "case_id",
            "inner",
            find_hot_keys(history_df, rows_per_slice=100),
        )
        partition_ids_df = joined_df.select(spark_partition_id().alias("task"))
        partition_sizes = [
            count for _, count in partition_ids_df.groupBy("task").count().collect()
        ]
    assert sum(partition_sizes) == 30_000
    assert max(partition_sizes) < 6000


def test_merge_detects_and_salts_hot_key_automatically(spark, frame):
    n_rows = 2 * ROWS_PER_SALT_BUCKET
    skewed = spark.range(n_rows).selectExpr("1L AS case_id", "'same' AS a")
    uniform = frame([(1, 7), (2, 8)], "case_id long, b int")
    merged = merge_tables(
        spark.range(1, 4).toDF("case_id"),
        {"hot": skewed, "plain": uniform},
        repeated_keys=True,
    )
    assert "_slice" in physical_plan(merged)
    assert_rows(
        merged.groupBy(merged.columns).count(),
        [(1, "same", 7, n_rows), (2, None, 8, 1), (3, None, None, 1)],
    )


def test_high_fanout_key_stays_distributed_across_all_joins(spark, configured):
    fanout_tables = {
        name: spark.range(3000).selectExpr("1L AS case_id", f"id AS {name}")
        for name in "ab"
    }
    uniform_df = spark.range(5).selectExpr("id AS case_id", "id AS c")
    with configured(NO_BROADCAST):
        merged_df = merge_tables(
            spark.range(9).toDF("case_id"),
            {**fanout_tables, "c": uniform_df},
            repeated_keys=True,
        )
        partition_ids_df = merged_df.select(spark_partition_id().alias("task"))
        partition_sizes = [
            count for _, count in partition_ids_df.groupBy("task").count().collect()
        ]
    assert sum(partition_sizes) == 3000 * 3000 + 8
    assert max(partition_sizes) < sum(partition_sizes) / 3


def test_feature_blocks_from_same_table_combine_without_shuffle(spark, data_dir):
    combined_df = selection.combine_feature_blocks(spark, data_dir)
    is_string = [dtype == "string" for _, dtype in combined_df.dtypes]
    assert is_string == sorted(is_string) and any(is_string)
    assert "Exchange" not in physical_plan(combined_df)


@pytest.mark.parametrize(
    "keys", [[], [None], [-3, 9000, 9001, None], [-(2**63), 5, 2**63 - 1]]
)
def test_key_range_filter_includes_all_keys_and_excludes_large_gaps(spark, frame, keys):
    cases_df = frame([(key,) for key in keys], "case_id long")
    candidates_df = spark.range(-10, 10_000).toDF("case_id").union(cases_df).distinct()
    assert_rows(
        candidates_df.filter(build_key_range_filter(cases_df)), cases_df.dropna()
    )
