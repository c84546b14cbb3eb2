"""Tests for shard scanning, catalogs and configuration files."""

from datetime import date
from pathlib import Path

import pytest

from caseloom.operators.rollup import roll_up
from caseloom.sources.catalog import Catalog, TableSpec
from caseloom.sources.scan import SMALL_SCAN_SHARD_THRESHOLD, Shards, scan_table
from tests.helpers import assert_rows, physical_plan, write_parquet


def test_unions_shards_with_different_schemas(spark, tmp_path):
    write_parquet(
        tmp_path / "t_0.parquet",
        case_id=[1, 1],
        x_D=["2020-01-02", "2020-01-02"],
        x_A=[1, 1],
    )
    write_parquet(
        tmp_path / "t_1" / "part.parquet", x_D=[date(2021, 3, 4)], case_id=["2"]
    )
    write_parquet(tmp_path / "t_old.parquet", case_id=[9])
    shards = Shards.find(spark, f"{tmp_path}/t_[0-9]*")
    assert_rows(
        shards.typed(), [(1, date(2020, 1, 2), 1.0)] * 2 + [(2, date(2021, 3, 4), None)]
    )
    assert_rows(
        shards.stored(), [("1", "2020-01-02", 1)] * 2 + [("2", "2021-03-04", None)]
    )


def test_groups_shards_into_few_scans(spark, tmp_path):
    num_shards = 2 * SMALL_SCAN_SHARD_THRESHOLD + 4
    for i in range(num_shards):
        write_parquet(tmp_path / f"t_{i}.parquet", case_id=[i], x_A=[1.5])
    assert len(Shards.find(spark, f"{tmp_path}/t_*").scans) == 1
    write_parquet(tmp_path / "t_999.parquet", case_id=["999"], x_A=["1.5"])
    shards = Shards.find(spark, f"{tmp_path}/t_*")
    assert len(shards.scans) <= 4
    assert_rows(shards.typed(), [(i, 1.5) for i in [*range(num_shards), 999]])


def test_row_order_uses_lexicographic_shard_name_then_row_index(spark, tmp_path):
    root = tmp_path / "with space"
    write_parquet(
        root / "s_2" / "part.parquet", case_id=[1, 1, 2], x_A=[2.0, None, 5.0]
    )
    write_parquet(
        root / "s_10" / "part.parquet", case_id=[1, 3, 3], x_A=[9.0, 8.0, 7.0]
    )
    write_parquet(root / "s_2-late" / "part.parquet", case_id=[2], x_A=["4"])
    rollup_df = roll_up(scan_table(spark, f"{root}/s_*", with_row_order=True))
    assert_rows(
        rollup_df.select("case_id", "last_x_A"), [(1, None), (2, 4.0), (3, 7.0)]
    )


def test_row_order_is_independent_of_file_splits(spark, configured, tmp_path):
    input_df = spark.range(0, 5000, numPartitions=1).selectExpr(
        "id % 3 AS case_id", "double(5000 - id) AS x_A"
    )
    input_df.write.option("parquet.block.size", 2048).parquet(str(tmp_path / "t"))
    with configured({"spark.sql.files.maxPartitionBytes": "4096"}):
        scanned_df = scan_table(spark, str(tmp_path / "t"), with_row_order=True)
        assert scanned_df.selectExpr("spark_partition_id()").distinct().count() > 1
        assert_rows(
            roll_up(scanned_df).select("case_id", "last_x_A"),
            [(0, 2.0), (1, 1.0), (2, 3.0)],
        )


def test_casting_preserves_column_pruning_and_predicate_pushdown(spark, data_dir):
    plan = physical_plan(
        scan_table(spark, f"{data_dir}/static_0.parquet")
        .filter("case_id > 5")
        .select("income_A")
    )
    assert "GreaterThan(case_id,5)" in plan
    assert "ReadSchema: struct<case_id:bigint,income_A:string>" in plan


def test_missing_files_error_includes_table_name(spark, tmp_path):
    write_parquet(tmp_path / "case_base.parquet", case_id=[1])
    with pytest.raises(FileNotFoundError, match="table person_1: no file matches"):
        Catalog.at(str(tmp_path), "case_base", "person_1").read(spark)


def test_infers_depths_and_parents_from_table_names():
    catalog = Catalog.at("/anywhere")
    assert catalog.base.name == "case_base"
    assert [table.depth for table in catalog.sources] == [0, 0, 1, 1, 1, 1, 1, 1, 2, 2]
    assert catalog.parents == {
        "credit_bureau_a_2": "credit_bureau_a_1",
        "applprev_2": "applprev_1",
    }


def test_rejects_invalid_catalogs():
    with pytest.raises(ValueError, match="depth"):
        TableSpec("t", "t.parquet", 3)
    with pytest.raises(ValueError, match="must differ"):
        Catalog.at("/anywhere", "a_1", "a_1")
    with pytest.raises(ValueError, match="exactly one"):
        _ = Catalog.at("/anywhere", "a_1").base


def test_catalog_config_round_trip(spark, tmp_path):
    catalog = Catalog.from_config(
        spark, str(Path(__file__).parents[1] / "examples" / "full_export.yml")
    )
    assert [table.depth for table in catalog.tables] == [None] + [0] * 2 + [1] * 10 + [
        2
    ] * 4
    catalog.save_config(spark, f"{tmp_path}/catalog.json")
    assert Catalog.from_config(spark, f"{tmp_path}/catalog.json") == catalog


def test_fingerprint_changes_when_shard_is_added(spark, tmp_path):
    write_parquet(tmp_path / "a_1_0.parquet", case_id=[1])
    catalog = Catalog.at(str(tmp_path), "a_1")
    original_fingerprint = catalog.fingerprint(spark)
    assert catalog.fingerprint(spark) == original_fingerprint
    write_parquet(tmp_path / "a_1_1.parquet", case_id=[2])
    assert catalog.fingerprint(spark) != original_fingerprint


def test_ignores_unrelated_files_and_rejects_unsharded_file_alongside_shards(
    spark, tmp_path
):
    for name in ("a_0", "a_0_2023_backup"):
        write_parquet(tmp_path / f"{name}.parquet", case_id=[1])
    catalog = Catalog.at(str(tmp_path), "a_0")
    assert_rows(catalog.read(spark)["a_0"], [(1,)])
    write_parquet(tmp_path / "a_0_7.parquet", case_id=[1])
    with pytest.raises(ValueError, match="more than once"):
        catalog.read(spark)
