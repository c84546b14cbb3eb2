"""Tests for atomic table commits and shared scratch and checkpoint directories."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col

from caseloom.sinks.tables import KeyedTable, PartitionedTable, Table
from caseloom.sinks.workspace import new_scratch_path, ensure_checkpoint_dir
from tests.helpers import assert_rows, physical_plan

SCHEMA = "k int, v string"


def test_failed_write_preserves_previous_version(spark, frame, tmp_path):
    table = Table(spark, str(tmp_path))
    table.write(frame([(1, "old")], SCHEMA), {"run": 1})
    with pytest.raises(Exception, match="stopped"):
        table.write(
            spark.range(9).selectExpr(
                "int(id) AS k", "IF(id = 8, raise_error('stopped'), 'new') AS v"
            )
        )
    assert_rows(table.read(), [(1, "old")])
    assert table.notes() == {"run": 1}


def test_overwrite_replaces_rows_without_deleting_files(spark, frame, tmp_path):
    (tmp_path / "notes.txt").write_text("someone else's")
    table = Table(spark, str(tmp_path))
    original_df = table.write(frame([(1, "old")], SCHEMA))
    original_dirs = table.folders()
    assert_rows(table.write(frame([(2, "new")], SCHEMA)), [(2, "new")])
    assert_rows(original_df, [(1, "old")])
    assert table.unused_folders() == original_dirs
    assert (tmp_path / "notes.txt").exists()


def test_read_raises_for_missing_table(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        Table(spark, str(tmp_path)).read()


def test_replace_partitions_clears_partitions_without_new_rows(spark, frame, tmp_path):
    table = PartitionedTable(spark, str(tmp_path), "k")
    table.write(frame([(-1, "a"), (2, "b"), (3, "c")], SCHEMA))
    assert_rows(
        table.replace_partitions(frame([(2, "B")], SCHEMA), [2, 3]),
        [(-1, "a"), (2, "B")],
    )
    assert_rows(table.read_partitions([-1]), [(-1, "a")])
    assert_rows(table.read_partitions([3]), [])


@pytest.mark.parametrize(
    ("rows", "schema", "complaint"),
    [
        ([(5, "x")], SCHEMA, "outside"),
        ([(None, "x")], SCHEMA, "null"),
        ([(1, 2)], "k int, v int", "can't be updated"),
    ],
)
def test_replace_partitions_rejects_invalid_input(
    spark, frame, tmp_path, rows, schema, complaint
):
    table = PartitionedTable(spark, str(tmp_path), "k")
    table.write(frame([(1, "a")], SCHEMA))
    with pytest.raises(ValueError, match=complaint):
        table.replace_partitions(frame(rows, schema), [1])
    assert_rows(table.read(), [(1, "a")])


def test_upserts_keep_latest_row_per_key_across_compaction(spark, frame, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["k"], max_layers=2)
    expected = {}
    for changes in ({1: "a", 2: "b", None: "n"}, {2: None}, {}, {None: "m", 3: "c"}):
        table.upsert(frame(changes.items(), SCHEMA))
        expected |= changes
        assert_rows(table.read(), expected.items())
        assert len(table.folders()) <= 2


def test_small_upserts_do_not_rewrite_or_shuffle_base_layer(spark, frame, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["k"], max_layers=2)
    table.write(spark.range(5000).selectExpr("int(id) AS k", "md5(string(id)) AS v"))
    base_dir = table.folders()[0]
    for i in range(3):
        table.upsert(frame([(i, "new"), (7, str(i))], SCHEMA), {"run": i})
    assert (table.folders()[0], len(table.folders()), table.notes()) == (
        base_dir,
        2,
        {"run": 2},
    )
    assert table.read().count() == 5000
    filtered_df = table.read(col("k").isin(1, 7))
    plan = physical_plan(filtered_df)
    assert (
        plan.count("PushedFilters: [In(k") == plan.count("FileScan")
        and "SortMergeJoin" not in plan
    )
    assert_rows(filtered_df, [(1, "new"), (7, "2")])


def test_reader_sees_subsequent_commits(spark, frame, tmp_path):
    reader = Table(spark, str(tmp_path))
    for values in ("a", "bc"):
        for value in values:
            Table(spark, str(tmp_path)).write(frame([(1, value)], SCHEMA))
        assert_rows(reader.read(), [(1, values[-1])])


def test_table_is_readable_after_directory_move(spark, frame, tmp_path):
    Table(spark, str(tmp_path / "here")).write(frame([(1, "a")], SCHEMA))
    (tmp_path / "here").rename(tmp_path / "there")
    assert_rows(Table(spark, str(tmp_path / "there")).read(), [(1, "a")])


def _make_fake_session(master: str, conf: dict) -> SimpleNamespace:
    context = SimpleNamespace(
        master=master, getCheckpointDir=lambda: None, setCheckpointDir=lambda path: None
    )
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_scratch_paths_are_unique_and_under_checkpoint_dir():
    cluster_session = _make_fake_session(
        "yarn", {"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert new_scratch_path(cluster_session, "x").startswith(
        "hdfs:///shared/caseloom/x-"
    )
    assert new_scratch_path(cluster_session, "x") != new_scratch_path(
        cluster_session, "x"
    )


def test_checkpoint_dir_falls_back_to_temp_dir_only_in_local_mode():
    assert Path(ensure_checkpoint_dir(_make_fake_session("local[2]", {}))).is_dir()
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        ensure_checkpoint_dir(_make_fake_session("yarn", {}))
