"""Tests that streaming results match batch results regardless of batching, arrival order and restarts."""

import os
from dataclasses import replace
from datetime import date
from uuid import uuid4

import pyarrow.parquet as pq
import pytest
from caseloom.plans.training_table import build_training_table
from caseloom.sinks.tables import KeyedTable
from caseloom.streaming.features import maintain_case_features, maintain_rollup
from caseloom.streaming.ingest import ingest_records, match_replies
from caseloom.streaming.monitors import monitor_column_selection, monitor_weekly_auc
from caseloom.streaming.runs import read_parquet_stream
from tests.helpers import NAN, assert_rows, physical_plan
from tests.payments import PAYMENT_SCHEMA, random_payments, reference_rollup


@pytest.fixture
def deliver(spark, frame, tmp_path):
    """Return a helper that adds a Parquet file to a source directory and reads that directory as a stream."""

    def add_file(
        rows, schema: str, source_name: str = "arrivals", mtime: int | None = None
    ):
        path = tmp_path / source_name / f"{uuid4().hex}.parquet"
        path.parent.mkdir(exist_ok=True)
        pq.write_table(frame(rows, schema).toArrow(), path)
        if mtime:
            os.utime(path, (mtime, mtime))
        return read_parquet_stream(spark, str(path.parent), schema, files_per_batch=1)

    return add_file


@pytest.fixture
def folder(tmp_path, configured):
    with configured({"spark.sql.shuffle.partitions": "2"}):
        yield str(tmp_path / "job")


def test_ingest_deduplicates_late_arriving_records(deliver, folder):
    schema = "case_id long, num_group1 long, x_D string"
    first_run = ingest_records(
        deliver([(1, 0, "2020-01-02")] * 2 + [(1, 1, None)], schema), folder
    )
    first_run.finish()
    assert any(
        "rocksdb" in metric
        for metric in first_run.query.lastProgress.stateOperators[0].customMetrics
    )
    assert "Arrow" not in first_run.query._jsq.explainInternal(False)
    late_stream = deliver(
        [(1, 1, None), (2, 0, None), (2, 0, None)], schema, mtime=10**9
    )
    result_df = ingest_records(late_stream, folder, many_copies=True).finish()
    assert_rows(result_df, [(1, 0, date(2020, 1, 2)), (1, 1, None), (2, 0, None)])
    with pytest.raises(Exception, match="x_D .* no date: soon"):
        ingest_records(deliver([(3, 0, "soon")], schema), folder).finish()


def test_rollup_recovers_from_failure_between_upsert_and_commit(
    deliver, folder, monkeypatch
):
    rows = random_payments(4)
    original_upsert = KeyedTable.upsert

    def upsert_then_fail(table, changes):
        original_upsert(table, changes)
        raise InterruptedError("stopped")

    maintain_rollup(deliver(rows[0::3], PAYMENT_SCHEMA), folder).finish()
    with monkeypatch.context() as patch, pytest.raises(Exception, match="stopped"):
        patch.setattr(KeyedTable, "upsert", upsert_then_fail)
        maintain_rollup(deliver(rows[1::3], PAYMENT_SCHEMA), folder).finish()
    result_df = maintain_rollup(deliver(rows[2::3], PAYMENT_SCHEMA), folder).finish()
    assert_rows(result_df.drop("n_rows"), reference_rollup(rows))
    assert sum(row.n_rows for row in result_df.collect()) == len(rows)


def test_out_of_order_record_updates_max_and_mean_but_not_last(frame, deliver, folder):
    cases_df = frame(
        [(1, date(2020, 1, 10)), (2, date(2020, 1, 10))],
        "case_id long, date_decision date",
    )
    schema = "case_id long, num_group1 long, x_D date"
    for rows in (
        [],
        [(1, 5, date(2020, 1, 1)), (9, 0, None)],
        [(1, 2, date(2020, 1, 2))],
    ):
        result_df = maintain_case_features(
            cases_df, deliver(rows, schema), folder
        ).finish()
    assert_rows(result_df, [(1, 2, -8, -9, -8), (2, 0, None, None, None)])


def test_match_replies_handles_early_late_and_missing_replies(deliver, folder):
    def run_join(cases, replies):
        streams = deliver(cases, "case_id long, x int", "cases"), deliver(
            replies, "case_id long, x int", "replies"
        )
        return match_replies(*streams, folder).finish()

    assert_rows(
        run_join([(1, 10), (3, None)], [(2, 200), (4, 400)]),
        [(1, 10, False, None), (3, None, False, None)],
    )
    joined_df = run_join([(2, 20)], [(1, None)])
    assert joined_df.columns == ["case_id", "x", "has_reply", "x_right"]
    assert_rows(
        joined_df, [(1, 10, True, None), (2, 20, True, 200), (3, None, False, None)]
    )


def test_column_selection_is_reevaluated_as_data_arrives(deliver, folder):
    schema = "case_id long, a_A double, b_M string, c_M int"
    initial_df = monitor_column_selection(
        deliver([(0, None, "x", 0), (1, None, "x", 1)], schema), folder
    ).finish()
    assert_rows(
        initial_df,
        [
            ("a_A", 2, 2, None, "sparse"),
            ("b_M", 2, 0, 1, "constant"),
            ("c_M", 2, 0, 2, "kept"),
        ],
    )
    rows = [(n, NAN, "x" if n > 2 else None, n) for n in range(2, 300)]
    expected = [
        ("a_A", 300, 2, None, "kept"),
        ("b_M", 300, 1, 2, "kept"),
        ("c_M", 300, 0, 201, "too_many_values"),
    ]
    assert_rows(
        monitor_column_selection(deliver(rows, schema), folder).finish(), expected
    )


def test_weekly_auc_counts_pairs_across_batches(frame, deliver, folder):
    scores_df = frame(
        [(1, 0.1), (2, 0.4), (3, 0.4), (4, 0.8), (5, NAN), (7, 0.5)],
        "case_id long, points double",
    )
    for rows in (
        [(1, 0, 0), (3, 0, 1), (7, 1, 0)],
        [(2, 0, 0), (4, 0, 1), (5, 0, 1), (6, 0, 0)],
    ):
        cases_stream = deliver(rows, "case_id long, WEEK_NUM int, target int")
        result_df = monitor_weekly_auc(
            cases_stream, scores_df, "points", folder
        ).finish()
    assert_rows(result_df, [(0, 6, 3, 4, 0.875), (1, 1, 0, 1, None)])


def test_weekly_auc_is_idempotent_on_batch_replay(frame, deliver, folder, monkeypatch):
    scores_df = frame([(1, 0.1), (2, 0.4)], "case_id long, points double")
    original_upsert = KeyedTable.upsert
    cases_stream = deliver(
        [(1, 0, 0), (2, 0, 1)], "case_id long, WEEK_NUM int, target int"
    )

    def upsert_then_fail(table, changes, notes):
        original_upsert(table, changes, notes)
        raise InterruptedError("stopped")

    with monkeypatch.context() as patch, pytest.raises(Exception, match="stopped"):
        patch.setattr(KeyedTable, "upsert", upsert_then_fail)
        monitor_weekly_auc(cases_stream, scores_df, "points", folder).finish()
    assert_rows(
        monitor_weekly_auc(cases_stream, scores_df, "points", folder).finish(),
        [(0, 2, 1, 2, 1.0)],
    )


def test_batch_key_range_is_pushed_down_to_static_table(
    spark, deliver, folder, monkeypatch
):
    static_df = spark.range(100).selectExpr(
        "id AS case_id", "date'2020-01-10' AS date_decision", "id / 100 AS points"
    )
    plans, original_upsert = [], KeyedTable.upsert

    def capture_plan(table, changes, notes=None):
        plans.append(physical_plan(changes))
        original_upsert(table, changes, notes)

    monkeypatch.setattr(KeyedTable, "upsert", capture_plan)
    cases_stream = deliver(
        [(7, 0, 1)], "case_id long, WEEK_NUM int, target int", "cases"
    )
    monitor_weekly_auc(cases_stream, static_df, "points", f"{folder}/auc").finish()
    history_stream = deliver(
        [(7, 0, 1.0)], "case_id long, num_group1 long, x_A double", "history"
    )
    maintain_case_features(static_df, history_stream, f"{folder}/features").finish()
    assert (
        sum(
            "GreaterThanOrEqual(case_id,7), LessThanOrEqual(case_id,7)" in plan
            for plan in plans
        )
        == 2
    )


def test_processing_time_trigger_publishes_results_while_running(deliver, folder):
    schema = "case_id long, num_group1 long, x_M string"
    run = maintain_rollup(
        deliver([(1, 0, "b")], schema), folder, every="100 milliseconds"
    )
    try:
        run.query.processAllAvailable()
        assert_rows(run.read(), [(1, 1, "b", "b")])
    finally:
        run.query.stop()
