"""End-to-end job tests on small generated exports, covering options, reruns and restarts."""

from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import expr
from caseloom.operators.columns import get_categorical_columns
from caseloom.plans.backfill import WeeklyFeatures
from caseloom.plans.feature_spec import FeatureSpec
from caseloom.plans.feature_table import (
    BuildOptions,
    FeatureBuild,
    FeatureTable,
    apply_feature_spec,
    build_feature_table,
)
from caseloom.plans.incremental import IncrementalRollup
from caseloom.plans.quarantine import ingest_with_quarantine
from caseloom.plans.training_table import build_training_table
from caseloom.queries import features, loading_sql, selection
from caseloom.sinks.records import Manifest
from caseloom.sinks.tables import Table
from caseloom.sources.catalog import Catalog, TableSpec
from tests.helpers import assert_rows, physical_plan, sql_rows, write_parquet
from tests.payments import PAYMENT_SCHEMA, random_payments, reference_rollup

IDS = list(range(12))


@pytest.fixture
def catalog(tmp_path) -> Catalog:
    """Create a catalog of 12 cases over four weeks, with a static table and a two-shard history table."""
    root = tmp_path / "export"
    write_parquet(
        root / "case_base.parquet",
        case_id=IDS,
        date_decision=["2020-01-10"] * 12,
        MONTH=[202001] * 12,
        WEEK_NUM=[n // 3 for n in IDS],
        target=[n % 2 for n in IDS],
    )
    write_parquet(
        root / "static_0.parquet",
        case_id=IDS,
        band_A=[n // 3 for n in IDS],
        total_A=[str(n) for n in IDS],
        late_A=[None] * 9 + [1.0, 2.0, 3.0],
        kind_M=["a", "b"] * 5 + ["new", None],
        same_M=["x"] * 12,
        born_D=["2020-01-01"] * 12,
    )
    write_parquet(
        root / "loans_1_0.parquet",
        case_id=[0, 0, 99],
        num_group1=[5, 0, 0],
        owed_A=[1.0, 3.0, 9.0],
    )
    write_parquet(
        root / "loans_1_1.parquet", case_id=["0"], num_group1=["2"], owed_A=[8]
    )
    return Catalog.at(str(root), "case_base", "static_0", "loans_1")


def test_feature_table_is_saved_with_categorical_metadata_and_spec(
    spark, catalog, tmp_path
):
    for _ in range(2):
        build_feature_table(spark, catalog, f"{tmp_path}/out")
    table = FeatureTable.load(spark, f"{tmp_path}/out")
    assert table.frame.count() == 12
    assert (
        table.frame.columns[5:]
        == "band_A total_A kind_M born_D max_owed_A last_owed_A mean_owed_A".split()
    )
    assert get_categorical_columns(table.frame) == ["kind_M"]
    drop_reasons = {
        feature.name: feature.fate
        for feature in table.spec.features
        if feature.fate != "kept"
    }
    assert drop_reasons == {"late_A": "sparse", "same_M": "constant"}
    assert table.frame.filter("case_id = 0").first()[-3:] == (8.0, 1.0, 4.0)
    assert not spark.sparkContext._jsc.getPersistentRDDs()


def test_build_options_enable_ordinals_prefixes_file_order_and_relative_dates(
    spark, catalog, tmp_path
):
    options = BuildOptions(ordinals=True, prefix_tables=True, file_order=True)
    table = build_feature_table(
        spark, catalog, f"{tmp_path}/out", options, relative_dates=True
    )
    columns = [
        "loans_1__last_owed_A",
        "loans_1__max_num_group1",
        "loans_1__last_num_group1",
    ]
    assert_rows(
        table.frame.filter("case_id = 0").select("static_0__born_D", *columns),
        [(-9, 8.0, 5, 2)],
    )
    assert_rows(
        apply_feature_spec(spark, catalog, table.spec).frame.select(columns),
        table.frame.select(columns),
    )


def test_history_without_ordinals_uses_file_order_and_renames_colliding_columns(
    spark, catalog, tmp_path
):
    write_parquet(
        Path(catalog.root) / "other_1.parquet", case_id=[0, 0], owed_A=[7.0, 6.0]
    )
    table = build_feature_table(
        spark,
        Catalog.at(catalog.root, "case_base", "loans_1", "other_1"),
        f"{tmp_path}/out",
    )
    assert_rows(
        table.frame.filter("case_id = 0").select("last_owed_A", "last_owed_A_right"),
        [(1.0, 6.0)],
    )


def test_cast_error_fails_build_even_in_orphan_row(spark, catalog, tmp_path):
    write_parquet(
        Path(catalog.root) / "loans_1_2.parquet",
        case_id=[77],
        num_group1=[0],
        owed_A=["n/a"],
    )
    with pytest.raises(Exception, match="owed_A .* no double: n/a"):
        build_feature_table(spark, catalog, f"{tmp_path}/out")
    assert not Table(spark, f"{tmp_path}/out").exists()


def test_each_table_is_shuffled_once_for_both_rollup_and_join(
    spark, catalog, configured
):
    build = FeatureBuild(spark, catalog)
    with configured({"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert (
            physical_plan(build.judge().attach(build.cases, build.per_case)).count(
                "Exchange"
            )
            == 3
        )


def test_saved_spec_determines_schema_for_new_cases(spark, catalog, tmp_path):
    FeatureBuild(spark, catalog).judge(expr("WEEK_NUM < 3")).save(
        spark, f"{tmp_path}/spec"
    )
    spec = FeatureSpec.load(spark, f"{tmp_path}/spec")
    new_df = apply_feature_spec(spark, catalog, spec, expr("WEEK_NUM = 3")).frame
    assert "late_A" not in new_df.columns
    assert_rows(
        new_df.select("case_id", "kind_M", "max_owed_A"),
        [(9, "b", None), (10, "new", None), (11, None, None)],
    )


def test_training_table_records_roles_and_pruning_and_is_reused_until_stale(
    spark, catalog, tmp_path
):
    table = build_training_table(spark, catalog, f"{tmp_path}/out", reuse=True)
    assert table.frame.columns[:3] == ["case_id", "WEEK_NUM", "target"]
    assert table.roles.features == [
        "total_A",
        "born_D",
        "max_owed_A",
        "last_owed_A",
        "mean_owed_A",
        "kind_M",
    ]
    assert [(f.name, f.lost_to) for f in table.spec.features if f.lost_to] == [
        ("band_A", "total_A")
    ]
    assert (
        build_training_table(spark, catalog, f"{tmp_path}/out", reuse=True).version
        == table.version
    )
    write_parquet(
        Path(catalog.root) / "loans_1_2.parquet",
        case_id=[1],
        num_group1=[0],
        owed_A=[2.0],
    )
    assert (
        build_training_table(spark, catalog, f"{tmp_path}/out", reuse=True).version
        != table.version
    )


def test_quarantine_preserves_raw_values_and_is_idempotent(frame, tmp_path):
    # The malformed values are synthetic.
    invalid_rows = [
        (None, "x", "x", "x", "missing_key"),
        (1, None, "1", None, "missing_key"),
        (1, "3.0", "x", "x", "bad_ordinal"),
        (1, "0", "12,50", "x", "bad_amount"),
        (1, "0", "7", "2021-02-30", "bad_date"),
    ]
    rows = (
        [(1, "0", "-1.5", "2020-01-02")] * 2
        + [(2, "1", None, None)]
        + [row[:4] for row in invalid_rows]
    )
    feed_df = frame(rows, "case_id long, num_group1 string, x_A string, x_D string")
    for _ in range(2):
        result = ingest_with_quarantine(feed_df, str(tmp_path))
    assert_rows(
        result.accepted, [(1, 0, -1.5, date(2020, 1, 2))] * 2 + [(2, 1, None, None)]
    )
    assert_rows(result.quarantined, invalid_rows)
    assert_rows(
        result.ledger().filter("status = 'bad_date'"), [(1, 0, 7.0, None, "bad_date")]
    )


def test_batches_merge_exactly_once_despite_reordering_replays_and_failures(
    spark, frame, tmp_path, monkeypatch
):
    rows = random_payments(8)
    batches = [frame(rows[start::3], PAYMENT_SCHEMA) for start in range(3)]
    assert IncrementalRollup(spark, str(tmp_path)).merge(2, batches[2])

    def fail_commit(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Manifest, "commit", fail_commit)
        IncrementalRollup(spark, str(tmp_path)).merge(0, batches[0])
    rollup = IncrementalRollup(spark, str(tmp_path))
    assert [rollup.merge(batch_id, batches[batch_id]) for batch_id in (0, 2, 1, 0)] == [
        True,
        False,
        True,
        False,
    ]
    result_df = rollup.read()
    assert_rows(result_df.drop("n_rows", "last_delivery"), reference_rollup(rows))
    assert result_df.filter("case_id = 0").first()[1:3] == (
        sum(row[0] == 0 for row in rows),
        2,
    )


def test_backfill_overwrites_only_requested_weeks_and_is_idempotent(
    spark, frame, tmp_path
):
    cases_df = frame([(1, 0), (2, 1), (3, 0), (4, 1)], "case_id long, WEEK_NUM long")
    rows = [
        (case_id, ordinal, str(ordinal)) for case_id in (1, 2, 3) for ordinal in (0, 1)
    ]
    history_df = frame(rows, "case_id long, num_group1 long, x_M string")
    weekly_features = WeeklyFeatures(spark, str(tmp_path))
    weekly_features.build(cases_df, history_df.filter("num_group1 = 0"), revision=1)
    original_files = weekly_features.table.read_partitions([0]).inputFiles()
    for weeks in ([1], [1, 7], [7]):
        result_df = weekly_features.rebuild(
            weeks, cases_df, history_df, revision=2
        ).drop("max_x_M")
        assert_rows(
            result_df,
            [
                (1, 0, 1, 1, "0"),
                (3, 0, 1, 1, "0"),
                (2, 1, 2, 2, "1"),
                (4, 1, 2, 0, None),
            ],
        )
    assert weekly_features.table.read_partitions([0]).inputFiles() == original_files


def test_single_week_build_pushes_down_case_id_range(spark, catalog):
    spec = FeatureBuild(spark, catalog).judge()
    plan = physical_plan(
        apply_feature_spec(spark, catalog, spec, expr("WEEK_NUM = 1")).frame
    )
    scans = [
        line
        for line in plan.splitlines()
        if "struct<case_id:bigint" in line and "WEEK_NUM" not in line
    ]
    assert len(scans) == 2 and all(
        "GreaterThanOrEqual(case_id,3), LessThanOrEqual(case_id,5)" in s for s in scans
    )


def test_build_reads_only_accepted_rows_from_latest_ingestion(
    spark, frame, catalog, tmp_path
):
    rows = [
        (0, "1", "5", "2020-01-01"),
        (0, "1", "2", "2020-01-02"),
        (0, "2", "99", "soon"),
    ]
    feed_df = frame(rows, "case_id long, num_group1 string, x_A string, x_D string")
    for _ in range(2):
        ingest_with_quarantine(feed_df, f"{tmp_path}/tax")
    spec = TableSpec.named(
        "tax_1",
        pattern=f"{tmp_path}/tax/accepted",
        stored=True,
        order_by=["num_group1", "x_D"],
    )
    features_df = build_feature_table(
        spark, catalog.with_table(spec, after="static_0"), f"{tmp_path}/out"
    ).frame
    assert_rows(
        features_df.filter("case_id = 0").select(features_df.columns[9:12]),
        [(5.0, 2.0, 3.5)],
    )
    assert Catalog("/anywhere", (spec,)).read(spark)["tax_1"].count() == 2


def test_tax_feed_build_counts_accepted_and_quarantined_rows_per_case(
    spark, exports, tmp_path
):
    data_dir = str(exports / "sf0.001")
    features_df = features.build_with_quarantined_feed(spark, data_dir, str(tmp_path))
    counts_sql = f"""SELECT case_id, count(*) FILTER (status = 'accepted'), count(*) FILTER (status <> 'accepted')
        FROM case_base LEFT JOIN ({loading_sql.FEED_STATUSES}) USING (case_id) GROUP BY 1"""
    assert_rows(
        features_df.select("case_id", *features_df.columns[5:7]),
        sql_rows(counts_sql, data_dir),
    )
    table_names = list(
        FeatureTable.load(spark, f"{tmp_path}/features").spec.kept_by_table()
    )
    assert table_names[4:7] == [
        "tax_registry_b_1",
        "tax_registry_c_1",
        "credit_bureau_a_1",
    ]


@pytest.mark.parametrize(
    ("query", "table", "dropped"),
    [
        (selection.drop_sparse_columns, "/static_0", {"arrears_A"}),
        (selection.drop_degenerate_strings, "/static_0", {"currency_M"}),
        (selection.prune_correlated, "", {"principal_A", "disbursed_A"}),
    ],
)
def test_selection_queries_write_table_without_dropped_columns(
    spark, data_dir, tmp_path, query, table, dropped
):
    query(spark, data_dir, str(tmp_path))
    saved_df = Table(spark, f"{tmp_path}{table}").read()
    assert (
        saved_df.count() == 3000
        and "product_L" in saved_df.columns
        and not dropped <= set(saved_df.columns)
    )
