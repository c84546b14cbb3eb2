"""Tests that model queries on a sample export report metrics that match their saved outputs and beat chance."""

from inspect import signature
from statistics import mean

import pytest
from caseloom.queries import models, validation_sql
from caseloom.sinks.tables import Table
from tests.helpers import assert_rows, pairwise_auc, run_sql

# A random classifier has an AUC of 0.5; a value near 1 would indicate target leakage.
LOWEST_AUC, HIGHEST_AUC = 0.65, 0.95

LEARNERS = TARGET_ENCODED, INDEXED = [
    learner.limited(4, patience=2) for learner in models.LEARNERS
]


@pytest.fixture(scope="module")
def cases(data_dir) -> dict[int, dict]:
    return {
        case["case_id"]: case
        for case in run_sql(validation_sql.CASE_FOLDS, data_dir).to_pylist()
    }


def auc_for_matching_rows(rows: list, **filters) -> float | None:
    """Compute the AUC over rows that match all the given column values."""
    matching_rows = [
        row
        for row in rows
        if all(row[name] == value for name, value in filters.items())
    ]
    return pairwise_auc((row.target, row.probability) for row in matching_rows)


def test_cross_validation_feature_importance_and_calibration_reports(
    spark, data_dir, cases, tmp_path
):
    report = models.cross_validate(spark, data_dir, str(tmp_path), LEARNERS).collect()
    predictions = Table(spark, f"{tmp_path}/probabilities").read().collect()
    assert len(report) == 10
    for learner in ("indexed", "target_encoded"):
        rows = [row for row in report if row.learner == learner]
        assert LOWEST_AUC < mean(row.auc for row in rows) < HIGHEST_AUC
        for row in rows:
            labels = [
                case["target"] for case in cases.values() if case["fold"] == row.fold
            ]
            assert (row.n_train, row.n_valid, row.n_positive) == (
                len(cases) - len(labels),
                len(labels),
                sum(labels),
            )
            assert 1 <= row.best_round <= row.round_limit
            assert row.auc == pytest.approx(
                auc_for_matching_rows(predictions, learner=learner, fold=row.fold)
            )
            assert row.max_auc == max(other.auc for other in rows)

    ranking = (
        models.feature_importance(spark, data_dir, str(tmp_path), LEARNERS)
        .orderBy("feature_rank")
        .collect()
    )
    assert len(list(tmp_path.glob("models/*/*/data-*"))) == 10
    assert sum(row.importance for row in ranking) == pytest.approx(1)
    assert sum(
        {row.source_table: row.table_importance for row in ranking}.values()
    ) == pytest.approx(1)
    assert {"riskscore_T", "appscore_L"} & {row.feature for row in ranking[:3]}

    categories = models.category_calibration_report(
        spark, data_dir, str(tmp_path), LEARNERS
    ).collect()
    train_rows = Table(spark, f"{tmp_path}/training_table").read().toArrow().to_pylist()
    probabilities = {
        row.case_id: row.probability for row in predictions if row.learner == "indexed"
    }
    branches = sorted(
        (row for row in categories if row.feature == "branch_M"),
        key=lambda row: row.category_number,
    )
    assert [row.category for row in branches] == [
        None,
        *sorted({case["branch_M"] for case in train_rows} - {None}),
    ]
    for row in categories:
        case_ids = [
            case["case_id"] for case in train_rows if case[row.feature] == row.category
        ]
        folds = {cases[key]["fold"] for key in case_ids}
        assert (row.n_cases, row.n_folds_known) == (
            len(case_ids),
            4 if len(folds) == 1 else 5,
        )
        assert row.default_rate == pytest.approx(
            mean(cases[key]["target"] for key in case_ids)
        )
        assert row.p_indexed == pytest.approx(
            mean(probabilities[key] for key in case_ids)
        )


@pytest.mark.parametrize(
    ("query", "learner"),
    [
        (models.train_boosted_indexed, INDEXED),
        (models.train_boosted_target_encoded, TARGET_ENCODED),
    ],
)
def test_each_case_gets_one_out_of_fold_prediction(
    spark, data_dir, cases, query, learner
):
    rows = query(spark, data_dir, learner=learner).collect()
    assert_rows(
        [row[:3] for row in rows],
        [(key, case["fold"], case["target"]) for key, case in cases.items()],
    )
    assert all(0 <= row.probability <= 1 for row in rows)
    assert (
        LOWEST_AUC
        < mean(auc_for_matching_rows(rows, fold=fold) for fold in range(5))
        < HIGHEST_AUC
    )


def test_out_of_time_validation_trains_on_earlier_periods(
    spark, data_dir, cases, tmp_path
):
    # With only a few hundred cases, the first trees overfit the 200 branch categories, so four rounds aren't enough.
    report = models.out_of_time_validation(
        spark, data_dir, str(tmp_path), INDEXED.limited(20)
    ).collect()
    predictions = Table(spark, f"{tmp_path}/probabilities").read().collect()
    weeks = [case["WEEK_NUM"] for case in cases.values()]
    assert sorted(row.WEEK_NUM for row in report) == sorted(
        {week for week in weeks if week >= 26}
    )
    for row in report:
        assert (row.n_train, row.n_cases) == (
            sum(week < row.period * 26 for week in weeks),
            weeks.count(row.WEEK_NUM),
        )
        assert row.week_auc == pytest.approx(
            auc_for_matching_rows(predictions, WEEK_NUM=row.WEEK_NUM)
        )
    aucs = {row.period: row.period_auc for row in report}
    assert aucs == pytest.approx(
        {
            period: auc_for_matching_rows(predictions, period=period)
            for period in (1, 2, 3)
        }
    )
    assert LOWEST_AUC < mean(aucs.values()) < HIGHEST_AUC


def test_tuning_selects_params_with_highest_mean_auc(spark, data_dir):
    report = models.tune_boosting_params(
        spark, data_dir, learner=INDEXED.limited(2)
    ).collect()
    param_grid = {(row.setting, row.max_depth, row.rate) for row in report}
    assert param_grid == {(1, 3, 0.03), (2, 3, 0.05), (3, 6, 0.03), (4, 6, 0.05)}
    best = max(report, key=lambda row: (row.mean_auc, -row.setting))
    assert sorted(row[:2] for row in report if row.chosen) == [
        (best.setting, fold) for fold in range(5)
    ]
    assert best.mean_auc == pytest.approx(mean(row.auc for row in report if row.chosen))
    assert LOWEST_AUC < best.mean_auc < HIGHEST_AUC


def test_new_cases_are_scored_by_averaging_ten_models(spark, data_dir, cases):
    rows = models.score_new_cases(spark, data_dir, learners=LEARNERS).collect()
    expected = [
        (key, case["WEEK_NUM"], 10)
        for key, case in cases.items()
        if case["WEEK_NUM"] >= 78
    ]
    assert_rows([row[:3] for row in rows], expected)
    assert all(
        row.probability == (row.p_target_encoded + row.p_indexed) / 2 for row in rows
    )
    assert (
        LOWEST_AUC
        < pairwise_auc((cases[row.case_id]["target"], row.probability) for row in rows)
        < HIGHEST_AUC
    )


def test_default_learners_use_full_training_schedule():
    learners = signature(models.cross_validate).parameters["learners"].default
    assert [learner.round_limit for learner in learners] == [2000, 2000]
    for query in (
        models.best_iteration,
        models.train_boosted_indexed,
        models.train_full_length,
    ):
        learner = signature(query).parameters["learner"].default
        assert (learner.round_limit, learner.patience) == (2000, 100)


def test_validation_auc_triggers_early_stopping(spark, data_dir, tmp_path):
    rows = models.train_full_length(
        spark, data_dir, str(tmp_path), INDEXED.limited(2000, patience=3)
    ).collect()
    curve = dict(Table(spark, f"{tmp_path}/curve").read().collect())
    ((best_round, n_rounds, auc),) = {row[-3:] for row in rows}
    assert n_rounds == len(curve) == best_round + 3 < 2000
    assert [
        auc_for_matching_rows(rows, held_out=True),
        max(curve.values()),
        curve[best_round],
    ] == pytest.approx([auc] * 3)


def test_predictions_on_30000_cases_are_calibrated_and_independent_of_partition_count(
    spark, exports, configured
):
    runs = []
    for partitions in ("1", "4"):
        with configured({"spark.sql.shuffle.partitions": partitions}):
            scored_df = models.predict_probability(
                spark, str(exports / "sf0.1"), learner=INDEXED
            )
            runs.append(scored_df.filter("held_out").collect())
    assert_rows(*runs)
    assert mean(row.probability for row in runs[0]) == pytest.approx(
        mean(row.target for row in runs[0]), abs=0.01
    )
    assert 0.70 <= auc_for_matching_rows(runs[0]) < HIGHEST_AUC
