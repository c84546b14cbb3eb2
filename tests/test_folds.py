"""Tests for week-grouped cross-validation folds and their stored training and validation datasets."""

import pytest

from caseloom.operators.folds import (
    split_by_fold,
    assign_groups_to_folds,
    stratified_group_folds,
    count_unseen_categories,
)
from caseloom.plans.fold_sets import FoldDatasets
from tests.helpers import assert_rows

CASE_SCHEMA = "case_id long, WEEK_NUM long, target int"


def test_most_imbalanced_groups_are_assigned_first_to_balance_classes():
    assert assign_groups_to_folds({0: (4, 0), 1: (3, 1), 2: (1, 1), 3: (0, 2)}, 2) == {
        0: 0,
        1: 1,
        2: 1,
        3: 0,
    }


def test_assignment_supports_single_class_and_breaks_ties_by_lowest_fold():
    assert assign_groups_to_folds(dict.fromkeys(range(5), (3, 0)), 3) == {
        0: 0,
        1: 1,
        2: 2,
        3: 0,
        4: 1,
    }


def test_each_week_maps_to_one_fold_regardless_of_row_order(frame):
    rows = [(n, n * n % 37 - 5, int(n % 7 == 0)) for n in range(400)]
    assignments = stratified_group_folds(frame(rows, CASE_SCHEMA)).collect()
    assert_rows(
        stratified_group_folds(frame(reversed(rows), CASE_SCHEMA).repartition(5)),
        assignments,
    )
    assert len({(row.WEEK_NUM, row.fold) for row in assignments}) == len(
        {row.WEEK_NUM for row in assignments}
    )
    assert {row.fold for row in assignments} == set(range(5))


@pytest.mark.parametrize(
    ("odd_row", "n_folds", "complaint"),
    [
        ((9, None, 0), 2, "WEEK_NUM must not be null"),
        ((9, 1, None), 2, "target must"),
        ((9, 1, 2), 2, "target must"),
        ((9, 1, 0), 3, "2 values of WEEK_NUM can't be split into 3 folds"),
    ],
)
def test_invalid_input_raises_value_error(frame, odd_row, n_folds, complaint):
    with pytest.raises(ValueError, match=complaint):
        stratified_group_folds(
            frame([(1, 0, 0), (2, 1, 1), odd_row], CASE_SCHEMA), n_folds
        )


def test_train_and_validation_sets_are_read_from_disjoint_files(spark, frame, tmp_path):
    folds_df = frame([(n, n % 3) for n in range(12)], "case_id long, fold int")
    datasets = FoldDatasets(spark, str(tmp_path))
    datasets.write(folds_df, n_folds=3)
    train_df = datasets.read(1, "train")
    valid_df = datasets.read(1, "valid")
    for loaded_df, expected_df in zip((train_df, valid_df), split_by_fold(folds_df, 1)):
        assert_rows(loaded_df, expected_df)
    assert set(train_df.inputFiles()).isdisjoint(valid_df.inputFiles())
    with pytest.raises(ValueError, match="no 'valid' set of fold 3"):
        datasets.read(3, "valid")


def test_null_can_be_an_unseen_category(frame):
    folds_df = frame(
        [(0, "a"), (0, None), (0, None), (1, "a"), (1, "A")], "fold int, x string"
    )
    expected = [
        (0, "x", 2, 1, 2, 2 / 3),
        (1, "x", 2, 1, 1, 0.5),
        (2, "x", 3, 0, 0, None),
    ]
    assert_rows(count_unseen_categories(folds_df, ["x"], n_folds=3), expected)
