"""Property-based tests for the steps that run outside the Spark engine."""

from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from caseloom.operators.folds import assign_groups_to_folds
from caseloom.operators.moments import compute_block_moments, merge_moments
from caseloom.operators.pruning import Pruning
from tests.helpers import INF, NAN, exact_correlation

HYPOTHESIS_SETTINGS = settings(
    max_examples=400, deadline=None, derandomize=True, database=None
)

MAGNITUDE_STRATEGY = st.sampled_from([0.0, 0.1, 1e-9, 1.0, 1e6, 1e12, -1e12])
VALUE_STRATEGY = st.none() | st.builds(
    lambda offset, scale, n: offset + scale * n,
    MAGNITUDE_STRATEGY,
    MAGNITUDE_STRATEGY,
    st.integers(-9, 9),
)
ROWS_STRATEGY = st.lists(
    st.tuples(
        VALUE_STRATEGY, VALUE_STRATEGY, VALUE_STRATEGY | st.sampled_from([NAN, INF])
    ),
    min_size=1,
    max_size=10,
)


@pytest.mark.parametrize(
    ("precision", "margin"), [("float64", 1e-10), ("float32", 0.01)]
)
@HYPOTHESIS_SETTINGS
@given(first=ROWS_STRATEGY, second=ROWS_STRATEGY)
def test_merged_moments_match_exact_correlation(precision, margin, first, second):
    def compute_moments(rows: list):
        non_null_mask = np.array([[value is not None for value in row] for row in rows])
        return compute_block_moments(
            np.array(rows, dtype=float).T, non_null_mask.T, precision
        )

    with np.errstate(all="ignore"):
        merged = merge_moments(compute_moments(first), compute_moments(second))
    columns = list(zip(*first, *second))
    for i, j in combinations(range(3), 2):
        n, r = exact_correlation(columns[i], columns[j])
        variance_product = merged.spread[i, j] * merged.spread[j, i]
        assert (merged.n[i, j], bool(variance_product > 0)) == (n, r is not None)
        assert r is None or merged.cospread[i, j] / np.sqrt(
            variance_product
        ) == pytest.approx(r, abs=margin)


@HYPOTHESIS_SETTINGS
@given(
    st.lists(
        st.tuples(st.integers(0, 10**6), st.integers(0, 50)).filter(any),
        min_size=5,
        max_size=20,
    )
)
def test_folds_are_non_empty_and_independent_of_group_order(class_counts):
    groups = list(enumerate(class_counts))
    fold_by_group = assign_groups_to_folds(dict(groups), 5)
    assert set(fold_by_group.values()) == set(range(5))
    assert assign_groups_to_folds(dict(reversed(groups)), 5) == fold_by_group


@HYPOTHESIS_SETTINGS
@given(
    st.sets(st.sampled_from(list(combinations("abcdef", 2)))),
    st.lists(st.integers(1, 3), min_size=6, max_size=6),
)
def test_pruning_leaves_no_correlated_pairs_and_keeps_a_column_in_every_group(
    pairs, cardinalities
):
    pruning = Pruning.decide("abcdef", pairs, dict(zip("abcdef", cardinalities)))
    kept_columns = set(pruning.kept())
    assert not any(kept_columns.issuperset(pair) for pair in pairs)
    assert all(
        tuple(sorted(pruned_pair)) in pairs for pruned_pair in pruning.lost_to.items()
    )
    assert all(kept_columns.intersection(group) for group in pruning.groups())
    assert all(
        any(set(pair) <= set(group) for group in pruning.groups()) for pair in pairs
    )
