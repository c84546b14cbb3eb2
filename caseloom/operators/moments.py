"""Executor-side correlation code: computes the second moments of all column pairs.

With Spark aggregates, a few hundred columns would need hundreds of thousands of aggregation buffers.
With Arrow batches, four matrix multiplications are enough. This module is pickled by value for the
executors, so it must not import anything else from the package.
"""

import sys
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

PARTIAL_MOMENTS_SCHEMA = (
    "part int, a int, b int, n bigint, origin_a double, origin_b double, "
    "mean_a double, mean_b double, spread_a double, spread_b double, cospread double"
)

# To avoid catastrophic cancellation, recompute any variance below this fraction of its sum of squares.
CANCELLATION_THRESHOLDS = {"float64": 1e-4, "float32": 5e-2}


class Moments(NamedTuple):
    """Pairwise moment matrices. Entry ``[i, j]`` describes column ``i`` over rows where ``j`` is also non-null.

    ``mean`` is relative to ``origin``, a value from the column, so a large common offset does not
    reduce precision. ``spread`` is the sum of squared deviations. It is exactly 0 for a constant
    column and NaN if any value is non-finite.
    """

    n: np.ndarray
    origin: np.ndarray
    mean: np.ndarray
    spread: np.ndarray
    cospread: np.ndarray


def partition_moments(
    batches: Iterator[pa.RecordBatch], precision: str
) -> Iterator[pa.RecordBatch]:
    """Aggregate ``(part, double, double, ...)`` rows to one ``PARTIAL_MOMENTS_SCHEMA`` row per part and column pair."""
    totals: dict[int, Moments] = {}
    for batch in batches:
        parts = batch.column(0).to_numpy()
        values = np.stack(
            [column.to_numpy(zero_copy_only=False) for column in batch.columns[1:]]
        )
        not_null = np.stack(
            [
                column.is_valid().to_numpy(zero_copy_only=False)
                for column in batch.columns[1:]
            ]
        )
        for part in np.unique(parts).tolist():
            row_mask = parts == part
            with np.errstate(all="ignore"):
                moments = compute_block_moments(
                    values.compress(row_mask, axis=1),
                    not_null.compress(row_mask, axis=1),
                    precision,
                )
                totals[part] = (
                    merge_moments(totals[part], moments) if part in totals else moments
                )
    for part, total in totals.items():
        a, b = (index.astype(np.int32) for index in np.triu_indices(len(total.n), 1))
        columns = {
            "part": np.full_like(a, part),
            "a": a,
            "b": b,
            "n": total.n[a, b].astype(np.int64),
        }
        for name in ("origin", "mean", "spread"):
            columns[f"{name}_a"], columns[f"{name}_b"] = (
                getattr(total, name)[a, b],
                getattr(total, name)[b, a],
            )
        yield pa.record_batch({**columns, "cospread": total.cospread[a, b]})


def compute_block_moments(
    values: np.ndarray, not_null: np.ndarray, precision: str
) -> Moments:
    """Compute the pairwise moments of one block of shape ``(n_columns, n_rows)``."""
    finite = np.isfinite(values)
    centres = np.array(
        [_middle_value(column[is_finite]) for column, is_finite in zip(values, finite)]
    )[:, None]
    deviations = np.where(finite, values - centres, 0.0)
    x = deviations.astype(precision, copy=False)
    mask = not_null.astype(precision)
    n, sums, sum_squares, cross_products = (
        product.astype(np.float64)
        for product in (mask @ mask.T, x @ mask.T, (x * x) @ mask.T, x @ x.T)
    )
    mean = sums / np.maximum(n, 1)
    moments = Moments(
        n,
        np.repeat(centres, len(n), axis=1),
        mean,
        sum_squares - sums * mean,
        cross_products - sums * mean.T,
    )

    threshold = CANCELLATION_THRESHOLDS[precision] * sum_squares + np.sqrt(
        np.finfo(precision).tiny
    )
    unstable = ~(moments.spread > threshold) & deviations.any(axis=1)[:, None] & (n > 0)
    for i, j in zip(*np.nonzero(np.triu(unstable | unstable.T, 1))):
        _recompute_pair(moments, i, j, values[[i, j]][:, not_null[i] & not_null[j]])

    for i in np.flatnonzero((not_null & ~finite).any(axis=1)):
        moments.spread[i, not_null[:, not_null[i] & ~finite[i]].any(axis=1)] = np.nan
    return moments


def merge_moments(left: Moments, right: Moments) -> Moments:
    """Merge the moments of two blocks (Chan, Golub and LeVeque, 1979)."""
    n = left.n + right.n
    origin = np.where(left.n > 0, left.origin, right.origin)
    delta = np.where(
        right.n > 0, (right.origin - origin) + (right.mean - left.mean), 0.0
    )
    right_fraction = right.n / np.maximum(n, 1)
    weight = left.n * right_fraction
    return Moments(
        n,
        origin,
        left.mean + delta * right_fraction,
        left.spread + right.spread + weight * delta * delta,
        left.cospread + right.cospread + weight * delta * delta.T,
    )


def _middle_value(values: np.ndarray) -> float:
    middle = len(values) // 2
    return np.partition(values, middle)[middle] if len(values) else 0.0


def _recompute_pair(moments: Moments, i: int, j: int, pair: np.ndarray) -> None:
    """Recompute a pair in place with its first row as the origin, for values far from the column's centre."""
    shifted = pair - pair[:, :1]
    mean = shifted.mean(axis=1)
    centred = shifted - mean[:, None]
    indices = ([i, j], [j, i])
    moments.origin[indices], moments.mean[indices] = pair[:, 0], mean
    moments.spread[indices], moments.cospread[indices] = (centred * centred).sum(
        axis=1
    ), centred[0] @ centred[1]


cloudpickle.register_pickle_by_value(sys.modules[__name__])
