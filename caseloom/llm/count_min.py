"""A count-min sketch of 64-bit keys (Cormode and Muthukrishnan, 2005)."""

import numpy as np

from caseloom.llm.arrays import mix64

MAX_COUNT = 127


class CountMinSketch:
    """A frequency estimator that never undercounts, except that counters saturate at ``MAX_COUNT``."""

    def __init__(self, width: int, depth: int = 3):
        self.counters = np.zeros((depth, max(width, 1)), np.int8)

    def merge(self, keys: np.ndarray, counts: np.ndarray) -> None:
        """Merge sparse sketches, given as keys and their counts from :func:`compute_sparse_increments`."""
        for row_index, row in enumerate(self.counters):
            increments = np.bincount(
                self._cells(keys, row_index), counts, minlength=len(row)
            )
            row[:] = np.minimum(row + increments, MAX_COUNT)

    def estimate(self, keys: np.ndarray) -> np.ndarray:
        """Estimate each key's count as the minimum of its counters."""
        return np.min(
            [
                row[self._cells(keys, row_index)]
                for row_index, row in enumerate(self.counters)
            ],
            axis=0,
        )

    def _cells(self, keys: np.ndarray, row_index: int) -> np.ndarray:
        hashes = mix64(keys.view(np.uint64) ^ mix64(np.array([row_index])))
        return (hashes % np.uint64(self.counters.shape[1])).view(np.int64)


def compute_sparse_increments(keys: np.ndarray) -> np.ndarray:
    """Return each key's total count, capped at ``MAX_COUNT``, at its first occurrence and 0 elsewhere.

    A single partition updates few counters in a sketch sized for the whole corpus, so its sketch is
    transferred in sparse form: the keys, which identify the counters, and these increments.
    """
    _, first_indices, counts = np.unique(keys, return_index=True, return_counts=True)
    increments = np.zeros(len(keys), np.int8)
    increments[first_indices] = np.minimum(counts, MAX_COUNT)
    return increments
