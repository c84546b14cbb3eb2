"""A BM25 inverted index with score-threshold search using block-max WAND (Ding and Suel, 2011)."""

import sys
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from operator import attrgetter

import numpy as np

from caseloom.llm.arrays import (
    lengths_to_offsets,
    get_parent_indices,
    concat_ranges,
    find_run_offsets,
)

EXHAUSTED = sys.maxsize


class _PostingsCursor:
    """Cursor over a single term's postings list."""

    def __init__(self, index: "Bm25Index", term_id: int):
        postings = slice(*index.posting_offsets[term_id : term_id + 2])
        blocks = slice(*index.block_offsets[term_id : term_id + 2])
        self.items = memoryview(index.items[postings])
        self.impacts = memoryview(index.impacts[postings])
        self.block_ends = memoryview(index.block_ends[blocks])
        self.block_maxima = index.block_maxima[blocks]
        self.maximum = float(index.term_maxima[term_id])
        self.place, self.item = 0, self.items[0]

    def seek(self, item_id: int) -> None:
        """Advance to the first posting at or after ``item_id``."""
        self.place = bisect_left(self.items, item_id, self.place)
        self.item = (
            self.items[self.place] if self.place < len(self.items) else EXHAUSTED
        )

    def block_at(self, item_id: int) -> tuple[float, int]:
        """Return the maximum impact and last item ID of the block that could contain ``item_id``."""
        block = bisect_left(self.block_ends, item_id)
        return (
            (self.block_maxima[block], self.block_ends[block])
            if block < len(self.block_ends)
            else (0.0, EXHAUSTED)
        )


class Bm25Index:
    """Inverted index of hashed terms, built from one (term hash, item ID) pair per occurrence.

    Impacts are normalized by each item's score against its own terms. A query containing all of them
    scores 1, so the same threshold works for both short and long items.
    """

    def __init__(
        self,
        terms: np.ndarray,
        item_ids: np.ndarray,
        k1: float = 1.2,
        b: float = 0.75,
        block_size: int = 32,
    ):
        item_lengths = np.bincount(item_ids)
        order = np.lexsort((item_ids, terms))
        run_offsets = find_run_offsets(terms[order], item_ids[order])
        terms = terms[order[run_offsets[:-1]]]
        self.items = item_ids[order[run_offsets[:-1]]]
        term_freqs = np.diff(run_offsets)
        self.posting_offsets = find_run_offsets(terms)
        self.terms, doc_freqs = terms[self.posting_offsets[:-1]], np.diff(
            self.posting_offsets
        )

        n_items = np.count_nonzero(item_lengths)
        idf = np.log1p((n_items - doc_freqs + 0.5) / (doc_freqs + 0.5))
        length_norm = k1 * (
            1 - b + b * item_lengths[self.items] * n_items / max(len(item_ids), 1)
        )
        weights = (
            np.repeat(idf, doc_freqs)
            * term_freqs
            * (k1 + 1)
            / (term_freqs + length_norm)
        )
        self.impacts = weights / np.bincount(self.items, weights)[self.items]
        self.term_maxima = np.maximum.reduceat(self.impacts, self.posting_offsets[:-1])

        block_counts = -(-doc_freqs // block_size)
        block_bounds = np.append(
            self.posting_offsets[get_parent_indices(block_counts)]
            + block_size * concat_ranges(0, block_counts),
            len(self.items),
        )
        self.block_offsets = lengths_to_offsets(block_counts)
        self.block_ends = self.items[block_bounds[1:] - 1]
        self.block_maxima = np.maximum.reduceat(self.impacts, block_bounds[:-1])

        # Most corpus hashes are not in the index, so prefilter on their leading bits to avoid a binary search.
        prefix_bits = len(self.terms).bit_length() + 4
        self._shift = np.uint64(64 - prefix_bits)
        self._occupied = np.zeros(1 << prefix_bits, bool)
        self._occupied[self.terms >> self._shift] = True

    def look_up(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions of the hashes that match indexed terms, and the corresponding term IDs."""
        positions = np.flatnonzero(
            self._occupied[(hashes >> self._shift).view(np.int64)]
        )
        term_ids = np.searchsorted(self.terms, hashes[positions])
        is_match = (
            self.terms[np.minimum(term_ids, len(self.terms) - 1)] == hashes[positions]
        )
        return positions[is_match], term_ids[is_match]

    def search_all(
        self, query_ids: np.ndarray, term_ids: np.ndarray, threshold: float
    ) -> Iterator[tuple[int, int, float]]:
        """Yield (query ID, item ID, score) matches for a batch of queries given as (query ID, term ID) pairs.

        Queries whose score upper bound is below the threshold have no pivot and are pruned in one vectorized step.
        """
        query_ids, term_ids = np.divmod(
            np.unique(query_ids * len(self.terms) + term_ids), max(len(self.terms), 1)
        )
        offsets = find_run_offsets(query_ids)
        for run in np.flatnonzero(
            np.add.reduceat(self.term_maxima[term_ids], offsets[:-1]) >= threshold
        ):
            for item_id, score in self.search(
                term_ids[offsets[run] : offsets[run + 1]].tolist(), threshold
            ):
                yield int(query_ids[offsets[run]]), item_id, score

    def search(
        self, term_ids: Iterable[int], threshold: float
    ) -> Iterator[tuple[int, float]]:
        """Yield (item ID, score) for every item scoring at least ``threshold``.

        ``term_ids`` must be distinct and ``threshold`` must be positive.
        """
        cursors = [_PostingsCursor(self, term_id) for term_id in term_ids]
        while True:
            cursors.sort(key=attrgetter("item"))
            pivot = _find_pivot(cursors, threshold)
            if pivot == EXHAUSTED:
                return
            lead_cursors = [cursor for cursor in cursors if cursor.item <= pivot]
            block_maxima, block_ends = zip(
                *(cursor.block_at(pivot) for cursor in lead_cursors)
            )
            if sum(block_maxima) < threshold:
                next_cursor_item = (
                    cursors[len(lead_cursors)].item
                    if len(lead_cursors) < len(cursors)
                    else EXHAUSTED
                )
                next_candidate = min(min(block_ends) + 1, next_cursor_item)
            elif lead_cursors[0].item < pivot:
                next_candidate = pivot
            else:
                score = sum(cursor.impacts[cursor.place] for cursor in lead_cursors)
                if score >= threshold:
                    yield pivot, score
                next_candidate = pivot + 1
            for cursor in lead_cursors:
                cursor.seek(next_candidate)


def _find_pivot(cursors: list[_PostingsCursor], threshold: float) -> int:
    """Return the first item ID whose score upper bound reaches the threshold, or ``EXHAUSTED`` if none does."""
    upper_bound = 0.0
    for cursor in cursors:
        upper_bound += cursor.maximum
        if upper_bound >= threshold:
            return cursor.item
    return EXHAUSTED
