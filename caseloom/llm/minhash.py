"""Executor-side shingling, MinHash signatures and exact Jaccard comparisons."""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from hashlib import blake2b
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from caseloom.llm.arrays import (
    mix64,
    lengths_to_offsets,
    concat_ranges,
    iter_text_chunks,
    iter_text_slices,
)
from caseloom.llm.words import Words, hash_ngrams

SIGNATURE_SCHEMA = "doc_id long, n_shingles long, fingerprint binary, signature binary, buckets array<long>"
# Each hash function scans every shingle in a chunk, so the shingles should fit in the CPU cache.
SIGNATURE_CHUNK_BYTES = 1 << 18


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH parameters and operations for near-duplicate detection.

    Two texts are near duplicates if the Jaccard similarity of their ``shingle_words``-word shingles is at
    least ``threshold``. The LSH bands and the signature filter are each sized for a false negative rate
    below ``miss_rate`` at the threshold. The rate is far lower for more similar pairs.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    hash_functions: int = 192
    miss_rate: float = 1e-6
    seed: int = 0

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1 or self.shingle_words < 1:
            raise ValueError(
                "the threshold must be in (0, 1], and a shingle needs a word"
            )
        if self._band_misses(1) > self.miss_rate:
            raise ValueError("this threshold and miss rate need more hash functions")

    @property
    def band_size(self) -> int:
        """The largest number of MinHash values per LSH band that satisfies ``miss_rate``."""
        return max(
            size
            for size in range(1, self.hash_functions + 1)
            if self._band_misses(size) <= self.miss_rate
        )

    @property
    def least_agreement(self) -> int:
        """The minimum number of matching MinHash values for a pair to remain a candidate."""
        n = self.hash_functions
        p = Fraction(str(self.threshold))
        binomial_pmf = (
            math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1)
        )
        return sum(cdf <= self.miss_rate for cdf in accumulate(binomial_pmf))

    def reaches(self, intersection, union):
        """Check ``intersection / union >= threshold`` using integer arithmetic. Accepts numbers or columns."""
        numerator, denominator = (
            Fraction(self.threshold).limit_denominator(10**6).as_integer_ratio()
        )
        return intersection * denominator >= union * numerator

    def shingle_sets(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield each text's distinct shingles as sorted 64-bit hashes. Short non-empty texts are padded to one shingle."""
        width = self.shingle_words
        for rows in iter_text_slices(texts):
            words = Words.of(pc.ascii_lower(texts[rows]))
            counts = words.counts
            offsets = lengths_to_offsets(np.maximum(counts, width))
            padded = np.zeros(offsets[-1], np.uint64)
            padded[concat_ranges(offsets[:-1], counts)] = words.hashes()
            shingles = hash_ngrams(padded, width)
            for start, count in zip(
                offsets.tolist(), np.maximum(counts - width + 1, counts > 0).tolist()
            ):
                doc_shingles = np.sort(shingles[start : start + count])
                yield np.concatenate(
                    [
                        doc_shingles[:1],
                        doc_shingles[1:][doc_shingles[1:] != doc_shingles[:-1]],
                    ]
                )

    def sign(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Compute each text's shingle count, set fingerprint, signature (one byte per hash) and LSH bucket per band."""
        band_size = self.band_size
        n_bands = self.hash_functions // band_size
        position_salts = mix64(np.arange(n_bands * band_size))
        for chunk in iter_text_chunks(batches, SIGNATURE_CHUNK_BYTES):
            shingle_sets = list(self.shingle_sets(chunk["text"]))
            minhashes = self._minima(shingle_sets)
            buckets = (
                mix64(minhashes[:, : len(position_salts)] + position_salts)
                .reshape(-1, band_size)
                .sum(axis=1)
                .view(np.int64)
            )
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "n_shingles": [len(shingles) for shingles in shingle_sets],
                    "fingerprint": [
                        blake2b(shingles, digest_size=16).digest()
                        for shingles in shingle_sets
                    ],
                    "signature": [row.tobytes() for row in minhashes.astype(np.uint8)],
                    "buckets": pa.ListArray.from_arrays(
                        np.arange(len(shingle_sets) + 1, dtype=np.int32) * n_bands,
                        buckets,
                    ),
                }
            )

    def are_linked(self, left: pa.Array, right: pa.Array) -> np.ndarray:
        """Return whether the exact Jaccard similarity of each pair of texts meets the threshold."""
        pairs = zip(self.shingle_sets(left), self.shingle_sets(right))
        sizes = [
            (len(np.intersect1d(a, b, assume_unique=True)), len(a) + len(b))
            for a, b in pairs
        ]
        intersection, total_size = np.array(sizes, np.int64).reshape(-1, 2).T
        return (intersection > 0) & self.reaches(
            intersection, total_size - intersection
        )

    def link_groups(self, tile: pa.Table) -> pa.Table:
        """Return a spanning forest of the near-duplicate edges between groups in a bounded set of documents.

        Each input row has a ``group``, ``n_shingles``, and ``shared``: its shingles that also occur in other groups.
        """
        groups = tile["group"].to_numpy().copy()
        sizes = tile["n_shingles"].to_numpy()
        shared_counts = pc.list_value_length(tile["shared"]).to_numpy().astype(np.int64)
        offsets = lengths_to_offsets(shared_counts)
        unique_shingles, codes = np.unique(
            pc.list_flatten(tile["shared"]).to_numpy(), return_inverse=True
        )
        edges = []
        for row in range(1, len(groups)):
            max_intersection = np.minimum(shared_counts[:row], shared_counts[row])
            total_size = sizes[:row] + sizes[row]
            is_candidate = (groups[:row] != groups[row]) & self.reaches(
                max_intersection, total_size - max_intersection
            )
            if not is_candidate.any():
                continue
            has_shingle = np.zeros(len(unique_shingles), bool)
            has_shingle[codes[offsets[row] : offsets[row + 1]]] = True
            intersection = np.add.reduceat(
                has_shingle[codes[: offsets[row]]], offsets[:row], dtype=np.int64
            )
            matched_groups = np.unique(
                groups[:row][
                    is_candidate & self.reaches(intersection, total_size - intersection)
                ]
            )
            edges += [(groups[row], group) for group in matched_groups]
            groups[np.isin(groups, matched_groups)] = groups[row]
        src, dst = np.array(edges, np.int64).reshape(-1, 2).T
        return pa.table({"one": src, "other": dst})

    def _minima(self, shingle_sets: list[np.ndarray]) -> np.ndarray:
        """Compute MinHash values with multiply-add-shift hashing, universal on 32-bit keys (Dietzfelbinger, 1996)."""
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        starts = lengths_to_offsets(sizes)[:-1][sizes > 0]
        keys = np.concatenate(shingle_sets) >> np.uint64(32)
        hashes = np.empty_like(keys)
        raw_minhashes = np.empty((self.hash_functions, len(starts)), np.uint64)
        multipliers, addends = mix64(
            np.arange(2 * self.hash_functions) + (self.seed << 32)
        ).reshape(2, -1)
        for multiplier, addend, row in zip(multipliers, addends, raw_minhashes):
            np.multiply(keys, multiplier, out=hashes)
            hashes += addend
            np.minimum.reduceat(hashes, starts, out=row)
        minhashes = np.zeros((len(shingle_sets), self.hash_functions), np.uint64)
        minhashes[sizes > 0] = raw_minhashes.T >> np.uint64(32)
        return minhashes

    def _band_misses(self, band_size: int) -> float:
        return (1 - self.threshold**band_size) ** (self.hash_functions // band_size)
