"""Vectorized word tokenization and n-gram hashing for chunks of texts."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from caseloom.llm.arrays import (
    GOLDEN_RATIO_64,
    mix64,
    lengths_to_offsets,
    get_parent_indices,
    concat_ranges,
)

LOW_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


@dataclass(frozen=True)
class Words:
    """A flat array of words in text order; the words of text ``i`` are ``values[offsets[i]:offsets[i + 1]]``."""

    values: pa.Array
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split texts into words on ASCII whitespace."""
        token_lists = pc.ascii_split_whitespace(texts.cast(pa.string()))
        values = token_lists.flatten()
        is_nonempty = pc.binary_length(values).to_numpy() > 0
        offsets = lengths_to_offsets(token_lists.value_lengths().to_numpy())
        return cls(
            values.filter(is_nonempty),
            offsets - np.searchsorted(np.flatnonzero(~is_nonempty), offsets),
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and the start position within that text for each sliding window of ``width`` words."""
        window_counts = np.maximum(self.counts - width + 1, 0)
        return get_parent_indices(window_counts), concat_ranges(0, window_counts)

    def hashes(self, seed: int = 0) -> np.ndarray:
        """Compute a 64-bit hash of each word, reading it in 8-byte blocks."""
        if not len(self.values):
            return np.zeros(0, np.uint64)
        _, byte_offsets, data = self.values.buffers()
        byte_offsets = np.frombuffer(
            byte_offsets, np.int32, len(self.values) + 1
        ).astype(np.int64)
        padded = np.concatenate([np.frombuffer(data, np.uint8), np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))
        starts = byte_offsets[:-1]
        lengths = np.diff(byte_offsets)

        def hash_blocks(
            word_indices: np.ndarray | slice, block_offsets: np.ndarray
        ) -> np.ndarray:
            blocks = (
                uint64_view[starts[word_indices] + block_offsets]
                & LOW_BYTE_MASKS[np.minimum(lengths[word_indices] - block_offsets, 8)]
            )
            return mix64(blocks ^ mix64(block_offsets + (seed << 32)))

        hashes = hash_blocks(slice(None), np.zeros(1, np.int64))
        long_word_indices = np.flatnonzero(lengths > 8)
        n_extra_blocks = (lengths[long_word_indices] - 1) // 8
        word_indices = np.repeat(long_word_indices, n_extra_blocks)
        np.add.at(
            hashes,
            word_indices,
            hash_blocks(word_indices, 8 * concat_ranges(1, n_extra_blocks)),
        )
        return hashes + lengths.view(np.uint64) * GOLDEN_RATIO_64


def sliding_window_reduce(
    values: np.ndarray,
    width: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Reduce each sliding window of ``width`` values by doubling; the ranges merged by ``combine`` may overlap."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = combine(values[:-step], values[step:])
        current_width += step
    return values


def hash_ngrams(hashes: np.ndarray, width: int) -> np.ndarray:
    """Compute an order-sensitive hash of each sequence of ``width`` consecutive word hashes."""
    return sliding_window_reduce(
        hashes, width, lambda left, right: mix64(left * GOLDEN_RATIO_64 + right)
    )
