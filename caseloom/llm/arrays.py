"""Array utilities for use inside Spark tasks: size-bounded chunking, ragged ranges and 64-bit hashing."""

from collections.abc import Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 20
CHUNK_ROWS = 2048

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
HASH_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def iter_text_slices(texts: pa.Array, size: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield consecutive slices of about ``size`` bytes. An oversized text gets its own slice and is never split."""
    offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())
    start = 0
    while start < len(texts):
        byte_limit_stop = (
            int(np.searchsorted(offsets, offsets[start] + size, side="right")) - 1
        )
        stop = min(max(byte_limit_stop, start + 1), start + CHUNK_ROWS)
        yield slice(start, stop)
        start = stop


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch], size: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches into chunks with about ``size`` bytes in the ``text`` column."""
    for batch in batches:
        for row_slice in iter_text_slices(batch["text"], size):
            yield batch[row_slice]


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert the lengths of contiguous ranges to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def get_parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the index of the source range for each element of :func:`concat_ranges`."""
    return np.repeat(np.arange(len(lengths)), lengths)


def find_run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive rows that are equal in all columns."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def group_into_lists(
    keys: Mapping[str, np.ndarray], values: Mapping[str, np.ndarray]
) -> pa.RecordBatch:
    """Group by key and collect values into lists, which Spark transfers much faster than individual rows."""
    order = np.lexsort(list(keys.values()))
    offsets = find_run_offsets(*(key[order] for key in keys.values())).astype(np.int32)
    distinct_keys = {name: key[order[offsets[:-1]]] for name, key in keys.items()}
    value_lists = {
        name: pa.ListArray.from_arrays(offsets, column[order])
        for name, column in values.items()
    }
    return pa.record_batch(distinct_keys | value_lists)


def flatten_list_columns(table: pa.Table, *names: str) -> list[np.ndarray]:
    """Flatten each named list column into a NumPy array."""
    return [pc.list_flatten(table[name]).to_numpy() for name in names]


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to unsigned 64-bit values with the bijective SplitMix64 mixing function."""
    hashes = values.astype(np.uint64, copy=False) + GOLDEN_RATIO_64
    for shift, multiplier in zip((30, 27), HASH_MULTIPLIERS):
        hashes ^= hashes >> np.uint64(shift)
        hashes *= multiplier
    hashes ^= hashes >> np.uint64(31)
    return hashes
