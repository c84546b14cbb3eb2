"""Removal of passages that an earlier document already has, with a count-min sketch as prefilter.

The first pass counts windows in a sketch. A window is counted under its anchor, the smallest hash of
the half-length sequences in it. Equal windows have equal anchors, so counts are only ever too high, and
a run of neighbouring windows shares one anchor, so the sketch gets about a thirteenth of the entries.
The sketch is as wide as the corpus needs, and is never in one place: the partitions' sketches are
merged in shards, and each shard says which of its runs may be repeated.

The second pass groups only the windows of those runs, by a 128-bit hash of their words. In both passes,
repeats within a chunk are settled there, so a passage in a third of all documents overloads no shard.
"""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    octet_length,
    struct,
    when,
)

from caseloom.frames import get_shuffle_partitions
from caseloom.llm.arrays import (
    flatten_list_columns,
    mix64,
    group_into_lists,
    lengths_to_offsets,
    get_parent_indices,
    concat_ranges,
    find_run_offsets,
    iter_text_chunks,
)
from caseloom.llm.corpus import select_id_and_text
from caseloom.llm.count_min import CountMinSketch, compute_sparse_increments
from caseloom.llm.words import Words, hash_ngrams, sliding_window_reduce

# One shard serves this much text, which bounds a task's memory even if every window is repeated.
SHARD_TEXT_BYTES = 4 << 20
COMBINE_CHUNK_BYTES = 2 << 20
# The version, a hash of the text, tells apart rows that share an id.
DOCUMENT_KEY_COLS = ["doc_id", "version"]

SKETCH_SCHEMA = (
    "shard long, anchor array<long>, increment array<tinyint>, "
    "doc_id array<long>, version array<int>, start array<int>, n_windows array<int>"
)
WINDOW_SCHEMA = (
    "shard long, high array<long>, low array<long>, settled array<boolean>, "
    "doc_id array<long>, version array<int>, start array<int>"
)
RESULT_SCHEMA = "doc_id long, n_words long, n_removed long, kept_text string, removed array<struct<start: long, n_words: long>>"


def remove_repeated_passages(
    docs: DataFrame, window: int = 50, counters_per_key: float = 4.0
) -> DataFrame:
    """Remove every word in ``window`` consecutive words that also occur in a document with a smaller id.

    Returns per row ``doc_id``, ``n_words``, ``n_removed``, ``kept_text`` (the other words, joined by one
    space) and the ``removed`` spans of words. Windows are judged on the whole input texts. A narrower
    sketch, set by ``counters_per_key``, makes the second pass longer and changes no result.

    A null or blank text has no words. Repeats within a document stay, and rows that share an id take
    nothing from each other. A row without an id neither loses words nor causes a loss. An empty table
    gives an empty result.
    """
    if window < 1:
        raise ValueError("a window needs a word")
    texts = select_id_and_text(docs).withColumn("version", F.hash("text"))
    text_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    shards = max(
        math.ceil(text_bytes / SHARD_TEXT_BYTES),
        4 * get_shuffle_partitions(docs.sparkSession),
    )

    runs = find_candidate_runs(texts, window, shards, counters_per_key)
    # Both joins keep all texts, so that they can share one shuffle of them.
    suspects = texts.join(runs, DOCUMENT_KEY_COLS, "left").withColumn(
        "text", when(col("runs").isNotNull(), col("text"))
    )
    windows = suspects.mapInArrow(
        lambda batches: _hash_windows(batches, window, shards), WINDOW_SCHEMA
    )
    repeats = windows.groupBy("shard").applyInArrow(
        _find_repeated_windows, "doc_id long, version int, start int"
    )
    starts = repeats.groupBy(*DOCUMENT_KEY_COLS).agg(
        collect_list("start").alias("starts")
    )
    return texts.join(starts, DOCUMENT_KEY_COLS, "left").mapInArrow(
        lambda batches: _remove_windows(batches, window), RESULT_SCHEMA
    )


def find_candidate_runs(
    texts: DataFrame, window: int, shards: int, counters_per_key: float
) -> DataFrame:
    """Per document, the ``runs`` of windows that the merged sketch estimates to occur more than once."""
    identified = texts.filter("doc_id IS NOT NULL")
    sketches = identified.mapInArrow(
        lambda batches: _build_partial_sketches(batches, window, shards), SKETCH_SCHEMA
    )
    runs = sketches.groupBy("shard").applyInArrow(
        lambda shard: _merge_and_estimate(shard, counters_per_key),
        "doc_id long, version int, start int, n_windows int",
    )
    return runs.groupBy(*DOCUMENT_KEY_COLS).agg(
        collect_set(struct("start", "n_windows")).alias("runs")
    )


def _build_partial_sketches(
    batches: Iterable[pa.RecordBatch], window: int, shards: int
) -> Iterator[pa.RecordBatch]:
    anchor_words = window // 2 + 1
    for chunk in iter_text_chunks(batches, COMBINE_CHUNK_BYTES):
        words = Words.of(chunk["text"])
        text, start = words.windows(window)
        lowest = sliding_window_reduce(
            hash_ngrams(words.hashes(), anchor_words),
            window - anchor_words + 1,
            np.minimum,
        )
        anchors = lowest[words.offsets[text] + start].view(np.int64)
        offsets = find_run_offsets(anchors, text)
        firsts = offsets[:-1]
        runs = _get_window_locations(chunk, text[firsts], start[firsts]) | {
            "anchor": anchors[firsts],
            "increment": compute_sparse_increments(anchors[firsts]),
            "n_windows": np.diff(offsets).astype(np.int32),
        }
        route = np.where(runs["increment"] > 0, runs["anchor"], runs["doc_id"])
        yield _group_by_shard(
            route,
            shards,
            runs,
            ["anchor", "increment", *DOCUMENT_KEY_COLS, "start", "n_windows"],
        )


def _merge_and_estimate(shard: pa.Table, counters_per_key: float) -> pa.Table:
    anchors, increments = flatten_list_columns(shard, "anchor", "increment")
    sketch = CountMinSketch(math.ceil(counters_per_key * np.count_nonzero(increments)))
    sketch.merge(anchors, increments)
    runs = pa.table(
        {
            name: pc.list_flatten(shard[name])
            for name in [*DOCUMENT_KEY_COLS, "start", "n_windows"]
        }
    )
    return runs.filter((increments == 0) | (sketch.estimate(anchors) > 1))


def _hash_windows(
    batches: Iterable[pa.RecordBatch], window: int, shards: int
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(
        (batch.drop_null() for batch in batches), COMBINE_CHUNK_BYTES
    ):
        words = Words.of(chunk["text"])
        firsts, counts = (
            field.to_numpy() for field in chunk["runs"].flatten().flatten()
        )
        text = np.repeat(chunk["runs"].value_parent_indices().to_numpy(), counts)
        start = concat_ranges(firsts, counts)
        at = words.offsets[text] + start
        high, low = (
            hash_ngrams(words.hashes(seed), window)[at].view(np.int64)
            for seed in (1, 2)
        )
        places = _get_window_locations(chunk, text, start)
        settled = _occurs_in_earlier_doc(high, low, places["doc_id"])
        high[settled] = low[settled] = 0
        windows = places | {"high": high, "low": low, "settled": settled}
        route = np.where(settled, places["doc_id"], high)
        yield _group_by_shard(
            route,
            shards,
            windows,
            ["high", "low", "settled", *DOCUMENT_KEY_COLS, "start"],
        )


def _find_repeated_windows(shard: pa.Table) -> pa.Table:
    high, low, repeated, ids, versions, starts = flatten_list_columns(
        shard, "high", "low", "settled", *DOCUMENT_KEY_COLS, "start"
    )
    repeated = repeated | _occurs_in_earlier_doc(high, low, ids)
    return pa.table({"doc_id": ids, "version": versions, "start": starts}).filter(
        repeated
    )


def _occurs_in_earlier_doc(
    high: np.ndarray, low: np.ndarray, ids: np.ndarray
) -> np.ndarray:
    """Whether each window also occurs under a smaller id."""
    order = np.lexsort((low, high))
    offsets = find_run_offsets(high[order], low[order])
    seen = np.zeros(len(ids), bool)
    seen[order] = ids[order] > np.repeat(
        np.minimum.reduceat(ids[order], offsets[:-1]), np.diff(offsets)
    )
    return seen


def _remove_windows(
    batches: Iterable[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches):
        words = Words.of(chunk["text"])
        starts = chunk["starts"]
        at = (
            words.offsets[starts.value_parent_indices().to_numpy()]
            + starts.flatten().to_numpy()
        )
        reach = np.zeros(len(words.values), np.int64)
        reach[at] = at + window
        removed = np.maximum.accumulate(reach) > np.arange(len(reach))
        kept = lengths_to_offsets(~removed)[words.offsets]
        kept_words = pa.ListArray.from_arrays(
            kept.astype(np.int32), words.values.filter(~removed)
        )
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "n_words": words.counts,
                "n_removed": words.counts - np.diff(kept),
                "kept_text": pc.binary_join(kept_words, " "),
                "removed": _find_marked_spans(words, removed),
            }
        )


def _find_marked_spans(words: Words, marked: np.ndarray) -> pa.Array:
    """Per text, the runs of marked words."""
    text = get_parent_indices(words.counts)
    offsets = find_run_offsets(marked, text)
    wanted = marked[offsets[:-1]]
    firsts = offsets[:-1][wanted]
    lengths = np.diff(offsets)[wanted]
    spans = pa.StructArray.from_arrays(
        [firsts - words.offsets[text[firsts]], lengths], ["start", "n_words"]
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(firsts, words.offsets).astype(np.int32), spans
    )


def _get_window_locations(
    chunk: pa.RecordBatch, text: np.ndarray, start: np.ndarray
) -> dict[str, np.ndarray]:
    return {name: chunk[name].to_numpy()[text] for name in DOCUMENT_KEY_COLS} | {
        "start": start.astype(np.int32)
    }


def _group_by_shard(
    route: np.ndarray, shards: int, columns: dict[str, np.ndarray], names: list[str]
) -> pa.RecordBatch:
    shard = (mix64(route) % np.uint64(shards)).view(np.int64)
    return group_into_lists({"shard": shard}, {name: columns[name] for name in names})
