"""Exact deduplication of full texts using Patricia tries.

Each input task first runs a map-side combine in a local trie, so even a text that makes up a third of
the corpus is emitted about once per task. A trie that exceeds its memory budget spills its largest
subtrees to the shuffle. Entries are then partitioned by length and content hash and merged in a second
trie, which compares texts by their bytes rather than their hashes.
"""

from collections.abc import Iterable, Iterator
from hashlib import sha256
from itertools import groupby
from operator import itemgetter
from typing import Literal

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    col,
    length,
    lower,
    min_by,
    sha2,
    struct,
    to_json,
    xxhash64,
)

from caseloom.llm.arrays import CHUNK_BYTES, CHUNK_ROWS, iter_text_chunks
from caseloom.llm.corpus import (
    broadcast_if_small,
    select_id_and_text,
    stored,
    text_or_empty,
)
from caseloom.llm.patricia import Entry, PatriciaTrie

TRIE_BYTES = 16 << 20
ENTRY_SCHEMA = "text binary, owner long, n_rows long"

KeepPolicy = Literal["smallest", "largest"]


def group_identical_texts(
    docs_df: DataFrame, keep: KeepPolicy = "smallest", trie_bytes: int = TRIE_BYTES
) -> DataFrame:
    """Return ``text_sha256``, ``keep_id`` (smallest or largest ID) and ``group_size`` (row count) per distinct text.

    Texts of any length are compared byte by byte, with null treated as an empty string. Non-null IDs take
    precedence, so ``keep_id`` is null only if all IDs in the group are. Empty input returns an empty result.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError("keep must be 'smallest' or 'largest'")

    def apply_keep_order(col_name: str) -> Column:
        # Tries keep the smallest ID. Bitwise NOT reverses the ID order and is its own inverse.
        return col(col_name) if keep == "smallest" else bitwise_not(col_name)

    texts_df = select_id_and_text(docs_df).select(
        col("text").cast("binary").alias("text"),
        apply_keep_order("doc_id").alias("owner"),
    )
    entries_df = texts_df.mapInArrow(
        lambda batches: _to_record_batches(_combine_partition(batches, trie_bytes)),
        ENTRY_SCHEMA,
    )
    keyed_df = entries_df.select(
        length("text").alias("length"), xxhash64("text").alias("hash"), "*"
    )
    partitioned_df = keyed_df.repartition("length", "hash").sortWithinPartitions(
        "hash", "length"
    )
    merged_df = partitioned_df.mapInArrow(
        lambda batches: _to_record_batches(
            _hash_entries(_merge_sorted_entries(batches, trie_bytes))
        ),
        ENTRY_SCHEMA,
    )
    return merged_df.select(
        lower(F.hex("text")), apply_keep_order("owner"), "n_rows"
    ).toDF("text_sha256", "keep_id", "group_size")


def find_exact_duplicates(
    docs_df: DataFrame, keep: KeepPolicy = "smallest", trie_bytes: int = TRIE_BYTES
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each row.

    Rows are grouped by :func:`group_identical_texts`. Rows with the same ID and text all count towards
    ``group_size`` and have the same ``kept`` value.
    """
    hashed_df = select_id_and_text(docs_df).select(
        "doc_id", sha2("text", 256).alias("text_sha256")
    )
    joined_df = hashed_df.join(
        group_identical_texts(docs_df, keep, trie_bytes), "text_sha256"
    )
    return joined_df.selectExpr(
        "doc_id", "keep_id", "group_size", "doc_id <=> keep_id AS kept", "text_sha256"
    )


def drop_exact_duplicates(
    docs_df: DataFrame, keep: KeepPolicy = "smallest", trie_bytes: int = TRIE_BYTES
) -> DataFrame:
    """Keep exactly one row per distinct text from :func:`group_identical_texts`, preserving all columns.

    Ties on text and ID are broken by keeping the row whose JSON representation sorts first.
    """
    duplicate_groups_df = stored(
        group_identical_texts(docs_df, keep, trie_bytes).filter("group_size > 1"),
        "repeated-texts",
    )
    hashed_df = docs_df.select(
        struct("*").alias("row"),
        "doc_id",
        sha2(text_or_empty(), 256).alias("text_sha256"),
    )
    duplicate_groups_df = broadcast_if_small(duplicate_groups_df)
    unique_df = hashed_df.join(duplicate_groups_df, "text_sha256", "anti").select("row")
    candidates_df = hashed_df.join(duplicate_groups_df, "text_sha256").filter(
        "doc_id <=> keep_id"
    )
    deduplicated_df = candidates_df.groupBy("text_sha256").agg(
        min_by("row", to_json("row")).alias("row")
    )
    return unique_df.union(deduplicated_df.select("row")).select("row.*")


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for chunk in iter_text_chunks(batches):
        yield from zip(*(column.to_pylist() for column in chunk.columns))


def _combine_partition(
    batches: Iterable[pa.RecordBatch], trie_bytes: int
) -> Iterator[Entry]:
    """Combine identical texts within a partition. A text seen again after its subtree spills gets another entry."""
    trie = PatriciaTrie()
    for text, doc_id in _iter_rows(batches):
        trie.insert(text, doc_id)
        if trie.size > trie_bytes:
            yield from trie.spill(down_to=trie_bytes // 2)
    yield from trie.spill()


def _merge_sorted_entries(
    batches: Iterable[pa.RecordBatch], trie_bytes: int
) -> Iterator[Entry]:
    """Yield one entry per text. Input is sorted by hash and length, so it is safe to spill at key boundaries."""
    trie = PatriciaTrie()
    for _, entries in groupby(_iter_rows(batches), key=itemgetter(0, 1)):
        for _, _, text, keep_id, row_count in entries:
            trie.insert(text, keep_id, row_count)
        if trie.size > trie_bytes:
            yield from trie.spill()
    yield from trie.spill()


def _hash_entries(entries: Iterable[Entry]) -> Iterator[Entry]:
    return (
        (sha256(text).digest(), keep_id, row_count)
        for text, keep_id, row_count in entries
    )


def _to_record_batches(entries: Iterable[Entry]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema({"text": pa.binary(), "owner": pa.int64(), "n_rows": pa.int64()})
    buffer, buffered_bytes = [], 0
    for entry in entries:
        buffer.append(entry)
        buffered_bytes += len(entry[0])
        if buffered_bytes >= CHUNK_BYTES or len(buffer) >= CHUNK_ROWS:
            yield pa.record_batch(list(zip(*buffer)), schema=schema)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.record_batch(list(zip(*buffer)), schema=schema)
