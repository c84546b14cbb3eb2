"""Detect benchmark items in training text using BM25 retrieval per passage and word-overlap verification.

Benchmark items are indexed and sent to the tasks, so the corpus is scanned without a shuffle. A benchmark
too large for one index is sharded. Each shard gets its own scan, whose results are materialized and
joined back on the text digest, so no process holds more than one index at a time.
"""

import math
import re
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from difflib import SequenceMatcher

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    explode,
    lit,
    octet_length,
    pmod,
    sha2,
    size,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from caseloom.frames import union_all
from caseloom.llm.arrays import iter_text_slices
from caseloom.llm.bm25 import Bm25Index
from caseloom.llm.corpus import configure_small_batches, stored, text_or_empty
from caseloom.llm.words import Words, hash_ngrams

NON_ASCII_PUNCTUATION = re.compile(r"[^\x00-\x7f\w]")
PUNCTUATION_TO_SPACE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)
)


@dataclass(frozen=True)
class LeakRules:
    """Leak detection settings. Matching ignores case, Unicode normalization form and punctuation.

    Terms are n-grams of ``term_words`` words. An item is a candidate for a passage if its BM25 score,
    normalized by the score of the item's own text, reaches ``min_score``. The overlap of a question or
    answer is the fraction of its words found in the passage, in order and in runs at least one term long.
    An item has leaked if its question reaches ``min_overlap``, or if its answer does and has at least
    ``telling_answer_words`` words. Each index holds about ``index_bytes`` bytes of items.
    """

    term_words: int = 3
    min_score: float = 0.2
    min_overlap: float = 0.5
    telling_answer_words: int = 13
    index_bytes: int = 8 << 20

    def __post_init__(self) -> None:
        if (
            min(self.term_words, self.min_score, self.min_overlap, self.index_bytes)
            <= 0
        ):
            raise ValueError("sizes and thresholds must be positive")


def find_leaks(
    docs_df: DataFrame, items_df: DataFrame, rules: LeakRules = LeakRules()
) -> DataFrame:
    """Return ``doc_id``, a ``contaminated`` flag and ``leaks``, sorted by item, for each document.

    ``items_df`` has ``item_id``, ``question`` and ``answer``. Each leak has the ``item_id`` and the ``score``,
    ``question_overlap`` and ``answer_overlap`` of its best passage; a null or empty question or answer has
    a null overlap. Passages cover the whole text and overlap enough for the longest item to fit within
    one at any position.

    Null and empty texts are never flagged, and nothing is flagged if there are no items. Items shorter
    than one term are insufficient evidence and never match. Items are deduplicated. IDs in both inputs
    are passed through, so they may be null or duplicated. An empty corpus returns an empty result.
    """
    leaks_df = _with_leaks(docs_df, col("doc_id"), items_df, rules)
    return leaks_df.select(
        col("row").alias("doc_id"), (size("leaks") > 0).alias("contaminated"), "leaks"
    )


def drop_contaminated(
    docs_df: DataFrame, items_df: DataFrame, rules: LeakRules = LeakRules()
) -> DataFrame:
    """Drop the rows that :func:`find_leaks` flags as contaminated, preserving all columns."""
    return (
        _with_leaks(docs_df, struct("*"), items_df, rules)
        .where(size("leaks") == 0)
        .select("row.*")
    )


def _with_leaks(
    docs_df: DataFrame, passthrough_col: Column, items_df: DataFrame, rules: LeakRules
) -> DataFrame:
    """Return ``passthrough_col`` aliased as ``row``, and ``leaks``, for each document."""
    docs_df, shards = configure_small_batches(docs_df), _shard_items(
        items_df, rules.index_bytes
    )

    def find_shard_leaks(shard_df: DataFrame) -> Column:
        return _LeakFinder(shard_df.toArrow(), rules).leaks(text_or_empty())

    if len(shards) == 1:
        return docs_df.select(
            passthrough_col.alias("row"),
            sort_array(find_shard_leaks(shards[0])).alias("leaks"),
        )
    digest = sha2(text_or_empty(), 256).alias("digest")
    shard_results = (
        stored(
            docs_df.select(digest, explode(find_shard_leaks(shard_df)).alias("leak")),
            "leaks",
        )
        for shard_df in shards
    )
    leaks_df = stored(
        union_all(shard_results)
        .groupBy("digest")
        .agg(sort_array(collect_set("leak")).alias("leaks")),
        "leaks",
    )
    joined_df = docs_df.select(passthrough_col.alias("row"), digest).join(
        leaks_df, "digest", "left"
    )
    return joined_df.select("row", coalesce("leaks", array()).alias("leaks"))


def _shard_items(items_df: DataFrame, index_bytes: int) -> list[DataFrame]:
    """Hash-partition the distinct items into shards of about ``index_bytes`` each."""
    text_cols = [
        coalesce(col(name).cast("string"), lit("")).alias(name)
        for name in ("question", "answer")
    ]
    items_df = items_df.select("item_id", *text_cols)
    total_bytes = (
        items_df.agg(
            F.sum(octet_length("question") + octet_length("answer") + 8)
        ).first()[0]
        or 1
    )
    num_shards = math.ceil(total_bytes / index_bytes)
    shard_col = pmod(xxhash64(*items_df.columns), lit(num_shards))
    return [
        items_df.where(shard_col == shard_id).distinct()
        for shard_id in range(num_shards)
    ]


class _LeakFinder:
    """Detects leaks using a BM25 index over one shard of benchmark items."""

    def __init__(self, items: pa.Table, rules: LeakRules):
        questions = items["question"].to_pylist()
        answers = items["answer"].to_pylist()
        self.rules = rules
        self.ids = items["item_id"].to_pylist()
        self.words = _tokenize_normalized(
            [f"{question} {answer}" for question, answer in zip(questions, answers)]
        )
        self.question_words = _tokenize_normalized(questions).counts
        item_indices, starts = self.words.windows(rules.term_words)
        terms = hash_ngrams(self.words.hashes(), rules.term_words)[
            self.words.offsets[item_indices] + starts
        ]
        self.index = Bm25Index(terms, item_indices)
        # A passage is two strides long. The extra 50% allows for words inserted within an item.
        self.stride = math.ceil(1.5 * self.words.counts.max(initial=1))
        metric_fields = [
            (name, pa.float64())
            for name in ("score", "question_overlap", "answer_overlap")
        ]
        self.type = pa.list_(
            pa.struct([("item_id", items["item_id"].type), *metric_fields])
        )

    def leaks(self, text: Column) -> Column:
        """Return an array of the leaks found in each text."""

        @arrow_udf(from_arrow_type(self.type))
        def find_leaks_udf(texts: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [
                    self._scan(texts[row_slice].to_pylist())
                    for row_slice in iter_text_slices(texts)
                ]
            )

        return find_leaks_udf(text)

    def _scan(self, texts: list[str]) -> pa.Array:
        best_matches: list[dict[int, tuple]] = [{} for _ in texts]
        for text_index, passage, item_index, score in self._retrieve(
            _tokenize_normalized(texts)
        ):
            if (
                item_index not in best_matches[text_index]
                or score > best_matches[text_index][item_index][1]
            ):
                overlaps = self._verify(passage.to_pylist(), item_index)
                if overlaps:
                    best_matches[text_index][item_index] = (
                        self.ids[item_index],
                        score,
                        *overlaps,
                    )
        return pa.array([list(leaks.values()) for leaks in best_matches], self.type)

    def _retrieve(self, words: Words) -> Iterator[tuple[int, pa.Array, int, float]]:
        """Yield (text index, passage words, item index, score). Passages are keyed by their first word's offset."""
        positions, terms = self.index.look_up(
            hash_ngrams(words.hashes(), self.rules.term_words)
        )
        text_indices = np.searchsorted(words.offsets, positions, side="right") - 1
        in_bounds = positions + self.rules.term_words <= words.offsets[text_indices + 1]
        positions = positions[in_bounds]
        terms = terms[in_bounds]
        text_starts = words.offsets[text_indices[in_bounds]]
        stride_starts = positions - (positions - text_starts) % self.stride
        passage_starts = np.concatenate(
            [stride_starts, np.maximum(stride_starts - self.stride, text_starts)]
        )
        for start, item_index, score in self.index.search_all(
            passage_starts, np.tile(terms, 2), self.rules.min_score
        ):
            text_index = int(np.searchsorted(words.offsets, start, side="right")) - 1
            stop = min(start + 2 * self.stride, words.offsets[text_index + 1])
            yield text_index, words.values[start:stop], item_index, round(score, 9)

    def _verify(
        self, passage: list[str], item_index: int
    ) -> tuple[float | None, float | None] | None:
        """Return the item's question and answer overlaps if they qualify as a leak, otherwise None."""
        words = self.words.values[
            self.words.offsets[item_index] : self.words.offsets[item_index + 1]
        ].to_pylist()
        question = words[: self.question_words[item_index]]
        answer = words[self.question_words[item_index] :]
        question_overlap, answer_overlap = (
            self._overlap(part, passage) if part else None
            for part in (question, answer)
        )
        eligible_overlaps = (
            [question_overlap, answer_overlap]
            if len(answer) >= self.rules.telling_answer_words
            else [question_overlap]
        )
        return (
            (question_overlap, answer_overlap)
            if any(
                (overlap or 0) >= self.rules.min_overlap
                for overlap in eligible_overlaps
            )
            else None
        )

    def _overlap(self, reference: list[str], passage: list[str]) -> float:
        min_match_size = min(self.rules.term_words, len(reference))
        matches = SequenceMatcher(
            None, reference, passage, autojunk=False
        ).get_matching_blocks()
        return sum(
            match.size for match in matches if match.size >= min_match_size
        ) / len(reference)


def _tokenize_normalized(texts: list[str]) -> Words:
    """Split texts into case-folded alphanumeric tokens."""
    return Words.of(pa.array(map(_normalize_text, texts), pa.binary(), size=len(texts)))


def _normalize_text(text: str) -> bytes:
    if not text.isascii():
        text = NON_ASCII_PUNCTUATION.sub(" ", unicodedata.normalize("NFKC", text))
    return text.casefold().encode().translate(PUNCTUATION_TO_SPACE)
