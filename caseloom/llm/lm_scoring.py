"""Train a self-attention language model on a full corpus, and score texts with it and a unigram baseline.

Training uses local gradient descent with model averaging. Texts are hash-partitioned into fixed-size shards.
In each round, tasks train one network replica per shard, and Spark averages their weight deltas. The first
round makes several warmup passes over one shard to give all replicas a common starting point; the last covers
most of the corpus. Each epoch trains on every text, and results do not depend on the input partitioning.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    floor,
    lit,
    log10,
    log2,
    monotonically_increasing_id,
    octet_length,
    pmod,
    xxhash64,
)

from caseloom.frames import ROWS_PER_TASK, get_shuffle_partitions
from caseloom.llm.arrays import get_parent_indices, iter_text_chunks
from caseloom.llm.attention import Architecture, Network
from caseloom.llm.corpus import select_id_and_text, stored
from caseloom.llm.subwords import HuffmanTree, SubwordVocabulary
from caseloom.llm.words import Words

SMOOTHING = 0.1
# Words are never empty, so the empty string is a safe end-of-text token.
END = ""
# Larger chunks contain more duplicate words, each of which is counted and tokenized only once.
CHUNK_BYTES = 6 << 20
SHARD_BYTES = 4 << 20
# Bytes of words a task buffers for map-side aggregation before emitting one row per distinct word.
COUNTED_BYTES = 48 << 20
# Weight deltas are summed as fixed-point integers so the result does not depend on summation order.
FIXED_POINT_SCALE = 2**32

SCORED_SCHEMA = "doc_id long, n_tokens long, n_known long, log_counts double, rare array<string>, n_subwords long, score double"


@dataclass(frozen=True)
class WordCounts:
    """A ``table`` of counts ``n`` per ``word``, total and distinct counts, and a bounded list of frequent words.

    Frequent words include their precomputed subword ``ids``, so tasks do not need to tokenize them again.
    """

    table: DataFrame
    total: int
    distinct: int
    ends: int
    frequent: pa.RecordBatch


@dataclass(frozen=True)
class LanguageModel:
    """A trained model: word counts, subword vocabulary, Huffman tree and network."""

    counts: WordCounts
    subwords: SubwordVocabulary
    tree: HuffmanTree
    network: Network


def train_language_model(
    docs: DataFrame,
    rank_file: str,
    shape: Architecture = Architecture(),
    epochs: int = 1,
    shard_bytes: int = SHARD_BYTES,
    max_frequent_words: int = 500_000,
    warmup_passes: int = 6,
) -> LanguageModel:
    """Count the words in the full, ASCII-lowercased texts and train the network on their subwords.

    ``rank_file`` is a ``.tiktoken`` vocabulary readable by the driver. A null or blank text adds only its
    end-of-text token. Rows are not deduplicated, and IDs may be null. Empty input returns a uniform model.

    Averaging replicas moves the weights no further than a single replica, so ``warmup_passes`` over the first
    shard provide the sequential steps needed after random initialization. Their cost is independent of corpus size.
    """
    texts_df = select_id_and_text(docs)
    subwords = SubwordVocabulary(rank_file)
    counts = _count_words(texts_df, max_frequent_words, subwords)
    tree = HuffmanTree(_count_subwords(counts, subwords) + SMOOTHING)
    network = Network.untrained(shape, len(subwords))
    word_index = _WordIndex(counts.frequent.drop_columns("n"))
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(
        (word_index, subwords, tree)
    )

    text_bytes = (
        counts.table.agg(F.sum(col("n") * (octet_length("word") + 1))).first()[0] or 0
    )
    shards = math.ceil(text_bytes / shard_bytes)
    round_bounds = sorted({0, min(1, shards), math.isqrt(shards), shards})
    for epoch in range(epochs):
        sort_key = xxhash64(lit(shape.seed), lit(epoch), "doc_id", "text")
        sharded_df = texts_df.select(sort_key.alias("ticket"), "text").withColumn(
            "shard", pmod("ticket", lit(shards))
        )
        # The first two rounds use a small part of the corpus, so materialize both in a single scan.
        early_rounds_df = (
            stored(sharded_df.where(col("shard") < round_bounds[2]), "early-waves")
            if len(round_bounds) > 3
            else sharded_df
        )
        for start, stop in zip(round_bounds, round_bounds[1:]):
            round_df = (early_rounds_df if stop < shards else sharded_df).where(
                col("shard").between(start, stop - 1)
            )
            passes = warmup_passes if epoch == start == 0 else 1
            network = _train_and_average_shards(
                round_df, stop - start, passes, network, broadcast_vocab
            )
    return LanguageModel(counts, subwords, tree, network)


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score``, ``score`` and ``n_subwords`` for each row.

    Tokens are all words plus one end-of-text token; known tokens are those seen in training. ``base_score`` is
    their smoothed unigram log10 probability, and ``score`` is the network's log10 probability of their subwords.
    Frequent words use a broadcast lookup and the rest use a join, so the vocabulary can be arbitrarily large.

    A null or blank text has only the end-of-text token. IDs are passed through, so they may be null or
    duplicated. Empty input returns an empty result.
    """
    counts = model.counts
    scorer = _Scorer(
        _WordIndex(counts.frequent),
        counts.ends,
        model.subwords,
        model.tree,
        model.network,
    )
    texts_df = select_id_and_text(docs)
    broadcast_scorer = docs.sparkSession.sparkContext.broadcast(scorer)
    scored_df = texts_df.mapInArrow(
        lambda batches: map(
            broadcast_scorer.value, iter_text_chunks(batches, CHUNK_BYTES)
        ),
        SCORED_SCHEMA,
    )
    indexed_df = stored(
        scored_df.withColumn("row", monotonically_increasing_id()), "scores"
    )

    # Use a shuffle hash join to avoid sorting when each vocabulary partition fits in task memory.
    fits_in_memory = counts.distinct <= ROWS_PER_TASK * get_shuffle_partitions(
        docs.sparkSession
    )
    counts_df = counts.table.hint("shuffle_hash") if fits_in_memory else counts.table
    matched_df = indexed_df.select("row", explode("rare").alias("word")).join(
        counts_df, "word"
    )
    correction = log10(col("n") + SMOOTHING) - math.log10(SMOOTHING)
    corrections_df = matched_df.groupBy("row").agg(
        count("*").alias("n"), F.sum(correction).alias("gain")
    )
    joined_df = indexed_df.drop("rare").join(corrections_df, "row", "left")
    log_total = math.log10(counts.total + SMOOTHING * (counts.distinct + 1))
    return joined_df.fillna(0, ["n", "gain"]).select(
        "doc_id",
        "n_tokens",
        (col("n_known") + col("n")).alias("n_known"),
        (col("log_counts") + col("gain") - col("n_tokens") * log_total).alias(
            "base_score"
        ),
        "score",
        "n_subwords",
    )


class _WordIndex:
    """A word lookup whose hash table is built once per worker, whereas Arrow would rebuild it on every call.

    On a hash collision, only one word is indexed. The other is handled as a rare word.
    """

    def __init__(self, entries: pa.RecordBatch):
        hashes, first_indices = np.unique(
            self._hashes(entries["word"]), return_index=True
        )
        self._index = pd.Index(hashes)
        self._listed = entries.take(first_indices)

    def find(self, words: pa.Array) -> pa.RecordBatch:
        """Return the value columns for each word, or nulls if it has no exact match."""
        indices = self._index.get_indexer(self._hashes(words))
        indices = pa.array(indices, mask=indices < 0)
        is_match = pc.equal(self._listed["word"].take(indices), words)
        return self._listed.drop_columns("word").take(
            pc.if_else(is_match, indices, None)
        )

    @staticmethod
    def _hashes(words: pa.Array) -> np.ndarray:
        return Words(words.cast(pa.string()), np.array([0, len(words)])).hashes()


@dataclass(frozen=True)
class _Scorer:
    """Scores a chunk of texts. Unindexed words are returned in ``rare`` and scored as unseen until a later join."""

    frequent: _WordIndex
    ends: int
    subwords: SubwordVocabulary
    tree: HuffmanTree
    network: Network

    def __call__(self, chunk: pa.RecordBatch) -> pa.RecordBatch:
        words, offsets = _dictionary_encode_words(chunk["text"])
        matches = self.frequent.find(words.dictionary)
        baseline = self._baseline(words, offsets, matches["n"].fill_null(0).to_numpy())
        ids, lengths = self.subwords.encode(words, offsets, matches["ids"])
        scores = {
            "n_subwords": lengths,
            "score": self.network.score(self.tree, ids, lengths),
        }
        return pa.record_batch({"doc_id": chunk["doc_id"]} | baseline | scores)

    def _baseline(
        self, words: pa.DictionaryArray, offsets: np.ndarray, counts: np.ndarray
    ) -> dict:
        indices = words.indices.to_numpy()
        n_words = np.diff(offsets)
        rare_positions = np.flatnonzero((counts == 0)[indices])
        rare_offsets = np.searchsorted(rare_positions, offsets)
        log_counts = np.bincount(
            get_parent_indices(n_words),
            np.log10(counts + SMOOTHING)[indices],
            len(n_words),
        )
        return {
            "n_tokens": n_words + 1,
            "n_known": n_words - np.diff(rare_offsets) + (self.ends > 0),
            "log_counts": log_counts + math.log10(self.ends + SMOOTHING),
            "rare": pa.ListArray.from_arrays(
                rare_offsets.astype(np.int32),
                words.dictionary.take(indices[rare_positions]),
            ),
        }


def _dictionary_encode_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    words = Words.of(pc.ascii_lower(texts))
    return words.values.dictionary_encode(), words.offsets


def _partial_word_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer, buffer_bytes, n_texts = [], 0, 0
    for chunk in chain(iter_text_chunks(batches, CHUNK_BYTES), [None]):
        if chunk is not None:
            buffer.append(Words.of(pc.ascii_lower(chunk["text"])).values)
            buffer_bytes = buffer_bytes + buffer[-1].nbytes
            n_texts = n_texts + len(chunk)
        if buffer and (chunk is None or buffer_bytes >= COUNTED_BYTES):
            yield pa.record_batch(
                pa.chunked_array(buffer).value_counts().flatten(), ["word", "n"]
            )
            yield pa.record_batch({"word": [END], "n": [n_texts]})
            buffer, buffer_bytes, n_texts = [], 0, 0


def _count_words(
    texts_df: DataFrame, max_frequent: int, subwords: SubwordVocabulary
) -> WordCounts:
    """Compute exact word counts. Frequent words are the top count buckets (each 4% wide) that fit ``max_frequent``."""
    partial_counts_df = texts_df.select("text").mapInArrow(
        _partial_word_counts, "word string, n long"
    )
    # Counts are already aggregated map-side, so repartition first to skip Spark's pre-shuffle aggregation.
    counts_df = stored(
        partial_counts_df.repartition("word")
        .groupBy("word")
        .agg(F.sum("n").alias("n")),
        "word-counts",
    )
    bucket = floor(16 * log2("n"))
    histogram = sorted(
        counts_df.groupBy(bucket).agg(count("*"), F.sum("n")).collect(), reverse=True
    )
    buckets, distinct_counts, token_counts = (
        np.array(histogram, np.int64).reshape(-1, 3).T
    )
    top_buckets = buckets[np.cumsum(distinct_counts) <= max_frequent].tolist()
    frequent_words = counts_df.where(
        bucket.isin(top_buckets) & octet_length("word").between(1, 64)
    ).toArrow()
    columns = {
        name: frequent_words[name].combine_chunks() for name in counts_df.columns
    }
    ids, offsets = subwords.spell(columns["word"])
    columns["ids"] = pa.ListArray.from_arrays(offsets.astype(np.int32), ids)
    return WordCounts(
        counts_df,
        int(token_counts.sum()),
        int(distinct_counts.sum()),
        texts_df.count(),
        pa.record_batch(columns),
    )


def _count_subwords(counts: WordCounts, subwords: SubwordVocabulary) -> np.ndarray:
    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(len(subwords), np.int64)
        for batch in batches:
            ids, offsets = subwords.spell(batch["word"])
            np.add.at(totals, ids, np.repeat(batch["n"].to_numpy(), np.diff(offsets)))
        yield pa.record_batch({"id": np.flatnonzero(totals), "n": totals[totals > 0]})

    partial_counts_df = counts.table.where(col("word") != END).mapInArrow(
        count_partition, "id long, n long"
    )
    subword_counts = (
        partial_counts_df.groupBy("id").agg(F.sum("n").alias("n")).toArrow()
    )
    totals = np.zeros(len(subwords))
    totals[subword_counts["id"].to_numpy()] = subword_counts["n"].to_numpy()
    totals[subwords.end] = counts.ends
    return totals


def _train_and_average_shards(
    sharded_df: DataFrame,
    shards: int,
    passes: int,
    network: Network,
    broadcast_vocab: Broadcast,
) -> Network:
    """Train one replica per shard, then update each weight row by the mean delta of the replicas that modified it."""
    width = network.shape.width

    def train_shard(shard: pa.Table) -> pa.Table:
        word_index, subwords, tree = broadcast_vocab.value
        words, word_offsets = _dictionary_encode_words(
            shard.sort_by("ticket")["text"].combine_chunks()
        )
        ids, lengths = subwords.encode(
            words, word_offsets, word_index.find(words.dictionary)["ids"]
        )
        rows, deltas = network.train(
            tree, ids, lengths, seed=abs(pc.min(shard["ticket"]).as_py()), passes=passes
        )
        fixed_point_deltas = np.rint(
            deltas.ravel().astype(float) * FIXED_POINT_SCALE
        ).astype(np.int64)
        offsets = np.arange(len(rows) + 1, dtype=np.int32) * width
        return pa.table(
            {
                "row": rows,
                "change": pa.ListArray.from_arrays(offsets, fixed_point_deltas),
            }
        )

    # Training costs far more per byte than AQE assumes, so set the partition count explicitly.
    n_partitions = max(
        min(shards, get_shuffle_partitions(sharded_df.sparkSession)), shards // 16
    )
    deltas_df = (
        sharded_df.repartition(n_partitions, "shard")
        .groupBy("shard")
        .applyInArrow(train_shard, "row long, change array<long>")
    )
    mean_delta = array(
        *(
            F.sum(col("change")[i]) / count("*") / FIXED_POINT_SCALE
            for i in range(width)
        )
    )
    updates = deltas_df.groupBy("row").agg(mean_delta.alias("mean")).toArrow()
    weights = network.weights.copy()
    weights[updates["row"].to_numpy()] += (
        pc.list_flatten(updates["mean"]).to_numpy().reshape(-1, width)
    )
    return Network(network.shape, weights, len(network.embeddings))
