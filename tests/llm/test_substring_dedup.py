"""Substring deduplication matches a brute-force comparison of all windows, regardless of sketch width."""

import random
from collections import Counter
from itertools import groupby

import numpy as np
import pytest
from pyspark.sql.functions import lit

from caseloom.llm.count_min import CountMinSketch, compute_sparse_increments
from caseloom.llm.substring_dedup import remove_repeated_passages, find_candidate_runs
from tests.helpers import assert_rows
from tests.llm.texts import (
    DOC_SCHEMA,
    replace_random_words,
    generate_words,
    add_conflicting_columns,
    tokenize,
)


def brute_force_substring_dedup(rows, window):
    def get_ngrams(words):
        return [
            tuple(words[start : start + window])
            for start in range(len(words) - window + 1)
        ]

    min_doc_ids = {}
    for doc_id, text in sorted(
        (row for row in rows if row[0] is not None), key=lambda row: -row[0]
    ):
        min_doc_ids |= dict.fromkeys(get_ngrams(tokenize(text)), doc_id)
    for doc_id, text in rows:
        words = tokenize(text)
        starts = [
            start
            for start, ngram in enumerate(get_ngrams(words))
            if doc_id is not None and min_doc_ids[ngram] < doc_id
        ]
        removed = {start + offset for start in starts for offset in range(window)}
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(words)), removed.__contains__)
            if is_removed
        ]
        deduped_text = " ".join(
            word for position, word in enumerate(words) if position not in removed
        )
        yield doc_id, len(words), len(removed), deduped_text, [
            (run[0], len(run)) for run in runs
        ]


def test_edge_cases_match_brute_force(frame):
    passage = generate_words(1, 70)
    long_doc = generate_words(2, 30_000)
    texts = [
        generate_words(10 + seed, seed) + passage + generate_words(60 + seed, 5)
        for seed in range(40)
    ]
    texts += [
        long_doc,
        replace_random_words(long_doc, 0, 300),
        generate_words(3, 60) * 3,
        generate_words(4, 49),
        generate_words(4, 49),
        generate_words(5, 50),
        generate_words(5, 50),
    ]
    texts += [
        [word.upper() for word in passage],
        ["a"] * 120,
        ["a"] * 50,
        passage[:30],
        passage[30:],
    ]
    rows = list(
        zip(random.Random(0).sample(range(-99, 99), len(texts)), map(" ".join, texts))
    )
    rows += [
        (100, None),
        (101, ""),
        (102, " \n"),
        (103, "\t\n".join(passage)),
        (None, " ".join(passage)),
        *rows[:2],
    ]
    rows += [
        (104, " ".join(generate_words(6, 55))),
        (104, " ".join(passage + generate_words(6, 55))),
        (None, None),
    ]
    docs = add_conflicting_columns(
        frame(rows, DOC_SCHEMA).repartition(4), "version runs starts shard n_words"
    )
    assert_rows(remove_repeated_passages(docs), brute_force_substring_dedup(rows, 50))


@pytest.mark.parametrize("window, counters_per_key", [(1, 4), (7, 0.001)])
def test_short_windows_with_small_vocabulary_match_brute_force(
    frame, window, counters_per_key
):
    rng = random.Random(window)
    rows = [
        (doc_id, " ".join(rng.choices("abc", k=rng.randrange(40))))
        for doc_id in range(60)
    ]
    result = remove_repeated_passages(
        frame(rows, DOC_SCHEMA).repartition(3), window, counters_per_key
    )
    assert_rows(result, brute_force_substring_dedup(rows, window))


def test_empty_input_returns_empty_result(frame):
    assert remove_repeated_passages(frame([], DOC_SCHEMA)).isEmpty()


def test_sketch_has_low_false_positive_rate(frame):
    docs = frame(
        [(seed, " ".join(generate_words(seed, 549))) for seed in range(40)], DOC_SCHEMA
    ).withColumn("version", lit(0))
    candidates = find_candidate_runs(
        docs, window=50, shards=2, counters_per_key=4
    ).collect()
    assert (
        sum(run.n_windows for row in candidates for run in row.runs) < 0.05 * 40 * 500
    )


def test_merged_sketches_never_underestimate():
    partitions = np.random.default_rng(0).integers(0, 300, (4, 200))
    sketch = CountMinSketch(width=128)
    for keys in partitions:
        sketch.merge(keys, compute_sparse_increments(keys))
    counts = Counter(partitions.ravel().tolist())
    assert (sketch.estimate(np.array(list(counts))) >= list(counts.values())).all()
