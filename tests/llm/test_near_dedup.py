"""Near-duplicate clusters match a brute-force pairwise comparison."""

import random
from collections import Counter
from itertools import combinations

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from caseloom.llm import near_dedup
from caseloom.llm.components import connected_components
from caseloom.llm.minhash import MinHash
from caseloom.llm.near_dedup import cluster_near_duplicates
from tests.helpers import assert_rows
from tests.llm.texts import (
    DOC_SCHEMA,
    replace_random_words,
    tokenize_lowercase,
    generate_words,
    add_conflicting_columns,
)


def get_shingles(text):
    words = tokenize_lowercase(text)
    return (
        {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def reference_connected_components(nodes, edges):
    labels = {node: node for node in nodes}
    for src, dst in edges:
        low, high = sorted((labels[src], labels[dst]))
        labels = {
            node: low if label == high else label for node, label in labels.items()
        }
    return labels


def brute_force_clusters(rows, threshold_pct):
    shingle_sets = [(doc_id, get_shingles(text)) for doc_id, text in rows]
    eligible = [
        (doc_id, shingles)
        for doc_id, shingles in shingle_sets
        if doc_id is not None and shingles
    ]
    edges = [
        (i, j)
        for (i, a), (j, b) in combinations(eligible, 2)
        if 100 * len(a & b) >= threshold_pct * len(a | b)
    ]
    labels = reference_connected_components(dict(rows), edges)
    return [
        (doc_id, len(shingles), labels[doc_id], doc_id == labels[doc_id])
        for doc_id, shingles in shingle_sets
    ]


def make_edge_case_corpus():
    base = generate_words(1, 200)
    passage = generate_words(2, 150)
    chain = generate_words(3, 400)
    borderline = generate_words(4, 24)
    texts = [replace_random_words(base, seed, 1 + seed % 4) for seed in range(60)]
    texts += [passage + generate_words(100 + seed, 30) for seed in range(30)]
    texts += [chain[start : start + 150] for start in range(0, 240, 8)]
    texts += [
        borderline,
        borderline[:21],
        generate_words(5, 24),
        generate_words(5, 24)[:20],
        generate_words(6, 60_000),
        replace_random_words(generate_words(6, 60_000), 0, 200),
    ]
    texts = [" ".join(words) for words in texts] + [
        " ".join(generate_words(7, 30))
    ] * 60
    texts += [
        None,
        None,
        "",
        " \t\n",
        "One Two",
        "one\ttwo ",
        "one two three",
        "É x",
        "é x",
        "a " * 9,
        "a " * 30,
    ]
    ids = random.Random(0).sample(range(-500, 500), len(texts))
    rows = list(zip(ids, texts))
    return rows + [
        rows[0],
        (None, texts[1]),
        (None, None),
        (900, "left"),
        (900, "right"),
        (901, "right"),
    ]


def test_edge_case_clusters_match_brute_force_with_small_tiles(frame):
    rows = make_edge_case_corpus()
    docs = add_conflicting_columns(
        frame(rows, DOC_SCHEMA).repartition(3),
        "bucket group pivot size kept component_id fingerprint",
    )
    assert_rows(
        cluster_near_duplicates(docs, MinHash(0.85), block_shingles=1500),
        brute_force_clusters(rows, 85),
    )


def test_finds_duplicates_when_no_pivot_matches(frame, monkeypatch):
    original_buckets = near_dedup._shared_buckets
    unmatched_pivot = {"pivot": lit(-1).cast("long"), "size": col("size") + 1}
    monkeypatch.setattr(
        near_dedup,
        "_shared_buckets",
        lambda df: original_buckets(df).withColumns(unmatched_pivot),
    )
    rows = [
        (
            seed,
            " ".join(
                replace_random_words(generate_words(seed % 3, 200), seed, 1 + seed % 5)
            ),
        )
        for seed in range(45)
    ]
    assert_rows(
        cluster_near_duplicates(frame(rows, DOC_SCHEMA), block_shingles=1000),
        brute_force_clusters(rows, 80),
    )


def test_large_group_with_outlier_yields_linear_number_of_small_tiles(frame):
    candidates = [(doc_id, 0 if doc_id else -1, 50) for doc_id in range(3001)]
    members = frame(
        [(7, doc_id) for doc_id, *_ in candidates], "bucket long, doc_id long"
    )
    tiles = near_dedup._build_comparison_tiles(
        members, frame(candidates, "doc_id long, group long, n_shingles long"), 30_000
    ).collect()
    assert len(tiles) == 3000 + 30
    assert max(Counter(tuple(row.tile) for row in tiles).values()) < 150


def test_candidate_shingles_are_computed_once(frame, monkeypatch):
    plans, original_stored = [], near_dedup.stored

    def capture_plan_and_store(rows, purpose):
        plans.append(rows._jdf.queryExecution().optimizedPlan().toString())
        return original_stored(rows, purpose)

    monkeypatch.setattr(near_dedup, "stored", capture_plan_and_store)
    docs = frame(
        [(doc_id, " ".join(generate_words(doc_id // 2, 50))) for doc_id in range(3)],
        DOC_SCHEMA,
    )
    candidates = near_dedup._find_candidate_docs(
        docs.select("doc_id", col("doc_id").alias("group")), docs, MinHash()
    )
    assert_rows(candidates.select("doc_id"), [(0,), (1,)])
    assert sum(plan.count("EvalPython") for plan in plans) == 1


def test_empty_input_returns_no_clusters(frame):
    result = cluster_near_duplicates(frame([], DOC_SCHEMA))
    assert (
        result.columns == ["doc_id", "n_shingles", "component_id", "kept"]
        and result.isEmpty()
    )


def test_connected_components_handles_paths_stars_and_degenerate_edges(frame):
    path = random.Random(1).sample(range(100), 40)
    edges = [
        *zip(path, path[1:]),
        *((500, leaf) for leaf in range(400, 600)),
        (700, 701),
        (701, 700),
    ]
    labels = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    result = connected_components(
        frame([*edges, (None, 3), (None, None)], "a long, b long")
    )
    assert_rows(
        result, [(node, label) for node, label in labels.items() if node != label]
    )


def test_signature_agreement_approximates_jaccard_similarity():
    minhash = MinHash(hash_functions=2000)
    words = generate_words(0, 304)
    batch = pa.record_batch(
        {"doc_id": [1, 2], "text": [" ".join(words[:204]), " ".join(words[100:])]}
    )
    signature_a, signature_b = next(minhash.sign([batch]))["signature"].to_pylist()
    assert sum(
        a == b for a, b in zip(signature_a, signature_b)
    ) / 2000 == pytest.approx(1 / 3, abs=0.04)


def test_band_size_is_derived_from_threshold():
    assert [MinHash(threshold).band_size for threshold in (0.8, 0.85, 1)] == [5, 6, 192]
    with pytest.raises(ValueError, match="more hash functions"):
        MinHash(0.5, hash_functions=8)
