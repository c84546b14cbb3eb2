"""Source mixing meets word-count targets, respects the repeat limit, and is deterministic."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, explode, lit, sequence

from caseloom.frames import local_frame
from caseloom.llm.mixing import (
    MixRules,
    mix_sources,
    weights_by_source,
    permute_index,
    cyclic_weights,
)
from tests.helpers import assert_rows, physical_plan
from tests.llm.texts import add_conflicting_columns, tokenize

SCHEMA = "doc_id long, text string, source string"
RULES = MixRules(total_share=1.5, max_repeats=2, block_words=16, shard_blocks=40)


def make_numbered_doc(doc_id, n_words, source):
    return (
        doc_id,
        " \n".join(f"{doc_id}.{position}" for position in range(n_words)),
        source,
    )


ROWS = [
    make_numbered_doc(
        doc_id, doc_id % 37, ["Z", "a", "b", "b", "b", "é", None][doc_id % 7]
    )
    for doc_id in range(300)
]
ROWS += [
    make_numbered_doc(300, 9000, "b"),
    make_numbered_doc(301, 3, "tiny"),
    (302, None, "blank"),
    (303, " \t", "a"),
]
ROWS += [make_numbered_doc(None, 20, "Z"), make_numbered_doc(None, 20, "Z")]


def reference_mix_targets(sizes, weights, total, max_repeats):
    capped = {}
    while len(capped) < len(sizes):
        scale = (total - sum(capped.values())) / sum(
            weights[source] for source in sizes if source not in capped
        )
        targets = {source: scale * weights[source] for source in sizes} | capped
        newly_capped = {
            source: max_repeats * sizes[source]
            for source in sizes
            if targets[source] > max_repeats * sizes[source]
        }
        if not newly_capped:
            return targets
        capped |= newly_capped
    return capped


@pytest.fixture(scope="module")
def mixture(spark):
    docs = add_conflicting_columns(
        local_frame(spark, ROWS, SCHEMA), "size offset number block part name target"
    )
    return mix_sources(docs, cyclic_weights([5, 2, 1]), RULES)


@pytest.fixture(scope="module")
def usage(mixture):
    return mixture.usage().collect()


@pytest.fixture(scope="module")
def blocks(mixture):
    return mixture.blocks().collect()


def test_each_source_meets_target_word_count(usage):
    sizes = defaultdict(int)
    sampled_counts = Counter()
    for _, text, source in ROWS:
        sizes[source] += len(tokenize(text))
    weights = dict(zip(["Z", "a", "b", "blank", "tiny", "é", None], [5, 2, 1] * 3))
    targets = reference_mix_targets(sizes, weights, 1.5 * sum(sizes.values()), 2)
    expected = [
        (doc_id, len(tokenize(text)), sizes[source], float(targets[source]))
        for doc_id, text, source in ROWS
    ]
    assert_rows([row[:4] for row in usage], expected)
    for row in usage:
        assert 0 <= row.taken <= 2 * row.size
        sampled_counts[row.source] += row.taken
    assert dict(sampled_counts) == pytest.approx(targets, abs=0.5)


def test_block_word_counts_match_usage(blocks, usage):
    word_counts = Counter(word for block in blocks for word in tokenize(block.text))
    sampled_counts = sum(
        (Counter({str(row.doc_id): row.taken}) for row in usage), Counter()
    )
    assert (
        Counter(word.partition(".")[0] for word in word_counts.elements())
        == sampled_counts
    )
    assert (
        max(count for word, count in word_counts.items() if not word.startswith("None"))
        == 2
    )
    assert all(len(tokenize(block.text)) == block.n_words for block in blocks)
    assert all(len(block.doc_ids) == len(block.text.split("\n")) for block in blocks)
    assert (
        max(Counter(block.source for block in blocks if block.n_words != 16).values())
        <= 2
    )


def test_slots_are_contiguous_and_source_proportions_vary_by_shard(blocks):
    shards = defaultdict(list)
    for block in blocks:
        shards[block.shard].append(block)
    assert all(
        sorted(block.slot for block in shard) == list(range(len(shard)))
        for shard in shards.values()
    )
    source_b_counts = [
        sum(block.source == "b" for block in shard)
        for shard_id, shard in shards.items()
        if shard_id < max(shards)
    ]
    assert 15 < min(source_b_counts) < max(source_b_counts) < 40


def test_mix_is_independent_of_partitioning_and_avoids_python_udfs(frame, blocks):
    result = mix_sources(
        frame(ROWS[::-1], SCHEMA).repartition(5), cyclic_weights([5, 2, 1]), RULES
    ).blocks()
    assert_rows(result, blocks)
    assert not any(
        operator in physical_plan(result)
        for operator in ("Python", "Arrow", "Pandas", "Cartesian", "NestedLoop")
    )


def test_unlisted_and_zero_weight_sources_are_excluded(frame):
    mixed = mix_sources(
        frame(ROWS, SCHEMA),
        weights_by_source({"b": 3, None: 1, "a": 0}),
        MixRules(0.1, block_words=8),
    )
    total = 0.1 * sum(len(tokenize(text)) for _, text, _ in ROWS)
    sampled_counts = dict(mixed.slots.groupBy("source").sum("n_words").collect())
    assert sampled_counts == pytest.approx(
        {"b": 0.75 * total, None: 0.25 * total}, abs=0.5
    )


def test_permute_index_is_bijective_and_depends_on_key(spark):
    indices_df = spark.range(1, 60).select(
        col("id").alias("size"), explode(sequence(lit(0), col("id") - 1))
    )
    permuted_cols = [permute_index(col("col"), col("size"), lit(key)) for key in (1, 2)]
    rows = indices_df.select("size", "col", *permuted_cols).collect()
    assert {(size, permuted) for size, _, permuted, _ in rows} == {
        (size, index) for size, index, _, _ in rows
    }
    assert sum(len(set(row[1:])) == 3 for row in rows) > 0.85 * len(rows)


def test_empty_input_returns_empty_mix(frame):
    mixed = mix_sources(frame([], SCHEMA), cyclic_weights([1]))
    assert mixed.usage().isEmpty() and mixed.blocks().isEmpty()
