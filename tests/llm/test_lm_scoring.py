"""Tests for causal language model training and scoring, and for the unigram baseline."""

import math
import os
import random
from collections import Counter
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from caseloom.frames import local_frame
from caseloom.llm import lm_scoring
from caseloom.llm.attention import NO_TARGET, Architecture, Network
from caseloom.llm.lm_scoring import score_texts, train_language_model
from caseloom.llm.queries import RANK_FILE
from caseloom.llm.subwords import HuffmanTree, SubwordVocabulary
from tests.helpers import assert_rows
from tests.llm.texts import DOC_SCHEMA, tokenize_lowercase, add_conflicting_columns

SMALL_ARCHITECTURE = Architecture(width=4, hidden=6, context=4, overlap=2)
TREE = HuffmanTree(np.array([5.0, 1.0, 2.0, 0.5, 3.0]))
SENTENCES = [
    "the cat sat on the mat",
    "a dog ran in a park",
    "two birds sing at dawn",
    "we read long books today",
]
TRAINING_ROWS = [
    (n, " ".join(random.Random(n).choices(SENTENCES, k=12))) for n in range(200)
]
TRAINING_ROWS += [
    (None, "Rare ÉTÉ " + "x" * 300),
    (300, None),
    (301, ""),
    TRAINING_ROWS[0],
]
SETTINGS = {
    "shape": Architecture(batch_windows=4),
    "shard_bytes": 12_000,
    "max_frequent_words": 5,
}


@pytest.fixture(scope="module")
def rank_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)


@pytest.fixture(scope="module")
def model(spark, rank_file):
    docs = add_conflicting_columns(
        local_frame(spark, TRAINING_ROWS, DOC_SCHEMA), "shard ticket"
    )
    return train_language_model(docs, rank_file, **SETTINGS)


@pytest.fixture
def network():
    shape = Network.untrained(SMALL_ARCHITECTURE, 5).weights.shape
    return Network(
        SMALL_ARCHITECTURE, np.random.default_rng(0).standard_normal(shape) * 0.6, 5
    )


def test_windows_overlap_and_target_each_token_once():
    inputs, targets, text_indices = SMALL_ARCHITECTURE.windows(
        np.array([1, 2, 3, 9, 9, 5, 6, 9]), np.array([4, 1, 3]), start=9
    )
    assert inputs.tolist() == [
        [9, 9, 9, 1],
        [9, 1, 2, 3],
        [9, 9, 9, 9],
        [9, 9, 9, 5],
        [9, 5, 6, 9],
    ]
    assert targets.tolist() == [[1, 2], [3, 9], [9, NO_TARGET], [5, 6], [9, NO_TARGET]]
    assert text_indices.tolist() == [0, 0, 1, 2, 2]


def test_sequence_probabilities_sum_to_one(network):
    sequences = np.array(list(product(range(5), repeat=5)))
    assert (
        10 ** network.score(TREE, sequences.ravel(), np.full(len(sequences), 5))
    ).sum() == pytest.approx(1)


def test_hidden_state_depends_on_past_but_not_future_tokens(network):
    baseline, future_changed, past_changed = network.forward(
        np.array([[0, 1, 2, 3], [0, 1, 2, 4], [3, 1, 2, 3]])
    )[0][::2]
    assert np.allclose(baseline, future_changed) and not np.allclose(
        baseline, past_changed
    )


def test_attention_skips_exp_for_future_positions(network, monkeypatch):
    sizes, original_exp = [], np.exp
    monkeypatch.setattr(
        np,
        "exp",
        lambda values, **kwargs: sizes.append(values.size)
        or original_exp(values, **kwargs),
    )
    network.forward(np.array([[0, 1, 2, 3]] * 5))
    assert sum(sizes) == 5 * (3 + 4)


@pytest.mark.parametrize("steepness", [1, 300])
def test_score_matches_hierarchical_softmax_even_with_extreme_logits(
    network, steepness
):
    network = Network(SMALL_ARCHITECTURE, network.weights.astype(np.float32), 5)
    network.nodes[:] *= steepness
    ids = np.random.default_rng(1).choice(5, 701, p=[0.8, 0.01, 0.1, 0, 0.09])
    lengths = np.array([1, 400, 300])
    inputs, targets, text_indices = SMALL_ARCHITECTURE.windows(ids, lengths, start=4)
    expected = np.zeros(3)
    for state, target, text_index in zip(
        network.forward(inputs)[0].astype(float),
        targets.ravel(),
        text_indices.repeat(2),
    ):
        if target != NO_TARGET:
            path = slice(*TREE.offsets[target : target + 2])
            margins = (
                network.nodes[TREE.nodes[path]] @ state * TREE.signs[path]
                + TREE.odds[path]
            )
            expected[text_index] -= np.logaddexp(0, -margins).sum() / math.log(10)
    assert network.score(TREE, ids, lengths) == pytest.approx(
        expected, rel=1e-5, abs=1e-6
    )


def test_gradient_matches_finite_differences(network):
    inputs = np.array([[0, 1, 2, 1], [4, 4, 3, 0]])
    nodes = np.array([0, 3, 3, 1])
    signs = np.array([1, -1, 1, -1])
    log_odds = np.array([0.3, -1.0, 0.0, 2.0])
    scale = np.array([2.0, 1.0, 0.0, 3.0])

    def compute_loss(weights):
        perturbed = Network(SMALL_ARCHITECTURE, weights, 5)
        return scale @ np.logaddexp(
            0,
            -(
                (perturbed.forward(inputs)[0] * perturbed.nodes[nodes]).sum(axis=1)
                * signs
                + log_odds
            ),
        )

    perturbations = 1e-6 * np.eye(network.weights.size).reshape(
        -1, *network.weights.shape
    )
    expected = [
        (compute_loss(network.weights + delta) - compute_loss(network.weights - delta))
        / 2e-6
        for delta in perturbations
    ]
    assert network.gradient(
        inputs, nodes, signs, log_odds, scale
    ).ravel() == pytest.approx(expected, abs=1e-5)


def test_word_tokenization_is_independent_of_context(rank_file):
    vocabulary = SubwordVocabulary(rank_file)
    words = ["it's", "1,000", "\xa0x", "日本語", "<|endoftext|>", "\0", "it's"]
    ids, lengths = vocabulary.encode(
        pa.array(words).dictionary_encode(), np.array([0, 0, 7])
    )
    expected_ids = [
        token_id for word in words for token_id in vocabulary.spell(pa.array([word]))[0]
    ]
    assert ids.tolist() == [
        vocabulary.end,
        *expected_ids,
        vocabulary.end,
    ] and lengths.tolist() == [1, len(expected_ids) + 1]


def test_frequent_words_use_cached_token_ids(model, monkeypatch):
    words = pa.array(["unheard-of", "the", "日本語", "a", "the"]).dictionary_encode()
    offsets = np.array([0, 2, 2, 5])
    expected = model.subwords.encode(words, offsets)
    tokenized_words = []
    original_spell = SubwordVocabulary.spell
    monkeypatch.setattr(
        SubwordVocabulary,
        "spell",
        lambda self, batch: tokenized_words.extend(batch.to_pylist())
        or original_spell(self, batch),
    )
    cached_ids = lm_scoring._WordIndex(model.counts.frequent).find(words.dictionary)[
        "ids"
    ]
    assert all(
        map(np.array_equal, model.subwords.encode(words, offsets, cached_ids), expected)
    )
    assert tokenized_words == ["unheard-of", "日本語"]


def test_hash_collisions_do_not_cause_false_matches(monkeypatch):
    monkeypatch.setattr(
        lm_scoring.Words, "hashes", lambda self: np.zeros(len(self.values), np.uint64)
    )
    index = lm_scoring._WordIndex(
        pa.record_batch({"word": ["cat", "dog"], "n": [7, 9]})
    )
    assert index.find(pa.array(["bird", "cat", "dog"]))["n"].to_pylist() == [
        None,
        7,
        None,
    ]


@pytest.mark.parametrize(("held_bytes", "times"), [(1 << 20, 1), (1, 3)])
def test_partial_word_counts_flush_at_memory_limit(monkeypatch, held_bytes, times):
    monkeypatch.setattr(lm_scoring, "COUNTED_BYTES", held_bytes)
    partial_counts = lm_scoring._partial_word_counts(
        [pa.record_batch({"text": ["a b A", ""]})] * 3
    )
    actual = [
        (row["word"], row["n"]) for batch in partial_counts for row in batch.to_pylist()
    ]
    assert (
        actual
        == [("a", 6 // times), ("b", 3 // times), (lm_scoring.END, 6 // times)] * times
    )


def test_baseline_matches_smoothed_unigram_on_edge_case_rows(frame, model):
    counts = Counter(
        token
        for _, text in TRAINING_ROWS
        for token in [*tokenize_lowercase(text), None]
    )
    rows = [
        (1, "The CAT rare Été ÉtÉ unseen"),
        (2, None),
        (2, None),
        (None, " \n"),
        (3, "x" * 300),
    ]
    rows += [(4, "a dog b " * 250_000), (5, "oneword" * 100_000)]
    expected = []
    for doc_id, text in rows:
        doc_counts = Counter([*tokenize_lowercase(text), None])
        probabilities = {
            token: (counts[token] + 0.1) / (counts.total() + 0.1 * (len(counts) + 1))
            for token in doc_counts
        }
        base_score = sum(
            n * math.log10(probabilities[token]) for token, n in doc_counts.items()
        )
        expected.append(
            (
                doc_id,
                doc_counts.total(),
                sum(n for token, n in doc_counts.items() if counts[token]),
                base_score,
            )
        )
    actual = score_texts(
        add_conflicting_columns(frame(rows, DOC_SCHEMA), "row rare n score"), model
    ).collect()
    assert_rows([row[:4] for row in actual], expected)
    assert model.counts.total == counts.total() and 0 < len(model.counts.frequent) <= 5
    assert all(-math.inf < row.score < 0 for row in actual)


def test_held_out_text_scores_above_baseline_and_shuffled_text(frame, model):
    words = " ".join(random.Random(999).choices(SENTENCES, k=12)).split()
    rows = [
        (1, " ".join(words)),
        (2, " ".join(random.Random(0).sample(words, len(words)))),
    ]
    fluent, shuffled = (
        score_texts(frame(rows, DOC_SCHEMA), model).orderBy("doc_id").collect()
    )
    assert fluent.base_score == pytest.approx(shuffled.base_score)
    assert fluent.score > fluent.base_score / 2 > shuffled.score


def test_warmup_improves_held_out_scores(frame, rank_file):
    held_out_df = frame(
        [(1, " ".join(random.Random(999).choices(SENTENCES, k=40)))], DOC_SCHEMA
    )

    def train_and_score(passes: int) -> float:
        model = train_language_model(
            frame(TRAINING_ROWS, DOC_SCHEMA), rank_file, warmup_passes=passes
        )
        return score_texts(held_out_df, model).first().score

    assert train_and_score(6) > train_and_score(1)


def test_weights_are_independent_of_partitioning(frame, configured, model, rank_file):
    with configured({"spark.sql.shuffle.partitions": "3"}):
        retrained_model = train_language_model(
            frame(TRAINING_ROWS[::-1], DOC_SCHEMA).repartition(2), rank_file, **SETTINGS
        )
    assert (retrained_model.network.weights == model.network.weights).all()


def test_handles_empty_input(frame, model, rank_file):
    assert score_texts(frame([], DOC_SCHEMA), model).isEmpty()
    uniform_model = train_language_model(frame([], DOC_SCHEMA), rank_file)
    row = score_texts(frame([(1, "the")], DOC_SCHEMA), uniform_model).first()
    assert (row.n_tokens, row.n_known, row.base_score) == (2, 0, 0)
    assert row.score == pytest.approx(
        -2 * math.log10(len(uniform_model.subwords)), rel=1e-5
    )
