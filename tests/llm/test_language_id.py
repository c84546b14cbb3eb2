"""Tests for trigram language profiles and language identification, including edge cases."""

import re

import numpy as np
import pytest

from caseloom.frames import local_frame
from caseloom.llm.language_id import (
    TrigramEncoder,
    identify_languages,
    filter_by_language,
    fit_language_profiles,
)
from tests.helpers import assert_rows
from tests.llm.texts import DOC_SCHEMA, generate_words, add_conflicting_columns

LABELLED_SCHEMA = "text string, lang string"
ENGLISH = "the weather in the north is rather cold and the nights there are long"
GERMAN = "das Wetter im Norden ist ziemlich kalt und die Nächte sind dort lang"
GREEK = "ο καιρός στον βορρά είναι αρκετά κρύος και οι νύχτες είναι μεγάλες"
TRAINING_ROWS = [
    *[(ENGLISH, "en")] * 2,
    (GERMAN, "de"),
    (GERMAN, "tie"),
    (GREEK, None),
    (None, "fr"),
    ("12", "es"),
]


@pytest.fixture(scope="module")
def profiles(spark):
    return fit_language_profiles(
        add_conflicting_columns(
            local_frame(spark, TRAINING_ROWS, LABELLED_SCHEMA), "sums pos col total"
        )
    )


def test_profile_equals_sum_of_trigram_vectors():
    encoder = TrigramEncoder(dimensions=100)
    texts = ["Abc, a É9b", "", "日本語 " + " ".join(generate_words(0, 300))]
    for text, profile in zip(texts, encoder.bundle(texts, np.arange(3))):
        expected = np.zeros(100)
        for word in re.findall(r"[^\W\d_]+", text.lower()):
            vectors = encoder.letter_vectors(np.array([0, *map(ord, word), 0]))
            expected += (
                np.roll(vectors[:-2], 2, axis=1)
                * np.roll(vectors[1:-1], 1, axis=1)
                * vectors[2:]
            ).sum(axis=0)
        assert profile.tolist() == expected.tolist()


def test_handles_edge_case_rows(frame, profiles):
    rows = [
        (1, "THE NIGHTS ARE COLD"),
        (2, "die Nächte sind kalt"),
        (3, None),
        (4, ""),
        (5, "1 + ²"),
        (None, ENGLISH),
    ]
    rows += [(6, f"{GERMAN} " * 9 + f"{ENGLISH} " * 30_000), (3, None)]
    actual = identify_languages(
        add_conflicting_columns(
            frame(rows, DOC_SCHEMA), "lang score nearest lang_pred"
        ),
        profiles,
    ).collect()
    assert profiles.languages == ["de", "en", "tie"]
    assert [row.lang_pred for row in actual] == [
        "en",
        "de",
        "und",
        "und",
        "und",
        "en",
        "en",
        "und",
    ]
    assert all(
        (row.score == 0) == (row.lang_pred == "und") and row.score <= 1
        for row in actual
    )


def test_filtering_rejects_other_scripts_and_unwanted_languages(frame, profiles):
    docs = add_conflicting_columns(
        frame(
            [(1, ENGLISH), (2, GERMAN), (3, GREEK), (4, None), (5, "1 2")], DOC_SCHEMA
        ),
        "score",
    )
    assert_rows(
        filter_by_language(docs, profiles),
        [(1, ENGLISH, "clash"), (2, GERMAN, "clash")],
    )
    assert_rows(
        filter_by_language(docs, profiles, wanted=["de"]), [(2, GERMAN, "clash")]
    )


def test_prototypes_are_independent_of_partitioning(frame, profiles):
    assert (
        fit_language_profiles(
            frame(TRAINING_ROWS, LABELLED_SCHEMA).coalesce(1)
        ).prototypes
        == profiles.prototypes
    ).all()


def test_handles_empty_input(frame, profiles):
    assert identify_languages(frame([], DOC_SCHEMA), profiles).isEmpty()
    empty_profiles = fit_language_profiles(frame([], LABELLED_SCHEMA))
    assert_rows(
        identify_languages(frame([(1, ENGLISH)], DOC_SCHEMA), empty_profiles),
        [(1, "und", 0.0)],
    )
