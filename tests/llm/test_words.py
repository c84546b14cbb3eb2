"""Tokenization and hashing match pure-Python reference implementations."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from caseloom.llm.arrays import iter_text_slices
from caseloom.llm.words import Words, hash_ngrams, sliding_window_reduce
from tests.llm.texts import tokenize

TEXTS_STRATEGY = st.lists(
    st.text("ab\0é\U0001f600 \t\n\x0b\x0c\r\x1c\xa0", max_size=40),
    min_size=1,
    max_size=6,
)
SIMILAR_WORD_STRATEGY = st.sampled_from(
    ["a", "a\0", "b", "x" * 8, "x" * 9, "x" * 8 + "y" * 8, "y" * 8 + "x" * 8]
)


@settings(deadline=None)
@given(TEXTS_STRATEGY)
def test_words_are_split_on_ascii_whitespace_only(texts):
    words = Words.of(pa.array(["skipped", *texts])[1:])
    result = [
        words.values[start:stop].to_pylist()
        for start, stop in zip(words.offsets, words.offsets[1:])
    ]
    assert result == [tokenize(text) for text in texts]


@settings(deadline=None)
@given(st.lists(SIMILAR_WORD_STRATEGY), st.integers(1, 7))
def test_hashes_are_equal_iff_ngrams_are_equal(words, width):
    hashes = hash_ngrams(Words.of(pa.array([" ".join(words)])).hashes(), width).tolist()
    ngrams = [
        tuple(words[start : start + width]) for start in range(len(words) - width + 1)
    ]
    assert (
        len(set(hashes))
        == len(set(ngrams))
        == len(set(zip(hashes, ngrams, strict=True)))
    )


@settings(deadline=None)
@given(st.lists(st.integers(0, 99)), st.integers(1, 9))
def test_sliding_window_minimum(values, width):
    expected = [
        min(values[start : start + width]) for start in range(len(values) - width + 1)
    ]
    assert (
        sliding_window_reduce(np.array(values), width, np.minimum).tolist() == expected
    )


def test_slices_cover_all_texts_without_splitting_them():
    texts = pa.array(["aa", "bb", "c" * 50, "", "dd"])
    assert list(iter_text_slices(texts, size=4)) == [
        slice(0, 2),
        slice(2, 3),
        slice(3, 5),
    ]
