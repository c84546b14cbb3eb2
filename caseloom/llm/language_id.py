"""Language identification with hyperdimensional profiles (Joshi, Halseth and Kanerva, 2016).

Each letter maps to a random +1/-1 vector. A trigram is encoded by rotating its first letter's vector
twice and its second once, then multiplying all three element-wise (binding). A text's profile is the
sum of its trigram vectors (bundling), and a language's prototype is the sum of its texts' profiles.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, posexplode

from caseloom.llm.arrays import (
    mix64,
    get_parent_indices,
    find_run_offsets,
    iter_text_chunks,
    iter_text_slices,
)
from caseloom.llm.corpus import configure_small_batches, text_or_empty

UNDETERMINED = "und"
MAX_LANGUAGES = 1000
TRIGRAM_BATCH_SIZE = 512


@dataclass(frozen=True)
class TrigramEncoder:
    """Encodes texts as trigram profiles. Letter vectors are derived from code points, so any script is supported."""

    dimensions: int = 2048
    seed: int = 0

    def bundle(self, texts: list[str], groups: np.ndarray) -> np.ndarray:
        """Return one profile per group of texts. Each distinct trigram is encoded once and weighted by its counts."""
        n_groups = int(groups.max()) + 1
        alphabet, codes = _encode_letters(f" {' '.join(texts)}  ")
        base = len(alphabet)
        codes = codes.astype(
            np.uint32 if base**3 * n_groups < 2**32 else np.int64, copy=False
        )
        group_ids = np.repeat(
            groups.astype(codes.dtype), [len(text) + 1 for text in texts]
        )
        keys = (
            (codes[:-2] * base + codes[1:-1]) * base + codes[2:]
        ) * n_groups + group_ids
        # Keep only trigrams with a letter in the middle, so that none spans two words.
        keys, counts = np.unique(keys[codes[1:-1] > 0], return_counts=True)
        trigrams, group_ids = np.divmod(keys, n_groups)
        offsets = find_run_offsets(trigrams)

        vectors = self.letter_vectors(alphabet)
        rotated_twice = np.roll(vectors, 2, axis=1)
        rotated_once = np.roll(vectors, 1, axis=1)
        profiles = np.zeros((n_groups, self.dimensions), np.float32)
        for start in range(0, len(offsets) - 1, TRIGRAM_BATCH_SIZE):
            batch_offsets = offsets[start : start + TRIGRAM_BATCH_SIZE + 1]
            entries = slice(batch_offsets[0], batch_offsets[-1])
            weights = np.zeros((n_groups, len(batch_offsets) - 1), np.float32)
            weights[group_ids[entries], get_parent_indices(np.diff(batch_offsets))] = (
                counts[entries]
            )
            first, second, third = np.unravel_index(
                trigrams[batch_offsets[:-1]], (base, base, base)
            )
            profiles += weights @ (
                rotated_twice[first] * rotated_once[second] * vectors[third]
            ).astype(np.float32)
        return profiles

    def letter_vectors(self, code_points: np.ndarray) -> np.ndarray:
        """Return a pseudorandom +1/-1 vector for each code point."""
        hashes = mix64(
            mix64(code_points + (self.seed << 32))[:, None]
            + np.arange(-(-self.dimensions // 64), dtype=np.uint64)
        )
        return (
            np.unpackbits(hashes.view(np.uint8), axis=1, count=self.dimensions).view(
                np.int8
            )
            * 2
            - 1
        )


@dataclass(frozen=True)
class LanguageProfiles:
    """A fitted language classifier: the sorted language labels and their L2-normalized prototypes."""

    encoder: TrigramEncoder
    languages: list[str]
    prototypes: np.ndarray

    def predict(self, text: Column) -> Column:
        """Return a struct of ``lang_pred`` and ``score`` for a non-null text column."""

        @arrow_udf("lang_pred string, score double")
        def predict_language(texts: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [
                    self._nearest(texts[rows].to_pylist())
                    for rows in iter_text_slices(texts)
                ]
            )

        return predict_language(text)

    def _nearest(self, texts: list[str]) -> pa.Array:
        profiles = self.encoder.bundle(texts, np.arange(len(texts))).astype(np.float64)
        norms = np.linalg.norm(profiles, axis=1)
        label_indices = np.full(len(texts), len(self.languages))
        scores = np.zeros(len(texts))
        if self.languages:
            has_letters = norms > 0
            similarities = (
                (profiles @ self.prototypes.T)[has_letters] / norms[has_letters, None]
            ).round(9)
            label_indices[has_letters], scores[has_letters] = similarities.argmax(
                axis=1
            ), similarities.max(axis=1).clip(0, 1)
        labels = pa.array([*self.languages, UNDETERMINED]).take(label_indices)
        return pa.StructArray.from_arrays([labels, scores], ["lang_pred", "score"])


def fit_language_profiles(
    docs: DataFrame, encoder: TrigramEncoder = TrigramEncoder()
) -> LanguageProfiles:
    """Fit one prototype per ``lang`` by summing the profiles of each row's full ``text``.

    Rows with a null in either column, or with no letters, are ignored. Rows are not deduplicated.
    Integer sums make the result independent of partitioning. Raises ValueError above ``MAX_LANGUAGES`` labels.
    """
    labelled_df = docs.select(
        col("lang").cast("string").alias("lang"), text_or_empty().alias("text")
    ).dropna()
    if labelled_df.select("lang").distinct().count() > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} distinct values")
    partial_sums_df = configure_small_batches(labelled_df).mapInArrow(
        lambda batches: _sum_profiles_by_language(batches, encoder),
        "lang string, sums array<long>",
    )
    totals_df = (
        partial_sums_df.select("lang", posexplode("sums"))
        .groupBy("lang", "pos")
        .agg(F.sum("col").alias("total"))
    )
    table = totals_df.toArrow().sort_by([("lang", "ascending"), ("pos", "ascending")])
    sums = table["total"].to_numpy().reshape(-1, encoder.dimensions).astype(np.float64)
    return LanguageProfiles(
        encoder,
        table["lang"].unique().to_pylist(),
        sums / np.linalg.norm(sums, axis=1)[:, None],
    )


def identify_languages(docs: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Classify each row's full text, returning ``doc_id``, ``lang_pred`` and the cosine similarity as ``score``.

    Null texts and texts with no letters get ``und`` and 0, as do all texts if no language was fitted.
    Negative similarities are clipped to 0, and ties go to the language that sorts first. IDs are passed
    through, so they may be null or duplicated. Empty input returns an empty result.
    """
    prediction = profiles.predict(text_or_empty()).alias("nearest")
    return (
        configure_small_batches(docs)
        .select("doc_id", prediction)
        .select("doc_id", "nearest.*")
    )


def filter_by_language(
    docs: DataFrame,
    profiles: LanguageProfiles,
    wanted: Iterable[str] | None = None,
    min_score: float = 0.1,
) -> DataFrame:
    """Keep rows that :func:`identify_languages` assigns to a language in ``wanted`` (default: all fitted ones).

    Unrelated profiles have a cosine similarity of about ``dimensions ** -0.5``, so set ``min_score`` to a few
    times that. This drops texts that use other scripts, have no letters, or are too short to classify.
    """
    prediction = profiles.predict(text_or_empty())
    languages = list(profiles.languages if wanted is None else wanted)
    return configure_small_batches(docs).filter(
        prediction["lang_pred"].isin(languages) & (prediction["score"] >= min_score)
    )


def _encode_letters(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the text's lowercase alphabet and each character's index into it. Non-letters map to index 0."""
    code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    unique_code_points = np.flatnonzero(np.bincount(code_points))
    lowercased = [
        ord(char.lower()[0]) if char.isalpha() else 0
        for char in map(chr, unique_code_points)
    ]
    alphabet, indices = np.unique(lowercased, return_inverse=True)
    lookup = np.zeros(unique_code_points[-1] + 1, np.uint32)
    lookup[unique_code_points] = indices
    return alphabet, lookup.take(code_points)


def _sum_profiles_by_language(
    batches: Iterable[pa.RecordBatch], encoder: TrigramEncoder
) -> Iterator[pa.RecordBatch]:
    sums = defaultdict(lambda: np.zeros(encoder.dimensions, np.int64))
    for chunk in iter_text_chunks(batches):
        labels = chunk["lang"].dictionary_encode()
        profiles = encoder.bundle(chunk["text"].to_pylist(), labels.indices.to_numpy())
        for language, profile in zip(labels.dictionary.to_pylist(), profiles):
            if profile.any():
                sums[language] += profile.astype(np.int64)
    if sums:
        yield pa.record_batch({"lang": list(sums), "sums": list(sums.values())})
