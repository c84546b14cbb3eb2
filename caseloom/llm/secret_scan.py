"""Secret scanning: a high-recall regex extracts candidates, and a random forest filters out false positives.

Candidate and feature extraction use DataFrame functions and the model uses MLlib, so no Python runs on executors.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    arrays_zip,
    coalesce,
    col,
    concat,
    desc,
    explode,
    expr,
    greatest,
    least,
    left,
    lit,
    lower,
    posexplode_outer,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    reverse,
    right,
    size,
    split,
    transform,
    xxhash64,
)

from caseloom.llm.corpus import bounded_sample, stored, text_or_empty

CANDIDATE_PATTERN = "|".join(
    [
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[\w+/=\s]*+",
        # A long token containing a digit or a lowercase-to-uppercase transition, plus dot-separated segments.
        r"(?<![\w+/-])(?=[\w+/-]{16})(?=[\w+/-]*?(?:\d|[a-z][A-Z]))[\w+/-]++(?:\.[\w+/-]{16,}+){0,4}={0,2}",
        # Quoted assignment values, unquoted assignment values, and passwords in URLs.
        r"""(?<=["'])(?<=[=:]\s?["'])[^\s"']{6,}+(?=["'])""",
        r"""(?<=\w=)[^\s"'&;,=]{8,}+""",
        r"(?<=:)(?<=://[\w.-]{1,64}:)[^\s@/]{4,}+(?=@)",
    ]
)
# Every text with a candidate matches this much cheaper pattern.
CANDIDATE_PREFILTER_PATTERN = "[0-9=:-]|[a-z][A-Z]"
CONTEXT_CHARS = 60

# Words that are common in identifiers and placeholders, and rare in random strings.
DICTIONARY = tuple(
    "abstract access account admin api application array auth base buffer build builder cache change changeme class "
    "client config connection content context controller create data default delete demo dummy element enter error "
    "event example factory fake field file filter format handler header here http image index input insert item key "
    "list local main manager message method model module name node none null number object output password path "
    "placeholder private provider public query read redacted release replace request response result sample secret "
    "server service session source string table test text token type update user value version view write your".split()
)


@dataclass(frozen=True)
class SecretFilter:
    """A fitted random forest, with the dictionary and context words used to build its features."""

    forest: RandomForestClassificationModel
    dictionary: Sequence[str]
    context_words: Sequence[str]

    def score(self, candidates: DataFrame) -> DataFrame:
        """Add the ``probability`` that each candidate is a secret."""
        features = candidates.withColumn(
            "_features", _build_feature_vector(self.dictionary, self.context_words)
        )
        scored = self.forest.transform(features).withColumn(
            "probability", vector_to_array("_votes")[1]
        )
        return scored.drop("_features", "_votes")


def find_candidates(docs: DataFrame) -> DataFrame:
    """Extract candidate secrets from rows with ``doc_id``, ``path`` and ``text``.

    Each candidate has the source row's id and path, a zero-based ``start`` offset in code points, its
    ``value``, and ``before`` and ``after`` context, truncated at adjacent candidates. Duplicate rows are
    reported once.
    """
    texts = docs.select(
        "doc_id",
        col("path").cast("string").alias("path"),
        text_or_empty().alias("text"),
    )
    split_texts = texts.filter(
        col("text").rlike(CANDIDATE_PREFILTER_PATTERN)
    ).withColumns(
        {
            "value": regexp_extract_all("text", lit(CANDIDATE_PATTERN), 0),
            "gaps": split("text", CANDIDATE_PATTERN),
        }
    )
    leading, trailing = (
        F.slice("gaps", start_index, size("value")) for start_index in (1, 2)
    )
    zipped = arrays_zip("value", leading.alias("leading"), trailing.alias("trailing"))
    exploded = split_texts.select(
        "doc_id", "path", xxhash64("text").alias("version"), posexplode_outer(zipped)
    )
    matches = exploded.filter("pos IS NOT NULL").select(
        *exploded.columns[:-1],
        "col.value",
        (F.length("col.leading") + F.length("col.value")).alias("advance"),
        right("col.leading", lit(CONTEXT_CHARS)).alias("before"),
        left("col.trailing", lit(CONTEXT_CHARS)).alias("after"),
    )
    end = F.sum("advance").over(
        Window.partitionBy("doc_id", "path", "version").orderBy("pos")
    )
    start = (end - F.length("value")).alias("start")
    return matches.distinct().select(
        "doc_id", "path", start, "value", "before", "after"
    )


def train_secret_filter(
    findings: DataFrame,
    dictionary: Sequence[str] = DICTIONARY,
    max_findings: int = 50_000,
    n_context_words: int = 96,
    n_trees: int = 40,
    seed: int = 0,
) -> SecretFilter:
    """Fit a random forest on at most ``max_findings`` candidates labelled by a boolean ``is_secret`` column.

    Features are a candidate's length, character transitions, character class ratios and ``dictionary``
    coverage, plus indicators for the most common words in the path and surrounding context. Findings with
    a null label or value are skipped, and the training sample must contain both classes.
    """
    labelled = findings.select(
        "value",
        "before",
        "after",
        "path",
        col("is_secret").cast("double").alias("label"),
    )
    sample = stored(
        bounded_sample(labelled.dropna(subset=["value", "label"]), max_findings),
        "findings",
    ).coalesce(1)
    if sample.select("label").distinct().count() < 2:
        raise ValueError("training needs both true and false findings")
    word_counts = (
        sample.select(explode(_extract_context_words()).alias("word"))
        .groupBy("word")
        .count()
    )
    context_words = [
        row["word"]
        for row in word_counts.orderBy(desc("count"), "word").take(n_context_words)
    ]
    classifier = RandomForestClassifier(
        numTrees=n_trees, maxDepth=10, featureSubsetStrategy="onethird", seed=seed
    )
    classifier.setFeaturesCol("_features").setProbabilityCol("_votes")
    forest = classifier.fit(
        sample.select(
            "label", _build_feature_vector(dictionary, context_words).alias("_features")
        )
    )
    return SecretFilter(
        forest.setRawPredictionCol("").setPredictionCol(""), dictionary, context_words
    )


def scan_secrets(
    docs: DataFrame, secret_filter: SecretFilter, threshold: float = 0.5
) -> DataFrame:
    """Scan the full text of each document and return one row per detected secret.

    Output columns are ``doc_id``, ``path``, ``start``, ``length``, ``probability`` and ``preview``. The
    preview reveals at most a quarter of a secret. The threshold is inclusive. Null or empty texts and
    empty input produce no rows; id and path may be null. Duplicate rows are reported once.
    """
    scored = secret_filter.score(find_candidates(docs)).withColumn(
        "length", F.length("value").cast("long")
    )
    preview = concat(
        left("value", least(expr("length DIV 4"), lit(4)).cast("int")), lit("…")
    )
    # Filter via explode: a plain filter would be pushed below the projection and evaluate the model twice.
    thresholded = explode(
        F.filter(array("probability"), lambda probability: probability >= threshold)
    )
    return scored.select(
        "doc_id",
        "path",
        "start",
        "length",
        thresholded.alias("probability"),
        preview.alias("preview"),
    )


def _build_feature_vector(
    dictionary: Sequence[str], context_words: Sequence[str]
) -> Column:
    value = col("value")
    length = greatest(F.length(value), lit(1))

    def compute_coverage(pattern: str, text: Column = value) -> Column:
        return 1 - F.length(regexp_replace(text, pattern, "")) / length

    bigrams = regexp_extract_all(value, lit("(?s)(?=(..))"), 1)
    char_deltas = transform(
        bigrams, lambda bigram: F.abs(F.ascii(bigram) - F.ascii(right(bigram, lit(1))))
    )
    transition_features = [
        regexp_count(value, lit("[a-z]+|[A-Z]+|[0-9]+|[^a-zA-Z0-9]+")) / length,
        size(array_distinct(bigrams)) / length,
        size(F.filter(char_deltas, lambda delta: delta <= 1)) / length,
    ]
    char_class_ratios = [
        compute_coverage(f"[{char_class}]")
        for char_class in ("0-9", "A-Z", "0-9a-fA-F", "^a-zA-Z0-9")
    ]
    longest_first = sorted(dictionary, key=lambda word: (-len(word), word))
    dictionary_coverage = compute_coverage(
        "|".join(rf"\Q{word.lower()}\E" for word in longest_first), lower(value)
    )
    value_features = array(
        length.cast("double"),
        *transition_features,
        *char_class_ratios,
        dictionary_coverage,
    )

    def encode_multi_hot(words: Column) -> Column:
        return array(*(array_contains(words, word) for word in context_words)).cast(
            "array<double>"
        )

    # Pass the context as a lambda argument so that it is tokenized once rather than once per indicator.
    return array_to_vector(
        concat(
            value_features,
            transform(array(_extract_context_words()), encode_multi_hot)[0],
        )
    )


def _extract_context_words() -> Column:
    """Extract the words in the path, the two before the candidate and the one after it, prefixed by location."""

    def tokenize_with_prefix(prefix: str, text: Column) -> Column:
        words = regexp_extract_all(
            coalesce(text, lit("")), lit("[A-Z]?[a-z]+|[A-Z]+"), 0
        )
        return transform(words, lambda word: concat(lit(f"{prefix}:"), lower(word)))

    before = F.slice(reverse(tokenize_with_prefix("before", col("before"))), 1, 2)
    after = F.slice(tokenize_with_prefix("after", col("after")), 1, 1)
    return array_distinct(
        concat(tokenize_with_prefix("path", col("path")), before, after)
    )
