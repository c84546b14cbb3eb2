"""Build training blocks from raw documents: filter by language, deduplicate, decontaminate and mix.

Every stage takes ``(spark, docs, sf_dir)``. All but the last filter rows, preserve every input
column and return an empty result for empty input. Texts are never truncated.
"""

from pyspark.sql import DataFrame, SparkSession

from caseloom.llm.corpus import stored
from caseloom.llm.decontamination import drop_contaminated
from caseloom.llm.exact_dedup import drop_exact_duplicates
from caseloom.llm.language_id import filter_by_language, fit_language_profiles
from caseloom.llm.minhash import MinHash
from caseloom.llm.near_dedup import drop_near_duplicates
from caseloom.llm.queries import (
    read_benchmark_items,
    read_table,
    build_standard_mixture,
)


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that match a language profile fitted on the labelled rows.

    Texts that are null or have no letters are dropped. Rows with a null ``lang`` or ``doc_id`` are classified as usual.
    """
    return filter_by_language(docs, fit_language_profiles(docs))


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping one row with the smallest ID even if rows are identical. Null text counts as empty."""
    return drop_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest ID in each near-duplicate cluster. Rows with no words or a null ID are always kept."""
    return drop_near_duplicates(docs, MinHash(threshold=0.8, shingle_words=5))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that contain a benchmark item. Rows are checked independently, and null texts are kept."""
    return drop_contaminated(docs, read_benchmark_items(spark, sf_dir))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mix sources at their target weights into word blocks by shard and slot. All rows count; null is its own source."""
    return build_standard_mixture(docs).blocks()


STAGES = [
    ("language_id", language_id),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("decontaminate", decontaminate),
    ("mix", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
