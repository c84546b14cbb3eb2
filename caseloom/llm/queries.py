"""Predefined jobs over the standard text tables, each with the signature ``(spark, data_dir) -> DataFrame``."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, sha2, size

from caseloom.llm.corpus import is_in_fold
from caseloom.llm.decontamination import find_leaks
from caseloom.llm.exact_dedup import find_exact_duplicates
from caseloom.llm.html_extraction import extract_main_text, fit_block_classifier
from caseloom.llm.language_id import identify_languages, fit_language_profiles
from caseloom.llm.lm_scoring import score_texts, train_language_model
from caseloom.llm.minhash import MinHash
from caseloom.llm.mixing import MixRules, Mixture, mix_sources, cyclic_weights
from caseloom.llm.near_dedup import cluster_near_duplicates
from caseloom.llm.substring_dedup import remove_repeated_passages

RANK_FILE = "byte_bpe_multi_50k.tiktoken"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a standard Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the standard benchmark, using each item's text as the question and null as the answer."""
    items = read_table(spark, data_dir, "benchmark")
    return items.select(
        "item_id",
        col("text").alias("question"),
        lit(None).cast("string").alias("answer"),
    )


def build_standard_mixture(docs: DataFrame) -> Mixture:
    """Mix sources with cyclic weights 5, 2 and 1, targeting 150% of the word count and using each at most twice."""
    return mix_sources(
        docs, cyclic_weights([5, 2, 1]), MixRules(total_share=1.5, max_repeats=2)
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using five-word shingles and a Jaccard similarity threshold of 0.85."""
    return cluster_near_duplicates(
        read_table(spark, data_dir, "documents"), MinHash(threshold=0.85)
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words that :func:`build_standard_mixture` uses from each document."""
    return build_standard_mixture(read_table(spark, data_dir, "documents")).usage()


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50+ words found in earlier documents; return word counts and a hash of the remaining text."""
    deduplicated = remove_repeated_passages(
        read_table(spark, data_dir, "documents"), window=50
    )
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", sha2("kept_text", 256).alias("kept_sha256")
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, with its length in characters."""
    pages = read_table(spark, data_dir, "pages")
    return extract_main_text(pages, fit_block_classifier(pages)).withColumn(
        "n_chars", length("text").cast("long")
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag benchmark contamination in each document, with the count and list of leaked items."""
    leaks = find_leaks(
        read_table(spark, data_dir, "documents"), read_benchmark_items(spark, data_dir)
    )
    return leaks.select(
        "doc_id", "contaminated", size("leaks").cast("long").alias("n_leaks"), "leaks"
    )


def language_model_scores(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Compute each document's log10 probability under models trained on 90% of the documents.

    ``tokenizer_dir`` contains the vocabulary and defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    docs = read_table(spark, data_dir, "documents")
    is_held_out = is_in_fold(0, folds=10)
    rank_file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE)
    model = train_language_model(docs.filter(~is_held_out), rank_file)
    train_tokens = lit(model.counts.total).cast("long").alias("train_tokens")
    return score_texts(docs, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
        "n_subwords",
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with identical text, marking the one with the largest id in each group as kept."""
    return find_exact_duplicates(
        read_table(spark, data_dir, "documents"), keep="largest"
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using profiles trained on 75% of the documents."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = is_in_fold(2, folds=4)
    predictions = identify_languages(
        docs, fit_language_profiles(docs.filter(~is_held_out))
    )
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )
