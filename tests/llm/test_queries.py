"""Tests for the predefined text queries against the sample tables."""

import html
import math
import re
from collections import Counter
from zlib import crc32

from caseloom.llm import queries, queries_sql
from tests.helpers import assert_matches_sql, assert_rows, sql_rows
from tests.llm.texts import tokenize_lowercase


def test_exact_duplicate_groups(spark, data_dir):
    assert_matches_sql(
        queries.exact_duplicate_groups(spark, data_dir),
        queries_sql.EXACT_DUPLICATE_GROUPS,
        data_dir,
    )


def test_repeated_passages(spark, data_dir):
    assert_matches_sql(
        queries.repeated_passages(spark, data_dir),
        queries_sql.REPEATED_PASSAGES,
        data_dir,
    )


def test_near_duplicates(spark, data_dir):
    assert_matches_sql(
        queries.near_duplicates(spark, data_dir),
        queries_sql.NEAR_DUPLICATE_CLUSTERS,
        data_dir,
    )


def test_source_mix_meets_per_source_targets(spark, data_dir):
    rows = queries.source_mix(spark, data_dir).collect()
    assert len(rows) == sql_rows("SELECT count(*) FROM documents", data_dir)[0][0]
    assert all(row.taken <= 2 * row.size for row in rows)
    for source, target in {(row.source, row.target) for row in rows}:
        assert (
            abs(sum(row.taken for row in rows if row.source == source) - target) <= 0.5
        )


def test_page_texts_extracts_article_content(spark, data_dir):
    expected = []
    for page_id, url, page_html in sql_rows(
        "SELECT page_id, url, html FROM pages", data_dir
    ):
        article = re.search("(?s)<article>(.*)</article>", page_html)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page_id, url, text, len(text)))
    assert_rows(queries.page_texts(spark, data_dir), expected)


def test_benchmark_leaks_flags_verbatim_matches(spark, data_dir):
    rows = queries.benchmark_leaks(spark, data_dir).filter("contaminated").collect()
    matches = [(row.doc_id, leak.item_id) for row in rows for leak in row.leaks]
    assert matches
    assert_rows(matches, sql_rows(queries_sql.VERBATIM_BENCHMARK_MATCHES, data_dir))


def test_language_prediction_is_accurate_on_held_out_docs(spark, data_dir):
    languages = dict(sql_rows("SELECT doc_id, lang FROM documents", data_dir))
    rows = queries.predicted_languages(spark, data_dir).filter("held_out").collect()
    assert 0.2 < len(rows) / len(languages) < 0.3
    assert (
        sum(row.lang_pred == languages[row.doc_id] for row in rows) / len(rows) > 0.97
    )


def test_language_model_has_exact_unigram_baseline_and_generalizes_to_held_out_docs(
    spark, data_dir
):
    tokens = {
        doc_id: [*tokenize_lowercase(text), None]
        for doc_id, text, *_ in sql_rows("FROM documents", data_dir)
    }
    held_out_ids = {
        doc_id for doc_id in tokens if crc32(str(doc_id).encode()) % 10 == 0
    }
    counts = Counter(
        token for doc_id in tokens.keys() - held_out_ids for token in tokens[doc_id]
    )
    total, expected = counts.total(), []
    for doc_id, doc_tokens in tokens.items():
        base_score = sum(
            math.log10((counts[token] + 0.1) / (total + 0.1 * (len(counts) + 1)))
            for token in doc_tokens
        )
        expected.append(
            (
                doc_id,
                doc_id in held_out_ids,
                len(doc_tokens),
                sum(token in counts for token in doc_tokens),
                total,
                base_score,
            )
        )
    rows = queries.language_model_scores(spark, data_dir).collect()
    assert_rows([row[:6] for row in rows], expected)
    # Allow a margin: the network predicts each word's spelling, whereas the baseline uses one probability for OOV words.
    held_out_rows = [row for row in rows if row.held_out]
    assert sum(row.score for row in held_out_rows) > 1.15 * sum(
        row.base_score for row in held_out_rows
    )
