"""Tests that long-text session defaults are applied without overriding user settings."""

from caseloom.llm.corpus import LONG_TEXT_SETTINGS, configure_small_batches


def test_applies_long_text_settings_to_new_session(spark):
    session = spark.newSession()
    configure_small_batches(session.range(1))
    assert {
        key: session.conf.get(key) for key in LONG_TEXT_SETTINGS
    } == LONG_TEXT_SETTINGS


def test_preserves_existing_session_settings(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.parquet.columnarReaderBatchSize", "999")
    session.conf.set("spark.hadoop.parquet.hadoop.vectored.io.enabled", "true")
    configure_small_batches(session.range(1))
    assert session.conf.get("spark.sql.parquet.columnarReaderBatchSize") == "999"
    assert session.conf.get("parquet.hadoop.vectored.io.enabled", None) is None
