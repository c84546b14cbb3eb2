"""DataFrame helpers shared by the text operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, crc32, lit, pmod, xxhash64

from caseloom.sinks.workspace import new_scratch_path

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
MAX_BROADCAST_ROWS = 500_000
LONG_TEXT_SETTINGS = {
    # The JVM and Python each hold several off-heap copies of a batch.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(4 << 20),
    # A scan buffers all texts in a batch in a single array, which grows by doubling.
    "spark.sql.parquet.columnarReaderBatchSize": "128",
    # On mounted file systems, each thread that performs a vectored read retains a native buffer of that size.
    "parquet.hadoop.vectored.io.enabled": "false",
}


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit(""))


def configure_small_batches(docs_df: DataFrame) -> DataFrame:
    """Configure the DataFrame's session to use small batches for Parquet reads and Arrow transfers.

    Spark's defaults suit short rows; with long texts they use hundreds of megabytes per core. Each entry
    in ``LONG_TEXT_SETTINGS`` is applied unless already set on the session. None of them affects results.
    """
    conf = docs_df.sparkSession.conf
    for key, value in LONG_TEXT_SETTINGS.items():
        if (
            conf.get(key, None) is None
            and conf.get(f"spark.hadoop.{key}", None) is None
        ):
            conf.set(key, value)
    return docs_df


def select_id_and_text(docs_df: DataFrame) -> DataFrame:
    """Select the columns passed to Python workers: ``doc_id`` as a long and a non-null ``text``."""
    return configure_small_batches(docs_df).select(
        col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text")
    )


def is_in_fold(fold: int, folds: int) -> Column:
    """Return whether the CRC-32 of ``doc_id`` as a string, modulo ``folds``, equals ``fold``. False for null IDs."""
    return (crc32(col("doc_id").cast("string")) % folds).eqNullSafe(fold)


def stored(frame: DataFrame, purpose: str) -> DataFrame:
    """Write a DataFrame to shared storage and read it back, so it survives executor loss and has a known size."""
    path = new_scratch_path(frame.sparkSession, purpose)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a narrow, materialized DataFrame if it has few rows; larger ones use a shuffle join."""
    return broadcast(df) if df.count() <= MAX_BROADCAST_ROWS else df


def aggregate_for_skewed_join(
    df: DataFrame, key: str, *aggregates: Column
) -> DataFrame:
    """Aggregate by ``key`` so the result can be joined back to data with a skewed join key.

    The key is emitted as an aggregate instead of the grouping column, forcing the join to reshuffle the
    result. Adaptive query execution can only split a skewed partition when both join inputs are shuffled.
    """
    return (
        df.groupBy(col(key).alias("_group"))
        .agg(F.max(key).alias(key), *aggregates)
        .drop("_group")
    )


def bounded_sample(df: DataFrame, limit: int) -> DataFrame:
    """Sample at most ``limit`` rows into one partition, selected and ordered by row hash.

    A map-side filter keeps roughly ``limit`` rows, so the shuffle size does not grow with the input.
    """
    row_hash = xxhash64(*df.columns)
    return (
        df.filter(pmod(row_hash, lit(max(df.count(), 1))) < limit)
        .orderBy(row_hash)
        .limit(limit)
    )
