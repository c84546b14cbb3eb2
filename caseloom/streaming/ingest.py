"""Streaming jobs that deduplicate incoming records and join cases to their replies."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from caseloom.conventions import CASE_ID_COL, ORDINAL_COLS
from caseloom.functions.sql import quote
from caseloom.operators.joins import resolve_joined_names
from caseloom.streaming.runs import StreamRun, start, upsert_changes


def ingest_records(
    records: DataFrame,
    output_dir: str,
    every: str | None = None,
    many_copies: bool = False,
) -> StreamRun:
    """Append each record to a Parquet table exactly once, even with duplicate or late deliveries.

    Records are deduplicated by case ID and record ordinals; only these keys are kept in state. Set
    ``many_copies`` for a feed with heavily duplicated keys, at the cost of an extra pass through Python.
    """
    spark = records.sparkSession
    path = f"{output_dir}/table"
    key_columns = [
        column for column in (CASE_ID_COL, *ORDINAL_COLS) if column in records.columns
    ]
    input_df = (
        _deduplicate_within_batches(records, key_columns) if many_copies else records
    )
    writer = (
        input_df.dropDuplicates(key_columns)
        .writeStream.format("parquet")
        .option("path", path)
    )
    return StreamRun(
        start(spark, writer, output_dir, every),
        lambda: spark.read.schema(records.schema).parquet(path),
    )


def match_replies(
    cases: DataFrame, replies: DataFrame, output_dir: str, every: str | None = None
) -> StreamRun:
    """Maintain one row per case, left-joined to its reply, which may arrive before it, after it or never.

    Spark's stream-stream outer join requires a watermark, which would drop late replies. Unioning
    both streams and aggregating by case needs no watermark and emits each case immediately.
    """
    case_columns = cases.drop(CASE_ID_COL).columns
    reply_columns = replies.drop(CASE_ID_COL).columns
    case_structs = cases.select(
        CASE_ID_COL, struct(*map(quote, case_columns)).alias("own")
    )
    reply_structs = replies.select(
        CASE_ID_COL, struct(*map(quote, reply_columns)).alias("reply")
    )
    aggregated_df = (
        case_structs.unionByName(reply_structs, allowMissingColumns=True)
        .groupBy(CASE_ID_COL)
        .agg(F.max("own").alias("own"), F.max("reply").alias("reply"))
    )
    reply_aliases = resolve_joined_names(
        [*cases.columns, "has_reply"], reply_columns, "replies"
    )
    joined_df = aggregated_df.filter("own IS NOT NULL").selectExpr(
        CASE_ID_COL,
        "own.*",
        "reply IS NOT NULL AS has_reply",
        *[
            f"reply.{quote(column)} AS {quote(alias)}"
            for column, alias in zip(reply_columns, reply_aliases)
        ],
    )
    return upsert_changes(joined_df, output_dir, every)


def _deduplicate_within_batches(
    records: DataFrame, key_columns: list[str]
) -> DataFrame:
    """Drop duplicates within each Arrow batch, keeping the first row per key.

    Streaming deduplication does no partial aggregation before its shuffle, so every copy of a record
    repeated by a faulty feed would otherwise go to the same task and cause skew.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed_keys = pa.table(batch.select(key_columns)).append_column(
                "row", pa.array(range(len(batch)), pa.int64())
            )
            yield batch.take(
                indexed_keys.group_by(key_columns)
                .aggregate([("row", "min")])["row_min"]
                .combine_chunks()
            )

    return records.mapInArrow(deduplicate_batches, records.schema)
