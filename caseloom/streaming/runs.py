"""Helpers for reading file streams and starting checkpointed streaming queries."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from caseloom.conventions import CASE_ID_COL
from caseloom.operators.columns import cast_by_convention
from caseloom.sinks.tables import KeyedTable

# Use RocksDB with changelog checkpointing to keep state on local disk, off the heap. Session settings take precedence.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class StreamRun:
    """A started streaming query and a ``read`` callable that returns its current output."""

    query: StreamingQuery
    read: Callable[[], DataFrame]

    def finish(self) -> DataFrame:
        """Wait for the query to terminate and return its stored output."""
        self.query.awaitTermination()
        return self.read()


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files with ``schema`` from a directory or glob, casting columns by naming convention."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # By default Spark skips a file whose timestamp is a week older than the newest it has seen.
    return cast_by_convention(reader.option("maxFileAge", "36500d").parquet(path))


def start(
    spark: SparkSession,
    writer: DataStreamWriter,
    output_dir: str,
    trigger_interval: str | None,
) -> StreamingQuery:
    """Start a query checkpointed under ``output_dir``, using ``availableNow`` if no ``trigger_interval`` is given."""
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    # A query copies the session config at startup, so the caller's config can be restored afterwards.
    unset_keys = [
        key for key in STATE_STORE_SETTINGS if spark.conf.get(key, None) is None
    ]
    for key in unset_keys:
        spark.conf.set(key, STATE_STORE_SETTINGS[key])
    try:
        return (
            writer.option("checkpointLocation", f"{output_dir}/checkpoint")
            .trigger(**trigger)
            .start()
        )
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def upsert_changes(
    changes_df: DataFrame,
    output_dir: str,
    trigger_interval: str | None,
    key_cols: Sequence[str] = (CASE_ID_COL,),
) -> StreamRun:
    """Upsert the changed rows of a streaming aggregation. Replaying a micro-batch is idempotent."""
    table = KeyedTable(changes_df.sparkSession, f"{output_dir}/table", key_cols)
    table.create_if_missing(changes_df)
    writer = changes_df.writeStream.outputMode("update").foreachBatch(
        lambda batch_df, _: table.upsert(batch_df)
    )
    return StreamRun(
        start(changes_df.sparkSession, writer, output_dir, trigger_interval), table.read
    )
