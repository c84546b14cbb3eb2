"""Small helpers for combining, collecting and caching DataFrames."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor, wait
from contextlib import contextmanager
from typing import TypeVar
from uuid import uuid4

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Tables = Mapping[str, DataFrame]
T = TypeVar("T")
R = TypeVar("R")

# Approximate row limit for tasks that sort or count by key, since they hold all their rows in memory.
ROWS_PER_TASK = 1_000_000


def union_all(frames: Iterable[DataFrame], allow_missing: bool = False) -> DataFrame:
    """Union DataFrames by name, using a balanced tree to keep the query plan shallow."""
    frames = list(frames)
    if not frames:
        raise ValueError("there is nothing to union")
    if len(frames) == 1:
        return frames[0]
    middle = len(frames) // 2
    left_df = union_all(frames[:middle], allow_missing)
    right_df = union_all(frames[middle:], allow_missing)
    return left_df.unionByName(right_df, allowMissingColumns=allow_missing)


def union_table_reports(
    tables: Tables, report_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``report_fn`` to each table and union the results, adding a ``table_name`` column."""
    return union_all(
        report_fn(df).select(lit(name).alias("table_name"), "*")
        for name, df in tables.items()
    )


def local_frame(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame as a local relation, which has a known size and needs no Python worker."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def materialize_report(report_df: DataFrame) -> DataFrame:
    """Collect a report into a local DataFrame. Use only when its size depends on a schema, not on row counts."""
    return local_frame(report_df.sparkSession, report_df.collect(), report_df.schema)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def cached(*frames: DataFrame) -> Iterator[None]:
    """Persist DataFrames for the duration of a ``with`` block. Lost partitions are recomputed from lineage."""
    for df in frames:
        df.persist()
    try:
        yield
    finally:
        for df in frames:
            df.unpersist()


def run_concurrently(
    spark: SparkSession,
    action: Callable[[T], R],
    items: Iterable[T],
    max_workers: int = 16,
) -> list[R]:
    """Run independent Spark actions concurrently and return their results in input order."""
    items = list(items)
    if len(items) < 2 or max_workers < 2:
        return [action(item) for item in items]
    pool = ThreadPoolExecutor(min(max_workers, len(items)))
    try:
        # Each call gets its own copy of the caller's job group and scheduler pool.
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]
    finally:
        pool.shutdown(cancel_futures=True)


def iter_with_prefetch(
    spark: SparkSession, action: Callable[[T], R], items: Sequence[T], ahead: int = 0
) -> Iterator[R]:
    """Lazily yield the results of Spark actions, prefetching the next ``ahead`` in the background.

    Closing the iterator cancels its outstanding prefetch jobs without affecting other jobs.
    """
    if len(items) < 2 or not ahead:
        yield from map(action, items)
        return
    sc = spark.sparkContext
    job_tag = f"caseloom-{uuid4().hex}"
    futures = []

    def run_with_job_tag(item: T) -> R:
        sc.addJobTag(job_tag)
        return action(item)

    with ThreadPoolExecutor(ahead + 1) as pool:
        try:
            for index in range(len(items)):
                for item in items[len(futures) : index + ahead + 1]:
                    futures.append(
                        pool.submit(
                            inheritable_thread_target(spark)(run_with_job_tag), item
                        )
                    )
                yield futures[index].result()
        finally:
            # Cancel repeatedly, since a single call would miss an action that is between two jobs.
            while wait(futures, timeout=0.05).not_done:
                sc.cancelJobsWithTag(job_tag)
