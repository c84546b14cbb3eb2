"""Read a Parquet file, or all shards matching a glob, as a single table."""

from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct, substr, substring_index

from caseloom.frames import ROWS_PER_TASK, run_concurrently, union_all
from caseloom.operators.columns import cast_by_convention
from caseloom.sources.files import Location

# Sort key for physical row order: a struct of shard name, file and row index.
ROW_ORDER = "_row_order"

# Schemas are read per shard up to this many shards, and in a distributed job beyond that.
SMALL_SCAN_SHARD_THRESHOLD = 32

# Minimum input split size, and maximum number of small files per task.
MIN_SPLIT_BYTES = 4 * 2**20
FILES_PER_TASK = 32


@dataclass(frozen=True)
class Shards:
    """A table's files and directories, grouped into one scan per source schema."""

    spark: SparkSession
    paths: tuple[str, ...]
    scans: tuple[DataFrame, ...]

    @classmethod
    def find(cls, spark: SparkSession, pattern: str) -> "Shards":
        """Find the shards matching a glob. Raise ``FileNotFoundError`` if there are none."""
        paths = [match.path for match in Location(spark, pattern).matches()]
        if not paths:
            raise FileNotFoundError(f"no file matches {pattern}")
        return cls.at(spark, paths)

    @classmethod
    def at(cls, spark: SparkSession, paths: list[str]) -> "Shards":
        """Load the shards at ``paths``, which must have the same directory depth.

        Spark sizes scan tasks by bytes on disk, so a highly compressed history table can put tens of millions
        of rows in one task. Such tables are read with smaller splits, as far as their row groups allow.
        """
        scans = _scans_by_schema(spark, paths)
        if split_bytes := _estimate_split_bytes(spark, paths, scans):
            scans = _scans_by_schema(
                _session_with_split_size(spark, split_bytes), paths
            )
        return cls(spark, tuple(paths), tuple(scans))

    def stored(self) -> DataFrame:
        """Read all rows with their source types. Columns whose type differs across shards are cast to string."""
        dtypes_by_column = defaultdict(set)
        for scan in self.scans:
            for column, dtype in scan.dtypes:
                dtypes_by_column[column].add(dtype)
        mixed_type_columns = {
            column for column, dtypes in dtypes_by_column.items() if len(dtypes) > 1
        }
        scans = [
            scan.withColumns(
                {
                    column: scan[column].cast("string")
                    for column in mixed_type_columns.intersection(scan.columns)
                }
            )
            for scan in self.scans
        ]
        return self._table(scans)

    def typed(self, with_row_order: bool = False) -> DataFrame:
        """Read all rows, casting columns by naming convention. Columns missing from a shard are filled with nulls."""
        scans = (
            [scan.withColumn(ROW_ORDER, self._row_order()) for scan in self.scans]
            if with_row_order
            else self.scans
        )
        return self._table(map(cast_by_convention, scans))

    def _table(self, scans: Iterable[DataFrame]) -> DataFrame:
        df = union_all(scans, allow_missing=True)
        if df.sparkSession is self.spark:
            return df
        # Rebind to the original session: a union inherits its first input's session. The empty input is optimized away.
        return self.spark.createDataFrame([], df.schema).limit(0).union(df)

    def _row_order(self) -> Column:
        # Glob matches share a directory depth, so the shard name is at the same position in every path.
        file_path = col("_metadata.file_path")
        shard_path = substring_index(file_path, "/", self.paths[0].count("/") + 1)
        return struct(
            substring_index(shard_path, "/", -1).alias("shard"),
            substr(file_path, length(shard_path) + 1).alias("file"),
            col("_metadata.row_index").alias("row"),
        )


def scan_table(
    spark: SparkSession, pattern: str, with_row_order: bool = False
) -> DataFrame:
    """Read a file, directory or glob as a single table, casting columns by naming convention."""
    return Shards.find(spark, pattern).typed(with_row_order)


def _estimate_split_bytes(
    spark: SparkSession, paths: list[str], scans: list[DataFrame]
) -> int | None:
    """Estimate the split size for ``ROWS_PER_TASK`` rows, or return ``None`` if splits are already small enough."""
    n_bytes = sum(
        run_concurrently(
            spark, Location.size, [Location(spark, path) for path in paths]
        )
    )
    if n_bytes <= MIN_SPLIT_BYTES:
        return None
    n_rows = union_all(scan.select() for scan in scans).count()
    split_bytes = max(MIN_SPLIT_BYTES, n_bytes * ROWS_PER_TASK // max(n_rows, 1))
    max_partition_bytes = (
        spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    )
    return split_bytes if split_bytes < min(max_partition_bytes, n_bytes) else None


def _session_with_split_size(spark: SparkSession, split_bytes: int) -> SparkSession:
    """Clone the session with a smaller split size. A scan keeps the split size of the session that created it."""
    scan_session = spark.newSession()
    for key, value in spark.conf.getAll.items() - scan_session.conf.getAll.items():
        scan_session.conf.set(key, value)
    scan_session.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
    scan_session.conf.set(
        "spark.sql.files.openCostInBytes", split_bytes // FILES_PER_TASK
    )
    return scan_session


def _scans_by_schema(spark: SparkSession, paths: list[str]) -> list[DataFrame]:
    """Group shards into scans by schema, because one Parquet scan can't mix types for a column."""
    if len(paths) == 1:
        return [spark.read.parquet(paths[0])]
    if len(paths) <= SMALL_SCAN_SHARD_THRESHOLD:
        paths_by_schema = defaultdict(list)
        for path, schema in zip(
            paths,
            run_concurrently(
                spark, lambda path: spark.read.parquet(path).schema, paths
            ),
        ):
            paths_by_schema[schema].append(path)
        return [
            spark.read.schema(schema).parquet(*group)
            for schema, group in paths_by_schema.items()
        ]
    try:
        return [spark.read.parquet(*paths, mergeSchema=True)]
    except (Py4JJavaError, PySparkException) as error:
        if "CANNOT_MERGE" not in str(error):
            raise
    mid = len(paths) // 2
    return _scans_by_schema(spark, paths[:mid]) + _scans_by_schema(spark, paths[mid:])
