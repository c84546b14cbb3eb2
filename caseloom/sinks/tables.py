"""Parquet tables with atomic full overwrites, partition overwrites and upserts.

Every write goes to a new subdirectory, and a :class:`Manifest` lists those that make up the table.
Existing files are never modified or deleted, so concurrent readers are unaffected.
"""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, lit, row_number, struct
from pyspark.sql.types import StructType

from caseloom.frames import Tables, run_concurrently, local_frame, union_all
from caseloom.sinks.records import Manifest
from caseloom.sinks.workspace import new_scratch_path


class Table:
    """A table that is fully overwritten on each write. ``notes`` is metadata committed atomically with the data."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._record = Manifest(spark, path)

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return self._record.latest() is not None

    def notes(self) -> dict:
        """Return the latest commit's metadata, or an empty dict if there are no commits."""
        return (self._record.latest() or {}).get("notes", {})

    def folders(self) -> list[str]:
        """List the Parquet directories in the current snapshot."""
        return [
            (self._record.root / name).path for name in self._record.load()["folders"]
        ]

    def unused_folders(self) -> list[str]:
        """List directories from superseded or uncommitted writes, safe to delete once no job is using the table."""
        root = self._record.root
        referenced = {name.partition("/")[0] for name in self._record.load()["folders"]}
        return [
            (root / folder.name).path
            for folder in (root / "data-*").matches()
            if folder.name not in referenced
        ]

    def read(self) -> DataFrame:
        """Read the latest committed snapshot."""
        snapshot = self._record.load()
        return self._scan(snapshot, snapshot["folders"])

    def create_if_missing(self, template_df: DataFrame) -> None:
        """Create an empty table if none exists, using the schema of ``template_df``, which may be streaming."""
        if not self.exists():
            self._commit(template_df, [], None)

    def write(self, df: DataFrame, notes: dict | None = None) -> DataFrame:
        """Overwrite the table and return its new contents."""
        return self.write_union([df], notes)

    def write_union(
        self, dfs: Sequence[DataFrame], notes: dict | None = None
    ) -> DataFrame:
        """Overwrite the table with the union of DataFrames that share a schema, writing each in a separate job."""
        written_folders = run_concurrently(self.spark, self._write_files, dfs)
        self._commit(
            dfs[0], [folder for folders in written_folders for folder in folders], notes
        )
        return self.read()

    def _write_files(self, df: DataFrame) -> list[str]:
        folder = self._record.new_folder()
        df.write.parquet(folder.path)
        return [folder.name]

    def _commit(self, df: DataFrame, folders: list[str], notes: dict | None) -> None:
        self._record.commit(
            {"folders": folders, "notes": notes or {}, "schema": df.schema.jsonValue()}
        )

    def _scan(self, snapshot: dict, folders: Sequence[str]) -> DataFrame:
        schema = StructType.fromJson(snapshot["schema"])
        if not folders:
            return local_frame(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(
            *[(self._record.root / name).path for name in folders]
        )

    def _require_stored_columns(self, snapshot: dict, df: DataFrame) -> None:
        stored_schema = StructType.fromJson(snapshot["schema"]).simpleString()
        input_schema = df.schema.simpleString()
        if stored_schema != input_schema:
            raise ValueError(
                f"{self._record.root.path} holds {stored_schema} and can't be updated with {input_schema}"
            )


class PartitionedTable(Table):
    """A table partitioned by a non-null integer column.

    ``rebalance`` shuffles before writing, so a small partition gets one file rather than one per task,
    while a large one is still split across files. This helps when there are many partitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_column: str,
        rebalance: bool = False,
    ):
        super().__init__(spark, path)
        self.column = partition_column
        self.rebalance = rebalance

    def read_partitions(self, values: Collection[int]) -> DataFrame:
        """Read the partitions with the given values, pruning all others."""
        snapshot = self._record.load()
        return self._scan(
            snapshot,
            [name for name in snapshot["folders"] if self._value(name) in values],
        )

    def replace_partitions(
        self, df: DataFrame, values: Collection[int], notes: dict | None = None
    ) -> DataFrame:
        """Overwrite the given partitions with ``df``, leaving all others unchanged."""
        snapshot = self._record.load()
        self._require_stored_columns(snapshot, df)
        written_folders = self._write_files(df)
        unexpected_values = sorted(
            self._value(name)
            for name in written_folders
            if self._value(name) not in values
        )
        if unexpected_values:
            raise ValueError(
                f"rows with {self.column} in {unexpected_values} lie outside the partitions to replace"
            )
        self._commit(
            df,
            [name for name in snapshot["folders"] if self._value(name) not in values]
            + written_folders,
            notes,
        )
        return self.read()

    def _write_files(self, df: DataFrame) -> list[str]:
        # Partition by a copy so the original column stays in the files and each directory can be read on its own.
        folder = self._record.new_folder()
        partition_key = f"by_{self.column}"
        output_df = df.withColumn(partition_key, col(self.column))
        (
            output_df.hint("rebalance", partition_key) if self.rebalance else output_df
        ).write.partitionBy(partition_key).parquet(folder.path)
        if (folder / f"{partition_key}=_*").matches():
            raise ValueError(f"{self.column} must not be null")
        return [
            f"{folder.name}/{partition.name}" for partition in (folder / "*").matches()
        ]

    @staticmethod
    def _value(folder: str) -> int:
        return int(folder.rpartition("=")[2])


class KeyedTable(Table):
    """A merge-on-read table with one row per key, whose update cost scales with the rows changed.

    An upsert appends its rows as a new layer, and a read returns the latest row per key. When
    ``max_layers`` is exceeded, the newest layers are compacted. An older layer is included only once
    the newer ones total at least half its size, so small updates don't rewrite the bulk of the table.
    """

    def __init__(
        self, spark: SparkSession, path: str, key: Sequence[str], max_layers: int = 16
    ):
        super().__init__(spark, path)
        self.key = list(key)
        self.max_layers = max_layers

    def read(self, key_filter: Column | None = None) -> DataFrame:
        """Read the latest row per key. ``key_filter`` is a predicate on the key columns, pushed down to every layer."""
        snapshot = self._record.load()
        return self._newest_rows(snapshot, snapshot["folders"], key_filter)

    def upsert(self, updates_df: DataFrame, notes: dict | None = None) -> None:
        """Insert or replace rows. Keys in ``updates_df`` must be unique."""
        snapshot = self._record.latest()
        if snapshot:
            self._require_stored_columns(snapshot, updates_df)
        layers = (snapshot["folders"] if snapshot else []) + self._write_files(
            updates_df
        )
        self._commit(updates_df, layers, notes)
        if len(layers) > self.max_layers:
            self._merge_newest_layers()

    def _merge_newest_layers(self) -> None:
        snapshot = self._record.load()
        layers = snapshot["folders"]
        sizes = [(self._record.root / name).size() for name in layers]
        start_index = max(len(layers) - 2, 0)
        while start_index and sizes[start_index - 1] <= 2 * sum(sizes[start_index:]):
            start_index -= 1
        compacted_df = self._newest_rows(
            snapshot, layers[start_index:]
        ).repartitionByRange(*self.key)
        self._commit(
            compacted_df,
            layers[:start_index] + self._write_files(compacted_df),
            snapshot["notes"],
        )

    def _newest_rows(
        self, snapshot: dict, folders: Sequence[str], key_filter: Column | None = None
    ) -> DataFrame:
        """Return the latest row per key across layers.

        The base layer, usually the largest, is only anti-joined against the updated keys, which Spark
        broadcasts if there are few enough.
        """
        predicate = lit(True) if key_filter is None else key_filter
        base_df = self._scan(snapshot, folders[:1]).filter(predicate)
        if len(folders) < 2:
            return base_df
        layers = [
            self._scan(snapshot, [name]).filter(predicate) for name in folders[1:]
        ]
        updates_df = union_all(
            layer.withColumn("_layer", lit(index)) for index, layer in enumerate(layers)
        )
        recency_rank = row_number().over(
            Window.partitionBy(*self.key).orderBy(desc("_layer"))
        )
        # Wrap the key columns in a struct to make the join null-safe.
        join_key = struct(*self.key)
        unchanged_df = base_df.join(
            updates_df.select(join_key.alias("_changed")),
            join_key == col("_changed"),
            "left_anti",
        )
        return unchanged_df.unionByName(
            updates_df.withColumn("_age", recency_rank)
            .filter("_age = 1")
            .drop("_layer", "_age")
        )

    def _write_files(self, df: DataFrame) -> list[str]:
        # Sort by key so that filtered reads can skip pages using Parquet statistics.
        return super()._write_files(df.sortWithinPartitions(*self.key))


def cluster_by_key(df: DataFrame, key: str) -> DataFrame:
    """Write a sorted copy to shared storage, so files and pages cover narrow key ranges for repeated selective reads."""
    spark = df.sparkSession
    return Table(spark, new_scratch_path(spark, "in-key-order")).write(df.orderBy(key))


def write_tables(spark: SparkSession, tables: Tables, output_dir: str) -> Tables:
    """Write tables concurrently to ``<output_dir>/<name>`` and return the persisted DataFrames."""
    written_dfs = run_concurrently(
        spark,
        lambda name: Table(spark, f"{output_dir}/{name}").write(tables[name]),
        tables,
    )
    return dict(zip(tables, written_dfs))
