"""Persist training and validation sets so that any learner can run on the same splits."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit, sequence, when

from caseloom.operators.folds import FOLD_COL, N_FOLDS
from caseloom.sinks.tables import PartitionedTable

TRAIN_SPLIT = "train"
VALIDATION_SPLIT = "valid"


class FoldDatasets:
    """Cross-validation datasets stored as one table partitioned by fold.

    A fold's validation set is its own partition and its training set is all other partitions. Reading
    a split scans only that split's files, and no case is stored more than once.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = PartitionedTable(spark, path, FOLD_COL)

    def write(self, df: DataFrame, n_folds: int = N_FOLDS) -> None:
        """Write a DataFrame partitioned by its ``fold`` column."""
        self._table.write(df, {"n_folds": n_folds})

    def read(self, fold: int, split: str) -> DataFrame:
        """Read the ``train`` or ``valid`` split of one fold."""
        folds = range(self._table.notes()["n_folds"])
        if fold not in folds or split not in (TRAIN_SPLIT, VALIDATION_SPLIT):
            raise ValueError(f"there is no {split!r} set of fold {fold}")
        return self._table.read_partitions(
            [
                partition
                for partition in folds
                if (partition == fold) == (split == VALIDATION_SPLIT)
            ]
        )

    def read_all(self) -> DataFrame:
        """Read all splits as one row per case and ``fold``, with the split name in ``role``."""
        fold_expr = explode(sequence(lit(0), lit(self._table.notes()["n_folds"] - 1)))
        exploded_df = (
            self._table.read()
            .withColumnRenamed(FOLD_COL, "_own")
            .withColumn(FOLD_COL, fold_expr)
        )
        return exploded_df.withColumn(
            "role",
            when(col("_own") == col(FOLD_COL), VALIDATION_SPLIT).otherwise(TRAIN_SPLIT),
        ).drop("_own")
