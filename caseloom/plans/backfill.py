"""A feature table partitioned by week, with backfills of selected weeks for late-arriving records."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from caseloom.conventions import CASE_ID_COL, WEEK_COL
from caseloom.operators.rollup import ROW_COUNT_COL, roll_up
from caseloom.sinks.tables import PartitionedTable


class WeeklyFeatures:
    """A table with one row per case: the aggregates of one history, ``n_rows`` and the ``revision`` that built it."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = PartitionedTable(spark, path, WEEK_COL, rebalance=True)

    def build(
        self, cases_df: DataFrame, history_df: DataFrame, revision: int
    ) -> DataFrame:
        """Write all weekly partitions and return the stored table."""
        return self.table.write(_build_features(cases_df, history_df, revision))

    def rebuild(
        self,
        weeks: Collection[int],
        cases_df: DataFrame,
        history_df: DataFrame,
        revision: int,
    ) -> DataFrame:
        """Atomically replace the partitions for the given weeks, leaving other partitions' files untouched."""
        selected_cases_df = cases_df.filter(col(WEEK_COL).isin(list(weeks)))
        # When case IDs increase over time, this range filter lets the scan skip most history files.
        min_id, max_id = selected_cases_df.agg(
            F.min(CASE_ID_COL), F.max(CASE_ID_COL)
        ).first()
        filtered_history_df = history_df.filter(
            col(CASE_ID_COL).between(min_id, max_id)
        )
        return self.table.replace_partitions(
            _build_features(selected_cases_df, filtered_history_df, revision), weeks
        )


def _build_features(
    cases_df: DataFrame, history_df: DataFrame, revision: int
) -> DataFrame:
    versioned_df = cases_df.select(
        CASE_ID_COL, WEEK_COL, lit(revision).alias("revision")
    )
    return versioned_df.join(
        roll_up(history_df, with_count=True), CASE_ID_COL, "left"
    ).fillna(0, [ROW_COUNT_COL])
