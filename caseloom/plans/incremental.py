"""A persisted rollup that is updated incrementally, one delivery (batch) at a time."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from caseloom.conventions import CASE_ID_COL
from caseloom.frames import local_frame
from caseloom.operators.joins import build_key_range_filter, filter_to_cases
from caseloom.operators.rollup import ROW_COUNT_COL, Rollup
from caseloom.sinks.tables import KeyedTable

LAST_DELIVERY = "last_delivery"


class IncrementalRollup:
    """Maintains mergeable aggregation state per case, so earlier deliveries never need reprocessing.

    The merged delivery IDs are committed atomically with the state. A retried or interrupted merge
    therefore never double-counts rows, and deliveries can be merged in any order.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._states = KeyedTable(spark, path, [CASE_ID_COL])

    def deliveries(self) -> list[int]:
        """Return the IDs of the deliveries merged so far."""
        return self._states.notes().get("deliveries", [])

    def merge(self, delivery_id: int, delivery_df: DataFrame) -> bool:
        """Merge typed history rows, upserting only the affected cases. Return False if already merged."""
        merged_ids = self.deliveries()
        if delivery_id in merged_ids:
            return False
        rollup = Rollup(delivery_df)
        state_df = rollup.states(delivery_df).withColumn(
            LAST_DELIVERY, lit(delivery_id)
        )
        if merged_ids:
            existing_state_df = filter_to_cases(
                self._states.read(build_key_range_filter(delivery_df)),
                delivery_df.select(CASE_ID_COL).distinct(),
            )
            state_df = rollup.merge(
                state_df.unionByName(existing_state_df),
                F.max(LAST_DELIVERY).alias(LAST_DELIVERY),
            )
        self._states.upsert(
            state_df,
            {
                "deliveries": [*merged_ids, delivery_id],
                "rows": delivery_df.schema.jsonValue(),
            },
        )
        return True

    def read(self) -> DataFrame:
        """Return each case's ``n_rows``, the ``last_delivery`` that contained it, and its features."""
        state_df = self._states.read()
        template_df = local_frame(
            state_df.sparkSession, [], StructType.fromJson(self._states.notes()["rows"])
        )
        return Rollup(template_df).features(state_df, ROW_COUNT_COL, LAST_DELIVERY)
