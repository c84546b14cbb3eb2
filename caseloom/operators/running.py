"""Running totals over groups that are too large to sort in one task."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from caseloom.sinks.workspace import checkpoint_frame


def exclusive_running_sum(column: str, window: WindowSpec) -> Column:
    """Return the running sum of a column over a window, excluding the current row."""
    return F.sum(column).over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ) - col(column)


def with_running_total(
    df: DataFrame, by: str, order_by: str, weight: Column
) -> DataFrame:
    """Add the cumulative weight of each row's preceding rows in its group (``before``) and the group's ``total``.

    Rows are range-partitioned, and each partition's running sum is offset by the totals of earlier partitions.
    """
    # Range boundaries are sampled, so checkpoint to give both downstream uses the same partitioning.
    partitioned_df = df.repartitionByRange(by, order_by).withColumns(
        {"_range": spark_partition_id(), "_weight": weight}
    )
    partitioned_df = checkpoint_frame(partitioned_df)
    group_window = Window.partitionBy(by)
    sums_df = partitioned_df.groupBy(by, "_range").agg(F.sum("_weight").alias("_sum"))
    offset = exclusive_running_sum("_sum", group_window.orderBy("_range"))
    offsets_df = sums_df.withColumns(
        {"_offset": offset, "total": F.sum("_sum").over(group_window)}
    )
    return (
        partitioned_df.withColumn(
            "before",
            exclusive_running_sum(
                "_weight", Window.partitionBy(by, "_range").orderBy(order_by)
            ),
        )
        .join(offsets_df, [by, "_range"])
        .withColumn("before", col("_offset") + col("before"))
        .drop("_range", "_weight", "_sum", "_offset")
    )
