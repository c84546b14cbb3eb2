"""Case features updated incrementally from a stream of history rows."""

from pyspark.sql import DataFrame

from caseloom.conventions import CASE_ID_COL
from caseloom.frames import local_frame
from caseloom.operators.columns import to_relative_days
from caseloom.operators.joins import build_key_range_filter
from caseloom.operators.rollup import ROW_COUNT_COL, roll_up
from caseloom.sinks.tables import KeyedTable, Table, cluster_by_key
from caseloom.streaming.runs import StreamRun, start, upsert_changes


def maintain_rollup(
    history: DataFrame, output_dir: str, every: str | None = None
) -> StreamRun:
    """Maintain each case's ``n_rows`` and rollup, upserting the cases changed by each micro-batch.

    This runs the batch rollup on a stream: rows are partially aggregated before the shuffle, per-case
    state has a fixed size, and last values are determined by record ordinals rather than arrival order.
    """
    return upsert_changes(roll_up(history, with_count=True), output_dir, every)


def maintain_case_features(
    cases: DataFrame, history: DataFrame, output_dir: str, every: str | None = None
) -> StreamRun:
    """Maintain a model-ready feature table for the static ``cases``, with dates as days from the decision date.

    Every case starts with null features, and rows for unknown cases are ignored. Cases are clustered
    by ID at startup, so each micro-batch reads only the key ranges it updates.
    """
    spark = history.sparkSession
    cases, rollups = cluster_by_key(cases, CASE_ID_COL), roll_up(
        history, with_count=True
    )
    feature_table = KeyedTable(spark, f"{output_dir}/table", [CASE_ID_COL])
    if not feature_table.exists():
        initial_df = cases.join(
            local_frame(spark, [], rollups.schema), CASE_ID_COL, "left"
        ).fillna(0, [ROW_COUNT_COL])
        feature_table.write(to_relative_days(initial_df))
    staging_table = Table(spark, f"{output_dir}/changes")

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        # Materialize the micro-batch once, since each evaluation would update the streaming state again.
        updates_df = staging_table.write(batch_df)
        feature_table.upsert(
            to_relative_days(
                cases.filter(build_key_range_filter(updates_df)).join(
                    updates_df, CASE_ID_COL
                )
            )
        )

    writer = rollups.writeStream.outputMode("update").foreachBatch(upsert_batch)
    return StreamRun(start(spark, writer, output_dir, every), feature_table.read)
