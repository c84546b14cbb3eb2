"""Streaming inference on incoming cases using saved models."""

from pyspark.sql import DataFrame

from caseloom.conventions import CASE_ID_COL
from caseloom.frames import Tables, local_frame
from caseloom.operators.joins import build_key_range_filter, filter_to_cases
from caseloom.plans.scoring import Ensemble
from caseloom.sinks.tables import KeyedTable, cluster_by_key
from caseloom.streaming.runs import StreamRun, start


def score_stream(
    cases: DataFrame,
    sources: Tables,
    model_dir: str,
    output_dir: str,
    trigger_interval: str | None = None,
) -> StreamRun:
    """Upsert one score per incoming case, matching batch scoring with the ensemble in ``model_dir``.

    ``sources`` holds the static, typed feature source tables. They are aggregated and clustered by
    case ID at startup, so each micro-batch reads only its own case ID ranges.
    """
    spark = cases.sparkSession
    ensemble = Ensemble.load(spark, model_dir)
    feature_tables = {
        name: cluster_by_key(df, CASE_ID_COL)
        for name, df in ensemble.spec.roll_up(sources).items()
    }

    def score_batch(batch_df: DataFrame) -> DataFrame:
        range_filter = build_key_range_filter(batch_df)
        # Spark can broadcast a small batch's IDs in these semi-joins, but cannot broadcast the left side of a left join.
        batch_features = {
            name: filter_to_cases(df.filter(range_filter), batch_df)
            for name, df in feature_tables.items()
        }
        return ensemble.predict(
            ensemble.spec.attach(batch_df.dropDuplicates([CASE_ID_COL]), batch_features)
        )

    table = KeyedTable(spark, f"{output_dir}/table", [CASE_ID_COL])
    table.create_if_missing(score_batch(local_frame(spark, [], cases.schema)))
    writer = cases.writeStream.foreachBatch(
        lambda batch_df, _: table.upsert(score_batch(batch_df))
    )
    return StreamRun(start(spark, writer, output_dir, trigger_interval), table.read)
