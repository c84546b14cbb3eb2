"""Streaming monitors that incrementally update column selection and weekly AUC."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, lit

from caseloom.conventions import CASE_ID_COL, LABEL_COL, WEEK_COL
from caseloom.frames import cached, local_frame
from caseloom.functions.sql import quote
from caseloom.operators.auc import auc_from_histogram, score_histogram
from caseloom.operators.joins import build_key_range_filter, filter_to_cases
from caseloom.operators.screening import DEFAULT_RULES, ColumnRules, classify_columns
from caseloom.sinks.tables import KeyedTable, Table, cluster_by_key
from caseloom.streaming.runs import StreamRun, start


def monitor_column_selection(
    stream_df: DataFrame,
    output_dir: str,
    rules: ColumnRules = DEFAULT_RULES,
    trigger_interval: str | None = None,
) -> StreamRun:
    """Classify columns by the sparsity and text rules, writing the cumulative result after each micro-batch.

    State is bounded to a few counters and one small sketch per column, however long the stream runs.
    """
    decisions_df = classify_columns(stream_df.drop(CASE_ID_COL), rules)
    table = Table(stream_df.sparkSession, f"{output_dir}/table")
    table.create_if_missing(decisions_df)
    writer = decisions_df.writeStream.outputMode("complete").foreachBatch(
        lambda batch_df, _: table.write(batch_df)
    )
    return StreamRun(
        start(stream_df.sparkSession, writer, output_dir, trigger_interval), table.read
    )


def monitor_weekly_auc(
    cases: DataFrame,
    scores: DataFrame,
    score_col: str,
    output_dir: str,
    trigger_interval: str | None = None,
) -> StreamRun:
    """Maintain weekly class counts and the exact AUC of ``score_col`` from the static ``scores`` DataFrame.

    A histogram of cases by week and score lets the AUC include pairs that span micro-batches. It is
    committed with the batch ID, which makes replays idempotent. Each micro-batch reads only its own
    case ID ranges from ``scores``, and only the affected weeks are recomputed.
    """
    spark = cases.sparkSession
    cases, scores = cases.select(CASE_ID_COL, WEEK_COL, LABEL_COL), cluster_by_key(
        scores.select(CASE_ID_COL, quote(score_col)), CASE_ID_COL
    )

    def build_histogram(batch_df: DataFrame) -> DataFrame:
        scored_df = batch_df.join(
            filter_to_cases(scores.filter(build_key_range_filter(batch_df)), batch_df),
            CASE_ID_COL,
            "left",
        )
        return score_histogram(scored_df, score_col, by=[WEEK_COL])

    histogram_table = KeyedTable(spark, f"{output_dir}/histogram", [WEEK_COL, "score"])
    histogram_table.create_if_missing(
        build_histogram(local_frame(spark, [], cases.schema))
    )
    auc_table = KeyedTable(spark, f"{output_dir}/table", [WEEK_COL])
    auc_table.create_if_missing(_compute_weekly_auc(histogram_table.read()))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            week_filter = build_key_range_filter(batch_df, WEEK_COL)
            if batch_id > histogram_table.notes().get("batch", -1):
                histogram_table.upsert(
                    _merge_histogram_counts(
                        histogram_table.read(week_filter), build_histogram(batch_df)
                    ),
                    {"batch": batch_id},
                )
            auc_table.upsert(_compute_weekly_auc(histogram_table.read(week_filter)))

    return StreamRun(
        start(
            spark,
            cases.writeStream.foreachBatch(process_batch),
            output_dir,
            trigger_interval,
        ),
        auc_table.read,
    )


def _merge_histogram_counts(existing_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return updated totals for the (week, score) keys present in ``new_df``."""
    combined_df = new_df.withColumn("_added", lit(True)).unionByName(
        existing_df, allowMissingColumns=True
    )
    totals = [F.sum(name).alias(name) for name in ("positives", "negatives")]
    return (
        combined_df.groupBy(WEEK_COL, "score")
        .agg(*totals, bool_or("_added").alias("_added"))
        .filter("_added")
        .drop("_added")
    )


def _compute_weekly_auc(histogram_df: DataFrame) -> DataFrame:
    return auc_from_histogram(histogram_df, [WEEK_COL]).selectExpr(
        WEEK_COL,
        "n_scored + n_unscored AS n_cases",
        "n_positive + n_unscored_positive AS n_positive",
        "n_scored",
        "auc",
    )
