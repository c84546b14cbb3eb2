"""Out-of-time validation: train on earlier periods and score the next one, as in production."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, floor, lit

from caseloom.frames import run_concurrently
from caseloom.learning.classifier import PROBABILITY, Split, fit_or_resume, fits_at_once
from caseloom.learning.learners import INDEXED, Learner
from caseloom.operators.auc import roc_auc
from caseloom.plans.scoring import model_path
from caseloom.plans.training_table import TrainingTable
from caseloom.sinks.tables import Table

PERIOD = "period"
WEEKS_PER_PERIOD = 26


def validate_out_of_time(
    table: TrainingTable,
    output_dir: str,
    learner: Learner = INDEXED,
    weeks_per_period: int = WEEKS_PER_PERIOD,
) -> DataFrame:
    """Score each period with a model trained on all earlier periods, and report AUC by week and period.

    Models are trained without early stopping, so labels from the scored period cannot leak into them.
    The models and their predicted probabilities are saved under ``output_dir``.
    """
    roles = table.roles
    prediction_dfs = _score_by_period(table, output_dir, learner, weeks_per_period)
    predictions_df = Table(
        table.frame.sparkSession, f"{output_dir}/probabilities"
    ).write_union(prediction_dfs)
    week_auc_df = roc_auc(
        predictions_df, PROBABILITY, roles.label, [roles.group, PERIOD, "n_train"]
    )
    period_auc_df = roc_auc(
        predictions_df, PROBABILITY, roles.label, [PERIOD]
    ).selectExpr(PERIOD, "auc AS period_auc")
    return week_auc_df.join(period_auc_df, PERIOD).selectExpr(
        roles.group,
        PERIOD,
        "n_train",
        "n_scored AS n_cases",
        "n_positive",
        "auc AS week_auc",
        "period_auc",
    )


def _score_by_period(
    table: TrainingTable, output_dir: str, learner: Learner, weeks_per_period: int
) -> list[DataFrame]:
    """Return predictions for each period after the first, or one empty DataFrame if there are none."""
    roles = table.roles
    cases_df = table.frame.withColumn(
        PERIOD, floor(col(roles.group) / weeks_per_period).cast("int")
    )
    passthrough_cols = [roles.key, roles.group, PERIOD, roles.label]

    def score_period(period: int) -> DataFrame:
        path = model_path(output_dir, learner.name, period)
        data_version = f"{table.version}, before {period * weeks_per_period}"
        model = fit_or_resume(
            {learner: path},
            data_version,
            Split(cases_df.filter(col(PERIOD) < period), roles),
        )[learner]
        predictions_df = model.predict(
            cases_df.filter(col(PERIOD) == period), keep=passthrough_cols
        )
        return predictions_df.withColumn("n_train", lit(model.n_train).cast("bigint"))

    validation_periods = sorted(
        period for (period,) in cases_df.select(PERIOD).distinct().collect()
    )[1:]
    if not validation_periods:
        return [
            cases_df.limit(0).selectExpr(
                *passthrough_cols, f"0D AS {PROBABILITY}", "0L AS n_train"
            )
        ]
    return run_concurrently(
        cases_df.sparkSession,
        score_period,
        validation_periods,
        fits_at_once(cases_df, roles),
    )
