"""Queries that train, validate and apply the gradient-boosted classifiers.

Models train up to 2,000 trees, and the indexed learner stops early after 100 rounds without improvement.
For a quick run, pass learners with fewer rounds, such as ``INDEXED.limited(20, patience=5)``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from caseloom.conventions import CASE_ID_COL, LABEL_COL
from caseloom.frames import local_frame
from caseloom.learning.classifier import PROBABILITY, Classifier, fit_classifier
from caseloom.learning.learners import INDEXED, LEARNERS, TARGET_ENCODED, Learner
from caseloom.operators.auc import roc_auc
from caseloom.operators.folds import FOLD_COL, split_by_fold, stratified_group_folds
from caseloom.plans import validation
from caseloom.plans.calibration import calibration_by_category
from caseloom.plans.out_of_time import validate_out_of_time
from caseloom.plans.scoring import Ensemble, score_cases
from caseloom.plans.training_table import TrainingTable, build_training_table
from caseloom.plans.tuning import compare_pruning, tune_boosting
from caseloom.queries.defaults import (
    BASE,
    IS_NEW_CASE,
    IS_HISTORICAL_CASE,
    STATIC_TABLES,
)
from caseloom.sinks.tables import Table
from caseloom.sinks.workspace import new_scratch_path
from caseloom.sources.catalog import Catalog


def cross_validate(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    learners: Sequence[Learner] = LEARNERS,
) -> DataFrame:
    """Build features from the raw tables, report each learner's AUC on five week-grouped folds and save all models."""
    output_dir = output or new_scratch_path(spark, "cross-validation")
    return validation.cross_validate(
        spark, Catalog.at(data_dir), output_dir, learners
    ).report()


def feature_importance(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    learners: Sequence[Learner] = LEARNERS,
) -> DataFrame:
    """Rank features and source tables by their importance in the cross-validated models.

    Pass the ``output`` directory of :func:`cross_validate` to reuse its saved models.
    """
    output_dir = output or new_scratch_path(spark, "cross-validation")
    training_table = validation.training_table_in(
        spark, Catalog.at(data_dir), output_dir
    )
    return validation.fit_ensemble(
        training_table, output_dir, learners
    ).feature_importance(spark)


def train_boosted_indexed(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    learner: Learner = INDEXED,
) -> DataFrame:
    """Return out-of-fold default probabilities from static features with indexed categoricals."""
    return _predict_out_of_fold(
        spark, data_dir, output or new_scratch_path(spark, "indexed"), learner
    )


def train_boosted_target_encoded(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    learner: Learner = TARGET_ENCODED,
) -> DataFrame:
    """Return out-of-fold default probabilities from static features with target-encoded categoricals."""
    return _predict_out_of_fold(
        spark, data_dir, output or new_scratch_path(spark, "target-encoded"), learner
    )


def best_iteration(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    learner: Learner = INDEXED,
) -> DataFrame:
    """Report the first fold's AUC per round until early stopping, and save the model at its best iteration."""
    output_dir = output or new_scratch_path(spark, "early-stop")
    _, model = _train_first_fold_model(
        static_training_table(spark, data_dir, output_dir), output_dir, learner
    )
    return local_frame(
        spark,
        [
            (
                boost_round,
                auc,
                boost_round == model.best_round,
                learner.round_limit,
                learner.patience,
            )
            for boost_round, auc in enumerate(model.curve, 1)
        ],
        "boost_round int, auc double, is_best boolean, round_limit int, patience int",
    )


def predict_probability(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    learner: Learner = INDEXED,
) -> DataFrame:
    """Return each case's default probability before and after a model save/load round trip."""
    output_dir = output or new_scratch_path(spark, "saved-model")
    cases_df, model = _train_first_fold_model(
        static_training_table(spark, data_dir, output_dir), output_dir, learner
    )
    scored_df = Classifier.load(spark, f"{output_dir}/model").predict(
        cases_df.withColumn("held_out", col(FOLD_COL) == 0)
    )
    return model.predict(
        scored_df,
        keep=[CASE_ID_COL, LABEL_COL, "held_out", PROBABILITY],
        output="probability_before",
    )


def train_full_length(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    learner: Learner = INDEXED,
) -> DataFrame:
    """Train and save one model from the raw tables, choose its best round on the first fold and score every case."""
    output_dir = output or new_scratch_path(spark, "full-length")
    cases_df, model = _train_first_fold_model(
        validation.training_table_in(spark, Catalog.at(data_dir), output_dir),
        output_dir,
        learner,
    )
    Table(spark, f"{output_dir}/curve").write(
        local_frame(spark, enumerate(model.curve, 1), "boost_round int, auc double")
    )
    loaded_model = Classifier.load(spark, f"{output_dir}/model")
    scored_df = loaded_model.predict(
        cases_df.withColumn("held_out", col(FOLD_COL) == 0),
        keep=[CASE_ID_COL, LABEL_COL, "held_out"],
    )
    written_df = Table(spark, f"{output_dir}/probabilities").write(scored_df)
    auc = lit(roc_auc(written_df.filter("held_out"), PROBABILITY).first().auc).cast(
        "double"
    )
    return written_df.withColumns(
        {
            "best_round": lit(loaded_model.best_round),
            "n_rounds": lit(len(loaded_model.curve)),
            "auc": auc,
        }
    )


def category_calibration_report(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    learners: Sequence[Learner] = LEARNERS,
) -> DataFrame:
    """Report each category's predicted and actual default rates and the number of saved models that encode it."""
    output_dir = output or new_scratch_path(spark, "cross-validation")
    training_table = validation.training_table_in(
        spark, Catalog.at(data_dir), output_dir
    )
    probabilities_df = validation.cross_validate_table(
        training_table, output_dir, learners
    ).probabilities
    return calibration_by_category(
        training_table,
        validation.CrossValidation(Ensemble.load(spark, output_dir), probabilities_df),
    )


def compare_pruning_rules(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    learner: Learner = INDEXED,
) -> DataFrame:
    """Compare correlation pruning rules by the features they retain and the resulting fold AUCs."""
    output_dir = output or new_scratch_path(spark, "pruning-rules")
    unpruned_table = build_training_table(
        spark, Catalog.at(data_dir), f"{output_dir}/unpruned", prune=False
    )
    return compare_pruning(unpruned_table, output_dir, learner)


def out_of_time_validation(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    learner: Learner = INDEXED,
) -> DataFrame:
    """Report weekly AUC, scoring each half-year with a model trained on all earlier half-years."""
    output_dir = output or new_scratch_path(spark, "out-of-time")
    return validate_out_of_time(
        static_training_table(spark, data_dir, output_dir), output_dir, learner
    )


def tune_boosting_params(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    learner: Learner = INDEXED,
) -> DataFrame:
    """Grid-search two tree depths and two learning rates, reporting fold AUCs and flagging the best combination."""
    output_dir = output or new_scratch_path(spark, "tuning")
    training_table = static_training_table(spark, data_dir, output_dir)
    return tune_boosting(
        training_table, output_dir, depths=(3, 6), rates=(0.03, 0.05), learner=learner
    )


def score_new_cases(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    learners: Sequence[Learner] = LEARNERS,
) -> DataFrame:
    """Train and save each learner's fold models on historical cases, then write each new case's mean probability."""
    output_dir = output or new_scratch_path(spark, "new-scores")
    validation.fit_ensemble(
        static_training_table(spark, data_dir, output_dir, expr(IS_HISTORICAL_CASE)),
        output_dir,
        learners,
    )
    return score_cases(
        spark,
        Catalog.at(data_dir, BASE, *STATIC_TABLES),
        output_dir,
        f"{output_dir}/scores",
        expr(IS_NEW_CASE),
    )


def static_training_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    case_filter: Column | None = None,
) -> TrainingTable:
    """Write a training table of the static bureau and application features, without correlation pruning."""
    catalog = Catalog.at(data_dir, BASE, *STATIC_TABLES)
    return build_training_table(
        spark, catalog, f"{output_dir}/training_table", only=case_filter, prune=False
    )


def _predict_out_of_fold(
    spark: SparkSession, data_dir: str, output_dir: str, learner: Learner
) -> DataFrame:
    cv_result = validation.cross_validate_table(
        static_training_table(spark, data_dir, output_dir), output_dir, [learner]
    )
    return cv_result.probabilities.select(CASE_ID_COL, FOLD_COL, LABEL_COL, PROBABILITY)


def _train_first_fold_model(
    training_table: TrainingTable, output_dir: str, learner: Learner
) -> tuple[DataFrame, Classifier]:
    cases_df = stratified_group_folds(training_table.frame)
    train_df, validation_df = split_by_fold(cases_df, 0)
    model = fit_classifier(train_df, training_table.roles, learner, validation_df)
    model.save(cases_df.sparkSession, f"{output_dir}/model")
    return cases_df, model
