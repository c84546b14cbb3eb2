"""Cross-validation folds, categorical encodings, and AUC metrics for existing score columns."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from caseloom.conventions import CASE_ID_COL, LABEL_COL, WEEK_COL
from caseloom.frames import local_frame
from caseloom.functions.sql import NUMERIC_TYPES, STRING_TYPES, get_columns_by_type
from caseloom.operators import auc, encoding, folds
from caseloom.operators.folds import FOLD_COL, N_FOLDS
from caseloom.operators.joins import merge_tables
from caseloom.operators.lookups import Lookup
from caseloom.plans.fold_sets import FoldDatasets
from caseloom.queries.defaults import (
    BASE,
    IS_NEW_CASE,
    IS_HISTORICAL_CASE,
    STATIC_TABLES,
)
from caseloom.sinks.workspace import new_scratch_path
from caseloom.sources.catalog import Catalog, read_table

CATEGORICAL_COLUMNS = ("product_L", "channel_M", "purpose_M", "branch_M")

# Maps each existing model's prediction column to the model name.
EXISTING_SCORES = {"riskscore_T": "bureau", "appscore_L": "scorecard"}


def stratified_group_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each case to one of five folds, grouped by week and stratified by label."""
    return folds.stratified_group_folds(
        read_table(spark, data_dir, BASE).select(CASE_ID_COL, WEEK_COL, LABEL_COL)
    )


def fold_split(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the static features as training and validation sets, and return each case's role in every fold."""
    datasets = FoldDatasets(spark, output or new_scratch_path(spark, "fold-sets"))
    datasets.write(
        _load_cases_with_tables(spark, data_dir, *STATIC_TABLES, folded=True)
    )
    return datasets.read_all().select(
        FOLD_COL, CASE_ID_COL, "role", WEEK_COL, LABEL_COL, "riskscore_T", "principal_A"
    )


def unseen_categories_by_fold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count validation categories unseen in training, per fold and string column of the applications table."""
    cases = _load_cases_with_tables(spark, data_dir, "static_0", folded=True)
    return folds.count_unseen_categories(
        cases, get_columns_by_type(cases, STRING_TYPES)
    )


def encode_categoricals(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit an ordinal encoding on historical cases, save it, and apply it to all cases."""
    cases = _load_cases_with_tables(spark, data_dir, "static_0")
    path = output or new_scratch_path(spark, "category-codes")
    encoding.fit_category_codes(
        cases.filter(IS_HISTORICAL_CASE), CATEGORICAL_COLUMNS
    ).save(spark, path)
    return _select_encoded_columns(
        Lookup.load(spark, path).apply(cases, "code_", "int"), "code_"
    )


def ordered_target_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target-encode categories from historical cases, without leaking a case's own label or any new case's label."""
    cases = _load_cases_with_tables(spark, data_dir, "static_0").select(
        CASE_ID_COL, WEEK_COL, LABEL_COL, *CATEGORICAL_COLUMNS
    )
    historical_df = encoding.ordered_target_encoding(
        cases.filter(IS_HISTORICAL_CASE), CATEGORICAL_COLUMNS, "enc_"
    )
    new_df = encoding.fit_target_statistics(
        cases.filter(IS_HISTORICAL_CASE), CATEGORICAL_COLUMNS
    ).apply(cases.filter(IS_NEW_CASE), "enc_")
    return _select_encoded_columns(historical_df.unionByName(new_df), "enc_")


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact AUC of the bureau score, legacy scorecard and debt ratio over all cases."""
    auc_df = auc.auc_by_column(
        _load_cases_with_tables(spark, data_dir, *STATIC_TABLES),
        [*EXISTING_SCORES, "debtratio_L"],
    )
    return auc_df.select("score_name", "n_positive", "n_negative", "n_unscored", "auc")


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the AUC of every numeric static column to within 0.005, without ranking the cases."""
    tables = Catalog.at(data_dir, BASE, *STATIC_TABLES).read(spark)
    cases = merge_tables(tables.pop(BASE).select(CASE_ID_COL, LABEL_COL), tables)
    return auc.approx_auc_by_column(
        cases,
        get_columns_by_type(cases, NUMERIC_TYPES, exclude=(CASE_ID_COL, LABEL_COL)),
    )


def auc_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each existing score's exact weekly AUC, with its mean and trend."""
    auc_df = auc.auc_by_column(
        _load_cases_with_tables(spark, data_dir, *STATIC_TABLES),
        list(EXISTING_SCORES),
        by=[WEEK_COL],
    )
    weekly_auc_df = auc_df.selectExpr(
        "score_name", WEEK_COL, "n_scored AS n_cases", "n_positive", "auc"
    )
    return auc.with_auc_trend(weekly_auc_df, "score_name", WEEK_COL)


def cv_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each existing model's exact AUC per fold and its maximum across folds."""
    cases = _load_cases_with_tables(spark, data_dir, *STATIC_TABLES, folded=True)
    model_folds = local_frame(
        spark,
        [
            (*model, fold)
            for model in EXISTING_SCORES.items()
            for fold in range(N_FOLDS)
        ],
        "score_name string, learner string, fold int",
    )
    auc_df = model_folds.join(
        auc.auc_by_column(cases, list(EXISTING_SCORES), by=[FOLD_COL]),
        ["score_name", FOLD_COL],
        "left",
    )
    fold_auc_df = auc_df.selectExpr(
        "learner", FOLD_COL, "n_scored AS n_cases", "n_positive", "auc"
    )
    return auc.with_max_auc(fold_auc_df.fillna(0, ["n_cases", "n_positive"]), "learner")


def _load_cases_with_tables(
    spark: SparkSession, data_dir: str, *table_names: str, folded: bool = False
) -> DataFrame:
    tables = Catalog.at(data_dir, BASE, *table_names).read(spark)
    cases = tables.pop(BASE)
    return merge_tables(
        folds.stratified_group_folds(cases) if folded else cases, tables
    )


def _select_encoded_columns(cases: DataFrame, prefix: str) -> DataFrame:
    return cases.select(
        CASE_ID_COL,
        expr(IS_HISTORICAL_CASE).alias("is_train"),
        *[prefix + column for column in CATEGORICAL_COLUMNS]
    )
