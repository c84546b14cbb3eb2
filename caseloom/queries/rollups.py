"""Queries that aggregate the history tables of a standard export to one row per case."""

from pyspark.sql import DataFrame, SparkSession

from caseloom.conventions import CASE_ID_COL
from caseloom.operators.histories import roll_up_as_of, roll_up_two_stage
from caseloom.operators.joins import merge_tables
from caseloom.operators.rollup import (
    Aggregation,
    build_suffix_aggregations,
    build_ordinal_aggregations,
    roll_up,
)
from caseloom.queries.defaults import BASE
from caseloom.sources.catalog import Catalog, read_table

CONTRACTS = "credit_bureau_a_1"
PAYMENTS = "credit_bureau_a_2"


def rollup_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the max, last and mean of contract amounts and days past due per case."""
    return _aggregate_column_family(read_table(spark, data_dir, CONTRACTS), "AP")


def rollup_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the max, last and mean birth and hire dates of each case's person records."""
    return _aggregate_column_family(read_table(spark, data_dir, "person_1"), "D")


def rollup_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the max (by code point) and last employer in each case's tax records."""
    return _aggregate_column_family(
        read_table(spark, data_dir, "tax_registry_a_1"), "M"
    )


def rollup_other(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the max and last of the T- and L-suffixed person features per case, preserving their stored types."""
    return _aggregate_column_family(read_table(spark, data_dir, "person_1"), "TL")


def rollup_depth1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all aggregates of each case's previous applications."""
    return roll_up(read_table(spark, data_dir, "applprev_1"))


def rollup_depth2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all aggregates of each case's payments, weighting payments equally."""
    return roll_up(read_table(spark, data_dir, PAYMENTS))


def rollup_ordinals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each case's max and last record ordinals per history table, prefixing columns with the table name."""
    history_tables = [
        table.name for table in Catalog.at(data_dir).sources if table.is_history
    ]
    tables = Catalog.at(data_dir, BASE, *history_tables).read(spark)
    ordinal_rollups = {
        name: roll_up(tables[name], build_ordinal_aggregations(tables[name].columns))
        for name in history_tables
    }
    return merge_tables(tables[BASE].select(CASE_ID_COL), ordinal_rollups, prefix=True)


def rollup_two_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate payments by contract and then by case, weighting contracts equally."""
    contracts_df, payments_df = (
        Catalog.at(data_dir, CONTRACTS, PAYMENTS).read(spark).values()
    )
    contract_aggs = [
        Aggregation("max", "paydpd_P"),
        Aggregation("mean", "paydpd_P"),
        Aggregation("mean", "paid_A"),
    ]
    case_aggs = [Aggregation("mean", "creditlimit_A")]
    case_aggs += [
        Aggregation(statistic, agg.name)
        for agg in contract_aggs
        for statistic in ("max", "last", "mean")
    ]
    return roll_up_two_stage(
        contracts_df, payments_df, contract_aggs, case_aggs
    ).withColumnRenamed("n_records", "n_contracts")


def rollup_as_of_decision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build point-in-time features from payments due on or before each case's decision date."""
    cases_df, payments_df = Catalog.at(data_dir, BASE, PAYMENTS).read(spark).values()
    return roll_up_as_of(cases_df, payments_df, dated_by="due_D")


def _aggregate_column_family(history_df: DataFrame, suffixes: str) -> DataFrame:
    return roll_up(
        history_df, build_suffix_aggregations(history_df.columns, [suffixes])
    )
