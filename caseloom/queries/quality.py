"""Data quality profiles and audits of the raw tables. Review these before relying on a feature build."""

from pyspark.sql import DataFrame, SparkSession

from caseloom.conventions import filter_columns_by_suffix
from caseloom.frames import union_table_reports
from caseloom.operators import audits, profiles
from caseloom.queries.defaults import BASE, STATIC_TABLES
from caseloom.sources.catalog import STANDARD_TABLES, Catalog


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the null count and null ratio for every column of every table."""
    return union_table_reports(
        Catalog.at(data_dir).read_stored(spark), profiles.null_profile
    )


def cardinality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each column's exact distinct count after type casting, counting null as one value."""
    return profiles.profile_cardinality(Catalog.at(data_dir).read(spark))


def approx_cardinality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each column's approximate distinct count, for tables too large to count exactly."""
    return union_table_reports(
        Catalog.at(data_dir).read(spark), profiles.approx_cardinality_profile
    )


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles 1 to 99 of the amount and days-past-due columns in applications, contracts and payments."""
    tables = Catalog.at(
        data_dir, "static_0", "credit_bureau_a_1", "credit_bureau_a_2"
    ).read(spark)
    return union_table_reports(
        tables,
        lambda df: profiles.approx_percentiles(
            df, filter_columns_by_suffix(df.columns, "AP")
        ),
    )


def catalog_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each table's duplicate keys, orphan rows, uncovered cases and rows without a parent record."""
    catalog = Catalog.at(data_dir)
    return audits.audit_keys(catalog.read(spark), BASE, catalog.parents)


def case_fanout_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the rows per case in each history table and identify the case with the most rows."""
    history_tables = [
        table.name for table in Catalog.at(data_dir).sources if table.is_history
    ]
    return audits.profile_fanout(Catalog.at(data_dir, *history_tables).read(spark))


def source_coverage_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each table's weekly case coverage and the default rates of covered and uncovered cases."""
    tables = Catalog.at(data_dir).read(spark)
    return audits.coverage_by_week(tables.pop(BASE), tables)


def null_profile_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report weekly null ratios of the static features to detect drift in feature availability."""
    tables = Catalog.at(data_dir, BASE, *STATIC_TABLES).read(spark)
    return audits.audit_null_drift(tables.pop(BASE), tables)


def future_date_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit date columns for values after the decision date, which may indicate target leakage."""
    tables_with_dates = [name for name in STANDARD_TABLES if name != "applprev_2"]
    tables = Catalog.at(data_dir, *tables_with_dates).read(spark)
    return audits.audit_future_dates(tables.pop(BASE), tables)
