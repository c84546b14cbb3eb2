"""Queries that read, cast and join the raw tables."""

from pyspark.sql import DataFrame, SparkSession

from caseloom.conventions import CASE_ID_COL, resolve_target_type
from caseloom.frames import local_frame, union_table_reports
from caseloom.functions.sql import get_columns_by_type
from caseloom.operators import columns, joins
from caseloom.operators.audits import summarize_tables
from caseloom.operators.profiles import cast_failures, get_string_columns_to_cast
from caseloom.operators.rollup import build_suffix_aggregations, roll_up
from caseloom.plans import quarantine
from caseloom.queries.defaults import BASE, UNVALIDATED_FEED
from caseloom.sinks.workspace import new_scratch_path
from caseloom.sources.catalog import Catalog, read_table

# Tables whose source systems deliver some numbers or dates as strings.
STRING_ENCODED_TABLES = (
    "case_base",
    "static_cb_0",
    "static_0",
    "applprev_1",
    "tax_registry_a_1",
    "tax_registry_b_1",
    "tax_registry_c_1",
    "credit_bureau_a_1",
    "person_1",
)


def scan_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw base table from a single file or multiple shards."""
    return Catalog.at(data_dir, BASE).read_stored(spark)[BASE]


def load_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each table after casting: row and case counts, column counts by type, and date range."""
    catalog = Catalog.at(data_dir)
    shards_by_table = catalog.find(spark)
    typed_tables = {name: shards.typed() for name, shards in shards_by_table.items()}

    def count_columns(table_name: str) -> list[int]:
        source_dtypes = [
            field for scan in shards_by_table[table_name].scans for field in scan.dtypes
        ]
        cast_cols = {
            column
            for column, dtype in source_dtypes
            if resolve_target_type(column, dtype) != dtype
        }
        type_counts = [
            len(get_columns_by_type(typed_tables[table_name], {dtype}))
            for dtype in ("double", "date", "string")
        ]
        return [len(typed_tables[table_name].columns), *type_counts, len(cast_cols)]

    count_cols = ["n_columns", "n_double", "n_date", "n_text", "n_retyped"]
    column_counts_df = local_frame(
        spark,
        [
            (table.name, table.depth, *count_columns(table.name))
            for table in catalog.tables
        ],
        "table_name string, depth int, "
        + ", ".join(f"{column} int" for column in count_cols),
    )
    report_df = column_counts_df.join(summarize_tables(typed_tables), "table_name")
    return report_df.select(
        "table_name", "depth", "n_rows", "n_cases", *count_cols, "earliest", "latest"
    )


def cast_by_convention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the applications table, casting each column according to the naming convention."""
    return read_table(spark, data_dir, "static_0")


def cast_failure_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per column, the string values that would fail a strict cast, without raising an error."""
    raw_tables = Catalog.at(data_dir, *STRING_ENCODED_TABLES).read_stored(spark)
    return union_table_reports(
        {name: df for name, df in raw_tables.items() if get_string_columns_to_cast(df)},
        cast_failures,
    )


def ingest_with_quarantine(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Split the unvalidated tax feed into accepted and quarantined tables, and return every row with its status."""
    feed_df = Catalog.at(data_dir, UNVALIDATED_FEED).read_stored(spark)[
        UNVALIDATED_FEED
    ]
    return quarantine.ingest_with_quarantine(
        feed_df, output or new_scratch_path(spark, "tax-feed")
    ).ledger()


def merge_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join cases to their raw bureau, deposit and tax rows, producing one row per combination."""
    tables = Catalog.at(
        data_dir, BASE, "static_cb_0", "deposit_1", UNVALIDATED_FEED
    ).read_stored(spark)
    return joins.merge_tables(tables.pop(BASE), tables, repeated_keys=True)


def relative_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each case's bureau dates and aggregated deposit dates as signed days from its decision date."""
    cases_df, bureau_df, deposits_df = (
        Catalog.at(data_dir, BASE, "static_cb_0", "deposit_1").read(spark).values()
    )
    date_tables = {
        "bureau": columns.select_by_suffix(bureau_df, "D"),
        "deposits": roll_up(
            deposits_df, build_suffix_aggregations(deposits_df.columns, ["D"])
        ),
    }
    return columns.to_relative_days(joins.merge_tables(cases_df, date_tables))


def select_by_suffix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the amount and payment delay columns of the applications table, prefixed with ``application_``."""
    return columns.select_by_suffix(
        read_table(spark, data_dir, "static_0"), "AP", prefix="application_"
    )


def split_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the key and categorical columns (strings after casting) of the applications table."""
    return columns.split_by_type(
        columns.mark_categoricals(read_table(spark, data_dir, "static_0")), CASE_ID_COL
    )[1]
