"""Ingest an unvalidated feed: cast valid rows and quarantine invalid rows with a rejection reason."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count_if, expr, lit, when

from caseloom.conventions import CASE_ID_COL, ORDINAL_COLS, resolve_target_type
from caseloom.functions.casts import is_uncastable
from caseloom.operators.columns import cast_by_convention
from caseloom.sinks.tables import write_tables

STATUS = "status"
ACCEPTED = "accepted"
MISSING_KEY = "missing_key"

# Row status for a failed cast, by target type. Order matters: the first match takes precedence.
BAD_VALUE_STATUS_BY_TYPE = {
    "bigint": "bad_ordinal",
    "double": "bad_amount",
    "date": "bad_date",
}


@dataclass(frozen=True)
class IngestionResult:
    """Persisted ingestion output: typed accepted rows, and quarantined rows with raw values and ``status``."""

    accepted: DataFrame
    quarantined: DataFrame

    def ledger(self) -> DataFrame:
        """Return every feed row with its status, casting values where possible."""
        accepted_df = self.accepted.withColumn(STATUS, lit(ACCEPTED))
        return accepted_df.unionByName(
            cast_by_convention(self.quarantined, strict=False)
        )

    def counts_by_case(self) -> DataFrame:
        """Return the ``n_accepted`` and ``n_quarantined`` row counts for each case."""
        is_accepted = col(STATUS) == ACCEPTED
        count_exprs = count_if(is_accepted).alias("n_accepted"), count_if(
            ~is_accepted
        ).alias("n_quarantined")
        return self.ledger().groupBy(CASE_ID_COL).agg(*count_exprs)


def row_status(feed_df: DataFrame) -> Column:
    """Build an expression that evaluates to a row's rejection reason, or ``accepted`` if it is valid."""
    key_cols = [key for key in (CASE_ID_COL, *ORDINAL_COLS) if key in feed_df.columns]
    rejection_rules = [(f"{key} IS NULL", MISSING_KEY) for key in key_cols] + [
        (is_uncastable(column, source_type, target_type), status)
        for target_type, status in BAD_VALUE_STATUS_BY_TYPE.items()
        for column, source_type in feed_df.dtypes
        if source_type != target_type == resolve_target_type(column, source_type)
    ]
    return coalesce(
        *[when(expr(condition), status) for condition, status in rejection_rules],
        lit(ACCEPTED),
    )


def ingest_with_quarantine(feed_df: DataFrame, output_dir: str) -> IngestionResult:
    """Write a feed to the ``accepted`` and ``quarantined`` tables. A rerun overwrites both."""
    validated_df = feed_df.withColumn(STATUS, row_status(feed_df))
    tables = {
        "accepted": cast_by_convention(
            validated_df.filter(col(STATUS) == ACCEPTED).drop(STATUS)
        ),
        "quarantined": validated_df.filter(col(STATUS) != ACCEPTED),
    }
    return IngestionResult(**write_tables(feed_df.sparkSession, tables, output_dir))
