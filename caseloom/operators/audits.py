"""Data quality checks for a build's implicit assumptions: key integrity, stable coverage and no future dates.

To handle skew, audits either aggregate a hot case to one row before joining or distribute it across the join's tasks.
"""

import math
from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    datediff,
    explode,
    expr,
    lit,
    shiftright,
    try_divide,
)

from caseloom.conventions import (
    CASE_ID_COL,
    DECISION_DATE_COL,
    LABEL_COL,
    ORDINAL_COLS,
    WEEK_COL,
    filter_columns_by_suffix,
)
from caseloom.frames import (
    ROWS_PER_TASK,
    Tables,
    local_frame,
    union_table_reports,
    union_all,
)
from caseloom.functions.sql import FLOATING_TYPES, array_of, get_columns_by_type, quote
from caseloom.operators.joins import find_hot_keys, filter_to_cases, salted_join
from caseloom.operators.profiles import (
    unpivot_columns,
    column_name_at,
    null_profile,
    aggregate_per_column,
)
from caseloom.operators.screening import DEFAULT_RULES, ColumnRules

# For counting, a case's keys are partitioned into blocks of 2**8 ordinals per nesting level.
BLOCK_BITS = 8


def summarize_tables(tables: Tables) -> DataFrame:
    """Return each table's ``n_rows``, ``n_cases``, and ``earliest`` and ``latest`` date across all date columns."""

    def select_date_bounds(df: DataFrame) -> DataFrame:
        dates = array_of(map(quote, get_columns_by_type(df, {"date"})), "date")
        return df.selectExpr(
            CASE_ID_COL,
            f"array_min({dates}) AS earliest",
            f"array_max({dates}) AS latest",
        )

    summary_df = (
        union_table_reports(tables, select_date_bounds)
        .groupBy("table_name")
        .agg(
            count("*").alias("n_rows"),
            count_distinct(CASE_ID_COL).alias("n_cases"),
            F.min("earliest").alias("earliest"),
            F.max("latest").alias("latest"),
        )
    )
    return _include_empty_tables(tables, summary_df).fillna(0, ["n_rows", "n_cases"])


def audit_keys(
    tables: Tables, base_table: str, parents: Mapping[str, str]
) -> DataFrame:
    """Count each table's duplicate keys, orphans, uncovered cases and rows without a parent record.

    ``base_table`` names the cases table, and ``parents`` maps each depth-2 table to its depth-1 table.
    """
    ordinal_col = ORDINAL_COLS[0]

    def count_parentless_rows(child: str) -> DataFrame:
        parent_df = tables[parents[child]].select(CASE_ID_COL, ordinal_col).distinct()
        unmatched_df = (
            tables[child]
            .groupBy(CASE_ID_COL, ordinal_col)
            .count()
            .join(parent_df, [CASE_ID_COL, ordinal_col], "left_anti")
        )
        return unmatched_df.agg(
            lit(child).alias("table_name"),
            expr("coalesce(sum(count), 0) AS n_parentless_rows"),
        )

    key_counts_df = _count_rows_per_key(tables)
    case_counts_df = key_counts_df.groupBy("position", CASE_ID_COL).agg(
        F.sum("count").alias("n_rows"),
        count("*").alias("n_keys"),
        expr("count_if(count > 1) AS n_repeated"),
    )
    cases_df = tables[base_table].select(CASE_ID_COL).distinct()
    stats_df = (
        case_counts_df.join(
            cases_df.withColumn("known", lit(True)), CASE_ID_COL, "left"
        )
        .groupBy("position")
        .agg(
            expr("sum(n_rows) AS n_rows"),
            expr("sum(n_repeated) AS n_repeated_keys"),
            expr("sum(n_rows - n_keys) AS n_surplus_rows"),
            expr("sum(IF(known, 0, n_rows)) AS n_orphan_rows"),
            expr("count_if(known IS NULL) AS n_orphan_cases"),
            expr("count(known) AS n_covered"),
        )
        .withColumn("table_name", column_name_at(list(tables)))
        .drop("position")
    )
    n_uncovered = cases_df.agg(count("*")).scalar() - col("n_covered")
    report_df = (
        _include_empty_tables(tables, stats_df)
        .fillna(0)
        .withColumn("n_uncovered_cases", n_uncovered)
        .drop("n_covered")
    )
    if not parents:
        return report_df.withColumn("n_parentless_rows", lit(None).cast("bigint"))
    return report_df.join(
        union_all(map(count_parentless_rows, parents)), "table_name", "left"
    )


def profile_fanout(history_tables: Tables) -> DataFrame:
    """Profile rows per case in each history table, including exact quantiles and the largest case."""
    # A table of n rows has fewer than sqrt(2n) distinct case sizes, so these windows stay small.
    case_sizes = _count_rows_per_case(history_tables).groupBy("table_name", "n_rows")
    case_sizes = case_sizes.agg(
        count("*").alias("cases"), F.min(CASE_ID_COL).alias("first_case")
    )
    table_window = Window.partitionBy("table_name")
    cumulative_df = case_sizes.withColumns(
        {
            "so_far": F.sum("cases").over(table_window.orderBy("n_rows")),
            "total": F.sum("cases").over(table_window),
        }
    )
    stats_df = cumulative_df.groupBy("table_name").agg(
        expr("sum(cases) AS n_cases"),
        expr("sum(cases * n_rows) / sum(cases) AS mean_rows"),
        expr("min(n_rows) FILTER (WHERE so_far * 100 >= total * 50) AS median_rows"),
        expr("min(n_rows) FILTER (WHERE so_far * 100 >= total * 99) AS p99_rows"),
        expr("max(n_rows) AS max_rows"),
        expr("max_by(first_case, n_rows) AS top_case_id"),
        expr("max(n_rows) / sum(cases * n_rows) AS top_share"),
    )
    return _include_empty_tables(history_tables, stats_df).fillna(0, ["n_cases"])


def coverage_by_week(cases_df: DataFrame, tables: Tables) -> DataFrame:
    """Report case coverage per table and week, with the default rates of covered and uncovered cases."""
    cases_df = cases_df.select(CASE_ID_COL, WEEK_COL, LABEL_COL)
    weekly_totals_df = cases_df.groupBy(WEEK_COL).agg(
        count("*").alias("n_cases"), F.sum(LABEL_COL).alias("positives")
    )
    covered_df = (
        _count_rows_per_case(tables)
        .join(cases_df, CASE_ID_COL)
        .groupBy("table_name", WEEK_COL)
        .agg(
            count("*").alias("n_covered"),
            F.sum("n_rows").alias("n_rows"),
            F.sum(LABEL_COL).alias("covered_positives"),
        )
    )
    table_weeks_df = weekly_totals_df.withColumn(
        "table_name", explode(lit(list(tables)))
    )
    return (
        table_weeks_df.join(covered_df, ["table_name", WEEK_COL], "left")
        .fillna(0, ["n_covered", "n_rows", "covered_positives"])
        .selectExpr(
            "table_name",
            WEEK_COL,
            "n_cases",
            "n_covered",
            "n_rows",
            "try_divide(covered_positives, n_covered) AS rate_covered",
            "try_divide(positives - covered_positives, n_cases - n_covered) AS rate_uncovered",
        )
    )


def audit_null_drift(
    cases_df: DataFrame, tables: Tables, rules: ColumnRules = DEFAULT_RULES
) -> DataFrame:
    """Compute weekly null ratios for one-row-per-case tables.

    ``flips`` flags weeks where a column's sparsity check differs from its overall result.
    """
    case_weeks_df = cases_df.select(CASE_ID_COL, WEEK_COL)

    def profile_weekly_nulls(df: DataFrame) -> DataFrame:
        columns = [
            column for column in df.columns if column not in (CASE_ID_COL, WEEK_COL)
        ]
        return null_profile(
            df.drop(WEEK_COL).join(case_weeks_df, CASE_ID_COL), columns, by=[WEEK_COL]
        )

    column_window = Window.partitionBy("table_name", "column_name")
    total_nulls = F.sum("n_null").over(column_window)
    total_rows = F.sum("n_rows").over(column_window)
    sparsity_differs = rules.is_sparse(col("n_null"), col("n_rows")) != rules.is_sparse(
        total_nulls, total_rows
    )
    return union_table_reports(tables, profile_weekly_nulls).select(
        "table_name",
        "column_name",
        WEEK_COL,
        "n_rows",
        "null_ratio",
        (total_nulls / total_rows).alias("overall_ratio"),
        sparsity_differs.alias("flips"),
    )


def audit_future_dates(cases_df: DataFrame, tables: Tables) -> DataFrame:
    """For each date column, count the values and cases after the decision date and report the range of day offsets."""
    column_index, date_dfs = [], []
    for table_name, df in tables.items():
        date_cols = filter_columns_by_suffix(df.columns, "D")
        dates_df = unpivot_columns(df, date_cols, "date", keep=[CASE_ID_COL]).filter(
            "value IS NOT NULL"
        )
        date_dfs.append(
            dates_df.withColumn("position", col("position") + len(column_index))
        )
        column_index += [
            (table_name, column, position)
            for position, column in enumerate(date_cols, len(column_index))
        ]
    # Dates far outnumber cases, so use the decisions as the hash join's build side and stream the dates.
    all_dates_df = union_all(date_dfs)
    decisions_df = cases_df.select(CASE_ID_COL, DECISION_DATE_COL)
    joined_df = salted_join(
        decisions_df,
        all_dates_df,
        CASE_ID_COL,
        "inner",
        find_hot_keys(all_dates_df),
        hash_left=True,
    )
    offsets_df = joined_df.withColumn(
        "days", datediff("value", DECISION_DATE_COL).cast("bigint")
    )
    stats_df = offsets_df.groupBy("position").agg(
        expr("count(*) AS n_dates"),
        expr("count_if(days > 0) AS n_after"),
        expr(f"count(DISTINCT IF(days > 0, {CASE_ID_COL}, NULL)) AS n_cases_after"),
        F.min("days").alias("min_days"),
        F.max("days").alias("max_days"),
    )
    columns_df = local_frame(
        cases_df.sparkSession,
        column_index,
        "table_name string, column_name string, position int",
    )
    return (
        columns_df.join(stats_df, "position", "left")
        .drop("position")
        .fillna(0, ["n_dates", "n_after", "n_cases_after"])
    )


def count_nulls_after_join(
    cases_df: DataFrame, tables: Tables, rules: ColumnRules = DEFAULT_RULES
) -> DataFrame:
    """Count the nulls per column that left-joining one-row-per-case tables would give, without running the wide join."""
    case_count = cases_df.count()

    def count_matched_values(df: DataFrame) -> DataFrame:
        float_cols = get_columns_by_type(df, FLOATING_TYPES)
        return aggregate_per_column(
            filter_to_cases(df, cases_df, n_cases=case_count),
            [column for column in df.columns if column != CASE_ID_COL],
            lambda column: {
                "n_matched": "count(1)",
                "n_present": f"count({quote(column)})",
                "n_nan": (
                    f"count_if(isnan({quote(column)}))"
                    if column in float_cols
                    else "0L"
                ),
            },
        )

    n_cases = lit(case_count).cast("bigint")
    n_null = n_cases - col("n_present")
    return union_table_reports(tables, count_matched_values).select(
        col("column_name").alias("feature"),
        col("table_name").alias("source_table"),
        n_cases.alias("n_cases"),
        (n_cases - col("n_matched")).alias("n_unmatched"),
        n_null.alias("n_null"),
        "n_nan",
        try_divide(n_null, n_cases).alias("null_ratio"),
        rules.is_sparse(n_null, n_cases).alias("sparse_after_join"),
    )


def _count_rows_per_case(tables: Tables) -> DataFrame:
    counts_df = (
        _union_table_keys(tables)
        .groupBy("position", CASE_ID_COL)
        .agg(count("*").alias("n_rows"))
    )
    return counts_df.select(
        column_name_at(list(tables)).alias("table_name"), CASE_ID_COL, "n_rows"
    )


def _count_rows_per_key(tables: Tables) -> DataFrame:
    """Return the row ``count`` per key and table, identifying each table by ``position``.

    Keys are nearly unique, so the partition count scales with the row count. Partitioning by block
    splits up a skewed case, while keeping a typical case co-located for the later per-case aggregation.
    """
    block_cols = {
        f"_block_{ordinal}": shiftright(ordinal, BLOCK_BITS) for ordinal in ORDINAL_COLS
    }
    keys_df = _union_table_keys(tables).withColumns(block_cols)
    n_partitions = max(
        keys_df.sparkSession.sparkContext.defaultParallelism,
        math.ceil(keys_df.count() / ROWS_PER_TASK),
    )
    repartitioned_df = keys_df.repartition(n_partitions, CASE_ID_COL, *block_cols)
    return (
        repartitioned_df.groupBy("position", CASE_ID_COL, *block_cols, *ORDINAL_COLS)
        .count()
        .drop(*block_cols)
    )


def _union_table_keys(tables: Tables) -> DataFrame:
    """Union the case ID and ordinal columns of all tables, tagging each row with its table's ``position``."""
    return union_all(
        df.selectExpr(
            f"{position} AS position",
            CASE_ID_COL,
            *[
                ordinal if ordinal in df.columns else f"0L AS {ordinal}"
                for ordinal in ORDINAL_COLS
            ],
        )
        for position, df in enumerate(tables.values())
    )


def _include_empty_tables(tables: Tables, report_df: DataFrame) -> DataFrame:
    """Add a row of nulls for each empty table, which a grouped aggregation would omit."""
    table_names_df = local_frame(
        report_df.sparkSession, [(name,) for name in tables], "table_name string"
    )
    return table_names_df.join(report_df, "table_name", "left")
