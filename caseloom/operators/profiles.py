"""Column profiling. Each profile takes a single pass over the table, regardless of its width."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode_outer,
    expr,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    spark_partition_id,
    try_divide,
)

from caseloom.conventions import resolve_target_type
from caseloom.frames import Tables, local_frame, union_all
from caseloom.functions.casts import is_uncastable
from caseloom.functions.numbers import nan_as_null
from caseloom.functions.sql import (
    FLOATING_TYPES,
    INTEGRAL_TYPES,
    array_of,
    json_literal,
    literal,
    quote,
)
from caseloom.operators.running import exclusive_running_sum

# A HyperLogLog sketch of 2**14 buckets takes 8 KB and has a standard error of 0.8%.
SKETCH_BITS = 14

# Per-task sketches are first merged in this many groups (lanes), so no single reducer receives them all.
SKETCH_LANES = 1024

# Together these types store any value losslessly, without formatting numbers or dates as strings.
VALUE_SLOT_TYPES = {"whole": "bigint", "real": "double", "text": "string"}


def aggregate_per_column(
    frame: DataFrame,
    columns: Sequence[str],
    build_aggs: Callable[[str], dict[str, str]],
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute the named aggregates ``build_aggs(column)`` in one pass, returning one row per column."""

    def build_struct(column: str) -> str:
        fields = {"column_name": literal(column), **build_aggs(column)}
        return f"struct({', '.join(f'{expression} AS {name}' for name, expression in fields.items())})"

    rows = expr(f"array({', '.join(map(build_struct, columns))})").alias("_rows")
    return frame.groupBy(*by).agg(rows).select(*by, inline("_rows"))


def aggregate_per_lane(
    frame: DataFrame,
    columns: Sequence[str],
    build_aggs: Callable[[str], dict[str, str]],
    by: Sequence[str] = (),
) -> DataFrame:
    """Run :func:`aggregate_per_column` per group of partitions, and once on zero rows so empty input has results."""
    bucketed_df = frame.withColumn("_lane", spark_partition_id() % SKETCH_LANES)
    partials_df = aggregate_per_column(
        bucketed_df, columns, build_aggs, [*by, "_lane"]
    ).drop("_lane")
    return partials_df.unionByName(
        aggregate_per_column(frame.limit(0), columns, build_aggs),
        allowMissingColumns=True,
    )


def compute_quantile_points(
    frame: DataFrame, columns: Sequence[str], n_points: int, by: Sequence[str] = ()
) -> DataFrame:
    """Return quantile points per column: an observed ``value`` with a ``weight`` of ``n_points`` per value represented.

    Each lane yields evenly spaced quantiles. The spacing and the sketch each add at most half of
    ``1 / n_points`` of error to the CDF. A lane with no numeric values yields a null with weight 0.
    """
    probabilities = json_literal(
        [(point + 0.5) / n_points for point in range(n_points)], "array<double>"
    )

    def build_aggs(column: str) -> dict[str, str]:
        value = nan_as_null(quote(column))
        return {
            "weight": f"count({value})",
            "points": f"percentile_approx({value}, {probabilities}, {2 * n_points})",
        }

    return (
        aggregate_per_lane(frame, columns, build_aggs, by)
        .withColumn("value", explode_outer("points"))
        .drop("points")
    )


def unpivot_columns(
    frame: DataFrame, columns: Sequence[str], dtype: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot to one row per cell, with the ``keep`` columns, the column's ``position`` and its ``value``."""
    values = array_of(map(quote, columns), dtype)
    return frame.selectExpr(
        *map(quote, keep), f"posexplode({values}) AS (position, value)"
    )


def column_name_at(columns: Sequence[str], position_col: str = "position") -> Column:
    """Look up a column name by position. Using positions instead of names keeps shuffled rows small."""
    return expr(f"{array_of(map(literal, columns), 'string')}[{position_col}]")


def null_counts(column: str) -> dict[str, str]:
    """Return the ``n_rows`` and ``n_null`` aggregate expressions. NaN and empty strings are not null."""
    return {"n_rows": "count(1)", "n_null": f"count(1) - count({quote(column)})"}


def count_distinct_capped(column: str, limit: int) -> str:
    """Return an aggregate expression that counts distinct values, including null, capped at ``limit``.

    A theta sketch keeps every value's 64-bit hash and only starts estimating once it is full. This
    one is sized at over four times the limit, so the count is exact in bounded memory.
    """
    bits = max(4, limit.bit_length() + 2)
    return f"least(theta_sketch_estimate(theta_sketch_agg(xxhash64({quote(column)}), {bits})), {limit})"


def null_profile(
    frame: DataFrame, columns: Sequence[str] | None = None, by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``n_rows``, ``n_null`` and ``null_ratio`` for each column, within each group of ``by``."""
    counts_df = aggregate_per_column(frame, columns or frame.columns, null_counts, by)
    return counts_df.withColumn("null_ratio", try_divide("n_null", "n_rows"))


def profile_cardinality(tables: Tables) -> DataFrame:
    """Compute the exact ``n_distinct`` of every column in every table. Null and NaN each count as one value.

    Cells are deduplicated by column and value before and after a single shuffle, so neither
    frequent values nor high-cardinality columns cause skew.
    """
    column_rows, unpivoted_dfs = [], []
    for table, frame in tables.items():
        unpivoted_dfs.append(_unpivot_by_type(frame, first_position=len(column_rows)))
        column_rows += [
            (table, column, position)
            for position, column in enumerate(frame.columns, len(column_rows))
        ]
    is_null = " AND ".join(f"{slot} IS NULL" for slot in VALUE_SLOT_TYPES)
    counts_df = union_all(unpivoted_dfs).distinct().groupBy("position")
    counts_df = counts_df.agg(
        count("*").alias("n_distinct"), expr(f"bool_or({is_null}) AS has_null")
    )
    columns_df = local_frame(
        counts_df.sparkSession,
        column_rows,
        "table_name string, column_name string, position int",
    )
    return (
        columns_df.join(counts_df, "position", "left")
        .drop("position")
        .fillna({"n_distinct": 0, "has_null": False})
    )


def approx_cardinality_profile(frame: DataFrame, bits: int = SKETCH_BITS) -> DataFrame:
    """Estimate each column's ``approx_distinct`` with a fixed-size HyperLogLog sketch, without shuffling values.

    Values are hashed first, so null, NaN and the empty string each count as one value.
    """

    def build_aggs(column: str) -> dict[str, str]:
        return {
            **null_counts(column),
            "sketch": f"hll_sketch_agg(xxhash64({quote(column)}), {bits})",
        }

    merged_df = (
        aggregate_per_lane(frame, frame.columns, build_aggs)
        .groupBy("column_name")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            (F.sum("n_null") > 0).alias("has_null"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_distinct"),
        )
    )
    position = expr(
        f"array_position({array_of(map(literal, frame.columns), 'string')}, column_name)"
    )
    return merged_df.repartition(1).sortWithinPartitions(position)


def approx_percentiles(
    frame: DataFrame, columns: Sequence[str], rank_error: float = 0.0005
) -> DataFrame:
    """Estimate percentiles 1 to 99 per column. Each is an observed value within ``rank_error`` of the target rank."""
    points_per_percent = math.ceil(1 / rank_error / 100)
    points_df = compute_quantile_points(frame, columns, 100 * points_per_percent)
    window = Window.partitionBy("column_name")
    ranked_df = (
        points_df.groupBy("column_name", "value")
        .agg(F.sum("weight").alias("weight"))
        .withColumns(
            {
                "before": exclusive_running_sum("weight", window.orderBy("value")),
                "total": F.sum("weight").over(window),
            }
        )
    )
    # Map each value to the percentiles its weight covers. A column with no numeric values gets null for all.
    ranges_df = ranked_df.selectExpr(
        "*",
        "IF(total = 0, 1, before div (total div 100) + 1) AS lowest",
        "IF(total = 0, 99, least((before + weight) div (total div 100), 99)) AS highest",
    )
    return ranges_df.filter("lowest <= highest").selectExpr(
        "column_name",
        "explode(sequence(int(lowest), int(highest))) AS percentile",
        f"total div {100 * points_per_percent} AS n_values",
        "value AS approx_value",
    )


def category_frequencies(frame: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute ``n_rows`` and the ``share`` of all rows for each non-null value of the given string columns."""
    counts_df = (
        unpivot_columns(frame, columns, "string")
        .filter("value IS NOT NULL")
        .groupBy("position", "value")
        .count()
    )
    total_rows = frame.agg(count("*")).scalar()
    return counts_df.select(
        column_name_at(columns).alias("column_name"),
        col("value").alias("category"),
        col("count").alias("n_rows"),
        (col("count") / total_rows).alias("share"),
    )


def get_string_columns_to_cast(stored: DataFrame) -> list[str]:
    """Return the string columns whose names imply a different target type."""
    return [
        column
        for column, dtype in stored.dtypes
        if dtype == "string" != resolve_target_type(column, dtype)
    ]


def cast_failures(stored: DataFrame) -> DataFrame:
    """Report the count and minimum of uncastable values for each column in :func:`get_string_columns_to_cast`."""

    def build_aggs(column: str) -> dict[str, str]:
        target_type = resolve_target_type(column, "string")
        cast_fails = is_uncastable(column, "string", target_type)
        return {
            "wanted_type": literal(target_type),
            **null_counts(column),
            "n_bad": f"count_if({cast_fails})",
            "least_bad": f"min(IF({cast_fails}, {quote(column)}, NULL))",
        }

    return aggregate_per_column(stored, get_string_columns_to_cast(stored), build_aggs)


def _unpivot_by_type(frame: DataFrame, first_position: int) -> DataFrame:
    """Unpivot to one row per cell, with the value in its ``VALUE_SLOT_TYPES`` column and null in the others."""

    def build_struct(position: int, column: str, dtype: str) -> str:
        value = f"unix_date({quote(column)})" if dtype == "date" else quote(column)
        target_slot = (
            "whole"
            if dtype in INTEGRAL_TYPES | {"boolean", "date"}
            else "real" if dtype in FLOATING_TYPES else "text"
        )
        slots = [
            f"CAST({value if slot == target_slot else 'NULL'} AS {slot_type}) AS {slot}"
            for slot, slot_type in VALUE_SLOT_TYPES.items()
        ]
        return f"struct({position} AS position, {', '.join(slots)})"

    if not frame.columns:
        return _unpivot_by_type(frame.sparkSession.range(0), first_position)
    structs = [
        build_struct(position, *column)
        for position, column in enumerate(frame.dtypes, first_position)
    ]
    return frame.selectExpr(f"inline(array({', '.join(structs)}))")
