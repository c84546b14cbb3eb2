"""Joins between the cases and other tables, with salting for skewed keys."""

from collections.abc import Collection, Sequence
from math import ceil, prod

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count_if,
    desc,
    explode,
    lit,
    pmod,
    spark_partition_id,
    when,
)

from caseloom.conventions import CASE_ID_COL
from caseloom.frames import (
    ROWS_PER_TASK,
    Tables,
    local_frame,
    get_shuffle_partitions,
    union_all,
)
from caseloom.functions.sql import quote

COLLISION_SUFFIX = "_right"

# A join key with more rows than this is salted across multiple tasks.
ROWS_PER_SALT_BUCKET = 100_000

# Caps both the number of salted keys and the buckets per key, which bounds the data collected and
# broadcast. Any remaining key has under 1/4096 of the rows and is joined without salting.
MAX_SALT_BUCKETS = 4096

# Maximum number of key ranges pushed down to a scan. Together they cover all requested keys.
MAX_KEY_RANGES = 32


def resolve_joined_names(
    existing_names: Collection[str],
    columns: Sequence[str],
    table_name: str,
    prefix: bool = False,
) -> list[str]:
    """Return output names for a table's columns that don't collide with ``existing_names``, ignoring case as Spark does.

    A colliding name gets the suffix ``_right``, and a second collision raises ``ValueError``. With ``prefix``,
    names become ``<table_name>__<column>``, which preserves their suffix letter.
    """
    used_names = {name.lower() for name in existing_names}
    names = []
    for column in columns:
        name = f"{table_name}__{column}" if prefix else column
        if name.lower() in used_names:
            name += COLLISION_SUFFIX
        if name.lower() in used_names:
            raise ValueError(
                f"column {column} of table {table_name} clashes twice; prefix the tables instead"
            )
        used_names.add(name.lower())
        names.append(name)
    return names


def merge_tables(
    base_df: DataFrame,
    tables: Tables,
    join_key: str = CASE_ID_COL,
    prefix: bool = False,
    repeated_keys: bool = False,
) -> DataFrame:
    """Left-join the tables onto ``base_df`` in order, keeping a single join key column.

    Null keys never match, and duplicate keys in a table multiply rows. Set ``repeated_keys``
    when duplicates are expected, so that high-fanout keys are detected and salted.
    """
    output_exprs = {column: quote(column) for column in base_df.columns}
    struct_dfs = []
    for position, (table_name, df) in enumerate(tables.items()):
        # Pack each table into a struct so that later joins copy it as one value instead of field by field.
        struct_col, columns = f"_table_{position}", [
            column for column in df.columns if column != join_key
        ]
        struct_dfs.append(
            df.selectExpr(
                quote(join_key),
                f"struct({', '.join(map(quote, columns))}) AS {struct_col}",
            )
        )
        names = resolve_joined_names(output_exprs, columns, table_name, prefix)
        output_exprs.update(
            {
                name: f"{struct_col}.{quote(column)}"
                for name, column in zip(names, columns)
            }
        )

    hot_key_counts = (
        _find_high_fanout_keys([base_df, *struct_dfs], join_key)
        if repeated_keys
        else {}
    )
    merged_df = base_df
    for position, df in enumerate(struct_dfs, 1):
        # Salt each hot key on its larger side, so that rows multiplied by an earlier join don't end up in one task.
        left_hot_keys, right_hot_keys = {}, {}
        for value, counts in hot_key_counts.items():
            n_left = prod(max(count, 1) for count in counts[:position])
            n_right = counts[position]
            if (
                n_buckets := _count_salt_buckets(
                    n_left * max(n_right, 1), ROWS_PER_SALT_BUCKET
                )
            ) > 1:
                (left_hot_keys if n_left > n_right else right_hot_keys)[
                    value
                ] = n_buckets
        merged_df = salted_join(
            merged_df, df, join_key, "left", right_hot_keys, left_hot_keys
        )
    return merged_df.selectExpr(
        *[f"{expr} AS {quote(name)}" for name, expr in output_exprs.items()]
    )


def combine_feature_blocks(
    numeric_df: DataFrame, categorical_df: DataFrame, join_key: str = CASE_ID_COL
) -> DataFrame:
    """Combine the numeric and categorical features of the same cases. Spark has no row index, so they are joined by key."""
    return merge_tables(numeric_df, {"categorical": categorical_df}, join_key)


def filter_to_cases(
    df: DataFrame, cases_df: DataFrame, join_key: str = CASE_ID_COL, n_cases: int = 0
) -> DataFrame:
    """Filter a one-row-per-case table to the given cases with a semi join.

    Keys compress so well that Spark would broadcast many millions of them to every task. When ``n_cases``
    is large, a shuffle hash join is used instead, so each task holds only its own partition of the keys.
    """
    keys_df = cases_df.select(join_key)
    if n_cases > ROWS_PER_TASK:
        n_partitions = max(
            get_shuffle_partitions(keys_df.sparkSession), ceil(n_cases / ROWS_PER_TASK)
        )
        keys_df = keys_df.repartition(n_partitions, join_key).hint("shuffle_hash")
    return df.join(keys_df, join_key, "left_semi")


def build_key_range_filter(cases_df: DataFrame, key_col: str = CASE_ID_COL) -> Column:
    """Build a range predicate matching all non-null integer keys of the cases, and few others if they are clustered.

    Unlike a join, it is pushed down to the scans, which can then skip gaps such as that between one late case and today's.
    """
    min_key, max_key = cases_df.agg(F.min(key_col), F.max(key_col)).first()
    if min_key is None:
        return lit(False)
    bucket_width = (max_key - min_key) // (MAX_KEY_RANGES - 1) + 1
    key_buckets = cases_df.dropna(subset=[key_col]).groupBy(
        F.expr(f"{quote(key_col)} div {bucket_width}L")
    )
    ranges = []
    for _, low, high in sorted(
        key_buckets.agg(F.min(key_col), F.max(key_col)).collect()
    ):
        is_adjacent = ranges and ranges[-1][1] + 1 == low
        ranges.append((ranges.pop()[0] if is_adjacent else low, high))
    return F.expr(
        " OR ".join(
            f"({quote(key_col)} >= {low} AND {quote(key_col)} <= {high})"
            for low, high in ranges
        )
    )


def join_history(
    cases_df: DataFrame, history_df: DataFrame, join_key: str = CASE_ID_COL
) -> DataFrame:
    """Inner-join history rows to their cases, salting hot keys to avoid skew."""
    return salted_join(
        cases_df, history_df, join_key, "inner", find_hot_keys(history_df, join_key)
    )


def find_hot_keys(
    df: DataFrame,
    join_key: str = CASE_ID_COL,
    rows_per_slice: int = ROWS_PER_SALT_BUCKET,
) -> dict:
    """Return the keys with more than ``rows_per_slice`` rows, each mapped to the number of salt buckets it needs."""
    counts_df = (
        df.filter(col(join_key).isNotNull())
        .groupBy(join_key)
        .count()
        .filter(col("count") > rows_per_slice)
    )
    hot_key_counts = (
        counts_df.orderBy(desc("count"), join_key).limit(MAX_SALT_BUCKETS).collect()
    )
    return {
        value: _count_salt_buckets(count, rows_per_slice)
        for value, count in hot_key_counts
    }


def salted_join(
    left_df: DataFrame,
    right_df: DataFrame,
    join_key: str,
    how: str,
    right_hot_keys: dict,
    left_hot_keys: dict | None = None,
    hash_left: bool = False,
) -> DataFrame:
    """Perform an inner or left join, salting each side's hot keys. The two sets of hot keys must be disjoint.

    Spark's built-in skew handling can't split the right side of a left join, and skips any join
    whose partitioning is reused by the next step, such as a rollup on the same key.

    With ``hash_left``, ``left_df`` is the in-memory build side of a shuffle hash join, which avoids sorting ``right_df``.
    """

    def apply_join_hint(df: DataFrame) -> DataFrame:
        return df.hint("shuffle_hash") if hash_left else df

    salt_plan = [
        (*entry, side)
        for side, keys in [("right", right_hot_keys), ("left", left_hot_keys or {})]
        for entry in keys.items()
    ]
    if not salt_plan:
        return apply_join_hint(left_df).join(right_df, join_key, how)
    schema = f"{quote(join_key)} {dict(right_df.dtypes)[join_key]}, _slices int, _salted string"
    salt_plan_df = broadcast(local_frame(left_df.sparkSession, salt_plan, schema))

    def add_salt(df: DataFrame, side: str) -> DataFrame:
        # Hashing the partition ID also spreads exact duplicates, and a retried task computes the same salt.
        salt = pmod(F.hash(spark_partition_id(), *map(quote, df.columns)), "_slices")
        salted_df = df.join(salt_plan_df, join_key, "left").withColumn(
            "_slice", when(col("_salted") == side, salt)
        )
        target_buckets = F.expr(
            "sequence(nvl(_slice, 0), coalesce(_slice, _slices - 1, 0))"
        )
        return salted_df.withColumn("_slice", explode(target_buckets))

    salted_right_df = (
        add_salt(right_df, "right")
        .drop("_slices", "_salted")
        .withColumn("_matched", lit(True))
    )
    joined_df = apply_join_hint(add_salt(left_df, "left")).join(
        salted_right_df, [join_key, "_slice"], how
    )
    # A right-side hot key always has matches, so its empty salt buckets must not produce null-padded rows.
    return joined_df.filter("NOT _salted <=> 'right' OR _matched").drop(
        "_slices", "_salted", "_slice", "_matched"
    )


def _find_high_fanout_keys(
    dfs: Sequence[DataFrame], join_key: str
) -> dict[object, list[int]]:
    """Return the first DataFrame's keys whose join fanout is too large for one task, with their row count in each input."""
    keys_df = union_all(
        df.select(join_key, lit(position).alias("_frame"))
        for position, df in enumerate(dfs)
    )
    counts = array(
        *(count_if(col("_frame") == position) for position in range(len(dfs)))
    )
    counts_df = (
        keys_df.filter(col(join_key).isNotNull())
        .groupBy(join_key)
        .agg(counts.alias("_counts"))
        .filter("_counts[0] > 0")
    )
    fanout = F.expr("aggregate(_counts, 1D, (product, n) -> product * greatest(n, 1))")
    return dict(
        counts_df.filter(fanout > ROWS_PER_SALT_BUCKET)
        .orderBy(fanout.desc(), join_key)
        .limit(MAX_SALT_BUCKETS)
        .collect()
    )


def _count_salt_buckets(n_rows: int, rows_per_slice: int) -> int:
    return min(-(-n_rows // rows_per_slice), MAX_SALT_BUCKETS)
