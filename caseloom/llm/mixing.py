"""Mix sources to target weights by sampling blocks of words, using only DataFrame functions.

1. Each source's documents are concatenated in pseudorandom order and split into blocks.
2. Each output shard samples its number of slots per source from a multinomial distribution.
3. A source's slots, numbered across shards, are mapped to blocks by a pseudorandom permutation.
   Each pass over the source uses a new permutation, so it samples blocks without replacement.
4. Blocks are joined to slots on source and block index.

All randomness comes from seeded hashes of the data, so reruns and task retries are deterministic on any cluster.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    explode_outer,
    expr,
    floor,
    get,
    greatest,
    least,
    lit,
    nanvl,
    pmod,
    regexp_count,
    regexp_extract_all,
    row_number,
    sequence,
    shiftrightunsigned,
    sort_array,
    sqrt,
    struct,
    transform,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from caseloom.functions.sql import json_literal
from caseloom.llm.corpus import WORD_PATTERN, stored, text_or_empty

MAX_SOURCES = 100_000
SHUFFLE_ROUNDS = 48


@dataclass(frozen=True)
class MixRules:
    """Mixing settings: sample ``total_share`` times the corpus's words, capping each source at ``max_repeats`` passes."""

    total_share: float = 1.0
    max_repeats: float = 2.0
    block_words: int = 1024
    shard_blocks: int = 256
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            min(self.block_words, self.shard_blocks) < 1
            or min(self.total_share, self.max_repeats) < 0
        ):
            raise ValueError(
                "blocks and shards need a size, and shares can't be negative"
            )


def weights_by_source(weights: Mapping[str | None, float]) -> Column:
    """Return a column that looks up each source's weight. Unlisted sources are treated as having weight 0."""
    named_weights = {
        source: float(weight)
        for source, weight in weights.items()
        if source is not None
    }
    source_weight = try_element_at(
        expr(json_literal(named_weights, "map<string, double>")), col("source")
    )
    return when(col("source").isNull(), float(weights.get(None, 0))).otherwise(
        source_weight
    )


def cyclic_weights(weights: Sequence[float]) -> Column:
    """Assign weights round-robin to sources sorted by code point, with null last."""
    rank = row_number().over(Window.orderBy(col("source").asc_nulls_last())) - 1
    return get(array(*(lit(float(weight)) for weight in weights)), rank % len(weights))


@dataclass(frozen=True)
class Mixture:
    """A sampled mixture: ``sources`` holds per-source targets, and ``slots`` maps each output slot to a source block."""

    docs: DataFrame
    sizes: DataFrame
    sources: DataFrame
    slots: DataFrame
    rules: MixRules

    def blocks(self) -> DataFrame:
        """Return the training data: ``shard``, ``slot``, ``source``, ``block``, ``n_words``, ``doc_ids`` and ``text``.

        Words are separated by a single space, and documents by a newline. A partial block occurs only
        at the end of a source or where the source reaches its target.
        """
        block_words = self.rules.block_words
        offsets_df = self._placed(
            _add_word_count_and_sort_key(self.docs, self.rules.seed)
        ).withColumn("words", regexp_extract_all("text", lit(WORD_PATTERN), 0))
        words = F.slice(
            "words", col("first_word").cast("int") + 1, col("span_words").cast("int")
        )
        span = struct("in_block", "doc_id", array_join(words, " ").alias("text"))
        spans_df = (
            _split_into_block_spans(offsets_df, block_words)
            .filter("span_words > 0")
            .select("number", "block", span.alias("piece"))
        )
        spans_by_block = spans_df.repartition("number", "block").groupBy(
            "number", "block"
        )
        joined_df = self.slots.join(
            spans_by_block.agg(sort_array(collect_list("piece")).alias("pieces")),
            ["number", "block"],
        )

        def truncate_span(span: Column) -> Column:
            truncated = call_function(
                "substring_index",
                span["text"],
                lit(" "),
                col("n_words") - span["in_block"],
            )
            return when(col("n_words") == block_words, span["text"]).otherwise(
                truncated
            )

        used_spans = F.filter("pieces", lambda span: span["in_block"] < col("n_words"))
        content_cols = [
            used_spans["doc_id"].alias("doc_ids"),
            array_join(transform(used_spans, truncate_span), "\n").alias("text"),
        ]
        return joined_df.select(
            "shard", "slot", "source", "block", "n_words", *content_cols
        )

    def usage(self) -> DataFrame:
        """Return ``doc_id``, ``size``, ``source_size``, ``target``, ``taken`` (words sampled) and ``source`` per input row.

        Joins the same blocks as :meth:`blocks`, but uses document spans without their text.
        """
        spans_df = _split_into_block_spans(
            self._placed(self.sizes), self.rules.block_words
        )
        joined_df = spans_df.join(
            self.slots.select("number", "block", "n_words"), ["number", "block"], "left"
        )
        remaining_words = greatest(
            coalesce("n_words", lit(0)) - col("in_block"), lit(0)
        )
        doc_cols = ["doc_id", "size", "source_size", "target"]
        spans_by_doc = joined_df.groupBy("number", "part", "rank", "source", *doc_cols)
        return spans_by_doc.agg(
            F.sum(least("span_words", remaining_words)).alias("taken")
        ).select(*doc_cols, "taken", "source")

    def _placed(self, docs: DataFrame) -> DataFrame:
        """Add the ``offset`` of each row's first word within its source.

        A source with n rows is range-partitioned by sort key into about sqrt(n) buckets. Running sums are
        computed within buckets and over bucket totals, so even the largest source is never sorted by one task.
        """
        bucket = floor(col("ticket") / float(2**63) * ceil(sqrt("source_rows")))
        sources_df = broadcast(self.sources.withColumnRenamed("source", "name"))

        def assign_buckets(df: DataFrame) -> DataFrame:
            return df.join(
                sources_df, col("source").eqNullSafe(col("name"))
            ).withColumn("part", bucket)

        bucket_totals_df = (
            assign_buckets(self.sizes)
            .groupBy("number", "part")
            .agg(F.sum("size").alias("size"))
        )
        source_window = Window.partitionBy("number").orderBy("part")
        bucket_offsets_df = bucket_totals_df.select(
            "number",
            "part",
            _exclusive_running_sum("size", source_window).alias("start"),
        )
        bucket_window = Window.partitionBy("number", "part").orderBy(
            "ticket", "doc_id", "size"
        )
        position_cols = {
            "offset": col("start") + _exclusive_running_sum("size", bucket_window),
            "rank": row_number().over(bucket_window),
        }
        return (
            assign_buckets(docs)
            .join(bucket_offsets_df, ["number", "part"])
            .withColumns(position_cols)
        )


def mix_sources(
    docs: DataFrame, weight: Column, rules: MixRules = MixRules()
) -> Mixture:
    """Sample a mixture from ``docs`` in which each ``source`` contributes words in proportion to its weight.

    ``weight`` is evaluated on one row per source, with columns ``source`` and ``source_size``. Targets are
    capped by ``max_repeats``, and the excess is redistributed to the other sources. Each source contributes
    its target, rounded to a whole word. Raises ValueError if there are more than ``MAX_SOURCES`` sources.

    Null is treated as a regular source. A null or blank text has no words, and a long text spans multiple
    blocks. Duplicate rows and rows with a null ID are included. A source with a null or non-positive weight
    contributes nothing. Empty input returns an empty mixture.
    """
    sizes_df = stored(
        _add_word_count_and_sort_key(docs, rules.seed).drop("text"), "sizes"
    )
    totals_df = sizes_df.groupBy("source").agg(
        F.sum("size").alias("source_size"), count("*").alias("source_rows")
    )
    if totals_df.count() > MAX_SOURCES:
        raise ValueError(f"there are more than {MAX_SOURCES} sources")
    sources_df = stored(
        _add_slot_quotas(
            _compute_source_targets(totals_df, weight, rules), rules.block_words
        ),
        "sources",
    )
    return Mixture(
        docs, sizes_df, sources_df, _allocate_slots(sources_df, rules), rules
    )


def permute_index(index: Column, size: Column, key: Column) -> Column:
    """Map ``index`` through a keyed swap-or-not permutation of ``0 .. size - 1`` (Hoang, Morris, Rogaway, 2012)."""

    def swap_or_not(current: Column, step: Column) -> Column:
        partner = pmod(pmod(xxhash64(key, step), size) - current, size)
        return when(
            xxhash64(key, step, greatest(current, partner)) < 0, partner
        ).otherwise(current)

    return aggregate(
        sequence(lit(1), lit(SHUFFLE_ROUNDS)), index.cast("long"), swap_or_not
    )


def _add_word_count_and_sort_key(docs: DataFrame, seed: int) -> DataFrame:
    """Add each row's word count (``size``) and its pseudorandom sort key within its source (``ticket``)."""
    df = docs.select(
        "doc_id",
        col("source").cast("string").alias("source"),
        text_or_empty().alias("text"),
    )
    word_count = regexp_count("text", lit(WORD_PATTERN)).cast("long")
    sort_key = shiftrightunsigned(xxhash64(lit(seed), "doc_id", "text"), 1)
    return df.withColumns({"size": word_count, "ticket": sort_key})


def _compute_source_targets(
    totals_df: DataFrame, weight: Column, rules: MixRules
) -> DataFrame:
    """Number the sources and compute each one's ``target`` word count by water-filling.

    Sources saturate in order of cap / weight. Each source's candidate level is the remaining words per unit
    of remaining weight, assuming all earlier sources are saturated. The final level is the maximum candidate.
    """
    weight = greatest(nanvl(weight.cast("double"), lit(0.0)), lit(0.0))
    weighted_df = totals_df.withColumn("weight", weight).withColumn(
        "cap",
        when(
            col("weight") > 0, col("source_size") * float(rules.max_repeats)
        ).otherwise(0.0),
    )
    global_window = Window.partitionBy()
    saturation_window = Window.orderBy(try_divide("cap", "weight"), "source")
    remaining_words = F.sum("source_size").over(global_window) * float(
        rules.total_share
    ) - _exclusive_running_sum("cap", saturation_window)
    remaining_weight = F.sum("weight").over(global_window) - _exclusive_running_sum(
        "weight", saturation_window
    )
    return weighted_df.withColumn(
        "level", try_divide(remaining_words, remaining_weight)
    ).select(
        (row_number().over(Window.orderBy("source")) - 1).alias("number"),
        *totals_df.columns,
        least("cap", F.max("level").over(global_window) * col("weight")).alias(
            "target"
        ),
    )


def _add_slot_quotas(sources_df: DataFrame, block_words: int) -> DataFrame:
    """Add each source's ``n_blocks``, rounded target word count (``wanted``) and required slot count (``quota``)."""
    counts_df = sources_df.withColumns(
        {
            "n_blocks": ceil(col("source_size") / block_words),
            "wanted": F.round("target").cast("long"),
        }
    )
    quota = expr(
        f"wanted DIV source_size * n_blocks + ceil(wanted % source_size / {block_words})"
    )
    return counts_df.withColumn("quota", when(col("wanted") > 0, quota).otherwise(0))


def _sample_shard_counts(sources_df: DataFrame, rules: MixRules) -> DataFrame:
    """Sample multinomial slot counts per ``shard`` and source ``number``, weighting sources by quota.

    Each source with a positive quota gets one extra sample, so its total count is never zero.
    """
    quota_offsets = [
        0,
        *accumulate(
            quota for _, quota in sorted(sources_df.select("number", "quota").collect())
        ),
    ]
    n_slots = quota_offsets.pop()
    draw = pmod(xxhash64(lit(rules.seed), "id"), lit(max(n_slots, 1)))
    starts = expr(json_literal(quota_offsets, "array<long>"))
    search_steps = array(
        *(lit(1 << bit) for bit in range(len(quota_offsets).bit_length(), -1, -1))
    )
    source_index = aggregate(
        search_steps,
        lit(0),
        lambda pos, step: when(get(starts, pos + step) <= draw, pos + step).otherwise(
            pos
        ),
    )
    samples_df = sources_df.sparkSession.range(n_slots).select(
        expr(f"id DIV {rules.shard_blocks}"), source_index
    )
    n_shards = max(math.ceil(n_slots / rules.shard_blocks), 1)
    extra_samples_df = sources_df.filter("quota > 0").select(
        pmod(xxhash64(lit(rules.seed), "number"), lit(n_shards)), "number"
    )
    return (
        samples_df.union(extra_samples_df)
        .toDF("shard", "number")
        .groupBy("shard", "number")
        .count()
    )


def _allocate_slots(sources_df: DataFrame, rules: MixRules) -> DataFrame:
    """Return one row per slot. Sampled counts only approximate a source's quota, so they are rescaled to match it."""
    counts_df = _sample_shard_counts(sources_df, rules).join(
        broadcast(sources_df), "number"
    )
    source_window = Window.partitionBy("number")
    preceding_count = _exclusive_running_sum("count", source_window.orderBy("shard"))
    scale = col("quota") / F.sum("count").over(source_window)
    start, stop = (
        F.round(bound * scale).cast("long")
        for bound in (preceding_count, preceding_count + col("count"))
    )
    ranges_df = (
        counts_df.withColumns({"first": start, "stop": stop})
        .filter("first < stop")
        .repartition("shard")
    )
    draws_df = ranges_df.withColumn("draw", explode(sequence("first", col("stop") - 1)))

    # A source's partial block stays last in each pass, so the word offset of every draw is known.
    pass_index = expr("draw DIV n_blocks")
    index = col("draw") % col("n_blocks")
    n_full_blocks = expr(f"source_size DIV {rules.block_words}")
    permuted_index = permute_index(index, n_full_blocks, col("key"))
    words_in_pass = least(
        "source_size", col("wanted") - pass_index * col("source_size")
    )
    shard_window = Window.partitionBy("shard").orderBy(
        xxhash64("key", "draw"), "number", "draw"
    )
    return draws_df.withColumn(
        "key", xxhash64(lit(rules.seed), "source", pass_index)
    ).select(
        "shard",
        (row_number().over(shard_window) - 1).alias("slot"),
        "source",
        "number",
        coalesce(when(index < n_full_blocks, permuted_index), index, lit(0)).alias(
            "block"
        ),
        least(words_in_pass - index * rules.block_words, lit(rules.block_words))
        .cast("int")
        .alias("n_words"),
    )


def _split_into_block_spans(offsets_df: DataFrame, block_words: int) -> DataFrame:
    """Explode each document into one row per ``block`` it overlaps. A document with no words gets one empty span."""
    block_indices = expr(
        f"sequence(offset DIV {block_words}, (offset + greatest(size, 1) - 1) DIV {block_words})"
    )
    block_start = col("block") * block_words
    start = greatest("offset", block_start)
    stop = least(col("offset") + col("size"), block_start + block_words)
    return offsets_df.withColumn("block", explode_outer(block_indices)).select(
        "*",
        (start - col("offset")).alias("first_word"),
        (start - block_start).cast("int").alias("in_block"),
        (stop - start).alias("span_words"),
    )


def _exclusive_running_sum(col_name: str, window: Window) -> Column:
    return coalesce(
        F.sum(col_name).over(window.rowsBetween(Window.unboundedPreceding, -1)), lit(0)
    )
