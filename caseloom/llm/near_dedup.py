"""Near-duplicate clustering with MinHash LSH, candidate verification and connected components.

LSH buckets are never expanded into all candidate pairs, and their size is not capped:

1. Documents with identical shingle sets are deduplicated before banding.
2. Each bucket member is compared with the pivot (the member with the smallest id), first by signature
   and then by full shingle set. This resolves nearly all duplicate groups with one comparison per member.
3. In buckets that still span multiple groups, members are pruned if too few of their shingles occur in
   other groups. This eliminates, in linear time, the false candidates caused by a common passage.
4. The remaining candidates are compared exactly, in bounded-size tiles that return only spanning forests.
"""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    explode_outer,
    expr,
    first,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from caseloom.llm.components import connected_components
from caseloom.llm.corpus import (
    broadcast_if_small,
    select_id_and_text,
    stored,
    aggregate_for_skewed_join,
)
from caseloom.llm.minhash import SIGNATURE_SCHEMA, MinHash

# Target shingle count per block. Each document adds a fixed overhead, which also bounds the documents per block.
BLOCK_SHINGLES = 200_000
DOCUMENT_SHINGLES = 250


def cluster_near_duplicates(
    docs: DataFrame, minhash: MinHash = MinHash(), block_shingles: int = BLOCK_SHINGLES
) -> DataFrame:
    """Assign each document to a near-duplicate cluster.

    Returns one row per input row, with ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in
    its connected component) and ``kept``.

    Texts are processed in full, with A-Z lower-cased, and shingles are compared by 64-bit hash. A null or
    blank text has no shingles and forms a singleton cluster. Rows with the same id are treated as one
    document, which can match through any of its texts, and get the same assignment. A row with a null id
    is kept and has no component. Empty input produces an empty result.
    """
    texts = select_id_and_text(docs)
    signatures = stored(
        texts.mapInArrow(lambda batches: minhash.sign(batches), SIGNATURE_SCHEMA),
        "signatures",
    )
    originals, duplicate_edges = _deduplicate_shingle_sets(signatures)
    members = _shared_buckets(originals)
    candidate_ids = broadcast_if_small(
        stored(members.select("doc_id").distinct(), "suspect-ids")
    )
    candidate_texts = stored(
        texts.join(candidate_ids, "doc_id", "semi").distinct(), "suspects"
    )

    components = connected_components(
        duplicate_edges.union(
            _verify_pivot_links(members, originals, candidate_texts, minhash)
        )
    )
    clusters = _map_groups_to_components(
        signatures.select("doc_id", "n_shingles", col("doc_id").alias("group")),
        components,
    )

    non_pivots = members.filter("size > 2 AND doc_id != pivot").select(
        "bucket", "doc_id", col("doc_id").alias("group")
    )
    unresolved = stored(
        _filter_cross_group_keys(
            _map_groups_to_components(non_pivots, components), "bucket"
        ),
        "unsettled",
    )
    if not unresolved.isEmpty():
        tiles = _build_comparison_tiles(
            unresolved,
            _find_candidate_docs(unresolved, candidate_texts, minhash),
            block_shingles,
        )
        edges = tiles.groupBy("tile").applyInArrow(
            lambda tile: minhash.link_groups(tile), "one long, other long"
        )
        clusters = _map_groups_to_components(clusters, connected_components(edges))
    return clusters.selectExpr(
        "doc_id", "n_shingles", "`group` AS component_id", "doc_id <=> `group` AS kept"
    )


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Keep one document per cluster, as chosen by :func:`cluster_near_duplicates`, preserving all input columns."""
    duplicate_ids = stored(
        cluster_near_duplicates(docs, minhash).filter("NOT kept").select("doc_id"),
        "near-copies",
    )
    return docs.join(
        broadcast_if_small(duplicate_ids),
        docs["doc_id"] == duplicate_ids["doc_id"],
        "anti",
    )


def _deduplicate_shingle_sets(signatures: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the document with the smallest id for each distinct shingle set, and edges to it from its duplicates."""
    eligible = signatures.filter("doc_id IS NOT NULL AND n_shingles > 0")
    passthrough_cols = [first(name).alias(name) for name in ("signature", "buckets")]
    distinct_sets = eligible.groupBy("fingerprint").agg(
        F.min("doc_id").alias("doc_id"), count("*").alias("n"), *passthrough_cols
    )
    originals = stored(distinct_sets, "distinct-sets")
    duplicated_sets = originals.filter("n > 1").select(
        "fingerprint", col("doc_id").alias("original")
    )
    return originals, eligible.join(duplicated_sets, "fingerprint").select(
        "doc_id", "original"
    )


def _shared_buckets(originals: DataFrame) -> DataFrame:
    """Return the members of multi-document buckets, with each bucket's ``size`` and ``pivot`` (its smallest id)."""
    members = originals.select("doc_id", explode("buckets").alias("bucket"))
    bucket_stats = aggregate_for_skewed_join(
        members, "bucket", F.min("doc_id").alias("pivot"), count("*").alias("size")
    )
    return stored(members.join(bucket_stats.filter("size > 1"), "bucket"), "buckets")


def _verify_pivot_links(
    members: DataFrame, originals: DataFrame, texts: DataFrame, minhash: MinHash
) -> DataFrame:
    """Return the (member, pivot) pairs that pass both the signature prefilter and the exact similarity check."""

    @arrow_udf("boolean")
    def is_near_duplicate(left: pa.Array, right: pa.Array) -> pa.Array:
        return pa.array(minhash.are_linked(left, right))

    def join_pair_values(pairs: DataFrame, values: DataFrame) -> DataFrame:
        # Join the pivot's value last so that its many copies are never shuffled.
        member_values = pairs.select("doc_id", "pivot").join(
            values.toDF("doc_id", "own"), "doc_id"
        )
        return member_values.join(values.toDF("pivot", "pivots"), "pivot")

    candidate_pairs = (
        members.filter("doc_id != pivot").select("doc_id", "pivot").distinct()
    )
    signature_pairs = join_pair_values(
        candidate_pairs, originals.select("doc_id", "signature")
    )
    matching_positions = expr(
        f"filter(sequence(1, {minhash.hash_functions}), i -> substr(own, i, 1) = substr(pivots, i, 1))"
    )
    filtered_pairs = signature_pairs.filter(
        size(matching_positions) >= minhash.least_agreement
    )
    return (
        join_pair_values(filtered_pairs, texts)
        .filter(is_near_duplicate("own", "pivots"))
        .select("doc_id", "pivot")
    )


def _map_groups_to_components(rows: DataFrame, components: DataFrame) -> DataFrame:
    """Replace each row's ``group`` with its connected component id, if it has one."""
    joined = rows.join(components.toDF("group", "component"), "group", "left")
    return joined.withColumn("group", coalesce("component", "group")).drop("component")


def _filter_cross_group_keys(rows: DataFrame, key: str) -> DataFrame:
    """Keep the rows whose ``key`` occurs in more than one group."""
    key_stats = aggregate_for_skewed_join(
        rows, key, (F.min("group") != F.max("group")).alias("mixed")
    )
    return rows.join(key_stats.filter("mixed"), key, "semi")


def _find_candidate_docs(
    unresolved: DataFrame, texts: DataFrame, minhash: MinHash
) -> DataFrame:
    """Return the documents that share enough shingles with other groups to possibly match, with those shingles."""

    @arrow_udf("array<long>")
    def compute_shingles(values: pa.Array) -> pa.Array:
        return pa.array(
            [shingles.view("int64") for shingles in minhash.shingle_sets(values)],
            pa.list_(pa.int64()),
        )

    docs = texts.join(unresolved.select("doc_id", "group").distinct(), "doc_id")
    shingle_sets = docs.select(
        "doc_id",
        "group",
        F.hash("text").alias("version"),
        compute_shingles("text").alias("set"),
    )
    key_cols = ["doc_id", "group", "version", "n_shingles"]
    # Materialize the sets, or each use recomputes them and a pushed-down filter needs a second Python worker.
    sets_with_size = stored(shingle_sets, "shingle-sets").withColumn(
        "n_shingles", size("set").cast("long")
    )
    shingles = sets_with_size.select(*key_cols, explode_outer("set").alias("shingle"))
    shared_shingles = (
        _filter_cross_group_keys(shingles, "shingle")
        .groupBy(*key_cols)
        .agg(collect_list("shingle").alias("shared"))
    )
    return stored(
        shared_shingles.filter(
            minhash.reaches(size("shared").cast("long"), col("n_shingles"))
        ),
        "contenders",
    )


def _build_comparison_tiles(
    unresolved: DataFrame, candidates: DataFrame, block_shingles: int
) -> DataFrame:
    """Hash-partition each bucket into blocks, and replicate them into tiles that cover every cross-group pair.

    The bucket's largest group by weight gets dedicated blocks, which are not compared with each other. A
    huge duplicate group with a few unrelated documents in its bucket is therefore processed in linear time.
    """
    members = unresolved.select("bucket", "doc_id").join(candidates, "doc_id")
    group_weights = members.groupBy("bucket", "group").agg(
        F.sum(col("n_shingles") + DOCUMENT_SHINGLES).alias("weight")
    )
    bucket_stats = aggregate_for_skewed_join(
        group_weights,
        "bucket",
        F.max(struct("weight", "group"))["group"].alias("main_group"),
        ceil(F.max("weight") / block_shingles).alias("main_blocks"),
        ceil((F.sum("weight") - F.max("weight")) / block_shingles).alias(
            "other_blocks"
        ),
    )
    in_main_group = col("group") == col("main_group")
    doc_hash = xxhash64("doc_id")
    main_blocks = col("main_blocks")
    other_blocks = col("other_blocks")
    block_id = when(
        in_main_group, other_blocks + pmod(doc_hash, main_blocks)
    ).otherwise(pmod(doc_hash, other_blocks))
    partner_blocks = sequence(
        lit(0),
        when(in_main_group, other_blocks).otherwise(other_blocks + main_blocks) - 1,
    )
    block_assignments = members.join(
        bucket_stats.filter(other_blocks > 0), "bucket"
    ).withColumn("block", block_id)
    replicated = block_assignments.withColumn(
        "partner", explode(partner_blocks)
    ).filter("partner != block")
    # With bucket as a separate key, Spark would reuse the join's partitioning and run a bucket's tiles in one task.
    tile_key = array("bucket", least("block", "partner"), greatest("block", "partner"))
    return replicated.select(tile_key.alias("tile"), *candidates.columns)
