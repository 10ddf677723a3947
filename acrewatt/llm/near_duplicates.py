"""Cluster near-duplicate documents using ProbMinHash signatures, LSH banding and exact verification.

Two documents are linked if their signatures share a band and their weighted shingles meet the similarity
threshold. Clusters are the connected components of these links. The result is the same as comparing all
pairs in every bucket, but those pairs are never materialized:

1. Identical texts are deduplicated.
2. Texts that share a bucket are co-located in blocks of bounded size, with large groups split across
   many blocks. Texts in a block are compared with each other and with the leader (most central text) of each
   of the block's buckets. This connects a group of near-duplicates at a cost linear in its size.
3. If a bucket still spans several clusters, texts outside its largest cluster are replicated to its other blocks.
   Texts with too much unique content to match anything are pruned, so pages that only share a template add no pairs.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from acrewatt.llm.batches import to_list_array, apply_sliced_udf
from acrewatt.llm.columns import with_lookup_column, unique_column_name, sanitize_text
from acrewatt.llm.verification import SimilarityConfig, shingle_rows, verified_links
from acrewatt.operators.components import connected_components
from acrewatt.operators.keyed import (
    broadcast_if_small,
    join_many_to_many,
    get_num_partitions,
    union_all,
)
from acrewatt.sources.workspace import checkpoint, checkpoint_with_metrics

# Approximate amount of text held in memory at once. Each document adds a fixed overhead to its text size,
# which also bounds the number of short documents in a block.
BLOCK_BYTES = 2 * 2**20
_BYTES_PER_DOCUMENT = 512


def find_near_duplicate_clusters(
    docs: DataFrame,
    likeness: SimilarityConfig = SimilarityConfig(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return each row's `doc_id` and `class_id`, the smallest id in its cluster.

    Case and whitespace type are ignored. A text shorter than a shingle only matches texts with the same
    words, and all null, empty and blank texts form one cluster. Rows that share an id are versions of one
    document and belong to the same cluster. Rows with a null id are not compared and have no cluster.
    """
    clusters = with_lookup_column(
        docs.select("doc_id"),
        "class_id",
        "doc_id",
        _cluster_linked_documents(docs, likeness, block_bytes),
    )
    return clusters.withColumn("class_id", F.coalesce("class_id", "doc_id"))


def drop_near_duplicates(
    docs: DataFrame,
    likeness: SimilarityConfig = SimilarityConfig(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Deduplicate documents, keeping the row with the smallest id in each cluster and all rows with a null id.

    If several rows share the smallest id, keep the one whose JSON representation sorts first.
    """
    keep_col = unique_column_name(docs, "stays")
    rank_col = unique_column_name(docs, "rank")
    ids_to_drop = (
        _cluster_linked_documents(docs, likeness, block_bytes)
        .filter("doc_id <> class_id")
        .select("doc_id", F.lit(False))
    )
    repeated_ids = (
        docs.groupBy("doc_id").count().filter("count > 1").select("doc_id", F.lit(True))
    )
    keep_flags = (
        ids_to_drop.union(repeated_ids)
        .toDF("doc_id", "stays")
        .groupBy("doc_id")
        .agg(F.min("stays").alias("stays"))
    )
    keep_flags, metrics = checkpoint_with_metrics(
        keep_flags, repeated=F.count_if("stays")
    )

    flagged_docs = with_lookup_column(docs, keep_col, "doc_id", keep_flags)
    deduplicated = flagged_docs.filter(F.col(keep_col).isNull())
    if metrics.repeated:
        window = Window.partitionBy("doc_id").orderBy(F.to_json(F.struct("*")))
        ranked = flagged_docs.filter(keep_col).withColumn(
            rank_col, F.row_number().over(window)
        )
        deduplicated = deduplicated.union(
            ranked.filter(F.col(rank_col) == 1).drop(rank_col)
        )
    return deduplicated.drop(keep_col)


def _cluster_linked_documents(
    docs: DataFrame, likeness: SimilarityConfig, block_bytes: int
) -> DataFrame:
    """Return `doc_id` and `class_id` for documents linked to at least one other document."""
    texts = docs.select(
        F.col("doc_id").cast("bigint"), sanitize_text().alias("text")
    ).filter("doc_id IS NOT NULL")
    distinct_sketches, exact_duplicate_links = _sketch_distinct_texts(texts, likeness)
    members = _assign_blocks(_find_shared_buckets(distinct_sketches), block_bytes)
    candidate_ids = broadcast_if_small(members.select("doc_id").distinct())
    candidates = checkpoint(texts.join(candidate_ids, "doc_id", "left_semi").distinct())
    num_partitions = get_num_partitions(docs)

    def verify(assignments: DataFrame) -> DataFrame:
        assignments = assignments.groupBy("doc_id", "class_id", "block").agg(
            F.min("visiting").alias("visiting")
        )
        assigned_texts = candidates.join(
            broadcast_if_small(assignments), "doc_id"
        ).drop("doc_id")
        partitioned_texts = assigned_texts.repartitionById(
            num_partitions, F.pmod("block", F.lit(num_partitions)).cast("int")
        )
        sorted_texts = partitioned_texts.sortWithinPartitions(
            "block", "visiting", "class_id"
        )
        return checkpoint(
            sorted_texts.mapInArrow(
                partial(verified_links, likeness=likeness), "a bigint, b bigint"
            )
        )

    first_pass_links = verify(_build_leader_assignments(members))
    clustered_members = with_lookup_column(
        members, "class_id", "doc_id", connected_components(first_pass_links)
    )
    unresolved, metrics = checkpoint_with_metrics(
        _find_unresolved_members(
            clustered_members.withColumn("class_id", F.coalesce("class_id", "doc_id"))
        )
    )
    links = [exact_duplicate_links, first_pass_links]
    if metrics.rows:
        links.append(
            verify(
                _build_cross_cluster_assignments(
                    _with_overlap_weights(unresolved, candidates, likeness), likeness
                )
            )
        )

    components = checkpoint(connected_components(union_all(links)))
    clusters = with_lookup_column(
        components,
        "class_id",
        "component",
        components.groupBy("component").agg(F.min("node")),
    )
    return clusters.select(F.col("node").alias("doc_id"), "class_id")


def _sketch_distinct_texts(
    texts: DataFrame, likeness: SimilarityConfig
) -> tuple[DataFrame, DataFrame]:
    """Return each distinct text's smallest `doc_id`, `bytes` and `buckets`, and the links to its exact duplicates."""

    def compute_buckets(batch: pa.Array) -> pa.Array:
        return to_list_array(
            likeness.sketch(batch)[1], np.full(len(batch), likeness.bands)
        )

    sketches = checkpoint(
        texts.select(
            "doc_id",
            F.unhex(F.sha2("text", 256)).alias("digest"),
            (F.octet_length("text").cast("bigint") + _BYTES_PER_DOCUMENT).alias(
                "bytes"
            ),
            apply_sliced_udf(lambda: compute_buckets, "array<bigint>", "text").alias(
                "buckets"
            ),
        )
    )
    digest_groups = sketches.groupBy("digest").agg(
        F.min("doc_id").alias("original"), F.count("*").alias("copies")
    )
    with_canonical_id = with_lookup_column(
        sketches,
        "original",
        "digest",
        digest_groups.filter("copies > 1").drop("copies"),
    )
    distinct_sketches = with_canonical_id.filter(
        "original IS NULL OR original = doc_id"
    )
    return distinct_sketches, with_canonical_id.filter("original <> doc_id").selectExpr(
        "original AS a", "doc_id AS b"
    )


def _find_shared_buckets(sketches: DataFrame) -> DataFrame:
    """Return one row per document and shared bucket, with the bucket's `leader`.

    The leader is the member with the largest sum of bucket sizes (`company`). Among near-duplicates it is close
    to their original, so it matches more of them than an arbitrary member would.
    """
    members = sketches.select("doc_id", "bytes", F.explode("buckets").alias("bucket"))
    bucket_sizes = members.groupBy("bucket").agg(
        F.expr("count(*) AS size"), F.expr("min(doc_id) < max(doc_id) AS is_shared")
    )
    members = checkpoint(
        members.join(
            broadcast_if_small(bucket_sizes.filter("is_shared").drop("is_shared")),
            "bucket",
        )
    )
    scored_members = with_lookup_column(
        members, "company", "doc_id", members.groupBy("doc_id").agg(F.sum("size"))
    )
    return with_lookup_column(
        members,
        "leader",
        "bucket",
        scored_members.groupBy("bucket").agg(F.max(F.struct("company", "doc_id"))),
    )


def _assign_blocks(members: DataFrame, block_bytes: int) -> DataFrame:
    """Add each document's `block`, co-locating documents with the same top leader in groups of up to half a block.

    Smaller groups would improve parallelism on a small corpus, but every replicated text is copied to each group.
    """
    doc_leaders = members.groupBy("doc_id").agg(
        F.expr("max(leader).doc_id AS hub"), F.max("bytes").alias("bytes")
    )
    doc_leaders, metrics = checkpoint_with_metrics(doc_leaders, text=F.sum("bytes"))
    num_blocks = max(
        (metrics.text or 0) // block_bytes, 4 * get_num_partitions(members)
    )
    salt_counts = (
        doc_leaders.groupBy("hub")
        .agg(F.ceil(2 * F.sum("bytes") / block_bytes).alias("parts"))
        .filter("parts > 1")
    )
    block_id = F.expr(
        f"(pmod(xxhash64(hub), {num_blocks}) + pmod(xxhash64(doc_id), coalesce(parts, 1))) % {num_blocks}"
    )
    return with_lookup_column(
        members,
        "block",
        "doc_id",
        with_lookup_column(doc_leaders, "parts", "hub", salt_counts).select(
            "doc_id", block_id
        ),
    )


def _build_leader_assignments(members: DataFrame) -> DataFrame:
    """Assign each document to its block and replicate its bucket leaders there, flagged as `visiting`."""
    assignments_expr = "inline(array(struct(doc_id, false AS visiting), struct(leader.doc_id, true AS visiting)))"
    return members.selectExpr("block", assignments_expr).withColumn(
        "class_id", F.col("doc_id")
    )


def _find_unresolved_members(members: DataFrame) -> DataFrame:
    """Return members of buckets that span multiple blocks and clusters. `inside` flags those in the largest cluster."""
    cluster_stats = members.groupBy("bucket", "class_id").agg(
        F.count("*").alias("size"),
        F.min("block").alias("lowest"),
        F.max("block").alias("highest"),
    )
    bucket_stats = cluster_stats.groupBy("bucket").agg(
        F.expr("max(struct(size, class_id)).class_id AS largest"),
        F.expr("count(*) > 1 AND min(lowest) < max(highest) AS unsettled"),
    )
    unresolved = members.join(
        broadcast_if_small(bucket_stats.filter("unsettled")), "bucket"
    )
    return unresolved.selectExpr(
        "bucket", "doc_id", "class_id", "block", "class_id = largest AS inside"
    )


def _with_overlap_weights(
    unresolved: DataFrame, candidates: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Add `share`, the total weight of a member's shingles that occur in an unresolved member of another cluster."""
    texts = candidates.join(
        broadcast_if_small(unresolved.select("doc_id", "class_id").distinct()), "doc_id"
    )
    schema = "doc_id bigint, class_id bigint, shingle bigint, weight double"
    shingles = texts.mapInArrow(partial(shingle_rows, likeness=likeness), schema)
    shared_shingles = (
        shingles.groupBy("shingle")
        .agg(F.expr("min(class_id) < max(class_id) AS is_common"))
        .filter("is_common")
    )
    overlap_weights = (
        shingles.join(broadcast_if_small(shared_shingles), "shingle")
        .groupBy("doc_id")
        .agg(F.expr("least(sum(weight), 1)"))
    )
    return with_lookup_column(unresolved, "share", "doc_id", overlap_weights)


def _build_cross_cluster_assignments(
    members: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Build block assignments covering every pair in a bucket that spans two blocks and two clusters and could match.

    The document outside the bucket's largest cluster is replicated to the other's block. If both are outside it,
    the one in the lower-numbered block is replicated.
    """

    def could_match(other_col: str) -> Column:
        return F.expr(
            f"share * {other_col} >= {likeness.least}D * (share + {other_col} - share * {other_col})"
        )

    with_max_overlap = with_lookup_column(
        members, "in_bucket", "bucket", members.groupBy("bucket").agg(F.max("share"))
    )
    candidates = with_max_overlap.filter(could_match("in_bucket"))
    target_blocks = candidates.groupBy("bucket", "block").agg(
        F.max("inside").alias("has_largest"), F.max("share").alias("most")
    )
    outside_largest_cluster = candidates.filter("NOT inside").withColumnRenamed(
        "block", "home"
    )
    replicas = join_many_to_many(
        outside_largest_cluster, target_blocks, ["bucket"]
    ).filter(could_match("most"))
    replicas = replicas.filter("block > home OR block < home AND has_largest")
    assignment_cols = "doc_id", "class_id", "block"
    return candidates.selectExpr(*assignment_cols, "false AS visiting").union(
        replicas.selectExpr(*assignment_cols, "true")
    )
