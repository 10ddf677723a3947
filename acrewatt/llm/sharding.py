"""Partition documents into shards of nearly equal byte size using histogram sort and built-in Spark functions."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from acrewatt.llm.columns import array_literal, unique_column_name
from acrewatt.llm.histogram_sort import SortKey, find_split_points, range_partition_id
from acrewatt.sources.tables import store
from acrewatt.sources.workspace import checkpoint, checkpoint_with_metrics

# Storage overhead per document, in addition to its text.
HEADER_BYTES = 8

# Maximum deviation of a shard boundary from its target, as a fraction of the shard's byte size.
TOLERANCE = 0.001

# Larger shards are split into range partitions of about this size, each sorted by a separate task.
RANGE_BYTES = 32 * 2**20


def assign_shards(
    docs: DataFrame,
    num_shards: int,
    order_by: Sequence[Column | str] | None = None,
    tolerance: float = TOLERANCE,
    range_bytes: int = RANGE_BYTES,
) -> DataFrame:
    """Add each row's `size`, zero-based `shard`, and `slot`, its consecutive zero-based position in the shard.

    The size is the UTF-8 byte length of the text (0 if null) plus `HEADER_BYTES`. Shards and slots follow
    `order_by`, a list of bigint columns sorted nulls first. The default, a text hash followed by the id,
    randomises the order and keeps duplicate texts adjacent, in the same shard unless balancing requires a
    split. Rows that tie on the full sort key are adjacent in arbitrary order and may also be split. A
    boundary that falls inside a document moves to the document's nearer end, so shards can be empty.

    The texts are shuffled once. They are scanned twice, and again if tied rows have to be split.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard.")
    order_by = order_by or [F.xxhash64(F.coalesce("text", F.lit(""))), "doc_id"]
    sort_key = [
        F.coalesce(column, F.lit(-(2**63))).cast("bigint") for column in order_by
    ]
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint") + HEADER_BYTES

    key_names = [f"key_{i}" for i in range(len(sort_key))]
    keys_df, metrics = checkpoint_with_metrics(
        docs.select(*sort_key, size).toDF(*key_names, "size"), volume=F.sum("size")
    )
    shard_bytes = (metrics.volume or 0) / num_shards
    ranges_per_shard = max(1, math.ceil(shard_bytes / range_bytes))
    range_tolerance = shard_bytes / ranges_per_shard / 4
    targets = [
        (
            i * shard_bytes / ranges_per_shard,
            (
                range_tolerance
                if i % ranges_per_shard
                else min(range_tolerance, tolerance * shard_bytes)
            ),
        )
        for i in range(1, num_shards * ranges_per_shard)
    ]
    splits = find_split_points(keys_df, key_names, "size", targets)
    if tied_keys := sorted({split.tie for split in splits if split.tie}):
        tiebreaker_col = unique_column_name(docs, "copy")
        tiebroken_docs = _with_tiebreaker(docs, sort_key, tied_keys, tiebreaker_col)
        return assign_shards(
            tiebroken_docs,
            num_shards,
            [*sort_key, tiebreaker_col],
            tolerance,
            range_bytes,
        ).drop(tiebreaker_col)
    row_offsets = [0, *(split.rows for split in splits)]
    first_slots = [
        offset - row_offsets[i - i % ranges_per_shard]
        for i, offset in enumerate(row_offsets)
    ]

    key_col = unique_column_name(docs, "key")
    range_col = unique_column_name(docs, "range")
    keyed_docs = docs.withColumns({key_col: F.array(*sort_key), "size": size})
    range_id = range_partition_id(
        [F.col(key_col)[i] for i in range(len(sort_key))],
        [split.key for split in splits if split.key],
    )
    partitioned_docs = keyed_docs.withColumn(range_col, range_id).repartitionById(
        len(first_slots), range_col
    )
    index_in_range = (
        F.row_number().over(Window.partitionBy(range_col).orderBy(key_col)) - 1
    )
    shard_columns = {
        "shard": F.floor(F.col(range_col) / ranges_per_shard).cast("int"),
        "slot": array_literal(first_slots, "array<bigint>")[F.col(range_col)]
        + index_in_range,
    }
    return partitioned_docs.withColumns(shard_columns).drop(key_col, range_col)


def write_shards(docs: DataFrame, num_shards: int, path: str) -> DataFrame:
    """Write the documents to a new directory per shard and return a DataFrame that reads them back."""
    return store(
        assign_shards(docs, num_shards).sortWithinPartitions("shard", "slot"),
        path,
        "shard",
    )


def _with_tiebreaker(
    docs: DataFrame,
    sort_key: Sequence[Column],
    tied_keys: Sequence[SortKey],
    col_name: str,
) -> DataFrame:
    """Add a unique tiebreaker to rows with a key in `tied_keys`, checkpointing only those rows to keep it stable."""
    nearest_key = F.get(
        array_literal(tied_keys, "array<array<bigint>>"),
        range_partition_id(sort_key, tied_keys) - 1,
    )
    is_tied = nearest_key.eqNullSafe(F.array(*sort_key))
    tied_docs = checkpoint(
        docs.filter(is_tied).withColumn(col_name, F.monotonically_increasing_id())
    )
    return tied_docs.union(docs.filter(~is_tied).withColumn(col_name, F.lit(0)))
