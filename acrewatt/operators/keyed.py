"""Skew-resistant joins and per-key row selection."""

from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from acrewatt.sources.workspace import checkpoint, checkpoint_with_metrics

# Maximum size of a broadcast table.
BROADCAST_BYTES = 24 * 2**20

# Approximate maximum partition size when the input size is known.
TASK_BYTES = 64 * 2**20

# Number of salt buckets a hot key is split into.
NUM_SALTS = 128

# Target number of chunks per task in a many-to-many join, subject to a minimum number of pairs per chunk.
_CHUNKS_PER_TASK = 16
_MIN_PAIRS_PER_CHUNK = 10_000


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same columns, matching them by name."""
    return reduce(DataFrame.unionByName, dfs)


def is_broadcastable(most_bytes: int) -> bool:
    """Return whether a table of at most `most_bytes` bytes is within the broadcast threshold."""
    return most_bytes <= BROADCAST_BYTES


def broadcast_if_small(df: DataFrame, most_bytes: int | None = None) -> DataFrame:
    """Add a broadcast hint if the DataFrame is small enough, and a sort-merge join hint otherwise.

    If no size bound is given, the DataFrame is checkpointed to measure it. Either hint prevents Spark
    from broadcasting the other side, whose size it underestimates after an explode.
    """
    if most_bytes is None:
        df, metrics = checkpoint_with_metrics(df)
        most_bytes = metrics.bytes
    return F.broadcast(df) if is_broadcastable(most_bytes) else df.hint("merge")


def get_num_partitions(rows: DataFrame) -> int:
    """Return the larger of the default parallelism and the session's shuffle partition count."""
    spark = rows.sparkSession
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions", "1")),
    )


def spread(rows: DataFrame, *keys: Column | str, most_bytes: int = 0) -> DataFrame:
    """Repartition by key across all cores before a step that is expensive relative to its input size.

    Spark sizes partitions by bytes and would run such a step in only a few tasks. If `most_bytes` bounds
    the input size, larger inputs get more partitions rather than larger ones.
    """
    return rows.repartition(
        max(get_num_partitions(rows), most_bytes // TASK_BYTES + 1), *keys
    )


def lookup_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `rows` to a lookup table with few rows per key, using null-safe key equality.

    Joining on a single struct forces a separate shuffle on each side, even when `lookup` was just grouped
    by the same keys. Adaptive query execution (AQE) needs that plan shape to split a skewed key across tasks.
    """
    join_key = F.struct(*keys)
    keyed_lookup = lookup.withColumn("_key", join_key).drop(*keys)
    return rows.join(keyed_lookup, join_key == F.col("_key"), how).drop("_key")


def join_many_to_many(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    most_bytes: int | None = None,
) -> DataFrame:
    """Perform a many-to-many inner join, distributing the output pairs evenly across tasks.

    A small `table` is broadcast. Otherwise the pairs per key are counted first, because AQE sees only the
    input size and not the quadratic output size. Each skewed key is salted over a 2D grid: a record from
    `rows` is hashed to one grid row and replicated along it, and a record from `table` likewise to one grid
    column. Every pair is therefore produced exactly once, and only records with skewed keys are replicated.
    """
    keys = list(keys)
    if most_bytes is None:
        table, table_metrics = checkpoint_with_metrics(table)
        most_bytes = table_metrics.bytes
    if is_broadcastable(most_bytes):
        return rows.join(F.broadcast(table), keys)

    rows = checkpoint(rows)
    tagged_keys = rows.selectExpr(*keys, "1D AS _ours", "0D AS _theirs").union(
        table.selectExpr(*keys, "0D", "1D")
    )
    counts = tagged_keys.groupBy(*keys).agg(
        *(F.sum(side).alias(side) for side in ("_ours", "_theirs"))
    )
    counts = counts.withColumn("_pairs", F.expr("_ours * _theirs")).filter("_pairs > 0")
    counts, pair_metrics = checkpoint_with_metrics(
        counts, pairs=total("_pairs"), heaviest=F.max("_pairs")
    )
    pairs_per_chunk = max(
        pair_metrics.pairs / (_CHUNKS_PER_TASK * get_num_partitions(rows)),
        _MIN_PAIRS_PER_CHUNK,
    )
    if (pair_metrics.heaviest or 0) <= pairs_per_chunk:
        return spread(rows, *keys).join(spread(table, *keys).hint("merge"), keys)
    num_chunks = f"ceil(_pairs / {pairs_per_chunk}D)"
    grid_height = f"int(least({num_chunks}, ceil(_ours / sqrt({pairs_per_chunk}D))))"
    grids = counts.filter(f"{num_chunks} > 1").selectExpr(
        *keys, f"{grid_height} AS _y", f"int(ceil({num_chunks} / {grid_height})) AS _x"
    )
    grids = broadcast_if_small(grids)

    def salt_and_replicate(df: DataFrame, salt_col: str, replica_col: str) -> DataFrame:
        salt = F.pmod(F.hash(*df.columns), F.expr(f"coalesce({salt_col}, 1)"))
        replicas = F.expr(f"explode(sequence(0, coalesce({replica_col}, 1) - 1))")
        salted = (
            df.join(grids, keys, "left")
            .withColumn(salt_col, salt)
            .withColumn(replica_col, replicas)
        )
        return spread(salted, *keys, "_x", "_y")

    pairs = salt_and_replicate(rows, "_y", "_x").join(
        salt_and_replicate(table, "_x", "_y").hint("merge"), [*keys, "_x", "_y"]
    )
    return pairs.drop("_x", "_y")


def compute_per_distinct_key(
    rows: DataFrame,
    keys: Sequence[str],
    id_col: str,
    *transforms: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply each transform to the distinct values of `keys` and left-join the results back to all rows.

    Each transform must return its input columns along with the ones it adds. Keys are salted by `id_col`:
    a rare key costs nothing extra, while a hot key is computed `NUM_SALTS` times and joined back in as
    many buckets. `rows` is read twice.
    """
    salted = rows.withColumn(
        "_piece",
        F.expr(f"xxhash64({', '.join(keys)}, pmod(hash({id_col}), {NUM_SALTS}))"),
    )
    salted_keys = ["_piece", *keys]
    distinct_keys = spread(salted.select(*salted_keys).distinct(), "_piece")
    for transform in transforms:
        salted = lookup_join(salted, transform(distinct_keys), salted_keys)
    return salted.drop("_piece")


def top_n_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    count: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `count` rows per key, numbered from 1 in `rank_col`.

    Spark applies the limit in each task before the shuffle, so a hot key shuffles at most `count` rows per task.
    """
    ranked = rows.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    )
    return ranked.filter(f"{rank_col} <= {count}")


def first_row_per_key(
    rows: DataFrame, keys: Sequence[str], *order: Column | str
) -> DataFrame:
    """Return the first row per key in the given order."""
    return top_n_per_key(rows, keys, order, 1, "_rank").drop("_rank")


def append_null_row(rows: DataFrame) -> DataFrame:
    """Append an all-null row so that a rollup produces a grand total even for empty input."""
    return rows.unionByName(
        rows.sparkSession.range(1, numPartitions=1).drop("id"), allowMissingColumns=True
    )


def total(expr: str) -> Column:
    """Sum a column or SQL expression, returning zero instead of null when there are no values."""
    return F.expr(f"coalesce(sum({expr}), 0)")
