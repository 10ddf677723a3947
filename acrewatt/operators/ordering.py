"""Exact medians, ranks and row numbers without sorting a large group in a single task."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from acrewatt.operators.keyed import lookup_join
from acrewatt.sources.workspace import checkpoint, checkpoint_with_metrics

# A single task can sort this many narrow rows in a fraction of a second.
ROWS_PER_TASK = 200_000

# Integers are binned on a log scale: bins are 0.1% wide, and 45,000 of them cover the bigint range.
_BINS_PER_LOG_UNIT = 1024

# Number of low bits in which monotonically_increasing_id stores a row's position within its partition.
_POSITION_BITS = 33


def compute_value_ranks(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    *aggregates: Column,
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Compute the rank of each distinct value within its group.

    `value_col` must contain non-negative integers. The result has the keys, the value, any extra aggregates
    over its rows, and three row counts: `equal` to the value, `below` it, and the total `in_group`.

    Only the counts per distinct value are sorted. If there are more of those than `rows_per_task`, running
    totals are computed within narrow bins and then across bins, so window size does not grow with the data.
    """
    counts, metrics = checkpoint_with_metrics(
        df.groupBy(*keys, value_col).agg(*aggregates, F.count("*").alias("equal"))
    )
    if metrics.rows <= rows_per_task:
        return _with_running_totals(counts, keys, value_col)
    binned = counts.withColumn(
        "_bin", F.expr(f"floor(log1p({value_col}) * {_BINS_PER_LOG_UNIT})")
    )
    bins = _with_running_totals(
        binned.groupBy(*keys, "_bin").agg(F.sum("equal").alias("equal")), keys, "_bin"
    )
    bins = bins.selectExpr(*keys, "_bin", "below AS _below_bin", "in_group")
    within_bins = _with_running_totals(binned, [*keys, "_bin"], value_col).drop(
        "in_group"
    )
    joined = lookup_join(within_bins, bins, [*keys, "_bin"], "inner")
    return joined.selectExpr(*counts.columns, "_below_bin + below AS below", "in_group")


def _with_running_totals(
    counts: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    partition_by = f"PARTITION BY {', '.join(keys)}"
    return counts.selectExpr(
        "*",
        f"sum(equal) OVER ({partition_by} ORDER BY {value_col}) - equal AS below",
        f"sum(equal) OVER ({partition_by}) AS in_group",
    )


def exact_median(value_col: str) -> Column:
    """Return an aggregate expression for the exact median of one group of `compute_value_ranks` output."""
    is_middle = "2 * below <= in_group AND in_group <= 2 * (below + equal)"
    return F.expr(f"avg({value_col}) FILTER (WHERE {is_middle})")


def with_row_numbers(
    df: DataFrame,
    output_col: str,
    *order: Column | str,
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Sort by the given total order and prepend `output_col`, a row number starting at 1.

    Inputs larger than `rows_per_task` are range-partitioned and sorted in parallel; only the partition
    row counts are collected to the driver.
    """
    df, metrics = checkpoint_with_metrics(df)
    if metrics.rows <= rows_per_task:
        ordered, partition_sizes = df.coalesce(1).sortWithinPartitions(*order), {}
    else:
        repartitioned = df.repartitionByRange(metrics.rows // rows_per_task + 1, *order)
        ordered = checkpoint(repartitioned.sortWithinPartitions(*order))
        partition_sizes = dict(
            ordered.groupBy(F.spark_partition_id()).count().collect()
        )
    offsets = accumulate(
        (
            partition_sizes.get(partition_id, 0)
            for partition_id in range(max(partition_sizes, default=0))
        ),
        initial=1,
    )
    offset_sql = (
        f"array({', '.join(f'{offset}L' for offset in offsets)})[spark_partition_id()]"
    )
    return ordered.selectExpr(
        f"{offset_sql} + (monotonically_increasing_id() & {2**_POSITION_BITS - 1}) AS {output_col}",
        "*",
    )
