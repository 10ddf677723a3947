"""Find the keys that split a table at given byte offsets by iteratively refining exact histograms.

This is the splitter search of histogram sort (Kale and Krishnan, 1993). Rows are neither sampled nor
shuffled: each pass counts the rows between probe keys, and only those aggregates are collected to the driver.
"""

from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from acrewatt.llm.columns import array_literal, let

SortKey = tuple[int, ...]

# Number of probes per unresolved split, reduced if the total would exceed the per-pass limit.
_PROBES_PER_SPLIT = 64
_PROBES_PER_PASS = 20_000


class SplitPoint(NamedTuple):
    """A position in key order, with the cumulative `rows` and `bytes` before it. A `key` of None marks the end.

    If the split misses its target because rows with the same key straddle the target, `tie` holds that key.
    """

    key: SortKey | None
    rows: int
    bytes: int
    tie: SortKey | None = None


class _Bin(NamedTuple):
    """A histogram bin between two probes, with the minimum and maximum of each key column."""

    start: SplitPoint
    least: SortKey
    greatest: SortKey


def find_split_points(
    df: DataFrame,
    key_cols: Sequence[str],
    size_col: str,
    targets: Sequence[tuple[float, float]],
) -> list[SplitPoint]:
    """Return a split point within tolerance of each (byte offset, tolerance) pair in `targets`.

    `key_cols` must be non-null bigint columns, and `size_col` must hold positive sizes. Each pass scans `df`
    once. Rows that share a key prefix are separated only when the tolerance requires it.
    Rows with equal keys are never separated: if they straddle a target, the nearer boundary is used.
    """
    probes: list[SortKey] = []
    while True:
        bins, end = _build_histogram(df, key_cols, size_col, probes)
        edges = [*(hist_bin.start for hist_bin in bins), end]
        splits, bins_to_refine, retained_probes = [], Counter(), set()
        for target, tolerance in targets:
            bin_index = bisect_right(edges, target, key=lambda edge: edge.bytes) - 1
            bounds = edges[bin_index : bin_index + 2]
            splits.append(min(bounds, key=lambda edge: abs(edge.bytes - target)))
            retained_probes.update(edge.key for edge in bounds if edge.key)
            if abs(splits[-1].bytes - target) > tolerance and len(bounds) == 2:
                if bins[bin_index].least != bins[bin_index].greatest:
                    bins_to_refine[bins[bin_index]] += 1
                elif bounds[1].rows - bounds[0].rows > 1:
                    splits[-1] = splits[-1]._replace(tie=bins[bin_index].least)
        if not bins_to_refine:
            return splits
        fanout = max(
            2, min(_PROBES_PER_SPLIT, _PROBES_PER_PASS // bins_to_refine.total())
        )
        probes = sorted(
            retained_probes.union(
                *(
                    _generate_probes(hist_bin, fanout * count)
                    for hist_bin, count in bins_to_refine.items()
                )
            )
        )


def range_partition_id(
    key_cols: Sequence[Column | str], splitters: Sequence[SortKey]
) -> Column:
    """Return the number of sorted splitters less than or equal to the key, using binary search."""
    splitter_array = array_literal(splitters, "array<array<bigint>>")
    steps = array_literal(
        [2**power for power in reversed(range(len(splitters).bit_length()))],
        "array<int>",
    )

    def binary_search(sort_key: Column) -> Column:
        def advance(position: Column, step: Column) -> Column:
            return F.when(
                F.get(splitter_array, position + step - 1) <= sort_key, position + step
            ).otherwise(position)

        return F.aggregate(steps, F.lit(0), advance)

    return let(F.array(*key_cols), binary_search)


def _build_histogram(
    df: DataFrame, key_cols: Sequence[str], size_col: str, probes: list[SortKey]
) -> tuple[list[_Bin], SplitPoint]:
    """Return the non-empty bins in key order and the split point after the last bin."""
    key_ranges = (F.array(*map(agg_fn, key_cols)) for agg_fn in (F.min, F.max))
    bin_stats = (
        df.groupBy(range_partition_id(key_cols, probes).alias("bin"))
        .agg(F.count("*"), F.sum(size_col), *key_ranges)
        .collect()
    )
    bins, cumulative = [], SplitPoint(None, 0, 0)
    for bin_index, num_rows, num_bytes, min_values, max_values in sorted(bin_stats):
        first_key = max(tuple(min_values), probes[bin_index - 1] if bin_index else ())
        bins.append(
            _Bin(
                cumulative._replace(key=first_key), tuple(min_values), tuple(max_values)
            )
        )
        cumulative = SplitPoint(
            None, cumulative.rows + num_rows, cumulative.bytes + num_bytes
        )
    return bins, cumulative


def _generate_probes(hist_bin: _Bin, num_parts: int) -> Iterator[SortKey]:
    """Yield probe keys that divide a bin evenly on its first non-constant key column."""
    col_index = next(
        col_index
        for col_index, min_value in enumerate(hist_bin.least)
        if min_value != hist_bin.greatest[col_index]
    )
    min_value = hist_bin.least[col_index]
    width = hist_bin.greatest[col_index] - hist_bin.least[col_index]
    for step in range(1, num_parts):
        yield *hist_bin.least[
            :col_index
        ], min_value + width * step // num_parts + 1, *hist_bin.least[col_index + 1 :]
