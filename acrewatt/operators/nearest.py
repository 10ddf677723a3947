"""Exact nearest-neighbour search with no distance limit."""

from itertools import product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from acrewatt.functions.sphere import LatLonColumns, distance_mi, unit_vector
from acrewatt.operators import cells
from acrewatt.operators.keyed import broadcast_if_small, spread, total
from acrewatt.sources.workspace import checkpoint_with_metrics

# Refinement stops once brute-forcing the remaining pairs is cheaper than another pruning pass ...
MAX_BRUTE_FORCE_PAIRS = 4_000_000
PAIRS_PER_PROBE = 128
# ... provided that no probe has more candidates than a single task can sort quickly.
MAX_CANDIDATES = 100_000
_SPLIT_FACTOR = 8


def find_nearest_candidates(
    probes: DataFrame,
    probe_coords: LatLonColumns,
    points: DataFrame,
    point_coords: LatLonColumns,
    weight: str,
    wanted: float,
    max_brute_force_pairs: int = MAX_BRUTE_FORCE_PAIRS,
    pairs_per_probe: int = PAIRS_PER_PROBE,
) -> DataFrame:
    """Pair each probe with a superset of its nearest points whose `weight` sums to `wanted`, including ties.

    The result has the columns of both inputs plus `distance_mi`; the caller applies the final filter. It is
    empty if the total weight of all points is less than `wanted`.

    This is a dual-tree search: both inputs are summarised over progressively finer cubes. At each level, a
    probe cube keeps only the point cubes that could still contain a neighbour of one of its probes, so even
    a probe far from all points is left with a small candidate set.
    """
    columns = [*probes.columns, *points.columns]
    probes, probe_metrics = checkpoint_with_metrics(
        probes.withColumns(unit_vector(probe_coords, "p"))
    )
    points, point_metrics = checkpoint_with_metrics(
        points.withColumns(unit_vector(point_coords, "q"))
    )

    side = 2.0
    octants = F.lit(
        [cells.pack_cell_key(*corner) for corner in product((-1, 0), repeat=3)]
    )
    root_cells = probes.sparkSession.range(1, numPartitions=1).select(
        F.explode(octants).alias("pcell")
    )
    pairs = root_cells.withColumn("qcell", F.explode(octants))
    while True:
        side /= _SPLIT_FACTOR
        child_pairs = cells.expand_child_pairs(
            spread(pairs.select("pcell", "qcell"), "pcell", "qcell"),
            _summarise_cubes(probes, probe_metrics.rows, "p", side),
            _summarise_cubes(points, point_metrics.rows, "q", side, weight),
        )
        pairs, pair_metrics = checkpoint_with_metrics(
            _prune_distant_cubes(child_pairs, weight, wanted),
            row_pairs=total("double(prows) * qrows"),
            most_candidates=F.expr("coalesce(max(candidates), 0)"),
        )
        can_brute_force = pair_metrics.row_pairs <= max(
            max_brute_force_pairs, pairs_per_probe * probe_metrics.rows
        )
        if (
            can_brute_force and pair_metrics.most_candidates <= MAX_CANDIDATES
        ) or side / _SPLIT_FACTOR < cells.MIN_CELL_SIDE:
            break

    return (
        probes.withColumn("pcell", cells.cell_key("p", side))
        .join(broadcast_if_small(pairs, pair_metrics.bytes), "pcell")
        .join(
            broadcast_if_small(
                points.withColumn("qcell", cells.cell_key("q", side)),
                point_metrics.bytes,
            ),
            "qcell",
        )
        .filter(f"{cells.CHORD_DISTANCE_SQL} <= enough_within")
        .select(*columns, distance_mi(probe_coords, point_coords).alias("distance_mi"))
    )


def _summarise_cubes(
    df: DataFrame, row_count: int, prefix: str, side: float, *weight_cols: str
) -> DataFrame:
    summaries = cells.summarise_cells(
        df, prefix, side, side * _SPLIT_FACTOR, *weight_cols
    )
    return broadcast_if_small(summaries, row_count * cells.SUMMARY_BYTES)


def _prune_distant_cubes(pairs: DataFrame, weight: str, wanted: float) -> DataFrame:
    """Drop point cubes beyond the radius that is guaranteed to contain a total weight of at least `wanted`."""
    probe_window = Window.partitionBy("pcell")
    cumulative_weight = F.sum(weight).over(probe_window.orderBy("farthest"))
    return (
        pairs.withColumn("certain", cumulative_weight)
        .withColumn(
            "enough_within",
            F.min(F.expr(f"if(certain >= {wanted}, farthest, NULL)")).over(
                probe_window
            ),
        )
        .filter("nearest <= enough_within")
        .withColumn("candidates", F.sum("qrows").over(probe_window))
        .select("pcell", "qcell", "prows", "qrows", "enough_within", "candidates")
    )
