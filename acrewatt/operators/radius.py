"""Exact spatial joins and sums within a great-circle radius."""

from collections.abc import Iterator, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acrewatt.functions.costly import with_expensive_columns
from acrewatt.functions.sphere import (
    LatLonColumns,
    chord_length,
    distance_mi,
    unit_vector,
)
from acrewatt.operators import cells
from acrewatt.operators.keyed import broadcast_if_small, join_many_to_many, union_all
from acrewatt.sources.workspace import checkpoint_with_metrics

# Point count above which subdividing a grid cell is worth the overhead.
DENSE_CELL_THRESHOLD = 8192
_SPLIT_FACTOR = 4


class RadiusSum(NamedTuple):
    """Aggregation spec: sum the `weight` column over the points at most `miles` away."""

    weight: str
    miles: float


def join_within_radius(
    probes: DataFrame,
    probe_coords: LatLonColumns,
    points: DataFrame,
    point_coords: LatLonColumns,
    miles: float,
) -> DataFrame:
    """Return each (probe, point) pair at most `miles` apart once, with both sides' columns and `distance_mi`."""
    chord_radius = chord_length(miles)
    cell_side = cells.cell_side_for_radius(chord_radius)
    indexed_points = _with_grid_cell(
        points.withColumns(unit_vector(point_coords, "q")), cell_side
    )
    pairs = join_many_to_many(
        _with_search_cells(probes, probe_coords, cell_side), indexed_points, ["cell"]
    ).filter(f"{cells.CHORD_DISTANCE_SQL} <= {chord_radius}D")
    return pairs.select(
        *probes.columns,
        *points.columns,
        distance_mi(probe_coords, point_coords).alias("distance_mi"),
    )


def sum_within_radii(
    probes: DataFrame,
    probe_coords: LatLonColumns,
    points: DataFrame,
    point_coords: LatLonColumns,
    sums: Mapping[str, RadiusSum],
    dense_threshold: int = DENSE_CELL_THRESHOLD,
) -> DataFrame:
    """Compute the named sums for each probe with a point within the largest radius. `probes` must be distinct.

    A single join at the largest radius covers all radii, and pairs are aggregated map-side. Cells with
    more than `dense_threshold` points are subdivided, and a subcell that no radius boundary crosses is
    treated as one point with its total weight. In dense areas, a probe therefore joins to individual
    points only near its radius boundaries.
    """
    chord_radii = sorted({chord_length(spec.miles) for spec in sums.values()})
    weight_cols = sorted({spec.weight for spec in sums.values()})
    cell_side = cells.cell_side_for_radius(chord_radii[-1])
    point_vectors = points.dropna(subset=list(point_coords)).withColumns(
        unit_vector(point_coords, "q")
    )
    level_joins = _join_by_level(
        _with_search_cells(probes, probe_coords, cell_side),
        point_vectors,
        weight_cols,
        cell_side,
        chord_radii,
        dense_threshold,
    )
    pairs = union_all(
        df.selectExpr(
            *probes.columns, *weight_cols, f"{cells.CHORD_DISTANCE_SQL} AS gap"
        )
        for df in level_joins
    )
    agg_exprs = [
        F.expr(f"sum(if(gap <= {chord_length(miles)}D, {weight}, 0)) AS {name}")
        for name, (weight, miles) in sums.items()
    ]
    return (
        pairs.filter(f"gap <= {chord_radii[-1]}D")
        .groupBy(*probes.columns)
        .agg(*agg_exprs)
    )


def _with_search_cells(
    probes: DataFrame, coords: LatLonColumns, cell_side: float
) -> DataFrame:
    return cells.explode_neighbour_cells(
        with_expensive_columns(probes, unit_vector(coords, "p")), cell_side
    )


def _with_grid_cell(points: DataFrame, cell_side: float) -> DataFrame:
    return points.withColumn("cell", cells.cell_key("q", cell_side))


def _join_by_level(
    probes: DataFrame,
    points: DataFrame,
    weight_cols: list[str],
    cell_side: float,
    chord_radii: list[float],
    dense_threshold: int,
) -> Iterator[DataFrame]:
    """Yield, for each grid level, probes joined to individual points and to pre-aggregated subcells."""
    points, point_metrics = checkpoint_with_metrics(
        points.select("qx", "qy", "qz", *weight_cols)
    )
    crosses_boundary = " OR ".join(
        f"abs({cells.CHORD_DISTANCE_SQL} - {radius}D) <= qradius + {cells.DISTANCE_TOLERANCE}D"
        for radius in chord_radii
    )
    level_threshold = dense_threshold
    # Each probe searches eight cells, so skip the density check if all points would fit in eight cells at the threshold.
    while (
        point_metrics.rows > 8 * level_threshold
        and cell_side / _SPLIT_FACTOR >= cells.MIN_CELL_SIDE
    ):
        indexed_points = _with_grid_cell(points, cell_side)
        dense_cells, dense_metrics = checkpoint_with_metrics(
            indexed_points.groupBy("cell").count().filter(f"count > {level_threshold}")
        )
        if not dense_metrics.rows:
            break
        dense_cells = broadcast_if_small(dense_cells, dense_metrics.bytes)
        yield join_many_to_many(
            probes,
            indexed_points.join(dense_cells, "cell", "anti"),
            ["cell"],
            point_metrics.bytes,
        )

        dense_points = indexed_points.join(dense_cells, "cell", "semi").groupBy(
            "qx", "qy", "qz"
        )
        points, point_metrics = checkpoint_with_metrics(
            dense_points.agg(*(F.sum(weight).alias(weight) for weight in weight_cols))
        )
        subcells = cells.summarise_cells(
            points, "q", cell_side / _SPLIT_FACTOR, cell_side, *weight_cols
        ).withColumnRenamed("qparent", "cell")
        subcell_pairs = join_many_to_many(probes, subcells, ["cell"])
        yield subcell_pairs.filter(f"NOT ({crosses_boundary})")

        probes = (
            subcell_pairs.filter(crosses_boundary)
            .withColumn("cell", F.col("qcell"))
            .select(*probes.columns)
        )
        cell_side = cell_side / _SPLIT_FACTOR
        level_threshold = max(1, dense_threshold // _SPLIT_FACTOR**2)
    yield join_many_to_many(
        probes, _with_grid_cell(points, cell_side), ["cell"], point_metrics.bytes
    )
