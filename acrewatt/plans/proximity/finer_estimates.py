"""Estimate nearby population by areal weighting or from census blocks instead of block group centroids."""

import math
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acrewatt.functions.sphere import chord_length, vector_to_lat_lon, unit_vector
from acrewatt.operators import cells
from acrewatt.operators.keyed import broadcast_if_small, compute_per_distinct_key
from acrewatt.operators.overlap import sum_area_weighted_in_circles
from acrewatt.operators.radius import RadiusSum, sum_within_radii
from acrewatt.plans.census.population import (
    BLOCK_POINT,
    OUTLINE_DIGEST_EXPR,
    count_residents,
    filter_populated_blocks,
    load_neighbours,
    with_polygons,
)
from acrewatt.plans.inventory.cleaning import load_facilities
from acrewatt.plans.inventory.terms import LOCATION
from acrewatt.plans.proximity.bands import unpivot_by_radius, count_nearby
from acrewatt.sources.tables import read_table

CLOSE_RADII_MI = (1, 3)
WIDE_RADII_MI = (5, 10)

# Maximum distance error allowed in the approximate counts, as a fraction of the radius.
RADIUS_TOLERANCE = 0.05


def count_by_blocks(
    places: DataFrame, blocks: DataFrame, radii_mi: Sequence[int]
) -> DataFrame:
    """Compute `blocks_<radius>` per distinct location: the population of blocks whose point is within the radius."""
    sums = {f"blocks_{radius}": RadiusSum("p0010001", radius) for radius in radii_mi}
    return sum_within_radii(
        places, LOCATION, filter_populated_blocks(blocks), BLOCK_POINT, sums
    )


def merge_blocks(blocks: DataFrame, max_shift_mi: float) -> DataFrame:
    """Aggregate blocks into one point per grid cell, displacing each block by at most `max_shift_mi`."""
    cell_size = 0.99 * 2 * chord_length(max_shift_mi) / math.sqrt(3)
    block_vectors = filter_populated_blocks(blocks).withColumns(
        unit_vector(BLOCK_POINT, "q")
    )
    grid_cells = cells.summarise_cells(
        block_vectors, "q", cell_size, cell_size, "p0010001"
    )
    return grid_cells.withColumns(vector_to_lat_lon("q", BLOCK_POINT)).select(
        *BLOCK_POINT, "p0010001"
    )


def estimate_by_area(
    places: DataFrame, blocks: DataFrame, groups: DataFrame, radii_mi: Sequence[int]
) -> DataFrame:
    """Compute `areal_<radius>` per distinct location: block group population weighted by the area fraction in range."""
    populations = count_residents(blocks).filter("population > 0")
    populated_groups = groups.selectExpr("geoid", OUTLINE_DIGEST_EXPR).join(
        populations, "geoid"
    )
    weights = populated_groups.groupBy("digest").agg(
        F.expr("min(geoid) AS geoid"), F.expr("sum(population) AS people")
    )
    geometries = groups.select("geoid", "geometry").join(
        broadcast_if_small(weights.drop("digest")), "geoid"
    )
    estimates = sum_area_weighted_in_circles(
        places, LOCATION, with_polygons(geometries), "geoid", "people", radii_mi
    )
    pivot_exprs = (
        F.expr(f"sum(if(radius_mi = {radius}, people, 0)) AS areal_{radius}")
        for radius in radii_mi
    )
    return estimates.groupBy(*places.columns).agg(*pivot_exprs)


def _compare_with_centroid_count(
    spark: SparkSession,
    data_dir: str,
    estimate_fn: Callable[[DataFrame], DataFrame],
    **templates: str,
) -> DataFrame:
    """Return the `estimate_fn` result and the centroid-based count per facility and radius in `CLOSE_RADII_MI`."""
    by_centroids = partial(
        count_nearby,
        neighbours=load_neighbours(spark, data_dir),
        radii_mi=CLOSE_RADII_MI,
    )
    estimates = compute_per_distinct_key(
        load_facilities(spark, data_dir),
        LOCATION,
        "source_row",
        estimate_fn,
        by_centroids,
    )
    centroid_template = "coalesce(population_within_{0}mi, 0)"
    return unpivot_by_radius(
        estimates,
        ["source_row"],
        CLOSE_RADII_MI,
        **templates,
        centroid_population=centroid_template,
    )


def block_level_proximity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the block-level population within 1 and 3 miles, and the centroid method's overcount."""
    by_blocks = partial(
        count_by_blocks,
        blocks=read_table(spark, data_dir, "census_blocks"),
        radii_mi=CLOSE_RADII_MI,
    )
    comparison = _compare_with_centroid_count(
        spark, data_dir, by_blocks, block_population="coalesce(blocks_{0}, 0)"
    )
    return comparison.selectExpr(
        "*", "centroid_population - block_population AS overcount"
    )


def areal_weighted_proximity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the area-weighted population within 1 and 3 miles alongside the centroid-based count."""
    blocks = read_table(spark, data_dir, "census_blocks")
    groups = read_table(spark, data_dir, "block_groups")
    by_area = partial(
        estimate_by_area, blocks=blocks, groups=groups, radii_mi=CLOSE_RADII_MI
    )
    return _compare_with_centroid_count(
        spark, data_dir, by_area, areal_population="coalesce(areal_{0}, 0)"
    )


def approx_block_proximity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the block-level population within 5 and 10 miles, with a distance error of at most 5% of the radius.

    Merging blocks bounds the work per facility, regardless of block density.
    """
    merged = merge_blocks(
        read_table(spark, data_dir, "census_blocks"),
        RADIUS_TOLERANCE * min(WIDE_RADII_MI),
    )
    by_blocks = partial(count_by_blocks, blocks=merged, radii_mi=WIDE_RADII_MI)
    scored = compute_per_distinct_key(
        load_facilities(spark, data_dir), LOCATION, "source_row", by_blocks
    )
    return unpivot_by_radius(
        scored,
        ["source_row"],
        WIDE_RADII_MI,
        approx_population="coalesce(blocks_{0}, 0)",
    )
