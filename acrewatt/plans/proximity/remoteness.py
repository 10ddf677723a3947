"""Unbounded nearest-neighbour distances: to the nearest operating facility and the nearest 10,000 residents."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from acrewatt.functions.sphere import LatLonColumns
from acrewatt.operators.keyed import (
    broadcast_if_small,
    first_row_per_key,
    compute_per_distinct_key,
)
from acrewatt.operators.nearest import find_nearest_candidates
from acrewatt.plans.census.population import CENTROID, load_neighbours
from acrewatt.plans.inventory.cleaning import load_facilities
from acrewatt.plans.inventory.terms import LOCATION
from acrewatt.sources.workspace import checkpoint

TOWN_POPULATION = 10_000

# Distances in miles are compared at this many decimal places so that floating-point error does not break ties.
_TIE_DECIMALS = 9


def with_nearest_facility(
    df: DataFrame, coords: LatLonColumns, id_col: str, facilities: DataFrame
) -> DataFrame:
    """Add the nearest facility's `source_row`, `distance_mi`, name and status, breaking ties by lowest `source_row`."""
    sites = facilities.groupBy(*LOCATION).agg(
        F.expr("min(source_row) AS source_row"), F.expr("1 AS sites")
    )

    def find_nearest(locations: DataFrame) -> DataFrame:
        candidates = find_nearest_candidates(
            locations, coords, sites, LOCATION, weight="sites", wanted=1
        )
        distance_key = F.expr(f"rint(distance_mi * 1e{_TIE_DECIMALS})")
        nearest = first_row_per_key(
            candidates, locations.columns, distance_key, "source_row"
        )
        return nearest.select(*locations.columns, "source_row", "distance_mi")

    details = broadcast_if_small(
        facilities.select("source_row", "facility_name", "status")
    )
    return compute_per_distinct_key(checkpoint(df), coords, id_col, find_nearest).join(
        details, "source_row", "left"
    )


def with_reach_radius(
    facilities: DataFrame, neighbours: DataFrame, min_population: int = TOWN_POPULATION
) -> DataFrame:
    """Add the smallest `radius_mi` containing `min_population`, with the `block_groups` and `population` inside it."""
    centroids = neighbours.groupBy(*CENTROID).agg(
        F.expr("count(*) AS groups"), F.expr("sum(population) AS people")
    )

    def find_radius(locations: DataFrame) -> DataFrame:
        candidates = find_nearest_candidates(
            locations,
            LOCATION,
            centroids,
            CENTROID,
            weight="people",
            wanted=min_population,
        )
        distance_window = Window.partitionBy(*locations.columns).orderBy("distance_mi")
        running_totals = candidates.select(
            *locations.columns,
            "distance_mi",
            F.sum("groups").over(distance_window).alias("block_groups"),
            F.sum("people").over(distance_window).alias("population"),
        )
        qualifying = running_totals.filter(f"population >= {min_population}").groupBy(
            *locations.columns
        )
        return qualifying.agg(
            F.expr("min(distance_mi) AS radius_mi"),
            F.expr("min(block_groups) AS block_groups"),
            F.expr("min(population) AS population"),
        )

    return compute_per_distinct_key(facilities, LOCATION, "source_row", find_radius)


def nearest_operating_facility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest operating facility for each populated block group, with no distance limit."""
    operating = load_facilities(spark, data_dir).filter("status = 'Operating'")
    nearest = with_nearest_facility(
        load_neighbours(spark, data_dir), CENTROID, "geoid", operating
    )
    return nearest.select(
        "geoid", "population", "source_row", "facility_name", "distance_mi"
    )


def population_reach_radius(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each facility's remoteness as the smallest radius containing 10,000 residents."""
    scored = with_reach_radius(
        load_facilities(spark, data_dir), load_neighbours(spark, data_dir)
    )
    return scored.select("source_row", "radius_mi", "block_groups", "population")
