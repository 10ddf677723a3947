"""Measure residential exposure by aggregating the facilities near each block group."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acrewatt.operators.keyed import compute_per_distinct_key, total
from acrewatt.operators.radius import RadiusSum, sum_within_radii
from acrewatt.plans.census.population import CENTROID, load_neighbours
from acrewatt.plans.inventory.cleaning import load_facilities
from acrewatt.plans.inventory.terms import LOCATION
from acrewatt.plans.proximity.bands import RADII_MI, unpivot_by_radius
from acrewatt.sources.workspace import checkpoint


def with_surrounding_facilities(
    neighbours: DataFrame, facilities: DataFrame, sums: Mapping[str, RadiusSum]
) -> DataFrame:
    """Add sums over the operating and emerging facilities near each block group, defaulting to 0 if there are none.

    The available weight columns are `active` (operating or emerging), `operating`, `emerging` and `mw`.
    """
    active_by_location = facilities.filter(
        "is_emerging OR status = 'Operating'"
    ).groupBy(*LOCATION)
    sites = active_by_location.agg(
        F.expr("count(*) AS active"),
        F.expr("count_if(NOT is_emerging) AS operating"),
        F.expr("count_if(is_emerging) AS emerging"),
        total("mw_min").alias("mw"),
    )
    exposure = compute_per_distinct_key(
        checkpoint(neighbours),
        CENTROID,
        "geoid",
        lambda centroids: sum_within_radii(centroids, CENTROID, sites, LOCATION, sums),
    )
    return exposure.fillna(0, list(sums))


def block_group_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return active facility counts per radius and the capacity within 3 miles for each populated block group."""
    sums = {
        f"facilities_within_{radius}mi": RadiusSum("active", radius)
        for radius in RADII_MI
    }
    sums |= {
        "emerging_within_3mi": RadiusSum("emerging", 3),
        "mw_within_3mi": RadiusSum("mw", 3),
    }
    exposure = with_surrounding_facilities(
        load_neighbours(spark, data_dir), load_facilities(spark, data_dir), sums
    )
    return exposure.select("geoid", "population", *sums)


def state_exposed_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the population near operating facilities and that newly exposed by emerging ones, per state and radius.

    Each resident is counted once, regardless of how many facilities are nearby.
    """
    sums = {
        f"{kind}_{radius}": RadiusSum(kind, radius)
        for kind in ("operating", "emerging")
        for radius in RADII_MI
    }
    exposure = with_surrounding_facilities(
        load_neighbours(spark, data_dir), load_facilities(spark, data_dir), sums
    )
    exposure_flags = unpivot_by_radius(
        exposure,
        ["statefp", "population"],
        RADII_MI,
        operating="operating_{0} > 0",
        emerging="emerging_{0} > 0",
    )
    return exposure_flags.groupBy("statefp", "radius_mi").agg(
        F.expr("sum(population) AS population"),
        F.expr("sum(if(operating, population, 0)) AS near_operating"),
        F.expr("sum(if(emerging, population, 0)) AS near_emerging"),
        F.expr("sum(if(emerging AND NOT operating, population, 0)) AS newly_exposed"),
    )
