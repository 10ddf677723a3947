"""Spatial clustering of facilities into campuses of adjacent sites and high-density hotspots."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acrewatt.functions.sphere import LatLonColumns
from acrewatt.operators.keyed import broadcast_if_small, lookup_join, spread, total
from acrewatt.operators.linkage import with_clusters
from acrewatt.operators.radius import RadiusSum, join_within_radius, sum_within_radii
from acrewatt.plans.census.population import CENTROID, load_neighbours
from acrewatt.plans.inventory.cleaning import load_facilities
from acrewatt.plans.inventory.terms import LOCATION
from acrewatt.sources.workspace import checkpoint, checkpoint_with_metrics

CAMPUS_LINK_DISTANCE_MI = 0.25
CAMPUS_NEIGHBOURS_MI = 3
HOTSPOT_EPS_MI = 1
HOTSPOT_MIN_FACILITIES = 10


def find_campuses(
    facilities: DataFrame,
    neighbours: DataFrame,
    link_distance_mi: float = CAMPUS_LINK_DISTANCE_MI,
) -> DataFrame:
    """Return one row per single-linkage cluster at `link_distance_mi`, counting each nearby resident once."""
    sites = facilities.groupBy(*LOCATION).agg(
        F.expr("min(source_row) AS first_row"),
        F.expr("count(*) AS facilities"),
        F.expr("count_if(is_emerging) AS emerging"),
        F.expr("sum(mw_min) AS mw"),
    )
    sites = checkpoint(with_clusters(sites, LOCATION, link_distance_mi))
    campuses = sites.groupBy("cluster").agg(
        F.expr("min(first_row) AS campus_row"),
        F.expr("sum(facilities) AS facilities"),
        F.expr("sum(emerging) AS emerging"),
        total("mw").alias("reported_mw"),
    )
    centroids = neighbours.groupBy(*CENTROID).agg(F.expr("sum(population) AS people"))
    pairs = join_within_radius(
        spread(sites, "first_row"), LOCATION, centroids, CENTROID, CAMPUS_NEIGHBOURS_MI
    )
    by_cluster = (
        pairs.select("cluster", *CENTROID, "people").distinct().groupBy("cluster")
    )
    return campuses.join(
        by_cluster.agg(F.expr("sum(people) AS people")), "cluster", "left"
    ).selectExpr(
        "* EXCEPT (cluster, people)",
        f"coalesce(people, 0) AS population_within_{CAMPUS_NEIGHBOURS_MI}mi",
    )


def find_hotspots(
    facilities: DataFrame,
    eps_mi: float = HOTSPOT_EPS_MI,
    min_facilities: int = HOTSPOT_MIN_FACILITIES,
) -> DataFrame:
    """Cluster facilities with DBSCAN, labelling each as a `core`, `border` or `noise` point.

    A hotspot's ID is the minimum `source_row` of its core points, and a border point takes the lowest
    hotspot ID in range. Only facilities with few neighbours are joined pairwise.
    """
    sites = facilities.groupBy(*LOCATION).agg(
        F.expr("min(source_row) AS first_row"), F.expr("count(*) AS entries")
    )
    sites, metrics = checkpoint_with_metrics(sites)
    density = {"nearby": RadiusSum("entries", eps_mi)}
    sites = checkpoint(
        sum_within_radii(
            spread(sites.drop("entries"), "first_row"),
            LOCATION,
            sites,
            LOCATION,
            density,
        )
    )

    cores = checkpoint(
        with_clusters(sites.filter(f"nearby >= {min_facilities}"), LOCATION, eps_mi)
    )
    hotspot_ids = cores.groupBy("cluster").agg(F.expr("min(first_row) AS hotspot_row"))
    cores = lookup_join(
        cores, broadcast_if_small(hotspot_ids, metrics.bytes), ["cluster"]
    ).select(*LOCATION, "hotspot_row")

    core_coords = LatLonColumns("core_lat", "core_lon")
    border_candidates = sites.filter(
        f"nearby BETWEEN 2 AND {min_facilities - 1}"
    ).select(*LOCATION)
    border_pairs = join_within_radius(
        border_candidates,
        LOCATION,
        cores.toDF(*core_coords, "hotspot_row"),
        core_coords,
        eps_mi,
    )
    borders = border_pairs.groupBy(*LOCATION).agg(
        F.expr("min(hotspot_row) AS hotspot_row")
    )

    sites = sites.join(
        broadcast_if_small(cores.unionByName(borders), metrics.bytes),
        list(LOCATION),
        "left",
    )
    kind_expr = f"CASE WHEN nearby >= {min_facilities} THEN 'core' WHEN hotspot_row IS NULL THEN 'noise' ELSE 'border' END"
    clustered = lookup_join(
        facilities, broadcast_if_small(sites, metrics.bytes), LOCATION
    )
    return clustered.selectExpr(
        "source_row", "nearby", f"{kind_expr} AS kind", "hotspot_row"
    )


def facility_campuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link facilities up to a quarter mile apart into campuses, with the population within 3 miles of any member."""
    return find_campuses(
        load_facilities(spark, data_dir), load_neighbours(spark, data_dir)
    )


def facility_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hotspots with ten or more facilities within a mile, labelling scattered sites as noise."""
    return find_hotspots(load_facilities(spark, data_dir))
