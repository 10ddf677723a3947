"""Score a new export incrementally, computing nearby population only for uncached locations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acrewatt.operators.keyed import broadcast_if_small, lookup_join, spread
from acrewatt.plans.census.population import CENTROID, load_neighbours
from acrewatt.plans.history.exports import list_export_times, filter_by_export
from acrewatt.plans.inventory.cleaning import clean, load_facilities
from acrewatt.plans.inventory.terms import LOCATION
from acrewatt.plans.proximity.bands import count_nearby, build_nearby_metrics
from acrewatt.sources.tables import read_table
from acrewatt.sources.versions import VersionedTable
from acrewatt.sources.workspace import checkpoint, resolve_output_dir


class LocationScoreCache:
    """Cache of nearby population metrics by location, persisted across exports.

    The cache path includes a hash of the census data. Any change to a population count or centroid
    changes the hash and invalidates the cached metrics.
    """

    def __init__(self, cache_dir: str, neighbours: DataFrame):
        self.neighbours = checkpoint(neighbours)
        checksum_expr = (
            f"sum(cast(xxhash64(population, {', '.join(CENTROID)}) AS decimal(28)))"
        )
        (census_hash,) = self.neighbours.selectExpr(
            f"md5(concat_ws(' ', count(*), {checksum_expr}))"
        ).first()
        schema = ", ".join(
            [
                "lat double",
                "long double",
                *(f"{name} bigint" for name in build_nearby_metrics()),
            ]
        )
        self.table = VersionedTable(
            neighbours.sparkSession, f"{cache_dir}/census-{census_hash}", schema
        )

    def add(self, facilities: DataFrame) -> int:
        """Score and store the uncached facility locations, and return the new version number."""
        version = self.table.next_version()
        uncached = (
            facilities.select(*LOCATION)
            .distinct()
            .join(self.table.everything(), list(LOCATION), "anti")
        )
        locations = spread(uncached.withColumn("place", F.xxhash64(*LOCATION)), "place")
        scored = locations.join(
            count_nearby(locations, self.neighbours), locations.columns, "left"
        )
        self.table.commit(version, scored.drop("place").fillna(0))
        return version

    def score(self, facilities: DataFrame) -> DataFrame:
        """Return the facilities with their metrics and a `reused` flag marking cache hits."""
        version = self.add(facilities)
        cached_scores = self.table.everything(before=version).selectExpr(
            "*", "true AS reused"
        )
        new_scores = self.table.read([version]).selectExpr("*", "false AS reused")
        return lookup_join(
            facilities,
            broadcast_if_small(cached_scores.unionByName(new_scores)),
            LOCATION,
        )


def incremental_proximity(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Warm the cache from the previous export, then score the current inventory, reusing unchanged locations."""
    cache = LocationScoreCache(
        resolve_output_dir(spark, output, "scored-locations"),
        load_neighbours(spark, data_dir),
    )
    exports = read_table(spark, data_dir, "facility_exports")
    if export_times := list_export_times(exports):
        cache.add(clean(filter_by_export(exports, export_times[-1])))
    return cache.score(load_facilities(spark, data_dir)).select(
        "source_row", "reused", *build_nearby_metrics()
    )
