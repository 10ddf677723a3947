"""Estimate the number of distinct block groups near each operator's sites using mergeable sketches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acrewatt.operators.keyed import lookup_join, spread
from acrewatt.operators.radius import join_within_radius
from acrewatt.plans.census.population import CENTROID, load_neighbours
from acrewatt.plans.inventory.cleaning import load_facilities
from acrewatt.plans.inventory.terms import LOCATION, operator_key
from acrewatt.plans.proximity.bands import RADII_MI
from acrewatt.sources.tables import store
from acrewatt.sources.workspace import resolve_output_dir

# A theta sketch of 2^14 entries is exact up to that many block groups and has a standard error of 0.8% above that.
# Unlike HyperLogLog, its merged estimate does not depend on row order.
SKETCH_LG_CONFIG_K = 14


def build_reach_sketches(
    facilities: DataFrame, neighbours: DataFrame, radius_mi: float = max(RADII_MI)
) -> DataFrame:
    """Return the facility count and a `sketch` of block groups within `radius_mi` of any site, per operator and state."""
    with_operator = facilities.withColumn("operator_key", operator_key()).filter(
        "operator_key IS NOT NULL"
    )
    sites = with_operator.groupBy("operator_key", "state", *LOCATION).count()
    groups = neighbours.selectExpr("xxhash64(geoid) AS group_id", *CENTROID)
    sketches = (
        join_within_radius(
            spread(sites, F.xxhash64(*sites.columns)),
            LOCATION,
            groups,
            CENTROID,
            radius_mi,
        )
        .groupBy("operator_key", "state")
        .agg(F.theta_sketch_agg("group_id", SKETCH_LG_CONFIG_K).alias("sketch"))
    )
    counts = sites.groupBy("operator_key", "state").agg(
        F.sum("count").alias("facilities")
    )
    return lookup_join(counts, sketches, ["operator_key", "state"])


def merge_reach_sketches(sketches: DataFrame, *keys: str) -> DataFrame:
    """Merge stored sketches by `keys` and estimate the distinct block group count."""
    distinct_count = F.theta_sketch_estimate(
        F.theta_union_agg("sketch", SKETCH_LG_CONFIG_K)
    )
    return sketches.groupBy(*keys).agg(
        F.sum("facilities").alias("facilities"),
        distinct_count.alias("approx_block_groups"),
    )


def approx_operator_reach(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Estimate the distinct block groups within ten miles of each operator's sites, saving the sketches to `output`."""
    sketches = build_reach_sketches(
        load_facilities(spark, data_dir), load_neighbours(spark, data_dir)
    )
    return merge_reach_sketches(
        store(sketches, resolve_output_dir(spark, output, "operator-reach")),
        "operator_key",
    )
