"""Assign facilities to block groups by their coordinates rather than their reported state."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acrewatt.operators.keyed import broadcast_if_small, compute_per_distinct_key, total
from acrewatt.operators.polygons import join_points_to_polygons
from acrewatt.plans.census.population import (
    OUTLINE_DIGEST_EXPR,
    count_residents,
    with_polygons,
)
from acrewatt.plans.inventory.cleaning import load_facilities
from acrewatt.plans.inventory.terms import LOCATION
from acrewatt.sources.tables import read_table


def with_host_group(facilities: DataFrame, groups: DataFrame) -> DataFrame:
    """Add the `geoid` and `statefp` of the group containing each facility, or null. Ties go to the lowest `geoid`."""
    hashed_groups = groups.selectExpr(
        "geometry", "struct(geoid, statefp) AS host", OUTLINE_DIGEST_EXPR
    )
    digest_stats = hashed_groups.groupBy("digest").agg(
        F.expr("min(host.geoid) AS least"), F.expr("count(*) AS groups")
    )
    flagged_groups = hashed_groups.join(
        broadcast_if_small(digest_stats.filter("groups > 1")), "digest", "left"
    )
    unique_outlines = with_polygons(
        flagged_groups.filter("least IS NULL OR least = host.geoid").select(
            "geometry", "host"
        )
    )

    def find_host_groups(locations: DataFrame) -> DataFrame:
        return (
            join_points_to_polygons(locations, LOCATION, unique_outlines)
            .groupBy(*locations.columns)
            .agg(F.expr("min(host) AS host"))
        )

    return compute_per_distinct_key(
        facilities, LOCATION, "source_row", find_host_groups
    ).selectExpr("* EXCEPT (host)", "host.*")


def facility_host_block_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each facility's block group, that group's state, and whether it matches the reported state."""
    facilities = with_host_group(
        load_facilities(spark, data_dir), read_table(spark, data_dir, "block_groups")
    )
    states = read_table(spark, data_dir, "state_codes").selectExpr(
        "statefp", "state AS host_state"
    )
    return facilities.join(broadcast_if_small(states), "statefp", "left").selectExpr(
        "source_row",
        "state",
        "geoid",
        "host_state",
        "upper(trim(state)) = host_state AS state_agrees",
    )


def county_facility_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up facility counts, capacity and population to county, state and national level."""
    groups = read_table(spark, data_dir, "block_groups")
    facility_totals = (
        with_host_group(load_facilities(spark, data_dir), groups)
        .groupBy("geoid")
        .agg(
            F.expr("count(*) AS facilities"),
            F.expr("count_if(is_emerging) AS emerging"),
            F.expr("sum(mw_min) AS mw"),
        )
    )
    levels_expr = """inline(array(
        struct('county' AS level, left(geoid, 5) AS area_code),
        struct('state' AS level, left(geoid, 2) AS area_code),
        struct('nation' AS level, 'ALL' AS area_code)))"""
    return (
        groups.select("geoid")
        .join(
            count_residents(read_table(spark, data_dir, "census_blocks")),
            "geoid",
            "left",
        )
        .join(facility_totals, "geoid", "left")
        .selectExpr("*", levels_expr)
        .groupBy("level", "area_code")
        .agg(
            total("population").alias("population"),
            total("facilities").alias("facilities"),
            total("emerging").alias("emerging"),
            total("mw").alias("reported_mw"),
        )
        .selectExpr(
            "*", "try_divide(100000 * facilities, population) AS facilities_per_100k"
        )
    )
