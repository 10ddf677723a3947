"""Reconcile census counts with the official total and report the population dropped by the join to outlines."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acrewatt.operators.keyed import total, append_null_row
from acrewatt.plans.census.population import count_residents, with_group_centroids
from acrewatt.sources.tables import read_table
from acrewatt.sources.workspace import checkpoint_with_metrics

log = logging.getLogger(__name__)

# Residents of the 50 states, the District of Columbia and Puerto Rico in the 2020 census.
OFFICIAL_POPULATION = 334_735_155


def census_reconciliation(
    spark: SparkSession,
    data_dir: str,
    expected_total: int = OFFICIAL_POPULATION,
    strict: bool = False,
) -> DataFrame:
    """Count blocks, groups and the population with and without a matching group, per state and for `ALL`.

    If the total differs from `expected_total`, logs a warning, or raises ValueError when `strict` is set.
    """
    block_totals = count_residents(
        read_table(spark, data_dir, "census_blocks"), "statefp"
    )
    groups = read_table(spark, data_dir, "block_groups").select("geoid", "statefp")
    combined = block_totals.unionByName(groups, allowMissingColumns=True).selectExpr(
        "*",
        "blocks IS NULL AS is_listing",
        "bool_or(blocks IS NULL) OVER (PARTITION BY geoid) AS is_listed",
        "bool_or(blocks IS NOT NULL) OVER (PARTITION BY geoid) AS has_blocks",
    )
    state_totals = (
        append_null_row(combined)
        .rollup("statefp")
        .agg(
            F.expr("grouping(statefp) = 1 AS is_total"),
            total("blocks").alias("blocks"),
            total("population").alias("block_population"),
            F.expr("count_if(is_listing) AS listed_groups"),
            F.expr("count_if(NOT has_blocks) AS unmatched_groups"),
            total("if(is_listed, population, 0)").alias("represented_population"),
            total("if(is_listed, 0, population)").alias("lost_population"),
        )
        .filter("is_total OR statefp IS NOT NULL")
        .selectExpr(
            "if(is_total, 'ALL', statefp) AS statefp",
            "* EXCEPT (statefp, is_total)",
            f"if(is_total, block_population - {expected_total}, NULL) AS difference",
            f"if(is_total, block_population = {expected_total}, NULL) AS total_ok",
        )
    )
    state_totals, metrics = checkpoint_with_metrics(
        state_totals, difference=F.max("difference")
    )
    if metrics.difference:
        message = f"The census blocks differ from the expected {expected_total:,} by {metrics.difference:+,}."
        if strict:
            raise ValueError(message)
        log.warning(message)
    return state_totals


def unmatched_census_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return group GEOIDs missing an outline, blocks or a centroid, with the population excluded from radius sums."""
    centroids = with_group_centroids(read_table(spark, data_dir, "block_groups"))
    joined = centroids.join(
        count_residents(read_table(spark, data_dir, "census_blocks")), "geoid", "full"
    )
    problem_expr = """CASE WHEN statefp IS NULL THEN 'no_outline' WHEN blocks IS NULL THEN 'no_blocks'
        WHEN centroid_lon IS NULL THEN 'no_centroid' END AS problem"""
    areas = joined.selectExpr(
        "geoid",
        problem_expr,
        "coalesce(blocks, 0) AS blocks",
        "coalesce(population, 0) AS population",
    )
    return areas.filter("problem IS NOT NULL")
