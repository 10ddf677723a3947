"""Catalog search for the scenes that cover each site.

Satellites revisit the same footprints, so scenes are reduced per footprint before they are joined
to sites. This avoids running the spatial join against the full catalog.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from acrewatt.functions.times import utc_date
from acrewatt.operators.boxes import join_points_to_boxes
from acrewatt.operators.keyed import compute_per_distinct_key, top_n_per_key
from acrewatt.plans.imagery.sites import (
    MAX_BUFFER_M,
    METRES_PER_DEGREE,
    SITE_POSITION,
    imagery_sites,
)
from acrewatt.plans.inventory.cleaning import load_facilities
from acrewatt.plans.inventory.terms import LOCATION
from acrewatt.plans.scenes.terms import (
    GRID_COLUMNS,
    IS_CLEAR,
    filter_clear_scenes_in_periods,
)
from acrewatt.sources.tables import read_table

MAX_CANDIDATE_SCENES = 5


def scene_preference_order() -> list[Column]:
    """Return the sort order for ranking scenes: least cloudy, then newest, then by ID."""
    return [F.asc("cloud_cover"), F.desc("acquired_at"), F.asc("scene_id")]


def rank_scenes(scenes: DataFrame, keys: list[str], count: int) -> DataFrame:
    """Return the top `count` scenes per key with their `scene_rank`."""
    return top_n_per_key(scenes, keys, scene_preference_order(), count, "scene_rank")


def join_intersecting_footprints(sites: DataFrame, footprints: DataFrame) -> DataFrame:
    """Join sites to footprints whose `bbox` intersects their search box, by matching site centres to buffered boxes."""
    margin = f"{1.001 * MAX_BUFFER_M / METRES_PER_DEGREE}D"
    buffered_footprints = footprints.selectExpr(
        "*",
        f"bbox.minx - {margin} AS west",
        f"bbox.miny - {margin} AS south",
        f"bbox.maxx + {margin} AS east",
        f"bbox.maxy + {margin} AS north",
    )
    intersects = "minx <= bbox.maxx AND bbox.minx <= maxx AND miny <= bbox.maxy AND bbox.miny <= maxy"
    return join_points_to_boxes(sites, SITE_POSITION, buffered_footprints).filter(
        intersects
    )


def best_scenes(
    sites: DataFrame, scenes: DataFrame, count: int = MAX_CANDIDATE_SCENES
) -> DataFrame:
    """Return the top-ranked clear scenes per framed site and period, with the site's frame and the scene's grid."""
    scene_columns = ("period", "scene_id", "acquired_at", "cloud_cover", *GRID_COLUMNS)
    clear_scenes = (
        filter_clear_scenes_in_periods(scenes).select("bbox", *scene_columns).distinct()
    )
    candidates = join_intersecting_footprints(
        sites, rank_scenes(clear_scenes, ["bbox", "period"], count)
    )
    candidates = candidates.select(
        "source_row", "slug", *SITE_POSITION, "buffer_m", *scene_columns
    )
    return rank_scenes(candidates, ["source_row", "period"], count)


def count_matches(sites: DataFrame, scenes: DataFrame) -> DataFrame:
    """Count the clear scenes (`matches`) that intersect each framed site per period, omitting zero counts."""
    clear_scenes = (
        filter_clear_scenes_in_periods(scenes)
        .select("bbox", "period", "scene_id")
        .distinct()
    )
    matches = join_intersecting_footprints(
        sites, clear_scenes.groupBy("bbox", "period").count()
    )
    return matches.groupBy("source_row", "period").agg(F.sum("count").alias("matches"))


def scene_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five least cloudy scenes per site and period, with the total number of matching scenes."""
    sites = imagery_sites(spark, data_dir)
    scenes = read_table(spark, data_dir, "scenes")
    candidates = best_scenes(sites, scenes).select(
        "source_row", "period", "scene_rank", "scene_id", "acquired_at", "cloud_cover"
    )
    return candidates.join(count_matches(sites, scenes), ["source_row", "period"])


def clear_scene_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each facility's clear observations across the whole catalog and find the longest gap between them.

    Dates are collected as sets, so their size is bounded by the date range regardless of the number of scenes.
    """
    clear_scenes = read_table(spark, data_dir, "scenes").filter(
        f"{IS_CLEAR} AND acquired_at IS NOT NULL"
    )
    footprints = (
        clear_scenes.select("scene_id", "bbox.*", utc_date("acquired_at"))
        .toDF("scene_id", "west", "south", "east", "north", "day")
        .distinct()
        .groupBy("west", "south", "east", "north")
        .agg(F.expr("count(*) AS scenes"), F.expr("collect_set(day) AS days"))
    )

    def find_gaps(locations: DataFrame) -> DataFrame:
        observations = join_points_to_boxes(locations, LOCATION, footprints).selectExpr(
            *locations.columns, "scenes", "posexplode(days) AS (position, day)"
        )
        coverage = observations.groupBy(*locations.columns).agg(
            F.expr("sum(if(position = 0, scenes, 0)) AS clear_scenes"),
            F.expr("sort_array(collect_set(day)) AS days"),
        )
        return coverage.selectExpr(
            "* EXCEPT (days)",
            "bigint(size(days)) AS clear_days",
            "array_min(days) AS first_day",
            "array_max(days) AS last_day",
            "array_max(transform(slice(days, 2, size(days)), (day, i) -> datediff(day, days[i]))) AS longest_gap_days",
        )

    facilities = load_facilities(spark, data_dir).select("source_row", *LOCATION)
    gaps = compute_per_distinct_key(facilities, LOCATION, "source_row", find_gaps)
    return gaps.drop(*LOCATION).fillna(0, ["clear_scenes", "clear_days"])
