"""Construction date estimation by change point detection on each site's brightness across all clear scenes."""

import heapq
from collections.abc import Iterable

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acrewatt.functions.pixels import apply_image_udf
from acrewatt.functions.projections import with_utm
from acrewatt.operators.cropping import explode_frame_pixels, join_frame_tiles
from acrewatt.operators.keyed import spread
from acrewatt.plans.imagery.search import join_intersecting_footprints
from acrewatt.plans.imagery.sites import (
    SITE_POSITION,
    SQUARE_METRES_PER_ACRE,
    imagery_sites,
)
from acrewatt.plans.scenes.rasters import screen_scenes
from acrewatt.plans.scenes.terms import GRID_COLUMNS, IS_CLEAR
from acrewatt.sources.tables import read_table

# A pixel at or above this value in any band is treated as cloud.
CLOUD_THRESHOLD = 5000

# Minimum number of observations on each side of a change point.
MIN_RUN_LENGTH = 2


def measure_parcel_brightness(
    sites: DataFrame, scenes: DataFrame, tiles: DataFrame
) -> DataFrame:
    """Compute the mean RGB sum of valid, cloud-free parcel pixels per framed site and clear scene with no dead band.

    The parcel is a square of the site's acreage. Pixels are partially aggregated in their tile's partition.
    """
    clear_scenes = scenes.filter(f"{IS_CLEAR} AND acquired_at IS NOT NULL")
    valid_ids = screen_scenes(clear_scenes, tiles).filter("NOT flat").select("scene_id")
    usable_scenes = (
        clear_scenes.select("scene_id", "acquired_at", "bbox", *GRID_COLUMNS)
        .distinct()
        .join(valid_ids, "scene_id")
    )
    keys = ("source_row", "acquired_at", "scene_id")
    parcels = with_utm(
        join_intersecting_footprints(sites, usable_scenes), SITE_POSITION, "crs"
    ).selectExpr(
        *keys,
        *GRID_COLUMNS,
        "easting",
        "northing",
        f"sqrt(acres * {SQUARE_METRES_PER_ACRE}D) / 2 AS buffer_m",
    )
    return (
        explode_frame_pixels(join_frame_tiles(parcels, tiles), keys)
        .filter(
            f"least(red, green, blue) > 0 AND greatest(red, green, blue) < {CLOUD_THRESHOLD}"
        )
        .groupBy(*keys)
        .agg(F.expr("sum(red + green + blue) div count(*) AS brightness"))
    )


def best_step(series: np.ndarray) -> tuple[int, float] | None:
    """Find the earliest split that minimises the total absolute deviation from each segment's median.

    Returns the number of values before the split and the increase in the median, or None if the series is too short.
    """
    if len(series) < 2 * MIN_RUN_LENGTH:
        return None
    prefix_cost = _prefix_absolute_deviations(series.tolist())
    suffix_cost = _prefix_absolute_deviations(series[::-1].tolist())[::-1]
    split = min(
        range(MIN_RUN_LENGTH, len(series) - MIN_RUN_LENGTH + 1),
        key=lambda i: prefix_cost[i] + suffix_cost[i],
    )
    return split, np.median(series[split:]) - np.median(series[:split])


def _prefix_absolute_deviations(values: Iterable[int]) -> list[int]:
    """Return each prefix's total absolute deviation from its median: upper half minus lower half, using two heaps."""
    lower = []
    upper = []
    heap_sum_diff = 0
    deviations = [0]
    for value in values:
        if len(lower) == len(upper):
            moved = -heapq.heappushpop(lower, -value)
            heapq.heappush(upper, moved)
            heap_sum_diff += 2 * moved - value
            deviations.append(heap_sum_diff - upper[0])
        else:
            moved = heapq.heappushpop(upper, value)
            heapq.heappush(lower, -moved)
            heap_sum_diff += value - 2 * moved
            deviations.append(heap_sum_diff)
    return deviations


def construction_dating(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each qualifying site, return the observation times around its change point and the brightness gain."""
    sites = imagery_sites(spark, data_dir)
    observations = measure_parcel_brightness(
        sites,
        read_table(spark, data_dir, "scenes"),
        read_table(spark, data_dir, "scene_tiles"),
    )
    series_agg = F.expr(
        "sort_array(collect_list(struct(acquired_at, scene_id, brightness))) AS series"
    )
    series = spread(observations, "source_row").groupBy("source_row").agg(series_agg)
    change_points = series.withColumn(
        "step",
        apply_image_udf(
            best_step, "split int, gain double", F.col("series.brightness")
        ),
    )
    return sites.join(change_points, "source_row", "left").selectExpr(
        "source_row",
        "coalesce(array_size(series), 0) AS observations",
        "get(series, step.split - 1).acquired_at AS last_before",
        "get(series, step.split).acquired_at AS first_after",
        "step.gain AS brightness_gain",
    )
