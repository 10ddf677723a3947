"""Compute crop bounds, pixel windows and required tiles without reading pixel data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acrewatt.functions.pixels import BANDS
from acrewatt.functions.projections import is_utm_crs, with_utm
from acrewatt.operators.cropping import crop_window_columns, explode_required_tiles
from acrewatt.operators.tiles import TILE_KEY, band_count
from acrewatt.plans.imagery.search import MAX_CANDIDATE_SCENES, best_scenes
from acrewatt.plans.imagery.sites import MAX_BUFFER_M, SITE_POSITION, imagery_sites
from acrewatt.sources.tables import read_table

# A crop that extends beyond its scene's swath is retried with its half-width scaled by this factor, down to the minimum.
SHRINK_FACTOR = 0.6
MIN_RETRY_BUFFER_M = 500


def build_candidate_frames(
    sites: DataFrame, scenes: DataFrame, count: int = MAX_CANDIDATE_SCENES
) -> DataFrame:
    """Return each site's top scenes, projecting the site into each scene's UTM zone. A non-UTM `crs` becomes null."""
    candidates = best_scenes(sites, scenes, count).withColumn(
        "crs", F.when(is_utm_crs("crs"), F.col("crs"))
    )
    return with_utm(candidates, SITE_POSITION, "crs").drop(*SITE_POSITION)


def retry_buffers_sql() -> str:
    """Build a SQL expression for the array of half-widths to try, in descending order from `buffer_m`."""
    buffer_exprs = ["buffer_m"]
    prev_expr = "buffer_m"
    max_buffer_m = MAX_BUFFER_M
    while max_buffer_m > MIN_RETRY_BUFFER_M:
        next_expr = f"{prev_expr} * {SHRINK_FACTOR}D"
        buffer_exprs.append(
            f"if({prev_expr} > {MIN_RETRY_BUFFER_M}, greatest({next_expr}, {MIN_RETRY_BUFFER_M}), NULL)"
        )
        prev_expr = next_expr
        max_buffer_m = max_buffer_m * SHRINK_FACTOR
    return f"array_compact(array({', '.join(buffer_exprs)}))"


def _load_located_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    frames = build_candidate_frames(
        imagery_sites(spark, data_dir), read_table(spark, data_dir, "scenes")
    )
    return frames.filter("crs IS NOT NULL")


def crop_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the projected bounds and pixel window of every candidate crop, with one row per attempt."""
    attempts = _load_located_frames(spark, data_dir).select(
        "*", F.posexplode(F.expr(retry_buffers_sql())).alias("attempt", "used_buffer_m")
    )
    window_cols = crop_window_columns("used_buffer_m")
    return attempts.withColumns(window_cols).selectExpr(
        "source_row",
        "period",
        "scene_rank",
        "attempt + 1 AS attempt_no",
        "scene_id",
        "used_buffer_m",
        *window_cols,
    )


def tile_read_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per tile required by a candidate crop, with its site count and missing band count."""
    tile_requests = explode_required_tiles(
        _load_located_frames(spark, data_dir)
    ).dropna(subset=["tile_row", "tile_col"])
    # Each scene belongs to one period, so a site requests a tile at most once and no distinct count is needed.
    required = tile_requests.groupBy(*TILE_KEY).agg(F.expr("count(*) AS sites"))
    fetched = (
        read_table(spark, data_dir, "scene_tiles")
        .groupBy(*TILE_KEY)
        .agg(band_count().alias("bands"))
    )
    return required.join(fetched, list(TILE_KEY), "left").selectExpr(
        *TILE_KEY, "sites", f"{len(BANDS)} - coalesce(bands, 0) AS bands_missing"
    )
