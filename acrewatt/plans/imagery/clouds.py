"""Site-level cloud and haze detection for chosen crops, which scene-level cloud cover does not capture."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acrewatt.functions.pixels import BANDS
from acrewatt.operators.cropping import explode_frame_pixels, join_frame_tiles
from acrewatt.operators.keyed import broadcast_if_small, lookup_join
from acrewatt.plans.imagery.crops import SITE_PERIOD_KEY
from acrewatt.plans.imagery.selection import HAS_CROP, load_chosen_crops
from acrewatt.plans.scenes.composites import composite_tiles
from acrewatt.plans.scenes.terms import GRID_COLUMNS, filter_clear_scenes_in_periods
from acrewatt.sources.tables import read_table
from acrewatt.sources.workspace import checkpoint_with_metrics

# A pixel is cloudy if every band exceeds the median composite for its location and period by more than this.
CLOUD_MARGIN = 1000

# A median of fewer scenes than this could itself be cloud.
MIN_OBSERVATIONS = 3


def screen_clouds(
    chosen_crops: DataFrame,
    scenes: DataFrame,
    tiles: DataFrame,
    margin: float = CLOUD_MARGIN,
) -> DataFrame:
    """For each chosen crop, count the scene pixels that can be compared with the composite and those that are cloudy.

    Composites are built only for footprints that contain a crop, and are joined at tile level.
    """
    metadata_columns = (*SITE_PERIOD_KEY, "scene_id", "cloud_cover")
    crop_extents = chosen_crops.filter(HAS_CROP).withColumn(
        "buffer_m", F.col("used_buffer_m")
    )
    crop_extents = crop_extents.select(
        *metadata_columns, *GRID_COLUMNS, "easting", "northing", "buffer_m"
    )
    footprints = (
        filter_clear_scenes_in_periods(scenes)
        .select("scene_id", "grid_code")
        .distinct()
    )
    frames, metrics = checkpoint_with_metrics(
        lookup_join(crop_extents, footprints, ["scene_id"])
    )

    footprint_scenes = scenes.join(
        broadcast_if_small(frames.select("grid_code").distinct(), metrics.bytes),
        "grid_code",
        "semi",
    )
    median_columns = {band: f"usual_{band}" for band in BANDS}
    composite = (
        composite_tiles(footprint_scenes, tiles)
        .withColumnsRenamed(median_columns)
        .hint("merge")
    )
    joined = lookup_join(
        join_frame_tiles(frames, tiles),
        composite,
        ["grid_code", "period", "tile_row", "tile_col"],
        "inner",
    )
    is_cloudy = " AND ".join(
        f"{band} > {median} + {margin}" for band, median in median_columns.items()
    )
    counts = (
        explode_frame_pixels(
            joined, SITE_PERIOD_KEY, [*BANDS, *median_columns.values(), "observations"]
        )
        .filter(f"least(red, green, blue) > 0 AND observations >= {MIN_OBSERVATIONS}")
        .groupBy(*SITE_PERIOD_KEY)
        .agg(F.expr("count(*) AS judged"), F.expr(f"count_if({is_cloudy}) AS cloudy"))
    )
    return frames.join(counts, list(SITE_PERIOD_KEY), "left").selectExpr(
        *metadata_columns,
        "coalesce(judged, 0) AS judged_pixels",
        "coalesce(cloudy, 0) AS cloudy_pixels",
        "cloudy / judged AS cloudy_fraction",
    )


def crop_cloud_screen(
    spark: SparkSession, data_dir: str, margin: float = CLOUD_MARGIN
) -> DataFrame:
    """Return the cloud fraction of every chosen crop. It is informational and does not affect crop selection."""
    scenes = read_table(spark, data_dir, "scenes")
    tiles = read_table(spark, data_dir, "scene_tiles")
    return screen_clouds(
        load_chosen_crops(spark, data_dir, patches=False), scenes, tiles, margin
    )
