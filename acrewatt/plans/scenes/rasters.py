"""Scene-level raster jobs: completeness audits, quality checks, overviews and contrast stretch limits."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acrewatt.functions.pixels import (
    BANDS,
    STRETCH_PERCENTILES,
    TILE_SIZE,
    quality_flags,
)
from acrewatt.functions.projections import is_utm_crs
from acrewatt.operators.keyed import broadcast_if_small, lookup_join, spread
from acrewatt.operators.overviews import build_overview_rows
from acrewatt.operators.tiles import (
    UNPADDED_COLS,
    UNPADDED_ROWS,
    TILE_IN_SCENE,
    TILE_KEY,
    TILES_IN_SCENE,
    IS_TRUE_COLOUR,
    band_count,
    explode_scene_pixels,
    filter_tiles_by_scenes,
    join_colour_tiles,
)
from acrewatt.sources.tables import read_table, store
from acrewatt.sources.workspace import checkpoint_with_metrics, resolve_output_dir

OVERVIEW_FACTORS = (2, 4, 8)
SATURATED = 65535

# Side length, in tiles, of a square region. Each region is aggregated by a single task.
_REGION_TILES = 64


def scenes_with_all_bands(tiles: DataFrame) -> DataFrame:
    """Return the `scene_id` of every scene with at least one tile in each true-colour band. No pixels are read."""
    return (
        tiles.groupBy("scene_id")
        .agg(band_count().alias("bands"))
        .filter(f"bands = {len(BANDS)}")
        .drop("bands")
    )


def filter_readable_scenes(
    scenes: DataFrame, tiles: DataFrame, *extra_columns: str
) -> DataFrame:
    """Return the ID, dimensions and `extra_columns` of readable scenes: those with a UTM CRS and all three bands."""
    utm_scenes = scenes.filter(is_utm_crs("crs")).select(
        "scene_id", "height", "width", *extra_columns
    )
    return utm_scenes.distinct().join(scenes_with_all_bands(tiles), "scene_id", "semi")


def scene_raster_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report fetched bands and tiles, truncated tiles and readability for each scene in the catalog or tile table."""
    scenes = read_table(spark, data_dir, "scenes")
    tiles = read_table(spark, data_dir, "scene_tiles")
    catalog_stats = scenes.groupBy("scene_id").agg(
        F.expr(f"max({TILES_IN_SCENE}) AS expected_tiles"),
        F.bool_or(is_utm_crs("crs")).alias("is_located"),
    )
    tile_stats = (
        tiles.selectExpr(
            *TILE_KEY, "band", f"size(dn) < {TILE_SIZE * TILE_SIZE} AS is_short"
        )
        .distinct()
        .groupBy("scene_id")
        .agg(
            band_count().alias("bands"),
            F.expr(f"count_if({IS_TRUE_COLOUR}) AS tiles"),
            F.expr(f"count_if({IS_TRUE_COLOUR} AND is_short) AS short_tiles"),
        )
    )
    return catalog_stats.join(tile_stats, "scene_id", "full").selectExpr(
        "scene_id",
        "is_located IS NOT NULL AS in_catalog",
        *(
            f"coalesce({name}, 0) AS {name}"
            for name in ("bands", "tiles", "short_tiles")
        ),
        "expected_tiles",
        f"coalesce(is_located AND bands = {len(BANDS)}, false) AS readable",
    )


def scene_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screen every readable scene for missing data, dead bands and saturation."""
    return screen_scenes(
        read_table(spark, data_dir, "scenes"),
        read_table(spark, data_dir, "scene_tiles"),
    )


def screen_scenes(scenes: DataFrame, tiles: DataFrame) -> DataFrame:
    """Compute quality metrics and flags for the readable scenes. Pixels in missing tiles are treated as 0."""
    scenes, scenes_size = checkpoint_with_metrics(filter_readable_scenes(scenes, tiles))
    pixel_stats = (
        explode_scene_pixels(
            join_colour_tiles(scenes, scenes_size, tiles), ["scene_id"]
        )
        .filter("greatest(red, green, blue) > 0")
        .groupBy("scene_id")
        .agg(
            F.expr("count(*) AS filled"),
            F.expr("count_if(least(red, green, blue) = 0) AS partial_pixels"),
            F.expr(
                f"count_if(greatest(red, green, blue) = {SATURATED}) AS saturated_pixels"
            ),
            *(
                F.expr(
                    f"struct(avg({band}) AS mean, var_pop({band}) AS variance) AS {band}"
                )
                for band in BANDS
            ),
        )
    )
    scene_stats = scenes.join(pixel_stats, "scene_id", "left").selectExpr(
        "*", "bigint(width) * height AS pixels"
    )
    # Pixels that are 0 in all bands were filtered out above; account for them using the law of total variance.
    stddev_template = "sqrt(filled / pixels * ({0}.variance + (pixels - filled) / pixels * {0}.mean * {0}.mean))"
    return scene_stats.selectExpr(
        "scene_id",
        "pixels",
        "(pixels - coalesce(filled, 0)) / pixels AS nodata_fraction",
        "coalesce(partial_pixels, 0) AS partial_pixels",
        "coalesce(saturated_pixels, 0) AS saturated_pixels",
        *(
            f"coalesce({stddev_template.format(band)}, 0) AS {band}_std"
            for band in BANDS
        ),
    ).withColumns(quality_flags())


def raster_overviews(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Downsample every readable scene by 2, 4 and 8, and write the overviews to `output`, partitioned by `factor`."""
    tiles = read_table(spark, data_dir, "scene_tiles")
    scenes = filter_readable_scenes(read_table(spark, data_dir, "scenes"), tiles)
    return store(
        build_overview_rows(scenes, tiles, OVERVIEW_FACTORS),
        resolve_output_dir(spark, output, "overviews"),
        "factor",
    )


def compute_stretch_limits(scenes: DataFrame, tiles: DataFrame) -> DataFrame:
    """Compute the count and percentiles (`p2`, `p98`) of positive pixel values in readable scenes, per `grid_code`.

    Pixels are scanned once. Neighbouring tiles are shuffled to the same partition, where they are deduplicated and
    reduced to a count per 16-bit value. These histograms merge exactly and never exceed 65,535 rows per footprint.
    """
    scenes, scenes_size = checkpoint_with_metrics(
        filter_readable_scenes(scenes, tiles, "grid_code")
    )
    rgb_tiles = filter_tiles_by_scenes(
        tiles.filter(IS_TRUE_COLOUR), scenes, scenes_size
    ).drop("fetched_at")
    in_bounds_tiles = lookup_join(
        rgb_tiles, broadcast_if_small(scenes, scenes_size.bytes), ["scene_id"], "inner"
    ).filter(TILE_IN_SCENE)
    region_key = F.expr(
        f"xxhash64(scene_id, tile_row div {_REGION_TILES}, tile_col div {_REGION_TILES})"
    )
    histograms = (
        spread(in_bounds_tiles.withColumn("region", region_key), "region")
        .distinct()
        .selectExpr(
            "grid_code", "dn", f"{UNPADDED_ROWS} AS rows", f"{UNPADDED_COLS} AS columns"
        )
        .selectExpr("* EXCEPT (dn)", "posexplode(dn) AS (element, value)")
        .filter(
            f"value > 0 AND element < {TILE_SIZE} * rows AND element % {TILE_SIZE} < columns"
        )
        .groupBy("grid_code", "value")
        .count()
    )
    cumulative_counts = histograms.selectExpr(
        "*",
        "sum(count) OVER (PARTITION BY grid_code) AS positive_values",
        "sum(count) OVER (PARTITION BY grid_code ORDER BY value) AS up_to",
    )
    percentile_template = (
        "min(if(100 * up_to >= {0} * positive_values, value, NULL)) AS p{0}"
    )
    return cumulative_counts.groupBy("grid_code", "positive_values").agg(
        *map(F.expr, map(percentile_template.format, STRETCH_PERCENTILES))
    )


def approx_stretch_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute one contrast stretch per footprint across all its scenes, so their rendered images are comparable."""
    return compute_stretch_limits(
        read_table(spark, data_dir, "scenes"),
        read_table(spark, data_dir, "scene_tiles"),
    )
