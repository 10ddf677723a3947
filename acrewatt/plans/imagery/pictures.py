"""Rendering of chosen crops as 8-bit previews and as image files for GIS tools and the web."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from acrewatt.functions.pixels import apply_image_udf, stretch_contrast
from acrewatt.operators.cropping import Patch, crop_window_columns
from acrewatt.operators.keyed import spread
from acrewatt.plans.imagery.crops import CROP_SIZE, SITE_PERIOD_KEY
from acrewatt.plans.imagery.selection import HAS_CROP, load_chosen_crops
from acrewatt.sources.image_formats import encode_geotiff, encode_png
from acrewatt.sources.named_files import require_no_failures, try_writing_files
from acrewatt.sources.tables import store
from acrewatt.sources.workspace import checkpoint, resolve_output_dir

# File systems limit names to 255 bytes, so longer stems are split into path segments of this length.
_MAX_STEM_LENGTH = 250

INDEX_FILE = "index.parquet"


def file_stem() -> Column:
    """Build a path- and URL-safe file stem from the slug, row and period. It is unique even if slugs collide."""
    return F.expr(
        "regexp_replace(concat_ws('_', slug, source_row, period), '[^A-Za-z0-9_-]', '_')"
    )


def crop_file_path(extension: str) -> Column:
    """Return a crop's relative file path with the given extension. Long stems are split by slashes, not truncated."""
    return F.concat(
        F.regexp_replace(file_stem(), f"(.{{{_MAX_STEM_LENGTH}}})(?=.)", "$1/"),
        F.lit(f".{extension}"),
    )


def write_pictures(chosen_crops: DataFrame, folder: str, size: int) -> DataFrame | None:
    """Write every chosen crop as a 16-bit GeoTIFF and a contrast-stretched PNG preview, from the executors.

    Returns the site, period and `failure` of each failed write, or None if all succeeded.
    """

    def encode(
        patch: dict,
        used_buffer_m: float,
        crs: str,
        left_x: float,
        top_y: float,
        tif: str,
        png: str,
    ) -> dict:
        image = Patch(patch).crop(used_buffer_m, size)
        _, _, preview = stretch_contrast(image)
        epsg = int(crs.removeprefix("EPSG:"))
        pixel_m = 2 * used_buffer_m / size
        return {
            tif: encode_geotiff(image, epsg, left_x, top_y, pixel_m),
            png: encode_png(preview),
        }

    paths = {extension: crop_file_path(extension) for extension in ("tif", "png")}
    crops = spread(chosen_crops.filter(HAS_CROP), *SITE_PERIOD_KEY).withColumns(
        {**crop_window_columns("used_buffer_m"), **paths}
    )
    encoder_inputs = crops.select(
        *SITE_PERIOD_KEY, "patch", "used_buffer_m", "crs", "left_x", "top_y", *paths
    )
    return try_writing_files(encoder_inputs, SITE_PERIOD_KEY, folder, encode)


def crop_image_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write every site's chosen crops to `output` as image files and return an index with their georeferencing.

    The index is also written to `output`, with each crop's file paths in `tif` and `png`.
    """
    folder = resolve_output_dir(spark, output, "crop-images")
    chosen_crops = checkpoint(load_chosen_crops(spark, data_dir).filter(HAS_CROP))
    require_no_failures(write_pictures(chosen_crops, folder, CROP_SIZE), folder)
    paths = {extension: crop_file_path(extension) for extension in ("tif", "png")}
    index = chosen_crops.withColumns(
        {**crop_window_columns("used_buffer_m"), "file_stem": file_stem(), **paths}
    ).selectExpr(
        *SITE_PERIOD_KEY,
        "file_stem",
        "crs",
        "left_x",
        "top_y",
        f"2 * used_buffer_m / {CROP_SIZE} AS pixel_m",
        f"{CROP_SIZE} AS width",
        f"{CROP_SIZE} AS height",
        *paths,
    )
    return store(index, f"{folder}/{INDEX_FILE}", replace=True).drop(*paths)


def _preview(patch: dict, buffer_m: float) -> tuple:
    low, high, image = stretch_contrast(Patch(patch).crop(buffer_m, CROP_SIZE))
    return low, high, *image.mean(axis=(1, 2)), image.transpose(1, 2, 0).tobytes()


def crop_previews(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Apply a 2nd-98th percentile contrast stretch to every chosen crop, and return the limits and mean colour.

    The previews are written to `output`, with interleaved 8-bit RGB pixels in the `rgb` column.
    """
    return_schema = "p2 double, p98 double, red_mean double, green_mean double, blue_mean double, rgb binary"
    previews = (
        load_chosen_crops(spark, data_dir)
        .filter(HAS_CROP)
        .withColumn(
            "preview",
            apply_image_udf(_preview, return_schema, "patch", "used_buffer_m"),
        )
        .select(*SITE_PERIOD_KEY, "scene_id", "preview.*")
    )
    return store(previews, resolve_output_dir(spark, output, "previews")).drop("rgb")
