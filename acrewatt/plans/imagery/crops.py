"""Full-size crop extraction, quality scoring and gap-filling mosaics for candidate scenes."""

from collections.abc import Iterator
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from acrewatt.functions.pixels import (
    BANDS,
    PIXEL_DTYPE,
    decode_image,
    band_stddevs,
    count_nodata_pixels,
    apply_image_udf,
    quality_flags,
)
from acrewatt.operators.cropping import Patch, with_patches
from acrewatt.operators.keyed import lookup_join
from acrewatt.plans.imagery.search import MAX_CANDIDATE_SCENES
from acrewatt.plans.imagery.sites import imagery_sites
from acrewatt.plans.imagery.windows import build_candidate_frames
from acrewatt.plans.scenes.rasters import scenes_with_all_bands
from acrewatt.sources.tables import read_table, store
from acrewatt.sources.workspace import resolve_output_dir

# Crop width and height in pixels when all sites are processed.
CROP_SIZE = 60

SITE_PERIOD_KEY = ("source_row", "period")

_MOSAICS_PER_BATCH = 32
_MOSAIC_TYPE = pa.struct(
    {
        "source_row": pa.int64(),
        "period": pa.string(),
        "scenes_used": pa.int32(),
        "gap_pixels": pa.int32(),
        **{f"{band}_mean": pa.float64() for band in BANDS},
        "image": pa.binary(),
        "source_ranks": pa.binary(),
        "scenes": pa.map_(pa.int32(), pa.string()),
    }
)


def with_readability(frames: DataFrame, tiles: DataFrame) -> DataFrame:
    """Add a `readable` flag, true if the frame's scene lies in a UTM zone and has tiles in all three bands."""
    complete_scenes = scenes_with_all_bands(tiles).selectExpr(
        "scene_id", "true AS complete"
    )
    return lookup_join(frames, complete_scenes, ["scene_id"]).selectExpr(
        "* EXCEPT (complete)", "crs IS NOT NULL AND complete IS NOT NULL AS readable"
    )


def _load_readable_patches(
    spark: SparkSession, data_dir: str, scenes_per_site: int = MAX_CANDIDATE_SCENES
) -> DataFrame:
    tiles = read_table(spark, data_dir, "scene_tiles")
    frames = build_candidate_frames(
        imagery_sites(spark, data_dir),
        read_table(spark, data_dir, "scenes"),
        scenes_per_site,
    )
    return with_patches(
        with_readability(frames, tiles).where("readable"),
        tiles,
        SITE_PERIOD_KEY,
        CROP_SIZE,
    )


def _extract_crop_bands(patch: dict, buffer_m: float) -> list[tuple]:
    half = CROP_SIZE // 2
    planes = Patch(patch).crop(buffer_m, CROP_SIZE).astype(np.int32)
    return [
        (band, plane.ravel(), plane.mean(), plane[:half].mean(), plane[:, :half].mean())
        for band, plane in zip(BANDS.values(), planes, strict=True)
    ]


def crop_pixels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a 60 x 60 true-colour crop around every site from its best scene in each period, one row per band."""
    return_schema = "array<struct<band string, dn array<int>, mean_dn double, north_mean double, west_mean double>>"
    crops = _load_readable_patches(spark, data_dir, scenes_per_site=1).select(
        *SITE_PERIOD_KEY,
        "scene_id",
        F.inline(
            apply_image_udf(_extract_crop_bands, return_schema, "patch", "buffer_m")
        ),
    )
    return crops.select(
        *SITE_PERIOD_KEY, "band", "scene_id", "dn", "mean_dn", "north_mean", "west_mean"
    )


def _crop_and_measure(patch: dict, buffer_m: float) -> tuple:
    image = Patch(patch).crop(buffer_m, CROP_SIZE)
    return (
        image.tobytes(),
        count_nodata_pixels(image) / CROP_SIZE**2,
        *band_stddevs(image),
    )


def score_crops(patches: DataFrame) -> DataFrame:
    """Crop each frame at its full buffer and return the binary `image` with its quality metrics and flags."""
    return_schema = "image binary, nodata_fraction double, red_std double, green_std double, blue_std double"
    crops = patches.withColumn(
        "crop", apply_image_udf(_crop_and_measure, return_schema, "patch", "buffer_m")
    )
    return crops.select(
        *SITE_PERIOD_KEY, "scene_rank", "scene_id", "crop.*"
    ).withColumns(quality_flags())


def crop_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every readable candidate crop for missing data and dead bands, which cloud cover does not reveal."""
    return score_crops(_load_readable_patches(spark, data_dir)).drop("image")


def _overlay_layers(layers: list[dict]) -> tuple:
    """Overlay the layers in order. Each overwrites earlier layers only where it has data in all three bands."""
    mosaic = np.zeros((len(BANDS), CROP_SIZE, CROP_SIZE), PIXEL_DTYPE)
    source_rank = np.zeros((CROP_SIZE, CROP_SIZE), np.int8)
    for layer in layers:
        image = decode_image(layer["image"])
        valid_mask = image.all(axis=0)
        np.copyto(mosaic, image, where=valid_mask)
        source_rank[valid_mask] = layer["scene_rank"]
    filled_count = np.count_nonzero(source_rank)
    means = (
        (mosaic.sum(axis=(1, 2)) / filled_count).tolist()
        if filled_count
        else [None] * len(BANDS)
    )
    scenes_used = np.count_nonzero(np.bincount(source_rank.ravel())[1:])
    return (
        scenes_used,
        source_rank.size - filled_count,
        *means,
        mosaic.tobytes(),
        source_rank.tobytes(),
    )


def _build_mosaics(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Build one mosaic per group of consecutive scored crops with the same site and period. Groups may span batches."""

    def build_mosaic(layers: list[dict]) -> tuple:
        scenes = sorted((crop["scene_rank"], crop["scene_id"]) for crop in layers)
        return *_overlay_layers([crop for crop in layers if not crop["flat"]]), scenes

    crops = (
        batch.slice(i, 1).to_pylist()[0] for batch in batches for i in range(len(batch))
    )
    mosaics = (
        (*key, *build_mosaic(list(group)))
        for key, group in groupby(crops, itemgetter(*SITE_PERIOD_KEY))
    )
    while output_rows := list(islice(mosaics, _MOSAICS_PER_BATCH)):
        yield pa.RecordBatch.from_struct_array(pa.array(output_rows, _MOSAIC_TYPE))


def cross_scene_mosaic(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Mosaic each site's full frame from its candidate scenes by rank, excluding those with a dead band.

    The mosaics are written to `output`: the binary `image`, one byte per pixel in `source_ranks` (0 for gaps),
    and `scenes`, which maps rank to scene ID. Returns the summary columns.

    A crop may be many times the size of its patch. Patches are already partitioned by site and period,
    so they are sorted within partitions and the crops are streamed into the mosaic without a shuffle.
    """
    worst_first = _load_readable_patches(spark, data_dir).sortWithinPartitions(
        *SITE_PERIOD_KEY, F.desc("scene_rank")
    )
    crops = score_crops(worst_first).select(
        *SITE_PERIOD_KEY, "scene_rank", "scene_id", "flat", "image"
    )
    mosaics = crops.mapInArrow(_build_mosaics, from_arrow_type(_MOSAIC_TYPE))
    return store(mosaics, resolve_output_dir(spark, output, "mosaics")).drop(
        "image", "source_ranks", "scenes"
    )
