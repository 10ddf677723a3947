"""Change detection between each site's before and after images."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acrewatt.functions.pixels import apply_image_udf
from acrewatt.operators.cropping import Patch
from acrewatt.operators.keyed import spread
from acrewatt.plans.imagery.crops import CROP_SIZE
from acrewatt.plans.imagery.selection import HAS_CROP, load_chosen_crops
from acrewatt.plans.scenes.terms import PERIODS


def pair_crops(chosen_crops: DataFrame) -> DataFrame:
    """Return one row per site with a crop in both periods: both scene IDs and patches, and the smaller buffer."""
    period_aggs = (
        F.expr(f"first({name}) FILTER (WHERE period = '{period}') AS {period}_{name}")
        for name in ("scene_id", "patch")
        for period in PERIODS
    )
    by_site = spread(chosen_crops.filter(HAS_CROP), "source_row").groupBy("source_row")
    paired = by_site.agg(*period_aggs, F.expr("min(used_buffer_m) AS common_buffer_m"))
    return paired.dropna(subset=["before_scene_id", "after_scene_id"])


def align_crops(
    before_patch: dict, after_patch: dict, buffer_m: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return both patches cropped to the same extent, and a mask of pixels valid in all three bands of both."""
    before, after = (
        Patch(patch).crop(buffer_m, CROP_SIZE).astype(np.int64)
        for patch in (before_patch, after_patch)
    )
    return before, after, before.all(axis=0) & after.all(axis=0)


def _compare_crops(before_patch: dict, after_patch: dict, buffer_m: float) -> tuple:
    before, after, valid = align_crops(before_patch, after_patch, buffer_m)
    count = np.count_nonzero(valid)
    if not count:
        return 0, None, None
    return (
        count,
        np.abs(after - before).sum(where=valid) / count,
        after.sum(where=valid) / before.sum(where=valid),
    )


def site_change_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean absolute colour difference per pixel and the brightness ratio for each site with both images."""
    return_schema = "valid_pixels int, mean_difference double, brightness_ratio double"
    change = apply_image_udf(
        _compare_crops, return_schema, "before_patch", "after_patch", "common_buffer_m"
    )
    pairs = pair_crops(load_chosen_crops(spark, data_dir)).withColumn("change", change)
    return pairs.select(
        "source_row", "before_scene_id", "after_scene_id", "common_buffer_m", "change.*"
    )
