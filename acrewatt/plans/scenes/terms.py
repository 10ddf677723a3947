"""Scene selection criteria and the before/after comparison periods."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acrewatt.functions.times import in_utc_date_range

# Inclusive UTC date ranges for the baseline period, which predates the construction boom, and the recent period.
PERIODS = {
    "before": ("2017-06-01", "2018-09-30"),
    "after": ("2025-06-01", "2026-09-30"),
}

# A clear scene is a surface reflectance product with cloud cover below 40 percent. Null and NaN are excluded.
HAS_LOW_CLOUD_COVER = "cloud_cover < 40"
IS_CLEAR = f"product = 'l2a' AND {HAS_LOW_CLOUD_COVER}"

GRID_COLUMNS = ("crs", "origin_x", "origin_y", "pixel_m", "width", "height")


def filter_clear_scenes_in_periods(scenes: DataFrame) -> DataFrame:
    """Return the clear scenes acquired in either period, with the period name in a `period` column."""
    in_before_period, in_after_period = (
        in_utc_date_range("acquired_at", *date_range) for date_range in PERIODS.values()
    )
    clear_scenes = scenes.filter(IS_CLEAR).filter(in_before_period | in_after_period)
    return clear_scenes.withColumn(
        "period", F.when(in_before_period, "before").otherwise("after")
    )
