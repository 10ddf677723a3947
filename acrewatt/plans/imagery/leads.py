"""Detection of construction that is missing from the facility inventory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acrewatt.functions.projections import is_utm_crs, with_lat_lon
from acrewatt.functions.sphere import LatLonColumns
from acrewatt.operators.keyed import broadcast_if_small
from acrewatt.plans.imagery.sites import SQUARE_METRES_PER_ACRE
from acrewatt.plans.inventory.cleaning import load_facilities
from acrewatt.plans.proximity.remoteness import with_nearest_facility
from acrewatt.plans.scenes.composites import change_patches
from acrewatt.sources.tables import read_table

# A patch is attributed to a facility within this distance of the patch's bounding circle.
FACILITY_MATCH_RADIUS_MI = 0.5

_METRES_PER_MILE = 1609.344
_PATCH_CENTRE = LatLonColumns("middle_lat", "middle_lon")


def georeference_patches(patches: DataFrame, scenes: DataFrame) -> DataFrame:
    """Add each patch's area (`acres`), bounding box centre and bounding circle radius (`radius_mi`)."""
    grids = scenes.filter(is_utm_crs("crs")).groupBy("grid_code")
    grids = grids.agg(
        F.expr("min(struct(crs, origin_x, origin_y, pixel_m)) AS grid")
    ).select("grid_code", "grid.*")
    utm_patches = patches.join(broadcast_if_small(grids), "grid_code").selectExpr(
        "*",
        "origin_x + (min_col + max_col + 1) / 2 * pixel_m AS easting",
        "origin_y - (first_row + last_row + 1) / 2 * pixel_m AS northing",
        f"pixels * pixel_m * pixel_m / {SQUARE_METRES_PER_ACRE}D AS acres",
        f"hypot(max_col - min_col + 1, last_row - first_row + 1) / 2 * pixel_m / {_METRES_PER_MILE}D AS radius_mi",
    )
    return with_lat_lon(utm_patches, "crs", _PATCH_CENTRE).select(
        *patches.columns, "acres", "radius_mi", *_PATCH_CENTRE
    )


def construction_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each brightened patch with its location and nearest facility, flagged `unexplained` if none is nearby."""
    patches = georeference_patches(
        change_patches(spark, data_dir), read_table(spark, data_dir, "scenes")
    )
    return with_nearest_facility(
        patches, _PATCH_CENTRE, "grid_code", load_facilities(spark, data_dir)
    ).selectExpr(
        "grid_code",
        "first_row",
        "first_col",
        "middle_lat AS lat",
        "middle_lon AS lon",
        "acres",
        "mean_gain",
        "source_row",
        "facility_name",
        "status",
        "distance_mi",
        f"coalesce(distance_mi > radius_mi + {FACILITY_MATCH_RADIUS_MI}D, true) AS unexplained",
    )
