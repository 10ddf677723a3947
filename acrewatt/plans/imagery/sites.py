"""Select sites whose construction is visible in satellite imagery and compute their crop extents."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from acrewatt.functions.costly import with_expensive_columns
from acrewatt.functions.projections import utm_crs, with_utm
from acrewatt.functions.sphere import LatLonColumns
from acrewatt.operators.keyed import first_row_per_key
from acrewatt.plans.inventory.cleaning import load_facilities
from acrewatt.plans.inventory.terms import (
    BUILT_STATUSES,
    FACILITY_KEY,
    LOCATION,
    acreage,
    has_status,
)
from acrewatt.sources.documents import read_csv, write_csv
from acrewatt.sources.workspace import resolve_output_dir

SITE_POSITION = LatLonColumns("lat", "lon")
DEFAULT_TOP_N = 9

# Smaller sites fit into existing buildings and show no visible change in imagery.
MIN_ACRES = 100

# The crop half-width is 0.9 times the side of a square property, clamped to these limits.
SQUARE_METRES_PER_ACRE = 4046.86
BUFFER_PER_SIDE = 0.9
MIN_BUFFER_M = 800
MAX_BUFFER_M = 8000
METRES_PER_DEGREE = 111_000

CANDIDATE_SCHEMA = """site_rank int, source_row bigint, facility_name string, state string, city string, status string,
    property_size_acres_num double, mw string, date_updated string, lat double, long double"""


def crop_buffer_m(acres_col: str) -> Column:
    """Return a property's crop half-width in metres, defaulting to the minimum if its acreage is unknown."""
    side_m = f"sqrt(greatest(0, {acres_col}) * {SQUARE_METRES_PER_ACRE}D)"
    return F.expr(
        f"least({MAX_BUFFER_M}, greatest({MIN_BUFFER_M}, {BUFFER_PER_SIDE}D * {side_m}))"
    )


def filter_eligible_sites(
    facilities: DataFrame, statuses: tuple[str, ...] = BUILT_STATUSES
) -> DataFrame:
    """Filter by status, high location confidence and minimum acreage, keeping the first row per facility key."""
    high_confidence = facilities.filter(has_status(statuses)).filter(
        "location_confidence = 'High'"
    )
    with_acreage = with_expensive_columns(
        high_confidence, {"property_size_acres_num": acreage()}
    )
    eligible = with_acreage.filter(f"property_size_acres_num >= {MIN_ACRES}")
    return first_row_per_key(eligible, FACILITY_KEY, "source_row")


def frame_sites(sites: DataFrame, *extra_cols: str) -> DataFrame:
    """Compute each site's file name `slug`, crop half-width, UTM zone and search bounding box in degrees."""
    buffered = sites.select(
        *extra_cols,
        "source_row",
        *FACILITY_KEY,
        F.expr(
            "translate(coalesce(state, '') || '_' || coalesce(facility_name, ''), ' /', '_-') AS slug"
        ),
        "lat",
        F.expr("long AS lon"),
        F.expr("property_size_acres_num AS acres"),
        crop_buffer_m("property_size_acres_num").alias("buffer_m"),
        utm_crs(LOCATION).alias("utm_crs"),
    )
    offset = f"buffer_m / {METRES_PER_DEGREE}"
    return buffered.selectExpr(
        "*",
        f"lon - {offset} AS minx",
        f"lat - {offset} AS miny",
        f"lon + {offset} AS maxx",
        f"lat + {offset} AS maxy",
    )


def select_largest_sites(
    facilities: DataFrame, top_n: int = DEFAULT_TOP_N
) -> DataFrame:
    """Return the `top_n` eligible sites by acreage, with a 1-based `site_rank`. The lowest `source_row` wins ties."""
    site_cols = "source_row, facility_name, state, city, status, property_size_acres_num, mw, date_updated, lat, long"
    sites = filter_eligible_sites(facilities).selectExpr(
        "-property_size_acres_num AS order", f"struct({site_cols}) AS site"
    )
    top_sites = sites.orderBy("order", "site.source_row").limit(top_n)
    ranked = top_sites.agg(
        F.expr("sort_array(collect_list(struct(order, site))).site AS sites")
    )
    return ranked.selectExpr("posexplode(sites) AS (place, site)").selectExpr(
        "place + 1 AS site_rank", "site.*"
    )


def write_candidates(
    facilities: DataFrame, output: str, top_n: int = DEFAULT_TOP_N
) -> DataFrame:
    """Write the largest sites to a single CSV file in rank order, then read it back and return the result."""
    write_csv(select_largest_sites(facilities, top_n), output)
    return read_candidates(facilities.sparkSession, output)


def read_candidates(spark: SparkSession, path: str) -> DataFrame:
    """Read a candidates CSV file using `CANDIDATE_SCHEMA`."""
    return read_csv(spark, path, CANDIDATE_SCHEMA)


def run_candidates(
    spark: SparkSession, facilities: str, output: str, top_n: int = DEFAULT_TOP_N
) -> DataFrame:
    """Select the largest sites from a Parquet table of cleaned facilities and write them to the CSV file `output`."""
    return write_candidates(spark.read.parquet(facilities), output, top_n)


def imagery_candidates(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    top_n: int = DEFAULT_TOP_N,
) -> DataFrame:
    """The largest well-located sites that are built or being built, by way of `imagery_candidates.csv` in `output`."""
    path = f"{resolve_output_dir(spark, output, 'candidates')}/imagery_candidates.csv"
    return write_candidates(load_facilities(spark, data_dir), path, top_n)


def imagery_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all sites eligible for imagery, with their crop extents."""
    return frame_sites(filter_eligible_sites(load_facilities(spark, data_dir)))


def facility_utm_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each facility's UTM zone, projected coordinates in metres and crop half-width."""
    facilities = load_facilities(spark, data_dir).withColumns(
        {"utm_crs": utm_crs(LOCATION), "acres": acreage()}
    )
    return with_utm(facilities, LOCATION, "utm_crs").select(
        "source_row",
        "utm_crs",
        "easting",
        "northing",
        crop_buffer_m("acres").alias("buffer_m"),
    )
