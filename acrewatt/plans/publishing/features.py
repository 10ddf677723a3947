"""Export facilities as GeoJSON point features for the map."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acrewatt.plans.proximity.bands import RADII_MI, load_scored_facilities
from acrewatt.sources.documents import (
    to_json_line,
    read_json_rows,
    assert_finite,
    write_document,
    write_json_lines,
)
from acrewatt.sources.workspace import resolve_output_dir

# GeoJSON properties used by the map: name -> (data type, source expression on the proximity table).
PROPERTIES = {
    "name": ("string", "facility_name"),
    "state": ("string", "state"),
    "city": ("string", "city"),
    "status": ("string", "status"),
    "is_emerging": ("boolean", "coalesce(is_emerging, false)"),
    "location_confidence": ("string", "location_confidence"),
    "operator": ("string", "operator_name"),
    "mw_min": ("double", "mw_min"),
    "mw_max": ("double", "mw_max"),
    "acres": ("string", "property_size_acres"),
    "community_pushback": ("string", "community_pushback"),
    "resistance_status": ("string", "resistance_status"),
    "petition_url": ("string", "petition_url"),
    **{
        f"pop_{radius}mi": ("bigint", f"population_within_{radius}mi")
        for radius in RADII_MI
    },
}


def to_geojson_features(scored: DataFrame) -> DataFrame:
    """Build one Feature per scored facility, using `source_row` as its id. NaN or Infinity fails the job."""
    properties = ", ".join(
        f"{source_expr} AS {name}" for name, (_, source_expr) in PROPERTIES.items()
    )
    return assert_finite(scored).selectExpr(
        "'Feature' AS type",
        "source_row AS id",
        "struct('Point' AS type, array(long, lat) AS coordinates) AS geometry",
        f"struct({properties}) AS properties",
    )


def write_feature_collection(scored: DataFrame, path: str) -> None:
    """Write the facilities as a single FeatureCollection, ordered by `source_row`."""
    lines = to_geojson_features(scored.orderBy("source_row")).select(
        to_json_line(F.struct("*"))
    )
    write_document(
        lines, path, '{"type":"FeatureCollection","features":[\n', ",", "]}\n"
    )


def read_features(spark: SparkSession, path: str) -> DataFrame:
    """Read exported GeoJSON features into a flattened DataFrame."""
    properties = ", ".join(
        f"{name}: {data_type}" for name, (data_type, _) in PROPERTIES.items()
    )
    schema = f"id bigint, geometry struct<type: string, coordinates: array<double>>, properties struct<{properties}>"
    return read_json_rows(spark, path, schema).selectExpr(
        "id AS source_row",
        "geometry.type AS geometry_type",
        "geometry.coordinates[0] AS lon",
        "geometry.coordinates[1] AS lat",
        "properties.*",
    )


def facilities_geojson(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export every facility and its nearby population to `output` as newline-delimited GeoJSON, and read it back."""
    output_dir = resolve_output_dir(spark, output, "features")
    write_json_lines(
        to_geojson_features(load_scored_facilities(spark, data_dir)), output_dir
    )
    return read_features(spark, output_dir)
