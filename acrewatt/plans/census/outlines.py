"""Vertex extraction, geometry quality checks and reprojection for block-group outlines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acrewatt.functions.projections import equal_area_x, equal_area_y
from acrewatt.operators.polygons import (
    measure_outlines,
    outline_contains,
    explode_rings,
)
from acrewatt.plans.census.population import CENTROID, with_polygons
from acrewatt.sources.geoparquet import read_as_wgs84
from acrewatt.sources.tables import read_table, store


def block_group_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every stored vertex of each decodable outline, in degrees and in equal-area metres."""
    rings = explode_rings(
        with_polygons(read_table(spark, data_dir, "block_groups")), ["geoid"]
    )
    vertices = rings.selectExpr(
        "geoid", "polygon_no", "ring_no", "posexplode(ring) AS (vertex_no, vertex)"
    )
    flattened = vertices.selectExpr("* EXCEPT (vertex)", "vertex.*")
    return flattened.withColumns(
        {"x_m": equal_area_x("lon"), "y_m": equal_area_y("lat")}
    )


def block_group_geometry_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each outline's computed area with its reported area, and flag potentially misplaced centroids."""
    groups = read_table(spark, data_dir, "block_groups")
    outline_metrics = measure_outlines(
        with_polygons(groups), ["geoid"]
    ).withColumnRenamed("polygons", "polygon_count")
    return with_polygons(groups.join(outline_metrics, "geoid")).select(
        "geoid",
        F.expr("polygon_count AS polygons"),
        "holes",
        "vertices",
        "area_m2",
        F.expr("try_divide(area_m2, double(aland) + awater) AS area_ratio"),
        F.expr("max_lon - min_lon > 180 AS spans_antimeridian"),
        F.when(F.isnotnull("centroid_lon"), outline_contains(CENTROID)).alias(
            "centroid_inside"
        ),
    )


def run_reprojection(spark: SparkSession, outlines: str, output: str) -> DataFrame:
    """Reproject mixed-CRS GeoParquet files into a single WGS84 table and compute its geometry metrics.

    Returns each outline's `source_crs`, vertex count, extent and centroid.
    """
    groups = store(read_as_wgs84(spark, outlines), output)
    outline_metrics = measure_outlines(with_polygons(groups), ["geoid", "source_crs"])
    extent_cols = ("min_lon", "min_lat", "max_lon", "max_lat")
    return outline_metrics.select(
        "geoid", "source_crs", "vertices", *extent_cols, "centroid_lon", "centroid_lat"
    )
