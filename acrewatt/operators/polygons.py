"""Area, centroid and point-in-polygon operations on the nested arrays returned by `wkb_to_polygons`."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from acrewatt.functions.costly import with_expensive_columns
from acrewatt.functions.projections import (
    equal_area_lat,
    equal_area_lon,
    equal_area_y_delta,
    equal_area_x,
    equal_area_y,
)
from acrewatt.functions.sphere import LatLonColumns
from acrewatt.operators.boxes import join_points_to_boxes

# Rounding tolerance for treating a net area as zero, relative to the total unsigned area of its triangles.
AREA_EPSILON = 1e-12

_EXTENT = [(bound, axis) for bound in ("min", "max") for axis in ("lon", "lat")]


def explode_rings(outlines: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Explode `polygons` into one row per `ring`, with `polygon_no` and `ring_no`. Empty outlines yield nulls."""
    polygons = outlines.selectExpr(
        *keys, "posexplode_outer(polygons) AS (polygon_no, polygon)"
    )
    return polygons.selectExpr(
        *keys, "polygon_no", "posexplode_outer(polygon) AS (ring_no, ring)"
    )


def explode_edges(rings: DataFrame) -> DataFrame:
    """Explode `ring` into one row per vertex (`here`) and its successor (`next`, null for the last vertex)."""
    edges_expr = "inline_outer(arrays_zip(ring, slice(ring, 2, array_size(ring)))) AS (here, next)"
    return rings.selectExpr("* EXCEPT (ring)", edges_expr)


def triangulate_outlines(outlines: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each edge with the signed EPSG:6933 `area` of the triangle it forms with its ring's first vertex.

    The first vertex is (`x0`, `y0`). The endpoints (`x1`, `y1`) and (`x2`, `y2`) are relative to it, because
    multiplying absolute coordinates in metres would lose most of the precision for an area as small as a city block.
    """
    rings = explode_rings(outlines, keys).selectExpr(
        "*", "get(ring, 0).lon AS lon0", "get(ring, 0).lat AS lat0"
    )
    rings = rings.withColumns({"x0": equal_area_x("lon0"), "y0": equal_area_y("lat0")})
    triangles = explode_edges(rings).withColumns(
        {
            "x1": equal_area_x("(here.lon - lon0)"),
            "y1": equal_area_y_delta("lat0", "here.lat"),
            "x2": equal_area_x("(next.lon - lon0)"),
            "y2": equal_area_y_delta("lat0", "next.lat"),
        }
    )
    return triangles.selectExpr("*", "(x1 * y2 - x2 * y1) / 2 AS area")


def measure_outlines(outlines: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute geometry metrics in EPSG:6933, using straight edges, subtracting holes and ignoring winding order.

    `keys` must uniquely identify an outline. Returns the keys, the `polygons`, `holes` and `vertices` counts,
    the bounding box (`min_lon`, `min_lat`, `max_lon`, `max_lat`), `area_m2`, `centroid_lon` and
    `centroid_lat`. Zero-area outlines have a null centroid.
    Triangles are aggregated map-side, so only one narrow row per ring is shuffled.
    """
    ring_metrics = (
        triangulate_outlines(outlines, keys)
        .groupBy(*keys, "polygon_no", "ring_no")
        .agg(
            F.expr("signum(sum(area)) * if(ring_no = 0, 1, -1) AS sign"),
            F.expr("sum(area) AS ring_area"),
            F.expr("sum(abs(area)) AS gross_area"),
            F.expr("sum(area * (x1 + x2)) / 3 + sum(area) * min(x0) AS moment_x"),
            F.expr("sum(area * (y1 + y2)) / 3 + sum(area) * min(y0) AS moment_y"),
            F.expr("count(here.lon) AS vertices"),
            *(
                F.expr(f"{bound}(here.{axis}) AS {bound}_{axis}")
                for bound, axis in _EXTENT
            ),
        )
    )
    area = "sum(sign * ring_area)"
    valid_area = f"if({area} > {AREA_EPSILON}D * sum(gross_area), {area}, NULL)"
    outline_metrics = ring_metrics.groupBy(*keys).agg(
        F.expr("int(count_if(ring_no = 0)) AS polygons"),
        F.expr("int(count_if(ring_no > 0)) AS holes"),
        F.expr("int(sum(vertices)) AS vertices"),
        *(
            F.expr(f"{bound}({bound}_{axis}) AS {bound}_{axis}")
            for bound, axis in _EXTENT
        ),
        F.expr(f"{area} AS area_m2"),
        F.expr(f"sum(sign * moment_x) / {valid_area} AS x"),
        F.expr(f"sum(sign * moment_y) / {valid_area} AS y"),
    )
    centroid = {
        "centroid_lon": equal_area_lon("x"),
        "centroid_lat": equal_area_lat("y"),
    }
    return with_expensive_columns(outline_metrics, centroid).drop("x", "y")


def _polygon_contains(polygon_col: str, point: LatLonColumns) -> str:
    """Build a point-in-polygon SQL predicate that casts a ray east and counts edge crossings per ring."""
    a, b = "ring[i]", "b"
    orientation = f"(({b}.lon - {a}.lon) * ({point.lat} - {a}.lat) - ({b}.lat - {a}.lat) * ({point.lon} - {a}.lon))"
    crossing = f"""CASE
        WHEN {point.lat} < least({a}.lat, {b}.lat) OR {point.lat} > greatest({a}.lat, {b}.lat) THEN 0
        WHEN {orientation} = 0 AND least({a}.lon, {b}.lon) <= {point.lon} AND {point.lon} <= greatest({a}.lon, {b}.lon) THEN NULL
        WHEN ({a}.lat > {point.lat}) <> ({b}.lat > {point.lat}) AND ({orientation} > 0) = ({b}.lat > {a}.lat) THEN 1
        ELSE 0 END"""
    # An edge through the point makes the ring's count null, which marks the point as on the boundary.
    crossing_count = f"aggregate(transform(slice(ring, 2, size(ring)), (b, i) -> {crossing}), 0, (sum, one) -> sum + one)"
    ring_checks = f"transform({polygon_col}, (ring, ring_no) -> ({crossing_count} % 2 = 1) = (ring_no = 0))"
    is_inside = "exists(rings, ring -> ring IS NULL) OR (size(rings) > 0 AND forall(rings, ring -> ring))"
    return f"exists(array({ring_checks}), rings -> {is_inside})"


def outline_contains(point: LatLonColumns) -> Column:
    """Return whether the `polygons` column contains the point, including boundaries and excluding holes."""
    return F.expr(f"exists(polygons, polygon -> {_polygon_contains('polygon', point)})")


def join_points_to_polygons(
    points: DataFrame, coords: LatLonColumns, outlines: DataFrame
) -> DataFrame:
    """Join each point to every polygon that contains it, keeping the other columns of both sides.

    Edges are straight in lon/lat space. Each polygon is indexed by its own bounding box, so an outline
    with islands on both sides of the antimeridian does not get a box that spans the globe.
    """
    polygons = outlines.selectExpr(
        "* EXCEPT (polygons)", "explode_outer(polygons) AS polygon"
    )
    lon = F.expr("flatten(polygon).lon")
    lat = F.expr("flatten(polygon).lat")
    bbox = {
        "west": F.array_min(lon),
        "east": F.array_max(lon),
        "south": F.array_min(lat),
        "north": F.array_max(lat),
    }
    polygons_with_bbox = with_expensive_columns(polygons, bbox)
    matches = join_points_to_boxes(points, coords, polygons_with_bbox).filter(
        _polygon_contains("polygon", coords)
    )
    return matches.drop("polygon", *bbox)
