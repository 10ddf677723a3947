"""Area-weighted interpolation from polygon outlines to circles on the sphere, assuming uniform density."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from acrewatt.functions.sphere import (
    EARTH_RADIUS_MI,
    LatLonColumns,
    chord_length,
    vector_to_lat_lon,
    unit_vector,
)
from acrewatt.operators.boxes import join_points_to_boxes
from acrewatt.operators.cells import CHORD_DISTANCE_SQL
from acrewatt.operators.keyed import spread
from acrewatt.operators.polygons import AREA_EPSILON, triangulate_outlines

# Edges are straight in the equal-area projection. Segments this short are within about a metre of great circles.
_SEGMENT_DEGREES = 0.05

_WRAPPED_POSITION = LatLonColumns("_lat", "_lon")


def sum_area_weighted_in_circles(
    centres: DataFrame,
    coords: LatLonColumns,
    outlines: DataFrame,
    key_col: str,
    weight_col: str,
    radii_mi: Sequence[int],
) -> DataFrame:
    """Sum `weight_col` per distinct centre and `radius_mi`, scaled by each outline's area fraction in the circle.

    Circles with no nearby outline produce no row. Rings entirely inside or outside a circle are resolved
    using their bounding sphere. For the rest, the overlap is integrated edge by edge in the azimuthal
    equal-area projection about the centre, which preserves the circle's shape, so no sampling is needed.
    """
    rings = _build_weighted_rings(spread(outlines, key_col), key_col, weight_col)
    centre_vectors = centres.withColumns(unit_vector(coords, "p"))
    centre_vectors = centre_vectors.withColumns(
        vector_to_lat_lon("p", _WRAPPED_POSITION)
    ).selectExpr(
        "*",
        f"-sin(radians({coords.lon})) AS east_x",
        f"cos(radians({coords.lon})) AS east_y",
    )
    circles_sql = ", ".join(
        f"struct({radius_mi} AS radius_mi, {chord_length(radius_mi)}D AS reach)"
        for radius_mi in radii_mi
    )
    candidates = (
        join_points_to_boxes(
            centre_vectors,
            _WRAPPED_POSITION,
            _build_buffered_boxes(rings, max(radii_mi)),
        )
        .selectExpr("*", f"inline(array({circles_sql}))")
        .filter(f"{CHORD_DISTANCE_SQL} - qradius <= reach")
        .selectExpr(
            "* EXCEPT (pieces)",
            f"inline_outer(if({CHORD_DISTANCE_SQL} + qradius <= reach, NULL, pieces))",
        )
    )
    weighted_sum = F.expr(
        f"greatest(0, sum(if(ax IS NULL, ring_weight, density * overlap))) AS {weight_col}"
    )
    return (
        _with_overlap(candidates)
        .groupBy(*centres.columns, "radius_mi")
        .agg(weighted_sum)
    )


def _build_weighted_rings(
    outlines: DataFrame, key_col: str, weight_col: str
) -> DataFrame:
    """Return each ring's segments (`pieces`), bounding box and sphere, and share of the weight (negative for holes)."""
    edge_length = (
        "least(360, greatest(abs(next.lon - here.lon), abs(next.lat - here.lat)))"
    )
    segments = (
        triangulate_outlines(outlines, [key_col, weight_col])
        .filter("next IS NOT NULL")
        .selectExpr(
            "*", f"greatest(1, ceil({edge_length} / {_SEGMENT_DEGREES}D)) AS steps"
        )
        .selectExpr("*", "explode(sequence(1, steps)) AS step")
        .withColumns(
            {
                **_interpolate_edge("a", "(step - 1) / steps"),
                **_interpolate_edge("b", "step / steps"),
            }
        )
        .withColumns(
            {
                **unit_vector(LatLonColumns("a_lat", "a_lon"), "a"),
                **unit_vector(LatLonColumns("b_lat", "b_lon"), "b"),
            }
        )
    )
    area_to_equator = """2 * atan(
        tan(radians(a_lon - b_lon) / 2) * sin(radians(a_lat + b_lat) / 2) / cos(radians(a_lat - b_lat) / 2))"""
    diagonal_squared = " + ".join(
        f"pow(max(a{axis}) - min(a{axis}), 2)" for axis in "xyz"
    )
    rings = segments.groupBy(key_col, weight_col, "polygon_no", "ring_no").agg(
        F.expr("abs(sum(area / steps)) * if(ring_no = 0, 1, -1) AS area"),
        F.expr("sum(abs(area) / steps) AS gross_area"),
        F.expr(f"sum({area_to_equator}) AS steradians"),
        F.expr("collect_list(struct(ax, ay, az, bx, by, bz)) AS pieces"),
        F.expr(
            "struct(min(a_lon) AS west, max(a_lon) AS east, min(a_lat) AS south, max(a_lat) AS north) AS box"
        ),
        F.expr(f"sqrt({diagonal_squared}) / 2 AS qradius"),
        *(F.expr(f"(min(a{axis}) + max(a{axis})) / 2 AS q{axis}") for axis in "xyz"),
    )
    return (
        rings.selectExpr(
            "*",
            f"sum(area) OVER (PARTITION BY {key_col}) AS outline_area",
            f"sum(gross_area) OVER (PARTITION BY {key_col}) AS outline_gross",
        )
        .filter(f"outline_area > {AREA_EPSILON}D * outline_gross AND steradians <> 0")
        .selectExpr("*", f"{weight_col} * area / outline_area AS ring_weight")
        .selectExpr(
            "pieces",
            "box",
            "qx",
            "qy",
            "qz",
            "qradius",
            "ring_weight",
            "ring_weight / steradians AS density",
        )
    )


def _interpolate_edge(prefix: str, fraction: str) -> dict[str, Column]:
    """Return the point at `fraction` along an edge, interpolating linearly in longitude and sine of latitude."""
    sin_lat = f"sin(radians(here.lat)) * (1 - {fraction}) + sin(radians(next.lat)) * ({fraction})"
    return {
        f"{prefix}_lon": F.expr(
            f"here.lon * (1 - {fraction}) + next.lon * ({fraction})"
        ),
        f"{prefix}_lat": F.expr(f"degrees(asin(greatest(-1, least(1, {sin_lat}))))"),
    }


def _build_buffered_boxes(rings: DataFrame, buffer_mi: float) -> DataFrame:
    """Build disjoint boxes covering every point within `buffer_mi` of a ring, including across the antimeridian."""
    lat_margin = math.degrees(buffer_mi / EARTH_RADIUS_MI) * 1.001
    lon_margin = f"{lat_margin}D / cos(radians(least(90, greatest(-box.south, box.north) + {lat_margin}D)))"
    return (
        rings.selectExpr("*", f"least(360, {lon_margin}) AS _margin")
        .selectExpr("*", "box.east - box.west + 2 * _margin >= 360 AS _all_around")
        .selectExpr(
            "*", "explode(if(_all_around, array(0), array(-360, 0, 360))) AS _turn"
        )
        .selectExpr(
            "* EXCEPT (box, _margin, _all_around, _turn)",
            "if(_all_around, -180, greatest(-180, box.west - _margin + _turn)) AS west",
            "if(_all_around, 180, least(180, box.east + _margin + _turn)) AS east",
            f"box.south - {lat_margin}D AS south",
            f"box.north + {lat_margin}D AS north",
        )
    )


def _with_overlap(segments: DataFrame) -> DataFrame:
    """Add `overlap`: the signed intersection area of the circle and the triangle from its centre to the segment.

    The segment enters the circle at fraction `t1` of its length and exits at `t2`. The intersection is a
    triangle between those points and a circular sector before and after them.
    """
    projected_cols = []
    for end in "ab":
        scale = (
            f"sqrt(2 / greatest(1e-12, 1 + px * {end}x + py * {end}y + pz * {end}z))"
        )
        north = f"pz * (east_x * {end}y - east_y * {end}x) + (px * east_y - py * east_x) * {end}z"
        projected_cols += [
            f"{scale} * (east_x * {end}x + east_y * {end}y) AS {end}u",
            f"{scale} * ({north}) AS {end}v",
        ]
    half_chord = "sqrt(greatest(0, length2 * reach * reach - twist * twist))"
    sector_angles = """if(t1 > 0, atan2(t1 * twist, start2 + t1 * outward), 0)
        + if(t2 < 1, atan2((1 - t2) * twist, start2 + (1 + t2) * outward + t2 * length2), 0)"""
    return (
        segments.selectExpr("*", *projected_cols)
        .selectExpr(
            "*",
            "au * bv - av * bu AS twist",
            "au * au + av * av AS start2",
            "au * (bu - au) + av * (bv - av) AS outward",
            "greatest(1e-300, (bu - au) * (bu - au) + (bv - av) * (bv - av)) AS length2",
        )
        .selectExpr(
            "*",
            f"greatest(0, least(1, (-outward - {half_chord}) / length2)) AS t1",
            f"greatest(0, least(1, (-outward + {half_chord}) / length2)) AS t2",
        )
        .selectExpr(
            "*",
            f"(reach * reach * ({sector_angles}) + (t2 - t1) * twist) / 2 AS overlap",
        )
    )
