"""Convert polygon geometries between well-known binary (WKB) and nested Spark arrays."""

import struct
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

POLYGONS_TYPE = "array<array<array<struct<lon: double, lat: double>>>>"

# WKB geometry type codes and byte-order marks.
_POLYGON, _MULTI_POLYGON = 3, 6
_BYTE_ORDERS = {0: ">", 1: "<"}
_VERTEX_BYTES = 16


def wkb_to_polygons(geometry: Column | str) -> Column:
    """Decode a WKB Polygon or MultiPolygon into nested arrays of polygons, rings and vertices.

    A polygon's first ring is its shell. Returns null for null, empty, truncated or non-finite
    geometries and for all other geometry types.
    """
    return F.arrow_udf(_decode, POLYGONS_TYPE)(geometry)


def polygons_to_wkb(polygons: Column | str) -> Column:
    """Encode one polygon as a WKB Polygon, or several as a MultiPolygon. Inverse of `wkb_to_polygons`."""
    return F.arrow_udf(_encode, "binary")(polygons)


def transform_vertices(polygons: str, lon: str, lat: str) -> Column:
    """Transform each vertex with the SQL expressions `lon` and `lat`, which can use `vertex.lon` and `vertex.lat`."""
    ring_sql = f"transform(ring, vertex -> struct({lon} AS lon, {lat} AS lat))"
    return F.expr(
        f"transform({polygons}, rings -> transform(rings, ring -> {ring_sql}))"
    )


def _read_header(blob: bytes, offset: int) -> tuple[str, int, int, int]:
    """Read a WKB header and return the byte order, geometry type, part count and next offset."""
    byte_order = _BYTE_ORDERS[blob[offset]]
    geometry_type, part_count = struct.unpack_from(byte_order + "II", blob, offset + 1)
    return byte_order, geometry_type, part_count, offset + 9


def _read_polygon(blob: bytes, offset: int) -> tuple[list[np.ndarray], int]:
    """Read the polygon at `offset` and return each ring's coordinates and the next offset."""
    byte_order, geometry_type, ring_count, offset = _read_header(blob, offset)
    if geometry_type != _POLYGON:
        raise ValueError(f"geometry type {geometry_type} is not a polygon")
    rings = []
    for _ in range(ring_count):
        (vertex_count,) = struct.unpack_from(byte_order + "I", blob, offset)
        rings.append(
            np.frombuffer(blob, byte_order + "f8", 2 * vertex_count, offset + 4)
        )
        offset += 4 + vertex_count * _VERTEX_BYTES
    return rings, offset


def _polygons(blob: bytes | None) -> list[list[np.ndarray]]:
    try:
        _, geometry_type, part_count, offset = _read_header(blob or b"", 0)
        if geometry_type != _MULTI_POLYGON:
            part_count, offset = 1, 0
        polygons = []
        for _ in range(part_count):
            rings, offset = _read_polygon(blob, offset)
            polygons.append(rings)
        return polygons
    except (LookupError, ValueError, struct.error):
        return []


def _offsets(groups: list) -> np.ndarray:
    return np.cumsum([0, *map(len, groups)], dtype=np.int32)


def _decode(blobs: pa.Array) -> pa.Array:
    geometries = [_polygons(blob) for blob in blobs.to_pylist()]
    polygons = [polygon for geometry in geometries for polygon in geometry]
    rings = [ring for polygon in polygons for ring in polygon]
    lon, lat = np.concatenate([np.empty(0), *rings]).reshape(-1, 2).T
    geometry_offsets = _offsets(geometries)
    polygon_offsets = _offsets(polygons)
    ring_offsets = _offsets(rings) // 2

    vertex_starts = ring_offsets[polygon_offsets[geometry_offsets]]
    non_finite_cumsum = np.concatenate(
        [[0], np.cumsum(~(np.isfinite(lon) & np.isfinite(lat)))]
    )
    is_invalid = (np.diff(vertex_starts) == 0) | (
        np.diff(non_finite_cumsum[vertex_starts]) > 0
    )

    nested = pa.StructArray.from_arrays([lon, lat], ["lon", "lat"])
    for offsets in (ring_offsets, polygon_offsets):
        nested = pa.ListArray.from_arrays(offsets, nested)
    return pa.ListArray.from_arrays(geometry_offsets, nested, mask=pa.array(is_invalid))


def _encode(outlines: pa.Array) -> pa.Array:
    def iter_spans(lists: pa.Array) -> pairwise:
        return pairwise(
            [0, *np.cumsum(lists.value_lengths().fill_null(0).to_numpy()).tolist()]
        )

    def pack_wkb(geometry_type: int, parts: list[bytes]) -> bytes:
        return struct.pack("<BII", 1, geometry_type, len(parts)) + b"".join(parts)

    ring_lists = outlines.flatten().flatten()
    vertices = np.column_stack(
        [axis.to_numpy() for axis in ring_lists.flatten().flatten()]
    ).astype("<f8")
    rings = [
        struct.pack("<I", stop - start) + vertices[start:stop].tobytes()
        for start, stop in iter_spans(ring_lists)
    ]
    polygons = [
        pack_wkb(_POLYGON, rings[start:stop])
        for start, stop in iter_spans(outlines.flatten())
    ]
    geometries = (polygons[start:stop] for start, stop in iter_spans(outlines))
    blobs = [
        (
            pack_wkb(_MULTI_POLYGON, parts)
            if len(parts) > 1
            else parts[0] if parts else None
        )
        for parts in geometries
    ]
    return pa.array(blobs, pa.binary())
