"""Spatial join of points to axis-aligned bounding boxes, implemented as an equi-join on grid cells."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acrewatt.functions.sphere import LatLonColumns
from acrewatt.operators.keyed import (
    broadcast_if_small,
    is_broadcastable,
    join_many_to_many,
)
from acrewatt.sources.workspace import checkpoint_with_metrics

# Cell sizes in degrees. Each box is indexed at the finest resolution at which it covers at most 3 x 3 cells.
_CELL_DEGREES = (1 / 64, 1 / 8, 1.0, 8.0, 64.0, 512.0)
_MAX_DEGREES = _CELL_DEGREES[-1]
_MAX_CELLS_PER_BOX = 9

_BOUND_COLUMNS = ("west", "south", "east", "north")
_BASE_BOX_BYTES = 72


def _clamp_degrees(degrees: str) -> str:
    return f"greatest(-{_MAX_DEGREES}D, least({_MAX_DEGREES}D, {degrees}))"


def _cell_index(degrees: str) -> str:
    return f"int(floor({_clamp_degrees(degrees)} / _size))"


def join_points_to_boxes(
    points: DataFrame, coords: LatLonColumns, boxes: DataFrame
) -> DataFrame:
    """Return one row per point and containing box, boundaries included, with the columns of both.

    Boxes have `west`, `south`, `east` and `north` columns in degrees, with no antimeridian wrapping. They can be
    any size: a large box is indexed on a coarse grid instead of in many cells, and each point probes one cell
    per grid resolution in use. Boxes with a null or NaN bound match nothing.

    If the boxes are too large to broadcast, only their bounds are indexed by cell. Their other columns, which
    may contain full geometries, are joined back by box ID for the matching pairs.
    """
    extent = f"greatest({_clamp_degrees('east')} - {_clamp_degrees('west')}, {_clamp_degrees('north')} - {_clamp_degrees('south')})"
    size_cases = " ".join(
        f"WHEN _extent <= {2 * size}D THEN {size}D" for size in _CELL_DEGREES
    )
    valid_boxes = boxes.filter(
        "west <= east AND south <= north AND NOT isnan(east) AND NOT isnan(north)"
    )
    sized_boxes = valid_boxes.selectExpr("*", f"{extent} AS _extent").selectExpr(
        "* EXCEPT (_extent)",
        f"CASE {size_cases} END AS _size",
        "monotonically_increasing_id() AS _box",
    )
    sized_boxes, metrics = checkpoint_with_metrics(
        sized_boxes, sizes=F.collect_set("_size")
    )
    boxes_by_column = sized_boxes.selectExpr(
        "*",
        f"explode(sequence({_cell_index('west')}, {_cell_index('east')})) AS _column",
    )
    box_cells = boxes_by_column.selectExpr(
        "*",
        f"explode(sequence({_cell_index('south')}, {_cell_index('north')})) AS _row",
    )
    sizes_sql = ", ".join(
        f"{size}D" for size in sorted(metrics.sizes or [_MAX_DEGREES])
    )
    point_cells = points.selectExpr(
        "*", f"explode(array({sizes_sql})) AS _size"
    ).selectExpr(
        "*",
        f"{_cell_index(coords.lon)} AS _column",
        f"{_cell_index(coords.lat)} AS _row",
    )
    join_keys = ["_size", "_column", "_row"]
    contains_point = f"west <= {coords.lon} AND {coords.lon} <= east AND south <= {coords.lat} AND {coords.lat} <= north"
    if is_broadcastable(_MAX_CELLS_PER_BOX * metrics.bytes):
        return (
            point_cells.join(F.broadcast(box_cells), join_keys)
            .filter(contains_point)
            .drop(*join_keys, "_box")
        )
    bounds = box_cells.select(*join_keys, *_BOUND_COLUMNS, "_box")
    bounds_bytes = _MAX_CELLS_PER_BOX * _BASE_BOX_BYTES * metrics.rows
    pairs = (
        join_many_to_many(point_cells, bounds, join_keys, bounds_bytes)
        .filter(contains_point)
        .drop(*join_keys, *_BOUND_COLUMNS)
    )
    return pairs.join(
        broadcast_if_small(sized_boxes.drop("_size"), metrics.bytes), "_box"
    ).drop("_box")
