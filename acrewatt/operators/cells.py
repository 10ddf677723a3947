"""A grid of cubic cells over the unit sphere, used to express proximity joins as equi-joins.

Positions are stored as unit vectors. In a join, the query side (probes) uses the columns
`px`, `py`, `pz` and the target side (points) uses `qx`, `qy`, `qz`.
"""

from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A cell key packs three signed 21-bit indexes into one bigint, which allows cells as small as about six metres.
_AXIS_BITS = 21
MIN_CELL_SIDE = 1e-6

# Exceeds any rounding error in a distance between unit vectors. About 0.01 mm on the Earth's surface.
DISTANCE_TOLERANCE = 2e-12

# The size of one `summarise_cells` row with a single weight column.
SUMMARY_BYTES = 72

# SQL expression for the Euclidean (chord) distance between a probe and a point.
CHORD_DISTANCE_SQL = (
    "sqrt((px - qx) * (px - qx) + (py - qy) * (py - qy) + (pz - qz) * (pz - qz))"
)


def pack_cell_key(x: int, y: int, z: int) -> int:
    """Pack three cell indexes into one key. Adding keys is equivalent to adding their indexes."""
    return (x << 2 * _AXIS_BITS) + (y << _AXIS_BITS) + z


def _key(prefix: str, side: float, shift: float = 0.0) -> str:
    x, y, z = (f"floor(({prefix}{axis} - {shift}D) / {side}D)" for axis in "xyz")
    return f"shiftleft({x}, {2 * _AXIS_BITS}) + shiftleft({y}, {_AXIS_BITS}) + {z}"


def cell_key(prefix: str, side: float) -> Column:
    """Return the key of the cell that contains the vector."""
    return F.expr(_key(prefix, side))


def cell_side_for_radius(radius: float) -> float:
    """Return a cell side length at which a sphere of `radius` intersects at most two cells per axis."""
    return max(2 * (radius + DISTANCE_TOLERANCE), MIN_CELL_SIDE)


def explode_neighbour_cells(probes: DataFrame, side: float) -> DataFrame:
    """Explode each probe into eight rows, one per `cell`, covering all points within `side / 2` of it."""
    offsets_sql = ", ".join(
        f"{pack_cell_key(*offset)}L" for offset in product((0, 1), repeat=3)
    )
    with_corner = probes.selectExpr("*", f"{_key('p', side, side / 2)} AS _corner")
    exploded = with_corner.selectExpr("*", f"explode(array({offsets_sql})) AS _step")
    return exploded.selectExpr("* EXCEPT (_corner, _step)", "_corner + _step AS cell")


def summarise_cells(
    df: DataFrame, prefix: str, side: float, parent_side: float, *weights: str
) -> DataFrame:
    """Aggregate to one row per non-empty cell, with a bounding sphere of its rows and the sums of `weights`.

    The other columns start with `prefix`: `cell`, its `parent` in the grid of `parent_side` (a power
    of two times `side`), the sphere's centre `x`, `y`, `z` and `radius`, and the number of `rows`.
    """
    axes = [prefix + axis for axis in "xyz"]
    squared_diagonal = " + ".join(f"pow(max({axis}) - min({axis}), 2)" for axis in axes)
    grouped = df.groupBy(
        cell_key(prefix, side).alias(f"{prefix}cell"),
        cell_key(prefix, parent_side).alias(f"{prefix}parent"),
    )
    return grouped.agg(
        F.expr(f"sqrt({squared_diagonal}) / 2 AS {prefix}radius"),
        *(F.expr(f"(min({axis}) + max({axis})) / 2 AS {axis}") for axis in axes),
        F.expr(f"count(*) AS {prefix}rows"),
        *(F.expr(f"sum({weight}) AS {weight}") for weight in weights),
    )


def with_distance_bounds(cell_pairs: DataFrame) -> DataFrame:
    """Add `nearest` and `farthest`, the lower and upper bounds on distances between rows of two summarised cells."""
    margin = f"(pradius + qradius + {DISTANCE_TOLERANCE}D)"
    return cell_pairs.selectExpr(
        "*",
        f"{CHORD_DISTANCE_SQL} - {margin} AS nearest",
        f"{CHORD_DISTANCE_SQL} + {margin} AS farthest",
    )


def expand_child_pairs(
    pairs: DataFrame, probe_cells: DataFrame, point_cells: DataFrame
) -> DataFrame:
    """Expand each (`pcell`, `qcell`) pair into all pairs of their non-empty child cells, with distance bounds."""
    parents = pairs.withColumnsRenamed({"pcell": "pparent", "qcell": "qparent"})
    return with_distance_bounds(
        parents.join(probe_cells, "pparent").join(point_cells, "qparent")
    )
