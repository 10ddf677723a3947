"""Single-linkage clustering on the sphere without enumerating all pairs within a cluster."""

import math
from collections.abc import Iterator
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acrewatt.functions.sphere import LatLonColumns, chord_length, unit_vector
from acrewatt.operators import cells
from acrewatt.operators.components import connected_components, relabel
from acrewatt.operators.keyed import broadcast_if_small, spread, union_all
from acrewatt.sources.workspace import checkpoint_with_metrics

# Cube pairs with more point pairs than this are subdivided before any pairwise comparison.
MAX_DIRECT_PAIRS = 16_384
_SPLIT_FACTOR = 4


def with_clusters(
    points: DataFrame,
    coords: LatLonColumns,
    link_distance_mi: float,
    max_direct_pairs: int = MAX_DIRECT_PAIRS,
) -> DataFrame:
    """Add a `cluster` ID shared by exactly those points transitively linked within `link_distance_mi`.

    Grid cubes are sized so that all points in the same cube are linked. This reduces the problem to a sparse
    graph of cubes, where two cubes are adjacent if any point in one is linked to a point in the other.
    """
    max_chord = chord_length(link_distance_mi)
    side = (max_chord - cells.DISTANCE_TOLERANCE) / math.sqrt(3)
    if side < cells.MIN_CELL_SIDE:
        raise ValueError(
            f"A link distance of {link_distance_mi} miles is finer than the grid can resolve."
        )
    vectors, metrics = checkpoint_with_metrics(
        points.withColumns(unit_vector(coords, "q"))
    )
    max_bytes = metrics.rows * cells.SUMMARY_BYTES
    edges = _iter_cube_edges(
        vectors.select("qx", "qy", "qz"), max_bytes, side, max_chord, max_direct_pairs
    )
    initial_clusters = vectors.select(
        *points.columns, cells.cell_key("q", side).alias("cluster")
    )
    return relabel(
        initial_clusters,
        "cluster",
        broadcast_if_small(connected_components(union_all(edges)), max_bytes),
    )


def _iter_cube_edges(
    vectors: DataFrame,
    max_bytes: int,
    side: float,
    max_chord: float,
    max_direct_pairs: int,
) -> Iterator[DataFrame]:
    """Yield edges (`a`, `b`) between cubes of size `side` that contain linked points.

    Two cubes are linked immediately if their upper distance bound is within `max_chord`. Otherwise their points
    are compared pairwise or, if there are too many, both cubes are subdivided and the child pairs classified.
    """
    vectors_by_prefix = {"p": vectors.toDF("px", "py", "pz"), "q": vectors}

    def summarise_cubes(prefix: str, side: float) -> DataFrame:
        return cells.summarise_cells(
            vectors_by_prefix[prefix], prefix, side, side * _SPLIT_FACTOR
        )

    def index_points(prefix: str, side: float) -> DataFrame:
        return broadcast_if_small(
            vectors_by_prefix[prefix].withColumn(
                f"{prefix}cell", cells.cell_key(prefix, side)
            ),
            max_bytes,
        )

    coarse_side = cells.cell_side_for_radius(2 * max_chord)
    indexed_cubes = broadcast_if_small(
        summarise_cubes("q", side).withColumn("cell", cells.cell_key("q", coarse_side)),
        max_bytes,
    )
    pairs = (
        cells.explode_neighbour_cells(summarise_cubes("p", side), coarse_side)
        .join(indexed_cubes, "cell")
        .filter("pcell < qcell")
    )
    pairs = cells.with_distance_bounds(
        pairs.selectExpr("*", "pcell AS a", "qcell AS b")
    )
    for level in count():
        can_split = side / _SPLIT_FACTOR >= cells.MIN_CELL_SIDE
        verdict_sql = f"""CASE WHEN farthest <= {max_chord}D THEN 'linked'
            WHEN {can_split} AND double(prows) * qrows > {max_direct_pairs} THEN 'split' ELSE 'test' END AS verdict"""
        classified = pairs.filter(f"nearest <= {max_chord}D").selectExpr(
            "a", "b", "pcell", "qcell", verdict_sql
        )
        classified, metrics = checkpoint_with_metrics(
            classified, to_split=F.expr("count_if(verdict = 'split')")
        )
        linked = classified.filter("verdict = 'linked'").select("a", "b")
        unresolved = spread(
            classified.join(linked, ["a", "b"], "anti") if level else classified,
            "pcell",
            "qcell",
        )
        point_pairs = (
            unresolved.filter("verdict = 'test'")
            .join(index_points("p", side), "pcell")
            .join(index_points("q", side), "qcell")
        )
        yield linked.union(
            point_pairs.filter(f"{cells.CHORD_DISTANCE_SQL} <= {max_chord}D").select(
                "a", "b"
            )
        )
        if not metrics.to_split:
            return
        side /= _SPLIT_FACTOR
        child_cubes = (
            broadcast_if_small(summarise_cubes(prefix, side), max_bytes)
            for prefix in "pq"
        )
        pairs = cells.expand_child_pairs(
            unresolved.filter("verdict = 'split'").drop("verdict"), *child_cubes
        )
