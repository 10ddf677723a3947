"""Tests comparing spatial operators with brute force at the poles, across the antimeridian and in dense clusters."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from acrewatt.functions.projections import (
    equal_area_lat,
    equal_area_x,
    equal_area_y,
    utm_crs,
    with_lat_lon,
    with_utm,
)
from acrewatt.functions.sphere import LatLonColumns
from acrewatt.operators import keyed as keyed_operators
from acrewatt.operators.boxes import join_points_to_boxes
from acrewatt.operators.linkage import with_clusters
from acrewatt.operators.nearest import find_nearest_candidates
from acrewatt.operators.radius import (
    DENSE_CELL_THRESHOLD,
    RadiusSum,
    join_within_radius,
    sum_within_radii,
)
from tests.brute_force import components, pairwise_distances_mi
from tests.support import keyed, collect_records

PROBE = LatLonColumns("lat", "lon")
POINT = LatLonColumns("point_lat", "point_lon")
CLUSTER_CENTERS = np.array(
    [(0, 0), (89.99, 10), (-89.95, -100), (52, 180), (-35, 45), (145, 30), (35, -150)]
)


def generate_clustered_positions(
    seed: int, points_per_cluster: int, stddev_deg: float
) -> np.ndarray:
    """Generate random positions around each cluster center, with every third one duplicating the first."""
    offsets = np.random.default_rng(seed).normal(
        0, stddev_deg, (points_per_cluster, len(CLUSTER_CENTERS), 2)
    )
    positions = (CLUSTER_CENTERS + offsets).reshape(-1, 2)
    positions[::3] = positions[0]
    return positions


def as_probes(spark, positions):
    lat, lon = positions.T
    return spark.createDataFrame(
        pa.table({"probe": np.arange(len(lat)), "lat": lat, "lon": lon})
    )


def as_points(spark, positions):
    return (
        as_probes(spark, positions)
        .toDF("point", *POINT)
        .selectExpr("*", "point % 7 + 1 AS weight")
    )


@pytest.fixture(params=["broadcast", "shuffled"])
def either_join(request, monkeypatch):
    if request.param == "shuffled":
        monkeypatch.setattr(keyed_operators, "BROADCAST_BYTES", 0)


@pytest.mark.parametrize("miles", [0.001, 3, 20_000])
def test_radius_join_returns_each_pair_once(spark, either_join, miles):
    probes = generate_clustered_positions(1, 15, 0.05)
    points = np.concatenate([generate_clustered_positions(2, 15, 0.05), probes[:20]])
    pairs_df = join_within_radius(
        as_probes(spark, probes), PROBE, as_points(spark, points), POINT, miles
    )
    expected = np.argwhere(pairwise_distances_mi(probes, points) <= miles)
    assert set(keyed(pairs_df, "probe", "point")) == set(map(tuple, expected))


def test_radius_join_balances_dense_cluster_across_partitions(spark, monkeypatch):
    probes, points = np.random.default_rng(0).normal((40, -100), 0.01, (2, 2000, 2))

    def collect_partition_stats():
        pairs_df = join_within_radius(
            as_probes(spark, probes), PROBE, as_points(spark, points), POINT, 10
        )
        checksum = F.expr("sum(bigint(hash(probe, point)))")
        return np.array(
            pairs_df.groupBy(F.spark_partition_id())
            .agg(F.count("*"), checksum)
            .collect()
        )[:, 1:]

    broadcast_stats = collect_partition_stats()
    monkeypatch.setattr(keyed_operators, "BROADCAST_BYTES", 0)
    shuffle_stats = collect_partition_stats()
    assert shuffle_stats.sum(axis=0).tolist() == broadcast_stats.sum(axis=0).tolist()
    assert (
        shuffle_stats[:, 0].sum() == 2000**2
        and shuffle_stats[:, 0].max() <= 2 * 2000**2 / 8
    )


@pytest.mark.parametrize("crowded_points", [DENSE_CELL_THRESHOLD, 40])
def test_radius_sums_are_exact_with_and_without_dense_cell_splitting(
    spark, either_join, crowded_points
):
    probes = generate_clustered_positions(3, 30, 0.05)
    points = generate_clustered_positions(4, 400, 0.02)
    sums = {"near": RadiusSum("weight", 1), "far": RadiusSum("weight", 3)}
    result_df = sum_within_radii(
        as_probes(spark, probes),
        PROBE,
        as_points(spark, points),
        POINT,
        sums,
        crowded_points,
    )
    weights = np.arange(len(points)) % 7 + 1
    distances = pairwise_distances_mi(probes, points)
    expected = zip((distances <= 1) @ weights, (distances <= 3) @ weights, strict=True)
    assert {
        probe: (row["near"], row["far"])
        for probe, row in keyed(result_df, "probe").items()
    } == {probe: totals for probe, totals in enumerate(expected) if totals[1]}


@pytest.mark.parametrize("wanted", [1, 40])
def test_candidate_set_is_bounded_and_includes_true_nearest_neighbors(spark, wanted):
    remote_probes = np.random.default_rng(5).uniform((-90, -180), (90, 180), (40, 2))
    probes = np.concatenate([generate_clustered_positions(6, 10, 0.3), remote_probes])
    points = np.unique(generate_clustered_positions(7, 150, 0.2), axis=0)
    candidates_df = find_nearest_candidates(
        as_probes(spark, probes),
        PROBE,
        as_points(spark, points),
        POINT,
        "weight",
        wanted,
        0,
        pairs_per_probe=20,
    )
    pairs = set(keyed(candidates_df, "probe", "point"))
    for probe, distances in enumerate(pairwise_distances_mi(probes, points)):
        order = distances.argsort()
        radius = distances[order[np.searchsorted(np.cumsum(order % 7 + 1), wanted)]]
        assert {
            (probe, point) for point in np.flatnonzero(distances <= radius)
        } <= pairs
    assert len(pairs) <= 20 * len(probes)


def test_nearest_candidates_are_empty_when_total_weight_is_below_target(spark):
    candidates_df = find_nearest_candidates(
        as_probes(spark, CLUSTER_CENTERS),
        PROBE,
        as_points(spark, CLUSTER_CENTERS),
        POINT,
        "weight",
        29,
    )
    assert candidates_df.isEmpty()


@pytest.mark.parametrize("testable_pairs", [16_384, 30])
def test_clusters_match_connected_components_of_proximity_graph(spark, testable_pairs):
    # Two dense parallel lines, a few meters too far apart to link; only point-to-point distances can separate them.
    offsets = np.linspace(0, 0.004, 150)
    parallel_lines = [
        np.column_stack([20 + offsets + shift, 20 + offsets]) for shift in (0, 0.0053)
    ]
    positions = np.concatenate(
        [generate_clustered_positions(8, 120, 0.012), *parallel_lines]
    )
    clusters = {}
    for row in collect_records(
        with_clusters(as_probes(spark, positions), PROBE, 0.25, testable_pairs)
    ):
        clusters.setdefault(row["cluster"], set()).add(row["probe"])
    expected = components(
        range(len(positions)),
        np.argwhere(pairwise_distances_mi(positions, positions) <= 0.25).tolist(),
    )
    assert set(map(frozenset, clusters.values())) == expected
    assert sum(len(members) == 150 for members in expected) == 2


def test_joins_points_to_bounding_boxes_of_varying_sizes(spark, either_join):
    rng = np.random.default_rng(9)
    points = generate_clustered_positions(10, 30, 0.5)
    corners = points[rng.integers(len(points), size=300)]
    sizes = 10 ** rng.uniform(-4, 3.5, (300, 2))
    low = np.concatenate([corners, corners - sizes])
    high = np.concatenate([corners + sizes, corners])
    high[0], high[1], low[2] = np.nan, np.inf, high[2] + 1
    boxes = pa.table(
        [np.arange(600), *low.T, *high.T], ["box", "south", "west", "north", "east"]
    )
    joined_df = join_points_to_boxes(
        as_probes(spark, points), PROBE, spark.createDataFrame(boxes)
    )
    is_inside = ((low <= points[:, None]) & (points[:, None] <= high)).all(axis=2)
    assert set(keyed(joined_df, "probe", "box")) == set(
        map(tuple, np.argwhere(is_inside))
    )


def test_equal_area_projection_matches_published_extent_and_round_trips(spark):
    latitudes_df = spark.range(-899, 901).selectExpr("id / 10 AS lat", "180D AS lon")
    projected_df = latitudes_df.withColumns(
        {"x": equal_area_x("lon"), "y": equal_area_y("lat")}
    )
    rows = keyed(projected_df.withColumn("back", equal_area_lat("y")), "lat")
    assert (rows[90]["x"], rows[90]["y"]) == pytest.approx(
        (17367530.445, 7342230.136), abs=1e-3
    )
    assert max(abs(row["back"] - lat) for lat, row in rows.items() if lat < 90) < 1e-10


def test_utm_matches_known_coordinates(spark):
    points_df = as_probes(spark, np.array([(0.0, 0.0), (45.0, 3.0), (-45.0, -177.0)]))
    rows = collect_records(
        with_utm(points_df.withColumn("crs", utm_crs(PROBE)), PROBE, "crs")
    )
    assert [row["crs"] for row in rows] == ["EPSG:32631", "EPSG:32631", "EPSG:32701"]
    assert [row["easting"] for row in rows] == pytest.approx(
        [166021.443, 500000, 500000], abs=1e-3
    )
    assert [row["northing"] for row in rows] == pytest.approx(
        [0, 4982950.400, 5017049.600], abs=1e-3
    )


def test_utm_round_trips_in_native_and_adjacent_zones(spark):
    points_df = as_probes(
        spark, np.random.default_rng(11).uniform((-80, -180), (84, 180), (2000, 2))
    )
    shifted_df = points_df.selectExpr(
        "*", "pmod(lon + 180 + probe % 2 * 3, 360) - 180 AS zone_lon"
    )
    projected_df = with_utm(
        shifted_df.withColumn("crs", utm_crs(LatLonColumns("lat", "zone_lon"))),
        PROBE,
        "crs",
    )
    for row in collect_records(with_lat_lon(projected_df, "crs", POINT)):
        assert (row["point_lat"], row["point_lon"]) == pytest.approx(
            (row["lat"], row["lon"]), abs=1e-10
        )
