"""Tests that approximate queries stay within their documented error bounds on every row."""

import math

import numpy as np
import pytest

from acrewatt.plans.census.population import CENTROID
from acrewatt.plans.proximity.comparisons import approx_population_quantiles
from acrewatt.plans.proximity.finer_estimates import (
    approx_block_proximity,
    areal_weighted_proximity,
)
from acrewatt.plans.proximity.operator_reach import (
    SKETCH_LG_CONFIG_K,
    approx_operator_reach,
    merge_reach_sketches,
    build_reach_sketches,
)
from acrewatt.plans.scenes.rasters import approx_stretch_limits
from tests.brute_force import pairwise_distances_mi
from tests.builders import (
    block,
    facility,
    group,
    multi_polygon,
    polygon,
    rectangle,
    write_tables,
)
from tests.support import keyed, collect_records, sample_data_dir, run_reference_sql


def assert_near_rank(value, sorted_values, quantile, tolerance):
    min_rank = max(1, math.floor((quantile - tolerance) * len(sorted_values)))
    assert (
        value
        in sorted_values[
            min_rank - 1 : math.ceil((quantile + tolerance) * len(sorted_values))
        ]
    )


def test_block_proximity_radius_error_is_within_five_percent(spark, mixed_data):
    actual = keyed(approx_block_proximity(spark, mixed_data), "source_row", "radius_mi")
    bounds = """SELECT source_row, r, sum(if(distance_mi <= 0.95 * r, p0010001, 0)) AS least,
        sum(if(distance_mi <= 1.05 * r, p0010001, 0)) AS most FROM result, (VALUES (5), (10)) t(r) GROUP BY ALL"""
    bounds = keyed(
        run_reference_sql("blocks_near_facilities", mixed_data, bounds),
        "source_row",
        "r",
    )
    assert len(actual) == 2 * run_reference_sql("clean_inventory", mixed_data).num_rows
    for key, row in actual.items():
        row_bounds = bounds.get(key, {"least": 0, "most": 0})
        assert row_bounds["least"] <= row["approx_population"] <= row_bounds["most"]


def test_population_quantile_rank_error_is_within_one_percent(spark, mixed_data):
    actual = keyed(approx_population_quantiles(spark, mixed_data), "state", "radius_mi")
    reference = """SELECT state, radius_mi, list(population ORDER BY population) AS ordered FROM result
        GROUP BY radius_mi, ROLLUP (state) HAVING state IS NOT NULL OR grouping(state) = 1"""
    reference = keyed(
        run_reference_sql("population_by_radius", mixed_data, reference),
        "state",
        "radius_mi",
    )
    assert actual.keys() == reference.keys()
    for key, row in actual.items():
        assert row["facilities"] == len(reference[key]["ordered"])
        for percentile in (10, 50, 90):
            assert_near_rank(
                row[f"p{percentile}"], reference[key]["ordered"], percentile / 100, 0.01
            )


def test_stretch_limits_match_percentiles_across_all_bands(spark, mixed_data):
    actual = keyed(approx_stretch_limits(spark, mixed_data), "grid_code")
    reference = """SELECT grid_code, list(value ORDER BY value) AS ordered
        FROM (SELECT scene_id, unnest([red, green, blue]) AS value FROM result)
        JOIN (SELECT DISTINCT scene_id, grid_code FROM scenes) USING (scene_id) WHERE value > 0 GROUP BY ALL"""
    reference = keyed(
        run_reference_sql("readable_pixels", mixed_data, reference), "grid_code"
    )
    assert actual.keys() == reference.keys()
    for key, row in actual.items():
        assert row["positive_values"] == len(reference[key]["ordered"])
        for percentile in (2, 98):
            assert_near_rank(
                row[f"p{percentile}"], reference[key]["ordered"], percentile / 100, 0
            )


def test_operator_reach_is_exact_below_sketch_capacity(spark, mixed_data):
    geoids_by_facility = {}
    for pair in collect_records(
        run_reference_sql("facility_neighbor_pairs", mixed_data)
    ):
        geoids_by_facility.setdefault(pair["source_row"], set()).add(pair["geoid"])
    operators_sql = "SELECT lower(trim(operator_name, ' ')) AS name, list(source_row) AS sites FROM result GROUP BY 1"
    expected = {
        operator["name"]: (
            len(operator["sites"]),
            len(
                set().union(
                    *(geoids_by_facility.get(row, ()) for row in operator["sites"])
                )
            ),
        )
        for operator in collect_records(
            run_reference_sql("clean_inventory", mixed_data, operators_sql)
        )
        if operator["name"]
    }
    actual = keyed(approx_operator_reach(spark, mixed_data), "operator_key")
    assert {
        name: (row["facilities"], row["approx_block_groups"])
        for name, row in actual.items()
    } == expected


def test_saturated_sketches_bound_size_and_error_and_ignore_duplicates(spark):
    neighbours_df = (
        spark.range(90_000)
        .selectExpr("string(id)", "10D", "id / 9e5")
        .toDF("geoid", *CENTROID)
    )
    sites_df = spark.range(2).selectExpr(
        "'Acme' AS operator_name", "string(id) AS state", "10D AS lat", "id / 5 AS long"
    )
    sketches_df = build_reach_sketches(sites_df, neighbours_df)
    assert all(
        len(row["sketch"]) <= 16 * 2**SKETCH_LG_CONFIG_K
        for row in collect_records(sketches_df)
    )
    (baseline,) = collect_records(merge_reach_sketches(sketches_df, "operator_key"))
    (with_duplicates,) = collect_records(
        merge_reach_sketches(
            build_reach_sketches(
                sites_df.union(sites_df), neighbours_df.repartition(3)
            ),
            "operator_key",
        )
    )
    assert (
        baseline["approx_block_groups"]
        == with_duplicates["approx_block_groups"]
        == pytest.approx(90_000, rel=0.05)
    )


def sample_population_grid(data_dir, steps):
    """Yield evenly spaced sample points and their population weights for each populated block group."""
    rings_sql = """SELECT geoid, polygon_no, list([lon, sin(radians(lat))] ORDER BY vertex_no) AS ring
        FROM result GROUP BY geoid, polygon_no, ring_no"""
    geometries = f"""SELECT geoid, list(rings) AS polygons
        FROM (SELECT geoid, list(ring) AS rings FROM ({rings_sql}) GROUP BY geoid, polygon_no) GROUP BY geoid"""
    geometries = keyed(
        run_reference_sql("block_group_vertices", data_dir, geometries), "geoid"
    )
    lattice = (
        np.arange(steps)[:, None] * (1 / steps, (5**0.5 - 1) / 2) + 0.5 / steps
    ) % 1
    for block_group in collect_records(run_reference_sql("neighbours", data_dir)):
        points, areas = [], []
        for rings in geometries[block_group["geoid"]]["polygons"]:
            bbox_min = np.concatenate(rings).min(axis=0)
            bbox_max = np.concatenate(rings).max(axis=0)
            x, y = (bbox_min + lattice * (bbox_max - bbox_min)).T
            inside = np.zeros(steps, bool)
            for (x1, y1), (x2, y2) in (
                edge for ring in rings for edge in zip(ring, ring[1:], strict=False)
            ):
                if y1 != y2:
                    inside ^= ((y1 > y) != (y2 > y)) & (
                        x < x1 + (y - y1) * (x2 - x1) / (y2 - y1)
                    )
            points.append(
                np.column_stack([np.degrees(np.arcsin(y[inside])), x[inside]])
            )
            areas.append(np.full(inside.sum(), np.prod(bbox_max - bbox_min)))
        areas = np.concatenate(areas)
        yield np.concatenate(points), block_group["population"] * areas / areas.sum()


def assert_matches_sampling(spark, data_dir, steps, share_of_cut_groups):
    actual = keyed(areal_weighted_proximity(spark, data_dir), "source_row", "radius_mi")
    facilities = collect_records(run_reference_sql("facility_proximity", data_dir))
    coordinates = np.array([(row["lat"], row["long"]) for row in facilities])
    expected, boundary_population = np.zeros((2, 2, len(facilities)))
    for points, weights in sample_population_grid(data_dir, steps):
        nearby = (
            pairwise_distances_mi(coordinates, points[:1])[:, 0]
            <= 3 + pairwise_distances_mi(points[:1], points).max()
        )
        inside = pairwise_distances_mi(coordinates[nearby], points) <= np.reshape(
            [1, 3], (2, 1, 1)
        )
        expected[:, nearby] += inside @ weights
        boundary_population[:, nearby] += (
            inside.any(axis=2) & ~inside.all(axis=2)
        ) * weights.sum()
    assert len(actual) == 2 * len(facilities)
    for (radius_idx, facility_idx), sampled in np.ndenumerate(expected):
        radius_mi = (1, 3)[radius_idx]
        row = actual[facilities[facility_idx]["source_row"], radius_mi]
        assert row["areal_population"] >= 0
        assert row["areal_population"] == pytest.approx(
            sampled,
            abs=1 + share_of_cut_groups * boundary_population[radius_idx, facility_idx],
        )
        assert (
            row["centroid_population"]
            == facilities[facility_idx][f"population_within_{radius_mi}mi"]
        )


def test_areal_population_matches_point_sampling_on_sample_data(spark):
    assert_matches_sampling(
        spark, sample_data_dir("sf0.001"), steps=20_000, share_of_cut_groups=0.002
    )


def test_areal_population_handles_holes_islands_antimeridian_and_pole(spark, tmp_path):
    geometries = [
        polygon(rectangle(10, 60, 10.3, 60.2), rectangle(10.1, 60.05, 10.2, 60.1)),
        polygon(rectangle(10, 60, 10.3, 60.2), rectangle(10.1, 60.05, 10.2, 60.1)),
        polygon([(10.14, 60.07), (10.15, 60.08), (10.16, 60.07), (10.14, 60.07)]),
        multi_polygon(
            polygon(rectangle(179.95, -40, 180, -39.95)),
            polygon(rectangle(-180, -40, -179.98, -39.95)),
        ),
        polygon(rectangle(0, 89.95, 120, 89.99)),
    ]
    coordinates = [(60.075, 10.15), (60.15, 10.15), (60, 10), (119.9, -169.9)]
    coordinates += [(-39.97, 179.99), (-40, -179.97), (90, 5), (1, 1)]
    geoids = [f"01{index:010}" for index in range(len(geometries))]
    data_dir = write_tables(
        tmp_path,
        facilities=[facility(row, *point) for row, point in enumerate(coordinates)],
        block_groups=list(map(group, geoids, geometries)),
        census_blocks=[block(geoid, 1, 50_000) for geoid in geoids],
    )
    assert_matches_sampling(spark, data_dir, steps=200_000, share_of_cut_groups=0.002)
