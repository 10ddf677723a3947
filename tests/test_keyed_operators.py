"""Tests for graph, ordering and join operators on both their small-data and large-data code paths."""

import statistics

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from acrewatt.operators.components import connected_components
from acrewatt.operators.keyed import (
    NUM_SALTS,
    first_row_per_key,
    lookup_join,
    compute_per_distinct_key,
)
from acrewatt.operators.ordering import (
    exact_median,
    compute_value_ranks,
    with_row_numbers,
)
from acrewatt.operators.regions import measure_regions
from tests.brute_force import components
from tests.support import executed_plan, keyed, collect_records, session_settings


@pytest.mark.parametrize("finishing_edges", [500_000, 40])
def test_connected_components_of_chain_star_and_random_graphs(spark, finishing_edges):
    chain_edges = [(node, node + 1) for node in range(300)]
    star_edges = [(1000, node) for node in range(1001, 1300)]
    random_edges = np.random.default_rng(1).integers(2000, 2100, (60, 2)).tolist()
    edges = [
        (a, b)
        for a, b in chain_edges + star_edges + star_edges + random_edges
        if a != b
    ]
    edges_df = spark.createDataFrame(
        pa.table(dict(zip("ab", np.array(edges).T, strict=True)))
    )
    nodes_by_component = {}
    for node, row in keyed(
        connected_components(edges_df, finishing_edges), "node"
    ).items():
        nodes_by_component.setdefault(row["component"], set()).add(node)
    assert set(map(frozenset, nodes_by_component.values())) == components(
        {node for edge in edges for node in edge}, edges
    )


@pytest.mark.parametrize("block_side", [64, 5])
def test_regions_merge_across_blocks_but_not_diagonally_or_across_rasters(
    spark, block_side
):
    pixel_coords = np.argwhere(np.random.default_rng(2).random((2, 70, 70)) < 0.57)
    pixels_df = spark.createDataFrame(
        pa.table(
            dict(zip(("raster", "pixel_row", "pixel_col"), pixel_coords.T, strict=True))
        )
    )
    regions_df = measure_regions(
        pixels_df.selectExpr("*", "pixel_col AS value"), "raster", "value", block_side
    )

    nodes = set(map(tuple, pixel_coords.tolist()))
    edges = [
        ((r, y, x), neighbor)
        for r, y, x in nodes
        for neighbor in ((r, y + 1, x), (r, y, x + 1))
        if neighbor in nodes
    ]
    expected = set()
    for region in components(nodes, edges):
        _, rows, columns = zip(*region, strict=True)
        expected.add(
            (
                *min(region),
                max(rows),
                min(columns),
                max(columns),
                len(region),
                sum(columns) / len(region),
            )
        )
    assert sorted(tuple(row.values()) for row in collect_records(regions_df)) == sorted(
        expected
    )


@pytest.mark.parametrize("rows_per_task", [200_000, 10])
def test_value_ranks_and_medians_are_exact(spark, rows_per_task):
    df = spark.range(3001).selectExpr(
        "nullif(least(id % 7, 3), 0) AS key",
        "CASE id % 3 WHEN 0 THEN id % 2 WHEN 1 THEN 5000000 + id * 7 % 1009 ELSE id * id * id * id END AS value",
    )
    groups = {}
    for row in collect_records(df):
        groups.setdefault(row["key"], []).append(row["value"])
    ranks_df = compute_value_ranks(df, ["key"], "value", rows_per_task=rows_per_task)
    for (key, value), row in keyed(ranks_df, "key", "value").items():
        values = np.array(groups[key])
        assert (row["below"], row["equal"]) == (
            (values < value).sum(),
            (values == value).sum(),
        )
    medians = keyed(
        ranks_df.groupBy("key").agg(exact_median("value").alias("median")), "key"
    )
    assert {key: row["median"] for key, row in medians.items()} == {
        k: statistics.median(v) for k, v in groups.items()
    }


@pytest.mark.parametrize("rows_per_task", [200_000, 70])
def test_row_numbers_follow_sort_order(spark, rows_per_task):
    df = spark.range(500).selectExpr("id", "id * 31 % 7 AS size")
    numbered_rows = collect_records(
        with_row_numbers(
            df, "number", F.desc("size"), "id", rows_per_task=rows_per_task
        )
    )
    assert [row["number"] for row in numbered_rows] == list(range(1, 501))
    assert [row["id"] for row in numbered_rows] == sorted(
        range(500), key=lambda row_id: (-(row_id * 31 % 7), row_id)
    )


def test_lookup_join_allows_skew_optimization_against_an_aggregate(spark):
    skewed_df = spark.range(200_000, numPartitions=8).selectExpr(
        "xxhash64(id) AS id", "if(id % 3 = 0, NULL, id) AS key"
    )
    small_partition_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "50k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "50k",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.shuffle.partitions": "50",
    }
    with session_settings(spark, small_partition_conf):
        joined_df = lookup_join(
            skewed_df, skewed_df.groupBy("key").count(), ["key"]
        ).selectExpr("max(count)", "count(count)", "max(id)")
        assert joined_df.collect()[0][:2] == (66_667, 200_000)
        assert "skew=true" in executed_plan(joined_df)


def test_hot_key_is_computed_once_per_salt(spark):
    skewed_df = spark.range(9000).selectExpr("id", "if(id % 3 = 0, -1, id) AS key")
    input_counts = []

    def double_keys(keys_df):
        input_counts.append(keys_df.count())
        return keys_df.selectExpr("*", "2 * key AS doubled")

    assert (
        compute_per_distinct_key(skewed_df, ["key"], "id", double_keys)
        .filter("doubled = 2 * key")
        .count()
        == 9000
    )
    assert input_counts == [6000 + NUM_SALTS]


def test_first_row_per_key_applies_partial_limit_before_shuffle(spark):
    first_rows_df = first_row_per_key(
        spark.range(100).selectExpr("id", "id % 2 AS key"), ["key"], "id"
    )
    assert {row.id for row in first_rows_df.collect()} == {0, 1}
    assert "row_number(), 1, Partial" in executed_plan(first_rows_df)
