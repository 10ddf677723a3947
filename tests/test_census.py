"""Tests for building the block-group table from files and reconciling it with the official total."""

import json
import logging

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from acrewatt.functions.wkb import wkb_to_polygons
from acrewatt.plans.census.hosts import facility_host_block_group
from acrewatt.plans.census.outlines import run_reprojection
from acrewatt.plans.census.population import run_population
from acrewatt.plans.census.reconciliation import census_reconciliation
from acrewatt.sources.census import read_block_counts, read_outlines
from acrewatt.sources.tables import table_path
from tests.builders import (
    facility,
    group,
    polygon,
    read_rows,
    rectangle,
    write_rows,
    write_tables,
)
from tests.support import assert_same_rows, keyed, collect_records, run_reference_sql


def test_population_combines_matching_files_into_flat_and_geometry_tables(
    spark, mixed_data, tmp_path, caplog
):
    blocks = read_rows(mixed_data, "census_blocks")
    for part in range(3):
        write_rows(
            tmp_path / "blocks" / f"part.{part}.parquet",
            "census_blocks",
            blocks[part::3],
        )
    write_rows(tmp_path / "blocks" / "backup.parquet", "census_blocks", blocks)
    geometry_path = table_path(mixed_data, "block_groups")
    output_path = str(tmp_path / "groups.parquet")
    with caplog.at_level(logging.INFO, "acrewatt"):
        run_population(
            spark,
            str(tmp_path / "blocks"),
            geometry_path,
            output_path,
            pattern="part.*.parquet",
        )

    flat_df = spark.read.parquet(str(tmp_path / "groups_flat.parquet"))
    assert_same_rows(flat_df, run_reference_sql("populated_groups", mixed_data))
    geometry_sql = (
        "SELECT result.*, geometry FROM result JOIN block_groups USING (geoid)"
    )
    assert_same_rows(
        spark.read.parquet(output_path),
        run_reference_sql("populated_groups", mixed_data, geometry_sql),
    )
    assert f"'groups': {flat_df.count()}" in caplog.text

    expected = keyed(run_reference_sql("populated_groups", mixed_data), "geoid")
    for row in collect_records(flat_df):
        for name in ("centroid_lon", "centroid_lat"):
            assert row[name] == pytest.approx(expected[row["geoid"]][name], abs=1e-10)


@pytest.mark.parametrize("folder", ["", "absent"])
def test_read_block_counts_raises_when_no_files_match(spark, tmp_path, folder):
    with pytest.raises(FileNotFoundError):
        read_block_counts(spark, str(tmp_path / folder))


@pytest.mark.parametrize("index_name", [None, "GEOID"])
def test_read_block_counts_reads_geoids_from_pandas_index(spark, tmp_path, index_name):
    counts = pd.DataFrame(
        {"P0010001": [7]}, index=pd.Index(["010010201001000"], name=index_name)
    )
    counts.to_parquet(tmp_path / "part.0.parquet")
    assert collect_records(read_block_counts(spark, str(tmp_path))) == [
        {"block_geoid": "010010201001000", "p0010001": 7}
    ]


def test_invalid_wkb_decodes_to_null_without_affecting_batch(spark):
    ring = rectangle(1, 2, 3, 4)
    blobs = [
        polygon(rectangle(0, 0, float("nan"), 1)),
        polygon(ring, order=">"),
        polygon(ring)[:20],
        polygon(ring),
    ]
    decoded_df = (
        spark.createDataFrame(pa.table({"wkb": blobs}))
        .coalesce(1)
        .select(wkb_to_polygons("wkb").alias("polygons"))
    )
    valid_polygons = [[[{"lon": lon, "lat": lat} for lon, lat in ring]]]
    assert [row["polygons"] for row in collect_records(decoded_df)] == [
        None,
        valid_polygons,
        None,
        valid_polygons,
    ]


def test_point_in_polygon_includes_boundaries_and_excludes_holes(spark, tmp_path):
    points = {
        "inside": (1.5, 1.5),
        "corner": (1, 1),
        "shore": (2, 2.5),
        "lake": (2.5, 2.5),
        "level with top": (4, 0.5),
    }
    data_dir = write_tables(
        tmp_path,
        facilities=[
            facility(row, *point, state=name)
            for row, (name, point) in enumerate(points.items())
        ],
        block_groups=[
            group("010000000001", polygon(rectangle(1, 1, 4, 4), rectangle(2, 2, 3, 3)))
        ],
    )
    matched = {
        row["state"]
        for row in collect_records(facility_host_block_group(spark, data_dir))
        if row["geoid"]
    }
    assert matched == {"inside", "corner", "shore"}


def test_total_mismatch_is_logged_and_raises_only_in_strict_mode(
    spark, odd_data, caplog
):
    total_population = sum(
        row["p0010001"] or 0 for row in read_rows(odd_data, "census_blocks")
    )
    assert keyed(
        census_reconciliation(spark, odd_data, total_population, strict=True), "statefp"
    )["ALL"]["total_ok"]
    census_reconciliation(spark, odd_data, total_population + 2)
    assert "by -2" in caplog.text
    with pytest.raises(ValueError, match="by -2"):
        census_reconciliation(spark, odd_data, total_population + 2, strict=True)


def write_geoparquet(path, geometry, **column_metadata):
    table = pq.read_table(
        write_rows(path, "block_groups", [group("010010000001", geometry)])
    )
    pq.write_table(
        table.replace_schema_metadata(
            {"geo": json.dumps({"columns": {"geometry": column_metadata}})}
        ),
        path,
    )


def test_read_outlines_uses_declared_crs_of_each_file(spark, tmp_path):
    """In EPSG:6933, the North Pole is at y = 7,342,230.136 m and the antimeridian at x = 17,367,530.445 m."""
    projected_wkb = polygon(rectangle(0, 0, 17_367_530.445, 7_342_230.137))
    geographic_wkb = polygon(rectangle(0, 0, 180, 90))
    write_geoparquet(
        tmp_path / "a b.parquet",
        projected_wkb,
        crs={"id": {"authority": "EPSG", "code": 6933}},
    )
    write_geoparquet(
        tmp_path / "c.parquet", geographic_wkb, crs='GEOGCRS["NAD83",ID["EPSG",4269]]'
    )
    write_geoparquet(tmp_path / "d.parquet", geographic_wkb)
    geometries = (
        read_outlines(spark, str(tmp_path))
        .select(wkb_to_polygons("geometry"))
        .collect()
    )
    assert [tuple(polygons[0][0][2]) for (polygons,) in geometries] == [
        pytest.approx((180, 90))
    ] * 3


@pytest.mark.parametrize(
    "crs",
    [None, {"id": {"authority": "EPSG", "code": 3857}}, {"name": "local"}, "absent"],
)
def test_unsupported_or_unknown_crs_raises_with_file_name(spark, tmp_path, crs):
    write_geoparquet(tmp_path / "in" / "good.parquet", None)
    write_geoparquet(tmp_path / "in" / "bad.parquet", None, crs=crs)
    if crs == "absent":
        write_rows(tmp_path / "in" / "bad.parquet", "block_groups", [])
    with pytest.raises(ValueError, match="bad.parquet is in"):
        run_reprojection(spark, str(tmp_path / "in"), str(tmp_path / "out"))
