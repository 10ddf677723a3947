"""Tests for JSON documents, partitioned outputs, catalog ingestion and the shared checkpoint directory."""

import json
from pathlib import Path
from types import SimpleNamespace

import pytest

from acrewatt.operators.keyed import broadcast_if_small
from acrewatt.operators.tiles import filter_tiles_by_scenes
from acrewatt.plans.publishing.maps import map_cluster_tiles, map_layers
from acrewatt.plans.scenes.catalog import run_asset_links, run_catalog_ingest
from acrewatt.plans.scenes.rasters import raster_overviews
from acrewatt.sources.documents import (
    read_json_rows,
    write_json_array,
    write_json_lines,
)
from acrewatt.sources.named_files import write_files
from acrewatt.sources.tables import read_table
from acrewatt.sources.workspace import (
    checkpoint,
    checkpoint_with_metrics,
    get_checkpoint_dir,
)
from tests.builders import parse_utc, tile, write_rows
from tests.support import assert_same_rows, executed_plan, keyed


@pytest.mark.parametrize("wanted", [range(0), range(250, 251), range(130, 700)])
def test_write_json_array_handles_empty_partitions(spark, tmp_path, wanted):
    df = spark.range(1000, numPartitions=12).filter(
        f"id >= {wanted.start} AND id < {wanted.stop}"
    )
    write_json_array(df, str(tmp_path / "rows.json"))
    assert json.loads((tmp_path / "rows.json").read_text()) == [
        {"id": row_id} for row_id in wanted
    ]
    assert_same_rows(
        read_json_rows(spark, str(tmp_path / "rows.json"), "id bigint"), df
    )


@pytest.mark.parametrize("value", ["NaN", "-Infinity"])
def test_non_finite_value_fails_json_write_and_preserves_existing_file(
    spark, tmp_path, value
):
    (tmp_path / "rows.json").write_text("[]")
    df = spark.range(3).selectExpr(f"if(id = 2, double('{value}'), id) AS reported_mw")
    with pytest.raises(Exception, match="reported_mw is not finite"):
        write_json_array(df, str(tmp_path / "rows.json"))
    assert [(path.name, path.read_text()) for path in tmp_path.iterdir()] == [
        ("rows.json", "[]")
    ]
    with pytest.raises(Exception, match="reported_mw is not finite"):
        write_json_lines(df, str(tmp_path / "lines"))


@pytest.mark.parametrize(
    ("query", "partitions"),
    [
        (
            map_layers,
            {f"status_group={name}" for name in ("emerging", "operating", "other")},
        ),
        (map_cluster_tiles, {f"zoom={zoom}" for zoom in range(3, 20)}),
        (raster_overviews, {f"factor={factor}" for factor in (2, 4, 8)}),
    ],
)
def test_output_is_partitioned_by_level_or_layer(
    spark, odd_data, tmp_path, query, partitions
):
    query(spark, odd_data, str(tmp_path / "out"))
    assert {
        path.name for path in (tmp_path / "out").iterdir() if path.is_dir()
    } == partitions


def test_query_does_not_overwrite_existing_output_directory(spark, odd_data, tmp_path):
    (tmp_path / "notes.txt").write_text("mine")
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        map_layers(spark, odd_data, str(tmp_path))
    assert (tmp_path / "notes.txt").exists()


def test_catalog_items_are_partitioned_by_month_or_quarantined_with_a_reason(
    spark, tmp_path
):
    # Synthetic items; the last line is intentionally truncated.
    valid_item = {
        "id": "good",
        "bbox": [1, 2, 3, 4],
        "properties": {"datetime": "2018-01-31T23:59:59.999999Z"},
    }
    items = [
        valid_item,
        valid_item,
        {**valid_item, "id": "flipped", "bbox": [3, 2, 1, 4]},
        {"id": "undated", "properties": {}},
    ]
    (tmp_path / "items.json").write_text(
        "\n".join([*map(json.dumps, items), '{"id": "cut'])
    )
    paths = (str(tmp_path / name) for name in ("items.json", "scenes", "quarantine"))
    scenes = keyed(run_catalog_ingest(spark, *paths), "outcome")
    assert {outcome: row["scene_id"] for outcome, row in scenes.items()} == {
        "loaded": "good",
        "bad_box": "flipped",
        "no_time": "undated",
        "unreadable": None,
    }
    assert scenes["loaded"]["acquired_at"] == parse_utc("2018-01-31T23:59:59.999999")
    assert (
        spark.read.parquet(str(tmp_path / "scenes" / "acquired_month=2018-01")).count()
        == 1
    )
    assert spark.read.parquet(str(tmp_path / "quarantine")).count() == 3


def test_supports_assets_keyed_by_band(spark, tmp_path):
    # Synthetic item with extra fields and an unusual band name.
    assets = {
        "B04": {"href": "r", "roles": ["data"]},
        "B03": {"title": "no link"},
        "b.04 x": {"href": "x"},
    }
    (tmp_path / "items.json").write_text(
        json.dumps({"id": "keyed", "stac_version": "1.1.0", "assets": assets})
    )
    tiles_path = write_rows(
        tmp_path / "tiles.parquet", "scene_tiles", [tile("keyed", "B02", 0, 0, [])]
    )
    links = keyed(
        run_asset_links(
            spark, str(tmp_path / "items.json"), tiles_path, str(tmp_path / "links")
        ),
        "band",
    )
    actual = {band: (row["href"], row["fetched"]) for band, row in links.items()}
    assert actual == {
        "B04": ("r", False),
        "B03": (None, False),
        "B02": (None, True),
        "b.04 x": ("x", False),
    }
    assert not any(row["true_color_linked"] for row in links.values())


def test_failed_task_leaves_no_partial_files(spark, tmp_path):
    def render(id):
        return {f"{id}.txt" if id < 3 else "../escape.txt": b"whole"}

    with pytest.raises(Exception, match="not a plain file name"):
        write_files(spark.range(4, numPartitions=1), str(tmp_path / "out"), render)
    assert {path.name: path.read_bytes() for path in tmp_path.rglob("*.*")} == {
        f"{n}.txt": b"whole" for n in range(3)
    }


def test_small_scene_filter_is_pushed_down_to_tile_scan(spark, odd_data):
    scenes_with_metrics = checkpoint_with_metrics(
        spark.sql("VALUES 'first', 'roofed' AS scenes(scene_id)")
    )
    plan = executed_plan(
        filter_tiles_by_scenes(
            read_table(spark, odd_data, "scene_tiles"), *scenes_with_metrics
        )
    )
    assert "PushedFilters: [In(scene_id, [first,roofed])]" in plan


def test_broadcast_size_estimate_includes_long_strings_and_nested_arrays(spark):
    for payload_expr in (
        "repeat('x', 30000)",
        "array(array_repeat(struct(id, id), 2000), NULL)",
        "'small'",
    ):
        joined_df = spark.range(10).join(
            broadcast_if_small(
                spark.range(1000).selectExpr("id", f"{payload_expr} AS bulk")
            ),
            "id",
        )
        assert ("Broadcast" in executed_plan(joined_df)) == (payload_expr == "'small'")


def test_checkpoint_writes_to_configured_directory(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_checkpoints = set(checkpoint_dir.glob("*/rdd-*"))
    checkpointed_df = checkpoint(spark.range(5))
    assert (
        set(checkpoint_dir.glob("*/rdd-*")) - existing_checkpoints
        and checkpointed_df.count() == 5
    )


def test_cluster_session_requires_checkpoint_directory():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(cluster_session)
