"""Tests for crop selection and the resulting image files and stored pixel data."""

import csv

import numpy as np
import pytest

from acrewatt.functions.pixels import decode_image
from acrewatt.operators.cropping import Patch, with_patches
from acrewatt.plans.imagery.crops import cross_scene_mosaic
from acrewatt.plans.imagery.dating import best_step
from acrewatt.plans.imagery.leads import construction_leads
from acrewatt.plans.imagery.manifest import (
    ManifestRun,
    all_sites_manifest,
    before_after_imagery,
)
from acrewatt.plans.imagery.pictures import crop_image_export, crop_previews
from acrewatt.plans.imagery.selection import crop_selection, load_chosen_crops
from acrewatt.plans.imagery.sites import crop_buffer_m, imagery_candidates
from acrewatt.sources.image_formats import encode_geotiff
from acrewatt.sources.tables import read_table, store
from tests import odd_rows
from tests.brute_force import (
    decode_png,
    decode_tiff,
    sequential_crop_search,
    stretch_to_8bit,
)
from tests.builders import (
    scene,
    site,
    random_scene_image,
    split_into_tiles,
    write_tables,
)
from tests.odd_rows import SEARCH_OUTCOMES, SITE_ROWS
from tests.support import (
    assert_same_rows,
    executed_plan,
    keyed,
    collect_records,
    session_settings,
    run_reference_sql,
)


@pytest.fixture(scope="module")
def expected_crops(odd_data):
    outcomes = sequential_crop_search(
        odd_data,
        set(keyed(run_reference_sql("imagery_sites", odd_data), "source_row")),
        60,
    )
    return {
        key: pixels for key, (_, _, pixels) in outcomes.items() if pixels is not None
    }


def test_crop_buffer_for_known_acreages(spark):
    acres_df = spark.sql("VALUES 3650D, 1500D, 40000D, 100D, 0D, -1D, NULL AS t(acres)")
    buffers = [row[0] for row in acres_df.select(crop_buffer_m("acres")).collect()]
    assert buffers == [3458.9798481633284, 2217.416266739288, 8000, 800, 800, 800, 800]


def test_candidates_are_written_as_single_csv_in_rank_order(spark, odd_data, tmp_path):
    imagery_candidates(spark, odd_data, str(tmp_path), top_n=3)
    assert [path.name for path in tmp_path.iterdir()] == ["imagery_candidates.csv"]
    with open(
        tmp_path / "imagery_candidates.csv", newline="", encoding="utf-8"
    ) as file:
        rows = list(csv.DictReader(file))
    assert [(row["site_rank"], row["state"]) for row in rows] == [
        ("1", ""),
        ("2", "NA"),
        ("3", "ZZ"),
    ]


def test_crop_selection_outcomes_with_broadcast_disabled(spark, odd_data, monkeypatch):
    monkeypatch.setattr("acrewatt.operators.keyed.BROADCAST_BYTES", 0)
    selected = keyed(crop_selection(spark, odd_data), "source_row", "period")
    rows = {zone: selected[SITE_ROWS + zone, "before"] for zone in SEARCH_OUTCOMES}
    assert {
        zone: (row["status"], row["scene_id"], row["attempt_no"])
        for zone, row in rows.items()
    } == SEARCH_OUTCOMES


def test_exported_images_contain_selected_pixels_and_georeferencing(
    spark, odd_data, expected_crops, tmp_path
):
    output_dir = tmp_path / "with space"
    index = keyed(
        crop_image_export(spark, odd_data, str(output_dir)), "source_row", "period"
    )
    assert index.keys() == expected_crops.keys()
    paths = keyed(spark.read.parquet(str(output_dir / "index.parquet")), "file_stem")
    image_files = {
        str(path.relative_to(output_dir))
        for path in output_dir.rglob("*.*")
        if "index.parquet" not in path.parts
    }
    assert (
        image_files
        == {row[extension] for row in paths.values() for extension in ("tif", "png")}
        and max(map(len, paths)) > 260
    )
    for key, row in index.items():
        stem = paths[row["file_stem"]]["tif"].removesuffix(".tif")
        assert stem.replace("/", "") == row["file_stem"]
        ((tags, pixels),) = decode_tiff((output_dir / f"{stem}.tif").read_bytes())
        assert np.array_equal(pixels, expected_crops[key])
        assert tags[33550] == (row["pixel_m"], row["pixel_m"], 0)
        assert tags[33922] == (0, 0, 0, row["left_x"], row["top_y"], 0)
        assert f"EPSG:{tags[34735][-1]}" == row["crs"] and tags[42113] == (b"0\0",)
        assert np.array_equal(
            decode_png((output_dir / f"{stem}.png").read_bytes()),
            stretch_to_8bit(expected_crops[key]),
        )


def test_large_geotiff_has_cloud_optimized_layout():
    image = np.random.default_rng(1).integers(0, 65536, (3, 600, 600), dtype=np.uint16)
    levels = decode_tiff(encode_geotiff(image, 32610, 0.0, 0.0, 10.0))
    assert np.array_equal(levels[0][1], image)
    assert [(tags[254], pixels.shape[1]) for tags, pixels in levels] == [
        ((0,), 600),
        ((1,), 300),
        ((1,), 150),
    ]
    offsets = [tags["directory"] for tags, _ in levels] + [
        offset for tags, _ in reversed(levels) for offset in tags[324]
    ]
    assert offsets == sorted(offsets)


def test_previews_are_stored_as_interleaved_rgb_bytes(
    spark, odd_data, expected_crops, tmp_path
):
    crop_previews(spark, odd_data, f"{tmp_path}/out")
    previews = keyed(spark.read.parquet(f"{tmp_path}/out"), "source_row", "period")
    for key, pixels in expected_crops.items():
        assert (
            previews[key]["rgb"]
            == stretch_to_8bit(pixels).transpose(1, 2, 0).astype(np.uint8).tobytes()
        )


def test_mosaic_records_source_scene_for_each_pixel(spark, odd_data, tmp_path):
    cross_scene_mosaic(spark, odd_data, f"{tmp_path}/out")
    mosaic = keyed(spark.read.parquet(f"{tmp_path}/out"), "source_row", "period")[
        SITE_ROWS + 13, "before"
    ]
    ranks = np.frombuffer(mosaic["source_ranks"], np.int8).reshape(60, 60)
    scenes_by_rank = dict(mosaic["scenes"])
    assert [scenes_by_rank.get(ranks[30, column]) for column in (5, 26, 35)] == [
        "small-hole",
        None,
        "half-gone",
    ]
    assert np.array_equal(decode_image(mosaic["image"]).all(axis=0), ranks > 0)


def test_mosaic_bounds_partition_size_without_shuffling_crops(
    spark, odd_data, monkeypatch
):
    stored_dfs = []

    def spy_store(mosaics_df, path):
        stored_dfs.append(mosaics_df)
        return store(mosaics_df, path)

    monkeypatch.setattr("acrewatt.plans.imagery.crops.store", spy_store)
    monkeypatch.setattr("acrewatt.operators.keyed.TASK_BYTES", 2**14, raising=False)
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "1"}):
        assert_same_rows(
            cross_scene_mosaic(spark, odd_data),
            run_reference_sql("cross_scene_mosaic", odd_data),
        )
    downstream_plan, tile_aggregation, _ = executed_plan(stored_dfs[0]).partition(
        "collect_list(struct(tile_row"
    )
    assert tile_aggregation and "Exchange" not in downstream_plan
    assert stored_dfs[0].rdd.getNumPartitions() > int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )


def test_interrupted_manifest_resumes_and_retries_only_errors(
    spark, odd_data, tmp_path, monkeypatch
):
    manifest_dir = str(tmp_path / "manifest")
    original_process = ManifestRun.process

    def process_then_interrupt(*args):
        original_process(*args)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(ManifestRun, "process", process_then_interrupt)
        all_sites_manifest(spark, odd_data, manifest_dir, sites_per_instalment=4)
    run = ManifestRun(spark, manifest_dir)
    expected = run_reference_sql("all_sites_manifest", odd_data)
    assert run.results().count() == 4 < expected.num_rows
    assert_same_rows(
        all_sites_manifest(spark, odd_data, manifest_dir, sites_per_instalment=12),
        expected,
    )

    tables = odd_rows.build_tables()
    tables["scene_tiles"] += split_into_tiles("two-bands", random_scene_image(11))
    repaired_dir = write_tables(tmp_path / "mended", **tables)
    assert_same_rows(
        all_sites_manifest(spark, repaired_dir, manifest_dir),
        run_reference_sql("all_sites_manifest", repaired_dir),
    )
    assert {
        row["source_row"] - SITE_ROWS for row in collect_records(run.progress.latest())
    } == {15, 16, 20}


def test_image_write_failure_affects_only_its_own_period(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "data",
        facilities=[site(1, 10)],
        scenes=[scene("old", 10), scene("new", 10, "2026-01-01")],
        scene_tiles=split_into_tiles("old", random_scene_image(1))
        + split_into_tiles("new", random_scene_image(2)),
    )
    (tmp_path / "out" / "ZZ_Site_1_1_before.png" / "in the way").mkdir(parents=True)
    (row,) = collect_records(
        before_after_imagery(spark, data_dir, str(tmp_path / "out"))
    )
    assert (
        row["before_status"].startswith("error: cannot write")
        and row["before_item_id"] is None
    )
    assert (row["after_status"], row["after_item_id"]) == ("ok", "new")
    assert (tmp_path / "out" / "ZZ_Site_1_1_after.png").is_file()


def test_fallback_scenes_are_fetched_only_for_unresolved_searches(
    spark, tmp_path, monkeypatch
):
    fetched_scene_ids = []

    def spy_with_patches(frames_df, *args):
        fetched_scene_ids.append(set(keyed(frames_df, "scene_id")))
        return with_patches(frames_df, *args)

    monkeypatch.setattr(
        "acrewatt.plans.imagery.selection.with_patches", spy_with_patches
    )
    scenes = [
        scene("good", 10),
        scene("spare", 10, cloud=2.0),
        scene("flat", 11),
        scene("needed", 11, cloud=2.0),
    ]
    images = {
        "good": random_scene_image(1),
        "spare": random_scene_image(2),
        "flat": np.full((3, 50, 45), 900),
        "needed": random_scene_image(3),
    }
    tiles = [
        tile
        for scene_id, image in images.items()
        for tile in split_into_tiles(scene_id, image)
    ]
    data_dir = write_tables(
        tmp_path,
        facilities=[site(1, 10), site(2, 11)],
        scenes=scenes,
        scene_tiles=tiles,
    )
    assert set(keyed(crop_selection(spark, data_dir).dropna(), "scene_id")) == {
        "good",
        "needed",
    }
    assert fetched_scene_ids == [{"good", "flat"}, {"needed"}]


def test_large_high_resolution_patch_is_pruned_to_sampled_pixels(spark, tmp_path):
    image = np.random.default_rng(1).integers(800, 1600, (3, 1600, 1600))
    image[:, :, :200] = 0
    grid = {
        "origin_x": 492_000.0,
        "origin_y": 8_000.0,
        "pixel_m": 10.0,
        "width": 1600,
        "height": 1600,
    }
    tables = {
        "facilities": [site(1, 10, acres=40_000)],
        "scenes": [scene("fine", 10, **grid)],
    }
    data_dir = write_tables(
        tmp_path, scene_tiles=split_into_tiles("fine", image), **tables
    )
    (selected,) = collect_records(load_chosen_crops(spark, data_dir))
    assert (selected["status"], selected["used_buffer_m"]) == ("ok", 4800)
    assert (
        sum(len(tile["pixels"]) for tile in selected["patch"]["tiles"])
        < 6 * (2 * 60 * 7) ** 2
        < 2 * image.size / 3
    )

    offsets = (np.arange(60) - 29.5) * 16 - 0.5
    centres = selected["patch"]["centre_row"], selected["patch"]["centre_col"]
    row_weights, column_weights = (
        np.maximum(0, 1 - np.abs((centre + offsets)[:, None] - np.arange(1600)))
        for centre in centres
    )
    assert np.array_equal(
        Patch(selected["patch"]).crop(4800, 60),
        np.floor(row_weights @ image @ column_weights.T + 0.5),
    )


def test_best_step_matches_brute_force_change_point_search():
    rng = np.random.default_rng(2)
    for series in (rng.integers(0, 6, length) for length in [4, 5, 9, 30] * 25):
        splits = (
            np.split(series, [split_idx]) for split_idx in range(2, len(series) - 1)
        )
        costs = [
            sum(np.abs(segment - np.median(segment)).sum() for segment in segments)
            for segments in splits
        ]
        assert best_step(series)[0] == 2 + np.argmin(costs)
    assert best_step(np.arange(3)) is None
