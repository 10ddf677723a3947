"""End-to-end tests for the six-stage refresh pipeline: published outputs and restart behavior."""

import json
from dataclasses import replace

import numpy as np
import pytest

from acrewatt.cli import main
from acrewatt.plans.imagery.manifest import before_after_imagery
from acrewatt.plans.publishing.features import read_features
from acrewatt.plans.publishing.site import count_published, export_site_data
from acrewatt.plans.refresh import Refresh, Stage, full_refresh
from acrewatt.sources.tables import table_path
from tests.brute_force import (
    decode_png,
    decode_tiff,
    sequential_crop_search,
    stretch_to_8bit,
)
from tests.support import assert_same_rows, keyed, collect_records, run_reference_sql


@pytest.fixture(scope="module")
def refreshed(spark, mixed_data, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("refresh")
    return output_dir, keyed(
        full_refresh(spark, mixed_data, str(output_dir)), "stage_no"
    )


def read_strict_json(path):
    return json.loads(path.read_text(encoding="utf-8"), parse_constant=pytest.fail)


def test_control_totals(refreshed, mixed_data):
    output_dir, stages = refreshed
    control_queries = {
        1: ("clean_inventory", "count(mw_min)"),
        2: ("populated_groups", "sum(population)"),
        3: ("facility_proximity", "sum(population_within_3mi)"),
        4: ("imagery_candidates", "sum(floor(property_size_acres_num))"),
        6: ("clean_inventory", "count(DISTINCT state)"),
    }
    for stage_no, (query_name, total_expr) in control_queries.items():
        (expected,) = collect_records(
            run_reference_sql(
                query_name, mixed_data, f"SELECT count(*), {total_expr} FROM result"
            )
        )
        assert [
            stages[stage_no]["row_count"],
            stages[stage_no]["control_total"],
        ] == list(expected.values())
    assert (stages[5]["row_count"], stages[5]["control_total"]) == (
        9,
        len(list(output_dir.glob("imagery/**/*.tif"))),
    )
    assert read_strict_json(output_dir / "runs" / "1.json")["triggered_by"] == "manual"


def test_feature_collection_is_valid_geojson_in_inventory_order(
    spark, refreshed, mixed_data
):
    path = refreshed[0] / "site" / "facilities.geojson"
    expected = run_reference_sql(
        "facilities_geojson", mixed_data, "FROM result ORDER BY source_row"
    )
    features = [
        {
            "type": "Feature",
            "id": row.pop("source_row"),
            "geometry": {
                "type": row.pop("geometry_type"),
                "coordinates": [row.pop("lon"), row.pop("lat")],
            },
            "properties": row,
        }
        for row in collect_records(expected)
    ]
    assert read_strict_json(path) == {"type": "FeatureCollection", "features": features}
    assert_same_rows(read_features(spark, str(path)), expected)


def test_reports_are_valid_json_and_match_reference_sql(refreshed, mixed_data):
    site_dir = refreshed[0] / "site"
    expected_ranking = run_reference_sql(
        "state_summary", mixed_data, "FROM result ORDER BY state_rank"
    )
    assert read_strict_json(site_dir / "state_summary.json") == collect_records(
        expected_ranking
    )

    report = read_strict_json(site_dir / "limitations.json")
    assert list(report) == ["dataset", "census", "proximity_method", "pushback_finding"]
    metrics = {
        name: value for section in report.values() for name, value in section.items()
    }
    for (metric, label), row in keyed(
        run_reference_sql("limitations_report", mixed_data), "metric", "label"
    ).items():
        assert row["figure"] == (
            metrics[metric][label]
            if isinstance(metrics[metric], dict)
            else metrics[metric]
        )


def assert_images_match_sequential_search(imagery_dir, data_dir):
    manifest = read_strict_json(imagery_dir / "manifest.json")
    ranked_ids = run_reference_sql(
        "imagery_candidates",
        data_dir,
        "SELECT source_row FROM result ORDER BY site_rank",
    )[0].to_pylist()
    assert [site["source_row"] for site in manifest] == ranked_ids
    expected_crops = sequential_crop_search(data_dir, set(ranked_ids), 600)
    for site in manifest:
        for period in ("before", "after"):
            status, window, expected_pixels = expected_crops.get(
                (site["source_row"], period), ("no_scene_found", None, None)
            )
            assert (site[f"{period}_status"], site[f"{period}_item_id"]) == (
                status,
                window and window["scene_id"],
            )
            if window:
                preview_path = imagery_dir / site[f"{period}_preview"]
                _, actual_pixels = decode_tiff(
                    preview_path.with_suffix(".tif").read_bytes()
                )[0]
                # A few values per million are so close to .5 that floating-point error in a coordinate flips the rounding.
                assert (
                    np.abs(actual_pixels - expected_pixels).max() <= 1
                    and np.count_nonzero(actual_pixels != expected_pixels) <= 10
                )
                assert np.array_equal(
                    decode_png(preview_path.read_bytes()),
                    stretch_to_8bit(actual_pixels.astype(float)),
                )


def test_publishes_previews_and_manifest_but_not_tiff_crops(refreshed, mixed_data):
    imagery_dir = refreshed[0] / "imagery"
    published_dir = refreshed[0] / "site" / "imagery"
    assert_images_match_sequential_search(imagery_dir, mixed_data)
    source_files, published_files = (
        {
            path.relative_to(directory): path.read_bytes()
            for path in directory.rglob("*")
            if path.is_file()
        }
        for directory in (imagery_dir, published_dir)
    )
    assert published_files == {
        path: content for path, content in source_files.items() if path.suffix != ".tif"
    }


def test_full_size_imagery_for_edge_case_sites(spark, odd_data, tmp_path):
    manifest = keyed(before_after_imagery(spark, odd_data, str(tmp_path)), "source_row")
    assert_images_match_sequential_search(tmp_path, odd_data)
    sites = keyed(run_reference_sql("imagery_sites", odd_data), "source_row")
    for name in ("facility_name", "state", "slug", "lat", "lon", "buffer_m"):
        assert all(row[name] == sites[key][name] for key, row in manifest.items())


def test_standalone_export_matches_full_refresh_counts(spark, refreshed, mixed_data):
    (counts,) = collect_records(export_site_data(spark, mixed_data))
    assert [counts] == collect_records(
        count_published(spark, str(refreshed[0] / "site"))
    )
    summary_sql = """SELECT count(*) AS facilities, count(DISTINCT state) AS states,
        count(*) FILTER (is_emerging) AS emerging, count(*) FILTER (status = 'Operating') AS operating FROM result"""
    assert (
        collect_records(run_reference_sql("clean_inventory", mixed_data, summary_sql))[
            0
        ].items()
        <= counts.items()
    )
    assert (
        counts["before_previews"] + counts["after_previews"]
        == refreshed[1][5]["control_total"]
    )


def test_rerun_does_not_rewrite_outputs(spark, refreshed, mixed_data):
    output_dir, stages = refreshed
    mtimes = {
        path: path.stat().st_mtime_ns
        for path in output_dir.rglob("*")
        if path.is_file()
    }
    assert (
        keyed(
            full_refresh(spark, mixed_data, str(output_dir), triggered_by="schedule"),
            "stage_no",
        )
        == stages
    )
    assert all(path.stat().st_mtime_ns == mtime for path, mtime in mtimes.items())
    assert (
        read_strict_json(output_dir / "runs" / "2.json")["triggered_by"] == "schedule"
    )


def test_cli_republishes_over_existing_site(
    spark, refreshed, mixed_data, tmp_path, monkeypatch
):
    monkeypatch.setattr("acrewatt.cli.start_session", lambda name: spark)
    output_dir = refreshed[0]
    (tmp_path / "index.html").write_text("page")
    (tmp_path / "facilities.geojson").write_text("stale")
    input_args = [
        f"--proximity={output_dir}/facility_proximity.parquet",
        f"--imagery={output_dir}/imagery",
    ]
    with pytest.raises(FileNotFoundError):
        main(["site", *input_args, f"--site={tmp_path}", f"--blocks={tmp_path}/absent"])
    assert (tmp_path / "facilities.geojson").read_text() == "stale"
    census_args = [
        f"--blocks={table_path(mixed_data, 'census_blocks')}",
        "--census-source=Tenth count",
    ]
    main(["site", *input_args, f"--site={tmp_path}", *census_args])
    default_census = read_strict_json(output_dir / "site" / "limitations.json")[
        "census"
    ]
    assert read_strict_json(tmp_path / "limitations.json")["census"] == {
        **default_census,
        "source": "Tenth count",
    }
    assert (tmp_path / "facilities.geojson").read_bytes() == (
        output_dir / "site" / "facilities.geojson"
    ).read_bytes()
    assert {path.name for path in tmp_path.iterdir()} == {
        "index.html",
        *(path.name for path in output_dir.glob("site/*")),
    }


@pytest.fixture
def small_stages(spark, tmp_path):
    """Build four stages that concatenate text files: `a` and `b` read raw input, `c` reads both, and `d` reads `c`."""

    def make_stage(name, *inputs):
        def run():
            (tmp_path / name).write_text(
                "".join((tmp_path / source).read_text() for source in inputs)
            )

        input_paths = [str(tmp_path / source) for source in inputs]
        return Stage(
            name,
            input_paths,
            [str(tmp_path / name)],
            run,
            lambda: spark.read.text(str(tmp_path / name)),
            "0",
        )

    for name in ("raw_a", "raw_b"):
        (tmp_path / name).write_text("line\n")
    return [
        make_stage("a", "raw_a"),
        make_stage("b", "raw_b"),
        make_stage("c", "a", "b"),
        make_stage("d", "c"),
    ]


def get_completion_runs(spark, output_dir, stages):
    return [
        row["finished_in_run"]
        for row in collect_records(
            Refresh(spark, str(output_dir)).complete(stages).orderBy("stage_no")
        )
    ]


def test_stage_failure_blocks_only_downstream_stages(spark, small_stages, tmp_path):
    def fail_after_partial_write():
        (tmp_path / "a").write_text("li")
        raise InterruptedError

    with pytest.raises(InterruptedError):
        get_completion_runs(
            spark,
            tmp_path,
            [replace(small_stages[0], run=fail_after_partial_write), *small_stages[1:]],
        )
    assert not (tmp_path / "c").exists()
    assert get_completion_runs(spark, tmp_path, small_stages) == [2, 1, 2, 2]
    assert (tmp_path / "d").read_text() == "line\nline\n"


def test_stages_rerun_on_changed_input_or_corrupted_output(
    spark, small_stages, tmp_path
):
    assert get_completion_runs(spark, tmp_path, small_stages) == [1, 1, 1, 1]
    (tmp_path / "raw_b").write_text("longer line\n")
    assert get_completion_runs(spark, tmp_path, small_stages) == [1, 2, 2, 2]
    (tmp_path / "d").write_text("")
    assert get_completion_runs(spark, tmp_path, small_stages) == [1, 2, 2, 3]
