"""Tests that models perform well on held-out rows and that those rows do not leak into training."""

import numpy as np
import pyarrow.parquet as pq
import pytest

from acrewatt.plans.inventory.cleaning import load_facilities
from acrewatt.plans.models.construction import construction_detection
from acrewatt.plans.models.facilities import (
    cancellation_risk,
    capacity_imputation,
    capacity_outlook,
    estimate_capacity,
    pushback_model,
)
from tests.brute_force import area_under_roc
from tests.builders import (
    facility,
    read_rows,
    scene,
    site,
    random_scene_image,
    split_into_tiles,
    write_tables,
)
from tests.support import keyed, collect_records, sample_data_dir, run_reference_sql


def with_changed_test_rows(output_dir, data_dir, overrides):
    """Write a copy of the inventory and census tables with `overrides` applied to every held-out facility."""
    rows = [
        {**row, **overrides} if row["source_row"] % 5 == 0 else row
        for row in read_rows(data_dir, "facilities")
    ]
    census_tables = {
        name: read_rows(data_dir, name) for name in ("census_blocks", "block_groups")
    }
    return write_tables(output_dir, facilities=rows, **census_tables)


def column(rows, name):
    return {key: row[name] for key, row in rows.items()}


def test_capacity_imputation_beats_mean_baseline_without_target_leakage(
    spark, tmp_path
):
    data_dir = sample_data_dir("sf0.01")
    predictions = keyed(capacity_imputation(spark, data_dir), "source_row")
    assert column(predictions, "mw_min") == column(
        keyed(run_reference_sql("clean_inventory", data_dir), "source_row"), "mw_min"
    )
    train, test = (
        np.log(
            [
                (row["mw_min"], row["predicted_mw"])
                for row in predictions.values()
                if row["split"] == split
            ]
        ).T
        for split in ("train", "test")
    )
    assert np.linalg.norm(test[0] - test[1]) <= 0.85 * np.linalg.norm(
        test[0] - train[0].mean()
    )

    refit_predictions = keyed(
        capacity_imputation(
            spark, with_changed_test_rows(tmp_path, data_dir, {"mw": "9"})
        ),
        "source_row",
    )
    assert column(refit_predictions, "predicted_mw") == pytest.approx(
        column(predictions, "predicted_mw"), rel=1e-9
    )


def test_capacity_outlook_estimates_total_undisclosed_capacity(spark, tmp_path):
    rng = np.random.default_rng(1)
    acres = rng.uniform(10, 500, 4000)
    megawatts = acres / 3 * rng.lognormal(0, 0.7, acres.size)
    is_undisclosed = np.arange(acres.size) % 2 == 1
    rows = [
        facility(
            i,
            property_size_acres=acres[i],
            mw=None if is_undisclosed[i] else megawatts[i],
        )
        for i in range(acres.size)
    ]
    (outlook,) = collect_records(
        capacity_outlook(spark, write_tables(tmp_path, facilities=rows))
    )
    assert outlook["disclosed_mw"] == pytest.approx(megawatts[~is_undisclosed].sum())
    assert outlook["undisclosed_mw"] == pytest.approx(
        megawatts[is_undisclosed].sum(), rel=0.08
    )


def test_pushback_model_meets_auc_threshold_without_target_leakage(spark, tmp_path):
    data_dir = sample_data_dir("sf0.01")
    predictions = keyed(pushback_model(spark, data_dir), "source_row")
    assert area_under_roc(list(predictions.values())) >= 0.65

    overrides = {
        "community_pushback": "Yes",
        "resistance_status": "Forming",
        "notes": "opposed",
    }
    refit_predictions = keyed(
        pushback_model(spark, with_changed_test_rows(tmp_path, data_dir, overrides)),
        "source_row",
    )
    assert column(refit_predictions, "probability") == pytest.approx(
        column(predictions, "probability"), rel=1e-9
    )


def test_cancellations_are_predicted_from_the_earliest_export(spark):
    data_dir = sample_data_dir("sf0.1")
    predictions = keyed(cancellation_risk(spark, data_dir), "export_row")
    labels_sql = """SELECT a.export_row,
            CASE WHEN b.export_row IS NOT NULL THEN b.status IN ('Cancelled', 'Suspended') IS true END AS label
        FROM result a LEFT JOIN result b ON b.next_at IS NULL
            AND a.facility_name IS NOT DISTINCT FROM b.facility_name AND a.state IS NOT DISTINCT FROM b.state
        WHERE a.export_no = 1 AND a.status = 'Proposed'"""
    assert column(predictions, "label") == column(
        keyed(run_reference_sql("export_entries", data_dir, labels_sql), "export_row"),
        "label",
    )
    assert area_under_roc(list(predictions.values())) >= 0.6


def test_edge_case_rows_get_valid_predictions(spark, odd_data):
    assert all(
        0 < row["predicted_mw"] < np.inf
        for row in collect_records(capacity_imputation(spark, odd_data))
    )
    for query in (pushback_model, cancellation_risk):
        assert all(
            0 <= row["probability"] <= 1
            for row in collect_records(query(spark, odd_data))
        )


def test_models_fit_on_a_single_training_row(spark, tmp_path):
    rows = [
        facility(1, mw=40, community_pushback="Yes"),
        facility(2, property_size_acres="1e300"),
    ]
    data_dir = write_tables(tmp_path, facilities=rows)
    assert [
        row["predicted_mw"]
        for row in collect_records(capacity_imputation(spark, data_dir))
    ] == pytest.approx([40, 40])
    assert all(
        0.5 < row["probability"] <= 1
        for row in collect_records(pushback_model(spark, data_dir))
    )


def test_flags_statuses_contradicted_by_imagery(spark, tmp_path):
    mislabeled_zones, nodata_zone = {7, 20}, 33
    sites, scenes, tiles = [], [], []
    for zone in range(1, 61):
        is_built = zone % 2 == 0
        after_image = random_scene_image(100 + zone)
        after_image[:, 19:31, 16:29] += 3000 * is_built
        after_image[:, 19:31, 16:29] *= zone != nodata_zone
        sites.append(
            site(
                zone,
                zone,
                status=(
                    "Operating"
                    if is_built != (zone in mislabeled_zones)
                    else "Proposed"
                ),
            )
        )
        scenes += [
            scene(f"before-{zone}", zone),
            scene(f"after-{zone}", zone, "2026-01-01"),
        ]
        tiles += split_into_tiles(
            f"before-{zone}", random_scene_image(zone)
        ) + split_into_tiles(f"after-{zone}", after_image)
    scenes.append(scene("clearest-but-never-fetched", 4, cloud=0.0))
    data_dir = write_tables(
        tmp_path, facilities=sites, scenes=scenes, scene_tiles=tiles
    )
    predictions = keyed(construction_detection(spark, data_dir), "source_row")
    assert {
        zone for zone, row in predictions.items() if row["built_probability"] > 0.5
    } == set(range(2, 61, 2))
    assert {
        zone for zone, row in predictions.items() if row["status_doubtful"]
    } == mislabeled_zones and len(predictions) == 60

    sites[6]["status"] = "Proposed"
    corrected_dir = write_tables(
        tmp_path / "corrected", facilities=sites, scenes=scenes, scene_tiles=tiles
    )
    corrected_row = keyed(construction_detection(spark, corrected_dir), "source_row")[7]
    assert (
        corrected_row["built_probability"]
        == pytest.approx(predictions[7]["built_probability"])
        and not corrected_row["status_doubtful"]
    )


def test_construction_detection_agrees_with_site_inspections(spark):
    data_dir = sample_data_dir("sf0.1")
    inspections = (
        pq.read_table(f"{data_dir}/site_inspections.parquet")
        .sort_by("inspected_at")
        .to_pylist()
    )
    findings = {
        row["source_row"]: row["finding"]
        for row in inspections
        if row["finding"] in ("built", "vacant")
    }
    labeled_predictions = [
        {
            "split": "test",
            "label": findings[row["source_row"]] == "built",
            "probability": row["built_probability"],
        }
        for row in collect_records(construction_detection(spark, data_dir))
        if row["source_row"] in findings
    ]
    assert len(labeled_predictions) > 300 and area_under_roc(labeled_predictions) >= 0.8


def test_capacity_model_learns_per_operator_effects_and_predicts_the_same_after_reload(
    spark, tmp_path
):
    rows = [
        facility(i, operator_name=f"Firm {i % 601}", mw=10 ** (i % 601 % 2 * 2))
        for i in range(9000)
    ]
    data_dir = write_tables(tmp_path / "data", facilities=rows)
    model_dir = str(tmp_path / "model")
    predictions = keyed(capacity_imputation(spark, data_dir, model_dir), "source_row")
    assert all(
        row["predicted_mw"] > 30 if row["mw_min"] > 1 else row["predicted_mw"] < 3
        for row in predictions.values()
    )
    reloaded_predictions = keyed(
        estimate_capacity(load_facilities(spark, data_dir), model_dir), "source_row"
    )
    assert column(reloaded_predictions, "predicted_mw") == column(
        predictions, "predicted_mw"
    )


def test_held_out_outcomes_do_not_affect_cancellation_risk(spark, tmp_path):
    data_dir = sample_data_dir("sf0.01")
    predictions = keyed(cancellation_risk(spark, data_dir), "export_row")
    held_out_keys = {
        (row["facility_name"], row["state"])
        for row in predictions.values()
        if row["split"] == "test"
    }
    export_records = read_rows(data_dir, "facility_exports")
    latest_exported_at = max(record["exported_at"] for record in export_records)
    for record in export_records:
        if (
            record["exported_at"] == latest_exported_at
            and (record["facility_name"], record["state"]) in held_out_keys
        ):
            record["status"] = "Cancelled"
    refit_predictions = keyed(
        cancellation_risk(
            spark, write_tables(tmp_path, facility_exports=export_records)
        ),
        "export_row",
    )
    assert column(refit_predictions, "label") != column(predictions, "label")
    assert column(refit_predictions, "probability") == pytest.approx(
        column(predictions, "probability"), rel=1e-9
    )


def test_logs_warning_when_fit_does_not_converge(spark, odd_data, monkeypatch, caplog):
    pushback_model(spark, odd_data)
    assert "not converged" not in caplog.text
    monkeypatch.setattr("acrewatt.plans.models.learning.MOST_PASSES", 1)
    pushback_model(spark, odd_data)
    assert "not converged" in caplog.text
