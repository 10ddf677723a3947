"""Tests that merges into stored tables handle out-of-order input, replays and interrupted writes."""

import pytest
from pyspark.sql import functions as F

from acrewatt.plans.census.population import load_neighbours
from acrewatt.plans.history.current import CurrentFacilities
from acrewatt.plans.history.exports import entries, list_export_times, filter_by_export
from acrewatt.plans.history.republishing import publish_version, read_version_log
from acrewatt.plans.history.spells import StatusHistory
from acrewatt.plans.inventory.cleaning import clean, load_facilities
from acrewatt.plans.proximity.incremental import LocationScoreCache
from acrewatt.plans.scenes.catalog import upsert_scenes
from acrewatt.sources.change_log import ChangeLog
from acrewatt.sources.tables import read_table
from acrewatt.sources.versions import VersionedTable
from tests.support import assert_same_rows, keyed, collect_records, run_reference_sql


@pytest.fixture
def lines(spark, odd_data):
    return read_table(spark, odd_data, "facility_exports")


def test_export_merge_is_atomic_idempotent_and_order_independent(
    spark, odd_data, lines, tmp_path
):
    export_times = list_export_times(lines)
    current = CurrentFacilities(spark, str(tmp_path))
    current.merge(export_times[2], entries(filter_by_export(lines, export_times[2])))
    snapshot = current.rows().toArrow()

    failing_df = entries(filter_by_export(lines, export_times[3])).withColumn(
        "status", F.expr("string(raise_error('power cut'))")
    )
    with pytest.raises(Exception, match="power cut"):
        current.merge(export_times[3], failing_df)
    assert_same_rows(current.rows(), snapshot)

    for export_time in [*reversed(export_times), *export_times]:
        current.merge(export_time, entries(filter_by_export(lines, export_time)))
    assert_same_rows(current.rows(), run_reference_sql("facility_upsert", odd_data))


def test_status_history_ignores_replays_rejects_late_exports_and_supports_as_of(
    spark, lines, tmp_path
):
    export_times = list_export_times(lines)
    history = StatusHistory(spark, str(tmp_path))
    for export_time in (
        export_times[0],
        export_times[1],
        export_times[1],
        export_times[0],
        export_times[3],
    ):
        history.apply(export_time, entries(filter_by_export(lines, export_time)))
    with pytest.raises(ValueError, match="time order"):
        history.apply(
            export_times[2], entries(filter_by_export(lines, export_times[2]))
        )

    def get_statuses_as_of(ts):
        return [
            row.status
            for row in history.as_of(ts).filter("facility_name = 'Returning'").collect()
        ]

    assert [
        get_statuses_as_of(ts)
        for ts in (export_times[1] - 1, export_times[1], export_times[3] + 1)
    ] == [["Proposed"], [], ["Operating"]]


def test_latest_export_stays_current_and_older_versions_stay_readable(
    spark, lines, tmp_path
):
    older_time, newer_time = list_export_times(lines)[:2]
    versions = VersionedTable(spark, str(tmp_path), clean(lines).schema)
    for export_time in (newer_time, older_time, newer_time):
        publish_version(versions, export_time, filter_by_export(lines, export_time))
    assert {
        row["version_no"]: row["is_current"]
        for row in collect_records(read_version_log(versions))
    } == {1: False, 2: True}
    assert_same_rows(
        versions.latest(), clean(filter_by_export(lines, newer_time)).distinct()
    )
    assert_same_rows(
        versions.read([older_time]),
        clean(filter_by_export(lines, older_time)).distinct(),
    )


def test_scene_upsert_handles_overlapping_batches_and_partial_commits(
    spark, odd_data, tmp_path, monkeypatch
):
    scenes_df = read_table(spark, odd_data, "scenes")
    original_append = ChangeLog.append

    def commit_ledger_only(table, *args):
        if table.folder.endswith("table"):
            raise InterruptedError
        original_append(table, *args)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(ChangeLog, "append", commit_ledger_only)
        upsert_scenes(str(tmp_path), scenes_df.filter("scene_id >= 'tie-4'"))
    upsert_scenes(str(tmp_path), scenes_df.filter("scene_id BETWEEN 'n' AND 'tie-5'"))
    current_df = upsert_scenes(str(tmp_path), scenes_df.filter("scene_id < 'tie-2'"))
    assert_same_rows(current_df, run_reference_sql("scene_version_upsert", odd_data))


def test_cached_scores_are_reused_until_census_changes(spark, odd_data, tmp_path):
    facilities_df = load_facilities(spark, odd_data)
    neighbours_df = load_neighbours(spark, odd_data)
    doubled_df = neighbours_df.withColumn("population", F.expr("2 * population"))
    initial, cached, recomputed = (
        keyed(
            LocationScoreCache(str(tmp_path), census_df).score(facilities_df),
            "source_row",
        )
        for census_df in (neighbours_df, neighbours_df.repartition(3), doubled_df)
    )
    for key, row in initial.items():
        assert (
            not row["reused"]
            and cached[key] == {**row, "reused": True}
            and not recomputed[key]["reused"]
        )
        assert (
            recomputed[key]["population_within_3mi"] == 2 * row["population_within_3mi"]
        )


def test_change_log_compacts_and_ignores_duplicate_appends(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("acrewatt.sources.change_log.FOLDERS_PER_LEVEL", 3)
    log = ChangeLog(
        spark, str(tmp_path), "id bigint", lambda df: df.agg(F.sum("id").alias("id"))
    )
    for sequence_no in range(11):
        assert log.next_number() == sequence_no
        log.append(
            sequence_no, spark.range(sequence_no, sequence_no + 1, numPartitions=1)
        )
        log.append(sequence_no, spark.range(100))
    assert collect_records(log.rows()) == [{"id": 55}]
    assert set(keyed(log.changes(), "id")) == {36, 9, 10} and set(
        keyed(log.changes(before=7), "id")
    ) == {3, 12, 6}
