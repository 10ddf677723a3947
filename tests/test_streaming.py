"""Test streaming jobs with late-arriving and duplicate rows, restarts, and replayed micro-batches."""

import pytest

from acrewatt.plans.census.population import load_neighbours
from acrewatt.plans.imagery.sites import imagery_sites
from acrewatt.streaming.inventory import CleanExports, ProposalAlerts, StateCounts
from acrewatt.streaming.launch import run_stream
from acrewatt.streaming.scenes import BestScenes, MonthlyScenes, SceneReadiness
from tests.builders import (
    parse_utc,
    export_record,
    scene,
    site,
    random_scene_image,
    tile,
    split_into_tiles,
    write_rows,
    write_tables,
)
from tests.support import keyed, collect_records

APRIL, MAY = "2026-04-01", "2026-05-01"


@pytest.fixture
def deliver(tmp_path):
    """Write one file per input table, run the job, fail it just before Spark commits the batch, and restart it."""

    def write_and_run(job, *tables):
        for name, rows in zip(job.inputs, tables, strict=True):
            input_dir = tmp_path / "inbox" / name
            write_rows(
                input_dir / f"{len(list(input_dir.glob('*')))}.parquet", name, rows
            )
        original_apply = job.apply

        def apply_and_fail(batch_df, batch_id):
            original_apply(batch_df, batch_id)
            raise InterruptedError("power cut")

        job.apply = apply_and_fail
        with pytest.raises(Exception, match="power cut"):
            job.catch_up(str(tmp_path / "inbox"))
        del job.apply
        return job.catch_up(str(tmp_path / "inbox"))

    return write_and_run


def test_clean_exports_appends_rows_exactly_once_including_late_rows(
    spark, tmp_path, deliver
):
    job = CleanExports(spark, str(tmp_path / "job"))
    on_time_row = export_record(5, APRIL, "A", received="2026-04-02")
    invalid_row = export_record(6, APRIL, "B", lat="0")
    deliver(job, [on_time_row, on_time_row, invalid_row])
    clean_df = deliver(
        job,
        [on_time_row, invalid_row, export_record(1, APRIL, "C", received="2036-01-01")],
    )
    assert {
        key: row["is_late"] for key, row in keyed(clean_df, "export_row").items()
    } == {5: False, 1: True}
    (quarantined,) = collect_records(job.quarantine.rows())
    assert (quarantined["export_row"], quarantined["lat"], quarantined["reason"]) == (
        6,
        "0",
        "placeholder_coordinate",
    )


def test_state_counts_uses_latest_record_per_facility(spark, tmp_path, deliver):
    job = StateCounts(spark, str(tmp_path / "job"))
    initial_df = deliver(
        job,
        [
            export_record(20, MAY, "A", mw=5),
            export_record(21, MAY, None, status="Operating", mw=0.25),
        ],
    )
    assert set(keyed(initial_df, "status_group")) == {"emerging", "operating"}
    late_rows = [
        export_record(1, APRIL, None, status="Cancelled"),
        export_record(19, MAY, "A", status="Operating", mw=7),
    ]
    assert collect_records(deliver(job, late_rows)) == [
        {
            "state": "ZZ",
            "status_group": "operating",
            "facilities": 2,
            "reported_mw": 7.2,
        }
    ]


def test_small_batch_on_large_state_writes_only_changed_rows(spark, tmp_path, deliver):
    job = StateCounts(spark, str(tmp_path / "job"))
    deliver(
        job,
        [
            export_record(
                row_id, APRIL, f"Site {row_id}", mw=1e300 if row_id == 7 else 1
            )
            for row_id in range(3000)
        ],
    )
    (summary,) = collect_records(
        deliver(
            job,
            [
                export_record(5000, MAY, "Site 7", mw=2),
                export_record(8, APRIL, "Site 8", mw=1),
            ],
        )
    )
    assert (summary["facilities"], summary["reported_mw"]) == (3000, 3001)
    assert (job.entries.entry(1).count(), job.summary.entry(1).count()) == (1, 2)


def test_proposal_alerts_emits_only_first_qualifying_row_per_facility(
    spark, odd_data, tmp_path, deliver
):
    job = ProposalAlerts(spark, str(tmp_path / "job"), load_neighbours(spark, odd_data))
    deliver(
        job,
        [
            export_record(1, APRIL, "Moves", lat=-50),
            export_record(2, APRIL, None),
            export_record(3, APRIL, None),
        ],
    )
    second_batch = [
        export_record(4, MAY, "Moves"),
        export_record(5, MAY, None),
        export_record(6, MAY, "Old", status="Operating"),
    ]
    assert set(keyed(deliver(job, second_batch), "export_row")) == {2, 4}


def test_best_scenes_upserts_only_higher_ranked_scenes(spark, tmp_path, deliver):
    sites_df = imagery_sites(
        spark, write_tables(tmp_path / "data", facilities=[site(1, 10)])
    )
    job = BestScenes(spark, str(tmp_path / "job"), sites_df)
    deliver(job, [scene("hazy", 10, cloud=9.0), scene("recent", 10, "2026-01-01")])
    second_batch = [
        scene("crisp", 10, cloud=2.0),
        scene("dull", 10, "2026-02-01", 3.0),
        scene("far", 11, cloud=0.0),
    ]
    best_by_period = keyed(deliver(job, second_batch), "period")
    assert {period: row["scene_id"] for period, row in best_by_period.items()} == {
        "before": "crisp",
        "after": "recent",
    }
    assert set(keyed(job.best.entry(1), "scene_id")) == {"crisp"}


def test_late_scene_updates_monthly_aggregate(spark, tmp_path, deliver):
    job = MonthlyScenes(spark, str(tmp_path / "job"))
    on_time_scene = scene(
        "prompt",
        10,
        "2018-01-31T23:00",
        10.0,
        published_at=parse_utc("2018-02-07T23:00"),
    )
    deliver(job, [on_time_scene, scene("undated", 10, None)])
    (summary,) = collect_records(
        deliver(
            job,
            [
                on_time_scene,
                scene("late", 10, cloud=50.0),
                scene("unrated", 10, cloud=float("nan")),
            ],
        )
    )
    assert list(summary.values()) == [
        "l2a",
        parse_utc("2018-01-01").date(),
        3,
        1,
        2,
        30.0,
    ]


def test_scene_readiness_emits_once_after_metadata_and_all_tiles_arrive(
    spark, tmp_path, deliver
):
    job = SceneReadiness(spark, str(tmp_path / "job"))
    early_tiles = split_into_tiles("early", random_scene_image(1), "2026-01-01")
    slow_tiles = split_into_tiles(
        "slow", random_scene_image(2), "2026-10-15T00:01:30.9"
    )
    extra_tiles = [
        tile("slow", "B08", 3, 2, []),
        tile("slow", "B02", 4, 0, []),
        slow_tiles[0],
    ]
    assert deliver(
        job, [scene("slow", 10)], early_tiles + slow_tiles[:-1] + extra_tiles
    ).isEmpty()
    ready_scenes = keyed(
        deliver(job, [scene("early", 10)], slow_tiles[-1:]), "scene_id"
    )
    readiness_metrics = {
        key: (row["tiles"], row["wait_seconds"]) for key, row in ready_scenes.items()
    }
    assert (
        readiness_metrics == {"early": (36, 0), "slow": (36, 90)}
        and job.waiting.entry(1).count() == 2
    )
    assert (
        keyed(deliver(job, [scene("early", 10)], early_tiles), "scene_id")
        == ready_scenes
    )
    assert job.waiting.rows().isEmpty()


def test_run_stream_starts_jobs_by_name(spark, tmp_path):
    write_rows(
        tmp_path / "inbox" / "scenes" / "first.parquet", "scenes", [scene("only", 10)]
    )
    assert (
        run_stream(
            spark, "monthly-scenes", str(tmp_path / "inbox"), str(tmp_path / "job")
        ).count()
        == 1
    )
    with pytest.raises(ValueError, match="static table"):
        run_stream(
            spark, "best-scenes", str(tmp_path / "inbox"), str(tmp_path / "other")
        )
