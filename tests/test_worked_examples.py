"""Check queries against hand-computed results on small synthetic data to catch errors shared with the reference SQL."""

import math
from datetime import date

import numpy as np
import pytest

from acrewatt.cli import discover_queries
from tests.builders import (
    parse_utc,
    block,
    export_record,
    facility,
    group,
    polygon,
    rectangle,
    scene,
    site,
    split_into_tiles,
    write_tables,
)

QUERIES = discover_queries()
APRIL = "2026-04-01"
MAY = "2026-05-01"
JUNE = "2026-06-01"

# One block group with 1,234 residents around (10, 20), and a distant, unpopulated one in another county.
CENSUS = {
    "block_groups": [
        group("010010000001", polygon(rectangle(19.999, 9.999, 20.001, 10.001))),
        group("010020000001", polygon(rectangle(29.9, 9.9, 30.1, 10.1))),
    ],
    "census_blocks": [block("010010000001", 1, 1000), block("010010000001", 2, 234)],
}
INVENTORY = [
    facility(
        1,
        mw="99-1,200",
        city="Elm",
        community_pushback="yes",
        petition_url="p",
        operator_name=" Acme",
    ),
    facility(
        2,
        mw=99,
        status="Operating",
        property_size_acres="1,500.0",
        operator_name="ACME",
    )
    | {"date_updated": "2026-02-30"},
    facility(
        3,
        long=30,
        mw=0,
        state="YY",
        community_pushback="Unknown",
        petition_url="q",
        operator_name="acme",
    ),
    facility(
        4,
        long=50,
        status="Cancelled",
        community_pushback="Unknown",
        date_updated="03/09/2026",
    ),
]
EXPORTS = [
    export_record(1, APRIL, "A", mw="1,000"),
    export_record(2, APRIL, "B", state="YY"),
    export_record(3, APRIL, "C"),
    export_record(4, MAY, "A", mw="1000"),
    export_record(5, MAY, "C", status="Cancelled"),
    export_record(6, JUNE, "A", mw="1000-1200", status="Operating"),
    export_record(7, JUNE, "B", state="YY", status="Operating"),
]


def striped_scene_image(brightness: int) -> np.ndarray:
    """Return a scene image whose rows alternate between 10 below and 10 above the given brightness."""
    return np.broadcast_to(
        brightness + 20 * (np.arange(50) % 2)[:, None] - 10, (3, 50, 45)
    )


@pytest.fixture(scope="module")
def result(spark, tmp_path_factory):
    default_dir = write_tables(
        tmp_path_factory.mktemp("worked"),
        facilities=INVENTORY,
        facility_exports=EXPORTS,
        **CENSUS,
    )
    return lambda name, data_dir=default_dir: {
        tuple(row.values())
        for row in QUERIES[name](spark, data_dir).toArrow().to_pylist()
    }


@pytest.fixture(scope="module")
def pictured(tmp_path_factory):
    """Write imagery tables for a 100-acre site with three scenes before and two after its brightness triples."""
    scene_dates = {
        "a": "2018-01-01",
        "b": "2018-01-11",
        "c": "2018-02-01",
        "d": "2026-01-01",
        "e": "2026-01-02",
    }
    images = {
        scene_id: striped_scene_image(1000 if scene_id < "d" else 3000).copy()
        for scene_id in scene_dates
    }
    images["c"][:, 19:21, 17:22] += 1500
    return write_tables(
        tmp_path_factory.mktemp("pictured"),
        facilities=[site(1, 10, acres=100), site(2, 11, acres=100)],
        scenes=[
            scene(scene_id, 10, scene_date)
            for scene_id, scene_date in scene_dates.items()
        ],
        scene_tiles=[
            tile
            for scene_id, image in images.items()
            for tile in split_into_tiles(scene_id, image)
        ],
    )


def test_map_popups(result):
    populated_label = "Population within 3mi: 1,234"
    unpopulated_label = "Population within 3mi: 0"
    assert result("map_popups") == {
        (
            1,
            "Plant",
            "Elm, ZZ",
            "Proposed",
            "99-1,200 MW",
            None,
            populated_label,
            "Documented community pushback",
            "p",
        ),
        (
            2,
            "Plant",
            "ZZ",
            "Operating",
            "99 MW",
            "1,500 acres",
            populated_label,
            None,
            None,
        ),
        (
            3,
            "Plant",
            "YY",
            "Proposed",
            "MW not disclosed",
            None,
            unpopulated_label,
            None,
            None,
        ),
        (
            4,
            "Plant",
            "ZZ",
            "Cancelled",
            "MW not disclosed",
            None,
            unpopulated_label,
            None,
            None,
        ),
    }


def test_facility_completeness_and_operator_portfolio(result):
    updated_date = date(2026, 3, 9)
    assert result("facility_completeness") == {
        ("ZZ", 3, 2, 1, 0, 1, 1, updated_date, updated_date, 200 / 3),
        ("YY", 1, 1, 0, 0, 0, 0, None, None, 100),
    }
    assert result("operator_portfolio") == {
        ("acme", 3, 2, 2, 1, 0, 1, 198, 1),
        (None, 1, 1, 0, 0, 1, 0, 0, None),
    }


def test_county_rollup(result):
    assert result("county_facility_rollup") == {
        ("county", "01001", 1234, 2, 1, 198, 200_000 / 1234),
        ("county", "01002", 0, 1, 1, 0, None),
        ("state", "01", 1234, 3, 2, 198, 300_000 / 1234),
        ("nation", "ALL", 1234, 3, 2, 198, 300_000 / 1234),
    }


def test_pushback_rank_statistics(result):
    """The one facility with pushback outranks the other two, which tie: Mann-Whitney U is 2 (mean 1, variance 1/2)."""
    rows = sorted(result("pushback_rank_test"))
    assert rows == [
        pytest.approx((miles, 1, 2, 1, math.sqrt(2))) for miles in (1, 3, 5, 10)
    ]


def test_duplicate_site_records_are_merged(result):
    sites = result("deduplicated_inventory")
    assert (
        len(sites) == 3
        and (
            1,
            2,
            "Plant",
            10,
            20,
            "ZZ",
            "Proposed",
            " Acme",
            1500,
            99,
            1200,
            True,
            True,
        )
        in sites
    )


def test_export_history(result):
    assert result("export_diff") == {
        (parse_utc(MAY), "B", "YY", "removed", None, 2, None),
        (parse_utc(MAY), "C", "ZZ", "changed", "status", 3, 5),
        (parse_utc(JUNE), "A", "ZZ", "changed", "mw_max,status", 4, 6),
        (parse_utc(JUNE), "B", "YY", "added", None, None, 7),
        (parse_utc(JUNE), "C", "ZZ", "removed", None, 5, None),
    }
    assert result("inventory_trend") == {
        (parse_utc(APRIL), "ZZ", 2, 2, 0, 1000, None),
        (parse_utc(MAY), "ZZ", 2, 1, 0, 1000, 0),
        (parse_utc(JUNE), "ZZ", 1, 0, 1, 0, -1),
        (parse_utc(APRIL), "YY", 1, 1, 0, 0, None),
        (parse_utc(MAY), "YY", 0, 0, 0, 0, -1),
        (parse_utc(JUNE), "YY", 1, 0, 1, 0, 1),
    }
    assert result("status_transitions") == {
        ("Proposed", "Operating", 1, 0.5, 61),
        ("Proposed", "Cancelled", 1, 0.5, 30),
    }


def test_capacity_totals_are_rounded_once(result, tmp_path):
    mw_by_state = {
        "a": [0.2500004],
        "b": [0.3499996],
        "c": [0.1, 0.15],
        "d": [0.1, 0.25],
        "e": [1e300, 1],
        "f": [None],
    }
    state_mw_pairs = [
        (state, mw) for state, values in mw_by_state.items() for mw in values
    ]
    rows = [
        facility(row_id, state=state, mw=mw)
        for row_id, (state, mw) in enumerate(state_mw_pairs)
    ]
    data_dir = write_tables(tmp_path, facilities=rows)
    totals = {row[1]: row[6] for row in result("state_summary", data_dir)}
    assert totals == {"a": 0.3, "b": 0.3, "c": 0.2, "d": 0.4, "e": 1e300, "f": 0}


def test_clear_scene_gaps_and_tile_read_plan(result, pictured):
    """The 1,600 m window and its margin span rows 15 to 33 and columns 13 to 31."""
    covered_site_row = (
        1,
        5,
        5,
        date(2018, 1, 1),
        date(2026, 1, 2),
        (date(2026, 1, 1) - date(2018, 2, 1)).days,
    )
    assert result("clear_scene_gaps", pictured) == {
        covered_site_row,
        (2, 0, 0, None, None, None),
    }
    expected_tiles = {
        (scene_id, row, column, 1, 0)
        for scene_id in "abcde"
        for row in range(3)
        for column in range(2)
    }
    assert result("tile_read_plan", pictured) == expected_tiles


def test_scene_quality_and_site_change_scores(result, pictured):
    [quality_row] = (row for row in result("scene_quality", pictured) if row[0] == "a")
    assert quality_row[1:] == pytest.approx((2250, 0, 0, 0, 10, 10, 10, False, True))
    mean_before = 1000 + 1500 * 10 / 16**2
    [change_row] = result("site_change_scores", pictured)
    assert change_row[:5] == (1, "c", "e", 800, 3600)
    assert change_row[5:] == pytest.approx(
        (3 * (3000 - mean_before), 3000 / mean_before), rel=2e-3
    )


def test_cloud_screen_and_construction_dating(result, pictured):
    assert result("crop_cloud_screen", pictured) == {
        (1, "before", "c", 1, 256, 10, 10 / 256),
        (1, "after", "e", 1, 0, 0, None),
    }
    assert result("construction_dating", pictured) == {
        (1, 5, parse_utc("2018-02-01"), parse_utc("2026-01-01"), 6000),
        (2, 0, None, None, None),
    }
