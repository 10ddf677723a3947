"""Synthetic edge-case rows for every table, each designed to expose a failure in some job."""

import struct
from itertools import product

import numpy as np

from tests.builders import (
    MILES_PER_DEGREE,
    parse_utc,
    block,
    box,
    export_record,
    facility,
    group,
    central_meridian,
    multi_polygon,
    polygon,
    rectangle,
    scene,
    site,
    random_scene_image,
    tile,
    split_into_tiles,
)

NAN = float("nan")

EDGE_CASE_TEXTS = [
    'He said "no", twice',
    '"',
    '""quoted at both ends""',
    "line\nbreak",
    "windows\r\nbreak",
    "lone\rreturn",
    "back\\slash\\",
    '\\"',
    "  padded  ",
    "\ttab",
    "#hash",
    "nul\0, quoted",
    "NA",
    "null",
    "Río 数据中心 🏭",
    "}",
    "long " * 9000,
]

# Base offset for imagery sites: source_row is this value plus the UTM zone.
SITE_ROWS = 2_000_000


def _build_facilities() -> list[dict]:
    coordinates = [
        ("0", "0"),
        ("0", None),
        ("-0.0", "20"),
        (None, "20"),
        ("", ""),
        ("NaN", "20"),
        ("Infinity", "20"),
        ("1e999", "20"),
        ("10d", "20"),
        ("0x1p3", "20"),
        ("1_0", "20"),
        ("１０", "20"),
        ("10 ", "20"),
        (" 10.01\t", "\n20.01\r\n"),
        ("+1e1", "2.e1"),
        (".5", "-.5"),
        ("170", "-160"),
        ("10", "380"),
        ("52", "180"),
        ("52", "-179.999"),
        ("89.999", "5"),
        ("90", "-120"),
        ("84", "3"),
        ("-80", "-180"),
        ("85.05", "180"),
        ("-85.06", "1"),
        ("1e6", "1e6"),
        ("30.5", "40.5"),
        ("30.25", "40.5"),
        ("30", "40"),
        ("30.1", "40.1"),
        ("30.9", "40.95"),
        ("31", "41.5"),
    ]
    capacities = [
        "960",
        "1,000",
        "99-200",
        "12–20",
        "1,200—2,400",
        "150−175",
        "40 - 60",
        "-5",
        "75-",
        "10-20-30",
        "200-99",
        " ",
        "",
        "\t",
        "TBD",
        "NaN",
        "30 MW",
        "0",
        "0.0005",
        "1.2345",
        "1e3",
        "1e-3",
        "0.25",
    ]
    acreages = [
        "1,500",
        " 250 ",
        "unknown",
        "-3",
        "0",
        "99.9999",
        "1234567.8905",
        " ",
        "NaN",
    ]
    dates = [
        "2024-02-29",
        "2026-02-29",
        "03/09/2026",
        "13/09/2026",
        "2026-3-9",
        " 2026-03-09",
        "0000-01-01",
        "soon",
    ]
    categories = [
        "HIGH",
        " medium ",
        "\thigh",
        " ",
        "very  LOW",
        "medium-HIGH",
        "élevé",
        "yes",
        " Unknown",
        "no",
    ]
    names = [
        "Oak Hub",
        "OAK-HUB!",
        "Oak Hubs",
        "Oak Hib",
        "Oka Hub",
        "Öak Hub",
        "öak Hub",
        "Oak Hu🏭",
        "!!",
        "a",
        None,
    ]
    names += [
        prefix + "q" * length + suffix
        for length in (126, 127, 128)
        for prefix in ("", "a")
        for suffix in ("", "z")
    ]
    lat_step = 0.24 / MILES_PER_DEGREE
    overrides = [
        *(
            {"lat": lat, "long": long, "status": "Operating"}
            for lat, long in coordinates
        ),
        *({"mw": text, "operator_name": " Acme"} for text in capacities),
        *(
            {"property_size_acres": text, "operator_name": "ACME ", "state": None}
            for text in acreages
        ),
        *(
            {"date_updated": text, "operator_name": " ", "state": "zz "}
            for text in dates
        ),
        *(
            {"location_confidence": text, "community_pushback": text, "status": None}
            for text in categories
        ),
        *(
            {"status": text, "state": "NA", "mw": 0.15}
            for text in ("operating", "Proposed ", "Cancelled")
        ),
        *({"facility_name": name, "lat": -20.0} for name in names),
        *({"facility_name": name, "long": 20.001} for name in names),
        *(
            {"facility_name": text, "city": text, "notes": text, "lat": -21.0}
            for text in EDGE_CASE_TEXTS
        ),
        *(
            {
                "facility_name": f"Link {n}",
                "lat": 10.0 + n * lat_step,
                "community_pushback": "Yes",
            }
            for n in range(1, 40)
        ),
    ]
    return [
        facility(1_000_000 + 3 * index, **row) for index, row in enumerate(overrides)
    ]


def _build_census() -> tuple[list[dict], list[dict]]:
    shell = rectangle(40, 30, 41, 31)
    hole = rectangle(40.25, 30.25, 40.75, 30.75)
    corners = product(19.9513 + np.arange(5) / 50, 9.9507 + np.arange(6) / 50)
    grid_cells = [
        polygon(rectangle(west, south, west + 0.02, south + 0.02))
        for west, south in corners
    ]
    geometries = [
        polygon(shell, hole, order=">"),
        polygon(rectangle(40.9, 30.8, 42, 31.2)[::-1]),
        polygon(rectangle(40.9, 30.8, 42, 31.2)[::-1]),
        multi_polygon(
            polygon(rectangle(179.97, 51.99, 180, 52.02)),
            polygon(rectangle(-180, 51.98, -179.99, 52), order=">"),
        ),
        polygon(rectangle(-179.98, 52.0, -179.9, 52.03)),
        polygon([(0, 89.9), (90, 89.9), (45, 89.99), (0, 89.9)]),
        polygon([(20, 10), (21, 10), (22, 10), (20, 10)]),
        polygon(),
        multi_polygon(),
        None,
        b"",
        b"\x07junk",
        polygon(shell)[:-3],
        struct.pack("<BIdd", 1, 1, 20.0, 10.0),
        struct.pack("<BII", 1, 6, 2**32 - 1),
        *grid_cells,
    ]
    geoids = [
        f"9{index % 2}{index % 3:03}{index:07}" for index in range(len(geometries))
    ]
    groups = [
        group(geoid, geometry)
        for geoid, geometry in zip(geoids, geometries, strict=True)
    ]
    blocks = [
        block(geoid, 1, 900 + 37 * n, 10 + n / 900, 20 - n / 700)
        for n, geoid in enumerate(geoids)
    ]
    blocks += [
        block(geoids[3], 2, 50, 52.0, 179.99),
        block(geoids[3], 3, 70, 52.0, -179.995),
    ]
    blocks += [
        block(geoids[0], 2, None, 30.1, 40.1),
        block(geoids[0], 3, 5),
        block(geoids[0], 4, 0, 30.1, 40.1),
    ]
    groups += [
        group("980000000001", polygon(hole), aland=0),
        group("980000000002", polygon(rectangle(1, 1, 2, 2))),
    ]
    blocks += [block("980000000002", 1, None), block("970000000001", 1, 12, 10.0, 20.0)]
    return blocks, groups


def _build_exports() -> list[dict]:
    export_times = [
        "2026-04-01T06:00",
        "2026-05-01T06:00",
        "2026-05-31T06:00",
        "2026-06-30T06:00",
        "2026-08-29T06:00",
    ]
    absent = object()
    status_histories = {
        "Steady": ["Proposed"] * 5,
        "Returning": ["Proposed", absent, "Proposed", "Operating", absent],
        "Wavering": ["Proposed", None, None, "Cancelled", "Proposed"],
        "Latecomer": [absent, absent, absent, absent, "Expanding"],
        None: ["Proposed", "Suspended", "Suspended", "Proposed", "Suspended"],
    }
    overrides = [
        {
            "exported": export_time,
            "name": name,
            "status": status,
            "state": name and "ZZ",
            "mw": ("1,000", "1000", "")[n % 3],
        }
        for name, statuses in status_histories.items()
        for n, (export_time, status) in enumerate(
            zip(export_times, statuses, strict=True)
        )
        if status is not absent
    ]
    overrides += [
        {"exported": export_times[1], "name": "Twice", "lat": "0"},
        {
            "exported": export_times[1],
            "name": "Twice",
            "received": "2026-09-20",
            "mw": "0.25",
        },
        {
            "exported": export_times[1],
            "name": "Twice",
            "status": "Operating",
            "received": "2026-05-02T06:00",
        },
        {
            "exported": export_times[0],
            "name": "Twice",
            "status": "Cancelled",
            "received": "2026-10-20",
            "lat": "10.02",
        },
        {"exported": "2026-07-15T00:00:00.000001", "name": "Nowhere", "long": "n/a"},
    ]
    rows = [
        export_record(5_000_000 + index, **fields)
        for index, fields in enumerate(overrides)
    ]
    return rows + rows[::4]


def _image_with_nodata(
    seed: int, rows: slice, columns: slice, bands: slice = slice(None)
) -> np.ndarray:
    image = random_scene_image(seed)
    image[bands, rows, columns] = 0
    return image


def _build_imagery() -> tuple[list[dict], list[dict], list[dict]]:
    """Build sites, scenes and tiles with one crop search scenario per UTM zone; see `SEARCH_OUTCOMES`."""
    full_slice = slice(None)
    constant_band_image = random_scene_image(1)
    constant_band_image[1] = 1001
    building_image = random_scene_image(2)
    building_image[:, 14:34, 12:18] += 2000
    building_image[:, 30:34, 12:36] += 2000
    building_image[:, 0, 0] = 65535
    scene_images = [
        (scene("first", 10, "2017-06-01"), random_scene_image(3)),
        (
            scene("second", 10, "2018-09-30T23:59:59.999999", 2.0),
            _image_with_nodata(4, slice(9), full_slice, slice(1)),
        ),
        (scene("roofed", 10, "2026-09-30T23:59:59"), building_image),
        (scene("too-late", 10, "2018-10-01", 0.0), random_scene_image(5)),
        (scene("swath-edge", 11), _image_with_nodata(6, full_slice, slice(10))),
        (scene("new-year", 11, "2025-12-31T23:00"), random_scene_image(7)),
        (scene("dead-band", 12), constant_band_image),
        (scene("next-best", 12, cloud=5.0), random_scene_image(8)),
        (scene("small-hole", 13), _image_with_nodata(9, slice(20, 30), slice(18, 28))),
        (
            scene("half-gone", 13, cloud=5.0),
            _image_with_nodata(10, full_slice, slice(23)),
        ),
        (scene("only-flat", 14), constant_band_image),
        (scene("two-bands", 15), random_scene_image(11)[:2]),
        (scene("never-reached", 15, cloud=5.0), random_scene_image(12)),
        (scene("good-first", 16), random_scene_image(13)),
        (scene("no-zone", 16, cloud=5.0, crs="EPSG:32661"), random_scene_image(14)),
        (scene("no-crs", 16, "2026-01-01", crs=None), random_scene_image(15)),
        (
            scene(
                "next-door",
                17,
                crs="EPSG:32718",
                origin_x=-171_100.0,
                origin_y=10_002_500.0,
            ),
            random_scene_image(16),
        ),
        (scene("elsewhere", 18, origin_x=0.0), random_scene_image(17)),
        (scene("blank", 18, "2026-01-01"), random_scene_image(18) * 0),
    ]
    scenes = [scene_row for scene_row, _ in scene_images]
    tiles = [
        tile_record
        for scene_row, image in scene_images
        for tile_record in split_into_tiles(scene_row["scene_id"], image)
    ]

    corrupt_tiles = split_into_tiles(
        "torn", random_scene_image(19), fetched="2020-01-01"
    )
    corrupt_tiles[4]["dn"], corrupt_tiles[5]["dn"], corrupt_tiles[16]["dn"][7] = (
        corrupt_tiles[4]["dn"][:100],
        [],
        None,
    )
    tiles += [
        *corrupt_tiles[:-1],
        tile("torn", "B08", 0, 0, [9] * 256),
        tile("torn", "B04", 99, 0, [9] * 256),
    ]
    tiles += [
        tile("first", "B02", -1, 0, [9] * 256),
        tile("withdrawn", "B04", 0, 0, [9]),
        *tiles[::5],
    ]
    tiles += [tile("infrared-only", "B08", 0, 0, [9])]

    center_lon = central_meridian(20)
    scenes += [
        scene("torn", 19),
        *(
            scene(
                f"tie-{n}",
                20,
                f"2018-01-0{1 + n % 2}",
                published_at=parse_utc(f"201{8 + n // 5}-06-01"),
            )
            for n in range(7)
        ),
        scene("cloudy", 20, cloud=40.0),
        scene("unrated", 20, cloud=None, assets=[]),
        scene("not-a-number", 20, "2018-03-01", NAN, assets=None),
        scene("undated", 20, None, bbox=None),
        scene("raw", 20, product="l1c"),
        scene("nan-box", 20, "2026-01-01", bbox=box(center_lon - 1, -1, NAN, 1)),
        scene("null-box", 20, "2026-01-02", bbox=box(None, -1, center_lon + 1, 1)),
        scene(
            "inverted",
            20,
            "2026-01-03",
            bbox=box(center_lon + 0.001, -1, center_lon - 0.001, 1),
        ),
        scene("endless", 20, "2021-01-01", bbox=box(-np.inf, -np.inf, np.inf, np.inf)),
        *scenes[::3],
    ]
    sites = [site(SITE_ROWS + zone, zone) for zone in range(12, 22)]
    sites += [
        site(SITE_ROWS + 10, 10, facility_name=None, state=None),
        site(
            SITE_ROWS + 11,
            11,
            "1,000",
            facility_name='A/B "C",\n🏭 ' + "x" * 300,
            state="NA",
        ),
        site(SITE_ROWS + 50, 10, 90_000, facility_name=None, state=None),
    ]
    return sites, scenes, tiles


# Expected (status, scene_id, attempt_no) of the `before` crop search, keyed by UTM zone.
SEARCH_OUTCOMES = {
    10: ("ok", "first", 1),
    11: ("ok", "swath-edge", 2),
    12: ("ok", "next-best", 1),
    13: ("ok_partial_nodata_48%", "half-gone", 4),
    14: ("ok", "only-flat", 1),
    15: ("error: unreadable scene", None, None),
    16: ("ok", "good-first", 1),
    17: ("ok", "next-door", 1),
    18: ("ok_partial_nodata_100%", "elsewhere", 4),
    21: ("no_scene_found", None, None),
}


def build_tables() -> dict[str, list[dict]]:
    """Return the edge-case rows keyed by table name."""
    blocks, groups = _build_census()
    sites, scenes, tiles = _build_imagery()
    return {
        "facilities": _build_facilities() + sites,
        "facility_exports": _build_exports(),
        "census_blocks": blocks,
        "block_groups": groups,
        "scenes": scenes,
        "scene_tiles": tiles,
        "state_codes": [{"statefp": "90", "state": "ZZ", "state_name": "Zedland"}],
    }
