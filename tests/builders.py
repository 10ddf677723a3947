"""Builders for small test input tables. All names, locations and URLs are synthetic."""

import struct
from datetime import datetime
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from acrewatt.sources.tables import INVENTORY_COLUMNS, table_path

MILES_PER_DEGREE = 3958.8 * np.pi / 180

_TEXT = pa.string()
_INT = pa.int32()
_LONG = pa.int64()
_DOUBLE = pa.float64()
_TIME = pa.timestamp("us", "UTC")
_INVENTORY_FIELDS = dict.fromkeys(INVENTORY_COLUMNS, _TEXT)
FIELDS = {
    "facilities": {"source_row": _LONG, **_INVENTORY_FIELDS, "notes": _TEXT},
    "facility_exports": {
        "export_row": _LONG,
        "exported_at": _TIME,
        "received_at": _TIME,
        **_INVENTORY_FIELDS,
    },
    "census_blocks": {
        "block_geoid": _TEXT,
        "statefp": _TEXT,
        "p0010001": _LONG,
        "intptlat": _DOUBLE,
        "intptlon": _DOUBLE,
    },
    "block_groups": {
        "geoid": _TEXT,
        "statefp": _TEXT,
        "aland": _LONG,
        "awater": _LONG,
        "geometry": pa.binary(),
    },
    "scenes": {
        **dict.fromkeys(("scene_id", "product", "grid_code"), _TEXT),
        "acquired_at": _TIME,
        "published_at": _TIME,
        "cloud_cover": _DOUBLE,
        "bbox": pa.struct(dict.fromkeys(("minx", "miny", "maxx", "maxy"), _DOUBLE)),
        "crs": _TEXT,
        **dict.fromkeys(("origin_x", "origin_y", "pixel_m"), _DOUBLE),
        "width": _INT,
        "height": _INT,
        "assets": pa.list_(pa.struct({"band": _TEXT, "href": _TEXT})),
    },
    "scene_tiles": {
        "scene_id": _TEXT,
        "band": _TEXT,
        "tile_row": _INT,
        "tile_col": _INT,
        "fetched_at": _TIME,
        "dn": pa.list_(_INT),
    },
    "state_codes": dict.fromkeys(("statefp", "state", "state_name"), _TEXT),
}


def write_rows(path: Path | str, table_name: str, rows: list[dict]) -> str:
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, pa.schema(FIELDS[table_name])), path)
    return str(path)


def write_tables(
    data_dir: Path, on_top_of: str | None = None, **tables: list[dict]
) -> str:
    """Write every table to `data_dir`, appending the given rows to those in the `on_top_of` directory if set.

    Tables with no rows from either source are written empty.
    """
    for name in FIELDS:
        base_rows = read_rows(on_top_of, name) if on_top_of else []
        write_rows(
            table_path(str(data_dir), name), name, base_rows + tables.get(name, [])
        )
    return str(data_dir)


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(table_path(data_dir, table_name)).to_pylist()


def parse_utc(text: str | None) -> datetime | None:
    """Parse an ISO date or timestamp as UTC."""
    return text and datetime.fromisoformat(f"{text}{'' if 'T' in text else 'T00:00'}Z")


def _inventory_record(lat: object, long: object, overrides: dict) -> dict:
    record = {
        "facility_name": "Plant",
        "state": "ZZ",
        "status": "Proposed",
        "lat": lat,
        "long": long,
        **overrides,
    }
    return {
        name: None if value is None else str(value) for name, value in record.items()
    }


def facility(
    row: int, lat: object = 10.0, long: object = 20.0, **overrides: object
) -> dict:
    return {"source_row": row, **_inventory_record(lat, long, overrides)}


def export_record(
    row: int,
    exported: str,
    name: str | None,
    received: str | None = None,
    **overrides: object,
) -> dict:
    timestamps = {
        "exported_at": parse_utc(exported),
        "received_at": parse_utc(received or exported),
    }
    return {
        "export_row": row,
        **timestamps,
        **_inventory_record(10.0, 20.0, {"facility_name": name, **overrides}),
    }


def block(
    geoid: str,
    number: int,
    population: int | None,
    lat: float | None = None,
    lon: float | None = None,
) -> dict:
    block_geoid = f"{geoid}{number:03}"
    return {
        "block_geoid": block_geoid,
        "statefp": geoid[:2],
        "p0010001": population,
        "intptlat": lat,
        "intptlon": lon,
    }


def group(geoid: str, geometry: bytes | None, aland: int = 1_000_000) -> dict:
    return {
        "geoid": geoid,
        "statefp": geoid[:2],
        "aland": aland,
        "awater": 0,
        "geometry": geometry,
    }


def rectangle(
    west: float, south: float, east: float, north: float
) -> list[tuple[float, float]]:
    return [(west, south), (east, south), (east, north), (west, north), (west, south)]


def polygon(*rings: list[tuple[float, float]], order: str = "<") -> bytes:
    packed_rings = (
        struct.pack(f"{order}I{2 * len(ring)}d", len(ring), *np.ravel(ring))
        for ring in rings
    )
    return struct.pack(f"{order}BII", order == "<", 3, len(rings)) + b"".join(
        packed_rings
    )


def multi_polygon(*polygons: bytes, order: str = "<") -> bytes:
    return struct.pack(f"{order}BII", order == "<", 6, len(polygons)) + b"".join(
        polygons
    )


def central_meridian(zone: int) -> int:
    return 6 * zone - 183


def site(row: int, zone: int, acres: object = 1000, **overrides: object) -> dict:
    """Build an imagery-eligible facility a few metres from where a UTM zone's central meridian meets the equator."""
    defaults = {
        "facility_name": f"Site {row}",
        "status": "Operating",
        "location_confidence": "High",
    }
    return facility(
        row,
        0.0001,
        central_meridian(zone) + 0.0001,
        property_size_acres=acres,
        **{**defaults, **overrides},
    )


def scene(
    scene_id: str,
    zone: int,
    acquired: str | None = "2018-01-01",
    cloud: float | None = 1.0,
    **overrides,
) -> dict:
    """Build a 50 x 45 pixel scene at 100 m resolution that covers the `site` in the same UTM zone."""
    return {
        "scene_id": scene_id,
        "product": "l2a",
        "grid_code": f"ZONE{zone}",
        "acquired_at": parse_utc(acquired),
        "published_at": parse_utc("2026-10-15"),
        "cloud_cover": cloud,
        "bbox": box(
            central_meridian(zone) - 0.02, -0.023, central_meridian(zone) + 0.02, 0.023
        ),
        "crs": f"EPSG:326{zone:02}",
        "origin_x": 497_750.0,
        "origin_y": 2_500.0,
        "pixel_m": 100.0,
        "width": 45,
        "height": 50,
        "assets": [{"band": "B04", "href": f"https://example.org/{scene_id}"}],
        **overrides,
    }


def box(*bounds: float | None) -> dict:
    return dict(zip(("minx", "miny", "maxx", "maxy"), bounds, strict=True))


def random_scene_image(seed: int) -> np.ndarray:
    """Generate a random three-band image with the dimensions of a `scene`."""
    return np.random.default_rng(seed).integers(800, 1600, (3, 50, 45))


def tile(
    scene_id: str,
    band: str,
    row: int,
    column: int,
    dn: list,
    fetched: str = "2026-10-16",
) -> dict:
    return dict(
        zip(
            FIELDS["scene_tiles"],
            (scene_id, band, row, column, parse_utc(fetched), dn),
            strict=True,
        )
    )


def split_into_tiles(
    scene_id: str, image: np.ndarray, fetched: str = "2026-10-16"
) -> list[dict]:
    """Split an image into tiles, padding with a sentinel value that must never appear in a result."""
    _, height, width = image.shape
    padded = np.pad(
        image, ((0, 0), (0, -height % 16), (0, -width % 16)), constant_values=60_000
    )
    return [
        tile(
            scene_id,
            band,
            y // 16,
            x // 16,
            pixels[y : y + 16, x : x + 16].ravel().tolist(),
            fetched,
        )
        for band, pixels in zip(("B04", "B03", "B02"), padded, strict=False)
        for y in range(0, height, 16)
        for x in range(0, width, 16)
    ]
