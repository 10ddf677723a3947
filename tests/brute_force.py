"""Brute-force reference implementations of the library's algorithms, and decoders for its output files."""

import struct
import zlib

import numpy as np

from tests.builders import read_rows
from tests.support import keyed, collect_records, run_reference_sql


def pairwise_distances_mi(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return pairwise great-circle distances in miles between two arrays of (lat, lon)."""
    (lat1, lon1), (lat2, lon2) = (
        np.radians(left).T[:, :, None],
        np.radians(right).T[:, None, :],
    )
    haversine = (
        np.sin((lat2 - lat1) / 2) ** 2
        + np.cos(lat1) * np.cos(lat2) * np.sin((lon2 - lon1) / 2) ** 2
    )
    return 2 * 3958.8 * np.arcsin(np.sqrt(haversine.clip(0, 1)))


def components(nodes, edges) -> set[frozenset]:
    """Return the connected components of a graph."""
    component_of = {node: {node} for node in nodes}
    for src, dst in edges:
        smaller, larger = sorted((component_of[src], component_of[dst]), key=len)
        if smaller is not larger:
            larger |= smaller
            component_of.update(dict.fromkeys(smaller, larger))
    return {
        frozenset(members)
        for members in {
            id(members): members for members in component_of.values()
        }.values()
    }


def area_under_roc(
    rows: list[dict], label_col: str = "label", score_col: str = "probability"
) -> float:
    """Return test-split ROC AUC: the fraction of (positive, negative) pairs ranked correctly, ties counting half."""
    test_rows = [row for row in rows if row["split"] == "test"]
    positives, negatives = (
        [row[score_col] for row in test_rows if row[label_col] is label]
        for label in (True, False)
    )
    return float((np.sign(np.subtract.outer(positives, negatives)).mean() + 1) / 2)


def assemble_scene_image(scene: dict, tiles: list[dict]) -> np.ndarray:
    """Mosaic a scene's tiles into one image, zero-padded by one pixel on each side."""
    image = np.zeros((3, scene["height"] + 2, scene["width"] + 2))
    for tile in tiles:
        if tile["scene_id"] == scene["scene_id"] and tile["band"] in (
            "B04",
            "B03",
            "B02",
        ):
            for index, value in enumerate(tile["dn"]):
                row = 16 * tile["tile_row"] + index // 16
                column = 16 * tile["tile_col"] + index % 16
                if 0 <= row < scene["height"] and 0 <= column < scene["width"]:
                    image[4 - int(tile["band"][1:]), row + 1, column + 1] = value or 0
    return image


def crop(scene: dict, image: np.ndarray, window: dict, size: int) -> np.ndarray:
    """Resample a crop window from the full scene image using bilinear interpolation."""
    offsets_m = (np.arange(size) + 0.5) * 2 * window["used_buffer_m"] / size
    u = (window["left_x"] + offsets_m - scene["origin_x"]) / scene["pixel_m"] - 0.5
    v = (scene["origin_y"] - window["top_y"] + offsets_m) / scene["pixel_m"] - 0.5
    interpolated = np.zeros((3, size, size))
    for row in (np.floor(v), np.floor(v) + 1):
        for column in (np.floor(u), np.floor(u) + 1):
            rows = row.clip(-1, scene["height"]) + 1
            columns = column.clip(-1, scene["width"]) + 1
            values = image[:, rows.astype(int)][:, :, columns.astype(int)]
            interpolated += values * np.outer(1 - abs(v - row), 1 - abs(u - column))
    return np.floor(interpolated + 0.5)


def sequential_crop_search(data_dir: str, source_rows: set[int], size: int) -> dict:
    """Search candidates sequentially and return the last attempt's (status, window, pixels) per (site, period)."""
    scenes = keyed(run_reference_sql("catalog_scenes", data_dir), "scene_id")
    tiles = read_rows(data_dir, "scene_tiles")
    audit = keyed(run_reference_sql("scene_raster_audit", data_dir), "scene_id")
    windows = collect_records(
        run_reference_sql("crop_windows", data_dir, "FROM result ORDER BY attempt_no")
    )
    results, resolved_keys = {}, set()
    for candidate in collect_records(
        run_reference_sql(
            "scene_candidates", data_dir, "FROM result ORDER BY scene_rank"
        )
    ):
        key, scene = (candidate["source_row"], candidate["period"]), scenes[
            candidate["scene_id"]
        ]
        if key in resolved_keys or key[0] not in source_rows:
            continue
        if not audit[scene["scene_id"]]["readable"]:
            results[key] = ("error: unreadable scene", None, None)
            resolved_keys.add(key)
            continue
        for window in (
            w
            for w in windows
            if (w["source_row"], w["scene_id"]) == (key[0], scene["scene_id"])
        ):
            pixels = crop(scene, assemble_scene_image(scene, tiles), window, size)
            nodata_pct = 100 * np.count_nonzero(pixels.sum(axis=0) == 0) / size**2
            results[key] = (
                "ok" if nodata_pct < 2 else f"ok_partial_nodata_{round(nodata_pct)}%",
                window,
                pixels,
            )
            if nodata_pct < 2:
                if pixels.std(axis=(1, 2)).min() >= 5:
                    resolved_keys.add(key)
                break
    return results


def stretch_to_8bit(pixels: np.ndarray) -> np.ndarray:
    """Return a crop's 8-bit preview, contrast-stretched between the 2nd and 98th percentiles of nonzero values."""
    sorted_values = np.sort(pixels[pixels != 0])
    ranks = np.array([0.02, 0.98]) * (sorted_values.size - 1)
    low, high = (
        np.interp(ranks, np.arange(sorted_values.size), sorted_values)
        if sorted_values.size
        else (0, 3000)
    )
    return np.floor(
        255 * np.minimum(1, np.maximum(0, (pixels - low) / (high - low + 0.000001)))
    )


def decode_png(data: bytes) -> np.ndarray:
    """Decode an 8-bit RGB PNG into a (band, row, column) array. Supports only scanline filters 0 and 2."""
    assert data[:8] == b"\x89PNG\r\n\x1a\n"
    chunks, offset = {}, 8
    while offset < len(data):
        (length,) = struct.unpack_from(">I", data, offset)
        body = data[offset + 4 : offset + 8 + length]
        assert struct.unpack_from(">I", data, offset + 8 + length) == (
            zlib.crc32(body),
        )
        chunks[body[:4]], offset = body[4:], offset + 12 + length
    width, height, *format_fields = struct.unpack(">IIBBBBB", chunks[b"IHDR"])
    assert format_fields == [8, 2, 0, 0, 0] and list(chunks) == [
        b"IHDR",
        b"IDAT",
        b"IEND",
    ]
    scanlines = np.frombuffer(zlib.decompress(chunks[b"IDAT"]), np.uint8).reshape(
        height, -1
    )
    rows = [np.zeros(3 * width, np.uint8)]
    for scanline in scanlines:
        rows.append(scanline[1:] + {0: 0, 2: rows[-1]}[scanline[0]])
    return np.array(rows[1:]).reshape(height, width, 3).transpose(2, 0, 1)


def decode_tiff(data: bytes) -> list[tuple[dict, np.ndarray]]:
    """Decode a tiled, Deflate-compressed 16-bit TIFF into tags and a (band, row, column) array per image."""
    assert data[:4] == b"II*\0"
    images, (ifd_offset,) = [], struct.unpack_from("<I", data, 4)
    while ifd_offset:
        tags, (num_entries,) = {"directory": ifd_offset}, struct.unpack_from(
            "<H", data, ifd_offset
        )
        for entry_offset in range(
            ifd_offset + 2, ifd_offset + 2 + 12 * num_entries, 12
        ):
            tag, field_type, count, value_offset = struct.unpack_from(
                "<HHII", data, entry_offset
            )
            fmt = f"<{count}" + {2: "s", 3: "H", 4: "I", 12: "d"}[field_type]
            tags[tag] = struct.unpack_from(
                fmt,
                data,
                value_offset if struct.calcsize(fmt) > 4 else entry_offset + 8,
            )
        (width,), (height,), (side,) = tags[256], tags[257], tags[322]
        assert (tags[258], tags[259], tags[317]) == (
            (16, 16, 16),
            (8,),
            (2,),
        ) and side % 16 == 0
        raw = b"".join(
            zlib.decompress(data[pos : pos + size])
            for pos, size in zip(tags[324], tags[325], strict=True)
        )
        tiles = (
            np.frombuffer(raw, "<u2")
            .reshape(-1, -(-width // side), side, side, 3)
            .cumsum(axis=3, dtype=np.uint16)
        )
        bands = tiles.transpose(4, 0, 2, 1, 3).reshape(3, len(tiles) * side, -1)
        images.append((tags, bands[:, :height, :width]))
        (ifd_offset,) = struct.unpack_from(
            "<I", data, ifd_offset + 2 + 12 * num_entries
        )
    return images
