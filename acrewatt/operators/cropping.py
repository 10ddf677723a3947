"""Extract square crops from tiled rasters.

A frame is a row with a scene ID, the scene's grid (`origin_x`, `origin_y`, `pixel_m`, `width`,
`height`), a centre (`easting`, `northing`) and a half-width `buffer_m`. Spark joins each frame to only
the tiles it overlaps; the resulting patch is then resampled with array operations inside the task.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from acrewatt.functions.costly import with_expensive_columns
from acrewatt.functions.pixels import BANDS, PIXEL_DTYPE, TILE_SIZE, pack_tile
from acrewatt.operators.keyed import (
    broadcast_if_small,
    is_broadcastable,
    lookup_join,
    spread,
    total,
)
from acrewatt.operators.tiles import (
    TILE_KEY,
    pivot_colour_tiles,
    explode_tile_pixels,
    filter_tiles_by_scenes,
)
from acrewatt.sources.workspace import CheckpointMetrics, checkpoint_with_metrics

# Number of rows or columns resampled at a time, chosen so the working set fits in the CPU cache.
_STRIP = 60

# Resampling reads two source lines (rows or columns) per output line. Windows wider than the crop
# by more than this ratio are subsampled to just those lines.
_THINNING_RATIO = 4
_FULL_LINE_MASK = 2**TILE_SIZE - 1
_LINE_BITS = 1 << np.arange(TILE_SIZE)

_PACKED_TILE_BYTES = len(BANDS) * TILE_SIZE * TILE_SIZE * PIXEL_DTYPE.itemsize

# The frame centre in scene pixel coordinates.
_CENTRE_EXPRS = {
    "row": "(origin_y - northing) / pixel_m",
    "col": "(easting - origin_x) / pixel_m",
}


def crop_window_columns(buffer_col: str) -> dict[str, Column]:
    """Return columns for a frame's ground extent and pixel window, using the half-width in `buffer_col`."""
    left = f"(easting - {buffer_col})"
    top = f"(northing + {buffer_col})"
    return {
        "left_x": F.expr(left),
        "top_y": F.expr(top),
        "first_col": F.expr(f"floor(({left} - origin_x) / pixel_m)"),
        "first_row": F.expr(f"floor((origin_y - {top}) / pixel_m)"),
        "size_px": F.expr(f"2 * {buffer_col} / pixel_m"),
        "inside_scene": F.expr(
            f"""
            {left} >= origin_x AND easting + {buffer_col} <= origin_x + width * pixel_m
            AND {top} <= origin_y AND northing - {buffer_col} >= origin_y - height * pixel_m"""
        ),
    }


def _tile_range(start: str, extent: str) -> str:
    """Return SQL for the tile indices along one axis that overlap a window or its resampling margin."""
    low = f"greatest(0, double({start}) - 1)"
    high = f"least({extent} - 1, double({start}) + ceil(size_px) + 1)"
    return f"if({start} IS NOT NULL AND {low} <= {high}, sequence(int({low} / {TILE_SIZE}), int({high} / {TILE_SIZE})), array())"


def _with_tile_ranges(frames: DataFrame) -> DataFrame:
    range_exprs = {
        "tile_rows": _tile_range("first_row", "height"),
        "tile_cols": _tile_range("first_col", "width"),
    }
    windows = frames.withColumns(crop_window_columns("buffer_m"))
    ranges = with_expensive_columns(
        windows, {name: F.expr(sql) for name, sql in range_exprs.items()}
    )
    return ranges.select(*frames.columns, *range_exprs)


def _explode_tile_ranges(ranges: DataFrame) -> DataFrame:
    by_row = ranges.selectExpr("* EXCEPT (tile_rows)", "explode(tile_rows) AS tile_row")
    return by_row.selectExpr("* EXCEPT (tile_cols)", "explode(tile_cols) AS tile_col")


def explode_required_tiles(frames: DataFrame) -> DataFrame:
    """Explode each frame into one row per `tile_row` and `tile_col` required to crop it."""
    return _explode_tile_ranges(_with_tile_ranges(frames))


def _with_sampling_masks(
    ranges: DataFrame, is_wide: str, size: int, buffers_sql: str
) -> DataFrame:
    """Add `row_masks` and `col_masks`, mapping each tile index to a bitmask of the lines sampled by any crop.

    Tiles with no sampled lines are removed from the ranges. The masks are null unless the window is wide.
    """
    offset = f"((line + 0.5D) * 2 / {size} - 1) * reach / pixel_m - 0.5D"
    for axis, centre in _CENTRE_EXPRS.items():
        lower_line = f"floor(greatest(-2, least({2**31}, {centre} + ({offset}))))"
        line_pairs = f"transform(sequence(0, {size - 1}), line -> array({lower_line}, {lower_line} + 1))"
        lines = f"flatten(flatten(transform({buffers_sql}, reach -> {line_pairs})))"
        bit = f"if(line >= 0 AND line div {TILE_SIZE} = tile, shiftleft(1, int(line % {TILE_SIZE})), 0)"
        masks = f"transform(tile_{axis}s, tile -> aggregate(_lines, 0, (mask, line) -> mask | {bit}))"
        masks_by_tile = f"map_filter(map_from_arrays(tile_{axis}s, {masks}), (tile, mask) -> mask > 0)"
        masks_expr = F.expr(
            f"if({is_wide}, transform(array({lines}), _lines -> {masks_by_tile})[0], NULL)"
        )
        ranges = ranges.withColumn(f"{axis}_masks", masks_expr)
        ranges = ranges.withColumn(
            f"tile_{axis}s", F.expr(f"coalesce(map_keys({axis}_masks), tile_{axis}s)")
        )
    return ranges


def _checkpoint_ranges(
    ranges: DataFrame, **extra_metrics: Column
) -> tuple[DataFrame, CheckpointMetrics]:
    return checkpoint_with_metrics(
        ranges,
        tiles=total("bigint(size(tile_rows)) * size(tile_cols)"),
        **extra_metrics,
    )


def _join_required_tiles(
    required: DataFrame,
    ranges: DataFrame,
    metrics: CheckpointMetrics,
    tiles: DataFrame,
    *cols: Column | str,
) -> DataFrame:
    """Inner-join the required tile keys to the colour tiles, selecting `cols` from each tile.

    Pixels dominate the data volume, so unneeded tiles are filtered at the scan: by tile key if the
    required keys are small enough to broadcast, and otherwise by scene.
    """
    tile_keys = required.select(*TILE_KEY)
    required_bytes = metrics.tiles * metrics.bytes // max(metrics.rows, 1)
    if is_broadcastable(required_bytes):
        matched_tiles = pivot_colour_tiles(
            tiles.join(F.broadcast(tile_keys), list(TILE_KEY), "semi")
        )
    else:
        scene_tiles = pivot_colour_tiles(filter_tiles_by_scenes(tiles, ranges, metrics))
        matched_tiles = scene_tiles.join(
            tile_keys.distinct().hint("merge"), list(TILE_KEY), "semi"
        )
    return lookup_join(
        matched_tiles.select(*TILE_KEY, *cols),
        broadcast_if_small(required, required_bytes),
        TILE_KEY,
        "inner",
    )


def join_frame_tiles(frames: DataFrame, tiles: DataFrame) -> DataFrame:
    """Return one row per frame and overlapping fetched tile, with the tile's `red`, `green` and `blue` arrays."""
    ranges, metrics = _checkpoint_ranges(_with_tile_ranges(frames))
    return _join_required_tiles(
        _explode_tile_ranges(ranges), ranges, metrics, tiles, *BANDS
    )


def explode_frame_pixels(
    frame_tiles: DataFrame,
    keys: Sequence[str],
    array_cols: Sequence[str] = tuple(BANDS),
) -> DataFrame:
    """Explode `join_frame_tiles` output into the source pixels whose centres lie in the frame, edges included."""
    frame_cols = (
        "origin_x",
        "origin_y",
        "pixel_m",
        "width",
        "height",
        "easting",
        "northing",
        "buffer_m",
    )
    is_inside = """pixel_row < height AND pixel_col < width
        AND abs(origin_x + (pixel_col + 0.5D) * pixel_m - easting) <= buffer_m
        AND abs(origin_y - (pixel_row + 0.5D) * pixel_m - northing) <= buffer_m"""
    return (
        explode_tile_pixels(frame_tiles, [*keys, *frame_cols], array_cols)
        .filter(is_inside)
        .drop(*frame_cols)
    )


def with_patches(
    frames: DataFrame,
    tiles: DataFrame,
    partition_cols: Sequence[str],
    size: int,
    buffers_sql: str = "array(buffer_m)",
) -> DataFrame:
    """Add a `patch` column to each distinct frame, from which `Patch` extracts `size` x `size` pixel crops.

    `buffers_sql` is a SQL array of the half-widths that may be cropped, up to `buffer_m`. Windows much wider
    than the crop keep only the rows and columns those crops sample, so patch size is bounded by crop size
    regardless of source resolution. Frames with equal `partition_cols` are co-located in one partition,
    so they can be compared before the next shuffle.
    """
    is_wide = f"2 * buffer_m / pixel_m > {_THINNING_RATIO * size}"
    ranges, metrics = _checkpoint_ranges(
        _with_tile_ranges(frames), wide=F.expr(f"count_if({is_wide})")
    )
    if metrics.wide:
        ranges, metrics = _checkpoint_ranges(
            _with_sampling_masks(ranges, is_wide, size, buffers_sql)
        )
        masks = (
            f"coalesce({axis}_masks[tile_{axis}], {_FULL_LINE_MASK}) AS {axis}_mask"
            for axis in _CENTRE_EXPRS
        )
        required = _explode_tile_ranges(ranges).selectExpr(
            "* EXCEPT (row_masks, col_masks)", *masks
        )
        sampling_cols = {
            "pixels": F.arrow_udf(_subsample_tiles, "binary")(
                "pixels", "row_mask", "col_mask"
            )
        }
    else:
        required = _explode_tile_ranges(ranges)
        sampling_cols = {
            f"{axis}_mask": F.lit(_FULL_LINE_MASK) for axis in _CENTRE_EXPRS
        }
    frame_tiles = _join_required_tiles(
        required, ranges, metrics, tiles, pack_tile().alias("pixels")
    ).withColumns(sampling_cols)
    all_frames = frame_tiles.unionByName(
        ranges.select(*frames.columns), allowMissingColumns=True
    )
    tiles_sql = "collect_list(struct(tile_row, tile_col, row_mask, col_mask, pixels)) FILTER (WHERE pixels IS NOT NULL)"
    centres_sql = ", ".join(
        f"{centre} AS centre_{axis}" for axis, centre in _CENTRE_EXPRS.items()
    )
    patch_sql = f"struct({centres_sql}, pixel_m, height, width, {tiles_sql} AS tiles)"
    max_bytes = metrics.bytes + metrics.tiles * (
        _PACKED_TILE_BYTES + metrics.bytes // max(metrics.rows, 1)
    )
    repartitioned = spread(all_frames, *partition_cols, most_bytes=max_bytes)
    return repartitioned.groupBy(*frames.columns).agg(F.expr(patch_sql).alias("patch"))


def _subsample_tiles(
    pixels: pa.Array, row_mask: pa.Array, col_mask: pa.Array
) -> pa.Array:
    """Return packed tiles containing only the rows and columns selected by the bitmasks."""
    rows, columns = (
        mask.to_numpy()[:, None] & _LINE_BITS > 0 for mask in (row_mask, col_mask)
    )
    tiles = np.frombuffer(b"".join(pixels.to_pylist()), PIXEL_DTYPE).reshape(
        -1, len(BANDS), TILE_SIZE, TILE_SIZE
    )
    pixel_mask = np.broadcast_to(
        rows[:, None, :, None] & columns[:, None, None, :], tiles.shape
    )
    offsets = (
        np.cumsum([0, *pixel_mask.sum(axis=(1, 2, 3))], dtype=np.int32)
        * PIXEL_DTYPE.itemsize
    )
    return pa.Array.from_buffers(
        pa.binary(),
        len(tiles),
        [None, pa.py_buffer(offsets), pa.py_buffer(tiles[pixel_mask])],
    )


class Patch:
    """A mosaic of the scene pixels around a frame's centre, limited to the fetched `lines` (rows and columns).

    Pixels not covered by any tile are 0.
    """

    def __init__(self, patch: dict):
        tiles = list(patch["tiles"])
        (rows, row_slices), (columns, column_slices) = (
            self._lines_of(tiles, axis) for axis in _CENTRE_EXPRS
        )
        mosaic = np.zeros((len(BANDS), len(rows), len(columns)), PIXEL_DTYPE)
        for tile in tiles:
            target = mosaic[
                :, row_slices[tile["tile_row"]], column_slices[tile["tile_col"]]
            ]
            target[:] = np.frombuffer(tile["pixels"], PIXEL_DTYPE).reshape(target.shape)
        self.lines = rows[rows < patch["height"]], columns[columns < patch["width"]]
        self.values = mosaic[:, : len(self.lines[0]), : len(self.lines[1])]
        self.centre = np.nan_to_num(
            np.array([patch["centre_row"], patch["centre_col"]], float), nan=-np.inf
        )
        self.pixel_m = patch["pixel_m"]

    @staticmethod
    def _lines_of(tiles: list[dict], axis: str) -> tuple[np.ndarray, dict[int, slice]]:
        """Return the scene line indices the tiles contain along one axis, and each tile index's slice of them."""
        lines, slices = [], {}
        for tile_index, mask in sorted(
            {(tile[f"tile_{axis}"], tile[f"{axis}_mask"]) for tile in tiles}
        ):
            tile_lines = [
                TILE_SIZE * tile_index + line
                for line in range(TILE_SIZE)
                if mask >> line & 1
            ]
            slices[tile_index] = slice(len(lines), len(lines) + len(tile_lines))
            lines += tile_lines
        return np.array(lines, np.int64), slices

    def crop(self, buffer_m: float, size: int) -> np.ndarray:
        """Bilinearly resample the square of half-width `buffer_m` to `size` x `size` pixels, rounding half up."""
        rows, columns = self._sample_positions(buffer_m, size)
        horizontal = np.concatenate(
            [
                self.values[:, :, source_slice] @ weights.T
                for source_slice, weights in self._blend(columns, 1)
            ],
            2,
        )
        strips = [
            (weights @ horizontal[:, source_slice] + 0.5).astype(PIXEL_DTYPE)
            for source_slice, weights in self._blend(rows, 0)
        ]
        return np.concatenate(strips, axis=1)

    def pixels_off_patch(self, buffer_m: float, size: int) -> int:
        """Count the crop pixels that fall outside the patch and are therefore guaranteed to be nodata."""
        covered_rows, covered_columns = (
            np.count_nonzero(
                np.searchsorted(lines, positions + 1)
                > np.searchsorted(lines, positions - 1, "right")
            )
            for lines, positions in zip(
                self.lines, self._sample_positions(buffer_m, size), strict=True
            )
        )
        return size * size - covered_rows * covered_columns

    def _sample_positions(self, buffer_m: float, size: int) -> np.ndarray:
        """Return the crop's pixel centres along both axes, with source pixel centres at integer coordinates."""
        return np.add.outer(
            self.centre,
            ((np.arange(size) + 0.5) * 2 / size - 1) * buffer_m / self.pixel_m - 0.5,
        )

    def _blend(
        self, positions: np.ndarray, axis: int
    ) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield the banded linear interpolation matrix for an axis as dense (source slice, weights) strips."""
        for start in range(0, len(positions), _STRIP):
            strip = positions[start : start + _STRIP]
            source_slice = slice(
                *np.searchsorted(self.lines[axis], [strip[0] - 1, strip[-1] + 1])
            )
            yield source_slice, np.maximum(
                0, 1 - np.abs(strip[:, None] - self.lines[axis][source_slice])
            )
