"""Build overviews (reduced-resolution levels) of tiled rasters."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from acrewatt.functions.pixels import BANDS, TILE_SIZE, to_tile_array, mask_padding
from acrewatt.operators.tiles import (
    UNPADDED_COLS,
    UNPADDED_ROWS,
    TILE_KEY,
    pivot_colour_tiles,
    explode_tile_grid,
)


def build_overview_rows(
    scenes: DataFrame, tiles: DataFrame, factors: Sequence[int]
) -> DataFrame:
    """Downsample each scene band by every factor, returning one record per overview row with its pixels in `dn`.

    An overview pixel is the mean of the non-zero source pixels it covers, rounded half up. Factors must divide
    the tile size, so tiles are downsampled independently and each group collects only one row of downsampled tiles.
    """
    if any(TILE_SIZE % factor for factor in factors):
        raise ValueError(f"Overview factors must divide {TILE_SIZE}.")

    grid = explode_tile_grid(scenes).join(
        pivot_colour_tiles(tiles).hint("merge"), list(TILE_KEY), "left"
    )
    return (
        grid.withColumnsRenamed(BANDS)
        .unpivot([*TILE_KEY, "height", "width"], list(BANDS.values()), "band", "dn")
        .withColumn("reduced", _downsample_tile(factors))
        .groupBy("scene_id", "band", "tile_row", "height", "width")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(tile_col, reduced))).reduced AS strip"
            )
        )
        .selectExpr("*", _overview_rows_sql(factors))
        .filter("(tile_row * side + row_in_tile) * factor < height")
        .selectExpr(
            "scene_id",
            "band",
            "factor",
            "tile_row * side + row_in_tile AS pixel_row",
            "slice(flatten(transform(strip, tile -> slice(tile, start, side))), 1, int(ceil(width / factor))) AS dn",
        )
    )


def _downsample_tile(factors: Sequence[int]) -> Column:
    """Downsample the tile in `dn` by every factor and concatenate the levels, each in row-major order."""

    def downsample_batch(
        pixels: pa.Array, valid_rows: pa.Array, valid_cols: pa.Array
    ) -> pa.Array:
        values = mask_padding(
            to_tile_array(pixels), valid_rows.to_numpy(), valid_cols.to_numpy()
        )
        levels = []
        for factor in factors:
            sums, counts = (
                _block_sums(plane, factor) for plane in (values, values > 0)
            )
            levels.append(
                ((2 * sums + counts) // np.maximum(2 * counts, 1)).reshape(
                    len(values), -1
                )
            )
        downsampled = np.concatenate(levels, axis=1)
        return pa.ListArray.from_arrays(
            np.arange(len(downsampled) + 1, dtype=np.int32) * downsampled.shape[1],
            downsampled.ravel(),
        )

    return F.arrow_udf(downsample_batch, "array<int>")(
        "dn", F.expr(UNPADDED_ROWS), F.expr(UNPADDED_COLS)
    )


def _overview_rows_sql(factors: Sequence[int]) -> str:
    """Return SQL that generates each row of each level, with its `start` index in the `_downsample_tile` array."""
    rows, start = [], 1
    for factor in factors:
        side = TILE_SIZE // factor
        rows += [
            f"({factor}, {side}, {row}, {start + row * side})" for row in range(side)
        ]
        start += side * side
    return f"inline(array({', '.join(rows)})) AS (factor, side, row_in_tile, start)"


def _block_sums(tiles: np.ndarray, factor: int) -> np.ndarray:
    row_sums = sum(
        tiles[:, offset::factor].astype(np.int32) for offset in range(factor)
    )
    return sum(row_sums[:, :, offset::factor] for offset in range(factor))
