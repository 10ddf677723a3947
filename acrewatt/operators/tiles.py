"""Operators on rasters stored as tables of 16 x 16 tiles. None needs to hold a whole scene in memory."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from acrewatt.functions.pixels import BANDS, TILE_SIZE
from acrewatt.operators.keyed import is_broadcastable
from acrewatt.sources.workspace import CheckpointMetrics

TILE_KEY = ("scene_id", "tile_row", "tile_col")
IS_TRUE_COLOUR = f"band IN {tuple(BANDS.values())}"

# Maximum number of scene IDs to push down as an IN filter.
MAX_PUSHDOWN_SCENES = 200

# SQL expressions for the extent of a scene's tile grid, based on its `height` and `width`.
TILE_ROWS = f"((height - 1) div {TILE_SIZE} + 1)"
TILE_COLS = f"((width - 1) div {TILE_SIZE} + 1)"
TILE_IN_SCENE = f"tile_row >= 0 AND tile_row < {TILE_ROWS} AND tile_col >= 0 AND tile_col < {TILE_COLS}"
TILES_IN_SCENE = f"{len(BANDS)} * {TILE_ROWS} * {TILE_COLS}"

# Number of rows and columns in a tile, excluding padding beyond the scene bounds.
UNPADDED_ROWS = f"int(least({TILE_SIZE}, height - {TILE_SIZE} * tile_row))"
UNPADDED_COLS = f"int(least({TILE_SIZE}, width - {TILE_SIZE} * tile_col))"


def band_count() -> Column:
    """Return an aggregate expression that counts distinct true-colour bands."""
    when_clauses = " ".join(
        f"WHEN '{band}' THEN {1 << position}"
        for position, band in enumerate(BANDS.values())
    )
    return F.expr(f"bit_count(bit_or(CASE band {when_clauses} ELSE 0 END))")


def filter_tiles_by_scenes(
    tiles: DataFrame, scenes: DataFrame, scene_metrics: CheckpointMetrics
) -> DataFrame:
    """Filter tiles to the given scenes as early as the size of `scenes` allows.

    A short ID list is pushed down to the scan for file skipping. A longer one uses a broadcast semi join.
    If `scenes` is too large to broadcast, tiles are returned unchanged and the caller's join filters them.
    """
    if not is_broadcastable(scene_metrics.bytes):
        return tiles
    if scene_metrics.rows > MAX_PUSHDOWN_SCENES:
        return tiles.join(F.broadcast(scenes.select("scene_id")), "scene_id", "semi")
    scene_ids = sorted({row.scene_id for row in scenes.select("scene_id").collect()})
    return tiles.filter(F.col("scene_id").isin(scene_ids))


def explode_tile_grid(scenes: DataFrame) -> DataFrame:
    """Explode each scene into one row per (`tile_row`, `tile_col`) within its width and height."""
    tile_rows = scenes.selectExpr(
        "*", f"explode(sequence(0, int({TILE_ROWS}) - 1)) AS tile_row"
    )
    return tile_rows.selectExpr(
        "*", f"explode(sequence(0, int({TILE_COLS}) - 1)) AS tile_col"
    )


def pivot_colour_tiles(tiles: DataFrame) -> DataFrame:
    """Pivot bands into `red`, `green` and `blue` arrays, deduplicated by tile position. Missing bands are null.

    Repartitions first, because map-side aggregation would barely shrink the shuffle and would sort all pixels twice.
    """
    band_exprs = (
        F.expr(f"first(dn) FILTER (WHERE band = '{band}') AS {name}")
        for name, band in BANDS.items()
    )
    return (
        tiles.filter(IS_TRUE_COLOUR)
        .repartition(*TILE_KEY)
        .groupBy(*TILE_KEY)
        .agg(*band_exprs)
    )


def join_colour_tiles(
    scenes: DataFrame, scene_metrics: CheckpointMetrics, tiles: DataFrame
) -> DataFrame:
    """Join scenes to the colour tiles within their bounds.

    Pixels are shuffled once. If `scenes` is too large to broadcast, it is joined on the tile key, which
    reuses that partitioning and avoids skew from large scenes.
    """
    colour_tiles = pivot_colour_tiles(
        filter_tiles_by_scenes(tiles, scenes, scene_metrics)
    )
    if is_broadcastable(scene_metrics.bytes):
        return colour_tiles.join(F.broadcast(scenes), "scene_id").filter(TILE_IN_SCENE)
    return colour_tiles.join(explode_tile_grid(scenes).hint("merge"), list(TILE_KEY))


def explode_tile_pixels(
    tiles: DataFrame, keys: Sequence[str], array_cols: Sequence[str]
) -> DataFrame:
    """Explode tiles into one row per pixel, with `pixel_row`, `pixel_col` and each array's value (0 if missing)."""
    exploded = tiles.selectExpr(
        "*", f"explode(sequence(0, {TILE_SIZE * TILE_SIZE - 1})) AS element"
    )
    return exploded.selectExpr(
        *keys,
        f"int({TILE_SIZE} * tile_row + element div {TILE_SIZE}) AS pixel_row",
        f"int({TILE_SIZE} * tile_col + element % {TILE_SIZE}) AS pixel_col",
        *(f"coalesce(get({name}, element), 0) AS {name}" for name in array_cols),
    )


def explode_scene_pixels(tiles: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Explode colour tiles into pixels, using the scene `height` and `width` to drop padding. Missing bands are 0."""
    pixels = explode_tile_pixels(tiles, [*keys, "height", "width"], list(BANDS))
    return pixels.filter("pixel_row < height AND pixel_col < width").drop(
        "height", "width"
    )
