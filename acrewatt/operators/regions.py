"""Connected-component labelling and region statistics for rasters of any size."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acrewatt.functions.pixels import apply_image_udf
from acrewatt.operators.components import (
    connected_components,
    min_component_labels,
    relabel,
)
from acrewatt.sources.workspace import checkpoint

BLOCK_SIDE = 64


def measure_regions(
    pixels: DataFrame, raster_col: str, value_col: str, block_side: int = BLOCK_SIDE
) -> DataFrame:
    """Return one row per 4-connected region of `pixels` within each raster.

    The result has `raster_col`, the region's `first_row` and the `first_col` in that row, `last_row`,
    `min_col`, `max_col`, the `pixels` count and the `mean` of `value_col`.

    Components are first labelled locally within square blocks. Only components that touch across a block
    border go through the distributed connected-components step.
    """
    labelled_pixels = _with_local_components(pixels, raster_col, value_col, block_side)
    last_offset = block_side - 1
    # A seam is the edge between two adjacent pixels. Doubling the coordinates gives both pixels the same key for it.
    seams_expr = f"""stack(4,
        pixel_row % {block_side} = 0, 2L * pixel_row - 1, 2L * pixel_col,
        pixel_row % {block_side} = {last_offset}, 2L * pixel_row + 1, 2L * pixel_col,
        pixel_col % {block_side} = 0, 2L * pixel_row, 2L * pixel_col - 1,
        pixel_col % {block_side} = {last_offset}, 2L * pixel_row, 2L * pixel_col + 1) AS (on_border, seam_row, seam_col)"""
    border_edges = (
        labelled_pixels.selectExpr(raster_col, "piece", seams_expr)
        .filter("on_border")
        .groupBy(raster_col, "seam_row", "seam_col")
        .agg(F.expr("min(piece) AS a"), F.expr("max(piece) AS b"))
    )
    agg_exprs = [
        F.expr("min(first) AS first"),
        F.expr("max(last_row) AS last_row"),
        F.expr("min(min_col) AS min_col"),
        F.expr("max(max_col) AS max_col"),
        F.expr("sum(pixels) AS pixels"),
        F.expr("sum(total) AS total"),
    ]
    pixel_stats = labelled_pixels.selectExpr(
        raster_col,
        "piece",
        "shiftleft(bigint(pixel_row), 32) + pixel_col AS first",
        "pixel_row AS last_row",
        "pixel_col AS min_col",
        "pixel_col AS max_col",
        "1 AS pixels",
        f"{value_col} AS total",
    )
    component_stats = relabel(
        pixel_stats.groupBy(raster_col, "piece").agg(*agg_exprs),
        "piece",
        connected_components(border_edges),
    )
    return (
        component_stats.groupBy(raster_col, "piece")
        .agg(*agg_exprs)
        .selectExpr(
            raster_col,
            "int(shiftright(first, 32)) AS first_row",
            f"int(first & {2**32 - 1}) AS first_col",
            "last_row",
            "min_col",
            "max_col",
            "pixels",
            "total / pixels AS mean",
        )
    )


def _with_local_components(
    pixels: DataFrame, raster_col: str, value_col: str, block_side: int
) -> DataFrame:
    """Add `piece`, the ID of each pixel's connected component within its block."""
    # Pad each row with one column so its last pixel is not adjacent to the first pixel of the next row.
    stride = block_side + 1

    def label_components(offsets: list[int]) -> np.ndarray:
        index_grid = np.full(stride * stride, -1)
        index_grid[offsets] = indices = np.arange(len(offsets))
        neighbours = index_grid[np.add.outer([1, stride], offsets)]
        src = np.broadcast_to(indices, neighbours.shape)[neighbours >= 0]
        dst = neighbours[neighbours >= 0]
        return min_component_labels(src, dst, len(offsets)).astype(np.int32)

    offset_expr = (
        f"pixel_row % {block_side} * {stride} + pixel_col % {block_side} AS place"
    )
    blocks = pixels.groupBy(
        raster_col,
        F.expr(f"pixel_row div {block_side} AS block_row"),
        F.expr(f"pixel_col div {block_side} AS block_col"),
    ).agg(
        F.expr(
            f"collect_list(struct({offset_expr}, pixel_row, pixel_col, {value_col})) AS members"
        )
    )
    labelled = checkpoint(
        blocks.withColumn(
            "labels", apply_image_udf(label_components, "array<int>", "members.place")
        )
    )
    return labelled.selectExpr(
        raster_col,
        "block_row",
        "block_col",
        "inline(arrays_zip(members, labels)) AS (member, label)",
    ).selectExpr(
        raster_col,
        "member.*",
        f"concat_ws(' ', block_row, block_col, label, {raster_col}) AS piece",
    )
