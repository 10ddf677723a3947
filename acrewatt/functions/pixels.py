"""Raster operations on individual tiles or crops, run as Arrow UDFs.

Images are passed between steps as binary values: red, green and blue planes of little-endian 16-bit
pixels, in row-major order from the north-west corner. The nodata value is 0.
"""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from acrewatt.functions.batching import configure_arrow_batch_size

# The satellite's true-colour bands.
BANDS = {"red": "B04", "green": "B03", "blue": "B02"}
TILE_SIZE = 16
PIXEL_DTYPE = np.dtype("<u2")

# An image is usable if its nodata fraction is below the maximum and no band's standard deviation is below the minimum.
MAX_NODATA_FRACTION = 0.02
MIN_BAND_STD = 5.0

# Previews are contrast-stretched between these percentiles, or over the default range if all pixels are nodata.
STRETCH_PERCENTILES = (2, 98)
DEFAULT_STRETCH_RANGE = (0.0, 3000.0)

# An output image can be much larger than its input row, so keep output batches small.
_IMAGES_PER_BATCH = 32


def apply_image_udf(func: Callable, return_type: str, *args: Column | str) -> Column:
    """Apply a NumPy function row by row in an Arrow UDF. Structs are passed as dicts and lists as arrays."""
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for start in range(0, len(batch), _IMAGES_PER_BATCH):
                columns = batch.slice(start, _IMAGES_PER_BATCH).flatten()
                values = (column.to_numpy(zero_copy_only=False) for column in columns)
                yield pa.array(list(map(func, *values)), arrow_type)

    configure_arrow_batch_size(SparkSession.active())
    return F.arrow_udf(process_batches, spark_type)(F.struct(*args))


def decode_image(pixels: bytes) -> np.ndarray:
    """Decode a square image from bytes into a (band, row, column) array."""
    values = np.frombuffer(pixels, PIXEL_DTYPE)
    side = math.isqrt(values.size // len(BANDS))
    return values.reshape(len(BANDS), side, side)


def to_tile_array(pixel_lists: pa.Array) -> np.ndarray:
    """Convert pixel lists to a (tile, row, column) array, filling null or missing values with 0."""
    lengths = pixel_lists.value_lengths().fill_null(0).to_numpy()
    values = pixel_lists.flatten().fill_null(0).to_numpy()
    if lengths.max(initial=0) > TILE_SIZE * TILE_SIZE:
        values = values[
            np.arange(values.size) - np.repeat(lengths.cumsum() - lengths, lengths)
            < TILE_SIZE * TILE_SIZE
        ]
    tiles = np.zeros((len(pixel_lists), TILE_SIZE * TILE_SIZE), PIXEL_DTYPE)
    tiles[np.arange(TILE_SIZE * TILE_SIZE) < lengths[:, None]] = values
    return tiles.reshape(-1, TILE_SIZE, TILE_SIZE)


def mask_padding(
    tiles: np.ndarray, valid_rows: np.ndarray, valid_columns: np.ndarray
) -> np.ndarray:
    """Zero out pixels beyond each tile's valid row and column counts."""
    index = np.arange(TILE_SIZE)
    return tiles * (
        (index < valid_rows[:, None])[:, :, None]
        & (index < valid_columns[:, None])[:, None, :]
    )


def pack_tile() -> Column:
    """Pack the `red`, `green` and `blue` pixel lists into one binary value, halving their size."""

    def pack(red: pa.Array, green: pa.Array, blue: pa.Array) -> pa.Array:
        tiles = np.stack([to_tile_array(band) for band in (red, green, blue)], axis=1)
        return pa.array([tile.tobytes() for tile in tiles], pa.binary())

    configure_arrow_batch_size(SparkSession.active())
    return F.arrow_udf(pack, "binary")(*BANDS)


def count_nodata_pixels(image: np.ndarray) -> int:
    """Count the pixels that are 0 in every band."""
    return int(image[0].size - np.count_nonzero(image.any(axis=0)))


def band_stddevs(image: np.ndarray) -> list[float]:
    """Return each band's population standard deviation, including nodata pixels."""
    planes = image.reshape(len(BANDS), -1).astype(float)
    planes -= planes.sum(axis=1, keepdims=True) / planes.shape[1]
    return [math.sqrt(plane @ plane / plane.size) for plane in planes]


def stretch_contrast(image: np.ndarray) -> tuple[float, float, np.ndarray]:
    """Return the black and white points, computed across all bands, and the stretched 8-bit image."""
    positive = image[image > 0]
    low, high = (
        np.percentile(positive, STRETCH_PERCENTILES).tolist()
        if positive.size
        else DEFAULT_STRETCH_RANGE
    )
    levels = np.arange(int(image.max()) + 1)
    lookup_table = np.floor(
        255 * ((levels - low) / (high - low + 1e-6)).clip(0, 1)
    ).astype(np.uint8)
    return low, high, lookup_table[image]


def quality_flags() -> dict[str, Column]:
    """Derive the `flat` and `acceptable` flags from `nodata_fraction` and the three `<band>_std` columns.

    A flat band indicates a sensor fault that neither cloud cover nor the nodata fraction reveals.
    """
    flat = f"least(red_std, green_std, blue_std) < {MIN_BAND_STD}D"
    return {
        "flat": F.expr(flat),
        "acceptable": F.expr(
            f"nodata_fraction < {MAX_NODATA_FRACTION}D AND NOT {flat}"
        ),
    }
