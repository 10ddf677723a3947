"""Cloud-optimized GeoTIFF and PNG encoders for publishing image crops."""

import struct
import zlib
from itertools import accumulate

import numpy as np

GEOTIFF_BLOCK = 256

# TIFF field types keyed by struct format character: ASCII, SHORT, LONG and DOUBLE.
_FIELD_TYPES = {"B": 2, "H": 3, "I": 4, "d": 12}


def encode_png(image: np.ndarray) -> bytes:
    """Encode an 8-bit RGB array of shape (3, height, width) as a PNG."""
    _, height, width = image.shape
    scanlines = image.transpose(1, 2, 0).reshape(height, -1)
    # Filter type 2 (Up) stores each scanline as its difference from the previous one, which compresses far better.
    filtered = np.insert(np.diff(scanlines, axis=0, prepend=np.uint8(0)), 0, 2, axis=1)
    chunks = (
        b"IHDR" + struct.pack(">IIBBBBB", width, height, 8, 2, 0, 0, 0),
        b"IDAT" + zlib.compress(filtered.tobytes(), 3),
        b"IEND",
    )
    framed = (
        struct.pack(">I", len(chunk) - 4) + chunk + struct.pack(">I", zlib.crc32(chunk))
        for chunk in chunks
    )
    return b"\x89PNG\r\n\x1a\n" + b"".join(framed)


def encode_geotiff(
    image: np.ndarray, epsg: int, left_x: float, top_y: float, pixel_m: float
) -> bytes:
    """Encode a 16-bit RGB array of shape (3, height, width) as a deflate-compressed GeoTIFF with nodata value 0.

    The layout is cloud-optimized: square blocks, overviews down to a single block, all image file directories
    (IFDs) at the start of the file, and pixel data ordered from the smallest overview to full resolution.
    """
    block_size = min(GEOTIFF_BLOCK, -(-max(image.shape[1:]) // 16) * 16)
    levels = [image]
    while max(levels[-1].shape[1:]) > block_size:
        levels.append(levels[-1][:, ::2, ::2])
    blocks = [_deflate_blocks(level, block_size) for level in levels]
    georeferencing = {
        33550: ("d", [pixel_m, pixel_m, 0]),  # ModelPixelScale
        33922: ("d", [0, 0, 0, left_x, top_y, 0]),  # ModelTiepoint
        # GeoKeyDirectory: projected model type, PixelIsArea raster type, and the EPSG code.
        34735: ("H", [1, 1, 0, 3, 1024, 0, 1, 1, 1025, 0, 1, 1, 3072, 0, 1, epsg]),
    }

    def encode_header(data_offset: int) -> bytes:
        header = b"II" + struct.pack("<HI", 42, 8)
        for index, level in enumerate(levels):
            offset = data_offset + sum(
                len(block) for overview in blocks[index + 1 :] for block in overview
            )
            fields = _fields(
                level, block_size, offset, blocks[index], is_overview=index > 0
            )
            fields |= {} if index else georeferencing
            header += _encode_ifd(fields, len(header), is_last=level is levels[-1])
        return header

    return encode_header(len(encode_header(0))) + b"".join(
        block for level in reversed(blocks) for block in level
    )


def _deflate_blocks(level: np.ndarray, size: int) -> list[bytes]:
    _, height, width = level.shape
    padded = np.pad(
        level.transpose(1, 2, 0).astype("<u2"),
        ((0, -height % size), (0, -width % size), (0, 0)),
    )
    blocks = (
        padded[y : y + size, x : x + size]
        for y in range(0, height, size)
        for x in range(0, width, size)
    )
    return [
        zlib.compress(np.diff(block, axis=1, prepend=np.uint16(0)).tobytes(), 3)
        for block in blocks
    ]


def _fields(
    level: np.ndarray,
    block_size: int,
    offset: int,
    blocks: list[bytes],
    is_overview: bool,
) -> dict:
    byte_counts = [len(block) for block in blocks]
    return {
        254: ("I", [int(is_overview)]),  # NewSubfileType
        256: ("I", [level.shape[2]]),  # ImageWidth
        257: ("I", [level.shape[1]]),  # ImageLength
        258: ("H", [16, 16, 16]),  # BitsPerSample
        259: ("H", [8]),  # Compression: deflate
        262: ("H", [2]),  # PhotometricInterpretation: RGB
        277: ("H", [3]),  # SamplesPerPixel
        284: ("H", [1]),  # PlanarConfiguration: interleaved
        317: ("H", [2]),  # Predictor: horizontal differencing
        322: ("H", [block_size]),  # TileWidth
        323: ("H", [block_size]),  # TileLength
        324: ("I", list(accumulate(byte_counts[:-1], initial=offset))),  # TileOffsets
        325: ("I", byte_counts),  # TileByteCounts
        339: ("H", [1, 1, 1]),  # SampleFormat: unsigned
        42113: ("B", b"0\0"),  # GDAL_NODATA, as ASCII
    }


def _encode_ifd(fields: dict, offset: int, is_last: bool) -> bytes:
    """Encode a TIFF IFD that starts at `offset`, followed by any values too large to store inline."""
    overflow_offset = offset + 2 + 12 * len(fields) + 4
    entries, overflow = b"", b""
    for tag, (format_char, values) in sorted(fields.items()):
        packed = struct.pack(f"<{len(values)}{format_char}", *values)
        if len(packed) > 4:
            packed, overflow = (
                struct.pack("<I", overflow_offset + len(overflow)),
                overflow + packed,
            )
        entries += struct.pack(
            "<HHI4s", tag, _FIELD_TYPES[format_char], len(values), packed
        )
    next_ifd_offset = 0 if is_last else overflow_offset + len(overflow)
    return (
        struct.pack("<H", len(fields))
        + entries
        + struct.pack("<I", next_ifd_offset)
        + overflow
    )
