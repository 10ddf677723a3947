"""Helpers for running NumPy code on size-limited slices of text batches."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from acrewatt.functions.batching import configure_arrow_batch_size
from acrewatt.llm.columns import sanitize_text

# Intermediate arrays are many times larger than the input text. At this size they still fit in the CPU cache.
SLICE_BYTES = 2**20
SLICE_ROWS = 1024


def apply_sliced_udf(
    factory: Callable[[], Callable[[pa.Array], pa.Array]],
    return_type: str,
    text: Column | str,
) -> Column:
    """Apply an Arrow UDF to a text column in slices. Each task calls `factory` once to create the slice function.

    The UDF is marked nondeterministic only to stop predicate pushdown from duplicating it in a filter.
    """

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        process_slice = factory()
        for batch in batches:
            for row_slice in iter_slices(batch):
                yield process_slice(batch[row_slice])

    configure_arrow_batch_size(SparkSession.active())
    return F.arrow_udf(process_batches, return_type).asNondeterministic()(
        sanitize_text(text)
    )


def iter_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield slices of at most `SLICE_ROWS` texts and `SLICE_BYTES` bytes. An oversized text gets its own slice."""
    offsets, start = get_text_buffers(texts)[1], 0
    while start < len(texts):
        byte_limit_stop = (
            int(np.searchsorted(offsets, offsets[start] + SLICE_BYTES, "right")) - 1
        )
        stop = min(max(byte_limit_stop, start + 1), start + SLICE_ROWS)
        yield slice(start, stop)
        start = stop


def get_text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data buffer and zero-based value offsets of an Arrow string or binary array."""
    is_large = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(
        texts.type
    )
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64 if is_large else np.int32)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]], (
        offsets - offsets[0]
    ).astype(np.int64)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def ragged_indices(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's segment index and position within its segment, given the segment lengths."""
    segment_idx = np.repeat(np.arange(len(counts)), counts)
    return (
        segment_idx,
        np.arange(len(segment_idx)) - counts_to_offsets(counts)[segment_idx],
    )


def to_list_array(values: np.ndarray, counts: np.ndarray) -> pa.Array:
    """Build an Arrow list array from values and list lengths."""
    return pa.ListArray.from_arrays(
        pa.array(counts_to_offsets(counts), pa.int32()), pa.array(values.ravel())
    )
