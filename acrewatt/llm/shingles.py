"""Vectorised 64-bit hashing of words and word shingles for batches of texts.

Words are obtained by lowercasing the text and splitting on whitespace.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from acrewatt.llm.batches import counts_to_offsets, ragged_indices, get_text_buffers

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def splitmix64(seeds: np.ndarray, index: np.ndarray | int = 0) -> np.ndarray:
    """Return the value at `index` in the SplitMix64 sequence of each unsigned 64-bit seed."""
    bits = seeds + (np.atleast_1d(index) + 1).astype(np.uint64) * GOLDEN_GAMMA
    for shift, multiplier in zip((30, 27), _MULTIPLIERS, strict=True):
        bits ^= bits >> np.uint64(shift)
        bits *= multiplier
    return bits ^ (bits >> np.uint64(31))


def span_hashes(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash each byte span in 8-byte chunks. Spans must be non-empty."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_windows = np.ndarray(len(data) + 1, "<u8", padded, strides=1)
    chunk_counts = (lengths + 7) // 8
    span_indices, chunk_indices = ragged_indices(chunk_counts)
    excess_bytes = np.maximum(8 * (chunk_indices + 1) - lengths[span_indices], 0)
    chunks = uint64_windows[starts[span_indices] + 8 * chunk_indices] << (
        8 * excess_bytes
    ).astype(np.uint64)
    return np.add.reduceat(
        splitmix64(chunks, 8 * chunk_indices + excess_bytes),
        counts_to_offsets(chunk_counts)[:-1],
    )


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all words in order, and the word count of each text."""
    # Arrow decodes one character past trailing whitespace, so append a valid one after the last text.
    padded_texts = pa.concat_arrays([texts, pa.array(["."], texts.type)])
    word_lists = pc.utf8_split_whitespace(pc.utf8_lower(padded_texts)[:-1])
    data, offsets = get_text_buffers(word_lists.flatten())
    lengths = np.diff(offsets)
    is_nonempty = lengths > 0
    word_counts = np.diff(counts_to_offsets(is_nonempty)[word_lists.offsets.to_numpy()])
    return (
        span_hashes(data, offsets[:-1][is_nonempty], lengths[is_nonempty]),
        word_counts,
    )


def shingle_hashes(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of every shingle of `width` words, and the index of its source text.

    A text with fewer than `width` words, even an empty one, yields a single shingle containing all its words.
    """
    hashes, word_counts = word_hashes(texts)
    padded_counts = np.maximum(word_counts, width)
    padded_hashes = np.insert(
        hashes, np.repeat(np.cumsum(word_counts), padded_counts - word_counts), 0
    )
    rolling_hashes = np.zeros(len(padded_hashes) - width + 1, np.uint64)
    for offset in range(width):
        rolling_hashes *= GOLDEN_GAMMA
        rolling_hashes += padded_hashes[offset : offset + len(rolling_hashes)]
    text_indices = np.repeat(np.arange(len(texts)), padded_counts - width + 1)
    return (
        splitmix64(
            rolling_hashes[np.arange(len(text_indices)) + (width - 1) * text_indices]
        ),
        text_indices,
    )
