"""Split texts into passages and extract vocabulary-free numeric features for each passage."""

import string

import numpy as np
import pyarrow as pa

from acrewatt.llm.batches import ragged_indices, get_text_buffers
from acrewatt.llm.shingles import splitmix64, span_hashes

PASSAGE_BYTES = 512

# ASCII character classes. Other symbols, control characters and non-ASCII bytes each get an additional class.
_CHAR_CLASSES = (
    " \t",
    "\r\n",
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    ".",
    "!?",
    ",;:",
    "\"'()-",
)
_SYMBOL, _CONTROL, _BEYOND_ASCII = range(len(_CHAR_CLASSES), len(_CHAR_CLASSES) + 3)
_NUM_CHAR_CLASSES = _BEYOND_ASCII + 1
_FIRST_VISIBLE_CLASS = 2

_NUM_LETTER_BINS = len(string.ascii_lowercase) + 1
_NUM_WORD_LENGTH_BINS = 16
_NUM_REPEAT_LEVELS = 5
NUM_FEATURES = (
    _NUM_CHAR_CLASSES**2
    + _NUM_LETTER_BINS
    + _NUM_WORD_LENGTH_BINS
    + 3 * _NUM_REPEAT_LEVELS
    + 1
)


def _build_byte_tables() -> tuple[np.ndarray, np.ndarray]:
    """Build lookup tables from byte to character class and to 1-based alphabet index (0 for non-letters)."""
    class_table = np.full(256, _BEYOND_ASCII, np.uint8)
    letter_table = np.zeros(256, np.uint8)
    class_table[:128] = _CONTROL
    class_table[list(string.punctuation.encode())] = _SYMBOL
    for char_class, characters in enumerate(_CHAR_CLASSES):
        class_table[list(characters.encode())] = char_class
    for alphabet in (string.ascii_lowercase, string.ascii_uppercase):
        letter_table[list(alphabet.encode())] = np.arange(1, _NUM_LETTER_BINS)
    return class_table, letter_table


_KIND_OF, _LETTER_OF = _build_byte_tables()


def passage_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return one row of `NUM_FEATURES` features per passage, and the passage count of each text.

    Each text is split evenly into passages of at most `PASSAGE_BYTES` that cover all of it; an empty text has
    none. The features are the frequencies of character class bigrams, letters, word lengths and words that
    occur at least 2, 4, 8... times, plus the passage length. A square root transform stabilizes their variance.
    """
    data, offsets = get_text_buffers(texts)
    lengths = np.diff(offsets)
    counts = -(-lengths // PASSAGE_BYTES)
    text_idx, position = ragged_indices(counts)
    sizes = (
        lengths[text_idx] * (position + 1) // counts[text_idx]
        - lengths[text_idx] * position // counts[text_idx]
    )
    passage_idx = np.repeat(np.arange(len(sizes)), sizes)

    def compute_frequencies(
        row_idx: np.ndarray, values: np.ndarray, num_bins: int
    ) -> np.ndarray:
        histogram = np.bincount(
            row_idx * num_bins + values, minlength=len(sizes) * num_bins
        ).reshape(-1, num_bins)
        return histogram.astype(np.float32) / np.maximum(
            histogram.sum(axis=1, keepdims=True), 1
        ).astype(np.float32)

    char_classes = _KIND_OF[data]
    prev_classes = np.roll(char_classes, 1)
    next_classes = np.roll(char_classes, -1)
    prev_classes[offsets[:-1][lengths > 0]] = next_classes[
        offsets[1:][lengths > 0] - 1
    ] = 0
    word_starts = np.flatnonzero(
        (char_classes >= _FIRST_VISIBLE_CLASS) & (prev_classes < _FIRST_VISIBLE_CLASS)
    )
    word_lengths = (
        np.flatnonzero(
            (char_classes >= _FIRST_VISIBLE_CLASS)
            & (next_classes < _FIRST_VISIBLE_CLASS)
        )
        + 1
        - word_starts
    )
    word_passage_idx = passage_idx[word_starts]
    repeat_levels = _repetition_levels(
        span_hashes(data, word_starts, word_lengths),
        word_passage_idx,
        text_idx[word_passage_idx],
    )
    features = [
        compute_frequencies(
            passage_idx,
            prev_classes * _NUM_CHAR_CLASSES + char_classes,
            _NUM_CHAR_CLASSES**2,
        ),
        compute_frequencies(passage_idx, _LETTER_OF[data], _NUM_LETTER_BINS),
        compute_frequencies(
            word_passage_idx,
            np.minimum(word_lengths, _NUM_WORD_LENGTH_BINS) - 1,
            _NUM_WORD_LENGTH_BINS,
        ),
        *(
            compute_frequencies(word_passage_idx, level, _NUM_REPEAT_LEVELS + 1)[
                :, :0:-1
            ].cumsum(axis=1)
            for level in repeat_levels
        ),
        (sizes[:, None] / PASSAGE_BYTES).astype(np.float32),
    ]
    return np.sqrt(np.hstack(features)), counts


def _repetition_levels(
    hashes: np.ndarray, passage_idx: np.ndarray, text_idx: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return log2 buckets of each word's run length, its count in the passage, and its trigram's count in the text."""

    def lag(steps: int) -> np.ndarray:
        same_text = (np.roll(text_idx, steps) == text_idx) & (
            np.arange(len(text_idx)) >= steps
        )
        return np.where(same_text, np.roll(hashes, steps), np.uint64(0))

    def bucket_counts(keys: np.ndarray) -> np.ndarray:
        _, inverse, counts = np.unique(keys, return_inverse=True, return_counts=True)
        return np.minimum(np.log2(counts).astype(np.int64), _NUM_REPEAT_LEVELS)[inverse]

    prev_hashes = lag(1)
    trigrams = hashes + splitmix64(prev_hashes + splitmix64(lag(2)))
    return (
        bucket_counts(np.cumsum(hashes != prev_hashes)),
        bucket_counts(splitmix64(hashes, passage_idx)),
        bucket_counts(splitmix64(trigrams, text_idx)),
    )
