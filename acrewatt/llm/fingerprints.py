"""Compact document fingerprints using one-permutation MinHash.

Shingles are hashed once and assigned to bins, each of which keeps its minimum hash (Li, Owen and Zhang,
2012). Empty bins are filled from non-empty ones by optimal densification (Shrivastava, 2017). Only a few
low-order bits of each bin are stored (b-bit MinHash), and similarity estimates correct for the resulting
random collisions (Li and König, 2010).
"""

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from acrewatt.llm.batches import apply_sliced_udf
from acrewatt.llm.shingles import splitmix64, shingle_hashes

_EMPTY = np.iinfo(np.uint64).max
_WORD_BITS = 32
_WORD_DIGITS = _WORD_BITS // 4


@dataclass(frozen=True)
class Fingerprinter:
    """Computes and compares MinHash fingerprints of `bins * bits` bits.

    With the defaults, a fingerprint is 256 hex digits and similarity estimates have a standard error of at most 0.034.
    """

    bins: int = 256
    bits: int = 4
    shingle_words: int = 5

    def __post_init__(self):
        if (
            self.bits not in (1, 2, 4, 8)
            or self.bins < 1
            or self.bins * self.bits % _WORD_BITS
        ):
            raise ValueError(
                f"A bin keeps 1, 2, 4 or 8 bits, and all bins a multiple of {_WORD_BITS}."
            )

    def fingerprint(self, text: Column | str) -> Column:
        """Return the hex-encoded fingerprint of a text column.

        Case and whitespace are normalized, so null, empty and blank texts have the same
        fingerprint. A text with fewer than `shingle_words` words is treated as a single shingle.
        """
        return apply_sliced_udf(lambda: self.of_texts, "string", text)

    def likeness(self, left: Column | str, right: Column | str) -> Column:
        """Estimate the Jaccard similarity (0 to 1) of two texts' shingle sets from their fingerprints."""

        def get_word(fingerprint: Column | str, index: Column) -> Column:
            return F.conv(
                F.substring(fingerprint, index * _WORD_DIGITS + 1, _WORD_DIGITS), 16, 10
            ).cast("bigint")

        def add_mismatches(acc: Column, xor_word: Column) -> Column:
            folded = reduce(
                lambda bits, shift: bits.bitwiseOR(F.shiftright(xor_word, shift)),
                shifts,
                xor_word,
            )
            return acc + F.bit_count(folded.bitwiseAND(low_bit_mask))

        shifts = range(1, self.bits)
        low_bit_mask = sum(1 << bit for bit in range(0, _WORD_BITS, self.bits))
        word_indices = F.sequence(
            F.lit(0), F.lit(self.bins * self.bits // _WORD_BITS - 1)
        )
        xor_words = F.transform(
            word_indices,
            lambda index: get_word(left, index).bitwiseXOR(get_word(right, index)),
        )
        mismatch_rate = F.aggregate(xor_words, F.lit(0), add_mismatches) / self.bins
        estimate = F.greatest(1 - mismatch_rate / (1 - 2.0**-self.bits), F.lit(0.0))
        return F.when(F.isnotnull(left) & F.isnotnull(right), estimate)

    def of_texts(self, texts: pa.Array) -> pa.Array:
        """Compute fingerprints for an Arrow array of texts."""
        hashes, text_idx = shingle_hashes(texts, self.shingle_words)
        min_hashes = np.full(len(texts) * self.bins, _EMPTY, np.uint64)
        np.minimum.at(
            min_hashes, text_idx * self.bins + self._bin(hashes), hashes >> np.uint64(1)
        )
        # Rehash per bin so that random collisions stay independent across bins densified from the same value.
        values = splitmix64(
            self._densified(min_hashes).reshape(-1, self.bins), np.arange(self.bins)
        )
        low_bits = np.unpackbits(values.astype(np.uint8)[:, :, None], axis=2)[
            :, :, -self.bits :
        ]
        return pa.array(
            [
                row.tobytes().hex()
                for row in np.packbits(low_bits.reshape(len(texts), -1), axis=1)
            ]
        )

    def _bin(self, hashes: np.ndarray) -> np.ndarray:
        return ((hashes >> np.uint64(32)) * np.uint64(self.bins) >> np.uint64(32)).view(
            np.int64
        )

    def _densified(self, min_hashes: np.ndarray) -> np.ndarray:
        """Fill each empty bin from the first non-empty bin in its random probe sequence, which all texts share."""
        dense = min_hashes.copy()
        empty_idx = np.flatnonzero(min_hashes == _EMPTY)
        attempt = 0
        while len(empty_idx):
            bin_idx = empty_idx % self.bins
            probe_bins = self._bin(
                splitmix64(np.arange(self.bins, dtype=np.uint64), attempt)
            )
            dense[empty_idx] = min_hashes[empty_idx - bin_idx + probe_bins[bin_idx]]
            empty_idx = empty_idx[dense[empty_idx] == _EMPTY]
            attempt = attempt + 1
        return dense


def with_fingerprints(
    docs: DataFrame, fingerprinter: Fingerprinter = Fingerprinter()
) -> DataFrame:
    """Add a `fingerprint` column computed from `text`, without a shuffle."""
    return docs.withColumn("fingerprint", fingerprinter.fingerprint("text"))
