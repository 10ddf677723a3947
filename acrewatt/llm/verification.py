"""Exact verification of near-duplicate candidates, one block of texts at a time."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa

from acrewatt.llm.batches import ragged_indices, iter_slices
from acrewatt.llm.probminhash import (
    WeightedSets,
    band_keys,
    probability_jaccard,
    similarity_upper_bound,
    weighted_shingles,
)

# Prevents floating-point rounding from rejecting a similarity equal to the threshold.
_ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    A pair with similarity s shares no band with probability (1 - s ** band_rows) ** bands. With the
    defaults, this false negative rate is 1 in 17,000 at the threshold and under 1 in 3 million for s >= 0.85.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_rows: int = 6

    @property
    def least(self) -> float:
        """The minimum computed similarity accepted as a match, allowing for rounding error."""
        return self.threshold - _ROUNDING_TOLERANCE

    def sketch(self, texts: pa.Array) -> tuple[WeightedSets, np.ndarray]:
        """Return the weighted shingles and LSH band keys of the texts."""
        sets = weighted_shingles(texts, self.shingle_words)
        return sets, band_keys(sets, self.bands, self.band_rows)


class Block:
    """An in-memory index of texts and their current near-duplicate class assignments."""

    def __init__(self, batch: pa.RecordBatch, likeness: SimilarityConfig):
        self.likeness = likeness
        self.classes = batch["class_id"].to_numpy().copy()
        self.sets, self.keys = likeness.sketch(batch["text"])
        self.vocabulary, self.codes, doc_counts = np.unique(
            self.sets.hashes, return_inverse=True, return_counts=True
        )
        self.shares = np.add.reduceat(
            self.sets.weights * (doc_counts > 1)[self.codes], self.sets.offsets[:-1]
        )
        self.probe_weights = np.zeros(len(self.vocabulary))

    def inner_links(self) -> Iterator[tuple[int, int]]:
        """Yield edges between classes that connect all near duplicates within the block.

        Candidates are pruned using `shares`, each text's total weight of shingles that also occur elsewhere
        in the block, which gives an upper bound on the similarity of two texts.
        """
        for text_idx, keys in enumerate(self.keys):
            candidates = np.flatnonzero(
                similarity_upper_bound(self.shares[:text_idx], self.shares[text_idx])
                >= self.likeness.least
            )
            yield from self._link(
                self.classes[text_idx],
                self.sets[text_idx],
                candidates[(self.keys[candidates] == keys).any(1)],
            )

    def links_to(self, probes: pa.RecordBatch) -> Iterator[tuple[int, int]]:
        """Yield edges between classes that connect each probe to all its near duplicates in the block."""
        for row_slice in iter_slices(probes["text"]):
            sets, keys = self.likeness.sketch(probes["text"][row_slice])
            for text_idx, class_id in enumerate(
                probes["class_id"][row_slice].to_numpy()
            ):
                yield from self._link(
                    class_id,
                    sets[text_idx],
                    np.flatnonzero((self.keys == keys[text_idx]).any(axis=1)),
                )

    def _link(
        self,
        class_id: int,
        probe: tuple[np.ndarray, np.ndarray],
        candidates: np.ndarray,
    ) -> Iterator[tuple[int, int]]:
        """Merge `class_id` with each class that matches the probe and yield the edges. One match per class suffices."""
        candidates = candidates[self.classes[candidates] != class_id]
        if not len(candidates):
            return
        candidates = candidates[self._bounds(probe, candidates) >= self.likeness.least]
        while len(candidates):
            candidate = candidates[0]
            candidates = candidates[1:]
            if probability_jaccard(probe, self.sets[candidate]) >= self.likeness.least:
                class_id, merged_id = sorted((class_id, self.classes[candidate]))
                yield class_id, merged_id
                self.classes[self.classes == merged_id] = class_id
                candidates = candidates[self.classes[candidates] != class_id]

    def _bounds(
        self, probe: tuple[np.ndarray, np.ndarray], candidates: np.ndarray
    ) -> np.ndarray:
        hashes, weights = probe
        codes = np.searchsorted(self.vocabulary, hashes) % len(self.vocabulary)
        in_vocabulary = self.vocabulary[codes] == hashes
        starts = self.sets.offsets[candidates]
        candidate_idx, shingle_idx = ragged_indices(
            self.sets.offsets[candidates + 1] - starts
        )
        flat_idx = starts[candidate_idx] + shingle_idx
        self.probe_weights[codes[in_vocabulary]] = weights[in_vocabulary]
        probe_overlap = self.probe_weights[self.codes[flat_idx]]
        self.probe_weights[codes] = 0
        candidate_overlap = self.sets.weights[flat_idx] * (probe_overlap > 0)
        return similarity_upper_bound(
            np.bincount(candidate_idx, probe_overlap),
            np.bincount(candidate_idx, candidate_overlap),
        )


def shingle_rows(
    batches: Iterator[pa.RecordBatch], likeness: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    """Explode each (`doc_id`, `class_id`, `text`) row into one row per distinct `shingle`, with its `weight`."""
    for chunk in (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_slices(batch["text"])
    ):
        sets = weighted_shingles(chunk["text"], likeness.shingle_words)
        id_columns = {
            name: np.repeat(chunk[name].to_numpy(), np.diff(sets.offsets))
            for name in ("doc_id", "class_id")
        }
        yield pa.record_batch(
            {
                **id_columns,
                "shingle": sets.hashes.view(np.int64),
                "weight": sets.weights,
            }
        )


def verified_links(
    batches: Iterator[pa.RecordBatch], likeness: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    """Yield verified edges (`a`, `b`) between classes from ordered (`block`, `visiting`, `class_id`, `text`) rows.

    Within each block, rows with `visiting` false must come first and are indexed in memory. Any number of
    probe rows (`visiting` true) are then streamed against that index.
    """
    for (_, is_probe), chunks in groupby(
        _split_by_block_and_role(batches),
        lambda chunk: (chunk["block"][0], chunk["visiting"][0].as_py()),
    ):
        if not is_probe:
            block = Block(pa.concat_batches(list(chunks)), likeness)
        for links in map(block.links_to, chunks) if is_probe else [block.inner_links()]:
            edges = np.array(list(links), np.int64).reshape(-1, 2)
            yield pa.record_batch({"a": edges[:, 0], "b": edges[:, 1]})


def _split_by_block_and_role(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        group_keys = 2 * batch["block"].to_numpy() + batch["visiting"].to_numpy(
            zero_copy_only=False
        )
        for start, stop in pairwise(
            [0, *(np.flatnonzero(np.diff(group_keys)) + 1), len(batch)]
        ):
            yield batch[start:stop]
