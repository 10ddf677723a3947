"""Vectorized version of the `prefix_bpe` dynamic programming algorithm for batches of short fragments.

NumPy processes all words in lockstep, one byte position at a time, so the Python loop runs once per
byte of the longest word instead of once per byte of every word.
"""

import numpy as np
import pandas as pd

from acrewatt.llm.batches import counts_to_offsets, ragged_indices
from acrewatt.llm.prefix_bpe import DIGIT, SPACE, PrefixCounter

# Longer fragments are rare and would add iterations that process very few words.
MAX_FRAGMENT_CHARS = 40

_NONE = -1


class LockstepCounter:
    """Vectorized token counter that gives the same counts as `PrefixCounter` for the fragments it `accepts`."""

    def __init__(self, counter: PrefixCounter):
        self.counter = counter
        self.size = max(counter.widths) + 1
        # Merges are in rank order, so a pair's position in the index is its merge rank.
        left, right = (
            np.array(list(counter.crossings.merges), np.int64).reshape(-1, 2).T
        )
        self.pairs = pd.Index(left * self.size + right)
        self.merged = np.array(
            [merged for _, merged in counter.crossings.merges.values()], np.int64
        )
        self.ranks, self.right_parts, self.widths = np.full((3, self.size), _NONE)
        self.ranks[self.merged], self.right_parts[self.merged] = (
            np.arange(len(right)),
            right,
        )
        self.widths[list(counter.widths)] = list(counter.widths.values())

    def accepts(self, fragment: str) -> bool:
        """Return whether a fragment is short and has no contractions, special tokens or composable characters."""
        if (
            len(fragment) > MAX_FRAGMENT_CHARS
            or "'" in fragment
            or self.counter.specials.search(fragment)
        ):
            return False
        return fragment.isascii() or self.counter.compose(fragment) == fragment

    def changes(self, fragments: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the token count delta for each code point in its fragment, and the fragment offsets."""
        offsets = counts_to_offsets(np.fromiter(map(len, fragments), np.int64))
        code_points = np.frombuffer("".join(fragments).encode("utf-32-le"), "<u4")
        codes, unique_code_points = pd.factorize(code_points)
        byte_rows = [
            self._byte_rows(chr(code_point))
            for code_point in unique_code_points.tolist()
        ]
        row_offsets = counts_to_offsets(np.fromiter(map(len, byte_rows), np.int64))
        char_indices, byte_indices = ragged_indices(np.diff(row_offsets)[codes])
        byte_table = np.array(
            [row for rows in byte_rows for row in rows], np.int64
        ).reshape(-1, 4)
        char_class, is_first_byte, inner_tokens, word_end_tokens = byte_table.T[
            :, row_offsets[codes][char_indices] + byte_indices
        ]

        fragment_indices = ragged_indices(np.diff(offsets))[0][char_indices]
        is_word_start = (np.diff(char_class, prepend=_NONE) != 0) | (
            np.diff(fragment_indices, prepend=_NONE) != 0
        )
        is_word_start |= (char_class == DIGIT) & (is_first_byte == 1)
        non_space = char_class != SPACE
        counts = self._word_counts(
            inner_tokens[non_space],
            word_end_tokens[non_space],
            is_word_start[non_space],
        )
        deltas = np.where(is_word_start[non_space], counts, np.diff(counts, prepend=0))
        return (
            np.bincount(char_indices[non_space], deltas, len(code_points)).astype(
                np.int64
            ),
            offsets,
        )

    def _byte_rows(self, raw_char: str) -> list[tuple[int, bool, int, int]]:
        """Return (character class, is first byte, inner token, word-end token) per byte of the lowercased input."""
        return [
            (char_class, byte_index == 0, *self.counter.byte_tokens[byte])
            for character, char_class, *_ in self.counter.spelling(raw_char)
            for byte_index, byte in enumerate(character.encode())
        ]

    def _word_counts(
        self,
        inner_tokens: np.ndarray,
        word_end_tokens: np.ndarray,
        is_word_start: np.ndarray,
    ) -> np.ndarray:
        """Return, for each byte, the token count its word would have if it ended at that byte."""
        all_positions = np.arange(len(inner_tokens))
        offsets_in_word = all_positions - np.maximum.accumulate(
            all_positions * is_word_start
        )
        last_tokens, counts = np.zeros((2, len(inner_tokens)), np.int64)

        def apply_merges(
            tokens: np.ndarray, positions: np.ndarray
        ) -> tuple[np.ndarray, np.ndarray]:
            active = np.flatnonzero(offsets_in_word[positions] > 0)
            while len(active):
                merged = self._crossings(
                    last_tokens[positions[active] - self.widths[tokens[active]]],
                    tokens[active],
                )
                active = active[merged != _NONE]
                tokens[active] = merged[merged != _NONE]
                active = active[
                    self.widths[tokens[active]] <= offsets_in_word[positions[active]]
                ]
            widths = self.widths[tokens]
            return (
                tokens,
                np.where(
                    widths <= offsets_in_word[positions], counts[positions - widths], 0
                )
                + 1,
            )

        for positions in np.split(
            np.argsort(offsets_in_word.astype(np.int16), kind="stable"),
            np.cumsum(np.bincount(offsets_in_word)),
        ):
            last_tokens[positions], counts[positions] = apply_merges(
                inner_tokens[positions], positions
            )
        return apply_merges(word_end_tokens, all_positions)[1]

    def _crossings(
        self, left_tokens: np.ndarray, right_tokens: np.ndarray
    ) -> np.ndarray:
        """Return the first token merged across the boundary of each left/right token pair, or `_NONE`."""
        merged_tokens = np.full(len(right_tokens), _NONE)
        active = np.arange(len(right_tokens))
        rank_limit = len(self.merged)
        while len(active):
            ranks = self.pairs.get_indexer(
                left_tokens * self.size + right_tokens[active]
            )
            mergeable = np.flatnonzero((ranks != _NONE) & (ranks < rank_limit))
            merged_tokens[active[mergeable]] = self.merged[ranks[mergeable]]
            composite = np.flatnonzero(self.ranks[left_tokens] != _NONE)
            active = active[composite]
            rank_limit = self.ranks[left_tokens[composite]]
            left_tokens = self.right_parts[left_tokens[composite]]
        return merged_tokens
