"""Compute the exact BPE token count of every prefix of a text using dynamic programming.

Removing the last token of an encoded word leaves the encoding of the rest. The count of a prefix is therefore
one more than that of the prefix before its last token, and that token can be derived from the last tokens of
shorter prefixes. This avoids re-encoding, even though appending a character can change many earlier tokens.
"""

import json
import math
import re
import unicodedata
from abc import ABC, abstractmethod
from typing import NamedTuple

from tokenizers import Tokenizer, normalizers

from acrewatt.llm.vocabulary import CONTRACTIONS, byte_symbols, get_merge_pairs

# Sentinel marking the start of a word in the last-token table. It never merges.
_WORD_START = -1
SPACE, DIGIT, LETTER, SYMBOL = range(4)
_PAIR_CACHE_SIZE = 500_000


class _BoundaryMergeCache(dict):
    """Maps (last token of a text, next token) to the first token merged across their boundary, or None.

    The last token was built through a chain of increasingly long suffix tokens. One of those merges with
    the next token if that merge ranks before the one that would have extended the suffix.
    """

    def __init__(self, model: dict):
        vocab = model["vocab"]
        pairs = get_merge_pairs(model)
        self.merges = {
            (vocab[left], vocab[right]): (rank, vocab[left + right])
            for rank, (left, right) in enumerate(pairs)
        }
        self.origins = {
            merged: (rank, right) for (_, right), (rank, merged) in self.merges.items()
        }
        usages = (
            (rank, part)
            for pair, (rank, _) in self.merges.items()
            for part in pair
            if part in self.origins
        )
        if len(self.origins) < len(pairs) or any(
            self.origins[part][0] > rank for rank, part in usages
        ):
            raise ValueError(
                "Every token must come from one merge, which ranks before the merges that use it."
            )

    def __missing__(self, pair: tuple[int, int]) -> int | None:
        (left, right), rank_limit, result = pair, math.inf, None
        while left is not None:
            rank, merged = self.merges.get((left, right), (math.inf, None))
            if rank < rank_limit:
                result = merged
            rank_limit, left = self.origins.get(left, (None, None))
        if len(self) > _PAIR_CACHE_SIZE:
            self.clear()
        self[pair] = result
        return result


class _PrefixState(NamedTuple):
    """Counter state after a prefix. `opening` holds the trailing characters that may start a contraction."""

    tokens: int = 0
    table_size: int = 0
    kind: int = SPACE
    opening: str = ""


class _BasePrefixCounter(ABC):
    """Base class holding the tables shared by all BPE prefix counters, built from a tokenizer's JSON string."""

    def __init__(self, description: str):
        config = json.loads(description)
        self.tokenizer = Tokenizer.from_str(description)
        vocab = config["model"]["vocab"]
        suffix = config["model"].get("end_of_word_suffix") or ""
        self.crossings = _BoundaryMergeCache(config["model"])
        self.widths = {
            token_id: len(token.removesuffix(suffix))
            for token, token_id in vocab.items()
        }
        self.byte_tokens = [
            (vocab[symbol], vocab[symbol + suffix]) for symbol in byte_symbols()
        ]
        special_patterns = [
            re.escape(token["content"]) for token in config["added_tokens"]
        ]
        self.specials = re.compile("|".join(special_patterns) or "(?!)")
        # DP tables: the last token and the token count at each byte, assuming its word continues.
        self.lasts: list[int] = []
        self.counts: list[int] = []

    def prefix_counts(self, text: str) -> list[int]:
        """Return a list whose element i is the token count of the first i code points encoded on their own."""
        counts, start = [0], 0
        for match in self.specials.finditer(text):
            self._count_ordinary(text[start : match.end() - 1], counts)
            counts.append(counts[match.start()] + 1)
            start = match.end()
        self._count_ordinary(text[start:], counts)
        return counts

    @abstractmethod
    def _count_ordinary(self, text: str, counts: list[int]) -> None:
        """Append a count per code point of a text without special tokens, continuing from `counts[-1]`."""

    def _last_token(self, token: int, index: int) -> tuple[int, int]:
        """Return the last token and token count of the prefix ending with byte token `token` at table `index`."""
        prev_index = index - 1
        while (merged := self.crossings[self.lasts[prev_index], token]) is not None:
            token = merged
            prev_index = index - self.widths[merged]
        return token, self.counts[prev_index] + 1


class BytePrefixCounter(_BasePrefixCounter):
    """Prefix counter for a plain byte-level tokenizer that preserves case and leading spaces.

    A prefix pre-tokenizes into the same words as the full text, with two exceptions at its end: whitespace that
    would have started the next word joins the preceding run, and an incomplete contraction is split.
    """

    def _count_ordinary(self, text: str, counts: list[int]) -> None:
        pre_tokenize = self.tokenizer.pre_tokenizer.pre_tokenize_str
        num_tokens = counts[-1]
        for _, (start, stop) in pre_tokenize(text):
            word = text[start:stop]
            boundary = text[start - 1 : start + 1] if start else ""
            # Python treats a few more characters as whitespace than the tokenizer does.
            extends_whitespace = (
                boundary.isspace() and len(pre_tokenize("\n" + boundary)) == 1
            )
            leading_counts = self._extend(word[0]) if extends_whitespace else []
            self.lasts, self.counts = [_WORD_START], [num_tokens]
            word_counts = self._extend(word)
            if len(word) == 3 and word in CONTRACTIONS:
                word_counts[1] = word_counts[0] + 1
            counts += leading_counts + word_counts[len(leading_counts) :]
            num_tokens = word_counts[-1]

    def _extend(self, text: str) -> list[int]:
        """Append `text` to the current word and return the token count after each code point."""
        results = []
        for char in text:
            for byte in char.encode():
                last_token, count = self._last_token(
                    self.byte_tokens[byte][0], len(self.lasts)
                )
                self.lasts.append(last_token)
                self.counts.append(count)
            results.append(count)
        return results


class PrefixCounter(_BasePrefixCounter):
    """Prefix counter for a lowercasing tokenizer with end-of-word suffixes."""

    def __init__(self, description: str):
        super().__init__(description)
        self.contractions = {
            word: len(self.tokenizer.model.tokenize(word)) for word in CONTRACTIONS
        }
        self.compose = normalizers.NFC().normalize_str
        self.spellings: dict[str, list] = {}

    def spelling(self, code_point: str) -> list:
        """Normalize a code point and return (character, class, byte tokens, end-of-word token) per character."""
        if code_point not in self.spellings:
            self.spellings[code_point] = []
            for char in self.tokenizer.normalizer.normalize_str(code_point):
                inner_tokens, end_tokens = zip(
                    *(self.byte_tokens[byte] for byte in char.encode()), strict=True
                )
                self.spellings[code_point].append(
                    (char, self._kind(char), inner_tokens, end_tokens[-1])
                )
        return self.spellings[code_point]

    def _count_ordinary(self, text: str, counts: list[int]) -> None:
        """Append a count per code point, backtracking when NFC normalization changes earlier characters."""
        state = _PrefixState(counts[-1])
        if text.isascii() or self.compose(text) == text:
            self._advance(state, text, counts)
            return
        cluster_start_state, cluster = state, ""
        for char in text:
            nfc_char = self.compose(char)
            # A combining mark that follows one of the same combining class cannot be reordered or composed.
            is_blocked = (
                cluster
                and unicodedata.combining(char)
                == unicodedata.combining(cluster[-1])
                > 0
            )
            nfc_cluster = (
                cluster + nfc_char if is_blocked else self.compose(cluster + char)
            )
            if nfc_cluster != cluster + nfc_char:
                state = self._advance(cluster_start_state, nfc_cluster, [])
            else:
                if not unicodedata.combining(nfc_char[0]):
                    cluster_start_state, nfc_cluster = state, nfc_char
                state = self._advance(state, nfc_char, [])
            cluster = nfc_cluster
            counts.append(state.tokens)

    def _advance(
        self, state: _PrefixState, text: str, results: list[int]
    ) -> _PrefixState:
        """Advance `state` over NFC-normalized text, appending the count after each code point to `results`."""
        num_tokens, table_size, word_class, pending = state
        last_tokens = self.lasts
        counts = self.counts
        find_last_token = self._last_token
        del last_tokens[table_size:], counts[table_size:]
        for code_point in text:
            for char, char_class, inner_tokens, end_token in self.spelling(code_point):
                if pending and pending + char in self.contractions:
                    # Each pending character of the contraction was already counted as a single-token word.
                    num_tokens += self.contractions[pending + char] - len(pending)
                    char_class = SPACE
                if char_class == SPACE:
                    word_class, pending = char_class, ""
                    continue
                if char_class == word_class != DIGIT:
                    pending = ""
                else:
                    word_class = char_class
                    pending = (
                        char
                        if char == "'"
                        else pending + char if pending == "'" else ""
                    )
                    last_tokens.append(_WORD_START)
                    counts.append(num_tokens)
                for token in inner_tokens:
                    last_token, count = find_last_token(token, len(last_tokens))
                    last_tokens.append(last_token)
                    counts.append(count)
                num_tokens = find_last_token(end_token, len(last_tokens) - 1)[1]
            results.append(num_tokens)
        return _PrefixState(num_tokens, len(last_tokens), word_class, pending)

    def _kind(self, char: str) -> int:
        """Classify a character using the tokenizer, whose Unicode version may differ from Python's."""
        pre_tokenize = self.tokenizer.pre_tokenizer.pre_tokenize_str
        if not pre_tokenize(char):
            return SPACE
        if len(pre_tokenize(2 * char)) == 2:
            return DIGIT
        return LETTER if len(pre_tokenize("a" + char)) == 1 else SYMBOL
