"""Token counts for every prefix of a text, with lookups and truncation that need no further tokenization."""

import json
from collections.abc import Callable
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from acrewatt.llm.batches import to_list_array, counts_to_offsets, apply_sliced_udf
from acrewatt.llm.columns import sanitize_text
from acrewatt.llm.lockstep_bpe import MAX_FRAGMENT_CHARS, LockstepCounter
from acrewatt.llm.prefix_bpe import BytePrefixCounter, PrefixCounter
from acrewatt.llm.vocabulary import (
    VALUE_DTYPE,
    is_byte_bpe,
    is_word_end_bpe,
    per_fragment,
    broadcast_tokenizer,
)

# Maximum number of short fragments whose counts are cached per task.
_FRAGMENT_CACHE_SIZE = 500_000


def with_prefix_counts(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add `prefix_tokens`, whose i-th element is the number of tokens in the text's first i code points.

    Each count exactly matches tokenizing that prefix on its own, with no tokens prepended or appended.
    A special token string in the text counts as one token. Counts are not monotonic, since a complete word
    may need fewer tokens than its prefix. Null or empty text yields an empty array.

    The tokenizer must be byte-level BPE or lowercasing BPE with end-of-word markers; others raise ValueError.
    """
    tokenizer_broadcast = broadcast_tokenizer(docs.sparkSession, tokenizer_path)
    config = json.loads(tokenizer_broadcast.value)
    if not (is_byte_bpe(config) or is_word_end_bpe(config)):
        raise ValueError(
            f"{tokenizer_path} is neither byte-level BPE nor lower-cased BPE with word-end marks."
        )
    return docs.withColumn(
        "prefix_tokens",
        apply_sliced_udf(
            lambda: make_prefix_count_fn(tokenizer_broadcast.value),
            "array<int>",
            "text",
        ),
    )


def make_prefix_count_fn(tokenizer_json: str) -> Callable[[pa.Array], pa.Array]:
    """Build a function that maps texts to prefix token counts, caching the count deltas of each distinct word."""
    has_word_ends = is_word_end_bpe(json.loads(tokenizer_json))
    cache = {}
    counter = (
        PrefixCounter(tokenizer_json)
        if has_word_ends
        else BytePrefixCounter(tokenizer_json)
    )
    lockstep_counter = LockstepCounter(counter) if has_word_ends else None

    def cache_batch_deltas(fragments: list[str]) -> None:
        deltas, offsets = lockstep_counter.changes(fragments)
        packed = deltas.astype(VALUE_DTYPE).tobytes()
        byte_offsets = (offsets * VALUE_DTYPE.itemsize).tolist()
        cache.update(
            zip(
                fragments,
                (packed[start:stop] for start, stop in pairwise(byte_offsets)),
                strict=True,
            )
        )

    def compute_fragment_deltas(fragment: str) -> bytes:
        deltas = np.diff(counter.prefix_counts(fragment)).astype(VALUE_DTYPE).tobytes()
        if len(fragment) <= MAX_FRAGMENT_CHARS:
            cache[fragment] = deltas
        return deltas

    def get_deltas(distinct_fragments: pa.Array) -> pa.Array:
        if len(cache) > _FRAGMENT_CACHE_SIZE:
            cache.clear()
        fragments = distinct_fragments.to_numpy(zero_copy_only=False)
        deltas = pa.array(list(map(cache.get, fragments)), pa.large_binary())
        cache_misses = fragments[deltas.is_null().to_numpy(zero_copy_only=False)]
        if lockstep_counter:
            cache_batch_deltas(list(filter(lockstep_counter.accepts, cache_misses)))
        new_deltas = [
            cache.get(fragment) or compute_fragment_deltas(fragment)
            for fragment in cache_misses
        ]
        return pc.replace_with_mask(
            deltas, deltas.is_null(), pa.array(new_deltas, pa.large_binary())
        )

    def count_prefix_tokens(texts: pa.Array) -> pa.Array:
        deltas, offsets = per_fragment(get_deltas, texts)
        totals = counts_to_offsets(deltas)
        lengths = np.diff(offsets)
        return to_list_array(
            (totals[1:] - np.repeat(totals[offsets[:-1]], lengths)).astype(np.int32),
            lengths,
        )

    return count_prefix_tokens


def tokens_in_prefix(prefix_length: Column | int) -> Column:
    """Look up in `prefix_tokens` the count for the first `prefix_length` code points, or the full text if shorter."""
    last_index = F.least(F.lit(prefix_length), F.size("prefix_tokens")).cast("int") - 1
    return F.coalesce(F.get("prefix_tokens", last_index), F.lit(0)).cast("bigint")


def total_tokens() -> Column:
    """Return the token count of the full text, using `prefix_tokens`."""
    return tokens_in_prefix(F.size("prefix_tokens"))


def longest_prefix_within(budget: Column | int) -> Column:
    """Return the length in code points of the longest prefix within `budget` tokens, using `prefix_tokens`."""
    length = F.size("prefix_tokens").cast("bigint")
    valid_lengths = F.transform(
        "prefix_tokens", lambda count, index: F.when(count <= budget, index + 1)
    )
    return F.when(total_tokens() <= budget, length).otherwise(
        F.coalesce(F.array_max(valid_lengths), F.lit(0))
    )


def truncate_to_budget(docs: DataFrame, budget: Column | int) -> DataFrame:
    """Truncate `text` and `prefix_tokens` to the longest prefix with at most `budget` tokens."""
    truncated_counts = F.slice(
        "prefix_tokens", 1, longest_prefix_within(budget).cast("int")
    )
    truncated_docs = docs.withColumn("prefix_tokens", truncated_counts)
    return truncated_docs.withColumn(
        "text", F.substring(sanitize_text(), 1, F.size("prefix_tokens"))
    )
