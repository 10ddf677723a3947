"""Tokenizer loading, and encoders that tokenize each distinct word once instead of once per occurrence."""

import json
import os
from collections.abc import Callable
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from acrewatt.llm.batches import get_text_buffers
from acrewatt.operators.keyed import is_broadcastable

VALUE_DTYPE = np.dtype("<i4")

# Normalization and pre-tokenization steps of a lowercasing tokenizer with an end-of-word suffix.
CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")
_WORD_PATTERN = "|".join(CONTRACTIONS) + r"|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_STEPS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]

# The pre-tokenization step of a plain byte-level tokenizer, and the regex it splits on.
_BYTE_STEPS = [
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": True,
    }
]
_BYTE_PATTERN = (
    "|".join(CONTRACTIONS) + r"| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# The separator contains a word boundary, so it can never occur inside a fragment.
_SEPARATOR = "\0| \0"

# Longer fragments can overflow the stack of tiktoken's regex engine.
_MAX_FAST_PATH_BYTES = 256

# Maps texts to a flat array of integers and the offsets that delimit each text's values.
Encoder = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in `directory`, which defaults to `$TOKENIZER_DIR`."""
    return str(Path(directory or os.environ["TOKENIZER_DIR"]) / name)


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast the contents of a tokenizer JSON file so that executors do not need a local copy."""
    if not is_broadcastable(Path(path).stat().st_size):
        raise ValueError(f"{path} is too large to be sent to every executor.")
    return spark.sparkContext.broadcast(Path(path).read_text(encoding="utf-8"))


def byte_symbols() -> list[str]:
    """Return each byte's symbol in a byte-level vocabulary: itself if visible, otherwise a code point from 256 up."""
    remapped_bytes = [
        byte for byte in range(256) if not chr(byte).isprintable() or chr(byte) == " "
    ]
    return [
        chr(256 + remapped_bytes.index(byte) if byte in remapped_bytes else byte)
        for byte in range(256)
    ]


def get_merge_pairs(model: dict) -> list[list[str]]:
    """Return the token pair of each BPE merge, in rank order."""
    return [
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    ]


def is_word_end_bpe(config: dict) -> bool:
    """Return whether the tokenizer config describes BPE over lowercased words with an end-of-word suffix."""
    return _is_plain_bpe(config, _WORD_STEPS) and bool(
        config["model"].get("end_of_word_suffix")
    )


def is_byte_bpe(config: dict) -> bool:
    """Return whether the tokenizer config describes byte-level BPE without normalization."""
    return _is_plain_bpe(config, _BYTE_STEPS) and not config["model"].get(
        "end_of_word_suffix"
    )


def _is_ranked_byte_bpe(config: dict) -> bool:
    """Return whether the config describes byte-level BPE with IDs for the 256 bytes first, then merges by rank."""
    model = config["model"]
    if not is_byte_bpe(config):
        return False
    return all(
        model["vocab"][left + right] == rank
        for rank, (left, right) in enumerate(get_merge_pairs(model), 256)
    )


def _is_plain_bpe(config: dict, expected_steps: list[dict]) -> bool:
    model = config["model"]
    has_options = any(
        model.get(option)
        for option in ("dropout", "continuing_subword_prefix", "ignore_merges")
    )
    return (
        "merges" in model
        and not has_options
        and _get_pipeline_steps(config) == expected_steps
        and _has_plain_special_tokens(config)
    )


def _get_pipeline_steps(config: dict) -> list[dict]:
    stages = filter(None, (config["normalizer"], config["pre_tokenizer"]))
    return [
        step
        for stage in stages
        for step in stage.get("normalizers") or stage.get("pretokenizers") or [stage]
    ]


def _has_plain_special_tokens(config: dict) -> bool:
    """Return whether all special tokens are matched verbatim and contain no fragment boundary."""
    return not any(
        any(
            token[option]
            for option in ("single_word", "lstrip", "rstrip", "normalized")
        )
        or _word_boundary_mask(np.frombuffer(token["content"].encode(), np.uint8)).any()
        for token in config["added_tokens"]
    )


def _word_boundary_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask over byte offsets 0 to `len(data)` marking where both tokenizer types always end a token.

    These boundaries fall between a visible character and a space or newline, and between a letter and punctuation.
    """
    is_punctuation = np.isin(np.arange(256), list(b'!"#$%&()*,.:;?'))
    is_visible = (data > 0x20) & (data < 0x7F)
    is_visible[1:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
    is_letter = ((data | 0x20) >= ord("a")) & ((data | 0x20) <= ord("z"))
    next_bytes = data[1:]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (
        is_visible[:-1] & ((next_bytes == 0x20) | (next_bytes == 0x0A))
        | is_letter[:-1] & is_punctuation[next_bytes]
    )
    return is_boundary


def per_fragment(
    compute: Callable[[pa.Array], pa.Array], texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Split texts at word boundaries and encode each distinct fragment once, returning `Encoder` output.

    `compute` must return one binary value per fragment: its integers packed as `VALUE_DTYPE`.
    """
    data, offsets = get_text_buffers(texts)
    is_boundary = _word_boundary_mask(data)
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    fragments = pa.LargeStringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
    )
    dict_encoded = fragments.dictionary_encode()
    values, value_offsets = _unpack_int_arrays(
        compute(dict_encoded.dictionary).take(dict_encoded.indices)
    )
    return values, value_offsets[np.searchsorted(boundaries, offsets)]


def make_id_encoder(tokenizer_json: str) -> Encoder:
    """Build an encoder that returns the tokenizer's token IDs without adding special tokens, truncating or padding.

    For plain byte-level BPE, distinct words are encoded with tiktoken, which applies the same merges much faster.
    """
    config = json.loads(tokenizer_json)
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode_individually(texts: pa.Array) -> pa.Array:
        encodings = (
            tokenizer.encode(text, add_special_tokens=False)
            for text in texts.to_pylist()
        )
        return pa.array(
            [np.array(encoding.ids, VALUE_DTYPE).tobytes() for encoding in encodings],
            pa.large_binary(),
        )

    if not _is_ranked_byte_bpe(config):
        return lambda texts: _unpack_int_arrays(encode_individually(texts))
    tiktoken_encoding = _to_tiktoken(config)

    def encode_batch(fragments: pa.Array) -> pa.Array:
        is_long = pc.greater(pc.binary_length(fragments), _MAX_FAST_PATH_BYTES)
        joined = _SEPARATOR.join(
            ["", *pc.if_else(is_long, "", fragments).to_numpy(zero_copy_only=False), ""]
        )
        ids = tiktoken_encoding.encode_to_numpy(joined, allowed_special="all").astype(
            VALUE_DTYPE
        )
        is_separator = ids == tiktoken_encoding.max_token_value
        offsets = (
            np.flatnonzero(is_separator) - np.arange(len(fragments) + 1)
        ) * VALUE_DTYPE.itemsize
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(ids[~is_separator])]
        fast_path_ids = pa.Array.from_buffers(
            pa.large_binary(), len(fragments), buffers
        )
        return pc.replace_with_mask(
            fast_path_ids, is_long, encode_individually(fragments.filter(is_long))
        )

    return partial(per_fragment, encode_batch)


def _to_tiktoken(config: dict) -> tiktoken.Encoding:
    """Convert the vocabulary to a tiktoken encoding, adding `_SEPARATOR` as a special token with the highest ID."""
    vocabulary = config["model"]["vocab"]
    symbol_to_byte = {ord(symbol): byte for byte, symbol in enumerate(byte_symbols())}
    tokens = [*byte_symbols(), *map("".join, get_merge_pairs(config["model"]))]
    ranks = {
        token.translate(symbol_to_byte).encode("latin-1"): vocabulary[token]
        for token in tokens
    }
    special_tokens = {token["content"]: token["id"] for token in config["added_tokens"]}
    special_tokens[_SEPARATOR] = (
        max([*vocabulary.values(), *special_tokens.values()]) + 1
    )
    return tiktoken.Encoding(
        "given",
        pat_str=_BYTE_PATTERN,
        mergeable_ranks=ranks,
        special_tokens=special_tokens,
    )


def _unpack_int_arrays(binary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = get_text_buffers(binary)
    return data.view(VALUE_DTYPE), offsets // VALUE_DTYPE.itemsize
