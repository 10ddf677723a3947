from itertools import product
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, normalizers

from acrewatt.llm import token_counts
from acrewatt.llm.lockstep_bpe import LockstepCounter
from acrewatt.llm.prefix_bpe import PrefixCounter
from acrewatt.llm.vocabulary import make_id_encoder, resolve_tokenizer_path
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    conflicting_columns_are_intact,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import keyed

# Contractions, special tokens, characters that compose or change length when lowercased, and uncommon whitespace.
EDGE_CASE_FRAGMENTS = [
    *"'revlsa \n\t!.,1=İΣéß😀’\x00\x1c \u0085 ̸̣́각ཱིÅ",
    *("the", "ing", "</w>", "<|", "<|endoftext|>", "<|startoftext|>"),
]
RARE_CODE_POINTS = range(0xE000, 0x20000, 7)
TEXTS = st.lists(
    st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=14).map("".join)
    | st.text(max_size=12),
    max_size=8,
)


@pytest.fixture(scope="module")
def path():
    return resolve_tokenizer_path("word_bpe_49k.json")


@pytest.fixture(scope="module")
def count(path):
    tokenizer = Tokenizer.from_file(path)
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_prefix_counts_match_encoding_each_prefix(name):
    tokenizer_json = Path(resolve_tokenizer_path(name)).read_text(encoding="utf-8")
    tokenizer = Tokenizer.from_str(tokenizer_json)
    count_prefix_tokens = token_counts.make_prefix_count_fn(tokenizer_json)

    def count_tokens(text):
        return len(tokenizer.encode(text, add_special_tokens=False))

    @settings(max_examples=400, deadline=None, database=None)
    @given(TEXTS.filter(bool))
    @example(["".join(chars) for chars in product("'re \n\x1c\xa0", repeat=5)])
    @example([generate_text(150, 5), *EDGE_CASE_TEXTS[1:8]])
    def check_prefix_counts(texts):
        expected = [
            [count_tokens(text[: end + 1]) for end in range(len(text))]
            for text in texts
        ]
        assert count_prefix_tokens(pa.array(texts)).to_pylist() == expected

    check_prefix_counts()


def test_lockstep_counts_match_per_word_counts(path, count):
    prefix_counter = PrefixCounter(Path(path).read_text(encoding="utf-8"))
    lockstep_counter = LockstepCounter(prefix_counter)
    words = [
        *generate_text(3000, 4).split(),
        *(f" a{chr(code)}{chr(code)}ing 42!?" for code in range(0, 0xD800, 11)),
        "",
        " ",
    ]
    words = list(
        filter(
            lockstep_counter.accepts,
            [*words, "İSTANBUL", "=" * 40, "a" * 40, "😀" * 40],
        )
    )
    deltas, offsets = lockstep_counter.changes(words)
    assert len(words) > 7500 and not len(lockstep_counter.changes([])[0])
    for word, start, stop in zip(words, offsets, offsets[1:], strict=False):
        assert [0, *deltas[start:stop].cumsum()] == prefix_counter.prefix_counts(word)
        assert deltas[start:stop].sum() == count(word)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_deduplicating_words_before_encoding_preserves_token_ids(name):
    tokenizer_json = Path(resolve_tokenizer_path(name)).read_text(encoding="utf-8")
    tokenizer = Tokenizer.from_str(tokenizer_json)
    encode = make_id_encoder(tokenizer_json)

    @settings(max_examples=400, deadline=None, database=None)
    @given(TEXTS.filter(bool))
    @example(
        [
            "\0| \0 a\0| \0",
            " " * 100_000 + "a",
            "".join(f"a{chr(code)}'s " for code in RARE_CODE_POINTS),
        ]
    )
    def check_token_ids(texts):
        ids, offsets = encode(pa.array(texts))
        for text, start, stop in zip(texts, offsets, offsets[1:], strict=False):
            assert (
                ids[start:stop].tolist()
                == tokenizer.encode(text, add_special_tokens=False).ids
            )

    check_token_ids()


def test_counts_long_runs_of_combining_marks_and_spaces(path, count):
    texts = ["e" + "\u0301" * 50_000, "e\u0301" * 50_000, " " * 500_000 + "a"]
    prefix_counts = token_counts.make_prefix_count_fn(
        Path(path).read_text(encoding="utf-8")
    )(pa.array(texts))
    assert [counts[-1] for counts in prefix_counts.to_pylist()] == list(
        map(count, texts)
    )


def test_edge_case_texts_have_correct_total_and_prefix_counts(spark, path, count):
    counts_df = token_counts.with_prefix_counts(
        with_conflicting_columns(documents(spark, EDGE_CASE_TEXTS)), path
    )
    count_cols = {
        "total": token_counts.total_tokens(),
        "start": token_counts.tokens_in_prefix(9),
    }
    results = keyed(counts_df.withColumns(count_cols).drop("prefix_tokens"), "doc_id")
    for doc_id, text in enumerate(EDGE_CASE_TEXTS):
        assert (results[doc_id]["total"], results[doc_id]["start"]) == (
            count(text),
            count((text or "")[:9]),
        )
    assert conflicting_columns_are_intact(results.values())


@pytest.mark.parametrize("budget", [0, 1, 7])
def test_truncation_keeps_longest_prefix_within_budget(spark, path, count, budget):
    texts = [
        None,
        "",
        "  international law",
        "a",
        generate_text(20, 1),
        generate_text(3, 2),
    ]
    counts_df = token_counts.with_prefix_counts(documents(spark, texts), path)
    results = keyed(token_counts.truncate_to_budget(counts_df, budget), "doc_id")
    for doc_id, text in enumerate(text or "" for text in texts):
        max_length = max(
            end for end in range(len(text) + 1) if count(text[:end]) <= budget
        )
        assert (
            results[doc_id]["text"] == text[:max_length]
            and len(results[doc_id]["prefix_tokens"]) == max_length
        )


def test_unsupported_tokenizer_is_rejected(spark, tmp_path):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path("byte_bpe_50k.json"))
    unsupported_path = str(tmp_path / "other.json")
    tokenizer.normalizer = normalizers.NFKC()
    tokenizer.save(unsupported_path)
    with pytest.raises(ValueError, match="word-end"):
        token_counts.with_prefix_counts(documents(spark, ["a"]), unsupported_path)
