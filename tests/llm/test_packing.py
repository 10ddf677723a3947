import random
import zlib
from collections import defaultdict
from itertools import accumulate

import numpy as np
import pytest
from tokenizers import Tokenizer

from acrewatt.llm.packing import (
    HarmonicPacker,
    Chunk,
    assemble_sequences,
    pack_documents,
)
from acrewatt.llm.queries import PACKING_TOKENIZER, build_packed_chunks
from acrewatt.llm.vocabulary import resolve_tokenizer_path
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    table,
    with_conflicting_columns,
)
from tests.support import collect_records


def group_rows(
    rows: list[dict], group_key: str, sort_key: str
) -> dict[int, list[dict]]:
    groups = defaultdict(list)
    for row in sorted(rows, key=lambda row: row[sort_key]):
        groups[row[group_key]].append(row)
    return groups


def is_contiguous(chunks: list[dict], position_col: str) -> bool:
    return [chunk[position_col] for chunk in chunks] == [
        0,
        *accumulate(chunk["length"] for chunk in chunks[:-1]),
    ]


def packed_lengths(packer: HarmonicPacker, doc_lengths: list[int]) -> list[list[int]]:
    chunks = (
        Chunk(0, 0, length, doc_tokens, b"")
        for doc_tokens in doc_lengths
        for length in packer.piece_lengths(doc_tokens)
    )
    return [
        [chunk.length for chunk in sequence] for sequence in packer.sequences(chunks)
    ]


def test_chunks_reconstruct_each_documents_token_ids(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(seed * 7, seed) for seed in range(150)),
        " a" * 2047,
        " a" * 2048,
    ]
    rows = collect_records(
        build_packed_chunks(with_conflicting_columns(documents(spark, texts)))
    )
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(PACKING_TOKENIZER))
    chunks_by_doc = group_rows(rows, "doc_id", "start")
    for doc_id, text in enumerate(texts):
        ids, chunks = [
            *tokenizer.encode(text or "", add_special_tokens=False).ids,
            1,
        ], chunks_by_doc[doc_id]
        assert (
            b"".join(chunk["ids"] for chunk in chunks) == np.array(ids, "<u4").tobytes()
        )
        assert is_contiguous(chunks, "start") and {
            chunk["doc_tokens"] for chunk in chunks
        } == {len(ids)}
    assert all(
        row["ids_crc32"] == zlib.crc32(row["ids"])
        and 4 * row["length"] == len(row["ids"])
        for row in rows
    )
    for chunks in group_rows(rows, "sequence_id", "offset").values():
        assert (
            is_contiguous(chunks, "offset")
            and sum(chunk["length"] for chunk in chunks) <= 2048
        )


def test_sequence_ids_stay_unique_when_one_task_packs_several_partitions(spark):
    rows = collect_records(
        build_packed_chunks(documents(spark, ["text"] * 30)).coalesce(1)
    )
    assert len({(row["sequence_id"], row["offset"]) for row in rows}) == 30


def test_each_size_class_packs_fixed_chunk_count_per_sequence():
    packer = HarmonicPacker(capacity=12, classes=4, slack=1)
    sequences = packed_lengths(packer, [5, 4, 7, 6, 4, 3, 3, 3, 2, 4, 2, 29, 4])
    assert sequences == [[7], [5, 6], [4, 4, 4], [3, 3, 3, 2], [12], [12], [5, 4, 2]]


def test_chunking_keeps_padding_and_split_count_low():
    rng = random.Random(1)
    doc_lengths = [int(rng.lognormvariate(6.3, 1)) + 1 for _ in range(5000)]
    sequences = packed_lengths(HarmonicPacker(), doc_lengths)
    assert (
        sum(map(sum, sequences)) == sum(doc_lengths)
        and max(map(sum, sequences)) <= 2048
    )
    assert sum(doc_lengths) / (2048 * len(sequences)) > 0.98
    assert sum(map(len, sequences)) < 2.3 * len(doc_lengths)


@pytest.mark.parametrize("capacity, classes", [(1, 32), (7, 32), (100, 1), (100, 2)])
def test_packing_preserves_token_count_at_any_capacity(capacity, classes):
    sequences = packed_lengths(
        HarmonicPacker(capacity, classes, slack=0), list(range(1, 250))
    )
    assert sum(map(sum, sequences)) == sum(range(250)) and all(
        0 < sum(sequence) <= capacity for sequence in sequences
    )


def test_assembles_padded_sequences_with_duplicate_and_null_doc_ids(spark):
    docs_df = table(spark, "documents", [(1, "a"), (1, "a"), (None, None)]).coalesce(1)
    chunks_df = pack_documents(
        docs_df,
        resolve_tokenizer_path(PACKING_TOKENIZER),
        1,
        HarmonicPacker(capacity=8),
    )
    [sequence] = collect_records(assemble_sequences(chunks_df, pad_id=0, capacity=8))
    assert np.frombuffer(sequence["ids"], "<u4").tolist() == [64, 1, 64, 1, 1, 0, 0, 0]
    assert (sequence["doc_ids"], sequence["lengths"]) == ([1, 1, None], [2, 2, 1])
