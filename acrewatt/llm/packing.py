"""Pack tokenized documents into training sequences using harmonic bin packing (Lee and Lee, 1985).

A chunk longer than 1/(k+1) of the sequence capacity, and at most 1/k of it, belongs to size class k. A
sequence of that class is closed once it holds k chunks. Chunks are classified independently, so each task
packs its own documents with one open sequence per class and no shuffle is needed.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate, chain, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from acrewatt.functions.batching import configure_arrow_batch_size
from acrewatt.llm.batches import iter_slices
from acrewatt.llm.columns import sanitize_text
from acrewatt.llm.vocabulary import (
    VALUE_DTYPE,
    Encoder,
    make_id_encoder,
    broadcast_tokenizer,
)

_INT_COLUMNS = ("doc_id", "start", "length", "doc_tokens", "sequence_id", "offset")
_CHUNK_SCHEMA = pa.schema(
    [*((name, pa.int64()) for name in _INT_COLUMNS), ("ids", pa.binary())]
)
_TOKENS_PER_BATCH = 2**20
_SEQUENCES_PER_PARTITION = 2**33


class Chunk(NamedTuple):
    """A contiguous slice of one document's token ids."""

    doc_id: int | None
    start: int
    length: int
    doc_tokens: int
    ids: bytes


@dataclass(frozen=True)
class HarmonicPacker:
    """Splits documents into chunks and packs them into sequences of at most `capacity` tokens.

    Chunks of at most 1/`classes` of the capacity share the last size class, which is packed next-fit. A
    document is split into full sequences and a remainder. If the remainder would leave more than a `slack`
    fraction of its slot empty, it is split further into chunks that fit their classes. With a `slack` of 1,
    only documents longer than a sequence are split.
    """

    capacity: int = 2048
    classes: int = 32
    slack: float = 0.03

    def __post_init__(self):
        if self.capacity < 1 or self.classes < 1:
            raise ValueError("There must be room for a token, and at least one class.")

    def class_of(self, length: int) -> int:
        """Return the size class: how many chunks of this length fit in a sequence, capped at `classes`."""
        return min(self.capacity // length, self.classes)

    def piece_lengths(self, num_tokens: int) -> tuple[int, ...]:
        """Return the chunk lengths for a document of `num_tokens` tokens."""
        num_full, remainder = divmod(num_tokens, self.capacity)
        return (self.capacity,) * num_full + self._cuts[remainder]

    @cached_property
    def _cuts(self) -> list[tuple[int, ...]]:
        """Split each length into the fewest chunks that fit their classes, maximizing the shortest chunk."""
        slot_sizes = sorted(
            {self.capacity // size_class for size_class in range(1, self.classes + 1)}
            - {0}
        )
        splits = [()]
        for length in range(1, self.capacity):
            size_class = self.class_of(length)
            if size_class == self.classes or length >= (1 - self.slack) * (
                self.capacity // size_class
            ):
                splits.append((length,))
            else:
                candidates = [
                    (size, *splits[length - size])
                    for size in slot_sizes
                    if size < length
                ]
                splits.append(
                    min(candidates, key=lambda lengths: (len(lengths), -min(lengths)))
                )
        return splits

    def sequences(self, chunks: Iterable[Chunk]) -> Iterator[list[Chunk]]:
        """Pack chunks by size class, then merge the remaining open sequences using first-fit decreasing."""
        open_sequences = {size_class: [] for size_class in range(1, self.classes + 1)}
        last_class_tokens = 0
        for chunk in chunks:
            size_class = self.class_of(chunk.length)
            if size_class == self.classes:
                last_class_tokens += chunk.length
                if last_class_tokens > self.capacity:
                    yield open_sequences[size_class]
                    open_sequences[size_class], last_class_tokens = [], chunk.length
            open_sequences[size_class].append(chunk)
            if len(open_sequences[size_class]) == size_class < self.classes:
                yield open_sequences[size_class]
                open_sequences[size_class] = []
        yield from self._first_fit(filter(None, open_sequences.values()))

    def _first_fit(self, open_sequences: Iterable[list[Chunk]]) -> list[list[Chunk]]:
        def count_tokens(chunks: list[Chunk]) -> int:
            return sum(chunk.length for chunk in chunks)

        sequences = []
        for chunks in sorted(open_sequences, key=count_tokens, reverse=True):
            if target := next(
                (
                    seq
                    for seq in sequences
                    if count_tokens(seq + chunks) <= self.capacity
                ),
                None,
            ):
                target += chunks
            else:
                sequences.append(chunks)
        return sequences


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    eos_id: int,
    packer: HarmonicPacker = HarmonicPacker(),
) -> DataFrame:
    """Tokenize each text, append `eos_id`, and pack the tokens so that each belongs to exactly one chunk.

    Returns one row per chunk with its `doc_id`, its `start` and `length` within the document's `doc_tokens`
    tokens, its `sequence_id` and `offset` in that sequence, and its `ids` as little-endian 32-bit integers.
    A null or empty text yields one chunk containing only `eos_id`. Rows with a null or duplicate `doc_id`
    are packed like any other.

    Sequence ids are unique but not consecutive. Documents are sorted within each partition so that task
    retries produce the same packing.
    """
    configure_arrow_batch_size(docs.sparkSession)
    tokenizer_broadcast = broadcast_tokenizer(docs.sparkSession, tokenizer_path)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        chunks = _pieces(
            chain([first_batch], batches),
            make_id_encoder(tokenizer_broadcast.value),
            eos_id,
            packer,
        )
        indexed_sequences = enumerate(
            packer.sequences(chunks),
            first_batch["partition"][0].as_py() * _SEQUENCES_PER_PARTITION,
        )
        while sequences := list(
            islice(indexed_sequences, _TOKENS_PER_BATCH // packer.capacity + 1)
        ):
            rows = [
                row
                for sequence_id, sequence in sequences
                for row in _iter_chunk_rows(sequence_id, sequence)
            ]
            yield pa.record_batch(list(zip(*rows, strict=True)), schema=_CHUNK_SCHEMA)

    texts_df = docs.select(
        F.col("doc_id").cast("bigint"), sanitize_text().alias("text")
    )
    sorted_df = texts_df.sortWithinPartitions("doc_id", "text").withColumn(
        "partition", F.spark_partition_id()
    )
    return sorted_df.mapInArrow(pack_partition, from_arrow_schema(_CHUNK_SCHEMA))


def assemble_sequences(
    chunks: DataFrame, pad_id: int, capacity: int = HarmonicPacker.capacity
) -> DataFrame:
    """Return one row per `sequence_id` with `ids` padded to `capacity` and its chunks' `doc_ids` and `lengths`."""
    sorted_chunks = F.array_sort(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, chunk_ids: F.concat(acc, chunk_ids)
    )
    padded_ids = F.rpad(
        ids,
        capacity * VALUE_DTYPE.itemsize,
        F.lit(np.array(pad_id, VALUE_DTYPE).tobytes()),
    )
    sequences_df = (
        chunks.groupBy("sequence_id")
        .agg(sorted_chunks.alias("parts"))
        .withColumn("ids", padded_ids)
    )
    return sequences_df.selectExpr(
        "sequence_id", "ids", "parts.doc_id AS doc_ids", "parts.length AS lengths"
    )


def _pieces(
    batches: Iterator[pa.RecordBatch],
    encode: Encoder,
    eos_id: int,
    packer: HarmonicPacker,
) -> Iterator[Chunk]:
    for batch in batches:
        for rows in iter_slices(batch["text"]):
            ids, offsets = encode(batch["text"][rows])
            ids, pos = np.insert(ids, offsets[1:], eos_id), 0
            for doc_id, num_tokens in zip(
                batch["doc_id"][rows].to_pylist(),
                (np.diff(offsets) + 1).tolist(),
                strict=True,
            ):
                doc_start = pos
                for length in packer.piece_lengths(num_tokens):
                    yield Chunk(
                        doc_id,
                        pos - doc_start,
                        length,
                        num_tokens,
                        ids[pos : pos + length].tobytes(),
                    )
                    pos += length


def _iter_chunk_rows(sequence_id: int, chunks: list[Chunk]) -> Iterator[tuple]:
    for chunk, end in zip(
        chunks, accumulate(chunk.length for chunk in chunks), strict=True
    ):
        yield chunk.doc_id, chunk.start, chunk.length, chunk.doc_tokens, sequence_id, end - chunk.length, chunk.ids
