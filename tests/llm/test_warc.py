"""Tests for WARC reading, writing and recovery. All records and their corruption are synthetic."""

import gzip
import hashlib
import random
import tracemalloc
import zlib
from collections import Counter
from itertools import accumulate, pairwise

import pyarrow as pa
import pytest

from acrewatt.llm.salvage import (
    MAX_RECORD_BYTES,
    WarcEntry,
    last_record_end,
    recover_entries,
)
from acrewatt.llm.warc import (
    build_page_index,
    read_archives,
    recover_archives,
    write_archives,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    generate_text,
    table,
    with_conflicting_columns,
)
from tests.support import keyed, collect_records

PAYLOADS = [generate_text(12, seed).encode() for seed in range(3)]


def record(payload: bytes, extra: str = "") -> bytes:
    headers = (
        "WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:test:1>\r\nWARC-Date: 2020-01-01T00:00:00Z\r\n"
        f"{extra}WARC-Block-Digest: sha1:{hashlib.sha1(payload).hexdigest()}\r\nContent-Length: {len(payload)}\r\n\r\n"
    )
    return headers.encode() + payload + b"\r\n\r\n"


def read(content: bytes, **options) -> list[WarcEntry]:
    entries = list(recover_entries(pa.BufferReader(content), **options))
    byte_ranges = dict.fromkeys((entry.offset, entry.length) for entry in entries)
    assert [*(start for start, _ in byte_ranges), len(content)] == [
        0,
        *accumulate(size for _, size in byte_ranges),
    ]
    return entries


def tangled_archive(seed: int) -> bytes:
    """Build an archive of shuffled plain and gzipped records, including corrupt records and nested archives."""
    plain = [record(generate_text(30, i).encode()) for i in range(12)]
    gzipped = [gzip.compress(raw_record) for raw_record in plain]
    nested = [
        record(b"".join(plain)),
        record(b"".join(gzipped)),
        gzip.compress(record(b"".join(gzipped)), 0),
    ]
    corrupted = [b"junk" * 400, plain[0][:-30], gzipped[0][:-30], gzipped[1][5:]]
    segments = [
        *plain,
        *gzipped,
        *nested,
        *corrupted,
        gzip.compress(b"".join(plain), 0),
    ]
    return b"".join(random.Random(seed).sample(segments, len(segments)))


@pytest.mark.parametrize("stored", [bytes, gzip.compress])
def test_corruption_at_any_offset_leaves_adjacent_records_intact(stored):
    first, middle, last = (stored(record(payload)) for payload in PAYLOADS)
    for offset in range(1, len(middle)):
        flipped = (
            middle[:offset] + bytes([middle[offset] ^ 0x10]) + middle[offset + 1 :]
        )
        for corrupted in (flipped, middle[:offset], middle[offset:]):
            entries = read(first + corrupted + last)
            assert (entries[0].payload, entries[-1].payload) == (
                PAYLOADS[0],
                PAYLOADS[2],
            )
            assert [(entry.offset, entry.length) for entry in entries[1:-1]] == [
                (len(first), len(corrupted))
            ]
            assert (
                entries[1].damage
                or corrupted is flipped
                and entries[1].payload == PAYLOADS[1]
            )


@pytest.mark.parametrize(
    "damaged, damage",
    [
        (b"junk" * 9000, "no version line"),
        (record(b"abc").replace(b"abc", b"abd"), "wrong block digest"),
        (record(b"abc").replace(b"Length: 3", b"Length: 30"), "wrong length"),
        (record(b"abc").replace(b"Length: 3", b"Length: 3000"), "truncated record"),
        (record(b"abc").replace(b"Length: 3", b"Length: -3"), "malformed length"),
        (record(b"abc").replace(b"WARC-Date", b"Date"), "missing header"),
        (record(b"abc", "WARC-Payload-Digest: sha1:00\r\n"), "wrong payload digest"),
        (gzip.compress(record(b"abc"))[:-8] + bytes(8), "corrupt gzip member"),
        (gzip.compress(record(bytes(10**6))), "oversized record"),
        (gzip.compress(b""), "empty gzip member"),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_gap_reports_failed_validation_check(damaged, damage):
    entries = read(damaged + record(b"next"), most_bytes=10**5)
    assert [(entry.damage, entry.payload) for entry in entries] == [
        (damage, None),
        (None, b"next"),
    ]


def test_reads_shared_gzip_members_folded_headers_and_nested_records():
    nested = record(record(b"inner"), "Note: one\r\n\ttwo\r\nNote: three\r\n")
    entries = read(gzip.compress(nested + record(b"second")) + nested)
    assert [entry.payload for entry in entries] == [
        record(b"inner"),
        b"second",
        record(b"inner"),
    ]
    assert entries[0].headers["note"] == "one two, three"


def test_single_member_gzip_file_is_streamed_with_bounded_memory():
    payloads = [random.Random(seed).randbytes(500) * 200 for seed in range(600)]
    records = [record(payload) for payload in payloads]
    records[400] = records[400].replace(b"Length: 100000", b"Length: 3000000")
    file = pa.BufferReader(gzip.compress(b"".join(records), 1))
    expected = [*payloads[:400], None, *payloads[401:]]
    tracemalloc.start()
    try:
        assert all(
            entry.payload == expected_payload
            for entry, expected_payload in zip(
                recover_entries(file, 2**22), expected, strict=True
            )
        )
        assert tracemalloc.get_traced_memory()[1] < sum(map(len, records)) / 3
    finally:
        tracemalloc.stop()


@pytest.mark.parametrize("level", [0, 6])
@pytest.mark.parametrize("after", [[], [b"next"]])
def test_truncated_gzip_member_yields_each_complete_record_once(level, after):
    payloads = [generate_text(40, seed).encode() for seed in range(100)]
    end_offsets = list(accumulate(len(record(payload)) for payload in payloads))
    member = gzip.compress(b"".join(map(record, payloads)), level)
    for cutoff in range(len(member) // 10, len(member), len(member) // 23):
        readable_bytes = len(zlib.decompressobj(wbits=31).decompress(member[:cutoff]))
        recoverable = [
            payload
            for payload, end in zip(payloads, end_offsets, strict=True)
            if end <= readable_bytes
        ]
        entries = read(
            b"junk"
            + member[:cutoff]
            + b"".join(gzip.compress(record(payload)) for payload in after)
        )
        assert [entry.payload for entry in entries] == [
            None,
            *recoverable,
            None,
            *after,
        ]


def test_gzip_member_with_bad_checksum_keeps_only_digest_verified_records():
    record_without_digest = record(b"unproven").replace(b"WARC-Block-Digest", b"Note")
    entries = read(
        gzip.compress(record_without_digest.join(map(record, PAYLOADS)))[:-8] + bytes(8)
    )
    assert [entry.payload for entry in entries] == [*PAYLOADS, None] and entries[
        -1
    ].damage == "corrupt gzip member"


@pytest.mark.parametrize("part_bytes", [37, 500, 6000])
def test_split_reads_match_whole_file_read(part_bytes):
    for content in map(tangled_archive, range(20)):
        file, byte_ranges = pa.BufferReader(content), pairwise(
            range(0, len(content), part_bytes)
        )
        boundaries = accumulate(
            (
                last_record_end(file, MAX_RECORD_BYTES, *byte_range)
                for byte_range in byte_ranges
            ),
            max,
            initial=0,
        )
        splits = pairwise([*boundaries, len(content)])
        assert [
            entry
            for split in splits
            for entry in recover_entries(file, MAX_RECORD_BYTES, *split)
        ] == read(content)


def test_large_file_is_split_across_tasks(spark, tmp_path):
    contents = {
        "large.warc": b"".join(map(tangled_archive, range(4))),
        "small.warc": record(b"alone"),
    }
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content)
    entries_df = read_archives(spark, str(tmp_path), part_bytes=9000)
    rows = entries_df.selectExpr(
        *WarcEntry._fields, "file", "spark_partition_id() AS task"
    ).collect()
    for name, content in contents.items():
        actual = sorted(
            (WarcEntry(*row[:-2]) for row in rows if row.file.endswith(name)),
            key=lambda entry: entry.offset,
        )
        assert actual == read(content)
    assert max(Counter(row.task for row in rows).values()) < len(rows) / 4


def test_pages_round_trip_with_payload_deduplication(spark, tmp_path):
    large_html = "é" * 500
    small_html = "x" * 999
    nested_record = record(b"inner").decode()
    pages = [
        *(
            (i, f"http://site.example/{i}", html)
            for i, html in enumerate(EDGE_CASE_TEXTS)
        ),
        *(
            (20, None, large_html),
            (22, "a b\r\nWARC-Type: x", large_html),
            (22, "again", large_html),
            (21, "", large_html),
        ),
        *(
            (None, "", large_html),
            (30, "u", small_html),
            (31, "u", small_html),
            (32, "u", nested_record),
        ),
    ]
    archive_dir = str(tmp_path / "odd name")
    write_archives(with_conflicting_columns(table(spark, "pages", pages)), archive_dir)
    index_df = build_page_index(read_archives(spark, archive_dir))

    expected = []
    for page_id, _, html in pages:
        payload = (html or "").encode()
        is_revisit = html == large_html and page_id != 22
        type_and_reference = ("revisit", 22) if is_revisit else ("response", None)
        expected.append(
            (
                page_id,
                len(payload),
                hashlib.sha1(payload).hexdigest(),
                *type_and_reference,
            )
        )
    assert Counter(row[:5] for row in index_df.collect()) == Counter(expected)
    archive_bytes = b"".join(
        gzip.decompress(path.read_bytes())
        for path in tmp_path.glob("odd name/*.warc.gz")
    )
    assert archive_bytes.count(large_html.encode()) == 2
    with pytest.raises(FileExistsError):
        write_archives(table(spark, "pages", pages), archive_dir)


def test_corrupt_archive_recovery_keeps_intact_records_and_logs_gap(spark, tmp_path):
    archive_dir = tmp_path / "archives"
    duplicate_html = generate_text(400, 0)
    pages_df = table(
        spark,
        "pages",
        [(1, "a", duplicate_html), (2, "b", duplicate_html), (3, "c", "third")],
    )
    write_archives(
        pages_df.coalesce(1).sortWithinPartitions("page_id"), str(archive_dir)
    )
    [path], page_index = archive_dir.iterdir(), keyed(
        build_page_index(read_archives(spark, str(archive_dir))), "page_id"
    )
    start = page_index[2]["offset"]
    stop = page_index[3]["offset"]
    content = path.read_bytes()
    path.write_bytes(content[: start + 50] + bytes(20) + content[start + 70 :])

    recovered_df, gaps_df = recover_archives(
        spark, str(archive_dir), str(tmp_path / "salvaged")
    )
    assert [(gap["offset"], gap["length"]) for gap in collect_records(gaps_df)] == [
        (start, stop - start)
    ]
    recovered_index = keyed(build_page_index(recovered_df), "page_id")
    assert {
        page_id: (row["record_type"], row["payload_bytes"])
        for page_id, row in recovered_index.items()
    } == {
        1: ("revisit", None),
        3: ("response", 5),
    }
