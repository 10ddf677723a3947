"""Fault-tolerant reader for a single WARC file (ISO 28500) that resumes after corrupt records."""

import base64
import hashlib
import re
from collections.abc import Iterator
from itertools import chain, islice
from typing import NamedTuple

import pyarrow as pa

from acrewatt.llm.gzip_members import MAGIC, STEP_BYTES, BufferedFile, GzipMember

_VERSION_LINE = re.compile(rb"WARC/[01]\.[0-9]{1,2}\r\n")
_START_PATTERN = re.compile(MAGIC + b"|" + _VERSION_LINE.pattern)
_START_BYTES = 16
_BLANK_LINE = b"\r\n\r\n"
_FIELD_PATTERN = re.compile(r"([\w!#$%&'*+.^`|~-]+):(.*)", re.ASCII)
_REQUIRED_FIELDS = {"warc-type", "warc-record-id", "warc-date", "content-length"}
_DIGEST_ALGORITHMS = {"md5", "sha1", "sha256", "sha512"}

_MAX_HEADER_BYTES = 2**23

# Memory limit for a single record. Larger records are reported as gaps.
MAX_RECORD_BYTES = 2**28


class WarcEntry(NamedTuple):
    """A byte range of a file: a record with `headers` and `payload`, or a gap with its first error in `damage`."""

    offset: int
    length: int
    headers: dict[str, str] | None = None
    payload: bytes | None = None
    damage: str | None = None


class _CorruptRecordError(Exception):
    """Raised with the reason a validation check failed. Records starting before `read_to` are already recovered."""

    def __init__(self, message: str, read_to: int = 0):
        super().__init__(message)
        self.read_to = read_to


def recover_entries(
    file: pa.NativeFile | GzipMember,
    most_bytes: int = MAX_RECORD_BYTES,
    start: int = 0,
    stop: int | None = None,
) -> Iterator[WarcEntry]:
    """Yield the records and gaps of a plain or gzipped WARC file in order. Together they cover every byte.

    A valid record has a version line, well-formed and complete headers, and matches its declared length and
    digests. A gzip member must also pass its checksum. After a validation failure, scanning resumes at the
    next byte because a corrupt length cannot be trusted. Entries inside a gzip member take the offset and
    length of that member, which may be of any size.

    A corrupt member is reported as a gap. If it held multiple records, as in a file gzipped as a whole, those
    verified by their own block digests are yielded before the gap, with its offset and a length of 0.

    Reading begins at `start` and scanning ends at `stop`. A record that begins before `stop` is read in full.
    """
    source = BufferedFile(file)
    offset = start
    gap = None
    stop = source.size if stop is None else stop
    while offset < stop:
        is_gzip = (
            not isinstance(file, GzipMember)
            and source.read(offset, len(MAGIC)) == MAGIC
        )
        try:
            for entry in (
                _read_gzip_member(source, offset, most_bytes)
                if is_gzip
                else [_read_record(source, offset, most_bytes)]
            ):
                if gap:
                    yield gap._replace(length=offset - gap.offset)
                    gap = None
                yield entry
            offset += entry.length
        except _CorruptRecordError as error:
            gap = gap or WarcEntry(offset, 0, damage=str(error))
            offset = _find_next_start(source, max(offset + 1, error.read_to), stop)
    if gap:
        yield gap._replace(length=offset - gap.offset)


def last_record_end(file: pa.NativeFile, most_bytes: int, start: int, stop: int) -> int:
    """Return the largest end offset of the records and gzip members starting in [start, stop), or 0 if none do."""
    ends = (
        (entry.offset + entry.length, entry.headers)
        for entry in recover_entries(file, most_bytes, start, stop)
    )
    return max((end for end, headers in ends if headers or end > stop), default=0)


def _find_next_start(source: BufferedFile, offset: int, stop: int) -> int:
    """Scan from `offset` up to `stop` for the next possible start of a gzip member or version line."""
    for start in range(offset, stop, STEP_BYTES):
        if match := _START_PATTERN.search(
            source.read(start, STEP_BYTES + _START_BYTES)
        ):
            return min(start + match.start(), stop)
    return max(offset, stop)


def _read_gzip_member(
    source: BufferedFile, offset: int, most_bytes: int
) -> Iterator[WarcEntry]:
    member = GzipMember(source, offset)
    if not member.size():
        raise _CorruptRecordError(member.damage or "empty gzip member")
    entries = recover_entries(member, most_bytes)
    if not member.damage:
        yield from (
            entry._replace(offset=offset, length=member.length) for entry in entries
        )
        return

    verified = (
        entry
        for entry in entries
        if entry.headers
        and _parse_digest_algorithm(entry.headers.get("warc-block-digest"))
    )
    # In a single-record member the corruption must affect that record, even if only its headers.
    if len(first_entries := list(islice(verified, 2))) < 2:
        raise _CorruptRecordError(member.damage)
    for entry in chain(first_entries, verified):
        yield entry._replace(offset=offset, length=0)
    raise _CorruptRecordError(member.damage, read_to=member.stored_after(entry.offset))


def _read_record(source: BufferedFile, offset: int, most_bytes: int) -> WarcEntry:
    headers, block_start = _parse_headers(source, offset)
    if not re.fullmatch("[0-9]{1,18}", headers["content-length"]):
        raise _CorruptRecordError("malformed length")
    length = int(headers["content-length"])
    end = block_start + length + len(_BLANK_LINE)
    if end > source.size:
        raise _CorruptRecordError("truncated record")
    if length > most_bytes:
        raise _CorruptRecordError("oversized record")
    block = source.read(block_start, length)
    if source.read(block_start + length, len(_BLANK_LINE)) != _BLANK_LINE:
        raise _CorruptRecordError("wrong length")
    if not _digest_matches(headers.get("warc-block-digest"), block):
        raise _CorruptRecordError("wrong block digest")

    is_http = headers.get("content-type", "").lower().startswith("application/http")
    http_headers, _, payload = (
        block.partition(_BLANK_LINE) if is_http else (b"", b"", block)
    )
    # In these cases the payload digest may refer to bytes that differ from the stored payload.
    is_partial = (
        headers["warc-type"] == "revisit"
        or {"warc-truncated", "warc-segment-number"} & headers.keys()
    )
    is_encoded = b"transfer-encoding:" in http_headers.lower()
    if not (
        is_partial
        or is_encoded
        or _digest_matches(headers.get("warc-payload-digest"), payload)
    ):
        raise _CorruptRecordError("wrong payload digest")
    return WarcEntry(offset, end - offset, headers, payload)


def _parse_headers(source: BufferedFile, offset: int) -> tuple[dict[str, str], int]:
    """Return a record's headers, keyed by lowercase name, and its block offset. Repeated fields are comma-joined."""
    if not _VERSION_LINE.match(source.read(offset, _START_BYTES)):
        raise _CorruptRecordError("no version line")
    read_size = STEP_BYTES
    while (end := source.read(offset, read_size).find(_BLANK_LINE)) < 0:
        if read_size >= min(_MAX_HEADER_BYTES, source.size - offset):
            raise _CorruptRecordError("unterminated headers")
        read_size *= 4
    headers = {}
    for line in re.sub(
        r"\r\n[ \t]+", " ", source.read(offset, end).decode(errors="replace")
    ).split("\r\n")[1:]:
        if not (field := _FIELD_PATTERN.fullmatch(line)):
            raise _CorruptRecordError("malformed header")
        name = field[1].lower()
        value = field[2].strip(" \t")
        if name in headers and name in _REQUIRED_FIELDS:
            raise _CorruptRecordError("repeated header")
        headers[name] = f"{headers[name]}, {value}" if name in headers else value
    if not _REQUIRED_FIELDS <= headers.keys():
        raise _CorruptRecordError("missing header")
    if not re.fullmatch(r"[\w-]+", headers["warc-type"]):
        raise _CorruptRecordError("malformed header")
    return headers, offset + end + len(_BLANK_LINE)


def _parse_digest_algorithm(digest_header: str | None) -> str | None:
    """Return the algorithm of a digest such as `sha1:...`, or None if it is missing or unsupported."""
    algorithm = (digest_header or "").lower().partition(":")[0].replace("-", "")
    return algorithm if algorithm in _DIGEST_ALGORITHMS else None


def _digest_matches(digest_header: str | None, content: bytes) -> bool:
    """Check `content` against a base32 or hex digest. A missing digest or unsupported algorithm passes."""
    if not (algorithm := _parse_digest_algorithm(digest_header)):
        return True
    expected = digest_header.lower().partition(":")[2]
    digest = hashlib.new(algorithm, content).digest()
    return expected == digest.hex() or expected.rstrip("=") == base64.b32encode(
        digest
    ).decode().lower().rstrip("=")
