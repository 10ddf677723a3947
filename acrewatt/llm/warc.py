"""Write crawled pages as WARC archives, and read archives so that corruption loses only the affected records.

Tasks access files through PyArrow, so archives can be on any file system it supports: a shared mount, HDFS or
an object store.
"""

import base64
import hashlib
import logging
import posixpath
import string
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from acrewatt.functions.batching import configure_arrow_batch_size
from acrewatt.llm.batches import iter_slices
from acrewatt.llm.columns import with_lookup_column
from acrewatt.llm.salvage import MAX_RECORD_BYTES, last_record_end, recover_entries
from acrewatt.sources import files
from acrewatt.sources.named_files import resolve_file_system
from acrewatt.sources.tables import store
from acrewatt.sources.workspace import checkpoint, checkpoint_with_metrics

log = logging.getLogger(__name__)

# Smaller payloads are not deduplicated, since a revisit record would save almost no space.
MIN_REVISIT_BYTES = 1000

# Larger files are split across tasks, at the cost of being read twice. Crawl files are usually about 1 GB.
SPLIT_BYTES = 2**31

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADERS = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_BATCH_BYTES = 4 * 2**20
_BATCH_ROWS = 4096
_ENTRY_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "headers": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
        "damage": pa.string(),
    }
)


def write_archives(
    pages: DataFrame,
    output_dir: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    compression_level: int = 3,
) -> None:
    """Write one gzipped record per (`page_id`, `url`, `html`) row to a new directory, one file per task.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the page with the highest ID is written
    as a response and the others as revisit records that refer to it. Rows tied for the highest ID are all
    responses, and a null ID sorts lowest. A null `html` becomes an empty payload, and a null `url` `about:blank`.

    Files become visible only once complete, and a retried task overwrites its own file.
    """
    spark = pages.sparkSession
    if files.list_names(spark, output_dir):
        raise FileExistsError(f"{output_dir} is not empty.")
    configure_arrow_batch_size(spark)
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    output_uri = files.full_uri(spark, output_dir)
    with files.staging_folder(spark, output_dir) as staging_dir:
        staging_name = posixpath.basename(staging_dir)

        def write_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            rows = (
                row
                for batch in batches
                for row_slice in iter_slices(batch["payload"])
                for row in batch[row_slice].to_pylist()
            )
            if first_row := next(rows, None):
                fs, directory = resolve_file_system(output_uri)
                temp_path = f"{directory}/{staging_name}/{uuid.uuid4().hex}"
                with fs.open_output_stream(
                    temp_path, buffer_size=_BATCH_BYTES
                ) as stream:
                    for row in chain([first_row], rows):
                        stream.write(
                            zlib.compress(
                                _serialize_record(date, **row),
                                compression_level,
                                wbits=31,
                            )
                        )
                file_name = f"part-{TaskContext.get().partitionId():05d}.warc.gz"
                fs.move(temp_path, f"{directory}/{file_name}")
                yield pa.record_batch({"name": [file_name]})

        written_files = _with_originals(pages, min_revisit_bytes).mapInArrow(
            write_partition, "name string"
        )
        written_files.write.format("noop").mode("append").save()


def read_archives(
    spark: SparkSession,
    path: str,
    max_record_bytes: int = MAX_RECORD_BYTES,
    part_bytes: int = SPLIT_BYTES,
) -> DataFrame:
    """Read the plain or gzipped WARC files at `path` into one row per record or gap.

    Every row has a `file`, `offset` and `length`. A record has `headers`, keyed by lowercase name, and a `payload`
    with any HTTP headers stripped. A gap is a byte range with no valid record, and its `damage` describes the
    first failed validation check. Records larger than `max_record_bytes` are also reported as gaps.

    A file of up to `part_bytes` is streamed by one task. Larger files are split at record boundaries into parts
    of about that size, which yields the same records. A single gzip member cannot be split.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for uri, start, stop in (
            split.values() for batch in batches for split in batch.to_pylist()
        ):
            with _open_input_file(uri) as file:
                for entry in recover_entries(file, max_record_bytes, start, stop):
                    rows.append((uri, *entry))
                    buffered_bytes += len(entry.payload or b"")
                    if buffered_bytes >= _BATCH_BYTES or len(rows) >= _BATCH_ROWS:
                        yield pa.record_batch(
                            list(zip(*rows, strict=True)), schema=_ENTRY_SCHEMA
                        )
                        rows, buffered_bytes = [], 0
        if rows:
            yield pa.record_batch(list(zip(*rows, strict=True)), schema=_ENTRY_SCHEMA)

    listing = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    file_sizes = listing.selectExpr("_metadata.file_path AS file", "length AS size")
    return _parts(file_sizes, part_bytes, max_record_bytes).mapInArrow(
        read_partition, from_arrow_schema(_ENTRY_SCHEMA)
    )


def recover_archives(
    spark: SparkSession, path: str, output_path: str
) -> tuple[DataFrame, DataFrame]:
    """Read archives once, write the records and quarantined gaps separately under `output_path`, and return both."""
    kind = F.expr("if(damage IS NULL, 'records', 'quarantine')")
    entries = store(
        read_archives(spark, path).withColumn("kind", kind), output_path, "kind"
    )
    gaps = entries.where("kind = 'quarantine'").select(
        "file", "offset", "length", "damage"
    )
    _log_gaps(*gaps.agg(F.count("*"), F.sum("length")).first())
    return entries.where("kind = 'records'").drop("damage", "kind"), gaps


def build_page_index(entries: DataFrame) -> DataFrame:
    """Return one row per response or revisit record, with its `page_id`, `url`, `record_type`, `file` and `offset`.

    `payload_bytes` and `payload_digest` (hex SHA-1) are computed from the bytes read. A revisit inherits them
    from the response it references, whose page ID is in `refers_to`. All three are null if that response is missing.
    """
    headers = F.col("headers")
    metadata = entries.select(
        headers["page-id"].try_cast("bigint").alias("page_id"),
        F.length("payload").cast("bigint").alias("payload_bytes"),
        F.sha1("payload").alias("payload_digest"),
        headers["warc-type"].alias("record_type"),
        headers["warc-record-id"].alias("record_id"),
        headers["warc-refers-to"].alias("original_id"),
        headers["warc-target-uri"].alias("url"),
        "file",
        "offset",
        F.when(headers.isNull(), F.col("length")).alias("gap_bytes"),
    )
    records, metrics = checkpoint_with_metrics(
        metadata, gaps=F.count("gap_bytes"), lost=F.sum("gap_bytes")
    )
    _log_gaps(metrics.gaps, metrics.lost)

    responses, revisits = (
        records.where(F.col("record_type") == record_type)
        for record_type in ("response", "revisit")
    )
    referenced_responses = responses.join(
        revisits.selectExpr("original_id AS record_id").distinct(),
        "record_id",
        "left_semi",
    )
    originals = referenced_responses.groupBy("record_id").agg(
        F.max(F.struct("page_id", "payload_bytes", "payload_digest"))
    )

    def select_index_columns(
        df: DataFrame, prefix: str, refers_to: Column
    ) -> DataFrame:
        payload_columns = f"{prefix}payload_bytes", f"{prefix}payload_digest"
        return df.select(
            "page_id",
            *payload_columns,
            "record_type",
            refers_to.alias("refers_to"),
            "url",
            "file",
            "offset",
        )

    resolved = select_index_columns(
        with_lookup_column(revisits, "original", "original_id", originals),
        "original.",
        F.col("original.page_id"),
    )
    return select_index_columns(responses, "", F.lit(None).cast("bigint")).union(
        resolved
    )


def _open_input_file(uri: str) -> pa.NativeFile:
    fs, path = resolve_file_system(uri)
    return fs.open_input_file(path)


def _parts(file_sizes: DataFrame, part_bytes: int, max_record_bytes: int) -> DataFrame:
    """Return record-aligned input splits (`file`, `start`, `stop`) that cover each `file` of the given `size`.

    A payload can itself contain records, so finding a record does not guarantee a safe split point. Each
    fixed-size chunk of a large file therefore reports where its records end. Nested records end before their
    enclosing record, so the running maximum of these offsets is always a top-level record boundary.
    """

    def find_end_offsets(uris: pa.Array, starts: pa.Array, sizes: pa.Array) -> pa.Array:
        return pa.array(
            map(
                find_end_offset, uris.to_pylist(), starts.to_pylist(), sizes.to_pylist()
            ),
            pa.int64(),
        )

    def find_end_offset(uri: str, start: int, size: int) -> int:
        if start + part_bytes >= size:
            return size
        with _open_input_file(uri) as file:
            return last_record_end(file, max_record_bytes, start, start + part_bytes)

    is_small = F.col("size") <= part_bytes
    whole_files = file_sizes.where(is_small).selectExpr(
        "file", "0L AS start", "size AS stop"
    )
    chunks = file_sizes.where(~is_small).selectExpr(
        "*", f"explode(sequence(0, size - 1, {part_bytes}L)) AS share"
    )
    chunks, metrics = checkpoint_with_metrics(chunks)
    if not metrics.rows:
        return whole_files
    chunk_ends = chunks.repartition(metrics.rows).withColumn(
        "end", F.arrow_udf(find_end_offsets, "bigint")("file", "share", "size")
    )
    file_window = Window.partitionBy("file").orderBy("share")
    boundaries = checkpoint(chunk_ends).withColumn(
        "stop", F.max("end").over(file_window)
    )
    splits = boundaries.select(
        "file", F.lag("stop", default=0).over(file_window).alias("start"), "stop"
    )
    return whole_files.union(splits.where("start < stop").repartition(metrics.rows))


def _log_gaps(count: int, total_bytes: int | None) -> None:
    if count:
        log.warning(
            "Quarantined %d damaged stretches of %d bytes in all", count, total_bytes
        )


def _with_originals(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Return each page with its `payload` and, for revisits, the ID and URL of its `original`."""
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    payloads = pages.select(
        F.col("page_id").cast("bigint"), "url", payload.alias("payload")
    )
    # SHA-1 has known collisions, so it is only recorded and never used as the deduplication key.
    content_hash = F.unhex(F.sha2("payload", 256)).alias("content")
    duplicates = (
        payloads.where(F.length("payload") >= min_bytes)
        .groupBy(content_hash)
        .agg(
            F.max(F.struct("page_id", "url")).alias("original"),
            F.count("*").alias("pages"),
        )
        .where("pages > 1")
    )
    joined = with_lookup_column(
        payloads, "original", content_hash, duplicates.drop("pages")
    )
    return joined.withColumn(
        "original", F.expr("if(original.page_id <=> page_id, NULL, original)")
    )


def _serialize_record(
    date: str,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    original: dict | None,
) -> bytes:
    digest = _digest(payload)
    block = _HTTP_HEADERS % len(payload) + (b"" if original else payload)
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(digest, page_id, url),
        "WARC-Date": date,
        "WARC-Target-URI": _escape_url(url),
        "WARC-Block-Digest": _digest(block),
        "WARC-Payload-Digest": digest,
        "Page-ID": page_id,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if original:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(digest, **original),
            "WARC-Refers-To-Target-URI": _escape_url(original["url"]),
            "WARC-Refers-To-Date": date,
        }
    headers = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return f"WARC/1.1\r\n{headers}\r\n".encode() + block + b"\r\n\r\n"


def _record_id(digest: str, page_id: int | None, url: str | None) -> str:
    """Derive a deterministic record ID so that a revisit can reference a response written by another task."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id} {digest} {url}').urn}>"


def _escape_url(url: str | None) -> str:
    """Percent-encode spaces, line breaks and non-ASCII characters so that the URL cannot break a header."""
    return quote(url or "about:blank", safe=string.punctuation)


def _digest(content: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()
