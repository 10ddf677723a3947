"""File utilities and atomic single-file writes for any Hadoop-compatible file system."""

import json
import posixpath
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession

_COPY_BUFFER_BYTES = 1 << 20


def _hadoop_class(spark: SparkSession, name: str):
    return getattr(spark._jvm, f"org.apache.hadoop.{name}")


def _get_fs_and_path(spark: SparkSession, path: str):
    """Return the Hadoop FileSystem and Path for `path`. Local paths use the raw file system to avoid checksum files."""
    hadoop_path = _hadoop_class(spark, "fs.Path")(path)
    fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return (
        fs.getRawFileSystem() if fs.getUri().getScheme() == "file" else fs
    ), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path, including its scheme."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def full_uri(spark: SparkSession, path: str) -> str:
    """Return the qualified path as a percent-encoded URI."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted names of the non-hidden entries in `directory`, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, directory)
    names = (
        [status.getPath().getName() for status in fs.listStatus(hadoop_path)]
        if fs.exists(hadoop_path)
        else []
    )
    return sorted(name for name in names if not name.startswith((".", "_")))


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename `source` to `target`, overwriting any existing file."""
    fs, source_path = _get_fs_and_path(spark, source)
    target_path = _hadoop_class(spark, "fs.Path")(target)
    if not fs.exists(target_path):
        if not fs.rename(source_path, target_path):
            raise OSError(f"Cannot move {source} to {target}")
        return
    rename_enum = _hadoop_class(spark, "fs.Options$Rename")
    options = spark.sparkContext._gateway.new_array(rename_enum, 1)
    options[0] = rename_enum.OVERWRITE
    file_context = _hadoop_class(spark, "fs.FileContext").getFileContext(
        fs.getUri(), fs.getConf()
    )
    file_context.rename(source_path, target_path, options)


@contextmanager
def staging_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a new hidden staging directory under `parent` and delete it on exit."""
    staging_dir = posixpath.join(parent, f".staging-{uuid.uuid4().hex}")
    fs, hadoop_path = _get_fs_and_path(spark, staging_dir)
    fs.mkdirs(hadoop_path)
    try:
        yield staging_dir
    finally:
        fs.delete(hadoop_path, True)


def concat_files(
    spark: SparkSession,
    target: str,
    header: str,
    parts: Iterable[str],
    footer: str,
    skip: int = 0,
) -> None:
    """Concatenate `header`, `parts` and `footer` into `target`, skipping `skip` bytes of the first non-empty part.

    The bytes are streamed through a fixed-size buffer and never parsed.
    """
    fs, target_path = _get_fs_and_path(spark, target)
    with closing(fs.create(target_path, False)) as output_stream:
        output_stream.write(header.encode())
        for part in parts:
            part_fs, part_path = _get_fs_and_path(spark, part)
            if part_fs.getFileStatus(part_path).getLen():
                with closing(part_fs.open(part_path)) as input_stream:
                    input_stream.seek(skip)
                    _hadoop_class(spark, "io.IOUtils").copyBytes(
                        input_stream, output_stream, _COPY_BUFFER_BYTES
                    )
                skip = 0
        output_stream.write(footer.encode())


def concat_parts(
    spark: SparkSession,
    target: str,
    header: str,
    parts: Sequence[str],
    footer: str,
    skip: int = 0,
) -> None:
    """Concatenate like `concat_files`, but the parts must be in the same directory as `target` and may be deleted.

    If the file system supports native concat, as HDFS does by moving blocks, only the first part is copied.
    """
    fs, target_path = _get_fs_and_path(spark, target)
    if not fs.hasPathCapability(target_path, "fs.capability.paths.concat"):
        concat_files(spark, target, header, parts, footer, skip)
        return
    path_class = _hadoop_class(spark, "fs.Path")
    non_empty_parts = [
        part for part in parts if fs.getFileStatus(path_class(part)).getLen()
    ]
    if len(non_empty_parts) < 2:
        concat_files(spark, target, header, non_empty_parts, footer, skip)
        return
    concat_files(spark, f"{target}-head", header, non_empty_parts[:1], "", skip)
    concat_files(spark, f"{target}-tail", footer, [], "")
    concat_files(spark, target, "", [], "")
    sources = [
        f"{target}-head",
        *non_empty_parts[1:],
        *([f"{target}-tail"] if footer else []),
    ]
    source_paths = spark.sparkContext._gateway.new_array(path_class, len(sources))
    for index, source in enumerate(sources):
        source_paths[index] = path_class(source)
    fs.concat(target_path, source_paths)


def copy(spark: SparkSession, source: str, target: str) -> None:
    """Atomically copy a file to `target`."""
    with staging_folder(spark, posixpath.dirname(target)) as staging_dir:
        concat_files(spark, f"{staging_dir}/copy", "", [source], "")
        move(spark, f"{staging_dir}/copy", target)


def write_json_record(spark: SparkSession, path: str, record: dict) -> None:
    """Atomically write a small JSON record to `path`."""
    temp_path = posixpath.join(posixpath.dirname(path), f".draft-{uuid.uuid4().hex}")
    concat_files(spark, temp_path, json.dumps(record, allow_nan=False), [], "\n")
    move(spark, temp_path, path)


def read_json_record(spark: SparkSession, path: str) -> dict | None:
    """Read a record written by `write_json_record`, or return None if `path` does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    with closing(fs.open(hadoop_path)) as input_stream:
        return json.loads(input_stream.readAllBytes())


def fingerprint(spark: SparkSession, patterns: Iterable[str]) -> str:
    """Return a digest of the paths, sizes and modification times of the files Spark would read for `patterns`.

    Spark lists the directories, in parallel if there are many, and XORs one hash per file without opening any.
    """

    def has_matches(pattern: str) -> bool:
        fs, hadoop_path = _get_fs_and_path(spark, pattern)
        return bool(fs.globStatus(hadoop_path))

    files_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load([*filter(has_matches, patterns)])
    )
    hashes_df = files_df.selectExpr("xxhash64(path, length, modificationTime) AS hash")
    digest = (
        hashes_df.coalesce(spark.sparkContext.defaultParallelism)
        .selectExpr("count(*)", "bit_xor(hash)")
        .first()
    )
    return "{}:{}".format(*digest)
