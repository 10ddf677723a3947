"""Write and copy individually named files in parallel on the executors."""

import posixpath
import re
import time
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acrewatt.functions.batching import configure_arrow_batch_size
from acrewatt.sources import files
from acrewatt.sources.workspace import checkpoint_with_metrics

# Backoff before each retry of a row's file writes.
RETRY_DELAYS_SECONDS = (0.1, 0.5)


def try_writing_files(
    df: DataFrame,
    keys: Sequence[str],
    output_dir: str,
    render: Callable[..., Mapping[str, bytes]],
) -> DataFrame | None:
    """Call `render` with each row's non-key columns and write the files it returns, keyed by name, to `output_dir`.

    Return the `keys` and `failure` columns of rows that exhausted their retries, or None if all rows succeeded.

    Each file is written under a random name in a staging directory and moved into place once complete.
    Task retries are idempotent: they overwrite their files with the same content. Partial files left by
    a lost task are deleted with the staging directory.
    """
    configure_arrow_batch_size(df.sparkSession)
    output_uri = files.full_uri(df.sparkSession, output_dir)
    with files.staging_folder(df.sparkSession, output_dir) as staging_dir:
        staging_name = posixpath.basename(staging_dir)

        def write_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            fs, directory = resolve_file_system(output_uri)

            def write_row(row: dict) -> None:
                for name, content in render(**row).items():
                    temp_path = f"{directory}/{staging_name}/{uuid.uuid4().hex}"
                    target = f"{directory}/{_validate_relative_path(name)}"
                    with fs.open_output_stream(temp_path) as stream:
                        stream.write(content)
                    if "/" in name:
                        fs.create_dir(posixpath.dirname(target))
                    fs.move(temp_path, target)

            for batch in batches:
                failures = [
                    _run_with_retries(write_row, row)
                    for row in batch.drop_columns(list(keys)).to_pylist()
                ]
                yield batch.append_column(
                    "failure", pa.array(failures, pa.string())
                ).select([*keys, "failure"])

        results_df = df.mapInArrow(
            write_partition, df.select(*keys, F.expr("string(NULL) AS failure")).schema
        )
        failed_df, metrics = checkpoint_with_metrics(
            results_df.filter("failure IS NOT NULL")
        )
    return failed_df if metrics.rows else None


def write_files(
    df: DataFrame, output_dir: str, render: Callable[..., Mapping[str, bytes]]
) -> None:
    """Write files with `try_writing_files`, then raise an OSError if any row failed."""
    require_no_failures(try_writing_files(df, [], output_dir, render), output_dir)


def require_no_failures(failed_df: DataFrame | None, output_dir: str) -> None:
    """Raise an OSError if `try_writing_files` returned any failures."""
    if failed_df is not None:
        raise OSError(
            f"Not all files could be written to {output_dir}: {failed_df.first().failure}"
        )


def _run_with_retries(action: Callable[[dict], None], row: dict) -> str | None:
    for delay in (0, *RETRY_DELAYS_SECONDS):
        time.sleep(delay)
        try:
            return action(row)
        except (OSError, ArithmeticError, LookupError, ValueError) as error:
            failure = f"{type(error).__name__}: {error}"
    return failure


def copy_files(names_df: DataFrame, source_dir: str, output_dir: str) -> None:
    """Copy each file listed in the `name` column from `source_dir` to `output_dir`."""
    fs, directory = resolve_file_system(
        files.full_uri(names_df.sparkSession, source_dir)
    )

    def read_file(name: str) -> dict[str, bytes]:
        with fs.open_input_stream(
            f"{directory}/{_validate_relative_path(name)}", compression=None
        ) as stream:
            return {name: stream.read()}

    write_files(names_df.select("name"), output_dir, read_file)


def resolve_file_system(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop URI to a PyArrow file system and path that can be used on executors."""
    return FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri))


def _validate_relative_path(name: str) -> str:
    if any(part in ("", ".", "..") for part in name.split("/")):
        raise ValueError(f"{name} is not a plain file name.")
    return name
