"""Log-structured Parquet tables whose write cost scales with the size of the incoming changes."""

from bisect import bisect_left
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from acrewatt.sources import files
from acrewatt.sources.tables import empty_dataframe

# Number of directories at one level that are compacted into a single directory at the next level.
FOLDERS_PER_LEVEL = 8


class ChangeLog:
    """An append-only log of entries numbered from 0. Each holds only new rows and is visible once committed.

    `merge` combines rows from any set of entries into table rows, and must accept its own output as part of
    its input. It is applied on read and during compaction. A table with a million entries therefore spans
    fewer than 50 directories, and no row is written more than seven times.

    Data referenced by a commit file is immutable, so retrying an append after a crash is safe. Directories
    not referenced by the two latest commits may be deleted. Only one writer is supported at a time.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType | str,
        merge: Callable[[DataFrame], DataFrame] = lambda df: df,
    ):
        self.spark = spark
        self.folder = folder
        self.schema = schema
        self.merge = merge

    def next_number(self) -> int:
        """Return the next entry number (the entry count), using binary search instead of a directory listing."""
        upper_bound = 1
        while self._has(upper_bound - 1):
            upper_bound *= 2
        return bisect_left(
            range(upper_bound),
            True,
            upper_bound // 2,
            key=lambda entry_no: not self._has(entry_no),
        )

    def append(self, entry_no: int, df: DataFrame) -> None:
        """Write `df` as the next entry. Do nothing if `entry_no` is already committed."""
        if self._has(entry_no):
            return
        parts = [*self._parts(before=entry_no), self._write(df, entry_no, 0)]
        while len(parts) >= FOLDERS_PER_LEVEL and parts[-FOLDERS_PER_LEVEL][1] == (
            level := parts[-1][1]
        ):
            compacted = self.merge(self._read(parts[-FOLDERS_PER_LEVEL:]))
            parts[-FOLDERS_PER_LEVEL:] = [self._write(compacted, entry_no, level + 1)]
        files.write_json_record(self.spark, self._note_path(entry_no), {"parts": parts})

    def entry(self, entry_no: int) -> DataFrame:
        """Return the rows appended in a single entry."""
        return self._read([(entry_no, 0)])

    def changes(self, before: int | None = None) -> DataFrame:
        """Return the stored rows without merging, for all entries or only those numbered below `before`."""
        return self._read(self._parts(self.next_number() if before is None else before))

    def rows(self) -> DataFrame:
        """Return the merged table as of the latest entry."""
        return self.merge(self.changes())

    def _parts(self, before: int) -> list[Sequence[int]]:
        """Return the directories holding entries below `before`, each as (entry that wrote it, compaction level)."""
        return (
            files.read_json_record(self.spark, self._note_path(before - 1))["parts"]
            if before
            else []
        )

    def _write(self, df: DataFrame, entry_no: int, level: int) -> tuple[int, int]:
        df.write.mode("overwrite").parquet(self._data_path(entry_no, level))
        return entry_no, level

    def _read(self, parts: Sequence[Sequence[int]]) -> DataFrame:
        paths = [self._data_path(*part) for part in parts]
        return (
            self.spark.read.schema(self.schema).parquet(*paths)
            if paths
            else empty_dataframe(self.spark, self.schema)
        )

    def _has(self, entry_no: int) -> bool:
        return files.exists(self.spark, self._note_path(entry_no))

    def _data_path(self, entry_no: int, level: int) -> str:
        return f"{self.folder}/data/{entry_no}-{level}"

    def _note_path(self, entry_no: int) -> str:
        return f"{self.folder}/commits/{entry_no}.json"
