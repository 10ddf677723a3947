"""Versioned Parquet tables with atomic commits, so readers never see a partial write."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.types import StructType

from acrewatt.sources import files
from acrewatt.sources.tables import empty_dataframe


class VersionedTable:
    """A table of numbered Parquet directories, each visible only once its commit record has been written.

    Jobs use versions either as snapshots, read with `latest`, or as increments of an append-only
    table, read with `everything`. Committed versions are immutable, so retrying a commit after a
    crash is idempotent. Only one job may write at a time.
    """

    def __init__(self, spark: SparkSession, table_dir: str, schema: StructType | str):
        self.spark = spark
        self.folder = table_dir
        self.schema = schema

    def versions(self) -> list[int]:
        """Return the committed version numbers in ascending order."""
        names = files.list_names(self.spark, f"{self.folder}/commits")
        return sorted(int(name.removesuffix(".json")) for name in names)

    def next_version(self) -> int:
        """Return the latest committed version number plus one, starting at 1."""
        return max(self.versions(), default=0) + 1

    def commit(
        self,
        version: int,
        df: DataFrame,
        observation: Observation | None = None,
        **metadata: object,
    ) -> None:
        """Commit `df` as `version` unless already committed, recording `metadata` and any observed metrics."""
        if not files.exists(self.spark, self._note_path(version)):
            df.write.mode("overwrite").parquet(f"{self.folder}/data/{version}")
            metrics = observation.get if observation else {}
            files.write_json_record(
                self.spark,
                self._note_path(version),
                {"version": version, **metadata, **metrics},
            )

    def read(self, versions: Iterable[int]) -> DataFrame:
        """Read the union of the given versions."""
        paths = [f"{self.folder}/data/{version}" for version in versions]
        return (
            self.spark.read.schema(self.schema).parquet(*paths)
            if paths
            else empty_dataframe(self.spark, self.schema)
        )

    def latest(self) -> DataFrame:
        """Read the latest version, or return an empty DataFrame if there are no commits."""
        return self.read(self.versions()[-1:])

    def everything(self, before: int | None = None) -> DataFrame:
        """Read all committed versions, or only those numbered below `before`."""
        return self.read(
            version for version in self.versions() if before is None or version < before
        )

    def notes(self, metrics_ddl: str) -> DataFrame:
        """Read the commit log: one row per version, with `version` and the metrics declared in `metrics_ddl`."""
        files.make_folder(self.spark, f"{self.folder}/commits")
        return self.spark.read.schema(f"version bigint, {metrics_ddl}").json(
            f"{self.folder}/commits"
        )

    def latest_note(self) -> dict:
        """Return the latest commit record, or an empty dict if there are no commits."""
        versions = self.versions()
        return (
            files.read_json_record(self.spark, self._note_path(versions[-1]))
            if versions
            else {}
        )

    def _note_path(self, version: int) -> str:
        return f"{self.folder}/commits/{version}.json"
