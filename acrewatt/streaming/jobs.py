"""Base class for streaming jobs: reads landing files and applies each micro-batch exactly once."""

from abc import ABC, abstractmethod
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from acrewatt.sources.change_log import ChangeLog
from acrewatt.sources.tables import SCHEMAS


class StreamJob(ABC):
    """A streaming job that stores its tables and checkpoint in one directory and resumes from it on restart.

    Input Parquet files are read recursively from the inbox, which has a subdirectory for each table in `inputs`.
    """

    inputs: tuple[str, ...]

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def table(
        self,
        name: str,
        schema: StructType | str,
        merge: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> ChangeLog:
        """Return a change log table for this job. Each micro-batch appends an entry keyed by its batch ID."""
        return ChangeLog(self.spark, f"{self.folder}/{name}", schema, merge)

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the job's tables. Implementations must be idempotent."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output table as of the last completed micro-batch."""

    def combine(self, *streams: DataFrame) -> DataFrame:
        """Combine the input streams into the single stream whose micro-batches are passed to `apply`."""
        (stream_df,) = streams
        return stream_df

    def start(
        self, inbox: str, every: str | None = None, files_per_batch: int | None = None
    ) -> StreamingQuery:
        """Start the query with a trigger interval such as `1 minute`, or an `availableNow` trigger by default."""
        reader = self.spark.readStream.option("recursiveFileLookup", "true")
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        stream_df = self.combine(
            *(
                reader.schema(SCHEMAS[name]).parquet(f"{inbox}/{name}")
                for name in self.inputs
            )
        )
        writer = stream_df.writeStream.foreachBatch(self.apply).option(
            "checkpointLocation", f"{self.folder}/progress"
        )
        return (
            writer.trigger(processingTime=every)
            if every
            else writer.trigger(availableNow=True)
        ).start()

    def catch_up(self, inbox: str) -> DataFrame:
        """Process all files that arrived since the last run, then stop and return the result."""
        self.start(inbox).awaitTermination()
        return self.result()
