"""Arrow batch sizing to bound Python worker memory regardless of partition size."""

from pyspark.sql import SparkSession

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 3 * 2**20


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to a few megabytes, unless the session already sets a limit.

    By default, a batch of texts or tiles can reach 64 MB, and each task holds several copies outside
    the JVM heap, where Spark does not track them. The setting does not affect results.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)
