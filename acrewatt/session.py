"""Spark session setup with configuration tuned for these jobs.

Results never depend on these settings, so the jobs also run in an externally created session.
"""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even if that requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Unlike the default INT96, this type has the column statistics that let timestamp filters skip files.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # The jobs share many stages, whose generated code would not fit in the default cache of 100 classes.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # The jobs add no custom classes. A per-session class loader would only recompile the generated code
    # for each session and turn every class lookup by the compiler into a network request.
    "spark.sql.artifact.isolation.enabled": "false",
    # Spark regenerates the plan description after each adaptive query stage, even if nothing displays it.
    "spark.sql.ui.explainMode": "simple",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column operation makes plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def start_session(
    app_name: str = "acrewatt", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a Spark session configured with `SETTINGS` and any overrides in `settings`."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**SETTINGS, **(settings or {})})
        .getOrCreate()
    )


def run_concurrently(spark: SparkSession, *jobs: Callable[[], object]) -> list:
    """Run independent jobs concurrently and return their results in submission order.

    All jobs finish before the first exception, if any, is raised.
    """
    with ThreadPoolExecutor(len(jobs)) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]
