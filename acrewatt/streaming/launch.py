"""Entry point for launching a streaming job by name."""

from pyspark.sql import DataFrame, SparkSession

from acrewatt.plans.census.population import filter_eligible_neighbours
from acrewatt.plans.imagery.sites import frame_sites, filter_eligible_sites
from acrewatt.streaming.inventory import CleanExports, ProposalAlerts, StateCounts
from acrewatt.streaming.scenes import BestScenes, MonthlyScenes, SceneReadiness

_STANDALONE_JOBS = {
    "clean-exports": CleanExports,
    "state-counts": StateCounts,
    "monthly-scenes": MonthlyScenes,
    "scene-readiness": SceneReadiness,
}


def run_stream(
    spark: SparkSession,
    job: str,
    inbox: str,
    folder: str,
    static: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Run a streaming job on an inbox, either at a trigger interval until stopped or until it has caught up.

    The jobs are clean-exports, state-counts, monthly-scenes, scene-readiness, proposal-alerts and best-scenes.
    The last two require a `static` table: the flat block-group table and the cleaned facilities, respectively.
    """
    if job in _STANDALONE_JOBS:
        stream_job = _STANDALONE_JOBS[job](spark, folder)
    elif job == "proposal-alerts" and static:
        stream_job = ProposalAlerts(
            spark, folder, filter_eligible_neighbours(spark.read.parquet(static))
        )
    elif job == "best-scenes" and static:
        stream_job = BestScenes(
            spark,
            folder,
            frame_sites(filter_eligible_sites(spark.read.parquet(static))),
        )
    else:
        raise ValueError(f"{job} is not a streaming job, or lacks its static table.")
    stream_job.start(inbox, every).awaitTermination()
    return stream_job.result()
