"""Full refresh pipeline: six stages from the raw inputs to the published site, restartable at any point."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from functools import partial
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from acrewatt.operators.keyed import union_all
from acrewatt.plans.census.population import flat_table_path, run_population
from acrewatt.plans.imagery.manifest import read_manifest, run_imagery
from acrewatt.plans.imagery.sites import DEFAULT_TOP_N, read_candidates, run_candidates
from acrewatt.plans.inventory.cleaning import run_cleaning
from acrewatt.plans.proximity.bands import run_proximity
from acrewatt.plans.publishing.site import count_published, run_site_export
from acrewatt.session import run_concurrently
from acrewatt.sources import files
from acrewatt.sources.tables import table_path
from acrewatt.sources.workspace import resolve_output_dir

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RawInputs:
    """Paths to the raw inputs of a refresh."""

    inventory: str
    blocks: str
    outlines: str
    scenes: str
    tiles: str

    @classmethod
    def in_folder(cls, data_dir: str) -> Self:
        """Build the input paths for the tables in `data_dir`."""
        table_names = (
            "facilities",
            "census_blocks",
            "block_groups",
            "scenes",
            "scene_tiles",
        )
        return cls(*(table_path(data_dir, name) for name in table_names))


@dataclass(frozen=True)
class Stage:
    """A pipeline job, its input and output paths, and two aggregate expressions used to validate its stored output."""

    name: str
    inputs: Sequence[str]
    outputs: Sequence[str]
    run: Callable[[], object]
    read: Callable[[], DataFrame]
    control_total: str
    row_count: str = "count(*)"
    settings: dict = field(default_factory=dict)


def refresh_stages(
    spark: SparkSession, raw: RawInputs, folder: str, top_n: int = DEFAULT_TOP_N
) -> list[Stage]:
    """Return the six stages in execution order. Each reads only raw inputs and upstream outputs in `folder`."""
    facilities_path = f"{folder}/facilities_clean.parquet"
    groups_path = f"{folder}/block_groups.parquet"
    flat_groups_path = flat_table_path(groups_path)
    proximity_path = f"{folder}/facility_proximity.parquet"
    candidates_path = f"{folder}/imagery_candidates.csv"
    imagery_dir = f"{folder}/imagery"
    site_dir = f"{folder}/site"
    return [
        Stage(
            "clean_facilities",
            inputs=[raw.inventory],
            outputs=[facilities_path],
            run=partial(run_cleaning, spark, raw.inventory, facilities_path),
            read=partial(spark.read.schema("mw_min double").parquet, facilities_path),
            control_total="count(mw_min)",
        ),
        Stage(
            "block_group_population",
            inputs=[raw.blocks, raw.outlines],
            outputs=[groups_path, flat_groups_path],
            run=partial(run_population, spark, raw.blocks, raw.outlines, groups_path),
            read=partial(
                spark.read.schema("population bigint").parquet, flat_groups_path
            ),
            control_total="sum(population)",
        ),
        Stage(
            "facility_proximity",
            inputs=[facilities_path, flat_groups_path],
            outputs=[proximity_path],
            run=partial(
                run_proximity, spark, facilities_path, flat_groups_path, proximity_path
            ),
            read=partial(
                spark.read.schema("population_within_3mi bigint").parquet,
                proximity_path,
            ),
            control_total="sum(population_within_3mi)",
        ),
        Stage(
            "imagery_candidates",
            inputs=[proximity_path],
            outputs=[candidates_path],
            run=partial(run_candidates, spark, proximity_path, candidates_path, top_n),
            read=partial(read_candidates, spark, candidates_path),
            control_total="sum(floor(property_size_acres_num))",
            settings={"top_n": top_n},
        ),
        Stage(
            "before_after_imagery",
            inputs=[candidates_path, raw.scenes, raw.tiles],
            outputs=[imagery_dir],
            run=partial(
                run_imagery, spark, candidates_path, raw.scenes, raw.tiles, imagery_dir
            ),
            read=partial(read_manifest, spark, imagery_dir),
            control_total="count_if(startswith(before_status, 'ok')) + count_if(startswith(after_status, 'ok'))",
        ),
        Stage(
            "export_site_data",
            inputs=[proximity_path, imagery_dir, raw.blocks],
            outputs=[site_dir],
            run=partial(
                run_site_export,
                spark,
                proximity_path,
                imagery_dir,
                site_dir,
                raw.blocks,
            ),
            read=partial(count_published, spark, site_dir),
            control_total="sum(states)",
            row_count="sum(facilities)",
        ),
    ]


class Refresh:
    """A pipeline run in a working directory. Records its trigger in `runs/` and each completed stage in `stages/`.

    A stage's completion record holds fingerprints of its input and output files. The stage is skipped only
    if both still match, so either changed input or partially written output triggers a rerun.
    """

    def __init__(self, spark: SparkSession, folder: str, triggered_by: str = "manual"):
        self.spark = spark
        self.folder = folder
        previous_runs = [
            int(name.removesuffix(".json"))
            for name in files.list_names(spark, f"{folder}/runs")
        ]
        self.run_no = max(previous_runs, default=0) + 1
        files.write_json_record(
            spark,
            f"{folder}/runs/{self.run_no}.json",
            {"run": self.run_no, "triggered_by": triggered_by},
        )

    def complete(self, stages: Sequence[Stage]) -> DataFrame:
        """Bring all stages up to date and return one summary row per stage. A failure stops all downstream stages.

        The first two stages are independent and run concurrently.
        """
        run_numbers = run_concurrently(
            self.spark,
            *(partial(self._bring_up_to_date, stage) for stage in stages[:2]),
        )
        run_numbers += [self._bring_up_to_date(stage) for stage in stages[2:]]
        return union_all(
            stage.read().selectExpr(
                f"{stage_no} AS stage_no",
                f"'{stage.name}' AS stage",
                f"{stage.row_count} AS row_count",
                f"coalesce({stage.control_total}, 0) AS control_total",
                f"{run_no} AS finished_in_run",
            )
            for stage_no, (stage, run_no) in enumerate(
                zip(stages, run_numbers, strict=True), 1
            )
        )

    def _bring_up_to_date(self, stage: Stage) -> int:
        """Run the stage unless its output is up to date. Return the number of the run that wrote the output."""
        record_path = f"{self.folder}/stages/{stage.name}.json"
        input_state = {
            "files": files.fingerprint(self.spark, stage.inputs),
            **stage.settings,
        }
        record = files.read_json_record(self.spark, record_path)
        if (
            record
            and record["given"] == input_state
            and record["written"] == files.fingerprint(self.spark, stage.outputs)
        ):
            log.info("Stage %s stands from run %d", stage.name, record["run"])
            return record["run"]
        log.info("Running stage %s", stage.name)
        stage.run()
        output_fingerprint = files.fingerprint(self.spark, stage.outputs)
        files.write_json_record(
            self.spark,
            record_path,
            {"run": self.run_no, "given": input_state, "written": output_fingerprint},
        )
        return self.run_no


def run_refresh(
    spark: SparkSession,
    inventory: str,
    blocks: str,
    outlines: str,
    scenes: str,
    tiles: str,
    folder: str,
    triggered_by: str = "manual",
    top_n: int = DEFAULT_TOP_N,
) -> DataFrame:
    """Run or resume the full refresh in a working directory. Site files are written to its `site` subdirectory."""
    stages = refresh_stages(
        spark, RawInputs(inventory, blocks, outlines, scenes, tiles), folder, top_n
    )
    return Refresh(spark, folder, triggered_by).complete(stages)


def full_refresh(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    triggered_by: str = "manual",
) -> DataFrame:
    """Run the full refresh from `data_dir` and return each stage's row count and control total."""
    output_dir = resolve_output_dir(spark, output, "refresh")
    stages = refresh_stages(spark, RawInputs.in_folder(data_dir), output_dir)
    return (
        Refresh(spark, output_dir, triggered_by)
        .complete(stages)
        .drop("finished_in_run")
    )
