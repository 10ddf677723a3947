"""The imagery manifest: one row per site with its results before and after construction."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acrewatt.functions.times import format_utc_date
from acrewatt.operators.cropping import explode_required_tiles
from acrewatt.operators.keyed import broadcast_if_small, first_row_per_key, lookup_join
from acrewatt.operators.ordering import with_row_numbers
from acrewatt.operators.tiles import (
    MAX_PUSHDOWN_SCENES,
    TILE_KEY,
    IS_TRUE_COLOUR,
    filter_tiles_by_scenes,
)
from acrewatt.plans.imagery.crops import SITE_PERIOD_KEY, with_readability
from acrewatt.plans.imagery.pictures import crop_file_path, write_pictures
from acrewatt.plans.imagery.selection import (
    HAS_CROP,
    STATUS_NO_SCENE,
    choose_crops,
    choose_crops_at_once,
    load_chosen_crops,
)
from acrewatt.plans.imagery.sites import (
    DEFAULT_TOP_N,
    frame_sites,
    imagery_sites,
    read_candidates,
    write_candidates,
)
from acrewatt.plans.imagery.windows import build_candidate_frames
from acrewatt.plans.inventory.cleaning import load_facilities
from acrewatt.plans.scenes.terms import PERIODS
from acrewatt.sources import files
from acrewatt.sources.documents import (
    read_json_rows,
    write_json_array,
    write_json_lines,
)
from acrewatt.sources.tables import read_with_schema, read_table, store, table_path
from acrewatt.sources.versions import VersionedTable
from acrewatt.sources.workspace import (
    checkpoint,
    checkpoint_with_metrics,
    resolve_output_dir,
)

log = logging.getLogger(__name__)

# Width and height in pixels of the website images.
PICTURE_SIZE = 600

# An interrupted all-sites run loses progress on at most this many sites.
SITES_PER_BATCH = 10_000

MANIFEST_FILE = "manifest.json"
MANIFEST_SCHEMA = """source_row bigint, facility_name string, state string, slug string, lat double, lon double,
    buffer_m double, before_status string, before_item_id string, before_date timestamp, before_cloud_cover double,
    after_status string, after_item_id string, after_date timestamp, after_cloud_cover double"""
_SITE_COLUMNS = (
    "source_row",
    "facility_name",
    "state",
    "slug",
    "lat",
    "lon",
    "buffer_m",
)
PREVIEW_COLUMNS = tuple(f"{period}_preview" for period in PERIODS)

IS_PAIR = "startswith(before_status, 'ok') AND startswith(after_status, 'ok')"
_HAS_ERROR = "startswith(before_status, 'error') OR startswith(after_status, 'error')"


def assemble_manifest(sites: DataFrame, chosen_crops: DataFrame) -> DataFrame:
    """Pivot the before and after results into one row per framed site, keeping sites with no matching scene."""
    crop_fields = {
        "item_id": F.col("scene_id"),
        "date": F.col("acquired_at"),
        "cloud_cover": F.col("cloud_cover"),
        "preview": crop_file_path("png"),
    }
    crops = chosen_crops.withColumn(
        "crop",
        F.when(
            F.expr(HAS_CROP),
            F.struct(*(value.alias(name) for name, value in crop_fields.items())),
        ),
    )
    pivoted = (
        crops.groupBy("source_row")
        .pivot("period", list(PERIODS))
        .agg(F.first(F.struct("status", "crop")))
    )
    columns = []
    for period in PERIODS:
        columns.append(
            f"coalesce({period}.status, '{STATUS_NO_SCENE}') AS {period}_status"
        )
        columns.extend(
            f"{period}.crop.{name} AS {period}_{name}" for name in crop_fields
        )
    site_metadata = sites.select(
        *(name for name in sites.columns if name in ("site_rank", *_SITE_COLUMNS))
    )
    return site_metadata.join(pivoted, "source_row", "left").selectExpr(
        *site_metadata.columns, *columns
    )


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read the manifest from an imagery folder, including the preview file names."""
    preview_schema = ", ".join(f"{name} string" for name in PREVIEW_COLUMNS)
    return read_json_rows(
        spark, f"{folder}/{MANIFEST_FILE}", f"{MANIFEST_SCHEMA}, {preview_schema}"
    )


def run_imagery(
    spark: SparkSession,
    candidates: str,
    scenes: str,
    tiles: str,
    output: str,
    size: int = PICTURE_SIZE,
) -> DataFrame:
    """Write before and after images for each site in a candidate file to `output`, followed by their manifest.

    If an image cannot be cropped or written, only its period gets a status that starts with `error`.
    """
    sites = frame_sites(read_candidates(spark, candidates), "site_rank")
    frames, metrics = checkpoint_with_metrics(
        build_candidate_frames(sites, read_with_schema(spark, scenes, "scenes"))
    )
    candidate_tiles = filter_tiles_by_scenes(
        read_with_schema(spark, tiles, "scene_tiles"), frames, metrics
    )
    choose_fn = (
        choose_crops_at_once if metrics.rows <= MAX_PUSHDOWN_SCENES else choose_crops
    )
    chosen_crops = checkpoint(
        choose_fn(with_readability(frames, candidate_tiles), candidate_tiles, size)
    )
    if (failures := write_pictures(chosen_crops, output, size)) is not None:
        log.warning(
            "Not all pictures could be written to %s: %s",
            output,
            failures.first().failure,
        )
        status = F.expr(
            "coalesce('error: cannot write (' || substring_index(failure, ':', 1) || ')', status)"
        )
        chosen_crops = chosen_crops.join(
            failures, list(SITE_PERIOD_KEY), "left"
        ).withColumn("status", status)
    write_json_array(
        assemble_manifest(sites, chosen_crops).orderBy("site_rank"),
        f"{output}/{MANIFEST_FILE}",
    )
    return read_manifest(spark, output)


def before_after_imagery(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    top_n: int = DEFAULT_TOP_N,
) -> DataFrame:
    """Write 600 x 600 images of the largest sites to `output` and return their manifest."""
    folder = resolve_output_dir(spark, output, "imagery")
    candidates_path = f"{folder}/imagery_candidates.csv"
    write_candidates(load_facilities(spark, data_dir), candidates_path, top_n)
    scenes_path = table_path(data_dir, "scenes")
    tiles_path = table_path(data_dir, "scene_tiles")
    return run_imagery(spark, candidates_path, scenes_path, tiles_path, folder).drop(
        *PREVIEW_COLUMNS
    )


class ManifestRun:
    """A resumable manifest build that commits sites in batches, so an interruption loses at most one batch.

    Rerunning in the same folder skips completed sites and retries failed ones.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = folder
        self.progress = VersionedTable(
            spark, f"{folder}/progress", f"{MANIFEST_SCHEMA}, instalment int"
        )

    def results(self) -> DataFrame:
        """Return the latest committed row for each site."""
        return first_row_per_key(
            self.progress.everything(), ["source_row"], F.desc("instalment")
        ).drop("instalment")

    def unfinished(self, sites: DataFrame) -> DataFrame:
        """Return the sites that are unprocessed, failed, or were renamed, moved or resized since their last commit."""
        return lookup_join(
            sites, self.results().filter(f"NOT ({_HAS_ERROR})"), _SITE_COLUMNS, "anti"
        )

    def process(self, sites: DataFrame, frames: DataFrame, tiles: DataFrame) -> None:
        """Choose crops for the given sites from their candidate frames and commit their rows as one batch."""
        version = self.progress.next_version()
        manifest = assemble_manifest(
            sites, choose_crops(frames, tiles, patches=False)
        ).drop(*PREVIEW_COLUMNS)
        self.progress.commit(version, manifest.withColumn("instalment", F.lit(version)))

    def process_in_instalments(
        self, sites: DataFrame, frames: DataFrame, tiles: DataFrame, batch_size: int
    ) -> None:
        """Process neighbouring sites in batches, staging the tiles that each batch needs in a single scan."""
        numbered_sites = with_row_numbers(
            sites, "place", F.floor("lon"), "lat", "source_row"
        )
        batched_sites = numbered_sites.selectExpr(
            "* EXCEPT (place)", f"int((place - 1) div {batch_size}) AS instalment"
        )
        sites, metrics = checkpoint_with_metrics(
            batched_sites, last=F.max("instalment")
        )
        frames = checkpoint(
            frames.join(sites.select("source_row", "instalment"), "source_row")
        )
        tile_keys = (
            explode_required_tiles(frames.filter("readable"))
            .select(*TILE_KEY, "instalment")
            .distinct()
        )
        required_tiles = tiles.filter(IS_TRUE_COLOUR).join(
            broadcast_if_small(tile_keys), list(TILE_KEY)
        )
        with files.staging_folder(sites.sparkSession, self.folder) as staging:
            tiles = store(required_tiles, f"{staging}/tiles", "instalment")
            for batch_id in range(metrics.last + 1):
                self.process(
                    *(
                        df.filter(f"instalment = {batch_id}")
                        for df in (sites, frames, tiles)
                    )
                )

    def complete(
        self, sites: DataFrame, scenes: DataFrame, tiles: DataFrame, batch_size: int
    ) -> DataFrame:
        """Process all unfinished sites, write the manifest as JSON Lines, then read it back and return it."""
        pending, metrics = checkpoint_with_metrics(self.unfinished(sites))
        if metrics.rows:
            frames = with_readability(build_candidate_frames(pending, scenes), tiles)
            if metrics.rows > batch_size:
                self.process_in_instalments(pending, frames, tiles, batch_size)
            else:
                self.process(pending, frames, tiles)
        write_json_lines(
            self.results().join(sites, "source_row", "semi"),
            f"{self.folder}/manifest",
            replace=True,
        )
        return read_json_rows(
            sites.sparkSession, f"{self.folder}/manifest", MANIFEST_SCHEMA
        )


def all_sites_manifest(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    sites_per_instalment: int = SITES_PER_BATCH,
) -> DataFrame:
    """Build the manifest for all qualifying sites. Rerunning with the same `output` resumes an interrupted run."""
    scenes = read_table(spark, data_dir, "scenes")
    tiles = read_table(spark, data_dir, "scene_tiles")
    run = ManifestRun(spark, resolve_output_dir(spark, output, "all-sites"))
    return run.complete(
        imagery_sites(spark, data_dir), scenes, tiles, sites_per_instalment
    )


def imagery_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sites that have both images, with their caption years and the total number of pairs."""
    manifest = assemble_manifest(
        imagery_sites(spark, data_dir),
        load_chosen_crops(spark, data_dir, patches=False),
    )
    years = (
        format_utc_date(f"{period}_date", "yyyy").alias(f"{period}_year")
        for period in PERIODS
    )
    pairs = manifest.filter(IS_PAIR).select(
        "source_row", "facility_name", "state", "slug", *years
    )
    pairs, metrics = checkpoint_with_metrics(pairs)
    return pairs.selectExpr("*", f"{metrics.rows}L AS pairs_total")
