"""Ingest the scene catalog and upsert new versions as acquisitions are reprocessed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acrewatt.functions.pixels import BANDS
from acrewatt.functions.times import format_utc_date
from acrewatt.operators.folding import RunningAggregate, time_slice
from acrewatt.operators.keyed import get_num_partitions
from acrewatt.session import run_concurrently
from acrewatt.sources.scene_items import read_scene_items
from acrewatt.sources.tables import read_with_schema, read_table, store
from acrewatt.sources.workspace import checkpoint, resolve_output_dir

_ACQUISITION_KEY = ("product", "grid_code", "acquired_at")


def run_catalog_ingest(
    spark: SparkSession, items: str, output: str, quarantine: str
) -> DataFrame:
    """Ingest JSON catalog items and return each scene's outcome, read back from both output directories.

    Valid scenes are written to `output`, partitioned by `acquired_month`. Scenes that cannot be searched are
    written to `quarantine` with an `outcome` of `unreadable`, `no_time` or `bad_box`.
    """
    outcome_expr = """CASE
        WHEN unreadable_line IS NOT NULL THEN 'unreadable'
        WHEN acquired_at IS NULL THEN 'no_time'
        WHEN bbox.minx <= bbox.maxx AND bbox.miny <= bbox.maxy AND NOT isnan(bbox.maxx) AND NOT isnan(bbox.maxy)
        THEN 'loaded' ELSE 'bad_box' END"""
    derived_columns = {
        "outcome": F.expr(outcome_expr),
        "acquired_month": format_utc_date("acquired_at", "yyyy-MM"),
    }
    scenes = checkpoint(
        read_scene_items(spark, items).distinct().withColumns(derived_columns)
    )
    valid_scenes = scenes.filter("outcome = 'loaded'").drop("unreadable_line")
    scenes_by_month = valid_scenes.repartitionByRange(
        get_num_partitions(valid_scenes), "acquired_month", "scene_id"
    )
    loaded, rejected = run_concurrently(
        spark,
        lambda: store(scenes_by_month, output, "acquired_month"),
        lambda: store(scenes.filter("outcome <> 'loaded'"), quarantine),
    )
    return loaded.unionByName(rejected, allowMissingColumns=True).selectExpr(
        "scene_id",
        "outcome",
        "product",
        "acquired_at",
        "acquired_month",
        "cloud_cover",
        "bbox.*",
        "crs",
        "get(filter(assets, asset -> asset.band = 'B04'), 0).href AS red_href",
    )


def list_asset_links(scenes: DataFrame, tiles: DataFrame) -> DataFrame:
    """Return one row per scene and band (listed in its assets or required for true colour), with its `href` if any.

    `true_color_linked` is true if all three true-colour bands have a link; `fetched` is true if the band has a tile.
    """
    required_bands = f"array{tuple(BANDS.values())}"
    href_template = "get(filter(assets, asset -> asset.band = {}), 0).href"
    scene_metadata = scenes.dropna(subset="scene_id").select(
        "scene_id", "product", "acquired_at", "cloud_cover", "assets"
    )
    links = scene_metadata.distinct().selectExpr(
        "*",
        f"forall({required_bands}, wanted -> {href_template.format('wanted')} IS NOT NULL) AS true_color_linked",
        f"explode(array_union({required_bands}, coalesce(array_compact(assets.band), array()))) AS band",
    )
    fetched_bands = (
        tiles.select("scene_id", "band").distinct().withColumn("has_tile", F.lit(True))
    )
    return links.join(fetched_bands, ["scene_id", "band"], "left").selectExpr(
        "scene_id",
        "band",
        f"{href_template.format('band')} AS href",
        "* EXCEPT (scene_id, band, assets, has_tile)",
        "has_tile IS NOT NULL AS fetched",
    )


def run_asset_links(
    spark: SparkSession, items: str, tiles: str, output: str
) -> DataFrame:
    """Write the raster links of JSON catalog items to `output`, including those missing or not yet fetched."""
    return store(
        list_asset_links(
            read_scene_items(spark, items),
            read_with_schema(spark, tiles, "scene_tiles"),
        ),
        output,
    )


def to_acquisitions(scenes: DataFrame) -> DataFrame:
    """Convert each scene with a non-null `acquired_at` to a single-version acquisition record."""
    return scenes.filter("acquired_at IS NOT NULL").selectExpr(
        *_ACQUISITION_KEY,
        "scene_id",
        "published_at",
        "cloud_cover",
        "1 AS versions",
        "published_at AS first_published_at",
    )


def keep_live_versions(acquisitions: DataFrame) -> DataFrame:
    """Merge each acquisition's rows, keeping the latest published version and breaking ties by highest `scene_id`."""
    merged = acquisitions.groupBy(*_ACQUISITION_KEY).agg(
        F.expr("max(struct(published_at, scene_id, cloud_cover)) AS live"),
        F.expr("int(sum(versions)) AS versions"),
        F.expr("min(first_published_at) AS first_published_at"),
    )
    return merged.select("*", "live.*").select(*acquisitions.columns)


def upsert_scenes(table_dir: str, scenes: DataFrame) -> DataFrame:
    """Upsert a batch of scenes into the stored table of current versions and return that table.

    Batches may overlap, be replayed or arrive out of order.
    """
    acquisitions = to_acquisitions(scenes)
    current_versions = RunningAggregate(
        scenes.sparkSession,
        table_dir,
        acquisitions.schema,
        "scene_id",
        "published_at",
        keep_live_versions,
    )
    current_versions.add(acquisitions)
    return current_versions.rows()


def scene_version_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None, num_batches: int = 3
) -> DataFrame:
    """Backfill the table of current versions in `output`, in batches split by publication time."""
    scenes = read_table(spark, data_dir, "scenes")
    output_dir = resolve_output_dir(spark, output, "live-scenes")
    batch_id_col = time_slice(scenes, "published_at", num_batches)
    for batch_id in range(num_batches):
        current_versions = upsert_scenes(
            output_dir, scenes.filter(batch_id_col == batch_id)
        )
    return current_versions
