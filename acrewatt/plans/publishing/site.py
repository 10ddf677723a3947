"""Export the full analysis as data files for a static website."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acrewatt.operators.keyed import spread
from acrewatt.plans.imagery.manifest import (
    IS_PAIR,
    MANIFEST_FILE,
    PREVIEW_COLUMNS,
    before_after_imagery,
    read_manifest,
)
from acrewatt.plans.proximity.bands import load_scored_facilities
from acrewatt.plans.publishing.features import read_features, write_feature_collection
from acrewatt.plans.publishing.reports import (
    STATE_SUMMARY_FILE,
    SourceAttribution,
    measure_limitations,
    write_limitations,
    write_state_summary,
)
from acrewatt.session import run_concurrently
from acrewatt.sources import files
from acrewatt.sources.census import read_block_counts
from acrewatt.sources.documents import read_json_rows
from acrewatt.sources.named_files import copy_files
from acrewatt.sources.tables import store, table_path
from acrewatt.sources.workspace import resolve_output_dir

FEATURES_FILE = "facilities.geojson"


def publish_pictures(spark: SparkSession, imagery: str, target_dir: str) -> None:
    """Copy the previews listed in the manifest, then the manifest. The 16-bit crops are too large for the site."""
    previews = (
        read_manifest(spark, imagery)
        .select(F.explode(F.array(*PREVIEW_COLUMNS)).alias("name"))
        .dropna()
    )
    copy_files(spread(previews, "name"), imagery, target_dir)
    files.copy(spark, f"{imagery}/{MANIFEST_FILE}", f"{target_dir}/{MANIFEST_FILE}")


def run_site_export(
    spark: SparkSession,
    proximity: str,
    imagery: str,
    site: str,
    blocks: str,
    dataset_source: str = SourceAttribution().dataset,
    census_source: str = SourceAttribution().census,
) -> DataFrame:
    """Write the site's data files from the stored proximity table and imagery directory, and return summary counts.

    The limitations report includes the total population of the census `blocks` and credits both sources. If the
    block files are missing, nothing is published. Other files in `site`, such as its pages, are not modified.
    """
    scored = spark.read.parquet(proximity)
    block_counts = read_block_counts(spark, blocks)
    sources = SourceAttribution(dataset_source, census_source)
    run_concurrently(
        spark,
        lambda: write_feature_collection(scored, f"{site}/{FEATURES_FILE}"),
        lambda: write_state_summary(scored, site),
        lambda: write_limitations(
            measure_limitations(scored, scored, block_counts), site, sources
        ),
        lambda: publish_pictures(spark, imagery, f"{site}/imagery"),
    )
    return count_published(spark, site)


def count_published(spark: SparkSession, site: str) -> DataFrame:
    """Return a single row of summary counts computed from the published files."""
    features = read_features(spark, f"{site}/{FEATURES_FILE}").select(
        "geometry_type", "is_emerging", "status"
    )
    states = read_json_rows(spark, f"{site}/{STATE_SUMMARY_FILE}", "state_rank int")
    manifest = read_manifest(spark, f"{site}/imagery").select(
        "before_status", "after_status"
    )
    published = features.unionByName(states, allowMissingColumns=True).unionByName(
        manifest, allowMissingColumns=True
    )
    return published.selectExpr(
        "count(geometry_type) AS facilities",
        "count(state_rank) AS states",
        "count_if(is_emerging) AS emerging",
        "count_if(status = 'Operating') AS operating",
        "count(before_status) AS manifest_sites",
        "count_if(startswith(before_status, 'ok')) AS before_previews",
        "count_if(startswith(after_status, 'ok')) AS after_previews",
        f"count_if({IS_PAIR}) AS complete_pairs",
    )


def export_site_data(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    sources: SourceAttribution = SourceAttribution(),
) -> DataFrame:
    """Score the facilities in `data_dir`, render imagery, publish to `site` under `output`, and return the counts."""
    output_dir = resolve_output_dir(spark, output, "site-export")
    proximity_path = f"{output_dir}/proximity"
    imagery_dir = f"{output_dir}/imagery"
    run_concurrently(
        spark,
        lambda: store(load_scored_facilities(spark, data_dir), proximity_path),
        lambda: before_after_imagery(spark, data_dir, imagery_dir),
    )
    return run_site_export(
        spark,
        proximity_path,
        imagery_dir,
        f"{output_dir}/site",
        table_path(data_dir, "census_blocks"),
        *sources,
    )
