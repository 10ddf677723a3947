"""Aggregate census blocks to block groups and compute each group's centroid."""

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from acrewatt.functions.sphere import (
    LatLonColumns,
    vector_to_lat_lon,
    distance_mi,
    unit_vector,
)
from acrewatt.functions.wkb import wkb_to_polygons
from acrewatt.operators.keyed import total
from acrewatt.operators.polygons import measure_outlines
from acrewatt.sources.census import read_block_counts, read_outlines
from acrewatt.sources.tables import read_table, store

log = logging.getLogger(__name__)

CENTROID = LatLonColumns("centroid_lat", "centroid_lon")
BLOCK_POINT = LatLonColumns("intptlat", "intptlon")

# A block's GEOID starts with its group's GEOID: state (2 digits), county (3), tract (6) and group (1).
GROUP_GEOID_EXPR = "left(block_geoid, 12) AS geoid"

# Hash used to find groups with duplicate outlines without shuffling the geometry.
OUTLINE_DIGEST_EXPR = "unhex(sha2(geometry, 256)) AS digest"


def count_residents(blocks: DataFrame, *extra_keys: str) -> DataFrame:
    """Return the `blocks` count and total `population` per block-group GEOID and any extra keys."""
    return blocks.groupBy(F.expr(GROUP_GEOID_EXPR), *extra_keys).agg(
        F.expr("count(*) AS blocks"), total("p0010001").alias("population")
    )


def filter_populated_blocks(blocks: DataFrame) -> DataFrame:
    """Keep blocks with a non-zero population and non-null coordinates."""
    return blocks.filter("p0010001 <> 0").dropna(subset=list(BLOCK_POINT))


def with_polygons(groups: DataFrame) -> DataFrame:
    """Replace the WKB column `geometry` with its decoded `polygons`."""
    return groups.withColumn("polygons", wkb_to_polygons("geometry")).drop("geometry")


def with_group_centroids(groups: DataFrame) -> DataFrame:
    """Replace each block group's geometry with its equal-area centroid, or null if the geometry is unusable."""
    attribute_cols = _attribute_columns(groups)
    return measure_outlines(with_polygons(groups), attribute_cols).select(
        *attribute_cols, "centroid_lon", "centroid_lat"
    )


def with_group_population(
    blocks: DataFrame, groups: DataFrame, observation: Observation | None = None
) -> DataFrame:
    """Return each block group with its population and centroid. Blocks with no match in `groups` are excluded."""
    joined = with_group_centroids(groups).join(count_residents(blocks), "geoid", "left")
    if observation:
        joined = joined.observe(
            observation,
            F.expr("count(*) AS groups"),
            F.expr("count_if(blocks IS NULL) AS groups_without_blocks"),
            total("population").alias("population"),
        )
    population_expr = "coalesce(population, 0) AS population"
    return joined.selectExpr(
        *_attribute_columns(groups), population_expr, "centroid_lon", "centroid_lat"
    )


def _attribute_columns(groups: DataFrame) -> list[str]:
    return [name for name in groups.columns if name != "geometry"]


def filter_eligible_neighbours(groups: DataFrame) -> DataFrame:
    """Keep the groups eligible as neighbours: those with a positive population and a centroid."""
    eligible = groups.filter("population > 0 AND centroid_lon IS NOT NULL")
    return eligible.select("geoid", "statefp", "population", *CENTROID)


def load_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the block groups eligible as neighbours from the census tables in `data_dir`."""
    blocks = read_table(spark, data_dir, "census_blocks")
    groups = read_table(spark, data_dir, "block_groups")
    return filter_eligible_neighbours(
        with_group_population(blocks, groups.drop("aland", "awater"))
    )


def flat_table_path(output: str) -> str:
    """Where the table without geometry lies: `groups_flat.parquet` beside `groups.parquet`."""
    return output.rstrip("/").removesuffix(".parquet") + "_flat.parquet"


def run_population(
    spark: SparkSession,
    blocks: str,
    outlines: str,
    output: str,
    pattern: str = "*.parquet",
) -> DataFrame:
    """Build the block-group table from a folder of block files and an outline file.

    Writes it to `output` with geometry and to `flat_table_path(output)` without, and returns the latter table.
    """
    groups = read_outlines(spark, outlines)
    observation = Observation()
    group_population = with_group_population(
        read_block_counts(spark, blocks, pattern), groups, observation
    )
    flat_table = store(group_population, flat_table_path(output), replace=True)
    store(
        flat_table.join(groups.select("geoid", "geometry"), "geoid"),
        output,
        replace=True,
    )
    log.info("Block groups from %s: %s", outlines, observation.get)
    return flat_table


def population_weighted_centers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each group's population-weighted center and its distance in miles from the geometric centroid."""
    center = LatLonColumns("center_lat", "center_lon")
    blocks = filter_populated_blocks(read_table(spark, data_dir, "census_blocks"))
    block_vectors = blocks.filter("p0010001 > 0").withColumns(
        unit_vector(BLOCK_POINT, "q")
    )
    weighted_sums = block_vectors.groupBy(F.expr(GROUP_GEOID_EXPR)).agg(
        F.expr("sum(p0010001) AS placed"),
        *(F.expr(f"sum(p0010001 * q{axis}) AS q{axis}") for axis in "xyz"),
    )
    groups = with_group_centroids(read_table(spark, data_dir, "block_groups"))
    return groups.join(
        weighted_sums.withColumns(vector_to_lat_lon("q", center)), "geoid", "left"
    ).select(
        "geoid",
        F.expr("coalesce(placed, 0) AS placed_population"),
        *center,
        distance_mi(center, CENTROID).alias("offset_mi"),
    )
