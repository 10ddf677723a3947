"""Readers for census population counts and block group boundaries in their published formats."""

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from acrewatt.sources.geoparquet import WGS84, read_as_wgs84
from acrewatt.sources.tables import require_columns

OUTLINE_COLUMNS = ("geoid", "statefp", "aland", "awater", "geometry")

# Accepted column names for the block GEOID. The last is an unnamed pandas index.
_BLOCK_GEOID_ALIASES = ("block_geoid", "geoid", "__index_level_0__")


def read_block_counts(
    spark: SparkSession, path: str, pattern: str = "*.parquet"
) -> DataFrame:
    """Read `block_geoid` and `p0010001` (total population) from all Parquet files at `path` that match `pattern`."""
    try:
        blocks = spark.read.option("pathGlobFilter", pattern).parquet(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise FileNotFoundError(
                f"No census block file matches {pattern} in {path}"
            ) from error
        raise
    column_names = [name.lower() for name in blocks.columns]
    geoid_col = next(
        (name for name in _BLOCK_GEOID_ALIASES if name in column_names), "block_geoid"
    )
    require_columns(blocks, (geoid_col, "p0010001"), path)
    return blocks.selectExpr(
        f"{geoid_col} AS block_geoid", "bigint(p0010001) AS p0010001"
    )


def read_outlines(spark: SparkSession, path: str) -> DataFrame:
    """Read block groups with WKB geometry in WGS84. Plain Parquet has no CRS metadata and must already be in WGS84."""
    block_groups = read_as_wgs84(spark, path, undeclared=WGS84)
    require_columns(block_groups, OUTLINE_COLUMNS, path)
    return block_groups.select(*OUTLINE_COLUMNS).toDF(*OUTLINE_COLUMNS)
