"""Schemas and I/O helpers for the Parquet tables in a data directory and those passed between jobs."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from acrewatt.functions.text import quoted_name
from acrewatt.sources import files
from acrewatt.sources.workspace import checkpoint

INVENTORY_COLUMNS = (
    "facility_name",
    "state",
    "city",
    "status",
    "location_confidence",
    "community_pushback",
    "lat",
    "long",
    "mw",
    "property_size_acres",
    "date_updated",
    "operator_name",
    "resistance_status",
    "petition_url",
)
_INVENTORY_DDL = ", ".join(f"{name} string" for name in INVENTORY_COLUMNS)

SCHEMAS = {
    "facilities": f"source_row bigint, {_INVENTORY_DDL}, notes string",
    "facility_exports": f"export_row bigint, exported_at timestamp, received_at timestamp, {_INVENTORY_DDL}",
    "census_blocks": "block_geoid string, statefp string, p0010001 bigint, intptlat double, intptlon double",
    "block_groups": "geoid string, statefp string, aland bigint, awater bigint, geometry binary",
    "scenes": """
        scene_id string, product string, grid_code string, acquired_at timestamp, published_at timestamp,
        cloud_cover double, bbox struct<minx: double, miny: double, maxx: double, maxy: double>,
        crs string, origin_x double, origin_y double, pixel_m double, width int, height int,
        assets array<struct<band: string, href: string>>""",
    "scene_tiles": "scene_id string, band string, tile_row int, tile_col int, fetched_at timestamp, dn array<int>",
    "state_codes": "statefp string, state string, state_name string",
}


def table_path(data_dir: str, table_name: str) -> str:
    """Return a table's path under `data_dir`, which may be a single Parquet file or a directory."""
    return f"{data_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read one of the tables in `SCHEMAS` from `data_dir`."""
    return read_with_schema(spark, table_path(data_dir, table_name), table_name)


def read_with_schema(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Read Parquet files using the schema of `table_name`."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(path)


def empty_dataframe(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return a DataFrame that the optimizer knows is empty, so joins and unions with it are optimized away."""
    return spark.createDataFrame([], schema).filter("false")


def store(
    df: DataFrame, path: str, *partition_by: str, replace: bool = False
) -> DataFrame:
    """Write `df` to Parquet and read it back. Fail if `path` exists, unless `replace` is set.

    Before an overwrite, `df` is fully materialized so that bad input cannot destroy the existing data.
    """
    if replace and files.exists(df.sparkSession, path):
        df = checkpoint(df)
    df.write.mode("overwrite" if replace else "errorifexists").partitionBy(
        *partition_by
    ).parquet(path)
    stored_df = df.sparkSession.read.schema(df.schema).parquet(path)
    return (
        stored_df.select(*map(quoted_name, df.columns)) if partition_by else stored_df
    )


def require_columns(df: DataFrame, required: Iterable[str], source: str) -> None:
    """Raise a ValueError listing any required columns missing from `source`, ignoring the case of `df`'s columns."""
    present = {name.lower() for name in df.columns}
    missing = [name for name in required if name not in present]
    if missing:
        raise ValueError(f"{source} lacks the required column(s) {', '.join(missing)}")
