"""Read raw facility inventory exports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acrewatt.sources.documents import CSV_OPTIONS
from acrewatt.sources.tables import INVENTORY_COLUMNS, require_columns


def read_inventory(spark: SparkSession, path: str) -> DataFrame:
    """Read an inventory export with its fields as raw strings, keeping any extra columns.

    `path` is a CSV file or directory, or Parquet if it ends in `.parquet`. Fields may contain line
    breaks, so CSV files are not splittable: deliver a large export as multiple files. If `source_row` is
    missing, it is added as an ID that increases monotonically within each file.
    """
    is_parquet = path.rstrip("/").endswith(".parquet")
    raw_df = (
        spark.read.parquet(path) if is_parquet else _read_raw_inventory(spark, path)
    )
    require_columns(raw_df, INVENTORY_COLUMNS, path)
    if "source_row" in raw_df.columns:
        return raw_df.withColumn("source_row", F.expr("bigint(source_row)"))
    return raw_df.select(F.monotonically_increasing_id().alias("source_row"), "*")


def _read_raw_inventory(spark: SparkSession, path: str) -> DataFrame:
    # Detect CRLF explicitly: Spark's auto-detection would also normalize line endings inside quoted fields.
    header = spark.read.text(path, lineSep="\n").first()
    line_sep = "\r\n" if header and header.value.endswith("\r") else None
    return spark.read.options(**CSV_OPTIONS).csv(path, lineSep=line_sep)
