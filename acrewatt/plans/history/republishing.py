"""Clean each republished inventory into a new table version, retaining all earlier versions."""

from pyspark.sql import DataFrame, Observation, SparkSession

from acrewatt.plans.history.exports import (
    export_times_sql,
    list_export_times,
    iter_exports,
)
from acrewatt.plans.inventory.cleaning import clean
from acrewatt.sources.tables import read_table
from acrewatt.sources.versions import VersionedTable
from acrewatt.sources.workspace import resolve_output_dir

_COUNT_COLUMNS = (
    "raw_count",
    "bad_coord_count",
    "mw_null_count",
    "mw_parse_failures",
    "clean_count",
)


def publish_version(
    table: VersionedTable, export_time: int, export_rows: DataFrame
) -> None:
    """Deduplicate and clean a full export, then commit it as version `export_time` with its cleaning counts.

    The `latest` version is the current table. Commits are atomic and idempotent, and a late-arriving
    older export does not replace a newer one.
    """
    observation = Observation()
    table.commit(export_time, clean(export_rows.distinct(), observation), observation)


def read_version_log(table: VersionedTable) -> DataFrame:
    """Return one row per published version with its cleaning counts, numbered chronologically from 1."""
    export_times = table.versions()
    metadata = table.notes(", ".join(f"{name} bigint" for name in _COUNT_COLUMNS))
    version_log = metadata.selectExpr(
        f"int(array_position({export_times_sql(export_times)}, timestamp_micros(version))) AS version_no",
        "timestamp_micros(version) AS exported_at",
        *_COUNT_COLUMNS,
    )
    return version_log.selectExpr(
        "*", f"version_no = {len(export_times)} AS is_current"
    )


def scheduled_refresh(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish each export chronologically as a version of the clean table in `output`, and return the version log."""
    raw_exports = read_table(spark, data_dir, "facility_exports")
    table = VersionedTable(
        spark,
        resolve_output_dir(spark, output, "clean-versions"),
        clean(raw_exports).schema,
    )
    for export_time, export_rows in iter_exports(
        raw_exports, list_export_times(raw_exports)
    ):
        publish_version(table, export_time, export_rows)
    return read_version_log(table)
