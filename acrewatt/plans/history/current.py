"""Maintain a current-state table of all facilities ever listed by upserting each export."""

from pyspark.sql import DataFrame, SparkSession

from acrewatt.plans.history.exports import (
    entries,
    list_export_times,
    instant,
    iter_exports,
)
from acrewatt.plans.inventory.terms import FACILITY_KEY
from acrewatt.sources.tables import read_table
from acrewatt.sources.versions import VersionedTable
from acrewatt.sources.workspace import resolve_output_dir

_DETAIL_COLUMNS = (
    "export_row",
    "status",
    "community_pushback",
    "lat",
    "long",
    "mw_min",
    "mw_max",
)
_SCHEMA = """facility_name string, state string, export_row bigint, status string, community_pushback string,
    lat double, long double, mw_min double, mw_max double, first_seen timestamp, last_seen timestamp,
    exports_seen int, is_listed boolean"""


class CurrentFacilities:
    """A persisted table of each facility's latest record, including facilities that are no longer listed.

    Each merge writes a new snapshot, so the previous one stays readable if a run is interrupted. The
    snapshot metadata records the exports merged so far. Merges are idempotent and order-independent.
    """

    def __init__(self, spark: SparkSession, table_dir: str):
        self.table = VersionedTable(spark, table_dir, _SCHEMA)

    def rows(self) -> DataFrame:
        """Return the latest committed snapshot."""
        return self.table.latest()

    def merge(self, export_time: int, export_entries: DataFrame) -> None:
        """Upsert an export's facilities, and mark those missing from the latest export as unlisted."""
        merged_times = self.table.latest_note().get("exports", [])
        if export_time in merged_times:
            return
        join_key = f"struct({', '.join(FACILITY_KEY)}) AS facility"
        incoming = export_entries.selectExpr(
            join_key, f"struct({', '.join(_DETAIL_COLUMNS)}) AS entry", "exported_at"
        )
        joined = (
            self.rows().selectExpr(join_key, "*").join(incoming, "facility", "full")
        )
        is_newer = "last_seen IS NULL OR exported_at > last_seen"
        updated = joined.selectExpr(
            "facility.*",
            *(
                f"if({is_newer}, entry.{name}, {name}) AS {name}"
                for name in _DETAIL_COLUMNS
            ),
            "least(first_seen, exported_at) AS first_seen",
            "greatest(last_seen, exported_at) AS last_seen",
            "coalesce(exports_seen, 0) + int(exported_at IS NOT NULL) AS exports_seen",
        )
        snapshot = updated.selectExpr(
            "*",
            f"last_seen = {instant(max([export_time, *merged_times]))} AS is_listed",
        )
        self.table.commit(
            self.table.next_version(), snapshot, exports=[*merged_times, export_time]
        )


def facility_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert all exports, one at a time, into the current facilities table in `output`, and return it."""
    raw_exports = read_table(spark, data_dir, "facility_exports")
    current = CurrentFacilities(
        spark, resolve_output_dir(spark, output, "current-facilities")
    )
    facility_entries = entries(raw_exports).select(
        *FACILITY_KEY, "exported_at", *_DETAIL_COLUMNS
    )
    for export_time, export_entries in iter_exports(
        facility_entries, list_export_times(raw_exports)
    ):
        current.merge(export_time, export_entries)
    return current.rows()
