"""Helpers for listing, iterating over and deduplicating full inventory exports.

An export is identified by `exported_at`, represented in Python as epoch microseconds to avoid time zone
shifts. The list of exports grows by one per publication, regardless of the inventory's size.
"""

from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from acrewatt.operators.keyed import first_row_per_key
from acrewatt.plans.inventory.cleaning import clean
from acrewatt.plans.inventory.terms import FACILITY_KEY
from acrewatt.sources.files import staging_folder
from acrewatt.sources.tables import store
from acrewatt.sources.workspace import get_checkpoint_dir


def list_export_times(exports: DataFrame) -> list[int]:
    """Return all export timestamps, oldest first, including exports whose rows are all dropped by cleaning."""
    export_times = (
        exports.select("exported_at").distinct().select(F.unix_micros("exported_at"))
    )
    return sorted(row[0] for row in export_times.collect())


def instant(time: int) -> str:
    """Convert epoch microseconds to a SQL timestamp expression."""
    return f"timestamp_micros({time}L)"


def filter_by_export(exports: DataFrame, time: int) -> DataFrame:
    """Return the rows of the export at `time`."""
    return exports.filter(f"exported_at = {instant(time)}")


def iter_exports(
    exports: DataFrame, export_times: Sequence[int]
) -> Iterator[tuple[int, DataFrame]]:
    """Yield each export's timestamp and rows. The DataFrames are only readable until iteration ends.

    Rows are first staged, partitioned by export, to keep the work from being quadratic in the number of exports.
    """
    with staging_folder(
        exports.sparkSession, get_checkpoint_dir(exports.sparkSession)
    ) as staging_dir:
        partitioned = store(
            exports.withColumn("export", F.unix_micros("exported_at")),
            f"{staging_dir}/lines",
            "export",
        )
        for export_time in export_times:
            yield export_time, partitioned.filter(f"export = {export_time}L").drop(
                "export"
            )


def entries(raw_exports: DataFrame) -> DataFrame:
    """Clean and deduplicate exports, keeping the first valid row per facility and export."""
    return first_row_per_key(
        clean(raw_exports), [*FACILITY_KEY, "exported_at"], "export_row"
    )


def export_times_sql(export_times: Sequence[int]) -> str:
    """Build a SQL array of the export timestamps."""
    return f"cast(array({', '.join(map(instant, export_times))}) AS array<timestamp>)"


def export_number(export_times: Sequence[int]) -> Column:
    """Return `export_no`, the zero-based index of a row's export in `export_times`."""
    return F.expr(
        f"int(array_position({export_times_sql(export_times)}, exported_at)) - 1 AS export_no"
    )
