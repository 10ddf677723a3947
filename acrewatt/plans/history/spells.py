"""Facility status history, stored as a type 2 slowly changing dimension (SCD2).

A status interval (spell) is a run of consecutive exports in which a facility has the same status.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from acrewatt.functions.times import MICROS_PER_DAY, micros_between
from acrewatt.operators.keyed import lookup_join
from acrewatt.plans.history.exports import (
    entries,
    export_number,
    list_export_times,
    instant,
    iter_exports,
)
from acrewatt.plans.inventory.terms import FACILITY_KEY
from acrewatt.sources.tables import read_table
from acrewatt.sources.versions import VersionedTable
from acrewatt.sources.workspace import checkpoint, resolve_output_dir

_SCHEMA = """export_row bigint, facility_name string, state string, spell_no int, status string,
    valid_from timestamp, valid_to timestamp, is_last boolean"""


class StatusHistory:
    """An SCD2 table of status intervals, valid from `valid_from` (inclusive) to `valid_to` (exclusive).

    Each export commits a snapshot versioned by its timestamp. Only the latest interval of each facility
    is joined with a new export; earlier intervals are carried over without a shuffle.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.table = VersionedTable(spark, folder, _SCHEMA)

    def rows(self) -> DataFrame:
        """Return all intervals. Those still open in the latest export have a null `valid_to`."""
        return self.table.latest().drop("is_last")

    def as_of(self, time: int) -> DataFrame:
        """Return the intervals valid at `time`, given in microseconds since the Unix epoch."""
        return self.rows().filter(
            f"valid_from <= {instant(time)} AND coalesce(valid_to > {instant(time)}, true)"
        )

    def apply(self, time: int, export_entries: DataFrame) -> None:
        """Merge an export into the history, closing ended intervals and opening new ones. Idempotent."""
        applied_versions = self.table.versions()
        if time in applied_versions:
            return
        if applied_versions and time < applied_versions[-1]:
            raise ValueError(
                "Exports must be applied in time order; rebuild the history to insert an older one."
            )
        history = self.table.latest()
        join_key = f"struct({', '.join(FACILITY_KEY)}) AS facility"
        latest = history.filter("is_last").selectExpr(join_key, "*")
        incoming = export_entries.selectExpr(
            join_key, "export_row AS new_row", "status AS new_status"
        )
        is_unchanged = "(spell_no IS NOT NULL AND valid_to IS NULL AND new_row IS NOT NULL AND status <=> new_status)"
        opens_interval = f"(new_row IS NOT NULL AND NOT {is_unchanged})"
        valid_to = f"if({is_unchanged}, NULL, coalesce(valid_to, {instant(time)}))"
        stack_expr = f"""stack(2,
            export_row, spell_no, status, valid_from, {valid_to}, NOT {opens_interval},
            if({opens_interval}, new_row, NULL), coalesce(spell_no, 0) + 1, new_status, {instant(time)}, NULL, true
        ) AS (export_row, spell_no, status, valid_from, valid_to, is_last)"""
        merged = latest.join(incoming, "facility", "full").selectExpr(
            "facility.*", stack_expr
        )
        self.table.commit(
            time,
            history.filter("NOT is_last").unionByName(
                merged.filter("export_row IS NOT NULL")
            ),
        )


def facility_status_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Apply all exports in time order to the status history in `output`, and return its intervals."""
    raw_exports = read_table(spark, data_dir, "facility_exports")
    history = StatusHistory(spark, resolve_output_dir(spark, output, "status-history"))
    statuses = entries(raw_exports).select(
        *FACILITY_KEY, "exported_at", "export_row", "status"
    )
    for time, export_entries in iter_exports(statuses, list_export_times(raw_exports)):
        history.apply(time, export_entries)
    return history.rows()


def find_transitions(raw_exports: DataFrame) -> DataFrame:
    """Return every status change between consecutive exports, with the previous status's duration in `micros`."""
    window = Window.partitionBy(*FACILITY_KEY).orderBy("export_no")
    statuses = entries(raw_exports).select(
        *FACILITY_KEY,
        "exported_at",
        "status",
        export_number(list_export_times(raw_exports)),
    )
    lagged = statuses.withColumns(
        {
            "from_status": F.lag("status").over(window),
            "previous_no": F.lag("export_no").over(window),
        }
    )
    starts = lagged.filter(
        "NOT (previous_no + 1 <=> export_no AND from_status <=> status)"
    )
    transitions = starts.withColumn("since", F.lag("exported_at").over(window)).filter(
        "previous_no + 1 = export_no"
    )
    return transitions.select(
        "from_status",
        F.expr("status AS to_status"),
        micros_between("since", "exported_at").alias("micros"),
    )


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the frequency of each status transition and the median days spent in the previous status."""
    transitions = find_transitions(read_table(spark, data_dir, "facility_exports"))
    # Intervals start and end at export times, so there are few distinct durations and the median's buffer stays small.
    stats = transitions.groupBy("from_status", "to_status").agg(
        F.expr("count(*) AS transitions"),
        F.expr(f"median(micros) / {MICROS_PER_DAY} AS median_days"),
    )
    stats = checkpoint(stats)
    exit_counts = stats.groupBy("from_status").agg(F.expr("sum(transitions) AS exits"))
    return lookup_join(stats, exit_counts, ["from_status"]).selectExpr(
        "from_status",
        "to_status",
        "transitions",
        "transitions / exits AS share_of_exits",
        "median_days",
    )
