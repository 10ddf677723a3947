"""Facility-level diffs and state-level trends across exports."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from acrewatt.plans.history.exports import (
    export_times_sql,
    entries,
    export_number,
    list_export_times,
)
from acrewatt.plans.inventory.cleaning import clean
from acrewatt.plans.inventory.terms import FACILITY_KEY
from acrewatt.sources.tables import read_table

TRACKED_FIELDS = ("community_pushback", "lat", "long", "mw_max", "mw_min", "status")


def export_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the facilities `added`, `removed` or `changed` in each export relative to the previous one."""
    raw_exports = read_table(spark, data_dir, "facility_exports")
    export_times = list_export_times(raw_exports)
    facility_entries = entries(raw_exports).select(
        *FACILITY_KEY,
        F.struct(export_number(export_times), "export_row", *TRACKED_FIELDS).alias(
            "entry"
        ),
    )
    facility_window = Window.partitionBy(*FACILITY_KEY).orderBy("entry.export_no")
    history = facility_entries.withColumns(
        {
            "previous": F.lag("entry").over(facility_window),
            "next_no": F.lead("entry.export_no").over(facility_window),
        }
    )
    field_diffs_sql = ", ".join(
        f"if(previous.{name} <=> entry.{name}, NULL, '{name}')"
        for name in TRACKED_FIELDS
    )
    diffs = history.selectExpr(
        *FACILITY_KEY,
        "entry.export_no",
        "entry.export_row",
        "previous.export_row AS previous_row",
        "previous.export_no + 1 <=> entry.export_no AS was_listed",
        "next_no - 1 <=> entry.export_no AS stays_listed",
        f"concat_ws(',', {field_diffs_sql}) AS fields",
    )
    candidate_changes_expr = f"""stack(3,
        NOT was_listed AND export_no > 0, export_no, 'added', NULL, NULL, export_row,
        was_listed AND fields <> '', export_no, 'changed', fields, previous_row, export_row,
        NOT stays_listed AND export_no + 1 < {len(export_times)}, export_no + 1, 'removed', NULL, export_row, NULL
    ) AS (happened, changed_in, change_kind, changed_fields, old_row, new_row)"""
    changes = diffs.selectExpr(*FACILITY_KEY, candidate_changes_expr).filter("happened")
    return changes.selectExpr(
        f"{export_times_sql(export_times)}[changed_in] AS exported_at",
        "* EXCEPT (happened, changed_in)",
    )


def inventory_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return facility counts and planned capacity per state and export, zero-filled where a state is absent."""
    raw_exports = read_table(spark, data_dir, "facility_exports")
    export_times_expr = export_times_sql(list_export_times(raw_exports))
    cleaned = clean(raw_exports).filter("state IS NOT NULL")
    deduplicated = cleaned.select(
        "export_row", "exported_at", "state", "status", "is_emerging", "mw_min"
    ).distinct()
    metrics_expr = """struct(
        count(*) AS facilities, count_if(is_emerging) AS emerging, count_if(status = 'Operating') AS operating,
        sum(if(is_emerging, mw_min, 0)) AS emerging_mw) AS figures"""
    state_series = (
        deduplicated.groupBy("state", "exported_at")
        .agg(F.expr(metrics_expr))
        .groupBy("state")
        .agg(
            F.expr(
                "map_from_entries(collect_list(struct(exported_at, figures))) AS series"
            )
        )
    )
    zero_filled = state_series.selectExpr(
        "*", f"explode({export_times_expr}) AS exported_at"
    ).selectExpr(
        "exported_at",
        "state",
        *(
            f"coalesce(series[exported_at].{name}, 0) AS {name}"
            for name in ("facilities", "emerging", "operating", "emerging_mw")
        ),
    )
    return zero_filled.selectExpr(
        "*",
        "facilities - lag(facilities) OVER (PARTITION BY state ORDER BY exported_at) AS facilities_change",
    )
