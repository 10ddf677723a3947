"""Summaries of the cleaned inventory by status, state and operator."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acrewatt.functions.text import parse_date
from acrewatt.operators.keyed import total, append_null_row
from acrewatt.plans.inventory.cleaning import load_facilities
from acrewatt.plans.inventory.terms import acreage, operator_key, status_group


def status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count facilities and distinct `state` values per status, per status group and in total."""
    facilities = load_facilities(spark, data_dir)
    counts = facilities.groupBy(
        status_group().alias("status_group"), "status", "state"
    ).count()
    rollup_counts = (
        append_null_row(counts)
        .rollup("status_group", "status")
        .agg(
            F.expr(
                "CASE grouping_id() WHEN 0 THEN 'status' WHEN 1 THEN 'group' ELSE 'total' END AS level"
            ),
            total("count").alias("facilities"),
            F.expr("count(DISTINCT state) AS states"),
        )
    )
    return rollup_counts.filter("facilities > 0 OR level = 'total'").select(
        "level", "status_group", "status", "facilities", "states"
    )


def facility_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-state completeness metrics for capacity, acreage, location confidence, pushback and update date."""
    facilities = load_facilities(spark, data_dir)
    return (
        facilities.withColumns(
            {"acres": acreage(), "updated": parse_date("date_updated")}
        )
        .groupBy("state")
        .agg(
            F.expr("count(*) AS facilities"),
            F.expr("count(mw_min) AS with_capacity"),
            F.expr("count(acres) AS with_acreage"),
            F.expr("count_if(location_confidence = 'High') AS high_confidence"),
            F.expr("count_if(community_pushback IN ('Yes', 'No')) AS pushback_known"),
            F.expr("count(updated) AS with_date"),
            F.expr("min(updated) AS oldest_update"),
            F.expr("max(updated) AS newest_update"),
            F.expr("100 * count(mw_min) / count(*) AS mw_reported_pct"),
        )
    )


def operator_portfolio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise facilities, states, capacity, pushback and the largest facility's row per normalised operator name."""
    facilities = load_facilities(spark, data_dir)
    return facilities.groupBy(operator_key().alias("operator_key")).agg(
        F.expr("count(*) AS facilities"),
        F.expr("count(DISTINCT state) AS states"),
        F.expr("count_if(is_emerging) AS emerging"),
        F.expr("count_if(status = 'Operating') AS operating"),
        F.expr("count_if(status = 'Cancelled') AS cancelled"),
        F.expr("count_if(community_pushback = 'Yes') AS pushback_count"),
        total("mw_min").alias("reported_mw"),
        F.expr(
            "min(if(mw_min IS NULL, NULL, struct(-mw_min, source_row))).source_row AS largest_row"
        ),
    )
