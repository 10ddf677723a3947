"""Report inventory data quality problems to the editors and quarantine the rows dropped by cleaning."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acrewatt.functions.text import is_blank
from acrewatt.operators.keyed import broadcast_if_small
from acrewatt.plans.inventory.cleaning import (
    HAS_PLACEHOLDER_COORDS,
    HAS_COORDS,
    parse_inventory,
)
from acrewatt.plans.inventory.terms import KNOWN_STATUSES, acreage, has_status
from acrewatt.sources.tables import read_table, store
from acrewatt.sources.workspace import resolve_output_dir


def validate_inventory(raw: DataFrame, state_codes: DataFrame) -> DataFrame:
    """Return every raw row unchanged, adding a `problems` array and a `dropped` flag for rows that cleaning removes."""
    parsed = parse_inventory(raw.withColumn("_raw", F.struct("*")))
    joined = parsed.join(
        broadcast_if_small(state_codes.selectExpr("state", "true AS _is_state")),
        "state",
        "left",
    )
    checks = {
        "placeholder_coordinate": F.expr(HAS_PLACEHOLDER_COORDS),
        "missing_coordinate": F.expr("lat IS NULL OR long IS NULL"),
        "coordinate_out_of_range": F.expr("abs(lat) > 90 OR abs(long) > 180"),
        "unparsed_capacity": ~is_blank("mw") & F.isnull("mw_min"),
        "reversed_capacity": F.expr("mw_min > mw_max"),
        "unparsed_acreage": ~is_blank("property_size_acres") & F.isnull(acreage()),
        "missing_name": is_blank("facility_name"),
        "unknown_state": F.isnull("_is_state"),
        "unknown_status": F.isnull("status") | ~has_status(KNOWN_STATUSES),
    }
    problems = F.array_compact(
        F.array(*(F.when(condition, problem) for problem, condition in checks.items()))
    )
    return joined.select(
        "_raw.*", problems.alias("problems"), F.expr(f"NOT {HAS_COORDS} AS dropped")
    )


def facility_validation(
    spark: SparkSession, data_dir: str, quarantine: str | None = None
) -> DataFrame:
    """Return one row per inventory row and problem. Write dropped rows to `quarantine` with raw values and reasons."""
    validated = validate_inventory(
        read_table(spark, data_dir, "facilities"),
        read_table(spark, data_dir, "state_codes"),
    )
    store(
        validated.filter("dropped").drop("dropped"),
        resolve_output_dir(spark, quarantine, "quarantine"),
    )
    return validated.selectExpr("source_row", "explode(problems) AS problem", "dropped")
