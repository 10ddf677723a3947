"""Convert the raw, all-string inventory into the typed table used by downstream jobs."""

import logging

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from acrewatt.functions.costly import with_expensive_columns
from acrewatt.functions.text import number, parse_number_range, quoted_name, title_case
from acrewatt.plans.inventory.terms import EMERGING_STATUSES, LOCATION, has_status
from acrewatt.sources.inventory import read_inventory
from acrewatt.sources.tables import read_table, store

log = logging.getLogger(__name__)

# Editors enter 0 for unknown coordinates. Both predicates apply to parsed rows and never evaluate to null.
HAS_PLACEHOLDER_COORDS = "(lat <=> 0 OR long <=> 0)"
HAS_COORDS = "coalesce(lat <> 0 AND long <> 0, false)"


def parse_inventory(raw: DataFrame) -> DataFrame:
    """Parse and normalise inventory columns without dropping rows. Unparseable values become null.

    Unknown capacity stays null rather than 0, so capacity totals are a lower bound.
    """
    string_cols = [name for name, dtype in raw.dtypes if dtype == "string"]
    normalised = raw.withColumns(
        {
            name: F.expr("if({0} = '', NULL, {0})".format(quoted_name(name)))
            for name in string_cols
        }
    )
    with_coords = with_expensive_columns(
        normalised, {name: number(F.expr(name)) for name in LOCATION}
    )
    mw_min, mw_max = parse_number_range("mw")
    return with_coords.withColumns(
        {
            "location_confidence": title_case("location_confidence"),
            "community_pushback": title_case("community_pushback"),
            "mw_min": mw_min,
            "mw_max": mw_max,
            "is_emerging": has_status(EMERGING_STATUSES),
        }
    )


def clean(raw: DataFrame, observation: Observation | None = None) -> DataFrame:
    """Parse the inventory and drop rows with missing or placeholder coordinates, keeping duplicates and extra columns.

    If provided, `observation` collects the `cleaning_stats` metrics during the first action, without an extra pass.
    """
    parsed = parse_inventory(raw)
    return (
        parsed.observe(observation, *_cleaning_counts()) if observation else parsed
    ).filter(HAS_COORDS)


def _cleaning_counts() -> list[Column]:
    no_capacity = "coalesce(trim(mw), '') = ''"
    return [
        F.expr("count(*) AS raw_count"),
        F.expr(f"count_if({HAS_PLACEHOLDER_COORDS}) AS bad_coord_count"),
        F.expr(
            f"count_if(NOT {HAS_PLACEHOLDER_COORDS} AND NOT {HAS_COORDS}) AS null_coord_count"
        ),
        F.expr(f"count_if({HAS_COORDS} AND {no_capacity}) AS mw_null_count"),
        F.expr(
            f"count_if({HAS_COORDS} AND NOT {no_capacity} AND mw_min IS NULL) AS mw_parse_failures"
        ),
        F.expr(f"count_if({HAS_COORDS}) AS clean_count"),
    ]


def run_cleaning(spark: SparkSession, inventory: str, output: str) -> DataFrame:
    """Clean an inventory export, overwrite the Parquet directory `output`, and log drop and parse failure counts."""
    observation = Observation()
    stored = store(
        clean(read_inventory(spark, inventory), observation), output, replace=True
    )
    log.info("Cleaned %s: %s", inventory, observation.get)
    return stored


def load_facilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and clean the latest inventory in `data_dir`."""
    return clean(read_table(spark, data_dir, "facilities"))


def cleaning_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row of cleaning metrics, including counts of dropped rows and capacity parse failures."""
    return parse_inventory(read_table(spark, data_dir, "facilities")).agg(
        *_cleaning_counts()
    )
