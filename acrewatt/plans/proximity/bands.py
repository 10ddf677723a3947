"""Compute the population within 1, 3, 5 and 10 miles of each facility.

A block group is included in full if its centroid is within the radius, and excluded otherwise. This is
adequate for comparing facilities; `finer_estimates` measures the error for individual facilities.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from acrewatt.operators.keyed import compute_per_distinct_key, spread, total
from acrewatt.operators.ordering import exact_median, compute_value_ranks
from acrewatt.operators.radius import RadiusSum, join_within_radius, sum_within_radii
from acrewatt.plans.census.population import (
    CENTROID,
    load_neighbours,
    filter_eligible_neighbours,
    with_group_population,
)
from acrewatt.plans.inventory.cleaning import load_facilities
from acrewatt.plans.inventory.terms import LOCATION
from acrewatt.session import run_concurrently
from acrewatt.sources.tables import read_table, store
from acrewatt.sources.workspace import resolve_output_dir

log = logging.getLogger(__name__)

RADII_MI = (1, 3, 5, 10)


def build_nearby_metrics(radii_mi: Sequence[int] = RADII_MI) -> dict[str, RadiusSum]:
    """Define the metric columns: population within each radius and the block group count within the largest."""
    max_radius_mi = max(radii_mi)
    return {
        **{
            f"population_within_{radius}mi": RadiusSum("population", radius)
            for radius in radii_mi
        },
        f"block_groups_within_{max_radius_mi}mi": RadiusSum("groups", max_radius_mi),
    }


def count_nearby(
    places: DataFrame, neighbours: DataFrame, radii_mi: Sequence[int] = RADII_MI
) -> DataFrame:
    """Compute the `build_nearby_metrics` columns for distinct locations, omitting those with no population in range."""
    points = neighbours.selectExpr(*CENTROID, "population", "1 AS groups")
    return sum_within_radii(
        places, LOCATION, points, CENTROID, build_nearby_metrics(radii_mi)
    )


def with_nearby_population(
    facilities: DataFrame,
    neighbours: DataFrame,
    radii_mi: Sequence[int] = RADII_MI,
    id_col: str = "source_row",
) -> DataFrame:
    """Add the `build_nearby_metrics` columns to each facility, defaulting to 0 when no population is in range."""
    scored = compute_per_distinct_key(
        facilities,
        LOCATION,
        id_col,
        lambda places: count_nearby(places, neighbours, radii_mi),
    )
    return scored.fillna(0, list(build_nearby_metrics(radii_mi)))


def load_scored_facilities(
    spark: SparkSession, data_dir: str, radii_mi: Sequence[int] = RADII_MI
) -> DataFrame:
    """Load the cleaned facilities with their nearby population. Smaller radii reduce the search cost."""
    return with_nearby_population(
        load_facilities(spark, data_dir), load_neighbours(spark, data_dir), radii_mi
    )


def unpivot_by_radius(
    rows: DataFrame, keys: Sequence[str], radii_mi: Sequence[int], **templates: str
) -> DataFrame:
    """Unpivot per-radius columns into one row per `radius_mi`. In each template, `{0}` is the radius placeholder."""
    structs = []
    for radius in radii_mi:
        fields = ", ".join(
            f"{template.format(radius)} AS {name}"
            for name, template in templates.items()
        )
        structs.append(f"struct({radius} AS radius_mi, {fields})")
    return rows.selectExpr(*keys, f"inline(array({', '.join(structs)}))")


def median_by_radius(scored: DataFrame) -> DataFrame:
    """Return the facility count, the count with no residents in range and the exact median population per radius."""
    populations = unpivot_by_radius(
        scored, [], RADII_MI, population="population_within_{0}mi"
    )
    all_radii = scored.sparkSession.sql(
        f"VALUES {', '.join(map(str, RADII_MI))} AS radii(radius_mi)"
    )
    return (
        compute_value_ranks(populations, ["radius_mi"], "population")
        .unionByName(all_radii, allowMissingColumns=True)
        .groupBy("radius_mi")
        .agg(
            total("equal").alias("facilities"),
            total("if(population = 0, equal, 0)").alias("without_residents"),
            exact_median("population").alias("median_population"),
        )
    )


def run_proximity(
    spark: SparkSession, facilities: str, population: str, output: str
) -> DataFrame:
    """Compute nearby population from the stored cleaned facility and flat block group tables and write it to `output`."""
    facilities_df = spark.read.parquet(facilities)
    groups_df = spark.read.parquet(population)
    geolocated = facilities_df.dropna(subset=list(LOCATION))
    scored = store(
        with_nearby_population(geolocated, filter_eligible_neighbours(groups_df)),
        output,
        replace=True,
    )
    for band in sorted(median_by_radius(scored).collect()):
        log.info(
            "%d facilities have a median of %s residents within %d mi",
            band.facilities,
            band[-1],
            band.radius_mi,
        )
    return scored


def facility_proximity(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return each cleaned facility with its population per radius, materialising the tables in `output`."""
    output_dir = resolve_output_dir(spark, output, "proximity")
    blocks = read_table(spark, data_dir, "census_blocks")
    groups = read_table(spark, data_dir, "block_groups")
    run_concurrently(
        spark,
        lambda: store(load_facilities(spark, data_dir), f"{output_dir}/facilities"),
        lambda: store(
            with_group_population(blocks, groups), f"{output_dir}/population"
        ),
    )
    scored = run_proximity(
        spark,
        f"{output_dir}/facilities",
        f"{output_dir}/population",
        f"{output_dir}/proximity",
    )
    return scored.select(
        "source_row", "facility_name", "state", *LOCATION, *build_nearby_metrics()
    )


def band_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the median population around a facility at each radius."""
    return median_by_radius(load_scored_facilities(spark, data_dir))


def facility_neighbor_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return (facility, block group) pairs within ten miles, with their distance and smallest enclosing radius."""
    facilities = spread(
        load_facilities(spark, data_dir).select("source_row", *LOCATION), "source_row"
    )
    pairs = join_within_radius(
        facilities, LOCATION, load_neighbours(spark, data_dir), CENTROID, max(RADII_MI)
    )
    when_clauses = " ".join(
        f"WHEN distance_mi <= {radius} THEN {radius}" for radius in RADII_MI[:-1]
    )
    band_expr = f"CASE {when_clauses} ELSE {RADII_MI[-1]} END AS band_mi"
    return pairs.selectExpr(
        "source_row", "geoid", "distance_mi", band_expr, "population"
    )
