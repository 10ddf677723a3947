"""The state ranking and the data limitations report."""

import json
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acrewatt.functions.text import split_for_exact_sum, round_split_sum
from acrewatt.operators.keyed import total, union_all
from acrewatt.operators.ordering import (
    exact_median,
    compute_value_ranks,
    with_row_numbers,
)
from acrewatt.plans.census.population import load_neighbours
from acrewatt.plans.inventory.cleaning import load_facilities
from acrewatt.plans.inventory.terms import HAS_COMPARABLE_PUSHBACK
from acrewatt.plans.proximity.bands import (
    unpivot_by_radius,
    load_scored_facilities,
    with_nearby_population,
)
from acrewatt.sources.documents import write_document, write_json_array
from acrewatt.sources.tables import read_table
from acrewatt.sources.workspace import checkpoint, resolve_output_dir

STATE_SUMMARY_FILE = "state_summary.json"
LIMITATIONS_FILE = "limitations.json"

_COMPARED_RADII_MI = (1, 3)
_CONFIDENCE_COUNTS_KEY = "location_confidence_counts"


class SourceAttribution(NamedTuple):
    """Attribution text for the two data sources cited in the limitations report."""

    dataset: str = "A hand-kept inventory of data centers"
    census: str = "Resident counts of census blocks, with block-group outlines"


def summarise_states(scored: DataFrame) -> DataFrame:
    """Return one summary row per distinct `state` value, ranked by facility count."""
    exact_mw, huge_mw = split_for_exact_sum("mw_min")
    value_ranks = compute_value_ranks(
        scored.filter("state IS NOT NULL"),
        ["state"],
        "population_within_3mi",
        F.expr("count_if(is_emerging) AS emerging"),
        F.expr("count_if(status = 'Operating') AS operating"),
        F.expr("count_if(status = 'Cancelled') AS cancelled"),
        F.expr("count_if(community_pushback = 'Yes') AS contested"),
        F.sum(exact_mw).alias("exact_mw"),
        F.sum(huge_mw).alias("huge_mw"),
    )
    states = value_ranks.groupBy("state").agg(
        F.expr("sum(equal) AS total_facilities"),
        *(F.sum(name).alias(name) for name in ("emerging", "operating", "cancelled")),
        round_split_sum(F.sum("exact_mw"), F.sum("huge_mw")).alias("reported_mw"),
        F.floor(exact_median("population_within_3mi")).alias("median_pop_3mi"),
        F.expr("sum(contested) AS pushback_count"),
    )
    ranked = with_row_numbers(states, "state_rank", F.desc("total_facilities"), "state")
    return ranked.withColumn("state_rank", F.expr("int(state_rank)"))


def write_state_summary(scored: DataFrame, output_dir: str) -> DataFrame:
    """Write the state ranking to `output_dir` as a single JSON array and return its rows."""
    states = summarise_states(scored)
    write_json_array(states, f"{output_dir}/{STATE_SUMMARY_FILE}")
    return states


def measure_limitations(
    facilities: DataFrame, scored: DataFrame, blocks: DataFrame
) -> DataFrame:
    """Compute the limitations report metrics in long format: `metric`, `label` and `figure`."""
    overall_stats = facilities.agg(
        F.expr("double(count(*)) AS total_records"),
        F.expr(
            "bround(try_divide(100 * count(mw_min), count(*)), 1) AS mw_reported_pct"
        ),
    )
    confidence_counts = (
        facilities.filter("location_confidence IS NOT NULL")
        .groupBy("location_confidence")
        .count()
    )
    population_by_radius = unpivot_by_radius(
        scored.filter(HAS_COMPARABLE_PUSHBACK),
        ["community_pushback AS label"],
        _COMPARED_RADII_MI,
        metric="'median_pop_{0}mi_by_pushback'",
        population="population_within_{0}mi",
    )
    grouped_ranks = compute_value_ranks(
        population_by_radius, ["metric", "label"], "population"
    ).groupBy("metric", "label")
    total_population = blocks.agg(total("p0010001").alias("figure"))
    metric_dfs = [
        overall_stats.unpivot([], None, "metric", "figure").selectExpr(
            "metric", "'all' AS label", "figure"
        ),
        confidence_counts.selectExpr(
            f"'{_CONFIDENCE_COUNTS_KEY}' AS metric",
            "location_confidence AS label",
            "count AS figure",
        ),
        grouped_ranks.agg(F.floor(exact_median("population")).alias("figure")),
        total_population.selectExpr(
            "'total_population_verified' AS metric", "'all' AS label", "figure"
        ),
    ]
    return union_all(metric_dfs)


def write_limitations(
    metrics: DataFrame,
    output_dir: str,
    sources: SourceAttribution = SourceAttribution(),
) -> DataFrame:
    """Write the metrics to `output_dir` as a single nested JSON document and return them.

    Location confidence is free text with unbounded cardinality, so Spark streams its counts into the
    document. The other metrics take at most seven rows and are collected to the driver.
    """
    metrics = checkpoint(metrics)
    is_confidence_count = f"metric = '{_CONFIDENCE_COUNTS_KEY}'"
    summary_metrics = {
        (row.metric, row.label): row.figure
        for row in metrics.filter(f"NOT {is_confidence_count}").collect()
    }
    json_text = json.dumps(
        _build_limitations_document(summary_metrics, sources), indent=2, allow_nan=False
    )
    prefix, counts_opening, suffix = json_text.partition(
        f'"{_CONFIDENCE_COUNTS_KEY}": {{'
    )
    sorted_counts = metrics.filter(is_confidence_count).orderBy(
        F.desc("figure"), "label"
    )
    json_members = sorted_counts.selectExpr(
        "to_json(map(label, bigint(figure))) AS pair"
    )
    json_members = json_members.selectExpr(
        "substr(pair, 2, length(pair) - 2) AS member"
    )
    write_document(
        json_members,
        f"{output_dir}/{LIMITATIONS_FILE}",
        f"{prefix}{counts_opening}\n",
        ",",
        f"{suffix}\n",
    )
    return metrics


def _build_limitations_document(
    metrics: dict[tuple[str, str], float | None], sources: SourceAttribution
) -> dict:
    def get_int_values(metric_name: str) -> dict[str, int]:
        return {
            label: int(value)
            for (metric, label), value in sorted(metrics.items())
            if metric == metric_name
        }

    medians = {
        name: get_int_values(name)
        for name in map("median_pop_{}mi_by_pushback".format, _COMPARED_RADII_MI)
    }
    return {
        "dataset": {
            "source": sources.dataset,
            "total_records": get_int_values("total_records")["all"],
            _CONFIDENCE_COUNTS_KEY: {},
            "mw_reported_pct": metrics["mw_reported_pct", "all"],
        },
        "census": {
            "source": sources.census,
            "total_population_verified": get_int_values("total_population_verified")[
                "all"
            ],
            "note": "Residents are placed at the middle of their block group's outline, wherever in it they live.",
        },
        "proximity_method": {
            "note": "A block group counts wholly or not at all, so figures are roughest where groups are large.",
        },
        "pushback_finding": {
            "note": _format_finding(medians["median_pop_3mi_by_pushback"]),
            **medians,
        },
    }


def _format_finding(medians: dict[str, int]) -> str:
    if len(medians) < 2:
        return "There are too few facilities to compare contested ones with the rest."
    difference = medians["Yes"] - medians["Unknown"]
    comparison = "as many residents within 3 miles as"
    if difference:
        comparison = f"{abs(difference):,} {'more' if difference > 0 else 'fewer'} residents within 3 miles than"
    return f"The median contested facility has {comparison} the median facility whose reception is unknown."


def state_summary(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rank states by facility count, with status counts, capacity, median population and pushback; also write JSON."""
    scored = load_scored_facilities(spark, data_dir, [3])
    return write_state_summary(
        scored, resolve_output_dir(spark, output, "state-summary")
    )


def limitations_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Report inventory completeness and median nearby population by pushback status; also write JSON."""
    facilities = load_facilities(spark, data_dir)
    scored = with_nearby_population(
        facilities, load_neighbours(spark, data_dir), _COMPARED_RADII_MI
    )
    metrics = measure_limitations(
        facilities, scored, read_table(spark, data_dir, "census_blocks")
    )
    return write_limitations(metrics, resolve_output_dir(spark, output, "limitations"))
