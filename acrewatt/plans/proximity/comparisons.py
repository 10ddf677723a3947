"""Compare facilities by nearby population."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acrewatt.operators.keyed import broadcast_if_small, lookup_join
from acrewatt.operators.ordering import compute_value_ranks
from acrewatt.plans.census.population import load_neighbours
from acrewatt.plans.inventory.cleaning import load_facilities
from acrewatt.plans.inventory.terms import (
    HAS_COMPARABLE_PUSHBACK,
    STALLED_STATUSES,
    has_status,
)
from acrewatt.plans.proximity.bands import (
    RADII_MI,
    unpivot_by_radius,
    load_scored_facilities,
    with_nearby_population,
)
from acrewatt.sources.workspace import checkpoint_with_metrics

POPULATION_BUCKET_BOUNDS = (0, 1_000, 10_000, 100_000)

# Accuracy for percentile_approx: the relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1_000


def exposure_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank emerging facilities by population within 3 miles, nationally and within each state.

    Ties share a rank. Ranks are derived from counts per distinct population value rather than a global sort.
    """
    population_col = "population_within_3mi"
    emerging = load_facilities(spark, data_dir).filter("is_emerging")
    scored = with_nearby_population(emerging, load_neighbours(spark, data_dir), [3])
    scored, metrics = checkpoint_with_metrics(
        scored.select("source_row", "facility_name", "state", population_col)
    )

    scopes = scored.selectExpr(
        "explode(array(true, false)) AS is_national", "state", population_col
    )
    scopes = scopes.withColumn("state", F.expr("if(is_national, NULL, state)"))
    ranks = compute_value_ranks(
        scopes, ["is_national", "state"], population_col
    ).selectExpr(
        "*",
        "in_group - below - equal + 1 AS rank",
        "(below + equal) / in_group AS share_at_or_below",
    )
    ranks = broadcast_if_small(ranks, metrics.bytes)
    national_ranks = ranks.filter("is_national").selectExpr(
        population_col, "rank AS national_rank", "share_at_or_below"
    )
    state_ranks = ranks.filter("NOT is_national").selectExpr(
        "state", population_col, "rank AS state_rank"
    )
    ranked = lookup_join(
        lookup_join(scored, national_ranks, [population_col]),
        state_ranks,
        ["state", population_col],
    )
    return ranked.select(
        *scored.columns, "national_rank", "state_rank", "share_at_or_below"
    )


def approx_population_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p10, p50 and p90 of nearby population per radius, by state and nationally (null state).

    Each task shuffles a bounded-size quantile sketch per state, regardless of how many facilities it processes.
    """
    scored = load_scored_facilities(spark, data_dir)
    populations = unpivot_by_radius(
        scored, ["state"], RADII_MI, population="population_within_{0}mi"
    )
    quantiles = populations.groupingSets(
        [["state", "radius_mi"], ["radius_mi"]], "state", "radius_mi"
    ).agg(
        F.expr("grouping(state) = 1 AS is_national"),
        F.expr("count(*) AS facilities"),
        F.expr(
            f"percentile_approx(population, array(0.1, 0.5, 0.9), {QUANTILE_ACCURACY}) AS p"
        ),
    )
    return quantiles.filter("is_national OR state IS NOT NULL").selectExpr(
        "state", "radius_mi", "facilities", "p[0] AS p10", "p[1] AS p50", "p[2] AS p90"
    )


def pushback_by_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pushback and stall rates, bucketed by order of magnitude of the population within 3 miles."""
    comparable = load_facilities(spark, data_dir).filter(HAS_COMPARABLE_PUSHBACK)
    when_clauses = " ".join(
        f"WHEN population_within_3mi >= {bound} THEN {bound}L"
        for bound in reversed(POPULATION_BUCKET_BOUNDS)
    )
    return (
        with_nearby_population(comparable, load_neighbours(spark, data_dir), [3])
        .select(
            F.expr(f"CASE {when_clauses} END AS population_floor"),
            F.expr("community_pushback = 'Yes' AS is_contested"),
            F.when(has_status(STALLED_STATUSES), 1).otherwise(0).alias("stalled"),
        )
        .groupBy("population_floor")
        .agg(
            F.expr("count(*) AS facilities"),
            F.expr("count_if(is_contested) AS contested"),
            F.expr("avg(int(is_contested)) AS pushback_rate"),
            F.expr(
                "avg(stalled) FILTER (WHERE is_contested) AS stalled_rate_contested"
            ),
            F.expr(
                "avg(stalled) FILTER (WHERE NOT is_contested) AS stalled_rate_unknown"
            ),
        )
    )


def pushback_rank_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test, per radius, whether contested facilities have a lower nearby population than those with unknown pushback.

    Uses the Mann-Whitney U test. `share_more_populous` is the fraction of (contested, unknown) pairs in
    which the contested facility has the larger population, with ties counting half. A `z_score` below about -2
    is statistically significant. Both are computed from rank sums, which avoids a cross join.
    """
    comparable = load_facilities(spark, data_dir).filter(HAS_COMPARABLE_PUSHBACK)
    scored = with_nearby_population(comparable, load_neighbours(spark, data_dir))
    populations = unpivot_by_radius(
        scored, ["community_pushback"], RADII_MI, population="population_within_{0}mi"
    )
    ranks = compute_value_ranks(
        populations,
        ["radius_mi"],
        "population",
        F.expr("count_if(community_pushback = 'Yes') AS opposed"),
    )
    rank_sums = ranks.groupBy("radius_mi").agg(
        F.expr("sum(opposed) AS contested"),
        F.expr("sum(equal - opposed) AS uncontested"),
        F.expr("double(sum(equal)) AS n"),
        F.expr("sum(opposed * (below + equal / 2)) - pow(sum(opposed), 2) / 2 AS wins"),
        F.expr("sum(pow(equal, 3)) AS ties"),
    )
    variance_expr = "try_divide(pairs * (pow(n, 3) - ties), 12 * n * (n - 1))"
    return rank_sums.selectExpr(
        "*", "double(contested) * uncontested AS pairs"
    ).selectExpr(
        "radius_mi",
        "contested",
        "uncontested AS of_unknown_reception",
        "try_divide(wins, pairs) AS share_more_populous",
        f"try_divide(wins - pairs / 2, sqrt({variance_expr})) AS z_score",
    )
