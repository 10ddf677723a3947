"""Precomputed map data: layers, marker clusters and popup labels."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acrewatt.functions.projections import web_mercator_tile
from acrewatt.functions.text import format_display_number
from acrewatt.plans.inventory.cleaning import load_facilities
from acrewatt.plans.inventory.terms import LOCATION, acreage, status_group
from acrewatt.plans.proximity.bands import load_scored_facilities
from acrewatt.sources.tables import store
from acrewatt.sources.workspace import resolve_output_dir

# Marker colours by status group.
LAYER_COLORS = {"emerging": "#c2410c", "operating": "#15803d", "other": "#6b7280"}

WIDEST_ZOOM, CLOSEST_ZOOM = 3, 19
MAX_MERCATOR_LATITUDE = 85.05


def map_layers(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    layers: Sequence[str] = ("emerging", "other"),
) -> DataFrame:
    """Write all markers to `output`, partitioned by layer, and read back only the selected `layers`."""
    color_cases = " ".join(
        f"WHEN '{layer}' THEN '{color}'" for layer, color in LAYER_COLORS.items()
    )
    facilities = load_facilities(spark, data_dir).withColumn(
        "status_group", status_group()
    )
    markers = facilities.selectExpr(
        "source_row",
        "status_group",
        f"CASE status_group {color_cases} END AS color",
        "facility_name",
        "status",
        *LOCATION,
    )
    stored_markers = store(
        markers, resolve_output_dir(spark, output, "map-layers"), "status_group"
    )
    return stored_markers.filter(F.col("status_group").isin(list(layers)))


def cluster_markers(facilities: DataFrame) -> DataFrame:
    """Return one cluster per zoom level, web map tile and layer, located at the mean position of its facilities.

    Facilities are aggregated once, at the maximum zoom. Lower zoom levels are rolled up from those tiles.
    """
    group_keys = ("tile_x", "tile_y", "status_group")
    agg_exprs = [
        F.expr(f"sum({name}) AS {name}") for name in ("facilities", "lat", "long")
    ]
    agg_exprs.append(F.expr("min(source_row) AS source_row"))
    max_zoom_clusters = (
        facilities.filter(f"abs(lat) <= {MAX_MERCATOR_LATITUDE}D AND abs(long) <= 180")
        .withColumns(
            {
                **web_mercator_tile(LOCATION, CLOSEST_ZOOM),
                "status_group": status_group(),
            }
        )
        .withColumn("facilities", F.lit(1))
        .groupBy(*group_keys)
        .agg(*agg_exprs)
    )
    return (
        max_zoom_clusters.selectExpr(
            "*", f"explode(sequence({WIDEST_ZOOM}, {CLOSEST_ZOOM})) AS zoom"
        )
        .withColumns(
            {
                axis: F.expr(f"shiftright({axis}, {CLOSEST_ZOOM} - zoom)")
                for axis in ("tile_x", "tile_y")
            }
        )
        .groupBy("zoom", *group_keys)
        .agg(*agg_exprs)
        .withColumns(
            {"lat": F.expr("lat / facilities"), "lon": F.expr("long / facilities")}
        )
        .selectExpr(
            "zoom", *group_keys, "facilities", "lat", "lon", "source_row AS first_row"
        )
    )


def map_cluster_tiles(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write marker clusters for every layer and zoom level to `output`, partitioned by `zoom`."""
    clusters = cluster_markers(load_facilities(spark, data_dir))
    return store(clusters, resolve_output_dir(spark, output, "map-clusters"), "zoom")


def build_popup_texts(scored: DataFrame) -> DataFrame:
    """Build the plain-text labels shown in each facility's popup."""
    min_mw_text = format_display_number("mw_min")
    max_mw_text = F.coalesce(format_display_number("mw_max"), F.lit("n/a"))
    capacity_label = (
        F.when(F.expr("coalesce(mw_min, 0) = 0"), "MW not disclosed")
        .when(F.expr("mw_min = mw_max"), F.concat(min_mw_text, F.lit(" MW")))
        .otherwise(F.concat(min_mw_text, F.lit("-"), max_mw_text, F.lit(" MW")))
    )
    return scored.select(
        "source_row",
        "facility_name",
        F.concat_ws(", ", "city", "state").alias("place_label"),
        "status",
        capacity_label.alias("capacity_label"),
        F.concat(format_display_number(acreage()), F.lit(" acres")).alias(
            "acres_label"
        ),
        F.concat(
            F.lit("Population within 3mi: "),
            format_display_number("population_within_3mi"),
        ).alias("population_label"),
        F.expr(
            "if(community_pushback = 'Yes', 'Documented community pushback', NULL) AS pushback_label"
        ),
        F.expr("if(community_pushback = 'Yes', petition_url, NULL) AS petition_url"),
    )


def map_popups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the popup labels for every facility."""
    return build_popup_texts(load_scored_facilities(spark, data_dir, [3]))
