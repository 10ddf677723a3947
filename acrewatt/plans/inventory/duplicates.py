"""Find and merge likely duplicate inventory entries using proximity and fuzzy name matching."""

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from acrewatt.functions.sphere import (
    LatLonColumns,
    chord_length,
    distance_mi,
    unit_vector,
)
from acrewatt.operators import cells
from acrewatt.operators.components import connected_components
from acrewatt.operators.keyed import broadcast_if_small, lookup_join, spread
from acrewatt.plans.inventory.cleaning import load_facilities
from acrewatt.plans.inventory.terms import LOCATION, acreage
from acrewatt.sources.tables import store
from acrewatt.sources.workspace import (
    checkpoint,
    checkpoint_with_metrics,
    resolve_output_dir,
)

SAME_SITE_MI = 0.5

# Up to this many names per cell, pairwise comparison is cheaper than shuffling all single-deletion variants.
MAX_UNBLOCKED_NAMES = 32
_LONG_NAME_THRESHOLD = 128


def normalised_name() -> Column:
    """Lowercase the facility name and strip whitespace and punctuation, leaving non-ASCII characters unchanged."""
    stripped = F.regexp_replace("facility_name", r"[\p{ASCII}&&[^A-Za-z0-9]]", "")
    return F.translate(stripped, string.ascii_uppercase, string.ascii_lowercase)


def find_duplicates(
    facilities: DataFrame, max_distance_mi: float = SAME_SITE_MI
) -> DataFrame:
    """Return pairs of rows within `max_distance_mi` whose normalised names have an edit distance of at most 1.

    The join key is grid cell plus name, which avoids a quadratic self-join in dense areas or on names
    that are common nationwide. Each row is matched on its exact name and on any fuzzy matches of that
    name found nearby.
    """
    cell_side = cells.cell_side_for_radius(chord_length(max_distance_mi))
    named = facilities.select(
        "source_row", "state", *LOCATION, normalised_name().alias("name")
    ).filter("name <> ''")
    entries, metrics = checkpoint_with_metrics(
        spread(named, "source_row").withColumns(unit_vector(LOCATION, "p"))
    )
    left = cells.explode_neighbour_cells(entries, cell_side).drop("px", "py", "pz")
    right = entries.select(
        cells.cell_key("p", cell_side).alias("cell"),
        *(entries[column].alias(f"other_{column}") for column in named.columns),
    )

    name_matches = _find_fuzzy_name_matches(
        left.select("cell", "name"), right.select("cell", "other_name"), metrics.bytes
    )
    fuzzy_probes = lookup_join(
        left, broadcast_if_small(name_matches), ["cell", "name"], "inner"
    )
    probes = left.selectExpr("*", "name AS other_name").unionByName(fuzzy_probes)
    pairs = probes.join(
        broadcast_if_small(right, metrics.bytes), ["cell", "other_name"]
    )
    pairs = pairs.filter("name <> other_name OR source_row < other_source_row")
    return pairs.select(
        F.expr("least(source_row, other_source_row) AS first_row"),
        F.expr("greatest(source_row, other_source_row) AS second_row"),
        F.expr("int(name <> other_name) AS name_edits"),
        F.expr("state <=> other_state AS same_state"),
        distance_mi(LOCATION, LatLonColumns("other_lat", "other_long")).alias(
            "distance_mi"
        ),
    ).filter(f"distance_mi <= {max_distance_mi}D")


def _find_fuzzy_name_matches(
    names: DataFrame, other_names: DataFrame, max_bytes: int
) -> DataFrame:
    """Return distinct (`cell`, `name`, `other_name`) rows where `name < other_name` and the edit distance is 1.

    Such names become equal after deleting at most one character from each, so an equi-join can find them.
    """
    cell_density = other_names.groupBy("cell").agg(
        F.expr(f"count(*) > {MAX_UNBLOCKED_NAMES} AS is_crowded")
    )
    cell_density = broadcast_if_small(cell_density, max_bytes)
    left, right = (
        _with_blocking_keys(df.join(cell_density, "cell").distinct())
        for df in (names, other_names)
    )
    candidates = left.join(right.hint("merge"), ["cell", "block"]).drop("block")
    return candidates.filter(
        "name < other_name AND levenshtein(name, other_name, 1) = 1"
    ).distinct()


def _with_blocking_keys(names: DataFrame) -> DataFrame:
    """Explode each name into one row per hashed blocking key, `block`. Sparse cells use a single block.

    Shuffling every single-deletion variant of a very long name is too expensive, so long names are blocked on
    prefix and suffix instead. One edit cannot change both, so matching names always share at least one block.
    """
    name_col = names.columns[1]
    deletion_variants = f"transform(sequence(0, length({name_col})), kept -> left({name_col}, kept) || substr({name_col}, kept + 2))"
    affixes = f"array(left({name_col}, {_LONG_NAME_THRESHOLD // 2}), right({name_col}, {_LONG_NAME_THRESHOLD // 2}))"
    blocking_keys = f"""if(is_crowded,
        if(length({name_col}) <= {_LONG_NAME_THRESHOLD}, {deletion_variants}, array())
            || if(length({name_col}) >= {_LONG_NAME_THRESHOLD}, {affixes}, array()),
        array(''))"""
    blocked = names.selectExpr("cell", name_col, f"explode({blocking_keys}) AS block")
    return blocked.withColumn("block", F.xxhash64("block"))


def duplicate_facility_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of cleaned entries within half a mile of each other that have identical or near-identical names."""
    return find_duplicates(load_facilities(spark, data_dir))


def assign_sites(
    facilities: DataFrame, max_distance_mi: float = SAME_SITE_MI
) -> DataFrame:
    """Map each `source_row` to its `site_row`, the lowest row in its connected component of duplicate pairs.

    Entries with the same name and coordinates are linked to their first occurrence, and only that row goes
    through fuzzy matching. This prevents heavily repeated rows from producing a quadratic number of pairs.
    """
    entries = facilities.select(
        "source_row", *LOCATION, normalised_name().alias("facility_name")
    )
    entries = checkpoint(entries)
    dedup_key = ["facility_name", *LOCATION]
    grouped = entries.filter("facility_name <> ''").groupBy(*dedup_key)
    distinct = checkpoint(
        grouped.agg(F.min("source_row").alias("a"), F.count("*").alias("copies"))
    )
    exact_pairs = lookup_join(
        entries, distinct.filter("copies > 1"), dedup_key, "inner"
    ).selectExpr("a", "source_row AS b")
    fuzzy_pairs = find_duplicates(
        distinct.selectExpr(*dedup_key, "a AS source_row", "'' AS state"),
        max_distance_mi,
    )
    labels = checkpoint(
        connected_components(
            exact_pairs.union(fuzzy_pairs.select("first_row", "second_row"))
        )
    )
    sites = lookup_join(
        labels,
        labels.groupBy("component").agg(F.min("node").alias("least")),
        ["component"],
    )
    linked = entries.join(sites, F.expr("source_row = node"), "left")
    return linked.selectExpr("source_row", "coalesce(least, source_row) AS site_row")


def merge_entries(entries: DataFrame) -> DataFrame:
    """Merge entries into one record per `site_row` using the first non-null values. Capacities are never summed."""

    def first_non_null(value_col: str, null_check_col: str | None = None) -> str:
        return f"min_by({value_col}, if({null_check_col or value_col} IS NULL, NULL, source_row))"

    return (
        entries.withColumn("acres", acreage())
        .groupBy("site_row")
        .agg(
            F.expr("count(*) AS entries"),
            *(
                F.min_by(name, "source_row").alias(name)
                for name in ("facility_name", *LOCATION)
            ),
            *(
                F.expr(f"{first_non_null(name)} AS {name}")
                for name in ("state", "status", "operator_name", "acres", "mw_min")
            ),
            F.expr(f"{first_non_null('mw_max', 'mw_min')} AS mw_max"),
            F.expr("any(community_pushback <=> 'Yes') AS contested"),
            F.expr("NOT min(status) <=> max(status) AS status_conflict"),
        )
    )


def deduplicated_inventory(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Deduplicate the inventory to one record per site, so that sites and capacity are not double-counted.

    Writes the result to `sites` and the row-to-site mapping to `entries`, both under `output`.
    """
    facilities = load_facilities(spark, data_dir)
    output_dir = resolve_output_dir(spark, output, "deduplicated")
    site_mapping = store(assign_sites(facilities), f"{output_dir}/entries")
    return store(
        merge_entries(facilities.join(site_mapping, "source_row")),
        f"{output_dir}/sites",
    )
