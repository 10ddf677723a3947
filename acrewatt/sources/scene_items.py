"""Read scene catalog items from JSON Lines modelled on the SpatioTemporal Asset Catalog (STAC) format."""

from pyspark.sql import DataFrame, SparkSession

ITEM_SCHEMA = """
    id string,
    collection string,
    bbox array<double>,
    properties struct<
        datetime: timestamp, published: timestamp, `eo:cloud_cover`: double, `grid:code`: string,
        `proj:code`: string, `proj:shape`: array<int>, `proj:transform`: array<double>>,
    assets string,
    unreadable_line string"""

# Assets are either an object keyed by band, as in the STAC spec, or an array of band/href objects.
_ASSETS = """if(startswith(assets, '['), from_json(assets, 'array<struct<band: string, href: string>>'),
    transform(map_entries(from_json(assets, 'map<string, struct<href: string>>')),
        asset -> struct(asset.key AS band, asset.value.href AS href)))"""

# A 3D bounding box has six values, so its max corner starts at index 3.
_BBOX_MAX_OFFSET = "if(size(bbox) = 6, 3, 2)"
_BBOX_COLUMNS = f"get(bbox, 0) AS minx, get(bbox, 1) AS miny, get(bbox, {_BBOX_MAX_OFFSET}) AS maxx, get(bbox, {_BBOX_MAX_OFFSET} + 1) AS maxy"


def read_scene_items(spark: SparkSession, path: str) -> DataFrame:
    """Read catalog items into the scenes table schema. Corrupt records are kept in `unreadable_line`."""
    items_df = spark.read.options(
        columnNameOfCorruptRecord="unreadable_line", timeZone="UTC"
    ).json(path, ITEM_SCHEMA)
    return items_df.selectExpr(
        "id AS scene_id",
        "collection AS product",
        "properties.`grid:code` AS grid_code",
        "properties.datetime AS acquired_at",
        "properties.published AS published_at",
        "properties.`eo:cloud_cover` AS cloud_cover",
        f"struct({_BBOX_COLUMNS}) AS bbox",
        "properties.`proj:code` AS crs",
        "get(properties.`proj:transform`, 2) AS origin_x",
        "get(properties.`proj:transform`, 5) AS origin_y",
        "get(properties.`proj:transform`, 0) AS pixel_m",
        "get(properties.`proj:shape`, 1) AS width",
        "get(properties.`proj:shape`, 0) AS height",
        f"{_ASSETS} AS assets",
        "unreadable_line",
    )
