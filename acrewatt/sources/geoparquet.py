"""Read GeoParquet files using the coordinate reference system (CRS) declared in each file's metadata."""

import json
import re
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acrewatt.functions.projections import from_equal_area
from acrewatt.functions.wkb import transform_vertices, wkb_to_polygons, polygons_to_wkb
from acrewatt.operators.keyed import broadcast_if_small
from acrewatt.sources.named_files import resolve_file_system
from acrewatt.sources.workspace import checkpoint_with_metrics

WGS84, EQUAL_AREA = "EPSG:4326", "EPSG:6933"

# NAD83 is within two metres of WGS84, so its coordinates are used without reprojection.
SUPPORTED_CRS = (WGS84, "EPSG:4269", EQUAL_AREA)

_UNKNOWN_CRS = "an unknown system"


def read_as_wgs84(
    spark: SparkSession, path: str, undeclared: str = _UNKNOWN_CRS
) -> DataFrame:
    """Read the files at `path`, reprojecting the WKB `geometry` to WGS84 and adding each file's `source_crs`.

    Parquet footers are read on the executors. A CRS not in `SUPPORTED_CRS` raises a ValueError naming the
    file before any rows are read. Files without GeoParquet metadata default to the `undeclared` CRS.
    """

    def read_footers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            crs_codes = [
                _read_declared_crs(uri) or undeclared for uri in batch[0].to_pylist()
            ]
            yield batch.append_column("source_crs", pa.array(crs_codes, pa.string()))

    df = spark.read.parquet(path)
    file_col = F.col("_metadata.file_path").alias("_file")
    files_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(path)
        .select(file_col)
    )
    file_crs_df, metrics = checkpoint_with_metrics(
        files_df.mapInArrow(read_footers, "_file string, source_crs string"),
        refused=F.expr(
            f"min(if(source_crs IN {SUPPORTED_CRS}, NULL, _file || ' is in ' || source_crs))"
        ),
        used=F.collect_set("source_crs"),
    )
    if metrics.refused:
        raise ValueError(
            f"{metrics.refused}, but only {', '.join(SUPPORTED_CRS)} are supported."
        )
    if len(metrics.used) == 1:
        with_crs_df = df.withColumn("source_crs", F.lit(metrics.used[0]))
    else:
        with_crs_df = (
            df.select("*", file_col)
            .join(broadcast_if_small(file_crs_df, metrics.bytes), "_file")
            .drop("_file")
        )
    if EQUAL_AREA not in metrics.used:
        return with_crs_df
    is_projected = F.col("source_crs") == EQUAL_AREA
    decoded_df = with_crs_df.withColumn(
        "_polygons", wkb_to_polygons(F.when(is_projected, F.col("geometry")))
    )
    reprojected = polygons_to_wkb(
        transform_vertices("_polygons", *from_equal_area("vertex.lon", "vertex.lat"))
    )
    geometry = F.when(is_projected, reprojected).otherwise(F.col("geometry"))
    return decoded_df.withColumn("geometry", geometry).drop("_polygons")


def _read_declared_crs(uri: str) -> str | None:
    """Return a file's CRS as `authority:code`. Per the spec, an omitted CRS is WGS84 and a null CRS is unknown."""
    fs, path = resolve_file_system(uri)
    if not (
        geo_metadata := (pq.read_metadata(path, filesystem=fs).metadata or {}).get(
            b"geo"
        )
    ):
        return None
    try:
        crs = json.loads(geo_metadata)["columns"]["geometry"].get("crs", WGS84)
        crs_code = (
            crs if isinstance(crs, str) else "{authority}:{code}".format(**crs["id"])
        )
    except (LookupError, TypeError, ValueError):
        return _UNKNOWN_CRS
    # Early GeoParquet versions store the CRS as WKT, which ends with the authority code.
    if match := re.search(
        r'(?:ID|AUTHORITY)\["(\w+)",\s*"?(\w+)"?\]\s*\]\s*\Z', crs_code
    ):
        crs_code = ":".join(match.groups())
    return WGS84 if crs_code == "OGC:CRS84" else crs_code
