"""Map projections used by the jobs: equal-area (EPSG:6933), UTM and Web Mercator tiles.

The series expansions follow Karney, "Transverse Mercator with an accuracy of a few nanometers" (2011) and
"On auxiliary latitudes" (2023). Both use enough terms to be accurate to 0.01 mm on the ground.
"""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from acrewatt.functions.sphere import LatLonColumns

# The WGS84 ellipsoid.
SEMI_MAJOR_M = 6378137.0
FLATTENING = 1 / 298.257223563

_E2 = FLATTENING * (2 - FLATTENING)
_E = math.sqrt(_E2)
_N = FLATTENING / (2 - FLATTENING)

_STANDARD_PARALLEL = math.radians(30)
_EQUAL_AREA_SCALE = math.cos(_STANDARD_PARALLEL) / math.sqrt(
    1 - _E2 * math.sin(_STANDARD_PARALLEL) ** 2
)
_X_PER_DEGREE = math.radians(SEMI_MAJOR_M * _EQUAL_AREA_SCALE)
_Y_FACTOR = SEMI_MAJOR_M * (1 - _E2) / (2 * _EQUAL_AREA_SCALE)
# Northing as a power series in sin(latitude), which is accurate to machine precision and avoids logarithms.
_Y_SERIES = [_Y_FACTOR * (2 * k + 2) / (2 * k + 1) * _E2**k for k in range(8)]
_POLE_Y = math.fsum(_Y_SERIES)
_AUTHALIC_TO_GEODETIC_COEFFS = (
    4 / 3 * _N + 4 / 45 * _N**2 - 16 / 35 * _N**3 - 2582 / 14175 * _N**4,
    46 / 45 * _N**2 + 152 / 945 * _N**3 - 11966 / 14175 * _N**4,
    3044 / 2835 * _N**3 + 3802 / 14175 * _N**4,
    6059 / 4725 * _N**4,
)

_UTM_RADIUS_M = 0.9996 * SEMI_MAJOR_M / (1 + _N) * (1 + _N**2 / 4 + _N**4 / 64)
_KRUEGER_COEFFS = (
    _N / 2
    - 2 / 3 * _N**2
    + 5 / 16 * _N**3
    + 41 / 180 * _N**4
    - 127 / 288 * _N**5
    + 7891 / 37800 * _N**6,
    13 / 48 * _N**2
    - 3 / 5 * _N**3
    + 557 / 1440 * _N**4
    + 281 / 630 * _N**5
    - 1983433 / 1935360 * _N**6,
    61 / 240 * _N**3
    - 103 / 140 * _N**4
    + 15061 / 26880 * _N**5
    + 167603 / 181440 * _N**6,
    49561 / 161280 * _N**4 - 179 / 168 * _N**5 + 6601661 / 7257600 * _N**6,
    34729 / 80640 * _N**5 - 3418889 / 1995840 * _N**6,
    212378941 / 319334400 * _N**6,
)
_KRUEGER_INVERSE_COEFFS = (
    _N / 2 - 2 / 3 * _N**2 + 37 / 96 * _N**3 - 1 / 360 * _N**4,
    1 / 48 * _N**2 + 1 / 15 * _N**3 - 437 / 1440 * _N**4,
    17 / 480 * _N**3 - 37 / 840 * _N**4,
    4397 / 161280 * _N**4,
)
_CONFORMAL_TO_GEODETIC_COEFFS = (
    2 * _N - 2 / 3 * _N**2 - 2 * _N**3 + 116 / 45 * _N**4,
    7 / 3 * _N**2 - 8 / 5 * _N**3 - 227 / 45 * _N**4,
    56 / 15 * _N**3 - 136 / 35 * _N**4,
    4279 / 630 * _N**4,
)


def _series_sql(coeffs: Sequence[float], term: str) -> str:
    """Build SQL that sums each coefficient times `term`, with `{0}` replaced by 2, 4, 6 and so on."""
    return (
        "("
        + " + ".join(
            f"{coeff}D * {term.format(2 * k)}" for k, coeff in enumerate(coeffs, 1)
        )
        + ")"
    )


def to_equal_area(lon: str, lat: str) -> tuple[str, str]:
    """Return SQL expressions that project longitude and latitude to EPSG:6933 easting and northing in metres."""
    return (
        f"{_X_PER_DEGREE}D * {lon}",
        f"{_Y_SERIES[0]}D * sin(radians({lat})) + {_higher_order_y_terms(lat)}",
    )


def from_equal_area(x: str, y: str) -> tuple[str, str]:
    """Return SQL converting EPSG:6933 to (lon, lat). Northings within rounding error of a pole snap to that pole."""
    authalic = (
        f"asin(if(abs({y}) < {_POLE_Y * (1 - 1e-15)}D, {y} / {_POLE_Y}D, signum({y})))"
    )
    return (
        f"{x} / {_X_PER_DEGREE}D",
        f"degrees({authalic} + {_series_sql(_AUTHALIC_TO_GEODETIC_COEFFS, f'sin({{0}} * {authalic})')})",
    )


def equal_area_x(lon: str) -> Column:
    """Convert a longitude to an EPSG:6933 easting, in metres from the prime meridian."""
    return F.expr(to_equal_area(lon, "0")[0])


def equal_area_y(lat: str) -> Column:
    """Convert a latitude to an EPSG:6933 northing, in metres from the equator."""
    return F.expr(to_equal_area("0", lat)[1])


def equal_area_y_delta(from_lat: str, to_lat: str) -> Column:
    """Return the northing difference between two latitudes, avoiding catastrophic cancellation."""
    sine_difference = f"2 * cos(radians({to_lat} + {from_lat}) / 2) * sin(radians({to_lat} - {from_lat}) / 2)"
    return F.expr(
        f"{_Y_SERIES[0]}D * {sine_difference} + ({_higher_order_y_terms(to_lat)} - {_higher_order_y_terms(from_lat)})"
    )


def _higher_order_y_terms(lat: str) -> str:
    sine = f"sin(radians({lat}))"
    series = reduce(
        lambda acc, coeff: f"{sine} * {sine} * ({coeff}D + {acc})",
        reversed(_Y_SERIES[1:]),
        "0",
    )
    return f"{series} * {sine}"


def equal_area_lon(x: str) -> Column:
    """Convert an EPSG:6933 easting to a longitude."""
    return F.expr(from_equal_area(x, "0")[0])


def equal_area_lat(y: str) -> Column:
    """Convert an EPSG:6933 northing to a latitude."""
    return F.expr(from_equal_area("0", y)[1])


def utm_crs(point: LatLonColumns) -> Column:
    """Return the EPSG code of the point's UTM zone, ignoring regional exceptions, or null outside UTM coverage."""
    return F.expr(
        f"""
        CASE WHEN {point.lat} BETWEEN -80 AND 84 AND {point.lon} BETWEEN -180 AND 180
        THEN 'EPSG:' || string(if({point.lat} < 0, 32701, 32601) + floor(({point.lon} + 180) / 6)) END"""
    )


def is_utm_crs(crs: str) -> Column:
    """Check whether the value exactly matches the EPSG code of one of the 120 UTM zones. Never returns null."""
    return F.expr(
        rf"coalesce({crs} RLIKE r'\AEPSG:32[67](0[1-9]|[1-5][0-9]|60)\z', false)"
    )


def _central_meridian(crs: str) -> str:
    return f"(6 * try_cast(substr({crs}, 9) AS int) - 183)"


def _false_northing(crs: str) -> str:
    return f"if(startswith({crs}, 'EPSG:327'), 10000000, 0)"


def with_utm(df: DataFrame, point: LatLonColumns, crs: str) -> DataFrame:
    """Add `easting` and `northing` by projecting the point into the UTM zone given by the `crs` column.

    The point may lie outside that zone. The formula is applied in steps because a single
    expression would repeat the inner terms dozens of times.
    """
    phi = f"radians({point.lat})"
    east_series = _series_sql(_KRUEGER_COEFFS, "cos({0} * _xi) * sinh({0} * _eta)")
    north_series = _series_sql(_KRUEGER_COEFFS, "sin({0} * _xi) * cosh({0} * _eta)")
    return (
        df.selectExpr(
            "*",
            f"radians({point.lon} - {_central_meridian(crs)}) AS _lambda",
            f"sinh(asinh(tan({phi})) - {_E}D * atanh({_E}D * sin({phi}))) AS _tau",
        )
        .selectExpr(
            "*",
            "atan2(_tau, cos(_lambda)) AS _xi",
            "atanh(sin(_lambda) / sqrt(1 + _tau * _tau)) AS _eta",
        )
        .selectExpr(
            "* EXCEPT (_lambda, _tau, _xi, _eta)",
            f"500000 + {_UTM_RADIUS_M}D * (_eta + {east_series}) AS easting",
            f"{_false_northing(crs)} + {_UTM_RADIUS_M}D * (_xi + {north_series}) AS northing",
        )
    )


def with_lat_lon(df: DataFrame, crs: str, output_columns: LatLonColumns) -> DataFrame:
    """Add latitude and longitude (-180 to 180) from `easting` and `northing`. Inverse of `with_utm`."""
    east_series = _series_sql(
        _KRUEGER_INVERSE_COEFFS, "cos({0} * _north) * sinh({0} * _east)"
    )
    north_series = _series_sql(
        _KRUEGER_INVERSE_COEFFS, "sin({0} * _north) * cosh({0} * _east)"
    )
    return (
        df.selectExpr(
            "*",
            f"(easting - 500000) / {_UTM_RADIUS_M}D AS _east",
            f"(northing - {_false_northing(crs)}) / {_UTM_RADIUS_M}D AS _north",
        )
        .selectExpr(
            "*", f"_north - {north_series} AS _xi", f"_east - {east_series} AS _eta"
        )
        .selectExpr(
            "*",
            "asin(sin(_xi) / cosh(_eta)) AS _chi",
            "degrees(atan2(sinh(_eta), cos(_xi))) AS _turn",
        )
        .selectExpr(
            *df.columns,
            f"degrees(_chi + {_series_sql(_CONFORMAL_TO_GEODETIC_COEFFS, 'sin({0} * _chi)')}) AS {output_columns.lat}",
            f"pmod({_central_meridian(crs)} + _turn + 180, 360) - 180 AS {output_columns.lon}",
        )
    )


def web_mercator_tile(point: LatLonColumns, zoom: int) -> dict[str, Column]:
    """Return `tile_x` and `tile_y` for the Web Mercator tile containing the point."""
    tiles_per_axis = 2**zoom
    return {
        "tile_x": F.expr(
            f"int(least({tiles_per_axis - 1}, floor({tiles_per_axis} * ({point.lon} + 180) / 360)))"
        ),
        "tile_y": F.expr(
            f"int(floor({tiles_per_axis} * (1 - asinh(tan(radians({point.lat}))) / pi()) / 2))"
        ),
    }
