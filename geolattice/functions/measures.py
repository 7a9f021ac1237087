"""Scalar measures and keys over coordinates: distances, projections, grid cells, time buckets.

All are Column expressions built from Spark's built-in functions, so they run inside
whole-stage code generation.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# WGS 84 semi-major axis in metres, the sphere radius of Web Mercator (EPSG:3857).
WEB_MERCATOR_RADIUS = 6378137.0
# Mean Earth radius in km (IUGG), used by the haversine distance.
EARTH_RADIUS_KM = 6371.0088
# Latitude limit of square Web Mercator tiles, in degrees.
MAX_MERCATOR_LAT = 85.0511287798

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def planar_distance(x1, y1, x2, y2) -> Column:
    """Euclidean distance in coordinate units (degrees for unprojected data)."""
    dx, dy = _col(x1) - _col(x2), _col(y1) - _col(y2)
    return F.sqrt(dx * dx + dy * dy)


def haversine_km(lon1, lat1, lon2, lat2, radius_km: float = EARTH_RADIUS_KM) -> Column:
    """Great-circle distance in km between two (lon, lat) points in degrees."""
    p1, p2 = F.radians(_col(lat1)), F.radians(_col(lat2))
    dphi = p2 - p1
    dlmb = F.radians(_col(lon2)) - F.radians(_col(lon1))
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    return F.lit(2.0 * radius_km) * F.asin(F.sqrt(F.least(F.lit(1.0), a)))


def to_web_mercator(lon, lat) -> tuple[Column, Column]:
    """(mx, my) in metres from degrees; null when an input is null or not finite, or when
    the latitude is at or beyond +-90. Longitudes are not wrapped."""
    lon, lat = _col(lon).cast("double"), _col(lat).cast("double")
    ok = (
        lon.isNotNull() & lat.isNotNull() & ~F.isnan(lon) & ~F.isnan(lat)
        & (F.abs(lon) < float("inf")) & (F.abs(lat) < 90.0)
    )
    mx = F.lit(WEB_MERCATOR_RADIUS) * lon * F.lit(math.pi / 180.0)
    my = F.lit(WEB_MERCATOR_RADIUS) * F.log(F.tan(F.lit(math.pi / 4.0) + lat * F.lit(math.pi / 360.0)))
    return F.when(ok, mx), F.when(ok, my)


def from_web_mercator(mx, my) -> tuple[Column, Column]:
    """(lon, lat) in degrees from Web Mercator metres; null in gives null out."""
    mx, my = _col(mx).cast("double"), _col(my).cast("double")
    lon = mx / F.lit(WEB_MERCATOR_RADIUS) * F.lit(180.0 / math.pi)
    lat = (F.lit(2.0) * F.atan(F.exp(my / F.lit(WEB_MERCATOR_RADIUS))) - F.lit(math.pi / 2.0)) * F.lit(180.0 / math.pi)
    return lon, lat


def decimal_cell(c: Column | str, cells_per_degree: int) -> Column:
    """Grid cell index of a coordinate, taken as the decimal number its shortest form shows.

    ``floor(x * cells_per_degree)`` on doubles misplaces values such as -85.47 (whose
    double is slightly below or above the decimal); going through a decimal keeps the
    cell boundaries exact at 1 / cells_per_degree. Returns an int.
    """
    # 24 decimals hold every digit of a coordinate, and the product keeps them all.
    dec = _col(c).try_cast("decimal(28,24)")
    return F.floor(dec * F.lit(cells_per_degree)).cast("int")


def mercator_tile(lon, lat, zoom: int) -> tuple[Column, Column]:
    """Slippy-map tile (tx, ty) at ``zoom``, clamped to [0, 2^zoom - 1]."""
    n = float(2**zoom)
    lon, lat = _col(lon), F.radians(_col(lat))
    tx = F.floor((lon + 180.0) / 360.0 * n)
    ty = F.floor((F.lit(1.0) - F.log(F.tan(lat) + F.lit(1.0) / F.cos(lat)) / F.lit(math.pi)) / 2.0 * n)
    hi = F.lit(int(n) - 1)
    return (
        F.least(F.greatest(tx, F.lit(0)), hi).cast("int"),
        F.least(F.greatest(ty, F.lit(0)), hi).cast("int"),
    )


def utc_day(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_floor(ts: Column | str, micros: int) -> Column:
    """Start of the ``micros``-long UTC bucket holding ``ts``."""
    us = F.unix_micros(_col(ts))
    return F.timestamp_micros(us - F.pmod(us, F.lit(micros)))


def seconds_between(later: Column | str, earlier: Column | str) -> Column:
    """later - earlier in seconds, with microsecond precision."""
    return (F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))) / F.lit(1e6)
