"""Great-circle distance and point validity as Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def haversine_km(lat1, lon1, lat2, lon2) -> Column:
    """Unrounded haversine distance in km on a sphere of radius 6371.0.

    Terms are evaluated in the usual textbook order (difference of degrees
    converted to radians, squared sines written as products) so the result
    is bit-stable against other implementations of the same formula.
    """
    lat1, lon1, lat2, lon2 = map(_col, (lat1, lon1, lat2, lon2))
    d_lat = F.radians(lat2 - lat1)
    d_lon = F.radians(lon2 - lon1)
    a = (F.sin(d_lat / 2) * F.sin(d_lat / 2)
         + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * F.sin(d_lon / 2) * F.sin(d_lon / 2))
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.sqrt(a))


def valid_point(lat, lon) -> Column:
    """True for a non-null point with lat in [-90, 90] and lon in [-180, 180]."""
    lat, lon = _col(lat), _col(lon)
    return (lat.isNotNull() & lon.isNotNull() & lat.between(-90.0, 90.0) & lon.between(-180.0, 180.0))


def round6(c) -> Column:
    return F.round(_col(c), 6)


def micro_km(distance) -> Column:
    """``round(distance, 6)`` scaled to an integer count of millionths, cheaply.

    Spark rounds doubles through decimal arithmetic, which dominates the cost
    of ranking millions of pairs.  Away from a rounding half the product
    ``distance * 1e6`` rounds the same way (its floating error is far below
    the 1e-3 guard band for any distance on Earth), so only values near a half
    take the exact decimal path.  Equal keys mean equal 6-place distances.
    """
    d = _col(distance)
    x = d * 1e6
    frac = x - F.floor(x)
    near_half = F.abs(frac - 0.5) < 1e-3
    return F.when(near_half, F.rint(F.round(d, 6) * 1e6)).otherwise(F.floor(x + 0.5)).cast("long")
