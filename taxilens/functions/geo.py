"""Great-circle distance and position checks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mean earth radius in kilometres used for trip distances.
EARTH_RADIUS_KM = 6371.0


def haversine_km(
    lat1: Column, lon1: Column, lat2: Column, lon2: Column, radius_km: float = EARTH_RADIUS_KM
) -> Column:
    """Great-circle distance between two positions given in degrees.

    ``a = sin²(Δφ/2) + cos φ1 · cos φ2 · sin²(Δλ/2)`` and
    ``km = 2 · R · atan2(√a, √(1 − a))``.  Rounding can push ``a`` just above
    1 for antipodal points, so it is capped at 1.  NULL in any coordinate
    gives NULL and NaN gives NaN (Spark orders NaN above every number, so the
    cap tests for it explicitly).
    """
    phi1 = F.radians(lat1)
    phi2 = F.radians(lat2)
    half_dphi = F.sin(F.radians(lat2 - lat1) / 2.0)
    half_dlmb = F.sin(F.radians(lon2 - lon1) / 2.0)
    a = half_dphi * half_dphi + F.cos(phi1) * F.cos(phi2) * half_dlmb * half_dlmb
    a = F.when((a > 1.0) & ~F.isnan(a), F.lit(1.0)).otherwise(a)
    return 2.0 * radius_km * F.atan2(F.sqrt(a), F.sqrt(1.0 - a))


def on_earth(lat: Column, lon: Column) -> Column:
    """True for a real, non-zero position.

    Both values non-NULL, not NaN, not zero, latitude in [-90, 90] and
    longitude in [-180, 180].
    """
    return (
        lat.isNotNull()
        & lon.isNotNull()
        & ~F.isnan(lat)
        & ~F.isnan(lon)
        & (lat != 0)
        & (lon != 0)
        & lat.between(-90.0, 90.0)
        & lon.between(-180.0, 180.0)
    )
