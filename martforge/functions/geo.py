"""Great-circle geometry on points given in degrees."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def haversine_term(lat1, lon1, lat2, lon2) -> Column:
    """The haversine of the central angle, clamped to 1; distance grows with it.

    The clamp uses ``when`` (not ``least``, which would turn a NULL into 1), so
    rounding can never push ``asin`` out of its domain.
    """
    phi1, phi2 = F.radians(_c(lat1)), F.radians(_c(lat2))
    dphi = phi2 - phi1
    dlmb = F.radians(_c(lon2)) - F.radians(_c(lon1))
    h = F.pow(F.sin(dphi / 2), 2) + F.cos(phi1) * F.cos(phi2) * F.pow(F.sin(dlmb / 2), 2)
    return F.when(h > 1.0, F.lit(1.0)).otherwise(h)


def term_to_km(h: Column, radius_km: float = EARTH_RADIUS_KM) -> Column:
    """Great-circle distance in km from a :func:`haversine_term`."""
    return F.lit(2.0 * radius_km) * F.asin(F.sqrt(h))


def haversine_km(lat1, lon1, lat2, lon2, radius_km: float = EARTH_RADIUS_KM) -> Column:
    """Haversine distance in km between two points in degrees."""
    return term_to_km(haversine_term(lat1, lon1, lat2, lon2), radius_km)


def unit_xyz_km(lat, lon, radius_km: float = EARTH_RADIUS_KM) -> tuple[Column, Column, Column]:
    """Earth-centred Cartesian coordinates in km of a point in degrees.

    The straight-line (chord) distance between two such points never exceeds
    their great-circle distance, which makes cubes of these coordinates a safe
    spatial index for "within km" joins, at the poles and the antimeridian too.
    """
    phi, lmb = F.radians(_c(lat)), F.radians(_c(lon))
    return (F.lit(radius_km) * F.cos(phi) * F.cos(lmb),
            F.lit(radius_km) * F.cos(phi) * F.sin(lmb),
            F.lit(radius_km) * F.sin(phi))
