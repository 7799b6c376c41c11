"""Pairs of points within a distance, by an equi-join on a spatial grid.

Points are placed in cubes of side ``km`` in Earth-centred Cartesian
coordinates.  Two points within ``km`` along the surface are less than ``km``
apart in a straight line, so they sit in the same or in adjacent cubes: the
right side is expanded to its 27 neighbouring cubes and equi-joined with the
left side on the cube, then the exact haversine distance filters the
candidates.  No pair is missed, at the poles or across the antimeridian, and
no all-pairs product is formed; a crowded cube is handled by adaptive skew-join
splitting.

Distance is symmetric, so each unordered pair is found once: the right side is
expanded only to the 13 neighbours that follow its cube in (x, y, z) order,
plus its own cube where the left id must be the smaller; both orders are then
emitted.  That halves the rows the expansion shuffles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martforge.functions.geo import EARTH_RADIUS_KM, haversine_km, unit_xyz_km

# Neighbouring cubes after (0, 0, 0) in lexicographic order; with the cube
# itself they cover each unordered pair of adjacent cubes exactly once.
_FORWARD = [(dx, dy, dz) for dx in (-1, 0, 1) for dy in (-1, 0, 1) for dz in (-1, 0, 1)
            if (dx, dy, dz) > (0, 0, 0)]


def _with_cube(points: DataFrame, lat: str, lon: str, km: float) -> DataFrame:
    x, y, z = unit_xyz_km(lat, lon, EARTH_RADIUS_KM)
    return points.select("*", F.floor(x / km).alias("__cx"), F.floor(y / km).alias("__cy"),
                         F.floor(z / km).alias("__cz"))


def pairs_within_km(points: DataFrame, id_col: str, lat: str, lon: str, km: float,
                    left: str = "left_id", right: str = "right_id", sharing: str | None = None) -> DataFrame:
    """Ordered pairs (``left``, ``right``, ``distance_km``) of different points at most ``km`` apart.

    ``points`` holds one row per id; rows without coordinates are left out.  With
    ``sharing``, it holds one row per id and value of that column, and only points with
    a value in common are paired, once for each such value.
    """
    shared = F.lit(0) if sharing is None else F.col(sharing)
    located = points.select(id_col, lat, lon, shared.alias("__shared")).where(F.col(lat).isNotNull() & F.col(lon).isNotNull())
    cubes = _with_cube(located, lat, lon, km)
    offsets = F.array(*[F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy"), F.lit(dz).alias("dz"),
                                 F.lit(dx == dy == dz == 0).alias("same"))
                        for dx, dy, dz in [(0, 0, 0), *_FORWARD]])
    lhs = cubes.select(F.col(id_col).alias("__a"), F.col(lat).alias("__lat_a"), F.col(lon).alias("__lon_a"),
                       "__shared", "__cx", "__cy", "__cz")
    rhs = (cubes.select(F.col(id_col).alias("__b"), F.col(lat).alias("__lat_b"), F.col(lon).alias("__lon_b"),
                        F.explode(offsets).alias("__o"), "__shared", "__cx", "__cy", "__cz")
                .select("__b", "__lat_b", "__lon_b", "__shared", F.col("__o.same").alias("__same"),
                        (F.col("__cx") + F.col("__o.dx")).alias("__cx"),
                        (F.col("__cy") + F.col("__o.dy")).alias("__cy"),
                        (F.col("__cz") + F.col("__o.dz")).alias("__cz")))
    # A pair in one cube is kept once (smaller id on the left); a pair across
    # cubes is met exactly once, from the cube that comes first.
    joined = (lhs.join(rhs, ["__shared", "__cx", "__cy", "__cz"])
                 .where(F.when(F.col("__same"), F.col("__a") < F.col("__b")).otherwise(F.col("__a") != F.col("__b"))))
    dist = haversine_km("__lat_a", "__lon_a", "__lat_b", "__lon_b")
    once = joined.select("__a", "__b", dist.alias("distance_km")).where(F.col("distance_km") <= F.lit(float(km)))
    both = F.array(F.struct(F.col("__a").alias(left), F.col("__b").alias(right)),
                   F.struct(F.col("__b").alias(left), F.col("__a").alias(right)))
    return once.select(F.inline(both), "distance_km").select(left, right, "distance_km")
