"""Nearest place for every point.

A short list of places (a city list) is embedded in the plan as constants, so placing
points needs no exchange, whatever the skew of the points.  Candidates are ranked by the
dot product of unit vectors, which grows as the great-circle distance shrinks: each point
costs four trigonometric calls and three multiply-adds per place, instead of a haversine
per place.  The exact haversine distance is then computed once, to the chosen place.
Longer lists, of any length, are searched through a spatial index with the same results.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martforge.functions.geo import haversine_km
from martforge.operators.place_index import PlaceIndex

# Up to this many places are constants of the plan, compiled into its generated code.
UNROLL_PLACES = 256


class Places:
    """Located places, ready to be looked up from the points of any table."""

    def __init__(self, places: DataFrame, id_col: str, lat_col: str, lon_col: str,
                 extra: list[str] = (), unroll: int = UNROLL_PLACES):
        located = places.where(F.col(lat_col).isNotNull() & F.col(lon_col).isNotNull())
        rows = located.select(id_col, lat_col, lon_col, *extra).orderBy(id_col).limit(unroll + 1).collect()
        self.index = None
        if len(rows) > unroll:
            self.index = PlaceIndex(located.select(
                F.col(id_col).alias("id"), F.col(lat_col).cast("double").alias("lat"),
                F.col(lon_col).cast("double").alias("lon"), *extra), extra)
            rows = []
        types = dict(located.dtypes)
        self.id_type = types[id_col]
        self.extra = list(extra)
        self.extra_types = {c: types[c] for c in extra}
        self.rows = [(r[id_col], float(r[lat_col]), float(r[lon_col]), *[r[c] for c in extra]) for r in rows]

    def _id(self, value) -> Column:
        return F.lit(value).cast(self.id_type)

    def attach(self, df: DataFrame, lat: str, lon: str, out: str) -> DataFrame:
        """Add ``out``: struct (distance_km, id, *extra) of the nearest place.

        Ties go to the smaller id; NULL when the point has no coordinates or
        there are no places.  The point's unit vector, the dot products and the
        winner's position are each projected into their own column, so the
        generated code stays small and computes each once.
        """
        lat_c, lon_c = F.col(lat), F.col(lon)
        tmp = f"__{out}"
        empty = ",".join(["distance_km:double", f"id:{self.id_type}",
                          *[f"{c}:{self.extra_types[c]}" for c in self.extra]])
        if self.index:
            place = F.col(tmp)
            return (self.index.attach(df, lat, lon, tmp)
                    .withColumn(out, F.when(place.isNotNull(), F.struct(
                        haversine_km(lat_c, lon_c, place["lat"], place["lon"]).alias("distance_km"),
                        place["id"].alias("id"), *[place[c].alias(c) for c in self.extra])))
                    .drop(tmp))
        if not self.rows:
            return df.withColumn(out, F.lit(None).cast(f"struct<{empty}>"))
        phi, lmb = F.radians(lat_c), F.radians(lon_c)
        located = lat_c.isNotNull() & lon_c.isNotNull()
        with_unit = (df.withColumn(f"{tmp}_x", F.cos(phi) * F.cos(lmb))
                       .withColumn(f"{tmp}_y", F.cos(phi) * F.sin(lmb))
                       .withColumn(f"{tmp}_z", F.sin(phi)))
        x, y, z = F.col(f"{tmp}_x"), F.col(f"{tmp}_y"), F.col(f"{tmp}_z")
        units = []
        for r in self.rows:
            p, q = math.radians(r[1]), math.radians(r[2])
            units.append((math.cos(p) * math.cos(q), math.cos(p) * math.sin(q), math.sin(p)))
        dots = F.array(*[x * F.lit(ux) + y * F.lit(uy) + z * F.lit(uz) for ux, uy, uz in units])
        ranked = with_unit.withColumn(f"{tmp}_dots", F.when(located, dots))
        d = F.col(f"{tmp}_dots")
        # Places are ordered by id, so the first position of the largest dot
        # product is the nearest place with the smallest id.
        positioned = ranked.withColumn(f"{tmp}_pos", F.array_position(d, F.array_max(d)))
        catalogue = F.array(*[F.struct(self._id(r[0]).alias("id"), F.lit(r[1]).alias("lat"),
                                       F.lit(r[2]).alias("lon"),
                                       *[F.lit(v).cast(self.extra_types[c]).alias(c)
                                         for c, v in zip(self.extra, r[3:])]) for r in self.rows])
        found = positioned.withColumn(f"{tmp}_place", F.when(F.col(f"{tmp}_pos") > 0,
                                                            F.element_at(catalogue, F.col(f"{tmp}_pos").cast("int"))))
        p = F.col(f"{tmp}_place")
        result = F.struct(haversine_km(lat_c, lon_c, p["lat"], p["lon"]).alias("distance_km"), p["id"].alias("id"),
                          *[p[c].alias(c) for c in self.extra])
        return (found.withColumn(out, F.when(p.isNotNull(), result))
                     .drop(f"{tmp}_x", f"{tmp}_y", f"{tmp}_z", f"{tmp}_dots", f"{tmp}_pos", f"{tmp}_place"))
