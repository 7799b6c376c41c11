"""A spatial index of places that answers "which is nearest" for lists of any length.

The unit sphere is covered by cubes that are split while too many places could be the
nearest one of some point inside.  The place nearest to a cube's centre rules out every
place that is farther away from all points of the cube, that is, where the cube lies wholly
on one side of the plane between the two.  So every split leaves few candidates, over empty
seas as in dense towns.  A point then looks up the one cube that holds it and compares its
candidates.

The index is built with joins and aggregates on cubes.  Its size follows the number of
places, never the number of points, and it is broadcast only below a measured size.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martforge.session import pinned

#: A cube with at most so many candidates is not split further.
CANDIDATES = 24
#: Each level splits a cube into 4 x 4 x 4; the finest cubes are about 200 m wide.
FINEST = 8
#: The index is broadcast up to so many candidates over all cubes (about 100 bytes each).
BROADCAST_CANDIDATES = 400_000
_AXES = ("x", "y", "z")
#: Cube of points without coordinates; it has no candidates.
_NOWHERE = -1


def unit_vector(lat: Column, lon: Column) -> dict[str, Column]:
    """The point on the unit sphere at a latitude and longitude in degrees."""
    phi, lmb = F.radians(lat), F.radians(lon)
    return {"x": F.cos(phi) * F.cos(lmb), "y": F.cos(phi) * F.sin(lmb), "z": F.sin(phi)}


def _cube(level: int | Column, x: Column, y: Column, z: Column) -> Column:
    """One number for a cube: its level and its place on each axis."""
    level = F.lit(level) if isinstance(level, int) else level
    side = F.lit(1 << (2 * FINEST))
    return (((level.cast("long") * side + x) * side + y) * side + z)


def _dot(one: dict | Column, other: dict | Column) -> Column:
    return one["x"] * other["x"] + one["y"] * other["y"] + one["z"] * other["z"]


def _split(cubes: DataFrame, level: int) -> DataFrame:
    """Candidates dealt to the cubes of ``level`` that touch the sphere."""
    width = 2.0 / 4 ** level
    for axis in _AXES:
        cubes = (cubes.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(3))))
                      .withColumn(f"c{axis}", F.col(f"c{axis}") * 4 + F.col("part")).drop("part"))
    centre = F.struct(*[((F.col(f"c{axis}") + 0.5) * width - 1.0).alias(axis) for axis in _AXES])
    cubes = cubes.withColumn("centre", centre)
    from_middle = F.sqrt(_dot(F.col("centre"), F.col("centre")))
    return (cubes.where(F.abs(from_middle - 1.0) <= width * math.sqrt(3) / 2 + 1e-9)
                 .withColumn("cube", _cube(level, F.col("cx"), F.col("cy"), F.col("cz"))))


def _without_ruled_out(dealt: DataFrame, level: int) -> DataFrame:
    """Candidates that are nearest to some point of their cube, as far as the cube's central place tells."""
    central = (dealt.groupBy("cube")
               .agg(F.max_by(F.struct(*[F.col(f"place.{a}").alias(a) for a in _AXES]),
                             _dot(F.col("centre"), F.col("place"))).alias("central")))
    ahead = {a: F.col("central")[a] - F.col("place")[a] for a in _AXES}
    # A point p is nearer to the central place where p . ahead > 0; over the cube it varies by this much.
    varies = (F.abs(ahead["x"]) + F.abs(ahead["y"]) + F.abs(ahead["z"])) * (1.0 / 4 ** level)
    return (dealt.join(central, "cube").where(_dot(F.col("centre"), ahead) <= varies + 1e-15)
                 .drop("central", "centre"))


class PlaceIndex:
    """Nearest-place lookup over ``places`` with columns ``id``, ``lat``, ``lon`` and ``extra``.

    Places without coordinates are ignored.  Of places at one point only the one with the
    smallest id counts.
    """

    def __init__(self, places: DataFrame, extra: list[str] = ()):
        self.extra = list(extra)
        details = F.struct("id", "lat", "lon", *self.extra, *[v.alias(a) for a, v in
                                                              unit_vector(F.col("lat"), F.col("lon")).items()])
        single = (places.where("lat IS NOT NULL AND lon IS NOT NULL").select("lat", "lon", details.alias("place"))
                        .groupBy("lat", "lon").agg(F.min_by("place", "place.id").alias("place")).select("place"))
        open_cubes = single.select("place", *[F.lit(0).cast("long").alias(f"c{a}") for a in _AXES])
        self.levels: list[int] = []
        finished: list[DataFrame] = []
        for level in range(1, FINEST + 1):
            held = pinned(_without_ruled_out(_split(open_cubes, level), level))
            crowded = (held.groupBy("cube").count().where(F.col("count") > CANDIDATES).select("cube")
                       if level < FINEST else held.select("cube").limit(0))
            finished.append(held.join(crowded, "cube", "left_anti").groupBy("cube")
                                .agg(F.sort_array(F.collect_list("place")).alias("candidates")))
            self.levels.append(level)
            if crowded.isEmpty():
                break
            open_cubes = held.join(crowded, "cube", "left_semi").drop("cube")
        cubes = finished[0]
        for more in finished[1:]:
            cubes = cubes.unionAll(more)
        nowhere = places.sparkSession.range(1).select(
            F.lit(_NOWHERE).cast("long").alias("cube"),
            F.array().cast(cubes.schema["candidates"].dataType).alias("candidates"))
        self.cubes = pinned(cubes.unionAll(nowhere))
        self.size = self.cubes.agg(F.sum(F.size("candidates"))).first()[0]

    def attach(self, df: DataFrame, lat: str, lon: str, out: str) -> DataFrame:
        """Add ``out``: the struct (id, lat, lon, *extra) of the nearest place, NULL without coordinates.

        Ties go to the smaller id.
        """
        keys, found, best = f"__{out}_cube", f"__{out}_candidates", f"__{out}_best"
        point = unit_vector(F.col(lat), F.col(lon))
        finest = [F.least(F.floor((point[a] + 1.0) / 2.0 * 4 ** FINEST), F.lit(4 ** FINEST - 1)).cast("long")
                  for a in _AXES]
        # A point lies in one cube of every level; exactly one of these is in the index.
        cubes = F.array(*[_cube(level, *[F.shiftright(c, 2 * (FINEST - level)) for c in finest])
                          for level in self.levels])
        spot = F.col(lat) + F.col(lon)
        located = spot.isNotNull() & ~F.isnan(spot.cast("double"))
        index = self.cubes.select(F.col("cube").alias(keys), F.col("candidates").alias(found))
        if self.size <= BROADCAST_CANDIDATES:
            index = F.broadcast(index)
        near = F.transform(found, lambda place: _dot(place, point))
        joined = (df.withColumn(keys, F.explode(F.when(located, cubes).otherwise(F.array(F.lit(_NOWHERE).cast("long")))))
                    .join(index, keys).withColumn(best, near))
        place = F.element_at(found, F.array_position(best, F.array_max(best)).cast("int"))
        joined = joined.withColumn(best, F.when(F.size(found) > 0, place))
        chosen = F.col(best)
        return (joined.withColumn(out, F.when(chosen.isNotNull(), F.struct(
                    *[chosen[c].alias(c) for c in ("id", "lat", "lon", *self.extra)])))
                .drop(keys, found, best))
