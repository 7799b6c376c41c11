"""One row per key: the latest or first row by an ordering, as an aggregation.

``groupBy(keys).agg(max_by(...))`` is planned with a map-side partial
aggregate, so a key holding a large share of the rows is reduced on every
mapper before the shuffle instead of landing whole in one window task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: list[str], order: list[str], keep: list[str]) -> DataFrame:
    """For each ``keys`` value, the ``keep`` columns of the row greatest in ``order``.

    ``order`` is compared field by field; it should end in a unique column so
    that ties are broken deterministically.  Rows whose ordering fields are all
    NULL still take part; NULL fields compare lowest.
    """
    picked = F.max_by(F.struct(*[F.col(c) for c in keep]), F.struct(*[F.col(c) for c in order]))
    return df.groupBy(*keys).agg(picked.alias("__v")).select(*keys, "__v.*")


def first_per_key(df: DataFrame, keys: list[str], order: list[str], keep: list[str]) -> DataFrame:
    """For each ``keys`` value, the ``keep`` columns of the row least in ``order``."""
    picked = F.min_by(F.struct(*[F.col(c) for c in keep]), F.struct(*[F.col(c) for c in order]))
    return df.groupBy(*keys).agg(picked.alias("__v")).select(*keys, "__v.*")
