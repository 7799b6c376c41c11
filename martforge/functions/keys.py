"""Hash keys for Data Vault hubs and links."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def hash_key(*cols: str | Column) -> Column:
    """64-bit key that is a fixed function of the (non-NULL) natural key columns.

    xxhash64 is a JVM built-in, so keys are computed inside generated code on
    every executor with no lookup table.  Column order matters: a link keyed on
    (group, user) differs from one keyed on (user, group).  Collisions are
    possible in principle and are reported by the vault integrity checks.
    """
    return F.xxhash64(*[F.col(c) if isinstance(c, str) else c for c in cols])
