"""Anti-joins for "insert only what is new" loads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def anti_join(df: DataFrame, existing: DataFrame, key: str, null_aware: bool = False) -> DataFrame:
    """Rows of ``df`` whose ``key`` is not in ``existing``.

    By default a row with a NULL key is rejected and NULL keys in ``existing``
    match nothing: a shuffled or broadcast ``left_anti`` join that scales with
    both sides.  ``null_aware=True`` gives SQL ``NOT IN`` instead, where a
    single NULL key in ``existing`` lets no row through; Spark can run that only
    with ``existing`` broadcast, so it suits small targets.
    """
    if null_aware:
        return df.where(~F.col(key).isin(existing.select(key)))
    return (df.where(F.col(key).isNotNull())
              .join(existing.select(key).where(F.col(key).isNotNull()), key, "left_anti"))
