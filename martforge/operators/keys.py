"""Integer surrogate keys that never change once given."""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martforge.session import pinned

_PART, _POSITION = "__key_part", "__key_position"


def assign_surrogate_keys(new_rows: DataFrame, existing: DataFrame | None, key: str) -> DataFrame | None:
    """Give ``new_rows`` the ids that follow the greatest ``key`` of ``existing``, in any order.

    Returns ``None`` when there are no new rows.  The rows are computed once and stay where
    they are: each task's rows take consecutive ids, and only the number of rows per task
    reaches the driver.  Used inside :func:`martforge.sources.versions.extend`, a load that
    was overtaken by another one numbers its remaining rows again, so no id is given twice.
    """
    spark = new_rows.sparkSession
    part = F.spark_partition_id()
    rows = pinned(new_rows.select("*", part.cast("long").alias(_PART), (
        F.monotonically_increasing_id() - F.shiftleft(part.cast("long"), 33)).alias(_POSITION)))
    sizes = rows.groupBy(_PART).agg(F.count(F.lit(1)).alias("n"))
    if existing is not None:
        sizes = sizes.unionAll(existing.agg(F.lit(-1).cast("long"), F.max(key).cast("long")))
    counts = {r[0]: r["n"] or 0 for r in sizes.collect()}
    last = counts.pop(-1, 0)
    if not counts:
        return None
    firsts = itertools.accumulate(counts.values(), initial=last + 1)
    starts = spark.createDataFrame(list(zip(counts, firsts)), f"{_PART} long, {key} long")
    return (rows.join(F.broadcast(starts), _PART)
                .withColumn(key, F.col(key) + F.col(_POSITION)).drop(_PART, _POSITION))
