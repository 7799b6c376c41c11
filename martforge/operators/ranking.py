"""Exact global row numbers and equal-count tiles (``ntile``) at any scale.

A window ordered over the whole table, such as ``ntile(5) OVER (ORDER BY x)``,
moves every row into one task.  Here the rows are range-partitioned on the full
sort key and sorted within each range, positions inside a range are taken in
the same stage, the result is pinned by a reliable checkpoint, each range is
counted and the running offsets (one number per range) are broadcast.  The sort
key must end in a unique column so that the order, and therefore the result, is deterministic.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martforge.session import checkpoint_dir

# Target rows per range in the distributed plan.
ROWS_PER_RANGE = 2_000_000

_PART = "__range_id"
_OFFSET = "__range_offset"
_POS = "__range_position"


def _order_cols(order: list[str | Column]) -> list[Column]:
    return [F.col(o) if isinstance(o, str) else o for o in order]


def global_row_number(df: DataFrame, order: list[str | Column], out: str = "row_number", *,
                      total: int | None = None,
                      rows_per_range: int | None = None) -> DataFrame:
    """Add ``out``: the 1-based position of each row in ``order`` over all rows.

    ``rows_per_range`` defaults to the module setting.
    """
    rows_per_range = ROWS_PER_RANGE if rows_per_range is None else rows_per_range
    order_cols = _order_cols(order)
    n = df.count() if total is None else total
    checkpoint_dir(df.sparkSession)
    ranges = max(2, math.ceil(n / rows_per_range))
    # One shuffle: rows go to their range, are sorted there, and take their
    # position from monotonically_increasing_id (partition index in the high
    # bits, position in the partition in the low 33).  The checkpoint pins
    # ranges and positions, so every later read sees the same numbering.
    ranged = (df.repartitionByRange(ranges, *order_cols)
                .sortWithinPartitions(*order_cols)
                .withColumn(_PART, F.spark_partition_id())
                .withColumn(_POS, F.monotonically_increasing_id() - F.shiftleft(
                    F.col(_PART).cast("long"), 33))
                .checkpoint(eager=True))
    sizes = ranged.groupBy(_PART).agg(F.count(F.lit(1)).alias("__n"))
    # One row per range: the offsets are bounded by the number of ranges.
    offsets = sizes.select(
        _PART,
        F.coalesce(F.sum("__n").over(Window.orderBy(_PART).rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0)).alias(_OFFSET))
    return (ranged.join(F.broadcast(offsets), _PART)
                  .withColumn(out, (F.col(_OFFSET) + F.col(_POS) + 1).cast("long"))
                  .drop(_PART, _OFFSET, _POS))


def tile_of_rank(rank: str | Column, total: int, tiles: int) -> Column:
    """Tile 1..``tiles`` of a 1-based rank among ``total`` rows.

    With ``q = total div tiles`` and ``r = total mod tiles`` the first ``r``
    tiles hold ``q + 1`` rows and the rest ``q``, as SQL ``ntile`` does.
    """
    i = F.col(rank) if isinstance(rank, str) else rank
    q, r = divmod(total, tiles)
    if q == 0:
        return i.cast("int")
    big = r * (q + 1)
    first = _int_div(i - 1, q + 1) + 1
    rest = F.lit(r) + _int_div(i - big - 1, q) + 1
    return F.when(i <= big, first).otherwise(rest).cast("int")


def _int_div(a: Column, b: int) -> Column:
    """Exact integer division of a non-negative long column by a positive constant."""
    return ((a - (a % F.lit(b))) / F.lit(b)).cast("long")


def equal_count_tiles(df: DataFrame, order: list[str | Column], tiles: int, out: str, *,
                      total: int | None = None,
                      rows_per_range: int | None = None) -> DataFrame:
    """Add ``out``: equal-count tiles 1..``tiles`` in ``order`` (SQL ``ntile``)."""
    n = df.count() if total is None else total
    ranked = global_row_number(df, order, "__rank", total=n, rows_per_range=rows_per_range)
    return ranked.withColumn(out, tile_of_rank("__rank", n, tiles)).drop("__rank")
