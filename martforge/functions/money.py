"""Courier payout rules."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Payout tiers by delivery rating: (rating upper bound, exclusive, share of the
# order sum, minimum payout).  The last tier has no upper bound.
PAYOUT_TIERS: tuple[tuple[float | None, str, str], ...] = (
    (4.0, "0.05", "100"),
    (4.5, "0.07", "150"),
    (4.9, "0.08", "175"),
    (None, "0.10", "200"),
)


def tiered_payout(amount: str | Column, rating: str | Column,
                  tiers=PAYOUT_TIERS) -> Column:
    """Per-order payout: the tier's share of ``amount``, but at least its minimum.

    The tier follows the order's own rating.  A NULL amount or rating pays NULL
    (a bare ``greatest`` would skip the NULL and pay the minimum).  Arithmetic is
    decimal, so the result is exact.
    """
    a = (F.col(amount) if isinstance(amount, str) else amount).cast("decimal(20,2)")
    r = F.col(rating) if isinstance(rating, str) else rating

    def pay(share: str, minimum: str) -> Column:
        return F.greatest(a * F.lit(Decimal(share)), F.lit(Decimal(minimum)))

    expr = None
    for bound, share, minimum in tiers:
        if bound is None:
            expr = expr.otherwise(pay(share, minimum)) if expr is not None else pay(share, minimum)
        else:
            cond = r < F.lit(bound)
            expr = F.when(cond, pay(share, minimum)) if expr is None else expr.when(cond, pay(share, minimum))
    return F.when(a.isNull() | r.isNull(), F.lit(None)).otherwise(expr).cast("decimal(14,2)")
