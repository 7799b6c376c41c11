"""Text parsing: delimited descriptions and locale-formatted numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NUMBER = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$"


def split_token(col: str | Column, position: int, separator: str = ":+") -> Column:
    """1-based token of ``col`` split on the regex ``separator``; NULL when missing.

    The default splits on runs of ':' so that ``a::b`` has tokens ``a`` and ``b``.
    """
    return F.try_element_at(F.split(F.col(col) if isinstance(col, str) else col, separator),
                            F.lit(position))


def decimal_comma_to_double(col: str | Column) -> Column:
    """Read text such as ``-34,9285`` as the double -34.9285; non-numbers give NULL.

    Only digits with an optional sign, decimal mark and exponent count as a number,
    so suffixes that a cast would accept (``1d``) give NULL.
    """
    number = F.regexp_replace(trimmed(col), ",", ".")
    return F.when(number.rlike(NUMBER), number).try_cast("double")


def trimmed(col: str | Column) -> Column:
    """Text without white space of any kind at its ends."""
    return F.regexp_replace(F.col(col) if isinstance(col, str) else col, r"(?U)^\s+|\s+$", "")
