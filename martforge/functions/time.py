"""Time arithmetic on zone-less (``timestamp_ntz``) UTC wall-clock values.

Everything here is independent of the session time zone: differences are taken
between wall-clock values, never through an instant in the session zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH = "1970-01-01 00:00:00"
_MICROS_PER_SECOND = 1_000_000
_MICROS_PER_DAY = 86_400 * _MICROS_PER_SECOND


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def _epoch() -> Column:
    return F.lit(_EPOCH).cast("timestamp_ntz")


def parse_event_time(col: str | Column) -> Column:
    """Text ``yyyy-MM-dd HH:mm:ss[.fraction]`` to ``timestamp_ntz``; bad text gives NULL."""
    return _c(col).try_cast("timestamp_ntz")


def epoch_micros(col: str | Column) -> Column:
    """Microseconds from 1970-01-01 00:00 to a wall-clock ``timestamp_ntz``."""
    return F.timestamp_diff("MICROSECOND", _epoch(), _c(col))


def epoch_seconds(col: str | Column) -> Column:
    """Seconds (with fraction, as double) from 1970-01-01 00:00 to a wall-clock time."""
    return epoch_micros(col) / F.lit(float(_MICROS_PER_SECOND))


def full_days_between(start: str | Column, end: str | Column) -> Column:
    """Whole 24-hour periods from ``start`` to ``end``, truncated toward zero.

    Unlike a calendar-date difference, 26 hours spanning two midnights is 1 day.
    """
    micros = F.timestamp_diff("MICROSECOND", _c(start), _c(end))
    # % keeps the sign of the dividend, so this truncates toward zero exactly.
    whole = micros - (micros % F.lit(_MICROS_PER_DAY))
    return F.try_divide(whole, F.lit(_MICROS_PER_DAY)).cast("int")


def round_to_second(col: str | Column) -> Column:
    """Round a ``timestamp_ntz`` to the nearest whole second, halves up."""
    micros = epoch_micros(col) + F.lit(_MICROS_PER_SECOND // 2)
    shift = F.pmod(micros, F.lit(_MICROS_PER_SECOND)) - F.lit(_MICROS_PER_SECOND // 2)
    return F.timestamp_add("MICROSECOND", -shift, _c(col))


def utc_to_local(col: str | Column, zone: str | Column) -> Column:
    """Wall-clock time in ``zone`` (a zone name or a column of names) of a UTC time."""
    z = F.lit(zone) if isinstance(zone, str) else zone
    return F.convert_timezone(F.lit("UTC"), z, _c(col))
