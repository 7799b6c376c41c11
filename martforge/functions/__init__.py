"""Column builders for parsing, time, geography, hashing and money.

Each function returns a :class:`pyspark.sql.Column` made of Spark built-ins,
so the expressions stay in the JVM and inside whole-stage code generation.
"""

from martforge.functions.geo import haversine_km, unit_xyz_km
from martforge.functions.keys import hash_key
from martforge.functions.money import PAYOUT_TIERS, tiered_payout
from martforge.functions.text import decimal_comma_to_double, split_token
from martforge.functions.time import (
    epoch_micros, epoch_seconds, full_days_between, parse_event_time,
    round_to_second, utc_to_local)

__all__ = [
    "PAYOUT_TIERS", "decimal_comma_to_double", "epoch_micros", "epoch_seconds",
    "full_days_between", "hash_key", "haversine_km", "parse_event_time",
    "round_to_second", "split_token", "tiered_payout", "unit_xyz_km", "utc_to_local",
]
