"""The geo marts from one new day of the event lake and the state saved by earlier days.

Each day of the lake leaves a small part of itself in the state, in a partition of its own,
so a day is read once and stops counting when it leaves the window.  For the user mart that
is every user's first and last message per city and date: no other message can decide where
a user is, was or lives.  For the zone mart it is the number of events per week and zone,
and every user's first message.  The zone mart is stored by month, and only months that gain
or lose an event or a new user are written again.

A run catches up all days of the window that no run has read.  Rows that reach a day's
partition after it was read are not seen.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.plans.geo import (
    AS_OF, CHANNEL_MESSAGE, DEPTH, ZONE_KINDS, city_coordinates, city_places, event_city, user_geo_mart, user_summary,
    zone_mart_of_weeks)
from martforge.session import warehouse_root
from martforge.sources.tables import table_path
from martforge.sources.versions import append, drop_partitions, overwrite, overwrite_partitions, partitions_of, read_current

MESSAGE_SCHEMA = ("user_id bigint, city_id int, city string, timezone string, event_time timestamp_ntz, "
                  "message_id bigint, lat double, lon double, kind string, date date")
COUNT_SCHEMA = "month date, week date, zone_id int, kind string, events bigint, date date"
FIRST_SCHEMA = "user_id bigint, first struct<event_time: timestamp_ntz, message_id: bigint, city_id: int>, date date"
ZONE_SCHEMA = ("week date, zone_id int, " + ", ".join(f"{span}_{kind} bigint" for span in ("week", "month")
                                                     for kind in ZONE_KINDS) + ", month date")
READ_SCHEMA = "day date"
WINDOW_SCHEMA = "first_day date, last_day date, published_at timestamp"


class DailyGeo:
    """The lake, the city list and the tables of the daily jobs under ``root``."""

    def __init__(self, spark: SparkSession, events_path: str, cities_path: str, root: str):
        self.spark, self.events_path, self.cities_path = spark, events_path, cities_path
        self.user_mart = table_path(root, "lake_marts", "user_geo_mart_daily")
        self.zone_mart = table_path(root, "lake_marts", "zone_activity_mart_daily")
        self.state = lambda name: table_path(root, "lake_state", name)

    def new_days(self, job: str, first: dt.date, last: dt.date) -> list[dt.date]:
        """Days of the window that ``job`` has not read."""
        read = {r.day for r in read_current(self.spark, self.state(f"{job}_days"), READ_SCHEMA).collect()}
        days = (first + dt.timedelta(days=k) for k in range((last - first).days + 1))
        return [day for day in days if day not in read]

    def placed(self, days: list[dt.date]) -> DataFrame:
        """The located events of ``days`` in their cities; only those partitions are read."""
        cities = city_coordinates(self.spark.read.parquet(self.cities_path))
        events = self.spark.read.parquet(self.events_path).where(F.col("date").isin(days))
        return event_city(events, city_places(cities), ("date",))

    def mark(self, job: str, days: list[dt.date]) -> None:
        """Record ``days`` as read, after their state was written."""
        append(self.spark.createDataFrame([(day,) for day in days], READ_SCHEMA), self.state(f"{job}_days"))


def _window(as_of: str, depth: int) -> tuple[dt.date, dt.date]:
    last = dt.date.fromisoformat(as_of)
    return last - dt.timedelta(days=depth - 1), last


def deciding_messages(placed: DataFrame) -> DataFrame:
    """Each user's first and last channel message per city, date of the message and day of the lake."""
    messages = placed.where(F.col("kind") == CHANNEL_MESSAGE)
    whole = F.struct("event_time", "message_id", "lat", "lon")
    ends = messages.groupBy("user_id", "city_id", "city", "timezone", F.to_date("event_time").alias("__on"), "date").agg(
        F.min(whole).alias("first"), F.max(whole).alias("last"))
    return (ends.select("user_id", "city_id", "city", "timezone", "date", F.explode(F.array_distinct(
        F.array("first", "last"))).alias("m")).select("user_id", "city_id", "city", "timezone", "m.*",
                                                      F.lit(CHANNEL_MESSAGE).alias("kind"), "date"))


def update_user_mart(geo: DailyGeo, as_of: str, depth: int) -> DataFrame:
    """Read the new days up to ``as_of``, save their state and replace the user mart; return it."""
    first, last = _window(as_of, depth)
    path = geo.state("messages")
    if days := geo.new_days("user", first, last):
        overwrite_partitions(deciding_messages(geo.placed(days)).repartition("date"), path, ["date"])
        geo.mark("user", days)
    window = read_current(geo.spark, path, MESSAGE_SCHEMA).where(F.col("date").between(first, last))
    return overwrite(user_geo_mart(user_summary(window, as_of)), geo.user_mart)


def _save_zone_state(geo: DailyGeo, days: list[dt.date]) -> None:
    placed = geo.placed(days).persist()
    try:
        on = F.to_date("event_time")
        counts = (placed.where(F.col("kind").isin(CHANNEL_MESSAGE, "reaction", "subscription"))
                  .groupBy(F.trunc(on, "month").alias("month"), F.trunc(on, "week").alias("week"),
                           F.col("city_id").alias("zone_id"), F.when(F.col("kind") == CHANNEL_MESSAGE, "message")
                           .otherwise(F.col("kind")).alias("kind"), "date").agg(F.count(F.lit(1)).alias("events")))
        firsts = (placed.where(F.col("kind") == CHANNEL_MESSAGE).groupBy("user_id", "date")
                  .agg(F.min(F.struct("event_time", "message_id", "city_id")).alias("first")))
        overwrite_partitions(counts.repartition("date"), geo.state("zone_counts"), ["date"])
        overwrite_partitions(firsts.repartition("date"), geo.state("zone_firsts"), ["date"])
    finally:
        placed.unpersist()
    geo.mark("zone", days)


def _changed_months(counts: DataFrame, firsts: DataFrame, old: Column, new: Column) -> list[dt.date]:
    """Months in which an event or a new user counts in one of the windows ``old`` and ``new`` only."""
    moved = old != new
    first = firsts.join(firsts.where(moved).select("user_id").distinct(), "user_id", "left_semi").groupBy("user_id").agg(
        F.min(F.when(old, F.col("first"))).alias("before"), F.min(F.when(new, F.col("first"))).alias("after"))
    users = first.where(~F.col("before").eqNullSafe(F.col("after"))).select(
        F.explode(F.array("before.event_time", "after.event_time")).alias("t")).select(
        F.trunc(F.to_date("t"), "month").alias("month")).where("month IS NOT NULL")
    months = counts.where(moved).select("month").unionAll(users).distinct()
    return sorted(r.month for r in months.collect())


def update_zone_mart(geo: DailyGeo, as_of: str, depth: int) -> DataFrame:
    """Read the new days up to ``as_of``, save their state and replace the changed months; return the mart."""
    spark, (first, last) = geo.spark, _window(as_of, depth)
    if days := geo.new_days("zone", first, last):
        _save_zone_state(geo, days)
    published = read_current(spark, geo.state("zone_windows"), WINDOW_SCHEMA).orderBy(F.desc("published_at")).first()
    in_window = F.col("date").between(first, last)
    before = F.col("date").between(published.first_day, published.last_day) if published else F.lit(False)
    counts = read_current(spark, geo.state("zone_counts"), COUNT_SCHEMA)
    firsts = read_current(spark, geo.state("zone_firsts"), FIRST_SCHEMA)
    months = _changed_months(counts, firsts, before, in_window)
    if months:
        on = F.to_date("first.event_time")
        users = firsts.where(in_window).groupBy("user_id").agg(F.min("first").alias("first")).select(
            F.trunc(on, "month").alias("month"), F.trunc(on, "week").alias("week"),
            F.col("first.city_id").alias("zone_id"), F.lit("user").alias("kind"), F.lit(1).cast("long").alias("events"))
        weekly = (counts.where(in_window).drop("date").unionByName(users).where(F.col("month").isin(months))
                  .groupBy("month", "week", "zone_id").agg(*[
                      F.coalesce(F.sum(F.when(F.col("kind") == k, F.col("events"))), F.lit(0)).alias(f"week_{k}")
                      for k in ZONE_KINDS]))
        rows = zone_mart_of_weeks(weekly).persist()
        try:
            left = {f"month={r.month}" for r in rows.select("month").distinct().collect()}
            overwrite_partitions(rows, geo.zone_mart, ["month"])
        finally:
            rows.unpersist()
        if gone := {f"month={month}" for month in months}.intersection(partitions_of(spark, geo.zone_mart)) - left:
            drop_partitions(spark, geo.zone_mart, gone)
    append(spark.createDataFrame([(first, last)], "first_day date, last_day date")
           .withColumn("published_at", F.current_timestamp()), geo.state("zone_windows"))
    return read_current(spark, geo.zone_mart, ZONE_SCHEMA).select(
        "month", "week", "zone_id", *[f"{span}_{kind}" for span in ("week", "month") for kind in ZONE_KINDS])


def _daily(spark: SparkSession, folder: str) -> DailyGeo:
    f = folder.rstrip("/")
    return DailyGeo(spark, f"{f}/geo_events.parquet", f"{f}/geo_cities.parquet", warehouse_root(spark, folder))


def run_user_geo_mart_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """The daily user job: read the days not read yet and publish the user mart."""
    return update_user_mart(_daily(spark, folder), AS_OF, DEPTH)


def run_zone_activity_mart_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """The daily zone job: read the days not read yet and replace the months they change."""
    return update_zone_mart(_daily(spark, folder), AS_OF, DEPTH)
