"""Geo marts over a date-partitioned event lake: users, zones, friend suggestions.

Events (messages, reactions, subscriptions) carry a point; each located event
is placed in its nearest city.  From the located channel messages the jobs
derive, per user, the current city, a home city, the cities travelled through
and the local time of the last message; per city, week and month they count
activity and new users; and they suggest as friends users who are within a
kilometre of each other, share a channel and have never written to each other.

Scale notes: the scan reads only the window's daily partitions and the event
columns it needs.  The city list is a checked, bounded literal array, so
placing events needs no join.  Per-user results are two levels of partial
aggregation (user and city, then user), so a user holding a large share of the
events is reduced on the mappers.  Nearby users are found with the grid join
of :mod:`martforge.operators.proximity`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martforge.functions.text import decimal_comma_to_double, trimmed
from martforge.functions.time import parse_event_time, utc_to_local
from martforge.operators.places import Places
from martforge.operators.proximity import pairs_within_km
from martforge.session import pinned, warehouse_root
from martforge.sources.tables import read_date_window, read_table, table_path
from martforge.sources.versions import overwrite

# Cities whose name is also an Australian time zone: their zone is "Australia/<name>".
ANCHOR_CITIES = ("Adelaide", "Brisbane", "Canberra", "Darwin", "Hobart", "Melbourne", "Perth", "Sydney")
ZONE_PREFIX = "Australia/"
AS_OF = "2022-05-31"
DEPTH = 92
HOME_DAYS = 27
FRIEND_KM = 1.0

CHANNEL_MESSAGE = "channel_message"


# --------------------------------------------------------------------------- cities

def city_coordinates(raw: DataFrame) -> DataFrame:
    """City list with trimmed names and decimal-comma coordinates read as doubles."""
    return raw.select(F.col("id").cast("int"), trimmed("city").alias("city"),
                      decimal_comma_to_double("lat").alias("lat"),
                      decimal_comma_to_double("lng").alias("lng"))


def city_timezones(cities: DataFrame) -> DataFrame:
    """Every city's time zone: anchors their own, others the nearest anchor's."""
    anchors = cities.where(F.col("city").isin(*ANCHOR_CITIES)).withColumn(
        "timezone", F.concat(F.lit(ZONE_PREFIX), F.col("city")))
    placed = Places(anchors, "id", "lat", "lng", ["timezone"]).attach(cities, "lat", "lng", "__anchor")
    return placed.select(
        "id", "city",
        F.when(F.col("city").isin(*ANCHOR_CITIES), F.concat(F.lit(ZONE_PREFIX), F.col("city")))
         .otherwise(F.col("__anchor.timezone")).alias("timezone"))


def city_places(cities: DataFrame) -> Places:
    """The located cities with name and zone, as the constants events are placed with."""
    return Places(city_timezones(cities).join(cities.select("id", "lat", "lng"), "id"),
                  "id", "lat", "lng", ["city", "timezone"])


# --------------------------------------------------------------------------- events

def lake_events(events: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Flatten lake rows: kind, actor, time, point, and the ids the marts need.

    Only rows with a readable ``event.datetime`` are kept.  The actor is the
    message author, the reacting user or the subscriber, by event type; a
    message to a channel is a ``channel_message``.  Columns of ``keep`` stay as they are.
    """
    e = F.col("event")
    etype = F.col("event_type")
    return (events.select(
        "event_type",
        F.when((etype == "message") & e["message_channel_to"].isNotNull(), F.lit(CHANNEL_MESSAGE))
         .otherwise(etype).alias("kind"),
        F.when(etype == "message", e["message_from"])
         .when(etype == "reaction", e["reaction_from"])
         .when(etype == "subscription", e["user"]).alias("user_id"),
        parse_event_time(e["datetime"]).alias("event_time"),
        "lat", "lon",
        e["message_id"].alias("message_id"),
        e["message_to"].alias("message_to"),
        e["subscription_channel"].alias("subscription_channel"), *keep)
        .where(F.col("event_time").isNotNull()))


def event_city(events: DataFrame, places: Places, keep: tuple[str, ...] = ()) -> DataFrame:
    """Located events with the nearest city and its distance, and the columns of ``keep``."""
    flat = lake_events(events, keep).where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
    return places.attach(flat, "lat", "lon", "__c").select(
        "event_type", "kind", "user_id", "event_time", "lat", "lon", "message_id", "message_to",
        "subscription_channel", F.col("__c.id").alias("city_id"), F.col("__c.city").alias("city"),
        F.col("__c.timezone").alias("timezone"), F.col("__c.distance_km").alias("distance_km"), *keep)


# --------------------------------------------------------------------------- users

def user_summary(placed: DataFrame, as_of: str = AS_OF, home_days: int = HOME_DAYS) -> DataFrame:
    """Per author of located channel messages: current, home and travelled cities, local time.

    The latest message has the greatest time, ties to the greater message id.
    Home is the city of the latest message dated at least ``home_days`` before
    ``as_of``, else the current city.  Travel lists distinct cities in order of
    first visit (ties by city id).
    """
    cutoff = F.date_sub(F.lit(as_of).cast("date"), home_days)
    msgs = placed.where(F.col("kind") == CHANNEL_MESSAGE).withColumn("__neg_city", -F.col("city_id"))
    # Latest: greatest time, then greatest message id; a message repeated at
    # several points goes to the smaller city id, then the greater position.
    latest_key = F.struct("event_time", "message_id", "__neg_city", "lat", "lon")
    per_city = msgs.groupBy("user_id", "city_id", "city", "timezone").agg(
        F.min("event_time").alias("first_time"),
        F.max(latest_key).alias("latest"),
        F.max(F.when(F.to_date("event_time") <= cutoff,
                     F.struct("event_time", "message_id", "__neg_city"))).alias("latest_old"))
    city = F.struct("city_id", "city", "timezone")
    per_user = per_city.groupBy("user_id").agg(
        F.max_by(city, "latest").alias("cur"),
        F.max("latest").alias("latest"),
        F.max_by(city, "latest_old").alias("home"),
        F.sort_array(F.collect_list(F.struct("first_time", "city_id", "city"))).alias("visits"))
    home = F.coalesce(F.col("home"), F.col("cur"))
    return per_user.select(
        "user_id",
        F.col("cur.city_id").alias("city_id"), F.col("cur.city").alias("city"),
        home["city_id"].alias("home_city_id"), home["city"].alias("home_city"),
        F.size("visits").cast("long").alias("travel_count"),
        F.array_join(F.transform("visits", lambda v: v["city"]), ", ").alias("travel_array"),
        F.col("cur.timezone").alias("timezone"),
        utc_to_local(F.col("latest.event_time"), F.col("cur.timezone")).alias("local_time"),
        F.col("latest.lat").alias("lat"), F.col("latest.lon").alias("lon"))


def user_geo_mart(summary: DataFrame) -> DataFrame:
    """The user mart: current and home city, travel count and list, local time."""
    return summary.select("user_id", F.col("city").alias("actual_city"), "home_city",
                          "travel_count", "travel_array", "local_time")


# --------------------------------------------------------------------------- zones

ZONE_KINDS = ("message", "reaction", "subscription", "user")


def zone_activity_mart(placed: DataFrame) -> DataFrame:
    """Weekly and monthly counts per city of messages, reactions, subscriptions and new users.

    A new user is counted at their first located channel message in the window
    (least time, ties to the smaller message id).  Rows exist for (month, week,
    zone) with a channel message; a week crossing months gives a row per month.
    A kind with no events in the week has NULL week and month counts.
    """
    dated = placed.select("*", F.to_date("event_time").alias("__d"))
    firsts = (dated.where(F.col("kind") == CHANNEL_MESSAGE)
                   .groupBy("user_id")
                   .agg(F.min_by(F.struct("city_id", "__d"),
                                 F.struct("event_time", "message_id", "city_id")).alias("f"))
                   .select(F.col("f.city_id").alias("city_id"), F.col("f.__d").alias("__d"),
                           F.lit("user").alias("kind")))
    kinds = (dated.where(F.col("kind").isin(CHANNEL_MESSAGE, "reaction", "subscription"))
                  .select("city_id", "__d",
                          F.when(F.col("kind") == CHANNEL_MESSAGE, F.lit("message"))
                           .otherwise(F.col("kind")).alias("kind"))
                  .unionByName(firsts))
    return zone_mart_of_weeks(kinds.groupBy(
        F.trunc("__d", "month").alias("month"), F.trunc("__d", "week").alias("week"), F.col("city_id").alias("zone_id"))
        .agg(*[F.count_if(F.col("kind") == k).alias(f"week_{k}") for k in ZONE_KINDS]))


def zone_mart_of_weeks(weekly: DataFrame) -> DataFrame:
    """The zone mart from the counts (``week_<kind>``) of every month, week and zone."""
    per_month = Window.partitionBy("month", "zone_id")
    with_month = weekly.select("*", *[F.sum(f"week_{k}").over(per_month).alias(f"month_{k}")
                                      for k in ZONE_KINDS])
    return (with_month.where(F.col("week_message") > 0).select(
        "month", "week", "zone_id",
        *[F.when(F.col(f"week_{k}") > 0, F.col(f"week_{k}")).cast("long").alias(f"week_{k}") for k in ZONE_KINDS],
        *[F.when(F.col(f"week_{k}") > 0, F.col(f"month_{k}")).cast("long").alias(f"month_{k}")
          for k in ZONE_KINDS]))


# --------------------------------------------------------------------------- friends

def nearby_user_pairs(summary: DataFrame, km: float = FRIEND_KM) -> DataFrame:
    """Ordered pairs of users whose latest positions are at most ``km`` apart."""
    return pairs_within_km(summary.select("user_id", "lat", "lon"), "user_id", "lat", "lon", km,
                           "user_left", "user_right")


def channel_members(flat: DataFrame) -> DataFrame:
    """Distinct (user, channel) subscriptions in the window."""
    return (flat.where((F.col("event_type") == "subscription") & F.col("user_id").isNotNull()
                       & F.col("subscription_channel").isNotNull())
                .select("user_id", F.col("subscription_channel").alias("channel")).distinct())


def contacts(flat: DataFrame) -> DataFrame:
    """Distinct (a, b) user pairs where a wrote to b directly, in both orders."""
    direct = (flat.where((F.col("event_type") == "message") & F.col("message_to").isNotNull()
                         & F.col("user_id").isNotNull())
                  .select(F.col("user_id").alias("a"), F.col("message_to").alias("b")))
    return direct.unionByName(direct.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct()


def friend_recommendations(flat: DataFrame, summary: DataFrame, km: float = FRIEND_KM,
                           processed: Column | None = None) -> DataFrame:
    """Users within ``km`` who share a channel and have never written to each other.

    Users are joined on place and channel together, so a crowded spot gives no pairs
    of users without a common channel.
    """
    members = channel_members(flat).join(summary.select("user_id", "lat", "lon"), "user_id")
    sharing = (pairs_within_km(members, "user_id", "lat", "lon", km, "user_left", "user_right", "channel")
               .select("user_left", "user_right").distinct())
    strangers = sharing.join(contacts(flat).withColumnRenamed("a", "user_left").withColumnRenamed("b", "user_right"),
                             ["user_left", "user_right"], "left_anti")
    stamp = processed if processed is not None else F.current_timestamp().cast("timestamp_ntz")
    left_info = summary.select(F.col("user_id").alias("user_left"), F.col("city_id").alias("zone_id"),
                               "local_time")
    return (strangers.join(left_info, "user_left", "left")
                     .select("user_left", "user_right", stamp.alias("processed_dttm"), "zone_id", "local_time"))


# --------------------------------------------------------------------------- jobs

class GeoInputs:
    """The window's events, flattened and placed in cities, with the city list."""

    def __init__(self, spark: SparkSession, events_path: str, cities_path: str,
                 as_of: str = AS_OF, depth: int = DEPTH):
        self.as_of = as_of
        self.cities = city_coordinates(spark.read.parquet(cities_path))
        self.places = city_places(self.cities)
        self.events = read_date_window(spark, events_path, as_of, depth)
        self.flat = lake_events(self.events)
        self.placed = event_city(self.events, self.places)

    def summary(self) -> DataFrame:
        return user_summary(self.placed, self.as_of)


def _inputs(spark: SparkSession, folder: str, as_of: str = AS_OF, depth: int = DEPTH) -> GeoInputs:
    f = folder.rstrip("/")
    return GeoInputs(spark, f"{f}/geo_events.parquet", f"{f}/geo_cities.parquet", as_of, depth)


def run_city_coordinates(spark: SparkSession, folder: str) -> DataFrame:
    """The city list with trimmed names and numeric coordinates."""
    return city_coordinates(read_table(spark, folder, "geo_cities"))


def run_city_timezones(spark: SparkSession, folder: str) -> DataFrame:
    """Every city's time zone: anchors their own, others the nearest anchor's."""
    return city_timezones(city_coordinates(read_table(spark, folder, "geo_cities")))


def run_event_city(spark: SparkSession, folder: str) -> DataFrame:
    """Located window events with actor, kind, time and nearest city."""
    return _inputs(spark, folder).placed.select(
        "event_type", "kind", "user_id", "event_time", "lat", "lon", "city_id", "distance_km")


def run_user_current_city(spark: SparkSession, folder: str) -> DataFrame:
    """Each user's current city: that of the latest located channel message."""
    return _inputs(spark, folder).summary().select("user_id", "city_id", "city")


def run_user_home_city(spark: SparkSession, folder: str) -> DataFrame:
    """Each user's home city: latest channel message at least 27 days old, else current."""
    return _inputs(spark, folder).summary().select(
        "user_id", F.col("home_city_id").alias("city_id"), F.col("home_city").alias("city"))


def run_user_travel_history(spark: SparkSession, folder: str) -> DataFrame:
    """Per user, the number of distinct cities posted from and their names by first visit."""
    return _inputs(spark, folder).summary().select("user_id", "travel_count", "travel_array")


def run_user_local_time(spark: SparkSession, folder: str) -> DataFrame:
    """Local wall-clock time of each user's latest channel message, with its zone."""
    return _inputs(spark, folder).summary().select("user_id", "timezone", "local_time")


def run_user_geo_mart(spark: SparkSession, folder: str) -> DataFrame:
    """The user geo job: build the user mart and overwrite its lake folder."""
    path = table_path(warehouse_root(spark, folder), "lake_marts", "user_geo_mart")
    return overwrite(user_geo_mart(_inputs(spark, folder).summary()), path)


def run_zone_activity_mart(spark: SparkSession, folder: str) -> DataFrame:
    """The zone job: build the zone mart and overwrite its lake folder."""
    path = table_path(warehouse_root(spark, folder), "lake_marts", "zone_activity_mart")
    return overwrite(zone_activity_mart(_inputs(spark, folder).placed), path)


def run_nearby_user_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Ordered pairs of users whose latest positions are within 1 km, with the distance."""
    return nearby_user_pairs(_inputs(spark, folder).summary())


def run_friend_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """The recommendation job: suggest friends and overwrite its lake folder."""
    g = _inputs(spark, folder)
    path = table_path(warehouse_root(spark, folder), "lake_marts", "friend_recommendations")
    summary = pinned(g.summary())
    return overwrite(friend_recommendations(g.flat, summary), path)


def build_geo_marts(spark: SparkSession, events_path: str, cities_path: str, out_root: str,
                    as_of: str = AS_OF, depth: int = DEPTH) -> DataFrame:
    """The daily lake run: user, zone and recommendation marts, written in that order.

    The placed events and the user summary are materialised once and shared
    by the three marts; the recommendations read the written user mart's
    positions through the same summary.  Returns one row per mart with its
    folder and row count.
    """
    g = GeoInputs(spark, events_path, cities_path, as_of, depth)
    placed = pinned(g.placed)
    summary = pinned(user_summary(placed, as_of))
    paths = {name: f"{out_root.rstrip('/')}/{name}/date={as_of}"
             for name in ("user_geo_mart", "zone_activity_mart", "friend_recommendations")}
    written = {"user_geo_mart": overwrite(user_geo_mart(summary), paths["user_geo_mart"]),
               "zone_activity_mart": overwrite(zone_activity_mart(placed), paths["zone_activity_mart"]),
               "friend_recommendations": overwrite(friend_recommendations(g.flat, summary),
                                                   paths["friend_recommendations"])}
    report = None
    for name, path in paths.items():
        part = written[name].agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("mart"), F.lit(path).alias("path"), "rows")
        report = part if report is None else report.unionByName(part)
    return report


def run_geo_daily_marts(spark: SparkSession, folder: str) -> DataFrame:
    """The daily lake run: write the user, zone and recommendation marts; report their rows."""
    f = folder.rstrip("/")
    return build_geo_marts(spark, f"{f}/geo_events.parquet", f"{f}/geo_cities.parquet",
                           table_path(warehouse_root(spark, folder), "lake", "marts"))
