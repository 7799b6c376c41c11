"""Landed pages of the delivery API: from raw responses to typed staging rows.

A page is the body of one response: a JSON array of deliveries, or something else when the
API refused or the connection broke.  Unreadable pages are listed, so that they can be
fetched again.  Each run reads the pages after its bookmark, adds the orders it does not
know yet and saves the bookmark last, so a run that stops midway is caught up by the next.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.operators.latest import first_per_key
from martforge.plans.couriers import (
    DELIVERY_STAGE_SCHEMA, FEED_COLS, CourierWarehouse, save_offset, saved_offset)
from martforge.session import warehouse_root
from martforge.sources.tables import read_table, table_path
from martforge.sources.versions import extend

PAGES_SRC = "delivery_pages"
UNREADABLE_SCHEMA = "page_id bigint, page_offset bigint"
TIME_FORM = r"^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(\.\d{1,6})?$"


def _text(name: str) -> Column:
    """A field of the delivery if it is a string."""
    path = f"$.{name}"
    value = F.try_variant_get("delivery", path, "variant")
    return F.when(F.schema_of_variant(value) == "STRING", F.try_variant_get("delivery", path, "string"))


def _whole(name: str) -> Column:
    """A field of the delivery if it is a whole number that fits 32 bits."""
    path = f"$.{name}"
    value = F.try_variant_get("delivery", path, "variant")
    return F.when(F.schema_of_variant(value) == "BIGINT", F.try_variant_get("delivery", path, "int"))


def _time(name: str) -> Column:
    return F.when(_text(name).rlike(TIME_FORM), _text(name).try_cast("timestamp_ntz"))


def parsed_pages(pages: DataFrame) -> DataFrame:
    """Pages with their ``deliveries``: NULL unless the body is one complete JSON array."""
    # In brackets, whatever follows a complete array makes a second element or an error.
    whole = F.try_parse_json(F.concat(F.lit("["), F.col("body"), F.lit("]")))
    return (pages.withColumn("outer", F.try_variant_get(whole, "$", "array<variant>"))
            .withColumn("deliveries", F.when(F.size("outer") == 1, F.try_variant_get(
                F.get("outer", F.lit(0)), "$", "array<variant>")))
            .drop("outer"))


def page_deliveries(parsed: DataFrame) -> DataFrame:
    """One typed row per order: its first delivery in the first page that has it."""
    found = parsed.select("page_id", F.posexplode("deliveries").alias("place", "delivery"))
    typed = found.select("page_id", "place", *[
        (_time(c) if c.endswith("_ts") else _whole(c) if c in ("rate", "sum", "tip_sum") else _text(c)).alias(c)
        for c in FEED_COLS]).where("order_id IS NOT NULL")
    return first_per_key(typed, ["order_id"], ["page_id", "place"], [c for c in FEED_COLS if c != "order_id"])


def load_pages(spark: SparkSession, pages: DataFrame, root: str) -> DataFrame:
    """Stage the orders of the pages after the bookmark; return the staging table."""
    wh = CourierWarehouse(root)
    new = pages.where(F.col("page_id") > saved_offset(spark, wh, PAGES_SRC))
    last = new.agg(F.max("page_id")).first()[0]
    parsed = parsed_pages(new)
    unreadable = parsed.where("deliveries IS NULL").select("page_id", "page_offset")
    extend(spark, table_path(root, "stg", "delivery_pages_unreadable"), UNREADABLE_SCHEMA,
           lambda known: unreadable.join(known.select("page_id"), "page_id", "left_anti"))
    orders = page_deliveries(parsed).select(*FEED_COLS)
    staged = extend(spark, table_path(root, "stg", "delivery_pages"), DELIVERY_STAGE_SCHEMA,
                    lambda known: orders.join(known.select("order_id"), "order_id", "left_anti"))
    if last is not None:
        save_offset(spark, wh, PAGES_SRC, last)
    return staged


def run_delivery_pages_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the landed API pages into staging; return all staged orders."""
    return load_pages(spark, read_table(spark, folder, "delivery_pages"), warehouse_root(spark, folder))
