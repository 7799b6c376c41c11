"""Sales: daily staging of an order-log export, a star schema and weekly retention.

Each business day's export is staged (repeated export rows removed, the row
id dropped, a missing status supplied), new cities, items and customers are
appended to their dimensions (later days never change a member), the day's sales land
in the fact table with refunds negated, and the retention mart for the week
ending that day is rebuilt.  Every write replaces exactly what it derives from
its inputs (a day's partition, or the whole mart), so replaying a day, or the
whole history in order, leaves the same tables.

A member is the set of rows of the earliest business day its key appears on.  The
dimension tables store that day, so loading days in any order, or the whole history at
once, gives the same members.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.operators.joins import anti_join
from martforge.session import warehouse_root
from martforge.sources.tables import read_table, table_path
from martforge.sources.versions import (
    extend, overwrite, overwrite_partitions, partitions_of, read_current, replace_partition, revise)

DEFAULT_DS = "2022-05-31"
DEFAULT_STATUS = "shipped"
REFUNDED = "refunded"
CATCH_UP_DAYS = 8
STAGED_COLS = ["date_time", "city_id", "city_name", "customer_id", "first_name", "last_name",
               "item_id", "item_name", "quantity", "payment_amount", "status"]
FACT_COLS = ["date_id", "sale_date", "item_id", "customer_id", "city_id", "quantity",
             "payment_amount", "status"]
STAGING_SCHEMA = ("date_time timestamp_ntz, city_id int, city_name string, customer_id bigint, "
                  "first_name string, last_name string, item_id int, item_name string, quantity int, "
                  "payment_amount decimal(14,2), status string, business_date date")
FACT_SCHEMA = ("date_id int, item_id int, customer_id bigint, city_id int, quantity int, "
               "payment_amount decimal(14,2), status string, sale_date date")
CITY_SCHEMA = "city_id int, city_name string, business_date date"
ITEM_SCHEMA = "item_id int, item_name string, business_date date"
CUSTOMER_SCHEMA = "customer_id bigint, first_name string, last_name string, city_id int, business_date date"


# --------------------------------------------------------------------------- staging

def with_status(log: DataFrame, default: str = DEFAULT_STATUS) -> DataFrame:
    """Supply ``status``: add the column when an older export lacks it, fill NULLs."""
    if "status" not in log.columns:
        log = log.withColumn("status", F.lit(None).cast("string"))
    return log.withColumn("status", F.coalesce(F.col("status"), F.lit(default)))


def staged_sales(log: DataFrame) -> DataFrame:
    """Export rows once per export id, without the id, with status and business date."""
    return (with_status(log.dropDuplicates(["id"]))
            .select(*STAGED_COLS, F.to_date("date_time").alias("business_date")))


def day_filter(ds: str) -> Column:
    """Rows whose ``date_time`` falls on ``ds``, as a range the scan can push down."""
    lo = F.lit(ds).cast("timestamp_ntz")
    return (F.col("date_time") >= lo) & (F.col("date_time") < F.lit(ds).cast("date").cast("timestamp_ntz")
                                          + F.expr("INTERVAL 1 DAY"))


def stage_sales_increment(log: DataFrame, ds: str = DEFAULT_DS) -> DataFrame:
    """The staged rows of business day ``ds``."""
    return staged_sales(log.where(day_filter(ds)))


# --------------------------------------------------------------------------- dimensions

def _first_day_rows(rows: DataFrame, key: str) -> DataFrame:
    """Rows of ``rows`` on the earliest ``business_date`` of their ``key``."""
    first = rows.groupBy(key).agg(F.min("business_date").alias("__first"))
    return rows.join(first, [key]).where(F.col("business_date") == F.col("__first")).drop("__first")


def city_members(staged: DataFrame) -> DataFrame:
    """Each city's names on its first business day, with that day."""
    pairs = staged.where(F.col("city_id").isNotNull()).select("city_id", "city_name", "business_date").distinct()
    return _first_day_rows(pairs, "city_id")


def item_members(staged: DataFrame) -> DataFrame:
    """Each item's names on its first business day, with that day; later names are ignored."""
    pairs = staged.where(F.col("item_id").isNotNull()).select("item_id", "item_name", "business_date").distinct()
    return _first_day_rows(pairs, "item_id")


def customer_members(staged: DataFrame) -> DataFrame:
    """Each customer's names on their first business day, with that day and its greatest city id."""
    daily = (staged.where(F.col("customer_id").isNotNull())
                   .groupBy("customer_id", "first_name", "last_name", "business_date")
                   .agg(F.max("city_id").alias("city_id")))
    return _first_day_rows(daily, "customer_id")


def load_members(spark: SparkSession, path: str, schema: str, key: str, members: DataFrame) -> DataFrame:
    """Add the ``members`` that the dimension table lacks; return the table.

    A known member changes only if ``members`` has it on an earlier business day than any
    load before.
    """
    def earlier(known: DataFrame) -> DataFrame:
        days = known.select(key, F.col("business_date").alias("__known")).distinct()
        return members.join(days, key).where(F.col("business_date") < F.col("__known")).drop("__known")

    table = extend(spark, path, schema, lambda known: anti_join(members, known, key).select(*known.columns))
    if earlier(table).isEmpty():
        return table
    return revise(spark, path, schema, lambda known: known.join(earlier(known), key, "left_anti")
                  .unionByName(earlier(known)))


# --------------------------------------------------------------------------- calendar and fact

def date_key(date: str | Column) -> Column:
    """Integer calendar key of a date: yyyymmdd."""
    d = F.col(date) if isinstance(date, str) else date
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def calendar_dimension(log: DataFrame) -> DataFrame:
    """One row per day from the first to the last business date, with ISO week."""
    span = log.agg(F.min(F.to_date("date_time")).alias("lo"), F.max(F.to_date("date_time")).alias("hi"))
    days = span.select(F.explode(F.sequence("lo", "hi")).alias("date_actual"))
    return days.select(date_key("date_actual").alias("date_id"), "date_actual",
                       F.weekofyear("date_actual").alias("week_of_year"),
                       F.year("date_actual").alias("year"), F.month("date_actual").alias("month"))


def daily_sales_fact(staged: DataFrame) -> DataFrame:
    """One fact row per staged sale; refunds carry a negative amount, quantities stay positive."""
    amount = F.when(F.col("status") == REFUNDED, -F.col("payment_amount")).otherwise(F.col("payment_amount"))
    return staged.select(date_key("business_date").alias("date_id"), F.col("business_date").alias("sale_date"),
                         "item_id", "customer_id", "city_id", "quantity",
                         amount.cast("decimal(14,2)").alias("payment_amount"), "status")


# --------------------------------------------------------------------------- retention

def customer_retention(facts: DataFrame, as_of: str = DEFAULT_DS) -> DataFrame:
    """Weekly retention per item for the seven days ending at ``as_of``.

    Sales are grouped per (item, customer, status, period); the period is the
    ISO week of the sale inside the window and NULL outside it, so older sales
    form a NULL period of their own.  Groups with one sale are new customers,
    with more are returning; refunded groups and their rows are counted too.
    """
    end = F.lit(as_of).cast("date")
    period = F.when(F.col("sale_date").between(F.date_sub(end, 6), end), F.weekofyear("sale_date"))
    groups = (facts.groupBy("item_id", "customer_id", "status", period.alias("period_id"))
                   .agg(F.count(F.lit(1)).alias("n"), F.sum("payment_amount").alias("amount")))
    one, many = F.col("n") == 1, F.col("n") > 1
    refunded = F.col("status") == REFUNDED

    def whole(c: Column) -> Column:
        return F.round(c, 0).cast("bigint")

    return groups.groupBy("period_id", "item_id").agg(
        F.sum(F.when(one, 1)).cast("int").alias("new_customers_count"),
        F.count_if(many).cast("int").alias("returning_customers_count"),
        F.count_if(refunded).cast("int").alias("refunded_customer_count"),
        whole(F.sum(F.when(one, F.col("amount")))).alias("new_customers_revenue"),
        whole(F.coalesce(F.sum(F.when(many, F.col("amount"))), F.lit(0))).alias("returning_customers_revenue"),
        F.coalesce(F.sum(F.when(refunded, F.col("n"))), F.lit(0)).cast("int").alias("customers_refunded"),
    ).select("new_customers_count", "returning_customers_count", "refunded_customer_count",
             F.lit("weekly").alias("period_name"), F.col("period_id").cast("int"), "item_id",
             "new_customers_revenue", "returning_customers_revenue", "customers_refunded")


# --------------------------------------------------------------------------- warehouse job

class SalesWarehouse:
    """Paths of the staging, dimension, fact and mart tables under a root."""

    def __init__(self, root: str):
        self.staging = table_path(root, "staging", "user_order_log")
        self.cities = table_path(root, "mart", "d_city")
        self.items = table_path(root, "mart", "d_item")
        self.customers = table_path(root, "mart", "d_customer")
        self.calendar = table_path(root, "mart", "d_calendar")
        self.facts = table_path(root, "mart", "f_sales")
        self.retention = table_path(root, "mart", "f_customer_retention")


def load_day(spark: SparkSession, log: DataFrame, wh: SalesWarehouse, ds: str) -> None:
    """Stage day ``ds``, add its new dimension members and replace its fact partition."""
    replace_partition(stage_sales_increment(log, ds), wh.staging, "business_date", ds)
    day = read_current(spark, wh.staging, STAGING_SCHEMA).where(
        F.col("business_date") == F.lit(ds).cast("date"))
    load_members(spark, wh.cities, CITY_SCHEMA, "city_id", city_members(day))
    load_members(spark, wh.items, ITEM_SCHEMA, "item_id", item_members(day))
    load_members(spark, wh.customers, CUSTOMER_SCHEMA, "customer_id", customer_members(day))
    replace_partition(daily_sales_fact(day), wh.facts, "sale_date", ds)


def publish_mart(df: DataFrame, path: str, view: str) -> DataFrame:
    """Replace the mart at ``path`` with ``df`` in one step; also show it as the temp view ``view``."""
    published = overwrite(df, path)
    published.createOrReplaceTempView(view)
    return published


def sales_daily_load(spark: SparkSession, log: DataFrame, root: str, ds: str,
                     catch_up_days: int = CATCH_UP_DAYS) -> DataFrame:
    """The scheduled job for ``ds``: catch up missed days, load ``ds``, refresh retention.

    Days from ``catch_up_days`` before ``ds`` up to the day before that have no
    facts yet are loaded first, in date order.  Returns the fact rows of ``ds``.
    """
    wh = SalesWarehouse(root)
    day = dt.date.fromisoformat(ds)
    # The facts are the last table that a day's load writes.
    loaded = partitions_of(spark, wh.facts)
    for back in range(catch_up_days, 0, -1):
        missed = (day - dt.timedelta(days=back)).isoformat()
        if f"sale_date={missed}" not in loaded:
            load_day(spark, log, wh, missed)
    load_day(spark, log, wh, ds)
    facts = read_current(spark, wh.facts, FACT_SCHEMA)
    publish_mart(customer_retention(facts, ds), wh.retention, "f_customer_retention")
    return facts.where(F.col("sale_date") == F.lit(ds).cast("date")).select(*FACT_COLS)


# --------------------------------------------------------------------------- query entry points

def _log(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "user_order_log")


def run_stage_sales_increment(spark: SparkSession, folder: str) -> DataFrame:
    """Stage the default business day and return the staged partition."""
    wh = SalesWarehouse(warehouse_root(spark, folder))
    replace_partition(stage_sales_increment(_log(spark, folder), DEFAULT_DS), wh.staging, "business_date", DEFAULT_DS)
    return (read_current(spark, wh.staging, STAGING_SCHEMA)
            .where(F.col("business_date") == F.lit(DEFAULT_DS).cast("date")).select(*STAGED_COLS))


def _load_dimension(spark: SparkSession, folder: str, path: str, schema: str, key: str,
                    members: Callable[[DataFrame], DataFrame]) -> DataFrame:
    return load_members(spark, path, schema, key, members(staged_sales(_log(spark, folder)))).drop("business_date")


def run_city_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Add the cities of all business days that the city table lacks; return the table."""
    wh = SalesWarehouse(warehouse_root(spark, folder))
    return _load_dimension(spark, folder, wh.cities, CITY_SCHEMA, "city_id", city_members)


def run_item_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Add the items of all business days that the item table lacks; return the table."""
    wh = SalesWarehouse(warehouse_root(spark, folder))
    return _load_dimension(spark, folder, wh.items, ITEM_SCHEMA, "item_id", item_members)


def run_customer_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Add the customers of all business days that the customer table lacks; return the table."""
    wh = SalesWarehouse(warehouse_root(spark, folder))
    return _load_dimension(spark, folder, wh.customers, CUSTOMER_SCHEMA, "customer_id", customer_members)


def run_calendar_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Write the calendar of the whole sales period and return it."""
    wh = SalesWarehouse(warehouse_root(spark, folder))
    return overwrite(calendar_dimension(_log(spark, folder)), wh.calendar)


def run_daily_sales_fact(spark: SparkSession, folder: str) -> DataFrame:
    """Load every business date of the export into the fact, replacing those dates' partitions."""
    wh = SalesWarehouse(warehouse_root(spark, folder))
    overwrite_partitions(daily_sales_fact(staged_sales(_log(spark, folder))), wh.facts, ["sale_date"])
    return read_current(spark, wh.facts, FACT_SCHEMA).select(*FACT_COLS)


def run_customer_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the retention mart for the week ending at the default date, as a new version."""
    wh = SalesWarehouse(warehouse_root(spark, folder))
    mart = customer_retention(daily_sales_fact(staged_sales(_log(spark, folder))), DEFAULT_DS)
    return publish_mart(mart, wh.retention, "f_customer_retention")


def run_sales_daily_load(spark: SparkSession, folder: str) -> DataFrame:
    """The scheduled sales job for the default business day; return that day's facts."""
    return sales_daily_load(spark, _log(spark, folder), warehouse_root(spark, folder), DEFAULT_DS)
