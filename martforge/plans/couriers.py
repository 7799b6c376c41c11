"""Couriers: API feeds through staging and detail layers to a monthly payout ledger.

The courier list and the delivery feed are landed in staging (only unseen ids
are added; the delivery feed resumes from a saved bookmark and re-reads the
last page), promoted to detail-layer tables with stable integer surrogate keys,
and summarised per courier and month: orders, sums, mean rating, the platform
fee, tiered per-order payouts, tips and the courier's reward.

Scale notes: every promotion is an anti-join on the business key; new rows are numbered
where they are, without a sort.  Loads that overlap leave the same tables as one after
the other; the ledger is one join on the delivery
key and one partially aggregated ``groupBy``, so a courier holding a large
share of deliveries is reduced on the mappers.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.functions.money import tiered_payout
from martforge.functions.time import round_to_second
from martforge.operators.keys import assign_surrogate_keys
from martforge.operators.latest import first_per_key
from martforge.operators.quality import orphans
from martforge.session import pinned, warehouse_root
from martforge.sources.feed import OFFSET_COL, PAGE_SIZE, pages_from, read_feed
from martforge.sources.tables import read_table, table_path
from martforge.sources.versions import append, extend, overwrite, overwrite_partitions, read_current

FEED_COLS = ["order_id", "order_ts", "delivery_id", "courier_id", "address", "delivery_ts", "rate", "sum",
             "tip_sum"]
DELIVERIES_SRC = "deliveries"
LEDGER_SRC = "courier_ledger"
FEE_SHARE = Decimal("0.25")
TIP_SHARE = Decimal("0.95")

COURIER_STAGE_SCHEMA = "id string, name string"
DELIVERY_STAGE_SCHEMA = ("order_id string, order_ts timestamp_ntz, delivery_id string, courier_id string, "
                         "address string, delivery_ts timestamp_ntz, rate int, sum int, tip_sum int")
BOOKMARK_SCHEMA = "src_name string, max_offset bigint, load_dttm timestamp_ntz"
COURIER_DIM_SCHEMA = "id bigint, courier_id string, name string"
ORDER_DIM_SCHEMA = "id bigint, order_id string, order_ts timestamp_ntz, delivery_id string, sum int"
DELIVERY_DIM_SCHEMA = ("id bigint, delivery_id string, delivery_ts timestamp_ntz, courier_id string, "
                       "address string, rate int, tip_sum int")
LEDGER_KEY = ["courier_id", "settlement_year", "settlement_month"]
LEDGER_COLS = ["id", "courier_id", "courier_name", "settlement_year", "settlement_month", "orders_count",
               "orders_total_sum", "rate_avg", "order_processing_fee", "courier_order_sum", "courier_tips_sum",
               "courier_reward_sum"]
LEDGER_SCHEMA = ("id bigint, courier_id string, courier_name string, settlement_year smallint, "
                 "settlement_month smallint, orders_count int, orders_total_sum decimal(14,2), rate_avg decimal(14,2), "
                 "order_processing_fee decimal(14,2), courier_order_sum decimal(14,2), courier_tips_sum decimal(14,2), "
                 "courier_reward_sum decimal(14,2)")
LEDGER_REQUIRED = ["courier_id", "settlement_year", "settlement_month", "orders_count", "orders_total_sum",
                   "rate_avg", "order_processing_fee", "courier_order_sum", "courier_tips_sum",
                   "courier_reward_sum"]


# --------------------------------------------------------------------------- transforms

def new_couriers(couriers: DataFrame, staged: DataFrame) -> DataFrame:
    """Couriers with a non-NULL id not yet staged, one row per id."""
    return (couriers.where(F.col("id").isNotNull()).dropDuplicates(["id"]).select("id", "name")
                    .join(staged.select("id"), "id", "left_anti"))


def new_deliveries(pages: DataFrame, staged: DataFrame) -> DataFrame:
    """Rows of unseen orders from ``pages``: the first row of each order id in feed order."""
    fresh = pages.join(staged.select("order_id"), "order_id", "left_anti")
    return first_per_key(fresh, ["order_id"], [OFFSET_COL], [c for c in FEED_COLS if c != "order_id"]).select(
        *FEED_COLS)


def order_rows(staged: DataFrame) -> DataFrame:
    """Detail-layer order attributes: order time rounded to the second."""
    return staged.select("order_id", round_to_second("order_ts").alias("order_ts"), "delivery_id", "sum")


def delivery_rows(staged: DataFrame) -> DataFrame:
    """One row per delivery id: the row of the earliest order time, then smallest order id."""
    picked = first_per_key(staged, ["delivery_id"], ["order_ts", "order_id"],
                           ["delivery_ts", "courier_id", "address", "rate", "tip_sum"])
    return picked.select("delivery_id", round_to_second("delivery_ts").alias("delivery_ts"), "courier_id",
                         "address", "rate", "tip_sum")


def promote(new_rows: DataFrame, existing: DataFrame, key: str, cols: list[str]) -> DataFrame | None:
    """New rows (by ``key``) with surrogate ids following the existing maximum; ``None`` if there are none."""
    unseen = new_rows.join(existing.select(key), key, "left_anti")
    numbered = assign_surrogate_keys(unseen, existing, "id")
    return None if numbered is None else numbered.select("id", *cols)


def courier_order_payouts(staged: DataFrame) -> DataFrame:
    """Per staged order: courier, rating, sum and the tiered payout."""
    return staged.select("order_id", "courier_id", "rate", "sum",
                         tiered_payout("sum", "rate").alias("payout"))


def _round_ratio(num: Column, den: Column, scale: int = 2) -> Column:
    """``num / den`` rounded half away from zero to ``scale`` places, exactly (num >= 0, den > 0)."""
    unit = 10 ** scale
    a = F.lit(2 * unit) * num.cast("long") + den.cast("long")
    b = F.lit(2) * den.cast("long")
    # a - a % b is a multiple of b, so the division is exact.
    q = ((a - a % b) / b).cast("long")
    return (q.cast("decimal(38,0)") / F.lit(unit)).cast("decimal(14,2)")


def ledger_rows(orders: DataFrame, deliveries: DataFrame, couriers: DataFrame) -> DataFrame:
    """Ledger rows (without ids) per courier and month of the orders given."""
    rows = (orders.join(deliveries.select("delivery_id", "courier_id", "rate", "tip_sum"), "delivery_id", "left")
                  .select("courier_id", F.year("order_ts").alias("y"), F.month("order_ts").alias("m"),
                          "sum", "rate", "tip_sum", tiered_payout("sum", "rate").alias("payout")))
    agg = rows.groupBy("courier_id", "y", "m").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.col("sum").cast("decimal(20,0)")).alias("total"),
        F.sum(F.col("rate").cast("long")).alias("rate_sum"),
        F.count("rate").alias("rate_n"),
        F.sum("payout").alias("payouts"),
        F.sum(F.col("tip_sum").cast("decimal(20,0)")).alias("tips"))
    names = couriers.select("courier_id", F.col("name").alias("courier_name")).dropDuplicates(["courier_id"])
    cents = "decimal(14,2)"
    return agg.join(names, "courier_id", "left").select(
        "courier_id", "courier_name",
        F.col("y").cast("smallint").alias("settlement_year"), F.col("m").cast("smallint").alias("settlement_month"),
        F.col("n").cast("int").alias("orders_count"),
        F.round("total", 2).cast(cents).alias("orders_total_sum"),
        F.when(F.col("rate_n") > 0, _round_ratio(F.col("rate_sum"), F.col("rate_n"))).alias("rate_avg"),
        F.round(F.col("total") * F.lit(FEE_SHARE), 2).cast(cents).alias("order_processing_fee"),
        F.round("payouts", 2).cast(cents).alias("courier_order_sum"),
        F.round("tips", 2).cast(cents).alias("courier_tips_sum"),
        F.round(F.col("payouts") + F.col("tips") * F.lit(TIP_SHARE), 2).cast(cents).alias("courier_reward_sum"))


def courier_ledger(orders: DataFrame, deliveries: DataFrame, couriers: DataFrame) -> DataFrame:
    """Monthly payouts per courier, computed exactly and rounded once to cents, with row ids."""
    numbered = assign_surrogate_keys(ledger_rows(orders, deliveries, couriers), None, "id")
    if numbered is None:
        return orders.sparkSession.createDataFrame([], LEDGER_SCHEMA)
    return numbered.select(*LEDGER_COLS)


def deliveries_unknown_courier(feed: DataFrame, couriers: DataFrame) -> DataFrame:
    """Courier ids of the feed missing from the courier list, with their delivery count."""
    return (orphans(feed, couriers, "courier_id", "id")
            .groupBy("courier_id").agg(F.count_distinct("delivery_id").alias("deliveries")))


# --------------------------------------------------------------------------- loads

class CourierWarehouse:
    """Paths of the staging, detail and mart tables under a root."""

    def __init__(self, root: str):
        self.stg_couriers = table_path(root, "stg", "couriers")
        self.stg_deliveries = table_path(root, "stg", "deliveries")
        self.feed_files = table_path(root, "stg", "delivery_feed_files")
        self.bookmarks = table_path(root, "stg", "srv_wf_settings")
        self.dm_couriers = table_path(root, "dds", "dm_couriers")
        self.dm_orders = table_path(root, "dds", "dm_orders")
        self.dm_deliveries = table_path(root, "dds", "dm_deliveries")
        self.ledger = table_path(root, "cdm", "dm_courier_ledger")
        self.ledger_rejects = table_path(root, "cdm", "dm_courier_ledger_rejects")
        self.ledger_by_month = table_path(root, "cdm", "dm_courier_ledger_by_month")


def stage_couriers(spark: SparkSession, couriers: DataFrame, wh: CourierWarehouse) -> DataFrame:
    """Append unseen courier ids to staging; return the staging table."""
    return extend(spark, wh.stg_couriers, COURIER_STAGE_SCHEMA, lambda staged: new_couriers(couriers, staged))


def saved_offset(spark: SparkSession, wh: CourierWarehouse, src: str = DELIVERIES_SRC) -> int:
    """The highest saved offset of ``src``, or 0."""
    marks = read_current(spark, wh.bookmarks, BOOKMARK_SCHEMA)
    return marks.where(F.col("src_name") == src).agg(F.max("max_offset")).first()[0] or 0


def save_offset(spark: SparkSession, wh: CourierWarehouse, src: str, offset: int) -> None:
    """Append ``offset`` to the bookmarks of ``src``."""
    append(spark.range(1).select(
        F.lit(src).alias("src_name"), F.lit(offset).cast("long").alias("max_offset"),
        F.current_timestamp().cast("timestamp_ntz").alias("load_dttm")), wh.bookmarks)


def stage_deliveries(spark: SparkSession, feed: DataFrame, wh: CourierWarehouse,
                     page_size: int = PAGE_SIZE) -> DataFrame:
    """Load the feed from the bookmark into staging, then save the new bookmark.

    The bookmark is appended only after the rows are written, so a run that
    stops midway resumes from the old bookmark and skips what it already staged.
    """
    start = saved_offset(spark, wh)
    pages, last_page = pages_from(feed, start, page_size)
    staged = extend(spark, wh.stg_deliveries, DELIVERY_STAGE_SCHEMA, lambda known: new_deliveries(pages, known))
    save_offset(spark, wh, DELIVERIES_SRC, last_page)
    return staged


def _promote_into(spark: SparkSession, rows: DataFrame, path: str, schema: str, key: str,
                  cols: list[str]) -> DataFrame:
    return extend(spark, path, schema, lambda existing: promote(rows, existing, key, cols))


def load_detail_layer(spark: SparkSession, wh: CourierWarehouse) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Promote staged couriers, orders and deliveries to the detail layer."""
    couriers = read_current(spark, wh.stg_couriers, COURIER_STAGE_SCHEMA).withColumnRenamed("id", "courier_id")
    staged = read_current(spark, wh.stg_deliveries, DELIVERY_STAGE_SCHEMA)
    dm_couriers = _promote_into(spark, couriers, wh.dm_couriers, COURIER_DIM_SCHEMA, "courier_id",
                                ["courier_id", "name"])
    dm_orders = _promote_into(spark, order_rows(staged), wh.dm_orders, ORDER_DIM_SCHEMA, "order_id",
                              ["order_id", "order_ts", "delivery_id", "sum"])
    dm_deliveries = _promote_into(spark, delivery_rows(staged), wh.dm_deliveries, DELIVERY_DIM_SCHEMA,
                                  "delivery_id", ["delivery_id", "delivery_ts", "courier_id", "address", "rate",
                                                  "tip_sum"])
    return dm_couriers, dm_orders, dm_deliveries


def rebuild_ledger(spark: SparkSession, wh: CourierWarehouse) -> DataFrame:
    """Rebuild the ledger in full; rows missing a required value go to a reject table."""
    dm_couriers = read_current(spark, wh.dm_couriers, COURIER_DIM_SCHEMA)
    dm_orders = read_current(spark, wh.dm_orders, ORDER_DIM_SCHEMA)
    dm_deliveries = read_current(spark, wh.dm_deliveries, DELIVERY_DIM_SCHEMA)
    ledger = pinned(courier_ledger(dm_orders, dm_deliveries, dm_couriers))
    overwrite(ledger.where(~_complete()), wh.ledger_rejects)
    return overwrite(ledger.where(_complete()), wh.ledger)


def _complete() -> Column:
    """Whether a ledger row has all its required values."""
    complete = F.lit(True)
    for c in LEDGER_REQUIRED:
        complete = complete & F.col(c).isNotNull()
    return complete


def refresh_ledger_months(spark: SparkSession, wh: CourierWarehouse, touched: DataFrame) -> DataFrame:
    """Recompute the ledger rows of the months ``touched`` orders fall in; other months stay.

    Months with a nameless courier who is listed by now are recomputed too.
    Rows missing a required value stay out.  The months (a handful of rows) are broadcast to select their orders;
    existing rows keep their ids and new (courier, month) rows get ids after
    the maximum.  Only the partitions of those months are replaced.
    """
    existing = read_current(spark, wh.ledger_by_month, LEDGER_SCHEMA)
    couriers = read_current(spark, wh.dm_couriers, COURIER_DIM_SCHEMA)
    named = (existing.where(F.col("courier_name").isNull())
                     .join(couriers.where(F.col("name").isNotNull()), "courier_id", "left_semi")
                     .select(F.col("settlement_year").cast("int").alias("__y"),
                             F.col("settlement_month").cast("int").alias("__m")))
    months = (touched.select(F.year("order_ts").alias("__y"), F.month("order_ts").alias("__m"))
                     .unionByName(named).distinct())
    orders = read_current(spark, wh.dm_orders, ORDER_DIM_SCHEMA)
    in_months = orders.join(F.broadcast(months), (F.year("order_ts") == F.col("__y"))
                            & (F.month("order_ts") == F.col("__m")), "left_semi")
    rows = ledger_rows(in_months, read_current(spark, wh.dm_deliveries, DELIVERY_DIM_SCHEMA),
                       couriers).where(_complete())
    # Keys are never NULL here: such rows are incomplete.
    with_old_ids = rows.join(existing.select(*LEDGER_KEY, "id"), LEDGER_KEY, "left")
    kept = with_old_ids.where(F.col("id").isNotNull())
    fresh = assign_surrogate_keys(with_old_ids.where(F.col("id").isNull()).drop("id"), existing, "id")
    refreshed = (kept if fresh is None else kept.unionByName(fresh)).select(*LEDGER_COLS)
    overwrite_partitions(refreshed, wh.ledger_by_month, ["settlement_year", "settlement_month"])
    return read_current(spark, wh.ledger_by_month, LEDGER_SCHEMA).select(*LEDGER_COLS)


def courier_job_incremental(spark: SparkSession, couriers: DataFrame, feed: DataFrame, root: str) -> DataFrame:
    """The courier job refreshing only the ledger months that newly promoted orders touch.

    Order ids grow with every promotion, so the new orders are those above the
    last id the ledger includes.  That id is saved once the ledger is written:
    a run that stops earlier, or orders promoted by another job, are caught up.
    """
    wh = CourierWarehouse(root)
    stage_couriers(spark, couriers, wh)
    stage_deliveries(spark, feed, wh)
    _, dm_orders, _ = load_detail_layer(spark, wh)
    included = saved_offset(spark, wh, LEDGER_SRC)
    last = dm_orders.agg(F.max("id")).first()[0] or 0
    ledger = refresh_ledger_months(spark, wh, dm_orders.where(F.col("id") > F.lit(included)))
    save_offset(spark, wh, LEDGER_SRC, last)
    return ledger


def courier_job(spark: SparkSession, couriers: DataFrame, feed: DataFrame, root: str) -> DataFrame:
    """The courier job: stage both feeds, promote to the detail layer, rebuild the ledger."""
    wh = CourierWarehouse(root)
    stage_couriers(spark, couriers, wh)
    stage_deliveries(spark, feed, wh)
    load_detail_layer(spark, wh)
    return rebuild_ledger(spark, wh)


# --------------------------------------------------------------------------- query entry points

def _wh(spark: SparkSession, folder: str) -> CourierWarehouse:
    return CourierWarehouse(warehouse_root(spark, folder))


def _feed(spark: SparkSession, folder: str) -> DataFrame:
    """The rows of the landed feed from the saved bookmark on."""
    wh = _wh(spark, folder)
    return read_feed(spark, f"{folder.rstrip('/')}/delivery_feed.parquet", wh.feed_files, saved_offset(spark, wh))


def run_stage_couriers(spark: SparkSession, folder: str) -> DataFrame:
    """Land the courier list in staging, adding only ids not staged yet; return staging."""
    return stage_couriers(spark, read_table(spark, folder, "couriers"), _wh(spark, folder))


def run_stage_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Load the delivery feed from the saved bookmark into staging; return staging."""
    return stage_deliveries(spark, _feed(spark, folder), _wh(spark, folder))


def run_delivery_bookmark(spark: SparkSession, folder: str) -> DataFrame:
    """Load the delivery feed, then return the latest saved bookmark of the deliveries source."""
    wh = _wh(spark, folder)
    stage_deliveries(spark, _feed(spark, folder), wh)
    marks = read_current(spark, wh.bookmarks, BOOKMARK_SCHEMA)
    return (marks.where(F.col("src_name") == DELIVERIES_SRC)
                 .groupBy("src_name").agg(F.max_by(F.struct("max_offset", "load_dttm"), "load_dttm").alias("b"))
                 .select("src_name", "b.max_offset", "b.load_dttm"))


def _detail(spark: SparkSession, folder: str):
    wh = _wh(spark, folder)
    stage_couriers(spark, read_table(spark, folder, "couriers"), wh)
    stage_deliveries(spark, _feed(spark, folder), wh)
    return load_detail_layer(spark, wh)


def run_courier_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Stage couriers and deliveries, promote them; return the detail-layer couriers."""
    return _detail(spark, folder)[0]


def run_dds_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Stage and promote; return the detail-layer orders with surrogate keys."""
    return _detail(spark, folder)[1]


def run_dds_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Stage and promote; return the detail-layer deliveries with surrogate keys."""
    return _detail(spark, folder)[2]


def run_courier_order_payouts(spark: SparkSession, folder: str) -> DataFrame:
    """Per staged order: courier, rating, sum and the tiered payout."""
    return courier_order_payouts(stage_deliveries(spark, _feed(spark, folder), _wh(spark, folder)))


def run_courier_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """The courier job: stage, promote, rebuild the monthly ledger in full; return it."""
    return courier_job(spark, read_table(spark, folder, "couriers"), _feed(spark, folder),
                       warehouse_root(spark, folder))


def run_courier_ledger_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """The courier job refreshing only the ledger months new orders touch; return the ledger."""
    return courier_job_incremental(spark, read_table(spark, folder, "couriers"), _feed(spark, folder),
                                   warehouse_root(spark, folder))


def run_deliveries_unknown_courier(spark: SparkSession, folder: str) -> DataFrame:
    """Courier ids of the delivery feed missing from the courier list, with delivery counts."""
    return deliveries_unknown_courier(read_table(spark, folder, "delivery_feed"),
                                      read_table(spark, folder, "couriers"))
