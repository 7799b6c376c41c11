"""Customer segmentation by recency, frequency and monetary value (RFM).

Every user of the order store gets three scores 1..5 from equal-count tiles:
recency by days since the last closed order (users without one tie with the
stalest buyer), frequency by the number of closed orders and monetary value by
their summed cost.  All three measures come from one aggregation per user; the
tiles use the distributed exact ranking of :mod:`martforge.operators.ranking`.

Also here: the analysis-layer orders view with the status taken from the status
log, and the quality checks the order store is reviewed with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.operators.latest import latest_per_key
from martforge.operators.quality import (
    duplicate_rows, orphans, profile_columns, require_all_empty, rule_violations,
    tile_balance)
from martforge.operators.ranking import equal_count_tiles
from martforge.session import pinned, warehouse_root
from martforge.sources.tables import read_table, table_path
from martforge.sources.versions import overwrite

CLOSED_STATUS = 4
SINCE = "2021-01-01"
TILES = 5
METRICS = ("recency", "frequency", "monetary_value")
# Order statuses of the order store: open, cooking, delivering, closed, cancelled.
KNOWN_STATUSES = (1, 2, 3, 4, 5)
MONEY_COLUMNS = ("bonus_payment", "payment", "cost", "bonus_grant")


# --------------------------------------------------------------------------- transforms

def orders_current_status(orders: DataFrame, status_log: DataFrame) -> DataFrame:
    """Orders with ``status`` replaced by their latest status-log entry.

    The latest entry has the greatest ``dttm``; equal times go to the highest
    status.  Orders without log rows drop out; log rows without an order are
    ignored.  The reduction is an aggregation, so it is computed map-side.
    """
    latest = latest_per_key(status_log, ["order_id"], ["dttm", "status_id"], ["status_id"])
    return (orders.drop("status")
                  .join(latest, "order_id")
                  .select(*[F.col("status_id").cast("int").alias("status") if c == "status" else F.col(c)
                            for c in orders.columns]))


def orders_with_log_status(orders: DataFrame, status_log: DataFrame) -> DataFrame:
    """All orders, with ``status`` from the status log (NULL when an order has no entry)."""
    latest = latest_per_key(status_log, ["order_id"], ["dttm", "status_id"], ["status_id"])
    return (orders.drop("status").join(latest, "order_id", "left")
                  .withColumnRenamed("status_id", "status"))


def user_measures(orders: DataFrame, closed_status: int = CLOSED_STATUS, since: str = SINCE) -> DataFrame:
    """One row per user: date of the last closed order, closed-order count and spend.

    Closed orders have ``status = closed_status`` and ``order_ts >= since``.
    Users are all distinct ``user_id`` values, so the closed test sits inside
    the aggregates: one scan and one partially aggregated shuffle.
    """
    closed = (F.col("status") == F.lit(closed_status)) & (
        F.col("order_ts") >= F.lit(since).cast("timestamp_ntz"))
    return orders.groupBy("user_id").agg(
        F.max(F.when(closed, F.to_date("order_ts"))).alias("last_closed"),
        F.count_if(closed).alias("closed_orders"),
        F.coalesce(F.sum(F.when(closed, F.col("cost"))), F.lit(0)).alias("spend"))


def rfm_scores(orders: DataFrame, metrics: tuple[str, ...] = METRICS, *,
               closed_status: int = CLOSED_STATUS, since: str = SINCE, tiles: int = TILES) -> DataFrame:
    """``user_id`` and the requested scores among recency, frequency, monetary_value.

    Ties are broken by ascending ``user_id``; earlier tiles take the remainder.
    The per-user measures are checkpointed once so that the row count, the
    stalest date and each ranking read them instead of the order store.
    """
    measures = pinned(user_measures(orders, closed_status, since))
    stats = measures.agg(F.count(F.lit(1)).alias("n"), F.min("last_closed").alias("stalest")).first()
    total, stalest = stats["n"], stats["stalest"]
    # Users without a closed order take the largest gap: they tie with the stalest buyer.
    keyed = measures.withColumn(
        "__recency_key", F.coalesce(F.col("last_closed"), F.lit(stalest).cast("date")))
    orders_by = {
        "recency": [F.col("__recency_key").asc_nulls_first(), F.col("user_id").asc_nulls_first()],
        "frequency": [F.col("closed_orders").asc(), F.col("user_id").asc_nulls_first()],
        "monetary_value": [F.col("spend").asc(), F.col("user_id").asc_nulls_first()],
    }
    scored = keyed
    for metric in metrics:
        scored = equal_count_tiles(scored, orders_by[metric], tiles, metric, total=total)
    return scored.select(F.col("user_id").cast("long"), *[F.col(m).cast("int") for m in metrics])


def rfm_segments(orders: DataFrame, **kwargs) -> DataFrame:
    """The RFM mart: ``user_id, recency, frequency, monetary_value``."""
    return rfm_scores(orders, METRICS, **kwargs)


def rfm_tile_balance(segments: DataFrame) -> DataFrame:
    """Users per (metric, score) and whether each metric's tiles are equal-size."""
    return tile_balance(segments, list(METRICS)).select(
        "metric", F.col("score").cast("int"), F.col("users").cast("long"), "balanced")


def order_column_profile(orders: DataFrame) -> DataFrame:
    """Minimum, maximum, mean and NULL count of the time and money columns."""
    return profile_columns(orders, ["order_ts", *MONEY_COLUMNS], time_columns=("order_ts",))


def order_rule_violations(orders: DataFrame) -> DataFrame:
    """(order_id, rule) for each declared rule an order breaks."""
    rules = {
        "cost_sum": F.col("cost") == F.col("payment") + F.col("bonus_payment"),
        "non_negative": _all_true([F.col(c) >= 0 for c in MONEY_COLUMNS]),
        "status_known": F.col("status").isin(*KNOWN_STATUSES),
    }
    return rule_violations(orders, ["order_id"], rules, null_rule="not_null")


def _all_true(tests):
    """AND of tests with SQL three-valued logic (FALSE wins over NULL)."""
    out = tests[0]
    for t in tests[1:]:
        out = out & t
    return out


def status_log_duplicate_rows(status_log: DataFrame) -> DataFrame:
    """Status-log rows occurring more than once, with their number of copies."""
    return duplicate_rows(status_log, ["order_id", "status_id", "dttm"], "copies")


def status_log_orphans(orders: DataFrame, status_log: DataFrame) -> DataFrame:
    """Logged order ids missing from the order store, with their log row count."""
    return (orphans(status_log, orders, "order_id")
            .groupBy("order_id").agg(F.count(F.lit(1)).alias("log_rows")))


def check_segments(segments: DataFrame, tiles: int = TILES) -> None:
    """Reject a segments table with a score outside 1..tiles, a repeated user or unequal tiles."""
    out_of_range = F.lit(False)
    for m in METRICS:
        out_of_range = out_of_range | ~F.col(m).between(1, tiles) | F.col(m).isNull()
    require_all_empty({
        "RFM score outside 1..%d" % tiles: segments.where(out_of_range),
        "repeated user_id": segments.groupBy("user_id").count().where("count > 1"),
        "unequal RFM tiles": rfm_tile_balance(segments).where(~F.col("balanced")),
    })


# --------------------------------------------------------------------------- jobs

def _orders(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "shop_orders")


def _log(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "order_status_log")


def run_orders_current_status(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the analysis-layer orders view (``analysis_orders``) and return it."""
    view = orders_current_status(_orders(spark, folder), _log(spark, folder))
    view.createOrReplaceTempView("analysis_orders")
    return view


def run_rfm_recency(spark: SparkSession, folder: str) -> DataFrame:
    """Recency score 1..5 of every user of the order store."""
    return rfm_scores(_orders(spark, folder), ("recency",))


def run_rfm_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Frequency score 1..5 of every user of the order store."""
    return rfm_scores(_orders(spark, folder), ("frequency",))


def run_rfm_monetary(spark: SparkSession, folder: str) -> DataFrame:
    """Monetary score 1..5 of every user of the order store."""
    return rfm_scores(_orders(spark, folder), ("monetary_value",))


def publish_segments(spark: SparkSession, segments: DataFrame, root: str) -> DataFrame:
    """Check the segments and replace the ``mart.rfm_segments`` table under ``root`` with them."""
    path = table_path(root, "mart", "rfm_segments")
    staged = pinned(segments)
    check_segments(staged)
    return overwrite(staged, path)


def run_rfm_segments(spark: SparkSession, folder: str) -> DataFrame:
    """The RFM job: score every user, check the tiles, replace the segments table."""
    return publish_segments(spark, rfm_segments(_orders(spark, folder)), warehouse_root(spark, folder))


def run_rfm_segments_log_status(spark: SparkSession, folder: str) -> DataFrame:
    """The RFM job on orders whose status comes from the status log."""
    orders = orders_with_log_status(_orders(spark, folder), _log(spark, folder))
    return publish_segments(spark, rfm_segments(orders), warehouse_root(spark, folder))


def run_rfm_tile_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Users per RFM metric and score, and whether the tiles are equal-size."""
    return rfm_tile_balance(rfm_segments(_orders(spark, folder)))


def run_order_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Minimum, maximum, mean and NULL count of the order store's time and money columns."""
    return order_column_profile(_orders(spark, folder))


def run_order_rule_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Orders breaking the order store's declared rules, one row per rule broken."""
    return order_rule_violations(_orders(spark, folder))


def run_status_log_duplicate_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Status-log rows occurring more than once, with their copies."""
    return status_log_duplicate_rows(_log(spark, folder))


def run_status_log_orphans(spark: SparkSession, folder: str) -> DataFrame:
    """Logged order ids missing from the order store, with their log rows."""
    return status_log_orphans(_orders(spark, folder), _log(spark, folder))

