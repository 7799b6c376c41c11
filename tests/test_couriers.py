"""Courier staging, detail layer and ledger against SQL; restarts and replays change nothing."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from martforge.functions.money import tiered_payout
from martforge.functions.time import round_to_second
from martforge.plans import couriers
from martforge.plans.sql import reference_sql
from martforge.sources.feed import pages_from, read_feed
from martforge.sources.versions import read_current
from tests.conftest import assert_same

NAMES = ["stage_couriers", "courier_dimension", "stage_deliveries", "dds_orders", "dds_deliveries",
         "courier_order_payouts", "courier_ledger", "deliveries_unknown_courier"]


def _scratch(spark, prefix):
    base = os.path.dirname(spark.conf.get("spark.sql.warehouse.dir").removeprefix("file:"))
    return tempfile.mkdtemp(prefix=prefix, dir=base)


@pytest.mark.parametrize("name", NAMES)
def test_courier_query_matches_sql(spark, sf001, name):
    df = getattr(couriers, f"run_{name}")(spark, sf001)
    assert_same(df, sf001, reference_sql(name))


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_bookmark_is_last_page_start(spark, request, folder):
    path = request.getfixturevalue(folder)
    wh = couriers.CourierWarehouse(_scratch(spark, "bm-"))
    feed = read_feed(spark, f"{path}/delivery_feed.parquet", wh.feed_files)
    couriers.stage_deliveries(spark, feed, wh)
    m = spark.read.parquet(f"{path}/delivery_feed.parquet").count()
    assert couriers.saved_offset(spark, wh) == 50 * (m // 50)


def test_restart_midway_and_replay_give_the_same_staging(spark, odd):
    path = f"{odd}/delivery_feed.parquet"
    feed = read_feed(spark, path, _scratch(spark, "files-"))
    once = couriers.CourierWarehouse(_scratch(spark, "once-"))
    want = sorted(couriers.stage_deliveries(spark, feed, once).collect())
    twice = couriers.CourierWarehouse(_scratch(spark, "twice-"))
    # A first run that stopped after 1,000 rows, then two full runs.
    couriers.stage_deliveries(spark, feed.where(F.col("feed_offset") < 1000), twice)
    couriers.stage_deliveries(spark, feed, twice)
    got = sorted(couriers.stage_deliveries(spark, feed, twice).collect())
    assert got == want
    raw = spark.read.parquet(path)
    assert len(want) == raw.select("order_id").distinct().count()


def test_feed_offsets_follow_stored_order(spark, sf001):
    feed = read_feed(spark, f"{sf001}/delivery_feed.parquet", _scratch(spark, "files-"))
    offsets = [r.feed_offset for r in feed.select("feed_offset").collect()]
    assert sorted(offsets) == list(range(len(offsets)))
    _, last = pages_from(feed, 0, 50)
    assert last == 50 * (len(offsets) // 50)


def test_surrogate_keys_are_stable_on_reload(spark, sf001):
    first = {r.courier_id: r.id for r in couriers.run_courier_dimension(spark, sf001).collect()}
    again = {r.courier_id: r.id for r in couriers.run_courier_dimension(spark, sf001).collect()}
    assert first == again and len(set(first.values())) == len(first)


def test_payout_tiers(spark):
    df = spark.createDataFrame([(3000, 4.5), (1000, 3.0), (3000, 4.0), (1000, 5.0), (None, 5.0), (10, None)],
                               "s int, r double")
    got = [r.p for r in df.select(tiered_payout("s", "r").alias("p")).collect()]
    assert got == [Decimal("240.00"), Decimal("100.00"), Decimal("210.00"), Decimal("200.00"), None, None]


def test_ledger_worked_case(spark):
    # One courier and month; (sum, rating, tip) of (1000, 3, 0), (3000, 4, 40), (1000, 5, 60).
    t = dt.datetime(2022, 5, 1)
    orders = spark.createDataFrame([(1, "o1", t, "d1", 1000), (2, "o2", t, "d2", 3000), (3, "o3", t, "d3", 1000)],
                                   couriers.ORDER_DIM_SCHEMA)
    deliveries = spark.createDataFrame([(1, "d1", t, "c", "a", 3, 0), (2, "d2", t, "c", "a", 4, 40),
                                        (3, "d3", t, "c", "a", 5, 60)], couriers.DELIVERY_DIM_SCHEMA)
    names = spark.createDataFrame([(1, "c", "Name")], couriers.COURIER_DIM_SCHEMA)
    r = couriers.courier_ledger(orders, deliveries, names).first()
    assert r.courier_order_sum == Decimal("510.00") and r.order_processing_fee == Decimal("1250.00")
    assert r.rate_avg == Decimal("4.00") and r.courier_reward_sum == Decimal("605.00")
    assert r.courier_name == "Name" and r.orders_count == 3


def test_round_to_second_halves_up(spark):
    df = spark.createDataFrame([(dt.datetime(2022, 1, 1, 0, 0, 0, 500000),), (dt.datetime(2022, 1, 1, 0, 0, 0, 499999),)],
                               "t timestamp_ntz")
    got = [r[0] for r in df.select(round_to_second("t")).collect()]
    assert got == [dt.datetime(2022, 1, 1, 0, 0, 1), dt.datetime(2022, 1, 1)]


def test_incremental_ledger_equals_full_rebuild(spark, odd):
    feed = read_feed(spark, f"{odd}/delivery_feed.parquet", _scratch(spark, "files-"))
    names = spark.read.parquet(f"{odd}/couriers.parquet")
    root = _scratch(spark, "inc-")
    # A first run that saw the feed up to offset 1,500, then runs over the whole feed.
    couriers.courier_job_incremental(spark, names, feed.where(F.col("feed_offset") < 1500), root)
    first = {tuple(r[c] for c in couriers.LEDGER_KEY): r.id for r in
             read_current(spark, couriers.CourierWarehouse(root).ledger_by_month).collect()}
    couriers.courier_job_incremental(spark, names, feed, root)
    got = couriers.courier_job_incremental(spark, names, feed, root)
    full = couriers.courier_job(spark, names, feed, _scratch(spark, "full-"))
    cols = [c for c in couriers.LEDGER_COLS if c != "id"]
    assert sorted(tuple(r) for r in got.select(*cols).collect()) == sorted(tuple(r) for r in full.select(*cols).collect())
    ids = {tuple(r[c] for c in couriers.LEDGER_KEY): r.id for r in got.collect()}
    assert len(set(ids.values())) == len(ids)
    assert all(ids[k] == v for k, v in first.items())


def test_incremental_ledger_includes_orders_promoted_before_and_late_names(spark, sf0001):
    feed = read_feed(spark, f"{sf0001}/delivery_feed.parquet", _scratch(spark, "files-"))
    names = spark.read.parquet(f"{sf0001}/couriers.parquet")
    root = _scratch(spark, "late-")
    wh = couriers.CourierWarehouse(root)
    half = feed.count() // 2
    couriers.courier_job_incremental(spark, names.limit(1), feed.where(F.col("feed_offset") < half), root)
    # Another job promotes the other orders first, as would a run that stopped before the ledger.
    couriers.stage_deliveries(spark, feed, wh)
    couriers.load_detail_layer(spark, wh)
    got = couriers.courier_job_incremental(spark, names, feed, root)
    full = couriers.rebuild_ledger(spark, wh)
    cols = [c for c in couriers.LEDGER_COLS if c != "id"]
    assert sorted(map(str, got.select(*cols).collect())) == sorted(map(str, full.select(*cols).collect()))


def test_incremental_ledger_after_a_full_load_builds_every_month(spark, sf001):
    full = couriers.run_courier_ledger(spark, sf001)
    inc = couriers.run_courier_ledger_incremental(spark, sf001)
    cols = [c for c in couriers.LEDGER_COLS if c != "id"]
    assert sorted(tuple(r) for r in inc.select(*cols).collect()) == sorted(tuple(r) for r in full.select(*cols).collect())
