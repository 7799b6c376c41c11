"""RFM segments and the order-store checks against SQL and by construction."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from martforge.operators.ranking import equal_count_tiles, tile_of_rank
from martforge.plans import rfm
from martforge.plans.sql import reference_sql
from tests.conftest import assert_same


def test_segments_match_sql(spark, sf001):
    df = rfm.run_rfm_segments(spark, sf001)
    assert_same(df, sf001, reference_sql("rfm_segments"))


@pytest.mark.parametrize("folder_fixture", ["sf001", "odd"])
def test_scores_do_not_depend_on_the_number_of_ranges(spark, request, folder_fixture, monkeypatch):
    folder = request.getfixturevalue(folder_fixture)
    orders = spark.read.parquet(f"{folder}/shop_orders.parquet")
    few = rfm.rfm_segments(orders).collect()
    monkeypatch.setattr("martforge.operators.ranking.ROWS_PER_RANGE", 20)
    many = rfm.rfm_segments(orders).collect()
    assert sorted(few) == sorted(many)


def test_tiles_of_seven_rows(spark):
    df = spark.range(1, 8).withColumnRenamed("id", "k")
    got = [r.t for r in equal_count_tiles(df, ["k"], 5, "t").orderBy("k").collect()]
    assert got == [1, 1, 2, 2, 3, 4, 5]
    spread = equal_count_tiles(df, ["k"], 5, "t", rows_per_range=2)
    assert [r.t for r in spread.orderBy("k").collect()] == [1, 1, 2, 2, 3, 4, 5]


def test_tile_formula_matches_ntile(spark):
    for n in [1, 4, 5, 6, 13, 100]:
        df = spark.range(1, n + 1)
        want = [r.t for r in df.select(F.ntile(5).over(
            __import__("pyspark.sql", fromlist=["Window"]).Window.orderBy("id")).alias("t")).collect()]
        got = [r.t for r in df.select(tile_of_rank(F.col("id"), n, 5).alias("t")).orderBy("id").collect()]
        assert got == want


def test_recency_without_closed_order_ties_with_stalest(spark):
    # Users 1-4 last ordered 30, 20, 10 and 5 days before 2022-06-01; user 5 never did.
    base = dt.datetime(2022, 6, 1)
    rows = [(i, base - dt.timedelta(days=d), i, Decimal("1"), Decimal("1"), Decimal("2"), Decimal("0"), 4)
            for i, d in [(1, 30), (2, 20), (3, 10), (4, 5)]]
    rows.append((5, base - dt.timedelta(days=3), 5, Decimal("1"), Decimal("1"), Decimal("2"), Decimal("0"), 5))
    orders = spark.createDataFrame(rows, "order_id long, order_ts timestamp_ntz, user_id long, "
                                   "bonus_payment decimal(19,5), payment decimal(19,5), cost decimal(19,5), "
                                   "bonus_grant decimal(19,5), status int")
    got = {r.user_id: r.recency for r in rfm.rfm_scores(orders, ("recency",)).collect()}
    assert got == {1: 1, 5: 2, 2: 3, 3: 4, 4: 5}


def test_segments_are_checked(spark):
    bad = spark.createDataFrame([(1, 1, 1, 6)], "user_id long, recency int, frequency int, monetary_value int")
    with pytest.raises(Exception):
        rfm.check_segments(bad)


ORDER_QUERIES = ["rfm_recency", "rfm_frequency", "rfm_monetary", "rfm_tile_balance", "orders_current_status",
                 "rfm_segments_log_status", "order_column_profile", "order_rule_violations",
                 "status_log_duplicate_rows", "status_log_orphans"]


def test_running_the_segments_job_twice_gives_the_same_table(spark, sf0001):
    first = sorted(tuple(r) for r in rfm.run_rfm_segments(spark, sf0001).collect())
    again = sorted(tuple(r) for r in rfm.run_rfm_segments(spark, sf0001).collect())
    assert first == again and len(first) > 0
