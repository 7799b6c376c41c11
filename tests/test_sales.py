"""Sales star schema and retention against SQL; day-by-day loads equal set-based ones."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from martforge.plans import sales
from martforge.plans.sql import reference_sql
from martforge.session import warehouse_root
from martforge.sources.versions import read_current
from tests.conftest import assert_same

NAMES = ["stage_sales_increment", "city_dimension", "item_dimension", "customer_dimension",
         "calendar_dimension", "daily_sales_fact", "customer_retention"]


@pytest.mark.parametrize("name", NAMES)
def test_sales_query_matches_sql(spark, sf001, name):
    df = getattr(sales, f"run_{name}")(spark, sf001)
    assert_same(df, sf001, reference_sql(name))


@pytest.mark.parametrize("name", ["customer_dimension", "customer_retention", "daily_sales_fact"])
def test_sales_query_matches_sql_on_odd_rows(spark, odd, name):
    df = getattr(sales, f"run_{name}")(spark, odd)
    assert_same(df, odd, reference_sql(name))


def test_daily_loads_in_order_and_twice_equal_set_based(spark, sf0001):
    full = spark.read.parquet(f"{sf0001}/user_order_log.parquet")
    # Ten consecutive days of the export keep the replay quick; the comparison
    # is against the set-based dimensions over exactly those rows.
    log = full.where(F.to_date("date_time").between(F.lit("2022-05-10").cast("date"),
                                                    F.lit("2022-05-19").cast("date")))
    root = tempfile.mkdtemp(prefix="sales-", dir=os.path.dirname(spark.conf.get("spark.sql.warehouse.dir")
                                                                  .removeprefix("file:")))
    days = sorted({r[0] for r in log.select(F.to_date("date_time")).distinct().collect()})
    wh = sales.SalesWarehouse(root)
    for d in days:
        sales.load_day(spark, log, wh, d.isoformat())
    sales.load_day(spark, log, wh, days[len(days) // 2].isoformat())
    staged = sales.staged_sales(log)
    for path, want in [(wh.cities, sales.city_members(staged)), (wh.items, sales.item_members(staged)),
                       (wh.customers, sales.customer_members(staged))]:
        got = read_current(spark, path).drop("business_date")
        assert sorted(got.collect()) == sorted(want.select(*got.columns).collect())
    facts = read_current(spark, wh.facts).select(*sales.FACT_COLS)
    assert sorted(facts.collect()) == sorted(sales.daily_sales_fact(staged).collect())


def test_daily_job_returns_the_day_and_catches_up(spark, sf0001):
    log = spark.read.parquet(f"{sf0001}/user_order_log.parquet")
    root = tempfile.mkdtemp(prefix="sales-job-", dir=os.path.dirname(spark.conf.get("spark.sql.warehouse.dir")
                                                                      .removeprefix("file:")))
    got = sorted(sales.sales_daily_load(spark, log, root, "2022-05-31").collect())
    want = sales.daily_sales_fact(sales.stage_sales_increment(log, "2022-05-31"))
    assert got == sorted(want.collect())
    facts = read_current(spark, sales.SalesWarehouse(root).facts)
    for day in range(23, 31):
        expected = sales.stage_sales_increment(log, f"2022-05-{day}").count()
        assert facts.where(F.col("sale_date") == dt.date(2022, 5, day)).count() == expected
    again = sales.sales_daily_load(spark, log, root, "2022-05-31")
    assert sorted(again.collect()) == got
    assert spark.table("f_customer_retention").count() > 0


def test_dimension_tables_gain_nothing_on_reload(spark, sf0001):
    wh = sales.SalesWarehouse(warehouse_root(spark, sf0001))
    for name, path in [("city", wh.cities), ("item", wh.items), ("customer", wh.customers)]:
        run = getattr(sales, f"run_{name}_dimension")
        first = sorted(run(spark, sf0001).collect())
        assert first == sorted(run(spark, sf0001).collect()) == sorted(
            read_current(spark, path).drop("business_date").collect())


def test_readers_find_one_version_of_a_mart(spark):
    path = tempfile.mkdtemp(prefix="mart-", dir=os.path.dirname(
        spark.conf.get("spark.sql.warehouse.dir").removeprefix("file:"))) + "/retention"
    for n in (3, 2):
        sales.publish_mart(spark.range(n), path, "numbers")
        assert read_current(spark, path).count() == spark.table("numbers").count() == n


def test_missing_status_column_defaults_to_shipped(spark):
    df = spark.createDataFrame([(1, "x")], "id long, v string")
    assert sales.with_status(df).first().status == "shipped"


def test_retention_worked_case(spark):
    # One item; A buys for 10 and is refunded 10 on 16 Jan; B buys for 20 and 30; C bought on 2 Jan.
    d16, d2 = dt.date(2024, 1, 16), dt.date(2024, 1, 2)
    rows = [(d16, 1, 1, Decimal("10"), "shipped"), (d16, 1, 1, Decimal("-10"), "refunded"),
            (d16, 1, 2, Decimal("20"), "shipped"), (d16, 1, 2, Decimal("30"), "shipped"),
            (d2, 1, 3, Decimal("5"), "shipped")]
    facts = spark.createDataFrame(rows, "sale_date date, item_id int, customer_id long, "
                                  "payment_amount decimal(14,2), status string")
    out = {r.period_id: r for r in sales.customer_retention(facts, "2024-01-17").collect()}
    p3 = out[3]
    assert (p3.new_customers_count, p3.returning_customers_count, p3.refunded_customer_count) == (2, 1, 1)
    assert (p3.new_customers_revenue, p3.returning_customers_revenue, p3.customers_refunded) == (0, 50, 1)
    assert out[None].new_customers_count == 1 and out[None].new_customers_revenue == 5


@pytest.mark.parametrize("name", ["stage_sales_increment", "daily_sales_fact", "calendar_dimension"])
def test_rerun_leaves_the_same_rows(spark, sf0001, name):
    from tests.conftest import spark_rows
    run = getattr(sales, f"run_{name}")
    first = spark_rows(run(spark, sf0001))
    again = spark_rows(run(spark, sf0001))
    assert first == again and len(first) > 0
