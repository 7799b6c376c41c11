"""Jobs over the same tables, started together, leave what they leave one after the other."""

from __future__ import annotations

import datetime as dt
import os
import shutil
import tempfile
from concurrent.futures import ThreadPoolExecutor

import pytest

from martforge.plans import couriers, sales, vault
from martforge.plans.sql import reference_sql
from martforge.session import warehouse_root
from martforge.sources.versions import read_current
from tests.conftest import assert_same, spark_rows


@pytest.fixture
def twins(spark, sf0001):
    """Two copies of the sample tables, so that each has a warehouse of its own."""
    base = tempfile.mkdtemp(prefix="twins-")
    return [shutil.copytree(sf0001, os.path.join(base, name)) for name in ("together", "in-turn")]


def _compare(spark, twins, runs, skip):
    together, in_turn = twins
    with ThreadPoolExecutor(len(runs)) as pool:
        found = list(pool.map(lambda run: spark_rows(run(spark, together).drop(*skip)), runs))
    for run, rows in zip(runs, found):
        assert rows == spark_rows(run(spark, in_turn).drop(*skip)), run.__name__


def test_group_jobs_started_together(spark, twins):
    runs = [vault.run_group_log_staging_load, vault.run_hub_groups, vault.run_hub_users, vault.run_user_group_link,
            vault.run_auth_history_satellite, vault.run_group_conversion, vault.run_group_dialog_link]
    _compare(spark, twins, runs, ["load_dt", "load_date"])


def test_courier_jobs_started_together(spark, twins):
    runs = [couriers.run_stage_couriers, couriers.run_courier_dimension, couriers.run_stage_deliveries,
            couriers.run_dds_orders, couriers.run_dds_deliveries, couriers.run_courier_ledger]
    _compare(spark, twins, runs, ["id"])
    wh = couriers.CourierWarehouse(warehouse_root(spark, twins[0]))
    ids = [r.id for r in read_current(spark, wh.dm_couriers).collect()]
    assert len(set(ids)) == len(ids)


def test_dimensions_do_not_depend_on_which_load_came_first(spark, twins):
    folder = twins[0]
    sales.run_sales_daily_load(spark, folder)
    for name in ("city", "item", "customer"):
        assert_same(getattr(sales, f"run_{name}_dimension")(spark, folder), folder,
                    reference_sql(f"{name}_dimension"))


def test_a_day_whose_write_was_cut_off_is_loaded_again(spark, twins):
    folder, day = twins[0], dt.date(2022, 5, 30)
    wh = sales.SalesWarehouse(warehouse_root(spark, folder))
    # What a write that was cut off leaves behind: files that no version names.
    spark.range(1).write.parquet(f"{wh.facts}/write=lost/sale_date={day}")
    sales.run_sales_daily_load(spark, folder)
    log = spark.read.parquet(f"{folder}/user_order_log.parquet")
    want = sales.stage_sales_increment(log, day.isoformat()).count()
    assert read_current(spark, wh.facts).where(f"sale_date = '{day}'").count() == want > 0
