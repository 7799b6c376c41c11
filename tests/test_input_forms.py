"""Values at the edge of what the parsers accept, and loads whose input is empty or interrupted."""

from __future__ import annotations

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from martforge.functions.text import decimal_comma_to_double, trimmed
from martforge.plans import sales, vault
from martforge.sources.files import read_csv, read_csv_with_rejects
from martforge.sources.versions import partitions_of, read_current


def test_numbers_and_white_space(spark):
    texts = ["-34,9285", "\t1,5\n", "1d", "1f", "NaN", "0x1", "", "1e3", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r[0] for r in df.select(decimal_comma_to_double("t")).collect()] == [
        -34.9285, 1.5, None, None, None, None, None, 1000.0, None]
    assert df.select(trimmed(F.lit("\t Perth \r\n"))).first()[0] == "Perth"


def test_csv_columns_are_matched_by_name(spark, tmp_path):
    path = tmp_path / "log.csv"
    path.write_text("user_id,note,group_id\n1,x,2\n")
    schema = spark.createDataFrame([], "group_id long, user_id long").schema
    assert tuple(read_csv(spark, str(path), schema).first()) == (2, 1)
    good, rejects = read_csv_with_rejects(spark, str(path), schema)
    assert tuple(good.first()) == (2, 1) and rejects.count() == 0


def test_a_day_without_sales_is_cleared_and_a_stopped_day_is_caught_up(spark, sf0001):
    log = spark.read.parquet(f"{sf0001}/user_order_log.parquet")
    root, ds, before = tempfile.mkdtemp(prefix="sales-days-"), "2022-05-31", "2022-05-30"
    wh = sales.SalesWarehouse(root)
    # A run that stopped after staging the day before.
    sales.replace_partition(sales.stage_sales_increment(log, before), wh.staging, "business_date", before)
    sales.sales_daily_load(spark, log, root, ds)
    facts = read_current(spark, wh.facts)
    for day in (before, ds):
        expected = sales.stage_sales_increment(log, day).count()
        assert facts.where(F.col("sale_date") == dt.date.fromisoformat(day)).count() == expected > 0
    sales.load_day(spark, log.where("false"), wh, ds)
    assert f"sale_date={ds}" in partitions_of(spark, wh.facts)
    for path, column in ((wh.staging, "business_date"), (wh.facts, "sale_date")):
        assert read_current(spark, path).where(F.col(column) == ds).count() == 0


def test_vault_loads_whatever_is_rejected(spark, sf0001):
    log, dialogs = (spark.read.parquet(f"{sf0001}/{t}.parquet") for t in ("group_log", "group_dialogs"))
    rejected = log.limit(1).withColumn("event", F.lit("much too long an event"))
    rejected = rejected.crossJoin(spark.range(1001)).drop("id")
    tables = vault.Vault(tempfile.mkdtemp(prefix="vault-rejects-"))
    vault.load_vault(spark, log.unionByName(rejected), dialogs, tables)
    assert read_current(spark, tables.rejects).count() >= 1001
