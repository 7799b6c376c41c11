"""Shipping normalisation and mart against SQL, and the lossless round trip."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from martforge.plans import shipping
from martforge.plans.sql import reference_sql
from martforge.session import warehouse_root
from martforge.sources.versions import table_exists
from tests.conftest import assert_same, spark_rows


@pytest.fixture(scope="module")
def mart(spark, sf001):
    return shipping.run_shipping_datamart(spark, sf001)


def test_datamart_matches_sql(mart, sf001):
    assert_same(mart, sf001, reference_sql("shipping_datamart"))


def test_wide_log_mart_equals_normalised(spark, sf001, mart):
    wide = shipping.run_shipping_mart_from_wide_log(spark, sf001)
    assert sorted(wide.collect()) == sorted(mart.collect())


@pytest.mark.parametrize("name", ["shipping_status", "vendor_reliability", "shipping_state_milestones",
                                  "shipping_agreements", "shipping_lookup_conflicts"])
def test_queries_match_sql(spark, sf001, name, mart):
    df = getattr(shipping, f"run_{name}")(spark, sf001)
    assert_same(df, sf001, reference_sql(name))


def test_lossless(spark, sf001):
    assert shipping.run_shipping_lossless_check(spark, sf001).count() == 0


def test_lossless_on_odd_rows_reports_only_incomplete_shipments(spark, odd):
    diff = shipping.run_shipping_lossless_check(spark, odd)
    rows = diff.collect()
    assert rows, "odd rows include shipments with missing descriptions"
    parts = ["shipping_transfer_description", "shipping_transfer_rate", "shipping_country",
             "shipping_country_base_rate", "agreementid"]
    assert all(r.side == "wide_only" and None in [r[c] for c in parts] for r in rows)
    log = spark.read.parquet(f"{odd}/shipping_log.parquet")
    raw = [*parts[:4], "vendor_agreement_description"]
    incomplete = log.where(" OR ".join(f"{c} IS NULL" for c in raw)).select("shippingid").distinct().count()
    assert diff.select("shippingid").distinct().count() == incomplete


def test_lookup_ids_are_stable_when_extended(spark, sf001):
    log = spark.read.parquet(f"{sf001}/shipping_log.parquet")
    first = shipping.shipping_country_rates(log.limit(50))
    grown = shipping.shipping_country_rates(log, first)
    before = {(r.shipping_country, r.shipping_country_base_rate): r.shipping_country_id for r in first.collect()}
    after = {(r.shipping_country, r.shipping_country_base_rate): r.shipping_country_id for r in grown.collect()}
    assert all(after[k] == v for k, v in before.items())
    assert len(set(after.values())) == len(after) == log.select(*shipping.COUNTRY_KEY).distinct().count()


LOG_SCHEMA = ("id long, shippingid long, vendorid long, payment_amount decimal(14,2), "
              "state_datetime timestamp_ntz, status string, state string, "
              "shipping_plan_datetime timestamp_ntz, shipping_transfer_description string, "
              "shipping_transfer_rate decimal(14,3), shipping_country string, "
              "shipping_country_base_rate decimal(14,3), vendor_agreement_description string")


def _write_log(spark, folder, changes):
    """A log of one booked shipment per entry of ``changes``, each with some columns replaced."""
    t = dt.datetime(2024, 1, 1)
    names = [c.split()[0] for c in LOG_SCHEMA.split(", ")]
    rows = []
    for i, change in enumerate(changes, 1):
        row = dict(zip(names, (i, i, 9, Decimal("100.00"), t, "in_progress", "booked", t, "1p:car",
                               Decimal("0.010"), "x", Decimal("0.030"), "5:n-1:0.020:0.050")))
        rows.append(tuple((row | change).values()))
    spark.createDataFrame(rows, LOG_SCHEMA).write.parquet(f"{folder}/shipping_log.parquet")
    return str(folder)


def test_shipments_with_a_missing_part_drop_out_and_do_not_stop_the_job(spark, tmp_path):
    folder = _write_log(spark, tmp_path, [
        {}, {"shipping_transfer_description": None}, {"shipping_transfer_rate": None}, {"shipping_country": None},
        {"shipping_country_base_rate": None}, {"vendor_agreement_description": None}])
    for job in (shipping.run_shipping_info, shipping.run_shipping_datamart, shipping.run_shipping_mart_from_wide_log):
        assert [r.shippingid for r in job(spark, folder).collect()] == [1]
    assert [r.shipments for r in shipping.run_vendor_reliability(spark, folder).collect()] == [1]


def test_repeated_shipment_is_returned_but_not_stored(spark, tmp_path):
    folder = _write_log(spark, tmp_path, [{}, {"shippingid": 1, "vendorid": 8}])
    with pytest.warns(UserWarning, match="1 repeated shipments"):
        assert sorted(r.vendorid for r in shipping.run_shipping_info(spark, folder).collect()) == [8, 9]
    tables = shipping.ShippingTables(warehouse_root(spark, folder))
    assert not table_exists(spark, tables.info)


def test_worked_mart_case(spark):
    # Booked 1 Jan 23:00, planned 2 Jan 12:00, received 3 Jan 01:00, finished.
    t = dt.datetime
    rows = [(1, 7, 9, Decimal("100.00"), t(2024, 1, 1, 23), "in_progress", "booked", t(2024, 1, 2, 12),
             "1p:car", Decimal("0.010"), "x", Decimal("0.030"), "5:n-1:0.020:0.050"),
            (2, 7, 9, Decimal("100.00"), t(2024, 1, 3, 1), "finished", "recieved", t(2024, 1, 2, 12),
             "1p::car", Decimal("0.010"), "x", Decimal("0.030"), "5::n-1::0.020::0.050")]
    log = spark.createDataFrame(rows, LOG_SCHEMA)
    r = shipping.shipping_mart_from_wide_log(log).collect()
    assert len(r) == 1
    r = r[0]
    assert (r.full_day_at_shipping, r.is_delay, r.is_shipping_finish, r.delay_day_at_shipping) == (1, 1, 1, 0)
    assert r.vat == Decimal("6") and r.profit == Decimal("5")


def test_wide_log_mart_equals_normalised_mart_on_odd_rows(spark, odd):
    log = spark.read.parquet(f"{odd}/shipping_log.parquet")
    info, countries, transfers, agreements = shipping.normalised_frames(log)
    normalised = shipping.shipping_datamart(info, shipping.shipping_status(log), countries, transfers, agreements)
    wide = shipping.shipping_mart_from_wide_log(log)
    assert spark_rows(wide) == spark_rows(normalised.select(*wide.columns))
    assert wide.count() > wide.select("shippingid").distinct().count(), "odd rows repeat shipments"


def test_publish_gate_refuses_tampered_tables(spark, sf001):
    from martforge.operators.quality import QualityError
    log = spark.read.parquet(f"{sf001}/shipping_log.parquet")
    info, countries, transfers, agreements = shipping.normalised_frames(log)
    status = shipping.shipping_status(log)
    lossless = shipping.shipping_lossless_check(log, info, countries, transfers, agreements)
    shipping.check_normalised(info, status, countries, transfers, agreements, lossless=lossless)
    dropped = info.where(F.col("shippingid") != info.first().shippingid)
    with pytest.raises(QualityError, match="differ from the wide log"):
        shipping.check_normalised(dropped, status, countries, transfers, agreements,
                                  lossless=shipping.shipping_lossless_check(log, dropped, countries, transfers,
                                                                            agreements))
    bumped = countries.withColumn("shipping_country_base_rate", F.col("shipping_country_base_rate") + 1)
    with pytest.raises(QualityError):
        shipping.check_normalised(info, status, bumped, transfers, agreements,
                                  lossless=shipping.shipping_lossless_check(log, info, bumped, transfers, agreements))
