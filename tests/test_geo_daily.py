"""Daily geo marts equal full runs after every day, also when days leave the window or events come late."""

from __future__ import annotations

import pytest

from martforge.plans import geo, geo_daily, shipping
from martforge.plans.sql import reference_sql
from martforge.sources.versions import partitions_of
from tests.conftest import assert_same, spark_rows


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_daily_marts_match_sql(spark, request, folder):
    path = request.getfixturevalue(folder)
    assert_same(geo_daily.run_user_geo_mart_incremental(spark, path), path, reference_sql("user_geo_mart"))
    assert_same(geo_daily.run_zone_activity_mart_incremental(spark, path), path, reference_sql("zone_activity_mart"))


def test_every_day_equals_the_full_run(spark, sf0001, tmp_path):
    events, cities = f"{sf0001}/geo_events.parquet", f"{sf0001}/geo_cities.parquet"
    daily, depth = geo_daily.DailyGeo(spark, events, cities, str(tmp_path)), 12
    for as_of in ("2022-04-29", "2022-05-02", "2022-05-02", "2022-05-13"):
        full = geo.GeoInputs(spark, events, cities, as_of, depth)
        users = geo_daily.update_user_mart(daily, as_of, depth)
        assert spark_rows(users) == spark_rows(geo.user_geo_mart(full.summary()))
        zones = geo_daily.update_zone_mart(daily, as_of, depth)
        assert spark_rows(zones) == spark_rows(geo.zone_activity_mart(full.placed))
    assert "month=2022-05-01" in partitions_of(spark, daily.zone_mart)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_mart_over_normalised_tables_equals_the_wide_one(spark, request, folder):
    path = request.getfixturevalue(folder)
    assert spark_rows(shipping.run_shipping_mart_over_normalised_tables(spark, path)) == spark_rows(
        shipping.run_shipping_mart_from_wide_log(spark, path))
