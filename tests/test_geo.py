"""Geo marts against SQL, plus the spatial operators against brute force."""

from __future__ import annotations

import datetime as dt
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from martforge.functions.geo import haversine_km
from martforge.functions.time import utc_to_local
from martforge.operators import place_index
from martforge.operators.places import Places
from martforge.operators.proximity import pairs_within_km
from martforge.plans import geo
from martforge.plans.sql import reference_sql
from tests.conftest import assert_same

SQL_CHECKED = ["city_coordinates", "city_timezones", "event_city", "user_current_city", "user_home_city",
               "user_travel_history", "user_local_time", "user_geo_mart", "zone_activity_mart",
               "nearby_user_pairs"]


@pytest.mark.parametrize("name", SQL_CHECKED)
def test_geo_query_matches_sql(spark, sf001, name):
    df = getattr(geo, f"run_{name}")(spark, sf001)
    assert_same(df, sf001, reference_sql(name))


@pytest.mark.parametrize("name", ["user_geo_mart", "zone_activity_mart", "event_city"])
def test_geo_query_matches_sql_on_odd_rows(spark, odd, name):
    df = getattr(geo, f"run_{name}")(spark, odd)
    assert_same(df, odd, reference_sql(name))


def test_friend_recommendations_match_sql(spark, sf001):
    df = geo.run_friend_recommendations(spark, sf001)
    cols = ["user_left", "user_right", "zone_id", "local_time"]
    assert_same(df, sf001, reference_sql("friend_recommendations"), cols)
    assert df.where(F.col("processed_dttm").isNull()).count() == 0


def test_daily_marts_write_three_marts(spark, sf001):
    report = {r.mart: r.rows for r in geo.run_geo_daily_marts(spark, sf001).collect()}
    assert set(report) == {"user_geo_mart", "zone_activity_mart", "friend_recommendations"}
    assert report["user_geo_mart"] == geo.run_user_geo_mart(spark, sf001).count()


def test_haversine_one_degree(spark):
    d = spark.range(1).select(haversine_km(F.lit(0.0), F.lit(0.0), F.lit(1.0), F.lit(0.0))).first()[0]
    assert abs(d - 111.195) < 0.001


def test_local_time_in_adelaide(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 1),), (dt.datetime(2024, 7, 1),)], "t timestamp_ntz")
    got = [r[0] for r in df.select(utc_to_local("t", "Australia/Adelaide")).collect()]
    assert got == [dt.datetime(2024, 1, 1, 10, 30), dt.datetime(2024, 7, 1, 9, 30)]


def test_nearest_place_prefers_closer_then_smaller_id(spark):
    places = spark.createDataFrame([(2, 0.0, 0.0), (1, 0.0, 50.0), (3, 0.0, 2.0), (4, None, None)],
                                   "id int, lat double, lon double")
    pts = spark.createDataFrame([(0.0, 1.0), (0.0, 49.0), (None, 1.0), (0.0, 49.0)], "lat double, lon double")
    got = [r.n.id if r.n else None for r in Places(places, "id", "lat", "lon").attach(pts, "lat", "lon", "n").collect()]
    assert got == [2, 1, None, 1]


def test_constants_and_index_agree(spark):
    cities = spark.createDataFrame([(i, -40.0 + (i * 7) % 30, 110.0 + (i * 13) % 45, f"c{i}") for i in range(40)]
                                   + [(99, -30.0, 120.0, "dup"), (98, -30.0, 120.0, "dup2")],
                                   "id int, lat double, lon double, name string")
    pts = spark.range(500).select((F.rand(3) * 40 - 45).alias("lat"), (F.rand(4) * 50 + 105).alias("lon"))
    pts = pts.union(spark.createDataFrame([(-30.0, 120.0)], "lat double, lon double"))
    unrolled = Places(cities, "id", "lat", "lon", ["name"]).attach(pts, "lat", "lon", "u")
    rows = Places(cities, "id", "lat", "lon", ["name"], unroll=1).attach(unrolled, "lat", "lon", "a").collect()
    assert len(rows) == 501 and all(r.u == r.a for r in rows)
    at_double = next(r for r in rows if (r.lat, r.lon) == (-30.0, 120.0))
    assert at_double.u.id == 98 and at_double.u.name == "dup2"


@pytest.mark.parametrize("broadcast", [True, False])
def test_nearest_of_6000_places_equals_brute_force(spark, monkeypatch, broadcast):
    """Half the places crowd into one town, the rest are spread over the globe, poles and date line included."""
    if not broadcast:
        monkeypatch.setattr(place_index, "BROADCAST_CANDIDATES", 0)
    rng = np.random.default_rng(3)
    lat = np.concatenate([rng.normal(48.1, 0.02, 3000), np.degrees(np.arcsin(rng.uniform(-1, 1, 2998))), [90, -90]])
    lon = np.concatenate([rng.normal(11.5, 0.02, 3000), rng.uniform(-180, 180, 3000)])
    places = spark.createDataFrame([(i, float(a), float(b)) for i, (a, b) in enumerate(zip(lat, lon))],
                                   "id long, lat double, lon double")
    p_lat = np.concatenate([rng.normal(48.1, 0.05, 300), np.degrees(np.arcsin(rng.uniform(-1, 1, 300))), [0, 89.9]])
    p_lon = np.concatenate([rng.normal(11.5, 0.05, 300), rng.uniform(-180, 180, 300), [180, 0]])
    points = [(i, float(a), float(b)) for i, (a, b) in enumerate(zip(p_lat, p_lon))]
    odd_points = [(-1, None, 1.0), (-2, float("nan"), 1.0)]
    found = {r.n: r.at for r in Places(places, "id", "lat", "lon").attach(
        spark.createDataFrame(points + odd_points, "n long, lat double, lon double"), "lat", "lon", "at").collect()}
    assert len(found) == len(points) + 2 and found[-1] is None and found[-2] is None
    phi, lmb = np.radians(lat), np.radians(lon)
    for n, a, b in points:
        h = (np.sin((phi - np.radians(a)) / 2) ** 2
             + np.cos(phi) * np.cos(np.radians(a)) * np.sin((lmb - np.radians(b)) / 2) ** 2)
        assert found[n].id == h.argmin()
        assert found[n].distance_km == pytest.approx(2 * 6371 * np.arcsin(np.sqrt(h.min())), abs=1e-3)


def _brute_pairs(points, km):
    out = set()
    for a, la, lo in points:
        for b, lb, lob in points:
            if a == b:
                continue
            p1, p2 = math.radians(la), math.radians(lb)
            h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(lob - lo) / 2) ** 2
            if 2 * 6371.0 * math.asin(math.sqrt(min(1.0, h))) <= km:
                out.add((a, b))
    return out


def test_pairs_within_km_equal_brute_force_near_poles_and_antimeridian(spark):
    rnd = random.Random(7)
    pts = [(1, 0.0, 0.0), (2, 0.008, 0.0), (3, 0.01, 0.0), (4, 0.0, 179.999), (5, 0.0, -179.999),
           (6, 89.9995, 10.0), (7, 89.9995, -170.0), (8, -89.9999, 0.0), (9, -89.9999, 120.0)]
    for i in range(10, 400):
        base = rnd.choice([(0.0, 0.0), (0.0, 180.0), (89.99, 0.0), (-45.0, 170.0)])
        pts.append((i, max(-90.0, min(90.0, base[0] + rnd.uniform(-0.02, 0.02))),
                    ((base[1] + rnd.uniform(-0.02, 0.02) + 180.0) % 360.0) - 180.0))
    df = spark.createDataFrame(pts, "id long, lat double, lon double")
    got = {(r.left_id, r.right_id) for r in pairs_within_km(df, "id", "lat", "lon", 1.0).collect()}
    assert got == _brute_pairs(pts, 1.0)
    assert (1, 2) in got and (1, 3) not in got and (4, 5) in got
