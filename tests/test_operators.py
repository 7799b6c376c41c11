"""Generic operators on small rows built here, including NULLs and repeats."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from martforge.functions.text import decimal_comma_to_double, split_token
from martforge.functions.time import full_days_between
from martforge.operators.joins import anti_join
from martforge.operators.keys import assign_surrogate_keys
from martforge.operators.latest import first_per_key, latest_per_key
from martforge.operators.proximity import pairs_within_km
from martforge.operators.quality import duplicate_rows, rule_violations, set_difference


def test_anti_join_plain_and_null_aware(spark):
    source = spark.createDataFrame([(1,), (2,), (None,)], "k int")
    target = spark.createDataFrame([(1,), (None,)], "k int")
    assert [r.k for r in anti_join(source, target, "k").collect()] == [2]
    assert anti_join(source, target, "k", null_aware=True).collect() == []
    clean = spark.createDataFrame([(1,)], "k int")
    assert [r.k for r in anti_join(source, clean, "k", null_aware=True).collect()] == [2]


def test_split_tokens_on_runs_of_colons(spark):
    df = spark.createDataFrame([("a::b",), ("x:y:z",), (None,)], "d string")
    got = df.select(split_token("d", 2).alias("t2"), split_token("d", 3).alias("t3")).collect()
    assert [(r.t2, r.t3) for r in got] == [("b", None), ("y", "z"), (None, None)]


def test_decimal_comma(spark):
    df = spark.createDataFrame([(" -34,9285 ",), ("12",), ("abc",), (None,)], "v string")
    assert [r[0] for r in df.select(decimal_comma_to_double("v")).collect()] == [-34.9285, 12.0, None, None]


def test_full_days_truncate_toward_zero(spark):
    import datetime as dt
    df = spark.createDataFrame([(dt.datetime(2024, 1, 1, 23), dt.datetime(2024, 1, 3, 1)),
                                (dt.datetime(2024, 1, 3, 1), dt.datetime(2024, 1, 1, 23)),
                                (None, dt.datetime(2024, 1, 1))], "a timestamp_ntz, b timestamp_ntz")
    assert [r[0] for r in df.select(full_days_between("a", "b")).collect()] == [1, -1, None]


def test_latest_and_first_per_key_break_ties(spark):
    df = spark.createDataFrame([(1, 10, 1, "a"), (1, 10, 2, "b"), (1, 5, 3, "c"), (2, None, 1, "d")],
                               "k int, t int, tie int, v string")
    latest = {r.k: r.v for r in latest_per_key(df, ["k"], ["t", "tie"], ["v"]).collect()}
    first = {r.k: r.v for r in first_per_key(df, ["k"], ["t", "tie"], ["v"]).collect()}
    assert latest == {1: "b", 2: "d"} and first == {1: "c", 2: "d"}


def test_surrogate_keys_continue_after_existing(spark):
    existing = spark.createDataFrame([(1, "a"), (7, "b")], "id long, name string")
    new = spark.range(100).selectExpr("cast(id as string) AS name").repartition(7)
    rows = assign_surrogate_keys(new, existing, "id")
    assert sorted(r.id for r in rows.collect()) == list(range(8, 108))
    assert {r.name: r.id for r in rows.collect()} == {r.name: r.id for r in rows.collect()}
    assert assign_surrogate_keys(new.where("false"), existing, "id") is None


def test_quality_checks(spark):
    df = spark.createDataFrame([(1, None, 2), (1, None, 2), (2, 3, -1)], "k int, a int, b int")
    dups = duplicate_rows(df).collect()
    assert [(r.k, r.a, r.b, r.copies) for r in dups] == [(1, None, 2, 2)]
    broken = {(r.k, r.rule) for r in rule_violations(df, ["k"], {"b_positive": F.col("b") > 0,
                                                                 "a_small": F.col("a") < 3}, "not_null").collect()}
    assert broken == {(1, "not_null"), (2, "b_positive"), (2, "a_small")}
    left = spark.createDataFrame([(1, None), (2, "x")], "k int, v string")
    right = spark.createDataFrame([(1, None), (3, "y")], "k int, v string")
    diff = {(r.side, r.k) for r in set_difference(left, right).collect()}
    assert diff == {("left_only", 2), ("right_only", 3)}


@pytest.mark.parametrize("n,distinct,per_range", [(5000, 3, 97), (1234, 1000, 50), (7, 2, 1)])
def test_global_row_number_equals_a_window_over_all_rows(spark, n, distinct, per_range):
    from martforge.operators.ranking import equal_count_tiles, global_row_number
    df = spark.range(n).select(F.col("id"), (F.hash("id") % distinct).alias("v"))
    order = [F.col("v").desc(), F.col("id")]
    one = {r.id: r.rn for r in df.withColumn("rn", F.row_number().over(Window.orderBy(*order))).collect()}
    many = {r.id: r.rn for r in global_row_number(df, order, "rn",
                                                  rows_per_range=per_range).collect()}
    assert one == many and sorted(many.values()) == list(range(1, n + 1))
    tiles = equal_count_tiles(df, order, 5, "t", rows_per_range=per_range)
    sizes = sorted((r["count"] for r in tiles.groupBy("t").count().collect()), reverse=True)
    assert max(sizes) - min(sizes) <= 1 and sum(sizes) == n


def test_nearby_pairs_share_a_value(spark):
    points = spark.createDataFrame(
        [(1, 0.0, 0.0, 7), (1, 0.0, 0.0, 8), (2, 0.0, 0.001, 7), (2, 0.0, 0.001, 8), (3, 0.0, 0.0, 9),
         (4, 5.0, 5.0, 7), (5, None, None, 7)], "id int, lat double, lon double, channel int")
    found = pairs_within_km(points, "id", "lat", "lon", 1.0, sharing="channel").collect()
    assert sorted((r["left_id"], r["right_id"]) for r in found) == [(1, 2), (1, 2), (2, 1), (2, 1)]
