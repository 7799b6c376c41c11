"""File sources and writers: decimal-comma CSV, lake windows, clustered layout, feeds."""

from __future__ import annotations

import glob
import os
from concurrent.futures import ThreadPoolExecutor
from decimal import Decimal

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from martforge.plans import geo
from martforge.sources.files import read_locale_csv
from martforge.operators.keys import assign_surrogate_keys
from martforge.sources import versions
from martforge.sources.feed import read_feed
from martforge.sources.tables import fitted, read_date_window, read_layer_table, table_path, write_clustered


def explain(df) -> str:
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_locale_csv_reads_decimal_commas(spark, tmp_path):
    # A made-up city list in the export's format: ';' separator, decimal commas, stray spaces.
    path = tmp_path / "cities.csv"
    path.write_text("id;city;lat;lng\n1;Sydney ;-33,865;151,2094\n2; Perth;-31,9522;115,8589\n3;Nowhere;n/a;1,5\n")
    rows = {r.id: r for r in read_locale_csv(spark, str(path), ["id", "city"], ["lat", "lng"]).collect()}
    assert rows["1"].city == "Sydney" and rows["1"].lat == -33.865 and rows["2"].lng == 115.8589
    assert rows["3"].lat is None and rows["3"].lng == 1.5


def test_date_window_prunes_partitions_of_a_lake(spark, sf001, tmp_path):
    lake = str(tmp_path / "events")
    spark.read.parquet(f"{sf001}/geo_events.parquet").write.partitionBy("date").parquet(lake)
    window = read_date_window(spark, lake, "2022-05-31", 10)
    assert "PartitionFilters: [isnotnull(date" in explain(window)
    dates = {r[0] for r in window.select("date").distinct().collect()}
    assert min(dates).isoformat() >= "2022-05-22" and max(dates).isoformat() <= "2022-05-31"
    whole = spark.read.parquet(f"{sf001}/geo_events.parquet").where(
        F.col("date").between(F.lit("2022-05-22").cast("date"), F.lit("2022-05-31").cast("date")))
    assert window.count() == whole.count()


def test_geo_marts_from_a_partitioned_lake_equal_the_single_file(spark, sf001, tmp_path):
    lake = str(tmp_path / "lake")
    spark.read.parquet(f"{sf001}/geo_events.parquet").write.partitionBy("date").parquet(lake)
    from_lake = geo.GeoInputs(spark, lake, f"{sf001}/geo_cities.parquet")
    from_file = geo._inputs(spark, sf001)
    a = geo.user_geo_mart(from_lake.summary()).collect()
    b = geo.user_geo_mart(from_file.summary()).collect()
    assert sorted(a) == sorted(b)


def test_clustered_layout_splits_a_large_group_and_keeps_files_few(spark, tmp_path):
    """One group holds half of all rows; a few hundred small ones share the rest, over three days."""
    log = spark.range(30_000).select(
        F.when(F.col("id") % 2 == 0, 7).otherwise(F.col("id") % 401).alias("group_id"), F.col("id").alias("at"),
        F.date_add(F.lit("2022-05-01").cast("date"), (F.col("id") % 3).cast("int")).alias("day"))
    sizes = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(sizes, "false")
    try:
        stored = write_clustered(log, str(tmp_path / "staging"), "group_id", ["at"], ["day"])
    finally:
        spark.conf.unset(sizes)
    assert sorted(stored.collect()) == sorted(log.select(*stored.columns).collect())
    files = glob.glob(os.path.join(tmp_path, "staging", "write=*", "day=*", "*.parquet"))
    tables = [pq.read_table(f, partitioning=None) for f in files]
    assert len(files) <= 8 + 3 and max(t.num_rows for t in tables) < 10_000
    assert sum(7 in t.column("group_id").to_pylist() for t in tables) >= 4
    for table in tables:
        times = table.column("at").to_pylist()
        assert times == sorted(times)


def test_typed_rows_fit_by_name_and_others_are_rejected(spark):
    df = spark.createDataFrame([("7", "2.345", "x"), ("7.5", "1", "y"), (None, "nine", "z")], "n string, v string, extra string")
    good, rejects = fitted(df, "v decimal(5,2), n int, late date")
    assert [tuple(r) for r in good.collect()] == [(Decimal("2.35"), 7, None)]
    assert [r.reason for r in rejects.collect()] == ["does not fit: n", "does not fit: v"]


def test_rows_of_the_right_types_are_not_searched_for_rejects(spark, tmp_path):
    schema = "n int, v decimal(5,2), late date"
    rows = [(1, Decimal("2.30"), None), (None, None, None), (1, Decimal("2.30"), None)]
    spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / "typed"))
    df = spark.read.parquet(str(tmp_path / "typed"))
    good, rejects = fitted(df, schema)
    assert sorted(map(tuple, good.collect()), key=str) == sorted(rows, key=str)
    assert rejects.columns == ["raw", "reason"] and rejects.count() == 0
    assert "Scan parquet" not in explain(rejects)
    good, rejects = fitted(df, "n int, v decimal(2,1), late date")
    assert good.count() == 3 and rejects.count() == 0 and "Scan parquet" in explain(rejects)


def test_tables_are_read_by_layer_and_stay_as_read(spark, tmp_path):
    path = table_path(str(tmp_path), "stg", "things")
    assert versions.read_current(spark, path, "k int").count() == 0
    versions.append(spark.createDataFrame([(1,)], "k int"), path)
    before = read_layer_table(spark, str(tmp_path), "stg.things")
    versions.append(spark.createDataFrame([(2,)], "k int"), path)
    versions.append(spark.createDataFrame([], "k int"), path)
    after = read_layer_table(spark, str(tmp_path), "stg.things")
    versions.overwrite(spark.createDataFrame([(3,)], "k int"), path)
    assert [sorted(r.k for r in df.collect()) for df in (before, after)] == [[1], [1, 2]]
    assert len(glob.glob(os.path.join(path, "write=*"))) == 3


def test_partitions_are_replaced_one_by_one(spark, tmp_path):
    path, rows = str(tmp_path / "t"), [(1, "a"), (2, "b"), (3, "b")]
    versions.overwrite_partitions(spark.createDataFrame(rows, "k int, p string"), path, ["p"])
    versions.replace_partition(spark.createDataFrame([(4, "a")], "k int, p string"), path, "p", "a")
    versions.replace_partition(spark.createDataFrame([], "k int, p string"), path, "p", "c")
    assert sorted(map(tuple, versions.read_current(spark, path, "k int, p string").collect())) == [
        (2, "b"), (3, "b"), (4, "a")]
    assert versions.partitions_of(spark, path) == {"p=a", "p=b", "p=c"}


def test_loads_that_start_together_give_no_id_twice(spark, tmp_path):
    """Eight loads promote overlapping members at the same time."""
    path = str(tmp_path / "members")

    def load(n: int) -> None:
        names = spark.range(n, n + 5).select(F.col("id").cast("string").alias("name"))
        versions.extend(spark, path, "id bigint, name string", lambda known: assign_surrogate_keys(
            names.join(known, "name", "left_anti"), known, "id"))

    with ThreadPoolExecutor(8) as pool:
        list(pool.map(load, range(8)))
    rows = versions.read_current(spark, path).collect()
    assert sorted(int(r.name) for r in rows) == list(range(12))
    assert sorted(r.id for r in rows) == list(range(1, 13))


def test_a_late_feed_file_is_read_once_whatever_its_name(spark, tmp_path):
    feed, ledger = str(tmp_path / "feed"), str(tmp_path / "ledger")
    spark.range(10).coalesce(1).write.parquet(f"{feed}/run=m")
    assert read_feed(spark, feed, ledger).count() == 10
    spark.range(100, 105).coalesce(1).write.parquet(f"{feed}/run=a")
    rest = read_feed(spark, feed, ledger, 10)
    assert sorted((r.feed_offset, r.id) for r in rest.collect()) == list(zip(range(10, 15), range(100, 105)))
    assert sorted(r.feed_offset for r in read_feed(spark, feed, ledger).collect()) == list(range(15))
