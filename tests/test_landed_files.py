"""Landed CSV exports and API pages: whatever is broken is put aside, the rest is staged once."""

from __future__ import annotations

import csv
import datetime as dt
import io
import os
import shutil
import tempfile
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

import pytest
from pyspark.sql import functions as F

from martforge.plans import delivery_pages, mart_versions, sales, sales_exports
from martforge.plans.sql import reference_sql
from martforge.session import warehouse_root
from martforge.sources.tables import table_path
from martforge.sources.versions import read_current
from tests.conftest import assert_same, rows_of, spark_rows

FOLDERS = ["sf001", "odd"]


def _value(kind: str, text: str | None):
    if text is None or kind == "string":
        return text
    if kind == "timestamp_ntz":
        return dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S")
    if kind.startswith("decimal"):
        return Decimal(text).quantize(Decimal("0.01"), ROUND_HALF_UP)
    return int(text)


def _sales(files) -> list[tuple]:
    """The sales of CSV files, read one after the other with Python's own CSV reader."""
    kinds = dict(field.split() for field in sales_exports.SALE_SCHEMA.split(", "))
    found = {}
    for file in sorted(files, key=lambda f: f.file_id):
        header, *lines = csv.reader(io.StringIO(file.content, newline=""))
        if not set(kinds) - {"status"} <= set(header):
            continue
        for line in lines:
            row = {name: text or None for name, text in zip(header, line)} | (
                {} if "status" in header else {"status": "shipped"})
            try:
                typed = {name: _value(kind, row[name]) for name, kind in kinds.items()}
            except (KeyError, ValueError, InvalidOperation):
                continue
            if len(line) == len(header) and typed["id"] is not None:
                found.setdefault(typed["id"], tuple(typed[c] for c in sales.STAGED_COLS))
    return rows_of(found.values())


@pytest.mark.parametrize("folder", FOLDERS)
def test_exports_are_staged_once(spark, request, folder):
    path = request.getfixturevalue(folder)
    want = _sales(spark.read.parquet(f"{path}/sales_export_files.parquet").collect())
    for _ in range(2):
        assert spark_rows(sales_exports.run_sales_export_files_load(spark, path)) == want
    rejects = read_current(spark, table_path(warehouse_root(spark, path), "staging", "sales_export_rejects"))
    assert rejects.count() == rejects.select("file_id", "line").distinct().count()


def test_csv_lines_of_every_kind(spark):
    """Made-up files: columns in another order, quotes, line breaks, and every reason to reject a line."""
    head = "id,date_time,city_id,city_name,customer_id,first_name,last_name,item_id,item_name,quantity,payment_amount"
    good = '1,2022-05-01 10:00:00,3,"A, ""b""\r\nc",4,"",x,5,y,6,7.005'
    files = [(1, f"{head}\r\n{good}\r\n,2022-05-01 10:00:00,3,a,4,b,c,5,d,6,7\r\n2,2022-05-01\r\n"
                 "3,2022-05-01 10:00:00,3.0,a,4,b,c,5,d,6,7\r\n4,2022-02-31 10:00:00,3,a,4,b,c,5,d,6,7"),
             (2, "item_id,id\n1,2\n"), (3, ""), (4, head)]
    rows = sales_exports.export_lines(spark.createDataFrame(files, "file_id long, content string")).collect()
    assert [(r.file_id, r.line, r.reason) for r in sorted(rows)] == [
        (1, 1, None), (1, 2, "no id"), (1, 3, "wrong number of fields"), (1, 4, "bad city_id"),
        (1, 5, "bad date_time"), (2, 1, "file lacks a column")]
    first = min(rows)
    assert (first.city_name, first.first_name, first.payment_amount, first.status) == (
        'A, "b"\r\nc', None, Decimal("7.01"), "shipped")


def test_each_export_is_parsed_once_for_sales_and_rejects(spark, tmp_path):
    """Made-up files: no text, no lines, a header field without a name, an id that repeats, and a bad line."""
    head = "id,date_time,city_id,city_name,customer_id,first_name,last_name,item_id,item_name,quantity,payment_amount"
    sale = "2022-05-01 10:00:00,3,a,4,b,c,5,d,6"
    files = [(1, None), (2, ""), (3, head), (4, f"{head}\n1,{sale},7\n1,{sale},8\nx,{sale},9"),
             (5, f"{head},\n1,{sale},10,\n2,{sale},11,y"), (6, f"{head},status\n3,{sale},12,\n4,{sale},,refunded")]
    read = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def counted(text):
        read.add(1)
        return text

    exports = spark.createDataFrame(files, "file_id long, content string").withColumn(
        "content", counted.asNondeterministic()("content"))
    staged = sales_exports.stage_exports(spark, exports, str(tmp_path))
    assert read.value == len(files)
    assert sorted((r.id, r.file_id, str(r.payment_amount), r.status) for r in staged.collect()) == [
        (1, 4, "7.00", "shipped"), (2, 5, "11.00", None), (3, 6, "12.00", None), (4, 6, "None", "refunded")]
    rejects = read_current(spark, table_path(str(tmp_path), "staging", "sales_export_rejects"))
    assert [tuple(r) for r in rejects.select("file_id", "line", "raw", "reason").collect()] == [
        (4, 3, f"x,{sale},9", "bad id")]


def test_history_holds_both_sources_and_reloads_change_nothing(spark, sf0001):
    folder = shutil.copytree(sf0001, os.path.join(tempfile.mkdtemp(prefix="history-"), "tables"))
    first = spark_rows(sales_exports.run_sales_history_load(spark, folder))
    log = sales.staged_sales(spark.read.parquet(f"{folder}/user_order_log.parquet"))
    exports = sales_exports.run_sales_export_files_load(spark, folder)
    columns = ["sale_date", "item_id", "customer_id", "city_id", "quantity", "payment_amount", "status"]
    both = [sales.daily_sales_fact(df.selectExpr("*", "to_date(date_time) AS business_date") if df is exports else df)
            .select(*columns).where("sale_date IS NOT NULL") for df in (log, exports)]
    assert first == spark_rows(both[0].unionAll(both[1]))
    assert first == spark_rows(sales_exports.run_sales_history_load(spark, folder))


@pytest.mark.parametrize("folder", FOLDERS)
def test_api_pages_and_expired_versions_match_sql(spark, request, folder):
    path = request.getfixturevalue(folder)
    for _ in range(2):
        assert_same(delivery_pages.run_delivery_pages_load(spark, path), path, reference_sql("delivery_pages_load"))
    assert_same(mart_versions.run_retention_versions_expiry(spark, path), path,
                reference_sql("retention_versions_expiry"))


def test_only_complete_arrays_are_pages(spark):
    """Made-up bodies: refused, cut off, followed by more, and fields of other types."""
    row = '{"order_id": "o%s", "rate": %s, "order_ts": "2022-05-01 10:00:00.5", "sum": 3000000000}'
    bodies = ["[]", "{}", "[" + row % (1, 5), f"[{row % (2, 5)}] x", f"[{row % (3, 5)}],[]", "", "null",
              f' [{row % (4, 4.5)}, {row % (5, 4)}, 7, {{"rate": 1}}] ']
    pages = spark.createDataFrame(list(enumerate(bodies)), "page_id long, body string")
    parsed = delivery_pages.parsed_pages(pages)
    assert [r.page_id for r in parsed.where("deliveries IS NOT NULL").orderBy("page_id").collect()] == [0, 7]
    rows = delivery_pages.page_deliveries(parsed).orderBy("order_id").collect()
    time = dt.datetime(2022, 5, 1, 10, 0, 0, 500000)
    assert [(r.order_id, r.rate, r.order_ts, r["sum"]) for r in rows] == [("o4", None, time, None), ("o5", 4, time, None)]
