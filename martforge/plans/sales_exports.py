"""Sales exports as CSV files: staging by header name, and one fact over all sources of sales.

Every file names its columns in its own order.  Files are split into records and fields in
generated code (quoted fields may hold commas, quotes and line breaks), each value is taken
by its header name and checked against the type of its column.  Bad lines and files go to a
reject table with the reason, the others to a staging table by business date.

The history load puts these sales and those of the sales log into one typed table, one
partition per source, and loads every business date into one fact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from martforge.operators.latest import first_per_key
from martforge.plans.sales import DEFAULT_STATUS, REFUNDED, STAGED_COLS, staged_sales
from martforge.session import pinned, warehouse_root
from martforge.sources.tables import fitted, read_table, table_path
from martforge.sources.versions import extend, overwrite_partitions, read_current, replace_partition

SALE_SCHEMA = ("id bigint, date_time timestamp_ntz, city_id int, city_name string, customer_id bigint, "
               "first_name string, last_name string, item_id int, item_name string, quantity int, "
               "payment_amount decimal(14,2), status string")
STAGED_SCHEMA = SALE_SCHEMA + ", file_id bigint, business_date date"
REJECT_SCHEMA = "file_id bigint, line int, raw string, reason string"
HISTORY_SCHEMA = SALE_SCHEMA.removeprefix("id bigint, ") + ", source string"
FACT_SCHEMA = ("item_id int, customer_id bigint, city_id int, quantity int, payment_amount decimal(14,2), "
               "status string, sale_date date")

_QUOTED = r'"[^"]*+(?:""[^"]*+)*+"'
RECORD = rf'([^"\r\n]*+(?:{_QUOTED}[^"\r\n]*+)*+)(?:\r?\n|\z)'
FIELD = rf',({_QUOTED}|[^,]*+)'
#: How values of each type are written.
FORMS = {"bigint": r"^[+-]?\d+$", "int": r"^[+-]?\d+$", "decimal(14,2)": r"^[+-]?\d+(\.\d+)?$",
         "timestamp_ntz": r"^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d$"}


def _fields(record: Column) -> Column:
    """The fields of a CSV record without their quotes; empty ones are NULL."""
    found = F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(FIELD), F.lit(1))
    return F.transform(found, lambda f: F.nullif(F.when(
        f.startswith('"'), F.replace(f.substr(F.lit(2), F.length(f) - 2), F.lit('""'), F.lit('"'))).otherwise(f),
        F.lit("")))


def export_lines(files: DataFrame) -> DataFrame:
    """The sales lines of CSV files (``file_id``, ``content``), typed, each with a ``reason`` if it is bad.

    Store the lines before filtering them by what was parsed: Spark moves such a filter below
    the parsing, where it parses a line anew for every value it looks at.
    """
    columns = StructType.fromDDL(SALE_SCHEMA).fields
    required = F.array(*[F.lit(c.name) for c in columns if c.name != "status"])
    records = F.filter(F.regexp_extract_all("content", F.lit(RECORD), F.lit(1)), lambda r: r != "")
    headers = (files.select("file_id", records.alias("records"))
               .select("file_id", "records", _fields(F.get("records", F.lit(0))).alias("header"))
               .select("file_id", "records", F.size("header").alias("width"),
                       F.size(F.array_except(required, "header")).alias("missing"),
                       (~F.array_contains("header", F.lit("status"))).alias("no_status"),
                       *[F.array_position("header", F.lit(c.name)).cast("int").alias(f"{c.name}_at") for c in columns]))
    # An inner explode would split every file once more, to leave out empty ones first.
    lines = (headers.select(*[c for c in headers.columns if c != "records"],
                            F.posexplode_outer("records").alias("line", "raw"))
             .where("line > 0").withColumn("fields", _fields(F.col("raw"))))
    texts = {c.name: F.get("fields", F.col(f"{c.name}_at") - 1) for c in columns}
    texts["status"] = F.when(F.col("no_status"), F.lit(DEFAULT_STATUS)).otherwise(texts["status"])
    named = lines.select("file_id", "line", "raw", "missing", (F.col("width") != F.size("fields")).alias("uneven"),
                         *[text.alias(f"{name}_text") for name, text in texts.items()])
    reason = F.when(F.col("missing") > 0, "file lacks a column").when(F.col("uneven"), "wrong number of fields")
    reason = reason.when(F.col("id_text").isNull(), "no id")
    values = []
    for c in columns:
        text, form = F.col(f"{c.name}_text"), FORMS.get(c.dataType.simpleString())
        value = F.when(text.rlike(form), text.try_cast(c.dataType)) if form else text
        values.append(value.alias(c.name))
        reason = reason.when(text.isNotNull() & value.isNull(), f"bad {c.name}")
    return named.select("file_id", "line", "raw", *values, reason.alias("reason"))


def stage_exports(spark: SparkSession, files: DataFrame, root: str) -> DataFrame:
    """Stage the sales of ``files`` that are not staged yet; return the staging table.

    Of lines with one id the first of the smallest file is taken.  Files are expected in the
    order of their ids; those loaded before change nothing.
    """
    # Both tables come from one parse; only bad lines are needed as they were written.
    lines = pinned(export_lines(files).withColumn("raw", F.when(F.col("reason").isNotNull(), F.col("raw"))))
    bad = lines.where("reason IS NOT NULL").select("file_id", "line", "raw", "reason")
    extend(spark, table_path(root, "staging", "sales_export_rejects"), REJECT_SCHEMA,
           lambda known: bad.join(known.select("file_id", "line"), ["file_id", "line"], "left_anti"))
    names = StructType.fromDDL(STAGED_SCHEMA).names
    good = (lines.where("reason IS NULL").withColumn("business_date", F.to_date("date_time")))
    sales = first_per_key(good, ["id"], ["file_id", "line"], [n for n in names if n != "id"])
    return extend(spark, table_path(root, "staging", "sales_exports"), STAGED_SCHEMA,
                  lambda known: sales.join(known.select("id"), "id", "left_anti").select(*names), ["business_date"])


def stage_source(spark: SparkSession, sales: DataFrame, root: str, source: str) -> None:
    """Make ``sales`` the rows of ``source`` in the history table, converted to its types.

    Rows with a value that does not fit go to a reject table instead.
    """
    rows, rejects = fitted(sales.withColumn("source", F.lit(source)), HISTORY_SCHEMA)
    replace_partition(rejects.withColumn("source", F.lit(source)), table_path(root, "staging", "sales_history_rejects"),
                      "source", source)
    replace_partition(rows, table_path(root, "staging", "sales_history"), "source", source)


def load_history_facts(spark: SparkSession, root: str) -> DataFrame:
    """Load all business dates of the history table into the fact over all sources; return it.

    Refunds count as negative amounts.  Sales without a time belong to no date.
    """
    sales = read_current(spark, table_path(root, "staging", "sales_history"), HISTORY_SCHEMA)
    amount = F.when(F.col("status") == REFUNDED, -F.col("payment_amount")).otherwise(F.col("payment_amount"))
    facts = sales.where("date_time IS NOT NULL").select(
        F.to_date("date_time").alias("sale_date"), "item_id", "customer_id", "city_id", "quantity",
        amount.cast("decimal(14,2)").alias("payment_amount"), "status")
    path = table_path(root, "mart", "f_sales_history")
    overwrite_partitions(facts.repartition("sale_date"), path, ["sale_date"])
    return read_current(spark, path, FACT_SCHEMA).select(facts.columns)


def run_sales_export_files_load(spark: SparkSession, folder: str) -> DataFrame:
    """Stage the CSV exports, bad lines aside; return the staged sales."""
    return stage_exports(spark, read_table(spark, folder, "sales_export_files"),
                         warehouse_root(spark, folder)).select(*STAGED_COLS)


def run_sales_history_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the sales of the log and of the CSV exports into one fact; return it."""
    root = warehouse_root(spark, folder)
    stage_source(spark, staged_sales(read_table(spark, folder, "user_order_log")), root, "sales log")
    stage_source(spark, run_sales_export_files_load(spark, folder), root, "export files")
    return load_history_facts(spark, root)
