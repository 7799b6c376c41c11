"""CSV exports: typed reads, locale-formatted numbers and bulk loads with rejects."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, StringType

from martforge.functions.text import decimal_comma_to_double
from martforge.session import checkpoint_dir

CORRUPT = "_corrupt_record"


class TooManyRejects(RuntimeError):
    """More rows were rejected than a bulk load allows; nothing was written."""


def _in_header_order(spark: SparkSession, path: str, schema: StructType, sep: str) -> StructType:
    """``schema`` with its fields in the order of the file's header; other columns are text."""
    names = spark.read.option("header", True).option("sep", sep).csv(path).columns
    if missing := set(schema.names).difference(names):
        raise ValueError(f"no column {sorted(missing)} in the header of {path}")
    return StructType([schema[n] if n in schema.names else StructField(n, StringType()) for n in names])


def read_csv(spark: SparkSession, path: str, schema: StructType | str, header: bool = True,
             sep: str = ",") -> DataFrame:
    """Read a CSV export with a declared schema (columns matched by header name)."""
    wanted = spark.createDataFrame([], schema).schema
    stored = _in_header_order(spark, path, wanted, sep) if header else wanted
    return (spark.read.option("header", header).option("sep", sep)
                 .option("enforceSchema", False).schema(stored).csv(path).select(*wanted.names))


def read_locale_csv(spark: SparkSession, path: str, text_columns: list[str], number_columns: list[str],
                    sep: str = ";") -> DataFrame:
    """Read a CSV whose numbers use a decimal comma, returning those columns as doubles."""
    schema = StructType([StructField(c, StringType()) for c in [*text_columns, *number_columns]])
    raw = read_csv(spark, path, schema, sep=sep)
    return raw.select(*[F.trim(c).alias(c) for c in text_columns],
                      *[decimal_comma_to_double(c).alias(c) for c in number_columns])


def read_csv_with_rejects(spark: SparkSession, path: str, schema: StructType, max_rejects: int = 1000,
                          header: bool = True, checks: dict | None = None) -> tuple[DataFrame, DataFrame]:
    """Bulk-read a CSV, splitting rows that break the schema into a reject frame.

    Rows that do not parse, or fail one of ``checks`` (name -> Column test),
    are rejected with a ``reason``.  The parsed frame is materialised once so
    that the counts and both outputs read the same rows; when more than
    ``max_rejects`` rows are rejected, :class:`TooManyRejects` is raised before
    the caller writes anything.
    """
    checkpoint_dir(spark)
    stored = _in_header_order(spark, path, schema, ",") if header else schema
    with_corrupt = StructType([*stored.fields, StructField(CORRUPT, StringType())])
    parsed = (spark.read.option("header", header).option("mode", "PERMISSIVE")
                   .option("columnNameOfCorruptRecord", CORRUPT).schema(with_corrupt).csv(path)
                   .checkpoint(eager=True))
    reason = F.when(F.col(CORRUPT).isNotNull(), F.lit("unparsable"))
    for name, test in (checks or {}).items():
        reason = reason.when(~F.coalesce(test, F.lit(True)), F.lit(name))
    tagged = parsed.withColumn("reason", reason)
    rejects = tagged.where(F.col("reason").isNotNull())
    n = rejects.count()
    if n > max_rejects:
        raise TooManyRejects(f"{n} rejected rows exceed the limit of {max_rejects}")
    good = tagged.where(F.col("reason").isNull()).select(*[f.name for f in schema.fields])
    return good, rejects.select(F.coalesce(F.col(CORRUPT), F.to_json(F.struct(
        *[f.name for f in schema.fields]))).alias("raw"), "reason")
