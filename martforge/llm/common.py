"""Helpers shared by the corpus operators: reading inputs and shared scratch folders."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.session import checkpoint_dir


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ``documents`` table of ``folder``."""
    return spark.read.parquet(f"{folder}/documents.parquet")


def whole_text(column: str = "text") -> Column:
    """A text column in which NULL counts as the empty text."""
    return F.coalesce(F.col(column), F.lit(""))


def texts_of(docs: DataFrame) -> DataFrame:
    """Only ``doc_id`` and ``text`` of a document table, with NULL texts empty."""
    return docs.select("doc_id", whole_text().alias("text"))


def ambiguous_ids(docs: DataFrame) -> DataFrame:
    """Every ``doc_id`` that stands for more than one text.

    What is found out about one of these texts must not be applied to the others.
    """
    text = F.xxhash64(whole_text())
    return (docs.groupBy("doc_id").agg(F.min(text).alias("low"), F.max(text).alias("high"))
            .where("low < high").select("doc_id"))


def shared_folder(spark: SparkSession, purpose: str) -> str:
    """A new folder name in the storage that all executors and the driver share."""
    return f"{checkpoint_dir(spark)}/{purpose}-{uuid.uuid4().hex}"


def materialise(df: DataFrame) -> DataFrame:
    """Cut the lineage of ``df`` with a reliable checkpoint in the shared folder."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def stored(df: DataFrame, purpose: str) -> tuple[DataFrame, str]:
    """``df`` written to a new shared folder and read again, and that folder."""
    path = shared_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path), path


@contextmanager
def stored_by(df: DataFrame, column: str, purpose: str) -> Iterator[DataFrame]:
    """``df`` as a table that is dealt by ``column``, so that joins on it do not move its rows again.

    The table lasts as long as the ``with`` block; what is needed later has to be computed inside.
    """
    spark = df.sparkSession
    path, name = shared_folder(spark, purpose), f"{purpose}_{uuid.uuid4().hex}"
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    try:
        (df.repartition(parts, column).write.format("parquet").bucketBy(parts, column)
         .option("path", path).saveAsTable(name))
        yield spark.table(name)
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
        discard(spark, path)


def discard(spark: SparkSession, path: str) -> None:
    """Delete a folder that :func:`stored` or :func:`stored_by` has written in this run."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(target, True)


def reference_sql(name: str) -> str:
    """The DuckDB statement ``<name>.sql`` that states what an operator returns."""
    return Path(__file__).with_name(f"{name}.sql").read_text(encoding="utf-8")
