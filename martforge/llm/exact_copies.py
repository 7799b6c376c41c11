"""Exact deduplication of texts that differ at most in white space.

Texts are keyed by a 128-bit hash of their normalised form.  Grouping by hash
*and* text makes Spark compare the bytes inside every hash group, so two texts
with the same hash never end up in one group.  Copies are combined in each task
before the shuffle, so a text that makes up a third of the corpus costs one row
per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.llm.common import ambiguous_ids, read_documents, texts_of

WHITE_SPACE = r"[\x20\x09-\x0D]+"


def exact_copies(docs: DataFrame) -> DataFrame:
    """The group of equal texts each document belongs to, one row per document.

    Columns: ``doc_id``, ``keep_id`` (smallest ``doc_id`` of the group),
    ``group_size``, ``kept`` and ``text_sha256`` of the normalised text.  NULL
    texts count as empty.  Rows without a ``doc_id`` are kept only where their
    whole group has none; rows that repeat the kept ``doc_id`` are all kept.
    Other columns of ``docs`` are ignored.
    """
    normal = texts_of(docs).withColumn("text", F.regexp_replace("text", WHITE_SPACE, " "))
    keyed = normal.withColumn("key", F.unhex(F.md5("text")))
    groups = (keyed.groupBy("key", "text")
              .agg(F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
              .select("key", F.sha2("text", 256).alias("text_sha256"), "keep_id", "group_size"))
    members = keyed.select("doc_id", "key", F.sha2("text", 256).alias("text_sha256"))
    return (members.join(groups, ["key", "text_sha256"])
            .select("doc_id", "keep_id", "group_size",
                    F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"))


def keep_first_copies(docs: DataFrame) -> DataFrame:
    """``docs`` without the copies that :func:`exact_copies` marks as dropped.

    Different texts under one ``doc_id`` all stay, so that no text is lost.
    """
    dropped = exact_copies(docs).where(~F.col("kept")).select("doc_id").join(
        ambiguous_ids(docs), "doc_id", "left_anti")
    return docs.join(dropped, "doc_id", "left_anti")


def run_exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of equal texts over all documents."""
    return exact_copies(read_documents(spark, folder))
