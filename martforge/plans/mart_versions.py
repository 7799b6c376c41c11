"""Published versions of marts: which may be removed, and from when."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martforge.sources.tables import read_table


def removable_versions(versions: DataFrame, reads: DataFrame) -> DataFrame:
    """Superseded versions without a running read, and the time from which nobody needs them.

    The next version of a mart supersedes the one before it.  A read that began on a
    version keeps it until the read has ended.
    """
    order = Window.partitionBy("mart_id").orderBy("published_at", "version_id")
    superseded = (versions.where("published_at IS NOT NULL")
                  .select("version_id", "mart_id", F.lead("published_at").over(order).alias("superseded_at"))
                  .where("superseded_at IS NOT NULL"))
    used = reads.where("version_id IS NOT NULL").groupBy("version_id").agg(
        F.max("ended_at").alias("last_ended"), F.count_if(F.col("ended_at").isNull()).alias("running"))
    return (superseded.join(used, "version_id", "left").where("coalesce(running, 0) = 0")
            .select("version_id", "mart_id", "superseded_at",
                    F.greatest("superseded_at", "last_ended").alias("removable_from")))


def run_retention_versions_expiry(spark: SparkSession, folder: str) -> DataFrame:
    """The versions of the retention marts that may be removed."""
    return removable_versions(read_table(spark, folder, "retention_versions"),
                              read_table(spark, folder, "retention_reads"))
