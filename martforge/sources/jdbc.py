"""Database tables over JDBC, read with parallel partitions and appended to."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_jdbc_partitioned(spark: SparkSession, url: str, table: str, partition_column: str,
                          num_partitions: int, properties: dict[str, str] | None = None) -> DataFrame:
    """Read ``table`` split into ``num_partitions`` ranges of ``partition_column``.

    The bounds come from one ``min``/``max`` query, so every executor reads its
    own id range in parallel instead of one connection reading the table.
    Connection settings (user, password, driver) come from ``properties``.
    """
    props = dict(properties or {})
    bounds = (spark.read.format("jdbc").options(url=url, **props)
                   .option("query", f"SELECT min({partition_column}) AS lo, max({partition_column}) AS hi FROM {table}")
                   .load().first())
    lo, hi = bounds[0], bounds[1]
    reader = spark.read.format("jdbc").options(url=url, dbtable=table, **props)
    if lo is None or hi is None or num_partitions <= 1:
        return reader.load()
    return (reader.option("partitionColumn", partition_column).option("lowerBound", str(lo))
                  .option("upperBound", str(hi)).option("numPartitions", str(num_partitions)).load())


def append_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None) -> None:
    """Append the rows of ``df`` to ``table``."""
    df.write.format("jdbc").options(url=url, dbtable=table, **dict(properties or {})).mode("append").save()
