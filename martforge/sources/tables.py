"""Input tables, table paths, and the clustered layout of large warehouse tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from martforge.sources.versions import overwrite, read_current


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored in ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_date_window(spark: SparkSession, path: str, as_of: str, depth: int,
                     date_col: str = "date") -> DataFrame:
    """Read the ``depth`` daily partitions of a lake ending at ``as_of``, inclusive.

    The bound is a plain comparison on the partition column, so Spark prunes
    partitions (or row groups, for a single file) instead of listing paths by hand.
    """
    lo = F.date_sub(F.lit(as_of).cast("date"), depth - 1)
    return spark.read.parquet(path).where(
        F.col(date_col).between(lo, F.lit(as_of).cast("date")))


def table_path(root: str, layer: str, name: str) -> str:
    """Folder of warehouse table ``layer.name`` under ``root``."""
    return f"{root.rstrip('/')}/{layer}/{name}"


def read_layer_table(spark: SparkSession, root: str, qualified: str) -> DataFrame:
    """Read a layer-qualified warehouse table such as ``"mart.f_sales"`` under ``root``."""
    layer, name = qualified.split(".", 1)
    return read_current(spark, table_path(root, layer, name))


def fitted(df: DataFrame, schema: str) -> tuple[DataFrame, DataFrame]:
    """``df`` with the columns and types of ``schema``, and the rows whose values do not fit.

    Columns are matched by name, in any order; a column that ``df`` lacks is NULL and other
    columns are left out.  A row with a value that its column's type cannot hold is
    rejected: ``raw`` is the row as JSON, ``reason`` names its first such column.
    """
    fields, types = StructType.fromDDL(schema).fields, {f.name: f.dataType for f in df.schema}
    casts = {f.name: F.col(f.name).try_cast(f.dataType) if f.name in df.columns
             else F.lit(None).cast(f.dataType) for f in fields}
    # Values that have their column's type already always fit; if all have, Spark need not look for rejects.
    reason = F.coalesce(F.lit(None).cast("string"),
                        *[F.when(F.col(f.name).isNotNull() & casts[f.name].isNull(), F.lit(f.name))
                          for f in fields if types.get(f.name, f.dataType) != f.dataType])
    return (df.where(reason.isNull()).select(*[cast.alias(name) for name, cast in casts.items()]),
            df.where(reason.isNotNull()).select(
                F.to_json(F.struct(*df.columns)).alias("raw"), F.concat(F.lit("does not fit: "), reason).alias("reason")))


def clustered(df: DataFrame, cluster_by: str, sort_by: list[str], partition_by: list[str]) -> DataFrame:
    """``df`` laid out for a table partitioned by ``partition_by`` with equal ``cluster_by`` close together.

    Rows are dealt to tasks by ranges of a sample of their keys.  A very large group is
    therefore spread over as many tasks as its size asks for, small groups share a file,
    and each partition has few files, sorted by ``sort_by``.
    """
    order = [*partition_by, cluster_by, *sort_by]
    return (df.repartitionByRange(*order, F.xxhash64(*df.columns))
              .sortWithinPartitions(*partition_by, *sort_by))


def write_clustered(df: DataFrame, path: str, cluster_by: str, sort_by: list[str],
                    partition_by: list[str]) -> DataFrame:
    """Replace the table at ``path`` with ``df`` in the layout of :func:`clustered`; return it."""
    return overwrite(clustered(df, cluster_by, sort_by, partition_by), path, partition_by)
