"""Warehouse tables whose contents change in one step.

A table is a folder with one subfolder for every write (``write=<id>``) and a log of
versions (``_versions/<n>``): short text files that name the folders a version is made
of.  A write first puts its rows into a folder of its own, then adds a version that
names it.  Readers see the rows of the newest version and keep them while others write;
a load that dies leaves no trace in the table.

Version files are moved into place and never replaced, which needs storage with atomic
renames, such as HDFS.  When two loads finish together, the second one is based on an
older version: :func:`extend` and :func:`revise` then compute their rows anew, so two
loads that start together give the same table as one after the other.
"""

from __future__ import annotations

import threading
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

WRITE = "write"
_LOG = "_versions"
# Local file systems replace the target of a rename, so threads of one application take turns.
_renaming = threading.Lock()


class _Storage:
    """The few file operations a table needs, on whatever storage holds it."""

    def __init__(self, spark: SparkSession, table: str):
        self.jvm = spark.sparkContext._jvm
        self.table = table.rstrip("/")
        self.fs = self.path().getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def path(self, *parts: str):
        return self.jvm.org.apache.hadoop.fs.Path("/".join([self.table, *parts]))

    def newest(self) -> int:
        """Number of the newest version, 0 if there is none."""
        log = self.path(_LOG)
        if not self.fs.exists(log):
            return 0
        names = (status.getPath().getName() for status in self.fs.listStatus(log))
        return max((int(name) for name in names if name.isdigit()), default=0)

    def folders(self, version: int) -> list[str]:
        """Folders that make up ``version``, relative to the table."""
        if not version:
            return []
        stream = self.fs.open(self.path(_LOG, str(version)))
        try:
            return self.jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8").split("\n")[1:]
        finally:
            stream.close()

    def publish(self, version: int, folders: list[str]) -> bool:
        """Add ``version``; False if another load has added it already."""
        draft, final = self.path(_LOG, f".{uuid.uuid4().hex}"), self.path(_LOG, str(version))
        stream = self.fs.create(draft)
        stream.write("\n".join([str(len(folders)), *folders]).encode())
        stream.close()
        with _renaming:
            if not self.fs.exists(final) and self.fs.rename(draft, final):
                return True
        self.fs.delete(draft, False)
        return False

    def partitions(self, folder: str, depth: int) -> list[str]:
        """Partition folders ``depth`` levels below ``folder``, relative to the table."""
        found = self.fs.globStatus(self.path(folder, *["*=*"] * depth)) or []
        return ["/".join([folder, *str(s.getPath()).rsplit("/", depth)[1:]]) for s in found]


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether the table at ``path`` has a version."""
    return _Storage(spark, path).newest() > 0


def _frame(spark: SparkSession, path: str, folders: list[str], schema) -> DataFrame:
    if not folders:
        return spark.createDataFrame([], schema)
    reader = spark.read.option("basePath", path)
    if schema is not None:
        reader = reader.schema(schema)
    rows = reader.parquet(*[f"{path.rstrip('/')}/{folder}" for folder in folders]).drop(WRITE)
    if schema is None:
        return rows
    return rows.select(*(schema if isinstance(schema, StructType) else StructType.fromDDL(schema)).names)


def read_current(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """The rows of the newest version; with ``schema``, no rows if there is no version."""
    storage = _Storage(spark, path)
    version = storage.newest()
    if not version and schema is None:
        raise FileNotFoundError(f"no table has been written at {path}")
    return _frame(spark, path, storage.folders(version), schema)


def partitions_of(spark: SparkSession, path: str) -> set[str]:
    """Partitions (``column=value``) that the newest version has, also those without rows."""
    storage = _Storage(spark, path)
    return {folder.split("/", 1)[1] for folder in storage.folders(storage.newest()) if "/" in folder}


def _written(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` into a new folder of the table and return that folder's name."""
    folder = f"{WRITE}={uuid.uuid4().hex}"
    df.write.mode("errorifexists").partitionBy(*partition_by or []).parquet(f"{path}/{folder}")
    return folder


def _publish(spark: SparkSession, path: str, change: Callable[[list[str]], list[str]]) -> None:
    """Add a version whose folders ``change`` derives from those of the newest one."""
    storage = _Storage(spark, path)
    while True:
        version = storage.newest()
        if storage.publish(version + 1, change(storage.folders(version))):
            return


def overwrite(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Replace the table at ``path`` with ``df``; return the rows written."""
    spark, folder = df.sparkSession, _written(df, path, partition_by)
    _publish(spark, path, lambda _: [folder])
    return _frame(spark, path, [folder], df.schema)


def overwrite_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Replace the partitions that have rows in ``df``; the others stay as written."""
    spark, folder = df.sparkSession, _written(df, path, partition_by)
    new = _Storage(spark, path).partitions(folder, len(partition_by))
    replaced = {name.split("/", 1)[1] for name in new}
    _publish(spark, path, lambda old: [f for f in old if f.split("/", 1)[-1] not in replaced] + new)


def replace_partition(df: DataFrame, path: str, column: str, value: str, **options: str) -> None:
    """Make ``df`` the whole content of the partition ``column=value``, also without rows.

    ``options`` are those of Spark's Parquet writer.
    """
    partition = f"{column}={value}"
    folder = f"{WRITE}={uuid.uuid4().hex}/{partition}"
    df.drop(column).write.mode("errorifexists").options(**options).parquet(f"{path}/{folder}")
    _publish(df.sparkSession, path, lambda old: [f for f in old if f.split("/", 1)[-1] != partition] + [folder])


def drop_partitions(spark: SparkSession, path: str, partitions: set[str]) -> None:
    """Leave ``partitions`` (``column=value``) out of the next version; their files stay."""
    _publish(spark, path, lambda old: [f for f in old if f.split("/", 1)[-1] not in partitions])


def _written_rows(df: DataFrame, path: str, partition_by: list[str] | None = None) -> list[str]:
    """The folder ``df`` was written to, or nothing if it has no rows."""
    folder, spark = _written(df, path, partition_by), df.sparkSession
    if not spark.read.schema(df.schema).parquet(f"{path}/{folder}").isEmpty():
        return [folder]
    storage = _Storage(spark, path)
    storage.fs.delete(storage.path(folder), True)
    return []


def append(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Add the rows of ``df``, whatever other loads add; without rows there is no new version."""
    if added := _written_rows(df, path, partition_by):
        _publish(df.sparkSession, path, lambda old: old + added)


def extend(spark: SparkSession, path: str, schema,
           new_rows: Callable[[DataFrame], DataFrame | None],
           partition_by: list[str] | None = None) -> DataFrame:
    """Add what ``new_rows`` makes of the present rows (``None``: nothing); return the table.

    When another load was faster, ``new_rows`` runs again on the rows it left.
    """
    storage = _Storage(spark, path)
    while True:
        version = storage.newest()
        folders = storage.folders(version)
        new = new_rows(_frame(spark, path, folders, schema))
        added = [] if new is None else _written_rows(new, path, partition_by)
        if not added or storage.publish(version + 1, folders + added):
            return _frame(spark, path, folders + added, schema)


def revise(spark: SparkSession, path: str, schema, rows: Callable[[DataFrame], DataFrame],
           partition_by: list[str] | None = None) -> DataFrame:
    """Replace the present rows by what ``rows`` makes of them; return the table.

    When another load was faster, ``rows`` runs again on the rows it left.
    """
    storage = _Storage(spark, path)
    while True:
        version = storage.newest()
        folder = _written(rows(_frame(spark, path, storage.folders(version), schema)), path, partition_by)
        if storage.publish(version + 1, [folder]):
            return _frame(spark, path, [folder], schema)
