"""Reading an API feed page by page from a saved offset.

The feed is an ordered sequence of rows; a reader asks for pages of ``page_size`` rows from
an offset until a page comes back short.  The feed is landed as Parquet files.  A ledger
gives every file its place when it is first seen: files that arrive together are placed by
name, later ones behind them, whatever their names.  So an offset always means the same row,
and every row is read once.  Landed files must not change.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.sources.versions import extend

PAGE_SIZE = 50
OFFSET_COL = "feed_offset"
LEDGER_SCHEMA = "file string, first_offset bigint, rows bigint"


def register_files(spark: SparkSession, path: str, ledger: str) -> DataFrame:
    """Add the feed's new files to the table ``ledger``; return it.

    Only the footers of new files are read.  The driver holds file names and row counts.
    """
    def new_files(known: DataFrame) -> DataFrame | None:
        placed = {r["file"]: r["first_offset"] + r["rows"] for r in known.collect()}
        # Local files are listed with an empty host, which the names of rows' files lack.
        landed = {name.replace("file:///", "file:/", 1) for name in spark.read.parquet(path).inputFiles()}
        unseen = sorted(landed.difference(placed))
        if not unseen:
            return None
        counts = {r[0]: r[1] for r in (spark.read.parquet(path).select(F.col("_metadata.file_path").alias("file"))
                                       .where(F.col("file").isin(unseen)).groupBy("file").count().collect())}
        rows, offset = [], max(placed.values(), default=0)
        for file in unseen:
            rows.append((file, offset, counts.get(file, 0)))
            offset += counts.get(file, 0)
        return spark.createDataFrame(rows, LEDGER_SCHEMA)

    return extend(spark, ledger, LEDGER_SCHEMA, new_files)


def read_feed(spark: SparkSession, path: str, ledger: str, start: int = 0) -> DataFrame:
    """Rows of a landed feed from offset ``start`` on, with their ``feed_offset``.

    Files that end before ``start`` are not read.
    """
    files = register_files(spark, path, ledger).where(F.col("first_offset") + F.col("rows") > start)
    feed = spark.read.parquet(path)
    names = [r["file"] for r in files.select("file").collect()]
    located = feed.select(*feed.columns, F.col("_metadata.file_path").alias("file"),
                          F.col("_metadata.row_index").alias("__row")).where(F.col("file").isin(names))
    # One row per file.
    return (located.join(F.broadcast(files.select("file", "first_offset")), "file")
                   .withColumn(OFFSET_COL, F.col("first_offset") + F.col("__row"))
                   .where(F.col(OFFSET_COL) >= start).select(*feed.columns, OFFSET_COL))


def pages_from(feed: DataFrame, start: int, page_size: int = PAGE_SIZE) -> tuple[DataFrame, int]:
    """Rows read by paging from ``start`` until a short page, and the last page's offset.

    The last page read is the first one shorter than ``page_size`` (possibly
    empty); its starting offset is the bookmark, so the next run reads it again.
    """
    remaining = feed.where(F.col(OFFSET_COL) >= start)
    total = feed.agg(F.max(OFFSET_COL)).first()[0]
    count_after = 0 if total is None else max(0, total + 1 - start)
    last_page = start + page_size * (count_after // page_size)
    return remaining, last_page
