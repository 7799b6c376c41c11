"""WARC archives in which repeated payloads are stored once.

Only record headers are shuffled by payload digest.  The record with the smallest id keeps
the payload as a ``response``; the others become ``revisit`` records that refer to it and
are written from their headers alone.  Payloads meet the decision under their page's own
id, so copies of one payload, however many, never gather in one task.  Records are written
by Spark's text writer, whose line separator is the blank lines that end a WARC record, so
archives land in any storage that Spark reaches.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.llm.common import shared_folder, whole_text

SMALLEST_SHARED = 100
#: An archive file is read whole by one task, so its number of records is bounded.
RECORDS_PER_FILE = 20_000
END_OF_LINE = "\r\n"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS = ("page_id long, record_type string, refers_to long, payload_bytes long, "
           "payload_digest string, intact boolean, url string")


def resolve_revisits(pages: DataFrame, smallest: int = SMALLEST_SHARED) -> DataFrame:
    """One record per page: ``page_id``, ``url``, ``payload``, ``payload_bytes``, ``digest``, ``refers_to``.

    ``refers_to`` is the smallest ``page_id`` with the same payload where that is
    another page, and NULL for payloads below ``smallest`` bytes; records that refer to
    another have no ``payload``.  A page without ``page_id`` is never referred to and never
    refers.  Rows that repeat a page stay, each as a record of its own.
    """
    whole = (pages.select("page_id", "url", whole_text("html").alias("payload"))
             .withColumn("payload_bytes", F.octet_length("payload"))
             .withColumn("digest", F.sha2("payload", 256)))
    headers = whole.drop("payload").where((F.col("payload_bytes") >= smallest) & F.col("page_id").isNotNull())
    firsts = headers.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.max("page_id").alias("last"))
    revisits = (headers.join(firsts.where("last > refers_to").drop("last"), "digest")
                .where("page_id > refers_to"))
    responses = whole.join(revisits.select("page_id", "digest"), ["page_id", "digest"], "left_anti")
    return responses.unionByName(revisits, allowMissingColumns=True)


def _uri(page_id: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), F.coalesce(page_id.cast("string"), F.lit("none")), F.lit(">"))


def record_text(date: str) -> Column:
    """The WARC/1.1 record of a row of :func:`resolve_revisits`, without its closing blank lines."""
    revisit = F.col("refers_to").isNotNull()
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{END_OF_LINE}Content-Type: text/html; charset=utf-8"
                          f"{END_OF_LINE}Content-Length: "), F.col("payload_bytes").cast("string"),
                    F.lit(END_OF_LINE * 2))
    block = F.when(revisit, http).otherwise(F.concat(http, "payload"))
    url = F.regexp_replace(F.coalesce("url", F.lit("about:blank")), r"\p{Cntrl}", "")
    lines = [F.lit("WARC/1.1"),
             F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response")),
             F.concat(F.lit("WARC-Record-ID: "), _uri(F.col("page_id"))),
             F.lit(f"WARC-Date: {date}"),
             F.concat(F.lit("WARC-Target-URI: "), url),
             F.concat(F.lit("WARC-Payload-Digest: sha256:"), F.col("digest")),
             F.when(revisit, F.concat(F.lit("WARC-Refers-To: "), _uri(F.col("refers_to")))),
             F.when(revisit, F.lit(f"WARC-Profile: {PROFILE}")),
             F.lit("Content-Type: application/http;msgtype=response"),
             F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string"))]
    return F.concat(F.concat_ws(END_OF_LINE, *lines), F.lit(END_OF_LINE * 2), block)


def write_archives(pages: DataFrame, path: str, date: str = "2024-01-01T00:00:00Z",
                   compression: str = "gzip") -> None:
    """Write a WARC record per page into archives under the new folder ``path``.

    With ``compression="none"`` the files are plain WARC; with ``gzip`` each file is
    one compressed stream.
    """
    records = resolve_revisits(pages).select(record_text(date).alias("value"))
    (records.write.option("lineSep", END_OF_LINE * 2).option("compression", compression)
     .option("maxRecordsPerFile", RECORDS_PER_FILE).text(path))


_HEADER = re.compile(rb"([A-Za-z-]+): ?(.*)")
_PAGE = re.compile(rb"<urn:page:(-?\d+)>")


def parse_records(archive: bytes) -> Iterator[tuple]:
    """Rows of ``RECORDS`` from one archive; payload figures are NULL for revisits."""
    at = 0
    while at < len(archive):
        body = archive.index(b"\r\n\r\n", at) + 4
        header = dict(m.groups() for m in map(_HEADER.fullmatch, archive[at:body].split(b"\r\n")) if m)
        end = body + int(header[b"Content-Length"])
        page, target = (_PAGE.match(header.get(k, b"")) for k in (b"WARC-Record-ID", b"WARC-Refers-To"))
        kind = header[b"WARC-Type"].decode()
        digest = header[b"WARC-Payload-Digest"].decode().removeprefix("sha256:")
        size, intact = None, None
        if kind == "response":
            payload = archive[archive.index(b"\r\n\r\n", body) + 4:end]
            size, intact = len(payload), hashlib.sha256(payload).hexdigest() == digest
        yield (page and int(page[1]), kind, target and int(target[1]), size, digest, intact,
               header[b"WARC-Target-URI"].decode())
        at = end + 4


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Records of all archives under ``path``; revisits take their payload size from the response.

    ``intact`` says whether the stored payload still has the digest of its header.
    """
    import gzip

    def parse(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = [field.split(" ")[0] for field in RECORDS.split(", ")]
        for batch in batches:
            for content in batch["content"]:
                content = gzip.decompress(content) if content[:2] == b"\x1f\x8b" else content
                yield pd.DataFrame(list(parse_records(content)), columns=names, dtype=object)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path)
    return files.select("content").mapInPandas(parse, RECORDS)


def with_originals(records: DataFrame) -> DataFrame:
    """Give revisit records the payload size and state of the response they refer to.

    Of responses that repeat a page with the same payload one stands for all, so every
    record gives one row.
    """
    originals = (records.where("record_type = 'response' AND page_id IS NOT NULL")
                 .groupBy(F.col("page_id").alias("refers_to"), "payload_digest")
                 .agg(F.max("payload_bytes").alias("original_bytes"), F.min("intact").alias("original_intact")))
    return (records.join(originals, ["refers_to", "payload_digest"], "left")
            .select("page_id", F.coalesce("payload_bytes", "original_bytes").alias("payload_bytes"),
                    "payload_digest", "record_type", "refers_to",
                    F.coalesce("intact", "original_intact").alias("intact")))


def run_archive_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages, read the archives back and describe every record."""
    path = shared_folder(spark, "archives")
    write_archives(spark.read.parquet(f"{folder}/pages.parquet"), path)
    return with_originals(read_archives(spark, path))
