"""MinHash fingerprints of documents, and near duplicates found with them.

A fingerprint holds, for each of ``PERMUTATIONS`` universal hash permutations, 16
bits of the smallest permuted shingle hash.  The share of equal places of two
fingerprints estimates the Jaccard similarity of their shingle sets.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.llm.common import read_documents, texts_of
from martforge.llm.text_arrays import portions, shingles

PERMUTATIONS = 128
BANDS, BAND_PLACES = 21, 6
#: Target bytes of text in one range of neighbouring documents.
RANGE_BYTES = 8 << 20

_random = np.random.default_rng(20)
_FACTORS = _random.integers(0, 1 << 31, (PERMUTATIONS, 1), dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_SHIFTS = _random.integers(0, 1 << 32, (PERMUTATIONS, 1), dtype=np.uint32)


def signature(hashes: np.ndarray) -> np.ndarray:
    """The 16-bit MinHash places of a set of shingle hashes; all ones for the empty set."""
    least = np.full(PERMUTATIONS, 0xFFFFFFFF, np.uint32)
    short = (hashes >> np.uint64(32)).astype(np.uint32)
    for at in range(0, len(short), 2048):
        least = np.minimum(least, (_FACTORS * short[at:at + 2048] + _SHIFTS).min(axis=1))
    return (least ^ (least >> np.uint32(16))).astype("<u2")


def signatures(texts: list[str]) -> list[np.ndarray]:
    """Signatures of whole texts."""
    return [signature(s) for some in portions(texts) for s in shingles(some)]


def likeness(one: np.ndarray, other: np.ndarray) -> float:
    """Share of equal places, from 0 to 1."""
    return float((one == other).mean())


def _neighbour_ranges(docs: DataFrame) -> DataFrame:
    """Documents dealt into ranges of ``doc_id``, each with a copy of the document that follows it.

    Documents follow each other by descending ``doc_id``; the largest follows the
    smallest.  The driver holds two numbers per range, never a text.
    """
    docs = docs.withColumn("place", F.coalesce("doc_id", F.lit(-(1 << 63))))
    size = docs.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    ranges = 1 + size // RANGE_BYTES
    bounds = sorted(set(docs.approxQuantile("place", [k / ranges for k in range(1, ranges)],
                                            0.1 / ranges))) if ranges > 1 else []
    limits = np.array(bounds)

    @F.pandas_udf("int")
    def range_of(place: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(limits, place.to_numpy(np.float64)).astype(np.int32))

    dealt = docs.withColumn("range", range_of("place"))
    tops = sorted(tuple(r) for r in dealt.groupBy("range").agg(F.max("place")).collect())
    after = {top: tops[(k + 1) % len(tops)][0] for k, (_, top) in enumerate(tops)}
    largest = np.array(sorted(after), np.int64)
    target = np.array([after[t] for t in largest.tolist()], np.int32)

    @F.pandas_udf("int")
    def follows(place: pd.Series) -> pd.Series:
        at = np.minimum(np.searchsorted(largest, place.to_numpy(np.int64)), len(largest) - 1)
        return pd.Series(target[at]).where(largest[at] == place.to_numpy(), None).astype("Int32")

    copies = F.array_compact(F.array(F.struct("range", F.lit(False).alias("copy")),
                                     F.when(follows("place").isNotNull(),
                                            F.struct(follows("place").alias("range"),
                                                     F.lit(True).alias("copy")))))
    return (dealt.withColumn("to", F.explode(copies)).select("doc_id", "place", "text", "to.*")
            .repartition("range")
            .sortWithinPartitions("range", "copy", F.desc("place")))


FINGERPRINTS = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
                "edited_fingerprint string, near_edited double, near_next double")


def edited(text: str, following: str) -> str:
    """``text`` with its last half replaced by the start of the following text."""
    half = len(text) // 2
    return text[:len(text) - half] + following[:half]


def compare_with_next(docs: DataFrame) -> DataFrame:
    """Fingerprints of all documents and of texts whose last half comes from the next document.

    The next document is the one with the next smaller ``doc_id`` (after the
    smallest: the largest).  Returns one row per document with both fingerprints,
    the likeness of the document to its edited text and to the next document.
    NULL texts count as empty; two empty texts have likeness 1.  Rows without a
    ``doc_id`` come last in the order.
    """
    def describe(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting = None
        for batch in batches:
            rows = []
            texts = batch["text"].tolist()
            ids = batch["doc_id"].astype("Int64").tolist()
            spans = zip(ids, texts, signatures(texts), batch["range"], batch["copy"])
            for doc_id, text, own, part, copy in spans:
                if waiting and waiting[3] == part and not waiting[4]:
                    rows.append((*waiting[:3], edited(waiting[1], text), own))
                waiting = (doc_id, text, own, part, copy)
            made = signatures([r[3] for r in rows])
            yield pd.DataFrame(
                [(i, len(text), hashlib.sha256(new.encode()).hexdigest(), own.tobytes().hex(),
                  of_new.tobytes().hex(), likeness(own, of_new), likeness(own, following))
                 for (i, text, own, new, following), of_new in zip(rows, made)],
                columns=["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
                         "near_edited", "near_next"])

    return _neighbour_ranges(texts_of(docs)).mapInPandas(describe, FINGERPRINTS)


def near_duplicates(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Documents and the smallest ``doc_id`` that shares a signature band with them.

    Columns ``doc_id``, ``near_id`` and ``jaccard``, which is computed from the
    whole shingle sets and is at least ``threshold``.  Every band bucket is reduced
    to its smallest ``doc_id`` before the shuffle, so a large group of copies gives
    one row per document and band.
    """
    texts = texts_of(docs).where(F.col("doc_id").isNotNull())

    def bands(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(doc_id, f"{k}:{own[k * BAND_PLACES:(k + 1) * BAND_PLACES].tobytes().hex()}")
                    for doc_id, own in zip(batch["doc_id"], signatures(batch["text"].tolist()))
                    for k in range(BANDS)]
            yield pd.DataFrame(rows, columns=["doc_id", "band"])

    def verify(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            pairs = zip(shingles(batch["text"].tolist()), shingles(batch["near_text"].tolist()))
            common = [(len(np.intersect1d(a, b, assume_unique=True)), len(a) + len(b)) for a, b in pairs]
            yield batch[["doc_id", "near_id"]].assign(
                jaccard=[c / (n - c) if n else 1.0 for c, n in common])

    banded = texts.mapInPandas(bands, "doc_id long, band string")
    firsts = banded.groupBy("band").agg(F.min("doc_id").alias("near_id"))
    pairs = banded.join(firsts, "band").where("doc_id > near_id").select("doc_id", "near_id").distinct()
    near = texts.select(F.col("doc_id").alias("near_id"), F.col("text").alias("near_text"))
    return (pairs.join(texts, "doc_id").join(near, "near_id")
            .mapInPandas(verify, "doc_id long, near_id long, jaccard double")
            .where(F.col("jaccard") >= threshold))


def run_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents and their edited texts."""
    return compare_with_next(read_documents(spark, folder))
