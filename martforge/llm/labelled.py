"""Bounded samples of labelled documents for training."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martforge.llm.common import texts_of


def fold_of(folds: int) -> Column:
    """The fold of a document: CRC-32 of its id as text, modulo ``folds``."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def training_sample(docs: DataFrame, labels: DataFrame, label: str, folds: int, held_out: int,
                    rows: int) -> DataFrame:
    """``doc_id``, ``text`` and ``label`` of at most ``rows`` labelled documents of each class.

    Rows of the fold ``held_out`` are never used.  The chosen ids are broadcast: two
    times ``rows`` of them at most.
    """
    usable = (labels.select("doc_id", F.col(label).cast("int").alias("label"))
              .where(F.col("label").isin(0, 1) & (fold_of(folds) != held_out)))
    chosen = [usable.where(F.col("label") == k).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
              for k in (0, 1)]
    return texts_of(docs).join(F.broadcast(chosen[0].unionAll(chosen[1])), "doc_id")
