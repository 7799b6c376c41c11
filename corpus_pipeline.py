"""Preparation of a training corpus: from raw documents to packed token sequences.

Each stage takes the documents that the stage before it kept, as Parquet, and returns
documents; the last one returns the places of token pieces in training sequences.
"""

from __future__ import annotations

import functools
import os

from pyspark.sql import DataFrame, SparkSession

from martforge.llm.common import shared_folder
from martforge.llm.exact_copies import keep_first_copies
from martforge.llm.packing import TOKENIZER_FILE, pack_documents
from martforge.llm.repeated_bytes import cut_repeated_bytes
from martforge.llm.similar_sets import keep_one_of_each_class
from martforge.llm.toxicity import fit_toxicity, reject_toxic


BATCH_ROWS = 1000


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a model trained on the labelled ones does not call toxic."""
    return reject_toxic(docs, fit_toxicity(docs, spark.read.parquet(f"{sf_dir}/labels.parquet")))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of every group of equal texts."""
    return keep_first_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of every class of similar texts."""
    return keep_one_of_each_class(docs)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without passages that an earlier document or an earlier place has."""
    return cut_repeated_bytes(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token pieces of all documents and their places in training sequences."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))


def small_batches(stage):
    """``stage`` with fewer documents at a time in each Python worker.

    Workers outlive a stage, so the largest batches of all stages add up in their memory.
    """
    @functools.wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)
        return stage(spark, docs, sf_dir)

    return run_stage


STAGES = [
    ("toxicity", small_batches(drop_toxic)),
    ("exact copies", small_batches(drop_exact_copies)),
    ("similar documents", small_batches(drop_near_copies)),
    ("repeated passages", small_batches(drop_repeated_passages)),
    ("packing", small_batches(pack_sequences)),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of ``sf_dir``; return the packed pieces."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = shared_folder(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
