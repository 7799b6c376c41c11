"""Removal of word passages that occur more than once in the corpus.

Spark brings together the surroundings of repeated anchors.  Every window of words that
holds the anchor is hashed, and windows with equal hashes at the same offset are repeats.
Only whole windows decide what is removed, so no longest match is needed.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from martforge.llm.anchors import Passages, merged_spans, repeated_spans, with_spans
from martforge.llm.common import read_documents, texts_of
from martforge.llm.text_arrays import mixed, word_hashes

WINDOW = 35
_words = re.compile(rb"[^\x20\x09-\x0D]+").findall
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def words_of(text: str) -> list[bytes]:
    """The words of a text in UTF-8."""
    return _words(text.encode())


def window_index(blocks: list[bytes], anchors: np.ndarray,
                 rule: Passages) -> Iterator[tuple[int, np.ndarray]]:
    """For each offset of the anchor in a window, the hash of every block's window there."""
    words, begins = word_hashes([block.decode() for block in blocks])
    sizes = np.diff(begins)
    padded = np.append(words, np.zeros(rule.window, np.uint64))
    windows = np.zeros(len(words) + 1, np.uint64)
    for k in range(rule.window):
        windows = windows * _FACTOR + padded[k:k + len(windows)]
    windows = (mixed(windows) >> np.uint64(1)).astype(np.int64)
    for offset in range(rule.reach + 1):
        start = anchors - offset
        usable = (start >= 0) & (start + rule.window <= sizes)
        yield offset, np.where(usable, windows[np.where(usable, begins[:-1] + start, 0)], -1)


REPEATED_WORDS = Passages(WINDOW, 8, False, word_hashes, words_of,
                          lambda words, a, b: b" ".join(words[a:b]))

REMAINDERS = "doc_id long, n_words long, n_removed long, kept_sha256 string, kept string"


def remove_repeated_words(docs: DataFrame, rule: Passages = REPEATED_WORDS) -> DataFrame:
    """What is left of each document without words in windows that also occur elsewhere.

    All occurrences go, the first one too; windows never cross documents and are
    judged on the input.  ``kept`` holds the remaining words joined by single spaces.
    NULL texts have no words.  Rows without a ``doc_id`` are left whole and do not
    count as occurrences; rows that repeat a ``doc_id`` and text count as one document.
    Different texts under one ``doc_id`` are left whole.
    """
    texts = texts_of(docs)

    def remove(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text, spans in zip(batch["doc_id"], batch["text"], batch["spans"]):
                words, kept, at = words_of(text), [], 0
                for start, stop in merged_spans(spans):
                    kept += words[at:start]
                    at = stop
                kept += words[at:]
                left = b" ".join(kept)
                rows.append((doc_id, len(words), len(words) - len(kept),
                             hashlib.sha256(left).hexdigest(), left.decode()))
            yield pd.DataFrame(rows, columns=[f.split()[0] for f in REMAINDERS.split(", ")])

    spans = repeated_spans(texts, rule, window_index)
    return with_spans(texts, spans).mapInPandas(remove, REMAINDERS)


def run_repeated_words(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document's words occurs elsewhere, over all documents."""
    return remove_repeated_words(read_documents(spark, folder)).drop("kept")
