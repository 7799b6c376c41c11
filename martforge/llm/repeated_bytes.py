"""Removal of long byte strings that already occurred in the corpus.

The text that follows every repeated anchor is a suffix.  Suffixes of one anchor are
ordered by deep-shallow sorting, and so are the reversed texts before it.  Neighbours
in both orders show how far each passage extends to either side, and with that every
100-byte window that has an earlier copy.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.llm.anchors import (Passages, gathered_spans, merged_spans, repeated_spans,
                                   with_spans)
from martforge.llm.common import read_documents, texts_of, whole_text
from martforge.llm.suffix_sorting import SHALLOW, sort_strings

WINDOW = 100


def _bytes_of(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    encoded = [text.encode() for text in texts]
    return (np.frombuffer(b"".join(encoded), np.uint8),
            np.cumsum([0, *map(len, encoded)]))


def window_classes(contexts: list[bytes], anchors: np.ndarray,
                   rule: Passages) -> Iterator[tuple[int, np.ndarray]]:
    """For each offset of the anchor in a window, numbers that are equal for equal windows."""
    after = [c[a:] for c, a in zip(contexts, anchors.tolist())]
    before = [c[:a][::-1] for c, a in zip(contexts, anchors.tolist())]
    sides = []
    for strings in (after, before):
        if strings is before:
            # Short common parts matter on this side: padding moves them past the shallow depth.
            strings = [b"\0" * SHALLOW + s for s in strings]
        order, shared = sort_strings(strings)
        sides.append((order, shared - SHALLOW * (len(sides) == 1), np.array([len(s) for s in strings])
                      - SHALLOW * (len(sides) == 1)))
    for offset in range(rule.reach + 1):
        kinds, usable = np.zeros(len(contexts), np.int64), np.ones(len(contexts), bool)
        for (order, shared, sizes), needed in zip(sides, (rule.window - offset, offset)):
            number = np.empty(len(order), np.int64)
            number[order] = np.cumsum(shared < needed)
            kinds = kinds * (len(order) + 1) + number
            usable &= sizes >= needed
        yield offset, np.where(usable, kinds, -1)


REPEATED_BYTES = Passages(WINDOW, SHALLOW, True, _bytes_of, str.encode, lambda raw, a, b: raw[a:b])

REMAINDERS = ("doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, "
              "kept binary")


def remove_repeated_bytes(docs: DataFrame, rule: Passages = REPEATED_BYTES) -> DataFrame:
    """What is left of each document without bytes in windows that occurred before.

    Occurrences are ordered by ``doc_id`` and start; windows never cross documents
    and are judged on the input.  ``kept`` holds the remaining UTF-8 bytes, and
    ``n_spans`` counts the removed runs.  NULL texts count as empty.  Rows without a
    ``doc_id`` are left whole and do not count as earlier copies; rows that repeat a
    ``doc_id`` and text count as one document.  Different texts under one ``doc_id`` are
    left whole.
    """
    texts = texts_of(docs)

    def remove(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text, spans in zip(batch["doc_id"], batch["text"], batch["spans"]):
                raw, kept, at = text.encode(), [], 0
                runs = merged_spans(spans)
                for start, stop in runs:
                    kept.append(raw[at:start])
                    at = stop
                left = b"".join([*kept, raw[at:]])
                rows.append((doc_id, len(raw), len(raw) - len(left), len(runs),
                             hashlib.sha256(left).hexdigest(), left))
            yield pd.DataFrame(rows, columns=[f.split()[0] for f in REMAINDERS.split(", ")])

    spans = repeated_spans(texts, rule, window_classes)
    return with_spans(texts, spans).mapInPandas(remove, REMAINDERS)


def cut_repeated_bytes(docs: DataFrame, rule: Passages = REPEATED_BYTES) -> DataFrame:
    """``docs`` with repeated windows cut out of ``text``, and ``n_chars`` counted anew if there.

    Every row and column stays; different texts under one ``doc_id`` stay whole.  A character of which only some bytes are repeated
    goes as a whole.  Texts that were NULL become empty.
    """
    @F.pandas_udf("string")
    def cut(texts: pd.Series, spans: pd.Series) -> pd.Series:
        out = []
        for text, found in zip(texts, spans):
            raw, kept, at = text.encode(), [], 0
            for start, stop in merged_spans(found):
                kept.append(raw[at:start].decode(errors="ignore"))
                at = stop
            out.append("".join([*kept, raw[at:].decode(errors="ignore")]))
        return pd.Series(out, dtype=object)

    texts = texts_of(docs)
    found = gathered_spans(texts, repeated_spans(texts, rule, window_classes))
    left = (docs.join(found.withColumnRenamed("spans", "_repeated"), "doc_id", "left")
            .withColumn("text", cut(whole_text(), "_repeated")))
    if "n_chars" in docs.columns:
        left = left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return left.select(docs.columns)


def run_repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats earlier text, over all documents."""
    return remove_repeated_bytes(read_documents(spark, folder)).drop("kept")
