"""Finding passages that occur more than once, without comparing all positions.

Every window of a fixed number of symbols (bytes or words) contains one anchor: the
position whose following symbols have the smallest hash.  Equal windows have their
anchor at the same offset, so only anchors whose symbols repeat can lie in a repeated
window.  Their surroundings, a short context each, are dealt out by anchor and
compared there.

Before each shuffle a task settles what it can: of anchors or contexts that repeat
inside one batch only the first is sent to the common key, the others travel under a
key of their own.  Exact copies, however many, thus never meet in one task.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martforge.llm.common import ambiguous_ids
from martforge.llm.text_arrays import mixed, portions

_FACTOR = np.uint64(0x9E3779B97F4A7C15)
CONTEXTS = "key long, doc_id long, at long, low long, high long, context binary"
SPANS = "doc_id long, start long, stop long"


@dataclass(frozen=True)
class Passages:
    """What counts as a repeated passage.

    ``symbols`` turns texts into hashes of their symbols and the places where each
    text begins; ``cut`` gives the bytes of symbols ``low`` to ``high`` of a text
    prepared by ``split``.  ``gram`` is a power of two.  With ``keep_first`` the first
    occurrence of a passage is not reported.
    """

    window: int
    gram: int
    keep_first: bool
    symbols: Callable[[list[str]], tuple[np.ndarray, np.ndarray]]
    split: Callable[[str], object]
    cut: Callable[[object, int, int], bytes]

    @property
    def reach(self) -> int:
        """Largest offset of an anchor in its window."""
        return self.window - self.gram


def anchors(symbols: np.ndarray, begins: np.ndarray, rule: Passages) -> tuple[np.ndarray, np.ndarray]:
    """Places of all anchors in ``symbols`` and the hashes of their grams."""
    n = len(symbols) - rule.window + 1
    if n <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    grams, width = symbols.astype(np.uint64), 1
    while width < rule.gram:
        grams = grams[:-width] * _FACTOR + (grams[width:] ^ (grams[width:] >> np.uint64(29)))
        width *= 2
    grams = mixed(grams)
    bits = np.uint64(len(grams).bit_length())
    least = (grams >> bits << bits) | np.arange(len(grams), dtype=np.uint64)
    width, places = 1, rule.reach + 1
    while width * 2 <= places:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    if places > width:
        least = np.minimum(least[:width - places], least[places - width:])
    sizes = np.maximum(np.diff(begins) - rule.window + 1, 0)
    whole = np.repeat(begins[:-1] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
    found = np.unique(least[whole] & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    return found, grams[found]


def _repeated_anchors(texts: DataFrame, rule: Passages) -> DataFrame:
    """``doc_id`` and ``places`` of the anchors whose grams occur more than once."""
    def find(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch = batch[batch["doc_id"].notna()]
            ids, done = batch["doc_id"].to_numpy(np.int64), 0
            for some in portions(batch["text"].tolist()):
                symbols, begins = rule.symbols(some)
                at, grams = anchors(symbols, begins, rule)
                owner = np.searchsorted(begins, at, side="right") - 1
                _, first, which, count = np.unique(grams, return_index=True, return_inverse=True,
                                                   return_counts=True)
                settled = count[which] > 1
                alone = settled & (first[which] != np.arange(len(at)))
                own = mixed(ids[done + owner].astype(np.uint64))
                # 48 bits tell grams apart well enough here, and zero bytes at a row's end compress.
                keys = np.where(alone, own, grams) >> np.uint64(16)
                yield pd.DataFrame({"doc_id": ids[done + owner], "at": at - begins[owner],
                                    "settled": settled, "key": keys.astype(np.int64)})
                done += len(some)

    found = texts.mapInPandas(find, "doc_id long, at long, settled boolean, key long")
    same = F.count(F.lit(1)).over(Window.partitionBy("key"))
    return (found.withColumn("same", same).where(F.col("settled") | (F.col("same") > 1))
            .groupBy("doc_id").agg(F.collect_list(F.col("at").cast("int")).alias("places")))


def _contexts(texts: DataFrame, places: DataFrame, rule: Passages) -> DataFrame:
    """The surroundings of every repeated anchor; without text where the batch settles them."""
    names = [field.split()[0] for field in CONTEXTS.split(", ")]

    def surround(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch = batch[batch["places"].notna()].sort_values("doc_id")
            seen: dict[bytes, int] = {}
            rows: list[tuple] = []
            repeated: set[int] = set()

            def settled(doc_id: int, low: int, high: int) -> tuple:
                return -1 - zlib.crc32(b"%d" % doc_id), doc_id, low, low, high, None

            for doc_id, text, places in zip(batch["doc_id"], batch["text"], batch["places"]):
                parts = rule.split(text)
                runs: list[list[int]] = []
                for at in sorted(places.tolist()):
                    low, high = max(0, at - rule.reach), min(len(parts), at + rule.window)
                    context = rule.cut(parts, low, high)
                    first = seen.setdefault((at - low).to_bytes(2, "little") + context, len(rows))
                    if first == len(rows):
                        gram = rule.cut(parts, at, at + rule.gram)
                        rows.append((zlib.crc32(gram), doc_id, at, low, high, context))
                    elif rows[first][1:3] != (doc_id, at):
                        if high - low >= rule.window:
                            if runs and low <= runs[-1][1]:
                                runs[-1][1] = high
                            else:
                                runs.append([low, high])
                        if not rule.keep_first and first not in repeated:
                            repeated.add(first)
                            rows.append(settled(rows[first][1], *rows[first][3:5]))
                rows += [settled(doc_id, *run) for run in runs]
                if len(rows) > 50_000:
                    yield pd.DataFrame(rows, columns=names)
                    rows, seen, repeated = [], {}, set()
            yield pd.DataFrame(rows, columns=names)

    return texts.join(places, "doc_id", "left").mapInPandas(surround, CONTEXTS)


def repeated_spans(texts: DataFrame, rule: Passages,
                   compare: Callable[[list[bytes], np.ndarray, Passages], Iterator]) -> DataFrame:
    """Spans of symbols that repeated windows cover: ``doc_id``, ``start``, ``stop``.

    ``compare`` gets the contexts of whole anchor groups in document order, with the
    offsets of their anchors, and yields for every possible offset of the anchor in a
    window the class of each context's window (-1: the context is too short).
    """
    def settle(rows: pd.DataFrame) -> pd.DataFrame:
        whole = rows["context"].isna()
        sure = rows[whole & (rows["high"] - rows["low"] >= rule.window)]
        spans = [pd.DataFrame({"doc_id": sure["doc_id"], "start": sure["low"], "stop": sure["high"]})]
        rows = rows[~whole].sort_values(["doc_id", "at"], ignore_index=True)
        if len(rows) > 1:
            at = rows["at"].to_numpy()
            place = np.stack([rows["doc_id"].to_numpy(np.int64), at])
            least, most = np.full(len(rows), rule.window), np.full(len(rows), -1)
            for offset, kinds in compare(rows["context"].tolist(), at - rows["low"].to_numpy(), rule):
                usable = np.flatnonzero(kinds >= 0)
                if not len(usable):
                    continue
                _, first, which = np.unique(kinds[usable], return_index=True, return_inverse=True)
                first = usable[first[which]]
                later = (place[:, first] != place[:, usable]).any(axis=0)
                hit = usable[later] if rule.keep_first else np.union1d(usable[later], first[later])
                least[hit], most[hit] = np.minimum(least[hit], offset), offset
            hit = most >= 0
            spans.append(pd.DataFrame({"doc_id": place[0, hit], "start": (at - most)[hit],
                                       "stop": (at - least + rule.window)[hit]}))
        return pd.concat(spans, ignore_index=True)

    def settle_groups(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Rows come sorted by key; a group that a batch ends in waits for the next batch."""
        waiting: list[pd.DataFrame] = []
        for batch in batches:
            keys = batch["key"].to_numpy()
            if not len(keys):
                continue
            last = int(np.searchsorted(keys, keys[-1]))
            if last or (waiting and waiting[-1]["key"].iat[-1] != keys[0]):
                yield settle(pd.concat([*waiting, batch[:last]], ignore_index=True))
                waiting = []
            waiting.append(batch[last:])
        if waiting:
            yield settle(pd.concat(waiting, ignore_index=True))

    contexts = _contexts(texts, _repeated_anchors(texts, rule), rule)
    return (contexts.repartition("key").sortWithinPartitions("key")
            .mapInPandas(settle_groups, SPANS))


def gathered_spans(texts: DataFrame, spans: DataFrame) -> DataFrame:
    """One row per document with the array ``spans`` of (start, stop) found in it.

    Ids that ``texts`` gives to different texts are left out: their spans can't be told apart.
    """
    return (spans.groupBy("doc_id").agg(F.collect_set(F.struct("start", "stop")).alias("spans"))
            .join(ambiguous_ids(texts), "doc_id", "left_anti"))


def with_spans(texts: DataFrame, spans: DataFrame) -> DataFrame:
    """``texts`` with the array ``spans`` found in each, NULL where there is none."""
    return texts.join(gathered_spans(texts, spans), "doc_id", "left")


def merged_spans(spans) -> list[tuple[int, int]]:
    """Disjoint maximal runs that the given spans cover, in order."""
    out: list[list[int]] = []
    for start, stop in sorted((s["start"], s["stop"]) for s in (() if spans is None else spans)):
        if out and start <= out[-1][1]:
            out[-1][1] = max(out[-1][1], stop)
        else:
            out.append([start, stop])
    return [tuple(s) for s in out]
