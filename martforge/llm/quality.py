"""Quality scores from a generalised additive model with pairwise interactions.

The model is a sum of lookup tables: one per feature and one per chosen pair of
features.  Shallow trees are boosted in turn over the features, each adding a few
steps to its feature's table, so scoring is a lookup and an addition per table.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.llm.common import read_documents, texts_of
from martforge.llm.labelled import fold_of, training_sample
from martforge.llm.text_arrays import code_points, portions

FOLDS, HELD_OUT = 4, 2
THRESHOLD = 0.7
#: Labelled documents of each class that training reads at most.
TRAINING_ROWS = 10_000
FEATURES = ["log_chars", "letters", "capitals", "digits", "spaces", "line_breaks", "sentence_marks",
            "symbols", "word_length", "long_words", "distinct_words", "distinct_lines"]
BINS, ROUNDS, PAIRS, RATE = 32, 200, 6, 0.1


def _kind_table() -> np.ndarray:
    """Character kinds below 0x10000: letter, capital, digit, blank, break, sentence mark, symbol."""
    text = "".join(map(chr, range(0x10000)))
    return np.array([3 if c in " \t" else 4 if c in "\r\n" else 2 if c.isdigit() else
                     1 if c.isupper() else 0 if c.isalpha() else 5 if c in ".,;:?'\"-()" else 6
                     for c in text], np.uint8)


_KINDS = _kind_table()


def features(texts: list[str]) -> np.ndarray:
    """One row of ``FEATURES`` per text, computed from the whole text; zeros for empty texts."""
    out = np.zeros((len(texts), len(FEATURES)))
    at = 0
    for some in portions(texts):
        kinds = _KINDS[np.minimum(code_points("".join(some)), 0xFFFF)]
        ends = np.cumsum([len(t) for t in some])
        owner = np.repeat(np.arange(len(some)), [len(t) for t in some])
        counts = np.bincount(owner * 7 + kinds, minlength=7 * len(some)).reshape(-1, 7)
        sizes = np.maximum(np.diff(np.append(0, ends)), 1)
        shares = counts / sizes[:, None]
        for k, text in enumerate(some):
            words, lines = text.split(), text.split("\n")
            n = max(1, len(words))
            out[at + k] = (np.log1p(len(text)), shares[k, 0] + shares[k, 1], shares[k, 1],
                           *shares[k, 2:], (len(text) - counts[k, 3] - counts[k, 4]) / n,
                           sum(len(w) > 12 for w in words) / n, len(set(words)) / n,
                           len(set(lines)) / len(lines)) if text else 0
        at += len(some)
    return out


@dataclass
class AdditiveModel:
    """Bin edges per feature, a table per feature, and tables for pairs of features."""

    edges: list[np.ndarray]
    base: float
    single: np.ndarray
    pairs: dict[tuple[int, int], np.ndarray]

    def bins(self, values: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, v, side="right") for e, v in zip(self.edges, values.T)])

    def score(self, values: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of features."""
        bins = self.bins(values)
        total = self.base + sum(table[b] for table, b in zip(self.single, bins))
        total = total + sum(table[bins[i], bins[j]] for (i, j), table in self.pairs.items())
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def _leaf(gradient, weight):
    return gradient / (weight + 1.0)


def _tree(gradient: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Steps of a tree with up to three leaves over the bins of one feature."""
    g, w = np.append(0, np.cumsum(gradient)), np.append(0, np.cumsum(weight))
    part = lambda a, b: (g[b] - g[a]) ** 2 / (w[b] - w[a] + 1.0)
    cuts = np.arange(len(g))
    low, high = np.meshgrid(cuts, cuts, indexing="ij")
    gain = np.where(low <= high, part(0, low) + part(low, high) + part(high, len(g) - 1), -1)
    a, b = np.unravel_index(np.argmax(gain), gain.shape)
    return np.concatenate([np.full(y - x, _leaf(g[y] - g[x], w[y] - w[x]))
                           for x, y in ((0, a), (a, b), (b, len(g) - 1))])


def _corner_tree(gradient: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, float]:
    """Steps of a tree that cuts both features of a pair once, and its gain."""
    g, w = (np.pad(x.cumsum(0).cumsum(1), ((1, 0), (1, 0))) for x in (gradient, weight))
    corners = [(x, x[-1:] - x, x[:, -1:] - x, x[-1, -1] - x[-1:] - x[:, -1:] + x) for x in (g, w)]
    gain = sum(a ** 2 / (b + 1.0) for a, b in zip(*corners))
    i, j = np.unravel_index(np.argmax(gain), gain.shape)
    first, second, third, last = (_leaf(a[i, j], b[i, j]) for a, b in zip(*corners))
    table = np.empty_like(gradient)
    table[:i, :j], table[i:, :j], table[:i, j:], table[i:, j:] = first, second, third, last
    return table, float(gain[i, j] - g[-1, -1] ** 2 / (w[-1, -1] + 1.0))


def train(values: np.ndarray, labels: np.ndarray) -> AdditiveModel:
    """Boost shallow trees in turn over the features, then over the pairs that gain most."""
    n = values.shape[1]
    edges = [np.unique(np.quantile(v, np.linspace(0, 1, BINS + 1)[1:-1])) if len(v) else np.zeros(0)
             for v in values.T]
    share = (labels.sum() + 1) / (len(labels) + 2)
    model = AdditiveModel(edges, float(np.log(share / (1 - share))), np.zeros((n, BINS + 1)), {})
    if not len(labels):
        return model
    bins = model.bins(values)
    total = np.full(len(labels), model.base)

    def slopes() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return labels - p, p * (1 - p)

    for _ in range(ROUNDS):
        for k in range(n):
            g, w = (np.bincount(bins[k], x, BINS + 1) for x in slopes())
            step = RATE * _tree(g, w)
            model.single[k] += step
            total += step[bins[k]]
    side = BINS + 1

    def pair_tree(i: int, j: int) -> tuple[np.ndarray, float]:
        cell = bins[i] * side + bins[j]
        return _corner_tree(*(np.bincount(cell, x, side * side).reshape(side, side) for x in slopes()))

    chosen = sorted(itertools.combinations(range(n), 2), key=lambda p: -pair_tree(*p)[1])[:PAIRS]
    model.pairs = {pair: np.zeros((side, side)) for pair in chosen}
    for _ in range(ROUNDS // 4):
        for i, j in chosen:
            step = RATE * pair_tree(i, j)[0]
            model.pairs[i, j] += step
            total += step[bins[i], bins[j]]
    return model


def fit_quality(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> AdditiveModel:
    """Train on at most ``rows`` labelled documents of each class outside the held-out fold."""
    def measure(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"label": batch["label"],
                                "features": list(features(batch["text"].tolist()))})

    sample = training_sample(docs, labels, "quality", FOLDS, HELD_OUT, rows)
    known = sample.mapInPandas(measure, "label int, features array<double>").toPandas()
    values = np.array(known["features"].tolist(), float).reshape(-1, len(FEATURES))
    return train(values, known["label"].to_numpy(float))


def score_quality(docs: DataFrame, model: AdditiveModel) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` and ``predicted`` of every document.

    NULL texts count as empty and get the score of an empty text.
    """
    def score(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"],
                                "score": model.score(features(batch["text"].tolist()))})

    scored = texts_of(docs).mapInPandas(score, "doc_id long, score double")
    return scored.select("doc_id", (F.coalesce(fold_of(FOLDS), F.lit(-1)) == HELD_OUT).alias("held_out"),
                         "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))


def run_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Train on the labelled documents and score all documents."""
    docs = read_documents(spark, folder)
    return score_quality(docs, fit_quality(docs, spark.read.parquet(f"{folder}/labels.parquet")))
