"""Toxicity scores from a support vector machine with a gapped subsequence kernel.

The kernel compares two words by the three-letter subsequences they share; letters
in between weaken a match but do not prevent it, so an insult with inserted or
separated letters stays close to the plain one.  The machine works on the Nystroem
map of a few landmark words.  Its decision is linear in the subsequences, hence all
landmarks collapse into one weight per subsequence, and whole texts are scored by
lookups in that table.

Insults are found by their stems, so that a word with many endings counts as one.  A
word that ordinary texts hardly ever use makes a document toxic at its first place.
Stems with many endings, or that ordinary texts also form by chance, do so only if they
come back often enough for the length of the text; a second table finds these words.
"""

from __future__ import annotations

import functools
import re
import unicodedata
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.llm.common import read_documents, texts_of, whole_text
from martforge.llm.labelled import fold_of, training_sample
from martforge.llm.text_arrays import code_points, portions

FOLDS, HELD_OUT = 5, 0
THRESHOLD = 0.5
#: Labelled documents of each class that training reads at most.
TRAINING_ROWS = 2_000
#: Words of each insulting stem that training uses, and ordinary words among the landmarks.
FORMS, ORDINARY_LANDMARKS = 12, 48
ORDINARY_WORDS = 6_000
#: A typical stem has at least so many places in toxic texts and is so many times as frequent there.
SMALLEST, LIFT = 4, 10
#: Toxic places for each ordinary one, and one more, of a word that counts at its first place.
PLAIN = 20
#: Spans of a subsequence as the offsets of its second and third letter, and the decay per gap.
SPANS = [(a, b) for b in range(2, 7) for a in range(1, b)]
DECAY = 0.7
LETTERS = 28
_LOOKALIKES = dict(zip("013457@$", "oieastas"))
BLANK = 255


@functools.cache
def _letters() -> np.ndarray:
    """Code of each character below 0x3000: 1 to 26 for a to z and their variants, 27 for other
    letters, 0 for characters that only fill gaps, ``BLANK`` for white space."""
    table = np.zeros(0x3000, np.uint8)
    for c in range(0x3000):
        char = chr(c)
        plain = unicodedata.normalize("NFKD", _LOOKALIKES.get(char, char))[0].lower()
        table[c] = (BLANK if char.isspace() else ord(plain) - 96 if "a" <= plain <= "z"
                    else 27 if char.isalpha() else 0)
    return table


def _units(chars: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Letter codes and the number of the word each character belongs to.

    White space between two single characters counts as a gap inside a word, which
    joins words whose letters are spaced out.
    """
    codes = np.where(chars < 0x3000, _letters()[np.minimum(chars, 0x2FFF)], 27).astype(np.int32)
    blank = np.concatenate([[True, True], codes == BLANK, [True, True]])
    here = slice(2, -2)
    single_before = ~blank[1:-3] & blank[:-4]
    single_after = ~blank[3:-1] & blank[4:]
    gap = blank[here] & single_before & single_after
    ends = blank[here] & ~gap
    codes[blank[here]] = 0
    return codes, np.cumsum(ends)


def _subsequences(codes: np.ndarray, units: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
    """Places, codes and weights of the three-letter subsequences inside words."""
    n = len(codes)
    for a, b in SPANS:
        if n <= b:
            break
        first, second, third = codes[:n - b], codes[a:n - b + a], codes[b:]
        at = np.flatnonzero((units[:n - b] == units[b:]) & (first > 0) & (second > 0) & (third > 0))
        yield at, (first[at] * LETTERS + second[at]) * LETTERS + third[at], DECAY ** (b - 2)


def word_features(words: list[str]) -> np.ndarray:
    """Subsequence weights of each word, scaled by the word's number of subsequences."""
    out = np.zeros((len(words), LETTERS ** 3), np.float32)
    codes, units = _units(code_points("\n\n".join(words)))
    order = np.cumsum([0, *(len(w) + 2 for w in words)])
    size = np.zeros(len(words))
    for at, sub, weight in _subsequences(codes, units):
        row = np.searchsorted(order, at, side="right") - 1
        np.add.at(out, (row, sub), weight)
        size += np.bincount(row, minlength=len(words)) * weight ** 2
    return out / np.sqrt(np.maximum(size, 1))[:, None]


@dataclass
class SubsequenceMachine:
    """Weights of every subsequence for plain and for repeated insults, and two logistic curves.

    ``slope`` and ``shift`` turn the decision of the most toxic word into a probability;
    ``evidence`` does so with the number of repeated insults, the number of words and 1.
    """

    weights: np.ndarray
    slope: float
    shift: float
    bias: float
    evidence: np.ndarray

    def decisions(self, texts: list[str]) -> np.ndarray:
        """For each text the decision of its most toxic word, its repeated insults and its words."""
        out = np.zeros((len(texts), 3))
        done = 0
        for some in portions(texts):
            joined = "\n\n".join(some) + "\n\n"
            codes, units = _units(code_points(joined))
            total, size = np.zeros((2, units[-1] + 1)), np.zeros(units[-1] + 1)
            for at, sub, weight in _subsequences(codes, units):
                unit = units[at]
                for row, weights in zip(total, self.weights):
                    row += np.bincount(unit, weights[sub], len(row)) * weight
                size += np.bincount(unit, minlength=len(size)) * weight ** 2
            total /= np.sqrt(np.maximum(size, 1))
            begins = units[np.cumsum([0, *(len(t) + 2 for t in some[:-1])])]
            out[done:done + len(some)] = np.column_stack([
                np.maximum.reduceat(total[0], begins),
                np.add.reduceat((total[1] + self.bias > 0) & (size > 0), begins, dtype=int),
                np.add.reduceat(size > 0, begins, dtype=int)])
            done += len(some)
        return out

    def score(self, texts: list[str]) -> np.ndarray:
        """Probability of label 1 for each text."""
        top, repeated, words = self.decisions(texts).T
        plain = self.slope * top + self.shift
        often = np.where(repeated > 0, _evidence(repeated, words) @ self.evidence, -np.inf)
        return 1 / (1 + np.exp(-np.clip(np.maximum(plain, often), -30, 30)))


def _sentences(texts: list[str], labels: np.ndarray) -> Iterator[tuple[list[str], int]]:
    """The words of every sentence, between empty strings, and the label of its document."""
    for text, label in zip(texts, labels):
        for sentence in re.split(r"[.!?\n]+", text):
            yield ["", *re.findall(r"\w+", sentence.lower()), ""], int(label)


def _places(texts: list[str], labels: np.ndarray) -> tuple[Counter, Counter]:
    """In how many places ordinary and toxic texts have each word.

    A word counts once per pair of neighbouring words, so text that is copied into
    many documents counts once.
    """
    counts, seen = (Counter(), Counter()), (set(), set())
    for words, label in _sentences(texts, labels):
        for place in zip(words, words[1:], words[2:]):
            # Hashes take a fraction of the memory of the words.
            if len(place[1]) > 2 and (key := hash(place)) not in seen[label]:
                seen[label].add(key)
                counts[label][place[1]] += 1
    return counts


def insulting_stems(ordinary: Counter, toxic: Counter) -> list[str]:
    """Beginnings of words that are typical of toxic texts.

    A stem is typical if it is at least ``LIFT`` times as frequent in toxic texts and if
    chance alone would hardly give one such stem among all beginnings.  What other insults
    are how common does not matter.  Of stems that continue each other the clearest is taken.
    """
    counts = Counter(), Counter()
    for own, words in zip(counts, (ordinary, toxic)):
        for word, n in words.items():
            for end in range(3, len(word) + 1):
                own[word[:end]] += n
    all_ordinary, all_toxic = 1 + sum(ordinary.values()), 1 + sum(toxic.values())
    share = all_toxic / (all_ordinary + all_toxic)
    found = []
    for stem, n in counts[1].items():
        other = counts[0][stem]
        often = n / all_toxic * all_ordinary
        if n < SMALLEST or often < LIFT * (other + 1):
            continue
        clear = n * np.log(n / (n + other) / share)
        if other:
            clear += other * np.log(other / (n + other) / (1 - share))
        if clear > np.log(len(counts[1])) + 3:
            found.append((-clear, stem))
    stems: list[str] = []
    for _, stem in sorted(found):
        if not any(stem.startswith(s) or s.startswith(stem) for s in stems):
            stems.append(stem)
    return stems


def _support_vector_weights(x: np.ndarray, y: np.ndarray, cost: np.ndarray) -> np.ndarray:
    """Linear machine with squared hinge loss, by Newton steps; the last weight is the bias."""
    x = np.column_stack([x, np.ones(len(x))])
    ridge = np.eye(x.shape[1]) * 1e-2
    w = np.zeros(x.shape[1])
    for _ in range(50):
        inside = y * (x @ w) < 1
        xs = x[inside] * cost[inside, None]
        new = np.linalg.solve(xs.T @ x[inside] + ridge, xs.T @ y[inside])
        if np.abs(new - w).max() < 1e-6:
            break
        w = (w + new) / 2 if _ > 10 else new
    return w


def _word_weights(typical: list[str], ordinary: list[str]) -> tuple[np.ndarray, float]:
    """Weight of every subsequence, and the bias, that tell typical from ordinary words."""
    near = np.random.default_rng(7).permutation(len(ordinary))[:ORDINARY_LANDMARKS]
    landmarks = word_features([*typical, *(ordinary[k] for k in near)])
    kernel = landmarks @ landmarks.T
    values, vectors = np.linalg.eigh(kernel.astype(float))
    good = values > 1e-4 * values.max()
    whiten = vectors[:, good] / np.sqrt(values[good])
    mapped = np.concatenate([word_features(part) @ landmarks.T for part in
                             (typical, *(ordinary[k:k + 500] for k in range(0, len(ordinary), 500)))])
    y = np.where(np.arange(len(mapped)) < len(typical), 1.0, -1.0)
    cost = np.where(y > 0, len(ordinary) / len(typical), 1.0)
    weights = _support_vector_weights(mapped @ whiten, y, cost)
    return landmarks.T @ (whiten @ weights[:-1]), float(weights[-1])


def _evidence(repeated: np.ndarray, words: np.ndarray) -> np.ndarray:
    """What the probability of a text with repeated insults depends on."""
    return np.column_stack([repeated, words / 100, np.ones(len(words))])


def _logistic_weights(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Logistic regression with a small ridge, by Newton steps."""
    w = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        curve = x.T @ (x * (p * (1 - p))[:, None]) + 0.1 * np.eye(len(w))
        w += np.linalg.solve(curve, x.T @ (y - p) - 0.1 * w)
    return w


def train(texts: list[str], labels: np.ndarray) -> SubsequenceMachine:
    """Train on labelled documents; without typical insults the score is constant."""
    places = _places(texts, labels)
    common = [sorted(some, key=lambda w: (-some[w], w)) for some in places]
    stems = insulting_stems(*places)
    share = (labels.sum() + 1) / (len(labels) + 20)
    machine = SubsequenceMachine(np.zeros((2, LETTERS ** 3)), 0.0, float(np.log(share / (1 - share))),
                                 0.0, np.array([0.0, 0.0, -30.0]))
    ordinary = [w for w in common[0] if not w.startswith(tuple(stems))]
    if not stems or not ordinary:
        return machine
    picked = np.random.default_rng(7).permutation(len(ordinary))[:ORDINARY_WORDS // 2]
    ordinary = list(dict.fromkeys([*ordinary[:ORDINARY_WORDS // 2], *(ordinary[k] for k in picked)]))
    plain, repeated = [], []
    for stem in stems:
        forms = [w for w in common[1] if w.startswith(stem)]
        most, every = places[1][forms[0]], sum(places[1][w] for w in forms)
        chance = sum(n for w, n in places[0].items() if w.startswith(stem))
        one_word = 2 * most >= every >= PLAIN * (chance + 1)
        (plain if one_word else repeated).extend(w for w in forms[:FORMS] if 4 * places[1][w] >= most)
    if plain:
        # Spaced out letters are examples too: they share only the widest subsequences.
        machine.weights[0], _ = _word_weights([*plain, *map(" ".join, plain)], ordinary)
    if repeated:
        machine.weights[1], machine.bias = _word_weights(repeated, ordinary)
    top, often, words = machine.decisions(texts).T
    if plain:
        # The curve passes 0.5 halfway between ordinary documents and plain insults.
        insult = float(np.median(word_features(plain) @ machine.weights[0]))
        clean = float(np.quantile(top[labels == 0], 0.999)) if (labels == 0).any() else 0.0
        machine.slope = 6 / max(insult - clean, 1e-3)
        machine.shift = -machine.slope * (insult + clean) / 2
    unsure = (machine.slope * top + machine.shift < 0) & (often > 0)
    if repeated and unsure.any():
        machine.evidence = _logistic_weights(_evidence(often, words)[unsure], labels[unsure])
    return machine


def fit_toxicity(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> SubsequenceMachine:
    """Train on at most ``rows`` labelled documents of each class outside the held-out fold."""
    known = training_sample(docs, labels, "toxic", FOLDS, HELD_OUT, rows).toPandas()
    return train(known["text"].tolist(), known["label"].to_numpy(int))


def score_toxicity(docs: DataFrame, machine: SubsequenceMachine) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` and ``predicted`` of every document.

    Whole texts are scored.  NULL texts count as empty and get the score of a text
    without any insult.
    """
    def score(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"],
                                "score": machine.score(batch["text"].tolist())})

    scored = texts_of(docs).mapInPandas(score, "doc_id long, score double")
    return scored.select("doc_id", (F.coalesce(fold_of(FOLDS), F.lit(-1)) == HELD_OUT).alias("held_out"),
                         "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))


def reject_toxic(docs: DataFrame, machine: SubsequenceMachine) -> DataFrame:
    """``docs`` without the documents whose score reaches ``THRESHOLD``; all columns stay."""
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(machine.score(texts.tolist()), dtype=float)

    return docs.where(score(whole_text()) < THRESHOLD)


def run_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Train on the labelled documents and score all documents."""
    docs = read_documents(spark, folder)
    return score_toxicity(docs, fit_toxicity(docs, spark.read.parquet(f"{folder}/labels.parquet")))
