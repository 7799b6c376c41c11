"""Language-model scores of documents, by deleted interpolation of n-gram estimates.

The probability of a token mixes three estimates: how often it follows the token before
it, how often it occurs at all, and one in (number of known tokens + 1).  The weights of
the mixture depend on how often the token before was seen.  They are learned by
expectation-maximisation on the training tokens themselves, each with its own occurrence
deleted from the counts, as if it had been held out.

Documents are handled in portions.  A portion asks for the corpus counts of its distinct
words and word pairs, sorted by hash and dealt to buckets; a bucket adds up what all
portions hold of its words and pairs, and answers each of them.  So a frequent word costs
one number per portion, and no task holds the vocabulary.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.llm.common import materialise, read_documents, texts_of
from martforge.llm.labelled import fold_of
from martforge.llm.text_arrays import mixed, portions, word_hashes

FOLDS, HELD_OUT = 5, 1
#: Characters of text in a portion, and distinct words and pairs in a bucket, on average.
PORTION_CHARS = 6 << 20
BUCKET_KEYS = 1 << 22
LEAST_BUCKETS = 64
END = np.uint64(0x5EED0F0E0D0C0B0A)
#: Pairs are told apart by this many bits: n distinct pairs collide at a rate of n / 2 ** 52.
PAIR_BITS = 52
_PAIR = np.uint64(0x9E3779B97F4A7C15)
#: Probabilities are rounded to this many steps per power of two while weights are learned.
STEPS = 4
ITERATIONS = 60

PORTIONS = "doc_ids array<long>, trained array<boolean>, ends binary, words binary, tokens binary, keys long"
REQUESTS = "portion long, bucket long, words binary, word_counts binary, pairs binary, pair_counts binary"
KNOWN = "doc_ids array<long>, trained array<boolean>, ends binary, counts binary, pair_counts binary, types long"
ANSWERS = "portion long, bucket long, words binary, pairs binary, types long"
SCORES = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"


def _packed(values: np.ndarray) -> bytes:
    """64-bit numbers, compressed; equal bytes of neighbours come together, as high ones are mostly 0."""
    planes = np.ascontiguousarray(values.astype("<u8").view(np.uint8).reshape(-1, 8).T)
    return zstandard.ZstdCompressor(level=1).compress(planes.tobytes())


def _unpacked(data: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(data), np.uint8).reshape(8, -1)
    return np.ascontiguousarray(planes.T).view("<u8").ravel()


def _steps(ordered: np.ndarray) -> bytes:
    """Ascending numbers as compressed steps."""
    return _packed(np.diff(ordered, prepend=np.uint64(0)))


def _from_steps(data: bytes) -> np.ndarray:
    return np.cumsum(_unpacked(data), dtype=np.uint64)


def _tokens(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all tokens, an end after each text, and where each text's tokens end."""
    # Only A to Z are lower-cased, as ``bytes.lower`` does.
    hashes, cuts = word_hashes([text.encode().lower().decode() for text in texts])
    return np.insert(hashes, cuts[1:], END), cuts[1:] + np.arange(1, len(texts) + 1)


def _counted(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Each portion's documents, distinct words and tokens as numbers of those words."""
    for batch in batches:
        start = 0
        for texts in portions(batch["text"].tolist(), PORTION_CHARS):
            some = batch.iloc[start:start + len(texts)]
            start += len(texts)
            hashes, ends = _tokens(texts)
            words, tokens = np.unique(hashes, return_inverse=True)
            yield pd.DataFrame({"doc_ids": [some["doc_id"].to_numpy()], "trained": [some["trained"].to_numpy()],
                                "ends": [_packed(ends)], "words": [_steps(words)], "tokens": [_packed(tokens)],
                                "keys": [2 * len(words) + len(tokens) // 2]})


class _Portion:
    """The tokens of a portion, each with the number of its word and of its pair."""

    def __init__(self, words: bytes, tokens: bytes, ends: bytes, trained: np.ndarray):
        self.words, self.word = _from_steps(words), _unpacked(tokens).astype(np.int64)
        self.ends = _unpacked(ends).astype(np.int64)
        end = int(np.searchsorted(self.words, END))
        #: The word before each token; documents begin after an end.
        self.before = np.append(end, self.word[:-1])
        self.trained = np.repeat(trained.astype(bool), np.diff(self.ends, prepend=0))
        keys = mixed(self.words[self.before] * _PAIR + self.words[self.word]) >> np.uint64(64 - PAIR_BITS)
        self.pairs, self.pair = np.unique(keys, return_inverse=True)

    def trained_counts(self) -> tuple[np.ndarray, np.ndarray]:
        return (np.bincount(self.word[self.trained], minlength=len(self.words)),
                np.bincount(self.pair[self.trained], minlength=len(self.pairs)))


def _cuts(ordered: np.ndarray, buckets: int, bits: int) -> np.ndarray:
    """Where the hashes of each bucket, an equal range of all hashes of so many bits, begin and end."""
    bounds = [(k << bits) // buckets for k in range(1, buckets)]
    return np.concatenate([[0], np.searchsorted(ordered, np.array(bounds, np.uint64)), [len(ordered)]])


def _requests(rows: DataFrame, buckets: int) -> DataFrame:
    """Every portion's words and pairs with their training counts, one row per bucket."""
    def ask(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for row in (row for batch in batches for row in batch.itertuples(index=False)):
            part = _Portion(row.words, row.tokens, row.ends, row.trained)
            word_counts, pair_counts = part.trained_counts()
            w, p = _cuts(part.words, buckets, 64), _cuts(part.pairs, buckets, PAIR_BITS)
            yield pd.DataFrame([
                (row.portion, b, _steps(part.words[w[b]:w[b + 1]]), _packed(word_counts[w[b]:w[b + 1]]),
                 _steps(part.pairs[p[b]:p[b + 1]]), _packed(pair_counts[p[b]:p[b + 1]]))
                for b in range(buckets) if w[b] < w[b + 1] or p[b] < p[b + 1]],
                columns=["portion", "bucket", "words", "word_counts", "pairs", "pair_counts"])

    return rows.select("portion", "words", "tokens", "ends", "trained").mapInPandas(ask, REQUESTS)


def _totals(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[list[bytes], int]:
    """Each array of keys with the sums of their counts over all arrays, and how many keys have any."""
    distinct, place = np.unique(np.concatenate(keys), return_inverse=True)
    # Split sums keep whole numbers exact: bincount adds up doubles.
    each = np.concatenate(counts)
    total = sum(np.bincount(place, (each >> np.uint64(s)) & np.uint64(0xFFFF), len(distinct)).astype(np.uint64)
                << np.uint64(s) for s in (0, 16, 32))
    sizes = np.cumsum([len(k) for k in keys])[:-1]
    return [_packed(part) for part in np.split(total[place], sizes)], int(np.count_nonzero(total))


def _answered(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The corpus counts of what each portion asked a bucket for; ``types`` counts the bucket's words once."""
    rows = (row for batch in batches for row in batch.itertuples(index=False, name=None))
    for bucket, asked in itertools.groupby(rows, key=lambda row: row[1]):
        portion, _, words, word_counts, pairs, pair_counts = zip(*asked)
        words, types = _totals([_from_steps(w) for w in words], [_unpacked(c) for c in word_counts])
        pairs, _ = _totals([_from_steps(p) for p in pairs], [_unpacked(c) for c in pair_counts])
        yield pd.DataFrame({"portion": portion, "bucket": bucket, "words": words, "pairs": pairs,
                            "types": [types] + [0] * (len(portion) - 1)})


def _looked_up(rows: DataFrame, answers: DataFrame) -> DataFrame:
    """The corpus counts of each token and of each token with the one before it."""
    def look_up(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for row in (row for batch in batches for row in batch.itertuples(index=False)):
            part = _Portion(row.words, row.tokens, row.ends, row.trained)
            found = sorted(row.answers, key=lambda answer: answer["bucket"])
            words, pairs = (np.concatenate([_unpacked(a[kind]) for a in found]) for kind in ("words", "pairs"))
            yield pd.DataFrame({"doc_ids": [row.doc_ids], "trained": [row.trained], "ends": [row.ends],
                                "counts": [_packed(words[part.word])], "pair_counts": [_packed(pairs[part.pair])],
                                "types": [row.types]})

    by_portion = answers.groupBy("portion").agg(
        F.collect_list(F.struct("bucket", "words", "pairs")).alias("answers"), F.sum("types").alias("types"))
    return rows.join(by_portion, "portion").mapInPandas(look_up, KNOWN)


class _Estimates:
    """Counts and probabilities of a portion's tokens; ``deleted`` leaves out each token's own occurrence."""

    def __init__(self, row, tokens: int, types: int, deleted: bool = False):
        self.ends = _unpacked(row.ends).astype(np.int64)
        self.trained = np.repeat(row.trained.astype(bool), np.diff(self.ends, prepend=0))
        self.count = _unpacked(row.counts).astype(float)
        # Documents begin after an end, and the last token of each portion is one.
        context = np.maximum(np.append(self.count[-1:], self.count[:-1]) - deleted, 0)
        self.count -= deleted
        self.pair = np.divide(np.maximum(_unpacked(row.pair_counts).astype(float) - deleted, 0), context,
                              out=np.zeros(len(self.count)), where=context > 0)
        self.word = np.maximum(self.count, 0) / max(1, tokens - deleted)
        #: Contexts are grouped by the power of two of their frequency; 0 was never seen.
        self.group = np.frexp(context)[1].astype(np.int64)
        self.flat = 1 / (types + 1)


def _cells(rows: DataFrame, tokens: int, types: int) -> DataFrame:
    """How many training tokens have which context group and rounded estimates (-1: impossible)."""
    def rounded(p: np.ndarray) -> np.ndarray:
        return np.where(p > 0, np.rint(-STEPS * np.log2(np.maximum(p, 1e-300))), -1).astype(np.int64)

    def sort(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for row in (row for batch in batches for row in batch.itertuples(index=False)):
            found = _Estimates(row, tokens, types, deleted=True)
            # One number per cell: rounded estimates stay below 2 ** 12.
            code = (found.group << 24) + (rounded(found.pair) + 1 << 12) + rounded(found.word) + 1
            cells, times = np.unique(code[found.trained], return_counts=True)
            yield pd.DataFrame({"context": cells >> 24, "pair": (cells >> 12 & 0xFFF) - 1,
                                "word": (cells & 0xFFF) - 1, "times": times})

    return (rows.mapInPandas(sort, "context long, pair long, word long, times long")
            .groupBy("context", "pair", "word").agg(F.sum("times").alias("times")))


def mixture_weights(cells: pd.DataFrame, types: int) -> np.ndarray:
    """Weights of the pair, word and flat estimates for every context group, 65 by 3.

    Expectation-maximisation over the deleted counts in ``cells``.  One more imaginary
    token per estimate keeps every weight above 0 where its estimate can be above 0.
    """
    weights = np.tile([0.4, 0.4, 0.2], (65, 1))
    weights[0] = [0, 0.5, 0.5]
    if types == 0:
        return np.tile([0.0, 0.0, 1.0], (65, 1))
    for group, some in cells.groupby("context"):
        found = np.column_stack([np.where(some[c] < 0, 0, 2.0 ** (-some[c] / STEPS)) for c in ("pair", "word")]
                                + [np.full(len(some), 1 / (types + 1))])
        own = weights[int(group)]
        for _ in range(ITERATIONS):
            share = own * found
            share *= (some["times"].to_numpy() / share.sum(axis=1))[:, None]
            own = share.sum(axis=0) + (own > 0)
            own /= own.sum()
        weights[int(group)] = own
    return weights


def _scored(rows: DataFrame, weights: np.ndarray, tokens: int, types: int) -> DataFrame:
    def score(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for row in (row for batch in batches for row in batch.itertuples(index=False)):
            found = _Estimates(row, tokens, types)
            mix = weights[found.group]
            chance = mix[:, 0] * found.pair + mix[:, 1] * found.word + mix[:, 2] * found.flat
            base = (found.count + 0.5) / (tokens + 0.5 * (types + 1))
            starts = np.append(0, found.ends[:-1])
            yield pd.DataFrame({
                "doc_id": row.doc_ids, "held_out": ~row.trained.astype(bool),
                "n_tokens": found.ends - starts, "n_known": np.add.reduceat(found.count > 0, starts, dtype=int),
                "train_tokens": tokens, "base_score": np.add.reduceat(np.log10(base), starts),
                "score": np.add.reduceat(np.log10(chance), starts)})

    return rows.mapInPandas(score, SCORES)


def score_documents(docs: DataFrame, trained: Column) -> DataFrame:
    """Log10 probability of every text under a model of the texts for which ``trained`` holds.

    Columns: ``doc_id``, ``held_out`` (not trained on), ``n_tokens``, ``n_known`` (tokens
    that training texts have), ``train_tokens``, ``base_score`` (single tokens with half a
    count added) and ``score``.  Tokens are the words of the text, A to Z in lower case,
    and a closing end.  NULL and empty texts hold the end alone.  Every row gets a score,
    also rows that repeat a ``doc_id``; rows without a ``doc_id`` are left out.  Without
    training texts every token has probability 1.
    """
    texts = (texts_of(docs).where(F.col("doc_id").isNotNull())
             .withColumn("trained", F.coalesce(trained, F.lit(False))))
    rows = materialise(texts.mapInPandas(_counted, PORTIONS).withColumn("portion", F.monotonically_increasing_id()))
    keys = rows.agg(F.sum("keys")).first()[0] or 0
    asked = _requests(rows, max(LEAST_BUCKETS, keys // BUCKET_KEYS))
    answers = asked.repartition("bucket").sortWithinPartitions("bucket").mapInPandas(_answered, ANSWERS)
    known = materialise(_looked_up(rows, answers))
    types = known.agg(F.sum("types")).first()[0] or 0
    tokens = _trained_tokens(rows)
    weights = mixture_weights(_cells(known, tokens, types).toPandas(), types)
    return _scored(known, weights, tokens, types)


def _trained_tokens(rows: DataFrame) -> int:
    """Number of tokens in training texts."""
    def count(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"n": [int(np.diff(_unpacked(ends), prepend=np.uint64(0))[trained.astype(bool)].sum())
                                      for ends, trained in zip(batch["ends"], batch["trained"])]})

    return rows.select("ends", "trained").mapInPandas(count, "n long").agg(F.sum("n")).first()[0] or 0


def run_language_model(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of all documents under a model of four fifths of them."""
    return score_documents(read_documents(spark, folder), fold_of(FOLDS) != HELD_OUT)
