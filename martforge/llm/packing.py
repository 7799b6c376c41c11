"""Packing of tokenised documents into training sequences of a fixed length.

Only the histogram of piece lengths (one number per length up to the sequence
length) reaches the driver.  There a non-negative least-squares fit decides how
often each pattern of up to three lengths is repeated, and the residual goes into
the smallest gaps that hold it.  The plan is a short table; pieces find their
place in it by their number among the pieces of equal length.
"""

from __future__ import annotations

import functools
import os
import re
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martforge.llm.common import materialise, read_documents, texts_of

TOKENIZER_FILE = "word_bpe_49k.json"
SEQUENCE_LENGTH = 2048
END_OF_DOCUMENT = 0
#: Lengths are fitted in this many steps, so the number of patterns stays near STEPS ** 2 / 12.
STEPS = 128
#: Characters of words whose ids a worker remembers, before it starts anew.
_CACHED = 8_000_000
#: Signs that often end a word, the last Latin letter, and a control character that separates words.
_ENDS = ",.;:!?#$%&*"
_LATIN = "\u024f"
_MARK = "\x01"
_PAUSES = ",.;:!?"
#: Bytes that are no printable Latin-1 character have letters of their own in the vocabulary.
_BYTE_LETTERS = {byte: 256 + at for at, byte in enumerate([*range(33), *range(127, 161), 173])}
#: A pause before a space that does not follow a plain Latin letter, a digit or a space.
_JOINED_PAUSE = re.compile(f"[^A-Za-z0-9 \u00df-\u00f6\u00f8-\u00ff][{_PAUSES}] ")

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
SLOTS = "length long, first_rank long, slots long, first_sequence long, offset long"


class _Known(dict):
    """Ids of single words, and how many characters those words have."""

    characters = 0


@functools.lru_cache(maxsize=1)
def _tokenizer(definition: str):
    """The tokenizer and the words it has encoded."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import Tokenizer

    return Tokenizer.from_str(definition), _Known()


def _in_bytes(word: str) -> str:
    """The UTF-8 bytes of ``word`` as the letters that stand for them in the vocabulary."""
    return word.encode().decode("latin-1").translate(_BYTE_LETTERS)


def _ids_of_words(words: list[str], tokenizer) -> Iterator[bytes]:
    """Ids of each word, encoded in groups with a control character between the words."""
    between = _MARK
    if tokenizer.normalizer is None:
        between = _in_bytes(_MARK)
        words = [word if word.isascii() else _in_bytes(word) for word in words]
    mark = tokenizer.encode(between, add_special_tokens=False).ids[0]
    groups = [f" {between} ".join(words[at:at + 64]) + f" {between}" for at in range(0, len(words), 64)]
    for encoded in tokenizer.encode_batch_fast(groups, add_special_tokens=False):
        ids = np.array(encoded.ids, "<u4")
        start, raw = 0, ids.tobytes()
        for end in (4 * np.flatnonzero(ids == mark)).tolist():
            yield raw[start:end]
            start = end + 4


def _for_letters(tokenizer):
    """``tokenizer`` for lower-case Latin letters as ``_in_bytes`` writes them: it only merges, nothing else changes them."""
    from tokenizers import Tokenizer, pre_tokenizers

    plain = Tokenizer(tokenizer.model)
    plain.pre_tokenizer = pre_tokenizers.CharDelimiterSplit(" ")
    return plain


def _only_latin(word: str) -> bool:
    """Whether ``word`` has Latin letters only, each of them with one lower-case letter."""
    return word.isalpha() and (word.isascii() or max(word) <= _LATIN and "\u0130" not in word)


def _learn(words: set[str], tokenizer, known: dict[str, bytes]) -> None:
    """Add the ids of ``words`` to ``known``.

    The vocabulary never joins letters or digits with punctuation, so signs that end a
    word are encoded apart, and the word is learned once for all signs after it.  Only
    after Latin letters: others can turn into a letter and a mark, which joins the signs.
    Words of Latin letters alone, most of all, only need their lower case before they are merged.
    """
    ended = [(word, word[:size], word[size:])
             for word, size in [(word, len(word.rstrip(_ENDS))) for word in words if word[-1:] in _ENDS]
             if size and word[size - 1].isalnum() and word[size - 1] <= _LATIN and word[size - 1] != "\u0130"]
    alone = words.difference([word for word, _, _ in ended])
    for _, stem, signs in ended:
        alone.add(stem)
        alone.add(signs)
    alone = {word for word in alone if word not in known}
    letters = list(filter(_only_latin, alone))
    known.update(zip(letters, _ids_of_words([word.lower() for word in letters], _for_letters(tokenizer))))
    alone.difference_update(letters)
    marked = [word for word in alone if _MARK in word]
    plain = [word for word in alone if _MARK not in word] if marked else list(alone)
    known.update(zip(plain, _ids_of_words(plain, tokenizer)))
    for word in marked:
        known[word] = np.array(tokenizer.encode(word, add_special_tokens=False).ids, "<u4").tobytes()
    known.update([(word, known[stem] + known[signs]) for word, stem, signs in ended])


def _lowered(text: str) -> str:
    """``text`` in lower case if it is all Latin-1, where this changes no ids, so that fewer words differ."""
    try:
        text.encode("latin-1")
    except UnicodeEncodeError:
        return text
    # Special tokens such as <|endoftext|> are only those written in lower case.
    return text if "<|" in text else text.lower()


def _spaced(text: str) -> str:
    """``text`` with spaces between its words and, mostly, before pauses, which always have ids of their own."""
    text = _lowered(text).replace("\n", " ")
    if not _JOINED_PAUSE.search(text):
        for pause in _PAUSES:
            text = text.replace(f"{pause} ", f" {pause} ")
    return text


def _encode(texts: list[str], definition: str) -> Iterator[bytes]:
    """Ids of each text.  The vocabulary never joins words, so each distinct word is encoded once."""
    tokenizer, known = _tokenizer(definition)
    for start in range(0, len(texts), 256):
        spaced = pa.array([_spaced(text) for text in texts[start:start + 256]], pa.large_string())
        words = pc.split_pattern(spaced, " ")
        numbered = words.values.dictionary_encode()
        # Much faster than to_pylist(), which makes an Arrow scalar of every word first.
        distinct = numbered.dictionary.to_numpy(zero_copy_only=False).tolist()
        if known.characters > _CACHED:
            known.clear()
            known.characters = 0
        found = list(map(known.get, distinct))
        new = {word for word, ids in zip(distinct, found) if ids is None}
        known.characters += sum(map(len, new))
        _learn(new, tokenizer, known)
        found = [known[word] if ids is None else ids for word, ids in zip(distinct, found)]
        ids = pa.array(found, pa.large_binary()).take(numbered.indices)
        yield from pc.binary_join(pa.ListArray.from_arrays(words.offsets, ids), pa.scalar(b"", ids.type)).to_pylist()


def token_pieces(docs: DataFrame, tokenizer_file: str, size: int = SEQUENCE_LENGTH) -> DataFrame:
    """Every document's ids and a closing id 0, cut into pieces of at most ``size`` ids.

    One row per piece with its place in the document and the CRC-32 of its ids as
    little-endian unsigned 32-bit integers.  NULL and empty texts give one piece
    that holds the closing id alone.
    """
    with open(tokenizer_file, encoding="utf-8") as source:
        definition = source.read()
    closing = np.array([END_OF_DOCUMENT], "<u4").tobytes()

    def cut(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, ids in zip(batch["doc_id"], _encode(batch["text"].tolist(), definition)):
                ids += closing
                for piece, at in enumerate(range(0, len(ids), 4 * size)):
                    part = ids[at:at + 4 * size]
                    rows.append((doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part)))
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"])

    return texts_of(docs).mapInPandas(cut, PIECES)


def non_negative_fit(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The ``x >= 0`` that minimises ``|a x - b|`` (active-set method)."""
    x = np.zeros(a.shape[1])
    active = np.zeros(a.shape[1], bool)
    tolerance = 1e-9 * max(1.0, np.abs(a.T @ b).max())
    for _ in range(3 * a.shape[0]):
        gain = a.T @ (b - a @ x)
        gain[active] = -np.inf
        best = int(np.argmax(gain))
        if gain[best] <= tolerance:
            break
        active[best] = True
        while True:
            fitted = np.zeros_like(x)
            fitted[active] = np.linalg.lstsq(a[:, active], b, rcond=None)[0]
            low = active & (fitted <= 0)
            if not low.any():
                break
            step = np.min(x[low] / np.maximum(x[low] - fitted[low], 1e-300))
            x = x + step * (fitted - x)
            active &= x > tolerance * 1e-6
            x[~active] = 0
        x = fitted
    return x


def _patterns(steps: int) -> list[tuple[int, ...]]:
    """Descending tuples of one to three steps that fill a sequence exactly."""
    return [tuple(part for part in (a, b, steps - a - b) if part)
            for a in range(steps, 0, -1) for b in range(min(a, steps - a), -1, -1)
            if b >= steps - a - b]


def packing_plan(histogram: dict[int, int], size: int = SEQUENCE_LENGTH) -> list[tuple[int, ...]]:
    """Slots for all pieces: (length, first rank, slots, first sequence, offset).

    Pieces of one length are numbered from 0.  A row says that pieces
    ``first_rank .. first_rank + slots - 1`` go to as many consecutive sequences,
    each at ``offset``.
    """
    left = np.zeros(size + 1, np.int64)
    for length, count in histogram.items():
        left[length] = count
    placed = np.zeros(size + 1, np.int64)
    plan: list[tuple[int, ...]] = []
    gaps: list[list[tuple[int, int]]] = [[] for _ in range(size + 1)]
    sequences = 0

    def place(length: int, count: int, first: int, offset: int) -> None:
        plan.append((length, int(placed[length]), count, first, offset))
        placed[length] += count
        left[length] -= count

    steps = min(STEPS, size)
    width = -(-size // steps)
    step_of = -(-np.arange(size + 1) // width)
    whole = size // width
    wanted = np.bincount(step_of, left, minlength=whole + 2)[1:whole + 1]
    patterns = _patterns(whole)
    columns = np.zeros((whole, len(patterns)))
    for k, pattern in enumerate(patterns):
        for part in pattern:
            columns[part - 1, k] += 1
    repeats = np.round(non_negative_fit(columns, wanted.astype(float))).astype(int)
    for k in np.argsort(-repeats, kind="stable"):
        again = int(repeats[k])
        while again > 0:
            lengths: list[int] = []
            for part in patterns[k]:
                options = range(min(size, part * width), (part - 1) * width, -1)
                lengths += [n for n in options if left[n] > lengths.count(n)][:1]
            if len(lengths) < len(patterns[k]):
                break
            count = min(again, *(int(left[n]) // lengths.count(n) for n in lengths))
            offset = 0
            for n in lengths:
                place(n, count, sequences, offset)
                offset += n
            gaps[size - offset].append((sequences, count))
            sequences += count
            again -= count
    for length in range(size, 0, -1):
        room = length
        while left[length]:
            while room <= size and not gaps[room]:
                room += 1
            if room > size:
                each = size // length
                count = max(1, int(left[length]) // each)
                gaps[size].append((sequences, count))
                sequences += count
                room = size
            first, count = gaps[room].pop()
            used = min(count, int(left[length]))
            place(length, used, first, size - room)
            if used < count:
                gaps[room].append((first + used, count - used))
            gaps[room - length].append((first, used))
            if room - length >= length:
                room = length
    return plan


def pack(pieces: DataFrame, size: int = SEQUENCE_LENGTH) -> DataFrame:
    """``pieces`` with the ``sequence_id`` and ``offset`` each of them gets.

    ``pieces`` needs ``doc_id``, ``piece`` and ``length`` (1 to ``size``).  They
    are written to the shared folder once, since the histogram and the placing
    both read them.
    """
    stored = materialise(pieces).withColumn("part", F.spark_partition_id())
    counts = stored.groupBy("part", "length").count()
    before = (Window.partitionBy("length").orderBy("part")
              .rowsBetween(Window.unboundedPreceding, -1))
    counts = materialise(counts.withColumn("ahead", F.coalesce(F.sum("count").over(before), F.lit(0))))
    histogram = {r["length"]: r["n"]
                 for r in counts.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    slots = pieces.sparkSession.createDataFrame(packing_plan(histogram, size), SLOTS)
    own = Window.partitionBy("part", "length").orderBy("doc_id", "piece")
    ranked = (stored.withColumn("own", F.row_number().over(own) - 1)
              .join(counts.drop("count"), ["part", "length"])
              .withColumn("rank", F.col("ahead") + F.col("own")).drop("part", "own", "ahead"))
    ahead = F.col("rank") - F.col("first_rank")
    # The plan has a few rows per length, whatever the size of the corpus.
    return (ranked.join(F.broadcast(slots), "length").where((ahead >= 0) & (ahead < F.col("slots")))
            .withColumn("sequence_id", F.col("first_sequence") + ahead)
            .drop("rank", "first_rank", "slots", "first_sequence"))


def pack_documents(docs: DataFrame, tokenizer_file: str, size: int = SEQUENCE_LENGTH) -> DataFrame:
    """Tokenise all documents and pack their pieces; one row per piece."""
    return pack(token_pieces(docs, tokenizer_file, size), size).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def run_sequence_packing(spark: SparkSession, folder: str,
                         tokenizer_dir: str | None = None) -> DataFrame:
    """Pack all documents into sequences of 2,048 tokens."""
    tokenizer_dir = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return pack_documents(read_documents(spark, folder), os.path.join(tokenizer_dir, TOKENIZER_FILE))
