"""Byte-level BPE encoding and decoding with regex-free pre-tokenisation.

The split rule of the vocabulary (contractions, letters, digits and other
characters with an optional leading space, white space) is a finite automaton.
Every character is mapped to a class by one array lookup, and each class is a
function from automaton state to state.  Composition of such functions is
associative, so the states before all characters of a batch of texts come from a
scan over composed functions, in numpy, without a regular expression.  The
slices between boundaries are merged pair by pair, once per distinct slice.
"""

from __future__ import annotations

import base64
import functools
import hashlib
import os
import struct
import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame, SparkSession

from martforge.llm.common import read_documents, texts_of
from martforge.llm.pair_merging import PairTable
from martforge.llm.text_arrays import code_points, portions

RANK_FILE = "byte_bpe_multi_50k.tiktoken"

# Character classes seen by the automaton.
LETTER, NUMBER, OTHER, BLANK_RUN, LAST_SPACE, LAST_BLANK, SHORT_MARK, LONG_MARK, START = range(9)
# States: what the characters read so far leave open.
(CLOSED, IN_LETTERS, IN_NUMBERS, IN_OTHERS, IN_BLANKS, AFTER_SPACE,
 ONE_LEFT, TWO_LEFT) = range(8)

_BLANKS = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029,
           0x202F, 0x205F, 0x3000]
_CACHED = 700_000


def _step(state: int, kind: int) -> tuple[int, bool]:
    """Next state after a character of class ``kind``, and whether a slice starts at it."""
    if kind == START:
        return CLOSED, True
    if kind == LETTER:
        if state in (ONE_LEFT, TWO_LEFT):
            return (CLOSED if state == ONE_LEFT else ONE_LEFT), False
        return IN_LETTERS, state not in (IN_LETTERS, AFTER_SPACE)
    if kind == NUMBER:
        return IN_NUMBERS, state not in (IN_NUMBERS, AFTER_SPACE)
    if kind == BLANK_RUN:
        return IN_BLANKS, state != IN_BLANKS
    if kind == LAST_SPACE:
        return AFTER_SPACE, True
    if kind == LAST_BLANK:
        return CLOSED, True
    joined = state in (IN_OTHERS, AFTER_SPACE)
    if kind == OTHER or joined:
        return IN_OTHERS, not joined
    return (ONE_LEFT if kind == SHORT_MARK else TWO_LEFT), True


@functools.cache
def _automaton() -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Composition table, functions by id, ids of the classes' functions, starts by (class, state)."""
    steps = [[_step(state, kind) for state in range(8)] for kind in range(9)]
    basic = [tuple(s for s, _ in row) for row in steps]
    known = {tuple(range(8)): 0}
    queue = list(known)
    for function in queue:
        for then in basic:
            both = tuple(then[s] for s in function)
            if both not in known:
                known[both] = len(known)
                queue.append(both)
    composed = np.array([[known[tuple(then[s] for s in first)] for then in basic]
                         for first in queue], np.uint8 if len(known) < 256 else np.uint16)
    starts = np.array([[s for _, s in row] for row in steps])
    return composed, np.array(queue, np.uint8), np.array([known[b] for b in basic]), starts


@functools.cache
def _classes() -> np.ndarray:
    """Class of every code point: letter, number, white space (as ``BLANK_RUN``) or other.

    The letters and numbers are those of the Unicode version that tiktoken uses.
    """
    table = np.full(sys.maxunicode + 1, OTHER, np.uint8)
    everything = "".join(chr(c) for c in range(sys.maxunicode + 1) if not 0xD800 <= c < 0xE000)
    for pattern, kind in ((r"\p{L}+", LETTER), (r"\p{N}+", NUMBER)):
        finder = tiktoken.Encoding("class", pat_str=pattern, special_tokens={},
                                   mergeable_ranks={bytes([b]): b for b in range(256)})
        found = bytes(finder.encode_ordinary(everything)).decode()
        table[code_points(found)] = kind
    table[_BLANKS] = BLANK_RUN
    return table


def _symbols(chars: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """Automaton class of each character; ``firsts`` are the places where texts start."""
    kinds = _classes()[chars]
    blank = kinds == BLANK_RUN
    ends = np.zeros(len(chars) + 3, bool)
    ends[firsts] = True
    ends[len(chars):] = True
    following = np.append(blank[1:], True) | ends[1:len(chars) + 1]
    last = blank & ~following
    kinds[last] = np.where(chars[last] == 0x20, LAST_SPACE, LAST_BLANK)
    marks = np.flatnonzero(chars == ord("'"))
    padded = np.append(chars, [0, 0, 0])
    one, two = padded[marks + 1], padded[marks + 2]
    inside = ~ends[marks + 1]
    short = inside & np.isin(one, [ord(c) for c in "stmd"])
    long = inside & ~ends[marks + 2] & np.logical_or.reduce(
        [(one == ord(a)) & (two == ord(b)) for a, b in ("re", "ve", "ll")])
    kinds[marks[short]] = SHORT_MARK
    kinds[marks[long]] = LONG_MARK
    return kinds


def slice_starts(chars: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """Places in ``chars`` where a slice starts, for texts that start at ``firsts``."""
    composed, functions, of_class, starts = _automaton()
    kinds = _symbols(chars, firsts)
    n = len(kinds)
    lanes = max(1, int(n ** 0.5))
    steps = -(-n // lanes)
    grid = np.full(lanes * steps, OTHER, np.uint8)
    grid[:n] = kinds
    fresh = np.zeros(lanes * steps, bool)
    fresh[firsts[firsts < n]] = True
    grid, fresh = (np.ascontiguousarray(a.reshape(lanes, steps).T) for a in (grid, fresh))
    reset = composed[0, START]
    before = np.empty((steps, lanes), composed.dtype)
    so_far = np.zeros(lanes, composed.dtype)
    for t in range(steps):
        so_far = np.where(fresh[t], reset, so_far)
        before[t] = so_far
        so_far = composed[so_far, grid[t]]
    entry = np.empty(lanes, np.uint8)
    state = CLOSED
    for lane, total in enumerate(so_far.tolist()):
        entry[lane] = state
        state = functions[total, state]
    states = functions[before, entry]
    found = starts[grid, states] | fresh
    return np.flatnonzero(found.T.reshape(-1)[:n])


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ids from a rank file (base64 token and rank on each line)."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


_four_bytes = struct.Struct("<I").pack


class ByteBpe:
    """Encoder and decoder for one table of ranks; keeps a bounded cache of merged slices."""

    def __init__(self, ranks: dict[bytes, int]):
        self.tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.tokens[rank] = token
        self._bytes = np.array([ranks[bytes([b])] for b in range(256)])
        self._whole = ranks
        self._pairs = PairTable((ranks[t[:i]], ranks[t[i:]], r, r) for t, r in ranks.items()
                                for i in range(1, len(t)) if t[:i] in ranks and t[i:] in ranks)
        self._cache: dict[str, bytes] = {}

    def _remember(self, pieces: list[str]) -> None:
        """Merge pieces seen for the first time; a piece that is a token stays whole."""
        raw = [piece.encode() for piece in pieces]
        whole = list(map(self._whole.get, raw))
        self._cache.update((piece, _four_bytes(rank)) for piece, rank in zip(pieces, whole)
                           if rank is not None)
        rest = [k for k, rank in enumerate(whole) if rank is None]
        raw = [raw[k] for k in rest]
        ids = self._bytes[np.frombuffer(b"".join(raw), np.uint8)]
        merged = self._pairs.merge(ids, np.fromiter(map(len, raw), np.int64, len(raw)))
        self._cache.update(zip(map(pieces.__getitem__, rest), merged))

    def encode_batch(self, texts: list[str]) -> Iterator[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        cache = self._cache
        for some in portions(texts):
            joined = "".join(some)
            sizes = np.fromiter(map(len, some), np.int64, len(some))
            firsts = np.cumsum(sizes) - sizes
            chars = code_points(joined)
            starts = slice_starts(chars, firsts)
            cuts = np.searchsorted(starts, np.append(firsts, len(chars))).tolist()
            bounds = starts.tolist()
            bounds.append(len(chars))
            pieces = [joined[a:b] for a, b in zip(bounds, bounds[1:])]
            if len(cache) > _CACHED:
                cache.clear()
            self._remember(list(set(pieces).difference(cache)))
            for a, b in zip(cuts, cuts[1:]):
                yield b"".join(map(cache.__getitem__, pieces[a:b]))

    def decode(self, ids: bytes) -> bytes:
        """The bytes that ``ids`` (as :meth:`encode_batch` returns them) stand for."""
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@functools.lru_cache(maxsize=2)
def _encoder(rank_lines: bytes) -> ByteBpe:
    return ByteBpe({base64.b64decode(token): int(rank)
                    for token, rank in map(bytes.split, rank_lines.splitlines())})


def encode_documents(docs: DataFrame, rank_file: str) -> DataFrame:
    """``doc_id`` and ``ids`` (little-endian unsigned 32-bit integers) of every whole text.

    NULL and empty texts have no ids.  The rank file is read once by the driver
    and sent along with the tasks, so executors need no copy of it.
    """
    with open(rank_file, "rb") as source:
        lines = source.read()

    def encode(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bpe = _encoder(lines)
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"],
                                "ids": list(bpe.encode_batch(batch["text"].tolist()))})

    return texts_of(docs).mapInPandas(encode, "doc_id long, ids binary")


def round_trip(docs: DataFrame, rank_file: str) -> DataFrame:
    """Encode every document, decode its ids again, and describe both.

    Columns: ``doc_id``, ``n_tokens``, ``ids_sha256`` (of the ids as
    little-endian unsigned 32-bit integers) and ``decoded_sha256`` (of the decoded
    bytes, which equal the text's UTF-8).  NULL texts count as empty.
    """
    with open(rank_file, "rb") as source:
        lines = source.read()

    def describe(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bpe = _encoder(lines)
        for batch in batches:
            rows = [(len(ids) // 4, hashlib.sha256(ids).hexdigest(),
                     hashlib.sha256(bpe.decode(ids)).hexdigest())
                    for ids in bpe.encode_batch(batch["text"].tolist())]
            made = pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])
            made.insert(0, "doc_id", batch["doc_id"].to_numpy())
            yield made

    return texts_of(docs).mapInPandas(
        describe, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def run_byte_bpe_round_trip(spark: SparkSession, folder: str,
                            tokenizer_dir: str | None = None) -> DataFrame:
    """Encode and decode all documents with the multilingual byte-level vocabulary."""
    tokenizer_dir = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return round_trip(read_documents(spark, folder), os.path.join(tokenizer_dir, RANK_FILE))
