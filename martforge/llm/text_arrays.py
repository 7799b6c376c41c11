"""Texts of a batch as flat numpy arrays: portions, code points, word and shingle hashes."""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np

SHINGLE_WORDS = 5
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_PORTION = 1 << 20


def portions(texts: list, size: int = _PORTION) -> Iterator[list]:
    """Consecutive runs of ``texts`` of at most ``size`` characters, or one longer text."""
    some, total = [], 0
    for text in texts:
        if some and total + len(text) > size:
            yield some
            some, total = [], 0
        some.append(text)
        total += len(text)
    if some:
        yield some


def code_points(text: str) -> np.ndarray:
    """The code points of ``text``."""
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, one to one."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


@functools.lru_cache(maxsize=1)
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash factor and of its inverse modulo 2**64, for 2**bits bytes."""
    inverse = np.uint64(pow(int(_FACTOR), -1, 1 << 64))
    return tuple(np.cumprod(np.append(np.uint64(1), np.full((1 << bits) - 1, f)), dtype=np.uint64)
                 for f in (_FACTOR, inverse))


def word_spans(raw: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the words ``[^\\x20\\x09-\\x0D]+`` of UTF-8 bytes start and end."""
    inside = np.concatenate([[False], (raw != 32) & ((raw < 9) | (raw > 13)), [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    return edges[::2], edges[1::2]


def word_hashes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words of ``texts``, and where each text's words begin.

    The second array has one entry more than there are texts.
    """
    encoded = [text.encode() for text in texts]
    raw = np.frombuffer(b" ".join(encoded), np.uint8)
    begins = np.cumsum([0, *(len(e) + 1 for e in encoded)])
    starts, ends = word_spans(raw)
    power, inverse = _powers(max(20, int(len(raw)).bit_length()))
    sums = np.append(np.uint64(0), np.cumsum((raw.astype(np.uint64) + np.uint64(1)) * power[:len(raw)]))
    return mixed((sums[ends] - sums[starts]) * inverse[starts]), np.searchsorted(starts, begins)


def shingles(texts: list[str], width: int = SHINGLE_WORDS) -> list[np.ndarray]:
    """The distinct hashes of ``width`` consecutive words of each text, sorted.

    A text with fewer words has one shingle of all its words; a text without
    words has none.
    """
    words, cuts = word_hashes(texts)
    out = []
    for a, b in zip(cuts.tolist(), cuts[1:].tolist()):
        own = words[a:b]
        if 0 < len(own) < width:
            own = np.append(own, np.zeros(width - len(own), np.uint64))
        total = np.zeros(max(0, len(own) - width + 1), np.uint64)
        for k in range(width):
            total = total * _FACTOR + own[k:k + len(total)]
        out.append(np.unique(mixed(total)))
    return out
