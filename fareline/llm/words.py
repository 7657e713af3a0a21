"""Words of whole texts as numbers: where each begins and ends, and a 64-bit hash of it.

A word is a longest run of bytes other than space, tab, line feed, vertical
tab, form feed and carriage return. Everything works on whole Arrow columns
with numpy, half a megabyte of text at a time, so memory stays bounded
however many or long the texts are (one very long text is a piece by itself).
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PIECE_BYTES = 1 << 19

_WHITE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
_PLAIN = np.isin(np.arange(256), list(string.ascii_letters.encode() + string.digits.encode()))
#: Without ``|``, which stands within the names of special tokens.
_SIGN = np.isin(np.arange(256), list(string.punctuation.replace("|", "").encode()))
_BYTE_VALUES = np.random.default_rng(20).integers(0, 1 << 64, 256, np.uint64)
_LOWER = np.arange(256)
_LOWER[ord("A") : ord("Z") + 1] += 32
_BASE = 0x9E3779B97F4A7C13


class Words(NamedTuple):
    """Words of a column of texts; ``first[i]:first[i + 1]`` are those of text i."""

    data: np.ndarray
    first: np.ndarray
    begin: np.ndarray
    end: np.ndarray
    hashes: np.ndarray

    def word(self, i: int) -> bytes:
        return self.data[self.begin[i] : self.end[i]].tobytes()


def pieces(
    batches: Iterator[pa.RecordBatch], text: str = "text", limit: int = PIECE_BYTES
) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``limit`` bytes of text."""
    for batch in batches:
        size = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(size, dtype=np.int64) // limit
        cuts = np.flatnonzero(np.diff(part)) + 1
        for a, b in pairwise([0, *cuts.tolist(), len(batch)]):
            if b > a:
                yield batch.slice(a, b - a)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts' UTF-8 bytes in one array, and where each text begins; NULL is empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if data is None or at[-1] == at[0]:
        return np.zeros(0, np.uint8), at - at[0]
    return np.frombuffer(data, np.uint8)[at[0] : at[-1]], at - at[0]


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=1)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0 to n of the base and of its inverse, modulo 2**64."""
    both = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        steps = np.full(n + 1, base, np.uint64)
        steps[0] = 1
        both.append(np.multiply.accumulate(steps))
    return both[0], both[1]


def span_hashes(values: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A hash of each ``values[begin:end]``, equal for equal spans wherever they stand."""
    up, down = _powers(max(PIECE_BYTES * 4, 1 << len(values).bit_length()))
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[: len(values)], out=total[1:])
    return mix((total[end] - total[begin]) * down[begin] + (end - begin).astype(np.uint64))


def byte_hashes(data: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A hash of each stretch of bytes."""
    return span_hashes(_BYTE_VALUES[data], begin, end)


def split(texts: pa.Array, lower: bool = False, signs: bool = False) -> Words:
    """The words of each text; ``lower`` folds A-Z to a-z first.

    With ``signs`` every ASCII sign but ``|`` that follows an ASCII letter or digit
    begins a new word: ``it's,`` gives ``it``, ``'s`` and ``,``.
    """
    data, at = text_bytes(texts)
    dark = ~_WHITE[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[at] = True
    if signs:
        edge[1:-1] |= _PLAIN[data[:-1]] & _SIGN[data[1:]]
    before = np.concatenate(([False], dark[:-1])) if len(data) else dark
    begin = np.flatnonzero(dark & (~before | edge[:-1]))
    after = np.concatenate((dark[1:], [False])) if len(data) else dark
    end = np.flatnonzero(dark & (~after | edge[1:])) + 1
    table = _BYTE_VALUES[_LOWER] if lower else _BYTE_VALUES
    return Words(data, np.searchsorted(begin, at), begin, end, span_hashes(table[data], begin, end))


def cut(data: np.ndarray, at: np.ndarray, begin: np.ndarray) -> Words:
    """Texts cut at the positions ``begin`` instead of into words; nothing is left out."""
    edges = boundaries(at, begin)
    ends = np.append(edges[1:], len(data))[: len(edges)]
    return Words(data, np.searchsorted(edges, at), edges, ends, byte_hashes(data, edges, ends))


def boundaries(at: np.ndarray, begin: np.ndarray) -> np.ndarray:
    """The positions ``begin`` and the starts of all texts that are not empty, in order."""
    edge = np.zeros(at[-1] + 1, bool)
    edge[begin] = edge[at] = True
    return np.flatnonzero(edge[:-1])


def runs(first: np.ndarray, n: int) -> np.ndarray:
    """Positions at which ``n`` consecutive words of one text begin."""
    left = np.repeat(first[1:], np.diff(first)) - np.arange(first[-1])
    return np.flatnonzero(left >= n)


def run_hashes(words: Words, at: np.ndarray, n: int) -> np.ndarray:
    """Hashes of the ``n`` words that begin at each position ``at``."""
    return span_hashes(words.hashes, at, at + n)


def integers(column: pa.Array) -> np.ndarray:
    """A column of whole numbers as int64; NULL becomes the smallest value."""
    column = pc.fill_null(column.cast(pa.int64()), np.iinfo(np.int64).min)
    return column.to_numpy(zero_copy_only=False)
