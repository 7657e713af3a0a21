"""Results for words seen before, kept in a Python worker within a bound."""

from __future__ import annotations

from collections.abc import Callable
from itertools import repeat

import numpy as np

ENTRIES = 700_000


class Memo:
    """Maps spans, known by their 64-bit hashes, to lists of numbers.

    ``compute`` gets all new spans of a batch at once and returns their
    numbers in one array, and how many belong to each. When the memo is full
    it forgets the spans that did not come up again since it was last full, so
    memory stays bounded and every result can still be had.
    """

    def __init__(self, compute: Callable[[list], tuple[np.ndarray, np.ndarray]], kind, entries: int = ENTRIES):
        self.compute, self.kind, self.entries = compute, kind, entries
        self._empty()

    def _empty(self) -> None:
        self.slots: dict[int, int] = {}
        self.values, self.starts = np.empty(1 << 16, self.kind), np.zeros(1, np.int64)
        self.again = np.zeros(0, bool)

    def _add(self, hashes: list[int], values: np.ndarray, counts: np.ndarray) -> None:
        used = self.starts[-1]
        if used + len(values) > len(self.values):
            self.values = np.concatenate((self.values[:used], np.empty(used + 2 * len(values), self.kind)))
        self.values[used : used + len(values)] = values
        self.slots.update(zip(hashes, range(len(self.slots), len(self.slots) + len(hashes)), strict=True))
        self.starts = np.concatenate((self.starts, used + np.cumsum(counts)))
        self.again = np.concatenate((self.again, np.zeros(len(hashes), bool)))

    def _forget(self, room: int) -> None:
        """Keep what came up again, at most half of all entries, and leave ``room`` for new ones."""
        kept = np.flatnonzero(self.again)[: max(0, min(self.entries // 2, self.entries - room))]
        known = list(self.slots)
        hashes = [known[i] for i in kept.tolist()]
        values, counts = self._numbers(kept)
        self._empty()
        self._add(hashes, values, counts)

    def _find(self, hashes: list[int]) -> tuple[np.ndarray, np.ndarray]:
        """The slot of each hash, and which hashes have none."""
        slots = np.fromiter(map(self.slots.get, hashes, repeat(-1)), np.int64, len(hashes))
        return slots, np.flatnonzero(slots < 0)

    def _numbers(self, slots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        starts = self.starts[slots]
        counts = self.starts[slots + 1] - starts
        at = np.repeat(starts - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        return self.values[at], counts

    def look_up(self, hashes: np.ndarray, span: Callable[[int], object]) -> tuple[np.ndarray, np.ndarray]:
        """The numbers of all spans in a row, and how many each has; ``span(i)`` is the i-th span."""
        distinct, first, inverse = np.unique(hashes, return_index=True, return_inverse=True)
        names = distinct.tolist()
        slots, new = self._find(names)
        if len(new) and len(self.slots) + len(new) > self.entries:
            self._forget(len(names))
            slots, new = self._find(names)
        self.again[slots[slots >= 0]] = True
        if len(new):
            slots[new] = len(self.slots) + np.arange(len(new))
            self._add(distinct[new].tolist(), *self.compute([span(i) for i in first[new].tolist()]))
        return self._numbers(slots[inverse])


def flat(lists: list, kind) -> tuple[np.ndarray, np.ndarray]:
    """Lists of numbers as one array and their lengths."""
    counts = np.fromiter(map(len, lists), np.int64, len(lists))
    return np.fromiter((x for one in lists for x in one), kind, int(counts.sum())), counts


def totals(counts: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Running totals of ``counts`` at the positions ``first``."""
    return np.concatenate(([0], np.cumsum(counts)))[first]
