"""Remove byte strings that occur earlier in the corpus, with a suffix order of many short texts.

A window is ``window`` consecutive bytes of one text. Of the short strings
(seeds) in a window, the one with the smallest hash is its anchor. Equal
windows have equal anchors, so they meet at the same address, and with the same
distance to it. Consecutive windows with one anchor form a phrase of fewer than
``2 * window`` bytes. Phrases are lined up at their anchors and sorted column by
column from right to left: each round puts one more symbol before every phrase
and updates their Burrows-Wheeler order and the prefix that neighbours have in
common. Where that reaches ``window`` bytes, neighbours hold equal windows.

The corpus is not one collection. The work takes these steps:

1. Addresses alone are sent around, to find phrases that share theirs with
   another one. The others hold no repeated window and are done with.
2. Each task sorts the rest of its phrases and sends the windows that are new to
   it to the blocks of their addresses, where all phrases of a block are sorted.
   So a passage that stands in a third of all documents is sent once per task.
3. Repeated windows of all blocks come together by document, to be cut out.

An address that very many phrases share, such as a line that every page
carries, would overfill its block. All addresses are counted first; windows at
busy ones are addressed by a hash of all their bytes instead.

Hashes only decide where windows meet. What repeats is decided by their bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from . import words
from .keys import document_key

SEED_BYTES = 24
BLOCK_BYTES = 2 << 20
TASK_BYTES = 2 << 20
TASK_PHRASES = 500_000
BUSY_PHRASES = 10_000
#: Above so many bytes of text for each of them, more phrases make an address busy: all busy ones then fit in 22 MB.
BUSY_SHARE = 100_000_000
COUNTED_BYTES = 64 << 20

_NONE = 0xFF  # stands where a phrase has no byte; no UTF-8 text holds it
_ADDRESSES = {"docs": np.int64, "starts": np.int32, "counts": np.uint8, "leads": np.uint8, "addresses": np.uint64}
_BYTES = {"docs": np.int64, "starts": np.int32, "counts": np.uint8, "leads": np.uint8, "text": np.uint8}
#: What to cut travels in the same columns.
_BYTES_AS_CUTS = _BYTES | {"counts": np.int32}


class Phrases(NamedTuple):
    """Runs of windows with one anchor.

    They are known by document, first byte there, number of windows, bytes
    before the anchor, address or block, and first byte in ``text``.
    """

    docs: np.ndarray
    starts: np.ndarray
    counts: np.ndarray
    leads: np.ndarray
    addresses: np.ndarray
    begin: np.ndarray
    text: np.ndarray

    def take(self, rows: np.ndarray) -> Phrases:
        return Phrases(*[column[rows] for column in self[:-1]], self.text)


def _kinds(columns: dict) -> str:
    return ", ".join(f"{name} binary" for name in columns)


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of ``width`` values from each position on."""
    span = 1
    while span * 2 <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    return np.minimum(values[: len(values) - (width - span)], values[width - span :])


def _spans(begin: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All positions of the stretches that begin at ``begin``."""
    before = np.cumsum(lengths, dtype=np.int64) - lengths
    return np.repeat(begin - before, lengths) + np.arange(int(lengths.sum()))


def _phrases(ids: np.ndarray, texts: pa.Array, window: int, busy: np.ndarray) -> Phrases:
    """Every window of every text, addressed and joined into phrases."""
    data, at = words.text_bytes(texts)
    seed = min(SEED_BYTES, window)
    left = np.repeat(at[1:], np.diff(at)) - np.arange(len(data))
    begin = np.flatnonzero(left >= window)
    if not len(begin):
        none = np.zeros(0, np.int64)
        return Phrases(none, none.astype(np.int32), none, none, none.view(np.uint64), none, data)
    whole = np.flatnonzero(left >= seed)
    hashes = np.zeros(len(data), np.uint64)
    hashes[whole] = words.byte_hashes(data, whole, whole + seed)
    # The low bits hold the position, so that the first of equal seeds is the anchor.
    low = np.uint64((1 << max(24, len(data).bit_length())) - 1)
    ranked = (hashes & ~low) | np.arange(len(data), dtype=np.uint64)
    anchors = (_smallest(ranked, window - seed + 1)[begin] & low).astype(np.int64)
    addresses = hashes[anchors]
    if len(busy):
        near = np.searchsorted(busy, addresses)
        crowded = np.flatnonzero(busy[np.minimum(near, len(busy) - 1)] == addresses)
        addresses[crowded] = words.byte_hashes(data, begin[crowded], begin[crowded] + window)
        anchors[crowded] = begin[crowded]
    fresh = np.ones(len(begin), bool)
    fresh[1:] = (anchors[1:] != anchors[:-1]) | (addresses[1:] != addresses[:-1]) | (begin[1:] != begin[:-1] + 1)
    first = np.flatnonzero(fresh)
    leads = anchors[first] - begin[first]
    begin, counts = begin[first], np.diff(np.append(first, len(begin)))
    text = np.searchsorted(at, begin, side="right") - 1
    return Phrases(ids[text], (begin - at[text]).astype(np.int32), counts, leads, addresses[first], begin, data)


def first_windows(found: Phrases, window: int) -> np.ndarray:
    """For each window of all phrases, in order, the first window with the same bytes."""
    n, lengths = len(found.docs), found.counts + (window - 1)
    numbers = np.cumsum(found.counts) - found.counts
    firsts = np.arange(int(found.counts.sum()))
    order, common = np.arange(n), np.zeros(n + 1, np.uint8)
    for column in range(int((lengths - found.leads).max(initial=0)) - 1, -int(found.leads.max(initial=0)) - 1, -1):
        at = found.leads[order] + column
        there = (at >= 0) & (at < lengths[order])
        symbols = np.full(n, _NONE, np.uint8)
        symbols[there] = found.text[(found.begin[order] + at)[there]]
        moved = np.argsort(symbols, kind="stable")

        # Neighbours with the same symbol have it in common, and what all between them had before.
        above, below = moved[:-1], moved[1:]
        same = (symbols[above] == symbols[below]) & (symbols[above] != _NONE)
        follower = np.zeros(n, np.int64)
        follower[above[same]] = below[same]
        above = np.flatnonzero(follower)[::-1]
        least = np.zeros(n, np.uint8)
        if len(above):
            bounds = np.stack((above + 1, follower[above] + 1), 1).ravel()
            least[follower[above]] = np.minimum(np.minimum.reduceat(common, bounds)[::2], window - 1) + 1
        order, common = order[moved], np.append(least[moved], np.uint8(0))

        fresh = common[:-1] < window
        if fresh.all():
            continue
        group = np.flatnonzero(fresh)
        first = np.repeat(np.minimum.reduceat(order, group), np.diff(np.append(group, n)))
        again = np.flatnonzero(first != order)
        phrases, first = order[again], first[again]
        firsts[numbers[phrases] + found.leads[phrases] + column] = numbers[first] + found.leads[first] + column
    return firsts


def _sorted_out(found: Phrases, window: int) -> tuple[tuple[np.ndarray, ...], Phrases]:
    """What to cut of phrases since it repeats earlier ones, and the phrases that are left."""
    found = found.take(np.lexsort((found.starts, found.docs)))
    first = first_windows(found, window)
    phrase = np.repeat(np.arange(len(found.docs)), found.counts)
    within = np.arange(len(phrase)) - np.repeat(np.cumsum(found.counts) - found.counts, found.counts)
    docs, starts = found.docs[phrase], found.starts[phrase] + within.astype(np.int32)
    new = first == np.arange(len(first))
    # Rows that share an id are one document, which repeats nothing at the same place.
    again = np.flatnonzero((docs != docs[first]) | (starts != starts[first]))
    cuts = _runs(again, docs[again], starts[again])
    left = np.flatnonzero(new)
    begin, counts = _runs(left, phrase[left], within[left])
    at, lead = phrase[begin], within[begin]
    rest = Phrases(docs[begin], starts[begin], counts, found.leads[at] - lead, found.addresses[at], found.begin[at] + lead, found.text)
    return (docs[cuts[0]], starts[cuts[0]], (cuts[1] + (window - 1)).astype(np.int32)), rest


def _runs(rows: np.ndarray, of: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first row and the length of each run in which ``of`` stays and ``at`` rises by one."""
    fresh = np.ones(len(rows), bool)
    fresh[1:] = (of[1:] != of[:-1]) | (at[1:] != at[:-1] + 1)
    first = np.flatnonzero(fresh)
    return rows[first], np.diff(np.append(first, len(rows)))


def _packed(head: dict, kinds: dict, *columns: np.ndarray) -> pa.RecordBatch:
    """One row with whole columns as compressed bytes."""
    small = zstandard.ZstdCompressor(level=1)
    packed = {name: small.compress(c.astype(kinds[name]).tobytes()) for name, c in zip(kinds, columns, strict=True)}
    return pa.RecordBatch.from_pylist([head | packed])


def _unpacked(rows: pa.Table, kinds: dict) -> list[np.ndarray]:
    whole = zstandard.ZstdDecompressor()
    opened = lambda name: b"".join(whole.decompress(x) for x in rows.column(name).to_pylist())
    return [np.frombuffer(opened(name), kind) for name, kind in kinds.items()]


def _by_block(block: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each block and its rows."""
    order = np.argsort(block, kind="stable")
    names, starts = np.unique(block[order], return_index=True)
    for name, (a, b) in zip(names.tolist(), pairwise([*starts.tolist(), len(order)]), strict=True):
        yield name, order[a:b]


def _addressed(batches: Iterator[pa.RecordBatch], window: int, blocks: int, busy: np.ndarray):
    """Where all phrases stand, for the blocks of their addresses."""

    def sent():
        *places, addresses = (np.concatenate(column) for column in zip(*held, strict=True))
        block = (words.mix(addresses) % np.uint64(blocks)).astype(np.int64)
        for name, rows in _by_block(block):
            yield _packed({"block": name}, _ADDRESSES, *[column[rows] for column in places], addresses[rows])

    held, waiting = [], 0
    for batch in words.pieces(batches):
        held.append(_phrases(words.integers(batch.column(0)), batch.column(1), window, busy)[:5])
        waiting += len(held[-1][0])
        if waiting >= TASK_PHRASES:
            yield from sent()
            held, waiting = [], 0
    if held:
        yield from sent()


def _shared(table: pa.Table) -> pa.Table:
    """The phrases of a block that share their address with others."""
    *places, addresses = _unpacked(table, _ADDRESSES)
    _, inverse, sharing = np.unique(addresses, return_inverse=True, return_counts=True)
    rows = np.flatnonzero(sharing[inverse] > 1)
    docs, starts, counts, leads = (column[rows] for column in places)
    block = np.full(len(rows), table.column("block")[0].as_py())
    return pa.table([docs, starts, counts.astype(np.int16), leads.astype(np.int16), block], ["id", "start", "n", "lead", "block"])


def _phrase_bytes(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """The bytes of marked phrases, for their blocks, and what already repeats within some megabytes of text."""
    held, waiting = [], 0

    def sent() -> Iterator[pa.RecordBatch]:
        shift = np.cumsum([0] + [len(p.text) for p in held[:-1]])
        parts = [p._replace(begin=p.begin + by) for p, by in zip(held, shift.tolist(), strict=True)]
        cuts, found = _sorted_out(Phrases(*[np.concatenate(column) for column in zip(*parts, strict=True)]), window)
        if len(cuts[0]):
            yield _packed({"block": int(found.addresses[0]), "cuts": True}, _BYTES_AS_CUTS, *cuts, cuts[0][:0], cuts[0][:0])
        for block, rows in _by_block(found.addresses):
            one = found.take(rows)
            text = one.text[_spans(one.begin, one.counts + (window - 1))]
            yield _packed({"block": block, "cuts": False}, _BYTES, one.docs, one.starts, one.counts, one.leads, text)

    for batch in words.pieces(batches):
        data, at = words.text_bytes(batch.column("text"))
        each, (starts, counts, leads, blocks) = _listed(batch.column("found"))
        text = np.repeat(np.arange(len(each)), each)
        docs, counts, leads = words.integers(batch.column("key"))[text], counts.astype(np.int64), leads.astype(np.int64)
        found = Phrases(docs, starts, counts, leads, blocks, at[text] + starts, data)
        # A text of one repeated letter has a phrase at every byte.
        for first in range(0, len(starts), TASK_BYTES // window):
            part = found.take(np.arange(first, min(first + TASK_BYTES // window, len(starts))))
            held.append(part)
            waiting += int(part.counts.sum()) + len(part.docs) * window
            if waiting >= TASK_BYTES:
                yield from sent()
                held, waiting = [], 0
    if held:
        yield from sent()


def _listed(column: pa.ListArray) -> tuple[np.ndarray, list[np.ndarray]]:
    """How many structs each row lists, and their fields."""
    each = pc.fill_null(pc.list_value_length(column), 0).to_numpy(zero_copy_only=False)
    fields = column.flatten().flatten()
    return each, [field.to_numpy(zero_copy_only=False) for field in fields]


def _counted(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """How many phrases share each address, for addresses met twice or more in 64 MB of text."""
    none = np.zeros(0, np.uint64)
    held, waiting = [], 0

    def met() -> pa.RecordBatch:
        addresses, counts = np.unique(np.concatenate(held), return_counts=True)
        often = counts > 1
        columns = [pa.array(addresses[often].view(np.int64)), pa.array(counts[often])]
        return pa.RecordBatch.from_arrays(columns, ["address", "n"])

    for batch in words.pieces(batches):
        found = _phrases(words.integers(batch.column(0)), batch.column(1), window, none)
        held.append(found.addresses)
        waiting += len(found.text)
        if waiting >= COUNTED_BYTES:
            yield met()
            held, waiting = [], 0
    if held:
        yield met()


def _block_cuts(table: pa.Table, window: int) -> pa.Table:
    """What to cut of the phrases of one block, and what tasks found before."""
    is_cut = table.column("cuts")
    known = _unpacked(table.filter(is_cut), _BYTES_AS_CUTS)[:3]
    docs, starts, counts, leads, text = _unpacked(table.filter(pc.invert(is_cut)), _BYTES)
    counts, leads = counts.astype(np.int64), leads.astype(np.int64)
    lengths = counts + (window - 1)
    cuts, _ = _sorted_out(Phrases(docs, starts, counts, leads, docs, np.cumsum(lengths) - lengths, text), window)
    return pa.table([np.concatenate(c) for c in zip(known, cuts, strict=True)], ["id", "start", "length"])


def _busy_addresses(rows: DataFrame, window: int, size: int) -> np.ndarray:
    """Addresses of more phrases than a block should hold, in order."""
    met = rows.mapInArrow(lambda rows: _counted(rows, window), "address long, n long")
    crowded = met.groupBy("address").agg(F.sum("n").alias("n")).filter(F.col("n") > max(BUSY_PHRASES, size // BUSY_SHARE))
    return np.sort(np.array([r.address for r in crowded.select("address").collect()], np.int64).view(np.uint64))


def _beside(rows: DataFrame, found: DataFrame) -> DataFrame:
    """All rows with the list of what was found there.

    Every use selects the same columns, so that all of them read one shuffle of the texts.
    """
    names = [name for name in found.columns if name != "id"]
    lists = found.groupBy(F.col("id").alias("at")).agg(F.collect_list(F.struct(*names)).alias("found"))
    return rows.join(lists.hint("shuffle_hash"), F.col("key") == F.col("at"), "left").select("id", "key", "text", "found")


def _keyed(docs: DataFrame, id: str, text: str) -> DataFrame:
    return docs.select(
        F.col(id).cast("long").alias("id"), F.col(text).alias("text"), document_key(id, text, first=True).alias("key")
    )


def repeated_bytes(docs: DataFrame, window: int = 100, id: str = "doc_id", text: str = "text") -> DataFrame:
    """``id, start, length`` of byte stretches made of windows that occur earlier.

    Earlier means a smaller id, or the same id and an earlier start. Stretches
    of one text may touch or overlap. Texts without an id come first, under
    numbers of their own (see ``document_key``). Texts that are NULL or shorter
    than a window have none.
    """
    if not 1 <= window <= 255:
        raise ValueError("a window has 1 to 255 bytes")
    rows = _keyed(docs, id, text)
    keyed = rows.select("key", "text")
    size = rows.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    busy, blocks = _busy_addresses(keyed, window, size), size // BLOCK_BYTES + 1
    places = keyed.mapInArrow(lambda rows: _addressed(rows, window, blocks, busy), f"block long, {_kinds(_ADDRESSES)}")
    shared = places.groupBy("block").applyInArrow(_shared, "id long, start int, n short, lead short, block long")
    marked = _beside(rows, shared)
    phrases = marked.mapInArrow(lambda rows: _phrase_bytes(rows, window), f"block long, cuts boolean, {_kinds(_BYTES)}")
    return phrases.groupBy("block").applyInArrow(lambda rows: _block_cuts(rows, window), "id long, start int, length int")


def _kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in words.pieces(batches):
        data, at = words.text_bytes(batch.column("text"))
        each, (starts, length) = _listed(batch.column("found"))
        begin = starts + np.repeat(at[:-1], each)
        change = np.bincount(begin, minlength=len(data) + 1) - np.bincount(begin + length, minlength=len(data) + 1)
        gone = np.cumsum(change[:-1]) > 0
        fresh = gone.copy()
        fresh[1:] &= ~gone[:-1]
        fresh[at[:-1][np.diff(at) > 0]] = gone[at[:-1][np.diff(at) > 0]]
        count = lambda flags: np.diff(np.concatenate(([0], np.cumsum(flags)))[at])
        stay = np.concatenate(([0], np.cumsum(~gone)))[at]
        kept = pa.Array.from_buffers(
            pa.large_binary(), len(batch), [None, pa.py_buffer(stay.astype(np.int64)), pa.py_buffer(data[~gone])]
        )
        columns = [batch.column(0), *[pa.array(x) for x in (np.diff(at), count(gone), count(fresh))], kept.cast(pa.binary())]
        yield pa.RecordBatch.from_arrays(columns, ["id", "n_bytes", "n_removed", "n_spans", "kept"])


def without_repeated_bytes(docs: DataFrame, window: int = 100, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Every document without the bytes of windows that occur earlier.

    Returns ``id, n_bytes, n_removed, n_spans, kept``, one row per input row;
    ``n_spans`` counts the stretches removed and ``kept`` holds the other bytes,
    which need not be whole characters. A NULL text counts as empty. Rows
    that share an id, or that have none and equal texts, are one document.
    Other columns of ``docs`` are left out, whatever their names. A text of any
    length is handled as one piece, in memory of about 50 times its size.
    """
    cut = _beside(_keyed(docs, id, text), repeated_bytes(docs, window, id, text))
    return cut.mapInArrow(_kept, "id long, n_bytes long, n_removed long, n_spans long, kept binary")
