"""Remove passages that occur earlier in the corpus, by relative Lempel-Ziv parsing.

Every document is parsed into factors: stretches copied from earlier text, the
reference. Equal windows of words find them, and a factor goes on for as long
as the text follows the same source. The reference is indexed in blocks, and each block is
addressed by content: of the short word sequences inside a window, the one
with the smallest hash (its anchor) names the block. Equal windows have equal
anchors, so a window needs to be looked up in one block only, which gives the
same factors as trying every block, at a cost that grows with the corpus and
not with its square.

A window is ``window`` consecutive words. Windows are looked up at every
position, also where one factor ends and the next begins, so a copied window
that lies across a factor boundary is found too. Before anything is sent to a
block, equal windows of one task are matched there, so a passage that stands
in a third of all documents reaches its block once per task.

Windows that differ but hold the same common phrase share its anchor. Anchors
with more windows than a usual block are found first, by a count over all
documents, and their windows are addressed by their own hash instead.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from . import words
from .keys import document_key
from .stored import stored

ANCHOR_WORDS = 8
BUFFERED_WINDOWS = 2_000_000
#: Different windows at one anchor, of those a task holds at a time, from which on it is counted.
COUNTED_WINDOWS = 16

COLUMNS = ("docs", "starts", "counts", "hashes", "source_docs", "source_starts")
PHRASES = ", ".join(["block int", *[f"{name} binary" for name in COLUMNS]])
FACTORS = "id long, start int, n_words int, source_id long, source_start int"


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of ``width`` values from each position on."""
    span = 1
    while span * 2 <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    return np.minimum(values[: len(values) - (width - span)], values[width - span :])


def _stretches(*steps: tuple[np.ndarray, int]) -> np.ndarray:
    """Starts of the stretches in which each array advances by its step."""
    fresh = np.ones(len(steps[0][0]), bool)
    if len(fresh):
        fresh[1:] = False
        for values, step in steps:
            fresh[1:] |= values[1:] != values[:-1] + values.dtype.type(step)
    return np.flatnonzero(fresh)


def _lengths(starts: np.ndarray, total: int) -> np.ndarray:
    return np.diff(np.append(starts, total)).astype(np.int32)


def _parse(doc: np.ndarray, at: np.ndarray, hashes: np.ndarray, window: int):
    """Factor windows, given in reading order, against those before them.

    Returns which windows are new, and the factors: id, start, words, and the
    id and start of the text they repeat. Rows that share an id are the same
    document, so they repeat nothing of one another at the same place.
    """
    order = np.argsort(hashes, kind="stable")
    ranked = hashes[order]
    new = np.ones(len(order), bool)
    new[1:] = ranked[1:] != ranked[:-1]
    source = np.empty(len(order), np.int64)
    source[order] = order[np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))]
    old = np.flatnonzero((doc[source] != doc) | (at[source] != at))
    source = source[old]
    starts = _stretches((doc[old], 0), (at[old], 1), (doc[source], 0), (at[source], 1))
    first, origin = old[starts], source[starts]
    length = _lengths(starts, len(old)) + np.int32(window - 1)
    fresh = np.ones(len(order), bool)
    fresh[old] = False
    return fresh, (doc[first], at[first], length, doc[origin], at[origin])


def _windows(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Id, start, hash and anchor of all windows, about ``BUFFERED_WINDOWS`` at a time."""
    anchor_words = min(ANCHOR_WORDS, window)
    held: list[tuple[np.ndarray, ...]] = []
    waiting = 0
    for batch in words.pieces(batches):
        found = words.split(batch.column(1))
        begin = words.runs(found.first, window)
        if not len(begin):
            continue
        seeds = np.zeros(len(found.hashes), np.uint64)
        at = words.runs(found.first, anchor_words)
        seeds[at] = words.run_hashes(found, at, anchor_words)
        text = np.searchsorted(found.first, begin, side="right") - 1
        held.append(
            (
                words.integers(batch.column(0))[text],
                (begin - found.first[text]).astype(np.int32),
                words.run_hashes(found, begin, window),
                _smallest(seeds, window - anchor_words + 1)[begin],
            )
        )
        waiting += len(begin)
        if waiting >= BUFFERED_WINDOWS:
            yield tuple(np.concatenate(x) for x in zip(*held, strict=True))
            held.clear()
            waiting = 0
    if held:
        yield tuple(np.concatenate(x) for x in zip(*held, strict=True))


def _counted(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """Different windows at each anchor that has several, and of all anchors under NULL."""
    for _, _, hashes, anchors in _windows(batches, window):
        _, once = np.unique(hashes, return_index=True)
        names, counts = np.unique(anchors[once], return_counts=True)
        many = counts >= COUNTED_WINDOWS
        names = pa.array([None, *names[many].view(np.int64).tolist()], pa.int64())
        yield pa.RecordBatch.from_arrays([names, pa.array([len(once), *counts[many].tolist()], pa.int64())], ["anchor", "n"])


def _busy_anchors(rows: DataFrame, window: int, blocks: int) -> np.ndarray:
    """Anchors with more windows than a usual block; there are fewer of them than blocks."""
    counts = rows.mapInArrow(lambda x: _counted(x, window), "anchor long, n long").groupBy("anchor").agg(F.sum("n").alias("n"))
    counts = stored(counts, "anchor-counts")
    total = counts.filter("anchor is null").agg(F.sum("n")).first()[0] or 0
    busy = counts.filter(F.col("anchor").isNotNull() & (F.col("n") > total / blocks)).select("anchor").toArrow()
    return busy["anchor"].to_numpy().view(np.uint64)


def _phrases(
    batches: Iterator[pa.RecordBatch], window: int, blocks: int, busy: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Windows addressed to their blocks, and factors already found within the task."""
    for doc, at, hashes, anchors in _windows(batches, window):
        order = np.argsort(doc, kind="stable")
        doc, at, hashes, anchors = doc[order], at[order], hashes[order], anchors[order]
        fresh, factors = _parse(doc, at, hashes, window)
        yield from _packed(factors[0].view(np.uint64), blocks, factors[:3], factors[3:], None)
        doc, at, hashes, anchors = doc[fresh], at[fresh], hashes[fresh], anchors[fresh]
        anchors = np.where(np.isin(anchors, busy), hashes, anchors)
        starts = _stretches((doc, 0), (at, 1), (anchors, 0))
        phrases = (doc[starts], at[starts], _lengths(starts, len(doc)))
        yield from _packed(anchors[starts], blocks, phrases, (), hashes)


def _packed(keys, blocks, phrases, sources, hashes) -> Iterator[pa.RecordBatch]:
    """One row per block, holding its phrases column by column as bytes."""
    if not len(keys):
        return
    block = (words.mix(keys) % np.uint64(blocks)).astype(np.int32)
    order = np.argsort(block, kind="stable")
    names, starts = np.unique(block[order], return_index=True)
    cuts = np.append(starts, len(order))
    cut = lambda values, at: [values[a:b].tobytes() for a, b in pairwise(at.tolist())]
    columns = [cut(x[order], cuts) for x in (*phrases, *sources)]
    if hashes is None:
        columns.insert(3, [None] * len(names))
    else:
        hashes, counts = _reordered(hashes, phrases[2], order)
        columns[3:] = [cut(hashes, np.append(0, np.cumsum(counts))[cuts]), *[[None] * len(names)] * 2]
    arrays = [pa.array(names, pa.int32()), *[pa.array(x, pa.binary()) for x in columns]]
    yield pa.RecordBatch.from_arrays(arrays, ["block", *COLUMNS])


def _reordered(hashes: np.ndarray, counts: np.ndarray, order: np.ndarray):
    """The phrases' windows when the phrases are put in ``order``."""
    before = np.cumsum(counts, dtype=np.int64) - counts
    counts = counts[order].astype(np.int64)
    within = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    return hashes[np.repeat(before[order], counts) + within], counts


def _block_factors(table: pa.Table, window: int) -> pa.Table:
    """Index one block and factor every phrase in it against the earlier ones."""
    kinds = dict(zip(COLUMNS, (np.int64, np.int32, np.int32, np.uint64, np.int64, np.int32), strict=True))
    joined = lambda rows, k: np.frombuffer(b"".join(rows.column(k).drop_null().to_pylist()), kinds[k])
    known = table.filter(table.column("hashes").is_null())
    phrases = table.filter(table.column("hashes").is_valid())

    doc, start, counts = (joined(phrases, k) for k in ("docs", "starts", "counts"))
    order = np.lexsort((start, doc))
    hashes, counts = _reordered(joined(phrases, "hashes"), counts, order)
    within = np.arange(len(hashes)) - np.repeat(np.cumsum(counts) - counts, counts)
    at = (np.repeat(start[order], counts) + within).astype(np.int32)
    _, found = _parse(np.repeat(doc[order], counts), at, hashes, window)

    both = [
        np.concatenate((joined(known, k), x))
        for k, x in zip(("docs", "starts", "counts", "source_docs", "source_starts"), found, strict=True)
    ]
    return pa.table(both, ["id", "start", "n_words", "source_id", "source_start"])


def factors(docs: DataFrame, window: int = 20, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Stretches of at least ``window`` words that repeat earlier text.

    Returns ``id, start, n_words`` (the stretch, counted in words) and
    ``source_id, source_start`` (an earlier place with the same words).
    Earlier means a smaller id, or the same id and an earlier start. Texts without
    an id come first, under negative numbers of their own (see ``document_key``). Texts
    that are NULL, empty or shorter than a window have none.

    The index is cut into eight blocks for each shuffle partition, and a task
    holds one block at a time: size partitions as for any other shuffle.
    The texts are read twice, first to find common phrases.
    """
    blocks = 8 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(document_key(id, text, first=True).alias("id"), F.col(text).alias("text"))
    busy = _busy_anchors(rows, window, blocks)
    phrases = rows.mapInArrow(lambda rows: _phrases(rows, window, blocks, busy), PHRASES)
    return _joined(phrases.groupBy("block").applyInArrow(lambda rows: _block_factors(rows, window), FACTORS), window)


def _joined(parts: DataFrame, window: int) -> DataFrame:
    """Join factors of one document that go on where another ends, in it and in its source."""
    same_source = Window.partitionBy("id", "source_id", F.col("source_start") - F.col("start")).orderBy("start")
    before = F.max(F.col("start") + F.col("n_words")).over(same_source.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.coalesce(F.col("start") > before - (window - 1), F.lit(True)).cast("int")
    return (
        parts.repartition("id")
        .withColumn("begins", begins)
        .withColumn("factor", F.sum("begins").over(same_source))
        .groupBy("id", "source_id", (F.col("source_start") - F.col("start")).alias("shift"), "factor")
        .agg(F.min("start").alias("start"), F.max(F.col("start") + F.col("n_words")).alias("stop"))
        .select("id", "start", (F.col("stop") - F.col("start")).alias("n_words"), "source_id", (F.col("start") + F.col("shift")).alias("source_start"))
    )


def _kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in words.pieces(batches):
        n_words, n_removed, kept = [], [], []
        cuts = batch.column(2)
        at = cuts.offsets.to_numpy()
        spans = cuts.values
        start, length = (spans.field(k).to_numpy(zero_copy_only=False) for k in (0, 1))
        for i, text in enumerate(batch.column(1).to_pylist()):
            all_words = (text or "").encode().split()
            stay = all_words
            if cuts[i].is_valid:
                change = np.zeros(len(all_words) + 1, np.int64)
                a, b = at[i], at[i + 1]
                np.add.at(change, start[a:b], 1)
                np.add.at(change, start[a:b] + length[a:b], -1)
                stay = list(compress(all_words, (np.cumsum(change[:-1]) == 0).tolist()))
            n_words.append(len(all_words))
            n_removed.append(len(all_words) - len(stay))
            kept.append(b" ".join(stay).decode())
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(kept, pa.string())],
            ["id", "n_words", "n_removed", "kept_text"],
        )


def without_repeats(docs: DataFrame, window: int = 20, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Every document without the stretches that repeat earlier text.

    Returns ``id, n_words, n_removed, kept_text``, one row per input row. The
    kept words are joined by one space. A NULL or empty text has no words and
    an empty kept text. Rows without an id count as the earliest documents;
    rows that share an id are one document and keep the same words, and so
    are rows without an id whose texts are equal.
    """
    cuts = (
        factors(docs, window, id, text)
        .groupBy(F.col("id").alias("cut_id"))
        .agg(F.collect_list(F.struct("start", "n_words")).alias("cuts"))
    )
    texts = docs.select(F.col(id).cast("long").alias("id"), F.col(text).alias("text"))
    key = document_key("id", "text", first=True)
    joined = texts.join(cuts.hint("shuffle_hash"), key == F.col("cut_id"), "left").select("id", "text", "cuts")
    return joined.mapInArrow(_kept, "id long, n_words long, n_removed long, kept_text string")
