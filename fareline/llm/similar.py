"""Groups of documents whose word shingles overlap: an n-gram Jaccard join.

A document's set holds its distinct shingles of ``n`` words, A-Z folded to
a-z. Two documents link when their sets' Jaccard similarity reaches the
threshold. The join works in tiles, and cheap tests come first:

1. Documents with equal sets are one document from here on.
2. A tile holds documents of one size band that agree on a group of
   min-hashes. Two documents at similarity 0.8 share none of the ``BANDS``
   groups with probability (1 - 0.8 ** ROWS) ** BANDS, below one in a billion,
   and less above that. Documents in no shared tile are done.
3. Every document has a bitmap in which each shingle flips one bit. The
   symmetric difference of two sets is at least the number of bits in which
   their bitmaps differ, which bounds the overlap from above.
4. Pairs within the bound are compared exactly, on sorted arrays.

In a tile with thousands of similar documents not all pairs are looked at.
First each document is compared with one partner, and the links found are
contracted to components. Documents left outside their tile's main component are
compared with one of its members, another in every tile. Then only documents outside their tile's main
component are compared with those of other components, so no link between two
components is lost.

Pages that share a template without being near copies would still all be
compared with each other. Where more than ``CROWDED`` documents lie outside the
main component, the tile is split: its documents meet on their rarest shingles
instead. Two sets of similarity 0.8 share a shingle among the rarest fifth of
each, so this loses no link either, and what a template adds to every page is
not rare.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from . import words
from .components import components
from .frequent import looked_up
from .stored import stored

ROWS, BANDS = 4, 40
BITS = 1024
CROWDED = 100
COUNTERS = 1 << 18
SHINGLE_ROWS = 1 << 18

_FACTORS = np.random.default_rng(10).integers(0, 1 << 31, ROWS * BANDS, np.uint32) * 2 + 1
_BAND_NAMES = np.random.default_rng(11).integers(0, 1 << 64, (ROWS, BANDS), np.uint64) | 1


def _sets(texts: pa.Array, n: int) -> list[np.ndarray]:
    """Each text's distinct shingles as sorted hashes; a shorter text is one shingle."""
    found = words.split(texts, lower=True)
    hashes = np.zeros(len(found.hashes), np.uint64)
    at = words.runs(found.first, n)
    hashes[at] = words.run_hashes(found, at, n)
    sets = []
    for a, b in zip(found.first[:-1].tolist(), found.first[1:].tolist(), strict=True):
        if 0 < b - a < n:
            sets.append(words.run_hashes(found, np.array([a]), b - a))
        else:
            sets.append(np.unique(hashes[a : max(a, b - n + 1)]))
    return sets


def _sketched(batches: Iterator[pa.RecordBatch], n: int) -> Iterator[pa.RecordBatch]:
    for batch in words.pieces(batches):
        sets = _sets(batch.column(1), n)
        sizes = np.array([len(x) for x in sets])
        full = np.flatnonzero(sizes)
        digests, tiles = np.zeros(len(sets), np.int64), np.zeros((len(full), BANDS), np.uint64)
        if len(full):
            shingles = np.concatenate(sets)
            starts = (np.cumsum(sizes) - sizes)[full]
            digests[full] = words.mix(np.add.reduceat(words.mix(shingles), starts)).view(np.int64)
            short = (shingles >> np.uint64(32)).astype(np.uint32)
            for i, factor in enumerate(_FACTORS):
                least = np.minimum.reduceat(short * factor, starts).astype(np.uint64)
                tiles[:, i // ROWS] += words.mix(least + _BAND_NAMES[i % ROWS, i // ROWS])
        offsets = np.concatenate(([0], np.cumsum(sizes > 0))).astype(np.int32) * BANDS
        yield pa.RecordBatch.from_arrays(
            [
                batch.column(0).cast(pa.int64()),
                pa.array(sizes, pa.int64()),
                pa.array(digests),
                pa.ListArray.from_arrays(offsets, tiles.ravel().view(np.int64)),
            ],
            ["id", "n_shingles", "digest", "tiles"],
        )


def _with_bitmaps(batches: Iterator[pa.RecordBatch], n: int) -> Iterator[pa.RecordBatch]:
    for batch in words.pieces(batches):
        sets = _sets(batch.column(1), n)
        bits = [np.bincount((x % np.uint64(BITS)).astype(np.int64), minlength=BITS) & 1 for x in sets]
        yield pa.RecordBatch.from_arrays(
            [
                batch.column(0),
                pa.array([len(x) for x in sets], pa.int64()),
                pa.array([np.packbits(x.astype(bool)).view(np.int64) for x in bits], pa.list_(pa.int64())),
                pa.array([x.tobytes() for x in sets], pa.binary()),
            ],
            ["id", "size", "bits", "shingles"],
        )


def _enough(overlap: Column, sizes: Column, percent: int) -> Column:
    return overlap * (100 + percent) >= sizes * percent


def _may_link(a: str, b: str, percent: int) -> Column:
    """Whether sizes and bitmaps leave room for the similarity asked for."""
    differ = sum(
        F.bit_count(F.col(f"{a}.bits")[i].bitwiseXOR(F.col(f"{b}.bits")[i])) for i in range(BITS // 64)
    )
    sizes = F.col(f"{a}.size") + F.col(f"{b}.size")
    smaller = F.least(f"{a}.size", f"{b}.size")
    return _enough(smaller, sizes, percent) & _enough((sizes - differ) / 2, sizes, percent)


def _linked(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Intersect the sorted sets of each pair."""
    for batch in batches:
        keep = []
        for x, y in zip(batch.column(2), batch.column(3), strict=True):
            x, y = (np.frombuffer(v.as_buffer(), np.uint64) for v in (x, y))
            at = np.searchsorted(x, y)
            overlap = int((x[np.minimum(at, len(x) - 1)] == y).sum())
            keep.append(100 * overlap >= percent * (len(x) + len(y) - overlap))
        yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))


def _links(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of the pairs ``a, b`` that are similar enough."""
    one, two = sets.alias("one"), sets.alias("two")
    both = (
        pairs.join(one, F.col("a") == F.col("one.id"))
        .join(two, (F.col("b") == F.col("two.id")) & _may_link("one", "two", percent))
        .select("a", "b", F.col("one.shingles").alias("x"), F.col("two.shingles").alias("y"))
    )
    return both.mapInArrow(lambda rows: _linked(rows, percent), "a long, b long")


def similar_groups(
    docs: DataFrame, n: int = 5, percent: int = 80, id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Each document's component of similar documents.

    Returns ``id, n_shingles, component_id``, one row per input row, where
    the component id is the smallest id reachable over links, the document's
    own included. A text without words (or NULL) has no shingles and no links.
    A row without an id links with nothing and has no component id.
    ``percent`` is the least similarity, 80 or more.
    """
    if percent < 80:
        raise ValueError("tiles are laid out for a similarity of at least 80 percent")
    texts = docs.select(F.col(id).cast("long").alias("id"), F.col(text).alias("text"))
    sketches = stored(
        texts.mapInArrow(
            lambda rows: _sketched(rows, n), "id long, n_shingles long, digest long, tiles array<long>"
        ),
        "sketches",
    )
    same = ["digest", "n_shingles"]
    heads = stored(
        sketches.groupBy(*same).agg(F.expr("if(n_shingles > 0, min(id), null)").alias("head"), F.count("*").alias("n")),
        "heads",
    )
    # The id is part of the join, which deals copies of one text to many tasks.
    distinct = sketches.withColumn("head", F.col("id")).join(heads.drop("n"), [*same, "head"])

    width = math.log(100 / percent) if percent < 100 else 1
    band = F.floor(F.log("n_shingles") / width)
    tiles = distinct.select("id", band.alias("band"), F.explode("tiles").alias("tile"))
    crowded = tiles.groupBy("tile").agg(F.count("*").alias("n")).filter("n > 1").select("tile")
    members = stored(
        tiles.join(crowded, "tile").select(
            "tile", F.explode(F.array("band", F.col("band") + 1)).alias("band"), "id"
        ),
        "tiles",
    )

    first = members.groupBy("tile", "band").agg(F.min("id").alias("b"))
    partners = members.join(first, ["tile", "band"]).filter("id <> b")
    pairs = partners.groupBy(F.col("id").alias("a")).agg(F.min("b").alias("b"))
    near = members.select("id").distinct()
    sets = stored(
        texts.join(near.hint("shuffle_hash"), "id", "left_semi").mapInArrow(
            lambda rows: _with_bitmaps(rows, n), "id long, size long, bits array<long>, shingles binary"
        ),
        "sets",
    )
    links = stored(_links(pairs, sets, percent), "links")
    links = stored(links.union(_links(_to_main(members, components(links)), sets, percent)), "more-links")
    links = links.union(_links(_between(members, sets, components(links), percent), sets, percent))

    of_head = components(links).select(F.col("id").alias("head"), "component_id")
    groups = stored(heads.join(of_head, "head", "left"), "similar-groups")
    return looked_up(sketches.drop("tiles"), groups, same, "n").select(
        "id", "n_shingles", F.expr("if(id is null, null, coalesce(component_id, head, id))").alias("component_id")
    )


def _mixed(placed: DataFrame) -> DataFrame:
    """Members of tiles that hold several components; ``main`` is the smallest of these."""
    parts = placed.groupBy("tile", "band").agg(F.min("part").alias("main"), F.max("part").alias("last"))
    return placed.join(parts.filter("main < last").drop("last"), ["tile", "band"])


def _placed(members: DataFrame, found: DataFrame) -> DataFrame:
    """Members with ``part``, the component they belong to."""
    part = F.coalesce("component_id", "id").alias("part")
    return members.join(found, "id", "left").select("tile", "band", "id", part)


def _to_main(members: DataFrame, found: DataFrame) -> DataFrame:
    """Pairs of a document and one member of its tile's main component, picked by hash."""
    mixed = stored(_mixed(_placed(members, found)), "first-mixed-tiles")
    pick = F.min(F.struct(F.xxhash64("id", "tile"), F.col("id").alias("b")))["b"].alias("b")
    hosts = mixed.filter("part = main").groupBy("tile", "band").agg(pick)
    return mixed.filter("part <> main").join(hosts, ["tile", "band"]).select(F.col("id").alias("a"), "b").distinct()


def _between(members: DataFrame, sets: DataFrame, found: DataFrame, percent: int) -> DataFrame:
    """Pairs that share a tile, lie in different components and may link."""
    mixed = stored(_mixed(_placed(members, found)), "mixed-tiles")
    others = mixed.filter("part <> main").groupBy("tile", "band").agg(F.count("*").alias("n"))
    crowded = stored(others.filter(F.col("n") > CROWDED).select("tile", "band"), "crowded-tiles")
    met = _met(mixed.join(crowded, ["tile", "band"], "left_anti").withColumn("leads", F.lit(True)), sets, percent)
    if crowded.head(1):
        busy = mixed.join(crowded, ["tile", "band"], "left_semi").select("id", "part").distinct()
        met = met.union(_met(_mixed(_by_rare_shingles(busy, sets, percent)), sets, percent))
    return met.distinct()


def _met(tiles: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs within tiles; the smaller set of a pair must lead there."""
    sized = stored(tiles.join(sets.select("id", "size", "bits"), "id"), "open-tiles")
    one, two = sized.filter("part <> main").alias("one"), sized.alias("two")
    pairs = one.join(
        two,
        (F.col("one.tile") == F.col("two.tile"))
        & (F.col("one.band") == F.col("two.band"))
        & (F.col("one.part") != F.col("two.part"))
        & F.expr("(one.leads and one.size <= two.size) or (two.leads and two.size <= one.size)")
        & _may_link("one", "two", percent),
    )
    return pairs.select(F.least("one.id", "two.id").alias("a"), F.greatest("one.id", "two.id").alias("b"))


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many shingles fall on each of the ``COUNTERS``, per task."""
    counts = np.zeros(COUNTERS, np.int64)
    for batch in batches:
        for shingles in batch.column(0):
            np.add.at(counts, _counter(np.frombuffer(shingles.as_buffer(), np.uint64)), 1)
    used = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(used, pa.int64()), pa.array(counts[used])], ["counter", "n"])


def _counter(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(20)).astype(np.int64) % COUNTERS


def _rarest(batches: Iterator[pa.RecordBatch], counts: np.ndarray, percent: int) -> Iterator[pa.RecordBatch]:
    """The first shingles of each set, counted from the rarest; the smaller of two sets needs only those that lead."""
    for batch in batches:
        for id, part, shingles in zip(*(batch.column(k) for k in range(3)), strict=True):
            shingles = np.frombuffer(shingles.as_buffer(), np.uint64)
            size = len(shingles)
            order = np.lexsort((shingles, counts[_counter(shingles)]))
            first = shingles[order[: size - (percent * size + 99) // 100 + 1]].view(np.int64)
            leads = np.arange(len(first)) <= size - (2 * percent * size + 99 + percent) // (100 + percent)
            for at in range(0, len(first), SHINGLE_ROWS):
                some = first[at : at + SHINGLE_ROWS]
                fixed = [pa.array(np.full(len(some), x.as_py(), np.int64)) for x in (id, part)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(some), *fixed, pa.array(leads[at : at + SHINGLE_ROWS])], ["tile", "id", "part", "leads"]
                )


def _by_rare_shingles(busy: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Tiles named by the rarest shingles of each document.

    Of two sets that are similar enough, the larger has a common shingle among
    its first ``size - percent * size / 100 + 1``, and the smaller among fewer.
    That holds for any order of the shingles that all documents share. Here the
    order comes from a table of ``COUNTERS`` numbers, which has the same size for
    any corpus: shingles on one counter pass for equally rare.
    """
    shingles = stored(busy.join(sets.select("id", "shingles"), "id").select("id", "part", "shingles"), "busy-sets")
    per_task = shingles.select("shingles").mapInArrow(_counted, "counter long, n long")
    totals = per_task.groupBy("counter").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(COUNTERS, np.int64)
    counts[totals["counter"].to_numpy()] = totals["n"].to_numpy()
    rarest = shingles.mapInArrow(
        lambda rows: _rarest(rows, counts, percent), "tile long, id long, part long, leads boolean"
    )
    return stored(rarest.withColumn("band", F.lit(0).cast("long")), "rare-shingles")
