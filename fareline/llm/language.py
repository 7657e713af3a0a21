"""Language identification with bit-sliced Bloom filters of character n-grams.

Each language has a Bloom filter of the n-grams that are common in it. The
filters lie side by side: row r of the table holds bit r of every language's
filter, one language per bit, in as many 64-bit words as the languages need. Reading an n-gram's rows and combining them with
AND gives the mask of all languages that have the n-gram. A text's masks are
counted per language, the count is corrected for the share that the filter
would let through by chance, and the language with most n-grams wins.

N-grams are four bytes of UTF-8 with A-Z folded to a-z, and white space as one
space, so they also see where words begin and end.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from . import words
from .memo import totals

SAMPLE = 5_000
LEAST_SHARE = 1e-4
ROWS = 1 << 20
PROBES = 2
UNKNOWN = "und"

_FOLD = np.arange(256, dtype=np.uint32)
_FOLD[ord("A") : ord("Z") + 1] += 32
_FOLD[list(b"\t\n\v\f\r")] = ord(" ")


class Filters(NamedTuple):
    """Bit l % 64 of ``rows[l // 64]`` belongs to ``languages[l]``; ``chance`` is how often a strange n-gram passes."""

    languages: list[str]
    rows: np.ndarray
    chance: np.ndarray


def grams(texts: pa.Array, lower: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Every text's n-grams as numbers, with a space around the text, and where each text's begin."""
    data, at = words.text_bytes(texts)
    text, size = np.arange(len(texts)), np.diff(at)
    x = np.full(len(data) + 4 * len(texts) + 3, ord(" "), np.uint32)
    x[np.arange(len(data)) + np.repeat(4 * text + 1, size)] = _FOLD[data] if lower else data
    x = x[:-3] | x[1:-2] << 8 | x[2:-1] << 16 | x[3:] << 24
    return x[np.arange(len(data) + len(texts)) + np.repeat(3 * text, size + 1)], at + np.arange(len(at))


def _probes(grams: np.ndarray) -> list[np.ndarray]:
    spread = words.mix(grams.astype(np.uint64))
    return [(spread >> np.uint64(24 * i)) % np.uint64(ROWS) for i in range(PROBES)]


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each n-gram occurs per language, summed over one piece of text at a time."""
    for batch in words.pieces(batches):
        languages = batch.column(0).dictionary_encode()
        found, at = grams(batch.column(1))
        code = np.repeat(languages.indices.to_numpy().astype(np.uint64), np.diff(at))
        keys, counts = np.unique(code << np.uint64(32) | found, return_counts=True)
        names = languages.dictionary.take(pa.array((keys >> np.uint64(32)).astype(np.int64)))
        codes = pa.array((keys & np.uint64(0xFFFFFFFF)).astype(np.int64))
        yield pa.RecordBatch.from_arrays([names, codes, pa.array(counts)], ["lang", "gram", "n"])


def learn(labelled: DataFrame, text: str = "text", lang: str = "lang", sample: int = SAMPLE) -> Filters:
    """Build the filters from about ``sample`` distinct labelled texts of each language, chosen by their hash.

    A language with fewer texts is learned from all of them, however many others have.
    Copies teach no more than one text does.

    An n-gram is common in a language if it makes up at least ``LEAST_SHARE``
    of the language's n-grams, so a filter holds no more than 1 /
    ``LEAST_SHARE`` of them however long the texts are. Rows without text or
    language teach nothing.
    """
    rows = labelled.select(F.col(lang).alias("lang"), F.col(text).alias("text")).dropna()
    sizes = rows.groupBy("lang").agg(F.approx_count_distinct("text").alias("texts"))
    drawn = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) / F.lit(1 << 30) < F.lit(sample) / F.col("texts")
    chosen = rows.join(F.broadcast(sizes), "lang").filter(drawn).select("lang", "text").distinct()
    grams = chosen.mapInArrow(_counted, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    sizes = grams.groupBy("lang").agg(F.sum("n").alias("size"))
    common = grams.join(F.broadcast(sizes), "lang").filter(F.col("n") >= LEAST_SHARE * F.col("size"))
    found = common.select("lang", "gram").toPandas()
    languages = sorted(found["lang"].unique())
    table = np.zeros((-(-len(languages) // 64), ROWS), np.uint64)
    chance = np.zeros(len(languages))
    for i, (_, own) in enumerate(found.groupby("lang")["gram"]):
        row, bit = table[i // 64], np.uint64(i % 64)
        for probe in _probes(own.to_numpy()):
            row[probe] |= np.uint64(1) << bit
        chance[i] = ((row >> bit) & np.uint64(1)).mean() ** PROBES
    return Filters(languages, table, chance)


def _identified(batches: Iterator[pa.RecordBatch], filters: Filters) -> Iterator[pa.RecordBatch]:
    for batch in words.pieces(batches):
        found, at = grams(batch.column(1))
        probes, hits = _probes(found), []
        for first, row in zip(range(0, len(filters.languages), 64), filters.rows, strict=True):
            masks = np.bitwise_and.reduce([row[probe] for probe in probes])
            for bit in range(min(64, len(filters.languages) - first)):
                hits.append(np.diff(totals(((masks >> np.uint64(bit)) & np.uint64(1)).astype(np.int64), at)))
        hits = np.array(hits)
        known = (hits / np.diff(at) - filters.chance[:, None]) / (1 - filters.chance[:, None])
        best = known.argmax(0)
        readable = [any(map(str.isalpha, x or "")) for x in batch.column(1).to_pylist()]
        names = [filters.languages[i] if ok else UNKNOWN for i, ok in zip(best, readable, strict=True)]
        score = np.where(readable, np.clip(known.max(0), 0, 1), 0.0)
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(names), pa.array(score)], ["id", "lang_pred", "score"])


def identified(docs: DataFrame, filters: Filters, id: str = "doc_id", text: str = "text") -> DataFrame:
    """``id, lang_pred, score`` for every row; the score is the share of n-grams that the language knows.

    A text without a letter, empty or NULL is ``und`` with score 0, and so is every text if no
    language was learned. Languages that know a text equally well go by name.
    """
    kind = docs.schema[id].dataType.simpleString()
    rows = docs.select(F.col(id).alias("id"), F.col(text).alias("text"))
    if not filters.languages:
        return rows.select("id", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    return rows.mapInArrow(lambda x: _identified(x, filters), f"id {kind}, lang_pred string, score double")


def held_out(id: Column) -> Column:
    """A quarter of all documents, by id, that no filter learns from."""
    return F.coalesce(F.crc32(id.cast("string").cast("binary")) % 4 == 2, F.lit(False))
