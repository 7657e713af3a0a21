"""Byte-level BPE encoding and decoding by recursive queries.

Each partition has an in-process DuckDB with the vocabulary's merge table. A
recursive query holds one row per token position of every new word. Each step
joins neighbouring tokens with the merge table and contracts each word's pair
of smallest rank (the leftmost of equal ones), until no pair is left; the
merged token takes the right one's place. Ordered
aggregation puts tokens back together, here and when decoding.

Texts fall into words that never merge with one another, so results are kept
per word and a word that comes up again costs one look-up. A step reads all of a
word, so words of thousands of bytes, such as encoded data, would take the
square of their length. They are merged pair by pair from a heap instead, with the same result.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import chain, pairwise

import duckdb
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from . import words
from .memo import Memo, totals

RANKS = "byte_bpe_multi_50k.tiktoken"
#: How the vocabulary's makers split texts; merges stay within a match.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
WORDS_A_QUERY = 100_000
PIECES = 400_000
LONG_WORD = 1_000
#: Text bytes at a time: more than elsewhere, since every query has a fixed cost.
BATCH_BYTES = 3 * words.PIECE_BYTES

MERGED = """
with recursive step as (
    select word, pos, id, lead(pos) over places as next_pos, lead(id) over places as next_id, false as done
    from tokens window places as (partition by word order by pos)
    union all
    (with pairs as materialized (
        select word, pos, id, next_pos, next_id, merged::bigint << 32 | pos as merge
        from step left join merges on pair = id::bigint << 32 | next_id
        where not done),
    best as (
        select word, (min(merge) >> 32)::int as merged, (min(merge) & 4294967295)::int as left_pos,
            arg_min(next_pos, merge) as right_pos
        from pairs group by word)
    select word, pos,
        case when pos = right_pos then merged else id end,
        case when next_pos = left_pos then right_pos else next_pos end,
        case when next_pos = left_pos then merged else next_id end,
        merged is null
    from pairs join best using (word)
    where merged is null or pos <> left_pos)
)
select list(id order by pos) as ids from step where done group by word order by word
"""

DECODED = """
select string_agg(bytes, '' order by pos) as bytes from tokens join vocabulary using (id) group by word order by word
"""


class Vocabulary:
    """Ranks of byte strings, and the words encoded and decoded so far."""

    def __init__(self, path: str):
        with open(path, "rb") as file:
            ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
        self.db = duckdb.connect(config={"threads": 1, "memory_limit": "200MB"})
        halves = (
            (ranks.get(token[:cut]), ranks.get(token[cut:]), rank)
            for token, rank in ranks.items()
            for cut in range(1, len(token))
        )
        merges = np.array([x for x in halves if x[0] is not None and x[1] is not None], np.int64)
        self._table("merges", pair=merges[:, 0] << 32 | merges[:, 1], merged=merges[:, 2].astype(np.int32))
        tokens = [token.decode("latin-1") for token in ranks]
        self._table("vocabulary", id=np.array(list(ranks.values()), np.int32), bytes=tokens)
        self.byte_ids = np.array([ranks[bytes([i])] for i in range(256)], np.int32)
        self.spaced = np.zeros(max(ranks.values()) + 1, bool)
        self.spaced[[rank for token, rank in ranks.items() if token[:1] == b" "]] = True
        self.merges: dict[int, int] | None = None
        self.pattern = regex.compile(PATTERN)
        self.pieces = Memo(self._merged, "<u4", PIECES)
        self.words = Memo(self._encoded, "<u4")
        self.texts = Memo(self._decoded, np.uint8)

    def _table(self, name: str, **columns) -> None:
        self.db.register("new_rows", pa.table(columns))
        self.db.execute(f"create table {name} as select * from new_rows")

    def _query(self, query: str, items: list[np.ndarray]) -> pa.ChunkedArray:
        """Run a query over one row per token position; it returns one row per item."""
        n = np.fromiter(map(len, items), np.int64, len(items))
        pos = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        word = np.repeat(np.arange(len(n), dtype=np.int32), n)
        rows = {"word": word, "pos": pos.astype(np.int32), "id": np.concatenate(items).astype(np.int32)}
        self.db.register("tokens", pa.table(rows))
        return self.db.sql(query).to_arrow_table().column(0)

    def _merged_long(self, ids: np.ndarray) -> np.ndarray:
        """Merge the pairs of one word by rank and then from the left, in time n log n."""
        if self.merges is None:
            pairs = self.db.sql("select pair, merged from merges").fetchnumpy()
            self.merges = dict(zip(pairs["pair"].tolist(), pairs["merged"].tolist(), strict=True))
        ids, end = ids.tolist(), len(ids)
        after, before = [*range(1, end + 1)], [*range(-1, end - 1)]
        rank = lambda at: self.merges.get(ids[at] << 32 | ids[after[at]]) if after[at] < end else None
        heap = [(merged, at) for at in range(end) if (merged := rank(at)) is not None]
        heapify(heap)
        while heap:
            merged, at = heappop(heap)
            if ids[at] is None or rank(at) != merged:
                continue
            gone = after[at]
            ids[at], ids[gone], after[at] = merged, None, after[gone]
            if after[at] < end:
                before[after[at]] = at
            for place in (before[at], at):
                if place >= 0 and (new := rank(place)) is not None:
                    heappush(heap, (new, place))
        return np.array([x for x in ids if x is not None], np.int32)

    def _merged(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        long = {i: self._merged_long(self.byte_ids[np.frombuffer(x.encode(), np.uint8)]) for i, x in enumerate(pieces) if len(x) > LONG_WORD}
        if long:
            short = [x for i, x in enumerate(pieces) if i not in long]
            ids, counts = self._merged(short) if short else (np.zeros(0, np.int32), np.zeros(0, np.int64))
            parts = iter(np.split(ids, np.cumsum(counts)[:-1]))
            return _joined([long[i] if i in long else next(parts) for i in range(len(pieces))])
        ids, counts = [], []
        for at in range(0, len(pieces), WORDS_A_QUERY):
            some = [self.byte_ids[np.frombuffer(x.encode(), np.uint8)] for x in pieces[at : at + WORDS_A_QUERY]]
            for found in self._query(MERGED, some).chunks:
                ids.append(found.flatten().to_numpy())
                counts.append(np.diff(found.offsets.to_numpy()))
        return np.concatenate(ids), np.concatenate(counts)

    def _encoded(self, new: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        split = [self.pattern.findall(word.decode()) for word in new]
        pieces = list(chain.from_iterable(split))
        data, at = words.text_bytes(pa.array(pieces, pa.string()))
        ids, counts = self.pieces.look_up(words.byte_hashes(data, at[:-1], at[1:]), pieces.__getitem__)
        first = np.cumsum([0, *map(len, split)])
        return ids, np.diff(totals(counts, first))

    def _decoded(self, new: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        texts = []
        for at in range(0, len(new), WORDS_A_QUERY):
            texts += self._query(DECODED, new[at : at + WORDS_A_QUERY]).to_pylist()
        counts = np.fromiter(map(len, texts), np.int64, len(texts))
        return np.frombuffer("".join(texts).encode("latin-1"), np.uint8), counts

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Each text's ids as little-endian unsigned 32-bit integers."""
        data, at = words.text_bytes(texts)
        found = words.cut(data, at, _word_starts(data))
        ids, counts = self.words.look_up(found.hashes, found.word)
        return [ids[a:b].tobytes() for a, b in pairwise(totals(counts, found.first).tolist())]

    def decode(self, texts: list[bytes]) -> list[bytes]:
        """The bytes that ids stand for, looked up in stretches that begin at a space."""
        ids = np.frombuffer(b"".join(texts), "<u4")
        at = np.cumsum([0, *[len(x) // 4 for x in texts]])
        begin = words.boundaries(at, np.flatnonzero(self.spaced[ids]))
        end = np.append(begin[1:], len(ids))[: len(begin)]
        hashes = words.span_hashes(words.mix(ids + np.uint64(1)), begin, end)
        data, counts = self.texts.look_up(hashes, lambda i: ids[begin[i] : end[i]])
        return [data[a:b].tobytes() for a, b in pairwise(totals(counts, np.searchsorted(begin, at)).tolist())]


def _joined(parts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    return np.concatenate(parts), np.fromiter(map(len, parts), np.int64, len(parts))


def _word_starts(data: np.ndarray) -> np.ndarray:
    """Single spaces between two visible characters: a match of the pattern always begins there.

    Bytes that may belong to wider kinds of white space count as not visible,
    which leaves out some places to cut and changes no result.
    """
    if len(data) < 3:
        return np.zeros(0, np.int64)
    at = np.flatnonzero(data[1:-1] == ord(" ")) + 1
    before, after = data[at - 1], data[at + 1]
    lead = data[np.maximum(at - 2, 0)]
    clear = (before > 32) & ((before < 128) | ~np.isin(lead, (0xC2, 0x80, 0x81, 0x9A)))
    return at[clear & (after > 32) & ~np.isin(after, (0xC2, 0xE1, 0xE2, 0xE3))]


@lru_cache(maxsize=1)
def _vocabulary(path: str) -> Vocabulary:
    return Vocabulary(path)


def _ranks(path: str | None) -> str:
    return path or os.path.join(os.environ["TOKENIZER_DIR"], RANKS)


def encoded(
    docs: DataFrame, ranks: str | None = None, decode: bool = False, id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """``id, n_tokens, ids`` of every text, ids as little-endian unsigned 32-bit integers.

    ``ranks`` is a file of base64 byte strings with their ranks, read by every
    executor at the same path; the default lies in the folder named by
    ``TOKENIZER_DIR``. A NULL or empty text has no ids. Special tokens' names
    are ordinary text. ``decode`` adds ``bytes``, what the ids decode to, in the
    same pass over the texts.
    """
    path, kind = _ranks(ranks), docs.schema[id].dataType.simpleString()

    def run(batches):
        for batch in words.pieces(batches, limit=BATCH_BYTES):
            vocabulary = _vocabulary(path)
            ids = vocabulary.encode(batch.column(1))
            found = {"id": batch.column(0), "n_tokens": pa.array([len(x) // 4 for x in ids], pa.int64())}
            found["ids"] = pa.array(ids, pa.binary())
            if decode:
                found["bytes"] = pa.array(vocabulary.decode(ids), pa.binary())
            yield pa.RecordBatch.from_pydict(found)

    rows = docs.select(F.col(id).alias("id"), F.col(text).alias("text"))
    return rows.mapInArrow(run, f"id {kind}, n_tokens long, ids binary" + ", bytes binary" * decode)


def decoded(tokens: DataFrame, ranks: str | None = None) -> DataFrame:
    """``id, n_tokens, ids, bytes``: what :func:`encoded` gives, with the bytes that the ids stand for."""
    path, kind = _ranks(ranks), tokens.schema["id"].dataType.simpleString()

    def run(batches):
        for batch in words.pieces(batches, "ids", 2 * BATCH_BYTES):
            texts = _vocabulary(path).decode([x or b"" for x in batch.column(2).to_pylist()])
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(texts, pa.binary())], ["id", "n_tokens", "ids", "bytes"]
            )

    rows = tokens.select("id", "n_tokens", "ids")
    return rows.mapInArrow(run, f"id {kind}, n_tokens long, ids binary, bytes binary")
