"""Pack tokenised documents into sequences of fixed length: concatenate, then cut.

The first pass tokenises every text once and stores the ids with each
document's place within its partition. Prefix sums over the partitions' token
totals turn these places into places in one long stream. The second pass cuts
the stream at multiples of the sequence length; a document that crosses a cut
gives one piece on either side. Only the last sequence can be short.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from . import words
from .memo import Memo, totals
from .stored import stored

TOKENIZER = "word_bpe_49k.json"
#: Rules that keep letters and digits apart from the signs after them.
NORMALIZER = {
    "type": "Sequence",
    "normalizers": [
        {"type": "NFC"},
        {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
        {"type": "Lowercase"},
    ],
}
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
PRE_TOKENIZER = {
    "type": "Sequence",
    "pretokenizers": [
        {"type": "Split", "pattern": {"Regex": PATTERN}, "behavior": "Removed", "invert": True},
        {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": False},
    ],
}


def _signs_apart(path: str) -> bool:
    """Whether ids stay the same when a text is cut before each sign that follows a letter or digit.

    Far fewer words then differ, since ``end``, ``end,`` and ``end.`` share one.
    """
    with open(path, encoding="utf-8") as file:
        rules = json.load(file)
    names = pa.array([token["content"] for token in rules["added_tokens"]], pa.string())
    whole = len(words.split(names, signs=True).begin) == len(names)
    return whole and rules["normalizer"] == NORMALIZER and rules["pre_tokenizer"] == PRE_TOKENIZER


@lru_cache(maxsize=1)
def _word_ids(path: str) -> tuple[Memo, np.dtype, bool]:
    """Ids of single words, the smallest type that holds the vocabulary, and whether signs begin words.

    The tokenizer must drop white space and never join words across it.
    """
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    kind = np.dtype("<u2" if tokenizer.get_vocab_size() <= 1 << 16 else "<u4")

    def encode(new: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        ids, counts = [], []
        for at in range(0, len(new), 1000):
            some = [word.decode() for word in new[at : at + 1000]]
            starts = np.cumsum([0, *[len(word) + 1 for word in some]])
            found = tokenizer.encode("\n".join(some), add_special_tokens=False)
            places = np.array([begin for begin, _ in found.offsets], np.int64)
            ids.append(np.array(found.ids, kind))
            counts.append(np.diff(np.searchsorted(places, starts)))
        return np.concatenate(ids), np.concatenate(counts)

    return Memo(encode, kind), kind, _signs_apart(path)


def _tokenised(batches: Iterator[pa.RecordBatch], path: str, end_id: int) -> Iterator[pa.RecordBatch]:
    memo, kind, signs = _word_ids(path)
    end, part, at = np.array([end_id], kind).tobytes(), TaskContext.get().partitionId(), 0
    for batch in words.pieces(batches):
        found = words.split(batch.column(1), signs=signs)
        ids, counts = memo.look_up(found.hashes, found.word)
        cuts = totals(counts, found.first)
        n = np.diff(cuts) + 1
        place = at + np.cumsum(n) - n
        at += int(n.sum())
        texts = [ids[a:b].tobytes() + end for a, b in pairwise(cuts.tolist())]
        columns = [pa.array(np.full(len(n), part), pa.int32()), batch.column(0), pa.array(place), pa.array(n)]
        yield pa.RecordBatch.from_arrays([*columns, pa.array(texts, pa.binary())], ["part", "id", "place", "n", "ids"])


def _cut(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Cut each document where the stream reaches a multiple of ``length``."""
    for batch in batches:
        n, place = (batch.column(k).to_numpy() for k in (1, 2))
        pieces = (place + n - 1) // length - place // length + 1
        row = np.repeat(np.arange(len(n)), pieces)
        which = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        sequence = place[row] // length + which
        begin = np.maximum(sequence * length, place[row])
        size = np.minimum((sequence + 1) * length, place[row] + n[row]) - begin
        start = begin - place[row]
        ids = [x.as_buffer() for x in batch.column(3)]
        ids = [np.frombuffer(x, f"<u{len(x) // int(k)}").astype("<u4") for x, k in zip(ids, n, strict=True)]
        cut = [ids[r][a : a + k].tobytes() for r, a, k in zip(row.tolist(), start.tolist(), size.tolist(), strict=True)]
        yield pa.RecordBatch.from_arrays(
            [
                batch.column(0).take(pa.array(row)),
                *[pa.array(x) for x in (start, size, n[row], sequence, begin - sequence * length)],
                pa.array(cut, pa.binary()),
            ],
            ["id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"],
        )


def packed(
    docs: DataFrame,
    tokenizer: str | None = None,
    length: int = 2048,
    end_id: int = 1,
    id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Pieces of documents laid into sequences of ``length`` tokens.

    Returns one row per piece: ``id``, ``start`` (tokens of the document before
    it), ``length``, ``doc_tokens`` (all tokens of the document, with the
    ``end_id`` that closes it), ``sequence_id``, ``offset`` (the piece's place in
    its sequence) and ``ids`` (little-endian unsigned 32-bit ids). A NULL or empty text
    is its ``end_id`` alone. Rows may lack an id or share one.

    ``tokenizer`` is a file for the tokenizers library whose model drops white
    space; all executors read it at the same path. The default lies in the
    folder named by ``TOKENIZER_DIR``.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    kind = docs.schema[id].dataType.simpleString()
    rows = docs.select(F.col(id).alias("id"), F.col(text).alias("text"))
    tokens = stored(
        rows.mapInArrow(
            lambda x: _tokenised(x, path, end_id), f"part int, id {kind}, place long, n long, ids binary"
        ),
        "tokens",
    )
    # One row for each partition of the first pass, so small enough to broadcast.
    before = F.sum("total").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    totals = tokens.groupBy("part").agg(F.sum("n").alias("total"))
    offsets = totals.select("part", F.coalesce(before, F.lit(0)).alias("before"))
    placed = tokens.join(F.broadcast(offsets), "part").select("id", "n", (F.col("place") + F.col("before")).alias("place"), "ids")
    return placed.mapInArrow(
        lambda x: _cut(x, length),
        f"id {kind}, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary",
    )
