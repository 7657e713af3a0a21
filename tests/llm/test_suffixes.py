"""Removal of repeated byte strings against brute force, on texts made up for the tests."""

from __future__ import annotations

import random

import pytest

from fareline.llm import suffixes
from fareline.llm.jobs import repeated_bytes

SCHEMA = "doc_id long, text string, key string, found long"


def _without(rows: list[tuple], window: int) -> dict:
    seen, result = set(), {}
    for id, text in sorted(rows):
        data = (text or "").encode()
        cut = bytearray(len(data))
        for at in range(len(data) - window + 1):
            part = data[at : at + window]
            if part in seen:
                cut[at : at + window] = b"\1" * window
            seen.add(part)
        spans = sum(1 for at in range(len(data)) if cut[at] and (at == 0 or not cut[at - 1]))
        result[id] = len(data), sum(cut), spans, bytes(x for x, c in zip(data, cut, strict=True) if not c)
    return result


def _texts() -> list[str | None]:
    pick = random.Random(5)
    prose = lambda n: "".join(pick.choices("abcdefgh é\n", k=n))
    line, page = prose(130), prose(700)
    texts = [None, "", "é", "a" * 3000, "ab" * 900, prose(99), prose(100), prose(40_000), page, page, page[50:] + "!"]
    texts += [prose(pick.randrange(200)) + line + prose(pick.randrange(200)) for _ in range(40)]
    texts += [page[: pick.randrange(700)] + page[pick.randrange(700) :] for _ in range(20)]
    pick.shuffle(texts)
    return texts


@pytest.mark.parametrize("window", [10, 100])
@pytest.mark.parametrize("busy", [10_000, 5])
def test_repeated_windows_are_cut(spark, monkeypatch, window, busy):
    monkeypatch.setattr(suffixes, "BUSY_PHRASES", busy)
    rows = [(7 * i, text) for i, text in enumerate(_texts())]
    docs = spark.createDataFrame([(*row, "x", 1) for row in rows], SCHEMA).repartition(5)
    got = {r.id: tuple(r[1:]) for r in suffixes.without_repeated_bytes(docs, window).collect()}
    assert {id: (*r[:3], bytes(r[3])) for id, r in got.items()} == _without(rows, window)


def test_rows_that_share_an_id_or_lack_one(spark):
    text = "".join(map(str, range(60)))
    docs = spark.createDataFrame([(1, text), (1, text), (None, text), (2, text)], "doc_id long, text string")
    got = suffixes.without_repeated_bytes(docs).collect()
    assert sorted((r.id or 0, r.n_removed) for r in got) == [(0, 0), (1, 110), (1, 110), (2, 110)]


def test_no_documents_and_windows_too_long(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert suffixes.without_repeated_bytes(none).count() == 0
    with pytest.raises(ValueError):
        suffixes.repeated_bytes(none, window=256)


def test_the_job_returns_digests(spark, data_root):
    import hashlib

    folder = f"{data_root}/sf0.001"
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{folder}/documents.parquet").collect()]
    want = {id: (*r[:3], hashlib.sha256(r[3]).hexdigest()) for id, r in _without(rows, 100).items()}
    assert {r.doc_id: tuple(r[1:]) for r in repeated_bytes(spark, folder).collect()} == want
