"""The filter audit against plain filtering in every order, on documents made up for the tests."""

from __future__ import annotations

import re
from collections import Counter
from itertools import permutations

import pytest

from fareline.llm import audit

SCHEMA = "doc_id long, text string, source string, mask int, n long"


def _documents() -> list[tuple]:
    words = " ".join(f"w{i}" for i in range(60))
    texts = [None, "", "short", words, words + " #", "A" * 300, "same " * 80, words + " LOUD" * 40, words + " | x" * 60]
    rows = [(1000 - i, texts[i % len(texts)], f"s{i % 3}" if i % 7 else None) for i in range(90)]
    return rows + [(None, words, "s1"), (None, "alone", "s1"), (None, "alone", "s2")]


def _audited(rows, good, toxic) -> set:
    docs, seen = [], set()
    for id, text, part in sorted(rows, key=lambda r: (r[0] is None, r[0])):
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {
            "A": len(words) < 50,
            "B": 100 * len(set(words)) < 65 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
            "D": bool(re.search("[#$%&*|]", text)),
            "E": text in seen,
        }
        if id is not None:
            seen.add(text)
        docs.append((part or "", {name for name, failed in fails.items() if failed}, id in good, id in toxic))
    found, everywhere = {}, Counter()
    for part in {d[0] for d in docs}:
        own = [d for d in docs if d[0] == part]
        for order in permutations("ABCDE"):
            left = own
            for step, name in enumerate(order, 1):
                removed = [d for d in left if name in d[1]]
                left = [d for d in left if name not in d[1]]
                everywhere[part, name] += len(removed)
                failing = sum(name in d[1] for d in own)
                counts = len(left), len(removed), failing - len(removed), sum(d[1] == {name} for d in own)
                found[part, "".join(order), step] = *counts, sum(d[2] for d in removed), sum(d[3] for d in removed)
    return {(*key, *counts, everywhere[key[0], key[1][key[2] - 1]]) for key, counts in found.items()}


@pytest.fixture
def labels(spark):
    return spark.createDataFrame([(999, 1, 0), (998, 0, 1), (950, 1, 1), (950, 1, None), (5, 1, 1)], "doc_id long, quality int, toxic int")


@pytest.mark.parametrize("files", [1, 6])
def test_counts_are_right_however_the_files_arrive(spark, scratch, labels, files):
    # Ids fall from file to file, so every file turns documents counted before into copies.
    rows = _documents()
    for i in range(files):
        part = spark.createDataFrame([(*row, 1, 1) for row in rows[i::files]], SCHEMA).coalesce(1)
        part.write.mode("append").parquet(f"{scratch}/docs")
    stream = spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", 1).parquet(f"{scratch}/docs")
    got = {tuple(r) for r in audit.interactions(audit.masks(stream, labels, buckets=3)).collect()}
    assert got == _audited(rows, {999, 950}, {998, 950})


def test_no_documents(spark, scratch, labels):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{scratch}/docs")
    stream = spark.readStream.schema(SCHEMA).parquet(f"{scratch}/docs")
    assert audit.interactions(audit.masks(stream, labels)).count() == 0
