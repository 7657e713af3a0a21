"""Very long and odd texts, made up for the tests, that once stalled or ended a job."""

from __future__ import annotations

import base64
import random
import string
import time

import pyarrow as pa
import pytest
import tiktoken

import corpus_pipeline
from fareline.llm import bpe, language, licences, pii, quality


def _timed(run, *arguments):
    began = time.monotonic()
    result = run(*arguments)
    assert time.monotonic() - began < 60
    return result


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.Vocabulary(bpe._ranks(None))


def test_long_words_are_encoded_as_by_the_library(vocabulary):
    pick = random.Random(2)
    letters = lambda n, of=string.ascii_lowercase: "".join(pick.choices(of, k=n))
    texts = [letters(5_000), "a" * 3_000, " " * 2_500 + "x", "short " + letters(2_000, "abı ü") + letters(1_001), "=" * 1_001, "plain words"]
    with open(bpe._ranks(None), "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    want = tiktoken.Encoding("own", pat_str=bpe.PATTERN, special_tokens={}, mergeable_ranks=ranks)
    got = [memoryview(x).cast("I").tolist() for x in vocabulary.encode(pa.array(texts))]
    assert got == [want.encode_ordinary(text) for text in texts]
    _timed(vocabulary.encode, pa.array([letters(1_000_000)]))


def test_many_cues_and_much_white_space():
    assert _timed(pii.find, "account" * 150_000) == []
    assert _timed(pii.find, "account" + " " * 1_000_000 + "x") == []
    assert _timed(pii.find, "iban account" * 1_000 + ": 12345678")[-1][0] == "account"


@pytest.mark.parametrize("cue", ["IBAN", "account", "password", "token", "account number"])
def test_letters_that_only_look_like_ascii_after_a_cue(cue):
    pick = random.Random(cue)
    for _ in range(3_000):
        value = "".join(pick.choices("ıİſK12AZaz٣ß -:", k=30))
        pii.find(f"{cue}: {value}")
    assert pii.find("IBAN: ıı12 3456 7890 1234 5678") == []


def test_ruled_lines_and_long_names():
    notice = "Licensed under the MIT license.\n"
    assert [x[0] for x in _timed(licences.licences, notice + "-" * 100_000 + "x")] == ["MIT"]
    holders = ", ".join(f"Holder {i}" for i in range(250))
    text = (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met:\n1. Redistributions of source code must retain the above copyright notice, this list "
        "of conditions and the following disclaimer.\n2. Redistributions in binary form must reproduce the above copyright "
        "notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided "
        f"with the distribution.\n3. Neither the name of {holders} nor the names of its contributors may be used to endorse "
        "or promote products derived from this software without specific prior written permission.\n"
    )
    assert [x[0] for x in licences.licences(text)] == ["BSD-3-Clause"]


def test_a_language_of_one_repeated_text_is_learned(spark):
    rows = [("ein und derselbe Satz wird immer wieder gesagt", "de")] * 12_000 + [(f"this is sentence number {i}", "en") for i in range(99)]
    for extra in ("", "!", "?", "."):
        table = spark.createDataFrame([(text + extra, lang) for text, lang in rows], "text string, lang string")
        assert language.learn(table).languages == ["de", "en"]


def test_the_quality_sample_is_bounded_however_often_texts_repeat(spark, monkeypatch):
    texts = ["the same text again and again " * 3] * 3_000 + [f"a sentence of its own, number {i}" for i in range(500)]
    seen = []
    monkeypatch.setattr(quality, "_fitted", lambda features, *rest: seen.append(len(features)))
    quality.train(spark.createDataFrame([(text,) for text in texts], "text string"), sample=100)
    assert 80 <= seen[0] <= 100


def test_columns_with_names_that_stages_use_themselves(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")
    names = ("chosen_id", "id", "key", "found", "component_id", "kept")
    more = docs.selectExpr("*", *[f"1 as {name}" for name in names]).limit(60).cache()
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, more, str(data_root)).count() >= 0, name
