"""Rare languages and more languages than one word has bits; the languages are made up for the tests."""

from __future__ import annotations

import random

from fareline.llm import language


def _texts(languages: int) -> list[tuple[int, str, str]]:
    pick = random.Random(7)
    rows = []
    for k in range(languages):
        words = ["".join(pick.choices("abcdefghijklmnopqrstuvwxyz", k=6)) for _ in range(20)]
        rows += [(10 * k + i, " ".join(pick.choices(words, k=60)), f"l{k:03}") for i in range(4)]
    return rows


def test_more_than_64_languages(spark):
    rows = spark.createDataFrame(_texts(70), "doc_id long, text string, lang string")
    found = language.identified(rows, language.learn(rows)).join(rows.selectExpr("doc_id id", "lang"), "id")
    assert found.filter("lang = lang_pred").count() == 280


def test_a_rare_language_is_learned(spark):
    common, rare = _texts(2)[:4], _texts(2)[4:5]
    many = [(100 + i, f"{common[i % 4][1]} {i}", "l000") for i in range(3000)]
    rows = spark.createDataFrame(many + rare, "doc_id long, text string, lang string")
    assert language.learn(rows, sample=20).languages == ["l000", "l001"]
