"""Operators on single texts: round trips, plain patterns and held-out accuracy.

All texts, addresses, numbers and secrets are made up for the tests.
"""

from __future__ import annotations

import base64
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fareline.llm import bpe, fertility, jobs, language, licences, packing, pii, quality, words
from fareline.llm.memo import Memo, totals

SCHEMA = "doc_id long, text string, ids string, n long"
PARTS = ["a", "The", " ", "  ", "\n", "é", "'s", "1", "!", "\t", "日本", "\x1c", "<|endoftext|>", "\r\n", "́", "\x85", "😀"]


def _odd_texts() -> list[str | None]:
    pick = random.Random(4)
    return [None, "", " ", "x" * 5000, " " * 300] + ["".join(pick.choices(PARTS, k=pick.randint(1, 40))) for _ in range(400)]


@pytest.fixture
def odd(spark):
    return spark.createDataFrame([(i, text, "x", 1) for i, text in enumerate(_odd_texts())], SCHEMA)


@pytest.fixture
def documents(spark, data_root):
    return jobs.documents(spark, f"{data_root}/sf0.01")


def test_bpe_matches_tiktoken_and_decodes_to_the_text(odd):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], bpe.RANKS), "rb") as file:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    known = tiktoken.Encoding("known", pat_str=bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    texts = [text or "" for text in _odd_texts()]
    for rows in (bpe.encoded(odd, decode=True).collect(), bpe.decoded(bpe.encoded(odd)).collect()):
        assert len(rows) == len(texts)
        for r in rows:
            assert np.frombuffer(r.ids, "<u4").tolist() == known.encode_ordinary(texts[r.id])
            assert r.n_tokens * 4 == len(r.ids) and bytes(r.bytes).decode() == texts[r.id]


def test_packed_pieces_hold_every_token_once(odd):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER))
    rows = packing.packed(odd, length=64).collect()
    documents, sequences = {}, {}
    for r in sorted(rows, key=lambda r: (r.id, r.start)):
        assert r.start == len(documents.setdefault(r.id, []))
        documents[r.id] += np.frombuffer(r.ids, "<u4").tolist()
    for id, text in enumerate(_odd_texts()):
        assert documents[id] == tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == sequences.setdefault(r.sequence_id, 0)
        sequences[r.sequence_id] += r.length
    assert sorted(sequences) == list(range(len(sequences)))
    assert {sequences[i] for i in range(len(sequences) - 1)} == {64}


def test_words_that_come_up_again_outlast_a_full_memo():
    computed = []

    def compute(new):
        computed.extend(new)
        return np.array(new), np.ones(len(new), np.int64)

    memo = Memo(compute, np.int64, entries=8)
    for i in range(10, 100, 3):
        batch = np.array([1, 2, i, i + 1, i + 2], np.uint64)
        values, counts = memo.look_up(batch, lambda k, batch=batch: int(batch[k]))
        assert values.tolist() == batch.tolist() and counts.tolist() == [1] * 5
        assert len(memo.slots) <= 8
    assert sorted(computed) == [1, 2, *range(10, 100)]


def test_signs_after_letters_are_tokenised_apart():
    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER)
    tokenizer, (memo, _, signs) = Tokenizer.from_file(path), packing._word_ids(path)
    # Made up for the test: every order of signs, marks and special tokens' names.
    parts = [*"ast1J',.|=_é \u0338\u030c\x1c", "re", "<|endoftext|>", "<|", "|>", "end", "end,", "end."]
    pick = random.Random(6)
    texts = ["end end, end. end's", *("".join(pick.choices(parts, k=pick.randint(1, 20))) for _ in range(3000))]
    found = words.split(pa.array(texts), signs=signs)
    assert [found.word(i) for i in range(found.first[1])] == [b"end", b"end", b",", b"end", b".", b"end", b"'s"]
    ids, counts = memo.look_up(found.hashes, found.word)
    cuts = totals(counts, found.first)
    for text, a, b in zip(texts, cuts[:-1], cuts[1:], strict=True):
        assert ids[a:b].tolist() == tokenizer.encode(text, add_special_tokens=False).ids, text


PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


@pytest.mark.parametrize("letters", ["a@.-1 +", "0123456789. -+()", "1.2@a+ 5"])
def test_anchors_find_what_the_patterns_match(letters):
    pick = random.Random(5)
    for _ in range(5000):
        text = "".join(pick.choices(letters, k=pick.randint(0, 30)))
        want = {(kind, *x.span()) for kind, pattern in PATTERNS.items() for x in re.finditer(pattern, text) if _valid(kind, x[0])}
        assert {x for x in pii.find(text) if x[0] in PATTERNS} == want, text


def _valid(kind: str, found: str) -> bool:
    if kind == "ip":
        return all(int(x) <= 255 for x in found.split("."))
    return kind == "email" or 10 <= len(re.sub("[^0-9]", "", found)) <= 15


def test_cards_cues_and_masks(spark):
    text = 'é 4111 1111 1111 1111, 4111111111111112 password="abcdefgh12345678" https://me:pw@host.org/x'
    assert [x[0] for x in pii.find(text)] == ["card", "account", "login", "email"]
    rows = spark.createDataFrame([(1, text), (2, None), (3, "clean")], "kind long, text string")
    got = {r.kind: r.text for r in pii.masked(rows).collect()}
    assert got == {
        1: 'é [CARD], 4111111111111112 password="[ACCOUNT]" [LOGIN]/x',
        2: None,
        3: "clean",
    }
    assert pii.find("0" * 5000 + ".1.1.1")[0][0] == "ip"


def test_languages_of_held_out_documents(documents):
    held_out = language.held_out(F.col("doc_id"))
    filters = language.learn(documents.filter(~held_out))
    found = language.identified(documents.filter(held_out), filters).join(documents.selectExpr("doc_id id", "lang"), "id")
    assert found.filter("lang = lang_pred").count() >= 0.97 * found.filter("lang is not null").count()


def test_languages_of_odd_texts(spark, odd):
    known = spark.createDataFrame([("the cat and the dog", "en"), ("der Hund und die Katze", "de"), (None, "fr")], "text string, lang string")
    got = {r.id: r for r in language.identified(odd, language.learn(known)).collect()}
    for id, text in enumerate(_odd_texts()):
        readable = any(map(str.isalpha, text or ""))
        assert (got[id].lang_pred != "und") == readable and 0 <= got[id].score <= 1
    nothing = language.learn(known.filter("false"))
    assert {r.lang_pred for r in language.identified(odd, nothing).collect()} == {"und"}


def test_quality_agrees_with_labels_it_never_saw(spark, documents, data_root):
    labels = spark.read.parquet(f"{data_root}/sf0.01/labels.parquet").selectExpr("doc_id id", "quality good")
    found = quality.scored(documents, quality.train(documents)).join(labels, "id").toPandas()
    assert found.loc[found["good"] == 1, "kept"].mean() >= 0.98
    assert found.loc[found["good"] == 0, "kept"].mean() <= 0.1


def test_quality_of_odd_texts(odd):
    scorer = quality.train(odd)
    got = {r.id: r.quality for r in quality.scored(odd, scorer).collect()}
    assert len(got) == odd.count() and got[0] == got[1] == 0
    assert quality.kept(odd, scorer).columns == odd.columns
    assert quality.scored(odd.limit(0), quality.train(odd.limit(0))).count() == 0


def test_fertility_of_odd_texts(odd):
    got = {r.id: r for r in fertility.judged(odd).collect()}
    for id, text in enumerate(_odd_texts()):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        assert (got[id].n_words, got[id].word_chars) == (len(words), sum(map(len, words)))
        assert got[id].base_failed == (len(words) < 50) and not got[id].kept


def test_fertility_rejects_junk_by_its_bands(spark, documents, data_root):
    labels = spark.read.parquet(f"{data_root}/sf0.01/labels.parquet").selectExpr("doc_id id", "quality good")
    found = fertility.judged(documents).filter("not base_failed").join(labels, "id").toPandas()
    assert found.loc[found["good"] == 0, "kept"].mean() <= 0.1
    assert found.loc[found["good"] == 1, "kept"].mean() >= 0.98


def test_fertility_rejects_random_letters_and_numbers_in_any_collection(spark):
    pick = random.Random(6)
    letters = " ".join("".join(pick.choices("abcdefghijklmnopqrstuvwxyz", k=6)) for _ in range(500))
    numbers = " ".join(str(pick.randrange(10**6)) for _ in range(500))
    rows = spark.createDataFrame([(1, letters), (2, numbers)], "doc_id long, text string")
    assert [(r.base_failed, r.kept) for r in fertility.judged(rows).collect()] == [(False, False)] * 2


def test_licence_rules_take_the_longest_sequence():
    bsd = ["bsd-grant", "bsd-source", "bsd-binary", "bsd-names"]
    text = "# " + ".\n# ".join(licences.SENTENCES[x] for x in bsd) + "."
    assert [x[0] for x in licences.licences(text)] == ["BSD-3-Clause"]
    assert [x[0] for x in licences.licences(text[: text.index("Neither")])] == ["BSD-2-Clause"]
    notice = "no full stop here\nReleased under the MIT License.\nmore"
    assert [(x, notice[a:b]) for x, a, b in licences.licences(notice)] == [("MIT", "Released under the MIT License.")]
    assert licences.licences("A licence to write, and no permission asked.") == []
