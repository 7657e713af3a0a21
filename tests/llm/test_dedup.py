"""Deduplication operators against brute force, on texts made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from fareline.llm import copies, repeats, similar
from fareline.llm.components import components

SCHEMA = "doc_id long, text string, cuts string, key string, tile long"
WORDS = [f"w{i}" for i in range(40)]


def _corpus(seed: int = 1) -> list[tuple]:
    """Copies, near copies, shared passages, odd white space, empty and very long texts."""
    pick = random.Random(seed)
    prose = lambda n: " ".join(pick.choices(WORDS, k=n))
    passage, base = prose(60), prose(200)
    texts = [None, "", " \n\t ", "one", "One", "a b c", "A  b\nc", "é b " * 30, prose(30_000)]
    texts += [f"{prose(30)} {passage}\n{prose(30)}" for _ in range(25)]
    for _ in range(25):
        words = base.split()
        words[pick.randrange(200)] = "changed"
        texts.append(" ".join(words))
    texts += [base] * 5 + ["same words again " * 50] * 3
    pick.shuffle(texts)
    return [(3 * i, text, "x", "y", 1) for i, text in enumerate(texts)]


@pytest.fixture(scope="module")
def corpus():
    return _corpus()


@pytest.fixture
def docs(spark, corpus):
    return spark.createDataFrame(corpus, SCHEMA).repartition(5)


def _words(text):
    return (text or "").encode().split()


@pytest.mark.parametrize("window", [5, 20])
def test_repeated_windows_are_cut(docs, corpus, window):
    seen, want = set(), {}
    for id, text, *_ in corpus:
        words = _words(text)
        cut = [False] * len(words)
        for at in range(len(words) - window + 1):
            key = tuple(words[at : at + window])
            if key in seen:
                cut[at : at + window] = [True] * window
            seen.add(key)
        want[id] = (len(words), sum(cut), b" ".join(w for w, c in zip(words, cut, strict=True) if not c).decode())
    got = {r.id: (r.n_words, r.n_removed, r.kept_text) for r in repeats.without_repeats(docs, window).collect()}
    assert got == want


def test_factors_point_to_earlier_equal_words(docs, corpus):
    texts = {id: _words(text) for id, text, *_ in corpus}
    found = repeats.factors(docs).collect()
    assert found
    for r in found:
        assert (r.source_id, r.source_start) < (r.id, r.start)
        copied = texts[r.source_id][r.source_start : r.source_start + r.n_words]
        assert texts[r.id][r.start : r.start + r.n_words] == copied


def test_a_long_copy_is_one_factor(spark):
    prose = lambda name, n: " ".join(f"{name}{i}" for i in range(n))
    copied = prose("w", 300)
    rows = [(1, f"{prose('a', 25)} {copied}"), (2, f"{prose('b', 40)} {copied} {prose('c', 30)}")]
    found = repeats.factors(spark.createDataFrame(rows, "doc_id long, text string").repartition(2)).collect()
    assert [tuple(r) for r in found] == [(2, 40, 300, 1, 25)]


def test_windows_around_a_common_phrase_are_spread_over_blocks(spark):
    phrase = " ".join(f"common{i}" for i in range(8))
    own = lambda i, side: " ".join(f"{side}{i}x{k}" for k in range(12))
    texts = [(i, f"{own(i % 900, 'a')} {phrase} {own(i % 900, 'b')}") for i in range(1000)]
    docs = spark.createDataFrame(texts, "id long, text string").repartition(3)
    blocks = 64
    busy = repeats._busy_anchors(docs, 20, blocks)
    assert 1 <= len(busy) < blocks

    def largest(anchors):
        sent = docs.mapInArrow(lambda rows: repeats._phrases(rows, 20, blocks, anchors), repeats.PHRASES)
        return max(r.n for r in sent.groupBy("block").agg(F.sum(F.length("hashes")).alias("n")).collect() if r.n)

    assert 5 * largest(busy) < largest(busy[:0])
    got = {r.id: r.n_removed for r in repeats.without_repeats(docs, id="id").collect()}
    assert got == {i: 32 * (i >= 900) for i in range(1000)}


def test_rows_that_share_an_id_or_lack_one(spark):
    text = " ".join(map(str, range(30)))
    rows = spark.createDataFrame([(1, text), (1, text), (None, text), (2, text)], "doc_id long, text string")
    got = repeats.without_repeats(rows).collect()
    assert sorted((r.id or 0, r.n_removed) for r in got) == [(0, 0), (1, 30), (1, 30), (2, 30)]
    kept = copies.equal_texts(rows).collect()
    assert sorted((r.id or 0, r.kept) for r in kept) == [(0, False), (1, True), (1, True), (2, False)]
    near = similar.similar_groups(rows).collect()
    assert sorted((r.id or 0, r.component_id) for r in near) == [(0, None), (1, 1), (1, 1), (2, 1)]


def test_texts_without_an_id_keep_their_own_words(spark):
    twice = " ".join(map(str, range(30)))
    other = " ".join(f"w{i}" for i in range(150))
    rows = spark.createDataFrame([(None, f"{twice} x {twice}"), (None, other), (None, "short")], "doc_id long, text string")
    got = {(r.id, r.n_words, r.n_removed, r.kept_text) for r in repeats.without_repeats(rows).collect()}
    assert got == {(None, 61, 30, f"{twice} x"), (None, 150, 0, other), (None, 1, 0, "short")}


@pytest.mark.parametrize("capacity", [4, 100_000])
def test_equal_texts(docs, corpus, capacity):
    groups = defaultdict(list)
    for id, text, *_ in corpus:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(id)
    want = {
        id: (min(ids), len(ids), id == min(ids), hashlib.sha256(text.encode()).hexdigest(), 1)
        for text, ids in groups.items()
        for id in ids
    }
    assert {r[0]: tuple(r[1:]) for r in copies.equal_texts(docs, capacity=capacity).collect()} == want


@pytest.mark.parametrize("key_bits", [0, 3])
def test_different_texts_with_the_same_key_are_chained(docs, corpus, key_bits):
    want = {r.id: r[:5] for r in copies.equal_texts(docs).collect()}
    found = copies.equal_texts(docs, capacity=8, key_bits=key_bits).collect()
    assert {r.id: r[:5] for r in found} == want
    links = {r.text_sha256: r.chain_link for r in found}
    assert len(links) == len({r[4] for r in want.values()})
    assert max(links.values()) >= len(links) / 2**key_bits
    assert key_bits or sorted(links.values()) == list(range(1, len(links) + 1))


def test_the_directory_doubles_until_no_bucket_is_overfull(spark):
    entries = spark.range(2000).select(F.xxhash64("id").alias("key"))
    slots, bits = copies.directory(entries, capacity=50)
    assert bits >= 6
    buckets = entries.withColumn("slot", copies._slot(bits)).join(slots, "slot").groupBy("depth", "bucket").count()
    sizes = [r["count"] for r in buckets.collect()]
    assert sum(sizes) == 2000 and max(sizes) <= 50


@pytest.mark.parametrize("crowded", [0, similar.CROWDED])
def test_similar_groups(docs, corpus, crowded, monkeypatch):
    monkeypatch.setattr(similar, "CROWDED", crowded)
    sets = {}
    for id, text, *_ in corpus:
        words = re.sub("[A-Z]", lambda x: x[0].lower(), text or "").encode().split()
        runs = {tuple(words[i : i + 5]) for i in range(len(words) - 4)}
        sets[id] = runs or ({tuple(words)} if words else set())
    group = {id: id for id in sets}
    for a in sets:
        for b in sets:
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= 80 * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {id: low if g == high else g for id, g in group.items()}
    got = {r.id: (r.n_shingles, r.component_id) for r in similar.similar_groups(docs).collect()}
    assert got == {id: (len(sets[id]), group[id]) for id in sets}


def _pages(count: int) -> list[tuple]:
    """Made-up pages that share 170 of 205 words; every fiftieth is nearly the page before it."""
    pick = random.Random(5)
    frame, rows = [f"t{i}" for i in range(170)], []
    for i in range(count):
        own = [f"p{i}x{k}" for k in range(35)]
        if i % 50 == 49:
            own = [*rows[-1][1].split()[170:204], "changed"]
        rows.append((i, " ".join(frame + own)))
    pick.shuffle(rows)
    return rows


def test_pages_of_one_template_are_not_all_compared(spark, monkeypatch):
    met, plain = [], similar._links

    def counted(pairs, sets, percent):
        met.append(pairs.count())
        return plain(pairs, sets, percent)

    monkeypatch.setattr(similar, "_links", counted)
    for count in (400, 800):
        pages = spark.createDataFrame(_pages(count), "doc_id long, text string")
        got = {r.id: r.component_id for r in similar.similar_groups(pages).collect()}
        assert got == {i: i - (i % 50 == 49) for i in range(count)}
    half = len(met) // 2
    assert sum(met[half:]) < 2.5 * sum(met[:half])


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(1000, 1100)] + [(5, 5)]
    found = {r.id: r.component_id for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 100 for i in range(101, 161)} | {i: 7 for i in range(1000, 1100)}


@pytest.mark.parametrize("operator", [repeats.without_repeats, copies.equal_texts, similar.similar_groups])
def test_no_documents(spark, operator):
    assert operator(spark.createDataFrame([], SCHEMA)).count() == 0
