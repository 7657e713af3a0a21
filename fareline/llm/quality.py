"""A quality classifier trained on weak labels.

No labelled texts are needed. Simple labellers each look at one trait of a
text and call it bad or stay silent. They overlap and err, so
expectation-maximisation estimates how far each can be trusted from how they
agree, and gives every pattern of votes the probability that its texts are
good. These posteriors label a sample, on which a linear scorer over hashed
character n-grams is trained. The scorer sees the whole text, also where no
labeller has an opinion.

What EM needs from the corpus is the number of texts per vote pattern, a
table of at most 2 ** 8 rows whatever the corpus's size.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from . import words
from .language import grams
from .memo import totals

SAMPLE = 2_000
FEATURES = 1 << 16
#: Log-odds of a text of which nothing is known: short texts are kept unless something speaks against them.
BENEFIT = 1.0
SYMBOLS = b"#*$%&<>{}\\^~"
ALPHANUMERIC = b"0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"


#: Each labeller calls a text bad from this share of the trait on, and is silent below.
#: Every kind of fault has two labellers that see it in different ways.
LABELLERS = {
    "symbols": 0.03,
    "words_ending_in_symbols": 0.1,
    "capitals": 0.3,
    "exclamations": 0.1,
    "separators": 0.1,
    "bare_marks": 0.1,
    "words_repeated_at_once": 0.2,
    "words_in_a_row_of_three": 0.2,
}


class Scorer(NamedTuple):
    """Weights of hashed n-grams, and how far each labeller was found to agree with the truth."""

    weights: np.ndarray
    accuracy: dict[str, float]


def _again(found: words.Words) -> tuple[np.ndarray, np.ndarray]:
    """Each word's text, and whether the word repeats the one before it there."""
    text = np.repeat(np.arange(len(found.first) - 1), np.diff(found.first))
    same = np.zeros(len(text), bool)
    same[1:] = (found.hashes[1:] == found.hashes[:-1]) & (text[1:] == text[:-1])
    return text, same


def traits(texts: pa.Array) -> np.ndarray:
    """One row per labeller's trait, one column per text; NULL and empty texts have none (NaN)."""
    data, at = words.text_bytes(texts)
    found = words.split(texts)
    n_words = np.diff(found.first)
    _, same = _again(found)
    per_byte = lambda chosen: np.diff(totals(np.isin(data, list(chosen)), at))
    last, size = data[found.end - 1], found.end - found.begin
    per_word = lambda chosen: np.diff(totals(chosen, found.first))
    letters = per_byte(range(65, 91)) + per_byte(range(97, 123))
    row = same.copy()
    row[1:] &= same[:-1]
    visible = np.diff(totals(size, found.first))
    with np.errstate(invalid="ignore", divide="ignore"):
        return np.array(
            [
                per_byte(SYMBOLS) / visible,
                per_word(np.isin(last, list(SYMBOLS))) / n_words,
                per_byte(range(65, 91)) / letters,
                per_word(last == ord("!")) / n_words,
                per_word((size == 1) & np.isin(last, list(b"|;,/-"))) / n_words,
                per_word((size == 1) & (last < 128) & ~np.isin(last, list(ALPHANUMERIC))) / n_words,
                per_word(same) / n_words,
                per_word(row) / n_words,
            ]
        )


def votes(texts: pa.Array) -> np.ndarray:
    """Which labellers call each text bad, one column per labeller."""
    return (traits(texts) >= np.array(list(LABELLERS.values()))[:, None]).T


def _patterns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    places = 2 ** np.arange(len(LABELLERS))
    for batch in words.pieces(batches):
        yield pa.RecordBatch.from_arrays([pa.array(votes(batch.column(0)) @ places)], ["pattern"])


def posteriors(patterns: np.ndarray, counts: np.ndarray, rounds: int = 100) -> tuple[np.ndarray, np.ndarray]:
    """The probability that each vote pattern's texts are good, and each labeller's accuracy.

    ``patterns`` has one row per pattern with 1 where a labeller calls the
    texts bad; its accuracy is how often it is right then. Labellers are taken
    to err independently of each other. EM starts from the belief that one
    fault makes a text bad.
    """
    good = np.where(patterns.any(1), 0.1, 0.95)
    for _ in range(rounds):
        share = np.clip(counts @ good / counts.sum(), 0.01, 0.99)
        odds = np.log(share / (1 - share))
        for belief, sign in ((good, 1), (1 - good, -1)):
            weight = counts * belief
            rate = np.clip((weight @ patterns + 0.01) / (weight.sum() + 1), 1e-6, 1 - 1e-6)
            odds = odds + sign * (patterns @ np.log(rate) + (1 - patterns) @ np.log(1 - rate))
        good = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return good, (counts * (1 - good)) @ patterns / np.maximum(counts @ patterns, 1)


def _features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashed n-grams of every text, and where each text's begin.

    N-grams of a word that repeats the one before it all count as feature 0,
    so the scorer learns about repetition and not about the words repeated.
    """
    codes, at = grams(texts, lower=False)
    found = words.split(texts)
    text, again = _again(found)
    inside = np.zeros(len(codes) + 1, np.int8)
    inside[found.begin[again] + text[again] + 1] = 1
    inside[found.end[again] + text[again] + 1] -= 1
    features = (words.mix(codes.astype(np.uint64)) % np.uint64(FEATURES)).astype(np.int64)
    return np.where(np.cumsum(inside[:-1], dtype=np.int8), 0, features), at


def _examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    places = 2 ** np.arange(len(LABELLERS))
    for batch in words.pieces(batches):
        patterns = votes(batch.column(0)) @ places
        found, at = _features(batch.column(0))
        rows = [np.unique(found[a:b], return_counts=True) for a, b in pairwise(at.tolist())]
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(patterns),
                pa.array([x.astype(np.int32).tobytes() for x, _ in rows], pa.binary()),
                pa.array([(n / n.sum()).astype(np.float32).tobytes() for _, n in rows], pa.binary()),
            ],
            ["pattern", "features", "shares"],
        )


def train(docs: DataFrame, text: str = "text", sample: int = SAMPLE, rounds: int = 80) -> Scorer:
    """Estimate the labellers over all texts, then fit the scorer on ``sample`` different ones at most.

    The sample is chosen by the texts' hash and is all that reaches the
    driver: some kilobytes of hashed counts for each text, however often it repeats. With no texts at
    all the scorer keeps everything.
    """
    rows = docs.select(F.col(text).alias("text")).filter("length(text) > 0")
    seen = rows.mapInArrow(_patterns, "pattern long").groupBy("pattern").count().toPandas()
    if seen.empty:
        return Scorer(np.zeros(FEATURES), {})
    digits = seen["pattern"].to_numpy()[:, None] // 2 ** np.arange(len(LABELLERS)) % 2
    good, accuracy = posteriors(digits, seen["count"].to_numpy())
    place = F.pmod(F.xxhash64("text"), F.lit(1 << 30))
    different = rows.agg(F.approx_count_distinct(F.xxhash64("text"), 0.02)).first()[0]
    # A tenth more than needed, since the number of different texts is an estimate.
    drawn = rows.filter(place <= int(min(1.0, 1.1 * sample / different) * (1 << 30))).distinct()
    chosen = drawn.orderBy(place, "text").limit(sample)
    examples = chosen.mapInArrow(_examples, "pattern long, features binary, shares binary").toArrow()
    belief = dict(zip(seen["pattern"], good, strict=True))
    target = np.array([belief[x] for x in examples.column("pattern").to_pylist()])
    weights = _fitted(
        [np.frombuffer(x, np.int32) for x in examples.column("features").to_pylist()],
        [np.frombuffer(x, np.float32) for x in examples.column("shares").to_pylist()],
        target,
        rounds,
    )
    return Scorer(weights, dict(zip(LABELLERS, accuracy.tolist(), strict=True)))


def _fitted(features: list, shares: list, target: np.ndarray, rounds: int) -> np.ndarray:
    """Logistic regression with equal weight for both classes, by gradient descent with momentum."""
    weights, speed = np.zeros(FEATURES), np.zeros(FEATURES)
    if not features:
        return weights
    row = np.repeat(np.arange(len(features)), [len(x) for x in features])
    column, value = np.concatenate(features), np.sqrt(np.concatenate(shares))
    balance = target / max(target.sum(), 1) + (1 - target) / max((1 - target).sum(), 1)
    for _ in range(rounds):
        score = np.bincount(row, value * weights[column], len(features)) + BENEFIT
        error = balance * (1 / (1 + np.exp(-score)) - target)
        speed = 0.9 * speed - np.bincount(column, value * error[row], FEATURES) - 1e-4 * weights
        weights += speed
    return weights


def _quality(texts: pa.Array, scorer: Scorer) -> np.ndarray:
    found, at = _features(texts)
    scores = []
    for a, b in pairwise(at.tolist()):
        counts = np.bincount(found[a:b])
        used = np.flatnonzero(counts)
        scores.append(np.sqrt(counts[used] / (b - a)) @ scorer.weights[used] + BENEFIT)
    return 1 / (1 + np.exp(-np.clip(scores, -30, 30)))


def _scored(batches: Iterator[pa.RecordBatch], scorer: Scorer) -> Iterator[pa.RecordBatch]:
    for batch in words.pieces(batches):
        good = _quality(batch.column(1), scorer)
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(good)], ["id", "quality"])


def scored(
    docs: DataFrame, scorer: Scorer, least: float = 0.35, id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """``id, quality, kept`` for every row; a text is kept from ``least`` on.

    NULL and empty texts have quality 0.
    """
    kind = docs.schema[id].dataType.simpleString()
    rows = docs.select(F.col(id).alias("id"), F.col(text).alias("text"), (F.length(text) > 0).alias("full"))
    found = rows.filter("full").select("id", "text").mapInArrow(lambda x: _scored(x, scorer), f"id {kind}, quality double")
    empty = rows.filter("full is null or not full").select("id", F.lit(0.0).alias("quality"))
    return found.union(empty).withColumn("kept", F.col("quality") >= least)


def kept(docs: DataFrame, scorer: Scorer, least: float = 0.35, text: str = "text") -> DataFrame:
    """The rows, with all their columns, whose text reaches the quality ``least``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in words.pieces(batches, text):
            full = pc.fill_null(pc.greater(pc.binary_length(batch.column(text)), 0), False)
            good = pa.array(_quality(batch.column(text), scorer) >= least)
            yield batch.filter(pc.and_(full, good))

    return docs.mapInArrow(run, docs.schema)
