"""Quality rules from tokeniser fertility: how well a public vocabulary fits a text.

Prose in a language that the vocabulary knows takes few tokens, hardly ever
falls back to single bytes and spreads over many different tokens. Encoded
data, random letters and repeated phrases don't. Each text is measured with a
sentencepiece vocabulary and must lie within two kinds of bands: fixed ones for
its main script, which hold for any collection, and much narrower ones around
what is usual among the collection's own texts in the same script and language.
Plain counts of words, symbols and repetition come with it, and texts that
fail them are rejected whatever their fertility.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from . import words
from .memo import Memo, flat, totals
from .stored import stored

MODEL = "piece_bpe_32k.model"
SYMBOLS = b"#*$%&|<>"
SPACES = " \t\n\v\f\r"


class Band(NamedTuple):
    """What a clean text of one script keeps to."""

    chars_per_token: tuple[float, float]
    most_fallback: float
    least_entropy: float


#: How far from the median a text may lie, in half interquartile ranges.
LENGTH_WIDTH = 10
ENTROPY_WIDTH = 4
#: A half interquartile range counts as at least this share of the median.
LEAST_SPREAD = 0.005
#: So many texts show what is usual in a script or language.
LEAST_TEXTS = 50

#: By main script. Scripts that the vocabulary spells out in bytes have wide bands.
#: ``other`` is for letters of other scripts, ``none`` for texts without letters.
BANDS = {
    "latin": Band((1.65, 8.0), 0.05, 4.0),
    "greek": Band((0.5, 4.0), 0.5, 3.5),
    "cyrillic": Band((0.8, 6.0), 0.2, 4.0),
    "semitic": Band((0.3, 4.0), 0.9, 3.0),
    "indic": Band((0.3, 4.0), 1.0, 3.0),
    "cjk": Band((0.3, 3.0), 0.9, 4.0),
    "hangul": Band((0.3, 3.0), 1.0, 3.0),
    "other": Band((0.25, 4.0), 1.0, 2.5),
    "none": Band((1.65, 8.0), 0.05, 4.0),
}
#: First bytes of UTF-8 characters, by script; others name no script.
LEADS = {
    "latin": [*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0xC3, 0xCA)],
    "greek": [0xCE, 0xCF],
    "cyrillic": [*range(0xD0, 0xD4)],
    "semitic": [*range(0xD6, 0xDC)],
    "indic": [0xE0],
    "cjk": [*range(0xE3, 0xEA)],
    "hangul": [*range(0xEA, 0xEE)],
    "other": [0xD4, 0xD5, 0xE1],
}
SCRIPTS = list(LEADS)
_SCRIPT = np.full(256, len(LEADS))
for _at, _bytes in enumerate(LEADS.values()):
    _SCRIPT[_bytes] = _at

MEASURES = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, script string, "
    "n_tokens long, n_fallback long, token_entropy double, pair_entropy double"
)

#: Measures with bands around what is usual.
USUAL = ("chars_per_token", "pair_entropy")


@lru_cache(maxsize=1)
def _vocabulary(path: str) -> tuple[Memo, np.ndarray]:
    """Tokens of single words, and which tokens stand for single bytes."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)

    def encode(new: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        return flat(model.encode([word.decode() for word in new], num_threads=1), np.int32)

    return Memo(encode, np.int32), np.array([model.is_byte(i) for i in range(model.vocab_size())])


def _repeated(found: words.Words, text: np.ndarray) -> np.ndarray:
    """Which words lie in a run of three that the text holds more than once."""
    at = words.runs(found.first, 3)
    keys = words.run_hashes(found, at, 3) ^ words.mix(text[at].astype(np.uint64))
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    twice = np.zeros(len(at), bool)
    twice[order[1:][same]] = twice[order[:-1][same]] = True
    inside = np.zeros(len(text), bool)
    for step in range(3):
        inside[at[twice] + step] = True
    return inside


def _copied_lines(text: str) -> int:
    lines = [line for line in text.split("\n") if line.strip(SPACES)]
    return len(lines) - len(set(lines))


def _entropy(tokens: np.ndarray) -> float:
    """Bits per token if tokens were drawn from the text's own frequencies."""
    counts = np.bincount(tokens)
    share = counts[counts > 0] / max(1, len(tokens))
    return float(-(share * np.log2(share)).sum() + 0.0)


def _pair_entropy(tokens: np.ndarray) -> float:
    """Bits of surprise when two tokens of a text are equal; unlike ``_entropy``, the same for any length."""
    counts = np.bincount(tokens).astype(np.float64)
    equal, pairs = (counts * (counts - 1)).sum(), len(tokens) * (len(tokens) - 1.0)
    return float(np.log2(max(1.0, pairs) / max(1.0, equal)))


def _measured(batches: Iterator[pa.RecordBatch], path: str) -> Iterator[pa.RecordBatch]:
    memo, single_byte = _vocabulary(path)
    for batch in words.pieces(batches):
        found = words.split(batch.column(1))
        data, at = words.text_bytes(batch.column(1))
        text = np.repeat(np.arange(len(batch)), np.diff(found.first))
        tokens, counts = memo.look_up(found.hashes, found.word)
        cuts = totals(counts, found.first)
        visible = (data & 0xC0 != 0x80) & ~np.isin(data, list(SPACES.encode()))
        per_script = np.bincount(
            np.repeat(np.arange(len(batch)), np.diff(at)) * (len(SCRIPTS) + 1) + _SCRIPT[data],
            minlength=(len(SCRIPTS) + 1) * len(batch),
        ).reshape(-1, (len(SCRIPTS) + 1))[:, :-1]
        script = [SCRIPTS[k] if n else None for k, n in zip(per_script.argmax(1), per_script.max(1), strict=True)]
        sums = lambda values, edges: pa.array(np.diff(totals(values, edges)), pa.int64())
        yield pa.RecordBatch.from_arrays(
            [
                batch.column(0),
                batch.column(2),
                pa.array(np.diff(found.first), pa.int64()),
                sums(visible, at),
                sums(np.isin(data, list(SYMBOLS)), at),
                pa.array([_copied_lines(x or "") for x in batch.column(1).to_pylist()], pa.int64()),
                sums(_repeated(found, text), found.first),
                pa.array(script, pa.string()),
                pa.array(np.diff(cuts), pa.int64()),
                sums(single_byte[tokens], cuts),
                pa.array([_entropy(tokens[a:b]) for a, b in pairwise(cuts.tolist())], pa.float64()),
                pa.array([_pair_entropy(tokens[a:b]) for a, b in pairwise(cuts.tolist())], pa.float64()),
            ],
            ["id", "lang", *[x.split()[0] for x in MEASURES.split(", ")]],
        )


def _usual(measured: DataFrame) -> DataFrame:
    """Quartiles of the measures by script and language, and by script alone where ``of_lang`` is NULL.

    Rounded measures have few different values, so exact quartiles take little memory.
    """
    quartiles = lambda x: F.percentile(F.round(x, 3), F.array(*map(F.lit, (0.25, 0.5, 0.75))))
    return (
        measured.filter(~F.col("base_failed"))
        .select(F.col("band").alias("of_band"), F.coalesce("lang", F.lit("")).alias("of_lang"), *USUAL, "n_tokens")
        .rollup("of_band", "of_lang")
        .agg(
            F.count("*").alias("n"),
            F.percentile(F.round(F.log2("n_tokens"), 3), F.lit(0.5)).alias("usual_size"),
            *[quartiles(x).alias(f"usual_{x}") for x in USUAL],
        )
        .filter((F.col("n") >= LEAST_TEXTS) & F.col("of_band").isNotNull())
        .drop("n")
    )


def _unusual(measured: DataFrame) -> DataFrame:
    """Add ``unusual``: whether a text lies outside the narrow bands.

    Short texts stray further by chance, so their bands widen with the root of their size.
    """
    columns = ["usual_size", *[f"usual_{x}" for x in USUAL]]
    usual = stored(_usual(measured), "usual-fertility")
    by_lang = usual.filter("of_lang is not null").select("of_band", "of_lang", F.struct(*columns).alias("near"))
    by_script = usual.filter("of_lang is null").select(F.col("of_band").alias("of_script"), F.struct(*columns).alias("wide"))
    joined = (
        measured.join(
            F.broadcast(by_lang),
            (F.col("band") == F.col("of_band")) & (F.coalesce("lang", F.lit("")) == F.col("of_lang")),
            "left",
        )
        .join(F.broadcast(by_script), F.col("band") == F.col("of_script"), "left")
        .withColumn("usual", F.coalesce("near", "wide"))
    )
    slack = F.sqrt(F.greatest(F.lit(1.0), F.pow(F.lit(2.0), F.col("usual.usual_size")) / F.greatest("n_tokens", F.lit(1))))

    def room(measure: str, width: float) -> tuple[Column, Column]:
        low, middle, high = (F.col(f"usual.usual_{measure}")[i] for i in range(3))
        return middle, width * slack * F.greatest((high - low) / 2, LEAST_SPREAD * middle)

    length, length_room = room("chars_per_token", LENGTH_WIDTH)
    entropy, entropy_room = room("pair_entropy", ENTROPY_WIDTH)
    outside = (F.abs(F.col("chars_per_token") - length) > length_room) | (F.col("pair_entropy") < entropy - entropy_room)
    return joined.select(*measured.columns, F.coalesce(outside, F.lit(False)).alias("unusual"))


def judged(
    docs: DataFrame,
    model: str | None = None,
    bands: dict[str, Band] = BANDS,
    id: str = "doc_id",
    text: str = "text",
    lang: str = "lang",
) -> DataFrame:
    """Every document's measures and whether it is kept.

    Returns ``id``, the counts, ``script``, ``chars_per_token``,
    ``fallback_share``, ``token_entropy``, ``base_failed`` and ``kept``, one
    row per input row. A text fails the plain rules with under 50 words or
    with over half of them in repeated runs of three; so do NULL and empty
    texts. The others must lie within ``bands`` and close to what is usual in their
    script and language, or in their script where fewer than ``LEAST_TEXTS`` share
    the language. Without a column ``lang``, scripts alone count.
    ``model`` is a sentencepiece file that every executor reads at the same
    path; the default lies in the folder named by ``TOKENIZER_DIR``.
    """
    path = model or os.path.join(os.environ["TOKENIZER_DIR"], MODEL)
    language = F.col(lang).cast("string") if lang in docs.columns else F.lit(None).cast("string")
    rows = docs.select(F.col(id).alias("id"), F.col(text).alias("text"), language.alias("lang"))
    kind = docs.schema[id].dataType.simpleString()
    found = stored(rows.mapInArrow(lambda x: _measured(x, path), f"id {kind}, lang string, {MEASURES}"), "fertility")
    some = F.greatest("n_tokens", F.lit(1))
    found = (
        found.withColumn("chars_per_token", F.col("word_chars") / some)
        .withColumn("fallback_share", F.col("n_fallback") / some)
        .withColumn("base_failed", F.expr("n_words < 50 or 100 * n_repeat_words > 50 * n_words"))
        .withColumn("band", F.coalesce("script", F.lit("none")))
    )
    outside = F.col("unusual")
    for script, band in bands.items():
        outside |= (F.col("band") == script) & ~(
            F.col("chars_per_token").between(*band.chars_per_token)
            & (F.col("fallback_share") <= band.most_fallback)
            & (F.col("token_entropy") >= band.least_entropy)
        )
    return _unusual(found).withColumn("kept", ~F.col("base_failed") & ~outside).drop("lang", "band", "pair_entropy", "unusual")
