"""How filters overlap: what each removes in every order they could be applied in.

A filter applied after others removes less than it would alone. To tell how
much, it is enough to know the set of filters that each document fails, its
mask, and to count documents by mask in every part of the corpus.

Four filters judge a text by itself. The fifth drops copies: documents whose
text a document with a smaller id has too, anywhere in the corpus. That is
found while the files stream by. Keyed state remembers, for each text, its
smallest id so far. When a smaller one arrives, the document counted under the
old id turns out to be a copy: its mask is taken back from its part's counters
and counted anew. So the counters are right after every micro-batch for all files read until then,
and a new file never needs the old ones to be read again.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from itertools import permutations
from math import factorial

import pandas as pd
import pyarrow as pa
from pyarrow import feather
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from fareline.sources.scratch import scratch_path

FILTERS = "ABCDE"
COPY = 1 << FILTERS.index("E")
#: Documents without an id come after all others, so that none of them makes another one a copy.
LAST = (1 << 63) - 1
HELD_ROWS = 1_000_000

_WHO = ["part", "mask", "good", "toxic"]
_ROWS = "bucket long, digest binary, part string, mask int, good boolean, toxic boolean, id long, n long"
_CHANGES = "part string, mask int, good boolean, toxic boolean, n long"


def with_mask(docs: DataFrame) -> DataFrame:
    """Add ``mask``, which of the filters A to D the column ``text`` fails, one bit each.

    A: under 50 words. B: under 65% of the words are distinct. C: over 5% of
    the characters are capitals A-Z. D: holds one of ``#$%&*|``.
    """
    # Words are a column of their own, so that each text is split once.
    docs = docs.withColumn("words", F.filter(F.split("text", r"[\x20\x09-\x0D]+"), lambda word: word != ""))
    text, words = F.col("text"), F.col("words")
    capitals = F.length(text) - F.length(F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", ""))
    fails = (
        F.size(words) < 50,
        100 * F.size(F.array_distinct(words)) < 65 * F.size(words),
        100 * capitals.cast("long") > 5 * F.length(text).cast("long"),
        text.rlike(r"[#$%&*|]"),
    )
    return docs.withColumn("mask", sum((failed.cast("int") * (1 << bit) for bit, failed in enumerate(fails)), F.lit(0)))


def _totals(rows: pd.DataFrame, by: list[str]) -> pd.DataFrame:
    return rows.groupby(by, sort=False, as_index=False).agg(id=("id", "min"), n=("n", "sum"))


def _combined(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row for all copies that a task holds of a text, besides the one with the smallest id."""

    def together(held: list[pd.DataFrame]) -> pd.DataFrame:
        rows = pd.concat(held)
        rows["first"] = rows["id"] == rows.groupby("digest")["id"].transform("min")
        return _totals(rows, ["bucket", "digest", *_WHO, "first"]).drop(columns="first")

    held, waiting = [], 0
    for rows in batches:
        held.append(rows)
        waiting += len(rows)
        if waiting >= HELD_ROWS:
            yield together(held)
            held, waiting = [], 0
    if held:
        yield together(held)


def _changes(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """What new documents change in the counters.

    The state holds, for every text of a bucket, the documents with its smallest id so far.
    """
    old = feather.read_feather(pa.BufferReader(state.get[0])) if state.exists else None
    rows = pd.concat([old, *[rows.drop(columns="bucket") for rows in batches]], ignore_index=True)
    new = rows.index >= (0 if old is None else len(old))
    first = rows["id"] == rows.groupby("digest")["id"].transform("min")

    copies = rows[~first].assign(mask=rows["mask"] | COPY)
    taken_back = rows[~first & ~new].assign(n=-rows["n"])
    yield _totals(pd.concat([rows[first & new], copies, taken_back]), _WHO).drop(columns="id")

    stored = pa.BufferOutputStream()
    feather.write_feather(_totals(rows[first], ["digest", *_WHO]), stored, compression="zstd")
    state.update((stored.getvalue().to_pybytes(),))


def masks(
    stream: DataFrame,
    labels: DataFrame,
    buckets: int = 1000,
    id: str = "doc_id",
    text: str = "text",
    part: str = "source",
) -> DataFrame:
    """``part, mask, good, toxic, n``: how many documents fail which filters, after all files have been read.

    ``stream`` is a stream of documents; the files it finds now are processed
    in micro-batches, and then it stops. ``labels`` says which documents are of
    good quality or toxic (``quality`` or ``toxic`` is 1); others are neither.
    State is read and written in ``buckets`` of texts; about a thousand texts
    in each keep the cost of a bucket small. Texts by the billion need the session's RocksDB
    state store (``spark.sql.streaming.stateStore.providerClass``), which keeps them on disk.

    A NULL text counts as empty, a NULL part as the empty string. Documents that share
    an id are no copies of one another; those without one are only copies of
    documents that have one. Very long texts are judged whole. Other columns are left
    out, whatever their names. An empty table gives no rows.
    """
    spark = stream.sparkSession
    known = labels.groupBy(F.col("doc_id").alias("labelled")).agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic")
    )
    docs = stream.select(
        F.coalesce(F.col(text), F.lit("")).alias("text"),
        F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"),
        F.col(id).cast("long").alias("id"),
    )
    docs = with_mask(docs).select(F.unhex(F.sha2("text", 256)).alias("digest"), "part", "mask", "id")
    docs = docs.withColumn("bucket", F.pmod(F.xxhash64("digest"), F.lit(buckets)))
    rows = docs.join(known, F.col("id") == F.col("labelled"), "left").select(
        "bucket",
        "digest",
        "part",
        "mask",
        *[F.coalesce(c, F.lit(False)).alias(c) for c in ("good", "toxic")],
        F.coalesce("id", F.lit(LAST)).alias("id"),
        F.lit(1).cast("long").alias("n"),
    )
    changes = (
        rows.mapInPandas(_combined, _ROWS)
        .groupBy("bucket")
        .applyInPandasWithState(_changes, _CHANGES, "documents binary", "append", GroupStateTimeout.NoTimeout)
    )
    folder = scratch_path(spark, "filter-audit")

    def count(batch: DataFrame, number: int) -> None:
        # A micro-batch that runs again after a failure replaces what it wrote before.
        sums = batch.groupBy(*_WHO).agg(F.sum("n").alias("n"))
        sums.write.mode("overwrite").parquet(f"{folder}/counters/batch={number}")

    writer = changes.writeStream.foreachBatch(count).option("checkpointLocation", f"{folder}/progress")
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.lastProgress is None:
        return spark.createDataFrame([], _CHANGES)
    counters = spark.read.schema(_CHANGES).parquet(f"{folder}/counters")
    return counters.groupBy(*_WHO).agg(F.sum("n").alias("n"))


def interactions(counts: DataFrame) -> DataFrame:
    """What each filter removes at each step of every order, from counts by ``part`` and ``mask``.

    Returns ``part, filter_order, step`` and the counts ``kept`` after the step,
    ``removed`` in it, ``redundant`` (failing the filter, but removed
    earlier), ``unique_fails`` (failing this filter only), ``good_lost`` and
    ``toxic_lost`` (removed and labelled so), and ``shapley``: what the filter
    removes, summed over all orders.
    """
    orders = [
        (
            "".join(order),
            step + 1,
            1 << FILTERS.index(order[step]),
            sum(1 << FILTERS.index(name) for name in order[:step]),
        )
        for order in permutations(FILTERS)
        for step in range(len(FILTERS))
    ]
    listed = F.from_json(
        F.lit(json.dumps([dict(zip(("filter_order", "step", "bit", "before"), o, strict=True)) for o in orders])),
        "array<struct<filter_order string, step int, bit int, before int>>",
    )
    count = lambda flag: F.sum(F.when(F.col(flag), F.col("n")).otherwise(0)).alias(flag)
    by_mask = counts.groupBy("part", "mask").agg(F.sum("n").alias("n"), count("good"), count("toxic"))
    parts = by_mask.groupBy("part").agg(F.collect_list(F.struct("mask", "n", "good", "toxic")).alias("masks"))
    steps = parts.select("part", "masks", F.explode(listed).alias("at")).select("part", "masks", "at.*")

    def total(wanted, value=lambda x: x["n"]) -> Column:
        return F.aggregate(F.filter("masks", wanted), F.lit(0).cast("long"), lambda sum, x: sum + value(x))

    fails = lambda x: x["mask"].bitwiseAND(F.col("bit")) > 0
    gone = lambda x: x["mask"].bitwiseAND(F.col("before")) > 0
    removed = lambda x: fails(x) & ~gone(x)
    share = lambda x: x["n"] * (F.lit(factorial(len(FILTERS))) / F.bit_count(x["mask"])).cast("long")
    return steps.select(
        "part",
        "filter_order",
        "step",
        total(lambda x: ~gone(x) & ~fails(x)).alias("kept"),
        total(removed).alias("removed"),
        total(lambda x: fails(x) & gone(x)).alias("redundant"),
        total(lambda x: x["mask"] == F.col("bit")).alias("unique_fails"),
        total(removed, lambda x: x["good"]).alias("good_lost"),
        total(removed, lambda x: x["toxic"]).alias("toxic_lost"),
        total(fails, share).alias("shapley"),
    )
