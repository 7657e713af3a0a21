"""Exact deduplication with an extendible-hash index on shared files.

Texts are equal when they are identical after every run of spaces, tabs and
line breaks has become one space. The work is DataFrame functions throughout:

1. Every text gets a 64-bit key. Keys and digests are written to the shared
   checkpoint folder; they are small next to the texts.
2. The directory maps the leading bits of a key to a bucket. It starts with
   one slot for each full bucket's worth of texts and doubles while a slot
   is overfull; slots that are light together share a bucket.
3. Texts are sent to their buckets. Each bucket, a range of keys, has one owner
   task, which compares the texts byte by byte and chains different texts
   that have the same key. Copies of a very frequent text are merged before
   they are sent, so a bucket receives one from each task at most.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .frequent import looked_up
from .stored import stored

BUCKET_TEXTS = 2_000
#: Buckets grow beyond ``BUCKET_TEXTS`` rather than exceed this number, which bounds the directory.
MOST_BUCKETS = 100_000
SPACE_RUN = r"[\x20\x09-\x0D]+"


def _slot(depth: int) -> Column:
    """The leading ``depth`` bits of a key."""
    return F.shiftrightunsigned(F.shiftrightunsigned("key", 1), 63 - depth)


def directory(entries: DataFrame, capacity: int = BUCKET_TEXTS, load: Column | None = None) -> tuple[DataFrame, int]:
    """``slot, depth, bucket`` for every used slot, and the directory's depth in bits.

    A slot's bucket is the widest key range around it that is not overfull;
    ``depth`` is the number of bits that the range's keys have in common.
    ``load`` is what an entry adds to its bucket, 1 by default.
    """
    load = F.sum(F.lit(1) if load is None else load).alias("load")
    bits = max(0, math.ceil(math.log2(max(1, entries.agg(load).first()[0] or 0) / capacity)))
    while bits < 48 and entries.groupBy(_slot(bits)).agg(load).filter(F.col("load") > capacity).head(1):
        bits += 1
    ranges = (
        entries.groupBy(_slot(bits).alias("slot"))
        .agg(load)
        .select("slot", "load", F.explode(F.sequence(F.lit(0), F.lit(bits))).alias("depth"))
        .withColumn("bucket", F.expr(f"shiftright(slot, {bits} - depth)"))
    )
    loads = ranges.groupBy("depth", "bucket").agg(F.sum("load").alias("total"))
    fitting = ranges.join(loads.filter((F.col("total") <= capacity) | (F.col("depth") == bits)), ["depth", "bucket"])
    widest = fitting.groupBy("slot").agg(F.min(F.struct("depth", "bucket")).alias("range"))
    return widest.select("slot", "range.*"), bits


def equal_texts(
    docs: DataFrame, id: str = "doc_id", text: str = "text", capacity: int = BUCKET_TEXTS, key_bits: int = 64
) -> DataFrame:
    """For each document, which of the equal ones stays.

    Returns ``id, keep_id, group_size, kept, text_sha256, chain_link``, one row
    per input row; ``chain_link`` is the text's place among different texts with
    its key, 1 for nearly all. The smallest id of equal texts stays; NULL
    counts as empty. A row without an id stays only if no equal text has one.
    Rows that share their id are one document: they stay or go together.
    Texts may have any length that fits a row, and other columns are not read.
    ``key_bits`` shortens the keys, so that more texts share one.
    """
    plain = F.regexp_replace(F.coalesce(F.col(text), F.lit("")), SPACE_RUN, " ")
    leading = -(1 << 64 - key_bits) if key_bits else 0
    key = F.xxhash64("plain").bitwiseAND(F.lit(leading).cast("long"))
    texts = docs.select(F.col(id).alias("id"), plain.alias("plain")).withColumn("key", key)
    sha = F.coalesce(F.sha2("plain", 256), F.lit("")).alias("text_sha256")
    digests = stored(texts.select("id", "key", sha), "text-digests")

    keys = stored(digests.groupBy("key").agg(F.count("*").alias("n")), "text-keys")
    capacity = max(capacity, (keys.agg(F.sum("n")).first()[0] or 0) // MOST_BUCKETS)
    often = max(1, capacity // 8)
    slots, bits = directory(keys, capacity, F.when(F.col("n") > often, 1).otherwise(F.col("n")))
    slots = F.broadcast(stored(slots, "text-directory"))

    frequent = F.broadcast(keys.filter(F.col("n") > often).select("key"))
    place = ["depth", "bucket", "key", "plain"]
    placed = texts.withColumn("slot", _slot(bits)).join(slots, "slot")
    merged = (
        placed.join(frequent, "key", "left_semi")
        .groupBy(*place)
        .agg(F.min("id").alias("keep_id"), F.count("*").alias("group_size"))
    )
    single = placed.join(frequent, "key", "left_anti").select(
        *place, F.col("id").alias("keep_id"), F.lit(1).cast("long").alias("group_size")
    )
    chain = Window.partitionBy("depth", "bucket", "key").orderBy("text_sha256")
    index = stored(
        merged.unionByName(single)
        .repartition("depth", "bucket")
        .groupBy(*place)
        .agg(F.min("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size"))
        .select("depth", "bucket", "key", sha, "keep_id", "group_size")
        .withColumn("chain_link", F.row_number().over(chain))
        .drop("depth", "bucket"),
        "text-index",
    )
    return looked_up(digests, index, ["key", "text_sha256"], "group_size").select(
        "id",
        "keep_id",
        "group_size",
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
        "text_sha256",
        "chain_link",
    )
