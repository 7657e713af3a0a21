"""The corpus operators applied to a folder that holds ``documents.parquet`` and its companions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import (
    audit,
    bpe,
    copies,
    fertility,
    language,
    licences,
    packing,
    pii,
    quality,
    repeats,
    similar,
    suffixes,
    whitening,
)

SPLIT_BYTES = 128 << 20
BASE_KINDS = ("email", "ip", "card", "phone")


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without passages of 20 or more words that occur earlier, as digests."""
    cut = repeats.without_repeats(documents(spark, folder), window=20)
    return cut.select(
        F.col("id").alias("doc_id"), "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")
    )


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which document stays of those with equal texts."""
    return copies.equal_texts(documents(spark, folder)).withColumnRenamed("id", "doc_id")


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Components of documents whose five-word shingles agree to 80 percent or more."""
    return similar.similar_groups(documents(spark, folder)).withColumnRenamed("id", "doc_id")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document by a scorer that weak labels of the same documents trained."""
    docs = documents(spark, folder)
    return quality.scored(docs, quality.train(docs)).withColumnRenamed("id", "doc_id")


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the bytes they decode to."""
    tokens = bpe.encoded(documents(spark, folder), decode=True)
    return tokens.select(
        F.col("id").alias("doc_id"),
        "n_tokens",
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("bytes", 256).alias("decoded_sha256"),
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's language, from filters that three quarters of the labelled documents built."""
    docs = documents(spark, folder)
    held_out = language.held_out(F.col("doc_id"))
    filters = language.learn(docs.filter(~held_out))
    found = language.identified(docs, filters)
    return found.select(
        F.col("id").alias("doc_id"), language.held_out(F.col("id")).alias("held_out"), "lang_pred", "score"
    )


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    found = pii.personal_data(documents(spark, folder))
    base = F.filter("spans", lambda x: x["kind"].isin(*BASE_KINDS))
    count = lambda kind: F.size(F.filter("spans", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        F.col("id").alias("doc_id"),
        *map(count, BASE_KINDS),
        F.sha2(pii.listed(base), 256).alias("base_sha256"),
        pii.listed(F.col("spans")).alias("spans"),
    )


def fertility_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Word, symbol and repetition counts, token fertility and the verdict on every document."""
    return fertility.judged(documents(spark, folder)).withColumnRenamed("id", "doc_id")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """The pieces of all documents in sequences of 2048 tokens, with a checksum of each piece's ids."""
    pieces = packing.packed(documents(spark, folder), length=2048)
    return pieces.select(
        F.col("id").alias("doc_id"),
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def stated_licences(spark: SparkSession, folder: str) -> DataFrame:
    """The licences that every document states, and where."""
    found = licences.scanned(documents(spark, folder))
    names = F.array_distinct("licences.licence").alias("licence_ids")
    return found.select(F.col("id").alias("doc_id"), F.size("licences").cast("long").alias("n_licences"), names, "licences")


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What five filters remove from each source, in every order they could be applied in."""
    docs = documents(spark, folder)
    stream = (
        spark.readStream.schema(docs.schema)
        # Each micro-batch gives every core one split of usual size to read.
        .option("maxBytesPerTrigger", spark.sparkContext.defaultParallelism * SPLIT_BYTES)
        # A pattern, since a stream takes no path of a single file.
        .parquet(f"{folder}/documents.[p]arquet")
    )
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    return audit.interactions(audit.masks(stream, labels, buckets=docs.count() // 1000 + 1))


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without strings of 100 or more bytes that occur earlier, as digests."""
    cut = suffixes.without_repeated_bytes(documents(spark, folder), window=100)
    return cut.select(
        F.col("id").alias("doc_id"), "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Coordinates of every embedding along the first four principal components, scaled to variance 1."""
    return whitening.whitened(spark.read.parquet(f"{folder}/embeddings.parquet")).withColumnRenamed("id", "vec_id")
