"""From raw documents to training sequences, in five stages.

Every stage takes ``(spark, docs, folder)`` and works on all that the one
before it kept. All but the last return the columns of ``docs``.

1. ``quality`` drops documents that the quality classifier rejects.
2. ``exact_copies`` keeps one document of those with equal texts.
3. ``similar_documents`` keeps one document of each group of near copies.
4. ``personal_data`` replaces personal data in texts by its kind.
5. ``packing`` tokenises the rest and cuts it into sequences of 2048 tokens.

NULL and empty texts are rejected by the first stage. Every ``doc_id`` must be
unique; documents may lack one, and then stay only if no copy has an id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.llm import copies, packing, pii, quality, similar
from fareline.llm.keys import document_key
from fareline.llm.stored import stored


def _keyed(docs: DataFrame) -> DataFrame:
    """Ids and texts, with a number in place of each missing id."""
    return docs.select(document_key("doc_id", "text").alias("doc_id"), "text")


def _only(docs: DataFrame, chosen: DataFrame) -> DataFrame:
    """The documents whose id, or number in its place, is among ``chosen.id``."""
    ids = chosen.select(F.col("id").alias("chosen_id"))
    return docs.join(ids.hint("shuffle_hash"), document_key("doc_id", "text") == ids["chosen_id"], "left_semi")


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return quality.kept(docs, quality.train(docs))


def without_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    unnamed = docs.filter("doc_id is null").dropDuplicates(["text"])
    docs = docs.filter("doc_id is not null").unionByName(unnamed)
    return _only(docs, copies.equal_texts(_keyed(docs)).filter("kept"))


def without_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return _only(docs, similar.similar_groups(_keyed(docs)).filter("id = component_id"))


def without_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    masked = pii.masked(docs)
    return masked.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else masked


def training_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return packing.packed(docs).withColumnRenamed("id", "doc_id")


STAGES = [
    ("quality", good_documents),
    ("exact_copies", without_copies),
    ("similar_documents", without_near_copies),
    ("personal_data", without_personal_data),
    ("packing", training_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents; each stage's result is written and read back."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name)
    return docs
