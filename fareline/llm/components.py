"""Connected components of links between documents, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .stored import checkpointed


def _stars(links: DataFrame, both_ways: bool) -> DataFrame:
    """Tie every neighbour of a node to the smallest node around it.

    ``both_ways`` ties the larger neighbours only, seen from every node;
    otherwise each node ties its smaller neighbours and itself. Nodes are
    joined with one minimum each, so a node with very many links is no group
    that has to fit anywhere.
    """
    if both_ways:
        links = links.union(links.select("b", "a"))
    least = links.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
    tied = links.join(least, "a")
    if both_ways:
        tied = tied.filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        tied = tied.select("b", "least").union(least.select("a", "least")).toDF("a", "b")
    return tied.filter("a <> b").distinct()


def components(links: DataFrame) -> DataFrame:
    """``id, component_id`` for every linked id but the smallest of each component.

    ``links`` has two columns of ids. The component id is the smallest id
    that can be reached. Only a count and a checksum come to the driver.
    """
    a, b = links.columns
    links = links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
    links, before = checkpointed(links.filter("a <> b").distinct()), None
    while True:
        mark = links.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first()
        if mark == before:
            return links.toDF("id", "component_id")
        before = mark
        links = checkpointed(_stars(_stars(links, True), False))
