"""Cleaning a sales history for reporting: one spelling per value, no repeats, no unusable rows."""

from __future__ import annotations

import unicodedata
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.functions.names import column
from fareline.operators.positions import tasks_for
from fareline.plans.columns import with_sale_hour
from fareline.sources import files
from fareline.sources.scratch import stored

SPELLED = ("route", "travel_class", "service_type", "outbound", "inbound")
FIRST_YEAR, LAST_YEAR = 2022, 2024
# The Turkish letters i with and without a dot, which clients mix up.
_ONE_I = str.maketrans({"İ": "i", "I": "i", "ı": "i"})


def folded(text: str | None) -> str | None:
    """What alike spellings have in common: composed, without white space, in lower case, with one letter i."""
    if text is None:
        return None
    return "".join(unicodedata.normalize("NFC", text).split()).translate(_ONE_I).lower()


def spellings(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """``name, stored, unified``: every value of the columns ``names`` that has a more frequent spelling, and that spelling.

    Of equally frequent ones, the first in code-point order is taken. The counts
    are stored before they are folded: otherwise Spark moves the folding ahead
    of the count, and Python sees every row instead of each spelling once.
    """
    cells = F.array(*[F.struct(F.lit(name).alias("name"), column(name).alias("stored")) for name in names])
    values = df.select(F.explode(cells).alias("cell")).select("cell.*").where("stored is not null")
    counts = stored(values.groupBy("name", "stored").count(), "spelling-counts")
    alike = counts.withColumn("alike", F.udf(folded, "string", useArrow=True)("stored"))
    best = alike.groupBy("name", "alike").agg(F.min(F.struct(-F.col("count"), "stored"))["stored"].alias("unified"))
    return alike.join(best, ["name", "alike"]).where("stored <> unified").select("name", "stored", "unified")


def unusable(time: str = "sold_at", amount: str = "sales") -> Column:
    """Why a sale can't be reported on; NULL if it can."""
    year = F.year(column(time))
    return (
        F.when(column(time).isNull(), "no time")
        .when(column(amount).isNull(), "no amount")
        .when((year < FIRST_YEAR) | (year > LAST_YEAR), "time out of range")
    )


def unified(df: DataFrame, names=SPELLED) -> DataFrame:
    """Give each value of the columns ``names`` its most frequent spelling; NULL stays NULL."""
    # Stored, so that Spark knows how few they are and needn't shuffle the table to look them up.
    better = stored(spellings(df, names), "spellings")
    result = df
    for name in names:
        own = better.where(F.col("name") == name).select(F.col("stored").alias("_stored"), F.col("unified").alias("_unified"))
        result = (
            result.join(own, column(name) == F.col("_stored"), "left")
            .withColumn(name, F.coalesce("_unified", column(name)))
            .drop("_stored", "_unified")
        )
    return result.select(*[column(c) for c in df.columns])


def cleaned(sales: DataFrame) -> DataFrame:
    """Usable sales with one spelling per value and the hour of the sale time, each different row once."""
    usable = with_sale_hour(unified(sales).where(unusable().isNull()))
    # Equal rows meet first: few rows repeat, so looking for them in each file's part would hold it whole.
    return usable.repartition(tasks_for(sales.count()), *map(column, usable.columns)).distinct()


def run_cleanup_job(spark: SparkSession, source: str, clean: str, aside: str) -> None:
    """Clean the sales at ``source`` into the folder ``clean``, and put unusable ones ``aside``.

    Both folders are replaced. Rows set aside are stored as they were, with the
    ``reason``; they still count when the most frequent spelling is chosen.
    """
    sales = files.read(spark, source)
    files.write(sales.withColumn("reason", unusable()).where("reason is not null"), aside, mode="overwrite")
    files.write(cleaned(sales), clean, mode="overwrite")
