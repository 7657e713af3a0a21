"""Reviewing sales data: what its columns hold, which sales stand out, and what a stream would drop as late."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fareline.functions.names import column
from fareline.operators.positions import tasks_for
from fareline.operators.ranks import exact_median
from fareline.plans.cleanup import cleaned, folded
from fareline.sources.literal import literal_table
from fareline.sources.scratch import stored

DELAY_HOURS = (1, 6, 24, 48, 72, 96)
KIND_OF_SALE = ("route", "travel_class", "service_type")


def column_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per table and column: rows, missing and distinct values, spellings, and the most frequent value's rows.

    ``n_unified`` counts the values of a text column with alike spellings as one
    and is NULL for others. Each table is read once; its values are counted before anything else is done with them.
    """

    found = ["table_name", "column_name", "is_text"]

    def values(name: str, df: DataFrame, tasks: int) -> DataFrame:
        """How often each value occurs in each of several parts of a table, which are small enough to count in memory."""
        texts = [column(f.name).cast("string") for f in df.schema]
        cells = [
            F.struct(
                F.lit(f.name).alias("column_name"), F.lit(f.dataType.typeName() == "string").alias("is_text"), text.alias("value")
            )
            for f, text in zip(df.schema, texts, strict=True)
        ]
        part = F.pmod(F.xxhash64(*texts), F.lit(8 * tasks)).alias("part")
        dealt = df.select(part, F.array(*cells).alias("cells")).repartition(tasks, "part")
        return (
            dealt.select("part", F.lit(name).alias("table_name"), F.explode("cells").alias("cell"))
            .select("part", "table_name", "cell.*")
            .groupBy("part", *found, "value")
            .agg(F.count("*").alias("n"))
        )

    tasks = {name: tasks_for(df.count()) for name, df in tables.items()}
    parts = reduce(DataFrame.unionByName, [values(name, df, tasks[name]) for name, df in tables.items()])
    dealt = parts.repartition(4 * sum(tasks.values()), *found, "value")
    counts = dealt.groupBy(*found, "value").agg(F.sum("n").alias("n"))
    # Python gets texts only. Alike ones come together first, so that no column's values have to meet in one place.
    alike = F.udf(folded, "string", useArrow=True)(F.when(F.col("is_text"), F.col("value")))
    spelled = counts.withColumn("alike", alike).groupBy(*found, "alike").agg(
        F.sum("n").alias("n"),
        F.count("value").alias("values"),
        F.sum(F.when(F.col("value").isNull(), F.col("n"))).alias("missing"),
        F.max(F.when(F.col("value").isNotNull(), F.col("n"))).alias("top"),
    )
    return spelled.groupBy(*found).agg(
        F.sum("n").alias("n_rows"),
        F.coalesce(F.sum("missing"), F.lit(0)).alias("n_null"),
        F.sum("values").alias("n_distinct"),
        F.when(F.col("is_text"), F.count("alike")).alias("n_unified"),
        F.coalesce(F.max("top"), F.lit(0)).alias("top_rows"),
    ).drop("is_text")


def unusual_sales(sales: DataFrame, times: int = 10, by: Sequence[str] = KIND_OF_SALE) -> DataFrame:
    """Sales and refunds of at least ``times`` the median amount of their kind, with that ``usual_amount``.

    Spellings and repeats don't matter, and neither do free passes. Amounts are
    compared as exact decimals; a median of cents has three decimals at most.
    """
    rows = stored(cleaned(sales).where("sales <> 0").withColumn("amount", F.abs("sales")), "cleaned-sales")
    usual = stored(exact_median(rows, by, "amount", "usual_amount"), "usual-amounts")
    usual = usual.select(*[column(c).alias(f"_{c}") for c in by], "usual_amount")
    same = reduce(lambda a, b: a & b, [column(c).eqNullSafe(F.col(f"_{c}")) for c in by])
    least = F.round("usual_amount", 3).cast("decimal(13,3)") * times
    return rows.join(usual, same).where(F.col("amount") >= least).select("sale_id", "sold_at", "sales", *by, "usual_amount")


def watermark_review(feed: DataFrame, delays: Sequence[int] = DELAY_HOURS) -> DataFrame:
    """``delay_hours, n_late, n_days, late_sales``: what the daily stream would drop under each watermark delay.

    Files count as arriving in order of ``batch_no``. Sales are first summed by batch and day,
    which leaves a few rows per file.
    """
    day = F.to_date("sold_at").alias("day")
    days = feed.groupBy("batch_no", day).agg(
        F.count("*").alias("n"), F.sum("sales").alias("total"), F.max("sold_at").alias("latest")
    )
    earlier = Window.orderBy("batch_no").rowsBetween(Window.unboundedPreceding, -1)
    marks = days.groupBy("batch_no").agg(F.max("latest").alias("latest"))
    marks = marks.select("batch_no", F.max("latest").over(earlier).alias("seen"))
    tried = literal_table(feed.sparkSession, [(d,) for d in delays], "delay_hours int")
    mark = F.col("seen") - F.make_dt_interval(F.lit(0), F.col("delay_hours"))
    end = F.date_add("day", 1).cast("timestamp_ntz")
    late = (
        days.join(marks, "batch_no")
        .select("day", "n", "total", "seen", F.explode(F.array(*map(F.lit, delays))).alias("delay_hours"))
        .where(end <= mark)
        .groupBy("delay_hours")
        .agg(F.sum("n").alias("n_late"), F.count_distinct("day").alias("n_days"), F.sum("total").alias("late_sales"))
    )
    none = F.lit(0).cast("long")
    return tried.join(late, "delay_hours", "left").select(
        "delay_hours",
        F.coalesce("n_late", none).alias("n_late"),
        F.coalesce("n_days", none).alias("n_days"),
        F.col("late_sales").cast("decimal(20,2)").alias("late_sales"),
    )
