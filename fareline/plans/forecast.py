"""Forecasting how many tickets each route will sell per day."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareline.plans.cleanup import cleaned
from fareline.sources.scratch import checkpoint_root

#: 52 weeks, so that a day and the one a year earlier fall on the same weekday.
YEAR = 364
#: Days on either side that show the season; with the day itself they are seven whole weeks.
NEAR = 24


def daily_counts(sales: DataFrame) -> DataFrame:
    """``route, sale_date, n_sales`` of the cleaned sales, without refunds and sales of no route."""
    sold = cleaned(sales).where("sales >= 0 and route is not null")
    return sold.groupBy("route", F.to_date("sold_at").alias("sale_date")).agg(F.count("*").alias("n_sales"))


def route_forecast(sales: DataFrame, start: date) -> DataFrame:
    """Expected sales of each route for each of the 52 weeks from ``start`` on, next to those that took place.

    Returns ``route, sale_date, n_sales, forecast`` for every route with a
    sale before ``start``. The forecast is the product of three things learned
    from earlier sales only: the route's mean per day, in which each year counts
    twice as much as the one before it; how the season differs from the whole
    year; and how the weekday differs from the whole week. The last two are
    the same for all routes, since most sell too few tickets to show their own.
    """
    checkpoint_root(sales.sparkSession)
    counts = daily_counts(sales).checkpoint()
    past = counts.where(F.col("sale_date") < F.lit(start))
    first = past.agg(F.min("sale_date")).first()[0] or start - timedelta(days=1)

    weight = lambda day: F.pow(F.lit(0.5), F.floor((F.datediff(F.lit(start), day) - 1) / YEAR))
    weights = sum(0.5 ** (age // YEAR) for age in range((start - first).days))
    routes = past.groupBy("route").agg((F.sum(F.col("n_sales") * weight("sale_date")) / weights).alias("per_day"))

    days = _day_factors(past, first, start)
    ahead = F.explode(F.sequence(F.lit(start), F.lit(start + timedelta(days=YEAR - 1)))).alias("sale_date")
    return (
        routes.select("route", "per_day", ahead)
        .join(F.broadcast(days), "sale_date")
        .join(counts, ["route", "sale_date"], "left")
        .select(
            "route",
            "sale_date",
            F.coalesce("n_sales", F.lit(0)).alias("n_sales"),
            (F.col("per_day") * F.col("factor")).alias("forecast"),
        )
    )


def _day_factors(past: DataFrame, first: date, start: date) -> DataFrame:
    """``sale_date, factor``: what season and weekday do to the sales of each day of the year from ``start`` on."""
    spark = past.sparkSession
    history = spark.range(1).select(
        F.explode(F.sequence(F.lit(first), F.lit(start - timedelta(days=1)))).alias("sale_date")
    )
    totals = past.groupBy("sale_date").agg(F.sum("n_sales").alias("n"))
    totals = history.join(totals, "sale_date", "left").select("sale_date", F.coalesce("n", F.lit(0)).alias("n"))
    mean = totals.agg(F.avg("n")).first()[0] or 1.0

    place = F.pmod(F.datediff("sale_date", F.lit(start)) + F.col("step"), F.lit(YEAR))
    near = totals.withColumn("step", F.explode(F.sequence(F.lit(-NEAR), F.lit(NEAR))))
    season = near.groupBy(place.alias("place")).agg((F.avg("n") / mean).alias("season"))
    weekday = totals.groupBy(F.weekday("sale_date").alias("weekday")).agg((F.avg("n") / mean).alias("of_week"))
    ahead = spark.range(YEAR).select(F.col("id").cast("int").alias("place"), F.date_add(F.lit(start), F.col("id").cast("int")).alias("sale_date"))
    return (
        ahead.withColumn("weekday", F.weekday("sale_date"))
        .join(season, "place", "left")
        .join(weekday, "weekday", "left")
        .select("sale_date", (F.coalesce("season", F.lit(1.0)) * F.coalesce("of_week", F.lit(1.0))).alias("factor"))
    )
