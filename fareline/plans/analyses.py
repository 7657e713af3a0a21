"""Further sales analyses beyond the six standard reports.

Calendar roll-ups, route trends, band-by-class totals, medians and the
sketch-based summaries. All take a sales table with the plain role names
(see :func:`fareline.plans.columns.sales_roles`) plus, where noted, the
stored ``sale_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareline.functions.keys import composite_key
from fareline.functions.time_parts import whole_seconds
from fareline.operators.aggregate import by_keys
from fareline.operators.approx import approx_distinct, approx_quantiles
from fareline.operators.bands import HOURS, by_bands, rows_in_bands
from fareline.operators.compare import count_differences, side_by_side
from fareline.operators.measures import MeasureLike
from fareline.operators.periods import by_period
from fareline.operators.ranks import EXACT_MEDIAN
from fareline.operators.select import keep_period
from fareline.plans.reports import STANDARD_BANDS, band_table, stacked_suite
from fareline.sources.export import type_export
from fareline.sources.literal import literal_table


def _counted(df: DataFrame, keys) -> DataFrame:
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_rows"), F.sum("sales").alias("total_sales"))


def daily_sales(df: DataFrame) -> DataFrame:
    """``sale_date, n_rows, total_sales`` per calendar date of the sale time."""
    return _counted(df.where(F.col("sold_at").isNotNull()), [F.to_date("sold_at").alias("sale_date")])


def monthly_route_sales(df: DataFrame) -> DataFrame:
    """``sale_year, sale_month, route, n_rows, total_sales`` per calendar month and route."""
    timed = df.where(F.col("sold_at").isNotNull())
    return _counted(
        timed, [F.year("sold_at").alias("sale_year"), F.month("sold_at").alias("sale_month"), F.col("route")]
    )


def weekday_hour_sales(df: DataFrame) -> DataFrame:
    """``sale_weekday (Sunday 1), sale_hour, avg_sales`` over rows with a sale time."""
    timed = df.where(F.col("sold_at").isNotNull()).select(
        F.dayofweek("sold_at").alias("sale_weekday"), F.hour("sold_at").alias("sale_hour"), "sales"
    )
    return by_keys(timed, ["sale_weekday", "sale_hour"], "sales", "mean", "avg_sales")


def period_route_class_sales(df: DataFrame, start: str, end: str, date_partition: str | None = None) -> DataFrame:
    """Mean sale per route and class for sales in ``[start, end)`` (wall-clock text).

    The period bounds are plain comparisons on the stored time, so they are
    pushed into the Parquet scan and skip row groups outside the period; with
    a date-partitioned layout, ``date_partition`` also skips whole partitions.
    """
    kept = keep_period(df, "sold_at", start, end, date_partition)
    return by_keys(kept, ["route", "travel_class"], "sales", "mean", "avg_sales")


def route_window_sales(df: DataFrame, length: str = "28 days") -> DataFrame:
    """``route, window_start, window_end, total_sales`` per route and period."""
    return by_period(df, "sold_at", "sales", length, measure="sum", name="total_sales", keys=["route"], ordered=False)


def class_period_means(df: DataFrame, length: str = "90 days") -> DataFrame:
    """``travel_class, window_start, window_end, avg_sales`` per class and period."""
    return by_period(df, "sold_at", "sales", length, measure="mean", name="avg_sales", keys=["travel_class"], ordered=False)


def route_yearly_change(df: DataFrame) -> DataFrame:
    """``route, window_start, total_sales, earlier_sales, sales_change`` per route and four weeks.

    ``earlier_sales`` are those of the window that started 364 days before, 13
    windows ago. A route that sold then but not now has a row too, as long as
    any route sold now; its change is the whole loss.
    """
    now = route_window_sales(df).drop("window_end")
    then = now.withColumn("window_start", F.col("window_start") + F.expr("INTERVAL 364 DAYS"))
    changes = side_by_side(now, then, ["route", "window_start"], ["total_sales"], ("now", "earlier"))
    # Windows in which anything was sold; there are 13 a year, however many sales.
    sold = now.select("window_start").distinct()
    filled = [F.coalesce(f"{name}_total_sales", F.lit(0)) for name in ("now", "earlier")]
    return changes.join(sold, "window_start", "left_semi").select(
        "route",
        "window_start",
        F.col("now_total_sales").alias("total_sales"),
        F.col("earlier_total_sales").alias("earlier_sales"),
        (filled[0] - filled[1]).cast("decimal(20,2)").alias("sales_change"),
    )


def backfill_differences(export: DataFrame, sales: DataFrame) -> DataFrame:
    """``sold_at, sales, n_export, n_sales``: amounts and times that the text export and the sales table hold unequally often.

    Repeated rows count once on either side. Spelling plays no part, and
    neither does the fraction of a second, which most of the export lacks.
    """
    sides = [
        df.select(whole_seconds("sold_at").alias("sold_at"), "sales")
        for df in (type_export(export.distinct()), sales.distinct())
    ]
    return count_differences(*sides, ["sold_at", "sales"], ("n_export", "n_sales"))


def compared_suites(export: DataFrame, sales: DataFrame) -> DataFrame:
    """The six reports over the text export next to those over the sales table, row by row."""
    suites = stacked_suite(type_export(export)), stacked_suite(sales)
    return side_by_side(*suites, ["report", "key1", "key2"], ["total", "mean"], ("export", "sales"))


def band_class_sales(df: DataFrame, bands=STANDARD_BANDS) -> DataFrame:
    """``hour_band, travel_class, total_sales`` for each band and class found in it."""
    hourly = df.select(F.hour("sold_at").alias("sale_hour"), "travel_class", "sales")
    out = by_bands(
        hourly,
        "sale_hour",
        "sales",
        band_table(df.sparkSession, bands),
        band_key=("pos", "hour_band"),
        measure="sum",
        name="total_sales",
        keys=["travel_class"],
        domain=HOURS,
    )
    return out.select("hour_band", "travel_class", "total_sales")


#: Fare planning looks at these ranges of the sale amount, both ends included.
AMOUNT_BANDS = (
    ("0-99.99", "0", "99.99"),
    ("100-249.99", "100", "249.99"),
    ("250-499.99", "250", "499.99"),
    ("500-999.99", "500", "999.99"),
    ("1000-99999999.99", "1000", "99999999.99"),
)


def amount_band_sales(df: DataFrame, bands=AMOUNT_BANDS) -> DataFrame:
    """``amount_band, n_sales, total_sales, median_sales`` for every band of the sale amount.

    Refunds and sales without an amount fall in no band; a band without sales
    has the count 0 and no total or median.
    """
    table = literal_table(df.sparkSession, list(bands), "amount_band string, lo string, hi string").select(
        "amount_band", *[F.col(c).cast("decimal(10,2)").alias(c) for c in ("lo", "hi")]
    )
    found = rows_in_bands(df, "sales", table, ["amount_band"], {"sales": F.col("sales")})
    totals = found.groupBy("amount_band").agg(F.count("sales").alias("n_sales"), F.sum("sales").alias("total_sales"))
    return totals.join(by_keys(found, ["amount_band"], "sales", EXACT_MEDIAN, "median_sales"), "amount_band")


def period_medians(df: DataFrame, length: str = "28 days") -> DataFrame:
    """``window_start, window_end, median_sales``: the exact median sale per period."""
    return by_period(df, "sold_at", "sales", length, measure=EXACT_MEDIAN, name="median_sales", ordered=False)


def station_route_class_sales(df: DataFrame) -> DataFrame:
    """``route, travel_class, avg_sales`` with the route built as ``outbound-inbound``.

    The stored route column is ignored; a sale missing either station has a
    NULL route. Comparing this with ``route_class_sales`` shows how far the
    stored route labels drift from the stations actually sold.
    """
    keyed = df.select(composite_key("outbound", "inbound").alias("route"), "travel_class", "sales")
    return by_keys(keyed, ["route", "travel_class"], "sales", "mean", "avg_sales")


def stale_hour_monthly(df: DataFrame) -> DataFrame:
    """``sale_year, sale_month, n_checked, n_stale`` for the recorded ``sale_hour`` column.

    ``n_checked`` counts rows with both a sale time and a recorded hour;
    ``n_stale`` those whose recorded hour differs from the hour of the sale
    time. It shows how far the ticket offices' hour can be trusted, which is
    why every report derives the hour from the time instead.
    """
    checked = df.where(F.col("sold_at").isNotNull() & F.col("sale_hour").isNotNull())
    return checked.groupBy(F.year("sold_at").alias("sale_year"), F.month("sold_at").alias("sale_month")).agg(
        F.count(F.lit(1)).alias("n_checked"),
        F.count(F.when(F.col("sale_hour") != F.hour("sold_at"), F.lit(1))).alias("n_stale"),
    )


def class_measure(df: DataFrame, measure: MeasureLike, name: str) -> DataFrame:
    """Any caller-supplied measure of sales per passenger class."""
    return by_keys(df, ["travel_class"], "sales", measure, name)


def approx_distinct_routes(df: DataFrame, length: str = "28 days", rsd: float = 0.01) -> DataFrame:
    """``window_start, window_end, n_routes``: estimated distinct routes per period."""
    w = F.window("sold_at", length)
    return (
        approx_distinct(df.select(w.alias("w"), "route"), ["w"], "route", "n_routes", rsd)
        .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "n_routes")
    )


def approx_sales_quantiles(df: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """``travel_class, q25, q50, q75`` of sale amounts per class, from a quantile sketch."""
    return approx_quantiles(df, ["travel_class"], "sales", accuracy=accuracy)
