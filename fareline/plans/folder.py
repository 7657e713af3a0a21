"""Ready-made jobs over the tables of one data folder.

Each function takes a ``SparkSession`` and a folder holding the Parquet
tables ``ticket_sales``, ``ticket_sales_2021``, ``sales_feed``, ``sales_export``, ``hour_bands``
and ``db_tables`` (as ``<folder>/<name>.parquet``), and returns a lazy
DataFrame. Functions that write (sinks, ingest, file jobs) write under a
fresh path in the session's checkpoint folder and return what they read back.
"""

from __future__ import annotations

from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareline.functions.keys import composite_key, qualified_name
from fareline.functions.time_parts import time_part
from fareline.operators.aggregate import by_keys, total
from fareline.operators.bands import HOURS, by_bands
from fareline.operators.periods import by_period
from fareline.operators.positions import with_positions
from fareline.operators.ranks import EXACT_MEDIAN
from fareline.operators.select import keep_columns, keep_range, keep_values, rename
from fareline.plans import analyses, cleanup, forecast, history, jobs, refresh, releases, reports, review
from fareline.sources import export, files, jdbc
from fareline.sources.scratch import scratch_path

# The six report tables a publish run creates or replaces.
REPORT_TARGETS = list(reports.REPORT_TABLES.values())


def _sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return files.read_table(spark, data_dir, "ticket_sales")


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return files.read_table(spark, data_dir, name)


# -- reading ---------------------------------------------------------------


def scan_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sales table with its stored schema."""
    return _sales(spark, data_dir)


def scan_many(spark: SparkSession, data_dir: str) -> DataFrame:
    """``name, n_rows, n_columns`` for the three sales datasets opened in one call."""
    names = ["ticket_sales", "sales_feed", "sales_export"]
    opened = files.read_many(spark, {n: f"{data_dir.rstrip('/')}/{n}.parquet" for n in names})
    parts = [
        d.agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(n).alias("name"), "n_rows", F.lit(len(d.columns)).cast("int").alias("n_columns")
        )
        for n, d in opened.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# -- selection -------------------------------------------------------------


def filter_in(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales whose class is exactly Business or Yataklı."""
    return keep_values(_sales(spark, data_dir), "travel_class", ["Business", "Yataklı"])


def filter_between(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales with an amount from 100.00 to 500.00 inclusive."""
    return keep_range(_sales(spark, data_dir), "sales", Decimal("100.00"), Decimal("500.00"))


def project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route, time and amount of every sale, in that order."""
    return keep_columns(_sales(spark, data_dir), ["route", "sold_at", "sales"])


def rename_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The text export with its original headers renamed to sales roles."""
    old = ["tarih", "satis", "hat", "sinif", "servis_tipi", "gidis", "donus", "koltuk"]
    new = ["sold_at", "sales", "route", "travel_class", "service_type", "outbound", "inbound", "seat"]
    return rename(_table(spark, data_dir, "sales_export"), old, new)


# -- derived columns -------------------------------------------------------


def composite_key_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """``sale_id, outbound, inbound, route_key`` with the key built from the stations."""
    s = _sales(spark, data_dir)
    return s.select("sale_id", "outbound", "inbound", composite_key("outbound", "inbound").alias("route_key"))


def qualified_name_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every catalog row with its ``schema.table`` name."""
    c = _table(spark, data_dir, "db_tables")
    return c.select("schemaname", "tablename", qualified_name("schemaname", "tablename").alias("qualified"))


def _with_part(spark: SparkSession, data_dir: str, name: str, part) -> DataFrame:
    s = _sales(spark, data_dir)
    return s.withColumn(name, time_part("sold_at", part)).select("sale_id", "sold_at", name)


def time_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hour of each sale, replacing the stored (stale) hour."""
    return _with_part(spark, data_dir, "sale_hour", "hour")


def time_day_of_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """The day of the month (1-31) of each sale."""
    return _with_part(spark, data_dir, "sale_day", "day_of_month")


def time_day_of_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """The day of the week of each sale, Sunday 1 to Saturday 7."""
    return _with_part(spark, data_dir, "sale_weekday", "day_of_week")


def time_week_of_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ISO-8601 week number of each sale."""
    return _with_part(spark, data_dir, "sale_week", "week_of_year")


def time_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """The calendar month of each sale."""
    return _with_part(spark, data_dir, "sale_month", "month")


def time_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """The calendar year (not the ISO week-year) of each sale."""
    return _with_part(spark, data_dir, "sale_year", "year")


def time_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """The calendar date of each sale."""
    return _with_part(spark, data_dir, "sale_date", "date")


def custom_time_part(spark: SparkSession, data_dir: str) -> DataFrame:
    """A caller-defined part: the quarter-hour slot (0-95) of each sale."""
    return _with_part(spark, data_dir, "slot", "quarter_hour_slot")


# -- grouped ---------------------------------------------------------------


def group_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total sales per passenger class."""
    return by_keys(_sales(spark, data_dir), ["travel_class"], "sales", "sum", "total_sales")


def group_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean sale per service type."""
    return by_keys(_sales(spark, data_dir), ["service_type"], "sales", "mean", "avg_sales")


def group_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Largest sale per route."""
    return by_keys(_sales(spark, data_dir), ["route"], "sales", "max", "max_sales")


def group_min(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smallest sale (largest refund) per route."""
    return by_keys(_sales(spark, data_dir), ["route"], "sales", "min", "min_sales")


def group_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of sales with an amount per class and service type."""
    return by_keys(_sales(spark, data_dir), ["travel_class", "service_type"], "sales", "count", "n_sales")


def global_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total sales over the whole table, as one row."""
    return total(_sales(spark, data_dir), "sales", "sum", "total_sales")


def custom_measure(spark: SparkSession, data_dir: str) -> DataFrame:
    """A caller-supplied measure: the exact median sale per class, by distributed rank selection."""
    return analyses.class_measure(_sales(spark, data_dir), EXACT_MEDIAN, "median_sales")


# -- bands -----------------------------------------------------------------


def _hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    return _sales(spark, data_dir).select(F.hour("sold_at").alias("sale_hour"), "sales")


def _band_table_query(spark: SparkSession, data_dir: str, measure: str, name: str, carry) -> DataFrame:
    bands = _table(spark, data_dir, "hour_bands")
    hourly = _hourly(spark, data_dir)
    return by_bands(hourly, "sale_hour", "sales", bands, band_key=carry, measure=measure, name=name, domain=HOURS)


def band_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total sales for every row of the hour-band table, bands as stored."""
    return _band_table_query(spark, data_dir, "sum", "total_sales", ("band_id", "band_set", "lo", "hi"))


def band_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean sale for every row of the hour-band table."""
    return _band_table_query(spark, data_dir, "mean", "avg_sales", ("band_id",))


def band_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of sales with an amount for every row of the hour-band table."""
    return _band_table_query(spark, data_dir, "count", "n_sales", ("band_id",))


def band_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals for the ``peaks`` band set: ``pos`` by band id, labels ``lo-hi``."""
    peaks = keep_values(_table(spark, data_dir, "hour_bands"), "band_set", "peaks")
    labelled = with_positions(peaks, ["band_id"], "pos").withColumn(
        "hour_band", F.concat(F.col("lo").cast("string"), F.lit("-"), F.col("hi").cast("string"))
    )
    out = by_bands(
        _hourly(spark, data_dir),
        "sale_hour",
        "sales",
        labelled,
        band_key=("pos", "hour_band"),
        name="total_sales",
        domain=HOURS,
    )
    return out.orderBy("pos")


def amount_band_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number, total and median of sales per band of the sale amount."""
    return analyses.amount_band_sales(_sales(spark, data_dir))


def four_week_median_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact median sale per 28-day period."""
    return analyses.period_medians(_sales(spark, data_dir))


def hour_band_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standard report: total sales in the hour bands 3-7, 8-12 and 15-19."""
    return reports.hour_band_sales(_sales(spark, data_dir))


def band_class_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total sales per standard hour band and passenger class."""
    return analyses.band_class_sales(_sales(spark, data_dir))


# -- periods ---------------------------------------------------------------


def window_tumbling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total sales per seven-day period."""
    return by_period(_sales(spark, data_dir), "sold_at", "sales", "7 days", measure="sum", name="total_sales")


def window_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean sale per 28-day period."""
    return by_period(_sales(spark, data_dir), "sold_at", "sales", "28 days", measure="mean", name="avg_sales")


def window_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of sales with an amount per 90-day period."""
    return by_period(_sales(spark, data_dir), "sold_at", "sales", "90 days", measure="count", name="n_sales")


def window_sliding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rolling 28-day totals every seven days."""
    return by_period(
        _sales(spark, data_dir), "sold_at", "sales", "28 days", "7 days", measure="sum", name="total_sales"
    )


# -- the standard reports --------------------------------------------------


def four_week_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standard report: total sales per 28-day period."""
    return reports.four_week_sales(_sales(spark, data_dir))


def ninety_day_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standard report: total sales per 90-day period."""
    return reports.ninety_day_sales(_sales(spark, data_dir))


def route_class_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standard report: mean sale per route and passenger class."""
    return reports.route_class_sales(_sales(spark, data_dir))


def service_class_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standard report: mean sale per service type and passenger class."""
    return reports.service_class_sales(_sales(spark, data_dir))


def hour_class_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standard report: mean sale per hour of day and passenger class."""
    return reports.hour_class_sales(_sales(spark, data_dir))


def report_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six reports stacked, from one scan of the sales table."""
    return reports.stacked_suite(_sales(spark, data_dir))


# -- further analyses ------------------------------------------------------


def route_window_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total sales per route and 28-day period."""
    return analyses.route_window_sales(_sales(spark, data_dir), "28 days")


def class_ninety_day_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean sale per passenger class and 90-day period."""
    return analyses.class_period_means(_sales(spark, data_dir), "90 days")


def station_route_class_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean sale per station-built route key and class."""
    return analyses.station_route_class_sales(_sales(spark, data_dir))


def stale_hour_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month, how many recorded hours disagree with the sale time."""
    return analyses.stale_hour_monthly(_sales(spark, data_dir))


def daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and total sales per calendar day."""
    return analyses.daily_sales(_sales(spark, data_dir))


def weekday_hour_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean sale per day of week and hour of day."""
    return analyses.weekday_hour_sales(_sales(spark, data_dir))


def monthly_route_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and total sales per calendar month and route."""
    return analyses.monthly_route_sales(_sales(spark, data_dir))


def period_route_class_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route and class means for the first half of 2024."""
    return analyses.period_route_class_sales(_sales(spark, data_dir), "2024-01-01 00:00:00", "2024-07-01 00:00:00")


def approx_sales_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate sale-amount quartiles per class, from a quantile sketch."""
    return analyses.approx_sales_quantiles(_sales(spark, data_dir))


def approx_distinct_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate number of distinct routes per 28-day period, from HyperLogLog."""
    return analyses.approx_distinct_routes(_sales(spark, data_dir))


# -- catalog ---------------------------------------------------------------


def jdbc_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """User tables of schema ``public`` as ``schema.table`` names, from the catalog snapshot."""
    return jdbc.list_tables(_table(spark, data_dir, "db_tables"), "public")


def publish_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which report tables a publish run replaces and which it creates, per the catalog snapshot."""
    return jdbc.publish_plan(_table(spark, data_dir, "db_tables"), REPORT_TARGETS, "public", "lower")


# -- writing ---------------------------------------------------------------


def sink_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sales table written twice to one Parquet folder, then read back (no doubling)."""
    path = scratch_path(spark, "sink-file")
    sales = _sales(spark, data_dir)
    files.write(sales, path, "parquet", mode="overwrite")
    files.write(sales, path, "parquet", mode="overwrite")
    return files.read(spark, path, "parquet")


def sink_many(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three named tables written under one root; ``name, n_rows`` read back from each folder."""
    names = ["ticket_sales", "sales_feed", "hour_bands"]
    root = scratch_path(spark, "sink-many")
    paths = files.write_many({n: _table(spark, data_dir, n) for n in names}, root, mode="overwrite", expected=names)
    parts = [
        files.read(spark, p).agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(n).alias("name"), "n_rows")
        for n, p in paths.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def export_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The text export checked, typed and stored as Parquet, read back."""
    return export.ingest_export(_table(spark, data_dir, "sales_export"), scratch_path(spark, "export"))


def file_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six reports written as Parquet folders, read back and stacked."""
    root = scratch_path(spark, "reports")
    jobs.run_file_job(spark, f"{data_dir.rstrip('/')}/ticket_sales.parquet", root)
    return reports.stack_reports(jobs.read_written(spark, root))


def sales_cleanup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sales history with one spelling per value, without repeats and unusable rows, stored and read back."""
    clean, aside = scratch_path(spark, "clean-sales"), scratch_path(spark, "unusable-sales")
    cleanup.run_cleanup_job(spark, f"{data_dir.rstrip('/')}/ticket_sales.parquet", clean, aside)
    return files.read(spark, clean)


def incremental_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six reports over the history and the feed, whose batches arrive in several runs.

    The second run repeats a part of the first one's batches.
    """
    store = scratch_path(spark, "report-store")
    refresh.start_store(_sales(spark, data_dir), store)
    for first, last in ((0, 29), (20, 49), (50, None)):
        batches = F.col("batch_no") >= first
        if last is not None:
            batches &= F.col("batch_no") <= last
        refresh.add_batches(_table(spark, data_dir, "sales_feed").where(batches), store)
    return refresh.refreshed_suite(spark, store)


# -- comparing -------------------------------------------------------------


def backfill_missing_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales of 2021 that the text export and the sales system do not hold equally often."""
    return analyses.backfill_differences(
        _table(spark, data_dir, "sales_export"), _table(spark, data_dir, "ticket_sales_2021")
    )


def export_report_suite_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six reports over the text export next to those over the sales system's 2021 sales."""
    return analyses.compared_suites(
        _table(spark, data_dir, "sales_export"), _table(spark, data_dir, "ticket_sales_2021")
    )


def route_yearly_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four-week sales per route against the same four weeks a year earlier."""
    return analyses.route_yearly_change(_sales(spark, data_dir))


def sales_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every sale once, in its last version, from a history by month that the feed is added to in several runs."""
    store = scratch_path(spark, "sales-history")
    history.add_sales(_table(spark, data_dir, "ticket_sales_2021"), store, source=0)
    history.add_sales(_sales(spark, data_dir), store, source=1)
    feed = _table(spark, data_dir, "sales_feed")
    for batches in ("batch_no >= 40", "batch_no < 50"):
        history.add_sales(feed.where(batches), store, source=2)
    return history.read_history(spark, store)


def report_release_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two releases of the six reports, over the history and then with the feed, as readers find them."""
    root, sales = scratch_path(spark, "releases"), _sales(spark, data_dir)
    feed = _table(spark, data_dir, "sales_feed")
    published = [
        releases.publish(rows, root) for rows in (sales, sales.unionByName(feed.select(sales.columns[:-1]), True))
    ]
    first, second = (
        reports.stack_reports(releases.read_release(spark, root, n)).select(F.lit(n).alias("release"), "*") for n in published
    )
    return first.unionByName(second)


# -- reviewing -------------------------------------------------------------


def unusual_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales and refunds of at least ten times the usual amount for their route, class and service."""
    return review.unusual_sales(_sales(spark, data_dir))


def route_sales_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tickets each route is expected to sell per day of the 52 weeks from 2024 on, and those it sold."""
    return forecast.route_forecast(_sales(spark, data_dir), date(2024, 1, 1))


def watermark_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the daily stream would drop as late under several watermark delays."""
    return review.watermark_review(_table(spark, data_dir, "sales_feed"))


def sales_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing, distinct and differently spelled values of every column of the four sales tables."""
    names = ("ticket_sales", "sales_feed", "sales_export", "ticket_sales_2021")
    return review.column_profile({name: _table(spark, data_dir, name) for name in names})
