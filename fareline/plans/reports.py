"""The six standard sales reports, separately and as one suite.

============================  =================================================
report                        content
============================  =================================================
``hour_band_sales``           total sales in the hour bands 3-7, 8-12, 15-19
``four_week_sales``           total sales per 28-day period
``ninety_day_sales``          total sales per 90-day period
``route_class_sales``         mean sale per route and passenger class
``service_class_sales``       mean sale per service type and passenger class
``hour_class_sales``          mean sale per hour of day and passenger class
============================  =================================================

Each report is a lazy DataFrame over a sales table. :func:`report_suite`
computes all six from a single scan: one grouping-sets aggregate produces
partial sums and counts for the sets (route, class), (service, class),
(hour, class) and (day), and the six reports are small roll-ups of it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, TimestampType

from fareline.operators.aggregate import by_keys
from fareline.operators.bands import HOURS, by_bands, merge_into_bands
from fareline.operators.measures import MEASURES, result_type
from fareline.operators.periods import by_period, day_period_end, day_period_start, utc_day
from fareline.plans.columns import SalesColumns, sales_roles, with_sale_hour
from fareline.sources.literal import literal_table

# The standard hour bands (inclusive): morning 3-7, midday 8-12, evening 15-19.
STANDARD_BANDS = ((3, 7), (8, 12), (15, 19))

# Report names, in their standard order, and the table each is published as.
REPORT_TABLES = {
    "hour_band_sales": "hourDf",
    "four_week_sales": "fourWeekSalesSum",
    "ninety_day_sales": "ninetyDaysSalesSum",
    "route_class_sales": "destinationGroupDf",
    "service_class_sales": "serviceTypeGroupDf",
    "hour_class_sales": "accordingtoHoursGroupDf",
}

STACKED_SCHEMA = "report string, key1 string, key2 string, total decimal(20,2), mean double"


def band_table(spark: SparkSession, bands=STANDARD_BANDS) -> DataFrame:
    """Literal band table ``pos int, hour_band string, lo int, hi int`` labelled ``lo-hi``."""
    rows = [(i, f"{lo}-{hi}", lo, hi) for i, (lo, hi) in enumerate(bands)]
    return literal_table(spark, rows, "pos int, hour_band string, lo int, hi int")


def hour_band_sales(df: DataFrame, cols: SalesColumns = SalesColumns(), bands=STANDARD_BANDS) -> DataFrame:
    """``hour_band, total_sales``: one row per band, in band order, always present."""
    sales = with_sale_hour(sales_roles(df, cols))
    out = by_bands(
        sales,
        "sale_hour",
        "sales",
        band_table(df.sparkSession, bands),
        band_key=("pos", "hour_band"),
        measure="sum",
        name="total_sales",
        domain=HOURS,
    )
    return out.orderBy("pos").select("hour_band", "total_sales")


def four_week_sales(df: DataFrame, cols: SalesColumns = SalesColumns()) -> DataFrame:
    """``window_start, window_end, total_sales`` per 28-day period, by start."""
    return by_period(sales_roles(df, cols), "sold_at", "sales", "28 days", measure="sum", name="total_sales")


def ninety_day_sales(df: DataFrame, cols: SalesColumns = SalesColumns()) -> DataFrame:
    """``window_start, window_end, total_sales`` per 90-day period, by start."""
    return by_period(sales_roles(df, cols), "sold_at", "sales", "90 days", measure="sum", name="total_sales")


def route_class_sales(df: DataFrame, cols: SalesColumns = SalesColumns()) -> DataFrame:
    """``route, travel_class, avg_sales``."""
    return by_keys(sales_roles(df, cols), ["route", "travel_class"], "sales", "mean", "avg_sales")


def service_class_sales(df: DataFrame, cols: SalesColumns = SalesColumns()) -> DataFrame:
    """``service_type, travel_class, avg_sales``."""
    return by_keys(sales_roles(df, cols), ["service_type", "travel_class"], "sales", "mean", "avg_sales")


def hour_class_sales(df: DataFrame, cols: SalesColumns = SalesColumns()) -> DataFrame:
    """``sale_hour, travel_class, avg_sales``; the hour always comes from the sale time."""
    sales = with_sale_hour(sales_roles(df, cols))
    return by_keys(sales, ["sale_hour", "travel_class"], "sales", "mean", "avg_sales")


SEPARATE_REPORTS = {
    "hour_band_sales": hour_band_sales,
    "four_week_sales": four_week_sales,
    "ninety_day_sales": ninety_day_sales,
    "route_class_sales": route_class_sales,
    "service_class_sales": service_class_sales,
    "hour_class_sales": hour_class_sales,
}


def separate_reports(df: DataFrame, cols: SalesColumns = SalesColumns()) -> dict[str, DataFrame]:
    """The six reports as six independent plans (six scans when all are run)."""
    return {name: fn(df, cols) for name, fn in SEPARATE_REPORTS.items()}


# Grouping columns of the shared pass, in grouping_id bit order.
_SET_COLUMNS = ("route", "travel_class", "service_type", "sale_hour", "sale_date")
_SETS = {
    "route_class": ("route", "travel_class"),
    "service_class": ("service_type", "travel_class"),
    "hour_class": ("sale_hour", "travel_class"),
    "day": ("sale_date",),
}


def _grouping_id(members) -> int:
    n = len(_SET_COLUMNS)
    return sum(1 << (n - 1 - i) for i, c in enumerate(_SET_COLUMNS) if c not in members)


def instant_times(df: DataFrame, cols: SalesColumns = SalesColumns()) -> bool:
    """True when the sale time is a zoned ``timestamp`` rather than a wall-clock ``timestamp_ntz``."""
    return isinstance(sales_roles(df, cols).schema["sold_at"].dataType, TimestampType)


def suite_partials(
    df: DataFrame, cols: SalesColumns = SalesColumns(), sets=tuple(_SETS), apart: Sequence[str] = ()
) -> DataFrame:
    """The shared pass: per grouping set, ``sum(sales)`` as ``_p0`` and ``count(sales)`` as ``_p1``.

    One scan feeds an ``Expand`` of four copies per row and a map-side partial
    aggregate; the result has one row per route-class, service-class,
    hour-class and day group, small enough to persist or checkpoint when the
    six reports are written separately. The day is the wall-clock date of a
    zone-less time, or the UTC date of a zoned one (periods of zoned times
    align to UTC, as Spark's ``window`` does). Rows that differ in the columns
    ``apart`` are kept apart.
    """
    roles = sales_roles(df, cols, apart)
    day = utc_day(F.col("sold_at")) if instant_times(df, cols) else F.to_date("sold_at")
    sales = roles.select(
        "route",
        "travel_class",
        "service_type",
        F.hour("sold_at").alias("sale_hour"),
        day.alias("sale_date"),
        "sales",
        *apart,
    )
    # The columns in every set come first, where they leave the grouping id as it is.
    sets = [[F.col(c) for c in (*apart, *_SETS[key])] for key in sets]
    return sales.groupingSets(sets, *[F.col(c) for c in (*apart, *_SET_COLUMNS)]).agg(
        F.sum("sales").alias("_p0"), F.count("sales").alias("_p1"), F.grouping_id().alias("_gid")
    )


# Grouping sets each report is rolled up from.
REPORT_SETS = {
    "hour_band_sales": "hour_class",
    "four_week_sales": "day",
    "ninety_day_sales": "day",
    "route_class_sales": "route_class",
    "service_class_sales": "service_class",
    "hour_class_sales": "hour_class",
}


def reports_from_partials(
    partials: DataFrame,
    sum_type,
    bands=STANDARD_BANDS,
    ordered: bool = True,
    names=tuple(REPORT_SETS),
    instant: bool = False,
) -> dict[str, DataFrame]:
    """Roll the shared-pass partials up into the six reports.

    ``ordered`` sorts the band report by band and the period reports by start;
    leave it off when the reports are stacked, where order is lost anyway.
    ``instant`` tells that the sale times were zoned (see :func:`suite_partials`).
    """

    def maybe_sorted(d: DataFrame, *by: str) -> DataFrame:
        return d.orderBy(*by) if ordered else d

    spark = partials.sparkSession

    def grouping_set(key: str) -> DataFrame:
        return partials.where(F.col("_gid") == _grouping_id(_SETS[key]))

    def mean() -> F.Column:
        return F.try_divide(F.col("_p0").cast("double"), F.col("_p1")).alias("avg_sales")

    hourly = grouping_set("hour_class").groupBy("sale_hour").agg(F.sum("_p0").alias("_p0"))
    bands_out = merge_into_bands(
        hourly,
        "sale_hour",
        band_table(spark, bands),
        ("pos", "hour_band"),
        MEASURES["sum"],
        "total_sales",
        sum_type,
    )
    days = grouping_set("day").where(F.col("sale_date").isNotNull())

    def periods(n_days: int) -> DataFrame:
        return (
            days.groupBy(
                day_period_start(F.col("sale_date"), n_days, instant).alias("window_start"),
                day_period_end(F.col("sale_date"), n_days, instant).alias("window_end"),
            )
            .agg(F.sum("_p0").cast(sum_type).alias("total_sales"))
        )

    build = {
        "hour_band_sales": lambda: maybe_sorted(bands_out, "pos").select("hour_band", "total_sales"),
        "four_week_sales": lambda: maybe_sorted(periods(28), "window_start"),
        "ninety_day_sales": lambda: maybe_sorted(periods(90), "window_start"),
        "route_class_sales": lambda: grouping_set("route_class").select("route", "travel_class", mean()),
        "service_class_sales": lambda: grouping_set("service_class").select("service_type", "travel_class", mean()),
        "hour_class_sales": lambda: grouping_set("hour_class").select("sale_hour", "travel_class", mean()),
    }
    return {name: build[name]() for name in names}


def report_suite(
    df: DataFrame, cols: SalesColumns = SalesColumns(), ordered: bool = True
) -> dict[str, DataFrame]:
    """The six reports as roll-ups of one grouping-sets aggregate over ``df``.

    Equal to :func:`separate_reports`. Each report is still its own plan:
    Catalyst pushes each report's grouping-set filter below the shared
    aggregate, so run separately they scan ``df`` once each. For one result
    from one scan use :func:`stacked_suite`; to write the six separately from
    one scan, checkpoint :func:`suite_partials` first, as
    :func:`fareline.plans.jobs.published_reports` does.
    """
    sum_type = result_type(sales_roles(df, cols), "sales", MEASURES["sum"])
    return reports_from_partials(
        suite_partials(df, cols), sum_type, ordered=ordered, instant=instant_times(df, cols)
    )


def sales_sum_type(df: DataFrame, cols: SalesColumns = SalesColumns()):
    """Type of ``sum(sales)`` over ``df`` (``decimal(20,2)`` for ``decimal(10,2)`` amounts)."""
    return result_type(sales_roles(df, cols), "sales", MEASURES["sum"])


def stacked_from_partials(
    partials: DataFrame, sum_type, bands=STANDARD_BANDS, names=tuple(REPORT_SETS), instant: bool = False
) -> DataFrame:
    """The reports in ``names``, stacked, rolled up from the shared-pass partials in one plan.

    Every partial row is mapped, by expressions only, to the report rows it
    contributes to: a route-class row to one ``route_class_sales`` row, an
    hour-class row to one ``hour_class_sales`` row and to each standard band
    holding its hour, a day row to its 28-day and 90-day periods. One small
    aggregate then merges the contributions. Each band also gets an empty
    contribution, so all bands appear even without sales.
    """
    spark = partials.sparkSession
    gid = F.col("_gid")
    wanted = set(names)

    def row(report: str, key1, key2) -> F.Column:
        return F.struct(
            F.lit(report).alias("report"), key1.cast("string").alias("key1"), key2.cast("string").alias("key2")
        )

    none = F.lit(None).cast("string")
    hour = F.col("sale_hour")
    band_list = F.array(
        *[
            F.struct(F.lit(f"{lo}-{hi}").alias("label"), F.lit(lo).alias("lo"), F.lit(hi).alias("hi"))
            for lo, hi in bands
        ]
    )
    per_set: dict[str, list[F.Column]] = {k: [] for k in _SETS}
    if "route_class_sales" in wanted:
        per_set["route_class"].append(F.array(row("route_class_sales", F.col("route"), F.col("travel_class"))))
    if "service_class_sales" in wanted:
        per_set["service_class"].append(
            F.array(row("service_class_sales", F.col("service_type"), F.col("travel_class")))
        )
    if "hour_class_sales" in wanted:
        per_set["hour_class"].append(F.array(row("hour_class_sales", hour, F.col("travel_class"))))
    if "hour_band_sales" in wanted:
        per_set["hour_class"].append(
            F.transform(
                F.filter(band_list, lambda b: (hour >= b["lo"]) & (hour <= b["hi"])),
                lambda b: row("hour_band_sales", b["label"], none),
            )
        )
    day = F.col("sale_date")
    for report, n_days in (("four_week_sales", 28), ("ninety_day_sales", 90)):
        if report in wanted:
            per_set["day"].append(
                F.when(
                    day.isNotNull(),
                    F.array(
                        row(
                            report,
                            day_period_start(day, n_days, instant).cast("timestamp_ntz").cast("string"),
                            day_period_end(day, n_days, instant).cast("timestamp_ntz").cast("string"),
                        )
                    ),
                ).otherwise(F.array().cast("array<struct<report:string,key1:string,key2:string>>"))
            )
    targets = None
    for key, parts in per_set.items():
        if not parts:
            continue
        arr = parts[0] if len(parts) == 1 else F.concat(*parts)
        cond = gid == _grouping_id(_SETS[key])
        targets = F.when(cond, arr) if targets is None else targets.when(cond, arr)
    contributions = partials.select(F.explode(targets).alias("r"), "_p0", "_p1").select("r.*", "_p0", "_p1")
    if "hour_band_sales" in wanted:
        empty_bands = literal_table(
            spark,
            [("hour_band_sales", f"{lo}-{hi}", None, None, 0) for lo, hi in bands],
            f"report string, key1 string, key2 string, _p0 {sum_type.simpleString()}, _p1 bigint",
        )
        contributions = contributions.unionByName(empty_bands)
    sums = ("hour_band_sales", "four_week_sales", "ninety_day_sales")
    is_sum = F.col("report").isin(*sums)
    return (
        contributions.groupBy("report", "key1", "key2")
        .agg(F.sum("_p0").alias("_s"), F.sum("_p1").alias("_c"))
        .select(
            "report",
            "key1",
            "key2",
            F.when(is_sum, F.col("_s")).cast(DecimalType(20, 2)).alias("total"),
            F.when(~is_sum, F.try_divide(F.col("_s").cast("double"), F.col("_c"))).alias("mean"),
        )
    )


def stacked_suite(df: DataFrame, cols: SalesColumns = SalesColumns()) -> DataFrame:
    """All six reports stacked as ``report, key1, key2, total, mean``, from one scan of ``df``.

    Plan: scan, ``Expand`` into four grouping sets, partial and final
    aggregate (one shuffle of partial rows), expression-only mapping to
    report rows, and one more small aggregate.
    """
    return stacked_from_partials(
        suite_partials(df, cols), sales_sum_type(df, cols), instant=instant_times(df, cols)
    )


def _ts_text(c: str) -> F.Column:
    # Periods start and end on whole days, so the NTZ text form is
    # 'yyyy-MM-dd HH:mm:ss' and needs no zone.
    return F.col(c).cast("timestamp_ntz").cast("string")


def stack_reports(reports: dict[str, DataFrame]) -> DataFrame:
    """Stack report DataFrames as ``report, key1, key2, total, mean`` (keys as text).

    Accepts any subset of the six standard reports.
    """
    total_t, mean_t = DecimalType(20, 2), "double"
    none = F.lit(None)
    shape = {
        "hour_band_sales": lambda d: (F.col("hour_band"), none, F.col("total_sales"), none),
        "four_week_sales": lambda d: (_ts_text("window_start"), _ts_text("window_end"), F.col("total_sales"), none),
        "ninety_day_sales": lambda d: (_ts_text("window_start"), _ts_text("window_end"), F.col("total_sales"), none),
        "route_class_sales": lambda d: (F.col("route"), F.col("travel_class"), none, F.col("avg_sales")),
        "service_class_sales": lambda d: (F.col("service_type"), F.col("travel_class"), none, F.col("avg_sales")),
        "hour_class_sales": lambda d: (
            F.col("sale_hour").cast("string"),
            F.col("travel_class"),
            none,
            F.col("avg_sales"),
        ),
    }
    parts = []
    for name, d in reports.items():
        k1, k2, t, m = shape[name](d)
        parts.append(
            d.select(
                F.lit(name).alias("report"),
                k1.cast("string").alias("key1"),
                k2.cast("string").alias("key2"),
                t.cast(total_t).alias("total"),
                m.cast(mean_t).alias("mean"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
