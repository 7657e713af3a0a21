"""Golden values for the report rules, on a hand-made edge-case table.

The rows below are made up for the tests: each sits on a band or period
boundary, carries a NULL, or uses non-ASCII text.
"""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal
from statistics import median

import pytest
from pyspark.sql import functions as F

from fareline.operators import EXACT_MEDIAN, by_keys, by_period, total
from fareline.plans import reports
from fareline.plans.columns import SalesColumns

EDGE_SCHEMA = "sold_at timestamp_ntz, sales decimal(10,2), outbound string, inbound string, travel_class string, service_type string"
EDGE_ROWS = [
    ("2024-01-17 02:59:59", 1, "A", "B", "economy", "express"),  # just below a band
    ("2024-01-17 03:00:00", 2, "A", "B", "economy", "express"),  # lower bound
    ("2024-01-17 07:59:59", 4, "A", "B", "business", "express"),  # upper bound is inclusive
    ("2024-01-17 08:00:00", 8, "B", "A", "economy", "local"),  # reverse route
    ("2024-01-17 12:30:00", None, "B", "A", "economy", "local"),  # NULL measure
    ("2024-01-17 23:59:59.999999", 16, "A", None, "economy", "local"),  # window's last instant
    ("2024-01-18 00:00:00", 32, "A", "B", None, "express"),  # window's first instant
    (None, 64, "A", "B", "economy", "express"),  # NULL time
    ("2024-03-18 00:00:00", -128, "İzmir", "Muş", "business", "local"),  # 90-day boundary, refund
    ("1969-12-31 13:00:00", None, "C", "C", "business", "night"),  # pre-epoch, all-NULL group
]


def _ts(text):
    if text is None:
        return None
    fmt = "%Y-%m-%d %H:%M:%S.%f" if "." in text else "%Y-%m-%d %H:%M:%S"
    return dt.datetime.strptime(text, fmt)


@pytest.fixture(scope="module")
def edge(spark):
    rows = [(_ts(t), None if v is None else Decimal(v), o, i, c, s) for t, v, o, i, c, s in EDGE_ROWS]
    df = spark.createDataFrame(rows, EDGE_SCHEMA)
    # No stored route column: the reports derive it from the stations.
    return df


def _as_dict(df, key_cols, value_col):
    return {tuple(r[k] for k in key_cols): r[value_col] for r in df.collect()}


def test_hour_bands(edge):
    out = reports.hour_band_sales(edge).collect()
    assert [(r.hour_band, r.total_sales) for r in out] == [("3-7", Decimal("6.00")), ("8-12", Decimal("8.00")), ("15-19", None)]


def test_four_week_periods(edge):
    got = _as_dict(reports.four_week_sales(edge), ["window_start"], "total_sales")
    assert got == {
        (dt.datetime(1969, 12, 4),): None,
        (dt.datetime(2023, 12, 21),): Decimal("31.00"),
        (dt.datetime(2024, 1, 18),): Decimal("32.00"),
        (dt.datetime(2024, 3, 14),): Decimal("-128.00"),
    }


def test_ninety_day_periods(edge):
    got = _as_dict(reports.ninety_day_sales(edge), ["window_start"], "total_sales")
    assert got == {
        (dt.datetime(1969, 10, 3),): None,
        (dt.datetime(2023, 12, 19),): Decimal("63.00"),
        (dt.datetime(2024, 3, 18),): Decimal("-128.00"),
    }


def test_periods_are_sorted_by_start(edge):
    starts = [r.window_start for r in reports.four_week_sales(edge).collect()]
    assert starts == sorted(starts)


def test_route_class_means(edge):
    got = _as_dict(reports.route_class_sales(edge), ["route", "travel_class"], "avg_sales")
    assert got == {
        ("A-B", "economy"): pytest.approx(67 / 3),
        ("A-B", "business"): 4.0,
        ("A-B", None): 32.0,
        ("B-A", "economy"): 8.0,
        (None, "economy"): 16.0,
        ("İzmir-Muş", "business"): -128.0,
        ("C-C", "business"): None,
    }


def test_service_class_means(edge):
    got = _as_dict(reports.service_class_sales(edge), ["service_type", "travel_class"], "avg_sales")
    assert got == {
        ("express", "economy"): pytest.approx(67 / 3),
        ("express", "business"): 4.0,
        ("express", None): 32.0,
        ("local", "economy"): 12.0,
        ("local", "business"): -128.0,
        ("night", "business"): None,
    }


def test_hour_class_means_include_null_hour(edge):
    got = _as_dict(reports.hour_class_sales(edge), ["sale_hour", "travel_class"], "avg_sales")
    assert len(got) == 10
    assert got[(None, "economy")] == 64.0
    assert got[(13, "business")] is None


def test_suite_equals_separate_reports(edge):
    separate = reports.stack_reports(reports.separate_reports(edge)).collect()
    shared = reports.stacked_suite(edge).collect()
    assert sorted(map(tuple, shared), key=repr) == sorted(map(tuple, separate), key=repr)


def test_empty_input(spark):
    empty = spark.createDataFrame([], EDGE_SCHEMA)
    assert [(r.hour_band, r.total_sales) for r in reports.hour_band_sales(empty).collect()] == [
        ("3-7", None),
        ("8-12", None),
        ("15-19", None),
    ]
    for name in ["four_week_sales", "ninety_day_sales", "route_class_sales", "service_class_sales", "hour_class_sales"]:
        assert reports.SEPARATE_REPORTS[name](empty).count() == 0
    stacked = reports.stacked_suite(empty).collect()
    assert sorted((r.report, r.key1, r.total) for r in stacked) == [
        ("hour_band_sales", "15-19", None),
        ("hour_band_sales", "3-7", None),
        ("hour_band_sales", "8-12", None),
    ]


def test_median_per_period(spark, edge):
    rows = edge.where("sold_at is not null").select("sold_at", "sales").collect()
    epoch, span, groups = dt.datetime(1970, 1, 1), dt.timedelta(days=28), {}
    for r in rows:
        groups.setdefault(epoch + (r.sold_at - epoch) // span * span, []).append(r.sales)
    want = {k: median([float(x) for x in v if x is not None] or [math.nan]) for k, v in groups.items()}
    got = by_period(edge, "sold_at", "sales", "28 days", measure=EXACT_MEDIAN, name="m").collect()
    assert {r.window_start: math.nan if r.m is None else r.m for r in got} == pytest.approx(want, nan_ok=True)


def test_sliding_periods_count_each_row_four_times(edge):
    timed = edge.where(F.col("sold_at").isNotNull() & F.col("sales").isNotNull())
    tumbling = timed.agg(F.sum("sales")).first()[0]
    sliding = by_period(timed, "sold_at", "sales", "28 days", "7 days", name="t").agg(F.sum("t")).first()[0]
    assert sliding == 4 * tumbling


def test_null_keys_group_together(spark):
    df = spark.createDataFrame([(None, 1), (None, 2), ("a", 3)], "k string, v int")
    got = _as_dict(by_keys(df, ["k"], "v", "sum", "s"), ["k"], "s")
    assert got == {(None,): 3, ("a",): 3}


def test_total_on_empty_table_is_one_null_row(spark):
    df = spark.createDataFrame([], "v decimal(10,2)")
    assert [tuple(r) for r in total(df, "v", "sum", "t").collect()] == [(None,)]


def test_original_headers(spark):
    cols = SalesColumns(sold_at="Tarih", sales="Satış", route="Hat", travel_class="Sınıf", service_type="ServisTipi")
    df = spark.createDataFrame(
        [(dt.datetime(2024, 1, 1, 9), Decimal("5.00"), "A-B", "Ekonomi", "Hızlı")],
        "Tarih timestamp_ntz, `Satış` decimal(10,2), Hat string, `Sınıf` string, ServisTipi string",
    )
    assert reports.hour_band_sales(df, cols).collect()[1].total_sales == Decimal("5.00")
    assert reports.route_class_sales(df, cols).columns == ["route", "travel_class", "avg_sales"]


def test_missing_role_fails_before_running(spark):
    df = spark.createDataFrame([(1,)], "sales int")
    with pytest.raises(ValueError, match="sold_at"):
        reports.stacked_suite(df)
