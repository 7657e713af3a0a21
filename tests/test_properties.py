"""Properties of the period and suite operators on generated sales (made up by hypothesis)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fareline.operators import by_period
from fareline.plans import reports

SCHEMA = "sold_at timestamp_ntz, sales decimal(10,2), route string, travel_class string, service_type string"

times = st.one_of(
    st.none(),
    st.datetimes(min_value=dt.datetime(1960, 1, 1), max_value=dt.datetime(2030, 12, 31)),
)
amounts = st.one_of(st.none(), st.decimals(min_value=-1000, max_value=100000, places=2, allow_nan=False))
texts = st.one_of(st.none(), st.sampled_from(["A-B", "B-A", "Ekonomi", "ekonomi", "İ", " x "]))
rows = st.lists(st.tuples(times, amounts, texts, texts, texts), min_size=0, max_size=40)

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(rows=rows, days=st.sampled_from([1, 7, 28, 90]))
def test_tumbling_totals_add_up(spark, rows, days):
    df = spark.createDataFrame(rows, SCHEMA)
    out = by_period(df, "sold_at", "sales", f"{days} days", name="t")
    periods = out.agg(F.sum("t")).first()[0]
    timed = df.where(F.col("sold_at").isNotNull()).agg(F.sum("sales")).first()[0]
    assert periods == timed
    for r in out.collect():
        assert r.window_end - r.window_start == dt.timedelta(days=days)
        assert (r.window_start - dt.datetime(1970, 1, 1)).days % days == 0


@SETTINGS
@given(rows=rows, ratio=st.sampled_from([2, 4]))
def test_sliding_totals_repeat_each_row(spark, rows, ratio):
    df = spark.createDataFrame(rows, SCHEMA)
    slide = 7
    out = by_period(df, "sold_at", "sales", f"{slide * ratio} days", f"{slide} days", name="t")
    timed = df.where(F.col("sold_at").isNotNull()).agg(F.sum("sales")).first()[0]
    total = out.agg(F.sum("t")).first()[0]
    assert total == (None if timed is None else timed * ratio)
    direct = {
        r.s: r.t
        for r in df.groupBy(F.window("sold_at", f"{slide * ratio} days", f"{slide} days").start.alias("s"))
        .agg(F.sum("sales").alias("t"))
        .collect()
    }
    assert {r.window_start: r.t for r in out.collect()} == direct


@SETTINGS
@given(rows=rows)
def test_shared_pass_equals_separate_plans(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    shared = reports.stacked_suite(df).collect()
    separate = reports.stack_reports(reports.separate_reports(df)).collect()

    def norm(r):
        mean = None if r.mean is None else round(r.mean, 9)
        return (r.report, r.key1, r.key2, r.total, mean)

    assert sorted(map(norm, shared), key=repr) == sorted(map(norm, separate), key=repr)
    assert sum(1 for r in shared if r.report == "hour_band_sales") == 3


def test_decimal_sums_are_exact(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 1), Decimal("0.10"), None, None, None)] * 1000, SCHEMA)
    assert by_period(df, "sold_at", "sales", "1 day", name="t").first().t == Decimal("100.00")


@SETTINGS
@given(rows=rows)
def test_shared_pass_equals_separate_plans_for_zoned_times(spark, rows):
    spark.conf.set("spark.sql.session.timeZone", "Europe/Istanbul")
    try:
        df = spark.createDataFrame(rows, SCHEMA).withColumn("sold_at", F.col("sold_at").cast("timestamp"))
        shared = reports.stacked_suite(df).collect()
        separate = reports.stack_reports(reports.separate_reports(df)).collect()

        def norm(r):
            return (r.report, r.key1, r.key2, r.total, None if r.mean is None else round(r.mean, 9))

        assert sorted(map(norm, shared), key=repr) == sorted(map(norm, separate), key=repr)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


bounds = st.one_of(st.none(), st.integers(min_value=-2, max_value=26))
hours = st.one_of(st.none(), st.integers(0, 23))
small_amounts = st.one_of(st.none(), st.integers(-50, 50))


@SETTINGS
@given(
    values=st.lists(
        st.tuples(st.one_of(st.none(), st.sampled_from(["a", "b", "c"])), st.one_of(st.none(), st.integers(-5, 5))),
        max_size=60,
    )
)
def test_exact_median_equals_brute_force(spark, values):
    from fareline.operators import EXACT_MEDIAN, by_keys

    df = spark.createDataFrame(values, "k string, v int")
    got = {r.k: r.m for r in by_keys(df, ["k"], "v", EXACT_MEDIAN, "m").collect()}
    groups = {}
    for k, v in values:
        groups.setdefault(k, [])
        if v is not None:
            groups[k].append(v)

    def median(vs):
        vs = sorted(vs)
        n = len(vs)
        return float(vs[n // 2]) if n % 2 else (vs[n // 2 - 1] + vs[n // 2]) / 2

    assert got == {k: (median(vs) if vs else None) for k, vs in groups.items()}
