"""Streaming jobs on made-up sales files, including late and out-of-order rows.

All rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from fareline.sources import files
from fareline.streaming import streams

SCHEMA = "sold_at timestamp_ntz, sales decimal(10,2)"


def _add(spark, landing, rows):
    df = spark.createDataFrame([(t, Decimal(v)) for t, v in rows], SCHEMA)
    files.write(df, landing, mode="append")


def _totals(spark, sink):
    try:
        return {r.window_start: r.total_sales for r in files.read(spark, sink).collect()}
    except Exception:
        return {}


def test_closed_days_with_late_rows_and_restarts(spark, scratch):
    landing, sink, ckpt = f"{scratch}/in", f"{scratch}/out", f"{scratch}/ckpt"

    def run():
        q = streams.start_period_totals(spark, landing, sink, ckpt, schema=SCHEMA, trigger="available_now")
        q.awaitTermination()

    _add(spark, landing, [(dt.datetime(2024, 1, 1, 10), 1)])
    run()
    assert _totals(spark, sink) == {}
    _add(spark, landing, [(dt.datetime(2024, 1, 1, 8), 2), (dt.datetime(2024, 1, 2, 5), 4)])
    run()
    assert _totals(spark, sink) == {dt.datetime(2024, 1, 1): Decimal("3.00")}
    _add(spark, landing, [(dt.datetime(2024, 1, 1, 9), 8), (dt.datetime(2024, 1, 3, 5), 16)])
    run()
    assert _totals(spark, sink) == {dt.datetime(2024, 1, 1): Decimal("3.00"), dt.datetime(2024, 1, 2): Decimal("4.00")}


def test_closed_days_before_1970_in_the_first_file(spark, scratch):
    landing, sink, ckpt = f"{scratch}/in", f"{scratch}/out", f"{scratch}/ckpt"
    _add(spark, landing, [(dt.datetime(1899, 12, 30), 1), (dt.datetime(1969, 12, 31, 21), 2), (dt.datetime(2024, 1, 2), 4)])
    streams.start_period_totals(
        spark, landing, sink, ckpt, schema=SCHEMA, trigger="available_now"
    ).awaitTermination()
    assert _totals(spark, sink) == {
        dt.datetime(1899, 12, 30): Decimal("1.00"),
        dt.datetime(1969, 12, 31): Decimal("2.00"),
    }


def test_running_totals_equal_batch(spark, scratch):
    landing, sink, ckpt = f"{scratch}/in", f"{scratch}/out", f"{scratch}/ckpt"
    rows = [(dt.datetime(2024, 1, d, h), d * h) for d in range(1, 29, 3) for h in (1, 13)]
    _add(spark, landing, rows[:5])
    q = streams.start_window_totals(spark, landing, sink, ckpt, schema=SCHEMA, length="7 days", trigger="available_now")
    q.awaitTermination()
    _add(spark, landing, rows[5:])
    q = streams.start_window_totals(spark, landing, sink, ckpt, schema=SCHEMA, length="7 days", trigger="available_now")
    q.awaitTermination()
    got = _totals(spark, sink)
    batch = {}
    for t, v in rows:
        start = dt.datetime(1970, 1, 1) + dt.timedelta(days=((t - dt.datetime(1970, 1, 1)).days // 7) * 7)
        batch[start] = batch.get(start, 0) + v
    assert got == {k: Decimal(v).quantize(Decimal("0.01")) for k, v in batch.items()}


def test_ingest_copies_each_row_once_over_a_restart(spark, scratch):
    landing, sink, ckpt = f"{scratch}/in", f"{scratch}/out", f"{scratch}/ckpt"
    first, second = [(dt.datetime(2024, 1, 1), 1), (None, 2)], [(dt.datetime(2024, 1, 1), 1)]
    for rows in (first, second):
        _add(spark, landing, rows)
        streams.start_ingest(spark, landing, sink, ckpt, schema=SCHEMA, trigger="available_now").awaitTermination()
    got = [tuple(r) for r in files.read(spark, sink).collect()]
    assert sorted(got, key=str) == sorted([(t, Decimal(v)) for t, v in first + second], key=str)


def test_sliding_totals_count_a_sale_in_every_period_around_it(spark, scratch):
    landing, sink, ckpt = f"{scratch}/in", f"{scratch}/out", f"{scratch}/ckpt"
    for rows in ([(dt.datetime(2024, 1, 1, 10), 1)], [(dt.datetime(2024, 1, 4), 2)]):
        _add(spark, landing, rows)
        streams.start_window_totals(
            spark, landing, sink, ckpt, schema=SCHEMA, length="28 days", slide="7 days", trigger="available_now"
        ).awaitTermination()
    assert _totals(spark, sink) == {
        dt.datetime(2023, 12, 7): Decimal(1),
        dt.datetime(2023, 12, 14): Decimal(3),
        dt.datetime(2023, 12, 21): Decimal(3),
        dt.datetime(2023, 12, 28): Decimal(3),
        dt.datetime(2024, 1, 4): Decimal(2),
    }


def test_live_reports_follow_arriving_files(spark, scratch):
    landing, sink, ckpt = f"{scratch}/in", f"{scratch}/out", f"{scratch}/ckpt"
    schema = "sold_at timestamp_ntz, sales decimal(10,2), route string, travel_class string, service_type string"
    early = (dt.datetime(2024, 1, 1, 8), Decimal(10), "A-B", "Business", "Anahat")
    late = (dt.datetime(2024, 1, 2, 16), Decimal(20), "A-B", "Business", None)
    for row in (early, late):
        files.write(spark.createDataFrame([row], schema), landing, mode="append")
        streams.start_report_suite(spark, landing, sink, ckpt, schema=schema, trigger="available_now").awaitTermination()
    assert {tuple(r) for r in files.read(spark, sink).collect()} == {
        ("hour_band_sales", "3-7", None, None, None),
        ("hour_band_sales", "8-12", None, Decimal(10), None),
        ("hour_band_sales", "15-19", None, Decimal(20), None),
        ("route_class_sales", "A-B", "Business", None, 15.0),
        ("service_class_sales", "Anahat", "Business", None, 10.0),
        ("service_class_sales", None, "Business", None, 20.0),
        ("hour_class_sales", "8", "Business", None, 10.0),
        ("hour_class_sales", "16", "Business", None, 20.0),
    }


def test_instant_conversions_round_trip(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:
        values = [dt.datetime(2024, 3, 31, 2, 30, 0, 123456), dt.datetime(1899, 12, 30), dt.datetime(2099, 12, 31, 23, 59, 59)]
        df = spark.createDataFrame([(v,) for v in values], "t timestamp_ntz")
        back = df.select(streams.instant_as_wall_clock(streams.wall_clock_as_instant("t")).alias("b"))
        assert [r.b for r in back.collect()] == values
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_query_settings_do_not_leak(spark, scratch):
    landing, sink, ckpt = f"{scratch}/in", f"{scratch}/out", f"{scratch}/ckpt"
    _add(spark, landing, [(dt.datetime(2024, 1, 1, 10), 1)])
    before = spark.conf.get("spark.sql.shuffle.partitions")
    q = streams.start_period_totals(spark, landing, sink, ckpt, schema=SCHEMA, trigger="available_now")
    q.awaitTermination()
    assert spark.conf.get("spark.sql.shuffle.partitions") == before
    assert q.lastProgress is not None


def test_closed_days_for_zoned_times(spark, scratch):
    landing, sink, ckpt = f"{scratch}/in", f"{scratch}/out", f"{scratch}/ckpt"
    zoned = "sold_at timestamp, sales decimal(10,2)"
    rows = [(dt.datetime(2024, 1, 1, 10), Decimal(1)), (dt.datetime(2024, 1, 3, 5), Decimal(2))]
    files.write(spark.createDataFrame(rows, zoned), landing, mode="append")
    q = streams.start_period_totals(spark, landing, sink, ckpt, schema=zoned, trigger="available_now")
    q.awaitTermination()
    got = {(r.window_start, r.total_sales) for r in files.read(spark, sink).collect()}
    assert got == {(dt.datetime(2024, 1, 1), Decimal("1.00"))}
