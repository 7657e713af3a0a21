"""Column functions: time parts, keys and strict parsing."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from fareline.functions import composite_key, qualified_name, time_part


def test_time_parts_use_the_wall_clock(spark):
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        df = spark.createDataFrame([(dt.datetime(2023, 1, 1, 23, 44, 59),), (None,)], "t timestamp_ntz")
        row = df.select(
            *[time_part("t", p).alias(p) for p in ["hour", "day_of_month", "day_of_week", "week_of_year", "month", "year", "date", "quarter_hour_slot"]]
        ).first()
        assert tuple(row) == (23, 1, 1, 52, 1, 2023, dt.date(2023, 1, 1), 94)
        assert all(v is None for v in df.where(F.col("t").isNull()).select(time_part("t", "hour")).first())
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_custom_time_part(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 12, 31, 10, 0),)], "t timestamp_ntz")
    assert df.select(time_part("t", lambda c: F.year(c) * 100 + F.month(c))).first()[0] == 202412


def test_composite_key_is_directional_and_null_safe(spark):
    df = spark.createDataFrame([("A", "B"), ("B", "A"), ("A", None), (" a", "b ")], "o string, i string")
    assert [r.k for r in df.select(composite_key("o", "i").alias("k")).collect()] == ["A-B", "B-A", None, " a-b "]


def test_qualified_name_keeps_names_as_stored(spark):
    df = spark.createDataFrame([("public", "hour df"), ("Public", "X")], "s string, t string")
    assert [r.q for r in df.select(qualified_name("s", "t").alias("q")).collect()] == ["public.hour df", "Public.X"]
