"""Files, databases and the legacy export: round trips and save modes.

Rows are made up for the tests and include NULLs, empty strings, quotes,
commas, line breaks, microseconds and non-ASCII text.
"""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal

import pytest

from fareline.sources import files
from fareline.plans import folder

SALES_ROWS = [
    (1, dt.datetime(2024, 1, 1, 9, 0, 0, 123456), Decimal("12.50"), "A-B", "Ekonomi", "Hızlı", "A", "B", 9),
    (2, None, None, None, None, None, None, None, None),
    (3, dt.datetime(1899, 12, 30), Decimal("-0.01"), ' "x", y\nz ', "", "Gece Ekspresi", "İ", "Ş", 0),
    (3, dt.datetime(1899, 12, 30), Decimal("-0.01"), ' "x", y\nz ', "", "Gece Ekspresi", "İ", "Ş", 0),
    (4, dt.datetime(2099, 12, 31, 23, 59, 59), Decimal("99999999.99"), "Bölgesel", "  ", "x", "", None, 23),
]


def _bag(df):
    return Counter(tuple(r) for r in df.collect())


def test_csv_keeps_null_apart_from_empty(spark, scratch):
    rows = [("", None), (None, ""), (" a ", '"q"'), ("x\ny", "c,d")]
    df = spark.createDataFrame(rows, "a string, b string")
    files.write(df, f"{scratch}/t", "csv")
    assert _bag(files.read(spark, f"{scratch}/t", "csv", schema="a string, b string")) == _bag(df)


def test_csv_is_read_in_several_tasks(spark, scratch):
    values = ["line\nbreak", "\r\n", "back\\slash", "\\n", "\\\\s", "\n", '"\n"', "a,b\r", "plain", None, ""]
    rows = [(i, values[i % len(values)]) for i in range(20_000)]
    df = spark.createDataFrame(rows, "id long, value string").coalesce(1)
    files.write(df, f"{scratch}/t", "csv")
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "40000")
    try:
        back = files.read(spark, f"{scratch}/t", "csv", schema="id long, value string")
        assert back.rdd.getNumPartitions() > 3
        assert {tuple(r) for r in back.collect()} == set(rows)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)


def test_csv_from_elsewhere_may_span_lines(spark, scratch):
    df = spark.createDataFrame([("x\ny", "\\n"), ("c:\\s", None)], "a string, b string")
    options = {"multiLine": "true"}
    files.write(df, f"{scratch}/t", "csv", options=options)
    assert _bag(files.read(spark, f"{scratch}/t", "csv", schema="a string, b string", options=options)) == _bag(df)


def test_text_round_trip(spark, scratch):
    df = spark.createDataFrame([(" a ",), ("",), ("ı̇",), (" a ",)], "value string")
    files.write(df, f"{scratch}/t", "txt")
    assert _bag(files.read(spark, f"{scratch}/t", "txt")) == _bag(df)


def test_read_many_fails_on_missing_path(spark, scratch):
    with pytest.raises(Exception):
        files.read_many(spark, {"nothing": f"{scratch}/does-not-exist"})


def test_scratch_paths_are_fresh(spark):
    from fareline.sources.scratch import scratch_path

    assert scratch_path(spark, "x") != scratch_path(spark, "x")


def test_scan_many_counts(spark, data_root):
    rows = {r.name: (r.n_rows, r.n_columns) for r in folder.scan_many(spark, str(data_root / "sf0.001")).collect()}
    assert set(rows) == {"ticket_sales", "sales_feed", "sales_export"}
    assert rows["ticket_sales"][1] == 9


def test_local_scratch_path_is_a_plain_path(spark):
    from fareline.sources.scratch import local_scratch_path

    path = local_scratch_path(spark, "db")
    assert path.startswith("/") and ":" not in path


def test_literal_table(spark):
    from fareline.sources.literal import literal_table

    rows = [(1, "it's \"q\"", None), (2, None, Decimal("1.50"))]
    df = literal_table(spark, rows, "id int, label string, amount decimal(10,2)")
    assert df.schema.simpleString() == "struct<id:int,label:string,amount:decimal(10,2)>"
    assert [tuple(r) for r in df.collect()] == rows
    stats = df._jdf.queryExecution().optimizedPlan().stats()
    assert stats.rowCount().get() == 2
    assert literal_table(spark, [], "id int").count() == 0
    with pytest.raises(ValueError):
        literal_table(spark, [(1, 2)], "id int")
