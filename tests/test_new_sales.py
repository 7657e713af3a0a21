"""Bringing stored reports up to date, cleaning, comparing and counting sales once, on made-up rows."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

import pytest

from fareline.operators import count_differences, side_by_side
from fareline.plans import cleanup, history, refresh, releases
from fareline.plans.reports import stacked_suite
from fareline.sources import files

SALES = "sale_id long, sold_at timestamp_ntz, sales decimal(10,2), route string, travel_class string, service_type string, batch_no int"


def _rows(numbers, batch):
    start = datetime(2024, 1, 1)
    return [(n, start.replace(hour=n % 24, month=1 + n % 12), Decimal(n), f"r{n % 3}", None, "s", batch) for n in numbers]


def test_batches_may_be_added_again_and_in_any_runs(spark, scratch):
    history = spark.createDataFrame(_rows(range(50), None), SALES)
    first, second, third = (spark.createDataFrame(_rows(range(b * 10, b * 10 + 15), b), SALES) for b in (1, 2, 3))
    refresh.start_store(history, scratch)
    assert set(refresh.refreshed_suite(spark, scratch).collect()) == set(stacked_suite(history).collect())
    refresh.add_batches(first.union(second), scratch)
    refresh.add_batches(second.union(third), scratch)
    refresh.add_batches(first, scratch)
    whole = stacked_suite(history.union(first).union(second).union(third))
    assert set(refresh.refreshed_suite(spark, scratch).collect()) == set(whole.collect())


@pytest.mark.parametrize("text", ["Bölgesel", "BÖLGESEL", " bölge sel\t"])
def test_alike_spellings(text):
    assert cleanup.folded(text) == "bölgesel"


def test_null_is_a_value_when_tables_are_compared(spark):
    left = spark.createDataFrame([(None, 1), (None, 1), ("a", None), ("b", 2)], "k string, v int")
    right = spark.createDataFrame([(None, 1), ("a", None), ("c", 3)], "k string, v int")
    found = {tuple(r) for r in count_differences(left, right, ["k", "v"]).collect()}
    assert found == {(None, 1, 2, 1), ("b", 2, 1, 0), ("c", 3, 0, 1)}
    beside = side_by_side(left.distinct(), right, ["k"], ["v"], ("old", "new")).collect()
    assert {tuple(r) for r in beside} == {
        (None, True, True, 1, 1),
        ("a", True, True, None, None),
        ("b", True, False, 2, None),
        ("c", False, True, None, 3),
    }


def test_readers_only_find_complete_releases(spark, scratch, monkeypatch):
    sales = spark.createDataFrame(_rows(range(20), None), SALES)
    with pytest.raises(ValueError):
        releases.read_release(spark, scratch)
    assert releases.publish(sales, scratch) == 1
    before = set(releases.read_release(spark, scratch)["route_class_sales"].collect())
    write = files.write

    def fails_midway(df, path, *args, **kwargs):
        if path.endswith("destinationGroupDf"):
            raise OSError("made-up failure")
        write(df, path, *args, **kwargs)

    monkeypatch.setattr(files, "write", fails_midway)
    with pytest.raises(OSError):
        releases.publish(sales.limit(3), scratch)
    monkeypatch.undo()
    assert set(releases.read_release(spark, scratch)["route_class_sales"].collect()) == before
    assert releases.publish(sales.limit(3), scratch) == 2
    assert set(releases.read_release(spark, scratch, 1)["route_class_sales"].collect()) == before
